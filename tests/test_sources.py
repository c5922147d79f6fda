"""Text readers, checked by writing stored tables out as delivered text and reading back."""

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon import sources
from tabulon.functions import cast_columns, epoch_to_date, format_epoch, year_of
from tabulon.operators import relational as rel
from tabulon.plans import plots as P
from tabulon.plans import ratings as R
from tabulon.plans import ratings_parse as rp

from .compare import rows_of_spark


def _sorted(df):
    return sorted(rows_of_spark(df), key=repr)


def test_rating_text_files_read_like_the_table(spark, odd):
    lines = rp.distinct_lines(spark.read.parquet(f"{odd}/rating_lines.parquet"))
    # Text files cannot carry a line made only of a carriage return: it reads as blank.
    kept = lines.where(F.regexp_replace("line", r"\r\z", "") != "")
    folder = tempfile.mkdtemp(prefix="ratings-text-") + "/files"
    kept.select("line").write.text(folder)
    from_text = rp.load_ratings_text(spark, folder)
    assert _sorted(from_text) == _sorted(rp.parse_rating_lines(kept))


def test_headerless_and_declared_readers(spark):
    folder = tempfile.mkdtemp(prefix="tsv-") + "/files"
    spark.createDataFrame([("1\t2\t3\t883612800",), ("4\t5",)], "line string").write.text(folder)
    raw = sources.scan_headerless(spark, folder, "\t")
    assert raw.columns == ["_c0", "_c1", "_c2", "_c3"]
    declared = sources.scan_declared(spark, folder, rp.RATINGS_FILE_SCHEMA, sep="\t")
    assert sorted(map(tuple, declared.collect()), key=repr) == sorted(
        [("1", "2", "3", "883612800"), ("4", "5", None, None)], key=repr)


def test_plot_csv_inferred_and_lookup_strings(spark, sf001):
    folder = tempfile.mkdtemp(prefix="plots-csv-")
    plots = spark.read.parquet(f"{sf001}/cover_plots.parquet")
    keep_blanks = {"header": True, "ignoreLeadingWhiteSpace": False,
                   "ignoreTrailingWhiteSpace": False}
    plots.write.options(**keep_blanks).csv(f"{folder}/plots")
    inferred = sources.scan_csv_inferred(spark, f"{folder}/plots")
    assert inferred.columns == plots.columns
    assert dict(inferred.dtypes)["elevation"] == "int"
    assert _sorted(P.typed_plots(inferred)) == _sorted(P.typed_plots(plots))
    lookup = spark.read.parquet(f"{sf001}/cover_types.parquet")
    lookup.write.options(**keep_blanks).csv(f"{folder}/types")
    strings = sources.scan_csv_strings(spark, f"{folder}/types")
    assert set(dict(strings.dtypes).values()) == {"string"}
    assert _sorted(strings) == _sorted(lookup)


def test_pipe_items_keep_first_two_fields(spark, sf001):
    folder = tempfile.mkdtemp(prefix="items-") + "/files"
    catalog = R.catalog_current(spark.read.parquet(f"{sf001}/movie_catalog.parquet"))
    (catalog.select(F.col("movie_id").cast("string"), "title", "release_date",
                    "video_release_date", "url", F.array_join("genres", ",").alias("g"))
     .write.options(sep="|", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
     .csv(folder))
    items = rp.load_items(spark, folder)
    assert items.columns == ["movie_id", "movie_title"]
    expected = catalog.select(F.col("movie_id").cast("int").alias("movie_id"),
                              F.col("title").alias("movie_title"))
    assert _sorted(items) == _sorted(expected)


def test_inline_table_and_views_and_tables(spark):
    names = sources.inline_table(spark, [(1, "a"), (2, "b")], ["k", "v"])
    view = sources.publish_view(names, "tabulon_test_view")
    assert view.count() == 2
    sources.publish_table(names, "tabulon_test_table")
    sources.publish_table(names.where("k = 1"), "tabulon_test_table")
    sources.publish_view(names, "tabulon_test_table")
    assert spark.table(sources.qualified("tabulon_test_table")).count() == 1


def test_casts_lenient_and_strict(spark):
    df = spark.createDataFrame([("x",), (" 7 ",), ("3.5",), ("3000000000",)], "v string")
    got = [r.v for r in cast_columns(df, {"v": T.IntegerType()}).collect()]
    assert got == [None, 7, None, None]
    with pytest.raises(Exception):
        cast_columns(df, {"v": T.IntegerType()}, strict=True).collect()


def test_epoch_functions(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(883612800,), (-1,)], "e long")
        got = df.select(epoch_to_date("e").alias("d"), year_of(epoch_to_date("e")).alias("y"),
                        format_epoch("e").alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [str(r.d) for r in got] == ["1998-01-01", "1969-12-31"]
    assert [r.y for r in got] == [1998, 1969]
    assert [r.s for r in got] == ["1997-12-31", "1969-12-31"]


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, 3000.0, 1), (2, None, 2), (3, 2749.32, 3), (None, 1.0, None)],
                               "id int, e double, c int")
    assert rel.filter_at_least(df, "e", 2749.32).count() == 2
    assert rel.filter_any_of(df, "c", [1, 2]).count() == 2
    assert rel.filter_all(df, F.col("e") >= 2749.32, F.col("c").isin(1, 2)).count() == 1
    asc = [r.id for r in rel.sort_ascending(df, "id").collect()]
    desc = [r.id for r in rel.sort_descending(df, "id").collect()]
    assert asc[0] is None and desc[-1] is None
    assert [r.id for r in rel.first_rows(df, 2, [F.col("id").asc_nulls_last()]).collect()] == [1, 2]
    renamed = rel.rename_columns(df, {"e": "elevation"})
    assert renamed.columns == ["id", "elevation", "c"]
    derived = rel.derive_columns(df, {"range": F.col("e") - F.lit(1)})
    assert "range" in derived.columns
    left = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "k int, a string")
    right = spark.createDataFrame([(1, "p"), (2, "q")], "k int, b string")
    joined = rel.join_using(left, right, "k")
    assert joined.columns[0] == "k" and joined.count() == 2
