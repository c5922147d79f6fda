import pytest
from pyspark.sql import functions as F

from tabulon.operators import profile
from tabulon.plans import plots as P
from tabulon.plans import plots_sql as S

from .compare import assert_same, duck

CASES = [
    (P.plots_ingest, S.PLOTS_INGEST_SQL),
    (P.plots_shape, S.PLOTS_SHAPE_SQL),
    (P.elevation_summary, S.ELEVATION_SUMMARY_SQL),
    (P.elevation_cover_count, S.ELEVATION_COVER_COUNT_SQL),
    (P.elevation_share_of_all, S.ELEVATION_SHARE_OF_ALL_SQL),
    (P.elevation_share_within_cover, S.ELEVATION_SHARE_WITHIN_COVER_SQL),
    (P.survey_profile_report, S.SURVEY_PROFILE_REPORT_SQL),
    (P.wilderness_distribution, S.WILDERNESS_DISTRIBUTION_SQL),
    (P.cover_label_elevation, S.COVER_LABEL_ELEVATION_SQL),
    (P.unmatched_cover_codes, S.UNMATCHED_COVER_CODES_SQL),
    (P.plots_schema_report, S.PLOTS_SCHEMA_REPORT_SQL),
    (P.elevation_by_area_cover, S.ELEVATION_BY_AREA_COVER_SQL),
    (P.elevation_histogram, S.ELEVATION_HISTOGRAM_SQL),
    (P.cover_area_crosstab, S.COVER_AREA_CROSSTAB_SQL),
    (P.elevation_quantiles, S.ELEVATION_QUANTILES_SQL),
    (P.elevation_skew, S.ELEVATION_SKEW_SQL),
    (P.cover_area_association, S.COVER_AREA_ASSOCIATION_SQL),
    (P.plots_dedup, S.PLOTS_DEDUP_SQL),
    (P.plots_validate, S.PLOTS_VALIDATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, data, job, sql):
    data_dir = request.getfixturevalue(data)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_shares_on_small_table(spark):
    rows = [(3000, 1), (2000, 2), (3000, 5), (None, 6)]
    df = spark.createDataFrame(rows, "elevation int, cover_type int")
    high = F.col("elevation") >= 2749.32
    given = F.col("cover_type").isin(1, 2)
    assert profile.percent_of_total(df, high & given).first().percent == 25.0
    assert profile.percent_within(df, high, given).first().percent == 50.0
    empty = df.where(F.lit(False))
    assert profile.percent_of_total(empty, high & given).first().percent is None
    assert profile.percent_within(empty, high, given).first().percent is None


def test_range_does_not_overflow_and_single_value_deviation(spark):
    df = spark.createDataFrame([(2147483647,), (-1,)], "v int")
    row = profile.summary_stats(df, "v").first()
    assert row.Range == 2147483648
    one = profile.summary_stats(spark.createDataFrame([(5,)], "v int"), "v").first()
    assert one.StandardDeviation is None


def test_labels_join_ignores_non_numeric_keys(spark):
    facts = spark.createDataFrame([(1, 10.0), (2, 20.0), (None, 5.0)], "code int, v double")
    lookup = spark.createDataFrame([("1", "one"), ("x", "ex")], "key string, label string")
    got = profile.labelled_average(facts, lookup, "code", "key", "label", "v", "m").collect()
    assert [(r.label, r.m) for r in got] == [("one", 10.0)]


def test_rename_missing_column_raises(spark):
    from tabulon.operators.relational import rename_columns
    with pytest.raises(ValueError):
        rename_columns(spark.createDataFrame([(1,)], "a int"), {"b": "c"})


def test_stratified_sample_bounds(spark, sf001):
    sample = P.stratified_plot_sample(spark, sf001)
    plots = spark.read.parquet(f"{sf001}/cover_plots.parquet")
    per = {r.cover_type: r["count"] for r in plots.groupBy("cover_type").count().collect()}
    got = {r.cover_type: r["count"] for r in sample.groupBy("cover_type").count().collect()}
    for code, n in per.items():
        k = got.get(code, 0)
        assert abs(k - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 1
    assert sample.exceptAll(plots).count() == 0
    again = P.stratified_plot_sample(spark, sf001)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, sample.collect()))


def test_approx_quantiles_rank_bound(spark, sf001):
    plots = spark.read.parquet(f"{sf001}/cover_plots.parquet").where("elevation is not null")
    values = {}
    for r in plots.select("cover_type", "elevation").collect():
        values.setdefault(r.cover_type, []).append(r.elevation)
    for r in P.approx_elevation_quantiles(spark, sf001).collect():
        xs = values[r.cover_type]
        n = len(xs)
        below = sum(1 for x in xs if x < r.q)
        at_or_below = sum(1 for x in xs if x <= r.q)
        assert r.q in xs
        assert below <= r.p * n + 0.01 * n
        assert at_or_below >= r.p * n - 0.01 * n


def test_ingest_writes_the_table_once_and_reports_its_schema(spark, odd):
    first = P.plots_ingest(spark, odd).count()
    again = P.plots_ingest(spark, odd).count()
    stored = spark.table("spark_catalog.default.plots").count()
    assert first == again == stored == spark.read.parquet(f"{odd}/cover_plots.parquet").count()
    report = {r.column_name: r.data_type for r in spark.table("plots_schema").collect()}
    assert report["plot_id"] == "bigint" and report["wilderness_area"] == "string"
