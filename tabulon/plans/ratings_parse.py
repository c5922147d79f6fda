"""Typing the ratings feed and the movie catalog.

The feed arrives as tab-separated text files (``user<TAB>movie<TAB>rating<TAB>epoch``);
the workload stores their lines with the delivering file and line number, and a file may
be delivered twice. Two typings are offered:

* a *lenient* load (``parse_rating_lines``): each field becomes an integer when it is a
  whole number that fits, otherwise null, and the row is kept;
* a *validated* load (``validate_rating_lines``): a line is either fully valid or goes to
  quarantine with the first rule it breaks.

Both read a line once per (src_file, line_no), so re-delivered files add nothing. Copies
of a line are identical rows, so the de-duplication is a hash aggregation keyed on all
three columns (no aggregate buffer, so it stays hash-based).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.fields import (field_at, is_digits, parse_whole_number, split_fields,
                                strip_blanks)
from ..functions.time import epoch_to_date, epoch_to_timestamp

# Positional text fields of one delivered line, before typing.
RATINGS_FILE_SCHEMA = T.StructType([
    T.StructField("_c0", T.StringType()),
    T.StructField("_c1", T.StringType()),
    T.StructField("_c2", T.StringType()),
    T.StructField("_c3", T.StringType()),
])

# Declared schema of a typed rating: what each field of a line becomes, in their order.
RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("date", T.DateType()),
])

# Largest epoch accepted by validation: 9999-12-31T23:59:59Z.
MAX_EPOCH_SECONDS = 253402300799
MAX_ID = 2147483647

LINE_KEYS = ["src_file", "line_no"]

# Spark's own default of spark.shuffle.sort.bypassMergeThreshold.
STREAMED_PARTITIONS = 200


def dealt_lines(lines: DataFrame, at_once: int = 500_000) -> DataFrame:
    """``lines`` with all copies of a line in one partition, ready to be aggregated by line.

    Stored lines compress well, so one input split can hold more than ten million. Hardly any is a copy, and an
    aggregation that began in the split would keep them all in memory; here it sees one partition at a time.
    A partition holds about ``at_once`` lines, so a larger feed gives more tasks, not larger ones. Counting the lines
    of a stored table only reads its files' footers.

    Up to ``STREAMED_PARTITIONS``, Spark writes each line straight to its partition's file. With more, a task
    keeps its whole input split in memory first, so partitions may grow to four times ``at_once`` before that.
    """
    count = lines.count()
    parts = max(min(math.ceil(count / at_once), STREAMED_PARTITIONS), math.ceil(count / (4 * at_once)))
    return lines.repartition(parts, *LINE_KEYS) if parts > 1 else lines.repartition(*LINE_KEYS)


def more_partitions(spark: SparkSession, rows: int, at_once: int = 500_000) -> int | None:
    """How many partitions keep a sort or join of so many rows at about ``at_once`` rows per task.

    None if the session's own number of shuffle partitions is enough.
    """
    parts = math.ceil(rows / at_once)
    return parts if parts > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per delivered line (src_file, line_no); re-delivered copies are identical."""
    return dealt_lines(lines.select(*LINE_KEYS, "line")).distinct()


def split_positional(df: DataFrame, line: str = "line", sep: str = "\t",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus the first four blank-stripped fields ``_c0.._c3``.

    The line is split once, in its own projection, and the fields are taken from that
    array; the planner keeps the projections apart rather than repeat the split.
    """
    split = df.select(*keep, split_fields(F.col(line), sep).alias("_fields"))
    return split.select(*keep, *[strip_blanks(field_at(F.col("_fields"), i + 1)).alias(f.name)
                                 for i, f in enumerate(RATINGS_FILE_SCHEMA.fields)])


def apply_ratings_schema(positional: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type positional text fields by the declared ratings schema (lenient), carrying the
    ``keep`` columns along in front."""
    def typed(text: str, field: T.StructField) -> Column:
        if field.dataType == T.DateType():
            return epoch_to_date(parse_whole_number(F.col(text), T.LongType()))
        return parse_whole_number(F.col(text), field.dataType)

    return positional.select(*keep, *[
        typed(text, field).alias(field.name)
        for text, field in zip(RATINGS_FILE_SCHEMA.names, RATINGS_SCHEMA.fields, strict=True)])


def not_blank(line: str = "line") -> Column:
    """True for a line that holds more than spaces, tabs and carriage returns."""
    return strip_blanks(F.col(line)) != F.lit("")


def parse_rating_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lenient typing of rating lines: ``user_id, movie_id, rating, date``, unsorted.

    Blank lines give no row; missing fields are null, fields beyond the fourth ignored.
    ``keep`` names line columns (src_file, line_no) to carry along in front.
    """
    nonempty = distinct_lines(lines).where(not_blank())
    return apply_ratings_schema(split_positional(nonempty, keep=keep), keep)


def by_date(ratings: DataFrame, parts: int | None = None) -> DataFrame:
    """Ratings ordered by date, nulls first, in ``parts`` partitions if given.

    Rows of one date may come in any order, so a hash of the line identity is added as a
    hidden second sort key: it lets the range partitioner split a date that holds a large
    share of the feed over many tasks instead of one.
    """
    spread = ratings.withColumn("_spread", F.xxhash64("src_file", "line_no"))
    if parts:
        spread = spread.repartitionByRange(parts, F.col("date").asc_nulls_first(), F.col("_spread"))
    return (spread.orderBy(F.col("date").asc_nulls_first(), F.col("_spread"))
            .drop("_spread", "src_file", "line_no"))


def load_ratings(lines: DataFrame) -> DataFrame:
    """Typed ratings ordered by date, nulls first."""
    return by_date(parse_rating_lines(lines, keep=("src_file", "line_no")), more_partitions(lines.sparkSession, lines.count()))


def load_ratings_text(spark, path: str, sep: str = "\t") -> DataFrame:
    """Typed ratings straight from delivered text files (no line numbers, so no
    re-delivery check), ordered by date."""
    raw = spark.read.schema(RATINGS_FILE_SCHEMA).csv(
        path, sep=sep, header=False, ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True)
    positional = raw.select(*[strip_blanks(F.col(f.name)).alias(f.name)
                              for f in RATINGS_FILE_SCHEMA.fields])
    return by_date_then_values(apply_ratings_schema(positional))


def by_date_then_values(ratings: DataFrame) -> DataFrame:
    """Ratings ordered by date (nulls first); the other columns only break ties, which
    lets the range partitioner split a heavy date over many tasks."""
    return ratings.orderBy(*[F.col(c).asc_nulls_first()
                             for c in ("date", "user_id", "movie_id", "rating")])


def load_items(spark, path: str, sep: str = "|") -> DataFrame:
    """Movie items from pipe-separated text without a header: ``movie_id INT,
    movie_title STRING`` from the first two fields; the other fields are not parsed."""
    from ..sources.text import scan_positions

    fields = scan_positions(spark, path, sep, [0, 1])
    return fields.select(
        parse_whole_number(strip_blanks(F.col("_c0")), T.IntegerType()).alias("movie_id"),
        F.col("_c1").alias("movie_title"))


def strict_rating_rows(lines: DataFrame) -> DataFrame:
    """Typed ratings where any unconvertible field fails the job.

    Each of the first four fields is cast with ANSI semantics, which raise
    ``CAST_INVALID_INPUT`` (or an overflow error) on the first bad value.
    """
    nonempty = distinct_lines(lines).where(not_blank())
    fields = split_positional(nonempty)
    # A missing field has no text to convert; ANSI cast of NULL would pass silently.
    checked = [F.when(F.col(f"_c{i}").isNull(),
                      F.raise_error(F.lit(f"rating line has no field {i + 1}")))
               .otherwise(F.col(f"_c{i}")) for i in range(4)]
    return fields.select(
        checked[0].cast("int").alias("user_id"),
        checked[1].cast("int").alias("movie_id"),
        checked[2].cast("int").alias("rating"),
        epoch_to_date(checked[3].cast("bigint")).alias("date"),
    )


# Quarantine reasons, in the order the checks are applied.
REASONS = ["empty", "field_count", "not_integer", "out_of_range"]


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line with its typed fields and ``reason`` (null when valid)."""
    return classify_distinct_lines(distinct_lines(lines))


def classify_distinct_lines(distinct: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``classify_rating_lines`` for lines already unique per (src_file, line_no), with the
    columns named in ``keep``.

    Built as a chain of projections (body, fields, trimmed values, checks) so each line is
    split and each field trimmed and converted once.
    """
    keys = ["src_file", "line_no", "line", *keep]
    body = distinct.select(*keys, F.regexp_replace(F.col("line"), r"\r\z", "").alias("_body"))
    split = body.select(*keys, "_body", split_fields(F.col("_body")).alias("_fields"))
    trimmed = split.select(
        *keys, "_body", F.size("_fields").alias("_n"),
        *[F.trim(field_at(F.col("_fields"), i + 1)).alias(f"_t{i}") for i in range(4)])
    converted = trimmed.select(
        *keys, "_body", "_n",
        (is_digits(F.col("_t0")) & is_digits(F.col("_t1")) & is_digits(F.col("_t2"))
         & is_digits(F.col("_t3"))).alias("_digits"),
        F.col("_t0").try_cast("bigint").alias("_user"),
        F.col("_t1").try_cast("bigint").alias("_movie"),
        F.col("_t2").try_cast("bigint").alias("_rating"),
        F.col("_t3").try_cast("decimal(38,0)").alias("_epoch_dec"),
        F.col("_t3").try_cast("bigint").alias("_epoch"))
    in_range = (F.col("_user").between(1, MAX_ID) & F.col("_movie").between(1, MAX_ID)
                & F.col("_rating").between(1, 5)
                & (F.col("_epoch_dec") <= F.lit(MAX_EPOCH_SECONDS)))
    reason = (F.when(F.col("_body") == F.lit(""), F.lit("empty"))
              .when(F.col("_n") != 4, F.lit("field_count"))
              .when(~F.col("_digits"), F.lit("not_integer"))
              .when(~F.coalesce(in_range, F.lit(False)), F.lit("out_of_range")))
    return converted.select(
        *keys, reason.alias("reason"),
        F.col("_user").try_cast("int").alias("user_id"),
        F.col("_movie").try_cast("int").alias("movie_id"),
        F.col("_rating").try_cast("int").alias("rating"),
        "_epoch")


def _rows_where(condition: Column, row: Column) -> Column:
    """Zero or one generated rows: ``row`` when ``condition`` holds.

    Selecting rows through a generator, rather than a filter over the classification,
    keeps the classification's expressions from being copied into a pushed-down
    filter, so each line is split and checked once. The outer form emits one null row
    when nothing is selected, which the caller drops by a column that is never null.
    """
    return F.inline_outer(F.when(condition, F.array(row)))


def valid_ratings_from(classified: DataFrame) -> DataFrame:
    row = F.struct(
        "src_file", "line_no", "user_id", "movie_id", "rating",
        epoch_to_timestamp(F.col("_epoch")).alias("rated_at"),
        epoch_to_date(F.col("_epoch")).alias("date"))
    return (classified.select(_rows_where(F.col("reason").isNull(), row))
            .where(F.col("src_file").isNotNull()))


def quarantined_from(classified: DataFrame) -> DataFrame:
    row = F.struct("src_file", "line_no", "line", "reason")
    return (classified.select(_rows_where(F.col("reason").isNotNull(), row))
            .where(F.col("src_file").isNotNull()))


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Valid ratings: ``src_file, line_no, user_id, movie_id, rating, rated_at, date``."""
    return valid_ratings_from(classify_rating_lines(lines))


def quarantine_rating_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines: ``src_file, line_no, line, reason``."""
    return quarantined_from(classify_rating_lines(lines))


def current_titles(catalog: DataFrame) -> DataFrame:
    """``movie_id INT, movie_title``: the title of each movie's newest catalog record."""
    return catalog.groupBy("movie_id").agg(
        F.max_by("title", "updated_at").alias("movie_title")
    ).select(F.col("movie_id").cast("int").alias("movie_id"), "movie_title")


def delivery_date(src_file: Column | str) -> Column:
    """The delivery day encoded as ``dt=YYYY-MM-DD`` in a delivered file's path."""
    c = F.col(src_file) if isinstance(src_file, str) else src_file
    return F.try_to_date(F.regexp_extract(c, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1),
                         "yyyy-MM-dd")
