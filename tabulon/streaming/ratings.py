"""Streaming ingest of the ratings feed.

Delivered rating files are read as a file stream. A line is identified by
(src_file, line_no); the stream keeps the identities it has seen in its state store, so a
re-delivered file, or a file re-read after a restart, adds nothing. Progress and state
live in the checkpoint folder, which is the only thing a restarted job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import epoch_to_date, epoch_to_timestamp, year_of
from ..plans import ratings_parse as rp
from ..session import fresh_path
from ..sources.sinks import qualified
from ..sources.tables import MOVIE_CATALOG, RATING_LINES_SCHEMA, read_table
from .common import append_tables, current_aggregate, maintain_aggregate, table_stream

VALID_COLUMNS = ["src_file", "line_no", "user_id", "movie_id", "rating", "rated_at", "date"]
QUARANTINE_COLUMNS = ["src_file", "line_no", "line", "reason"]

INGESTED_TABLE = "ratings_ingested"
INGESTED_QUARANTINE_TABLE = "ratings_ingested_quarantine"


def ingest_rating_files(spark: SparkSession, source_dir: str, root: str, pattern: str = "*.parquet",
                        files_per_batch: int | None = None, table: str = INGESTED_TABLE,
                        quarantine: str = INGESTED_QUARANTINE_TABLE) -> None:
    """Process every rating file not yet processed, then stop.

    Each new distinct line is validated and appended once: to the table of ratings, or with
    its reason to the quarantine table. Run it again (after a stop, a crash or new
    deliveries) with the same ``root``.
    """
    lines = table_stream(spark, source_dir, pattern, RATING_LINES_SCHEMA, files_per_batch)
    classified = rp.classify_distinct_lines(lines.dropDuplicates(rp.LINE_KEYS))
    valid = F.col("reason").isNull()
    checked = classified.select(
        "src_file", "line_no", *[F.when(valid, F.col(c)).alias(c) for c in ("user_id", "movie_id", "rating")],
        F.when(valid, epoch_to_timestamp(F.col("_epoch"))).alias("rated_at"),
        F.when(valid, epoch_to_date(F.col("_epoch"))).alias("date"),
        F.when(~valid, F.col("line")).alias("line"), "reason")
    append_tables(checked, root, {
        table: lambda rows: rows.where("reason IS NULL").select(*VALID_COLUMNS),
        quarantine: lambda rows: rows.where("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)})


def ratings_incremental_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The ratings table after streaming the stored rating lines into it. Runs with the same ``root``
    continue each other and only add what is new."""
    root = root or fresh_path(spark, "ratings-ingest")
    ingest_rating_files(spark, data_dir, root, pattern="rating_lines.parquet")
    return spark.table(qualified(INGESTED_TABLE))


YEARLY_SUMS_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("movie_title", T.StringType()),
    T.StructField("_n", T.LongType()), T.StructField("_sum", T.LongType()),
])


def maintain_yearly_title_rating(spark: SparkSession, source_dir: str, titles: DataFrame,
                                 result_path: str, checkpoint: str,
                                 pattern: str = "*.parquet",
                                 files_per_batch: int | None = None) -> None:
    """Keep the yearly title sums of all lines seen so far at ``result_path``.

    Lines are typed leniently, de-duplicated in state and summed per (year, movie). Each batch joins these sums
    to the title table and leaves the full updated result, so ratings themselves never meet the titles.
    """
    lines = table_stream(spark, source_dir, pattern, RATING_LINES_SCHEMA, files_per_batch).where(rp.not_blank())
    keys = tuple(rp.LINE_KEYS)
    typed = rp.apply_ratings_schema(rp.split_positional(lines, keep=keys), keys)
    unseen = typed.select(*keys, "movie_id", "rating", year_of("date").alias("year")).dropDuplicates(rp.LINE_KEYS)
    sums = unseen.groupBy("year", "movie_id").agg(
        F.count("rating").alias("_n"), F.sum("rating").cast("long").alias("_sum"))
    by_title = lambda movies: movies.join(titles, "movie_id").groupBy("year", "movie_title").agg(
        F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
    maintain_aggregate(sums, result_path, checkpoint, "complete", by_title)


def current_yearly_title_rating(spark: SparkSession, result_path: str) -> DataFrame:
    """``year, movie_title, average_rating`` as maintained at ``result_path``."""
    sums = current_aggregate(spark, result_path, ["year", "movie_title"], YEARLY_SUMS_SCHEMA, complete=True)
    return sums.select("year", "movie_title",
                       F.try_divide(F.col("_sum").cast("double"), F.col("_n"))
                       .alias("average_rating"))


def ratings_stream_yearly(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Yearly title averages maintained from the stored rating lines read as a stream. Runs with the
    same ``root`` continue each other."""
    root = root or fresh_path(spark, "ratings-yearly")
    titles = rp.current_titles(read_table(spark, data_dir, MOVIE_CATALOG))
    maintain_yearly_title_rating(spark, data_dir, titles, f"{root}/result",
                                 f"{root}/checkpoint", pattern="rating_lines.parquet")
    return current_yearly_title_rating(spark, f"{root}/result")
