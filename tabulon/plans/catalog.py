"""Movie catalog maintenance: a current-record dimension and a versioned history.

Catalog records arrive in batches, possibly out of order and possibly repeated. Both
tables are maintained by merge functions that can be applied batch after batch:

* ``merge_current`` keeps, per movie_id, the record with the greatest ``updated_at``;
  an older record never replaces a newer one, and re-applying a batch changes nothing.
* ``merge_history`` keeps every distinct version with its validity interval, closing a
  version when a newer one arrives. Only movies named in the batch are recomputed.

Stored Parquet tables cannot be updated in place, so a merge writes the new state to a
fresh version folder and then points the catalog table at it; readers of the previous
version are unaffected until the switch.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.temporal import with_intervals
from ..session import fresh_path
from ..sources.sinks import qualified
from ..sources.tables import MOVIE_CATALOG, read_table

CATALOG_COLUMNS = ["movie_id", "title", "release_date", "video_release_date", "url",
                   "genres", "updated_at"]
HISTORY_COLUMNS = ["movie_id", "title", "genres", "valid_from", "valid_to", "is_current"]

MOVIE_DIMENSION_TABLE = "movie_dim"
MOVIE_HISTORY_TABLE = "movie_history"


def newest_per_movie(records: DataFrame) -> DataFrame:
    """The record with the greatest updated_at per movie_id (ties are identical copies)."""
    rest = [c for c in CATALOG_COLUMNS if c != "movie_id"]
    newest = F.max_by(F.struct(*rest), "updated_at")
    return (records.groupBy("movie_id").agg(newest.alias("_r"))
            .select("movie_id", *[F.col(f"_r.{c}").alias(c) for c in rest]))


def _table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(qualified(name))


def _swap_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to a fresh version folder and point table ``name`` at it."""
    location = fresh_path(spark, f"versions/{name}")
    df.write.parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {qualified(name)}")
    spark.sql(f"CREATE TABLE {qualified(name)} USING parquet LOCATION '{location}'")
    return spark.table(qualified(name))


def merge_current(spark: SparkSession, batch: DataFrame,
                  table: str = MOVIE_DIMENSION_TABLE) -> DataFrame:
    """Merge catalog records into the current-record dimension ``table``; return it."""
    batch = batch.select(*CATALOG_COLUMNS)
    if _table_exists(spark, table):
        combined = spark.table(qualified(table)).select(*CATALOG_COLUMNS).unionByName(batch)
    else:
        combined = batch
    return _swap_table(spark, table, newest_per_movie(combined))


def versions_with_intervals(versions: DataFrame) -> DataFrame:
    """Distinct (movie_id, updated_at) versions with valid_from / valid_to / is_current.

    The window runs per movie over its versions only, which are few per record.
    """
    distinct = versions.groupBy("movie_id", "valid_from").agg(
        F.first("title").alias("title"), F.first("genres").alias("genres"))
    return (with_intervals(distinct, "movie_id", "valid_from")
            .withColumn("is_current", F.col("valid_to").isNull())
            .select(*HISTORY_COLUMNS))


def merge_history(spark: SparkSession, batch: DataFrame,
                  table: str = MOVIE_HISTORY_TABLE) -> DataFrame:
    """Add a batch of catalog records to the version history ``table``; return it."""
    new_versions = batch.select("movie_id", "title", "genres",
                                F.col("updated_at").alias("valid_from"))
    if not _table_exists(spark, table):
        return _swap_table(spark, table, versions_with_intervals(new_versions))
    history = spark.table(qualified(table))
    touched = new_versions.select("movie_id").distinct()
    untouched = history.join(touched, "movie_id", "left_anti")
    affected = (history.join(touched, "movie_id", "left_semi")
                .select("movie_id", "title", "genres", "valid_from")
                .unionByName(new_versions))
    merged = untouched.unionByName(versions_with_intervals(affected))
    return _swap_table(spark, table, merged)


def table_for(kind: str, data_dir: str) -> str:
    """The table that keeps the state of one data folder's catalog from run to run."""
    return f"{kind}_{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of every movie, after merging the catalog into the folder's
    dimension table. Later runs continue that table."""
    return merge_current(spark, read_table(spark, data_dir, MOVIE_CATALOG),
                         table_for(MOVIE_DIMENSION_TABLE, data_dir))


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct catalog version with its validity interval, after merging the catalog
    into the folder's history table. Later runs continue that table."""
    return merge_history(spark, read_table(spark, data_dir, MOVIE_CATALOG),
                         table_for(MOVIE_HISTORY_TABLE, data_dir))
