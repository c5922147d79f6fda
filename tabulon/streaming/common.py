"""Shared pieces of the streaming jobs: sources, exactly-once sinks and run control.

Two sink shapes are used, and neither deletes or rewrites earlier output:

* **append outputs** use Spark's Parquet file sink. Its metadata log records which files
  each micro-batch committed, so a retried batch never shows twice to readers.
* **maintained aggregates** run in update mode. Each micro-batch appends its changed
  rows, tagged with the batch id, and the current result is the newest row per key. A
  retried batch appends identical rows under the same batch id, so the newest-row rule
  still yields one row per key.

Progress and operator state live in the checkpoint folder, so a restarted job resumes
where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from ..sources.sinks import qualified

BATCH_COLUMN = "_batch_id"


def table_stream(spark: SparkSession, directory: str, pattern: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``directory`` whose names match ``pattern``;
    files added later are picked up by later batches.

    A pattern without wildcards names one stored table, which may be a single file or a
    folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if "*" in pattern:
        reader = reader.option("pathGlobFilter", pattern)
    else:
        # As a glob, the path stands for itself and for what lies in a folder of that name.
        directory = f"{directory.rstrip('/')}/{pattern[:-1]}[{pattern[-1]}]"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(directory)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process everything available, then stop; raises the stream's error if it failed.

    Identities seen so far may outgrow memory, so state is kept in RocksDB unless the session names
    another store. A stream takes its settings when it starts.
    """
    unset = not spark.conf.get(STATE_STORE, "")
    if unset:
        spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        if unset:
            spark.conf.unset(STATE_STORE)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_files(stream: DataFrame, path: str, checkpoint: str,
                 partition_by: Sequence[str] = ()) -> None:
    """Append the stream's rows to Parquet files at ``path`` (exactly once), processing
    everything available and then stopping."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_available(stream.sparkSession, writer)


def append_tables(records: DataFrame, root: str, tables: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
    """Append the rows of one stream to several catalog tables, each row exactly once.

    The stream is worked on once and stored under ``root``. Every table then follows that stored
    stream with a checkpoint of its own, taking the rows and columns that its function selects. Wherever a
    run breaks off, the next one with the same ``root`` goes on from there. The tables are external ones
    that read only what the streams have committed.
    """
    spark = records.sparkSession
    append_files(records, f"{root}/records", f"{root}/checkpoints/records")
    for name, select in tables.items():
        # Blank columns for rows of the other tables cost next to nothing in Parquet.
        stored = spark.readStream.schema(records.schema).parquet(f"{root}/records")
        append_files(select(stored), f"{root}/{name}", f"{root}/checkpoints/{name}")
        spark.sql(f"DROP TABLE IF EXISTS {qualified(name)}")
        spark.sql(f"CREATE TABLE {qualified(name)} USING parquet LOCATION '{root}/{name}'")


def maintain_aggregate(aggregated: DataFrame, path: str, checkpoint: str, mode: str = "update",
                       result: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Keep the changed rows of a streaming aggregation at ``path``, tagged by batch; in ``complete``
    mode every batch leaves the full result there. ``result`` makes the stored rows from those of a batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        result(batch).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")) \
            .write.mode("append").parquet(path)

    run_available(aggregated.sparkSession, aggregated.writeStream.outputMode(mode).foreachBatch(write)
                  .option("checkpointLocation", checkpoint))


def current_aggregate(spark: SparkSession, path: str, keys: Sequence[str],
                      schema: T.StructType, complete: bool = False) -> DataFrame:
    """The newest row per key of a maintained aggregation (empty before any batch). With ``complete``,
    every batch left the full result, so only the newest one counts."""
    stored = read_files(spark, path, T.StructType(
        list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())]))
    if complete:
        stored = stored.where(F.col(BATCH_COLUMN) == stored.agg(F.max(BATCH_COLUMN)).scalar())
    values = [c for c in schema.names if c not in keys]
    newest = F.max_by(F.struct(*values), BATCH_COLUMN)
    return (stored.groupBy(*keys).agg(newest.alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
            .select(*schema.names))


def read_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written under ``path`` (empty when nothing has been written yet)."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException:
        return spark.createDataFrame([], schema)
