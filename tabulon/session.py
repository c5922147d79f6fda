"""Session helpers: building a session and locating the shared work folder.

Jobs that cut lineage, keep streaming progress or publish tables need a folder every
executor can reach. On a cluster that folder is named by ``spark.checkpoint.dir``; the
library reads it from the session and never invents a machine-local one there. Only a
``local[...]`` session without the setting gets a fresh temporary folder, since there the
driver's disk is the cluster's disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def build_session(app_name: str = "tabulon", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    AQE stays on so joins switch to broadcast only when the runtime size of a side is
    under ``spark.sql.adaptive.autoBroadcastJoinThreshold``, skewed join partitions are
    split, and small shuffle partitions are coalesced. The session time zone is pinned to
    UTC for display; the jobs themselves convert epochs with zone-free arithmetic.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming state and published tables.

    Taken from ``spark.checkpoint.dir``. A local session without the setting gets one
    temporary folder per process, which is also registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors")
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="tabulon-")
    root = _LOCAL_ROOTS[key]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused path under the work root, for one run of one job."""
    return f"{work_root(spark)}/{kind}/{uuid.uuid4().hex}"


def stage(df: DataFrame, kind: str, *by: str) -> DataFrame:
    """Write ``df`` once under the shared folder, in a folder for each value of ``by``, and read it back.

    Used where a job reads an intermediate more than once: the uses then share one
    computation (Spark would otherwise repeat it, because each use prunes different
    columns), and a lost executor restarts from the written copy.
    """
    path = fresh_path(df.sparkSession, kind)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.parquet(path)
