"""Readers for the workload's stored tables.

Every table is Parquet, so filters and column selections made later reach the scan
(``PushedFilters`` / ``ReadSchema`` in the plan) without anything done here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COVER_PLOTS = "cover_plots"
COVER_TYPES = "cover_types"
MOVIE_CATALOG = "movie_catalog"
RATING_LINES = "rating_lines"
BROKER_MESSAGES = "broker_messages"

# Column names of the plot survey, in table order.
PLOT_COLUMNS = [
    "plot_id", "elevation", "aspect", "slope", "horiz_dist_hydrology",
    "vert_dist_hydrology", "horiz_dist_roadways", "hillshade_9am", "hillshade_noon",
    "hillshade_3pm", "horiz_dist_fire_points", "wilderness_area", "soil_type", "cover_type",
]

# The ten numeric terrain features, elevation through horiz_dist_fire_points.
TERRAIN_FEATURES = [
    "elevation", "aspect", "slope", "horiz_dist_hydrology", "vert_dist_hydrology",
    "horiz_dist_roadways", "hillshade_9am", "hillshade_noon", "hillshade_3pm",
    "horiz_dist_fire_points",
]

PLOTS_SCHEMA = T.StructType(
    [T.StructField("plot_id", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c in PLOT_COLUMNS[1:11]]
    + [T.StructField("wilderness_area", T.StringType()),
       T.StructField("soil_type", T.StringType()),
       T.StructField("cover_type", T.IntegerType())]
)

RATING_LINES_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

BROKER_MESSAGES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("broker_ts", T.TimestampType()),
])


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of the workload from ``data_dir``."""
    return spark.read.parquet(table_location(data_dir, name))
