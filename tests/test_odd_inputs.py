"""Inputs that once slipped through: stray text around JSON, line breaks behind numbers, huge
times, tables stored as folders, failed overwrites and empty tables. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from tabulon.functions.fields import is_digits, parse_whole_number
from tabulon.operators.messages import is_corrupt_json_object
from tabulon.plans import messages, plots
from tabulon.session import fresh_path
from tabulon.sources.sinks import publish_table


def test_numbers_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("10",), ("10\n",), ("10\r",), ("\n10",), ("",)], "x string")
    got = rows.select(is_digits(F.col("x")), parse_whole_number(F.col("x"))).collect()
    assert [tuple(r) for r in got] == [(True, 10)] + [(False, None)] * 4


def test_only_a_single_strict_object_is_well_formed(spark):
    texts = {'{"a": 1}': False, ' {"a": "it\'s", "b": "\\"\'"} ': False, '{"a": 1, "a": 2}': False, "{}": False,
             '{"a": 1} trailing': True, "{'a': 1}": True, '{"a": 1}, {"b": 2}': True, '{"a": 1': True, "[1]": True, "": True,
             None: True}
    rows = spark.createDataFrame([(t,) for t in texts], "x string").select("x", is_corrupt_json_object("x").alias("bad"))
    assert {r.x: r.bad for r in rows.collect()} == texts


MESSAGES = "topic string, topic_partition int, msg_offset bigint, msg_key string, value string, broker_ts timestamp"


def test_failed_overwrite_keeps_the_table(spark):
    publish_table(spark.range(3), "kept_rows")
    with pytest.raises(Exception):
        publish_table(spark.range(3).select(F.raise_error(F.lit("made up")).alias("id")), "kept_rows")
    assert spark.table("spark_catalog.default.kept_rows").count() == 3


def test_empty_survey_has_its_fixed_rows(spark, sf0001):
    folder = fresh_path(spark, "empty-survey")
    for table in ("cover_plots", "cover_types"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    assert [(r.level, r.plots) for r in plots.elevation_by_area_cover(spark, folder).collect()] == [("total", 0)]
    assert {r.attribute: (r.groups, r.eta_squared) for r in plots.cover_area_association(spark, folder).collect()} == dict.fromkeys(
        ["wilderness_area", "soil_type", "cover_type"], (0, None))
