"""Readers for delivered delimited text and for small literal tables.

The text readers wrap Spark's CSV source. Inference (``scan_csv_inferred``) costs an extra
pass over the input, so production loads should pass a declared schema
(``scan_declared``); the inferring reader exists for exploratory profiling.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated files with a header line; column types inferred from the data."""
    return spark.read.csv(path, header=True, inferSchema=True)


def scan_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated files with a header line; every column stays a string."""
    return spark.read.csv(path, header=True)


def scan_headerless(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Delimited files without a header; positional string columns ``_c0``, ``_c1`` ..."""
    return spark.read.csv(path, sep=sep, header=False)


def scan_positions(spark: SparkSession, path: str, sep: str,
                   positions: Sequence[int]) -> DataFrame:
    """Delimited files without a header, keeping only the fields at ``positions`` (0-based).

    Spark's CSV parser prunes the unneeded fields, so only the kept ones are converted.
    """
    raw = spark.read.csv(path, sep=sep, header=False)
    return raw.select(*[f"_c{p}" for p in positions])


def scan_declared(spark: SparkSession, path: str, schema: T.StructType,
                  sep: str = ",", header: bool = False, mode: str = "PERMISSIVE") -> DataFrame:
    """Delimited files read with a declared schema: no inference pass.

    The CSV reader marks every field nullable. In ``PERMISSIVE`` mode unparseable fields
    become null; ``FAILFAST`` makes the read fail on the first malformed record.
    """
    return spark.read.schema(schema).csv(path, sep=sep, header=header, mode=mode)


def inline_table(spark: SparkSession, rows: Iterable[Sequence],
                 schema: T.StructType | Sequence[str]) -> DataFrame:
    """Literal rows as a table, from a typed schema or a list of column names.

    Meant for small, fixed lookup tables (for example names of rating values); the rows
    travel inside the plan, so they must stay small.
    """
    return spark.createDataFrame(list(rows), schema)
