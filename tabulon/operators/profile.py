"""Table profiling: shape, schema report, summary statistics, conditional counts and shares.

Each profile is a single aggregation, so a table is scanned once however many figures are
asked for; the partial/final split of Spark's hash aggregate keeps the shuffle to one row
per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, alias: str = "rows") -> DataFrame:
    """One row: the number of rows, nulls and repeats included."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def table_shape(df: DataFrame, rows: str = "ROWS", columns: str = "COLUMNS") -> DataFrame:
    """One row: row count (BIGINT) and column count (INT)."""
    return df.agg(F.count(F.lit(1)).alias(rows),
                  F.lit(len(df.columns)).cast("int").alias(columns))


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: position (1-based), column_name, data_type and null_count.

    All null counts come from one aggregation; the schema literals are then paired with
    them by ``inline``, which runs on the single aggregated row.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}")
                      for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(i + 1).cast("int").alias("position"),
                 F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"n{i}").cast("bigint").alias("null_count"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(rows))


def summary_columns(col: str) -> list[Column]:
    """Minimum, Maximum, Mean, StandardDeviation (sample) and Range of one column."""
    c = F.col(col)
    return [
        F.min(c).alias("Minimum"),
        F.max(c).alias("Maximum"),
        F.avg(c).alias("Mean"),
        F.stddev_samp(c).alias("StandardDeviation"),
        (F.max(c).cast("bigint") - F.min(c).cast("bigint")).alias("Range"),
    ]


def summary_stats(df: DataFrame, col: str) -> DataFrame:
    """One row of summary statistics; nulls ignored, deviation null below two values.

    The range is computed in 64 bits so a span of 32-bit values cannot overflow.
    """
    return df.agg(*summary_columns(col))


def count_where(df: DataFrame, predicate: Column, alias: str = "matched") -> DataFrame:
    """One row: number of rows for which ``predicate`` is true."""
    return df.agg(F.count_if(predicate).alias(alias))


def percent_of_total_column(predicate: Column) -> Column:
    """100 x matching rows / all rows; null for an empty table."""
    return F.try_divide(F.count_if(predicate) * F.lit(100), F.count(F.lit(1))).cast("double")


def percent_within_column(predicate: Column, given: Column) -> Column:
    """100 x rows matching both / rows matching ``given``; null when none match ``given``."""
    return F.try_divide(F.count_if(predicate & given) * F.lit(100),
                        F.count_if(given)).cast("double")


def percent_of_total(df: DataFrame, predicate: Column, alias: str = "percent") -> DataFrame:
    """Share of all rows matching ``predicate``, in percent, from one scan."""
    return df.agg(percent_of_total_column(predicate).alias(alias))


def percent_within(df: DataFrame, predicate: Column, given: Column,
                   alias: str = "percent") -> DataFrame:
    """Share of the ``given`` subgroup matching ``predicate``, in percent, from one scan."""
    return df.agg(percent_within_column(predicate, given).alias(alias))


def category_distribution(df: DataFrame, col: str, alias: str = "count") -> DataFrame:
    """Rows per distinct value of ``col``; null is a value of its own."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(alias))


def group_average(df: DataFrame, key: str, value: str, alias: str | None = None) -> DataFrame:
    """Mean of ``value`` per ``key`` (nulls ignored)."""
    return group_average_multi(df, [key], value, alias)


def group_average_multi(df: DataFrame, keys: Sequence[Column | str], value: str,
                        alias: str | None = None) -> DataFrame:
    """Mean of ``value`` per composite key."""
    return df.groupBy(*keys).agg(F.avg(value).alias(alias or f"avg({value})"))


def labelled_average(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str,
                     label: str, value: str, alias: str) -> DataFrame:
    """Mean of ``value`` per code, shown by the code's label.

    Aggregates before joining: the join then sees one row per code, and two codes that
    share a label stay two rows.
    """
    from .relational import attach_labels

    means = df.groupBy(key).agg(F.avg(value).alias(alias))
    return attach_labels(means, lookup, key, lookup_key).select(label, alias)
