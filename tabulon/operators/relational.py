"""Projections, predicates, joins and sorts.

Thin, named compositions of DataFrame calls. They exist so a job reads as a sequence of
intentions and so their edge-case behaviour (renames of missing columns, join keys of
different types, null ordering) is decided in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.fields import parse_whole_number, strip_blanks


def project(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Keep the given columns or expressions in order; duplicate rows survive."""
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; an unknown source name is an error rather than a silent no-op."""
    missing = [name for name in mapping if name not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Append computed columns, or replace existing ones in place."""
    return df.withColumns(dict(exprs))


def filter_at_least(df: DataFrame, col: str, bound: float) -> DataFrame:
    """Rows whose ``col`` is at least ``bound`` (inclusive); nulls never match."""
    return df.where(F.col(col) >= F.lit(bound))


def filter_any_of(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose ``col`` equals one of ``values``."""
    return df.where(F.col(col).isin(list(values)))


def filter_all(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows for which every predicate is true (unknown counts as false)."""
    combined = predicates[0]
    for p in predicates[1:]:
        combined = combined & p
    return df.where(combined)


def join_using(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner equi-join by column name; each key appears once, first.

    Null and unmatched keys drop out; repeated keys multiply rows. The physical strategy
    is left to the planner: with adaptive execution a side is broadcast only once its
    measured size is under the broadcast threshold, and skewed key partitions are split.
    """
    return left.join(right, on=on, how="inner")


def whole_number_key(col: Column | str, data_type) -> Column:
    """A text key read as a whole number after trimming blanks; anything else is null."""
    c = F.col(col) if isinstance(col, str) else col
    return parse_whole_number(strip_blanks(c.cast("string"), " \t\r"), data_type)


def attach_labels(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str) -> DataFrame:
    """Inner join to a label table whose key is text and named differently.

    The lookup key is read as a whole number of the fact key's type; keys that are not
    whole numbers match nothing instead of failing the query.
    """
    key_type = df.schema[key].dataType
    typed = lookup.withColumn(lookup_key, whole_number_key(lookup_key, key_type))
    typed = typed.withColumnRenamed(lookup_key, key)
    return df.join(typed, on=key, how="inner")


def sort_ascending(df: DataFrame, *cols: str) -> DataFrame:
    """Global ascending sort, nulls first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def sort_descending(df: DataFrame, *cols: str) -> DataFrame:
    """Global sort, descending on every key, nulls last."""
    return df.orderBy(*[F.col(c).desc_nulls_last() for c in cols])


def first_rows(df: DataFrame, n: int = 20, order_by: Sequence[Column | str] = ()) -> DataFrame:
    """The first ``n`` rows; after ordering keys this is a top-k (planned as
    ``TakeOrderedAndProject``: each task keeps its own best ``n``, no full sort)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
