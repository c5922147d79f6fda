"""Column expressions for turning delimited text fields into typed values.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation with no Python on the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters removed around a delimited field: space, tab and carriage return.
FIELD_BLANKS = " \t\r"

_WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
_DIGITS = r"\A[0-9]+\z"


def split_fields(line: Column | str, sep: str = "\t") -> Column:
    """All fields of a delimited line, trailing empty fields kept."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, _regex_literal(sep), -1)


def field_at(fields: Column, position: int) -> Column:
    """The field at a 1-based ``position``; null when the line has fewer fields."""
    return F.get(fields, position - 1)


def strip_blanks(col: Column, chars: str = FIELD_BLANKS) -> Column:
    """Remove the given characters from both ends of a string."""
    return F.trim(col, F.lit(chars))


def parse_whole_number(col: Column, data_type: T.DataType = T.IntegerType()) -> Column:
    """An optionally signed decimal whole number, or null.

    Text such as ``x``, ``3.5`` or a value that overflows ``data_type`` gives null instead
    of failing the job, unlike a plain cast under ANSI mode.
    """
    return F.when(col.rlike(_WHOLE_NUMBER), col.try_cast(data_type))


def is_digits(col: Column) -> Column:
    """True when the text is a non-empty string of decimal digits (no sign, no point)."""
    return F.coalesce(col.rlike(_DIGITS), F.lit(False))


def cast_columns(df, types: dict[str, T.DataType | str], strict: bool = False):
    """Convert columns in place to the given types.

    By default unconvertible values become null (``try_cast``); with ``strict=True`` a
    single bad value fails the job (ANSI ``cast``).
    """
    exprs = {}
    for name, data_type in types.items():
        col = F.col(name)
        exprs[name] = col.cast(data_type) if strict else col.try_cast(data_type)
    return df.withColumns(exprs)


def _regex_literal(sep: str) -> str:
    special = set(".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
