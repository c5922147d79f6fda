"""JSON message parsing and array element counting.

Messages are parsed by ``from_json`` with a declared schema, inside the JVM. Parsing is
permissive per field: a member of the wrong JSON type becomes null while the other members
are kept, and a message that is not a JSON object at all is flagged as corrupt.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of one broker message value.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("user", T.LongType()),
    T.StructField("ips", T.ArrayType(T.StringType())),
    T.StructField("ts", T.LongType()),
])


def is_corrupt_json_object(col: Column | str) -> Column:
    """True when the text is null or not a well-formed JSON object.

    Spark's JSON functions ignore text behind the object and accept single quotes. So the
    text must also be the only element of an array, and hold no quote outside its strings.
    """
    c = F.col(col) if isinstance(col, str) else col
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    outside = F.regexp_replace(c, r'"(?:[^"\\]|\\.)*+"', "")
    return ~F.coalesce(F.json_object_keys(c).isNotNull() & alone & ~outside.contains("'"), F.lit(False))


def parse_object(col: Column | str, schema: T.StructType = MESSAGE_SCHEMA) -> Column:
    """The text parsed by ``schema``; null members if it isn't a well-formed JSON object."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(F.when(~is_corrupt_json_object(c), c), schema)


def json_element_counts(df: DataFrame, col: str, field: str = "ips",
                        alias: str = "ip") -> DataFrame:
    """Occurrences of every element of a JSON array member, over all messages.

    Messages that are malformed, or whose member is missing, null or not an array, add
    nothing. Only the one member is parsed (the schema is narrowed to it). Hot elements
    are absorbed by the partial aggregation before the shuffle.
    """
    schema = T.StructType([T.StructField(field, T.ArrayType(T.StringType()))])
    elements = df.select(F.explode(parse_object(col, schema)[field]).alias(alias))
    return elements.groupBy(alias).agg(F.count(F.lit(1)).alias("count"))


_DECODER = json.JSONDecoder(strict=False)
_BLANKS = re.compile(r"[ \t\n\r]*")


def _elements(text: str) -> Iterator[tuple[str | None, object, str]]:
    """Name (in an object), value and text as written of each element of a well-formed array or object."""
    skip = lambda at: _BLANKS.match(text, at).end()
    start = skip(0)
    at = skip(start + 1)
    while text[at] not in "]}":
        name = None
        if text[start] == "{":
            name, at = _DECODER.raw_decode(text, at)
            at = skip(skip(at) + 1)
        value, end = _DECODER.raw_decode(text, at)
        yield name, value, text[at:end]
        at = skip(end)
        at = skip(at + 1) if text[at] == "," else at


def last_members(text: str) -> tuple[int | None, list[str | None] | None, int | None]:
    """``user``, ``ips`` and ``ts`` of a well-formed JSON object. The last member of a name counts, and
    elements that aren't strings keep their text as written."""
    last = {name: (value, written) for name, value, written in _elements(text)}

    def whole(name: str) -> int | None:
        value = last.get(name, (None,))[0]
        return value if type(value) is int and -1 << 63 <= value < 1 << 63 else None

    ips, written = last.get("ips", (None, ""))
    if not isinstance(ips, list):
        return whole("user"), None, whole("ts")
    # Half a surrogate pair can't be stored, so it becomes a question mark.
    found = [(v if isinstance(v, str) else raw).encode("utf-8", "replace").decode() if v is not None else None
             for _, v, raw in _elements(written)]
    return whole("user"), found, whole("ts")


@F.arrow_udf(MESSAGE_SCHEMA)
def _last_members(texts: pa.Array) -> pa.Array:
    rows = [last_members(t) if t is not None else (None, None, None) for t in texts.to_pylist()]
    kinds = (pa.int64(), pa.list_(pa.string()), pa.int64())
    return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                      names=MESSAGE_SCHEMA.names)


def with_typed_members(records: DataFrame, value: str = "value") -> DataFrame:
    """``records`` with ``corrupt`` and the ``user``, ``ips`` and ``ts`` of the JSON object in ``value``.

    Spark's own parser reads nearly all messages. It would keep the first of two members if the last has
    another type, and write numbers and nested elements its own way. Such messages are told apart first,
    and only they are read in Python.
    """
    corrupt = records.select("*", is_corrupt_json_object(value).alias("corrupt"))
    text = F.when(~F.col("corrupt"), F.col(value))
    names = F.json_object_keys(text)
    kind = F.schema_of_variant(F.from_json(text, "ips variant")["ips"])
    parsed = corrupt.select("*", F.from_json(text, MESSAGE_SCHEMA).alias("_m"),
                            (F.size(F.array_distinct(names)) < F.size(names)).alias("_repeated"), kind.alias("_kind"))
    plain = F.coalesce(F.col("_kind").isin("ARRAY<STRING>", "ARRAY<VOID>"), F.lit(False))
    odd = ~F.col("corrupt") & (F.col("_repeated") | F.col("_m.ips").isNotNull() & ~plain)
    marked = parsed.select(*records.columns, "corrupt", "_m", odd.alias("_odd"))
    read = marked.select("*", _last_members(F.when(F.col("_odd"), F.col(value))).alias("_o"))
    return read.select(*records.columns, "corrupt", *[
        F.when(F.col("_odd"), F.col(f"_o.{c}")).otherwise(F.col(f"_m.{c}")).alias(c) for c in MESSAGE_SCHEMA.names])
