"""Fill-in-the-middle training texts: a document's middle moved behind its two ends.

A model that reads a prefix and a suffix first learns to write what belongs between them. Texts are
cut between tokens, a token being a word with the white space before it. One full match of a
repeated group finds all tokens of a text: the expression library keeps where every repetition
ended, which gives the number of tokens and the place of both cuts at once. Everything else is
built-in expressions, so no text comes back from Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import text_or_empty

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Possessive, as a token never has to give back what it took.
TOKENS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")
#: A place where a token ends for certain, and from how many characters on to look for the next one. A
#: match keeps all its repetitions, so a text of millions of tokens is matched in parts.
BREAK, PART = regex.compile(r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), 1 << 20
CUTS = T.StructType([T.StructField(c, T.LongType()) for c in ("n", "prefix_end", "middle_end")])


def token_ends(text: str) -> list[int]:
    """Where each token of the text ends."""
    ends, start = [], 0
    while len(text) - start > PART and (found := BREAK.search(text, start + PART)):
        ends += TOKENS.fullmatch(text, start, found.start()).ends(1)
        start = found.start()
    return ends + TOKENS.fullmatch(text, start).ends(1)


def cut_places(text: str, first: int, second: int) -> tuple[int, int, int]:
    """The number n of tokens, and where the smaller and the larger cut lie, given in tokens modulo n + 1."""
    ends = token_ends(text)
    cuts = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
    return len(ends), *(ends[cut - 1] if cut else 0 for cut in cuts)


@F.arrow_udf(CUTS)
def _cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for columns in batches:
        found = [cut_places(*(value.as_py() for value in row)) for row in zip(*columns, strict=True)]
        yield pa.StructArray.from_arrays([pa.array([r[k] for r in found], pa.int64()) for k in range(3)], names=CUTS.names)


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers that depend on the id and the seed alone. A null id has some too."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("bigint") for k in range(4)]


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 50,
                   suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """``row, n, form, prefix_chars, middle_chars, output``: a row per document, its columns in ``row``.

    About ``percent`` of the documents are rearranged, and ``suffix_first`` percent of these start with
    the suffix (form ``spm``), the others with the prefix (``psm``). All other documents keep their
    text (``plain``), as do empty ones, null ones (empty then) and those that hold one of the marks.
    Lengths count code points and are null for plain texts. Equal rows give equal results, and an
    empty table an empty one.
    """
    h1, h2, h3, h4 = draws(F.col(f"row.`{doc_id}`"), seed)
    read = docs.select(F.struct("*").alias("row"), text_or_empty(text).alias("content"))
    cut = read.select("row", "content", _cuts("content", h1, h2).alias("cuts"))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("content", F.lit(mark))
    plain = (F.col("content") == "") | marked | (h3 % 100 >= percent)
    form = F.when(plain, "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")
    prefix, end = F.col("cuts.prefix_end").cast("int"), F.col("cuts.middle_end").cast("int")
    first, last = F.substring("content", F.lit(1), prefix), F.substring("content", end + 1, F.length("content"))
    middle = F.substring("content", prefix + 1, end - prefix)
    output = (F.when(F.col("form") == "plain", F.col("content"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), first, F.lit(SUFFIX), last, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), last, F.lit(PREFIX), first, F.lit(MIDDLE), middle)))
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "row", F.col("cuts.n").alias("n"), "form", F.when(moved, F.col("cuts.prefix_end")).alias("prefix_chars"),
        F.when(moved, F.col("cuts.middle_end") - F.col("cuts.prefix_end")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The original text of an ``output``, from it and its form alone."""
    parts = F.split(output, "<[PSM]>")
    start, end = F.when(form == "psm", 1).otherwise(2), F.when(form == "psm", 2).otherwise(1)
    return F.when(form == "plain", output).otherwise(F.concat(F.get(parts, start), F.get(parts, F.lit(3)), F.get(parts, end)))
