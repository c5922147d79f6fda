"""Exact duplicates: equal texts share a 128-bit hash, and their bytes prove that they are equal.

Documents are grouped by a hash of their text, so only 16 bytes of each are shuffled. A text whose
hash occurs once has no copy. The texts behind repeated hashes are compared byte for byte: each
task first reduces its copies of a text to one, so a text with a million copies travels once per
task. Should different texts ever share a hash, their group is split by the texts themselves.

Groups join back to documents as a stored table. A group that holds a large share of all documents
is then either broadcast or split by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .words import SPACE, text_or_empty


def single_spaced(text: Column) -> Column:
    """``text`` with every run of ASCII white space replaced by one space."""
    return F.regexp_replace(text, SPACE, " ")


def content_hash(text: Column) -> Column:
    """128 bits of a text's content, as 16 bytes."""
    return F.unhex(F.md5(text.cast("binary")))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     normalised: Callable[[Column], Column] = single_spaced,
                     hashed: Callable[[Column], Column] = content_hash,
                     with_text: bool = False) -> DataFrame:
    """``row, keep_id, group_size, kept``: a row per document, whose columns stand in ``row``.

    Texts are equal when identical after ``normalised``; null counts as the empty text. Of equal
    texts the smallest id is kept. Rows without an id come last and are kept only where no equal
    text has one. Of rows that repeat an id and its text, one is kept. An empty table gives an
    empty result. ``hashed`` may be any function of the text: a weak one costs time, not accuracy.

    ``row`` has no text unless ``with_text`` is set, which stores all texts once more.
    """
    read = docs.select(F.struct("*").alias("row"), normalised(text_or_empty(text)).alias("content")).select(
        "*", F.col(f"row.`{doc_id}`").alias("id"), hashed(F.col("content")).alias("hash"))
    if not with_text:
        read = read.withColumn("row", F.struct(*[F.col(f"row.`{c}`") for c in docs.columns if c != text]))
    # The place tells apart rows that are alike in everything else. Once stored, it can't change.
    place = F.monotonically_increasing_id().alias("place")
    keyed = stage(read.select("row", "id", "hash", F.lit(None).cast("string").alias("variant"), place), "hashed-documents")

    repeated = stage(keyed.groupBy("hash").count().where("count > 1").select(F.col("hash").alias("again")), "repeated-hashes")
    # Grouped by the text alone, the join's large partitions can still be split.
    compared = read.join(repeated, F.col("hash") == F.col("again"), "left_semi").select("content").distinct()
    clashes = stage(compared.groupBy(hashed(F.col("content")).alias("clash")).count().where("count > 1").select("clash"), "hash-clashes")
    if not clashes.isEmpty():
        variant = F.when(F.col("clash").isNotNull(), F.col("content")).alias("variant")
        keyed = stage(read.join(clashes, F.col("hash") == F.col("clash"), "left").select(
            "row", "id", "hash", variant, place), "hashed-documents")

    first = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "place"))
    groups = stage(keyed.groupBy("hash", "variant").agg(first.alias("first"), F.count("*").alias("size")).where("size > 1").select(
        F.col("hash").alias("of"), F.col("variant").alias("of_variant"), "first", "size"), "equal-texts")
    alone = F.col("of").isNull()
    return keyed.join(groups, (F.col("hash") == F.col("of")) & F.col("variant").eqNullSafe(F.col("of_variant")), "left").select(
        "row", F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("first.place") == F.col("place"))).alias("kept"))


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    return exact_duplicates(docs, doc_id, text, with_text=True).where("kept").select("row.*")
