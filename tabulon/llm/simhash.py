"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

A document's 64-bit fingerprint has a bit set where more than half of its word shingles' hashes
have it. Documents whose fingerprints differ in few bits are linked, and links join documents
into groups.

Equal fingerprints collapse into one before anything is compared. The 64 bits are cut into one
more band than the allowed distance, so two near fingerprints agree on a whole band (pigeonhole)
and meet in that band's bucket. A bucket larger than a block is dealt into blocks, and every
pair of its blocks goes to a task of its own. Inside a task the fingerprints lie in vertical bit
planes: one machine word holds one bit of 64 fingerprints, carry-save counters add up the
differing bits for all of them at once, and a fingerprint is given up as soon as the whole block
is too far from it. A task returns a spanning forest of the links it finds, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .components import component_labels

SHINGLE = 3
MAX_BITS = 2
BLOCK = 4096
SEED = 42
#: Shingles hashed at a time, so that a very long text needs little memory besides itself.
PIECE = 1 << 18


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of one text as an unsigned integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    starts = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, starts, PIECE):
        end = min(starts, at + PIECE)
        grams = zip(*(words[at + k:end + k] for k in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams), "<u8", end - at)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > starts, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, fp``: a row per document, the fingerprint as a signed 64-bit integer."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], "<u8")
            yield pa.record_batch([batch["doc_id"], pa.array(found.view("<i8"))], names=["doc_id", "fp"])

    narrow = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return narrow.mapInArrow(each, "doc_id bigint, fp bigint")


def _planes(values: np.ndarray) -> np.ndarray:
    """(64, n / 64) words: bit j of 64 fingerprints side by side."""
    padded = np.zeros(-(-len(values) // 64) * 64, "<u8")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view("<u8")


def near_pairs(left: np.ndarray, right: np.ndarray, max_bits: int = MAX_BITS) -> Iterator[np.ndarray]:
    """Index pairs (i, j) with ``left[i]`` and ``right[j]`` at most ``max_bits`` apart, in portions.

    Each counter bit is a word per 64 fingerprints of ``right``; a carry out of the top bit
    marks a distance beyond the limit for good.
    """
    planes, levels = _planes(right), max(1, (max_bits + 1).bit_length())
    start = (1 << levels) - 1 - max_bits  # counting from here, the top carry means "too far"
    for at in range(0, len(left), 256):
        rows = np.arange(at, min(at + 256, len(left)))
        words = planes.shape[1]
        counts = [np.full((len(rows), words), ~np.uint64(0) if start >> k & 1 else np.uint64(0)) for k in range(levels)]
        far = np.zeros((len(rows), words), np.uint64)
        for bit in range(64):
            ones = np.where(left[rows] >> np.uint64(bit) & np.uint64(1), ~np.uint64(0), np.uint64(0))
            carry = planes[bit][None, :] ^ ones[:, None]
            for k in range(levels):
                counts[k], carry = counts[k] ^ carry, counts[k] & carry
            far |= carry
            if bit % 8 == 7:
                alive = ~(far == ~np.uint64(0)).all(1)
                if not alive.all():
                    rows, far, counts = rows[alive], far[alive], [c[alive] for c in counts]
                if not len(rows):
                    break
        if len(rows):
            near = np.unpackbits((~far).view(np.uint8), axis=1, bitorder="little")[:, :len(right)]
            i, j = np.nonzero(near)
            yield np.stack([rows[i], j], 1)


def _forest(values: np.ndarray, split: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near values; ``split`` > 0 compares the first so many with the rest."""
    root = np.arange(len(values))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    left, right, shift = (values[:split], values[split:], split) if split else (values, values, 0)
    kept = []
    for pairs in near_pairs(left, right, max_bits):
        for i, j in pairs.tolist():
            a, b = top(i), top(j + shift)
            if a != b:
                root[max(a, b)] = min(a, b)
                kept.append((i, j + shift))
    links = np.array(kept, np.int64).reshape(-1, 2)
    return values[links[:, 0]], values[links[:, 1]]


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links from rows sorted by bucket and cell; a cell may run on into the next batch."""
    def links(cell: np.ndarray) -> pa.RecordBatch:
        side = cell[:, 2]
        a, b = _forest(cell[:, 3].copy().view("<u8"), int((side == 0).sum()) if side[-1] else 0, max_bits)
        return pa.record_batch([pa.array(a.view("<i8")), pa.array(b.view("<i8"))], names=["a", "b"])

    rest = np.empty((0, 4), np.int64)
    for batch in batches:
        rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns], 1)])
        ends = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(1)) + 1
        bounds = np.concatenate([[0], ends])
        for k in np.flatnonzero(np.diff(bounds) > 1):
            yield links(rows[bounds[k]:bounds[k + 1]])
        rest = rows[bounds[-1]:]
    if len(rest) > 1:
        yield links(rest)


def links(values: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """``a, b``: links that connect all fingerprints of ``values`` (distinct ``fp``) at most
    ``max_bits`` apart. A bucket of n fingerprints gives fewer than n links per pair of blocks."""
    edges = [64 * k // (max_bits + 1) for k in range(max_bits + 2)]
    bands = F.array(*[
        F.xxhash64(F.lit(k), F.shiftrightunsigned("fp", lo).bitwiseAND((1 << hi - lo) - 1))
        for k, (lo, hi) in enumerate(zip(edges, edges[1:], strict=False))])
    dealt = values.select("fp", F.explode(bands).alias("bucket"))
    large = stage(dealt.groupBy("bucket").count().where(F.col("count") > block)
                  .select(F.col("bucket").alias("large"), F.ceil(F.col("count") / block).cast("int").alias("blocks")),
                  "large-buckets")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    cells = F.when(F.col("blocks").isNull(), F.array(F.struct(F.lit(0).alias("cell"), F.lit(0).alias("side")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
            (F.least(own, other) * F.col("blocks") + F.greatest(own, other)).alias("cell"),
            (own > other).cast("int").alias("side"))))
    rows = (dealt.join(large, F.col("bucket") == F.col("large"), "left")
            .select("bucket", "fp", F.inline(cells))
            .select("bucket", *[F.col(c).cast("bigint") for c in ("cell", "side", "fp")]))
    return (rows.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell", "side")
            .mapInArrow(lambda batches: _compare(batches, max_bits), "a bigint, b bigint"))


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle: int, max_bits: int) -> DataFrame:
    """``near_duplicates`` with ``first_fp``, the fingerprint of the group's first document."""
    prints = stage(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    values = stage(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    labels = component_labels(stage(links(values, max_bits), "fingerprint-links"))
    grouped = values.join(labels, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("label", "fp").alias("label"))
    firsts = grouped.groupBy("label").agg(
        F.min("first").alias("component_id"),
        F.min(F.when(F.col("first").isNotNull(), F.struct("first", "fp")))["fp"].alias("first_fp"))
    named = grouped.join(firsts, "label").select(F.col("fp").alias("value"), "component_id", "first_fp")
    return prints.join(named, F.col("fp") == F.col("value"), "left").drop("value")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fp, component_id``: a row per document, with the smallest id of its group.

    Null and empty texts share the fingerprint 0, which is linked like any other. Rows without
    an id get a fingerprint and count in their group; a group of only such rows has no id.
    """
    return _grouped(docs, doc_id, text, shingle, max_bits).drop("first_fp")


def first_of_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only the smallest id of each group of near duplicates.

    An id that occurs with different texts is judged text by text. Rows that repeat an id and its
    fingerprint count once. Rows without an id can't be told apart by a group's name and all stay.
    An empty table gives an empty result.
    """
    found = stage(_grouped(docs, doc_id, text, shingle, max_bits), "near-duplicates")
    first = (F.col("doc_id") == F.col("component_id")) & (F.col("fp") == F.col("first_fp"))
    ids = found.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.count("*").alias("n"), F.max(first).alias("stays"))
    later = stage(ids.where("NOT stays").select(F.col("doc_id").alias("later")), "later-duplicates")
    often = stage(ids.where("stays AND n > 1").select(F.col("doc_id").alias("often")), "repeated-ids")
    named = F.col(f"row.`{doc_id}`")
    left = docs.select(F.struct("*").alias("row")).join(later, named == F.col("later"), "left_anti")
    if often.isEmpty():
        return left.select("row.*")

    @F.pandas_udf("bigint")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], "<u8").view("<i8"))

    repeated = left.join(often, named == F.col("often"), "left_semi").select(
        "row", named.cast("bigint").alias("id"), signed(F.col(f"row.`{text}`").cast("string")).alias("print"))
    firsts = found.where(first).select(F.col("doc_id").alias("id"), F.col("fp").alias("print"))
    one_each = repeated.join(firsts, ["id", "print"], "left_semi").dropDuplicates(["id", "print"]).select("row")
    return left.join(often, named == F.col("often"), "left_anti").union(one_each).select("row.*")
