"""Similarity digests of texts made from their most improbable byte windows.

Every window of 32 bytes has an entropy, and how often each entropy occurs in the whole corpus is
counted first. In a text, windows whose entropy is rare there stand out: a window becomes a feature
if it is the rarest of its surroundings often enough. Windows of little entropy, such as rulings,
say nothing about a text and never count. Features go into a Bloom filter, and a full filter is
followed by the next. Two digests are as alike as the bits that their filters share, less those
they would share by chance.

A short or monotonous text has hardly any such feature. Every digest therefore starts with one more
filter, a sample of the text's windows of 8 bytes. Two digests are compared by both kinds, and the
kind that finds more in common counts.

Texts are worked on many at a time, as one array with gaps between them, and a text's digest
doesn't depend on its neighbours.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW, AROUND, TIMES_RAREST = 32, 64, 16
FILTER_BYTES, FILTER_FEATURES, HASHES = 256, 160, 5
#: n * log2(n) in quarter bits; a window's sum over its byte counts falls as its entropy rises.
TERM = np.array([round(4 * n * np.log2(n)) if n else 0 for n in range(WINDOW + 1)], np.int32)
LEVELS = int(TERM[WINDOW]) + 1
#: Windows above this level have under two fifths of the possible entropy.
DULL = int(0.6 * TERM[WINDOW])
#: Bytes worked on at a time; a longer text is worked on alone.
PORTION = 1 << 18
#: Bytes of a window in the sample.
SHORT = 8
#: Rows worked on at a time.
SLICE = 256


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The level of the window that starts at each byte, by updating counts from one to the next."""
    ahead, behind = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for shift in range(1, WINDOW):
        same = (data[shift:] == data[:-shift]).view(np.uint8)
        ahead[:-shift] += same
        behind[shift:] += same
    step = np.diff(TERM, prepend=0).astype(np.int32)
    gains, losses = step[behind], step[ahead]
    return np.cumsum(np.concatenate([[gains[:WINDOW].sum()], gains[WINDOW:] - losses[:-WINDOW]]))


def _portions(texts: list[bytes]) -> Iterator[list[int]]:
    held, size = [], 0
    for i, text in enumerate(texts):
        if held and size + len(text) > PORTION:
            yield held
            held, size = [], 0
        held.append(i)
        size += len(text) + AROUND
    if held:
        yield held


def _laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts in one array with gaps, where each starts, and which windows lie in a text."""
    gap = bytes(AROUND)
    data = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = AROUND + np.cumsum(sizes + AROUND) - sizes - AROUND
    inside = np.zeros(len(data) + 1, np.int8)
    long = sizes >= WINDOW
    inside[starts[long]] += 1
    inside[starts[long] + sizes[long] - WINDOW + 1] -= 1
    return data, starts, np.cumsum(inside)[:len(data) - WINDOW + 1].astype(bool)


def count_levels(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many windows of all texts have each entropy level."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            texts = [(t or "").encode() for t in batch["text"].to_pylist()]
            for part in _portions(texts):
                data, _, inside = _laid_out([texts[i] for i in part])
                total += np.bincount(entropy_levels(data)[inside], minlength=LEVELS)
        yield pa.record_batch([pa.array(np.arange(LEVELS, dtype=np.int32)), pa.array(total)], names=["level", "windows"])

    rows = (docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "level int, windows bigint")
            .groupBy("level").agg(F.sum("windows").alias("windows")).collect())
    counts = np.zeros(LEVELS, np.int64)
    for row in rows:
        counts[row.level] = row.windows
    return counts


def rarity_ranks(counts: np.ndarray) -> np.ndarray:
    """Levels ranked from the rarest; dull ones last."""
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.lexsort((np.arange(LEVELS), counts, np.arange(LEVELS) > DULL))] = np.arange(LEVELS)
    return ranks


def _hashes(windows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of bytes (a multiple of 8 wide)."""
    found = np.full(len(windows), 0x9E3779B97F4A7C15, np.uint64)
    for word in np.ascontiguousarray(windows).view("<u8").T:
        found = (found ^ word) * np.uint64(0xFF51AFD7ED558CCD)
        found ^= found >> np.uint64(32)
    return found


def _filters(features: np.ndarray, link: np.ndarray, links: int) -> np.ndarray:
    """A row per Bloom filter; ``link`` names the filter that holds each feature."""
    chain = np.zeros((links, FILTER_BYTES * 8), np.uint8)
    for k in range(HASHES):
        chain[link, features >> np.uint64(11 * k) & np.uint64(2047)] = 1
    return np.packbits(chain, axis=1)


def _chain(features: np.ndarray) -> bytes:
    """The filters that hold the features in order, each as many as fit."""
    return _filters(features, np.arange(len(features)) // FILTER_FEATURES, -(-len(features) // FILTER_FEATURES)).tobytes()


def _smallest(hashes: np.ndarray) -> np.ndarray:
    """The distinct smallest hashes that fit in a filter; sorting is much faster than np.unique."""
    ordered = np.sort(hashes)
    return ordered[np.diff(ordered, prepend=~ordered[:1]) != 0][:FILTER_FEATURES]


def _samples(data: np.ndarray, starts: np.ndarray, sizes: list[int]) -> np.ndarray:
    """A filter for each text with its distinct 8-byte windows of smallest hash.

    Windows reach into the gaps around a text, so that even a single byte has some.
    """
    windows, found = np.empty(len(data) - SHORT + 1, np.uint64), []
    for shift in range(SHORT):
        windows[shift::SHORT] = data[shift:len(data) - (len(data) - shift) % SHORT].view("<u8")
    hashes = _hashes(windows[:, None].view(np.uint8))
    for start, size in zip(starts.tolist(), sizes, strict=True):
        own = hashes[start - SHORT + 1:start + size]
        small = own[own < np.uint64((1 << 64) // max(2, len(own) // (8 * FILTER_FEATURES)))]
        least = _smallest(small)
        if len(least) < FILTER_FEATURES:
            least = _smallest(own)
        found.append(least)
    # Small hashes have leading zeros in common; hashed again, they spread over the filter.
    spread = _hashes(np.concatenate(found)[:, None].view(np.uint8))
    return _filters(spread, np.repeat(np.arange(len(found)), [len(x) for x in found]), len(found))


def digests(texts: list[str | None], ranks: np.ndarray) -> list[str]:
    """The digest of each text in base 64; nothing for an empty one."""
    coded, found = [(t or "").encode() for t in texts], [b""] * len(texts)
    for part in _portions(coded):
        data, starts, inside = _laid_out([coded[i] for i in part])
        samples = _samples(data, starts, [len(coded[i]) for i in part])
        levels, places = entropy_levels(data), np.arange(len(inside))
        order = np.where(inside, ranks[levels], LEVELS) * len(data) + places
        rarest = order
        for shift in (1, 2, 4, 8, 16, 32):
            rarest = np.minimum(rarest[:-shift], rarest[shift:])
        times = np.bincount(rarest % len(data), minlength=len(inside))
        chosen = np.flatnonzero((times >= TIMES_RAREST) & inside & (levels <= DULL))
        features = _hashes(np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen])
        bounds = np.append(np.searchsorted(chosen, starts), len(chosen))
        for k, i in enumerate(part):
            if coded[i]:
                found[i] = samples[k].tobytes() + _chain(features[bounds[k]:bounds[k + 1]])
    return [base64.b64encode(x).decode() for x in found]


def to_digests(docs: DataFrame, columns: dict[str, str], ranks: np.ndarray,
               likenesses: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` with text columns replaced by their digests: ``{text column: digest column}``.

    ``likenesses`` adds columns that say how alike two of the digests are. Texts that occur more than once
    in a slice of rows, in whichever column, are worked on once. A null or empty text has the empty
    digest, repeated rows are treated alike, and an empty table gives an empty result.
    """
    shared, compared = docs.sparkSession.sparkContext.broadcast(ranks), likenesses or {}
    others = [c for c in docs.columns if c not in columns]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, rows.num_rows, SLICE):
                batch = rows.slice(at, SLICE)
                texts = [batch[name].to_pylist() for name in columns]
                distinct = list({t for column in texts for t in column})
                of = dict(zip(distinct, digests(distinct, shared.value), strict=True))
                found = {name: [of[t] for t in column] for name, column in zip(columns.values(), texts, strict=True)}
                alike = [pa.array(map(digest_likeness, found[a], found[b]), pa.float64()) for a, b in compared.values()]
                yield pa.record_batch([*(batch[c] for c in others), *(pa.array(c, pa.string()) for c in found.values()), *alike],
                                      names=[*others, *found, *compared])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others]
    kinds += [f"`{name}` string" for name in columns.values()] + [f"`{name}` double" for name in compared]
    return docs.mapInArrow(replace, ", ".join(kinds))


def _shares(a: np.ndarray, b: np.ndarray) -> float:
    """The mean, over the filters of ``a``, of the best match among those of ``b``."""
    bits_a, bits_b = np.bitwise_count(a).sum(1, np.int64), np.bitwise_count(b).sum(1, np.int64)
    best = np.empty(len(a))
    for i, own in enumerate(a):
        shared = np.bitwise_count(own & b).sum(1, np.int64)
        chance = bits_a[i] * bits_b / (8 * FILTER_BYTES)
        best[i] = np.max((shared - chance) / np.maximum(np.maximum(bits_a[i], bits_b) - chance, 1))
    return float((np.clip(best, 0, 1) * bits_a).sum() / bits_a.sum())


def digest_likeness(a: str | None, b: str | None) -> float:
    """From 0 to 1; 1 for equal digests, 0 if only one text is empty."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    a, b = (np.frombuffer(base64.b64decode(x), np.uint8).reshape(-1, FILTER_BYTES) for x in (a, b))
    kinds = [(a[:1], b[:1])] + [(a[1:], b[1:])] * (min(len(a), len(b)) > 1)
    return max((_shares(x, y) + _shares(y, x)) / 2 for x, y in kinds)
