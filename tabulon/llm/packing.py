"""Packing of documents into training sequences of a fixed length, with as few as possible.

Documents longer than a sequence are cut into full pieces and a shorter last one; no other is
cut. Pieces are dealt evenly into groups that a task packs on its own. A group starts with best
fit, longest piece first. Then a local search works on the sequences that aren't full: it takes
the emptiest that still has a step to take and moves its pieces into the others, exchanges one of
its pieces for a shorter one, or two for one. Each step raises the sum of squared fills, so it ends, and each sequence that
runs empty is saved.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .tokens import KNOWN, binary, encoder, share_definition

CAPACITY = 4096
#: Documents cut at a time.
SLICE = 512
#: Pieces packed by one task; fewer if they carry their ids, which take up to 4 bytes * capacity.
GROUP, GROUP_WITH_IDS = 50_000, 5_000
#: The local search ends after so many sequences in a row that it can't empty.
PATIENCE = 40
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of indices: each piece, longest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        by_room[room - need].append(b)
        rooms |= 1 << room - need
    return bins


def local_search(lengths: np.ndarray, bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Empty bins by moves and exchanges between those that aren't full."""
    fill = np.array([int(lengths[b].sum()) for b in bins], np.int64)
    least = math.ceil(int(lengths.sum()) / capacity)
    where = np.empty(len(lengths), np.int64)
    for b, items in enumerate(bins):
        where[items] = b
    live = [set(items) for items in bins]
    stuck = np.zeros(len(bins), bool)
    alive, tries = len(bins), PATIENCE
    while alive > least and tries:
        open_bins = np.flatnonzero((fill > 0) & (fill < capacity) & ~stuck)
        if len(open_bins) < 2:
            break
        source = int(open_bins[np.argmin(fill[open_bins])])
        moved, steps = True, 0
        while moved and live[source]:
            moved = False
            room = np.where((fill > 0) & (fill < capacity), capacity - fill, 0)
            room[source] = 0
            own = sorted(live[source], key=lambda i: -lengths[i])
            kinds = list({int(lengths[i]): i for i in own}.values())
            pairs = {(int(lengths[i]), int(lengths[j])): (i, j) for i, j in combinations(own[:2 * PATIENCE], 2)}
            others = np.flatnonzero(room[where] > 0)
            # Each step must leave the other bin fuller than this one was; that raises the squares.
            for given in [*((i,) for i in kinds), *pairs.values()]:
                size = int(lengths[list(given)].sum())
                fits = (room >= size) & (fill + size > fill[source])
                if fits.any():
                    target, back = int(np.argmin(np.where(fits, room, capacity + 1))), None
                else:
                    gain, held = size - lengths[others], where[others]
                    gain[(gain <= 0) | (gain > room[held]) | (fill[held] + gain <= fill[source])] = 0
                    if not len(gain) or not gain.max():
                        continue
                    back = int(others[np.argmax(gain)])
                    target = int(where[back])
                    size -= int(lengths[back])
                for i in given:
                    live[source].remove(i)
                    live[target].add(i)
                    where[i] = target
                if back is not None:
                    live[target].remove(back)
                    live[source].add(back)
                    where[back] = source
                fill[source] -= size
                fill[target] += size
                moved, steps = True, steps + 1
                break
        if steps:
            stuck[:] = False  # sequences that had no exchange may have one now
        if live[source]:
            stuck[source] = True
            tries -= 1
        else:
            alive, tries = alive - 1, PATIENCE
    return [sorted(items) for items in live if items]


def cut_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY,
               doc_id: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """A row per piece: its document, number, first id's position, length, checksum, and with
    ``keep_ids`` the ids as little-endian 32-bit integers. A null text is one end id."""
    definition = share_definition(docs, tokenizer_path)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ids that are carried along take memory, which the encoder's known words then leave free.
        words = encoder(definition.value, KNOWN // 4 if keep_ids else KNOWN)
        for batch in (b.slice(at, SLICE) for b in batches for at in range(0, b.num_rows, SLICE)):
            rows, held = [], []
            for name, ids in zip(batch["doc_id"].to_pylist(), words.encode(batch["text"].to_pylist()), strict=True):
                ids = np.append(ids, words.dtype.type(end_id)).astype("<u4")
                for k, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((name, k, start, len(part), zlib.crc32(part)))
                    if keep_ids:
                        held.append(part.tobytes())
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, kinds, strict=True)]
            yield pa.record_batch(columns + [binary(held)] * keep_ids,
                                  names=["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids)

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text")) \
        .mapInArrow(pieces, PIECES + ", ids binary" * keep_ids)


def pack(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """``pieces`` (stored, with a ``length`` of 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Sequences are filled without gaps. Each group may leave one sequence partly filled, which a
    large ``group`` makes negligible.
    """
    groups = max(1, math.ceil(pieces.count() / group))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(frames, ignore_index=True) if (frames := list(frames)) else None
        if rows is None or not len(rows):
            return
        lengths = rows["length"].to_numpy()
        bins = local_search(lengths, best_fit(lengths, capacity), capacity)
        order = np.concatenate(bins)
        out = rows.iloc[order]
        ends = np.cumsum(lengths[order])
        sizes = [len(b) for b in bins]
        starts = np.cumsum([0, *sizes[:-1]])
        first = np.repeat((ends - lengths[order])[starts], sizes)
        yield out.assign(sequence_id=(TaskContext.get().partitionId() << 32) + np.repeat(np.arange(len(bins)), sizes),
                         offset=ends - lengths[order] - first)

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return pieces.repartition(groups).mapInPandas(place, f"{kinds}, sequence_id bigint, offset bigint")


def packed_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY,
                     doc_id: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a sequence."""
    pieces = cut_pieces(docs, tokenizer_path, end_id, capacity, doc_id, text, keep_ids)
    return pack(stage(pieces, "token-pieces"), capacity, GROUP_WITH_IDS if keep_ids else GROUP)
