"""Sets of items that many baskets hold together, and the rules that follow from them.

Baskets are dealt into chunks. A chunk is a matrix of baskets by items, and products of its columns count
all pairs or triples at once, so a basket with hundreds of items is never spelled out into its
combinations. A set can only be frequent if all smaller sets in it are: items that few baskets hold
are left out before pairs are counted, and triples with a rare pair never leave a task.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage

# Functions of this module run inside Python workers; ship them by value so the workers
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Baskets in a chunk.
CHUNK = 4096


def _matrix(rows: pd.DataFrame, items: np.ndarray) -> np.ndarray:
    baskets, at = np.unique(rows["basket"].to_numpy(), return_inverse=True)
    held = np.zeros((len(baskets), len(items)), np.float32)
    held[at, np.searchsorted(items, rows["item"].to_numpy())] = 1
    return held


def _pairs(held: np.ndarray) -> Iterator[np.ndarray]:
    together = np.triu(held.T @ held, 1)
    a, b = np.nonzero(together)
    yield np.stack([a, b, together[a, b].astype(np.int64)], 1)


def _triples(held: np.ndarray, frequent: np.ndarray) -> Iterator[np.ndarray]:
    """``frequent`` marks the pairs (a, b), a < b, that occur often enough in all baskets."""
    for a in range(held.shape[1]):
        others = np.flatnonzero(frequent[a])
        own = held[held[:, a] > 0][:, others]
        together = np.triu(own.T @ own, 1) * frequent[np.ix_(others, others)]
        b, c = np.nonzero(together)
        yield np.stack([np.full(len(b), a), others[b], others[c], together[b, c].astype(np.int64)], 1)


def frequent_sets(baskets: DataFrame, basket: str, item: str, one_in: int = 100) -> tuple[int, DataFrame]:
    """The number of baskets, and ``items, count`` for every set of one to three items that at least one in
    ``one_in`` baskets hold together. Items are in ascending order; repeated rows count once.

    What a task has to know of all baskets are the frequent items and pairs. With b items in a mean
    basket there are at most ``one_in`` * b such items, however many baskets there are.
    """
    rows = stage(baskets.select(F.col(basket).alias("basket"), F.col(item).cast("bigint").alias("item")).distinct(), "baskets")
    total = rows.agg(F.countDistinct("basket")).first()[0]
    enough = F.col("count") * one_in >= total
    single = stage(rows.groupBy("item").count().where(enough), "frequent-items")
    items = np.array(sorted(r.item for r in single.select("item").collect()), np.int64)
    chunk = F.pmod(F.xxhash64("basket"), F.lit(-(-total // CHUNK) or 1)).alias("chunk")
    dealt = stage(rows.join(single, "item", "left_semi").select(chunk, "basket", "item"), "basket-chunks")

    def counted(size: int, count: Callable[[np.ndarray], Iterator[np.ndarray]]) -> DataFrame:
        def in_chunk(rows: pd.DataFrame) -> pd.DataFrame:
            sets = np.concatenate([np.empty((0, size + 1), np.int64), *count(_matrix(rows, items))])
            # Without a set, a plain list would become a column of numbers, which can't be turned into arrays.
            return pd.DataFrame({"items": pd.Series(list(items[sets[:, :size]]), dtype=object), "count": sets[:, size]})

        counts = dealt.groupBy("chunk").applyInPandas(in_chunk, "items array<bigint>, count bigint")
        return stage(counts.groupBy("items").agg(F.sum("count").alias("count")).where(enough), "frequent-sets")

    pairs, frequent = counted(2, _pairs), np.zeros((len(items), len(items)), bool)
    for a, b in (r["items"] for r in pairs.select("items").toLocalIterator()):
        frequent[np.searchsorted(items, a), np.searchsorted(items, b)] = True
    triples = counted(3, lambda held: _triples(held, frequent))
    return total, single.select(F.array("item").alias("items"), "count").union(pairs).union(triples)


def rules(sets: DataFrame, one_in: int = 10) -> DataFrame:
    """``given, also, count, given_count, also_count``: from each set, every item that follows from the
    others in at least one of ``one_in`` baskets that hold these."""
    held = stage(sets, "rule-sets")
    split = held.where(F.size("items") > 1).select("items", "count", F.explode("items").alias("also")).select(
        F.array_remove("items", F.col("also")).alias("given"), "also", "count")
    given = held.select(F.col("items").alias("given"), F.col("count").alias("given_count"))
    also = held.where(F.size("items") == 1).select(F.col("items")[0].alias("also"), F.col("count").alias("also_count"))
    return split.join(given, "given").where(F.col("count") * one_in >= F.col("given_count")).join(also, "also")
