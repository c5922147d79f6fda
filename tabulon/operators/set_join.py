"""Pairs of word sets that have most of their words in common, without comparing all pairs.

A set of a few words, such as most titles, is similar only to sets that hold all of its words. Those equal it once
they lack a word or two, so such pairs are found by equality and no others are compared.

Two larger sets that share enough words must share some among the rarest words of both: that many of a set's
words, rarest first, form its prefix. Only sets that meet in a prefix are compared. Short sets draw on
few words, so each of these is in many sets; short sets must have three words of their prefixes in common. In long
sets one word is enough, as they would have too many triples. Equal sets are compared once, however many rows
hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage


#: Sets of up to so many words count as short. Prefixes of three times as many words hold over ten times as many triples.
SHORT = 12


def distinct_words(text: Column) -> Column:
    """The words of a text in lower case, each once. A word is a run of letters and decimal digits."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)))


def _triples(words: Column) -> Column:
    """All choices of three words, each in alphabetical order."""
    rest = lambda ws, i: F.slice(ws, i + 2, F.size(ws))
    pairs = lambda ws: F.flatten(F.transform(ws, lambda v, j: F.transform(rest(ws, j), lambda w: F.array(v, w))))
    ordered = F.array_sort(words)
    return F.flatten(F.transform(ordered, lambda u, i: F.transform(pairs(rest(ordered, i)), lambda vw: F.concat(F.array(u), vw))))


def _without(words: Column, n: int) -> Column:
    """All sets that ``words`` leave when ``n`` of them are taken away."""
    left = F.array(words)
    for _ in range(n):
        left = F.array_distinct(F.flatten(F.transform(left, lambda ws: F.transform(ws, lambda w: F.array_remove(ws, w)))))
    return left


def similar_sets(rows: DataFrame, row_id: str, words: str, shared: int = 7, of: int = 10) -> DataFrame:
    """``a, b, similarity``: every pair of rows, a < b, whose sets have at least ``shared`` in ``of`` of their
    words in common (words in both sets to words in either).

    ``words`` holds each word once. Rows without words or id match nothing, and each id should occur once.
    """
    named = stage(rows.select(F.col(row_id).alias("id"), F.array_sort(words).alias("words")).where(
        F.col("id").isNotNull() & (F.size("words") > 0)), "word-sets")
    sets = stage(named.groupBy("words").agg(F.min("id").alias("set")), "distinct-word-sets")
    size = F.size("words")
    # Of two sets with up to so many words, the smaller one is never similar to the other without being part of it.
    few = (of + shared - 1) // max(1, of - shared)
    parts = [F.when((size - n <= few) & ((size - n) * of >= size * shared), _without(F.col("words"), n)).otherwise(F.array())
             for n in range(1, few * (of - shared) // shared + 1)]
    wholes = sets.where(size <= few).select("set", "words", F.lit("a").alias("sides"), F.col("words").alias("key"))
    holders = sets.select("set", "words", F.lit("b").alias("sides"), F.explode(F.concat(F.array(), *parts)).alias("key"))

    larger = sets.where(size > few)
    rarity = stage(larger.select(F.explode("words").alias("word")).groupBy("word").count(), "word-counts")
    ranked = (larger.select("set", F.explode("words").alias("word")).join(rarity, "word")
              .groupBy("set").agg(F.array_sort(F.collect_list(F.struct("count", "word")))["word"].alias("words")))
    # Similar sets share at least ceil(size * shared / of) words, so one of these comes first in both, and likewise three.
    least = F.ceil(size * shared / F.lit(of)).cast("int")
    first = lambda n: F.slice("words", F.lit(1), F.least(size, size - least + n))
    # Both kinds of keys go to sets that may be similar to a short as well as to a long one.
    single = F.when((size > SHORT) | (least < 3), F.transform(first(1), lambda w: F.array(w))).otherwise(F.array())
    triples = F.when((size * shared <= (SHORT + 1) * of) & (size >= 3), _triples(first(3))).otherwise(F.array())
    met = ranked.select("set", "words", F.lit("ab").alias("sides"), F.explode(F.concat(single, triples)).alias("key"))

    # Pairs meet where a key of the one's side "a" equals a key of the other's side "b".
    prefixes = stage(wholes.union(holders).union(met).withColumn("key", F.xxhash64("key")), "word-prefixes")
    a, b = (prefixes.where(F.col("sides").contains(side)).select("key", F.col("set").alias(side), F.col("words").alias(f"{side}_words"))
            for side in "ab")
    size_a, size_b = F.size("a_words"), F.size("b_words")
    common = F.size(F.array_intersect("a_words", "b_words"))
    # The smaller set stands on the left. Words are only compared if the sizes allow for enough common ones.
    likely = (F.struct(size_a, "a") < F.struct(size_b, "b")) & (size_a * of >= size_b * shared)
    near = (a.join(b, "key").where(likely & (common * (of + shared) >= (size_a + size_b) * shared))
            .select("a", "b", (common / (size_a + size_b - common)).alias("similarity")).distinct())
    linked = near.union(sets.select(F.col("set").alias("a"), F.col("set").alias("b"), F.lit(1.0).alias("similarity")))

    member = stage(named.join(sets, "words").select("set", "id"), "set-members")
    left, right = (member.select(F.col("set").alias(side), F.col("id").alias(f"{side}_id")) for side in "ab")
    # Rows of two sets meet whichever id is smaller; rows of the same set would meet twice.
    pairs = linked.join(left, "a").join(right, "b").where((F.col("a") != F.col("b")) | (F.col("a_id") < F.col("b_id")))
    return pairs.select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b"), "similarity")
