"""Frequent sets and similar word sets, against SQL over the stored tables and brute force on made-up rows."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tabulon.operators import itemsets, set_join
from tabulon.operators.set_join import distinct_words, similar_sets


def test_sets_are_counted_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "CHUNK", 7)
    random.seed(8)
    baskets = {b: random.sample(range(12), random.randrange(1, 9)) for b in range(60)} | {99: list(range(300))}
    rows = [(b, i) for b, items in baskets.items() for i in items for _ in range(2)]
    total, sets = itemsets.frequent_sets(spark.createDataFrame(rows, "count int, item int"), "count", "item", 5)
    want = Counter(s for items in baskets.values() for size in (1, 2, 3) for s in combinations(sorted(set(items))[:12], size))
    assert total == 61
    assert {tuple(r["items"]): r["count"] for r in sets.collect()} == {s: n for s, n in want.items() if n * 5 >= 61}


def test_no_baskets_give_no_sets(spark):
    total, sets = itemsets.frequent_sets(spark.createDataFrame([], "b int, i int"), "b", "i")
    assert total == 0 and itemsets.rules(sets).collect() == []


def test_baskets_without_a_common_pair_give_single_items(spark):
    total, sets = itemsets.frequent_sets(spark.createDataFrame([(b, 10 * b) for b in range(5)], "b int, i int"), "b", "i")
    assert total == 5 and sorted((r["items"], r["count"]) for r in sets.collect()) == [([10 * b], 1) for b in range(5)]


def test_every_similar_pair_is_found(spark):
    random.seed(9)
    common, rare = [f"c{i}" for i in range(4)], [f"r{i}" for i in range(30)]
    texts = [" ".join(random.sample(common, random.randrange(4)) + random.sample(rare, random.randrange(5))) for _ in range(250)]
    texts += [f"{t}  {t.upper()}!" for t in texts[:40]] + [None, "", "?!", "\u00e9t\u00e9 2020", "ete 2020", "\u00c9T\u00c9-2020"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, title string")
    found = similar_sets(rows.select("id", distinct_words(rows.title).alias("words")), "id", "words").collect()
    words = [{w for w in "".join(c if c.isalnum() else " " for c in (t or "").lower()).split()} for t in texts]
    want = {(a, b): len(words[a] & words[b]) / len(words[a] | words[b]) for a, b in combinations(range(len(texts)), 2)
            if words[a] and 10 * len(words[a] & words[b]) >= 7 * len(words[a] | words[b])}
    assert len(found) == len(want) and {(r.a, r.b): r.similarity for r in found} == pytest.approx(want)


def test_short_sets_that_share_one_frequent_word_are_not_compared(spark, monkeypatch):
    staged, stage = {}, set_join.stage
    monkeypatch.setattr(set_join, "stage", lambda df, kind: staged.setdefault(kind, stage(df, kind)))
    titles = [(i, [f"a{i % 7}", f"b{i // 7 % 7}", f"c{i // 49}"]) for i in range(343)]
    assert set_join.similar_sets(spark.createDataFrame(titles, "id int, words array<string>"), "id", "words").count() == 0
    keys = staged["word-prefixes"]
    assert keys.groupBy(keys.columns[-1]).count().agg({"count": "max"}).first()[0] == 1


def test_sets_on_both_sides_of_the_short_size_are_found(spark):
    words = [f"w{i:02d}" for i in range(60)]
    sets = list(enumerate([words[:n] for n in range(1, 61)], 1))
    found = {(r.a, r.b) for r in similar_sets(spark.createDataFrame(sets, "id int, words array<string>"), "id", "words").collect()}
    assert found == {(a, b) for b in range(1, 61) for a in range(1, b) if 10 * a >= 7 * b}


def test_titles_that_share_all_but_one_word_are_not_compared(spark, monkeypatch):
    staged, stage = {}, set_join.stage
    monkeypatch.setattr(set_join, "stage", lambda df, kind: staged.setdefault(kind, stage(df, kind)))
    titles = [(i, sorted([f"a{i % 7}", f"b{i // 7 % 7}", f"c{i // 49}", "the", "tide"])) for i in range(343)]
    assert set_join.similar_sets(spark.createDataFrame(titles, "id int, words array<string>"), "id", "words").count() == 0
    keys = staged["word-prefixes"]
    left, right = (keys.where(keys.sides.contains(side)).select("key", "set") for side in "ab")
    assert left.count() == 343 and left.join(right, "key").count() == 0


@pytest.mark.parametrize("shared, of", [(1, 2), (7, 10), (9, 10), (1, 1)])
def test_sets_of_all_sizes_are_found_at_any_ratio(spark, shared, of):
    random.seed(shared * of)
    words = [f"w{i:02d}" for i in range(24)]
    sets = [set(random.sample(words[:size + 2], size)) for size in range(1, 23) for _ in range(6)]
    # Ids fall as sets grow, so the smaller set often has the larger id. The last rows hold no words.
    rows = [(len(sets) - i, sorted(s)) for i, s in enumerate(sets)] + [(None, ["w00"]), (900, []), (901, None)]
    found = set_join.similar_sets(spark.createDataFrame(rows, "id int, words array<string>"), "id", "words", shared, of).collect()
    by_id = {len(sets) - i: s for i, s in enumerate(sets)}
    want = {(a, b): len(by_id[a] & by_id[b]) / len(by_id[a] | by_id[b]) for a, b in combinations(sorted(by_id), 2)
            if of * len(by_id[a] & by_id[b]) >= shared * len(by_id[a] | by_id[b])}
    assert len(found) == len(want) and {(r.a, r.b): r.similarity for r in found} == pytest.approx(want)
