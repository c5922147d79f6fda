"""Toxicity scores by weak supervision.

1. A lexicon is induced from a bounded sample of labelled documents: words and word beginnings
   that toxic documents use far more often than others do.
2. Voters look at every document: has it a strong word, several of them, many for its length,
   does it shout, and so on. Each says yes or no.
3. A generative model estimates how often each voter is right for toxic and for other documents,
   and how the voters depend on one another (a tree of the strongest dependences, so that voters
   who repeat each other don't count twice). It is fitted by expectation-maximisation to the
   votes on all documents; labelled ones keep their label.
4. A linear classifier is trained on the model's posterior labels. It gives the score.

A document's votes are one small integer. So all fitting works on counts per vote pattern, of
which there are at most 2 ** len(VOTERS), whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .linear import fit_logistic

#: Labelled documents that the lexicon is learned from, at most, of either class.
TOXIC_SAMPLE, CLEAN_SAMPLE = 8_000, 24_000
#: Entries of the lexicon, at most; the most telling ones stay.
LEXICON = 5_000
STEMS = (3, 4, 5, 6, 7)
#: Log-odds from which an entry counts as strong, and evidence (G statistic) that any entry needs.
STRONG, WEAK, EVIDENCE = 4.0, 2.5, 25.0
WORD = re.compile(r"[^\W\d_]+")
KNOWN = 300_000

VOTERS = {
    "a strong word": lambda strong, weak, words, loud: strong >= 1,
    "two strong words": lambda strong, weak, words, loud: strong >= 2,
    "four strong words": lambda strong, weak, words, loud: strong >= 4,
    "strong words in a short text": lambda strong, weak, words, loud: strong * 200 >= words and strong > 0,
    "a weak word": lambda strong, weak, words, loud: weak >= 1,
    "three weak words": lambda strong, weak, words, loud: weak >= 3,
    "weak words in a short text": lambda strong, weak, words, loud: weak * 50 >= words and weak > 0,
    "shouting": lambda strong, weak, words, loud: loud * 3 >= words and words > 5,
}


def training_sample(labels: DataFrame, toxic: int = TOXIC_SAMPLE, clean: int = CLEAN_SAMPLE) -> DataFrame:
    """``doc_id, toxic``: at most so many labelled documents of either class, the same each time."""
    labels = labels.select("doc_id", "toxic").where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    first = lambda label, n: labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    return first(1, toxic).union(first(0, clean)).dropDuplicates(["doc_id"])


def _entries(word: str) -> list[str]:
    """The word itself, and its beginnings marked by an asterisk."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


def induce_lexicon(docs: DataFrame, sample: DataFrame, size: int = LEXICON) -> dict[str, float]:
    """Log-odds of the entries that mark toxic documents. ``sample`` is bounded, so it is broadcast."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                found = {e for w in set(WORD.findall((text or "").lower())) for e in _entries(w)}
                yield pa.record_batch([pa.array(list(found), pa.string()), pa.array([toxic] * len(found), pa.int32())],
                                      names=["entry", "toxic"])

    chosen = docs.join(F.broadcast(sample), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    yes, no = totals.get(1, 0), totals.get(0, 0)
    if not yes or not no:
        return {}
    a, b, share = F.col("a"), F.col("b"), yes / (yes + no)
    found = (chosen.mapInArrow(entries, "entry string, toxic int").groupBy("entry")
             .agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).where("a >= 3")
             .withColumn("odds", F.log((a + 0.2) / yes) - F.log((b + 0.2) / no))
             .withColumn("evidence", 2 * (a * F.log(a / ((a + b) * share)) + F.when(b > 0, b * F.log(
                 b / ((a + b) * (1 - share)))).otherwise(0))))
    best = found.where((F.col("odds") > WEAK) & (F.col("evidence") > EVIDENCE)).orderBy(F.desc("evidence"), "entry").limit(size)
    return {r.entry: r.odds for r in best.collect()}


def cast_votes(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``doc_id, votes``: for each document, bit k is set if the k-th voter says toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds, known = shared.value, {}
        for batch in batches:
            votes = []
            for text in batch["text"].to_pylist():
                raw = WORD.findall(text or "")
                words = set(text.lower().split()) if text else set()
                if len(known) > KNOWN:
                    known.clear()
                strong = weak = 0
                for w in words:
                    if (level := known.get(w)) is None:
                        best = max((odds.get(e, 0.0) for part in WORD.findall(w) for e in _entries(part)), default=0.0)
                        level = known[w] = 2 if best > STRONG else int(best > 0)
                    strong += level == 2
                    weak += level > 0
                loud = sum(map(str.isupper, raw))
                votes.append(sum(bool(v(strong, weak, len(raw), loud)) << k for k, v in enumerate(VOTERS.values())))
            yield pa.record_batch([batch["doc_id"], pa.array(votes, pa.int32())], names=["doc_id", "votes"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(vote, "doc_id bigint, votes int")


def _bits(patterns: np.ndarray) -> np.ndarray:
    return (patterns[:, None] >> np.arange(len(VOTERS)) & 1).astype(int)


def _tree(votes: np.ndarray, weight: np.ndarray) -> list[tuple[int, int]]:
    """(voter, parent) pairs, parents first: the spanning tree of the strongest dependences
    between voters within the classes. The first voter's parent is itself."""
    n = votes.shape[1]
    shared = np.zeros((n, n))
    for w in weight.T:
        for i in range(n):
            for j in range(i):
                joint = np.array([[w[(votes[:, i] == x) & (votes[:, j] == y)].sum() for y in (0, 1)] for x in (0, 1)]) + 1e-9
                joint /= joint.sum()
                alone = joint.sum(1, keepdims=True) * joint.sum(0, keepdims=True)
                shared[i, j] = shared[j, i] = shared[i, j] + w.sum() * (joint * np.log(joint / alone)).sum()
    tree, rest = [(0, 0)], set(range(1, n))
    while rest:
        _, i, j = max((shared[i, j], i, j) for i in rest for j, _ in tree)
        tree.append((i, j))
        rest.remove(i)
    return tree


def label_model(patterns: np.ndarray, counts: np.ndarray, labelled: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that a document with each pattern of votes is toxic.

    ``counts``: unlabelled documents per pattern; ``labelled``: clean and toxic ones.
    """
    votes = _bits(patterns)
    share = (labelled[:, 1] + 0.02) / (labelled.sum(1) + 1)
    for _ in range(rounds):
        weight = labelled + counts[:, None] * np.stack([1 - share, share], 1)
        logs = np.tile(np.log(weight.sum(0) + 1), (len(votes), 1))
        for i, parent in _tree(votes, weight):
            for y in (0, 1):
                for given in ((0, 1) if i != parent else (None,)):
                    rows = votes[:, parent] == given if given is not None else np.ones(len(votes), bool)
                    yes = weight[rows & (votes[:, i] == 1), y].sum() + 0.1
                    no = weight[rows & (votes[:, i] == 0), y].sum() + 0.1
                    logs[rows, y] += np.log(np.where(votes[rows, i] == 1, yes, no) / (yes + no))
        before, share = share, 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))
        if np.abs(share - before).max() < 1e-6:
            break
    return share


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, votes, score``: a row per document, the score from 0 to 1.

    ``labels`` (``doc_id, toxic``) are all used for learning, up to the sample's bound. A null or
    empty text gets no votes and the score that goes with that. Without labels of both classes
    nothing can be learned and every score is low.
    """
    sample = stage(training_sample(labels), "toxicity-sample")
    votes = stage(cast_votes(docs, induce_lexicon(docs, sample)), "toxicity-votes")
    known = votes.join(F.broadcast(sample), "doc_id").groupBy("votes").pivot("toxic", [0, 1]).count().fillna(0)
    of = {r.votes: (r["0"], r["1"]) for r in known.collect()}
    rows = votes.groupBy("votes").count().orderBy("votes").collect()
    if not rows:
        return votes.withColumn("score", F.lit(0.0))
    patterns, counts = np.array([r.votes for r in rows]), np.array([r["count"] for r in rows], float)
    labelled = np.array([of.get(r.votes, (0, 0)) for r in rows], float)
    share = label_model(patterns, counts - labelled.sum(1), labelled)
    weights = fit_logistic(_bits(patterns), counts, share).tolist()
    line = F.lit(weights[-1])
    for k, w in enumerate(weights[:-1]):
        line = line + w * F.getbit("votes", F.lit(k))
    return votes.withColumn("score", 1 / (1 + F.exp(-line)))
