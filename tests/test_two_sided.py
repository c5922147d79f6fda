import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.operators import two_sided
from tabulon.operators.two_sided import fit_offsets, network_rank
from tabulon.plans import messages as M
from tabulon.plans import ratings as R


def dense_scores(rows, penalty=5.0):
    """Mean plus each item's offset, from the full equations of all offsets."""
    users, items = ({x: i for i, x in enumerate(sorted({r[k] for r in rows}))} for k in (0, 1))
    mean = np.mean([r[2] for r in rows])
    matrix, right = np.eye(len(users) + len(items)) * penalty, np.zeros(len(users) + len(items))
    for u, m, value in rows:
        pair = [users[u], len(users) + items[m]]
        matrix[np.ix_(pair, pair)] += 1
        right[pair] += value - mean
    solved = np.linalg.solve(matrix, right)
    return {m: mean + solved[len(users) + i] for m, i in items.items()}


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_scores_match_a_dense_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = [(r.user_id, r.movie_id, r.rating) for r in R.user_movie_latest(spark, data_dir).collect()]
    want = dense_scores(rows)
    got = R.movie_adjusted_scores(spark, data_dir).collect()
    assert len(got) == len(want)
    for r in got:
        own = [v for _, m, v in rows if m == r.movie_id]
        assert r.ratings == len(own) and r.average_rating == pytest.approx(np.mean(own))
        assert r.adjusted_rating == pytest.approx(want[r.movie_id], abs=1.1e-4)


def test_no_rows_give_no_offsets(spark):
    mean, offsets = fit_offsets(spark.createDataFrame([], "u int, m int, v int"), "u", "m", "v")
    assert mean == 0 and offsets.collect() == []


def test_a_harsh_rater_does_not_lower_a_score(spark):
    # Made-up ratings: user 0 gives everything two points less than the others do.
    rows = [(u, m, 4 - 2 * (u == 0)) for u in range(20) for m in range(20) if m or u == 0]
    _, offsets = fit_offsets(spark.createDataFrame(rows, "u int, m int, v int"), "u", "m", "v")
    found = {r.m: r for r in offsets.collect()}
    assert found[0].average == 2 and found[0].offset > found[1].average - 4 - 0.35


def dense_ranks(pairs, damping=0.85):
    nodes = sorted({(k, p[k]) for p in pairs for k in (0, 1)}, key=str)
    at = {node: i for i, node in enumerate(nodes)}
    links = np.zeros((len(nodes), len(nodes)))
    for u, m in pairs:
        links[at[0, u], at[1, m]] = links[at[1, m], at[0, u]] = 1
    degree = links.sum(0)
    scores = np.linalg.solve(np.eye(len(nodes)) - damping * links / degree, np.full(len(nodes), (1 - damping) / len(nodes)))
    return {node: (degree[i], scores[i]) for node, i in at.items()}


def test_ranks_match_a_dense_solution(spark, odd):
    pairs = {(r.user, r.address) for r in M.address_rows(M.parsed_messages(spark, odd)).select("user", "address").distinct().collect()}
    want = {("user" if k == 0 else "address", str(node)): v for (k, node), v in dense_ranks(pairs).items()}
    rows = M.address_user_rank(spark, odd).collect()
    assert len(rows) == len(want) and sum(r.score for r in rows) == pytest.approx(1, abs=1e-4)
    for r in rows:
        neighbours, score = want[r.kind, r.node]
        assert r.neighbours == neighbours and r.score == pytest.approx(score, rel=2e-4)


def test_ranks_of_odd_networks(spark):
    frame = lambda rows: spark.createDataFrame(rows, "a int, b string")
    for rows in ([(1, "x")], [(k, "hub") for k in range(50)] + [(0, "x"), (0, "x"), (99, "apart")]):
        want = dense_ranks(set(rows))
        left, right = network_rank(frame(rows), "a", "b")
        got = {(0, r.a): r.score for r in left.collect()} | {(1, r.b): r.score for r in right.collect()}
        assert got == pytest.approx({k: v[1] for k, v in want.items()}, rel=2e-4)
    assert all(side.collect() == [] for side in network_rank(frame([]), "a", "b"))


@pytest.mark.parametrize("of, by", ["um", "mu"])
def test_values_are_not_broadcast(spark, of, by):
    links = spark.range(100).select((F.col("id") % 20).alias("u"), F.col("id").alias("m"))
    values = links.select(of).distinct().withColumn("v", F.lit(1.0))
    sums = two_sided._sums(links, of, values, "v", by)
    assert sums.agg(F.sum("s")).first()[0] == 100
    assert "Broadcast" not in sums._jdf.queryExecution().executedPlan().toString()
