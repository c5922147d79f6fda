"""Skew-handling operators against brute-force answers on small inputs the tests build."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F


def _rows_with_hot_group(seed, n=3000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # group 0 holds about half of all rows; scores repeat so ties are common
        group = 0 if rng.random() < 0.5 else rng.randint(1, 40)
        rows.append((i, group, rng.randint(0, 30)))
    return rows


@pytest.mark.parametrize("fraction", [0.0, 0.2, 0.5, 1.0])
def test_time_split_matches_row_number_with_a_very_active_user(spark, fraction):
    from tabulon.plans.ratings import split_by_time
    rows = spark.range(5_000).selectExpr(
        "if(id % 3 > 0, 1, id % 40) AS user_id", "timestamp_seconds(1700000000 + id * 7919 % 300000) AS rated_at",
        "'f' AS src_file", "id AS line_no", "id % 11 AS movie_id", "1 AS rating")
    w = Window.partitionBy("user_id")
    place = F.row_number().over(w.orderBy("rated_at", "src_file", "line_no"))
    late = place > F.floor(F.count("*").over(w) * F.lit(1 - fraction))
    expected = rows.select("line_no", F.when(late, "test").otherwise("train").alias("split"))
    got = split_by_time(rows, fraction).select("line_no", "split")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_sessions_split_on_gaps_and_share_equal_times(spark, tmp_path):
    from tabulon.plans.messages import user_sessions
    # Made-up broker records for the test: one user with gaps of exactly 1800 s (same
    # session), 1801 s (new session) and equal timestamps; a second user alone.
    base = 1_700_000_000
    times = [base, base + 1800, base + 1800, base + 3601, base + 3601 + 100]
    records = [("t", 0, i, "1", f'{{"user": 1, "ips": ["a{i % 2}"], "ts": {ts}}}', None)
               for i, ts in enumerate(times)]
    records.append(("t", 0, 99, "2", f'{{"user": 2, "ips": [], "ts": {base}}}', None))
    df = spark.createDataFrame(records, "topic string, topic_partition int, msg_offset long, "
                                        "msg_key string, value string, broker_ts timestamp")
    df.write.parquet(str(tmp_path / "broker_messages.parquet"))
    got = sorted((r.user, r.messages, r.addresses) for r in
                 user_sessions(spark, str(tmp_path)).collect())
    assert got == [(1, 2, 2), (1, 3, 2), (2, 1, 0)]


def test_long_chain_of_components_takes_few_rounds(spark):
    from tabulon.operators.graph import min_label_components
    nodes = spark.range(1000).withColumnRenamed("id", "user")
    edges = nodes.selectExpr("user", "explode(array(user, user + 1)) AS address")
    found = min_label_components(nodes, edges, "user", "address", max_rounds=12)
    assert {r.component for r in found.collect()} == {0}
