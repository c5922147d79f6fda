import json
from collections import Counter

import pytest

from tabulon.operators.messages import json_element_counts
from tabulon.plans import messages as M
from tabulon.plans import messages_sql as S

from .compare import assert_same, duck

CASES = [
    (M.messages_dedup, S.MESSAGES_DEDUP_SQL),
    (M.ip_occurrence_count, S.IP_OCCURRENCE_COUNT_SQL),
    (M.message_parse_report, S.MESSAGE_PARSE_REPORT_SQL),
    (M.ip_user_fanout, S.IP_USER_FANOUT_SQL),
    (M.ip_first_last, S.IP_FIRST_LAST_SQL),
    (M.user_ip_count, S.USER_IP_COUNT_SQL),
    (M.ip_subnet_counts, S.IP_SUBNET_COUNTS_SQL),
    (M.top_ips, S.TOP_IPS_SQL),
    (M.user_sessions, S.USER_SESSIONS_SQL),
    (M.broker_partition_report, S.BROKER_PARTITION_REPORT_SQL),
    (M.address_rating_bias, S.ADDRESS_RATING_BIAS_SQL),
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_user_cross_activity_matches_expected_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_same(M.user_cross_activity(spark, data_dir), duck(data_dir), S.USER_CROSS_ACTIVITY_SQL)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, data, job, sql):
    data_dir = request.getfixturevalue(data)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_sample_messages_give_eight_addresses(spark):
    # The six sample messages of the original exercise: users 100-105, each listing
    # four addresses 191.168.192.x (x shown below), with repeats.
    lists = [[101, 103, 96, 99], [102, 105, 103, 107], [105, 101, 105, 107],
             [96, 100, 107, 101], [99, 99, 102, 99], [99, 99, 100, 96]]
    values = [json.dumps({"user": 100 + i, "ips": [f"191.168.192.{x}" for x in xs]})
              for i, xs in enumerate(lists)]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = {r.ip.rsplit(".", 1)[1]: r["count"] for r in json_element_counts(df, "value").collect()}
    assert got == {"96": 3, "99": 6, "100": 2, "101": 3, "102": 2, "103": 2, "105": 3, "107": 3}


def test_malformed_and_odd_arrays(spark):
    # Made-up message values covering repeats, empty, missing and non-array members.
    values = ['{"ips": ["a", "a", "b"]}', '{"ips": []}', '{"user": 1}', '{"ips": [null, "b"]}',
              '{"ips": "c"}', '{"ips": ["d"', None]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = {r.ip: r["count"] for r in json_element_counts(df, "value").collect()}
    assert got == {"a": 2, "b": 2, None: 1}


def _exact_occurrences(spark, data_dir):
    occ = M.address_rows(M.parsed_messages(spark, data_dir, need_user=False))
    return {r.address: r["count"] for r in occ.groupBy("address").count().collect()}


def test_approx_distinct_ips_within_bound(spark, sf001):
    exact = len(_exact_occurrences(spark, sf001))
    est = M.approx_distinct_ips(spark, sf001).first().distinct_ips
    assert abs(est - exact) <= max(0.05 * exact, 2)


def test_approx_heavy_ips_bounds(spark, sf001):
    exact = _exact_occurrences(spark, sf001)
    n = sum(exact.values())
    got = {r.address: r.est_occurrences for r in M.approx_heavy_ips(spark, sf001).collect()}
    assert got
    for address, count in exact.items():
        if count >= 0.01 * n:
            assert address in got
    for address, est in got.items():
        assert exact[address] >= 0.005 * n
        assert abs(est - exact[address]) <= 0.001 * n


def _union_find_components(pairs, users):
    parent = {u: u for u in users}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_address = {}
    for user, address in pairs:
        by_address.setdefault(address, []).append(user)
    for members in by_address.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {u: find(u) for u in users}
    sizes = Counter(roots.values())
    return {u: (r, sizes[r]) for u, r in roots.items()}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_shared_ip_components_match_union_find(spark, request, data):
    data_dir = request.getfixturevalue(data)
    msgs = M.parsed_messages(spark, data_dir)
    users = [r.user for r in msgs.select("user").distinct().collect()]
    pairs = [(r.user, r.address) for r in
             M.address_rows(msgs).select("user", "address").distinct().collect()]
    expected = _union_find_components(pairs, users)
    got = {r.user: (r.component, r.component_size)
           for r in M.shared_ip_components(spark, data_dir).collect()}
    assert got == expected


def test_components_on_a_chain(spark):
    from tabulon.operators.graph import min_label_components
    # users 1..6 linked in a path 6-5-4-3-2-1 through addresses a..e, and user 9 alone
    edges = [(6, "a"), (5, "a"), (5, "b"), (4, "b"), (4, "c"), (3, "c"), (3, "d"), (2, "d"),
             (2, "e"), (1, "e")]
    nodes = spark.createDataFrame([(u,) for u in [1, 2, 3, 4, 5, 6, 9]], "user long")
    e = spark.createDataFrame(edges, "user long, address string")
    got = {r.user: r.component for r in min_label_components(nodes, e, "user", "address").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 9: 9}
