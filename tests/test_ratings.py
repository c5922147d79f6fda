import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from tabulon.operators.temporal import join_in_force, with_intervals
from tabulon.plans import ratings as R
from tabulon.plans import ratings_parse as rp
from tabulon.plans import ratings_sql as S

from .compare import assert_same, duck

CASES = [
    (R.ratings_load, S.RATINGS_LOAD_SQL),
    (R.movies_load, S.MOVIES_LOAD_SQL),
    (R.rated_movies_join, S.RATED_MOVIES_JOIN_SQL),
    (R.yearly_title_rating, S.YEARLY_TITLE_RATING_SQL),
    (R.yearly_movie_rating, S.YEARLY_MOVIE_RATING_SQL),
    (R.earliest_ratings, S.EARLIEST_RATINGS_SQL),
    (R.rating_name_counts, S.RATING_NAME_COUNTS_SQL),
    (R.orphan_ratings, S.ORPHAN_RATINGS_SQL),
    (R.movie_title_merges, S.MOVIE_TITLE_MERGES_SQL),
    (R.ratings_validate, S.RATINGS_VALIDATE_SQL),
    (R.ratings_quarantine, S.RATINGS_QUARANTINE_SQL),
    (R.late_rating_lines, S.LATE_RATING_LINES_SQL),
    (R.user_movie_latest, S.USER_MOVIE_LATEST_SQL),
    (R.movie_rating_stats, S.MOVIE_RATING_STATS_SQL),
    (R.movie_rating_histogram, S.MOVIE_RATING_HISTOGRAM_SQL),
    (R.top_movies_per_year, S.TOP_MOVIES_PER_YEAR_SQL),
    (R.user_activity, S.USER_ACTIVITY_SQL),
    (R.users_below_min, S.USERS_BELOW_MIN_SQL),
    (R.monthly_rating_volume, S.MONTHLY_RATING_VOLUME_SQL),
    (R.daily_rating_counts, S.DAILY_RATING_COUNTS_SQL),
    (R.rolling_movie_rating, S.ROLLING_MOVIE_RATING_SQL),
    (R.ratings_time_split, S.RATINGS_TIME_SPLIT_SQL),
    (R.genre_year_rating, S.GENRE_YEAR_RATING_SQL),
    (R.release_year_rating, S.RELEASE_YEAR_RATING_SQL),
    (R.rating_feed_delivery_report, S.RATING_FEED_DELIVERY_REPORT_SQL),
    (R.ratings_catalog_as_of, S.RATINGS_CATALOG_AS_OF_SQL),
    (R.user_cohort_retention, S.USER_COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, data, job, sql):
    data_dir = request.getfixturevalue(data)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_yearly_title_rating_order_and_table(spark, sf001):
    first = R.yearly_title_rating(spark, sf001)
    rows = first.collect()
    keys = [(-(r.year or -10**9), -(r.average_rating if r.average_rating is not None
                                    else -10**9), r.movie_title) for r in rows]
    assert keys == sorted(keys)
    again = R.yearly_title_rating(spark, sf001)
    stored = spark.table("spark_catalog.default.movie_by_year_average_rating")
    assert stored.count() == len(rows) == again.count()


def test_ratings_load_is_sorted_by_date(spark, sf001):
    dates = [r.date for r in R.ratings_load(spark, sf001).select("date").collect()]
    nulls = [d for d in dates if d is None]
    assert dates[:len(nulls)] == nulls
    rest = dates[len(nulls):]
    assert rest == sorted(rest)


LINES_SCHEMA = "src_file string, line_no bigint, line string"


def _lines(spark, texts):
    return spark.createDataFrame(
        [("ratings/dt=2024-01-02/a.tsv", i + 1, t) for i, t in enumerate(texts)], LINES_SCHEMA)


def test_lenient_field_rules(spark):
    lines = _lines(spark, [
        "x\t 7 \t3.5\t883612800",          # bad user, padded movie, fractional rating
        "1\t2\t3000000000\t-1",            # rating overflows 32 bits; epoch -1
        "1\t2",                            # missing fields are null
        "1\t2\t3\t4\t5",                   # fifth field ignored
        "1,2,3,4",                         # commas: one field
        "",                                # empty line gives no row
        "+5\t-6\t3\t86399\r",              # signs allowed; trailing CR removed
    ])
    got = sorted(rp.parse_rating_lines(lines).collect(), key=lambda r: str(r))
    assert len(got) == 6
    as_tuples = {tuple(r) for r in got}
    assert (None, 7, None, dt.date(1998, 1, 1)) in as_tuples
    assert (1, 2, None, dt.date(1969, 12, 31)) in as_tuples
    assert (1, 2, None, None) in as_tuples
    assert (1, 2, 3, dt.date(1970, 1, 1)) in as_tuples
    assert (None, None, None, None) in as_tuples
    assert (5, -6, 3, dt.date(1970, 1, 1)) in as_tuples


def test_date_does_not_depend_on_session_zone(spark):
    lines = _lines(spark, ["1\t2\t3\t883612800"])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = rp.parse_rating_lines(lines).collect()[0].date
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.date(1998, 1, 1)


def test_quarantine_reasons(spark):
    lines = _lines(spark, [
        "\r", "1\t2\t3", "1\t2\t3.5\t10", "user_id\tmovie_id\trating\tunix_ts",
        "1\t2\t6\t10", "0\t2\t3\t10", "1\t2\t3\t253402300800", "1\t2\t3\t10\r", " 4 \t2\t3\t10",
    ])
    classified = {r.line_no: r.reason for r in rp.classify_rating_lines(lines).collect()}
    assert classified == {1: "empty", 2: "field_count", 3: "not_integer", 4: "not_integer",
                          5: "out_of_range", 6: "out_of_range", 7: "out_of_range",
                          8: None, 9: None}


def test_redelivered_lines_count_once(spark):
    row = ("ratings/dt=2024-01-02/a.tsv", 1, "1\t2\t3\t10")
    lines = spark.createDataFrame([row, row, row], LINES_SCHEMA)
    assert rp.parse_rating_lines(lines).count() == 1
    assert rp.validate_rating_lines(lines).count() == 1


def test_strict_load_fails_on_bad_field(spark, sf001):
    with pytest.raises(Exception):
        R.ratings_strict_load(spark, sf001)


def test_strict_load_equals_lenient_on_clean_lines(spark):
    lines = _lines(spark, ["1\t2\t3\t10", " 4 \t5\t1\t-1\tmobile", ""])
    strict = sorted(tuple(r) for r in rp.strict_rating_rows(lines).collect())
    lenient = sorted(tuple(r) for r in rp.parse_rating_lines(lines).collect())
    assert strict == lenient


def test_title_merge_averages_ids_together(spark):
    ratings = spark.createDataFrame(
        [(1, 10, 1, dt.date(2024, 5, 1)), (2, 11, 5, dt.date(2024, 6, 1))],
        "user_id int, movie_id int, rating int, date date")
    titles = spark.createDataFrame([(10, "Same"), (11, "Same")], "movie_id int, movie_title string")
    got = R.yearly_title_average(ratings, titles).collect()
    assert [(r.year, r.movie_title, r.average_rating) for r in got] == [(2024, "Same", 3.0)]


def _ratings_by_movie(spark, data_dir):
    by_movie = {}
    for r in R.valid_ratings(spark, data_dir).select("movie_id", "user_id", "rating").collect():
        by_movie.setdefault(r.movie_id, []).append((r.user_id, r.rating))
    return by_movie


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_approx_movie_users_within_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    by_movie = _ratings_by_movie(spark, data_dir)
    got = {r.movie_id: r.est_users for r in R.approx_movie_users(spark, data_dir).collect()}
    assert set(got) == set(by_movie)
    for movie, rows in by_movie.items():
        exact = len({u for u, _ in rows})
        assert abs(got[movie] - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_approx_movie_median_rank_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    by_movie = _ratings_by_movie(spark, data_dir)
    got = {r.movie_id: r.median_rating for r in R.approx_movie_median(spark, data_dir).collect()}
    assert set(got) == set(by_movie)
    for movie, rows in by_movie.items():
        values = [v for _, v in rows]
        n, m = len(values), got[movie]
        assert m in values
        assert sum(v < m for v in values) <= 0.51 * n
        assert sum(v <= m for v in values) >= 0.49 * n


def test_blank_lines_give_no_row(spark):
    lines = spark.createDataFrame(
        [("f", i, line) for i, line in enumerate(["", "\r", " \t \r", "\t\t\t", "x", " 1\t2\t3\t4\r"])],
        "src_file string, line_no long, line string")
    got = [(r.user_id, r.movie_id, r.rating) for r in rp.load_ratings(lines).collect()]
    assert got == [(None, None, None), (1, 2, 3)]


def test_version_issued_at_the_same_second_is_in_force(spark):
    moment = lambda s: dt.datetime(2024, 1, 1, 0, 0, s)
    # The keys clash with the helper's own column names on purpose.
    events = spark.createDataFrame([(k, 1, moment(s)) for k, s in enumerate([4, 5, 9, 10, 11])] + [(5, 2, moment(5)), (6, None, moment(5)), (7, 1, None)],
                                   "valid_to int, movie int, at timestamp")
    versions = spark.createDataFrame([(1, "old", moment(5)), (1, "new", moment(10))], "movie int, title string, valid_from timestamp")
    found = join_in_force(events, with_intervals(versions, "movie", "valid_from"), "movie", "at", ["title"])
    assert sorted((r.valid_to, r.title) for r in found.collect()) == [
        (0, None), (1, "old"), (2, "old"), (3, "new"), (4, "new"), (5, None), (6, None), (7, None)]


def test_everyone_is_active_in_their_first_month(spark, sf001):
    rows = R.user_cohort_retention(spark, sf001).collect()
    first = [r for r in rows if r.months_later == 0]
    assert all(r.active_users == r.cohort_users for r in first)
    assert sum(r.cohort_users for r in first) == R.valid_ratings(spark, sf001).select("user_id").distinct().count()


# Jobs that read each delivered line once.
LINE_JOBS = [
    R.ratings_catalog_as_of,
    R.rating_feed_delivery_report,
    R.approx_movie_median,
    R.approx_movie_users,
    R.earliest_ratings,
    R.ratings_load,
    R.ratings_quarantine,
    R.ratings_time_split,
    R.ratings_validate,
    R.user_cohort_retention,
    R.daily_rating_counts,
    R.late_rating_lines,
]


@pytest.mark.parametrize("job", LINE_JOBS, ids=lambda job: job.__name__)
def test_no_input_split_is_aggregated_whole(spark, odd, monkeypatch, job):
    seen, stage = [], R.stage
    monkeypatch.setattr(R, "stage", lambda df, kind: seen.append(df) or stage(df, kind))
    seen.append(job(spark, odd))
    plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    above_scan = plan[:plan.index("FileScan parquet [src_file")].rsplit("Exchange", 1)[1]
    assert "Aggregate" not in above_scan


# Jobs whose tasks hold no more lines in a larger feed.
DEALT_JOBS = [
    R.approx_movie_median,
    R.approx_movie_users,
    R.earliest_ratings,
    R.ratings_load,
    R.ratings_quarantine,
    R.ratings_time_split,
    R.ratings_validate,
    R.user_cohort_retention,
    R.daily_rating_counts,
    R.late_rating_lines,
]


@pytest.mark.parametrize("job", DEALT_JOBS, ids=lambda job: job.__name__)
def test_a_larger_feed_gives_more_tasks(spark, odd, monkeypatch, job):
    lines = spark.read.parquet(f"{odd}/rating_lines.parquet").count()
    monkeypatch.setattr(rp.dealt_lines, "__defaults__", (math.ceil(lines / 3),))
    seen, stage = [], R.stage
    monkeypatch.setattr(R, "stage", lambda df, kind: seen.append(df) or stage(df, kind))
    seen.append(job(spark, odd))
    assert re.search(r"hashpartitioning\(src_file#\d+, line_no#\d+L, 3\), REPARTITION_BY_NUM", seen[0]._jdf.queryExecution().executedPlan().toString())


def test_partitions_grow_before_tasks_would_keep_their_whole_input(spark):
    def parts(n):
        lines = spark.range(n).select(F.lit("f").alias("src_file"), F.col("id").alias("line_no"), F.lit("1").alias("line"))
        return rp.dealt_lines(lines, at_once=1).rdd.getNumPartitions()
    assert [parts(n) for n in (50, 450, 1000)] == [50, 200, 250]


@pytest.mark.parametrize("job, exchanges", [(R.ratings_load, ["rangepartitioning"]), (R.ratings_time_split, ["hashpartitioning"])],
                         ids=["ratings_load", "ratings_time_split"])
def test_many_ratings_are_sorted_and_joined_in_more_partitions(spark, odd, monkeypatch, job, exchanges):
    expected = sorted(job(spark, odd).collect(), key=str)
    monkeypatch.setattr(rp.more_partitions, "__defaults__", (1,))
    monkeypatch.setattr(rp, "more_partitions", lambda session, rows, parts=rp.more_partitions: parts(session, rows) and 13)
    result = job(spark, odd)
    plan = result._jdf.queryExecution().executedPlan().toString()
    for kind in exchanges:
        assert re.search(kind + r"\(.*, 13\)", plan)
    assert "rangepartitioning" not in plan or len(re.findall("rangepartitioning", plan)) == 1
    rows = result.collect()
    assert sorted(rows, key=str) == expected
    if job is R.ratings_load:
        dates = [str(r.date or "") for r in rows]
        assert dates == sorted(dates)


def test_latest_rating_among_equal_times(spark, tmp_path):
    # Made-up feed: at equal times the later file counts, then the later line, however high the ratings are.
    lines = [("a.tsv", 10, "1\t1\t5\t1700000000"), ("b.tsv", 9, "1\t1\t4\t1700000000"), ("b.tsv", 10, "1\t1\t2\t1700000000"),
             ("b.tsv", 10, "1\t1\t2\t1700000000"), ("c.tsv", 1, "1\t1\t3\t1699999999"), ("c.tsv", 2, "1\t1\tx\t1700000001"),
             ("c.tsv", 3, "1\t2\t1\t0"), ("c.tsv", 4, ""), ("c.tsv", 5, "\t1\t5\t1700000000")]
    spark.createDataFrame(lines, "src_file string, line_no long, line string").write.parquet(f"{tmp_path}/rating_lines.parquet")
    got = {(r.user_id, r.movie_id): (r.rating, r.rating_count) for r in R.user_movie_latest(spark, str(tmp_path)).collect()}
    assert got == {(1, 1): (2, 4), (1, 2): (1, 1)}
