"""Physical plan checks: pruned scans, pushed filters, one scan per profile, no Python."""

import pytest
from pyspark.sql import functions as F

from tabulon.operators.relational import filter_all, filter_any_of, filter_at_least
from tabulon.plans import messages as M
from tabulon.plans import plots as P
from tabulon.plans import ratings as R


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_report_scans_once_and_reads_two_columns(spark, sf001):
    plan = _plan(P.survey_profile_report(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<elevation:int,cover_type:int>" in plan


def test_shares_scan_once(spark, sf001):
    for job in (P.elevation_share_of_all, P.elevation_share_within_cover):
        assert _plan(job(spark, sf001)).count("FileScan parquet") == 1


def test_threshold_filters_reach_the_scan(spark, sf001):
    plots = spark.read.parquet(f"{sf001}/cover_plots.parquet")
    plan = _plan(filter_all(filter_at_least(plots, "elevation", 2749.32),
                            F.col("cover_type").isin(1, 2)))
    assert "PushedFilters: [IsNotNull(elevation), GreaterThan(elevation,2749)" in plan \
        or "GreaterThanOrEqual(elevation" in plan
    assert "In(cover_type, [1,2])" in plan
    plan_any = _plan(filter_any_of(plots, "cover_type", [1, 2]))
    assert "In(cover_type, [1,2])" in plan_any


SQL_ONLY_JOBS = [R.ratings_load, R.yearly_movie_rating, R.ratings_quarantine,
                 R.user_movie_latest, R.top_movies_per_year, R.rolling_movie_rating,
                 P.elevation_skew, P.cover_area_association, P.elevation_by_area_cover,
                 M.ip_user_fanout, M.user_sessions, M.ip_subnet_counts, M.top_ips,
                 R.genre_year_rating, R.release_year_rating, R.monthly_rating_volume,
                 R.movie_rating_histogram, P.elevation_quantiles, P.cover_area_crosstab,
                 M.ip_first_last, M.user_ip_count, M.broker_partition_report]


@pytest.mark.parametrize("job", SQL_ONLY_JOBS, ids=[j.__name__ for j in SQL_ONLY_JOBS])
def test_no_python_on_the_data_path(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_message_jobs_read_only_needed_columns(spark, sf001):
    plan = _plan(M.ip_occurrence_count(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan


def test_yearly_average_joins_pre_aggregated_rows(spark, sf001):
    plan = _plan(R.yearly_title_average(R.rp.parse_rating_lines(R._lines(spark, sf001)),
                                        R.movies_load(spark, sf001)))
    join_at = plan.find("Join")
    assert join_at > 0
    # The ratings side of the join is already aggregated per (year, movie).
    assert "HashAggregate" in plan[join_at:]


def test_date_sort_range_partitions_on_a_tie_breaker(spark, sf001):
    plan = _plan(R.ratings_load(spark, sf001))
    assert "rangepartitioning(date" in plan
    assert "_spread" in plan[plan.find("rangepartitioning"):]


def test_latest_ratings_are_shuffled_with_one_order_each(spark, sf001):
    plan = _plan(R.user_movie_latest(spark, sf001))
    assert "partial_max(struct(rated_at" in plan and "max_by" not in plan
