import pytest
from pyspark.sql import functions as F

from tabulon.plans import catalog as C
from tabulon.plans import catalog_sql as S

from .compare import assert_same, duck, rows_of_spark

CASES = [
    (C.catalog_upsert, S.CATALOG_UPSERT_SQL),
    (C.catalog_history, S.CATALOG_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, data, job, sql):
    data_dir = request.getfixturevalue(data)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _batches(spark, data_dir):
    catalog = spark.read.parquet(f"{data_dir}/movie_catalog.parquet")
    bucket = F.pmod(F.xxhash64("movie_id", "updated_at", "title"), F.lit(3))
    return [catalog.where(bucket == i) for i in range(3)]


def test_upsert_in_batches_any_order_and_repeated(spark, odd):
    once = sorted(rows_of_spark(C.catalog_upsert(spark, odd)))
    batches = _batches(spark, odd)
    for order, table in [((2, 0, 1, 2), "dim_test_a"), ((1, 1, 0, 2, 0), "dim_test_b")]:
        spark.sql(f"DROP TABLE IF EXISTS spark_catalog.default.{table}")
        for i in order:
            result = C.merge_current(spark, batches[i], table)
        assert sorted(rows_of_spark(result)) == once


def test_history_in_batches_closes_versions(spark, odd):
    once = sorted(rows_of_spark(C.catalog_history(spark, odd)))
    batches = _batches(spark, odd)
    spark.sql("DROP TABLE IF EXISTS spark_catalog.default.history_test")
    for i in (1, 2, 0, 1):
        result = C.merge_history(spark, batches[i], "history_test")
    assert sorted(rows_of_spark(result)) == once
    current = result.groupBy("movie_id").agg(F.count_if("is_current").alias("n"))
    assert current.where("n != 1").count() == 0


def test_a_second_run_continues_the_first(spark, odd, tmp_path):
    folder = tmp_path / "movie_catalog.parquet"
    first, *_, last = _batches(spark, odd)
    first.write.parquet(str(folder / "batch=1"))
    C.catalog_upsert(spark, str(tmp_path))
    C.catalog_history(spark, str(tmp_path))
    folder.rename(tmp_path / "delivered")
    last.write.parquet(str(folder / "batch=2"))
    both = first.unionByName(last)
    assert sorted(rows_of_spark(C.catalog_upsert(spark, str(tmp_path)))) == sorted(
        rows_of_spark(C.merge_current(spark, both, "dim_test_runs")))
    assert sorted(rows_of_spark(C.catalog_history(spark, str(tmp_path)))) == sorted(
        rows_of_spark(C.merge_history(spark, both, "history_test_runs")))
