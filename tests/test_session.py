from tabulon.session import fresh_path, stage, work_root


def test_work_root_comes_from_the_session(spark):
    root = work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_fresh_paths_are_distinct_and_under_the_root(spark):
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b
    assert a.startswith(work_root(spark) + "/x/")


def test_stage_round_trips_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    staged = stage(df, "test-stage")
    assert sorted(map(tuple, staged.collect()), key=repr) == [(1, "a"), (2, None)]
