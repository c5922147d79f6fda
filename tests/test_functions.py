from pyspark.sql import functions as F


def test_epoch_hour_start_is_zone_free(spark):
    from tabulon.functions import epoch_hour_start
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(1_700_000_000,), (-1,)], "e long")
        got = df.select(F.unix_timestamp(epoch_hour_start("e")).alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.h for r in got] == [1_700_000_000 - 1_700_000_000 % 3600, -3600]
