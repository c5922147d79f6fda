"""Jobs over the ratings feed and the movie catalog.

Every job takes ``(spark, data_dir)`` and reads the stored ``rating_lines`` and
``movie_catalog`` tables from ``data_dir``.

Scale notes. Ratings are by far the largest input and one movie holds about a tenth of
them, so averages are pre-aggregated per (year, movie) before any join: the join then
sees one row per movie and year instead of one per rating, and the hot movie costs a
handful of rows. Joins to the catalog are left to adaptive execution, which broadcasts the
catalog side only when its measured size is under the broadcast threshold and otherwise
sort-merge joins with skewed partitions split.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import year_of
from ..operators.change_points import PENALTY, cheapest_cuts
from ..operators.relational import first_rows, join_using
from ..operators.temporal import join_in_force
from ..operators.two_sided import fit_offsets
from ..sources.sinks import publish_table, publish_view
from ..sources.tables import MOVIE_CATALOG, RATING_LINES, read_table
from ..sources.text import inline_table
from ..session import fresh_path, stage
from . import ratings_parse as rp
from .catalog import catalog_history


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RATING_LINES)


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MOVIE_CATALOG)


# ---------------------------------------------------------------------------
# Loading and joining


def ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines typed leniently into ``user_id, movie_id, rating, date``, by date."""
    return rp.load_ratings(_lines(spark, data_dir))


def movies_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ``movie_id, movie_title`` per catalog movie."""
    return rp.current_titles(_catalog(spark, data_dir).select("movie_id", "title", "updated_at"))


def rated_movies_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed rating with its movie's current title; unknown movies drop out."""
    ratings = rp.parse_rating_lines(_lines(spark, data_dir))
    titles = movies_load(spark, data_dir)
    return join_using(ratings, titles, "movie_id").select(
        "movie_id", "user_id", "rating", "date", "movie_title")


def _year_movie_sums(ratings: DataFrame) -> DataFrame:
    """Per (year, movie_id): rows, count and sum of non-null ratings."""
    return ratings.groupBy(year_of("date").alias("year"), "movie_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("rating").alias("_n"),
        F.sum("rating").alias("_sum"),
    )


def _mean(sum_col: str, n_col: str):
    return F.try_divide(F.col(sum_col).cast("double"), F.col(n_col))


MOVIE_RATING_TABLE = "movie_by_year_average_rating"


def yearly_title_average(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Average rating per rating year and title, newest year and best average first.

    Titles shared by several ids form one group. Sums are taken per (year, movie) first,
    so only pre-aggregated rows reach the join.
    """
    per_movie = _year_movie_sums(ratings)
    joined = join_using(per_movie, titles, "movie_id")
    return (joined.groupBy("year", "movie_title")
            .agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
            .select("year", "movie_title", _mean("_sum", "_n").alias("average_rating")))


def _yearly_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("year").desc_nulls_last(),
                      F.col("average_rating").desc_nulls_last(),
                      F.col("movie_title").asc_nulls_first())


def yearly_title_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly title averages, published as a session view and as the table
    ``default.movie_by_year_average_rating`` (replaced on every run), read back from the
    table by its qualified name."""
    result = yearly_title_average(rp.parse_rating_lines(_lines(spark, data_dir)),
                                  movies_load(spark, data_dir))
    stored = publish_table(result, MOVIE_RATING_TABLE)
    publish_view(stored, MOVIE_RATING_TABLE)
    return _yearly_order(stored)


def yearly_movie_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating year and movie id: current title, rows and mean rating."""
    per_movie = _year_movie_sums(rp.parse_rating_lines(_lines(spark, data_dir)))
    joined = join_using(per_movie, movies_load(spark, data_dir), "movie_id")
    return joined.select("year", "movie_id", "movie_title",
                         F.col("_rows").alias("ratings"),
                         _mean("_sum", "_n").alias("average_rating"))


def earliest_ratings(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` parsed ratings by date, user, movie and rating (nulls first)."""
    ratings = rp.parse_rating_lines(_lines(spark, data_dir))
    order = [F.col(c).asc_nulls_first() for c in ("date", "user_id", "movie_id", "rating")]
    return first_rows(ratings, n, order)


# Display names of the rating values 1 to 5.
RATING_NAMES = [(1, "awful"), (2, "poor"), (3, "fair"), (4, "good"), (5, "excellent")]

RATING_NAMES_SCHEMA = T.StructType([
    T.StructField("rating", T.IntegerType(), False),
    T.StructField("rating_name", T.StringType(), False),
])


def rating_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per value 1 to 5, with the value's display name from a literal table.

    Counts are taken before the join, and the literal table (five rows) is broadcast.
    """
    names = inline_table(spark, RATING_NAMES, RATING_NAMES_SCHEMA)
    counts = (rp.parse_rating_lines(_lines(spark, data_dir))
              .groupBy("rating").agg(F.count(F.lit(1)).alias("ratings")))
    return counts.join(F.broadcast(names), "rating", "inner").select(
        "rating", "rating_name", "ratings")


def ratings_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly typed ratings, written to a fresh location and read back.

    Any line whose first four fields are missing or not convertible fails the write, so
    nothing is published; the error propagates to the caller.
    """
    rows = rp.strict_rating_rows(_lines(spark, data_dir))
    target = fresh_path(spark, "strict-ratings")
    rows.write.mode("errorifexists").parquet(target)
    return rp.by_date_then_values(spark.read.parquet(target))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed ratings per movie id that no catalog row has (null ids not reported)."""
    per_movie = (rp.parse_rating_lines(_lines(spark, data_dir))
                 .where(F.col("movie_id").isNotNull())
                 .groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings")))
    known = _catalog(spark, data_dir).select(F.col("movie_id").cast("int").alias("movie_id"))
    return per_movie.join(known, "movie_id", "left_anti")


def movie_title_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current titles shared by two or more movie ids, with those ids ascending."""
    titles = movies_load(spark, data_dir)
    return (titles.groupBy("movie_title")
            .agg(F.count(F.lit(1)).alias("movie_count"),
                 F.sort_array(F.collect_list("movie_id")).alias("movie_ids"))
            .where(F.col("movie_count") >= 2))


# ---------------------------------------------------------------------------
# Validated ratings

RATINGS_TABLE = "ratings"
RATINGS_QUARANTINE_TABLE = "ratings_quarantine"


def ratings_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating lines, typed; writes the ``ratings`` table and the
    ``ratings_quarantine`` table of rejected lines with their reasons.

    The classification runs once: it is written to a staging location, and both tables
    are split from that.
    """
    staged = stage(rp.classify_rating_lines(_lines(spark, data_dir)), "ratings-classified")
    publish_table(rp.quarantined_from(staged), RATINGS_QUARANTINE_TABLE)
    return publish_table(rp.valid_ratings_from(staged), RATINGS_TABLE)


def ratings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rating lines with the first validation rule each breaks."""
    return rp.quarantine_rating_lines(_lines(spark, data_dir))


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid ratings, computed from the stored lines (no tables written)."""
    return rp.validate_rating_lines(_lines(spark, data_dir))


def late_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day: valid lines, lines dated before the delivery day, and the
    greatest lateness in days."""
    valid = valid_ratings(spark, data_dir).withColumn(
        "delivery_date", rp.delivery_date("src_file"))
    late_days = F.datediff("delivery_date", "date")
    return valid.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("date") < F.col("delivery_date")).alias("late_lines"),
        F.max(F.when(F.col("date") < F.col("delivery_date"), late_days))
        .cast("int").alias("max_days_late"),
    )


def user_movie_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest rating of each movie and how often they rated it.

    Latest means greatest rated_at, then src_file, then line_no. The rating comes last in the order, so one struct
    holds both, and ``max`` keeps one candidate per group in the partial aggregation: repeat raters cost nothing extra.
    """
    valid = valid_ratings(spark, data_dir)
    latest = F.max(F.struct("rated_at", "src_file", "line_no", "rating"))
    return valid.groupBy("user_id", "movie_id").agg(
        latest.alias("_latest"), F.count(F.lit(1)).alias("rating_count")
    ).select("user_id", "movie_id", "_latest.rating", "_latest.rated_at", "rating_count")


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: ratings, distinct raters, mean, sample deviation, first and last date."""
    valid = valid_ratings(spark, data_dir)
    return valid.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("user_id").alias("users"),
        F.avg("rating").alias("average_rating"),
        F.stddev_samp("rating").alias("sd_rating"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def movie_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: counts of each rating value 1 to 5 as one wide row, and their total."""
    valid = valid_ratings(spark, data_dir)
    counts = [F.count_if(F.col("rating") == v).alias(f"r{v}") for v in range(1, 6)]
    return valid.groupBy("movie_id").agg(*counts, F.count(F.lit(1)).alias("total"))


def top_movies_per_year(spark: SparkSession, data_dir: str, min_ratings: int = 20,
                        k: int = 10) -> DataFrame:
    """Best-rated movies of each rating year among those with enough ratings that year.

    rank = 1 + candidates of the year with a strictly greater average, so ties at the
    cut-off are kept.
    """
    from ..operators.ranking import top_k

    valid = valid_ratings(spark, data_dir)
    per_year = (valid.groupBy(year_of("date").alias("year"), "movie_id")
                .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("average_rating"))
                .where(F.col("ratings") >= min_ratings))
    ranked = top_k(per_year, ["year"], [F.col("average_rating").desc()], k)
    titles = movies_load(spark, data_dir)
    return ranked.join(titles, "movie_id", "left").select(
        "year", "rank", "movie_id", "movie_title", "ratings", "average_rating")


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings, distinct movies, first and last rating time, mean rating."""
    valid = valid_ratings(spark, data_dir)
    return valid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("movie_id").alias("movies"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
        F.avg("rating").alias("average_rating"),
    )


def users_below_min(spark: SparkSession, data_dir: str, minimum: int = 20) -> DataFrame:
    """Users who rated fewer than ``minimum`` distinct movies."""
    valid = valid_ratings(spark, data_dir)
    return (valid.groupBy("user_id").agg(F.countDistinct("movie_id").alias("movies"))
            .where(F.col("movies") < minimum))


def monthly_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: ratings, active users, rated movies and mean rating."""
    valid = valid_ratings(spark, data_dir).withColumn("month", F.trunc("date", "month"))
    return valid.groupBy("month").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("movie_id").alias("movies"),
        F.avg("rating").alias("average_rating"),
    )


def daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of rating: ratings and mean rating."""
    valid = valid_ratings(spark, data_dir)
    return valid.groupBy("date").agg(F.count(F.lit(1)).alias("ratings"),
                                     F.avg("rating").alias("average_rating"))


def rolling_movie_rating(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Per movie and rating day: that day's ratings and the trailing ``days``-day count
    and mean.

    Ratings are first summed per (movie, day), so the window per movie runs over at most
    one row per calendar day, however popular the movie.
    """
    from pyspark.sql import Window

    valid = valid_ratings(spark, data_dir)
    daily = valid.groupBy("movie_id", "date").agg(
        F.count(F.lit(1)).alias("day_ratings"), F.sum("rating").alias("_sum"))
    w = (Window.partitionBy("movie_id").orderBy(F.unix_date("date"))
         .rangeBetween(-(days - 1), 0))
    return daily.select(
        "movie_id", "date", "day_ratings",
        F.sum("day_ratings").over(w).alias("window_ratings"),
        (F.sum("_sum").over(w) / F.sum("day_ratings").over(w)).alias("avg_30d"),
    )


def split_by_time(ratings: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Add ``split``: per user, the latest ``test_fraction`` of the ratings (by rated_at,
    src_file, line_no) are ``test``, the rest ``train``.

    Counts per user and day tell on which day a user's test ratings begin, so only that day's
    ratings are ranked, however many the user has. ``ratings`` is read several times. Many of them are joined
    in more partitions, so that a task gets no more rows.
    """
    parts = rp.more_partitions(ratings.sparkSession, ratings.count())
    dealt = lambda rows, *by: rows.repartition(parts, *by) if parts else rows
    order = ["rated_at", "src_file", "line_no", "movie_id", "rating"]
    day = F.to_date("rated_at")
    user = Window.partitionBy("user_id")
    days = (ratings.groupBy("user_id", day.alias("day")).agg(F.count("*").alias("n"))
            .withColumn("until", F.sum("n").over(user.orderBy("day")))
            .withColumn("train", F.floor(F.sum("n").over(user) * F.lit(1.0 - test_fraction)))
            .where((F.col("until") > F.col("train")) & (F.col("until") - F.col("n") <= F.col("train")))
            .select("user_id", "day", (F.col("train") - F.col("until") + F.col("n") + 1).alias("place")))
    first = (dealt(ratings.withColumn("day", day), "user_id", "day").join(days, ["user_id", "day"])
             .withColumn("rank", F.row_number().over(user.orderBy(*order)))
             .where("rank = place").select("user_id", F.struct(*order).alias("first_test")))
    is_test = F.struct(*order) >= F.col("first_test")
    return (dealt(ratings, "user_id").join(first, "user_id", "left")
            .withColumn("split", F.when(is_test, "test").otherwise("train")).drop("first_test"))


def ratings_time_split(spark: SparkSession, data_dir: str,
                       test_fraction: float = 0.2) -> DataFrame:
    """All valid ratings, each user's latest ``test_fraction`` marked ``test``, the rest ``train``."""
    valid = stage(valid_ratings(spark, data_dir).drop("date"), "valid-ratings")
    return split_by_time(valid, test_fraction).select(
        "src_file", "line_no", "user_id", "movie_id", "rating", "rated_at", "split")


def catalog_current(catalog: DataFrame) -> DataFrame:
    """The newest full record per movie_id (equal updated_at means identical records)."""
    cols = [c for c in catalog.columns if c != "movie_id"]
    newest = F.max_by(F.struct(*cols), "updated_at")
    return catalog.groupBy("movie_id").agg(newest.alias("_r")).select("movie_id", "_r.*")


def genre_year_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre and rating year: ratings and mean rating, using each movie's current
    genres; a rating counts once per distinct genre of its movie."""
    valid = valid_ratings(spark, data_dir)
    per_movie = valid.groupBy(year_of("date").alias("year"), "movie_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
    genres = catalog_current(_catalog(spark, data_dir)).select(
        F.col("movie_id").cast("int").alias("movie_id"),
        F.explode(F.array_distinct(F.filter("genres", lambda g: g.isNotNull()))).alias("genre"))
    joined = per_movie.join(genres, "movie_id", "inner")
    return (joined.groupBy("year", "genre")
            .agg(F.sum("_n").alias("ratings"), F.sum("_sum").alias("_sum"))
            .select("year", "genre", "ratings", _mean("_sum", "ratings").alias("average_rating")))


def release_year_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating by the movie's release year, read from the catalog's date text."""
    from ..functions.text import catalog_release_year

    valid = valid_ratings(spark, data_dir)
    per_movie = valid.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
    released = catalog_current(_catalog(spark, data_dir)).select(
        F.col("movie_id").cast("int").alias("movie_id"),
        catalog_release_year("release_date").alias("release_year"))
    joined = per_movie.join(released, "movie_id", "inner")
    return joined.groupBy("release_year").agg(
        F.sum("_n").alias("ratings"),
        F.count(F.lit(1)).alias("movies"),
        _mean_expr(F.sum("_sum"), F.sum("_n")).alias("average_rating"),
    )


def _mean_expr(total, n):
    return F.try_divide(total.cast("double"), n)


def approx_movie_users(spark: SparkSession, data_dir: str, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct raters per movie from mergeable sketches, which stay small for
    movies with few ratings. The relative error is about 1 / sqrt(2 ** ``log_buckets``)."""
    valid = valid_ratings(spark, data_dir)
    return valid.groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_buckets)).alias("est_users"))


def approx_movie_median(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median rating per movie (one of its ratings) with rank error at most
    1/accuracy, from mergeable quantile summaries."""
    valid = valid_ratings(spark, data_dir)
    return valid.groupBy("movie_id").agg(
        F.percentile_approx("rating", 0.5, accuracy).cast("int").alias("median_rating"))


def rating_feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day of the feed: lines as delivered, re-delivered copies, distinct
    lines, valid lines and rejected lines per reason, for monitoring the feed's health.

    The feed is read once: copies are counted while they are folded into one line, which is
    then classified. Files whose path names no day share the row without a date.
    """
    lines = rp.dealt_lines(_lines(spark, data_dir)).groupBy("src_file", "line_no", "line").agg(F.count(F.lit(1)).alias("copies"))
    return (rp.classify_distinct_lines(lines, keep=("copies",))
            .groupBy(rp.delivery_date("src_file").alias("delivery_date")).agg(
                F.sum("copies").alias("delivered_lines"),
                (F.sum("copies") - F.count(F.lit(1))).alias("redelivered_lines"),
                F.count(F.lit(1)).alias("distinct_lines"),
                F.count_if(F.col("reason").isNull()).alias("valid_lines"),
                *[F.count_if(F.col("reason") == r).alias(f"{r}_lines") for r in rp.REASONS]))


# ---------------------------------------------------------------------------
# Ratings over time


def ratings_catalog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating with the title and genres that its movie's catalog record had when the
    rating was given.

    Reads the maintained version history, so catalog changes never alter what earlier ratings
    show. Ratings of unknown movies, or from before a movie's first version, keep null columns.
    """
    ratings = valid_ratings(spark, data_dir).drop("date")
    return join_in_force(ratings, catalog_history(spark, data_dir), "movie_id", "rated_at",
                         ["title", "genres", "valid_from"])


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For users grouped by the month of their first rating: how many rated in each later month.

    Each user's active months are gathered once (a user has at most as many as the feed spans),
    which gives both the cohort and the months to count. Ratings are shuffled as one set of months per task
    and user.
    """
    month = F.year("date") * 12 + F.month("date") - 1
    users = valid_ratings(spark, data_dir).groupBy("user_id").agg(F.collect_set(month).alias("months"))
    active = users.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(
        F.count(F.lit(1)).alias("active_users"))
    # Everybody is active in the month that starts their cohort.
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_users"))).over(Window.partitionBy("first"))
    return counts.withColumn("cohort_users", size).select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_later", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retained"))


def movie_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's mean rating next to a score free of its raters' habits.

    Every user and every movie gets an offset from the overall mean, fitted together over each user's latest
    ratings. Movies with few ratings stay near the mean.
    """
    mean, movies = fit_offsets(user_movie_latest(spark, data_dir), "user_id", "movie_id", "rating")
    return movies.select("movie_id", F.col("rows").alias("ratings"), F.col("average").alias("average_rating"),
                         (F.lit(mean) + F.col("offset")).alias("adjusted_rating"))


def rating_volume_breaks(spark: SparkSession, data_dir: str, penalty: float = PENALTY) -> DataFrame:
    """Each movie's days cut into runs of steady daily volume, so that every start but the first is a day
    on which interest changed lastingly.

    All movies cover the same period, from the first to the last rating of any. Ratings are counted per
    movie and day first, so the movie that everybody rates is as much work as any other.
    """
    daily = stage(valid_ratings(spark, data_dir).groupBy("movie_id", "date").agg(F.count(F.lit(1)).alias("n")), "daily-ratings")
    first, length = daily.agg(F.min("date"), F.datediff(F.max("date"), F.min("date")) + 1).first()
    day = F.datediff("date", F.lit(first).cast("date")).alias("day")
    movies = daily.groupBy("movie_id").agg(F.array_sort(F.collect_list(F.struct(day, "n"))).alias("days"))

    @F.pandas_udf("array<struct<first: int, after: int, ratings: bigint>>")
    def cut(days: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series(cheapest_cuts([(np.asarray(d), np.asarray(n)) for d, n in zip(days, counts, strict=True)], length, penalty))

    runs = movies.select("movie_id", F.inline(cut("days.day", "days.n")))
    start = F.lit(first).cast("date")
    return runs.select("movie_id", F.date_add(start, F.col("first")).alias("start_date"), F.date_add(start, F.col("after") - 1).alias("end_date"),
                       "ratings", (F.col("ratings") / (F.col("after") - F.col("first"))).alias("per_day"))
