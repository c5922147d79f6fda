"""Publishing clean ratings and their movies as the two text files that others start from."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import number_in_order
from ..session import fresh_path, stage
from .catalog import catalog_upsert
from .ratings import valid_ratings

LOG = logging.getLogger(__name__)

RATINGS_FORMAT = {"sep": "\t", "header": "false"}
# Quotes are doubled inside quoted text, nothing is trimmed, and an empty text is quoted while a missing one isn't.
MOVIES_FORMAT = {"sep": "|", "header": "false", "quote": '"', "escape": '"',
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

RELEASED_RATINGS = "user_id int, movie_id int, rating int, unix_seconds bigint"
RELEASED_MOVIES = "movie_id int, title string, release_date string, video_release_date string, url string, genres string"


def released(ratings: DataFrame, movies: DataFrame, least_movies: int = 20) -> tuple[DataFrame, DataFrame]:
    """The rows of both files: ratings of known movies by users who rated at least ``least_movies`` of them, and
    the movies that still have a rating. Both kinds of ids are numbered anew from 1 without gaps."""
    known = stage(ratings.join(movies.select("movie_id"), "movie_id", "left_semi"), "release-known")
    active = (known.select("user_id", "movie_id").distinct().groupBy("user_id").count()
              .where(F.col("count") >= least_movies))
    kept = stage(known.join(active, "user_id", "left_semi"), "release-kept")
    users, numbers = number_in_order(kept, "user_id", "new_user"), stage(number_in_order(kept, "movie_id", "new_movie"), "release-movies")
    # The order looks random, but a task that runs again gives the same one.
    rows = (kept.join(users, "user_id").join(numbers, "movie_id").orderBy(F.xxhash64("src_file", "line_no"))
            .select(F.col("new_user").cast("int").alias("user_id"), F.col("new_movie").cast("int").alias("movie_id"),
                    "rating", F.unix_seconds("rated_at").alias("unix_seconds")))
    listed = movies.join(numbers, "movie_id").select(
        F.col("new_movie").cast("int").alias("movie_id"), "title", "release_date", "video_release_date", "url",
        F.when(F.col("genres").isNotNull(), F.concat_ws(",", "genres")).alias("genres"))
    return rows, listed


def read_released_movies(spark: SparkSession, path: str) -> DataFrame:
    """The movies file as it was written; texts may hold separators, quotes and line breaks."""
    # The reader takes whatever equals its null value for a missing text, so that mustn't be the empty one.
    return spark.read.schema(RELEASED_MOVIES).options(**MOVIES_FORMAT, multiLine=True, nullValue="\0").csv(path)


def ratings_release(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the ratings file and the movies file to ``folder`` (a new one unless given) and return the ratings
    as they read back."""
    folder = folder or fresh_path(spark, "releases")
    LOG.info("writing the ratings and movies files to %s", folder)
    ratings, movies = released(valid_ratings(spark, data_dir), catalog_upsert(spark, data_dir))
    ratings.write.options(**RATINGS_FORMAT).csv(f"{folder}/ratings")
    movies.write.options(**MOVIES_FORMAT).csv(f"{folder}/movies")
    return spark.read.schema(RELEASED_RATINGS).options(**RATINGS_FORMAT).csv(f"{folder}/ratings")
