"""The two released files, against SQL over the stored tables and texts made up to break them."""

import datetime as dt

import pytest
from tabulon.plans import release
from tabulon.plans.ratings_sql import RATINGS_RELEASE_SQL

from .compare import assert_same, duck


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    ratings = release.ratings_release(spark, data_dir, str(tmp_path / "out"))
    assert_same(ratings, duck(data_dir), RATINGS_RELEASE_SQL)
    rows = ratings.collect()
    movies = release.read_released_movies(spark, str(tmp_path / "out/movies")).collect()
    assert sorted(m.movie_id for m in movies) == list(range(1, len(movies) + 1)) == sorted({r.movie_id for r in rows})
    assert {r.user_id for r in rows} == set(range(1, max(r.user_id for r in rows) + 1))
    times = [r.unix_seconds for r in rows]
    assert times != sorted(times)


def test_texts_read_back_unchanged(spark, tmp_path):
    texts = ['a|b', '"quoted" end"', "two\nlines\r\n", " spaces ", "", None, "back\\slash\\", '"', "\u00e9t\u00e9,x", "\t", '\\"|']
    movies = spark.createDataFrame([(7 * k, t, t, None, t, None if t is None else [t, "x"]) for k, t in enumerate(texts)],
                                   "movie_id long, title string, release_date string, video_release_date string, url string, genres array<string>")
    at = dt.datetime(2024, 1, 1)
    ratings = spark.createDataFrame([("f", k, 5, 7 * k, 3, at) for k in range(len(texts))] + [("f", 99, 5, 1, 3, at), ("f", 98, 6, 7, 3, at)],
                                    "src_file string, line_no long, user_id int, movie_id int, rating int, rated_at timestamp")
    kept, listed = release.released(ratings, movies, least_movies=len(texts))
    listed.write.options(**release.MOVIES_FORMAT).csv(str(tmp_path / "movies"))
    got = sorted(release.read_released_movies(spark, str(tmp_path / "movies")).collect())
    assert [(m.title, m.url, m.genres) for m in got] == [(t, t, None if t is None else f"{t},x") for t in texts]
    assert {(r.user_id, r.movie_id) for r in kept.collect()} == {(1, k + 1) for k in range(len(texts))}
