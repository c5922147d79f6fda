"""Expected results in SQL (DuckDB dialect) for the catalog maintenance jobs.

Each constant states, over views named after the stored tables, what the job of the same
name returns. The test suite runs both and compares them; the Spark jobs do not use these.
"""

CATALOG_UPSERT_SQL = """
SELECT DISTINCT ON (movie_id) movie_id, title, release_date, video_release_date, url, genres,
       updated_at
FROM movie_catalog ORDER BY movie_id, updated_at DESC
"""

CATALOG_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT movie_id, title, genres, updated_at AS valid_from FROM movie_catalog)
SELECT movie_id, title, genres, valid_from,
       lead(valid_from) OVER (PARTITION BY movie_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY movie_id ORDER BY valid_from) IS NULL AS is_current
FROM v
"""
