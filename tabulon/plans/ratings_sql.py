"""Expected results in SQL (DuckDB dialect) for the ratings jobs.

Each constant states, over views named after the stored tables, what the job of the same
name returns. The test suite runs both and compares them; the Spark jobs do not use these.
"""

_TAB = "chr(9)"
_BLANKS = "' ' || chr(9) || chr(13)"

# Lenient typing of each distinct line that isn't blank.
PARSED_RATINGS_SQL = f"""
WITH lines AS (SELECT DISTINCT src_file, line_no, line FROM rating_lines
               WHERE trim(line, {_BLANKS}) <> ''),
fields AS (
  SELECT trim(string_split(line, {_TAB})[1], {_BLANKS}) AS f1,
         trim(string_split(line, {_TAB})[2], {_BLANKS}) AS f2,
         trim(string_split(line, {_TAB})[3], {_BLANKS}) AS f3,
         trim(string_split(line, {_TAB})[4], {_BLANKS}) AS f4
  FROM lines),
typed AS (
  SELECT CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS INTEGER) END AS movie_id,
         CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS rating,
         CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS epoch
  FROM fields)
SELECT user_id, movie_id, rating,
       DATE '1970-01-01' + TRY_CAST(floor(epoch / 86400.0) AS INTEGER) AS date
FROM typed
"""

RATINGS_LOAD_SQL = f"SELECT * FROM ({PARSED_RATINGS_SQL}) ORDER BY date NULLS FIRST"

MOVIES_LOAD_SQL = """
SELECT CAST(movie_id AS INTEGER) AS movie_id, arg_max(title, updated_at) AS movie_title
FROM movie_catalog GROUP BY movie_id
"""

RATED_MOVIES_JOIN_SQL = f"""
SELECT r.movie_id, r.user_id, r.rating, r.date, m.movie_title
FROM ({PARSED_RATINGS_SQL}) r JOIN ({MOVIES_LOAD_SQL}) m ON r.movie_id = m.movie_id
"""

YEARLY_TITLE_RATING_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, movie_title, avg(rating) AS average_rating
FROM ({RATED_MOVIES_JOIN_SQL})
GROUP BY 1, 2
ORDER BY year DESC NULLS LAST, average_rating DESC NULLS LAST, movie_title
"""

YEARLY_MOVIE_RATING_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, movie_id, movie_title,
       count(*) AS ratings, avg(rating) AS average_rating
FROM ({RATED_MOVIES_JOIN_SQL})
GROUP BY 1, 2, 3
"""

EARLIEST_RATINGS_SQL = f"""
SELECT * FROM ({PARSED_RATINGS_SQL})
ORDER BY date NULLS FIRST, user_id NULLS FIRST, movie_id NULLS FIRST, rating NULLS FIRST
LIMIT 20
"""

RATING_NAME_COUNTS_SQL = f"""
SELECT n.rating, n.rating_name, count(*) AS ratings
FROM ({PARSED_RATINGS_SQL}) r
JOIN (VALUES (1, 'awful'), (2, 'poor'), (3, 'fair'), (4, 'good'), (5, 'excellent'))
     AS n(rating, rating_name) ON r.rating = n.rating
GROUP BY 1, 2
"""

ORPHAN_RATINGS_SQL = f"""
SELECT movie_id, count(*) AS ratings
FROM ({PARSED_RATINGS_SQL})
WHERE movie_id IS NOT NULL
  AND movie_id NOT IN (SELECT CAST(movie_id AS INTEGER) FROM movie_catalog)
GROUP BY 1
"""

MOVIE_TITLE_MERGES_SQL = f"""
SELECT movie_title, count(*) AS movie_count, list_sort(list(movie_id)) AS movie_ids
FROM ({MOVIES_LOAD_SQL})
GROUP BY 1 HAVING count(*) >= 2
"""

# Every distinct line with the first validation rule it breaks (reason NULL when valid).
CLASSIFIED_LINES_SQL = r"""
WITH lines AS (SELECT DISTINCT src_file, line_no, line FROM rating_lines),
b AS (SELECT *, regexp_replace(line, '\r\z', '') AS body FROM lines),
s AS (SELECT *, string_split(body, chr(9)) AS p FROM b),
t AS (SELECT *, trim(p[1]) AS f1, trim(p[2]) AS f2, trim(p[3]) AS f3, trim(p[4]) AS f4 FROM s)
SELECT src_file, line_no, line, f1, f2, f3, f4,
  CASE WHEN body = '' THEN 'empty'
       WHEN len(p) <> 4 THEN 'field_count'
       WHEN NOT (regexp_full_match(f1, '[0-9]+') AND regexp_full_match(f2, '[0-9]+')
                 AND regexp_full_match(f3, '[0-9]+') AND regexp_full_match(f4, '[0-9]+'))
            THEN 'not_integer'
       WHEN NOT (coalesce(TRY_CAST(f1 AS HUGEINT) BETWEEN 1 AND 2147483647, false)
                 AND coalesce(TRY_CAST(f2 AS HUGEINT) BETWEEN 1 AND 2147483647, false)
                 AND coalesce(TRY_CAST(f3 AS HUGEINT) BETWEEN 1 AND 5, false)
                 AND coalesce(TRY_CAST(f4 AS HUGEINT) <= 253402300799, false))
            THEN 'out_of_range'
  END AS reason
FROM t
"""

RATINGS_VALIDATE_SQL = f"""
SELECT src_file, line_no, CAST(f1 AS INTEGER) AS user_id, CAST(f2 AS INTEGER) AS movie_id,
       CAST(f3 AS INTEGER) AS rating,
       to_timestamp(CAST(f4 AS BIGINT)) AS rated_at,
       DATE '1970-01-01' + CAST(CAST(f4 AS BIGINT) // 86400 AS INTEGER) AS date
FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL
"""

RATINGS_QUARANTINE_SQL = f"""
SELECT src_file, line_no, line, reason FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NOT NULL
"""

LATE_RATING_LINES_SQL = f"""
WITH v AS (SELECT *, CAST(regexp_extract(src_file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE)
                     AS delivery_date FROM ({RATINGS_VALIDATE_SQL}))
SELECT delivery_date, count(*) AS lines,
       count(*) FILTER (WHERE date < delivery_date) AS late_lines,
       CAST(max(delivery_date - date) FILTER (WHERE date < delivery_date) AS INTEGER) AS max_days_late
FROM v GROUP BY 1
"""

USER_MOVIE_LATEST_SQL = f"""
SELECT user_id, movie_id,
       arg_max(rating, (rated_at, src_file, line_no)) AS rating,
       max(rated_at) AS rated_at, count(*) AS rating_count
FROM ({RATINGS_VALIDATE_SQL}) GROUP BY 1, 2
"""

MOVIE_RATING_STATS_SQL = f"""
SELECT movie_id, count(*) AS ratings, count(DISTINCT user_id) AS users,
       avg(rating) AS average_rating, stddev_samp(rating) AS sd_rating,
       min(date) AS first_date, max(date) AS last_date
FROM ({RATINGS_VALIDATE_SQL}) GROUP BY 1
"""

MOVIE_RATING_HISTOGRAM_SQL = f"""
SELECT movie_id,
       count(*) FILTER (WHERE rating = 1) AS r1, count(*) FILTER (WHERE rating = 2) AS r2,
       count(*) FILTER (WHERE rating = 3) AS r3, count(*) FILTER (WHERE rating = 4) AS r4,
       count(*) FILTER (WHERE rating = 5) AS r5, count(*) AS total
FROM ({RATINGS_VALIDATE_SQL}) GROUP BY 1
"""

TOP_MOVIES_PER_YEAR_SQL = f"""
WITH c AS (
  SELECT CAST(year(date) AS INTEGER) AS year, movie_id, count(*) AS ratings,
         avg(rating) AS average_rating
  FROM ({RATINGS_VALIDATE_SQL}) GROUP BY 1, 2 HAVING count(*) >= 20),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY average_rating DESC) AS INTEGER)
               AS rank FROM c)
SELECT r.year, r.rank, r.movie_id, m.movie_title, r.ratings, r.average_rating
FROM r LEFT JOIN ({MOVIES_LOAD_SQL}) m ON r.movie_id = m.movie_id
WHERE r.rank <= 10
"""

USER_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS movies,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
       avg(rating) AS average_rating
FROM ({RATINGS_VALIDATE_SQL}) GROUP BY 1
"""

USERS_BELOW_MIN_SQL = f"""
SELECT user_id, count(DISTINCT movie_id) AS movies
FROM ({RATINGS_VALIDATE_SQL}) GROUP BY 1 HAVING count(DISTINCT movie_id) < 20
"""

MONTHLY_RATING_VOLUME_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS ratings,
       count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       avg(rating) AS average_rating
FROM ({RATINGS_VALIDATE_SQL}) GROUP BY 1
"""

DAILY_RATING_COUNTS_SQL = f"""
SELECT date, count(*) AS ratings, avg(rating) AS average_rating
FROM ({RATINGS_VALIDATE_SQL}) GROUP BY 1
"""

ROLLING_MOVIE_RATING_SQL = f"""
WITH d AS (SELECT movie_id, date, count(*) AS day_ratings, sum(rating) AS s
           FROM ({RATINGS_VALIDATE_SQL}) GROUP BY 1, 2)
SELECT a.movie_id, a.date, a.day_ratings,
       CAST(sum(b.day_ratings) AS BIGINT) AS window_ratings,
       sum(b.s) / sum(b.day_ratings) AS avg_30d
FROM d a JOIN d b ON a.movie_id = b.movie_id AND b.date BETWEEN a.date - 29 AND a.date
GROUP BY 1, 2, 3
"""

RATINGS_TIME_SPLIT_SQL = f"""
WITH v AS (SELECT *,
             row_number() OVER (PARTITION BY user_id ORDER BY rated_at, src_file, line_no) AS pos,
             count(*) OVER (PARTITION BY user_id) AS n
           FROM ({RATINGS_VALIDATE_SQL}))
SELECT src_file, line_no, user_id, movie_id, rating, rated_at,
       CASE WHEN pos > floor(0.8 * n) THEN 'test' ELSE 'train' END AS split
FROM v
"""

CATALOG_CURRENT_SQL = """
SELECT DISTINCT ON (movie_id) * FROM movie_catalog ORDER BY movie_id, updated_at DESC
"""

GENRE_YEAR_RATING_SQL = f"""
WITH g AS (SELECT DISTINCT CAST(movie_id AS INTEGER) AS movie_id, unnest(genres) AS genre
           FROM ({CATALOG_CURRENT_SQL}))
SELECT CAST(year(v.date) AS INTEGER) AS year, g.genre, count(*) AS ratings,
       avg(v.rating) AS average_rating
FROM ({RATINGS_VALIDATE_SQL}) v JOIN g ON v.movie_id = g.movie_id
WHERE g.genre IS NOT NULL
GROUP BY 1, 2
"""

RELEASE_YEAR_RATING_SQL = f"""
WITH c AS (
  SELECT CAST(movie_id AS INTEGER) AS movie_id,
         CASE WHEN regexp_full_match(release_date,
                   '[0-9]{{2}}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{{4}}')
              THEN CAST(year(try_strptime(release_date, '%d-%b-%Y')) AS INTEGER) END AS release_year
  FROM ({CATALOG_CURRENT_SQL}))
SELECT c.release_year, count(*) AS ratings, count(DISTINCT v.movie_id) AS movies,
       avg(v.rating) AS average_rating
FROM ({RATINGS_VALIDATE_SQL}) v JOIN c ON v.movie_id = c.movie_id
GROUP BY 1
"""

RATING_FEED_DELIVERY_REPORT_SQL = f"""
WITH per_line AS (SELECT src_file, line_no, count(*) AS copies FROM rating_lines GROUP BY 1, 2),
d AS (SELECT CAST(regexp_extract(src_file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE)
               AS delivery_date,
             sum(copies) AS delivered_lines, sum(copies) - count(*) AS redelivered_lines,
             count(*) AS distinct_lines
      FROM per_line GROUP BY 1),
r AS (SELECT CAST(regexp_extract(src_file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE)
               AS delivery_date,
             count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
             count(*) FILTER (WHERE reason = 'empty') AS empty_lines,
             count(*) FILTER (WHERE reason = 'field_count') AS field_count_lines,
             count(*) FILTER (WHERE reason = 'not_integer') AS not_integer_lines,
             count(*) FILTER (WHERE reason = 'out_of_range') AS out_of_range_lines
      FROM ({CLASSIFIED_LINES_SQL}) GROUP BY 1)
SELECT d.delivery_date, CAST(delivered_lines AS BIGINT) AS delivered_lines,
       CAST(redelivered_lines AS BIGINT) AS redelivered_lines, distinct_lines, valid_lines,
       empty_lines, field_count_lines, not_integer_lines, out_of_range_lines
FROM d JOIN r ON d.delivery_date IS NOT DISTINCT FROM r.delivery_date
"""

RATINGS_CATALOG_AS_OF_SQL = f"""
SELECT v.src_file, v.line_no, v.user_id, v.movie_id, v.rating, v.rated_at,
       c.title, c.genres, c.updated_at AS valid_from
FROM ({RATINGS_VALIDATE_SQL}) v
ASOF LEFT JOIN (SELECT DISTINCT movie_id, title, genres, updated_at::TIMESTAMPTZ AS updated_at FROM movie_catalog) c
  ON v.movie_id = c.movie_id AND v.rated_at >= c.updated_at
"""

USER_COHORT_RETENTION_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, date_trunc('month', date)::DATE AS month FROM ({RATINGS_VALIDATE_SQL})),
u AS (SELECT user_id, min(month) AS cohort_month FROM v GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS cohort_users FROM u GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       cohort_users, count(*) AS active_users, count(*) / cohort_users AS retained
FROM v JOIN u USING (user_id) JOIN n USING (cohort_month) GROUP BY 1, 2, 3
"""

RATINGS_RELEASE_SQL = f"""
WITH k AS (SELECT * FROM ({RATINGS_VALIDATE_SQL}) WHERE movie_id IN (SELECT movie_id FROM movie_catalog)),
r AS (SELECT * FROM k WHERE user_id IN (SELECT user_id FROM k GROUP BY 1 HAVING count(DISTINCT movie_id) >= 20))
SELECT CAST(dense_rank() OVER (ORDER BY user_id) AS INTEGER) AS user_id,
       CAST(dense_rank() OVER (ORDER BY movie_id) AS INTEGER) AS movie_id,
       rating, CAST(epoch(rated_at) AS BIGINT) AS unix_seconds
FROM r
"""
