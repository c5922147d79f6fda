"""Expected results in SQL (DuckDB dialect) for the similarity jobs.

Each constant states, over views named after the stored tables, what the job of the same
name returns; the test suite compares the two. The Spark jobs do not use these.
"""

from .ratings_sql import MOVIES_LOAD_SQL, USER_MOVIE_LATEST_SQL

MOVIE_SIMILARITY_SQL = f"""
WITH l AS (SELECT user_id, movie_id, rating FROM ({USER_MOVIE_LATEST_SQL})),
n AS (SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM l GROUP BY 1),
p AS (SELECT a.movie_id AS movie_id, b.movie_id AS neighbour_id,
             sum(a.rating * b.rating) AS dot, count(*) AS co_raters
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
      GROUP BY 1, 2 HAVING count(*) >= 5),
s AS (SELECT p.movie_id, p.neighbour_id, p.dot / (na.norm * nb.norm) AS similarity, p.co_raters
      FROM p JOIN n na ON p.movie_id = na.movie_id JOIN n nb ON p.neighbour_id = nb.movie_id),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id
                                   ORDER BY similarity DESC, neighbour_id) AS rank FROM s)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, neighbour_id, similarity, co_raters
FROM r WHERE rank <= 10
"""

MOVIE_RULES_SQL = f"""
WITH l AS (SELECT user_id AS u, movie_id AS m FROM ({USER_MOVIE_LATEST_SQL}) WHERE rating >= 4),
n AS (SELECT count(DISTINCT u) AS n FROM l),
s1 AS (SELECT m, count(*) AS c FROM l, n GROUP BY m, n HAVING count(*) * 100 >= n),
f AS (SELECT * FROM l WHERE m IN (SELECT m FROM s1)),
s2 AS (SELECT [a.m, b.m] AS s, count(*) AS c FROM f a JOIN f b ON a.u = b.u AND a.m < b.m, n
       GROUP BY 1, n HAVING count(*) * 100 >= n),
s3 AS (SELECT [a.m, b.m, c.m] AS s, count(*) AS c
       FROM f a JOIN f b ON a.u = b.u AND a.m < b.m JOIN f c ON b.u = c.u AND b.m < c.m, n
       GROUP BY 1, n HAVING count(*) * 100 >= n),
given AS (SELECT [m] AS s, c FROM s1 UNION ALL SELECT * FROM s2),
r AS (SELECT list_filter(s, lambda x: x <> also) AS if_liked, also, c
      FROM (SELECT s, unnest(s) AS also, c FROM (SELECT * FROM s2 UNION ALL SELECT * FROM s3)))
SELECT if_liked, also AS also_liked, r.c AS users, r.c / n AS support, r.c / given.c AS confidence,
       (r.c / given.c) / (s1.c / n) AS lift
FROM r JOIN given ON r.if_liked = given.s JOIN s1 ON r.also = s1.m, n
WHERE r.c * 10 >= given.c
"""

SIMILAR_TITLES_SQL = rf"""
WITH t AS (SELECT movie_id, movie_title,
                  list_distinct(regexp_extract_all(lower(movie_title), '[\p{{L}}\p{{Nd}}]+')) AS w FROM ({MOVIES_LOAD_SQL})),
p AS (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, a.movie_title AS title_a, b.movie_title AS title_b,
             len(list_intersect(a.w, b.w)) AS common, len(a.w) + len(b.w) AS total
      FROM t a JOIN t b ON a.movie_id < b.movie_id)
SELECT movie_a, movie_b, title_a, title_b, common / (total - common) AS similarity
FROM p WHERE common > 0 AND common * 10 >= 7 * (total - common)
"""
