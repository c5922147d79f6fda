"""Expected results in SQL (DuckDB dialect) for the final results of the streaming jobs.

After all input is processed, each streaming job must hold exactly what the batch
statement states, however the input was split into batches and however often the job
was restarted. The test suite compares them; the Spark jobs do not use these.
"""

from ..plans.messages_sql import _PARSED
from ..plans.ratings_sql import RATED_MOVIES_JOIN_SQL, RATINGS_VALIDATE_SQL

RATINGS_INCREMENTAL_INGEST_SQL = RATINGS_VALIDATE_SQL

RATINGS_STREAM_YEARLY_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, movie_title, avg(rating) AS average_rating
FROM ({RATED_MOVIES_JOIN_SQL}) GROUP BY 1, 2
"""

IP_COUNTS_STREAM_SQL = f"""
SELECT ip, count(*) AS count
FROM (SELECT unnest(ips) AS ip FROM ({_PARSED}) WHERE ips IS NOT NULL) GROUP BY 1
"""

IP_COUNTS_HOURLY_SQL = f"""
SELECT to_timestamp(ts - ts % 3600) AS hour_start, ip, count(*) AS count
FROM (SELECT ts, unnest(ips) AS ip FROM ({_PARSED}) WHERE ips IS NOT NULL AND ts IS NOT NULL)
GROUP BY 1, 2
"""

RATINGS_NEAR_MESSAGES_SQL = f"""
WITH r AS (SELECT * FROM ({RATINGS_VALIDATE_SQL})
           WHERE coalesce(CAST(regexp_extract(src_file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) - date <= 60, true)),
m AS (SELECT * FROM ({_PARSED})
      WHERE user IS NOT NULL AND ts IS NOT NULL AND epoch_us(broker_ts) - ts * 1000000 <= 604800000000)
SELECT src_file, line_no, topic, topic_partition, msg_offset, user_id, movie_id, rated_at,
       CAST(epoch(rated_at) AS BIGINT) - ts AS seconds_before,
       coalesce(list_sort(list_distinct(list_filter(list_transform(ips, lambda a: lower(trim(a))), lambda a: a <> ''))), []) AS addresses
FROM r JOIN m ON r.user_id = m.user AND epoch(rated_at) - ts BETWEEN 0 AND 86400
"""
