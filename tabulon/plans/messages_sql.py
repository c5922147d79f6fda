"""Expected results in SQL (DuckDB dialect) for the broker message jobs.

Each constant states, over views named after the stored tables, what the job of the same
name returns. The test suite runs both and compares them; the Spark jobs do not use these.
"""

from .ratings_sql import RATINGS_VALIDATE_SQL, USER_MOVIE_LATEST_SQL

MESSAGES_DEDUP_SQL = "SELECT DISTINCT * FROM broker_messages"

# Well-formed JSON text of a value, or NULL.
_VALID = "CASE WHEN json_valid(value) THEN value END"

IP_OCCURRENCE_COUNT_SQL = f"""
WITH j AS (SELECT {_VALID} AS jv FROM broker_messages),
a AS (SELECT unnest(json_extract_string(jv, '$.ips[*]')) AS ip
      FROM j WHERE json_type(jv) = 'OBJECT' AND json_type(jv, '$.ips') = 'ARRAY')
SELECT ip, count(*) AS count FROM a GROUP BY 1
"""

MESSAGE_PARSE_REPORT_SQL = f"""
WITH j AS (SELECT topic_partition, msg_offset, {_VALID} AS jv FROM broker_messages)
SELECT topic_partition, msg_offset,
       CASE WHEN json_type(jv) = 'OBJECT' AND json_type(jv, '$.user') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(jv, '$.user') AS BIGINT) END AS user,
       CASE WHEN json_type(jv) = 'OBJECT' AND json_type(jv, '$.ips') = 'ARRAY'
            THEN CAST(json_array_length(jv, '$.ips') AS INTEGER) END AS ip_count,
       coalesce(json_type(jv) <> 'OBJECT', true) AS corrupt
FROM j
"""

# De-duplicated records parsed into user, ts and ips (each NULL unless of the right type).
_PARSED = f"""
WITH d AS (SELECT DISTINCT topic, topic_partition, msg_offset, broker_ts, value FROM broker_messages),
j AS (SELECT topic, topic_partition, msg_offset, broker_ts, {_VALID} AS jv FROM d)
SELECT topic, topic_partition, msg_offset, broker_ts, coalesce(json_type(jv) <> 'OBJECT', true) AS corrupt,
  CASE WHEN json_type(jv) = 'OBJECT' AND json_type(jv, '$.user') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(jv, '$.user') AS BIGINT) END AS user,
  CASE WHEN json_type(jv) = 'OBJECT' AND json_type(jv, '$.ts') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(jv, '$.ts') AS BIGINT) END AS ts,
  CASE WHEN json_type(jv) = 'OBJECT' AND json_type(jv, '$.ips') = 'ARRAY'
       THEN json_extract_string(jv, '$.ips[*]') END AS ips
FROM j
"""

MESSAGES_INGEST_SQL = f"""
SELECT topic, topic_partition, msg_offset, broker_ts, user, ips, ts FROM ({_PARSED}) WHERE NOT corrupt
"""


def _addresses(where: str) -> str:
    return f"""
SELECT * FROM (
  SELECT topic, topic_partition, msg_offset, user, ts,
         nullif(lower(trim(unnest(ips))), '') AS address
  FROM ({_PARSED}) WHERE ips IS NOT NULL AND {where})
WHERE address IS NOT NULL
"""


_WITH_USER = _addresses("user IS NOT NULL")
_ANY_USER = _addresses("true")
_WITH_TS = _addresses("ts IS NOT NULL")

IP_USER_FANOUT_SQL = f"""
SELECT address, count(DISTINCT user) AS users,
       count(DISTINCT (topic, topic_partition, msg_offset)) AS messages, count(*) AS occurrences
FROM ({_WITH_USER}) GROUP BY 1
"""

IP_FIRST_LAST_SQL = f"""
SELECT address, to_timestamp(min(ts)) AS first_seen,
       to_timestamp(max(ts)) AS last_seen
FROM ({_WITH_TS}) GROUP BY 1
"""

USER_IP_COUNT_SQL = f"""
WITH m AS (SELECT * FROM ({_PARSED}) WHERE ips IS NOT NULL AND user IS NOT NULL),
a AS (SELECT user, count(DISTINCT address) AS addresses FROM ({_WITH_USER}) GROUP BY 1)
SELECT m.user, coalesce(a.addresses, 0) AS addresses,
       count(DISTINCT (m.topic, m.topic_partition, m.msg_offset)) AS messages
FROM m LEFT JOIN a ON m.user = a.user GROUP BY m.user, a.addresses
"""

_PART = "TRY_CAST(split_part(address, '.', {i}) AS INTEGER)"
_IS_V4 = (r"regexp_full_match(address, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+') AND "
          + " AND ".join(f"{_PART.format(i=i)} <= 255" for i in range(1, 5)))
_SUBNET = (" || '.' || ".join(f"CAST({_PART.format(i=i)} AS VARCHAR)" for i in range(1, 4))
           + " || '.0/24'")

IP_SUBNET_COUNTS_SQL = f"""
SELECT {_SUBNET} AS subnet, count(*) AS occurrences, count(DISTINCT address) AS addresses,
       count(DISTINCT user) AS users
FROM ({_WITH_USER}) WHERE {_IS_V4} GROUP BY 1
"""

TOP_IPS_SQL = f"""
WITH c AS (SELECT address, count(*) AS occurrences FROM ({_ANY_USER}) GROUP BY 1),
r AS (SELECT CAST(rank() OVER (ORDER BY occurrences DESC) AS INTEGER) AS rank, address,
             occurrences FROM c)
SELECT * FROM r WHERE rank <= 10
"""

USER_SESSIONS_SQL = f"""
WITH m AS (SELECT * FROM ({_PARSED}) WHERE user IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800 THEN 1 ELSE 0 END
                AS opens
      FROM m WINDOW w AS (PARTITION BY user ORDER BY ts)),
g AS (SELECT *, sum(opens) OVER (PARTITION BY user ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
      FROM s),
a AS (SELECT user, sid, count(DISTINCT address) AS addresses FROM (
        SELECT user, sid, nullif(lower(trim(unnest(ips))), '') AS address FROM g
        WHERE ips IS NOT NULL) GROUP BY 1, 2)
SELECT g.user, to_timestamp(min(g.ts)) AS session_start,
       to_timestamp(max(g.ts)) AS session_end, count(*) AS messages,
       coalesce(a.addresses, 0) AS addresses
FROM g LEFT JOIN a ON g.user = a.user AND g.sid = a.sid
GROUP BY g.user, g.sid, a.addresses
"""

USER_CROSS_ACTIVITY_SQL = f"""
WITH r AS (SELECT CAST(user_id AS BIGINT) AS user_id, count(*) AS ratings,
                  count(DISTINCT movie_id) AS movies
           FROM ({RATINGS_VALIDATE_SQL}) GROUP BY 1),
m AS (SELECT user AS user_id, count(*) AS messages FROM ({_PARSED}) WHERE user IS NOT NULL
      GROUP BY 1),
a AS (SELECT user AS user_id, count(DISTINCT address) AS addresses FROM ({_WITH_USER})
      GROUP BY 1)
SELECT coalesce(r.user_id, m.user_id) AS user_id, coalesce(r.ratings, 0) AS ratings,
       coalesce(r.movies, 0) AS movies, coalesce(m.messages, 0) AS messages,
       coalesce(a.addresses, 0) AS addresses
FROM r FULL OUTER JOIN (m LEFT JOIN a ON m.user_id = a.user_id) ON r.user_id = m.user_id
"""

BROKER_PARTITION_REPORT_SQL = f"""
WITH o AS (SELECT topic, topic_partition, msg_offset, count(*) AS copies,
                  max(CASE WHEN coalesce(json_type({_VALID}) = 'OBJECT', false) THEN 0 ELSE 1 END)
                    AS corrupt,
                  min(broker_ts) AS first_ts, max(broker_ts) AS last_ts
           FROM broker_messages GROUP BY 1, 2, 3)
SELECT topic, topic_partition, CAST(sum(copies) AS BIGINT) AS records,
       count(*) AS distinct_records, CAST(sum(copies) - count(*) AS BIGINT) AS redelivered,
       CAST(sum(corrupt) AS BIGINT) AS corrupt, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
       min(first_ts) AS first_broker_ts, max(last_ts) AS last_broker_ts
FROM o GROUP BY 1, 2
"""

ADDRESS_RATING_BIAS_SQL = f"""
WITH l AS (SELECT user_id, movie_id, rating FROM ({USER_MOVIE_LATEST_SQL})),
e AS (SELECT a.user_id, a.rating, (m.total - a.rating) / (m.n - 1) AS expected
      FROM l a JOIN (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM l GROUP BY 1) m
        ON a.movie_id = m.movie_id AND m.n > 1),
u AS (SELECT DISTINCT address, user FROM ({_WITH_USER}))
SELECT address, count(DISTINCT user) AS users, count(*) AS ratings, avg(rating) AS average_rating,
       avg(expected) AS expected_rating
FROM u JOIN e ON u.user = e.user_id GROUP BY 1
"""
