"""DuckDB SQL reference queries for the final results of the jobs in ``streams``."""

from rollcall.plans.common_sql import (
    ARCHIVE,
    DICTIONARY,
    FEEDS,
    HELD,
    KEPT,
    MENTIONS,
    POST_LENGTH,
    RANKING_ORDER,
    token_set,
)

STREAM_FEED_INGEST = f"""
WITH {FEEDS}
SELECT url, count(chars) AS posts_stored, coalesce(sum(chars), 0)::BIGINT AS chars_stored,
    count(*) FILTER (status = 'fetch_failed') AS fetch_failed,
    count(*) FILTER (status = 'parse_failed') AS parse_failed
FROM (
    SELECT url, {POST_LENGTH} AS chars, 'ok' AS status FROM feed_posts WHERE {KEPT}
    UNION ALL SELECT url, NULL, status FROM attempts WHERE status <> 'ok'
) GROUP BY url
"""

STREAM_TOP_ENTITIES = f"""
WITH {FEEDS}, {DICTIONARY}
SELECT row_number() OVER (ORDER BY {RANKING_ORDER}) AS rank, *
FROM (
    SELECT entity_type, entity, count(*) AS n
    FROM (SELECT unnest({token_set()}) AS token FROM feed_posts WHERE {KEPT})
    JOIN dictionary_entries ON token = lower(entity) AND folder = 'current' GROUP BY ALL
) QUALIFY rank <= 10
"""

STREAM_ENTITY_COUNTS = f"""
WITH {MENTIONS}
SELECT entity_type, entity, count(*) AS n, max(fetched_at) AS last_fetched_at
FROM mentions GROUP BY ALL
"""

STREAM_FIRST_MENTIONS = f"WITH {HELD} SELECT DISTINCT post_id, term FROM held"

STREAM_WINDOWED_TYPE_COUNTS = f"""
WITH {MENTIONS}
SELECT to_timestamp((floor(epoch(created_at) / 21600) - back) * 21600) AS window_start,
    entity_type, count(*) AS n
FROM (SELECT *, unnest(range(4)) AS back FROM mentions)
WHERE epoch_us(fetched_at) - epoch_us(created_at) <= 24 * 3600000000 GROUP BY ALL
"""

STREAM_ENTITY_SESSIONS = f"""
WITH {HELD}, gaps AS (
    SELECT term, created_at, epoch_us(created_at)
        - lag(epoch_us(created_at)) OVER (PARTITION BY term ORDER BY created_at) AS gap
    FROM held WHERE created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 6 * 3600000000) OVER (PARTITION BY term ORDER BY created_at)
        AS session_no
    FROM gaps
)
SELECT term, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS n
FROM numbered GROUP BY term, session_no
"""

STREAM_DICTIONARY_SWITCH = f"""
WITH {ARCHIVE}, {DICTIONARY}
SELECT entity_type, entity, count(*) AS n
FROM kept_tokens JOIN dictionary_entries ON token = lower(entity)
WHERE folder = if(fetched_at < TIMESTAMPTZ '2025-03-31 00:00:00+00', 'current', 'next')
GROUP BY ALL
"""

STREAM_FEED_ALERTS = """
WITH runs AS (
    SELECT fetch_id, url, fetched_at, body IS NULL AS failed, count(body) OVER (
        PARTITION BY url ORDER BY fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS run_no
    FROM feed_responses
)
SELECT fetch_id, url, fetched_at, if(failed, 'down', 'up') AS alert,
    count(*) FILTER (failed) OVER (PARTITION BY url, run_no ORDER BY fetch_id) AS failures
FROM runs QUALIFY if(failed, failures = 3, failures >= 3)
"""
