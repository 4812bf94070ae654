"""DuckDB reference queries for the ``ingestion`` jobs."""

from rollcall.plans.common_sql import (
    DICTIONARY,
    FEEDS,
    KEPT,
    SUBSCRIPTIONS,
    json_string,
    utc_date,
)

SUBSCRIPTION_SCAN = f"""
WITH {SUBSCRIPTIONS}
SELECT *, name IS NOT NULL AND url IS NOT NULL AS is_valid FROM manifest_entries
"""

VALID_SUBSCRIPTIONS = f"WITH {SUBSCRIPTIONS} SELECT * FROM subscriptions"

SUBSCRIPTION_CATALOG = f"""
WITH {SUBSCRIPTIONS}, usual_names AS (
    SELECT url, name FROM subscriptions GROUP BY url, name
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY count(*) DESC, name) = 1
), demand AS (
    SELECT url, count(*) AS subscriptions, count(DISTINCT manifest_id) AS manifests
    FROM subscriptions GROUP BY ALL
), downloaded AS (
    SELECT url, max(fetched_at) AS last_downloaded_at
    FROM feed_responses WHERE body IS NOT NULL GROUP BY ALL
)
SELECT * FROM usual_names JOIN demand USING (url) LEFT JOIN downloaded USING (url)
"""

DICTIONARY_SCAN = f"WITH {DICTIONARY} SELECT * FROM dictionary_lines"

DICTIONARY_UNION = f"WITH {DICTIONARY} SELECT * FROM dictionary_entries"

FEED_PARSE = f"""
WITH {FEEDS}
SELECT fetch_id, count(pos) AS n_posts,
    coalesce(list(title ORDER BY pos) FILTER (pos IS NOT NULL), []) AS titles,
    coalesce(list(selftext ORDER BY pos) FILTER (pos IS NOT NULL), []) AS selftexts
FROM attempts LEFT JOIN feed_posts USING (fetch_id) GROUP BY fetch_id
"""

FEED_STATUS = f"""
WITH {FEEDS}
SELECT fetch_id, status, count(pos) AS n_posts, arg_min(title, pos) AS first_title
FROM attempts LEFT JOIN feed_posts USING (fetch_id) GROUP BY ALL
"""

FLATTEN_POSTS = (
    f"WITH {FEEDS} SELECT fetch_id, pos, url, title, selftext FROM feed_posts"
)

INGEST_COUNTERS = f"""
WITH {FEEDS}
SELECT {utc_date("attempts.fetched_at")} AS fetch_date,
    count(DISTINCT fetch_id) FILTER (status <> 'fetch_failed') AS feeds_success,
    count(*) FILTER (status = 'fetch_failed') AS feeds_failed,
    count(*) FILTER (status = 'parse_failed') AS feeds_unparsed,
    count(pos) AS posts_success,
    count(pos) FILTER (NOT {KEPT}) AS posts_filtered
FROM attempts LEFT JOIN feed_posts USING (fetch_id) GROUP BY ALL
"""

FEED_HEALTH = f"""
WITH {FEEDS}, streaks AS (
    SELECT *, attempt_no - coalesce(max(attempt_no) FILTER (status = 'ok')
        OVER (PARTITION BY url ORDER BY attempt_no), 0) AS streak
    FROM attempts
)
SELECT url, count(*) AS attempts,
    count(*) FILTER (status = 'fetch_failed') AS fetch_failed,
    count(*) FILTER (status = 'parse_failed') AS parse_failed,
    arg_max(status, attempt_no) AS last_status,
    max(fetched_at) FILTER (status = 'ok') AS last_ok_at,
    arg_max(streak, attempt_no) AS failing_streak, max(streak) AS longest_streak
FROM streaks GROUP BY ALL
"""

FEED_NEW_POSTS = f"""
WITH {FEEDS}, sightings AS (
    SELECT DISTINCT fetch_id, title, selftext,
        attempt_no = min(attempt_no) OVER (PARTITION BY url, title, selftext) AS is_new,
        attempt_no > min(attempt_no) OVER (PARTITION BY url) AS follows_posts
    FROM feed_posts JOIN attempts USING (fetch_id, url)
)
SELECT fetch_id, url, count(title) AS n_posts, count(*) FILTER (is_new) AS n_new,
    coalesce(bool_and(is_new AND follows_posts), false) AS possible_gap
FROM attempts LEFT JOIN sightings USING (fetch_id) WHERE status = 'ok' GROUP BY fetch_id, url
"""

FEED_FIELD_AUDIT = f"""
WITH {FEEDS}, records AS (
    SELECT fetched_at, json_extract(child, '$.data') AS record
    FROM children WHERE json_type(child, '$.data') = 'OBJECT'
), fields AS (
    SELECT fetched_at, unnest(json_keys(record)) AS field, unnest(json_type(record, '$.*')) AS type
    FROM records
)
SELECT field,
    CASE WHEN type = 'VARCHAR' THEN 'string'
         WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(type) END AS kind,
    count(*) AS n, count(*) / (SELECT count(*) FROM records) AS share,
    min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM fields GROUP BY field, kind
"""

SALVAGED_POSTS = f"""
WITH {FEEDS}
SELECT fetch_id, pos, url, title, selftext, n_unsound
FROM children JOIN unsound USING (fetch_id) WHERE title IS NOT NULL AND selftext IS NOT NULL
"""

ARCHIVE_FROM_DOWNLOADS = f"""
WITH {FEEDS}, sightings AS (
    SELECT *, {json_string("child", "$.data.id")} AS post_key,
        CASE WHEN json_type(child, '$.data.created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN json_extract(child, '$.data.created_utc')::DOUBLE END AS seconds
    FROM children ANTI JOIN unsound USING (fetch_id)
)
SELECT url, post_key, {json_string("child", "$.data.author")} AS author, title, selftext,
    CASE WHEN seconds BETWEEN 0 AND 4102444800 THEN to_timestamp(floor(seconds)) END AS created_at,
    min(fetched_at) OVER post AS first_fetched_at, fetched_at AS last_fetched_at,
    count(DISTINCT fetch_id) OVER post AS n_downloads
FROM sightings WHERE post_key <> ''
WINDOW post AS (PARTITION BY url, post_key)
QUALIFY row_number() OVER (post ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) = 1
"""
