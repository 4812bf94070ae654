"""DuckDB reference queries for the final state of each ``backfills`` job."""

from rollcall.plans.common_sql import ARCHIVE, DICTIONARY, FEEDS, KEPT, token_set

FEED_SNAPSHOT_MERGE = f"""
WITH {FEEDS}
SELECT url, fetch_id, fetched_at, len(elements) AS n_posts
FROM listings ANTI JOIN unsound USING (fetch_id)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

DOWNLOAD_LOG_RETENTION = f"""
WITH {FEEDS}
SELECT fetch_id, url, fetched_at,
    CASE WHEN epoch_us(fetched_at) >= max(epoch_us(fetched_at)) OVER () - 28 * 86400000000
         THEN 'recent'
         WHEN attempt_no = max(attempt_no) OVER of_url THEN 'latest'
         WHEN attempt_no = max(attempt_no) FILTER (status = 'ok') OVER of_url
         THEN 'last_usable' END AS reason,
    sha256(body) AS sha256
FROM attempts JOIN feed_responses USING (fetch_id, url, fetched_at)
WINDOW of_url AS (PARTITION BY url)
QUALIFY reason IS NOT NULL
"""

POST_UPSERT = """
SELECT post_id, feed_id, author_id, title, selftext, created_at, fetched_at,
    min(fetched_at) OVER (PARTITION BY post_id) AS first_fetched_at
FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
"""

INCREMENTAL_ENTITY_COUNTS = f"""
SELECT entity_type, entity, count(*) AS n
FROM (SELECT unnest({token_set()}) AS token FROM ({POST_UPSERT}) WHERE {KEPT})
JOIN gazetteer ON token = lower(entity) GROUP BY ALL
"""

DICTIONARY_RELEASE_RECOUNT = f"""
WITH {ARCHIVE}, {DICTIONARY}
SELECT entity_type, entity, count(*) FILTER (folder = 'current') AS n_current,
    count(*) FILTER (folder = 'next') AS n_next,
    CASE WHEN n_current = 0 THEN 'added' WHEN n_next = 0 THEN 'removed' ELSE 'recounted' END
        AS change
FROM kept_tokens JOIN dictionary_entries ON token = lower(entity)
GROUP BY entity_type, entity HAVING n_current <> n_next
"""
