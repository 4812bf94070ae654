"""DuckDB SQL reference queries for the jobs in ``reports``."""

from rollcall.plans.common_sql import (
    DICTIONARY,
    FEEDS,
    KEPT,
    POST_LENGTH,
    RANKING_ORDER,
    SUBSCRIPTIONS,
    TYPES,
    token_set,
    utc_date,
)

_RUN = f"""{SUBSCRIPTIONS}, {FEEDS}, latest AS (
    SELECT * FROM attempts QUALIFY attempt_no = max(attempt_no) OVER (PARTITION BY url)
), downloads AS (
    SELECT manifest_id, pos, fetch_id, coalesce(status, 'fetch_failed') AS status
    FROM subscriptions LEFT JOIN latest USING (url)
), run_posts AS (
    SELECT manifest_id, title, selftext, {KEPT} AS is_kept, {POST_LENGTH} AS chars
    FROM downloads JOIN feed_posts USING (fetch_id)
), stats AS (
    SELECT
        (SELECT count(*) FROM downloads WHERE status <> 'fetch_failed') AS feeds_success,
        (SELECT count(*) FROM downloads WHERE status = 'fetch_failed') AS feeds_failed,
        count(*) AS posts_success,
        0::BIGINT AS posts_failed,
        count(*) FILTER (NOT is_kept) AS posts_filtered,
        coalesce(sum(chars) FILTER (is_kept) // count(*) FILTER (is_kept), 0)::BIGINT AS avg_chars
    FROM run_posts
)"""

_REPORT = f"""{_RUN}, {DICTIONARY}, {TYPES},
folders(folder) AS (VALUES ('current'), ('damaged'), ('absent')),
run_mentions AS (
    SELECT manifest_id, folder, entity_type, entity
    FROM (SELECT manifest_id, unnest({token_set()}) AS token FROM run_posts WHERE is_kept)
    JOIN dictionary_entries ON token = lower(entity)
), current_mentions AS (
    SELECT * FROM run_mentions WHERE folder = 'current'
), leaders AS (
    SELECT row_number() OVER (ORDER BY {RANKING_ORDER}) AS rank, *
    FROM (SELECT entity_type, entity, count(*) AS n FROM current_mentions GROUP BY ALL)
    QUALIFY rank <= 10
), type_totals AS (
    SELECT 0::BIGINT AS type_order, 'total' AS entity_type, count(*) AS n FROM current_mentions
    UNION ALL
    SELECT type_order, entity_type, count(entity)
    FROM types LEFT JOIN current_mentions USING (entity_type) GROUP BY ALL
)"""

PROCESSING_STATS = f"WITH {_RUN} SELECT * FROM stats"

TOP_ENTITIES = f"WITH {_REPORT} SELECT * FROM leaders"

TYPE_SUMMARY = f"WITH {_REPORT} SELECT * FROM type_totals"

REPORT_LINES = f"""
WITH {_REPORT}
SELECT * FROM (
    SELECT 'processing' AS section, unnest(range(1, 7)) AS line_no,
        unnest(['feeds_success', 'feeds_failed', 'posts_success', 'posts_failed',
                'posts_filtered', 'avg_chars']) AS label,
        unnest([feeds_success, feeds_failed, posts_success, posts_failed,
                posts_filtered, avg_chars]) AS value
    FROM stats
    UNION ALL SELECT 'top_entities', rank, '[Type=' || entity_type || '] ' || entity, n FROM leaders
    UNION ALL SELECT 'types', type_order + 1, entity_type, n FROM type_totals
) WHERE EXISTS (SELECT * FROM run_posts WHERE is_kept)
"""

ENTITY_REPORT = REPORT_LINES

INGEST_ISSUES = f"""
WITH {_REPORT}
SELECT 'manifest' AS stage,
    CASE WHEN content IS NULL THEN 'manifest_not_found' ELSE 'manifest_invalid_json' END AS code,
    manifest_id::VARCHAR AS subject
FROM checked_manifests WHERE NOT is_sound
UNION ALL SELECT 'manifest', 'no_valid_subscriptions', manifest_id::VARCHAR
FROM manifests ANTI JOIN subscriptions USING (manifest_id)
UNION ALL SELECT 'manifest', 'subscription_malformed', manifest_id || '#' || pos
FROM manifest_entries WHERE name IS NULL OR url IS NULL
UNION ALL SELECT 'feed', status, manifest_id || '#' || pos FROM downloads WHERE status <> 'ok'
UNION ALL SELECT 'feed', 'no_valid_posts', manifest_id::VARCHAR
FROM (SELECT manifest_id FROM subscriptions EXCEPT SELECT manifest_id FROM run_posts WHERE is_kept)
UNION ALL SELECT 'dictionary', 'dictionary_dir_missing', folder
FROM folders ANTI JOIN dictionary_files USING (folder)
UNION ALL SELECT 'dictionary', 'dictionary_file_missing', folder || '/' || file_name
FROM (
    SELECT folder, unnest((SELECT list(file_name) FROM file_types)) AS file_name
    FROM folders SEMI JOIN dictionary_files USING (folder)
    EXCEPT SELECT folder, file_name FROM dictionary_files WHERE content IS NOT NULL
)
"""

DAMAGED_DICTIONARY_RUNS = f"""
WITH {_REPORT}
SELECT folder,
    (SELECT count(content) FROM dictionary_files d JOIN file_types USING (file_name)
     WHERE d.folder = f.folder) AS files_loaded,
    (SELECT count(*) FROM dictionary_entries e WHERE e.folder = f.folder) AS entries,
    (SELECT count(DISTINCT (entity_type, entity)) FROM run_mentions m
     WHERE m.folder = f.folder) AS entities_found,
    (SELECT count(*) FROM run_mentions m WHERE m.folder = f.folder) AS mentions
FROM folders f
"""

MANIFEST_RUN_STATS = f"""
WITH {_RUN}, feed_totals AS (
    SELECT manifest_id, count(*) FILTER (status <> 'fetch_failed') AS good,
        count(*) FILTER (status = 'fetch_failed') AS bad
    FROM downloads GROUP BY ALL
), post_totals AS (
    SELECT manifest_id, count(*) AS parsed, count(*) FILTER (is_kept) AS remaining,
        sum(chars) FILTER (is_kept) AS chars
    FROM run_posts GROUP BY ALL
)
SELECT manifest_id,
    CASE WHEN content IS NULL THEN 'manifest_not_found'
         WHEN NOT is_sound THEN 'manifest_invalid_json'
         WHEN good IS NULL THEN 'no_valid_subscriptions'
         WHEN coalesce(remaining, 0) = 0 THEN 'no_valid_posts' ELSE 'ok' END AS outcome,
    coalesce(good, 0) AS feeds_success, coalesce(bad, 0) AS feeds_failed,
    coalesce(parsed, 0) AS posts_success, coalesce(parsed - remaining, 0) AS posts_filtered,
    coalesce(chars // remaining, 0)::BIGINT AS avg_chars
FROM checked_manifests
LEFT JOIN feed_totals USING (manifest_id) LEFT JOIN post_totals USING (manifest_id)
"""

MANIFEST_TOP_ENTITIES = f"""
WITH {_REPORT}
SELECT manifest_id, row_number() OVER (PARTITION BY manifest_id ORDER BY {RANKING_ORDER}) AS rank,
    entity_type, entity, n
FROM (SELECT manifest_id, entity_type, entity, count(*) AS n FROM current_mentions GROUP BY ALL)
QUALIFY rank <= 10
"""

FEED_WARNINGS = f"""
WITH {_RUN}
SELECT manifest_id, pos, name, subscriptions.url, status AS code, error
FROM subscriptions JOIN downloads USING (manifest_id, pos) LEFT JOIN feed_responses USING (fetch_id)
WHERE status <> 'ok'
"""

REPORT_BACKFILL = f"""
WITH {SUBSCRIPTIONS}, {FEEDS}, {DICTIONARY}, {TYPES}, dates AS (
    SELECT DISTINCT {utc_date("fetched_at")} AS report_date FROM feed_responses
), latest AS (
    SELECT * FROM dates JOIN attempts ON {utc_date("fetched_at")} <= report_date
    QUALIFY attempt_no = max(attempt_no) OVER (PARTITION BY report_date, url)
), downloads AS (
    SELECT report_date, fetch_id FROM subscriptions JOIN latest USING (url)
    WHERE status <> 'fetch_failed'
), run_posts AS (
    SELECT report_date, fetch_id, pos, is_kept, chars
    FROM downloads JOIN (SELECT *, {KEPT} AS is_kept, {POST_LENGTH} AS chars FROM feed_posts)
    USING (fetch_id)
), stats AS (
    SELECT report_date, count(*) AS parsed, count(*) FILTER (is_kept) AS remaining,
        sum(chars) FILTER (is_kept) AS chars,
        (SELECT count(*) FROM downloads d WHERE d.report_date = p.report_date) AS good
    FROM run_posts p GROUP BY report_date HAVING remaining > 0
), mentions AS (
    SELECT report_date, entity_type, entity, count(*) AS n
    FROM (SELECT fetch_id, pos, unnest({token_set()}) AS token FROM feed_posts WHERE {KEPT})
    JOIN dictionary_entries ON token = lower(entity) AND folder = 'current'
    JOIN downloads USING (fetch_id) GROUP BY ALL
)
SELECT report_date, 'processing' AS section, unnest(range(1, 7)) AS line_no,
    unnest(['feeds_success', 'feeds_failed', 'posts_success', 'posts_failed',
            'posts_filtered', 'avg_chars']) AS label,
    unnest([good, (SELECT count(*) FROM subscriptions) - good, parsed, 0, parsed - remaining,
            chars // remaining])::BIGINT AS value
FROM stats
UNION ALL SELECT report_date, 'top_entities',
    row_number() OVER (PARTITION BY report_date ORDER BY {RANKING_ORDER}) AS rank,
    '[Type=' || entity_type || '] ' || entity, n
FROM mentions QUALIFY rank <= 10
UNION ALL SELECT report_date, 'types', type_order + 1, entity_type,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM mentions m
     WHERE m.report_date = s.report_date AND t.entity_type IN ('total', m.entity_type))
FROM stats s, (SELECT type_order, entity_type FROM types UNION ALL SELECT 0, 'total') t
"""
