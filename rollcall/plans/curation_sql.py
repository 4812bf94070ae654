"""DuckDB reference queries for the ``curation`` jobs."""

from rollcall.plans.common_sql import (
    ARCHIVE,
    POST_TEXT,
    SEPARATOR,
    TYPES,
    WORD,
    lower_words,
    token_set,
)

TYPED_DICTIONARY = f"""
WITH {TYPES}
SELECT entry_id, coalesce(types.entity_type, 'Person') AS entity_type, parent_type, entity,
    lower(entity) AS term, types.entity_type IS NULL AS is_fallback
FROM gazetteer LEFT JOIN types ON gazetteer.entity_type = types.entity_type
"""

DICTIONARY_AUDIT = f"""
WITH terms AS (
    SELECT lower(entity) AS term, count(*) AS n_entries, min(entry_id) AS first_entry_id, [
        CASE WHEN count(DISTINCT (entity_type, entity)) < count(*) THEN 'repeated' END,
        CASE WHEN count(DISTINCT entity) > 1 THEN 'case_variants' END,
        CASE WHEN count(DISTINCT entity_type) > 1 THEN 'several_types' END,
        CASE WHEN bool_or(entity = '' OR regexp_matches(entity, {SEPARATOR})) THEN 'unmatchable' END
    ] AS findings
    FROM gazetteer GROUP BY term
)
SELECT * FROM (SELECT term, unnest(findings) AS finding, n_entries, first_entry_id FROM terms)
WHERE finding IS NOT NULL
"""

UNUSED_ENTITIES = f"""
WITH {ARCHIVE}
SELECT entry_id, entity_type, entity,
    CASE WHEN entity = '' OR regexp_matches(entity, {SEPARATOR}) THEN 'unmatchable'
         WHEN lower(entity) IN (SELECT unnest({token_set()}) FROM posts) THEN 'only_in_filtered'
         ELSE 'not_seen' END AS reason
FROM gazetteer WHERE lower(entity) NOT IN (SELECT token FROM kept_tokens)
"""

CANDIDATE_ENTITIES = rf"""
WITH {ARCHIVE}
SELECT lower(written) AS word, count(DISTINCT post_id) AS n_posts, count(*) AS occurrences,
    count(*) FILTER (regexp_matches(written, '^\p{{Lu}}')) AS capitalized
FROM (SELECT post_id, unnest(regexp_extract_all({POST_TEXT}, '{WORD}')) AS written FROM kept)
WHERE lower(written) NOT IN (SELECT unnest({lower_words("entity")}) FROM gazetteer)
GROUP BY word HAVING n_posts >= 3 AND 5 * capitalized >= 4 * occurrences
"""

MISSPELLED_ENTITIES = rf"""
WITH {ARCHIVE}, terms AS (
    SELECT DISTINCT lower(entity) AS term FROM gazetteer
), unlisted AS (
    SELECT token, count(*) AS n_posts FROM kept_tokens
    WHERE regexp_full_match(token, '\p{{L}}+') AND token NOT IN (SELECT term FROM terms)
    GROUP BY ALL
)
-- One edit can't touch both the first and the last two letters of a long term.
SELECT DISTINCT token, term, n_posts
FROM (SELECT *, unnest([left(token, 2) || '-', '-' || right(token, 2)]) AS edge FROM unlisted)
JOIN (SELECT *, unnest([left(term, 2) || '-', '-' || right(term, 2)]) AS edge FROM terms)
    USING (edge)
WHERE regexp_full_match(term, '\p{{L}}{{6,}}') AND abs(length(token) - length(term)) <= 1
    AND (token IN list_transform(range(length(term)), lambda i: term[:i] || term[i + 2:])
        OR term IN list_transform(range(length(token)), lambda i: token[:i] || token[i + 2:])
        OR length(token) = length(term)
            AND len(list_filter(range(length(term)), lambda i: term[i + 1] <> token[i + 1])) = 1)
"""

MATCHER_ACCURACY = f"""
WITH found AS (
    SELECT DISTINCT sample_id, entity_type, token AS term, true AS is_found
    FROM (
        SELECT sample_id, unnest({token_set()}) AS token FROM labeled_posts WHERE marks IS NOT NULL
    ) JOIN gazetteer ON token = lower(entity)
), marked AS (
    SELECT DISTINCT sample_id, mark.entity_type, lower(mark.entity) AS term, true AS is_marked
    FROM (SELECT sample_id, unnest(marks) AS mark FROM labeled_posts)
    WHERE mark.entity_type IS NOT NULL AND mark.entity IS NOT NULL
)
SELECT entity_type, count(*) FILTER (is_found AND is_marked) AS n_correct,
    count(*) FILTER (is_marked IS NULL) AS n_spurious,
    count(*) FILTER (is_found IS NULL) AS n_missed,
    n_correct / nullif(count(is_found), 0) AS match_precision,
    n_correct / nullif(count(is_marked), 0) AS match_recall
FROM found FULL JOIN marked USING (sample_id, entity_type, term) GROUP BY entity_type
"""
