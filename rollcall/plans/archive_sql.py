"""DuckDB reference queries for the ``archive`` jobs."""

from rollcall.plans.common_sql import (
    ARCHIVE,
    HELD,
    KEPT,
    MENTIONS,
    POST_LENGTH,
    POST_TEXT,
    RANKING_ORDER,
    TYPES,
    WORD,
    lower_words,
    tokens,
)

_TYPED_MENTIONS = f"""{MENTIONS}, {TYPES}, typed AS (
    SELECT row_id, feed_id, coalesce(types.entity_type, 'Person') AS own_type, parent_type
    FROM mentions LEFT JOIN types ON mentions.entity_type = types.entity_type
)"""

_PHRASE_MATCHES = f"""{MENTIONS}, fields AS (
    SELECT *, {lower_words("text")} AS words FROM (
        SELECT row_id, post_id, fetched_at, unnest(['title', 'selftext']) AS field,
            unnest([title, selftext]) AS text
        FROM kept
    )
), field_words AS (
    SELECT row_id, field, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM fields
), entry_words AS (
    SELECT entry_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) - 1 AS shift
    FROM (SELECT entry_id, {lower_words("entity")} AS words FROM gazetteer)
), matches AS (
    SELECT row_id, field, entry_id, n_words, place - shift AS first
    FROM field_words JOIN entry_words USING (word) GROUP BY ALL HAVING count(*) = n_words
)"""

NONEMPTY_POSTS = (
    f"SELECT post_id, feed_id, fetched_at, title, selftext FROM posts WHERE {KEPT}"
)

POST_TOKENS = f"WITH {ARCHIVE} SELECT post_id, fetched_at, token FROM kept_tokens"

AVG_POST_LENGTH = f"""
SELECT feed_id, count(chars) AS n_posts, count(*) - count(chars) AS n_filtered,
    coalesce(sum(chars), 0)::BIGINT AS total_chars,
    coalesce(sum(chars) // count(chars), 0)::BIGINT AS avg_chars
FROM (SELECT feed_id, CASE WHEN {KEPT} THEN {POST_LENGTH} END AS chars FROM posts)
GROUP BY feed_id
"""

ENTITY_MENTIONS = f"""
WITH {MENTIONS} SELECT post_id, fetched_at, feed_id, entry_id, entity_type, entity FROM mentions
"""

ENTITY_COUNTS = f"""
WITH {MENTIONS} SELECT entity_type, entity, count(*) AS n FROM mentions GROUP BY ALL
"""

ENTITY_RANKING = f"""
SELECT row_number() OVER (ORDER BY {RANKING_ORDER}) AS rank, * FROM ({ENTITY_COUNTS})
"""

TYPE_COUNTS = f"""
WITH {MENTIONS}
SELECT entity_type, count(*) AS n FROM mentions WHERE entity_type <> 'total' GROUP BY ALL
UNION ALL SELECT 'total', count(*) FROM mentions
"""

TYPE_ROLLUP = f"""
WITH {_TYPED_MENTIONS}
SELECT entity_type, count(*) FILTER (own_type = entity_type) AS n_own, count(row_id) AS n_total,
    count(DISTINCT row_id) AS n_posts
FROM types LEFT JOIN (
    SELECT row_id, own_type, unnest([own_type, parent_type]) AS entity_type FROM typed
) USING (entity_type)
GROUP BY entity_type
"""

TAGGED_POSTS = f"""
WITH {MENTIONS}, tags AS (
    SELECT row_id, list_sort(list(DISTINCT '[' || entity_type || '] ' || entity)) AS labels,
        count(*) AS n
    FROM mentions GROUP BY row_id
)
SELECT post_id, fetched_at, feed_id, coalesce(labels, []) AS entities, coalesce(n, 0) AS n_mentions
FROM kept LEFT JOIN tags USING (row_id)
"""

ENTITY_OCCURRENCES = f"""
WITH {ARCHIVE}, uses AS (
    SELECT row_id, true AS in_title, unnest({tokens("lower(title)")}) AS term FROM kept
    UNION ALL SELECT row_id, false, unnest({tokens("lower(selftext)")}) FROM kept
), per_post AS (
    SELECT row_id, term, count(*) AS n, count(*) FILTER (in_title) AS n_title
    FROM uses WHERE term IN (SELECT lower(entity) FROM gazetteer) GROUP BY ALL
)
SELECT term, count(*) AS n_posts, sum(n)::BIGINT AS occurrences,
    sum(n_title)::BIGINT AS title_occurrences, max(n) AS max_per_post
FROM per_post GROUP BY term
"""

ENTITY_CONTEXTS = f"""
WITH {HELD}, latest AS (
    SELECT * FROM held
    QUALIFY row_number() OVER (PARTITION BY term, post_id ORDER BY fetched_at DESC) = 1
), chosen AS (
    SELECT row_id, term,
        row_number() OVER (PARTITION BY term ORDER BY fetched_at DESC, post_id DESC) AS rank
    FROM latest QUALIFY rank <= 3
), located AS (
    SELECT term, rank, post_id, {tokens(POST_TEXT)} AS written,
        list_position({tokens(f"lower({POST_TEXT})")}, term) AS place
    FROM chosen JOIN kept USING (row_id)
)
SELECT term, rank, post_id,
    array_to_string(written[greatest(place - 5, 1):place + 5], ' ') AS snippet
FROM located
"""

PHRASE_ENTITY_COUNTS = f"""
WITH {_PHRASE_MATCHES}
SELECT entry_id, entity_type, entity, n_phrase, coalesce(n, 0) AS n_token
FROM gazetteer
JOIN (SELECT entry_id, count(DISTINCT row_id) AS n_phrase FROM matches GROUP BY ALL)
    USING (entry_id)
LEFT JOIN (SELECT entry_id, count(*) AS n FROM mentions GROUP BY ALL) USING (entry_id)
"""

ENTITY_SPANS = rf"""
WITH RECURSIVE {_PHRASE_MATCHES}, longest AS MATERIALIZED (
    SELECT * FROM matches
    QUALIFY row_number() OVER (
        PARTITION BY row_id, field, first ORDER BY n_words DESC, entry_id) = 1
), successors AS MATERIALIZED (
    SELECT a.row_id, a.field, a.first, min(b.first) AS next
    FROM longest a JOIN longest b USING (row_id, field)
    WHERE b.first >= a.first + a.n_words GROUP BY ALL
), taken(row_id, field, first) AS (
    SELECT row_id, field, min(first) FROM longest GROUP BY ALL
    UNION ALL SELECT row_id, field, next FROM taken JOIN successors USING (row_id, field, first)
), texts AS (
    SELECT row_id, field, post_id, fetched_at,
        regexp_extract_all(text, '[^\p{{L}}\p{{N}}]*{WORD}') AS pieces
    FROM fields
), spans AS (
    SELECT *, length(array_to_string(pieces[:first + n_words - 1], '')) AS end_pos,
        regexp_replace(array_to_string(pieces[first:first + n_words - 1], ''),
            '^[^\p{{L}}\p{{N}}]*', '') AS surface
    FROM taken JOIN longest USING (row_id, field, first) JOIN texts USING (row_id, field)
)
SELECT DISTINCT post_id, fetched_at, field, end_pos - length(surface) AS start_pos, entry_id,
    surface
FROM spans
"""

FEED_TOP_ENTITIES = f"""
WITH {MENTIONS}
SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY {RANKING_ORDER}) AS rank,
    entity_type, entity, n, n / sum(n) OVER (PARTITION BY feed_id) AS share
FROM (SELECT feed_id, entity_type, entity, count(*) AS n FROM mentions GROUP BY ALL)
QUALIFY rank <= 10
"""

TYPE_TOP_ENTITIES = f"""
SELECT entity_type, row_number() OVER (PARTITION BY entity_type ORDER BY n DESC, entity) AS rank,
    entity, n, n / sum(n) OVER (PARTITION BY entity_type) AS share
FROM ({ENTITY_COUNTS}) QUALIFY rank <= 10
"""

FEED_TYPE_MATRIX = f"""
WITH {_TYPED_MENTIONS}
SELECT feed_id,
    count(*) FILTER (own_type = 'Person') AS n_person,
    count(*) FILTER (own_type = 'Organization') AS n_organization,
    count(*) FILTER (own_type = 'University') AS n_university,
    count(*) FILTER (own_type = 'Place') AS n_place,
    count(*) FILTER (own_type = 'Technology') AS n_technology,
    count(*) FILTER (own_type = 'ProgrammingLanguage') AS n_programming_language,
    count(own_type) AS n_total
FROM (SELECT DISTINCT feed_id FROM posts) LEFT JOIN typed USING (feed_id) GROUP BY feed_id
"""

FEED_DISTINCTIVE_ENTITIES = f"""
WITH {HELD}, counts AS (
    SELECT feed_id, term, count(*) AS n, sum(count(*)) OVER (PARTITION BY term) AS n_term
    FROM held GROUP BY feed_id, term
), sizes AS (
    SELECT feed_id, count(*) AS n_feed, sum(count(*)) OVER () AS n_all FROM kept GROUP BY feed_id
)
SELECT feed_id,
    row_number() OVER (PARTITION BY feed_id ORDER BY n / n_term DESC, n DESC, term) AS rank,
    term, n, (n / n_feed) / (n_term / n_all) AS lift
FROM counts JOIN sizes USING (feed_id) WHERE n >= 3 QUALIFY rank <= 5
"""
