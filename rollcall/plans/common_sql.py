"""DuckDB expressions and CTEs shared by the ``*_sql`` modules."""

KEPT = r"(title <> '' AND regexp_matches(selftext, '[^\x00-\x20]'))"
POST_TEXT = "concat_ws(' ', title, selftext)"
POST_LENGTH = r"""(length(title || selftext)
    + len(regexp_extract_all(title || selftext, '[\x{10000}-\x{10FFFF}]')))"""
SEPARATOR = r"'[ \t-\r]'"
WORD = r"[\p{L}\p{N}]+[+#]*"
RANKING_ORDER = "n DESC, entity_type, entity"


def tokens(text: str) -> str:
    """Build a SQL expression that splits ``text`` into a list of tokens."""
    return f"list_filter(regexp_split_to_array({text}, {SEPARATOR}), lambda t: t <> '')"


def token_set(text: str = POST_TEXT) -> str:
    """Build a SQL expression for the list of distinct lowercase tokens in ``text``."""
    return f"list_distinct({tokens(f'lower({text})')})"


def lower_words(text: str) -> str:
    """Build a SQL expression for the list of lowercased words in ``text``."""
    return f"list_transform(regexp_extract_all({text}, '{WORD}'), lambda w: lower(w))"


def json_string(document: str, path: str) -> str:
    """Build a SQL expression for the value at a JSON path, or null if it is not a string."""
    return (
        f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' "
        f"THEN json_extract_string({document}, '{path}') END"
    )


def utc_date(timestamp: str) -> str:
    """Build a SQL expression for the UTC date of ``timestamp``."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


TYPES = """types(type_order, entity_type, parent_type) AS (VALUES
    (1, 'Person', NULL), (2, 'Organization', NULL), (3, 'University', 'Organization'),
    (4, 'Place', NULL), (5, 'Technology', NULL), (6, 'ProgrammingLanguage', 'Technology')
)"""

SUBSCRIPTIONS = f"""manifest_documents AS (
    SELECT manifest_id, content, CASE WHEN json_valid(content) THEN content END AS document
    FROM manifests
), checked_manifests AS (
    SELECT *, coalesce(json_type(document) = 'ARRAY'
        AND len(list_filter(json_type(document, '$[*]'), lambda k: k <> 'OBJECT')) = 0,
        false) AS is_sound
    FROM manifest_documents
), manifest_elements AS (
    SELECT manifest_id, unnest(elements) AS element, generate_subscripts(elements, 1) - 1 AS pos
    FROM (SELECT *, json_extract(document, '$[*]') AS elements FROM checked_manifests)
    WHERE is_sound
), manifest_entries AS (
    SELECT manifest_id, pos,
        {json_string("element", "$.name")} AS name,
        {json_string("element", "$.url")} AS url
    FROM manifest_elements
), subscriptions AS (
    SELECT * FROM manifest_entries WHERE name IS NOT NULL AND url IS NOT NULL
)"""

FEEDS = f"""listings AS (
    SELECT fetch_id, url, fetched_at, json_extract(document, '$.data.children[*]') AS elements
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM feed_responses)
    WHERE json_type(document, '$.data.children') = 'ARRAY'
), children AS (
    SELECT *,
        {json_string("child", "$.data.title")} AS title,
        {json_string("child", "$.data.selftext")} AS selftext
    FROM (
        SELECT fetch_id, url, fetched_at, unnest(elements) AS child,
            generate_subscripts(elements, 1) - 1 AS pos
        FROM listings
    )
), unsound AS (
    SELECT fetch_id, count(*) AS n_unsound
    FROM children WHERE title IS NULL OR selftext IS NULL GROUP BY ALL
), attempts AS (
    SELECT fetch_id, url, fetched_at,
        row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS attempt_no,
        CASE WHEN body IS NULL THEN 'fetch_failed'
             WHEN fetch_id IN (SELECT fetch_id FROM listings EXCEPT SELECT fetch_id FROM unsound)
             THEN 'ok' ELSE 'parse_failed' END AS status
    FROM feed_responses
), feed_posts AS (
    SELECT fetch_id, url, fetched_at, pos, title, selftext
    FROM children ANTI JOIN unsound USING (fetch_id)
)"""

DICTIONARY = r"""file_types(file_name, entity_type) AS (VALUES
    ('people.txt', 'Person'), ('universities.txt', 'University'),
    ('languages.txt', 'ProgrammingLanguage'), ('organizations.txt', 'Organization'),
    ('places.txt', 'Place')
), dictionary_lines AS (
    SELECT * FROM (
        SELECT folder, file_name, generate_subscripts(lines, 1) AS line_no,
            regexp_replace(unnest(lines), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS entity
        FROM (SELECT *, regexp_split_to_array(content, '\r\n|\r|\n') AS lines FROM dictionary_files)
    ) WHERE entity <> '' AND NOT starts_with(entity, '#')
), dictionary_entries AS (
    SELECT folder, file_name, line_no, entity_type, entity
    FROM dictionary_lines JOIN file_types USING (file_name)
)"""

ARCHIVE = f"""kept AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *, {utc_date("created_at")} AS post_date
    FROM posts WHERE {KEPT}
), kept_tokens AS (
    SELECT * EXCLUDE (title, selftext), unnest({token_set()}) AS token FROM kept
)"""

MENTIONS = f"""{ARCHIVE}, mentions AS (
    SELECT * FROM kept_tokens JOIN gazetteer ON token = lower(entity)
)"""

HELD = f"""{ARCHIVE}, held AS (
    SELECT * RENAME (token AS term) FROM kept_tokens
    WHERE token IN (SELECT lower(entity) FROM gazetteer)
)"""
