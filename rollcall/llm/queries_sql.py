"""DuckDB SQL equivalents of ``queries``, where feasible. Some cover only the leading columns."""

from rollcall.llm.queries import BLOCKED_HOST_WORDS, URL_RULES
from rollcall.llm.text import WORD

_NUMBERED_CTE = (
    "numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM documents)"
)

TEXT_MEASURES = f"""
WITH {_NUMBERED_CTE}, split AS (
    SELECT row_no, doc_id, regexp_extract_all(coalesce(text, ''), '{WORD}') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '{WORD}')) AS lines
    FROM numbered
), tokens AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM split
), runs AS (
    SELECT row_no, pos, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS run
    FROM tokens WINDOW own AS (PARTITION BY row_no ORDER BY pos)
), covered AS (
    SELECT row_no, unnest([pos, pos + 1, pos + 2]) AS pos
    FROM (FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1)
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split
LEFT JOIN (SELECT row_no, count(DISTINCT pos) AS n FROM covered GROUP BY ALL) USING (row_no)
"""

_URL_RULE_VALUES = ", ".join(
    "('{host}', '{path}', '{verdict}')".format(**rule) for rule in URL_RULES
)

URL_VERDICTS = f"""
WITH rules(domain, start, ruling) AS (VALUES {_URL_RULE_VALUES}), parts AS (
    SELECT row_number() OVER () AS row_no, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || start AS rule,
    coalesce(ruling, if(list_has_any(regexp_split_to_array(host, '[.-]'),
        {list(BLOCKED_HOST_WORDS)}), 'block', 'allow')) AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(domain || start) DESC) = 1
"""

DEDUPLICATED_LINES = rf"""
WITH {_NUMBERED_CTE}, split AS (
    SELECT *, string_split(text, chr(10)) AS parts, count(*) OVER (PARTITION BY source) AS n_pages
    FROM numbered
), lines AS (
    SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS stripped
    FROM (SELECT row_no, source, n_pages, unnest(parts) AS line,
              generate_subscripts(parts, 1) AS pos FROM split)
), counted AS (
    SELECT *, count(DISTINCT row_no) OVER (PARTITION BY source, stripped) AS n FROM lines
), remaining AS (
    SELECT row_no, string_agg(line, chr(10) ORDER BY pos) AS cleaned, count(*) AS n_kept
    FROM counted WHERE stripped = '' OR n < 3 OR 100 * n <= n_pages GROUP BY ALL
)
SELECT doc_id, source, if(text IS NULL, NULL, coalesce(cleaned, '')) AS text,
    coalesce(len(parts), 0) AS n_lines, n_lines - coalesce(n_kept, 0) AS n_dropped_lines
FROM split LEFT JOIN remaining USING (row_no)
"""
