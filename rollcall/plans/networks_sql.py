"""DuckDB SQL reference queries for the jobs in ``networks``."""

from rollcall.plans.common_sql import HELD

_PAIRS = f"""{HELD}, term_counts AS MATERIALIZED (
    SELECT term, count(*) AS n FROM held GROUP BY ALL
), pairs AS MATERIALIZED (
    SELECT term_a, term_b, p.n, a.n AS n_a, b.n AS n_b
    FROM (
        SELECT a.term AS term_a, b.term AS term_b, count(*) AS n
        FROM held a JOIN held b USING (row_id) WHERE a.term <> b.term GROUP BY ALL
    ) p
    JOIN term_counts a ON a.term = term_a JOIN term_counts b ON b.term = term_b
)"""

ENTITY_COOCCURRENCE = f"""
WITH {_PAIRS}
SELECT *, n * (SELECT count(*) FROM kept) / (n_a * n_b) AS lift
FROM pairs WHERE term_a < term_b AND n >= 3
"""

FREQUENT_ENTITY_SETS = f"""
WITH RECURSIVE {HELD}, baskets AS MATERIALIZED (
    SELECT DISTINCT post_id, term FROM held
), needed AS MATERIALIZED (
    SELECT greatest(5, count(DISTINCT post_id) / 1000) AS n FROM kept
), grown(post_id, terms, last_term, n_terms) AS (
    SELECT post_id, term, term, 1::BIGINT FROM baskets
    UNION ALL
    SELECT post_id, terms || ' ' || term, term, n_terms + 1
    FROM grown JOIN baskets USING (post_id) WHERE term > last_term
    QUALIFY count(*) OVER (PARTITION BY terms, term) >= (SELECT n FROM needed)
)
SELECT terms, n_terms, count(*) AS n_posts FROM grown WHERE n_terms > 1 GROUP BY ALL
"""

ENTITY_PAGERANK = f"""
WITH RECURSIVE {_PAIRS}, flows AS MATERIALIZED (
    SELECT term_a, term_b, n / sum(n) OVER (PARTITION BY term_a) AS share,
        count(DISTINCT term_a) OVER () AS n_terms
    FROM pairs
), steps(step, term, n_links, score) AS (
    SELECT 0, term_a, count(*), 1 / max(n_terms) FROM flows GROUP BY term_a
    UNION ALL
    SELECT step + 1, term_b, count(*), 0.15 / max(n_terms) + 0.85 * sum(score * share)
    FROM steps JOIN flows ON term = term_a WHERE step < 160 GROUP BY step, term_b
)
SELECT term, n_links, score FROM steps WHERE step = 160
"""

ENTITY_CLUSTERS = f"""
WITH RECURSIVE {_PAIRS}, reached(term, other) AS (
    SELECT term, term FROM term_counts
    UNION
    SELECT term, term_b FROM reached JOIN pairs ON other = term_a
    WHERE n >= 2 AND 5 * n >= n_a + n_b - n
)
SELECT term, min(other) AS cluster_term, count(*) AS cluster_size FROM reached GROUP BY term
"""

SIMILAR_FEEDS = f"""
WITH {HELD}, feed_terms AS (
    SELECT feed_id, term, count(*) OVER (PARTITION BY feed_id) AS size
    FROM held GROUP BY feed_id, term
)
SELECT a.feed_id AS feed_a, b.feed_id AS feed_b, count(*) AS n_shared,
    count(*) / (max(a.size + b.size) - count(*)) AS jaccard
FROM feed_terms a JOIN feed_terms b USING (term) WHERE a.feed_id < b.feed_id
GROUP BY feed_a, feed_b HAVING n_shared >= 5 AND jaccard >= 0.5
"""
