"""DuckDB SQL reference queries for the jobs in ``trends``."""

from rollcall.plans.common_sql import HELD, MENTIONS, RANKING_ORDER

ENTITY_DAILY_TREND = f"""
WITH {MENTIONS}, daily AS (
    SELECT entity_type, entity, post_date, count(*) AS n
    FROM mentions WHERE post_date IS NOT NULL GROUP BY ALL
)
SELECT *, sum(n) OVER (days RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS n_7d,
    sum(n) OVER days::BIGINT AS n_to_date
FROM daily WINDOW days AS (PARTITION BY entity_type, entity ORDER BY post_date)
"""

_PREVIOUS_WEEK_WINDOW = "ORDER BY post_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING"

ENTITY_BURSTS = f"""
WITH {HELD}, days AS (
    SELECT post_date, count(*) AS a, sum(count(*)) OVER ({_PREVIOUS_WEEK_WINDOW}) AS b
    FROM kept WHERE post_date IS NOT NULL GROUP BY post_date
), daily AS (
    SELECT term, post_date, count(*) AS n,
        coalesce(sum(count(*)) OVER (PARTITION BY term {_PREVIOUS_WEEK_WINDOW}), 0)::BIGINT AS n_before
    FROM held WHERE post_date IS NOT NULL GROUP BY term, post_date
)
SELECT term, post_date, n, n_before, (n / a) / ((n_before + 1) / b) AS ratio
FROM daily JOIN days USING (post_date)
WHERE n >= 5 AND b > 0 AND n * b >= 3 * a * (n_before + 1)
"""

WEEKLY_RANK_MOVES = f"""
WITH {MENTIONS}, weekly AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY {RANKING_ORDER}) AS rank
    FROM (
        SELECT date_trunc('week', post_date)::DATE AS week_start, entity_type, entity, count(*) AS n
        FROM mentions WHERE post_date IS NOT NULL GROUP BY ALL
    )
)
SELECT w.week_start, w.rank, w.entity_type, w.entity, w.n, coalesce(p.n, 0) AS previous_n,
    p.rank AS previous_rank
FROM weekly w LEFT JOIN weekly p
    ON p.week_start = w.week_start - 7 AND p.entity_type = w.entity_type AND p.entity = w.entity
WHERE w.rank <= 10
"""

ENTITY_SPREAD = f"""
WITH {HELD}, uses AS (
    SELECT *, epoch_us(created_at) - min(epoch_us(created_at)) OVER (PARTITION BY term) AS delay
    FROM held WHERE created_at IS NOT NULL
)
SELECT term, min(created_at) AS first_seen_at, max(created_at) AS last_seen_at,
    min(feed_id) FILTER (delay = 0) AS first_feed_id, count(DISTINCT feed_id) AS n_feeds,
    count(DISTINCT feed_id) FILTER (delay < 168 * 3600000000) AS n_feeds_first_week
FROM uses GROUP BY term
"""
