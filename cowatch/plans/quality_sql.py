"""DuckDB SQL reference implementations of the queries in `cowatch.plans.quality`."""

from cowatch.plans.common_sql import (
    LATEST_RATINGS_CTE,
    NEIGHBORS_CTE,
    RANKED_CTE,
    RATINGS_CTE,
    VIEWS_CTE,
)

_LEAVE_LAST_OUT_CTE = """
rated AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
hidden AS (
    SELECT user_id, arg_max(rated.item_id, seq) AS item_id FROM rated
    GROUP BY user_id HAVING count(DISTINCT rated.item_id) >= 2),
log AS (SELECT * FROM rated ANTI JOIN hidden USING (user_id, item_id))"""

LEAVE_LAST_OUT_QUALITY = f"""
WITH {_LEAVE_LAST_OUT_CTE}, {RANKED_CTE},
outcomes AS (SELECT user_id, rank FROM hidden LEFT JOIN ranked USING (user_id, item_id))
SELECT k, count(user_id) AS users, count(*) FILTER (rank <= k) AS hits, hits / nullif(users, 0) AS hit_rate,
       sum(if(rank <= k, 1 / rank, 0)) / nullif(users, 0) AS mrr,
       sum(if(rank <= k, 1 / log2(rank + 1), 0)) / nullif(users, 0) AS ndcg
FROM (VALUES (1), (5), (10)) cutoffs(k) LEFT JOIN outcomes ON true GROUP BY k
"""

TUNE_NEIGHBORHOOD_SIZE = f"""
WITH {_LEAVE_LAST_OUT_CTE}, {NEIGHBORS_CTE}, {LATEST_RATINGS_CTE},
sizes(size) AS (VALUES (5), (20), (50), (100)),
kept AS (SELECT * FROM neighbors JOIN sizes ON place <= size),
scores AS (
    SELECT size, user_id, row_item AS item_id, sum(weight * coalesce(rating, 0)) AS score
    FROM kept JOIN latest ON col_item = latest.item_id GROUP BY size, user_id, row_item),
lists AS (
    SELECT * FROM scores ANTI JOIN latest USING (user_id, item_id)
    QUALIFY row_number() OVER (PARTITION BY size, user_id ORDER BY round(score, 9) DESC, item_id) <= 10),
report AS (
    SELECT size AS neighbors, (SELECT count(*) FROM kept WHERE kept.size = sizes.size) AS cells,
           (SELECT count(*) FROM hidden) AS users,
           (SELECT count(*) FROM lists JOIN hidden USING (user_id, item_id) WHERE lists.size = sizes.size) AS hits
    FROM sizes)
SELECT *, hits / nullif(users, 0) AS hit_rate FROM report
"""

BACKTEST_BY_TIME = f"""
WITH timed AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL),
log AS (SELECT * FROM timed WHERE rated_at < DATE '2024-10-01'),
{RANKED_CTE},
later AS (SELECT user_id, item_id FROM timed GROUP BY ALL HAVING min(rated_at) >= DATE '2024-10-01')
SELECT user_id, count(*) AS relevant, count(*) FILTER (rank <= 10) AS hits,
       hits / 10 AS precision_at_10, hits / relevant AS recall_at_10
FROM later SEMI JOIN log USING (user_id) LEFT JOIN ranked USING (user_id, item_id) GROUP BY user_id
"""

RECOMMENDATION_EXPOSURE = f"""
WITH {RATINGS_CTE}, {RANKED_CTE}
SELECT item_id, raters, count(rank) AS list_count, count(*) FILTER (rank = 1) AS first_places, avg(rank) AS mean_rank
FROM (SELECT item_id, count(*) AS raters FROM latest GROUP BY ALL)
LEFT JOIN (SELECT * FROM ranked WHERE rank <= 10) USING (item_id) GROUP BY ALL
"""

NEIGHBOR_DRIFT = f"""
WITH earlier AS (
    WITH log AS (
        SELECT * FROM interactions WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND logged_on < DATE '2024-10-01'),
    {NEIGHBORS_CTE}
    SELECT row_item, col_item, place FROM neighbors WHERE place <= 10),
later AS (WITH {VIEWS_CTE}, {NEIGHBORS_CTE} SELECT row_item, col_item FROM neighbors WHERE place <= 10)
SELECT col_item AS item_id, count(*) AS neighbors, count(place) AS kept, 1 - count(place) / count(*) AS drift
FROM later LEFT JOIN earlier USING (row_item, col_item) GROUP BY col_item
"""
