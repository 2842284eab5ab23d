"""DuckDB SQL reference implementations of the queries in `cowatch.plans.matrices`."""

from cowatch.plans.common_sql import (
    COUNTS_CTE,
    NEIGHBORS_CTE,
    RATINGS_CTE,
    TITLES_CTE,
    VIEWS_CTE,
    WEIGHTS_CTE,
)

COOCCURRENCE_MATRIX = f"WITH {VIEWS_CTE}, {COUNTS_CTE} SELECT * FROM counts"

COLUMN_WEIGHTS = (
    f"WITH {VIEWS_CTE}, {WEIGHTS_CTE} SELECT row_item, col_item, weight FROM weights"
)

ITEM_TOTALS = f"""
WITH {VIEWS_CTE}, {COUNTS_CTE},
popularity AS (SELECT item_id, count(*) AS view_count, count(DISTINCT user_id) AS viewers FROM log GROUP BY ALL)
SELECT item_id, view_count, viewers, max(n) FILTER (col_item = row_item) AS self_count, sum(n)::BIGINT AS total
FROM popularity JOIN counts ON row_item = item_id GROUP BY ALL
"""

EXPORT_SORTED_COUNTS = f"""
WITH {RATINGS_CTE}, {COUNTS_CTE}
SELECT row_number() OVER (ORDER BY row_item || ':' || col_item) AS line_no,
       row_item || ':' || col_item || chr(9) || n AS line
FROM counts
"""

MERGE_COOCCURRENCE_INCREMENT = f"""
WITH {VIEWS_CTE}, marked AS (SELECT *, logged_on = max(logged_on) OVER () AS is_new FROM log)
SELECT a.item_id AS row_item, b.item_id AS col_item, count(*) AS n, count(*) FILTER (a.is_new OR b.is_new) AS added
FROM marked a JOIN marked b USING (user_id) GROUP BY ALL
"""

EXPIRE_OLD_COOCCURRENCE = f"""
WITH {VIEWS_CTE}, marked AS (SELECT *, max(logged_on) OVER () - logged_on < 180 AS stays FROM log)
SELECT a.item_id AS row_item, b.item_id AS col_item, count(*) AS n_before,
       count(*) FILTER (a.stays AND b.stays) AS n_after
FROM marked a JOIN marked b USING (user_id) GROUP BY ALL HAVING n_before > n_after
"""

CAPPED_COOCCURRENCE = f"""
WITH log AS (
    SELECT user_id, item_id FROM interactions WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY user_id, item_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY max(viewed_at) DESC NULLS LAST, item_id) <= 25),
{COUNTS_CTE}
SELECT * FROM counts
"""

DECAYED_COOCCURRENCE = f"""
WITH {VIEWS_CTE},
faded AS (
    SELECT user_id, item_id, pow(0.5, (max(viewed_at::DATE) OVER () - viewed_at::DATE) / 90) AS influence
    FROM log WHERE viewed_at IS NOT NULL),
cells AS (
    SELECT a.item_id AS row_item, b.item_id AS col_item, sum(a.influence * b.influence) AS strength
    FROM faded a JOIN faded b USING (user_id) GROUP BY ALL)
SELECT *, strength / sum(strength) OVER (PARTITION BY col_item) AS weight FROM cells
"""

SESSION_COOCCURRENCE = f"""
WITH {VIEWS_CTE},
gaps AS (
    SELECT *, viewed_at > lag(viewed_at) OVER (PARTITION BY user_id ORDER BY viewed_at) + INTERVAL 30 MINUTE AS opens
    FROM log WHERE viewed_at IS NOT NULL),
sessions AS (
    SELECT DISTINCT user_id, item_id, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY viewed_at) AS session
    FROM gaps)
SELECT a.item_id AS row_item, b.item_id AS col_item, count(*) AS n
FROM sessions a JOIN sessions b USING (user_id, session) GROUP BY ALL
"""

ERASE_USERS_FROM_MATRIX = f"""
WITH {VIEWS_CTE}, marked AS (SELECT *, EXISTS (FROM erasure_requests r WHERE r.user_id = log.user_id) AS leaves FROM log)
SELECT a.item_id AS row_item, b.item_id AS col_item, count(*) AS n_before, count(*) FILTER (NOT a.leaves) AS n_after
FROM marked a JOIN log b USING (user_id) GROUP BY ALL HAVING n_before > n_after
"""

MERGE_DUPLICATE_ITEMS = rf"""
WITH {TITLES_CTE},
names AS (
    SELECT item_id, translate(regexp_replace(title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM titles WHERE name <> ''),
ids AS (SELECT item_id, min(item_id) OVER (PARTITION BY name) AS new_id FROM names),
log AS (
    SELECT user_id, coalesce(new_id, views.item_id) AS item_id FROM interactions views LEFT JOIN ids USING (item_id)
    WHERE user_id IS NOT NULL AND views.item_id IS NOT NULL),
{COUNTS_CTE}
SELECT * FROM counts
"""

RELATED_TITLES_OF_LIVE_ROWS = f"""
WITH views AS (
    SELECT *, max(logged_on) OVER () AS today FROM interactions WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
log AS (
    SELECT * FROM views WHERE logged_on > today - 180
    AND NOT EXISTS (FROM erasure_requests r WHERE r.user_id = views.user_id AND requested_on <= today)),
{NEIGHBORS_CTE}, {TITLES_CTE}
SELECT col_item AS item_id, place AS rank, row_item AS related_item, n, weight, coalesce(title, '') AS title
FROM neighbors LEFT JOIN titles ON row_item = titles.item_id WHERE place <= 10
"""
