"""DuckDB SQL reference implementations of the queries in `cowatch.plans.histories`."""

from cowatch.plans.common_sql import HISTORIES_CTE, TITLES_CTE, VIEWS_CTE, WEIGHTS_CTE

_TERMS_CTE = f"""{VIEWS_CTE}, {WEIGHTS_CTE}, {HISTORIES_CTE},
totals AS (SELECT row_item AS item_id, sum(n) AS total FROM counts GROUP BY ALL),
terms AS (
    SELECT user_id, row_item AS item_id, col_item, n * rating AS product, weight * rating AS share
    FROM weights JOIN entries ON col_item = entries.item_id),
scores AS (
    SELECT user_id, item_id, sum(product) / total AS score, sum(share) AS column_score
    FROM terms JOIN totals USING (item_id) GROUP BY user_id, item_id, total)"""

RANK_ALL_ITEMS_FOR_HISTORY = f"""
WITH {VIEWS_CTE}, {WEIGHTS_CTE}, {HISTORIES_CTE}, {TITLES_CTE},
scores AS (
    SELECT row_item AS item_id, sum(n * coalesce(rating, 0)) / sum(n) AS score
    FROM counts LEFT JOIN history ON col_item = history.item_id GROUP BY row_item)
SELECT row_number() OVER (ORDER BY score DESC, item_id) AS rank, item_id, score, coalesce(title, '') AS title
FROM scores ANTI JOIN history USING (item_id) LEFT JOIN titles USING (item_id)
"""

RECOMMEND_FOR_HISTORY = f"SELECT * REPLACE (rank::INT AS rank) FROM ({RANK_ALL_ITEMS_FOR_HISTORY}) WHERE rank <= 10"

RECOMMEND_FOR_HISTORIES = f"""
WITH {_TERMS_CTE}, {TITLES_CTE},
choices AS (SELECT user_id, item_id FROM (SELECT DISTINCT user_id FROM histories), totals)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY coalesce(score, 0) DESC, item_id))::INT AS rank,
       item_id, coalesce(score, 0) AS score, coalesce(title, '') AS title
FROM choices ANTI JOIN entries USING (user_id, item_id)
LEFT JOIN scores USING (user_id, item_id) LEFT JOIN titles USING (item_id)
QUALIFY rank <= 10
"""

EXPLAIN_RECOMMENDATIONS = f"""
WITH {_TERMS_CTE},
lists AS (
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id))::INT AS rank, item_id
    FROM scores ANTI JOIN entries USING (user_id, item_id) WHERE score > 0 QUALIFY rank <= 10)
SELECT user_id, rank, item_id,
       (row_number() OVER (PARTITION BY user_id, item_id ORDER BY product DESC, col_item))::INT AS reason_rank,
       col_item AS because_item, product / total AS contribution
FROM lists JOIN terms USING (user_id, item_id) JOIN totals USING (item_id)
WHERE product > 0 QUALIFY reason_rank <= 3
"""

COMPARE_NORMALIZATIONS = f"""
WITH {_TERMS_CTE},
unseen AS (
    SELECT user_id, item_id, round(score, 9) AS by_row, round(column_score, 9) AS by_column
    FROM scores ANTI JOIN entries USING (user_id, item_id)),
places AS (
    SELECT user_id, item_id,
           if(by_row > 0, row_number() OVER (PARTITION BY user_id ORDER BY by_row DESC, item_id), NULL) AS r,
           if(by_column > 0, row_number() OVER (PARTITION BY user_id ORDER BY by_column DESC, item_id), NULL) AS c
    FROM unseen)
SELECT user_id, (count(*) FILTER (r <= 10))::INT AS row_size, (count(*) FILTER (c <= 10))::INT AS column_size,
       (count(*) FILTER (r <= 10 AND c <= 10))::INT AS overlap,
       max(item_id) FILTER (r = 1) AS row_best, max(item_id) FILTER (c = 1) AS column_best
FROM (SELECT DISTINCT user_id FROM histories) LEFT JOIN places USING (user_id) GROUP BY ALL
"""
