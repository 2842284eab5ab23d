"""Common table expressions shared by the `*_sql` modules.

They implement the definitions directly, pair by pair, without any of the library's optimisations.
"""

VIEWS_CTE = "log AS (SELECT * FROM interactions WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"

RATINGS_CTE = (
    "log AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"
)

SEEN_CTE = "seen AS (SELECT DISTINCT user_id, item_id FROM log)"

COUNTS_CTE = """
counts AS (
    SELECT a.item_id AS row_item, b.item_id AS col_item, count(*) AS n
    FROM log a JOIN log b USING (user_id) GROUP BY ALL)"""

WEIGHTS_CTE = f"""{COUNTS_CTE},
weights AS (SELECT *, n / sum(n) OVER (PARTITION BY col_item) AS weight FROM counts)"""

LATEST_RATINGS_CTE = """
latest AS (
    SELECT user_id, item_id, seq, CASE WHEN isfinite(rating) THEN rating END AS rating FROM log
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY seq DESC) = 1)"""

SCORES_CTE = f"""{WEIGHTS_CTE}, {LATEST_RATINGS_CTE},
scores AS (
    SELECT user_id, row_item AS item_id, sum(weight * coalesce(rating, 0)) AS score
    FROM weights JOIN latest ON col_item = latest.item_id GROUP BY user_id, row_item)"""

LIST_RANK_EXPR = "(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id))::INT"

RANKED_CTE = f"""{SCORES_CTE},
ranked AS (
    SELECT user_id, {LIST_RANK_EXPR} AS rank, item_id, score
    FROM scores ANTI JOIN latest USING (user_id, item_id))"""

NEIGHBORS_CTE = f"""{WEIGHTS_CTE},
neighbors AS (
    SELECT *, (row_number() OVER (PARTITION BY col_item ORDER BY n DESC, row_item))::INT AS place
    FROM weights WHERE row_item <> col_item)"""

HISTORIES_CTE = """
entries AS (
    SELECT user_id, item_id, CASE WHEN isfinite(rating) THEN rating ELSE 0 END AS rating
    FROM histories WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY seq DESC) = 1),
history AS (SELECT item_id, rating FROM entries WHERE user_id = (SELECT min(user_id) FROM histories))"""

TITLES_CTE = """
titles AS (
    SELECT item_id, title FROM movies WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY seq DESC) = 1)"""
