"""DuckDB SQL reference implementations of the queries in `cowatch.plans.users`."""

from cowatch.plans.common_sql import (
    COUNTS_CTE,
    LATEST_RATINGS_CTE,
    NEIGHBORS_CTE,
    LIST_RANK_EXPR,
    RANKED_CTE,
    RATINGS_CTE,
    SCORES_CTE,
    TITLES_CTE,
)

_REQUESTS_CTE = """
requests AS (SELECT DISTINCT user_id, item_id FROM score_requests WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"""

SCORE_ALL_USERS = f"WITH {RATINGS_CTE}, {SCORES_CTE} SELECT * FROM scores"

SCORE_AUDIENCE = f"WITH {RATINGS_CTE}, {SCORES_CTE} SELECT * FROM scores SEMI JOIN score_requests USING (user_id)"

TOP_UNSEEN_PER_USER = f"""
WITH {RATINGS_CTE}, {RANKED_CTE}, {TITLES_CTE}
SELECT user_id, rank, item_id, score, coalesce(title, '') AS title
FROM ranked LEFT JOIN titles USING (item_id) WHERE rank <= 10
"""

PRUNED_MODEL_RECOMMENDATIONS = f"""
WITH {RATINGS_CTE}, {NEIGHBORS_CTE}, {LATEST_RATINGS_CTE},
scores AS (
    SELECT user_id, row_item AS item_id, sum(weight * coalesce(rating, 0)) AS score
    FROM neighbors JOIN latest ON col_item = latest.item_id WHERE place <= 20 GROUP BY user_id, row_item)
SELECT user_id, {LIST_RANK_EXPR} AS rank, item_id, score
FROM scores ANTI JOIN latest USING (user_id, item_id) QUALIFY rank <= 10
"""

RECOMMEND_WITH_POPULAR_FALLBACK = f"""
WITH {RATINGS_CTE}, {SCORES_CTE},
choices AS (
    SELECT * FROM (SELECT DISTINCT user_id FROM score_requests WHERE user_id IS NOT NULL),
                  (SELECT item_id, count(*) AS users FROM latest GROUP BY ALL)),
personal AS (SELECT user_id, item_id, round(score, 9) AS merit FROM scores WHERE merit > 0)
SELECT user_id,
       (row_number() OVER (
           PARTITION BY user_id ORDER BY merit IS NULL, coalesce(merit, users) DESC, item_id))::INT AS rank,
       item_id, if(merit IS NULL, 'popular', 'personal') AS source
FROM choices ANTI JOIN latest USING (user_id, item_id) LEFT JOIN personal USING (user_id, item_id)
QUALIFY rank <= 10
"""

BEST_USERS_PER_ITEM = f"""
WITH {RATINGS_CTE}, {SCORES_CTE}
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, user_id))::INT AS rank,
       user_id, score
FROM scores ANTI JOIN latest USING (user_id, item_id) QUALIFY rank <= 10
"""

RERANK_CANDIDATES = f"""
WITH {RATINGS_CTE}, {SCORES_CTE}, {_REQUESTS_CTE},
scored AS (
    SELECT user_id, item_id, coalesce(score, 0) AS score, seq IS NOT NULL AS seen
    FROM requests LEFT JOIN scores USING (user_id, item_id) LEFT JOIN latest USING (user_id, item_id))
SELECT user_id, item_id, {LIST_RANK_EXPR} AS rank, score, seen FROM scored
"""

PREDICT_RATINGS = f"""
WITH {RATINGS_CTE}, {COUNTS_CTE}, {LATEST_RATINGS_CTE}, {_REQUESTS_CTE},
terms AS (
    SELECT user_id, row_item AS item_id, n, rating FROM counts JOIN latest ON col_item = latest.item_id
    WHERE row_item <> col_item AND rating IS NOT NULL)
SELECT user_id, item_id, count(n) AS neighbors, sum(n * rating) / sum(n) AS prediction
FROM requests LEFT JOIN terms USING (user_id, item_id) GROUP BY ALL
"""

REFRESH_RECOMMENDATIONS = f"""
WITH earlier AS (
    WITH log AS (
        SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at < DATE '2024-12-01'),
    {RANKED_CTE}
    SELECT user_id, item_id, rank AS old_rank FROM ranked WHERE rank <= 10),
later AS (WITH {RATINGS_CTE}, {RANKED_CTE} SELECT user_id, item_id, rank AS new_rank FROM ranked WHERE rank <= 10)
SELECT user_id, item_id,
       CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'removed' ELSE 'moved' END AS change_kind,
       old_rank, new_rank
FROM earlier FULL JOIN later USING (user_id, item_id) WHERE old_rank IS DISTINCT FROM new_rank
"""
