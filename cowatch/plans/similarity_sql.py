"""DuckDB SQL reference implementations of the queries in `cowatch.plans.similarity`."""

from cowatch.plans.common_sql import (
    LATEST_RATINGS_CTE,
    NEIGHBORS_CTE,
    RATINGS_CTE,
    SEEN_CTE,
    TITLES_CTE,
    VIEWS_CTE,
)

_ITEM_OVERLAPS_CTE = f"""{SEEN_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM seen),
pairs AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, a.size AS size_a, b.size AS size_b, count(*) AS common,
           (SELECT count(DISTINCT user_id) FROM seen) AS users
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2, 3, 4)"""

_USER_SETS_CTE = f"{SEEN_CTE}, sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM seen)"

RELATED_TITLES = f"""
WITH {VIEWS_CTE}, {NEIGHBORS_CTE}, {TITLES_CTE}
SELECT col_item AS item_id, place AS rank, row_item AS related_item, weight, coalesce(title, '') AS title
FROM neighbors LEFT JOIN titles ON row_item = titles.item_id WHERE place <= 10
"""

ITEM_COSINE_NEIGHBORS = f"""
WITH {RATINGS_CTE}, {LATEST_RATINGS_CTE},
vectors AS (
    SELECT user_id, item_id, rating, sqrt(sum(rating * rating) OVER (PARTITION BY item_id)) AS length
    FROM latest WHERE rating <> 0),
pairs AS (
    SELECT a.item_id, b.item_id AS neighbor_item, count(*) AS common_users,
           sum(a.rating * b.rating) / max(a.length * b.length) AS cosine
    FROM vectors a JOIN vectors b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY round(cosine, 9) DESC, neighbor_item))::INT AS rank,
       neighbor_item, common_users, cosine
FROM pairs WHERE common_users >= 2 AND cosine > 0 QUALIFY rank <= 10
"""

ITEM_LOGLIKELIHOOD_NEIGHBORS = f"""
WITH {VIEWS_CTE}, {_ITEM_OVERLAPS_CTE},
cells AS (
    SELECT item_a, item_b, common,
           unnest([common, size_a - common, size_b - common, users - size_a - size_b + common]) AS observed,
           unnest([size_a, size_a, users - size_a, users - size_a])
               * unnest([size_b, users - size_b, size_b, users - size_b]) / users AS expected
    FROM pairs WHERE common * users > size_a * size_b),
ratios AS (
    SELECT item_a, item_b, common, 2 * list_sum(list_sort(list(observed * ln(observed / expected)))) AS llr
    FROM cells WHERE observed > 0 GROUP BY ALL)
SELECT item_a AS item_id, (row_number() OVER (PARTITION BY item_a ORDER BY llr DESC, item_b))::INT AS rank,
       item_b AS neighbor_item, common AS common_users, llr
FROM ratios WHERE llr >= 3.84 QUALIFY rank <= 10
"""

ITEM_ASSOCIATION_RULES = f"""
WITH {VIEWS_CTE}, {_ITEM_OVERLAPS_CTE}
SELECT item_a AS if_item, item_b AS then_item, common AS common_users, common / users AS support,
       common / size_a AS confidence, confidence / (size_b / users) AS lift
FROM pairs WHERE common >= 5 AND common * 10 >= size_a
"""

FREQUENT_ITEM_SETS = f"""
WITH {VIEWS_CTE}, {SEEN_CTE},
twos AS (
    SELECT user_id, [a.item_id, b.item_id] AS item_ids FROM seen a JOIN seen b USING (user_id)
    WHERE a.item_id < b.item_id QUALIFY count(*) OVER (PARTITION BY a.item_id, b.item_id) >= 20),
threes AS (
    SELECT user_id, list_append(twos.item_ids, item_id) AS item_ids FROM twos JOIN seen USING (user_id)
    WHERE twos.item_ids[2] < item_id QUALIFY count(*) OVER (PARTITION BY twos.item_ids, item_id) >= 20),
fours AS (
    SELECT user_id, list_append(item_ids, item_id) FROM threes JOIN seen USING (user_id) WHERE item_ids[3] < item_id)
SELECT item_ids, len(item_ids)::INT AS set_size, count(*) AS viewers
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY ALL HAVING viewers >= 20
"""

NEXT_ITEM_TRANSITIONS = f"""
WITH {VIEWS_CTE},
steps AS (
    SELECT item_id, viewed_at, lead(item_id) OVER in_time AS next_item, lead(viewed_at) OVER in_time AS next_at
    FROM (SELECT DISTINCT user_id, item_id, viewed_at FROM log WHERE viewed_at IS NOT NULL)
    WINDOW in_time AS (PARTITION BY user_id ORDER BY viewed_at, item_id)),
moves AS (
    SELECT item_id, next_item, count(*) AS n FROM steps
    WHERE item_id <> next_item AND next_at <= viewed_at + INTERVAL 30 MINUTE GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY n DESC, next_item))::INT AS rank,
       next_item, n, n / sum(n) OVER (PARTITION BY item_id) AS probability
FROM moves QUALIFY rank <= 5
"""

SIMILAR_USERS = f"""
WITH {RATINGS_CTE}, {_USER_SETS_CTE},
pairs AS (
    SELECT a.user_id, b.user_id AS neighbor_user, count(*) AS common_items,
           count(*) / (max(a.size + b.size) - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.item_id = b.item_id AND a.user_id <> b.user_id GROUP BY ALL)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY jaccard DESC, neighbor_user))::INT AS rank,
       neighbor_user, common_items, jaccard
FROM pairs WHERE common_items >= 2 QUALIFY rank <= 10
"""

SIMILAR_ITEM_PAIRS = f"""
WITH {VIEWS_CTE}, {_ITEM_OVERLAPS_CTE}
SELECT item_a, item_b, common / (size_a + size_b - common) AS jaccard
FROM pairs WHERE item_a < item_b AND least(size_a, size_b) >= 5 AND jaccard >= 0.3
"""

SIMILAR_VIEWER_PAIRS = f"""
WITH {VIEWS_CTE}, {_USER_SETS_CTE}
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) / (max(a.size + b.size) - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.item_id = b.item_id AND a.user_id < b.user_id
WHERE a.size >= 10 AND b.size >= 10 GROUP BY ALL HAVING jaccard >= 0.5
"""
