"""DuckDB SQL reference implementations of the queries in `cowatch.plans.health`."""

from cowatch.plans.common_sql import (
    HISTORIES_CTE,
    LATEST_RATINGS_CTE,
    RATINGS_CTE,
    TITLES_CTE,
    VIEWS_CTE,
)

# Templates that parse a field as a 64-bit integer or a finite decimal, returning null for invalid input.
PARSE_INTEGER_EXPR = (
    "if(regexp_full_match({0}, '[+-]?[0-9]+'), TRY_CAST({0} AS BIGINT), NULL)"
)
PARSE_DECIMAL_EXPR = r"""if(
    regexp_full_match({0}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST({0} AS DOUBLE)),
    TRY_CAST({0} AS DOUBLE), NULL)"""

TRIMMED_LINE_EXPR = r"regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

RATING_FIELDS_CTE = f"""
rating_fields AS (
    SELECT line_no, string_split(rtrim({TRIMMED_LINE_EXPR}, ','), ',') AS fields,
           {PARSE_INTEGER_EXPR.format("trim(fields[1], ' ')")} AS user_id,
           {PARSE_INTEGER_EXPR.format("trim(fields[2], ' ')")} AS item_id,
           {PARSE_DECIMAL_EXPR.format("trim(fields[3], ' ')")} AS rating
    FROM rating_lines)"""

COUNT_LINES_CTE = rf"""
count_lines AS (
    SELECT line_no, {PARSE_INTEGER_EXPR.format("part.a")} AS row_item, {PARSE_INTEGER_EXPR.format("part.b")} AS col_item,
           {PARSE_INTEGER_EXPR.format("part.c")} AS n
    FROM (SELECT line_no, regexp_extract({TRIMMED_LINE_EXPR}, '^(.*):(.*)\t(.*)$', ['a', 'b', 'c']) AS part
          FROM stage_lines WHERE stage = 'counts')
    WHERE row_item IS NOT NULL AND col_item IS NOT NULL AND n IS NOT NULL),
stored_counts AS (
    SELECT row_item, col_item, count(*) AS line_count, arg_max(n, line_no) AS n FROM count_lines GROUP BY ALL)"""

STORED_WEIGHTS_CTE = rf"""
stored_weights AS (
    SELECT {PARSE_INTEGER_EXPR.format("part.a")} AS col_item, {PARSE_INTEGER_EXPR.format("part.b")} AS row_item,
           {PARSE_DECIMAL_EXPR.format("part.c")} AS weight
    FROM (SELECT line_no, regexp_extract({TRIMMED_LINE_EXPR}, '^(.*)\t(.*)=(.*)$', ['a', 'b', 'c']) AS part
          FROM stage_lines WHERE stage = 'weights')
    WHERE row_item IS NOT NULL AND col_item IS NOT NULL AND weight IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY col_item, row_item ORDER BY line_no DESC) = 1)"""

VALIDATE_RATING_LINES = f"""
WITH {RATING_FIELDS_CTE}
SELECT line_no,
       CASE WHEN fields = [''] THEN 'blank' WHEN len(fields) < 3 THEN 'too_few_fields'
            WHEN user_id IS NULL THEN 'bad_user' WHEN item_id IS NULL THEN 'bad_item'
            WHEN rating IS NULL THEN 'bad_rating' WHEN len(fields) > 3 THEN 'extra_fields' END AS fault,
       if(fault = 'extra_fields', 'keep', 'fail') AS strict_action,
       if(len(fields) <> 3, 'drop', 'fail') AS lenient_action
FROM rating_fields WHERE fault IS NOT NULL
"""

AUDIT_STORED_COUNTS = f"""
WITH {COUNT_LINES_CTE}
SELECT a.*, b.n AS mirror_n
FROM stored_counts a LEFT JOIN stored_counts b ON a.row_item = b.col_item AND a.col_item = b.row_item
WHERE a.line_count > 1 OR a.n IS DISTINCT FROM b.n
"""

AUDIT_STORED_WEIGHTS = f"""
WITH {STORED_WEIGHTS_CTE}
SELECT col_item, count(*) AS cells, sum(weight) AS weight_sum, bool_or(row_item = col_item) AS has_diagonal,
       has_diagonal AND abs(weight_sum - 1) <= 1e-6 AS sound
FROM stored_weights GROUP BY col_item
"""

CATALOG_GAPS = f"""
WITH {VIEWS_CTE}, {TITLES_CTE}, watched AS (SELECT item_id, count(*) AS view_count FROM log GROUP BY ALL)
SELECT item_id, 'unlisted' AS gap, view_count FROM watched ANTI JOIN titles USING (item_id)
UNION ALL SELECT item_id, 'untitled', view_count FROM watched JOIN titles USING (item_id) WHERE coalesce(title, '') = ''
UNION ALL SELECT item_id, 'unwatched', 0 FROM titles ANTI JOIN watched USING (item_id)
"""

HISTORY_COVERAGE = f"""
WITH {VIEWS_CTE}, {HISTORIES_CTE}, marked AS (SELECT *, item_id IN (SELECT item_id FROM log) AS known FROM entries)
SELECT user_id, size AS entries, count(item_id) AS items, count(*) FILTER (known) AS known_items,
       count(*) FILTER (known AND rating > 0) AS liked_items
FROM (SELECT user_id, count(*) AS size FROM histories GROUP BY ALL) LEFT JOIN marked USING (user_id) GROUP BY ALL
"""

USER_PAIR_LOAD = f"""
WITH {VIEWS_CTE},
users AS (
    SELECT user_id, count(*) AS view_count, count(DISTINCT item_id) AS item_count, count(*) * count(*) AS pairs
    FROM log GROUP BY ALL)
SELECT user_id, row_number() OVER by_load AS rank, view_count, item_count, pairs, pairs / sum(pairs) OVER () AS share,
       sum(pairs) OVER by_load / sum(pairs) OVER () AS running_share
FROM users WINDOW by_load AS (ORDER BY pairs DESC, user_id)
"""

AUDIT_STORED_SCORES = f"""
WITH {RATINGS_CTE}, {LATEST_RATINGS_CTE},
rated AS (SELECT user_id, sum(coalesce(rating, 0)) AS given FROM latest GROUP BY ALL),
stored AS (
    SELECT user_id, count(*) AS n, count(DISTINCT item_id) AS items, sum(score) FILTER (isfinite(score)) AS shared,
           count(item_id) FILTER (isfinite(score)) AS good
    FROM stored_scores WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT user_id, coalesce(n, 0) AS score_rows, coalesce(shared, 0) AS score_sum, coalesce(given, 0) AS rating_sum,
       CASE WHEN n IS NULL THEN 'no_scores' WHEN given IS NULL THEN 'no_ratings' WHEN good < n THEN 'bad_row'
            WHEN items < n THEN 'repeated_item'
            WHEN abs(shared - given) > 1e-6 * greatest(1, abs(given)) THEN 'sum_differs' ELSE 'sound' END AS verdict
FROM stored FULL JOIN rated USING (user_id)
"""
