"""Exact DuckDB SQL reference implementations of some queries in `cowatch.llm.queries`, without hashes or sketches."""

from string import ascii_lowercase, ascii_uppercase

from cowatch.llm.quality import (
    BASE_POLICY,
    DEFAULT_BLOCKLIST,
    PROSE_POLICY,
    QUALITY_RULES,
)
from cowatch.llm.text import TERM_PATTERN, WORD_PATTERN

# Applies the chat template to a table named `turns` and numbers the turns within each conversation.
RENDERED_TURNS_CTE = r"""
said AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM turns),
escaped AS (
    SELECT *, regexp_replace(role, '<(\\*(/?turn|says)>)', '<\\\1', 'g') AS safe_role,
              regexp_replace(text, '<(\\*(/?turn|says)>)', '<\\\1', 'g') AS safe_text
    FROM said),
rendered AS (
    SELECT *, '<turn>' || safe_role || '<says>' || safe_text || '</turn>' || chr(10) AS formatted,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text) AS place
    FROM escaped)"""

CHAT_EXAMPLES_SQL = f"""
WITH turns AS (FROM conversations), {RENDERED_TURNS_CTE},
examples AS (
    SELECT *, string_agg(formatted, '') OVER (PARTITION BY conv_id ORDER BY place) AS example
    FROM rendered QUALIFY role = 'assistant')
SELECT conv_id, place::INTEGER AS n_turns, place = max(place) OVER (PARTITION BY conv_id) AS is_last, example AS text,
       (length(example) - length(safe_text || '</turn>' || chr(10)))::INTEGER AS loss_start,
       length(safe_text)::INTEGER AS loss_length
FROM examples"""

# Compares all pairs that share a shingle. Assumes `doc_id` is a primary key.
NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS words
    FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id, size"""

QUALITY_VERDICTS_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '{WORD_PATTERN}') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM documents),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
phrases AS (
    SELECT row_no, place, list(word) OVER five AS phrase
    FROM placed
    WINDOW five AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)),
repeated AS (FROM phrases WHERE len(phrase) = 5 QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1),
covered AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, unnest(range(place, place + 5)) AS place FROM repeated) GROUP BY row_no),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(body) - length(regexp_replace(body, '{WORD_PATTERN}', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           length(regexp_replace(body, '[^\p{{L}}\p{{M}}]+', '', 'g')) AS n_letters,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           len([line FOR line IN lines IF regexp_matches(line, '^ *[-*•]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)$')]) AS n_ellipsis_lines,
           len([term FOR term IN regexp_extract_all(lower(body), '{TERM_PATTERN}')
                IF regexp_full_match(term, '({"|".join(DEFAULT_BLOCKLIST)})s?')]) AS n_blocked_words
    FROM texts LEFT JOIN covered USING (row_no))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       {" OR ".join(QUALITY_RULES[rule] for rule in BASE_POLICY.rules)} AS base_failed,
       NOT ({" OR ".join(QUALITY_RULES[rule] for rule in PROSE_POLICY.rules)}) AS kept,
       n_lines, n_letters, n_capitals, n_bullet_lines, n_ellipsis_lines, n_blocked_words,
       {" + ".join(f"({condition})::BIGINT * {1 << bit}" for bit, condition in enumerate(QUALITY_RULES.values()))} AS failure_bits,
       '{PROSE_POLICY.version}' AS policy_version
FROM measured"""
