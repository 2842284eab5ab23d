"""Rule-based quality filtering: compute each text's metrics once and store its failed rules as a bitmask.

Policies and ablations then use the stored results without rereading the texts. Only built-in expressions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.llm.text import (
    WORD_PATTERN,
    bind_once,
    extract_lowercase_terms,
    count_matches,
    extract_matches,
    null_to_empty,
    expand_struct,
)

REPEAT_WINDOW_WORDS = 5

# Maps each rule to its SQL failure condition. A rule's position determines its bit in stored
# `failure_bits` values, so new rules must be appended at the end.
QUALITY_RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "shouting": "100 * n_capitals > 40 * n_letters",
    "bullet_list": "n_lines >= 3 AND 100 * n_bullet_lines > 90 * n_lines",
    "teasers": "n_lines >= 3 AND 100 * n_ellipsis_lines > 30 * n_lines",
    "blocked_words": "n_blocked_words >= 2 AND 500 * n_blocked_words > n_words",
}

# Default list for the `blocked_words` rule: common insults in English, French, German and Spanish.
DEFAULT_BLOCKLIST = """
    asshole bastard bitch cretin disgusting dumbass idiot imbecile jerk loser moron pathetic scum stupid worthless
    abruti connard crétin débile dégoûtant enfoiré imbécile minable ordure pathétique salaud salope stupide
    abschaum arschloch blödmann depp dummkopf erbärmlich mistkerl schwachkopf trottel versager vollidiot widerlich
    asqueroso cabrón cretino escoria estúpido gilipollas idiota imbécil patético pendejo perdedor tonto
""".split()


def rule_mask(*rules: str) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(QUALITY_RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules; a document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    def failures(self) -> Column:
        """Return `failure_bits` masked to the rules that this policy enforces."""
        return F.col("failure_bits").bitwiseAND(rule_mask(*self.rules))

    def keeps(self) -> Column:
        return self.failures() == 0


BASE_POLICY = QualityPolicy("base-1", ("too_short", "repeated_phrases"))
PROSE_POLICY = QualityPolicy(
    "prose-1",
    (
        *BASE_POLICY.rules,
        *("repeated_lines", "many_symbols", "odd_word_length", "few_letters"),
        *("shouting", "bullet_list", "teasers", "blocked_words"),
    ),
)


def evaluate_rules(
    docs: DataFrame, blocked_words: Sequence[str] = DEFAULT_BLOCKLIST
) -> DataFrame:
    """Add the metrics used by `QUALITY_RULES`, and `failure_bits`, to every row without a shuffle.

    Null and empty texts get 0 for every metric and fail only `too_short`. `blocked_words` are single words,
    matched case-insensitively with an optional plural "s". Matching is a set lookup, so long lists are no slower.
    """
    text = null_to_empty("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = bind_once(
        extract_matches(text, WORD_PATTERN),
        lambda words: bind_once(
            lines,
            lambda bound_lines: _compute_metrics(
                text, words, bound_lines, blocked_words
            ),
        ),
    )
    failure_bits = sum(
        F.when(F.expr(condition), rule_mask(rule)).otherwise(0)
        for rule, condition in QUALITY_RULES.items()
    )
    return expand_struct(docs, metrics).withColumn(
        "failure_bits", failure_bits.cast("long")
    )


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Add `kept` and `policy_version` to the output of `evaluate_rules`."""
    return rule_results.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def drop_rejected(docs: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Return the rows that pass the policy, with their columns unchanged."""
    return (
        evaluate_rules(docs.select(F.struct("*").alias("row"), "text"))
        .filter(policy.keeps())
        .select("row.*")
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Compute how toggling each rule individually would change which documents pass the policy.

    Returns (rule, enforced, failing_docs, changed_docs, changed_words, kept_docs), where `kept_docs` is
    the count after toggling. The input is pre-aggregated to one row per distinct bitmask.
    """
    bitmask_counts = rule_results.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = [
        F.struct(F.lit(rule), F.lit(rule in policy.rules), F.lit(rule_mask(rule)))
        for rule in QUALITY_RULES
    ]
    by_rule = bitmask_counts.select(
        "*", F.inline(F.array(rules)).alias("rule", "enforced", "bit")
    )
    failure_bits = F.col("failure_bits")
    rule_bit = F.col("bit")
    kept_after_toggle = (
        failure_bits.bitwiseAND(rule_bit.bitwiseXOR(rule_mask(*policy.rules))) == 0
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return by_rule.groupBy("rule", "enforced").agg(
        sum_if("docs", failure_bits.bitwiseAND(rule_bit) != 0).alias("failing_docs"),
        sum_if("docs", kept_after_toggle != policy.keeps()).alias("changed_docs"),
        sum_if("words", kept_after_toggle != policy.keeps()).alias("changed_words"),
        sum_if("docs", kept_after_toggle).alias("kept_docs"),
    )


def _compute_metrics(
    text: Column, words: Column, lines: Column, blocked_words: Sequence[str]
) -> Column:
    word_chars = F.length(F.concat_ws("", words))
    blocked_terms = [
        word.lower() + suffix for word in blocked_words for suffix in ("", "s")
    ]
    metrics = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": count_matches(text, "[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_letters": word_chars - count_matches(text, r"[^\p{L}\p{M}\s]"),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_bullet_lines": F.size(
            F.filter(
                lines, lambda line: F.substring(F.ltrim(line), 1, 1).isin("-", "*", "•")
            )
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
        "n_blocked_words": F.size(
            F.filter(
                extract_lowercase_terms(text), lambda term: term.isin(blocked_terms)
            )
        ),
    }
    return F.struct([value.cast("long").alias(name) for name, value in metrics.items()])


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any n-gram of `REPEAT_WINDOW_WORDS` words that occurs more than once in the text."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW_WORDS)
    ngram_hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW_WORDS))
        ),
    )

    def count_words_in_repeats(hashes: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates, bind_once(_find_repeat_starts(hashes), _count_covered_words)
        ).otherwise(0)

    return F.when(
        F.size(words) > REPEAT_WINDOW_WORDS,
        bind_once(ngram_hashes, count_words_in_repeats),
    ).otherwise(0)


def _find_repeat_starts(hashes: Column) -> Column:
    """Return the positions of duplicate hashes in ascending order. Sorting by hash makes duplicates adjacent."""

    def get_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.filter(sorted_ngrams, is_duplicate)["start"]

    indexed_hashes = F.transform(
        hashes, lambda value, start: F.struct(value.alias("hash"), start.alias("start"))
    )
    return F.sort_array(bind_once(F.sort_array(indexed_hashes), get_duplicate_starts))


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(
            F.lit(REPEAT_WINDOW_WORDS), start - F.get(starts, i - 1)
        ),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)
