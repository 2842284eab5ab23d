"""Test the quality rules against a pure Python reference. The low-quality and offensive texts are synthetic."""

import random
from collections import Counter

from cowatch.llm import quality, queries, tables
from cowatch.llm.quality import (
    BASE_POLICY,
    PROSE_POLICY,
    QUALITY_RULES,
    QualityPolicy,
    evaluate_rules,
    rule_mask,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    read_sample_rows,
    words,
)
from tests.support import assert_rows_equal, initial_plan, to_sorted_tuples

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
CLEAN_TEXT = random_text(1, 120)
FAILING_TEXT_BY_RULE = {
    "too_short": "just a few words",
    "repeated_phrases": f"{CLEAN_TEXT} {random_text(2, 30, 99)} and {random_text(2, 30, 99)}",
    "repeated_lines": "\nHome\n".join(CLEAN_TEXT.split("\n")) + "\nHome",
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "odd_word_length": CLEAN_TEXT.replace(" ", ""),
    "few_letters": " ".join(map(str, range(100, 200))),
    "shouting": CLEAN_TEXT.upper(),
    "bullet_list": "• " + CLEAN_TEXT.replace("\n", "\n - "),
    "teasers": CLEAN_TEXT.replace("\n", "...\n"),
    "blocked_words": CLEAN_TEXT + " You Idiots, you moron!",
}


def expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_and_repetitive_rows(spark):
    rng = random.Random(0)
    rows = EDGE_CASE_ROWS + [
        (100 + size, " ".join(rng.choices("abc", k=size))) for size in range(80)
    ]
    rows.append((999, random_text(3, 40_000) + "\n" + random_text(3, 20_000)))
    assert_rows_equal(
        evaluate_rules(make_documents_df(spark, rows)).select(BASE_COLUMNS),
        [expected_metrics(*row) for row in rows],
    )


def test_sample_metrics_are_exact_and_clean_documents_are_kept(spark, sample):
    verdicts_df = queries.quality_verdicts(spark, sample)
    expected = [expected_metrics(*row) for row in read_sample_rows(sample)]
    base_failed = {
        row[0]: row[1] < 10 or 100 * row[5] > 20 * row[1] for row in expected
    }
    assert_rows_equal(
        verdicts_df.select(*BASE_COLUMNS, "base_failed"),
        [(*row, base_failed[row[0]]) for row in expected],
    )

    kept_by_doc_id = dict(to_sorted_tuples(verdicts_df.select("doc_id", "kept")))
    labels = read_sample_rows(sample, "doc_id", "quality", "toxic", table="labels")
    clean_kept = [
        kept_by_doc_id[doc_id]
        for doc_id, is_good, is_toxic in labels
        if is_good and not is_toxic and not base_failed[doc_id]
    ]
    low_quality_kept = [
        kept_by_doc_id[doc_id] for doc_id, is_good, _ in labels if not is_good
    ]
    assert sum(clean_kept) >= 0.99 * len(clean_kept) and sum(
        low_quality_kept
    ) <= 0.1 * len(low_quality_kept)
    assert not any(
        kept_by_doc_id[doc_id] for doc_id, failed in base_failed.items() if failed
    )


def test_each_rule_sets_its_own_failure_bit(spark):
    rows = [*enumerate(FAILING_TEXT_BY_RULE.values()), (-1, CLEAN_TEXT), (-2, None)]
    expected = [
        *enumerate(map(rule_mask, FAILING_TEXT_BY_RULE)),
        (-1, 0),
        (-2, rule_mask("too_short")),
    ]
    assert list(FAILING_TEXT_BY_RULE) == list(QUALITY_RULES)
    assert_rows_equal(
        evaluate_rules(make_documents_df(spark, rows)).select("doc_id", "failure_bits"),
        expected,
    )


def test_blocklist_matches_whole_words_case_insensitively_across_languages(spark):
    texts = [
        "Du BLÖDMANN, du Trottel!",
        "¡Imbécil, estúpidos!",
        "espèce d'abruti",
        "idiotic scumble, éscum",
        None,
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    for blocklist, expected_counts in (
        (quality.DEFAULT_BLOCKLIST, [2, 2, 1, 0, 0]),
        (["Du"], [2, 0, 0, 0, 0]),
        ([], [0] * 5),
    ):
        assert_rows_equal(
            evaluate_rules(docs_df, blocklist).select("doc_id", "n_blocked_words"),
            list(enumerate(expected_counts)),
        )


def test_ablations_on_saved_rule_results_match_applying_modified_policy(
    spark, tmp_path
):
    texts = [
        *FAILING_TEXT_BY_RULE.values(),
        CLEAN_TEXT,
        CLEAN_TEXT,
        "SHORT AND LOUD",
        None,
    ]
    evaluate_rules(make_documents_df(spark, list(enumerate(texts)))).drop(
        "text"
    ).write.parquet(str(tmp_path / "ledger"))
    rule_results_df = spark.read.parquet(str(tmp_path / "ledger"))
    rows = to_sorted_tuples(rule_results_df.select("failure_bits", "n_words"))
    for policy in (BASE_POLICY, PROSE_POLICY):
        expected = []
        for rule in QUALITY_RULES:
            policy_mask, toggled_mask = rule_mask(*policy.rules), rule_mask(
                *set(policy.rules) ^ {rule}
            )
            changed_sizes = [
                size
                for bits, size in rows
                if bool(bits & policy_mask) != bool(bits & toggled_mask)
            ]
            failing_count = sum(bits & rule_mask(rule) > 0 for bits, _ in rows)
            kept_count = sum(not bits & toggled_mask for bits, _ in rows)
            expected.append(
                (
                    rule,
                    rule in policy.rules,
                    failing_count,
                    len(changed_sizes),
                    sum(changed_sizes),
                    kept_count,
                )
            )
        assert_rows_equal(
            quality.compute_rule_ablations(rule_results_df, policy), expected
        )
    rejected_df = quality.apply_policy(
        rule_results_df, QualityPolicy("quiet-1", ("shouting",))
    ).filter("NOT kept")
    assert_rows_equal(
        rejected_df.select("doc_id", "policy_version"),
        [(6, "quiet-1"), (12, "quiet-1")],
    )


def test_filter_computes_metrics_once_without_python_udf_or_shuffle(spark, sample):
    plan = initial_plan(quality.drop_rejected(tables.load_documents(spark, sample)))
    assert plan.count("Generate") == 1 and not any(
        node in plan for node in ("Exchange", "Python", "Arrow")
    )
    assert "regexp" not in plan.partition("Generate")[0]
