"""Test source mixing against a reference water-filling algorithm that uses exact fractions."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from cowatch.llm import queries, quotas
from cowatch.llm.mixing import MixBudget, assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpus import EDGE_CASE_ROWS, read_sample_rows, words
from tests.support import assert_rows_equal, make_df, to_sorted_tuples

COLUMNS = "doc_id bigint, text string, source string"
WEIGHTS = "source string, weight double"
SOURCES = ["hot"] * 8 + ["Zebra", "apple", "apple", "", "é", "￿", "🙂", None, None]


def make_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(0)
    rows = [
        (doc_id, "word " * rng.randint(0, 40), rng.choice(SOURCES))
        for doc_id in range(count)
    ]
    return [*rows, (count, None, "silent")]


def expected_targets(source_sizes: Counter) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    uncapped_weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        level = (Fraction(3, 2) * source_sizes.total() - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped = {
            source: 2 * source_sizes[source]
            for source, weight in uncapped_weights.items()
            if level * weight > 2 * source_sizes[source]
        }
        if not capped:
            return targets | {
                source: level * weight for source, weight in uncapped_weights.items()
            }
        targets |= capped
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in capped
        }


def assert_valid_plan(plan_df, rows):
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(words(text)))
    targets = expected_targets(source_sizes)
    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    expected = [
        (doc_id, len(words(text)), source_sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    plan_rows = to_sorted_tuples(plan_df)
    assert_rows_equal([row[:4] for row in plan_rows], expected)
    for doc_id, doc_size, source_size, target, words_taken, copies in plan_rows:
        assert (
            words_taken == copies * doc_size
            and copies <= 2
            and abs(copies - target / max(source_size, 1)) < 1
        )
        sampled_words[source_by_doc_id[doc_id]] += words_taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in source_sizes
    )


@pytest.mark.parametrize("slot_bits", [2, 12])
def test_each_source_meets_its_capped_target(spark, monkeypatch, slot_bits):
    monkeypatch.setattr(quotas, "SLOT_BITS", slot_bits)
    rows = make_skewed_rows(3_000)
    docs_df = make_df(spark, COLUMNS, rows)
    assert_valid_plan(
        plan_mix(docs_df, assign_cyclic_weights(docs_df, (3, 1, 2))), rows
    )


def test_sample_mix_plan_is_valid(spark, sample):
    assert_valid_plan(
        queries.source_mix(spark, sample),
        read_sample_rows(sample, "doc_id", "text", "source"),
    )


def test_mix_matches_plan_and_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_df(spark, COLUMNS, make_skewed_rows(300))
    weights_df = assign_cyclic_weights(docs_df, (3, 1, 2))
    planned_copies = to_sorted_tuples(
        plan_mix(docs_df, weights_df).filter("copies > 0").select("doc_id", "copies")
    )
    assert_rows_equal(
        mix_sources(docs_df.repartition(5), weights_df).groupBy("doc_id").count(),
        planned_copies,
    )
    assert (
        to_sorted_tuples(
            mix_sources(docs_df, weights_df, MixBudget(seed=1))
            .groupBy("doc_id")
            .count()
        )
        != planned_copies
    )


def test_oversized_budget_is_capped_at_max_epochs_and_unweighted_sources_are_excluded(
    spark,
):
    rows = [(*row, None) for row in EDGE_CASE_ROWS]
    docs_df = make_df(
        spark, COLUMNS, [*rows, (70, "no weight", "unlisted"), (71, "no number", "odd")]
    )
    weights_df = make_df(
        spark,
        WEIGHTS,
        [
            (None, 1.0),
            (None, 1.0),
            ("odd", float("nan")),
            ("odd", None),
            ("absent", 5.0),
        ],
    )
    assert_rows_equal(
        mix_sources(docs_df, weights_df, MixBudget(share=9, max_epochs=3)), rows * 3
    )
