"""Tests for the language model: exact counts, normalized probabilities and training quality."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from cowatch.llm import maxent, queries
from cowatch.llm.lm_scoring import (
    LanguageModel,
    LanguageModelConfig,
    score_documents,
    train_language_model,
)
from cowatch.llm.maxent import END, MaxEntModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    lowercase_words,
    read_sample_rows,
)
from tests.support import assert_rows_equal, to_sorted_tuples

BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score"]


def expected_base_scores(train_rows: list[tuple], rows: list[tuple]) -> list[tuple]:
    counts = Counter(
        token for _, text in train_rows for token in [*lowercase_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    doc_frequencies = [
        (doc_id, [counts[token] for token in [*lowercase_words(text), None]])
        for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(frequencies),
            np.count_nonzero(frequencies),
            sum(math.log10((n + 1) / total) for n in frequencies),
        )
        for doc_id, frequencies in doc_frequencies
    ]


@pytest.mark.parametrize("symbols", [2, 8, 9, 300])
def test_probabilities_sum_to_one_in_any_context(symbols):
    rng = np.random.default_rng(0)
    model = MaxEntModel.unigram(rng.integers(1, 1_000, symbols), table_bits=10)
    model.learn(rng.integers(0, symbols, 5_000))
    for context in ([], [1], [1, symbols - 1, 1]):
        probabilities = [
            10 ** model.log10_chances(np.array([*context, symbol]))[-1]
            for symbol in range(symbols)
        ]
        assert sum(probabilities) == pytest.approx(1, abs=1e-5)


def test_score_is_independent_of_previous_document_and_batch_size(monkeypatch):
    rng = np.random.default_rng(0)
    model = MaxEntModel.unigram(np.ones(50, int), table_bits=12)
    tokens = np.append(rng.integers(1, 50, 20), END)
    model.learn(rng.integers(0, 50, 5_000))
    expected = model.log10_chances(tokens)
    monkeypatch.setattr(maxent, "TOKENS_PER_STEP", 2)
    np.testing.assert_allclose(
        model.log10_chances(np.append([7, 8, END], tokens))[3:], expected, rtol=1e-5
    )


def test_skip_gram_features_learn_non_adjacent_dependencies():
    def make_phrases(count: int) -> np.ndarray:
        first_tokens, *fillers = np.random.default_rng(count).integers(
            0, 20, (3, count)
        )
        return np.column_stack(
            [2 + first_tokens, *(22 + filler for filler in fillers), 42 + first_tokens]
        ).ravel()

    model = MaxEntModel.unigram(np.bincount(make_phrases(20_000)) + 1, table_bits=16)
    model.learn(make_phrases(20_000))
    assert 10 ** model.log10_chances(make_phrases(500))[3::4].mean() > 0.5


def test_edge_case_base_scores_are_exact_and_match_untrained_model(spark):
    train_rows = EDGE_CASE_ROWS[::2]
    model = train_language_model(
        make_documents_df(spark, train_rows),
        LanguageModelConfig(vocabulary=40, table_bits=8, epochs=0),
    )
    scores_df = score_documents(make_documents_df(spark, EDGE_CASE_ROWS), model)
    assert_rows_equal(
        scores_df.select(BASE_COLUMNS), expected_base_scores(train_rows, EDGE_CASE_ROWS)
    )
    assert_rows_equal(
        scores_df.select("score"), scores_df.select("base_score"), rel=1e-6
    )


def test_vocabulary_keeps_most_frequent_words_and_reloaded_model_scores_match(
    spark, tmp_path
):
    docs_df = make_documents_df(
        spark, [(i, " ".join(f"w{word}" for word in range(i))) for i in range(100)]
    )
    model = train_language_model(
        docs_df, LanguageModelConfig(vocabulary=50, table_bits=12)
    )
    assert model.predictor.words.to_pylist() == [f"w{word}" for word in range(50)]
    model.save(str(tmp_path / "model"))
    loaded_model = LanguageModel.load(spark, str(tmp_path / "model"))
    assert_rows_equal(
        score_documents(docs_df, loaded_model), score_documents(docs_df, model)
    )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    scores_df = score_documents(
        make_documents_df(spark, [(1, "two words")]),
        train_language_model(make_documents_df(spark, [])),
    )
    assert_rows_equal(scores_df.select(BASE_COLUMNS), [(1, 3, 0, 0.0)])


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample):
    rows = read_sample_rows(sample)
    scores_df = queries.language_model_scores(spark, sample)
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    assert_rows_equal(
        scores_df.select(BASE_COLUMNS), expected_base_scores(train_rows, rows)
    )
    token_count = sum(len(lowercase_words(text)) + 1 for _, text in train_rows)
    assert_rows_equal(
        scores_df.filter("NOT held_out").select("doc_id", "train_tokens"),
        [(row[0], token_count) for row in train_rows],
    )
    gains = np.array(
        to_sorted_tuples(
            scores_df.filter("held_out").selectExpr("(score - base_score) / n_tokens")
        )
    )
    assert gains.mean() > 0.02 and (gains > 0).mean() > 0.85


def test_model_merged_across_partitions_learns_word_order(spark):
    train_rows = [
        (i, " ".join(f"w{(i + offset) % 30}" for offset in range(20 + i % 7)))
        for i in range(2_000)
    ]
    model = train_language_model(
        make_documents_df(spark, train_rows).repartition(16),
        LanguageModelConfig(table_bits=14, merges=3),
    )
    eval_df = make_documents_df(
        spark,
        [
            (1, "w3 w4 w5 w6 w7 w8 w9 w10 w11 w12"),
            (2, "w12 w8 w3 w10 w7 w4 w11 w6 w9 w5"),
        ],
    )
    (_, ordered_perplexity), (_, shuffled_perplexity) = to_sorted_tuples(
        score_documents(eval_df, model).select("doc_id", "perplexity")
    )
    assert ordered_perplexity < 3 and shuffled_perplexity > 30


def test_frequent_oversized_word_is_scored_exactly_but_not_broadcast(spark):
    rows = [
        (doc_id, f"{'é' * 50_000} {'é' * 50_000} {'x' * 128} short")
        for doc_id in range(4)
    ]
    model = train_language_model(
        make_documents_df(spark, rows),
        LanguageModelConfig(vocabulary=2, table_bits=8, epochs=0),
    )
    assert model.predictor.words.to_pylist() == ["short", "x" * 128]
    assert_rows_equal(
        score_documents(make_documents_df(spark, rows), model).select(BASE_COLUMNS),
        expected_base_scores(rows, rows),
    )
