"""Tests for PPM code lengths against a reference implementation, and for accuracy on held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cowatch.llm import language_id, ppm, queries, tables
from cowatch.llm.language_id import identify_language, train_language_id_models
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_sample_rows
from tests.support import assert_rows_equal, make_df, to_sorted_tuples

LABELLED_SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    ("en", "the cat sat on the mat"),
    ("en", "then they ran"),
    ("de", "die süße Katze saß"),
    ("de", "ü"),
]


def extract_contexts(text: str, order: int):
    data = b"\n" * order + text.encode()
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def expected_code_length(training_texts: list[str], text: str, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair
        for training_text in training_texts
        for pair in extract_contexts(training_text, order)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in extract_contexts(text, order):
        excluded = set()
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_and_probabilities_sum_to_one(
    spark, monkeypatch, order
):
    models = train_language_id_models(
        make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS), order
    )
    monkeypatch.setattr(ppm, "GRAMS_PER_STEP", 5)
    texts = ["", "t", "the süße mat ran", "", "xyz 🙂 then the cat sat", ""]
    texts_by_language = [
        [training_text for lang, training_text in TRAINING_ROWS if lang == model_lang]
        for model_lang in models.trees
    ]
    expected = [
        [expected_code_length(training_texts, text, order) for text in texts]
        for training_texts in texts_by_language
    ]
    np.testing.assert_allclose(models.code_lengths(pa.array(texts)), expected)
    next_byte_ngrams = (int.from_bytes(b"on the") << 8) + np.arange(256)
    assert np.exp2(
        -models.trees["en"].code_lengths(next_byte_ngrams)
    ).sum() == pytest.approx(1)


def test_predicts_language_of_held_out_documents(spark, sample):
    labels = dict(read_sample_rows(sample, "doc_id", "lang"))
    rows = to_sorted_tuples(
        queries.predicted_languages(spark, sample).filter("held_out")
    )
    assert 0.2 < len(rows) / len(labels) < 0.3
    assert (
        np.mean([predicted == labels[doc_id] for doc_id, _, predicted, *_ in rows])
        > 0.97
    )


def test_small_training_sample_covers_every_language(spark, sample):
    docs_df = tables.load_documents(spark, sample, "lang")
    assert list(train_language_id_models(docs_df, sample_bytes=4).trees) == [
        "de",
        "en",
        "es",
        "fr",
    ]


def test_handles_edge_case_rows_and_ties(spark):
    training_rows = [
        ("b", "same text"),
        ("a", "same text"),
        ("a", "same text"),
        (None, "no label"),
        ("c", None),
        ("d", "12"),
    ]
    rows = [*EDGE_CASE_ROWS, (90, "123 #! 🙂")]
    predictions_df = identify_language(
        make_documents_df(spark, rows),
        train_language_id_models(make_df(spark, LABELLED_SCHEMA, training_rows)),
    )
    expected = [
        (doc_id, "a", 0.5) if any(map(str.isalpha, text or "")) else (doc_id, "und", 0)
        for doc_id, text in rows
    ]
    assert_rows_equal(predictions_df.select("doc_id", "lang_pred", "score"), expected)


def test_predicts_undetermined_without_training_data(spark):
    predictions_df = identify_language(
        make_documents_df(spark, [(1, "words")]),
        train_language_id_models(make_df(spark, LABELLED_SCHEMA, [])),
    )
    assert_rows_equal(predictions_df, [(1, "words", "und", 0, None)])


@pytest.mark.parametrize("limit", ["MOST_LANGUAGES", "MOST_GRAMS"])
def test_rejects_models_too_large_to_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(language_id, limit, 1)
    with pytest.raises(ValueError, match="2 languages with"):
        train_language_id_models(make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS))
