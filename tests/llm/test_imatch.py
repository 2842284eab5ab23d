"""Tests for I-Match fingerprints: invariance, sensitivity to edits, and the lexicon against a Python reference."""

import math
import random
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from cowatch.llm import imatch
from cowatch.llm.imatch import build_lexicon, compute_fingerprints, likeness
from cowatch.llm.text import TERM_PATTERN
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_rows_equal, make_df, initial_plan, to_sorted_tuples

TERMS = [f"term{i}" for i in range(3_000)]
CORPUS = [
    (doc_id, "the " + " ".join(random.Random(doc_id).sample(TERMS, 100)))
    for doc_id in range(400)
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(make_documents_df(spark, CORPUS))


def extract_terms(text: str | None) -> set[str]:
    return set(regex.findall(TERM_PATTERN, (text or "").lower()))


def test_lexicon_contains_terms_within_idf_range(spark):
    rows = CORPUS + EDGE_CASE_ROWS
    doc_frequencies = Counter(term for _, text in rows for term in extract_terms(text))
    idf_by_term = {
        term: math.log(len(rows) / n) for term, n in doc_frequencies.items() if n > 1
    }
    idf_by_term = {term: idf for term, idf in idf_by_term.items() if 3.3 <= idf <= 5.5}
    lexicon_df = build_lexicon(make_documents_df(spark, rows), 3.3, 5.5)
    assert_rows_equal(
        lexicon_df,
        make_df(spark, "term string, idf double", idf_by_term.items()).withColumn(
            "term", F.xxhash64("term")
        ),
    )
    distinct_docs = {(doc_id, text or "") for doc_id, text in rows}
    expected = [
        (doc_id, len(extract_terms(text) & idf_by_term.keys()))
        for doc_id, text in distinct_docs
    ]
    assert_rows_equal(
        compute_fingerprints(make_documents_df(spark, rows), lexicon_df).drop(
            "fingerprint"
        ),
        expected,
    )


def test_ignores_order_case_stop_words_and_typos_but_distinguishes_out_of_vocabulary_texts(
    spark, lexicon
):
    text = CORPUS[0][1]
    texts = [
        text,
        ", ".join(reversed(text.upper().split())),
        f"{text} the the tpyo",
        "unheard of",
        "new",
        "",
        None,
    ]
    fingerprints = [
        row[-1]
        for row in to_sorted_tuples(
            compute_fingerprints(
                make_documents_df(spark, list(enumerate(texts))), lexicon
            )
        )
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        5,
    ]


def test_similarity_decreases_with_edit_size(spark, lexicon):
    def replace_words(doc_id: int, n_replaced: int) -> str:
        return " ".join(
            CORPUS[doc_id + 1][1].split()[:n_replaced]
            + CORPUS[doc_id][1].split()[n_replaced:]
        )

    rows = [
        (doc_id, n_replaced, replace_words(doc_id, n_replaced))
        for doc_id in range(200)
        for n_replaced in (0, 2, 10, 50, 101)
    ]
    fingerprints_df = compute_fingerprints(
        make_df(spark, "doc_id bigint, edit int, text string", rows),
        lexicon,
        ["doc_id", "edit"],
    )
    originals_df = fingerprints_df.filter("edit = 0").selectExpr(
        "doc_id", "fingerprint AS original"
    )
    means_df = (
        fingerprints_df.join(originals_df, "doc_id")
        .groupBy("edit")
        .agg(F.avg(likeness("fingerprint", "original")))
    )
    unchanged, tiny_edit, small_edit, half_edit, full_edit = (
        mean for _, mean in to_sorted_tuples(means_df)
    )
    assert (
        unchanged == 1
        and tiny_edit > 0.6
        and tiny_edit > small_edit > half_edit > full_edit
        and full_edit < 0.01
    )


def test_similarity_estimates_jaccard_index_for_short_and_long_texts(spark):
    full_lexicon_df = make_df(spark, "term string", [(term,) for term in TERMS]).select(
        F.xxhash64("term").alias("term")
    )
    cases = [(size, percent) for size in (20, 200) for percent in (0, 30, 60, 90)]

    def make_overlapping_terms(size: int, percent: int, seed: int) -> list[list[str]]:
        union = random.Random(seed).sample(TERMS, size)
        n_exclusive = size * (100 - percent) // 200
        return [union[n_exclusive:], union[:-n_exclusive]]

    keys = ["size", "percent", "pair", "side"]
    pairs = [(*case, seed) for case in cases for seed in range(100)]
    rows = [
        (*pair, side, " ".join(terms))
        for pair in pairs
        for side, terms in enumerate(make_overlapping_terms(*pair))
    ]
    texts_df = make_df(
        spark, "size int, percent int, pair int, side int, text string", rows
    )
    similarity = likeness(F.min("fingerprint"), F.max("fingerprint")).alias("alike")
    estimates_df = (
        compute_fingerprints(texts_df, full_lexicon_df, keys)
        .groupBy(keys[:3])
        .agg(similarity)
    )
    means = {
        (size, percent): mean
        for size, percent, mean in to_sorted_tuples(
            estimates_df.groupBy(keys[:2]).avg("alike")
        )
    }
    assert means == pytest.approx(
        {(size, percent): percent / 100 for size, percent in cases}, abs=0.08
    )


def test_fingerprints_match_when_lexicon_exceeds_broadcast_limit(
    spark, lexicon, monkeypatch, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    expected = to_sorted_tuples(
        compute_fingerprints(make_documents_df(spark, CORPUS), lexicon)
    )
    monkeypatch.setattr(imatch, "MOST_BROADCAST_TERMS", 10)
    shuffle_join_df = compute_fingerprints(
        make_documents_df(spark, CORPUS).repartition(3), lexicon
    )
    assert not any(
        node in initial_plan(shuffle_join_df) for node in ("Broadcast", "Python")
    )
    assert_rows_equal(shuffle_join_df, expected)
