"""Input contract tests for all operators and stages: empty tables and extra columns that collide with internal names."""

import pytest
from pyspark.sql import functions as F
from cowatch.llm import byte_bpe, id_filter
from cowatch.llm.tables import BYTE_RANKS, PIECE_MODEL, get_tokenizer_path
from tests.llm.corpus import make_documents_df, random_text
from tests.support import assert_rows_equal, to_sorted_tuples

CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "word",
        "bit",
        "bits",
        "size",
        "count",
        "weight",
        "rank",
        "draw",
        "stratum",
        "copies",
        "kept",
        "score",
    ),
    *(
        "n_tokens",
        "N_WORDS",
        "failure_bits",
        "token_ids",
        "lines",
        "deleted",
        "n_lines_deleted",
        "term",
        "a.b c",
    ),
]
TEXTS = [
    random_text(1, 60),
    random_text(1, 60, 7),
    random_text(2, 30) + "\n" + random_text(1, 24),
    None,
]
ROWS = [
    (doc_id, text, "en", f"source {doc_id % 2}", len(text or ""))
    for doc_id, text in enumerate(TEXTS)
]


def bpe_round_trip(docs_df):
    return byte_bpe.decode(
        byte_bpe.encode(docs_df, get_tokenizer_path(BYTE_RANKS)),
        get_tokenizer_path(BYTE_RANKS),
    )


def as_assistant_turns(docs_df):
    return docs_df.withColumns(
        {"conv_id": F.lit(1), "turn": F.col("doc_id"), "role": F.lit("assistant")}
    )


@pytest.mark.parametrize("bitmap_words", [1, 1 << 21])
def test_id_filter_preserves_all_rows_even_when_saturated(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(id_filter, "BITMAP_WORDS", bitmap_words)
    rows = [(doc_id, "") for doc_id in (None, -(2**63), 2**63 - 1, *range(-200, 200))]
    candidates_df, unmatched_df = id_filter.split_by_ids(
        make_documents_df(spark, rows), make_documents_df(spark, rows[:3] + rows[3::8])
    )
    assert_rows_equal(candidates_df.union(unmatched_df), rows)
    assert (
        set(rows[1:3] + rows[3::8]) <= set(to_sorted_tuples(candidates_df))
        and candidates_df.count() < 100
    )
