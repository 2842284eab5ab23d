"""Test token counts and byte-level BPE against the reference tokenizer libraries."""

import hashlib
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cowatch.llm import byte_bpe, queries, tables, token_counts
from cowatch.llm.token_counts import SentencePieceCounter, count_merges, count_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_sample_rows
from tests.support import assert_rows_equal, make_df, initial_plan

EDGE_CASE_TEXT_STRATEGY = st.text(
    "the an\n\t'sré▁1.,漢🙂 \x85\x1c", max_size=60
) | st.text(max_size=30)


@pytest.fixture(scope="module")
def model_path():
    return tables.get_tokenizer_path(tables.PIECE_MODEL)


@pytest.fixture(scope="module")
def ranks_path():
    return tables.get_tokenizer_path(tables.BYTE_RANKS)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def counter(library):
    return SentencePieceCounter(library.serialized_model_proto())


@pytest.fixture(scope="module")
def codec(ranks_path):
    return byte_bpe.BpeCodec(ranks_path)


def expected_token_counts(rows, library):
    counts = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in rows
    ]
    return [(*row, row[-1] > 4096) for row in counts]


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 2}) == 1
    assert count_merges("abcd", {"ab": 0, "bc": 1, "cd": 2, "abcd": 3}) == 3
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2
    assert count_merges("", {}) == count_merges("a", {"a": 0}) == 0


def test_long_run_peak_memory_is_under_100_bytes_per_character():
    text = "a" * 40_000
    tracemalloc.start()
    try:
        assert count_merges(text, {"aa": 0, "aaaa": 1}) == 30_000
        assert tracemalloc.get_traced_memory()[1] < 100 * len(text)
    finally:
        tracemalloc.stop()


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_counts_match_sentencepiece_on_arbitrary_text(counter, library, texts):
    assert counter.count(pa.array(texts)).to_pylist() == [
        len(library.encode(text)) for text in texts
    ]


def test_counts_are_exact_with_long_runs_and_full_cache(counter, library, monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_REMEMBERED", 2)
    texts = ["a" * 100_001, " " * 100_001, "one two three four one two"]
    assert counter.count(pa.array(texts)).to_pylist() == [
        len(library.encode(text)) for text in texts
    ]
    assert len(counter.remembered) <= 2


def test_counts_match_sentencepiece_on_edge_cases_and_sample(
    spark, sample, model_path, library
):
    assert_rows_equal(
        count_tokens(make_documents_df(spark, EDGE_CASE_ROWS), model_path).drop("text"),
        expected_token_counts(EDGE_CASE_ROWS, library),
    )
    assert_rows_equal(
        queries.token_counts(spark, sample),
        expected_token_counts(read_sample_rows(sample), library),
    )
    assert "Exchange" not in initial_plan(queries.token_counts(spark, sample))


@settings(max_examples=300, deadline=None)
@given(text=st.text("the an\n\t'sré▁1.,漢🙂 \x85\x1c", max_size=80))
def test_chunking_preserves_token_ids(codec, text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_bpe, "PART_CHARS", 1)
        assert codec.listed_ids(pa.array([text])).to_pylist() == [
            codec.splitting.encode_ordinary(text)
        ]


@pytest.mark.parametrize("character", " a1!")
def test_very_long_character_run_round_trips(codec, character):
    text = f"x{character * 2_000_000}x"
    assert codec.splitting.decode(codec.listed_ids(pa.array([text]))[0].as_py()) == text


@pytest.mark.parametrize("packed", [False, True])
def test_edge_cases_match_reference_encoding_and_round_trip(
    spark, ranks_path, codec, packed
):
    round_trip_df = byte_bpe.decode(
        byte_bpe.encode(make_documents_df(spark, EDGE_CASE_ROWS), ranks_path, packed),
        ranks_path,
    )
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = codec.splitting.encode_ordinary(text or "")
        expected.append(
            (
                doc_id,
                np.array(ids, "<u4").tobytes() if packed else ids,
                len(ids),
                (text or "").encode(),
            )
        )
    assert_rows_equal(round_trip_df.drop("text"), expected)


def test_incomplete_utf8_sequence_decodes_to_raw_bytes(spark, ranks_path, codec):
    token_ids_df = make_df(
        spark, "token_ids array<int>", [([codec.ranks[b"\xf0"]],), (None,)]
    )
    assert_rows_equal(
        byte_bpe.decode(token_ids_df, ranks_path).select("decoded"),
        [(b"\xf0",), (None,)],
    )


def test_sample_round_trip_checksums_match_reference(spark, sample, codec):
    def digest(data) -> str:
        return hashlib.sha256(data).hexdigest()

    encode = codec.splitting.encode_ordinary
    encoded_rows = [
        (doc_id, np.array(encode(text), "<u4"), text)
        for doc_id, text in read_sample_rows(sample)
    ]
    expected = [
        (doc_id, len(ids), digest(ids), digest(text.encode()))
        for doc_id, ids, text in encoded_rows
    ]
    assert_rows_equal(queries.byte_bpe_round_trip(spark, sample), expected)
