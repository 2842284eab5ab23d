"""Test near-duplicate detection against a brute-force all-pairs comparison. The edited copies are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest

from cowatch.llm import hyperminhash, queries, similarity
from cowatch.llm.hyperminhash import (
    compute_band_keys,
    estimate_jaccard,
    compute_registers,
)
from cowatch.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    lowercase_words,
    random_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, to_sorted_tuples


def shingles(text: str | None) -> frozenset:
    tokens = lowercase_words(text)
    return frozenset(
        hash(tuple(tokens[i : i + 5])) for i in range(max(len(tokens) - 4, 1)) if tokens
    )


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if labels[left_id] != labels[right_id] and 7 * len(left & right) >= 3 * (
            len(left) + len(right)
        ):
            low, high = sorted([labels[left_id], labels[right_id]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingle_set), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingle_set in shingle_sets
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    tokens = text.split()
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{rng.random()}"
    return " ".join(tokens)


def make_overlapping_sketches(
    size: int, overlap: int, pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (pairs, 2 * size - overlap), dtype=np.uint64
    )
    return tuple(
        compute_registers(list(np.sort(side)))
        for side in (hashes[:, :size], hashes[:, -size:])
    )


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = int("0000011" + "0001" + "1010101010" + "1" * 43, 2)
    (registers,) = compute_registers(
        [np.array([min_hash, min_hash + 2**50], np.uint64)]
    )
    assert (
        registers[3] == (3 + 1) << 10 | 0b1010101010
        and np.count_nonzero(registers) == 1
    )


@pytest.mark.parametrize("size", [7, 70, 2_100])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_prefilter(size):
    left, right = make_overlapping_sketches(size, size * 6 // 7, pairs=2_000)
    assert estimate_jaccard(left, right, size, size)[0].mean() == pytest.approx(
        0.75, abs=0.005
    )
    assert (compute_band_keys(left, 4) == compute_band_keys(right, 4)).any(axis=1).all()
    assert similarity.SimilarityConfig().is_plausible(left, right, size, size).all()


def test_jaccard_estimate_corrects_for_random_collisions_in_short_registers(
    monkeypatch,
):
    monkeypatch.setattr(hyperminhash, "MANTISSA_BITS", 1)
    left, right = make_overlapping_sketches(5_000, 0, pairs=300)
    assert (left == right).mean() > 0.08
    assert estimate_jaccard(left, right, 5_000, 5_000)[0].mean() == pytest.approx(
        0, abs=0.01
    )


def test_sample_groups_match_brute_force(spark, sample):
    assert_rows_equal(
        queries.near_duplicate_groups(spark, sample),
        brute_force_duplicate_groups(read_sample_rows(sample)),
    )


def test_handles_edge_cases_and_pairs_exactly_at_threshold(spark):
    boundary_rows = [
        (60, "a b c d e f g"),
        (61, "a b c d e f g h"),
        (62, "p q r s t u"),
        (63, "p q r s t u v"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        (70, "ONE"),
        (71, random_text(-5, 31)),
        (72, random_text(-1, 55_000)),
    ]
    expected = brute_force_duplicate_groups(rows)
    assert_rows_equal(find_near_duplicates(make_documents_df(spark, rows)), expected)
    retained_ids = [
        (doc_id,) for doc_id in {row[0] for row in expected if row[-1]} - {None}
    ] + [(None,)] * 3
    assert_rows_equal(
        drop_near_duplicates(make_documents_df(spark, rows)).select("doc_id"),
        retained_ids,
    )


def test_chained_edits_and_shared_passages_match_brute_force_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "MOST_TILE_SIDE", 16)
    rng = random.Random(1)
    texts = [random_text(1, 120)]
    for _ in range(250):
        texts.append(apply_random_edits(rng.choice(texts[:40]), rng.randint(1, 5), rng))
    texts += [
        f"{random_text(2, 80)} {random_text(100 + i, rng.randint(8, 60))}"
        for i in range(150)
    ]
    for _ in range(400):
        truncated_copy = apply_random_edits(
            random_text(3, rng.choice([140, 140, 130, 115])), rng.randint(1, 8), rng
        )
        texts.append(f"{random_text(4, rng.choice([0, 0, 10]))} {truncated_copy}")
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows_equal(
        find_near_duplicates(make_documents_df(spark, rows)),
        brute_force_duplicate_groups(rows),
    )


def test_work_stays_linear_under_skew_from_duplicates_and_shared_passage(
    spark, monkeypatch
):
    row_counts = []
    original_with_texts = similarity.with_texts
    rng = random.Random(2)

    def with_texts_spy(df, *sources):
        row_counts.append(df.count())
        return original_with_texts(df, *sources)

    monkeypatch.setattr(similarity, "with_texts", with_texts_spy)
    near_duplicates = [
        apply_random_edits(random_text(1, 150), 1, rng) for _ in range(3_000)
    ]
    shared_passage_texts = [
        f"{random_text(2, 70)} {random_text(100 + i, 20)}" for i in range(3_000)
    ]
    groups_df = find_near_duplicates(
        make_documents_df(
            spark,
            list(
                enumerate(
                    [random_text(3, 50)] * 3_000
                    + near_duplicates
                    + shared_passage_texts
                )
            ),
        )
    )
    assert to_sorted_tuples(groups_df.filter("kept").select("doc_id")) == [
        (0,),
        (3_000,),
        *zip(range(6_000, 9_000)),
    ]
    assert sum(row_counts) < 10 * 9_000
