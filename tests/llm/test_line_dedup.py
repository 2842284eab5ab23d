"""Tests for line deduplication, using hand-computed cases and a brute-force search of earlier documents."""

import random

from hypothesis import given
from hypothesis import strategies as st

from cowatch.llm import line_dedup, queries
from cowatch.llm.line_dedup import dedup_lines
from cowatch.llm.patience import patience_diff
from cowatch.llm.text import WHITESPACE_CHARS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    read_sample_rows,
    words,
)
from tests.support import assert_rows_equal, to_sorted_tuples

A, B, C, D, E = (random_text(seed, 6) for seed in range(5))


def nonblank_lines(text: str) -> list[str]:
    return [line.strip(WHITESPACE_CHARS) for line in text.split("\n") if words(line)]


def shortest_blocks(lines: list[str]) -> dict[int, tuple]:
    """Map each line index to the shortest block starting there that contains at least five words."""
    blocks = (
        (start, tuple(lines[start : start + length]))
        for length in range(5, 0, -1)
        for start in range(len(lines))
    )
    return {start: block for start, block in blocks if len(words(" ".join(block))) >= 5}


def is_subsequence(candidate: list[str], sequence: list[str]) -> bool:
    remaining = iter(sequence)
    return all(line in remaining for line in candidate)


def assert_valid_dedup(rows: list[tuple], result: list[tuple]) -> None:
    """Assert that lines starting a block from an earlier document are removed and previously unseen lines are kept."""
    seen_blocks, seen_lines = set(), set()
    for (doc_id, text), (result_id, deduped_text, n_deleted) in zip(
        sorted(rows), result, strict=True
    ):
        lines = nonblank_lines(text)
        blocks = shortest_blocks(lines)
        allowed_lines = [
            line for i, line in enumerate(lines) if blocks.get(i) not in seen_blocks
        ]
        required_lines = [line for line in lines if line not in seen_lines]
        assert is_subsequence(
            required_lines, nonblank_lines(deduped_text)
        ) and is_subsequence(nonblank_lines(deduped_text), allowed_lines)
        assert result_id == doc_id and (n_deleted > 0) == (deduped_text != text) == (
            allowed_lines != lines
        )
        seen_blocks.update(blocks.values())
        seen_lines.update(lines)


def test_patience_diff_anchors_on_unique_values():
    assert patience_diff("xaxbxc", "cxaxb") == [(0, 1), (1, 2), (2, 3), (3, 4)]
    assert patience_diff([None, 1], [None, 1]) == [(1, 1)]


@given(ours=st.lists(st.integers(0, 6)), theirs=st.lists(st.integers(0, 6)))
def test_patience_diff_returns_maximal_common_subsequence(ours, theirs):
    matches = patience_diff(ours, theirs)
    assert all(ours[i] == theirs[j] for i, j in matches)
    for (i, j), (next_i, next_j) in zip(
        [(-1, -1), *matches], [*matches, (len(ours), len(theirs))]
    ):
        assert (
            i < next_i
            and j < next_j
            and not set(ours[i + 1 : next_i]) & set(theirs[j + 1 : next_j])
        )


def test_removes_duplicate_blocks_from_later_documents_only(spark):
    cases = [
        (f"Title\n{A}\n{B}\nend\n{C}\n{C}", None),
        (f"{D}\nTitle\n  {A}\r\n\n{B}\nend\n\nown line", f"{D}\n\nown line"),
        (f"{C}\n{E}\n{B}\n{A}\n{A}\n{D}", E),
        ("Title\nend\nown line", None),
        ("one two\nthree\nfour five", None),
        ("first\none two\nthree\nfour five\nlast", "first\nlast"),
        (f"Title\n{A}\n{B}\nend\n{C}\n{C}", ""),
    ]
    deduped_df = dedup_lines(
        make_documents_df(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
        )
    )
    expected = [
        (doc_id, text if expected_text is None else expected_text)
        for doc_id, (text, expected_text) in enumerate(cases)
    ]
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)


def test_preserves_edge_case_rows_and_removes_long_duplicate(spark):
    duplicate_rows = [
        (60, random_text(-1, 60_000) + "\nnew"),
        (61, random_text(-5, 30)),
        (61, random_text(-5, 30)),
        (61, A),
    ]
    expected = [
        *((*row, 0) for row in EDGE_CASE_ROWS),
        (60, "new", 5_000),
        (61, "", 3),
        (61, "", 3),
        (61, A, 0),
    ]
    assert_rows_equal(
        dedup_lines(make_documents_df(spark, EDGE_CASE_ROWS + duplicate_rows)), expected
    )


def test_deduplicates_random_long_and_short_lines_across_pages(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PAGE_LINES", 4)
    rng = random.Random(0)
    line_pool = (
        [random_text(seed, rng.choice([1, 2, 3, 7])) for seed in range(300)]
        + [""] * 10
        + [A] * 100
    )
    rows = []
    for doc_id in range(200):
        starts = rng.choices(range(len(line_pool)), k=rng.randint(1, 4))
        rows.append(
            (
                doc_id,
                "\n".join(
                    line
                    for start in starts
                    for line in line_pool[start : start + rng.randint(1, 9)]
                ),
            )
        )
    assert_valid_dedup(
        rows, to_sorted_tuples(dedup_lines(make_documents_df(spark, rows)))
    )


def test_deduplicates_blocks_in_sample_data(spark, sample):
    assert_valid_dedup(
        read_sample_rows(sample),
        to_sorted_tuples(queries.deduplicated_lines(spark, sample)),
    )
