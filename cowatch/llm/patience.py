"""Patience diff: align two sequences on values that occur exactly once in each, then repeat within the gaps."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Match = tuple[int, int]


def patience_diff(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return index pairs of matching values, ascending on both sides. `None` never matches.

    If a gap has no unique common value, the first occurrences are used as anchors.
    """
    matches = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_gap, right_gap = gaps.pop()
        anchors = _longest_increasing_subsequence(
            _find_anchors(
                _index_positions(left, left_gap), _index_positions(right, right_gap)
            )
        )
        if anchors:
            matches += anchors
            starts = [(left_gap.start - 1, right_gap.start - 1), *anchors]
            ends = [*anchors, (left_gap.stop, right_gap.stop)]
            new_gaps = (
                (range(a + 1, a_end), range(b + 1, b_end))
                for (a, b), (a_end, b_end) in zip(starts, ends)
            )
            gaps += filter(all, new_gaps)
    return sorted(matches)


def _index_positions(
    values: Sequence[Hashable], gap: range
) -> dict[Hashable, list[int]]:
    positions = {}
    for i in gap:
        if values[i] is not None:
            positions.setdefault(values[i], []).append(i)
    return positions


def _find_anchors(
    left_index: dict[Hashable, list[int]], right_index: dict[Hashable, list[int]]
) -> list[Match]:
    common = [
        (left_pos, right_index[value])
        for value, left_pos in left_index.items()
        if value in right_index
    ]
    unique = [
        (left_pos, right_pos)
        for left_pos, right_pos in common
        if len(left_pos) == len(right_pos) == 1
    ]
    return [(left_pos[0], right_pos[0]) for left_pos, right_pos in unique or common]


def _longest_increasing_subsequence(anchors: list[Match]) -> list[Match]:
    """Return the longest subsequence of anchors with increasing right index, using patience sorting."""
    tails, predecessors = [], {}
    for anchor in anchors:
        i = bisect_left(tails, anchor[1], key=lambda tail: tail[1])
        predecessors[anchor] = tails[i - 1] if i else None
        tails[i : i + 1] = [anchor]
    subsequence = tails[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
