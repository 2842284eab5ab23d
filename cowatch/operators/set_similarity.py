"""Jaccard similarity self-join of users or items that avoids the pair explosion caused by frequent members."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cowatch.functions.numeric import jaccard
from cowatch.operators.events import to_set_memberships, count_by_key
from cowatch.operators.joins import lookup_join, tiled_join
from cowatch.operators.products import count_shared_keys
from cowatch.runtime import materialize

# Prevents floating-point rounding from dropping pairs that meet a bound exactly.
ROUNDING_SAFETY_FACTOR = 1 - 1e-9


def find_similar_sets(
    views: DataFrame, set_id_col: str, min_size: int, threshold: float
) -> DataFrame:
    """Return (a, b, jaccard), a < b, for all pairs of sets with a Jaccard similarity of at least `threshold`.

    `set_id_col` is user_id to compare users by their items, or item_id to compare items by their users.
    Two sets this similar must share one of their rarest members (prefix filtering; Xiao et al.,
    2008), so only those are joined. Frequent members, which would generate most of the pairs, are
    looked up only for the candidate pairs that can still reach the threshold.
    """
    members = to_set_memberships(views, set_id_col)
    members = materialize(
        lookup_join(members, count_by_key(members, "member", "frequency"), "member")
    )
    pairs = materialize(
        _generate_candidate_pairs(
            members, _compute_prefixes(members, min_size, threshold), threshold
        )
    )

    members_a = members.withColumnRenamed("owner", "a")
    suffix_members = tiled_join(pairs.select("a", "b", "cut"), members_a, "a").filter(
        F.col("frequency") > F.col("cut")
    )
    suffix_matches = lookup_join(
        suffix_members,
        members.withColumnRenamed("owner", "b"),
        ["b", "member"],
        "left_semi",
    )
    overlaps = pairs.join(
        suffix_matches.groupBy("a", "b").agg(F.count("*").alias("found")),
        ["a", "b"],
        "left",
    )
    similarity = jaccard(
        F.col("met") + F.zeroifnull("found"), F.col("size_a"), F.col("size_b")
    )
    similar_pairs = overlaps.filter(similarity >= threshold)
    return similar_pairs.select(
        F.least("a", "b"), F.greatest("a", "b"), similarity
    ).toDF("a", "b", "jaccard")


def _compute_prefixes(members: DataFrame, min_size: int, threshold: float) -> DataFrame:
    """Compute two prefixes per set of at least `min_size`: as the smaller set (a) of a pair and as the larger (b).

    A prefix holds the rarest members, up to frequency `cut`. The suffix, of size `rest`, is too small
    to reach the threshold on its own. The windows process one row per set and distinct frequency, and
    a table of n rows has fewer than sqrt(2n) distinct frequencies.
    """
    set_window = Window.partitionBy("owner")
    histogram = (
        members.groupBy("owner", "frequency")
        .count()
        .withColumn("size", F.sum("count").over(set_window))
    )
    histogram = histogram.filter(F.col("size") >= min_size)
    histogram = histogram.withColumn(
        "rest", F.col("size") - F.sum("count").over(set_window.orderBy("frequency"))
    )
    agg_exprs = []
    for side, min_overlap_ratio in (
        ("a", 2 * threshold / (1 + threshold)),
        ("b", threshold),
    ):
        is_valid_cutoff = (
            F.col("rest") < F.col("size") * min_overlap_ratio * ROUNDING_SAFETY_FACTOR
        )
        agg_exprs.append(
            F.min(F.when(is_valid_cutoff, F.col("frequency"))).alias(f"cut_{side}")
        )
        agg_exprs.append(
            F.max(F.when(is_valid_cutoff, F.col("rest"))).alias(f"rest_{side}")
        )
    return materialize(histogram.groupBy("owner", "size").agg(*agg_exprs))


def _generate_candidate_pairs(
    members: DataFrame, prefixes: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate pairs, smaller set first; `met` counts their shared members up to frequency `cut`."""
    prefix_members = materialize(
        lookup_join(members, prefixes, "owner").filter(
            F.col("frequency") <= F.col("cut_b")
        )
    )
    prefix_a = prefix_members.filter(F.col("frequency") <= F.col("cut_a")).select(
        "member", F.col("owner").alias("a")
    )
    pairs = count_shared_keys(
        prefix_a, prefix_members.select("member", F.col("owner").alias("b")), "member"
    )
    for side in "ba":
        side_cols = [f"cut_{side}", f"rest_{side}"]
        pairs = lookup_join(
            pairs,
            prefixes.select("owner", "size", *side_cols).toDF(
                side, f"size_{side}", *side_cols
            ),
            side,
        )

    size_a = F.col("size_a")
    size_b = F.col("size_b")
    overlap = F.col("terms")
    is_ordered = (size_a < size_b) | ((size_a == size_b) & (F.col("a") < F.col("b")))
    suffix_size = F.when(F.col("cut_a") <= F.col("cut_b"), F.col("rest_a")).otherwise(
        F.col("rest_b")
    )
    candidates = pairs.filter(
        is_ordered
        & (
            jaccard(F.least(size_a, size_b, overlap + suffix_size), size_a, size_b)
            >= threshold
        )
    )
    return candidates.select(
        "a",
        "b",
        size_a,
        size_b,
        overlap.alias("met"),
        F.least("cut_a", "cut_b").alias("cut"),
    )
