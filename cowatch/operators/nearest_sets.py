"""Exact nearest-neighbor search for users by their items, or for items by their users.

Each user or item is the `owner` of a set, and the related items or users are its `member`s.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.functions.numeric import jaccard
from cowatch.operators.events import to_set_memberships
from cowatch.operators.hubs import Hubs, count_shared_hubs
from cowatch.operators.joins import lookup_join, tiled_join
from cowatch.operators.ordering import top_n_per_group
from cowatch.runtime import materialize

# Maps (intersection size, owner's set size, neighbor's set size) to a similarity, or null to exclude the pair.
SimilarityMeasure = Callable[[Column, Column, Column], Column]

MATCH_COLUMNS = ["neighbor", "common", "similarity"]


def find_nearest_sets(
    views: DataFrame, owner_col: str, k: int, measure: SimilarityMeasure
) -> DataFrame:
    """Return (owner, rank, neighbor, common, similarity): the `k` most similar overlapping sets for each set.

    The measure must increase with the intersection size and decrease with the neighbor's set size.

    Sets are joined on non-hub members only; neighbors that share only hubs are found
    separately. Among identical sets, only the first `k` + 1 are neighbor candidates.
    """
    memberships = to_set_memberships(views, owner_col)
    hubs = Hubs.among(memberships, "member")
    fingerprint = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "member")) for seed in (1, 2))
    ).alias("fingerprint")
    sets = materialize(
        memberships.groupBy("owner").agg(
            F.count("*").alias("size"), hubs.mask, fingerprint
        )
    )
    excess_duplicates = sets.join(
        top_n_per_group(sets, ["fingerprint"], ["owner"], k + 1), "owner", "left_anti"
    )

    memberships = materialize(
        lookup_join(memberships, sets.drop("fingerprint"), "owner")
    )
    non_hub_memberships = memberships.filter(~hubs.is_hub)
    candidates = materialize(
        lookup_join(
            non_hub_memberships, excess_duplicates.select("owner"), "owner", "left_anti"
        )
    )
    matches = _score_set_pairs(non_hub_memberships, candidates, measure, F.col("terms"))
    if hubs.ids:
        hub_matches = _top_hub_matches(
            memberships.filter(hubs.is_hub), sets, k, measure
        )
        by_pair = (
            _top_k_excluding_self(matches, k)
            .select("owner", *MATCH_COLUMNS)
            .union(hub_matches)
            .groupBy("owner", "neighbor")
        )
        matches = by_pair.agg(
            F.max("common").alias("common"), F.max("similarity").alias("similarity")
        )
    return _top_k_excluding_self(matches, k).select("owner", "rank", *MATCH_COLUMNS)


def nearest_users(views: DataFrame, k: int = 10, min_common: int = 2) -> DataFrame:
    """Return (user_id, rank, neighbor_user, common_items, jaccard): each user's `k` nearest users."""
    nearest = find_nearest_sets(
        views,
        "user_id",
        k,
        lambda n, *sizes: F.when(n >= min_common, jaccard(n, *sizes)),
    )
    return nearest.toDF("user_id", "rank", "neighbor_user", "common_items", "jaccard")


def _score_set_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    measure: SimilarityMeasure,
    non_hub_overlap: Column,
) -> DataFrame:
    """Score the pairs of sets that share a member in the inputs. Their overlap is `non_hub_overlap` plus shared hubs.

    Input rows carry their set's size and hubs, so pairs need no further join and are pruned in the aggregation stage.
    """
    neighbors = candidates.withColumnsRenamed(
        {"owner": "neighbor", "size": "neighbor_size", "hubs": "neighbor_hubs"}
    )
    joined = tiled_join(queries, neighbors, "member").drop("member")
    pairs = joined.groupBy(joined.columns).agg(F.count("*").alias("terms"))
    common = non_hub_overlap + count_shared_hubs("hubs", "neighbor_hubs")
    score_cols = {
        "common": common,
        "similarity": measure(common, F.col("size"), F.col("neighbor_size")),
    }
    return pairs.withColumns(score_cols).filter(F.isnotnull("similarity"))


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(matches, ["owner"], [F.desc("similarity"), "neighbor"], k)


def _top_k_excluding_self(matches: DataFrame, k: int) -> DataFrame:
    return _top_k_matches(matches.filter(F.col("owner") != F.col("neighbor")), k)


def _top_hub_matches(
    hub_memberships: DataFrame, sets: DataFrame, k: int, measure: SimilarityMeasure
) -> DataFrame:
    """Return each set's top matches, counting only hubs as common members.

    Sets with the same hubs and size have the same matches, so only one representative is queried.
    Among sets with the same hubs, only the smallest few can be a top match. Both steps keep
    `k` + 1 rows, since a set may match itself.
    """
    representatives = sets.groupBy("hubs", "size").agg(F.min("owner").alias("owner"))
    smallest_sets = top_n_per_group(sets, ["hubs"], ["size", "owner"], k + 1)
    sides = (
        materialize(lookup_join(hub_memberships, side, "owner", "left_semi"))
        for side in (representatives, smallest_sets)
    )
    top_matches = _top_k_matches(_score_set_pairs(*sides, measure, F.lit(0)), k + 1)
    match_lists = top_matches.groupBy("hubs", "size").agg(
        F.collect_list(F.struct(MATCH_COLUMNS)).alias("matches")
    )
    return lookup_join(sets, match_lists, ["hubs", "size"]).select(
        "owner", F.inline("matches")
    )
