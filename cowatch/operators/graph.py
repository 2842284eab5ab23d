"""Graph algorithms on items linked by shared users: PageRank, connected components, communities and k-core.

Every loop checkpoints its state, so losing an executor costs a few iterations rather than the whole run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.operators.connectivity import connected_components
from cowatch.operators.events import USER_ITEM_KEY, count_by_key
from cowatch.operators.heavy_users import CountMatrix
from cowatch.operators.joins import lookup_join, tiled_join
from cowatch.operators.matrix import (
    CELL_KEY,
    build_basket_cooccurrence,
    compute_item_normalizers,
)
from cowatch.operators.ordering import top_n_per_group
from cowatch.operators.ranking import flag_seen
from cowatch.operators.resident import resident_links
from cowatch.runtime import materialize, replace_checkpoint

STEPS_PER_CHECKPOINT = 2


def _items(views: DataFrame) -> DataFrame:
    return views.select("item_id").distinct()


def _is_checkpoint_step(step: int, steps: int) -> bool:
    return step % STEPS_PER_CHECKPOINT == 0 or step == steps


def _random_walk_with_restart(
    views: DataFrame, items: DataFrame, item_count: int, steps: int, restart_prob: float
) -> DataFrame:
    """Return (item_id, mass) from a random walk with restart on the column-normalized matrix.

    `items` is (item_id, total, start) for all items. Each step propagates mass from items to their users
    and then to those users' items, so it is linear in the log size and the matrix is never built.
    """
    n, mass = F.col("n"), F.col("mass")
    checkpoint = ranks = items.withColumn("mass", F.col("start"))
    with resident_links(views, item_count) as (join_by_item, join_by_user):
        for step in range(1, steps + 1):
            outgoing = join_by_item(
                ranks.select("item_id", (mass / F.col("total")).alias("mass"))
            )
            user_mass = outgoing.groupBy("user_id").agg(F.sum(n * mass).alias("mass"))
            incoming = (
                join_by_user(user_mass)
                .groupBy("item_id")
                .agg(F.sum(n * mass).alias("mass"))
            )
            ranks = incoming.join(items, "item_id").withColumn(
                "mass", restart_prob * F.col("start") + (1 - restart_prob) * mass
            )
            if _is_checkpoint_step(step, steps):
                checkpoint = ranks = replace_checkpoint(checkpoint, ranks)
    return ranks.select("item_id", mass)


def pagerank(
    views: DataFrame, steps: int = 20, restart_prob: float = 0.15
) -> DataFrame:
    """Return (item_id, centrality): PageRank with a uniform restart distribution. The values sum to 1."""
    items = materialize(compute_item_normalizers(views))
    item_count = items.count()
    ranks = _random_walk_with_restart(
        views,
        items.withColumn("start", F.lit(1 / max(item_count, 1))),
        item_count,
        steps,
        restart_prob,
    )
    return ranks.toDF("item_id", "centrality")


def personalized_pagerank(
    views: DataFrame, history: DataFrame, steps: int = 10, restart_prob: float = 0.15
) -> DataFrame:
    """Return (item_id, score, seen): PageRank that restarts at the history's items, weighted by rating.

    Returns one row per logged item, or no rows if the history rates none of them above 0.
    """
    items = materialize(
        compute_item_normalizers(views).join(history, "item_id", "left")
    )
    restart_weight = F.greatest("rating", F.lit(0.0))
    item_count, total_weight = items.agg(F.count("*"), F.sum(restart_weight)).first()
    if not total_weight:
        return flag_seen(
            items.select("item_id", F.lit(0.0).alias("score")).limit(0), history
        )
    items = items.select(
        "item_id", "total", (restart_weight / total_weight).alias("start")
    )
    return flag_seen(
        _random_walk_with_restart(views, items, item_count, steps, restart_prob).toDF(
            "item_id", "score"
        ),
        history,
    )


def find_item_components(views: DataFrame) -> DataFrame:
    """Return (item_id, component_id, component_size), where component_id is the component's smallest item id.

    Each user's items are linked to a single anchor item, so there are no more edges than views.
    """
    anchors = views.groupBy("user_id").agg(F.min("item_id").alias("anchor"))
    components = connected_components(
        lookup_join(views, anchors, "user_id").select("item_id", "anchor")
    )
    members = _items(views).join(
        components.toDF("item_id", "component_id"), "item_id", "left"
    )
    members = materialize(
        members.withColumn("component_id", F.coalesce("component_id", "item_id"))
    )
    return lookup_join(
        members, count_by_key(members, "component_id", "component_size"), "component_id"
    )


def detect_communities(views: DataFrame, steps: int = 10) -> DataFrame:
    """Return (item_id, community_id, community_size) by synchronous label propagation.

    An edge's weight is the number of users its items share, and ties go to the smallest label. An
    item's vote for its own label has zero weight, so it only matters for isolated items. Heavy
    users generate no edges; their votes are aggregated from the labels of their items.
    """
    matrix = CountMatrix(views.withColumn("n", F.lit(1)))
    votes = F.when(F.col("row_item") == F.col("col_item"), 0).otherwise(F.col("n"))
    edges = (
        build_basket_cooccurrence(matrix.ordinary)
        .select(*CELL_KEY, votes)
        .toDF("item_id", "receiver", "votes")
    )
    if matrix.has_heavy_users:
        edges = edges.union(
            matrix.holders.select("item_id", "item_id", -F.size("holders"))
        )
    checkpoint = labels = materialize(
        _items(views).withColumn("community_id", F.col("item_id"))
    )
    with resident_links(materialize(edges), labels.count(), home="receiver") as (
        join_by_sender,
        _,
    ):
        for step in range(1, steps + 1):
            vote_counts = (
                join_by_sender(labels)
                .groupBy("receiver", "community_id")
                .agg(F.sum("votes").alias("votes"))
            )
            if matrix.has_heavy_users:
                vote_counts = _add_heavy_user_votes(vote_counts, labels, matrix)
            top_label = F.min(F.struct(-F.col("votes"), "community_id"))["community_id"]
            labels = (
                vote_counts.groupBy("receiver")
                .agg(top_label)
                .toDF("item_id", "community_id")
            )
            if matrix.has_heavy_users or _is_checkpoint_step(step, steps):
                checkpoint = labels = replace_checkpoint(checkpoint, labels)
    return lookup_join(
        labels, count_by_key(labels, "community_id", "community_size"), "community_id"
    )


def _add_heavy_user_votes(
    vote_counts: DataFrame, labels: DataFrame, matrix: CountMatrix
) -> DataFrame:
    """For each heavy user of the receiver, add one vote per item of that user, including the receiver itself.

    Items with the same heavy users get identical heavy-user votes. A label with no other votes can win
    only if it ranks first in those, or second to the receiver's own label, so only the top two labels
    are added as candidates per item.
    """
    user_label_counts = materialize(
        lookup_join(matrix.heavy, labels, "item_id")
        .groupBy("user_id", "community_id")
        .count()
    )
    user_sets = (
        matrix.holders.select("holders")
        .distinct()
        .withColumn("user_id", F.explode("holders.user_id"))
    )
    heavy_votes = (
        tiled_join(user_sets, user_label_counts, "user_id")
        .groupBy("holders", "community_id")
        .agg(F.sum("count").alias("extra"))
    )
    heavy_votes = materialize(heavy_votes)
    top_labels = top_n_per_group(
        heavy_votes, ["holders"], [F.desc("extra"), "community_id"], 2
    ).groupBy("holders")
    candidates = lookup_join(
        matrix.holders,
        top_labels.agg(F.collect_list("community_id").alias("labels")),
        "holders",
    )
    candidates = vote_counts.union(
        candidates.select("item_id", F.explode("labels"), F.lit(0))
    )
    candidates = candidates.groupBy("receiver", "community_id").agg(
        F.sum("votes").alias("votes")
    )
    candidates = lookup_join(
        candidates, matrix.holders.toDF("receiver", "holders"), "receiver"
    )
    return lookup_join(candidates, heavy_votes, heavy_votes.columns[:2]).withColumn(
        "votes", F.col("votes") + F.zeroifnull("extra")
    )


def compute_k_core(pairs: DataFrame, least_partners: int = 5) -> DataFrame:
    """Return the largest subset of the distinct pairs in which every user and item has degree >= `least_partners`.

    Users and items below that degree are removed until convergence; there is no iteration limit.
    """
    core, row_count = pairs.select("*"), pairs.count()
    while True:
        checkpoint = core
        for key in USER_ITEM_KEY:
            low_degree_nodes = count_by_key(core, key, "partners").filter(
                F.col("partners") < least_partners
            )
            core = lookup_join(core, low_degree_nodes, key, "left_anti")
        core = replace_checkpoint(checkpoint, core)
        row_count, previous_count = core.count(), row_count
        if row_count == previous_count:
            return core
