"""Diversity re-ranking with maximal marginal relevance (MMR; Carbonell and Goldstein, 1998)."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cowatch.functions.numeric import SCORE_SCALE
from cowatch.operators.circles import partition_pieces_by_cluster
from cowatch.operators.heavy_users import CountMatrix
from cowatch.operators.joins import JoinTiling, lookup_join, tiled_join
from cowatch.operators.matrix import (
    CELL_KEY,
    cast_counts_to_double,
    build_cooccurrence,
    compute_item_totals,
)
from cowatch.operators.pruning import top_k_unseen_pruned
from cowatch.operators.ranking import filter_positive_scores
from cowatch.operators.scoring import Scorer
from cowatch.runtime import materialize


def diversified(
    ratings: DataFrame, k: int = 10, candidates: int = 30, penalty: float = 0.3
) -> DataFrame:
    """Greedily select `k` of each user's top `candidates` items, as (user_id, rank, item_id).

    Each step selects the item that maximizes (1 - penalty) * relevance - penalty * similarity. Relevance is its
    score divided by the user's top score; similarity is its maximum cosine similarity to an already selected item.
    """
    counts = CountMatrix(ratings)
    totals = materialize(compute_item_totals(cast_counts_to_double(ratings)))
    top_candidates = filter_positive_scores(
        top_k_unseen_pruned(Scorer.of_counts(counts, ratings, totals), candidates)
    )
    sorted_slate = F.sort_array(F.collect_list(F.struct("item_id", "score"))).alias(
        "slate"
    )
    slates = (
        top_candidates.groupBy("user_id")
        .agg(sorted_slate)
        .select("user_id", "slate.item_id", "slate.score")
    )
    slates = materialize(slates.toDF("user_id", "items", "scores"))

    diagonal = totals.select("item_id", "self_count")
    slots = slates.select(
        "user_id", "items", F.posexplode("items").alias("slot", "col_item")
    )
    non_heavy_cells = (
        build_cooccurrence(counts.ordinary)
        if counts.has_heavy_users
        else counts.weights.toDF(*CELL_KEY, "n")
    )
    base_rows = slates.withColumns(
        {
            "slot": F.lit(None).cast("int"),
            "likenesses": F.lit(None).cast("array<double>"),
        }
    )
    if counts.has_heavy_users:
        base_rows = base_rows.unionByName(
            _compute_heavy_user_links(slots, counts.heavy, diagonal),
            allowMissingColumns=True,
        )
    linked_slates = _with_similarity_links(
        base_rows, slots, _compute_cosine_similarity(non_heavy_cells, diagonal)
    )
    select_slots = _make_slot_selector(k, candidates, penalty)
    selected = linked_slates.select(
        "user_id",
        "items",
        F.posexplode(select_slots("scores", "links")).alias("turn", "slot"),
    )
    return selected.select(
        "user_id", F.col("turn") + 1, F.col("items")[F.col("slot")]
    ).toDF("user_id", "rank", "item_id")


def _compute_cosine_similarity(cells: DataFrame, diagonal: DataFrame) -> DataFrame:
    """Return each count divided by sqrt(C[i,i] * C[j,j]), materialized, with one row per item pair.

    Each pair is keyed by its less watched item, so even very popular items have short matrix columns.
    """
    for key_col in CELL_KEY:
        cells = lookup_join(cells, diagonal.toDF(key_col, f"{key_col}_n"), key_col)
    row_n = F.col("row_item_n")
    col_n = F.col("col_item_n")
    is_canonical = (col_n < row_n) | (
        (col_n == row_n) & (F.col("col_item") < F.col("row_item"))
    )
    return materialize(
        cells.filter(is_canonical).select(
            *CELL_KEY, (F.col("n") / F.sqrt(row_n * col_n)).alias("likeness")
        )
    )


def _with_similarity_links(
    base_rows: DataFrame, slots: DataFrame, similarity: DataFrame
) -> DataFrame:
    """Return the slates with their `links`, each holding a candidate's slot and its similarity to the slate's items.

    Each row of `base_rows` is either a slate or a precomputed link. The candidates' matrix columns are shuffled
    to the slates' partitions, which avoids shuffling a slate or a link per candidate.
    """

    def lookup_similarity(item: Column) -> Column:
        return F.zeroifnull(
            F.get("likeness", F.array_position("row_item", item).cast("int") - 1)
        )

    user_key = ["_circle", "user_id"]
    tiling = JoinTiling.of(slots.drop("items"), similarity, "col_item")
    pieces = partition_pieces_by_cluster(tiling, "user_id", width=2, extra=base_rows)
    pieces = pieces.withColumn(
        "slate", F.first("items", ignorenulls=True).over(Window.partitionBy(user_key))
    )
    similarities = F.coalesce(
        "likenesses", F.transform("slate", lookup_similarity)
    ).alias("likenesses")
    links = F.collect_list(
        F.when(F.isnotnull("slot"), F.struct("slot", similarities))
    ).alias("links")
    slate_cols = (
        F.first(name, ignorenulls=True).alias(name) for name in ("items", "scores")
    )
    return pieces.groupBy(user_key).agg(*slate_cols, links)


def _compute_heavy_user_links(
    slots: DataFrame, heavy_counts: DataFrame, diagonal: DataFrame
) -> DataFrame:
    """Return each heavy user's contribution to the similarities within a slate, keyed by each pair's earlier slot."""
    normalized = lookup_join(heavy_counts, diagonal, "item_id").select(
        "user_id", "item_id", F.col("n") / F.sqrt("self_count")
    )
    overlaps = tiled_join(
        slots,
        materialize(normalized.toDF("heavy_user", "col_item", "share")),
        "col_item",
    )
    weights_by_slot = F.map_from_entries(
        F.collect_list(F.struct("slot", "share"))
    ).alias("shares")
    overlaps = overlaps.groupBy(
        "user_id", "heavy_user", F.size("items").alias("slots")
    ).agg(weights_by_slot)

    def compute_contribution(other_slot: Column) -> Column:
        return F.zeroifnull(
            F.when(
                other_slot > F.col("slot"),
                F.col("share") * F.try_element_at("shares", other_slot),
            )
        )

    similarities = F.transform(
        F.sequence(F.lit(0), F.col("slots") - 1), compute_contribution
    ).alias("likenesses")
    return overlaps.select("*", F.explode("shares").alias("slot", "share")).select(
        "user_id", "slot", similarities
    )


def _make_slot_selector(
    k: int, num_slots: int, penalty: float
) -> Callable[[str, str], Column]:
    """Return a UDF that selects a slate's slots by MMR. Slots are sorted by item, so ties go to the smaller item id."""

    def to_padded_matrix(lists: pa.Array) -> np.ndarray:
        matrix = np.zeros((len(lists), num_slots))
        matrix[np.arange(num_slots) < lists.value_lengths().to_numpy()[:, None]] = (
            lists.flatten().to_numpy()
        )
        return matrix

    @F.arrow_udf("array<int>")
    def select_slots(scores: pa.Array, links: pa.Array) -> pa.Array:
        user_idx = np.arange(len(scores))
        slate_sizes = scores.value_lengths().to_numpy()
        relevance = to_padded_matrix(scores)
        available = np.arange(num_slots) < slate_sizes[:, None]
        relevance = (1 - penalty) * relevance / relevance.max(axis=1, keepdims=True)

        link_user_idx = np.repeat(
            user_idx, links.value_lengths().fill_null(0).to_numpy()
        )
        link_slots, link_similarities = links.flatten().flatten()
        similarity = np.zeros((len(user_idx), num_slots, num_slots))
        np.add.at(
            similarity,
            (link_user_idx, link_slots.to_numpy()),
            to_padded_matrix(link_similarities),
        )

        max_similarity = np.zeros_like(relevance)
        selected = np.zeros((len(user_idx), k), dtype=np.int32)
        for step in range(k):
            mmr_scores = np.rint((relevance - penalty * max_similarity) * SCORE_SCALE)
            selected[:, step] = best_slots = np.where(
                available, mmr_scores, -np.inf
            ).argmax(axis=1)
            available[user_idx, best_slots] = False
            max_similarity = np.maximum(
                max_similarity,
                similarity[user_idx, best_slots] + similarity[user_idx, :, best_slots],
            )
        lengths = np.minimum(slate_sizes, k)
        return pa.ListArray.from_arrays(
            np.append(0, lengths.cumsum()), selected[np.arange(k) < lengths[:, None]]
        )

    return select_slots
