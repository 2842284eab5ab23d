"""Exact top-k maximum inner product search over non-negative user and item vectors.

A dot product is bounded by the product of the two norms, so the items with the largest norms determine most
results (Teflioudi et al., 2015). Only users whose top k could still change are scored against the remaining
items. Scoring runs in tiles of bounded size, and each tile emits at most k rows per user.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.functions.numeric import bucket
from cowatch.functions.vectors import length
from cowatch.operators import packing
from cowatch.operators.events import USER_ITEM_KEY, drop_incomplete_events
from cowatch.operators.joins import explode_buckets, lookup_join
from cowatch.operators.pruning import BOUND_SAFETY_FACTOR
from cowatch.operators.ranking import top_k_per_user
from cowatch.runtime import materialize, choose_task_count

# Approximate maximum number of users, and of items, per tile.
TILE_SIDE = 150_000
MIN_USERS_PER_TILE = 1_000
# Within a tile, items are split into bands by norm, and each band into groups by dominant dimension.
ITEMS_PER_BAND, ITEMS_PER_GROUP = 4_096, 512
USERS_AT_ONCE = 1_024


def top_k_dot_products(
    users: DataFrame, items: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return (user_id, rank, item_id, score): each user's `k` largest positive dot products, excluding `seen` pairs.

    `users` and `items` each have an id and a `vector` column. Ties go to the smaller item id.
    """
    norm, threshold = F.col("length"), F.col("floor")
    users, items = (
        materialize(df.withColumn("length", length(F.col("vector"))))
        for df in (users, items)
    )
    num_items = items.count()
    norm_cutoff = (
        items.approxQuantile("length", [1 - TILE_SIDE / num_items], 1e-4)[0]
        if num_items > TILE_SIDE
        else 0.0
    )
    candidates = _search_tiles(
        users.withColumn("floor", F.lit(0.0)), items.filter(norm > norm_cutoff), seen, k
    )
    top_k = materialize(top_k_per_user(candidates, k, rounded=False))
    if not norm_cutoff:
        return top_k
    thresholds = top_k.filter(F.col("rank") == k).select(
        "user_id", F.col("score").alias("floor")
    )
    users = users.join(thresholds, "user_id", "left").fillna({"floor": 0.0})
    unresolved_users = materialize(
        users.filter(norm * norm_cutoff * BOUND_SAFETY_FACTOR > threshold)
    )
    candidates = _search_tiles(
        unresolved_users,
        items.filter(norm <= norm_cutoff),
        lookup_join(seen, unresolved_users, "user_id", "left_semi"),
        k,
    )
    candidates = candidates.union(
        top_k.join(unresolved_users, "user_id", "left_semi").drop("rank")
    )
    return top_k.join(unresolved_users, "user_id", "left_anti").union(
        materialize(top_k_per_user(candidates, k, rounded=False))
    )


def _search_tiles(
    users: DataFrame, items: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return (user_id, item_id, score): per tile, each user's top `k` positive scores at or above their `floor`."""

    def find_top_k_in_tile(tile: pa.Table) -> pa.Table:
        tile_users, tile_items, tile_seen = (
            tile.filter(pc.is_null(tile[name]))
            for name in ("item_id", "user_id", "vector")
        )
        if not (len(tile_users) and len(tile_items)):
            return tile.select([*USER_ITEM_KEY, "floor"])[:0].rename_columns(
                [*USER_ITEM_KEY, "score"]
            )
        user_ids = tile_users["user_id"].to_numpy()
        user_norms = tile_users["length"].to_numpy()
        item_ids = tile_items["item_id"].to_numpy()
        item_norms = tile_items["length"].to_numpy()
        user_vectors, item_vectors = (
            packing.lists_to_matrix(table["vector"].combine_chunks())
            for table in (tile_users, tile_items)
        )
        seen_indices = {
            name: pc.index_in(tile_seen[name], table[name])
            for name, table in zip(USER_ITEM_KEY, (tile_users, tile_items))
        }
        seen_user_idx, seen_item_idx = (
            column.to_numpy()
            for column in pa.table(seen_indices).drop_null().sort_by("item_id").columns
        )
        seen_counts = np.bincount(seen_item_idx, minlength=len(item_ids))
        seen_offsets = seen_counts.cumsum() - seen_counts
        thresholds = np.maximum(tile_users["floor"].to_numpy(), np.nextafter(0, 1))
        top_scores = np.zeros((len(tile_users), k))
        top_ids = np.zeros((len(tile_users), k), np.int64)

        def update_top_k(
            user_idx: np.ndarray,
            group: np.ndarray,
            seen_users: np.ndarray,
            seen_cols: np.ndarray,
        ) -> None:
            scores = user_vectors[user_idx] @ item_vectors[group].T
            row = np.searchsorted(user_idx, seen_users).clip(max=len(user_idx) - 1)
            scores[
                row[user_idx[row] == seen_users], seen_cols[user_idx[row] == seen_users]
            ] = 0
            can_improve = (
                scores.max(axis=1) * BOUND_SAFETY_FACTOR >= thresholds[user_idx]
            )
            user_idx = user_idx[can_improve]
            scores = scores[can_improve]
            min_scores = (
                thresholds[user_idx]
                if len(group) <= k
                else np.maximum(thresholds[user_idx], np.partition(scores, -k)[:, -k])
            )
            row, col = np.nonzero(scores >= min_scores[:, None] / BOUND_SAFETY_FACTOR)
            # Recompute the scores, since matrix multiplication can round differently for identical vectors.
            merged_scores = np.append(
                top_scores[user_idx],
                (user_vectors[user_idx[row]] * item_vectors[group[col]]).sum(axis=1),
            )
            merged_ids = np.append(top_ids[user_idx], item_ids[group[col]])
            row = np.append(np.repeat(np.arange(len(user_idx)), k), row)
            order = np.lexsort((merged_ids, -merged_scores, row))
            top_idx = order[
                np.searchsorted(row[order], np.arange(len(user_idx)))[:, None]
                + np.arange(k)
            ]
            top_scores[user_idx], top_ids[user_idx] = (
                merged_scores[top_idx],
                merged_ids[top_idx],
            )
            thresholds[user_idx] = np.maximum(
                thresholds[user_idx], top_scores[user_idx, -1]
            )

        for band in np.split(
            np.argsort(-item_norms),
            range(ITEMS_PER_BAND, len(item_ids), ITEMS_PER_BAND),
        ):
            unresolved_idx = np.flatnonzero(
                user_norms * item_norms[band[0]] * BOUND_SAFETY_FACTOR >= thresholds
            )
            unresolved_vectors, dominant_dims = user_vectors[
                unresolved_idx
            ], item_vectors[band].argmax(axis=1)
            for dim_items in (
                band[dominant_dims == dim] for dim in np.unique(dominant_dims)
            ):
                for group in np.split(
                    dim_items, range(ITEMS_PER_GROUP, len(dim_items), ITEMS_PER_GROUP)
                ):
                    user_idx = unresolved_idx[
                        unresolved_vectors
                        @ item_vectors[group].max(axis=0)
                        * BOUND_SAFETY_FACTOR
                        >= thresholds[unresolved_idx]
                    ]
                    seen_users = seen_user_idx[
                        packing.expand_ranges(seen_offsets[group], seen_counts[group])
                    ]
                    seen_cols = np.repeat(np.arange(len(group)), seen_counts[group])
                    for idx in range(0, len(user_idx), USERS_AT_ONCE):
                        update_top_k(
                            user_idx[idx : idx + USERS_AT_ONCE],
                            group,
                            seen_users,
                            seen_cols,
                        )
        row, idx = np.nonzero(top_scores)
        return pa.table(
            {
                "user_id": user_ids[row],
                "item_id": top_ids[row, idx],
                "score": top_scores[row, idx],
            }
        )

    num_users = users.count()
    num_user_buckets = max(
        choose_task_count(users.sparkSession, num_users, MIN_USERS_PER_TILE),
        math.ceil(num_users / TILE_SIDE),
    )
    num_item_buckets = max(1, round(items.count() / TILE_SIDE))
    user_bucket = bucket(F.lit(num_user_buckets), "user_id").alias("lane")
    item_bucket = bucket(F.lit(num_item_buckets), "item_id").alias("shard")
    tile_rows = users.select(
        "user_id",
        "vector",
        "length",
        "floor",
        user_bucket,
        explode_buckets(F.lit(num_item_buckets)).alias("shard"),
    )
    item_rows = items.select(
        "*", explode_buckets(F.lit(num_user_buckets)).alias("lane"), item_bucket
    )
    for df in (
        item_rows,
        drop_incomplete_events(seen).select(*USER_ITEM_KEY, user_bucket, item_bucket),
    ):
        tile_rows = tile_rows.unionByName(df, allowMissingColumns=True)
    tile_rows = tile_rows.withColumn(
        "tile", (F.col("lane") * num_item_buckets + F.col("shard")).cast("int")
    ).drop("lane", "shard")
    tiles = (
        tile_rows.filter(F.lit(num_users > 0 and k > 0))
        .repartitionById(num_user_buckets * num_item_buckets, "tile")
        .groupBy("tile")
    )
    return tiles.applyInArrow(
        find_top_k_in_tile, "user_id bigint, item_id bigint, score double"
    )
