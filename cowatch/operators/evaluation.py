"""Offline evaluation of recommendations: holdout metrics, backtests, item exposure and neighbor drift."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cowatch.operators.events import (
    USER_ITEM_KEY,
    get_latest_ratings,
    count_by_key,
    drop_incomplete_events,
    get_distinct_users,
    count_views,
)
from cowatch.operators.item_similarity import top_k_neighbors
from cowatch.operators.joins import lookup_join
from cowatch.operators.matrix import CELL_KEY
from cowatch.operators.pruning import top_k_unseen_pruned
from cowatch.operators.ranking import exclude_seen
from cowatch.operators.scoring import Scorer
from cowatch.operators.user_lists import top_unseen
from cowatch.runtime import materialize


def hold_out_last(ratings: DataFrame, least_items: int) -> tuple[DataFrame, DataFrame]:
    """Split `get_latest_ratings` output into training rows and the last row of each user with at least `least_items`."""
    last_seqs = ratings.groupBy("user_id").agg(
        F.when(F.count("*") >= least_items, F.max("seq")).alias("last_seq")
    )
    joined = materialize(lookup_join(ratings, last_seqs, "user_id"))
    is_last = F.equal_null("seq", "last_seq")
    return joined.filter(~is_last).drop("last_seq"), joined.filter(is_last).drop(
        "last_seq"
    )


def filter_rated_before(ratings: DataFrame, cutoff_date: date) -> DataFrame:
    """Keep ratings given before `cutoff_date`, dropping those with a null timestamp."""
    return ratings.filter(F.col("rated_at") < F.lit(cutoff_date).cast("timestamp_ntz"))


def evaluate_ranking(
    ratings: DataFrame, cutoffs: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Return (k, users, hits, hit_rate, mrr, ndcg) for each cutoff, holding out each user's last item."""
    training, holdout = hold_out_last(ratings, least_items=2)
    outcomes = holdout.join(top_unseen(training, max(cutoffs)), USER_ITEM_KEY, "left")
    rank = F.col("rank")
    gains = {"hit_rate": F.lit(1.0), "mrr": 1 / rank, "ndcg": 1 / F.log2(rank + 1)}
    metrics = [
        F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("users"),
            F.count_if(rank <= k).alias("hits"),
            *(
                F.avg(F.when(rank <= k, gain).otherwise(0.0)).alias(name)
                for name, gain in gains.items()
            ),
        )
        for k in cutoffs
    ]
    return outcomes.agg(F.array(metrics).alias("reports")).select(F.inline("reports"))


def evaluate_neighborhood_sizes(
    ratings: DataFrame, sizes: Sequence[int] = (5, 20, 50, 100), k: int = 10
) -> DataFrame:
    """Return (neighbors, cells, users, hits, hit_rate) for models pruned to each neighborhood size.

    Users and matrix columns are replicated per size, so a single matrix multiplication scores all models.
    The cell count for each size is observed while the largest model is materialized.
    """

    def replicate_per_size(df: DataFrame, *id_cols: str) -> DataFrame:
        replicated = df.withColumn("neighbors", F.explode(F.lit(list(sizes))))
        return replicated.withColumns(
            {name: F.concat_ws("/", name, "neighbors") for name in id_cols}
        )

    training, holdout = hold_out_last(ratings, least_items=2)
    observation = Observation()
    cell_counts = (F.count_if(F.col("rank") <= size).alias(str(size)) for size in sizes)
    largest_model = materialize(
        top_k_neighbors(training, max(sizes)).observe(observation, *cell_counts)
    )
    models = replicate_per_size(largest_model, "col_item").filter(
        F.col("rank") <= F.col("neighbors")
    )
    # Each rated item contributes one term per neighbor, plus one that marks it as seen.
    max_items = (
        count_by_key(training, "user_id", "items")
        .agg(F.zeroifnull(F.max("items")))
        .first()[0]
    )
    profiles = replicate_per_size(training, *USER_ITEM_KEY)
    seen = replicate_per_size(training, "user_id")
    recommendations = Scorer(
        profiles, models, excluded=seen, longest_row=max_items * (max(sizes) + 1)
    ).lists(k)
    hits = count_by_key(
        recommendations.join(replicate_per_size(holdout, "user_id"), USER_ITEM_KEY),
        "neighbors",
        "hits",
    )

    num_cells = F.coalesce(
        *(
            F.when(F.col("neighbors") == size, observation.get[str(size)])
            for size in sizes
        )
    )
    report = replicate_per_size(holdout.agg(F.count("*").alias("users")))
    report = report.withColumn("cells", num_cells.cast("bigint")).join(
        hits, "neighbors", "left"
    )
    report = report.fillna(0).select("neighbors", "cells", "users", "hits")
    return report.withColumn("hit_rate", F.try_divide("hits", "users"))


def backtest(events: DataFrame, cutoff_date: date, k: int = 10) -> DataFrame:
    """Compare recommendations as of `cutoff_date` with the new items rated from then on, using raw rating events.

    Returns (user_id, relevant, hits, precision_at_<k>, recall_at_<k>) for users active in both periods.
    """
    training = get_latest_ratings(filter_rated_before(events, cutoff_date))
    new_pairs = exclude_seen(
        drop_incomplete_events(events, "rated_at").select(USER_ITEM_KEY).distinct(),
        training,
        USER_ITEM_KEY,
    )
    relevant = materialize(
        lookup_join(new_pairs, get_distinct_users(training), "user_id", "left_semi")
    )
    outcomes = relevant.join(
        top_k_unseen_pruned(Scorer.of_ratings(training, audience=relevant), k),
        USER_ITEM_KEY,
        "left",
    )
    user_stats = outcomes.groupBy("user_id").agg(
        F.count("*").alias("relevant"), F.count("rank").alias("hits")
    )
    hits = F.col("hits")
    return user_stats.withColumns(
        {f"precision_at_{k}": hits / k, f"recall_at_{k}": hits / F.col("relevant")}
    )


def compute_item_exposure(ratings: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Return (item_id, raters, list_count, first_places, mean_rank) for every rated item."""
    exposure = recommendations.groupBy("item_id").agg(
        F.count("*").alias("list_count"),
        F.count_if(F.col("rank") == 1).alias("first_places"),
        F.avg("rank").alias("mean_rank"),
    )
    items = count_by_key(ratings, "item_id", "raters").join(exposure, "item_id", "left")
    return items.fillna({"list_count": 0, "first_places": 0})


def compute_neighbor_drift(
    view_log: DataFrame, cutoff_date: date, k: int = 10
) -> DataFrame:
    """Compare each item's top `k` neighbors before `cutoff_date` with those from the full view log.

    Returns (item_id, neighbors, kept, drift) for items that currently have neighbors. `drift` is the
    fraction of those neighbors missing from a model built on the cutoff date.
    """
    earlier_log = view_log.filter(F.col("logged_on") < F.lit(cutoff_date))
    baseline, current = (
        top_k_neighbors(count_views(df), k) for df in (earlier_log, view_log)
    )
    items = (
        current.select(CELL_KEY)
        .join(baseline, CELL_KEY, "left")
        .groupBy(F.col("col_item").alias("item_id"))
    )
    items = items.agg(F.count("*").alias("neighbors"), F.count("rank").alias("kept"))
    return items.withColumn("drift", 1 - F.col("kept") / F.col("neighbors"))
