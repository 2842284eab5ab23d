"""Recommendations for caller-supplied histories, ranked by the history score.

Histories do not contribute to the matrix. `history` is one user's (item_id, rating); `histories` is a
raw table of (seq, user_id, item_id, rating), of which the latest entry per user and item is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.operators.events import (
    USER_ITEM_KEY,
    get_latest_ratings,
    get_distinct_users,
    count_views,
)
from cowatch.operators.heavy_users import CountMatrix
from cowatch.operators.history_score import compute_history_scores
from cowatch.operators.joins import lookup_join
from cowatch.operators.ordering import top_n_per_group
from cowatch.operators.pruning import top_k_unseen_pruned, top_k_with_zero_scores
from cowatch.operators.ranking import (
    attach_titles,
    exclude_seen,
    filter_positive_scores,
    sort_by_score,
    top_k,
)
from cowatch.operators.scoring import Scorer
from cowatch.runtime import materialize


def recommend(
    log: DataFrame, history: DataFrame, catalog: DataFrame, k: int = 10
) -> DataFrame:
    """Return (rank, item_id, score, title) for the top `k` unseen items. Cost is linear in the log size."""
    return attach_titles(
        top_k(exclude_seen(compute_history_scores(log, history), history), k), catalog
    )


def rank_unseen_items(
    log: DataFrame, history: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return (rank, item_id, score, title) for every logged item that is not in the history."""
    return attach_titles(
        sort_by_score(exclude_seen(compute_history_scores(log, history), history)),
        catalog,
    )


class _HistoryScorer:
    """Holds the item totals T, the columns of C for the histories' items, and the scorers built on them."""

    def __init__(self, log: DataFrame, histories: DataFrame):
        self.entries = get_latest_ratings(histories)
        self.counts = CountMatrix(
            count_views(log), columns_of=self.entries, divisors=True
        )
        self.totals = self.counts.totals
        self.by_row = Scorer(
            self.counts.extend(self.entries),
            self.counts.weights,
            self.entries,
            in_runs=True,
        )

    def by_column(self) -> Scorer:
        return Scorer.of_counts(self.counts, self.entries, self.totals)


def recommend_batch(
    log: DataFrame, histories: DataFrame, catalog: DataFrame, k: int = 10
) -> DataFrame:
    """Return (user_id, rank, item_id, score, title): the result of `recommend` for every user in `histories`."""
    model = _HistoryScorer(log, histories)
    return attach_titles(
        top_k_with_zero_scores(
            model.by_row, get_distinct_users(histories), model.totals, k
        ),
        catalog,
    )


def explain(
    log: DataFrame, histories: DataFrame, k: int = 10, num_reasons: int = 3
) -> DataFrame:
    """Find the history items that contribute most to each user's top `k` positive scores.

    Returns (user_id, rank, item_id, reason_rank, because_item, contribution).
    """
    model = _HistoryScorer(log, histories)
    top_items = filter_positive_scores(
        top_k_unseen_pruned(model.by_row, k, rounded=False), rounded=False
    )
    recommendations = materialize(
        lookup_join(top_items.drop("score"), model.totals, "item_id")
    )
    terms = model.counts.links(
        recommendations, model.entries.filter(F.col("rating") > 0)
    )
    terms = terms.withColumn(
        "contribution", F.col("n") * F.col("rating") / F.col("total")
    )
    top_reasons = top_n_per_group(
        terms,
        USER_ITEM_KEY,
        [F.desc("contribution"), "rated_item"],
        num_reasons,
        "reason_rank",
    )
    because_item = F.col("rated_item").alias("because_item")
    return top_reasons.select(
        "user_id", "rank", "item_id", "reason_rank", because_item, "contribution"
    )


def normalization_agreement(
    log: DataFrame, histories: DataFrame, k: int = 10
) -> DataFrame:
    """Compare each user's top `k` positively scored items under the history score and the all-user score.

    Returns (user_id, row_size, column_size, overlap, row_best, column_best).
    """
    model = _HistoryScorer(log, histories)
    users = get_distinct_users(histories)
    for name, scorer in (("row", model.by_row), ("column", model.by_column())):
        ranked_items = F.sort_array(F.collect_list(F.struct("rank", "item_id")))[
            "item_id"
        ]
        rankings = (
            filter_positive_scores(top_k_unseen_pruned(scorer, k))
            .groupBy("user_id")
            .agg(ranked_items.alias(name))
        )
        users = users.join(rankings, "user_id", "left")
    return users.select(
        "user_id",
        F.zeroifnull(F.array_size("row")).alias("row_size"),
        F.zeroifnull(F.array_size("column")).alias("column_size"),
        F.zeroifnull(F.array_size(F.array_intersect("row", "column"))).alias("overlap"),
        F.get("row", 0).alias("row_best"),
        F.get("column", 0).alias("column_best"),
    )
