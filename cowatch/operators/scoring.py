"""Batch scoring by multiplying user profiles with an item-item matrix.

A profile table is (user_id, item_id, rating), with one row per pair. A null rating contributes
nothing to a score, but its item still counts as seen.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.operators.circles import clustered_join
from cowatch.operators.events import (
    USER_ITEM_KEY,
    get_distinct_views,
    get_distinct_users,
)
from cowatch.operators.heavy_users import CountMatrix
from cowatch.operators.joins import lookup_join, prefilter_by_keys
from cowatch.operators.matrix import (
    CELL_KEY,
    compute_column_weights,
    compute_item_normalizers,
)
from cowatch.operators.products import SparseProduct, join_product_terms
from cowatch.operators.ranking import top_k_per_user
from cowatch.operators.sorted_sums import sum_in_text_order
from cowatch.runtime import materialize


def compute_contributions(weights: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return (user_id, item_id, rated_item, contribution), multiplying each rating by every weight in its column."""
    ratings = profiles.select(
        "user_id",
        F.col("item_id").alias("col_item"),
        F.zeroifnull("rating").alias("rating"),
    )
    return clustered_join(
        ratings, weights.select(*CELL_KEY, "weight"), "col_item", "user_id", width=2
    ).select(
        "user_id",
        F.col("row_item").alias("item_id"),
        F.col("col_item").alias("rated_item"),
        (F.col("weight") * F.col("rating")).alias("contribution"),
    )


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """Return (user_id, item_id, score), summing each pair's contributions, in lexicographic order of `user,item`."""
    return sum_in_text_order(
        contributions.select(*USER_ITEM_KEY, F.col("contribution").alias("score")), ","
    )


def normalize_ratings(profiles: DataFrame, item_totals: DataFrame) -> DataFrame:
    """Divide each rating by its item's total and materialize the result.

    Multiplying it by the co-occurrence matrix C gives the all-user score.
    """
    normalized_rating = F.try_divide("rating", "total").alias("rating")
    return materialize(
        lookup_join(profiles, item_totals, "item_id").select(
            *USER_ITEM_KEY, normalized_rating
        )
    )


@dataclass(frozen=True)
class Scorer:
    """Scores materialized profiles against a materialized item matrix (row_item, col_item, weight).

    A user's score for an item is the sum of rating times weight over their rated items, and is defined
    only if there is at least one such term. If the matrix has a `divisor` per row item, the sum is
    divided by it. The division is applied last so that equal fractions give equal scores.

    Top-k lists omit the pairs in `excluded`, which defaults to the users' own profiles. Set `in_runs` if the
    matrix is stored contiguously by column, which is cheaper to multiply. `longest_row` is an upper bound
    on the terms per user, as in `SparseProduct`.
    """

    profiles: DataFrame
    weights: DataFrame
    excluded: DataFrame | None = None
    in_runs: bool = False
    longest_row: float = math.inf

    @classmethod
    def of_ratings(cls, ratings: DataFrame, audience: DataFrame | None = None) -> Self:
        """Build the all-user scorer from the output of `get_latest_ratings`.

        `audience` restricts which users are scored; all users still contribute to the co-occurrence matrix C.
        """
        profiles, audience_profiles = ratings, None
        if audience is not None:
            profiles = audience_profiles = materialize(
                lookup_join(
                    ratings, get_distinct_users(audience), "user_id", "left_semi"
                )
            )
        counts = CountMatrix(ratings, audience_profiles)
        if counts.has_heavy_users:
            return cls.of_counts(counts, profiles, compute_item_normalizers(ratings))
        return cls(
            profiles, materialize(compute_column_weights(ratings, audience_profiles))
        )

    @classmethod
    def of_counts(
        cls, counts: CountMatrix, profiles: DataFrame, item_totals: DataFrame
    ) -> Self:
        """Build the all-user scorer from the co-occurrence matrix C, materialized profiles and C's item totals."""
        normalized_profiles = counts.extend(normalize_ratings(profiles, item_totals))
        return cls(
            normalized_profiles,
            counts.weights.drop("divisor"),
            profiles,
            counts.in_runs,
        )

    @property
    def seen(self) -> DataFrame:
        """The user-item pairs excluded from recommendations."""
        return self.profiles if self.excluded is None else self.excluded

    @property
    def divisor(self) -> Column:
        """The score divisor for a cell's row item, defaulting to 1."""
        return (
            F.coalesce("divisor", F.lit(1.0))
            if "divisor" in self.weights.columns
            else F.lit(1.0)
        )

    @cached_property
    def product(self) -> SparseProduct:
        """The sparse product of the profiles and the item matrix."""
        ratings = self.profiles.select(*USER_ITEM_KEY, F.zeroifnull("rating")).toDF(
            "user_id", "col_item", "value"
        )
        cells = self.weights.select(
            [
                name
                for name in (*CELL_KEY, "divisor", "weight")
                if name in self.weights.columns
            ]
        )
        cells = cells.withColumnsRenamed({"row_item": "item_id", "weight": "value"})
        return SparseProduct(
            ratings,
            cells,
            "col_item",
            in_runs=self.in_runs,
            longest_row=self.longest_row,
        )

    def for_users(self, users: DataFrame, how: str = "left_semi") -> Self:
        """Return a scorer restricted to the given distinct users, or excluding them if `how` is `left_anti`."""
        return replace(
            self,
            profiles=materialize(lookup_join(self.profiles, users, "user_id", how)),
        )

    def for_few_users(self, users: DataFrame) -> Self:
        """Return a scorer restricted to the given distinct users, with the matrix prefiltered to their rated columns."""
        filtered_scorer = self.for_users(users)
        ratings = filtered_scorer.profiles.withColumnRenamed("item_id", "col_item")
        return replace(
            filtered_scorer,
            weights=prefilter_by_keys(self.weights, ratings, "col_item"),
        )

    def scores(self) -> DataFrame:
        """Return (user_id, item_id, score) for every pair with at least one term."""
        return self._finish(self.product.cells())

    def lists(
        self, k: int, rounded: bool = True, padding_pairs: DataFrame | None = None
    ) -> DataFrame:
        """Return each user's top `k` items by exhaustive scoring, as (user_id, rank, item_id, score).

        The distinct `padding_pairs` are ranked even if they have no terms, in which case they score 0.
        """
        extra_cells = self.seen.select(
            *USER_ITEM_KEY, F.lit(float("nan")).alias("value")
        )
        if padding_pairs is not None:
            extra_cells = extra_cells.union(
                padding_pairs.select(*USER_ITEM_KEY, F.lit(0.0))
            )
        return top_k_per_user(
            self._finish(self.product.cells(extra_cells, best=k)), k, rounded
        )

    def scores_of(self, pairs: DataFrame) -> DataFrame:
        """Score the given materialized, distinct (user_id, item_id) pairs, omitting those with no terms."""
        ratings = self.profiles.select(
            "user_id", F.col("item_id").alias("col_item"), "rating"
        )
        cells = self.weights.withColumnRenamed("row_item", "item_id")
        grouped_terms = join_product_terms(
            pairs.select(USER_ITEM_KEY), ratings, cells
        ).groupBy(USER_ITEM_KEY)
        return grouped_terms.agg(
            (
                F.sum(F.col("weight") * F.zeroifnull("rating")) / F.max(self.divisor)
            ).alias("score")
        )

    def _finish(self, sums: DataFrame) -> DataFrame:
        return sums.select(
            *USER_ITEM_KEY, (F.col("value") / self.divisor).alias("score")
        )


def predict_ratings(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return (user_id, item_id, neighbors, prediction) for each distinct request.

    The prediction is the mean of the user's ratings of other items (from `get_latest_ratings`), weighted by
    each item's co-occurrence count with the requested item. It is null if there are no such neighbors.
    """
    pairs = get_distinct_views(requests)
    neighbor_sums = CountMatrix(ratings).neighbor_sums(
        pairs, ratings.filter(F.isnotnull("rating"))
    )
    predictions = neighbor_sums.select(
        *USER_ITEM_KEY, "neighbors", (F.col("pull") / F.col("mass")).alias("prediction")
    )
    return pairs.join(predictions, USER_ITEM_KEY, "left").fillna({"neighbors": 0})
