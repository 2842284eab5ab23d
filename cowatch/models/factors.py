"""Latent factors for users and items, learned by alternating least squares (ALS)."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.functions.vectors import dot
from cowatch.models.biases import BiasModel
from cowatch.models.least_squares import LeastSquaresSolver
from cowatch.operators.dot_products import top_k_dot_products
from cowatch.operators.events import USER_ITEM_KEY
from cowatch.operators.joins import lookup_join
from cowatch.operators.matrix import CELL_KEY
from cowatch.operators.pruning import top_k_with_zero_scores
from cowatch.operators.scoring import Scorer
from cowatch.runtime import materialize
from cowatch.sources.tables import write_table


@dataclass(frozen=True)
class LatentFactors:
    """Factor tables (user_id, vector) and (item_id, vector), whose dot products are preference scores."""

    users: DataFrame
    items: DataFrame

    def save(self, path: str) -> None:
        """Save the factors as the tables `users` and `items`."""
        write_table(self.users, f"{path}/users")
        write_table(self.items, f"{path}/items")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load saved factors."""
        return cls(
            spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/items")
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `preference` to each pair; it is 0 if the user or the item is unknown."""
        df = lookup_join(pairs, self.items.toDF("item_id", "item_vector"), "item_id")
        df = lookup_join(df, self.users.toDF("user_id", "user_vector"), "user_id")
        preference = F.zeroifnull(dot(F.col("user_vector"), F.col("item_vector")))
        return df.select(*pairs.columns, preference.alias("preference"))

    def recommend(self, users: DataFrame, seen: DataFrame, k: int = 10) -> DataFrame:
        """Return (user_id, rank, item_id, score) for each user's exact top `k` items, excluding those in `seen`.

        The factors must be non-negative. Users with fewer than `k` positive scores fall back to the sparse
        product, which treats latent dimensions as rated items and pads the list with zero-score items.
        """
        top_k = top_k_dot_products(
            lookup_join(self.users, users, "user_id", "left_semi"), self.items, seen, k
        )
        fallback_users = materialize(
            users.join(top_k.filter(F.col("rank") == k), "user_id", "left_anti")
        )
        if fallback_users.isEmpty():
            return top_k

        def to_sparse_entries(vectors: DataFrame) -> DataFrame:
            return vectors.select(vectors.columns[0], F.posexplode("vector")).filter(
                F.col("col") > 0
            )

        scorer = Scorer(
            to_sparse_entries(self.users).toDF(*USER_ITEM_KEY, "rating"),
            to_sparse_entries(self.items).toDF(*CELL_KEY, "weight"),
            seen,
        )
        padded = top_k_with_zero_scores(
            scorer.for_users(fallback_users), fallback_users, self.items, k
        )
        return top_k.join(fallback_users, "user_id", "left_anti").unionByName(padded)


def fit_implicit(views: DataFrame, width: int = 24, seed: int = 0) -> LatentFactors:
    """Fit non-negative factors to implicit feedback (Hu, Koren and Volinsky, 2008)."""
    solver = LeastSquaresSolver(width, steps=8, penalty=0.1, confidence=5.0, seed=seed)
    return LatentFactors(
        *solver.fit(views.select(*USER_ITEM_KEY, F.lit(1.0).alias("rating")))
    )


@dataclass(frozen=True)
class RatingModel:
    """Predicts a rating as the bias model's baseline plus the dot product of the user and item factors."""

    biases: BiasModel
    factors: LatentFactors

    @classmethod
    def fit(cls, ratings: DataFrame, width: int = 8, seed: int = 0) -> Self:
        """Fit the biases, then fit the factors to the residuals. Expects one finite rating per pair."""
        biases = BiasModel.fit(ratings, penalty=3.0)
        residuals = biases.predict(ratings).select(
            *USER_ITEM_KEY, (F.col("rating") - F.col("baseline")).alias("rating")
        )
        return cls(
            biases,
            LatentFactors(
                *LeastSquaresSolver(width, steps=6, penalty=0.2, seed=seed).fit(
                    materialize(residuals)
                )
            ),
        )

    def save(self, path: str) -> None:
        """Save the model under `biases` and `factors`."""
        self.biases.save(f"{path}/biases")
        self.factors.save(f"{path}/factors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        return cls(
            BiasModel.load(spark, f"{path}/biases"),
            LatentFactors.load(spark, f"{path}/factors"),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `prediction` to each pair, clipped to the range of the training ratings."""
        estimate = F.col("baseline") + F.col("preference")
        prediction = F.least(
            F.greatest(estimate, F.lit(self.biases.lowest)), F.lit(self.biases.highest)
        )
        scored = self.factors.predict(self.biases.predict(pairs))
        return scored.select(*pairs.columns, prediction.alias("prediction"))
