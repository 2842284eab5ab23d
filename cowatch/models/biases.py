"""Baseline rating model: rating = global mean + user bias + item bias."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.operators import resident
from cowatch.operators.blocks import RoundTrips
from cowatch.operators.events import USER_ITEM_KEY
from cowatch.operators.joins import lookup_join
from cowatch.runtime import materialize, replace_checkpoint
from cowatch.sources.tables import write_table


@dataclass(frozen=True)
class BiasModel:
    """The global mean and range of the ratings, plus (id, rating_count, bias) tables for users and items."""

    mean: float
    lowest: float
    highest: float
    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, penalty: float = 10.0, tolerance: float = 1e-8
    ) -> Self:
        """Minimise the squared error with L2 regularisation `penalty` on the biases, to within `tolerance`.

        `ratings` must be materialized and have one finite rating per pair. Given the item biases, each
        user bias is a regularised mean, so only the item biases have to be solved for.
        """
        mean, min_rating, max_rating = ratings.agg(
            *(F.zeroifnull(agg_fn("rating")) for agg_fn in (F.avg, F.min, F.max))
        ).first()
        centered = ratings.select(
            *USER_ITEM_KEY, (F.col("rating") - mean).alias("offset")
        )

        def compute_user_biases(df: DataFrame) -> DataFrame:
            bias = F.sum("offset") / (F.count("*") + penalty)
            return df.groupBy("user_id").agg(
                F.count("*").alias("rating_count"), bias.alias("bias")
            )

        def subtract_biases(biases: DataFrame, key: str) -> DataFrame:
            return lookup_join(centered, biases, key).select(
                *USER_ITEM_KEY, (F.col("offset") - F.col("bias")).alias("offset")
            )

        targets = subtract_biases(compute_user_biases(centered), "user_id").groupBy(
            "item_id"
        )
        targets = targets.agg(
            F.count("*").alias("rating_count"), F.sum("offset").alias("residual")
        )
        item_biases = _solve_item_biases(
            ratings.select(USER_ITEM_KEY), materialize(targets), penalty, tolerance
        )
        return cls(
            mean,
            min_rating,
            max_rating,
            compute_user_biases(subtract_biases(item_biases, "item_id")),
            item_biases,
        )

    def save(self, path: str) -> None:
        """Save the model as the tables `scale`, `users` and `items`."""
        scale = [
            F.lit(getattr(self, name)).alias(name)
            for name in ("mean", "lowest", "highest")
        ]
        write_table(
            self.users.sparkSession.range(1, numPartitions=1).select(scale),
            f"{path}/scale",
        )
        write_table(self.users, f"{path}/users")
        write_table(self.items, f"{path}/items")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        scale, users, items = (
            spark.read.parquet(f"{path}/{name}") for name in ("scale", "users", "items")
        )
        return cls(*scale.first(), users, items)

    def baselines(self) -> DataFrame:
        """Return (kind, entity_id, rating_count, baseline) for each user and item, where baseline = mean + bias."""
        users, items = (
            table.select(
                F.lit(kind), f"{kind}_id", "rating_count", F.col("bias") + self.mean
            )
            for kind, table in (("user", self.users), ("item", self.items))
        )
        return users.union(items).toDF("kind", "entity_id", "rating_count", "baseline")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `baseline` to each pair. Unknown users and items have a bias of zero."""
        df = pairs
        for key, table in (("user_id", self.users), ("item_id", self.items)):
            df = lookup_join(
                df, table.select(key, F.col("bias").alias(f"{key}_bias")), key
            )
        baseline = (
            self.mean + F.zeroifnull("user_id_bias") + F.zeroifnull("item_id_bias")
        )
        return df.select(*pairs.columns, baseline.alias("baseline"))


@contextmanager
def _user_mean_operator(
    pairs: DataFrame, items: int, penalty: float
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function mapping (item_id, direction) to (item_id, echo), the sum of its users' regularised means.

    If there are too many `items` to broadcast, it uses user blocks, since a join would shuffle one row per rating.
    """
    if 2 * items > resident.MOST_BROADCAST_NUMBERS and all(
        dtype == "bigint" for _, dtype in pairs.dtypes
    ):
        round_trips = RoundTrips(pairs, width=1)

        def apply_with_blocks(directions: DataFrame) -> DataFrame:
            vectors = directions.select("item_id", F.array("direction").alias("vector"))
            return round_trips.sums(vectors, means=True, shrink=penalty).select(
                "item_id", F.get("vector", 0).alias("echo")
            )

        yield apply_with_blocks
    else:
        with resident.resident_links(pairs, items) as (join_by_item, join_by_user):

            def apply_with_joins(directions: DataFrame) -> DataFrame:
                mean = F.sum("direction") / (F.count("*") + penalty)
                user_means = (
                    join_by_item(directions).groupBy("user_id").agg(mean.alias("echo"))
                )
                return (
                    join_by_user(user_means)
                    .groupBy("item_id")
                    .agg(F.sum("echo").alias("echo"))
                )

            yield apply_with_joins


def _solve_item_biases(
    pairs: DataFrame, targets: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve the normal equations, with the user biases eliminated, by preconditioned conjugate gradients.

    Each iteration is one pass from items to users and back. The system is diagonally dominant by at
    least `penalty`, so the error in any bias is at most the largest residual divided by `penalty`.
    """
    bias, residual, direction, image = map(
        F.col, ("bias", "residual", "direction", "image")
    )
    diagonal = F.col("rating_count") + penalty
    checkpoint = state = targets.withColumns(
        {"bias": F.lit(0.0), "direction": residual / diagonal}
    )
    with _user_mean_operator(pairs, targets.count(), penalty) as sum_user_means:
        while True:
            user_mean_sums = sum_user_means(state.select("item_id", direction))
            state = state.join(user_mean_sums, "item_id").withColumn(
                "image", diagonal * direction - F.col("echo")
            )
            checkpoint = state = replace_checkpoint(checkpoint, state.drop("echo"))
            max_residual, curvature, residual_norm_sq, cross_term, image_norm_sq = (
                state.agg(
                    F.zeroifnull(F.max(F.abs(residual))),
                    F.sum(direction * image),
                    *(
                        F.sum(a * b / diagonal)
                        for a, b in (
                            (residual, residual),
                            (residual, image),
                            (image, image),
                        )
                    ),
                ).first()
            )
            if not max_residual > tolerance * penalty:
                return state.select("item_id", "rating_count", bias)
            alpha = residual_norm_sq / curvature
            beta = (
                max(
                    residual_norm_sq
                    - 2 * alpha * cross_term
                    + alpha * alpha * image_norm_sq,
                    0.0,
                )
                / residual_norm_sq
            )
            state = state.withColumns(
                {"bias": bias + alpha * direction, "residual": residual - alpha * image}
            )
            state = state.withColumn(
                "direction", residual / diagonal + beta * direction
            )
