"""Logistic regression on user-item features to predict the probability that a user likes an item."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.functions.vectors import dot
from cowatch.operators.events import USER_ITEM_KEY
from cowatch.operators.heavy_users import NEIGHBOR_SUM_COLUMNS, CountMatrix
from cowatch.operators.joins import lookup_join
from cowatch.runtime import materialize
from cowatch.sources.tables import write_table

LIKE_THRESHOLD = 4.0
# Means are smoothed towards the global mean by adding this many pseudo-ratings.
PRIOR_RATING_COUNT = 3.0
FEATURE_NAMES = ("user_mean", "item_mean", "neighbor_mean", "cooccurrence")


def is_liked(rating: Column) -> Column:
    """Return whether a rating counts as a like."""
    return rating >= LIKE_THRESHOLD


def build_like_features(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return (user_id, item_id, features) for materialized, distinct pairs, with features in `FEATURE_NAMES` order.

    The features are the user's mean rating; the item's mean rating; the user's mean rating of co-occurring
    items, relative to each item's mean; and the log of the total co-occurrence count. If a pair appears in
    `ratings`, its own row is excluded from all four (leave-one-out), so that it looks like an unseen pair.
    """
    global_mean = ratings.agg(F.zeroifnull(F.avg("rating"))).first()[0]
    centered = ratings.select(
        *USER_ITEM_KEY, (F.col("rating") - global_mean).alias("offset")
    )
    own_count = F.isnotnull("offset").cast("int")
    own_offset = F.zeroifnull("offset")

    def aggregate_offsets(entity: str) -> DataFrame:
        aggregates = F.sum("offset").alias(f"{entity}_sum"), F.count("*").alias(
            f"{entity}_count"
        )
        return centered.groupBy(f"{entity}_id").agg(*aggregates)

    def leave_one_out_mean(entity: str) -> Column:
        return (F.zeroifnull(f"{entity}_sum") - own_offset) / (
            F.zeroifnull(f"{entity}_count") - own_count + PRIOR_RATING_COUNT
        )

    residual = F.col("offset") - F.col("item_sum") / (
        F.col("item_count") + PRIOR_RATING_COUNT
    )
    profiles = materialize(
        lookup_join(centered, aggregate_offsets("item"), "item_id").select(
            *USER_ITEM_KEY, "offset", residual.alias("rating")
        )
    )
    neighbor_sums = CountMatrix(ratings.withColumn("n", F.lit(1))).neighbor_sums(
        pairs, profiles
    )
    df = (
        pairs.select(USER_ITEM_KEY)
        .join(profiles, USER_ITEM_KEY, "left")
        .join(neighbor_sums, USER_ITEM_KEY, "left")
        .fillna(0, [*NEIGHBOR_SUM_COLUMNS])
    )

    # Subtract the pair's own row, which adds one to its item's co-occurrence count with each of the user's other items.
    df = lookup_join(
        df,
        profiles.groupBy("user_id").agg(F.sum("rating").alias("all_ratings")),
        "user_id",
    )
    own_contribution = F.zeroifnull(F.col("all_ratings") - F.col("rating"))
    df = df.withColumns(
        {
            "mass": F.col("mass") - own_count * F.col("neighbors"),
            "pull": F.col("pull") - own_contribution,
        }
    )
    df = lookup_join(
        lookup_join(df, aggregate_offsets("user"), "user_id"),
        aggregate_offsets("item"),
        "item_id",
    )
    neighbor_mean = F.col("pull") / (F.col("mass") + PRIOR_RATING_COUNT)
    features = F.array(
        leave_one_out_mean("user"),
        leave_one_out_mean("item"),
        neighbor_mean,
        F.log1p("mass"),
    )
    return df.select(*USER_ITEM_KEY, features.alias("features"))


@dataclass(frozen=True)
class LikeModel:
    """Logistic regression model with an intercept and one coefficient for each of `FEATURE_NAMES`."""

    intercept: float
    coefficients: list[float]

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit to materialized rows with `features` and `rating`. Unless both classes occur, the model predicts 0.5."""
        label = is_liked(F.col("rating")).cast("double").alias("label")
        if examples.select(label).distinct().count() < 2:
            return cls(0.0, [0.0] * len(FEATURE_NAMES))
        training_df = examples.select(
            array_to_vector(F.col("features")).alias("features"), label
        )
        model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(training_df)
        return cls(model.intercept, model.coefficients.toArray().tolist())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row table."""
        columns = F.lit(self.intercept).alias("intercept"), F.lit(
            self.coefficients
        ).alias("coefficients")
        write_table(spark.range(1, numPartitions=1).select(*columns), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        return cls(*spark.read.parquet(path).first())

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the `features` column with the predicted `probability`."""
        log_odds = self.intercept + dot(F.col("features"), F.lit(self.coefficients))
        return df.withColumn("probability", 1 / (1 + F.exp(-log_odds))).drop("features")
