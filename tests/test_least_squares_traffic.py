from pyspark.sql import functions as F

from cowatch.models.least_squares import LeastSquaresSolver
from tests.traffic import measure_shuffle_bytes, random_pairs


def test_fit_does_not_shuffle_a_vector_per_rating(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    ratings = random_pairs(spark, 19_000, users=300, items=300).withColumn(
        "rating", F.sin("user_id")
    )
    solver = LeastSquaresSolver(width=8, steps=3, penalty=0.2)
    assert measure_shuffle_bytes(spark, lambda: solver.fit(ratings)[0]) < 19_000 * 150
