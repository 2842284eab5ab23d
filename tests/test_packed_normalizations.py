"""Shuffle cost of the column-normalized score, the second of two scores that share a count matrix."""

from pyspark.sql import functions as F

from cowatch.operators.history_lists import _HistoryScorer
from tests.traffic import measure_shuffle_bytes, random_pairs


def test_column_normalized_score_does_not_shuffle_individual_cells(spark):
    log = random_pairs(spark, 10_000, users=200, items=600)
    histories = (
        spark.range(600)
        .select("id", "id", "id", F.lit(1.0))
        .toDF("seq", "user_id", "item_id", "rating")
    )
    model = _HistoryScorer(log, histories)
    scorer = model.by_column()
    assert (
        measure_shuffle_bytes(spark, scorer.scores) < model.counts.weights.count() * 5
    )
