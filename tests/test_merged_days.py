from datetime import date

from pyspark.sql import functions as F

from cowatch.jobs.maintenance import merge_log_days
from cowatch.jobs.stored_matrix import open_count_table
from tests.traffic import measure_shuffle_bytes, random_pairs


def test_daily_merge_report_shuffles_little_more_than_reading_the_matrix(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    log_path = str(tmp_path / "log")
    matrix_path = str(tmp_path / "counts")
    first_day = date(2024, 1, 1)
    logged_on = F.date_add(F.lit(first_day), (F.col("user_id") == 0).cast("int"))
    random_pairs(spark, 6_000, users=300, items=300).withColumn(
        "logged_on", logged_on
    ).write.parquet(log_path)
    merge_log_days(spark, log_path, matrix_path, through=first_day)
    merged = merge_log_days(spark, log_path, matrix_path)
    assert measure_shuffle_bytes(spark, lambda: merged) < 1.3 * measure_shuffle_bytes(
        spark, open_count_table(spark, matrix_path).read
    )
