from datetime import date

from pyspark.sql import functions as F

from cowatch.jobs.stored_matrix import StoredMatrix
from cowatch.operators.events import count_views
from cowatch.operators.matrix import build_cooccurrence
from tests.support import assert_rows_equal, make_df
from tests.traffic import measure_shuffle_bytes, random_pairs


def test_merging_items_shuffles_only_affected_cells(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    day = date(2024, 1, 1)
    matrix = StoredMatrix(spark, str(tmp_path / "counts"))
    log = random_pairs(spark, 6_000, users=300, items=300).withColumn(
        "logged_on", F.lit(day)
    )
    matrix.move(log, day, day)
    replacements = make_df(
        spark, "item_id bigint, new_item_id bigint", [(200, 100), (250, 100), (7, 3)]
    )
    assert (
        measure_shuffle_bytes(spark, lambda: matrix.replace_items(replacements))
        < 4 * matrix.table.read().count()
    )
    remapped_log = log.replace({200: 100, 250: 100, 7: 3}, subset="item_id")
    assert_rows_equal(
        matrix.table.read(), build_cooccurrence(count_views(remapped_log))
    )
