"""Tests for how many rows the nightly job reads from the log and the stored matrix."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from cowatch.jobs import nightly
from cowatch.jobs.maintenance import DAILY_LOG_SCHEMA
from cowatch.jobs.stored_matrix import StoredMatrix
from cowatch.sources.tables import ERASURE_REQUESTS_SCHEMA, MOVIES_SCHEMA
from tests.support import make_df, write_parquet
from tests.test_maintenance import LOG, assert_matrix, expected_cooccurrence_counts
from tests.traffic import measure_rows_read


def date_for_day(day: int) -> date:
    return date(2024, 1, 1) + timedelta(days=day - 1)


def prepare_nightly_paths(
    base_dir, log: list[tuple], requests: list[tuple]
) -> list[str]:
    tables = {
        "log": (DAILY_LOG_SCHEMA, log),
        "requests": (ERASURE_REQUESTS_SCHEMA, requests),
        "movies": (MOVIES_SCHEMA, []),
    }
    return [
        *(
            write_parquet(base_dir / f"{name}.parquet", *table)
            for name, table in tables.items()
        ),
        str(base_dir / "model"),
    ]


def test_update_skips_log_days_outside_matrix_window(spark, tmp_path):
    for day in range(1, 21):
        write_parquet(
            tmp_path / "log" / f"{day}.parquet",
            DAILY_LOG_SCHEMA,
            [(day, 10, date_for_day(day))] * 1_000,
        )
    log = spark.read.parquet(str(tmp_path / "log"))
    matrix = StoredMatrix(spark, str(tmp_path / "matrix"))
    matrix.move(log, date_for_day(15), date_for_day(19))
    users_to_erase = make_df(spark, "user_id bigint", [(17,)])
    assert (
        measure_rows_read(
            spark,
            lambda: matrix.move(
                log, date_for_day(16), date_for_day(20), users_to_erase
            ),
        )
        < 9_000
    )
    assert_matrix(spark, tmp_path / "matrix", Counter({(10, 10): 4 * 1_000**2}))


def test_nightly_run_with_erasure_scans_matrix_once_to_update_and_twice_to_publish(
    spark, tmp_path
):
    log = [
        (user, item, date_for_day(1))
        for user, num_items in ((1, 200), (2, 50))
        for item in range(num_items)
    ]
    paths = prepare_nightly_paths(tmp_path, log, [(2, date_for_day(2))])
    nightly.run_night(spark, *paths, date_for_day(1))
    assert (
        measure_rows_read(
            spark, lambda: nightly.run_night(spark, *paths, date_for_day(2))
        )
        < 3.5 * 200**2
    )


def test_nightly_runs_with_and_without_erasures_match_full_rebuild_on_nulls_and_duplicates(
    spark, tmp_path
):
    views = [
        (user, user * day % 4, date_for_day(day))
        for user in range(1, 6)
        for day in range(1, 5)
    ]
    log = [
        *views,
        *views[::3],
        (6, 1, date_for_day(3)),
        (7, 9, date_for_day(2)),
        (None, 1, date_for_day(3)),
        (2, None, date_for_day(3)),
        (1, 1, None),
    ]
    requests = [
        (5, date_for_day(1)),
        (1, date_for_day(3)),
        (1, date_for_day(3)),
        (5, date_for_day(3)),
        (6, date_for_day(3)),
        (7, date_for_day(3)),
        (None, date_for_day(2)),
    ]
    requests += [(99, date_for_day(4)), (2, date_for_day(9))]
    paths = prepare_nightly_paths(tmp_path, log, requests)
    for day in (1, 2, 3, 4, 9):
        nightly.run_night(spark, *paths, date_for_day(day), retention_days=2)
        excluded_users = {
            None,
            *(
                user
                for user, requested_on in requests
                if requested_on <= date_for_day(day)
            ),
        }
        retained_dates = date_for_day(day - 1), date_for_day(day)
        retained_views = [
            (user, item)
            for user, item, logged_on in log
            if user not in excluded_users
            and item is not None
            and logged_on in retained_dates
        ]
        counts = Counter(
            (row, column)
            for user, row in retained_views
            for other_user, column in retained_views
            if user == other_user
        )
        assert_matrix(spark, f"{paths[-1]}/counts", counts)


def test_single_pass_erasure_fails_when_log_is_inconsistent_with_matrix(
    spark, tmp_path
):
    matrix = StoredMatrix(spark, str(tmp_path / "matrix"))
    users_to_erase = make_df(spark, "user_id bigint", [(1,)])
    matrix.move(make_df(spark, DAILY_LOG_SCHEMA, LOG), date_for_day(1), date_for_day(3))
    with pytest.raises(SparkRuntimeException, match="negative count"):
        matrix.move(
            make_df(spark, DAILY_LOG_SCHEMA, LOG * 2),
            date_for_day(1),
            date_for_day(3),
            users_to_erase,
            report=False,
        )
    assert_matrix(spark, tmp_path / "matrix", expected_cooccurrence_counts(1, 2, 3))
