"""Tests that incremental table updates match a full rebuild and are idempotent."""

import shutil
from collections import Counter
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException

from cowatch.jobs import maintenance, nightly, publishing
from cowatch.jobs.stored_matrix import open_count_table
from cowatch.operators.matrix import CELL_KEY
from cowatch.sources.tables import (
    ERASURE_REQUESTS_SCHEMA,
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    SCORES_SCHEMA,
    TIMED_RATINGS_SCHEMA,
)
from tests import example
from tests.support import assert_rows_equal, write_parquet

NAN = float("nan")
VIEWS_BY_DAY = {
    1: [(1, 10), (1, 10), (2, 30)],
    2: [(1, 20), (3, 10)],
    3: [(1, 10), (3, 20)],
    9: [(None, 10)],
}
LOG = [
    (*view, date(2024, 1, day)) for day, views in VIEWS_BY_DAY.items() for view in views
]


def expected_cooccurrence_counts(*days: int, without_user: int = 0) -> Counter:
    views = [
        view for day in days for view in VIEWS_BY_DAY[day] if view[0] != without_user
    ]
    return Counter(
        (row, column)
        for user, row in views
        for other_user, column in views
        if user == other_user
    )


def test_merging_and_expiring_log_days_is_idempotent(spark, tmp_path):
    paths = write_parquet(
        tmp_path / "log.parquet", maintenance.DAILY_LOG_SCHEMA, LOG
    ), str(tmp_path / "matrix")
    with pytest.raises(FileNotFoundError):
        maintenance.expire_log_days(spark, *paths)

    initial = expected_cooccurrence_counts(1)
    merged = expected_cooccurrence_counts(1, 2, 3)
    retained = expected_cooccurrence_counts(2, 3)
    maintenance.merge_log_days(spark, *paths, through=date(2024, 1, 1))
    assert_rows_equal(
        maintenance.merge_log_days(spark, *paths),
        [(*cell, n, n - initial[cell]) for cell, n in merged.items()],
    )
    decremented_cells = [
        (*cell, n, retained[cell]) for cell, n in merged.items() if n != retained[cell]
    ]
    assert_rows_equal(
        maintenance.expire_log_days(spark, *paths, retention_days=2), decremented_cells
    )

    assert maintenance.expire_log_days(spark, *paths, retention_days=2).isEmpty()
    assert_rows_equal(
        maintenance.merge_log_days(spark, *paths),
        [(*cell, n, 0) for cell, n in retained.items()],
    )
    assert len(list(tmp_path.glob("matrix/commits/*.json"))) == 3


def assert_matrix(spark, path, counts: Counter) -> None:
    assert_rows_equal(
        open_count_table(spark, str(path)).read(),
        [(*cell, n) for cell, n in counts.items()],
    )


def test_erased_user_still_in_log_is_excluded_from_later_updates(spark, tmp_path):
    log_path = write_parquet(
        tmp_path / "log.parquet", maintenance.DAILY_LOG_SCHEMA, LOG
    )
    matrix_path = str(tmp_path / "matrix")
    erasures_path = write_parquet(
        tmp_path / "leavers.parquet", "user_id bigint", [(1,), (1,), (None,), (99,)]
    )
    maintenance.merge_log_days(spark, log_path, matrix_path, through=date(2024, 1, 2))
    before = expected_cooccurrence_counts(1, 2)
    after = expected_cooccurrence_counts(1, 2, without_user=1)
    decremented_cells = [
        (*cell, n, after[cell]) for cell, n in before.items() if n != after[cell]
    ]
    assert_rows_equal(
        maintenance.erase_users(spark, log_path, matrix_path, erasures_path),
        decremented_cells,
    )

    for request_path in (
        erasures_path,
        write_parquet(tmp_path / "again.parquet", "user_id bigint", [(1,), (98,)]),
    ):
        assert maintenance.erase_users(
            spark, log_path, matrix_path, request_path
        ).isEmpty()
    assert_matrix(spark, matrix_path, after)
    maintenance.merge_log_days(spark, log_path, matrix_path)
    assert_matrix(
        spark, matrix_path, expected_cooccurrence_counts(1, 2, 3, without_user=1)
    )
    maintenance.expire_log_days(spark, log_path, matrix_path, retention_days=2)
    assert_matrix(
        spark, matrix_path, expected_cooccurrence_counts(2, 3, without_user=1)
    )


def test_commit_fails_when_log_is_inconsistent_with_matrix(spark, tmp_path):
    matrix_path = str(tmp_path / "matrix")
    maintenance.merge_log_days(
        spark,
        write_parquet(tmp_path / "log.parquet", maintenance.DAILY_LOG_SCHEMA, LOG),
        matrix_path,
    )
    duplicated_log_path = write_parquet(
        tmp_path / "doubled.parquet", maintenance.DAILY_LOG_SCHEMA, LOG * 2
    )
    with pytest.raises(SparkRuntimeException, match="negative count"):
        maintenance.expire_log_days(
            spark, duplicated_log_path, matrix_path, retention_days=1
        )
    assert_matrix(spark, matrix_path, expected_cooccurrence_counts(1, 2, 3))


def test_merging_duplicates_is_idempotent_and_later_days_use_canonical_ids(
    spark, tmp_path
):
    log_path = write_parquet(
        tmp_path / "log.parquet", maintenance.DAILY_LOG_SCHEMA, LOG
    )
    matrix_path = str(tmp_path / "matrix")
    movies_path = write_parquet(
        tmp_path / "movies.parquet",
        MOVIES_SCHEMA,
        [(1, 5, "Twin"), (2, 10, " TWIN"), (3, 20, "twin\t")],
    )
    maintenance.merge_log_days(spark, log_path, matrix_path, through=date(2024, 1, 2))
    for _ in range(2):
        assert_rows_equal(
            maintenance.merge_duplicates(spark, movies_path, matrix_path),
            [(5, 5, 3**2 + 1), (30, 30, 1)],
        )
    assert_rows_equal(
        maintenance.replaced_items(spark, matrix_path), [(10, 5), (20, 5)]
    )
    assert_rows_equal(
        maintenance.merge_log_days(spark, log_path, matrix_path),
        [(5, 5, 4**2 + 2**2, 10), (30, 30, 1, 0)],
    )


def test_nightly_run_matches_full_rebuild_and_purges_erased_user(spark, tmp_path):
    log_path = write_parquet(
        tmp_path / "log.parquet", maintenance.DAILY_LOG_SCHEMA, LOG
    )
    requests_path = write_parquet(
        tmp_path / "requests.parquet",
        ERASURE_REQUESTS_SCHEMA,
        [(2, date(2024, 1, 2)), (None, date(2024, 1, 1))],
    )
    movies_path = write_parquet(
        tmp_path / "movies.parquet", MOVIES_SCHEMA, [(1, 10, "Ten")]
    )
    model_path = str(tmp_path / "model")

    def run_nightly(day: int):
        return nightly.run_night(
            spark,
            log_path,
            requests_path,
            movies_path,
            model_path,
            date(2024, 1, day),
            2,
            retire=shutil.rmtree,
        )

    assert run_nightly(1).isEmpty()
    assert_matrix(spark, f"{model_path}/counts", expected_cooccurrence_counts(1))
    day_two_related_titles = [(10, 1, 20, 2, 2 / 7, ""), (20, 1, 10, 2, 2 / 3, "Ten")]
    assert_rows_equal(run_nightly(2), day_two_related_titles)
    all_versions = spark.read.option("recursiveFileLookup", True).parquet(
        f"{model_path}/counts/data"
    )
    assert_rows_equal(
        all_versions.select(*CELL_KEY, "n"),
        [
            (*cell, n)
            for cell, n in expected_cooccurrence_counts(1, 2, without_user=2).items()
        ],
    )

    with patch.object(
        nightly, "related_from_counts", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        run_nightly(3)
    assert_rows_equal(
        nightly.open_related_titles_table(spark, model_path).read(),
        day_two_related_titles,
    )
    for day in (3, 3, 1):
        assert_rows_equal(
            run_nightly(day), [(10, 1, 20, 2, 0.5, ""), (20, 1, 10, 2, 0.5, "Ten")]
        )
        assert_matrix(spark, f"{model_path}/counts", expected_cooccurrence_counts(2, 3))
    assert len(list(tmp_path.glob("model/*/commits/*.json"))) == 6


def test_strict_validation_accepts_valid_scores_and_rejects_truncated_scores(
    spark, tmp_path
):
    ratings_path = write_parquet(
        tmp_path / "ratings.parquet",
        RATINGS_SCHEMA,
        [(seq, *row) for seq, row in enumerate(example.RATINGS)],
    )
    report = publishing.check_scores(
        spark,
        write_parquet(tmp_path / "fresh.parquet", SCORES_SCHEMA, example.SCORES),
        ratings_path,
        True,
    )
    assert_rows_equal(
        report,
        [
            (1, 4, 8, 8, "sound"),
            (2, 4, 7, 7, "sound"),
            (3, 4, 6, 6, "sound"),
            (4, 1, 3, 3, "sound"),
        ],
    )
    with pytest.raises(
        publishing.UnsoundScores, match="1 x no_scores, 1 x sum_differs"
    ):
        publishing.check_scores(
            spark,
            write_parquet(tmp_path / "cut.parquet", SCORES_SCHEMA, example.SCORES[:-2]),
            ratings_path,
            True,
        )


def test_upsert_keeps_highest_seq_regardless_of_batch_order(spark, tmp_path):
    newer_batch = write_parquet(
        tmp_path / "late.parquet",
        RATINGS_SCHEMA,
        [(7, 1, 10, None), (8, 1, 20, NAN), (9, None, 10, 1.0)],
    )
    older_batch = write_parquet(
        tmp_path / "early.parquet",
        RATINGS_SCHEMA,
        [(1, 1, 10, 5.0), (2, 2, 10, 4.0), (3, 2, 10, 3.0)],
    )
    paths = str(tmp_path / "table"), str(tmp_path / "quarantine")
    for batch, label in (
        (older_batch, "a"),
        (newer_batch, "b"),
        (newer_batch, "b"),
        (older_batch, "c"),
    ):
        table = maintenance.merge_rating_batch(spark, batch, *paths, label)
    assert_rows_equal(table, [(1, 10, 7, None), (1, 20, 8, NAN), (2, 10, 3, 3.0)])
    assert_rows_equal(spark.read.parquet(paths[1]), [(9, None, 10, 1.0, "b")])
    with pytest.raises(FileExistsError, match="already used for other input"):
        maintenance.merge_rating_batch(spark, newer_batch, *paths, "a")


def test_interrupted_refresh_keeps_old_recommendations_and_completes_on_retry(
    spark, tmp_path, monkeypatch
):
    rows = [
        (seq, *row, datetime(2024, 1, row[0]))
        for seq, row in enumerate(example.RATINGS)
    ]
    paths = (
        write_parquet(tmp_path / "ratings.parquet", TIMED_RATINGS_SCHEMA, rows),
        str(tmp_path / "lists"),
        str(tmp_path / "changes"),
    )
    recommendations = maintenance.open_recommendation_table(spark, paths[1])
    maintenance.refresh_lists(spark, *paths, "old", before=date(2024, 1, 3), k=1)

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(type(recommendations), "merge", raise_interrupted)
        maintenance.refresh_lists(spark, *paths, "new", k=1)
    assert_rows_equal(recommendations.read(), [(1, 30, 1)])
    for _ in range(2):
        changes = maintenance.refresh_lists(spark, *paths, "new", k=1)
        assert_rows_equal(
            changes, [(2, 40, "added", None, 1), (3, 10, "added", None, 1)]
        )
        assert_rows_equal(recommendations.read(), [(1, 30, 1), (2, 40, 1), (3, 10, 1)])
    with pytest.raises(FileExistsError, match="already used for other input"):
        maintenance.refresh_lists(spark, *paths, "old", k=1)
