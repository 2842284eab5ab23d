"""Compare streaming and batch results, with failures injected after commits. The malformed lines are synthetic."""

import os
import time
from collections import defaultdict
from collections.abc import Callable
from datetime import timedelta
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from cowatch.plans import histories_sql, matrices_sql
from cowatch.sources.keyed_table import KeyedTable
from cowatch.sources.tables import (
    USER_ITEM_SCHEMA,
    RATINGS_SCHEMA,
    WEIGHTS_SCHEMA,
    table_path,
)
from cowatch.streaming import ingest, serving, state
from cowatch.streaming.batches import TriggerConfig
from tests import example
from tests.brute_force import latest_ratings, read_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    write_parquet,
    write_text_file,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def write_stream_input_files(data_dir: str, table_name: str, input_dir: Path) -> str:
    """Split an unordered table into three Parquet files in `input_dir`, with increasing modification times."""
    input_dir.mkdir()
    table = pq.read_table(table_path(data_dir, table_name))
    for index in range(3):
        pq.write_table(
            table.take(list(range(index, len(table), 3))),
            input_dir / f"{index}.parquet",
        )
        os.utime(input_dir / f"{index}.parquet", (index + 1, index + 1))
    return str(input_dir)


@pytest.fixture
def with_stops(monkeypatch):
    """Return a runner that fails a job right after each commit of its second micro-batch and restarts it each time."""
    original_commit = KeyedTable._commit

    def commit_then_fail(table, state):
        original_commit(table, state)
        if state.label == "batch-1":
            raise InterruptedError("planned stop")

    def run_with_restarts(job: Callable[[], DataFrame], tables: int) -> DataFrame:
        for _ in range(tables):
            with pytest.raises(StreamingQueryException, match="planned stop"):
                job()
        return job()

    monkeypatch.setattr(KeyedTable, "_commit", commit_then_fail)
    return run_with_restarts


def test_streaming_counts_match_batch_result(spark, odd, tmp_path, with_stops):
    paths = write_stream_input_files(odd, "interactions", tmp_path / "in"), str(
        tmp_path / "out"
    )
    counts = with_stops(
        lambda: state.stream_cooccurrence_counts(spark, *paths, ONE_FILE_PER_BATCH),
        tables=2,
    )
    assert_matches_sql(counts, matrices_sql.COOCCURRENCE_MATRIX, odd)


def test_profiles_contain_latest_ratings(spark, odd, tmp_path, with_stops):
    paths = write_stream_input_files(odd, "ratings", tmp_path / "in"), str(
        tmp_path / "out"
    )
    profiles = with_stops(
        lambda: state.stream_profiles(spark, *paths, ONE_FILE_PER_BATCH), tables=2
    )
    expected = []
    for user, group in groupby(
        sorted(read_rows(odd, "ratings"), key=itemgetter("user_id")),
        itemgetter("user_id"),
    ):
        rows = list(group)
        items = sorted(
            (item, rating) for (_, item), rating in latest_ratings(rows).items()
        )
        expected.append((user, items, len(rows), rows[-1]["seq"]))
    assert_rows_equal(profiles, expected)


def test_streaming_history_recommendations_match_batch_result(
    spark, odd, tmp_path, with_stops
):
    inputs = (
        write_stream_input_files(odd, "interactions", tmp_path / "in"),
        table_path(odd, "histories"),
        table_path(odd, "movies"),
    )
    output = str(tmp_path / "out")
    titles = with_stops(
        lambda: serving.stream_history_recommendations(
            spark, *inputs, output, pace=ONE_FILE_PER_BATCH
        ),
        tables=4,
    )
    assert_matches_sql(titles, histories_sql.RECOMMEND_FOR_HISTORY, odd)


def test_late_views_are_counted_in_their_event_time_week(
    spark, odd, tmp_path, with_stops
):
    paths = write_stream_input_files(odd, "interactions", tmp_path / "in"), str(
        tmp_path / "out"
    )
    charts = with_stops(
        lambda: serving.stream_weekly_charts(spark, *paths, pace=ONE_FILE_PER_BATCH),
        tables=1,
    )
    weekly_viewers = defaultdict(lambda: defaultdict(set))
    for row in read_rows(odd, "interactions"):
        if viewed_at := row["viewed_at"]:
            weekly_viewers[viewed_at.date() - timedelta(viewed_at.weekday())][
                row["item_id"]
            ].add(row["user_id"])
    top_items = {
        week: sorted((-len(users), item) for item, users in items.items())[:10]
        for week, items in weekly_viewers.items()
    }
    assert_rows_equal(
        charts,
        [
            (week, i + 1, item, -n)
            for week in top_items
            for i, (n, item) in enumerate(top_items[week])
        ],
    )
    assert list(
        tmp_path.glob("out/progress/state/**/*.changelog")
    ), "the state should be in RocksDB"
    assert all(
        spark.conf.get(name, None) is None for name in serving.ROCKSDB_STATE_CONF
    )


def test_served_recommendations_are_updated_truncated_and_deleted(spark, tmp_path):
    paths = (
        str(tmp_path / "in"),
        write_parquet(tmp_path / "weights.parquet", WEIGHTS_SCHEMA, example.WEIGHTS),
        str(tmp_path / "out"),
    )
    write_parquet(
        tmp_path / "in" / "a.parquet",
        RATINGS_SCHEMA,
        [(5, 1, 10, 5.0), (6, 2, 40, 2.0), (7, 3, 40, 4.0), (8, 4, 40, 1.0)],
    )
    unchanged_rows = [(3, 1, 20, 2), (4, 1, 20, 0.5)]
    assert_rows_equal(
        serving.serve_histories(spark, *paths),
        [(1, 1, 20, 2), (1, 2, 30, 1), (2, 1, 20, 1), *unchanged_rows],
    )
    write_parquet(
        tmp_path / "in" / "b.parquet",
        RATINGS_SCHEMA,
        [(9, 1, 20, None), (10, 2, 40, -1.0), (1, 3, 40, 1.0)],
    )
    assert_rows_equal(
        serving.serve_histories(spark, *paths), [(1, 1, 30, 1), *unchanged_rows]
    )


def test_every_line_is_ingested_or_quarantined_exactly_once(spark, tmp_path):
    paths = str(tmp_path / "in"), str(tmp_path / "out")
    write_text_file(tmp_path / "in" / "a", "1,2,3", "1,2,3", " 1,2 ")
    ingest.ingest_ratings(spark, *paths)
    write_text_file(tmp_path / "in" / "b", "4,5,6,", "")
    for _ in range(2):
        assert_rows_equal(
            ingest.ingest_ratings(spark, *paths), [(1, 2, 3), (1, 2, 3), (4, 5, 6)]
        )
    assert_rows_equal(
        spark.read.parquet(f"{paths[1]}/quarantine").select("line"), [(" 1,2 ",), ("",)]
    )


def test_lenient_retry_after_failed_strict_load_creates_no_duplicates(spark, tmp_path):
    paths = str(tmp_path / "in"), str(tmp_path / "out")
    write_text_file(tmp_path / "in" / "a", "1 2")
    write_text_file(tmp_path / "in" / "b", "3 4", "5 six")
    with pytest.raises(StreamingQueryException, match="bad_item_id"):
        ingest.ingest_log(spark, *paths, strict=True)
    assert_rows_equal(ingest.ingest_log(spark, *paths), [(1, 2), (3, 4)])
    assert not spark.streams.active


def test_files_with_old_modification_times_are_not_skipped(spark, tmp_path):
    log_paths = (str(tmp_path / "log"), str(tmp_path / "table"))
    view_paths = (str(tmp_path / "views"), str(tmp_path / "matrix"))
    for item, mtime in ((10, time.time()), (20, time.time() - 31 * 86_400), (30, 0)):
        log_file = write_text_file(
            tmp_path / "log" / str(item), f"1 {item}", f"faulty {item}"
        )
        for path in (
            log_file,
            write_parquet(
                tmp_path / "views" / f"{item}.parquet", USER_ITEM_SCHEMA, [(1, item)]
            ),
        ):
            os.utime(path, (mtime, mtime))
        table = ingest.ingest_log(spark, *log_paths)
        counts = state.stream_cooccurrence_counts(spark, *view_paths)
    assert_rows_equal(table, [(1, 10), (1, 20), (1, 30)])
    assert spark.read.parquet(f"{log_paths[1]}/quarantine").count() == 3
    assert_rows_equal(
        counts, [(row, column, 1) for row in (10, 20, 30) for column in (10, 20, 30)]
    )
