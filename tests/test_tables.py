"""Tests for schema validation on read, keyed tables and scratch directory cleanup."""

import json
import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cowatch import runtime
from cowatch.jobs import publishing
from cowatch.sources import folders
from cowatch.sources.keyed_table import KeyedTable
from cowatch.sources.tables import (
    RATINGS_SCHEMA,
    SchemaError,
    enforce_schema,
    read_table,
)
from tests import example
from tests.support import assert_rows_equal, make_df, write_parquet

COLUMNS = {"key": "bigint", "value": "string"}


def list_scratch_folders(spark) -> set[Path]:
    return set(Path(urlparse(runtime.get_shared_dir(spark)).path).iterdir())


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "table"), COLUMNS, ["key"], compact_after=2, buckets=1
    )


def test_schema_error_reports_every_invalid_column(spark, tmp_path):
    ratings_path = write_parquet(
        tmp_path / "ratings.parquet",
        "user_id string, item_id bigint, rating double",
        [],
    )
    with pytest.raises(
        SchemaError,
        match="seq should be bigint but is missing; user_id .* but is string",
    ):
        publishing.publish_scores(spark, ratings_path, str(tmp_path / "scores"))


def test_narrow_numeric_types_are_upcast(spark, tmp_path):
    ratings_path = write_parquet(
        tmp_path / "ratings.parquet",
        "rating float, seq int, user_id smallint, item_id int",
        [],
    )
    assert (
        dict(read_table(spark, ratings_path, RATINGS_SCHEMA).dtypes) == RATINGS_SCHEMA
    )


def test_timezone_aware_timestamps_are_read_as_utc(spark):
    timestamps_df = spark.sql(
        "SELECT TIMESTAMP '2024-11-03 01:30:00.000001-05:00' AS at"
    )
    assert_rows_equal(
        enforce_schema(timestamps_df, {"at": "timestamp_ntz"}),
        [(datetime(2024, 11, 3, 6, 30, 0, 1),)],
    )


def test_job_cleans_up_only_its_scratch_dirs_and_rejects_existing_output(
    spark, tmp_path
):
    ratings_path = write_parquet(
        tmp_path / "ratings.parquet",
        RATINGS_SCHEMA,
        [(seq, *row) for seq, row in enumerate(example.RATINGS)],
    )
    existing_df = runtime.materialize(spark.range(3))
    dirs_before = list_scratch_folders(spark)
    assert_rows_equal(
        publishing.publish_scores(spark, ratings_path, str(tmp_path / "scores")),
        example.SCORES,
    )
    assert list_scratch_folders(spark) == dirs_before and existing_df.count() == 3
    with pytest.raises(FileExistsError):
        publishing.publish_scores(spark, ratings_path, str(tmp_path / "scores"))


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster_session)


def test_merge_upserts_and_deletes_across_compactions(spark, table):
    assert table.read().isEmpty()
    batches = [
        {1: "a", 2: "b", 9: None},
        {2: None, 3: "c"},
        {1: "d", 2: "e"},
        {3: None},
        {4: "f"},
    ]
    expected, snapshots = {}, []
    for batch_id, batch in enumerate(batches):
        table.merge(
            f"batch-{batch_id}",
            make_df(spark, COLUMNS, batch.items()),
            delete_if=F.isnull("value"),
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        snapshots.append(expected)
        assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(table.read(before="batch-2"), snapshots[1].items())

    assert len(table.superseded()) == 4
    for folder in table.superseded():
        shutil.rmtree(folder)
    assert_rows_equal(table.read(), snapshots[4].items())
    assert_rows_equal(table.read(before="batch-4"), snapshots[3].items())


def test_commit_with_duplicate_label_is_ignored(spark, table):
    table.replace("first", make_df(spark, COLUMNS, [(1, "a")]))
    table.merge("first", make_df(spark, COLUMNS, [(1, "b")]))
    table.replace("first", make_df(spark, COLUMNS, []))
    assert_rows_equal(table.read(), [(1, "a")])
    with pytest.raises(ValueError, match="label"):
        table.replace("../elsewhere", make_df(spark, COLUMNS, []))


def test_failed_commit_is_not_visible_and_can_be_retried(spark, table):
    table.replace("first", make_df(spark, COLUMNS, [(1, "a")]))
    snapshot = table.read()
    update = make_df(spark, COLUMNS, [(1, "b")])
    write_parquet(
        Path(table.path) / "data" / "2-stopped" / "bucket=0" / "part-00000.parquet",
        COLUMNS,
        [(1, "half written")],
    )
    (Path(table.path) / "labels" / "abandoned" / "2").mkdir(parents=True)
    with pytest.raises(SparkRuntimeException):
        table.merge(
            "second",
            update.repartition(2).withColumn(
                "value", F.raise_error("stop").cast("string")
            ),
        )
    assert_rows_equal(table.read(), [(1, "a")])
    table.merge("second", update)
    assert_rows_equal(table.read(), [(1, "b")])
    assert_rows_equal(snapshot, [(1, "a")])
    assert table.has("second") and not table.has("abandoned")


def test_small_batch_reads_and_compacts_only_its_bucket(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "table"), COLUMNS, ["key"], compact_after=2, buckets=16
    )
    table.replace(
        "all", make_df(spark, COLUMNS, [(key, "old") for key in range(1_000)])
    )
    original_files = set(table.read().inputFiles())
    for batch_id in range(2):
        batch = make_df(spark, "key int, value string", [(7, f"new {batch_id}")])
        table.merge(f"batch-{batch_id}", batch)
    reopened = KeyedTable(spark, table.path, COLUMNS, ["key"])
    assert (
        len(original_files) == 16
        and len(original_files - set(reopened.read().inputFiles())) == 1
    )
    assert len(reopened.read(near=batch).inputFiles()) == 1
    assert_rows_equal(reopened.read(near=batch).filter("key = 7"), [(7, "new 1")])


def test_latest_commit_is_found_without_directory_listing(spark, table, monkeypatch):
    table.replace("first", make_df(spark, COLUMNS, [(1, "a")]))
    commits_dir = Path(table.path) / "commits"
    first_commit = json.loads((commits_dir / "0000000001.json").read_text())
    for version in range(2, 700):
        (commits_dir / f"{version:010d}.json").write_text(
            json.dumps(first_commit | {"version": version, "label": f"v{version}"})
        )
    monkeypatch.setattr(folders, "exists", Mock(wraps=folders.exists))
    monkeypatch.delattr(folders, "names_in")
    assert table.label() == "v699" and folders.exists.call_count <= 21


def test_checkpoints_are_deleted_when_replaced_or_on_exit_unless_kept(spark):
    dirs_before = list_scratch_folders(spark)
    with runtime.temporary_steps(spark) as keep:
        df = spark.range(5)
        for _ in range(3):
            df = runtime.replace_checkpoint(df, df.withColumn("id", F.col("id") + 1))
        assert len(list_scratch_folders(spark) - dirs_before) == 1
        result = keep(df)
    assert len(list_scratch_folders(spark) - dirs_before) == 1
    assert_rows_equal(result, zip(range(3, 8)))
