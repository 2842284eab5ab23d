"""Spark session utilities: shared scratch storage, checkpointing, scoped configuration and partition sizing."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from cowatch.sources.folders import resolve_hadoop_path, require_absent

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Spark chooses broadcast joins by file size. Compression and dictionary encoding can shrink a matrix
# a thousandfold; disabling them makes the file size reflect the in-memory size.
UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}
# For tables that exceed the broadcast threshold even when compressed.
COMPRESSED_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
MIN_BYTES_TO_COMPRESS = 1 << 20
# The planner's default size estimate for a table without statistics.
UNKNOWN_SIZE_BYTES = 2**63 - 1
# Jobs here run many short queries, and these settings reduce the planning overhead of each.
FAST_PLANNING_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}
# Workload of a full-size task, as a multiple of the minimum work per task.
FULL_TASK_FACTOR = 20
# Approximate limit on the narrow rows a task sorts or aggregates, to avoid spilling to disk.
MOST_ROWS_PER_TASK = 1_500_000

_scoped_checkpoints: ContextVar[list[str]] = ContextVar("steps_of_block")
_checkpoint_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder that goes when Spark exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="cowatch-")
            fs, hadoop_path = resolve_hadoop_path(spark, checkpoint_dir)
            fs.deleteOnExit(hadoop_path)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a new unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *repetitive: str) -> DataFrame:
    """Checkpoint `rows` as Parquet in the shared directory, so the result survives executor loss.

    Unlike Spark's built-in checkpoint, this gives the planner size statistics and supports column
    pruning. The low-cardinality columns in `repetitive`, such as file names, are dictionary-encoded.
    Results derived from large tables are compressed, unless that would make them look broadcastable.
    """
    uncompressed_options = UNCOMPRESSED_OPTIONS | {
        f"parquet.enable.dictionary#{column}": "true" for column in repetitive
    }
    if not reads_large_table(rows):
        return _write_checkpoint(rows, uncompressed_options)
    compressed_df = _write_checkpoint(rows, COMPRESSED_OPTIONS)
    if reads_large_table(compressed_df):
        return compressed_df
    uncompressed_df = _write_checkpoint(compressed_df, uncompressed_options)
    release_checkpoints(compressed_df)
    return uncompressed_df


def reads_large_table(rows: DataFrame) -> bool:
    """Return whether a source table of `rows` is too large to broadcast, even divided by the output column count."""
    broadcast_threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )
    return any(
        max(broadcast_threshold * (len(rows.columns) + 1), MIN_BYTES_TO_COMPRESS)
        < size
        < UNKNOWN_SIZE_BYTES
        for size in sizes
    )


def _write_checkpoint(rows: DataFrame, options: Mapping[str, str]) -> DataFrame:
    path = new_scratch_path(rows.sparkSession, "step")
    _scoped_checkpoints.get([]).append(path)
    rows.write.options(**options).parquet(path)
    checkpoint_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _checkpoint_paths[checkpoint_df] = path
    return checkpoint_df


def _delete_checkpoint(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def release_checkpoints(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if df in _checkpoint_paths:
            _delete_checkpoint(df.sparkSession, _checkpoint_paths.pop(df))


def replace_checkpoint(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's state, then release the previous checkpoint."""
    next_df = materialize(next_df)
    release_checkpoints(previous_df)
    return next_df


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the checkpoints that `materialize` wrote inside the block.

    Yields a function that materializes a DataFrame in the enclosing scope, so that it outlives the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    paths = []
    token = _scoped_checkpoints.set(paths)
    try:
        yield materialize_in_outer_scope
    finally:
        _scoped_checkpoints.reset(token)
        for path in paths:
            _delete_checkpoint(spark, path)


@contextmanager
def producing(spark: SparkSession, output: str) -> Iterator[None]:
    """Wrap a job that writes its entire result to `output`: fail if that exists, and delete checkpoints on exit."""
    require_absent(spark, output)
    with temporary_steps(spark):
        yield


@contextmanager
def settings(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the Spark settings in `wanted`, without overriding any that are already set."""
    unset_keys = [key for key in wanted if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, wanted[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate for a DataFrame without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def choose_task_count(
    spark: SparkSession, total_work: float, min_work_per_task: int
) -> int:
    """Return the task count for `total_work`, capped at the larger of the core and shuffle partition counts.

    Each task gets at least `min_work_per_task`. Once every core has a task, tasks grow before more are added.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_small_tasks = int(total_work // min_work_per_task)
    num_full_tasks = min(
        num_small_tasks // FULL_TASK_FACTOR,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(1, min(num_small_tasks, num_cores), num_full_tasks)


def range_partition(
    rows: DataFrame, row_count: float, *sort_cols: Column | str
) -> DataFrame:
    """Range-partition by `sort_cols`, exceeding `spark.sql.shuffle.partitions` if `row_count` requires it."""
    num_partitions = math.ceil(row_count / MOST_ROWS_PER_TASK)
    if num_partitions <= int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return rows.repartitionByRange(*sort_cols)
    return rows.repartitionByRange(num_partitions, *sort_cols)
