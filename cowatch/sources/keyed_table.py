"""Upserts and deletes on plain Parquet, for jobs that maintain a table incrementally."""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.functions.numeric import bucket
from cowatch.runtime import COMPRESSED_OPTIONS, UNCOMPRESSED_OPTIONS
from cowatch.sources import folders
from cowatch.sources.tables import ColumnTypes, enforce_schema, to_ddl, empty_dataframe

METADATA_COLUMNS = {"_deleted": "boolean", "_version": "bigint"}


class _Commit(NamedTuple):
    """A table snapshot. For each bucket, `chains` lists its base data directory followed by its delta directories."""

    version: int
    label: str | None
    chains: list[list[str]]


class KeyedTable:
    """A merge-on-read Parquet table with one row per key, hash-bucketed by its first key column.

    A commit writes only the changed rows and becomes visible atomically once its versioned commit
    file exists. Each commit has a label, such as a batch ID, and a write with an already committed
    label is ignored, which makes retries idempotent. A bucket is compacted once it has
    `compact_after` deltas. A new table gets `buckets` buckets, by default one per core.

    Concurrent writers are not supported. The table never deletes files, as a reader may still be on
    an old version; `superseded` lists the directories that the caller can clean up.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: ColumnTypes,
        keys: Sequence[str],
        compact_after: int = 8,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.keys = list(keys)
        self.compact_after = compact_after
        self._empty = _Commit(
            0, None, [[]] * (buckets or spark.sparkContext.defaultParallelism)
        )

    def label(self) -> str | None:
        """Return the label of the latest commit, or None if there are no commits."""
        return self._latest().label

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return self._labelled(label) is not None

    def bucket(self) -> Column:
        """Return an expression that computes a row's bucket ID from the table's first key column."""
        return self._bucket(self._latest())

    def read(
        self, before: str | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the snapshot preceding the commit labeled `before` if there is one, otherwise the current rows.

        With `near`, prune the scan to the buckets that match that DataFrame's values of the first key column.
        """
        labeled_commit = before and self._labelled(before)
        commit = (
            self._load(labeled_commit.version - 1) if labeled_commit else self._latest()
        )
        if near is None or not commit.version:
            return self._rows(commit.chains, range(len(commit.chains)))
        return self._rows(
            commit.chains,
            [row[0] for row in near.select(self._bucket(commit)).distinct().collect()],
        )

    def read_by_age(self) -> tuple[DataFrame, DataFrame]:
        """Return the current rows as two DataFrames: those written by the latest commit, and all others."""
        latest = self._latest()
        is_new = F.col("_version") == latest.version
        return tuple(
            self._rows(latest.chains, range(len(latest.chains)), predicate)
            for predicate in (is_new, ~is_new)
        )

    def replace(self, label: str, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        if not self.has(label):
            latest = self._latest()
            self._commit(_Commit(latest.version + 1, label, self._write(latest, df)))

    def merge(
        self,
        label: str,
        df: DataFrame,
        delete_if: Column | None = None,
        compact: bool = False,
        large: bool = False,
        all_keys: bool = False,
    ) -> None:
        """Upsert `df`, which must have one row per key, and delete the keys of rows that match `delete_if`.

        Set `compact` to compact every bucket that has deltas, dropping replaced and deleted rows. Set
        `large` to compress changes that are known to be too large to broadcast. Set `all_keys` if `df`
        covers every key in the table, which overwrites it without reading the existing data files.
        """
        if self.has(label):
            return
        if all_keys:
            self.replace(label, df.filter(~F.equal_null(F.lit(delete_if), F.lit(True))))
            return
        latest = self._latest()
        deltas = self._write(
            latest,
            df,
            delete_if,
            **(COMPRESSED_OPTIONS if large else UNCOMPRESSED_OPTIONS),
        )
        chains = [old + new for old, new in zip(latest.chains, deltas)]
        if buckets_to_compact := {
            bucket_id
            for bucket_id, chain in enumerate(chains)
            if len(chain) > (1 if compact else self.compact_after)
        }:
            compacted_chains = self._write(
                latest, self._rows(chains, buckets_to_compact)
            )
            chains = [
                (
                    compacted_chains[bucket_id]
                    if bucket_id in buckets_to_compact
                    else chain
                )
                for bucket_id, chain in enumerate(chains)
            ]
        self._commit(_Commit(latest.version + 1, label, chains))

    def superseded(self, keep_previous: bool = True) -> list[str]:
        """Return data directories that no new reader needs. A retried micro-batch also needs the previous commit's."""
        latest = self._latest()
        retained_commits = (
            [latest, self._load(latest.version - 1)]
            if keep_previous and latest.version
            else [latest]
        )
        referenced = {
            (dir_name, bucket_id)
            for commit in retained_commits
            for bucket_id, chain in enumerate(commit.chains)
            for dir_name in chain
        }
        superseded_paths = []
        for dir_name in folders.names_in(self.spark, f"{self.path}/data"):
            bucket_ids = self._buckets_in(dir_name)
            unreferenced_paths = [
                self._folder(dir_name, bucket_id)
                for bucket_id in sorted(bucket_ids)
                if (dir_name, bucket_id) not in referenced
            ]
            superseded_paths += (
                unreferenced_paths
                if len(unreferenced_paths) < len(bucket_ids)
                else [f"{self.path}/data/{dir_name}"]
            )
        return superseded_paths

    def _bucket(self, commit: _Commit) -> Column:
        return bucket(
            F.lit(len(commit.chains)),
            F.col(self.keys[0]).cast(self.columns[self.keys[0]]),
        )

    def _folder(self, dir_name: str, bucket_id: int) -> str:
        return f"{self.path}/data/{dir_name}/bucket={bucket_id}"

    def _buckets_in(self, dir_name: str) -> set[int]:
        entries = folders.names_in(self.spark, f"{self.path}/data/{dir_name}")
        return {
            int(entry.removeprefix("bucket="))
            for entry in entries
            if entry.startswith("bucket=")
        }

    def _rows(
        self,
        chains: list[list[str]],
        buckets: Iterable[int],
        predicate: Column | None = None,
    ) -> DataFrame:
        paths = [
            [self._folder(dir_name, bucket_id) for dir_name in chains[bucket_id]]
            for bucket_id in buckets
            if chains[bucket_id]
        ]
        if not paths:
            return empty_dataframe(self.spark, self.columns)
        reader = self.spark.read.schema(to_ddl({**self.columns, **METADATA_COLUMNS}))
        df = reader.parquet(*(chain[0] for chain in paths))
        if delta_paths := [path for chain in paths for path in chain[1:]]:
            delta_df = reader.parquet(*delta_paths)
            unchanged_df = df.join(delta_df, self.keys, "left_anti")
            if max(map(len, paths)) > 2:
                value_cols = delta_df.drop(*self.keys).columns
                delta_df = delta_df.groupBy(self.keys).agg(
                    *(F.max_by(name, "_version").alias(name) for name in value_cols)
                )
            df = delta_df.unionByName(unchanged_df)
        return (
            (df if predicate is None else df.filter(predicate))
            .filter(~F.col("_deleted"))
            .select(*self.columns)
        )

    def _write(
        self, latest: _Commit, df: DataFrame, delete_if: Column | None = None, **options
    ) -> list[list[str]]:
        """Write a new data directory and return one list per bucket: the directory name, or empty if it got no rows."""
        version = latest.version + 1
        dir_name = f"{version}-{uuid.uuid4().hex[:8]}"
        versioned_df = df.withColumns(
            {
                "_deleted": F.equal_null(F.lit(delete_if), F.lit(True)),
                "_version": F.lit(version),
            }
        )
        bucketed_df = enforce_schema(
            versioned_df, {**self.columns, **METADATA_COLUMNS}
        ).withColumn("bucket", self._bucket(latest))
        rebalanced_df = bucketed_df.drop("_version").hint("rebalance", "bucket")
        writer = rebalanced_df.withColumn(
            "_version", F.lit(version).cast(METADATA_COLUMNS["_version"])
        ).write.partitionBy("bucket")
        writer.options(**options).parquet(f"{self.path}/data/{dir_name}")
        written_buckets = self._buckets_in(dir_name)
        return [
            [dir_name] if bucket_id in written_buckets else []
            for bucket_id in range(len(latest.chains))
        ]

    def _file(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _load(self, version: int) -> _Commit:
        return (
            _Commit(**json.loads(folders.read_file(self.spark, self._file(version))))
            if version
            else self._empty
        )

    def _latest(self) -> _Commit:
        """Find the latest commit by exponential search, which relies on versions being contiguous."""

        def is_missing(version: int) -> bool:
            return not folders.exists(self.spark, self._file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self._load(
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _labelled(self, label: str) -> _Commit | None:
        if not re.fullmatch(r"\w[\w.-]*", label):
            raise ValueError(f"a label becomes a folder name and can't be {label!r}")
        attempted_versions = map(
            int, folders.names_in(self.spark, f"{self.path}/labels/{label}")
        )
        commits = (
            self._load(version)
            for version in attempted_versions
            if folders.exists(self.spark, self._file(version))
        )
        return next((commit for commit in commits if commit.label == label), None)

    def _commit(self, commit: _Commit) -> None:
        folders.ensure_dir(
            self.spark, f"{self.path}/labels/{commit.label}/{commit.version}"
        )
        folders.write_file_atomically(
            self.spark, self._file(commit.version), json.dumps(commit._asdict())
        )
