"""File and directory utilities for any Hadoop-compatible file system. None of them delete data."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise `FileExistsError` if any output path already exists, so that a job can fail fast."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that fails if the output directory exists and writes a `_SUCCESS` marker on completion."""
    return df.write.mode("errorifexists").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a `_SUCCESS` marker, meaning the job that wrote it finished."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by renaming a temporary file. Fail if `path` already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex[:8]}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has made {path}")


def archive_previous_attempt(spark: SparkSession, path: str) -> None:
    """Move any output of a previous attempt to a hidden sibling path, freeing `path` for a retry."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    parent_dir = fs.makeQualified(hadoop_path).getParent().toString()
    _, archive_path = resolve_hadoop_path(
        spark,
        f"{parent_dir}/.{hadoop_path.getName()}.unfinished-{uuid.uuid4().hex[:8]}",
    )
    if fs.exists(hadoop_path) and not fs.rename(hadoop_path, archive_path):
        raise OSError(f"could not move {path} out of the way")
