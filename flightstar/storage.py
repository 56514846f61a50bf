"""Shared storage utilities: working folders, materialized intermediate results and file system operations.

Paths are Hadoop URIs, so the same code works on local disk, HDFS or an object store. Nothing is stored on
executor-local disk, where it would not survive executor loss.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from flightstar.schemas import Schema, to_ddl

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
COMMIT_MARKER = "_FINISHED"

# Codec for tables with as many rows as the input, where smaller files justify the extra CPU cost.
COMPACT_CODEC = "zstd"

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="flightstar-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Jobs use this as their default output location."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder for intermediate results, deleted when the enclosing `scratch_scope` or the application exits."""
    folder = new_folder_path(spark, "scratch")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if (scoped_folders := _scoped_scratch_folders.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block so they don't accumulate in jobs and streams."""
    scoped_folders: list[str] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            fs, hadoop_path = _get_fs_and_path(spark, folder)
            fs.delete(hadoop_path, True)


def write_table(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads from it."""
    rows.write.mode("overwrite").parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch Parquet for reuse, so consumers get column pruning and accurate size estimates."""
    return write_table(
        rows, f"{create_scratch_folder(rows.sparkSession)}/rows", compression
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of an iterative computation with a reliable checkpoint in the shared folder."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def commit(spark: SparkSession, folder: str) -> None:
    """Mark a folder as committed. The marker is a single file, so it appears atomically on any store."""
    mark(spark, f"{folder}/{COMMIT_MARKER}")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has a commit marker."""
    return exists(spark, f"{folder}/{COMMIT_MARKER}")


def list_folder_numbers(spark: SparkSession, path: str, column: str) -> list[int]:
    """List the numbers of all `column=<number>` folders under a path in ascending order, including uncommitted ones."""
    return sorted(map(int, list_partition_values(spark, path, column)))


def iter_committed_numbers(
    spark: SparkSession, path: str, column: str
) -> Iterator[int]:
    """Iterate over the numbers of the committed `column=<number>` folders, newest first."""
    numbers = reversed(list_folder_numbers(spark, path, column))
    return (
        number for number in numbers if is_committed(spark, f"{path}/{column}={number}")
    )


def next_folder_number(spark: SparkSession, path: str, column: str) -> int:
    """Return the next unused folder number, so a retry never reuses partial output from a failed attempt."""
    return max(list_folder_numbers(spark, path, column), default=0) + 1


def write_committed(rows: DataFrame, path: str, column: str) -> None:
    """Write rows to the next `column=<number>` folder and commit it without a folder rename."""
    folder = f"{path}/{column}={next_folder_number(rows.sparkSession, path, column)}"
    rows.write.parquet(folder)
    commit(rows.sparkSession, folder)


def read_partition_folders(
    spark: SparkSession, path: str, folders: Iterable[str], columns: Schema
) -> DataFrame:
    """Read the given partition folders of a Parquet table without listing the others."""
    if not (paths := [f"{path}/{folder}" for folder in folders]):
        return create_empty_table(spark, columns)
    return (
        spark.read.schema(to_ddl(columns))
        .option("basePath", path)
        .parquet(*paths)
        .select(*columns)
    )


def read_or_empty(spark: SparkSession, path: str, columns: Schema) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(to_ddl(columns)).parquet(path)
        if exists(spark, path)
        else create_empty_table(spark, columns)
    )


def create_empty_table(spark: SparkSession, columns: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema, which the optimizer prunes from query plans."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step has completed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the raw values of the `column=value` folders directly under a path, without unescaping them."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        name.removeprefix(f"{column}=")
        for name in names
        if name.startswith(f"{column}=")
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
