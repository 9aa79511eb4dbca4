"""Helpers for folders and small marker files on any Hadoop-compatible file system (HDFS, S3, local, etc.)."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators.frames import run_concurrently

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileNotFoundError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Nothing to read at {path}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_entry_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the numeric suffixes of the ``<prefix>N`` entries in ``folder``, in ascending order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    suffixes = (name.removeprefix(prefix) for name in names if name.startswith(prefix))
    return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())


def commit_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or folder to its final path, which must not already exist."""
    fs, source = _resolve_hadoop_path(spark, staging_path)
    _, target = _resolve_hadoop_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    if not fs.rename(source, target):
        raise OSError(f"Could not rename {staging_path} to {path}")


def write_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a staging path and renaming it."""
    staging_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    commit_path(spark, staging_path, path)


def write_marker(spark: SparkSession, path: str, content: Any = None) -> None:
    """Atomically write ``content`` to a JSON marker file."""
    write_file_atomically(spark, path, json.dumps(content).encode())


def read_marker(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tillmart-")


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate tables, which must be accessible to every executor."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if is_local_mode(spark):
        return _get_local_temp_folder()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def _make_unique_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(
        spark, f"{parent}/tillmart-{purpose}-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def make_application_folder(spark: SparkSession, purpose: str) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    path = _make_unique_folder(spark, get_shared_folder(spark), purpose)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder scoped to the enclosing ``scratch_scope``, or to the application if there is none."""
    scope_folder = _scope.get()
    return (
        _make_unique_folder(spark, scope_folder, purpose)
        if scope_folder
        else make_application_folder(spark, purpose)
    )


@contextmanager
def scratch_scope(spark: SparkSession, purpose: str) -> Iterator[None]:
    """Group the scratch folders created in this context under one parent folder and delete it on exit."""
    folder = _make_unique_folder(
        spark, _scope.get() or get_shared_folder(spark), purpose
    )
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


class ManagedFolders:
    """Track the folders this instance creates so that it can safely delete them later."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: list[str] = []

    def make(self, path: str) -> str:
        """Create ``path`` if it does not exist. Pre-existing folders are never deleted."""
        if not exists(self.spark, path):
            make_folder(self.spark, path)
            self._made.append(path)
        return path

    def remove(self) -> None:
        while self._made:
            fs, hadoop_path = _resolve_hadoop_path(self.spark, self._made.pop())
            fs.delete(hadoop_path, True)


def overwrite(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` as Parquet, replacing all partitions regardless of the session's partition overwrite mode."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    overwrite(df, path, *partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write each DataFrame to ``folder/<name>`` concurrently using ``write_table``."""
    return run_concurrently(
        spark, lambda name: write_table(tables[name], f"{folder}/{name}"), tables
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once by writing it to the shared folder and reading it back.

    The result survives executor loss, has truncated lineage, and gives the planner accurate size
    statistics for broadcast decisions.
    """
    return write_table(df, f"{make_scratch_folder(df.sparkSession, purpose)}/rows")
