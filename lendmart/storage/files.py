"""Small-file I/O and directory helpers for any file system accessible to the Spark session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    # Resolving the fully qualified class name takes one JVM call instead of one per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including the file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory tree, or 0 if the path doesn't exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named directory under ``parent`` and delete only that directory on exit."""
    path = f"{parent}/{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.mkdirs(hadoop_path):
        raise OSError(f"{path} could not be made anew.")
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    file_system, source_path = _get_fs_and_path(spark, path)
    _, target_path = _get_fs_and_path(spark, destination)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"{path} could not be moved to {destination}.")


def read_existing(
    spark: SparkSession,
    paths: list[str],
    ddl: str,
    reader: DataFrameReader | None = None,
) -> DataFrame:
    """Read the paths that exist, as Parquet by default. Return an empty DataFrame if none exist."""
    if existing_paths := [path for path in paths if exists(spark, path)]:
        return (reader or spark.read.format("parquet")).schema(ddl).load(existing_paths)
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{ddl}>>)) LIMIT 0")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it doesn't exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
