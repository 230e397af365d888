"""File system helpers that work on any Hadoop-compatible storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_owned_paths: set[str] = set()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or is under it, comparing fully qualified paths."""

    def qualify(raw_path: str) -> str:
        file_system, hadoop_path = _resolve_hadoop_path(spark, raw_path)
        return file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    return qualify(path).startswith(qualify(folder))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the URL-encoded ``path`` of every input file, including empty files Spark skips.

    The file listing is converted to a DataFrame in the JVM to avoid per-file overhead in Python.
    """
    spark = df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


def size_on_disk(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def create_new_folder(spark: SparkSession, path: str) -> str:
    """Create a folder that must not exist yet, and return its fully qualified path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    file_system.mkdirs(hadoop_path)
    return file_system.resolvePath(hadoop_path).toString()


def create_owned_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and mark it as safe for this application to delete. No-op if it exists."""
    if not exists(spark, path):
        create_new_folder(spark, path)
        _owned_paths.add(path)


def remove_if_owned(spark: SparkSession, path: str) -> None:
    """Delete a folder only if it or its parent was created by :func:`create_owned_folder`."""
    if not _owned_paths.isdisjoint((path, path.rpartition("/")[0])):
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
        _owned_paths.discard(path)


def create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a uniquely named folder that is deleted when the ``with`` block succeeds."""
    path = create_temp_folder(spark, parent, label)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    yield path
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)
