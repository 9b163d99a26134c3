"""Helpers for folder listings and small marker files on any file system that Spark is configured for."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and the fully qualified Hadoop path for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI, so that it resolves the same way on every node."""
    return resolve_path(spark, path)[1].toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a small folder, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def create_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by renaming a temporary file. An existing file is never overwritten."""
    file_system, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    write_text(spark, temp_path.toString(), text)
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by someone else")


def require_disjoint_paths(
    spark: SparkSession, outputs: Iterable[str], inputs: Iterable[str]
) -> None:
    """Raise if an output folder equals, contains or is inside an input path, since writes overwrite existing data."""
    folders = (
        [qualify_path(spark, path).rstrip("/") + "/" for path in paths]
        for paths in (outputs, inputs)
    )
    for target, source in itertools.product(*folders):
        if source.startswith(target) or target.startswith(source):
            raise ValueError(f"the output folder {target} overlaps the input {source}")
