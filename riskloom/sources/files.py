"""Helpers for small files and directory listings on any Hadoop-compatible file system."""

import json
import uuid
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files in a directory."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def create_marker(spark: SparkSession, location: str) -> bool:
    """Create an empty marker file; return ``False`` if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.createNewFile(path)


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named subdirectory of ``parent``. Only the subdirectory is deleted on application exit."""
    location = f"{parent}/scratch-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location


def write_bytes(spark: SparkSession, location: str, content: bytes) -> str:
    """Write a new file and return its fully qualified URI."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)
    return file_system.makeQualified(path).toString()


def write_json(spark: SparkSession, location: str, content: Any) -> None:
    """Write a new JSON file."""
    write_bytes(
        spark, location, json.dumps(content, ensure_ascii=False, indent=1).encode()
    )


def read_json(spark: SparkSession, location: str) -> Any:
    """Read and parse a JSON file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return json.loads(stream.readAllBytes())
