"""Path utilities for any file system available through the cluster's Hadoop configuration."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted full paths in a folder that match a Hadoop glob, or an empty list if the folder is missing."""
    filesystem, path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or ()
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the given path."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def to_absolute_uri(spark: SparkSession, location: str) -> str:
    """Convert a path to a fully qualified, percent-encoded URI that resolves the same way on every node."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
