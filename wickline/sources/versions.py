"""Numbered versions of a table folder: ``<root>/version=<n>``.

A job that rewrites a table it also reads (such as a merge) writes the next
version beside the current one instead of overwriting the folder it reads.
Listing uses the cluster file system configured for the session, so the
same code works on local disks and shared storage.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_VERSION = re.compile(r"^version=(\d+)$")


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version:06d}"


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """The highest committed version under ``root`` (and under ``below``), or None.

    A version counts once its ``_SUCCESS`` marker exists, so a write that
    died part-way is ignored and later replaced.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    numbers = []
    for status in fs.listStatus(path):
        match = _VERSION.match(status.getPath().getName())
        if match and (below is None or int(match.group(1)) < below):
            numbers.append(int(match.group(1)))
    for number in sorted(numbers, reverse=True):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(version_path(root, number), "_SUCCESS")):
            return number
    return None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(conf).exists(target))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the session's file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(target) and fs.getFileStatus(target).isDirectory())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
