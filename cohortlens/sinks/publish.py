"""Published tables that readers see replaced as a whole.

A table lives in a folder ``<root>/<table>/``.  Every write goes to a new
version folder ``v<timestamp>-<id>`` and is complete once Spark's job commit
has written its ``_SUCCESS`` marker.  Readers take the newest complete
version, so they see either the previous table or the new one, never a mix,
and a write that stopped midway is simply ignored.  Nothing is deleted:
earlier versions stay for readers that still hold them.

Folder listing goes through the Hadoop FileSystem of the session, so the
same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_MARKER = "_SUCCESS"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark write."""
    fs, folder = _filesystem(spark, path)
    return bool(fs.exists(folder.suffix("/" + _MARKER)))


def new_version_name() -> str:
    """Sortable, unique version folder name."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, root: str, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``table`` and return its folder."""
    path = f"{root.rstrip('/')}/{table}/{new_version_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def current_version(spark: SparkSession, root: str, table: str) -> str | None:
    """Folder of the newest complete version of ``table``, or None."""
    base = f"{root.rstrip('/')}/{table}"
    fs, folder = _filesystem(spark, base)
    if not fs.exists(folder):
        return None
    names = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and fs.exists(status.getPath().suffix("/" + _MARKER)):
            names.append(name)
    return f"{base}/{max(names)}" if names else None


def read_version(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read one version folder (with a declared schema when given)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_current(
    spark: SparkSession, root: str, table: str, schema: StructType | str | None = None
) -> DataFrame | None:
    """The newest complete version of ``table``, or None when there is none."""
    path = current_version(spark, root, table)
    return None if path is None else read_version(spark, path, schema)


def replace_table(df: DataFrame, root: str, table: str, partition_by: list[str] | None = None, schema=None) -> DataFrame:
    """Publish ``df`` as the new ``table`` and return the stored rows."""
    path = publish(df, root, table, partition_by)
    return read_version(df.sparkSession, path, schema if schema is not None else df.schema)
