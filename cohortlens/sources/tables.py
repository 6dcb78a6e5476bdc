"""Readers for the staged tables, each with a declared schema."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import ARCHIVES_SCHEMA, FACT_SCHEMA, TEXT_LINES_SCHEMA


def table_path(source_dir: str, table: str) -> str:
    """Location of one staged Parquet table below ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def table_fingerprint(spark: SparkSession, source_dir: str, table: str) -> str:
    """Hash of the names, sizes and times of a table's files; it changes when the table does."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(table_path(source_dir, table))
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(place)
    seen = sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in files)
    return hashlib.sha256("\n".join(seen).encode()).hexdigest()


def read_name_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the per-state files, already split into the five fact columns."""
    return spark.read.schema(FACT_SCHEMA).parquet(table_path(source_dir, "name_counts"))


def read_text_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged per-state text files, one row per raw line."""
    return spark.read.schema(TEXT_LINES_SCHEMA).parquet(table_path(source_dir, "state_text_lines"))


def read_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged ZIP deliveries, one row per archive with its bytes."""
    return spark.read.schema(ARCHIVES_SCHEMA).parquet(table_path(source_dir, "state_archives"))


def read_registry_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged ZIP deliveries of registries with overlapping coverage."""
    return spark.read.schema(ARCHIVES_SCHEMA).parquet(table_path(source_dir, "registry_archives"))
