"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.shipping import ship_by_value
from cohortlens.sources.tables import table_path

ship_by_value(__name__)

# One word: a run of characters that are not ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, source_dir: str, table: str = "documents") -> DataFrame:
    """One corpus table of the folder ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, table))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def unit_interval(hash64: Column) -> Column:
    """A 64-bit hash as a double strictly between 0 and 1."""
    return (F.shiftrightunsigned(hash64, 12).cast("double") + F.lit(0.5)) * F.lit(2.0**-52)


def shared_value(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Function that gives a broadcast ``value`` inside tasks, its classes included.

    Executors need no copy of the module that defines them.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(packed.value)
