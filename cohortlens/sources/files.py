"""Staged per-state text files on storage (``CA.TXT``, ``ny.txt``, ...).

Files are read as text, so every raw line goes through the same validation
as archive members and staged lines (see :mod:`cohortlens.sources.lines`):
a CSV reader would silently trim, coerce or drop malformed lines.  Any
number of paths or globs is read as one table (a union of the files, with
repeated lines kept); only files whose name ends in ``.txt`` in any letter
case are data.  Text files split across tasks, so large files parse in
parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import FACT_COLUMNS
from cohortlens.sources.lines import is_data_file, parse_lines, rejected_lines, valid_lines


def read_text_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Raw lines of the data files under ``paths``: ``(file, line)``.

    Lines are split at LF; a carriage return ending a line is removed by the
    parser, not here.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.option("lineSep", "\n").text(paths)
    return lines.select(F.input_file_name().alias("file"), F.col("value").alias("line")).where(
        is_data_file(F.col("file"))
    )


def file_facts(spark: SparkSession, paths: list[str] | str) -> tuple[DataFrame, DataFrame]:
    """``(facts, rejects)`` parsed from the data files under ``paths``."""
    parsed = parse_lines(read_text_files(spark, paths), "line")
    facts = valid_lines(parsed).select(*FACT_COLUMNS)
    rejects = rejected_lines(parsed).select("file", "line", "reason")
    return facts, rejects
