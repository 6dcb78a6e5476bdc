"""The fact table: validated ``(state, gender, year, name, count)`` rows.

A fact has no null field and a non-negative count.  Nothing else is cleaned:
names keep their case, blanks and accents, literal names such as ``NA`` stay
text, and repeated rows stay repeated (each one adds its count and counts as
a row in row-weighted statistics).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import FACT_COLUMNS
from cohortlens.sources.tables import read_name_counts


def fact_condition() -> Column:
    """Predicate of a valid fact row; it pushes down to the Parquet scan."""
    cond = F.col("count") >= 0
    for name in FACT_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    return cond


def valid_facts(raw: DataFrame) -> DataFrame:
    """Keep the rows that are facts, as the five fact columns."""
    return raw.where(fact_condition()).select(*FACT_COLUMNS)


def load_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid facts of the staged ``name_counts`` table."""
    return valid_facts(read_name_counts(spark, source_dir))
