"""Per-name aggregates over the fact table.

Each function takes valid facts and returns one narrow DataFrame keyed by
``name`` (or by ``name, year``).  All but
:func:`yearly_gender_births` are hash aggregations with a
map-side partial step, so a name that holds a large share of the rows is
combined on every mapper before the shuffle and never lands whole in one
task.  Row-weighted statistics (modes, mean year, median year) count fact
rows, not births: a repeated row counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import generation, modal_values, share_percent
from cohortlens.session import shuffle_partitions


def distinct_names(facts: DataFrame) -> DataFrame:
    """Every distinct name (compared exactly: case, blanks and accents matter)."""
    return facts.select("name").distinct()


def latest_year(facts: DataFrame) -> int | None:
    """Greatest year among facts (one small aggregate job)."""
    row = facts.agg(F.max("year").alias("latest")).collect()[0]
    return row["latest"]


def axis_years(facts: DataFrame) -> list[int]:
    """Sorted set of years that occur in any fact: the common year axis.

    The axis is a calendar dimension: it does not grow with the facts.
    """
    return sorted(r["year"] for r in facts.select("year").distinct().collect())


def year_anchors(facts: DataFrame) -> DataFrame:
    """One row: latest year ``L``, ``L-1`` and ``L-3`` (the trend start)."""
    latest = F.max("year")
    return facts.agg(
        latest.alias("latest_year"),
        (latest - 1).alias("previous_year"),
        (latest - 3).alias("trend_start_year"),
    )


def yearly_count(facts: DataFrame) -> DataFrame:
    """Births per name and year over all states and genders."""
    return facts.groupBy("name", "year").agg(F.sum("count").alias("count"))


def overall_count(facts: DataFrame) -> DataFrame:
    """All-time births per name."""
    return facts.groupBy("name").agg(F.sum("count").alias("overall_count"))


def latest_count(facts: DataFrame, latest: int | None) -> DataFrame:
    """Births per name in year ``latest``; 0 for names absent that year."""
    in_latest = F.when(F.col("year") == F.lit(latest), F.col("count"))
    return facts.groupBy("name").agg(F.coalesce(F.sum(in_latest), F.lit(0)).cast("bigint").alias("latest_count"))


def percent_male(facts: DataFrame) -> DataFrame:
    """Male share of all-time births in percent; null without male facts."""
    male = F.sum(F.when(F.col("gender") == "M", F.col("count")))
    return facts.groupBy("name").agg(share_percent(male, F.sum("count")).alias("percent_male"))


def percent_female(facts: DataFrame) -> DataFrame:
    """100 minus the truncated male share, so the two shares total 100."""
    return percent_male(facts).select(
        "name",
        (F.lit(100) - F.coalesce(F.col("percent_male"), F.lit(0.0)).cast("bigint")).alias("percent_female"),
    )


def top_values(facts: DataFrame, column: str, alias: str) -> DataFrame:
    """Most frequent value of ``column`` per name by fact rows, ties kept.

    Rows are first counted per (name, value) with a partial aggregate; the
    per-name step then sees at most one entry per distinct value.
    """
    counts = facts.groupBy("name", column).agg(F.count(F.lit(1)).alias("rows"))
    return counts.groupBy("name").agg(
        modal_values(F.collect_list(F.struct(F.col("rows"), F.col(column).alias("value")))).alias(alias)
    )


def top_gender(facts: DataFrame) -> DataFrame:
    """Most frequent gender per name by fact rows; a tie reads ``F M``."""
    return top_values(facts, "gender", "top_gender")


def top_state(facts: DataFrame) -> DataFrame:
    """Most frequent state per name by fact rows, ties joined by spaces."""
    return top_values(facts, "state", "top_state")


def first_year(facts: DataFrame) -> DataFrame:
    """Earliest year with a fact, per name."""
    return facts.groupBy("name").agg(F.min("year").alias("first_year"))


def final_year(facts: DataFrame) -> DataFrame:
    """Latest year with a fact, per name."""
    return facts.groupBy("name").agg(F.max("year").alias("final_year"))


def average_year(facts: DataFrame) -> DataFrame:
    """Mean year over each name's fact rows (rows, not births)."""
    return facts.groupBy("name").agg(F.avg("year").alias("average_year"))


def average_age(facts: DataFrame, as_of_year: int) -> DataFrame:
    """``as_of_year`` minus the untruncated mean fact year."""
    return facts.groupBy("name").agg((F.lit(float(as_of_year)) - F.avg("year")).alias("average_age"))


def median_age(facts: DataFrame, as_of_year: int) -> DataFrame:
    """``as_of_year`` minus the exact median fact year (rows, not births).

    Rows are counted per (name, year) first; the exact percentile then takes
    those counts as frequencies, so its buffer holds one entry per year.
    """
    per_year = facts.groupBy("name", "year").agg(F.count(F.lit(1)).alias("rows"))
    return per_year.groupBy("name").agg(
        (F.lit(float(as_of_year)) - F.percentile("year", 0.5, F.col("rows"))).alias("median_age")
    )


def approx_median_age(facts: DataFrame, as_of_year: int, accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate median age per name (mergeable quantile sketch).

    ``accuracy`` bounds the rank error of the chosen year by ``n / accuracy``
    rows; the default keeps it far inside 1% of the rows.
    """
    return facts.groupBy("name").agg(
        (F.lit(float(as_of_year)) - F.percentile_approx("year", 0.5, accuracy).cast("double")).alias(
            "approx_median_age"
        )
    )


def approx_distinct_names(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct names (one row)."""
    return facts.agg(F.approx_count_distinct("name", rsd).cast("double").alias("estimated_names"))


def peak_year(facts: DataFrame) -> DataFrame:
    """Year with the most births per name; the earliest such year on a tie."""
    yearly = yearly_count(facts)
    best = F.min_by("year", F.struct(-F.col("count"), F.col("year")))
    return yearly.groupBy("name").agg(best.alias("peak_year"))


def peak_generation(facts: DataFrame) -> DataFrame:
    """Generation label containing each name's peak year (null outside)."""
    return peak_year(facts).select("name", generation(F.col("peak_year")).alias("peak_generation"))


def text_length(facts: DataFrame) -> DataFrame:
    """Number of characters (code points) of each distinct name."""
    return distinct_names(facts).select("name", F.char_length("name").cast("bigint").alias("text_length"))


def yearly_gender_births(facts: DataFrame) -> DataFrame:
    """Births per (year, gender, name), summed over regions.

    Few facts of a file share a group, so combining them before the shuffle
    saves little and takes memory for nearly every fact that a task reads.  The
    facts are dealt out by group first; a task then holds its own groups only.
    """
    group = ["year", "gender", "name"]
    dealt = facts.select(*group, "count").repartition(shuffle_partitions(facts.sparkSession), *group)
    return dealt.groupBy(*group).agg(F.sum("count").alias("births"))


def state_profile(facts: DataFrame) -> DataFrame:
    """Per (name, state): births, share of the name's births, first and peak year.

    ``share`` is the state's percentage of the name's births (null when the
    name has no births at all); ``peak_year`` is the state's year with the
    most births of the name, the earliest such year on a tie.  Every step is
    a partial aggregate, so a name or state holding most rows is combined on
    the mappers first; the share's window groups one name's states only.
    """
    yearly = facts.groupBy("name", "state", "year").agg(F.sum("count").alias("births"))
    per_state = yearly.groupBy("name", "state").agg(
        F.sum("births").alias("births"),
        F.min("year").alias("first_year"),
        F.min_by("year", F.struct(-F.col("births"), F.col("year"))).alias("peak_year"),
    )
    name_births = F.sum("births").over(Window.partitionBy("name"))
    return per_state.select(
        "name",
        "state",
        "births",
        share_percent(F.col("births").cast("double"), F.when(name_births != 0, name_births.cast("double"))).alias(
            "share"
        ),
        "first_year",
        "peak_year",
    )
