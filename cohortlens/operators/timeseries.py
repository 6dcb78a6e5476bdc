"""Yearly series per name on the common year axis.

The year axis is the set of years seen anywhere in the facts, not a calendar
range; ``L`` is its greatest year.  Look-back windows go by axis *members*
(rows), not by calendar arithmetic: a missing year shortens the series.

The axis is tiny (one entry per calendar year) and is passed as a Python
list, so every year test below is a literal that Catalyst folds and pushes
down.  Per-name work is a single hash aggregation with conditional sums, so
no name's rows are ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import CHANGE_LOOKBACK, ROLLING_WINDOW, TREND_LOOKBACK
from cohortlens.functions.columns import growth_percent
from cohortlens.operators.aggregates import yearly_count


def births_in(year: int) -> Column:
    """Aggregate: births of the group in ``year``, 0 when it has none."""
    return F.coalesce(F.sum(F.when(F.col("year") == F.lit(year), F.col("count"))), F.lit(0)).cast("bigint")


def trailing_years(axis: list[int], lookback: int) -> list[int]:
    """Axis members from ``L - lookback`` up to ``L``, ascending."""
    if not axis:
        return []
    latest = axis[-1]
    return [y for y in axis if y >= latest - lookback]


def dense_yearly(facts: DataFrame, axis: list[int]) -> DataFrame:
    """Births per name for every axis year, 0 where the name has none.

    Yearly totals are gathered per name as a year->births map (at most one
    entry per axis year), then expanded over the axis.
    """
    per_name = yearly_count(facts).groupBy("name").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "count"))).alias("by_year")
    )
    axis_col = F.array(*[F.lit(y) for y in axis]) if axis else F.array().cast("array<int>")
    points = F.transform(
        axis_col,
        lambda y: F.struct(
            y.alias("year"),
            F.coalesce(F.try_element_at(F.col("by_year"), y), F.lit(0)).cast("bigint").alias("count"),
        ),
    )
    # inline_outer: the axis is never empty here, and unlike inline it adds no
    # inferred filter that would evaluate the expansion twice.
    return per_name.select("name", F.inline_outer(points))


def has_years(axis: list[int], years: list[int]) -> bool:
    present = set(axis)
    return all(y in present for y in years)


def _empty_like(facts: DataFrame, schema: str) -> DataFrame:
    return facts.sparkSession.createDataFrame([], schema)


def latest_change(facts: DataFrame, axis: list[int]) -> DataFrame:
    """``yearly(L) - yearly(L-1)`` for every name; empty if ``L-1`` is off the axis."""
    if not axis or not has_years(axis, [axis[-1] - CHANGE_LOOKBACK]):
        return _empty_like(facts, "name string, latest_change bigint")
    latest = axis[-1]
    sums = facts.groupBy("name").agg(births_in(latest).alias("now"), births_in(latest - 1).alias("before"))
    return sums.select("name", (F.col("now") - F.col("before")).alias("latest_change"))


def latest_percent_change(facts: DataFrame, axis: list[int]) -> DataFrame:
    """``(yearly(L) / yearly(L-1) - 1) * 100`` for names with a non-zero base."""
    if not axis or not has_years(axis, [axis[-1] - CHANGE_LOOKBACK]):
        return _empty_like(facts, "name string, latest_percent_change double")
    latest = axis[-1]
    # Names without births in the base year have no row, so older years are not read.
    recent = facts.where(F.col("year") >= latest - 1)
    sums = recent.groupBy("name").agg(births_in(latest).alias("now"), births_in(latest - 1).alias("before"))
    change = growth_percent(F.col("now"), F.col("before"))
    return sums.select("name", change.alias("latest_percent_change")).where(F.col("latest_percent_change").isNotNull())


def rolling_mean(facts: DataFrame, axis: list[int], window: int = ROLLING_WINDOW) -> DataFrame:
    """Trailing ``window``-member mean of yearly births over the last four axis years.

    One row per name and axis year ``>= L-3``; null until the window is full.
    """
    years = trailing_years(axis, TREND_LOOKBACK)
    if not years:
        return _empty_like(facts, "name string, year int, rolling_mean double")
    sums = facts.groupBy("name").agg(*[births_in(y).alias(f"y{i}") for i, y in enumerate(years)])
    points = []
    for i, y in enumerate(years):
        if i + 1 >= window:
            total = sum((F.col(f"y{k}") for k in range(i + 1 - window, i + 1)), F.lit(0))
            mean = total.cast("double") / F.lit(float(window))
        else:
            mean = F.lit(None).cast("double")
        points.append(F.struct(F.lit(y).alias("year"), mean.alias("rolling_mean")))
    return sums.select("name", F.inline_outer(F.array(*points)))


def trend_sums(axis: list[int]) -> list[int] | None:
    """The four axis years ``L-3..L`` when all are present, else None."""
    if not axis:
        return None
    latest = axis[-1]
    years = [latest - k for k in range(TREND_LOOKBACK, -1, -1)]
    return years if has_years(axis, years) else None


def trend_expr(y3: Column, y2: Column, y1: Column, y0: Column) -> Column:
    """Recent trend from births in ``L-3, L-2, L-1, L`` (oldest first).

    The two trailing three-year means are taken in doubles and compared as
    ``(a / b - 1) * 100``; null when the older mean is 0.
    """
    newer = (y2 + y1 + y0).cast("double") / F.lit(3.0)
    older = (y3 + y2 + y1).cast("double") / F.lit(3.0)
    return growth_percent(newer, older)


def recent_trend(facts: DataFrame, axis: list[int]) -> DataFrame:
    """Percent change between the last two trailing three-year means per name."""
    years = trend_sums(axis)
    if years is None:
        return _empty_like(facts, "name string, recent_trend double")
    recent = facts.where(F.col("year") >= years[0])
    sums = recent.groupBy("name").agg(*[births_in(y).alias(f"y{i}") for i, y in enumerate(years)])
    trend = trend_expr(F.col("y0"), F.col("y1"), F.col("y2"), F.col("y3"))
    return sums.select("name", trend.alias("recent_trend")).where(F.col("recent_trend").isNotNull())
