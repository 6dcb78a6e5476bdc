"""The per-name profile: 24 popularity statistics of every name.

Plan, designed so the fact table is scanned once and shuffled once:

1. **Cube.** One aggregation with grouping sets ``(name, year)``,
   ``(name, gender)`` and ``(name, state)`` reads the facts once; a partial
   aggregate combines rows on each mapper, so the only shuffle of fact-sized
   data carries already-combined rows.  Births, fact rows and male / female
   births are kept per group.  The cube is checkpointed.
2. **Axis.** The year axis (a few hundred values at most) is read from the
   cube and used as literals.
3. **Summary.** One ``groupBy("name")`` over the cube computes every
   per-name metric with conditional aggregates.  Each name's group holds at
   most one row per year, gender and state, however many facts it has.  The
   summary is checkpointed: ranks, similar names and the final table all
   read it.
4. **Ranks.** Six distributed dense ranks (see
   :mod:`cohortlens.operators.ranking`) share one quantile pass for their
   bucket bounds, and are stored in long form ``(board, name, rank)``.
5. **Similar names** from the filtered similarity self-join.
6. **Assembly.** Ranks are pivoted per name, unranked names get the worst
   rank + 1, missing numbers become 0, and numbers are truncated to longs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import (
    CHANGE_LOOKBACK,
    DEFAULT_AS_OF_YEAR,
    PROFILE_COLUMNS,
    PROFILE_TEXT_COLUMNS,
    RANK_BOARDS,
    SHORTLIST_SIZE,
    SIMILARITY_CUTOFF,
    TREND_LOOKBACK,
    TRENDING_FLOOR,
)
from cohortlens.functions.columns import generation, growth_percent, modal_values, share_percent, whole_number
from cohortlens.operators.aggregates import axis_years, latest_year
from cohortlens.operators.ranking import backfill, dense_rank_desc, rank_buckets, rank_maxima, value_bounds
from cohortlens.operators.similarity import closest_matches, closest_names, popular_matches, search_blocks, similar_names_text
from cohortlens.operators.timeseries import has_years, trend_expr, trend_sums
from cohortlens.session import materialize, shuffle_partitions
from cohortlens.sinks.publish import read_current, replace_table

# Value column of each ranking in the summary table.
RANK_VALUES = {
    "overall_male_rank": "male_total",
    "overall_female_rank": "female_total",
    "latest_male_rank": "latest_male_total",
    "latest_female_rank": "latest_female_total",
    "trending_male_rank": "trend_male",
    "trending_female_rank": "trend_female",
}


def name_cube(facts: DataFrame, states: bool = True) -> DataFrame:
    """Grouping-set aggregate of the facts at three grains, tagged by ``level``.

    ``level`` is ``year`` for ``(name, year)`` rows, ``gender`` for
    ``(name, gender)`` rows and ``state`` for ``(name, state)`` rows.
    """
    level = (
        F.when(F.grouping("year") == 0, F.lit("year"))
        .when(F.grouping("gender") == 0, F.lit("gender"))
        .otherwise(F.lit("state"))
    )
    grains = [["name", "year"], ["name", "gender"], *([["name", "state"]] if states else [])]
    return facts.groupingSets(grains, "name", "year", "gender", "state").agg(
        level.alias("level"),
        F.sum("count").alias("births"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("gender") == "M", F.col("count"))).alias("male"),
        F.sum(F.when(F.col("gender") == "F", F.col("count"))).alias("female"),
    )


def cube_axis(cube: DataFrame) -> list[int]:
    """Sorted year axis read from the cube's year rows."""
    years = cube.where(F.col("level") == "year").select("year").distinct().collect()
    return sorted(r["year"] for r in years)


def _on_year_rows(value: Column) -> Column:
    return F.when(F.col("level") == "year", value)


def _births_at(year: int | None) -> Column:
    if year is None:
        return F.lit(0).cast("bigint")
    hit = (F.col("level") == "year") & (F.col("year") == F.lit(year))
    return F.coalesce(F.sum(F.when(hit, F.col("births"))), F.lit(0)).cast("bigint")


def name_summary(cube: DataFrame, axis: list[int], as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Every per-name metric that needs no global ranking, from the cube."""
    latest = axis[-1] if axis else None
    change_ok = bool(axis) and has_years(axis, [latest - CHANGE_LOOKBACK])
    trend_years = trend_sums(axis)
    offsets = range(0, 4)
    sums = [_births_at(None if latest is None else latest - k).alias(f"y_l{k}") for k in offsets]
    in_latest = (F.col("level") == "year") & (F.col("year") == F.lit(latest))
    # A name has few rows here, so they are dealt out as they are: its unfinished
    # statistics would take more room than the rows.  Only years need their births.
    births = [_on_year_rows(F.col(c)).alias(c) for c in ("births", "male", "female")]
    dealt = cube.select("name", "level", "year", "gender", "state", "rows", *births)
    dealt = dealt.repartition(shuffle_partitions(cube.sparkSession), "name")
    per_name = dealt.groupBy("name").agg(
        F.sum(_on_year_rows(F.col("births"))).alias("overall_count"),
        F.sum(_on_year_rows(F.col("male"))).alias("male_total"),
        F.sum(_on_year_rows(F.col("female"))).alias("female_total"),
        F.min(_on_year_rows(F.col("year"))).alias("first_year"),
        F.max(_on_year_rows(F.col("year"))).alias("final_year"),
        F.sum(_on_year_rows(F.col("year").cast("bigint") * F.col("rows"))).alias("year_sum"),
        F.sum(_on_year_rows(F.col("rows"))).alias("row_count"),
        F.percentile(_on_year_rows(F.col("year")), 0.5, F.col("rows")).alias("median_year"),
        F.min_by(
            _on_year_rows(F.col("year")), _on_year_rows(F.struct(-F.col("births"), F.col("year")))
        ).alias("peak_year"),
        F.sum(F.when(in_latest, F.col("male"))).alias("latest_male_total"),
        F.sum(F.when(in_latest, F.col("female"))).alias("latest_female_total"),
        F.collect_list(
            F.when(F.col("level") == "gender", F.struct(F.col("rows"), F.col("gender").alias("value")))
        ).alias("gender_rows"),
        F.collect_list(
            F.when(F.col("level") == "state", F.struct(F.col("rows"), F.col("state").alias("value")))
        ).alias("state_rows"),
        *sums,
    )
    average_year = F.col("year_sum").cast("double") / F.col("row_count").cast("double")
    now, before = F.col("y_l0"), F.col("y_l1")
    trend = trend_expr(F.col("y_l3"), F.col("y_l2"), F.col("y_l1"), now) if trend_years else F.lit(None)
    as_of = F.lit(float(as_of_year))
    summary = per_name.select(
        "name",
        "overall_count",
        "male_total",
        "female_total",
        "latest_male_total",
        "latest_female_total",
        "first_year",
        "final_year",
        average_year.alias("average_year"),
        (as_of - average_year).alias("average_age"),
        (as_of - F.col("median_year")).alias("median_age"),
        "peak_year",
        generation(F.col("peak_year")).alias("peak_generation"),
        now.alias("latest_count"),
        ((now - before) if change_ok else F.lit(None).cast("bigint")).alias("latest_change"),
        (growth_percent(now, before) if change_ok else F.lit(None).cast("double")).alias("latest_percent_change"),
        trend.cast("double").alias("recent_trend"),
        share_percent(F.col("male_total"), F.col("overall_count")).alias("percent_male"),
        modal_values(F.col("gender_rows")).alias("top_gender"),
        modal_values(F.col("state_rows")).alias("top_state"),
        F.char_length("name").cast("bigint").alias("text_length"),
    )
    percent_female = F.lit(100) - F.coalesce(F.col("percent_male"), F.lit(0.0)).cast("bigint")
    return summary.withColumn("percent_female", percent_female.cast("bigint")).withColumns(
        {
            "trend_male": trending_value(F.lit("M")),
            "trend_female": trending_value(F.lit("F")),
        }
    )


def trending_value(gender: Column) -> Column:
    """The name's recent trend if it may trend for ``gender``, else null.

    A name trends for a gender when it has a trend, its modal gender text is
    exactly that gender (a tie ``F M`` never is), and its latest-year births
    exceed the trending floor.
    """
    eligible = (
        F.col("recent_trend").isNotNull()
        & (F.col("top_gender") == gender)
        & (F.col("latest_count") > F.lit(TRENDING_FLOOR))
    )
    return F.when(eligible, F.col("recent_trend"))


def summarize(facts: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR, states: bool = True) -> tuple[DataFrame, list[int]]:
    """Checkpointed per-name summary and the year axis; ``top_state`` is only known with ``states``."""
    return summarize_cube(materialize(name_cube(facts, states)), as_of_year)


def summarize_cube(cube: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> tuple[DataFrame, list[int]]:
    """Checkpointed per-name summary and the year axis of a stored cube."""
    axis = cube_axis(cube)
    return materialize(name_summary(cube, axis, as_of_year)), axis


def rank_values(facts: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Checkpointed ``(name, overall_count, *values)`` with the values of all six rankings.

    They need the years of a trend only.  All earlier years count as one, so
    few rows of each name are shuffled, however many years it has.
    """
    latest = latest_year(facts)
    if latest is not None:
        facts = facts.withColumn("year", F.greatest("year", F.lit(latest - TREND_LOOKBACK - 1)))
    summary, _ = summarize(facts, as_of_year, states=False)
    return summary.select("name", "overall_count", *RANK_VALUES.values())


CUBE_KEYS = ["name", "year", "gender", "state", "level"]
CUBE_MEASURES = ["births", "rows", "male", "female"]


def merge_cubes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Add two cubes group by group (every cube measure is a sum or a count).

    The cube of a union of fact tables equals the merge of their cubes, so a
    stream can keep the cube as its state and fold each batch into it.
    """
    both = left.select(*CUBE_KEYS, *CUBE_MEASURES).unionByName(right.select(*CUBE_KEYS, *CUBE_MEASURES))
    return both.groupBy(*CUBE_KEYS).agg(*[F.sum(m).alias(m) for m in CUBE_MEASURES])


def ranks_long(summary: DataFrame, boards: list[str] | None = None) -> DataFrame:
    """``(board, name, rank)`` for the six rankings, before any backfill."""
    boards = boards or RANK_BOARDS
    columns = [RANK_VALUES[b] for b in boards]
    bounds = value_bounds(summary, columns, rank_buckets(summary.sparkSession))
    parts = []
    for board, column in zip(boards, columns):
        ranked = dense_rank_desc(summary.select("name", column), column, "rank", bounds[column])
        parts.append(ranked.select(F.lit(board).alias("board"), "name", "rank"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stored_matches(names: DataFrame, root: str, cutoff: float = SIMILARITY_CUTOFF, size: int = SHORTLIST_SIZE) -> DataFrame:
    """The ``size`` closest matches of all ``names``, kept below ``root`` from one run to the next.

    Only new names, and names that may lack a match because one of their ``size``
    is gone, are compared with all others.  The stored table has one row without a
    candidate for every name it covers, so names and matches are replaced together.
    """
    table = f"matches_{cutoff:g}"
    columns = ["name", "candidate", "score"]
    held = read_current(names.sparkSession, root, table)
    names = materialize(names.select("name"))
    if held is None:
        found = closest_names(names, size, cutoff).select(columns)
    else:
        covered = held.where("candidate is null").select("name")
        new = materialize(names.join(covered, "name", "left_anti"))
        matches = held.where("candidate is not null").join(names, "name", "left_semi")
        still = matches.join(names.toDF("candidate"), "candidate", "left_semi").select(columns)
        here = still.groupBy("name").agg(F.count("*").alias("here"))
        full = matches.groupBy("name").agg(F.count("*").alias("n")).where(F.col("n") >= size)
        lacking = full.join(here, "name", "left").where("here is null or here < n").select("name")
        fresh = materialize(new.union(lacking))
        if fresh.isEmpty():
            return still
        others = materialize(names.join(fresh, "name", "left_anti"))
        older = still.join(others, "name", "left_semi").union(search_blocks(others, new, cutoff, size))
        found = closest_matches(older.union(closest_names(names, size, cutoff, fresh).select(columns)), size).select(columns)
    rows = names.select("name", F.lit(None).cast("string").alias("candidate"), F.lit(None).cast("double").alias("score"))
    return replace_table(rows.unionByName(found), root, table).where("candidate is not null")


def similar_names(
    summary: DataFrame, cutoff: float = SIMILARITY_CUTOFF, matches_root: str | None = None, only: DataFrame | None = None
) -> DataFrame:
    """``(name, similar_names)`` for every name of the summary.

    With ``matches_root`` the matches are kept there (see :func:`stored_matches`);
    with ``only`` (a table with ``name``) no other name gets its similar names.
    """
    names = summary.select("name")
    if matches_root and only is None:
        closest = closest_matches(stored_matches(names, matches_root, cutoff))
    else:
        closest = closest_names(names, cutoff=cutoff, wanted=only)
    popular = popular_matches(closest, summary.select("name", "overall_count"))
    return similar_names_text(names, popular)


@dataclass
class Profile:
    """Result of :func:`build_profile`."""

    table: DataFrame  # one row per name, PROFILE_COLUMNS
    ranks: DataFrame  # (board, name, rank) before backfill, checkpointed
    summary: DataFrame  # checkpointed per-name metrics


def assemble(summary: DataFrame, ranks: DataFrame, similar: DataFrame, maxima: dict[str, int]) -> DataFrame:
    """Join metrics, ranks and similar names; backfill, zero-fill, truncate."""
    wide = ranks.groupBy("name").pivot("board", RANK_BOARDS).agg(F.first("rank"))
    joined = summary.join(wide, "name", "left").join(similar, "name", "left")
    out = []
    for column in PROFILE_COLUMNS:
        if column in RANK_BOARDS:
            value = backfill(F.col(column), maxima.get(column))
        elif column == "similar_names":
            value = F.coalesce(F.col(column), F.lit(""))
        elif column in PROFILE_TEXT_COLUMNS:
            value = F.col(column)
        else:
            value = whole_number(F.coalesce(F.col(column), F.lit(0)))
        out.append(value.alias(column))
    return joined.select(*out)


def build_profile(
    facts: DataFrame,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
    cutoff: float = SIMILARITY_CUTOFF,
    matches_root: str | None = None,
) -> Profile:
    """Compute the per-name profile of ``facts`` (see module docstring).

    The rankings and the similar names both read only the summary, so they
    are submitted as two concurrent Spark jobs; the cluster runs their tasks
    side by side instead of one small stage after another.  ``matches_root``
    says where matches of names are kept (see :func:`similar_names`).
    """
    return profile_from_cube(materialize(name_cube(facts)), as_of_year, cutoff, matches_root)


def profile_from_cube(
    cube: DataFrame,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
    cutoff: float = SIMILARITY_CUTOFF,
    matches_root: str | None = None,
) -> Profile:
    """The profile from a stored cube (see :func:`name_cube`)."""
    summary, _ = summarize_cube(cube, as_of_year)
    with ThreadPoolExecutor(max_workers=2) as pool:
        ranks_job = pool.submit(lambda: materialize(ranks_long(summary)))
        similar_job = pool.submit(lambda: materialize(similar_names(summary, cutoff, matches_root)))
        ranks = ranks_job.result()
        similar = similar_job.result()
    maxima = rank_maxima(ranks)
    return Profile(assemble(summary, ranks, similar, maxima), ranks, summary)


def profile_of(
    facts: DataFrame, only: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR, cutoff: float = SIMILARITY_CUTOFF
) -> DataFrame:
    """The profile's rows of a few names, given as a table with ``name``.

    Other names are ranked and compared with these, but not summarized.
    """
    values = rank_values(facts, as_of_year)
    ranks = materialize(ranks_long(values))
    cube = name_cube(facts.join(F.broadcast(only), "name", "left_semi"))
    summary = materialize(name_summary(cube, axis_years(facts), as_of_year))
    similar = similar_names(values, cutoff, only=only).join(F.broadcast(only), "name", "left_semi")
    return assemble(summary, ranks.join(F.broadcast(only), "name", "left_semi"), similar, rank_maxima(ranks))
