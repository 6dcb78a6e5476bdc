"""Runnable jobs: one function per published query.

Every job takes the session and the folder holding the staged tables
(``name_counts``, ``state_archives``, ``state_text_lines``), plus keyword
parameters with the library defaults, and returns a DataFrame.  Jobs that
publish tables also take ``out_dir``; without it they write below the
session's warehouse folder, in a sub-folder keyed by the source folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.config import (
    DEFAULT_AS_OF_YEAR,
    FACT_COLUMNS,
    FACT_SCHEMA,
    LEADERBOARD_SIZE,
    SHORTLIST_SIZE,
    SIMILAR_KEPT,
    SIMILARITY_CUTOFF,
)
from cohortlens.operators import aggregates as agg
from cohortlens.operators import histories
from cohortlens.operators import timeseries as ts
from cohortlens.operators.families import head_matches, spelling_families as families
from cohortlens.operators.ranking import dense_rank_desc, dense_rank_within, leaderboard as top_rows
from cohortlens.operators.similarity import (
    closest_names,
    popular_matches as popular,
    similar_names_text,
    similarity_join as pairs,
)
from cohortlens.operators.shapes import popularity_shapes as shapes
from cohortlens.operators.suspicion import count_suspicion
from cohortlens.plans import export
from cohortlens.plans.profile import RANK_VALUES, build_profile, profile_of, rank_values, ranks_long
from cohortlens.session import materialize
from cohortlens.sinks.publish import current_version, read_version, replace_table
from cohortlens.sources import archives as arc
from cohortlens.sources.facts import load_facts
from cohortlens.sources import registries
from cohortlens.sources.lines import is_data_file, parse_lines, rejected_lines, valid_lines
from cohortlens.sources.tables import read_archives, read_registry_archives, read_text_lines, table_fingerprint


def default_root(spark: SparkSession, source_dir: str) -> str:
    """Output folder for a source: ``<warehouse>/cohortlens/<name>-<hash>``."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    tail = source_dir.rstrip("/").rsplit("/", 1)[-1] or "root"
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:8]
    return f"{warehouse}/cohortlens/{tail}-{digest}"


def _root(spark: SparkSession, source_dir: str, out_dir: str | None, *parts: str) -> str:
    base = (out_dir or default_root(spark, source_dir)).rstrip("/")
    return "/".join([base, *parts])


# --- per-name aggregates --------------------------------------------------


def distinct_names(spark, source_dir):
    """Every distinct first name among valid facts."""
    return agg.distinct_names(load_facts(spark, source_dir))


def year_anchors(spark, source_dir):
    """Latest data year and the look-back years of the change and trend metrics."""
    return agg.year_anchors(load_facts(spark, source_dir))


def yearly_count(spark, source_dir):
    """Births per name and year over all states and genders."""
    return agg.yearly_count(load_facts(spark, source_dir))


def overall_count(spark, source_dir):
    """All-time births per name."""
    return agg.overall_count(load_facts(spark, source_dir))


def latest_count(spark, source_dir):
    """Births per name in the latest data year (0 when absent)."""
    facts = load_facts(spark, source_dir)
    return agg.latest_count(facts, agg.latest_year(facts))


def percent_male(spark, source_dir):
    """Male share of all-time births, in percent."""
    return agg.percent_male(load_facts(spark, source_dir))


def percent_female(spark, source_dir):
    """Complement of the truncated male share."""
    return agg.percent_female(load_facts(spark, source_dir))


def top_gender(spark, source_dir):
    """Modal gender per name by fact rows, ties kept."""
    return agg.top_gender(load_facts(spark, source_dir))


def top_state(spark, source_dir):
    """Modal state per name by fact rows, ties kept."""
    return agg.top_state(load_facts(spark, source_dir))


def first_year(spark, source_dir):
    """Earliest fact year per name."""
    return agg.first_year(load_facts(spark, source_dir))


def final_year(spark, source_dir):
    """Latest fact year per name."""
    return agg.final_year(load_facts(spark, source_dir))


def average_year(spark, source_dir):
    """Row-weighted mean year per name."""
    return agg.average_year(load_facts(spark, source_dir))


def average_age(spark, source_dir, as_of_year: int = DEFAULT_AS_OF_YEAR):
    """Reference year minus the untruncated mean fact year."""
    return agg.average_age(load_facts(spark, source_dir), as_of_year)


def median_age(spark, source_dir, as_of_year: int = DEFAULT_AS_OF_YEAR):
    """Reference year minus the exact median fact year."""
    return agg.median_age(load_facts(spark, source_dir), as_of_year)


def approx_median_age(spark, source_dir, as_of_year: int = DEFAULT_AS_OF_YEAR):
    """One-pass approximate median age per name."""
    return agg.approx_median_age(load_facts(spark, source_dir), as_of_year)


def approx_distinct_names(spark, source_dir):
    """Cheap estimate of the number of distinct names."""
    return agg.approx_distinct_names(load_facts(spark, source_dir))


def peak_year(spark, source_dir):
    """Year of most births per name, earliest on a tie."""
    return agg.peak_year(load_facts(spark, source_dir))


def peak_generation(spark, source_dir):
    """Generation containing each name's peak year."""
    return agg.peak_generation(load_facts(spark, source_dir))


def text_length(spark, source_dir):
    """Characters per distinct name."""
    return agg.text_length(load_facts(spark, source_dir))


def state_profile(spark, source_dir):
    """Per name and state: births, share of the name's births, first and peak year."""
    return agg.state_profile(load_facts(spark, source_dir))


# --- yearly series ----------------------------------------------------------


def dense_yearly(spark, source_dir):
    """Every name's births on the common year axis, 0-filled."""
    facts = load_facts(spark, source_dir)
    return ts.dense_yearly(facts, agg.axis_years(facts))


def latest_change(spark, source_dir):
    """Births in the latest year minus the previous year."""
    facts = load_facts(spark, source_dir)
    return ts.latest_change(facts, agg.axis_years(facts))


def latest_percent_change(spark, source_dir):
    """Percent change of births from the previous year to the latest."""
    facts = load_facts(spark, source_dir)
    return ts.latest_percent_change(facts, agg.axis_years(facts))


def rolling_mean(spark, source_dir):
    """Trailing three-year mean over the last four axis years."""
    facts = load_facts(spark, source_dir)
    return ts.rolling_mean(facts, agg.axis_years(facts))


def recent_trend(spark, source_dir):
    """Percent change between the last two trailing three-year means."""
    facts = load_facts(spark, source_dir)
    return ts.recent_trend(facts, agg.axis_years(facts))


def gender_turns(spark, source_dir):
    """Names that passed from boys to girls or the reverse, and the year in which they did."""
    facts = load_facts(spark, source_dir).where(F.col("gender").isin("M", "F"))
    sides = {g: F.sum(F.when(F.col("gender") == x, F.col("count")).otherwise(0)).alias(g) for x, g in (("M", "male"), ("F", "female"))}
    return histories.gender_turns(facts.groupBy("name", "year").agg(*sides.values()))


def similar_histories(spark, source_dir, size: int = SHORTLIST_SIZE):
    """For each name, the names whose births rose and fell most alike."""
    facts = load_facts(spark, source_dir)
    yearly = agg.yearly_count(facts).withColumnRenamed("count", "births")
    return histories.similar_histories(yearly, agg.axis_years(facts), size)


def popularity_shapes(spark, source_dir, k: int = 8):
    """Names sorted into ``k`` typical courses of popularity, such as short fads and lasting classics."""
    facts = load_facts(spark, source_dir)
    yearly = agg.yearly_count(facts).withColumnRenamed("count", "births")
    return shapes(yearly, agg.axis_years(facts), k)


def births_forecast(spark, source_dir):
    """Births expected for the year after the latest, with a backtest on the latest."""
    facts = load_facts(spark, source_dir)
    latest = agg.latest_year(facts)
    if latest is None:
        return spark.createDataFrame([], "name string, forecast double, backtest double, actual bigint")
    return histories.births_forecast(agg.yearly_count(facts).withColumnRenamed("count", "births"), latest)


# --- rankings ---------------------------------------------------------------


def _gender_rank(facts: DataFrame, gender: str, column: str, year: int | None = None) -> DataFrame:
    cond = F.col("gender") == F.lit(gender)
    if year is not None:
        cond = cond & (F.col("year") == F.lit(year))
    totals = facts.where(cond).groupBy("name").agg(F.sum("count").alias("total"))
    return dense_rank_desc(totals, "total", column).select("name", column)


def overall_male_rank(spark, source_dir):
    """Dense rank of all-time male births."""
    return _gender_rank(load_facts(spark, source_dir), "M", "overall_male_rank")


def overall_female_rank(spark, source_dir):
    """Dense rank of all-time female births."""
    return _gender_rank(load_facts(spark, source_dir), "F", "overall_female_rank")


def yearly_gender_rank(spark, source_dir):
    """Dense rank of names by births within each year and gender (1 = most births)."""
    births = agg.yearly_gender_births(load_facts(spark, source_dir))
    return dense_rank_within(births, ["year", "gender"], "births", "rank").select(
        "year", "gender", "name", "births", "rank"
    )


def _latest_gender_rank(spark, source_dir, gender: str, column: str) -> DataFrame:
    facts = load_facts(spark, source_dir)
    latest = agg.latest_year(facts)
    if latest is None:
        return spark.createDataFrame([], f"name string, {column} bigint")
    return _gender_rank(facts, gender, column, latest)


def latest_male_rank(spark, source_dir):
    """Dense rank of male births in the latest year."""
    return _latest_gender_rank(spark, source_dir, "M", "latest_male_rank")


def latest_female_rank(spark, source_dir):
    """Dense rank of female births in the latest year."""
    return _latest_gender_rank(spark, source_dir, "F", "latest_female_rank")


def trending_eligible(spark, source_dir, g: str = "F", as_of_year: int = DEFAULT_AS_OF_YEAR):
    """Names that may trend for gender ``g``, with their recent trend."""
    column = "trend_male" if g == "M" else "trend_female" if g == "F" else None
    if column is None:
        raise ValueError("g must be 'M' or 'F'")
    values = rank_values(load_facts(spark, source_dir), as_of_year)
    return values.where(F.col(column).isNotNull()).select("name", F.col(column).alias("recent_trend"))


def _trending_rank(spark, source_dir, g: str, column: str) -> DataFrame:
    eligible = trending_eligible(spark, source_dir, g)
    return dense_rank_desc(eligible, "recent_trend", column).select("name", column)


def trending_male_rank(spark, source_dir):
    """Dense rank of eligible male names by recent trend."""
    return _trending_rank(spark, source_dir, "M", "trending_male_rank")


def trending_female_rank(spark, source_dir):
    """Dense rank of eligible female names by recent trend."""
    return _trending_rank(spark, source_dir, "F", "trending_female_rank")


_BOARD_JOBS = {
    "overall_male_rank": overall_male_rank,
    "overall_female_rank": overall_female_rank,
    "latest_male_rank": latest_male_rank,
    "latest_female_rank": latest_female_rank,
    "trending_male_rank": trending_male_rank,
    "trending_female_rank": trending_female_rank,
}


def leaderboard(spark, source_dir, board: str = "latest_female_rank", n: int = LEADERBOARD_SIZE):
    """First ``n`` rows of one ranking, best first, without backfill."""
    if board not in _BOARD_JOBS:
        raise ValueError(f"unknown board {board!r}")
    return top_rows(_BOARD_JOBS[board](spark, source_dir), board, n)


# --- similarity -------------------------------------------------------------


def similarity_join(spark, source_dir, cutoff: float = SIMILARITY_CUTOFF):
    """Ordered pairs of distinct names with similarity >= cutoff."""
    return pairs(agg.distinct_names(load_facts(spark, source_dir)), cutoff)


def closest_matches(spark, source_dir, size: int = SHORTLIST_SIZE):
    """Each name's best-scoring other names at the default cutoff."""
    return closest_names(agg.distinct_names(load_facts(spark, source_dir)), size)


def popular_matches(spark, source_dir, kept: int = SIMILAR_KEPT):
    """The most popular of each name's closest matches."""
    facts = load_facts(spark, source_dir)
    return popular(closest_names(agg.distinct_names(facts)), agg.overall_count(facts), kept)


def similar_names(spark, source_dir):
    """Each name's popular similar names as an English list."""
    facts = load_facts(spark, source_dir)
    names = agg.distinct_names(facts)
    chosen = popular(closest_names(names), agg.overall_count(facts))
    return similar_names_text(names, chosen)


def spelling_families(spark, source_dir, cutoff: float = SIMILARITY_CUTOFF):
    """Names gathered under their most popular look-alike, and these families ranked by births."""
    totals = materialize(agg.overall_count(load_facts(spark, source_dir)))
    return families(totals, head_matches(totals, cutoff))


# --- profile and publishing -------------------------------------------------


def name_stats(spark, source_dir, as_of_year: int = DEFAULT_AS_OF_YEAR):
    """The per-name profile (24 statistics, ranks backfilled, integers)."""
    return build_profile(load_facts(spark, source_dir), as_of_year).table


def stats_snapshot(spark, source_dir, as_of_year: int = DEFAULT_AS_OF_YEAR, out_dir: str | None = None):
    """Store the profile as the snapshot table and return the stored rows."""
    profile = build_profile(load_facts(spark, source_dir), as_of_year).table
    return export.publish_snapshot(profile, _root(spark, source_dir, out_dir))


def export_stats(spark, source_dir, as_of_year: int = DEFAULT_AS_OF_YEAR, out_dir: str | None = None):
    """Replace table ``stats`` (profile plus ``favorite``) and return it."""
    profile = build_profile(load_facts(spark, source_dir), as_of_year).table
    return export.publish_stats(profile, _root(spark, source_dir, out_dir))


def name_directory(spark, source_dir, out_dir: str | None = None):
    """Replace table ``names`` with every profiled name."""
    names = agg.distinct_names(load_facts(spark, source_dir))
    return export.publish_names(names, _root(spark, source_dir, out_dir))


def publish_leaderboards(
    spark, source_dir, as_of_year: int = DEFAULT_AS_OF_YEAR, n: int = LEADERBOARD_SIZE, out_dir: str | None = None
):
    """Write the six leaderboards as one table partitioned by board."""
    values = rank_values(load_facts(spark, source_dir), as_of_year)
    return export.publish_boards(ranks_long(values), _root(spark, source_dir, out_dir), n)


def shard_by_initial(spark, source_dir, out_dir: str | None = None):
    """Write facts partitioned by initial; return the stored shards."""
    source = table_fingerprint(spark, source_dir, "name_counts")
    return export.publish_shards(load_facts(spark, source_dir), _root(spark, source_dir, out_dir), source)


def initial_shard_lookup(spark, source_dir, c: str = "m", out_dir: str | None = None):
    """Facts of all names whose lower-cased initial is ``c``, read from the shards.

    Nothing is written while the shard is as new as ``name_counts``.
    """
    source = table_fingerprint(spark, source_dir, "name_counts")
    return export.lookup_shard(load_facts(spark, source_dir), _root(spark, source_dir, out_dir), c, source)


def name_lookup(
    spark, source_dir, name: str | None = None, as_of_year: int = DEFAULT_AS_OF_YEAR, out_dir: str | None = None
):
    """All facts of one exact name, each with the name's profile.

    The facts are read from the shard of the name's initial.  Without ``name``
    the name with the most births is shown.
    """
    if name is None:
        top = overall_count(spark, source_dir).orderBy(F.desc("overall_count"), "name").first()
        name = top["name"] if top else ""
    shard = initial_shard_lookup(spark, source_dir, name[:1].lower(), out_dir)
    only = spark.createDataFrame([(name,)], "name string")
    profile = profile_of(load_facts(spark, source_dir), only, as_of_year)
    facts = shard.where(F.col("name") == name)
    return facts.join(F.broadcast(profile), "name").select(*FACT_COLUMNS, *[c for c in profile.columns if c != "name"])


def export_all(spark, source_dir, as_of_year: int = DEFAULT_AS_OF_YEAR, out_dir: str | None = None):
    """Full refresh from ``name_counts``; reports rows written per table."""
    result = export.export_profile(
        load_facts(spark, source_dir),
        _root(spark, source_dir, out_dir),
        as_of_year,
        source=table_fingerprint(spark, source_dir, "name_counts"),
    )
    return result.report()


def fact_snapshot(spark, source_dir, refresh: bool = False, out_dir: str | None = None):
    """Store valid facts once (ordered by year) and reuse the stored copy."""
    root = _root(spark, source_dir, out_dir)
    existing = None if refresh else current_version(spark, root, "fact_snapshot")
    if existing is not None:
        return read_version(spark, existing, FACT_SCHEMA)
    facts = load_facts(spark, source_dir).orderBy("year", "state", "gender", "name", "count")
    return replace_table(facts, root, "fact_snapshot", schema=FACT_SCHEMA)


# --- raw sources ------------------------------------------------------------


def zip_ingest(spark, source_dir):
    """Raw lines of every data member of every staged archive."""
    return arc.expand_archives(read_archives(spark, source_dir))


def _text_data_lines(spark, source_dir) -> DataFrame:
    lines = read_text_lines(spark, source_dir)
    return parse_lines(lines.where(is_data_file(F.col("path"))), "line")


def text_rejects(parsed: DataFrame) -> DataFrame:
    """Invalid non-empty text lines in quarantine layout."""
    return rejected_lines(parsed).select(
        F.lit("text").alias("origin"),
        F.col("line_id").alias("ref_id"),
        F.col("path").alias("file"),
        "line_no",
        "line",
        "reason",
    )


TEXT_FACT_COLUMNS = ["line_id", "path", "line_no", *FACT_COLUMNS]


def ingest_text_lines(spark, source_dir, out_dir: str | None = None):
    """Parse staged text lines into facts; publish facts and quarantine."""
    root = _root(spark, source_dir, out_dir, "text_lines")
    parsed = materialize(_text_data_lines(spark, source_dir))
    replace_table(text_rejects(parsed), root, "quarantine")
    return replace_table(valid_lines(parsed).select(*TEXT_FACT_COLUMNS), root, "facts")


ARCHIVE_FACT_COLUMNS = ["archive_id", "member", "line_no", *FACT_COLUMNS]


def ingest_archives(spark, source_dir, out_dir: str | None = None):
    """Parse every archive's data members into tagged facts; publish with quarantine."""
    root = _root(spark, source_dir, out_dir, "archives")
    parsed = materialize(arc.parse_archive_lines(arc.expand_archives(read_archives(spark, source_dir))))
    replace_table(arc.archive_rejects(parsed), root, "quarantine")
    return replace_table(arc.archive_facts(parsed), root, "facts")


def fact_quarantine(spark, source_dir):
    """Every invalid non-empty data line from both raw sources."""
    archive_parsed = arc.parse_archive_lines(arc.expand_archives(read_archives(spark, source_dir)))
    return arc.archive_rejects(archive_parsed).unionByName(text_rejects(_text_data_lines(spark, source_dir)))


GROUP = ["state", "gender", "year", "name"]


def _release_births(archives: DataFrame, releases: DataFrame) -> DataFrame:
    """``(archive_id, *GROUP, births)`` of the archives in ``releases``; repeated lines add up."""
    picked = archives.join(releases.select("archive_id"), "archive_id", "left_semi")
    lines = valid_lines(parse_lines(arc.expand_archives(picked), "line"))
    return lines.groupBy("archive_id", *GROUP).agg(F.sum("count").alias("births"))


def suspicious_counts(spark, source_dir):
    """Every count of each feed's newest release, with how likely it is an error."""
    archives = read_archives(spark, source_dir)
    releases = archives.groupBy("source_id", "published_at").agg(F.min("archive_id").alias("archive_id"))
    age = F.row_number().over(Window.partitionBy("source_id").orderBy(F.desc("published_at")))
    releases = materialize(releases.withColumn("age", age).where("age <= 2"))
    sides = [F.max(F.when(F.col("age") == a, F.col("births"))).alias(c) for a, c in ((1, "count"), (2, "old_count"))]
    births = _release_births(archives, releases).join(releases, "archive_id").groupBy("source_id", *GROUP).agg(*sides)
    return count_suspicion(materialize(births.where("count is not null"))).drop("old_count")


def release_changes(spark, source_dir):
    """Births that each release of a feed added, removed or revised against the one before.

    Every group's births count as new in their own release and as old in the
    feed's next one, so one aggregation compares all releases.
    """
    archives = read_archives(spark, source_dir)
    releases = archives.groupBy("source_id", "published_at").agg(F.min("archive_id").alias("archive_id"))
    in_feed = Window.partitionBy("source_id").orderBy("published_at")
    releases = materialize(
        releases.withColumn("next_at", F.lead("published_at").over(in_feed)).withColumn("place", F.row_number().over(in_feed))
    )
    births = _release_births(archives, releases)
    none = F.lit(None).cast("bigint")
    own = F.struct(F.col("published_at"), none.alias("old_count"), F.col("births").alias("new_count"))
    later = F.struct(F.col("next_at").alias("published_at"), F.col("births").alias("old_count"), none.alias("new_count"))
    sides = F.array_compact(F.array(F.when(F.col("place") > 1, own), F.when(F.col("next_at").isNotNull(), later)))
    compared = (
        births.join(releases, "archive_id")
        .select("source_id", *GROUP, F.explode(sides).alias("side"))
        .groupBy("source_id", "side.published_at", *GROUP)
        .agg(F.max("side.old_count").alias("old_count"), F.max("side.new_count").alias("new_count"))
    )
    change = F.coalesce("new_count", F.lit(0)) - F.coalesce("old_count", F.lit(0))
    return compared.where(~F.col("old_count").eqNullSafe(F.col("new_count"))).withColumn("change", change.cast("bigint"))


RELEASE_COLUMNS = ["source_id", "published_at", *FACT_COLUMNS]


def release_facts(archives: DataFrame, root: str) -> DataFrame:
    """Facts of each feed's newest release, published atomically under ``root``."""
    parsed = materialize(parse_lines(arc.release_lines(archives), "line"))
    replace_table(arc.archive_rejects(parsed), root, "quarantine")
    return replace_table(valid_lines(parsed).select(*RELEASE_COLUMNS), root, "facts")


def newest_release_facts(spark, source_dir, out_dir: str | None = None):
    """One fact table where each feed's newest release replaces the older ones."""
    return release_facts(read_archives(spark, source_dir), _root(spark, source_dir, out_dir, "releases"))


def merged_registry_facts(spark, source_dir, out_dir: str | None = None):
    """One fact table of overlapping registries, in which births that several report count once.

    Malformed lines go to a quarantine beside it, and the table is replaced as a whole.
    """
    root = _root(spark, source_dir, out_dir, "registries")
    facts = release_facts(read_registry_archives(spark, source_dir), root)
    return replace_table(registries.merged_births(registries.registry_births(facts)), root, "merged")


def feed_coverage(spark, source_dir):
    """Names and births that only one registry delivers, to see what is lost if it stops."""
    lines = arc.release_lines(read_registry_archives(spark, source_dir))
    facts = valid_lines(parse_lines(lines, "line"))
    return registries.exclusive_births(materialize(registries.registry_births(facts)))


def refresh_from_archives(spark, source_dir, as_of_year: int = DEFAULT_AS_OF_YEAR, out_dir: str | None = None):
    """Archives to published stats: newest releases, profile, every table."""
    archives = read_archives(spark, source_dir)
    facts = release_facts(archives, _root(spark, source_dir, out_dir, "releases")).select(*FACT_COLUMNS)
    result = export.export_profile(facts, _root(spark, source_dir, out_dir, "from_archives"), as_of_year)
    return result.stats


def refresh_from_text_lines(spark, source_dir, as_of_year: int = DEFAULT_AS_OF_YEAR, out_dir: str | None = None):
    """Text lines to published stats: parse, profile, every table."""
    facts = ingest_text_lines(spark, source_dir, out_dir).select(*FACT_COLUMNS)
    result = export.export_profile(facts, _root(spark, source_dir, out_dir, "from_text_lines"), as_of_year)
    return result.stats
