"""Structured Streaming jobs over staged tables.

Each job reads a staged table as a stream, keeps its progress in a
checkpoint folder beside its output (so a stopped job resumes where it
stopped), and runs with ``trigger(availableNow=True)``: it processes
everything staged so far, then stops.  Scheduling it again picks up only new
files.  Outputs are exactly-once:

* appends go through the Parquet file sink, whose commit log makes readers
  see only committed micro-batches;
* running totals live in the streaming state store and each micro-batch
  publishes the complete table as a new version;
* upserts (newest release per feed, the profile) are computed in
  ``foreachBatch`` from the stored table and the batch, and published as a
  new version; replaying a batch produces the same version again.  The
  release stream writes the facts of the feeds that a batch changes and then
  replaces a small table that says where each feed's facts are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import ARCHIVES_SCHEMA, DEFAULT_AS_OF_YEAR, FACT_COLUMNS, FACT_SCHEMA, TEXT_LINES_SCHEMA
from cohortlens.plans.jobs import TEXT_FACT_COLUMNS, _root, text_rejects
from cohortlens.plans.profile import CUBE_KEYS, CUBE_MEASURES, build_profile, merge_cubes, name_cube, profile_from_cube
from cohortlens.session import materialize
from cohortlens.sinks.publish import _filesystem, new_version_name, publish, read_current, replace_table
from cohortlens.sources import archives as arc
from cohortlens.sources.lines import is_data_file, parse_lines, valid_lines
from cohortlens.sources.tables import table_path

TEXT_FACT_SCHEMA = "line_id bigint, path string, line_no bigint, state string, gender string, year int, name string, count bigint"
RELEASE_FACT_SCHEMA = (
    "source_id bigint, published_at timestamp_ntz, archive_id bigint, "
    "state string, gender string, year int, name string, count bigint"
)
YEARLY_SCHEMA = "name string, year int, count bigint"


def read_stream(spark: SparkSession, source_dir: str, table: str, schema) -> DataFrame:
    """Stream the files of one staged table.

    A table stored as a folder is streamed directly; a table stored as one
    file is streamed from its parent folder, filtered to that file name.
    """
    path = table_path(source_dir, table)
    fs, hadoop_path = _filesystem(spark, path)
    reader = spark.readStream.schema(schema)
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(source_dir.rstrip("/"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def parsed_text_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged text lines as a stream, parsed and validated."""
    lines = read_stream(spark, source_dir, "state_text_lines", TEXT_LINES_SCHEMA)
    return parse_lines(lines.where(is_data_file(F.col("path"))), "line")


def stream_text_line_ingest(spark, source_dir, out_dir: str | None = None):
    """Append valid text-line facts and quarantine the rest as lines arrive."""
    root = _root(spark, source_dir, out_dir, "stream_text_lines")
    parsed = parsed_text_stream(spark, source_dir)
    facts = (
        valid_lines(parsed)
        .select(*TEXT_FACT_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoints/facts")
        .trigger(availableNow=True)
        .start(f"{root}/facts")
    )
    quarantine = (
        text_rejects(parsed)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoints/quarantine")
        .trigger(availableNow=True)
        .start(f"{root}/quarantine")
    )
    _run(facts)
    _run(quarantine)
    return spark.read.schema(TEXT_FACT_SCHEMA).parquet(f"{root}/facts")


def stream_yearly_count(spark, source_dir, out_dir: str | None = None):
    """Running births per (name, year) while text lines stream in."""
    root = _root(spark, source_dir, out_dir, "stream_yearly_count")
    facts = valid_lines(parsed_text_stream(spark, source_dir))
    totals = facts.groupBy("name", "year").agg(F.sum("count").alias("count"))

    def publish_totals(batch: DataFrame, batch_id: int) -> None:
        publish(batch.select("name", "year", "count"), root, "yearly_count")

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish_totals)
        .option("checkpointLocation", f"{root}/_checkpoints/totals")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    current = read_current(spark, root, "yearly_count", YEARLY_SCHEMA)
    return current if current is not None else spark.createDataFrame([], YEARLY_SCHEMA)


# One row per feed: its release, and the version folder of its facts (null if no line is valid).
RELEASES_SCHEMA = "source_id bigint, archive_id bigint, published_at timestamp_ntz, version string"


def merge_releases(stored: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Choose each feed's newest release from the stored choices and a new batch.

    ``stored`` is the feeds table ``(source_id, archive_id, published_at)``
    with one row per feed, kept apart from the facts so that a release
    without any valid line still counts as its feed's newest.  Returns
    ``(chosen, stale)``: ``chosen`` has the batch archives that now win their
    feed; ``stale`` lists feeds whose stored rows they replace.
    """
    incoming = arc.newest_releases(batch).withColumn("_new", F.lit(True))
    if stored is None:
        return incoming.drop("_new"), incoming.select("source_id")
    both = incoming.unionByName(stored.select(*incoming.columns[:-1]).withColumn("_new", F.lit(False)))
    key = F.struct(F.col("published_at"), -F.col("archive_id"))
    winners = both.groupBy("source_id").agg(F.max_by(F.struct("archive_id", "published_at", "_new"), key).alias("w"))
    chosen = winners.where(F.col("w._new")).select("source_id", "w.archive_id", "w.published_at")
    return chosen, chosen.select("source_id")


def stored_facts(spark: SparkSession, root: str) -> DataFrame:
    """Facts of every feed's release, each read from the folder that holds it."""
    releases = read_current(spark, root, "feeds", RELEASES_SCHEMA)
    held = [] if releases is None else releases.where("version is not null").select("version", "source_id").collect()
    if not held:
        return spark.createDataFrame([], RELEASE_FACT_SCHEMA).drop("archive_id")
    folders = [f"{root}/feed_facts/version={r['version']}/source_id={r['source_id']}" for r in held]
    facts = spark.read.schema(f"{RELEASE_FACT_SCHEMA}, version string").option("basePath", f"{root}/feed_facts").parquet(*folders)
    return facts.select("source_id", "published_at", *FACT_COLUMNS)


def stream_archive_ingest(spark, source_dir, out_dir: str | None = None):
    """Keep the fact table equal to the newest release of every feed.

    A batch writes the facts of those feeds only that it brings a newer release
    of.  A reader keeps the files it has, as nothing is overwritten.
    """
    root = _root(spark, source_dir, out_dir, "stream_archives")
    archives = read_stream(spark, source_dir, "state_archives", ARCHIVES_SCHEMA)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        releases = read_current(spark, root, "feeds", RELEASES_SCHEMA)
        chosen, stale = map(materialize, merge_releases(releases, batch.select("archive_id", "source_id", "published_at")))
        if chosen.isEmpty():
            return
        parsed = materialize(parse_lines(arc.lines_of_releases(batch, chosen), "line"))
        rejected, held = arc.archive_rejects(parsed), read_current(spark, root, "quarantine")
        if held is not None:
            # Rows of replaced releases go; so do those of this batch, if it runs again.
            gone = chosen.select("archive_id")
            if releases is not None:
                gone = gone.union(releases.join(stale, "source_id", "left_semi").select("archive_id"))
            rejected = held.join(gone.toDF("ref_id"), "ref_id", "left_anti").unionByName(rejected)
        replace_table(rejected, root, "quarantine")

        version = new_version_name()
        facts = valid_lines(parsed).select("source_id", "published_at", "archive_id", *FACT_COLUMNS)
        facts.write.partitionBy("source_id").parquet(f"{root}/feed_facts/version={version}")
        # Facts first, then where they are: a batch that stopped between the two
        # writes its facts again, and no reader has seen the first ones.
        filled = facts.select("source_id").distinct().withColumn("version", F.lit(version))
        choices = chosen.join(filled, "source_id", "left")
        if releases is not None:
            choices = releases.join(stale, "source_id", "left_anti").unionByName(choices)
        publish(choices, root, "feeds")

    query = (
        archives.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", f"{root}/_checkpoints/feeds")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return stored_facts(spark, root)


CUBE_SCHEMA = (
    "name string, year int, gender string, state string, level string, "
    "births bigint, rows bigint, male bigint, female bigint, through_batch bigint"
)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the ``batch_id`` partition of ``path``; a replay overwrites only it."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def stream_name_stats(spark, source_dir, as_of_year: int = DEFAULT_AS_OF_YEAR, out_dir: str | None = None):
    """Keep the per-name profile current while text lines stream in.

    The stream's state is the profile's grouping-set cube (see
    :func:`cohortlens.plans.profile.name_cube`), which is additive: the cube of
    all lines so far is the stored cube merged with the cube of the new
    micro-batch.  Each batch therefore shuffles cube-sized data, not the whole
    fact history.  The stored cube records the last batch folded into it, so a
    batch replayed after a crash (its cube already published) is not counted
    twice.  Malformed lines go to a quarantine partition of their batch, and
    the profile is republished from the merged cube after every batch.  Matches
    of names are kept too, so a batch compares only names that are new.
    """
    root = _root(spark, source_dir, out_dir, "stream_name_stats")
    parsed = parsed_text_stream(spark, source_dir)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(text_rejects(batch), f"{root}/quarantine", batch_id)
        stored = read_current(spark, root, "cube", CUBE_SCHEMA)
        # An empty cube knows no batch; folding a batch without valid lines again adds nothing.
        through = None if stored is None else stored.agg(F.max("through_batch")).first()[0]
        folded = through is not None and through >= batch_id
        if not folded:
            fresh = name_cube(valid_lines(batch).select(*FACT_COLUMNS))
            cube = fresh if stored is None else merge_cubes(stored, fresh)
            publish(cube.select(*CUBE_KEYS, *CUBE_MEASURES).withColumn("through_batch", F.lit(batch_id)), root, "cube")
        cube = read_current(spark, root, "cube", CUBE_SCHEMA).drop("through_batch")
        publish(profile_from_cube(cube, as_of_year, matches_root=root).table, root, "profile")

    query = (
        parsed.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", f"{root}/_checkpoints/lines")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    current = read_current(spark, root, "profile")
    if current is None:
        return build_profile(spark.createDataFrame([], FACT_SCHEMA), as_of_year).table
    return current
