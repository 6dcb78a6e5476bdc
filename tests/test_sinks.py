"""Published tables: atomic versions, snapshots and shards."""

from __future__ import annotations

import os
from pathlib import Path
from cohortlens.plans import jobs
from cohortlens.sinks.publish import current_version, publish, read_current
from cohortlens.sources.facts import load_facts


def test_readers_see_the_newest_complete_version(spark, out_dir):
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,), (3,)], "x int")
    assert read_current(spark, out_dir, "t") is None
    publish(first, out_dir, "t")
    assert [r["x"] for r in read_current(spark, out_dir, "t").collect()] == [1]
    path = publish(second, out_dir, "t")
    assert current_version(spark, out_dir, "t") == path
    assert sorted(r["x"] for r in read_current(spark, out_dir, "t").collect()) == [2, 3]


def test_incomplete_version_is_ignored(spark, out_dir):
    publish(spark.createDataFrame([(1,)], "x int"), out_dir, "t")
    # A version folder without its commit marker, as a stopped write leaves it.
    broken = os.path.join(out_dir, "t", "v99999999999999999999-dead")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "wb") as handle:
        handle.write(b"partial")
    assert [r["x"] for r in read_current(spark, out_dir, "t").collect()] == [1]


def test_fact_snapshot_is_reused_until_refresh(spark, data_dir, out_dir):
    folder = str(data_dir / "sf0.001")
    first = jobs.fact_snapshot(spark, folder, out_dir=out_dir)
    version = current_version(spark, out_dir, "fact_snapshot")
    assert first.count() == load_facts(spark, folder).count()
    again = jobs.fact_snapshot(spark, folder, out_dir=out_dir)
    assert current_version(spark, out_dir, "fact_snapshot") == version
    assert again.count() == first.count()
    jobs.fact_snapshot(spark, folder, refresh=True, out_dir=out_dir)
    assert current_version(spark, out_dir, "fact_snapshot") != version


def test_export_all_reports_every_table(spark, data_dir, out_dir):
    report = {r["table_name"]: r["rows"] for r in jobs.export_all(spark, str(data_dir / "sf0.001"), out_dir=out_dir).collect()}
    names = load_facts(spark, str(data_dir / "sf0.001")).select("name").distinct().count()
    assert report["stats"] == names and report["names"] == names
    assert report["shards"] == load_facts(spark, str(data_dir / "sf0.001")).count()
    assert len(report) == 9
    assert all(0 <= report[b] <= 500 for b in report if b.endswith("_rank"))
    stats = read_current(spark, out_dir, "stats")
    assert stats.columns[-1] == "favorite"
    assert stats.where("favorite").count() == 0


def test_shards_return_only_what_was_just_written(spark, out_dir, tmp_path):
    rows = [("CA", "F", 2000, "Ann", 5), ("CA", "F", 2000, "Bea", 6), ("CA", "F", 2001, "Bea", 7)]
    for count, folder in ((3, "before"), (1, "after")):
        facts = spark.createDataFrame(rows[:count], "state string, gender string, year int, name string, count bigint")
        facts.write.parquet(f"{tmp_path}/{folder}/name_counts.parquet")
        assert jobs.shard_by_initial(spark, f"{tmp_path}/{folder}", out_dir=out_dir).count() == count
    assert jobs.initial_shard_lookup(spark, f"{tmp_path}/after", "b", out_dir=out_dir).count() == 0


def test_name_lookup_joins_facts_with_the_profile(spark, out_dir, tmp_path):
    rows = [("CA", "F", 2000, "Ann", 5), ("CA", "F", 2000, "Bea", 6), ("TX", "F", 2001, "Bea", 7), ("TX", "F", 2001, "Bo", 9)]
    facts = spark.createDataFrame(rows, "state string, gender string, year int, name string, count bigint")
    facts.write.parquet(f"{tmp_path}/in/name_counts.parquet")
    got = jobs.name_lookup(spark, f"{tmp_path}/in", out_dir=out_dir).collect()
    assert sorted(r["count"] for r in got) == [6, 7]
    assert {(r.name, r.overall_count, r.first_year, r.final_year) for r in got} == {("Bea", 13, 2000, 2001)}
