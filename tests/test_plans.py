"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from cohortlens.operators.aggregates import yearly_gender_births
from cohortlens.operators.ranking import dense_rank_desc
from cohortlens.plans import jobs
from cohortlens.plans.profile import RANK_VALUES, build_profile, name_cube, name_summary, profile_of, rank_values, summarize
from cohortlens.session import materialize
from cohortlens.sources.facts import load_facts


def plan_of(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cube_scans_the_facts_once_with_pushed_filters(spark, data_dir):
    plan = plan_of(name_cube(load_facts(spark, str(data_dir / "sf0.001"))))
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == 1
    assert "Expand" in plan
    assert "partial_sum" in plan
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    for predicate in ["GreaterThanOrEqual(count,0)", "IsNotNull(state)", "IsNotNull(name)"]:
        assert predicate in pushed


def test_latest_year_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(jobs.latest_female_rank(spark, str(data_dir / "sf0.001")))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("EqualTo(year," in p and "EqualTo(gender,F)" in p for p in pushed)


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(jobs.zip_ingest(spark, str(data_dir / "sf0.001")))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "staged_at" not in schema and "file_name" not in schema


def window_partitions(plan: str) -> list[str]:
    """Partition keys of every Window node ('' for an unpartitioned window)."""
    keys = []
    for section in re.findall(r"\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)", plan):
        groups = re.findall(r"\[([^\[\]]*(?:\[[^\]]*\][^\[\]]*)*)\]", section)
        keys.append(groups[1] if len(groups) == 3 else "")
    return keys


def test_dense_rank_has_no_unpartitioned_window_over_rows(spark):
    df = spark.range(1000).selectExpr("cast(id as string) as name", "id % 37 as v")
    keys = window_partitions(plan_of(dense_rank_desc(df, "v", "r", bounds=[5.0, 20.0])))
    # The ranking window is partitioned by bucket; the only unpartitioned one
    # is the running total over the bucket-size table (one row per bucket).
    assert len(keys) == 2
    assert sum(1 for k in keys if k.startswith("_bucket")) == 1
    assert keys.count("") == 1


def test_trends_are_found_without_counting_states(spark, facts_of):
    facts = facts_of([(s, "F", y, n, 60 + y - 2017 + k) for s in ("CA", "NY") for y in range(2017, 2021) for k, n in enumerate(("Anna", "Zoe"))])
    cube = name_cube(facts, states=False)
    assert {r["level"] for r in cube.select("level").distinct().collect()} == {"year", "gender"}
    whole, short = (summarize(facts, states=states)[0].drop("top_state") for states in (True, False))
    assert sorted(map(str, whole.collect())) == sorted(map(str, short.collect()))


def test_ranks_and_single_profiles_need_no_row_for_every_year(spark, facts_of):
    rows = [(s, g, y, n, 60 + (y - 1990) * k) for s in ("CA", "NY") for g, n, k in (("F", "Anna", 3), ("F", "Zoe", 5), ("M", "Jon", 2), ("M", "Anna", 1)) for y in range(1990, 2021)]
    facts = facts_of([*rows, ("CA", "M", 1950, "Old", 7)])
    columns = ["name", "overall_count", *RANK_VALUES.values()]
    whole = summarize(facts)[0].select(columns)
    assert sorted(map(str, rank_values(facts).collect())) == sorted(map(str, whole.collect()))
    only = spark.createDataFrame([("Anna",), ("Old",)], "name string")
    profile = build_profile(facts).table.where("name in ('Anna', 'Old')")
    assert sorted(map(str, profile_of(facts, only).collect())) == sorted(map(str, profile.collect()))


def steps_of(df) -> list[str]:
    """Operators of the physical plan, the first to run at the front."""
    return re.findall(r"^\(\d+\) (\w+)", plan_of(df), re.M)


def test_yearly_births_take_no_memory_where_facts_are_read(spark, facts_of):
    births = yearly_gender_births(facts_of([("CA", "F", 2020, "Anna", 5), ("NY", "F", 2020, "Anna", 7), ("NY", "M", 2020, "Anna", 1)]))
    steps = steps_of(births)
    assert steps.count("Exchange") == 1
    assert "HashAggregate" not in steps[: steps.index("Exchange")]
    assert sorted(map(tuple, births.collect())) == [(2020, "F", "Anna", 12), (2020, "M", "Anna", 1)]


def test_summary_shuffles_rows_and_not_unfinished_statistics(spark, facts_of):
    cube = materialize(name_cube(facts_of([("CA", "F", 2020, "Anna", 5), ("NY", "F", 2019, "Anna", 7)])))
    steps = steps_of(name_summary(cube, [2019, 2020]))
    assert steps.count("Exchange") == 1
    assert not [x for x in steps[: steps.index("Exchange")] if "Aggregate" in x]
