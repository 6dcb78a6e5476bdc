"""Edge cases of the metric definitions, each on a small hand-made table."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.operators import aggregates as agg
from cohortlens.operators import timeseries as ts
from cohortlens.operators.ranking import dense_rank_within, leaderboard
from cohortlens.plans.profile import build_profile
from cohortlens.sources.facts import valid_facts
from tests.test_golden_profile import GOLDEN_ROWS


def rows_by_name(df, column):
    return {r["name"]: r[column] for r in df.collect()}


def test_missing_previous_year_empties_change_and_trend(spark, facts_of):
    facts = facts_of([r for r in GOLDEN_ROWS if r[2] != 2019])
    axis = agg.axis_years(facts)
    assert 2019 not in axis
    assert ts.latest_change(facts, axis).count() == 0
    assert ts.latest_percent_change(facts, axis).count() == 0
    assert ts.recent_trend(facts, axis).count() == 0
    profile = build_profile(facts).table
    values = profile.select("latest_change", "recent_trend", "trending_male_rank", "trending_female_rank").distinct()
    assert [tuple(r) for r in values.collect()] == [(0, 0, 0, 0)]


def test_only_female_rows_give_zero_male_ranks(spark, facts_of):
    facts = facts_of([r for r in GOLDEN_ROWS if r[1] == "F"])
    profile = build_profile(facts).table
    male = profile.select("overall_male_rank", "latest_male_rank", "trending_male_rank").distinct().collect()
    assert [tuple(r) for r in male] == [(0, 0, 0)]


def test_other_gender_counts_as_female_share(spark, facts_of):
    facts = facts_of([("CA", "X", 2000, "Sam", 10), ("CA", "m", 2000, "Lee", 10)])
    assert rows_by_name(agg.percent_female(facts), "percent_female") == {"Sam": 100, "Lee": 100}
    assert rows_by_name(agg.percent_male(facts), "percent_male") == {"Sam": None, "Lee": None}


def test_peak_generation_bin_edges(spark, facts_of):
    years = [1883, 1884, 1901, 1902, 1927, 1928, 1945, 1946, 1964, 1965, 1980, 1981, 1997, 1998, 2012, 2013, 2025, 2026]
    facts = facts_of([("CA", "F", y, f"N{y}", 5) for y in years])
    got = rows_by_name(agg.peak_generation(facts), "peak_generation")
    expected = {
        1883: None, 1884: "Lost Gen", 1901: "Lost Gen", 1902: "G.I. Gen", 1927: "G.I. Gen",
        1928: "Silent Gen", 1945: "Silent Gen", 1946: "Boomer", 1964: "Boomer", 1965: "Gen X",
        1980: "Gen X", 1981: "Millennial", 1997: "Millennial", 1998: "Gen Z", 2012: "Gen Z",
        2013: "Gen A", 2025: "Gen A", 2026: None,
    }
    assert got == {f"N{y}": label for y, label in expected.items()}


def test_leaderboard_cuts_at_rows_not_rank(spark, facts_of):
    names = [f"N{i:03d}" for i in range(501)]
    ranks = spark.createDataFrame([(n, 1) for n in names], "name string, r bigint")
    board = leaderboard(ranks, "r", 500).collect()
    assert len(board) == 500
    assert {r["name"] for r in board} == set(names[:500])


def test_state_tie_renders_single_spaces(spark, facts_of):
    states = [f"S{i:02d}" for i in range(20)]
    facts = facts_of([(s, "F", 2000, "Tie", 5) for s in states])
    assert rows_by_name(agg.top_state(facts), "top_state") == {"Tie": " ".join(states)}


def test_modes_count_rows_not_births(spark, facts_of):
    # CA has two small rows, NY one large row: CA wins.
    facts = facts_of([("CA", "F", 2000, "Ana", 5), ("CA", "F", 2001, "Ana", 5), ("NY", "F", 2000, "Ana", 900)])
    assert rows_by_name(agg.top_state(facts), "top_state") == {"Ana": "CA"}


def test_invalid_rows_are_not_facts(spark):
    raw = spark.createDataFrame(
        [
            ("CA", "F", 2000, "Ok", 5),
            (None, "F", 2000, "NoState", 5),
            ("CA", None, 2000, "NoGender", 5),
            ("CA", "F", None, "NoYear", 5),
            ("CA", "F", 2000, None, 5),
            ("CA", "F", 2000, "NoCount", None),
            ("CA", "F", 2000, "Negative", -1),
            ("CA", "F", 2000, "Zero", 0),
        ],
        "state string, gender string, year int, name string, count bigint",
    )
    names = sorted(r["name"] for r in valid_facts(raw).collect())
    assert names == ["Ok", "Zero"]


def test_repeated_rows_count_twice(spark, facts_of):
    facts = facts_of([("CA", "F", 2000, "Twin", 5), ("CA", "F", 2000, "Twin", 5), ("CA", "F", 2010, "Twin", 5)])
    assert rows_by_name(agg.overall_count(facts), "overall_count") == {"Twin": 15}
    assert rows_by_name(agg.median_age(facts, 2025), "median_age") == {"Twin": 25.0}
    assert abs(rows_by_name(agg.average_year(facts), "average_year")["Twin"] - 6010 / 3) < 1e-9


def test_dense_yearly_preserves_totals(spark, facts_of):
    facts = facts_of(GOLDEN_ROWS)
    dense = ts.dense_yearly(facts, agg.axis_years(facts))
    totals = dense.groupBy("name").agg(F.sum("count").alias("t"))
    assert rows_by_name(totals, "t") == rows_by_name(agg.overall_count(facts), "overall_count")
    assert dense.count() == 9 * len(agg.axis_years(facts))


def test_percent_change_float_order(spark, facts_of):
    facts = facts_of([("CA", "F", 2019, "Up", 100), ("CA", "F", 2020, "Up", 120)])
    got = rows_by_name(ts.latest_percent_change(facts, agg.axis_years(facts)), "latest_percent_change")
    assert got == {"Up": (120 / 100 - 1) * 100}
    assert got["Up"] == 19.999999999999996


def test_yearly_gender_rank_sums_states_and_ties(spark, facts_of):
    facts = facts_of(
        [
            ("AK", "F", 2000, "Ann", 5),
            ("TX", "F", 2000, "Ann", 5),  # Ann: 10 over two states
            ("AK", "F", 2000, "Bea", 10),  # ties with Ann
            ("AK", "F", 2000, "Cy", 3),
            ("AK", "F", 2000, "Cy", 3),  # repeated row adds again: 6
            ("AK", "M", 2000, "Ann", 1),  # other gender, own ranking
            ("AK", "F", 2001, "Cy", 0),  # zero births still ranked
        ]
    )
    births = agg.yearly_gender_births(facts)
    got = {
        (r["year"], r["gender"], r["name"]): (r["births"], r["rank"])
        for r in dense_rank_within(births, ["year", "gender"], "births", "rank").collect()
    }
    assert got == {
        (2000, "F", "Ann"): (10, 1),
        (2000, "F", "Bea"): (10, 1),
        (2000, "F", "Cy"): (6, 2),
        (2000, "M", "Ann"): (1, 1),
        (2001, "F", "Cy"): (0, 1),
    }


def test_state_profile_share_and_peak(spark, facts_of):
    facts = facts_of(
        [
            ("AK", "F", 1990, "Ann", 3),
            ("AK", "M", 1990, "Ann", 1),  # genders add up within the year
            ("AK", "F", 1995, "Ann", 4),  # tie with 1990: earliest year is the peak
            ("TX", "F", 2001, "Ann", 12),
            ("TX", "F", 2001, "Ann", 12),  # repeated row counts twice
            ("AK", "F", 1980, "Zed", 0),  # a name with no births at all
        ]
    )
    got = {(r["name"], r["state"]): r.asDict() for r in agg.state_profile(facts).collect()}
    ak, tx = got[("Ann", "AK")], got[("Ann", "TX")]
    assert (ak["births"], ak["first_year"], ak["peak_year"]) == (8, 1990, 1990)
    assert (tx["births"], tx["first_year"], tx["peak_year"]) == (24, 2001, 2001)
    assert abs(ak["share"] - 8 / 32 * 100) < 1e-12 and abs(tx["share"] - 24 / 32 * 100) < 1e-12
    zed = got[("Zed", "AK")]
    assert zed["births"] == 0 and zed["share"] is None and zed["peak_year"] == 1980
