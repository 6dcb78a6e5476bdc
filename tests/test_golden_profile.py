"""The whole per-name profile on a 19-row fixture small enough to check by hand.

Expected values follow the metric definitions with ``as_of_year = 2025``;
the latest data year is 2020.
"""

from __future__ import annotations

import pytest

from cohortlens.config import PROFILE_COLUMNS
from cohortlens.plans.profile import build_profile

GOLDEN_ROWS = [
    ("CA", "F", 2017, "Anna", 100),
    ("CA", "F", 2018, "Anna", 100),
    ("CA", "F", 2019, "Anna", 100),
    ("CA", "F", 2020, "Anna", 120),
    ("NY", "F", 1964, "Anne", 500),
    ("CA", "F", 2019, "Anne", 30),
    ("CA", "F", 2020, "Anne", 20),
    ("NY", "F", 1964, "Ann", 5),
    ("TX", "F", 2020, "Hanna", 120),
    ("CA", "M", 2019, "Jordan", 58),
    ("TX", "F", 2020, "Jordan", 142),
    ("NY", "M", 1965, "Jon", 100),
    ("NY", "M", 2019, "Jon", 40),
    ("NY", "M", 2020, "Jon", 100),
    ("TX", "M", 2018, "John", 50),
    ("TX", "M", 2020, "John", 101),
    ("CA", "M", 2019, "Max", 10),
    ("WA", "M", 2017, "Zed", 300),
    ("WA", "M", 2020, "Zed", 150),
]

# name: overall_count, latest_count, latest_change, latest_percent_change,
#       recent_trend, percent_male, percent_female, top_gender, top_state
EXPECTED_A = {
    "Ann": (5, 0, 0, 0, 0, 0, 100, "F", "NY"),
    "Anna": (420, 120, 20, 19, 6, 0, 100, "F", "CA"),
    "Anne": (550, 20, -10, -33, 66, 0, 100, "F", "CA"),
    "Hanna": (120, 120, 120, 0, 0, 0, 100, "F", "TX"),
    "John": (151, 101, 101, 0, 202, 100, 0, "M", "TX"),
    "Jon": (240, 100, 60, 150, 249, 100, 0, "M", "NY"),
    "Jordan": (200, 142, 84, 144, 244, 28, 72, "F M", "CA TX"),
    "Max": (10, 0, -10, -100, 0, 100, 0, "M", "CA"),
    "Zed": (450, 150, 150, 0, -50, 100, 0, "M", "WA"),
}

# name: first_year, final_year, average_year, peak_year, peak_generation,
#       median_age, average_age, text_length, similar_names
EXPECTED_B = {
    "Ann": (1964, 1964, 1964, 1964, "Boomer", 61, 61, 3, "Anne and Anna"),
    "Anna": (2017, 2020, 2018, 2020, "Gen A", 6, 6, 4, "Anne, Hanna, and Ann"),
    "Anne": (1964, 2020, 2001, 1964, "Boomer", 6, 24, 4, "Anna and Ann"),
    "Hanna": (2020, 2020, 2020, 2020, "Gen A", 5, 5, 5, "Anna"),
    "John": (2018, 2020, 2019, 2020, "Gen A", 6, 6, 4, "Jon"),
    "Jon": (1965, 2020, 2001, 1965, "Gen X", 6, 23, 3, "Jordan and John"),
    "Jordan": (2019, 2020, 2019, 2020, "Gen A", 5, 5, 6, "Jon"),
    "Max": (2019, 2019, 2019, 2019, "Gen A", 6, 6, 3, ""),
    "Zed": (2017, 2020, 2018, 2017, "Gen A", 6, 6, 3, ""),
}

# name: overall_male, overall_female, latest_male, latest_female,
#       trending_male, trending_female (backfilled where unranked)
EXPECTED_RANKS = {
    "Ann": (6, 5, 4, 4, 3, 2),
    "Anna": (6, 2, 4, 2, 3, 1),
    "Anne": (6, 1, 4, 3, 3, 2),
    "Hanna": (6, 4, 4, 2, 3, 2),
    "John": (3, 6, 2, 4, 1, 2),
    "Jon": (2, 6, 3, 4, 3, 2),
    "Jordan": (4, 3, 4, 1, 3, 2),
    "Max": (5, 6, 4, 4, 3, 2),
    "Zed": (1, 6, 1, 4, 2, 2),
}

COLUMNS_A = [
    "overall_count",
    "latest_count",
    "latest_change",
    "latest_percent_change",
    "recent_trend",
    "percent_male",
    "percent_female",
    "top_gender",
    "top_state",
]
COLUMNS_B = [
    "first_year",
    "final_year",
    "average_year",
    "peak_year",
    "peak_generation",
    "median_age",
    "average_age",
    "text_length",
    "similar_names",
]
RANK_COLUMNS = [
    "overall_male_rank",
    "overall_female_rank",
    "latest_male_rank",
    "latest_female_rank",
    "trending_male_rank",
    "trending_female_rank",
]


@pytest.fixture(scope="module")
def golden(spark, facts_of):
    profile = build_profile(facts_of(GOLDEN_ROWS), as_of_year=2025)
    return profile


def test_profile_columns_and_types(golden):
    assert golden.table.columns == PROFILE_COLUMNS
    types = dict(golden.table.dtypes)
    for column in PROFILE_COLUMNS:
        expected = "string" if column in {"name", "peak_generation", "similar_names", "top_gender", "top_state"} else "bigint"
        assert types[column] == expected, column


def test_golden_values(golden):
    rows = {r["name"]: r.asDict() for r in golden.table.collect()}
    assert set(rows) == set(EXPECTED_A)
    for name in rows:
        assert tuple(rows[name][c] for c in COLUMNS_A) == EXPECTED_A[name], name
        assert tuple(rows[name][c] for c in COLUMNS_B) == EXPECTED_B[name], name
        assert tuple(rows[name][c] for c in RANK_COLUMNS) == EXPECTED_RANKS[name], name


def test_ranks_before_backfill_hold_only_ranked_names(golden):
    ranks = {(r["board"], r["name"]): r["rank"] for r in golden.ranks.collect()}
    assert ranks[("trending_female_rank", "Anna")] == 1
    assert ("trending_female_rank", "Hanna") not in ranks
    assert ("trending_male_rank", "Jon") not in ranks
    assert ranks[("trending_male_rank", "Zed")] == 2
