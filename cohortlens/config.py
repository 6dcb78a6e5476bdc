"""Schemas, column orders and default parameters of the name pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of one fact row, in source order.
FACT_COLUMNS = ["state", "gender", "year", "name", "count"]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

TEXT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

ARCHIVES_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("staged_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Reference year for ages.  The profile ages names relative to this year.
DEFAULT_AS_OF_YEAR = 2025

# Look-back of the change metrics and of the trend metric, in axis years.
CHANGE_LOOKBACK = 1
TREND_LOOKBACK = 3
ROLLING_WINDOW = 3

# A name must have more births than this in the latest year to trend.
TRENDING_FLOOR = 100

# Similarity: score cutoff, shortlist length (the name itself excluded) and
# how many of the shortlist are kept by popularity.
SIMILARITY_CUTOFF = 0.65
SHORTLIST_SIZE = 24
SIMILAR_KEPT = 3

# Leaderboard length.
LEADERBOARD_SIZE = 500

# Generation labels and their inclusive year ranges.
GENERATIONS = [
    ("Lost Gen", 1884, 1901),
    ("G.I. Gen", 1902, 1927),
    ("Silent Gen", 1928, 1945),
    ("Boomer", 1946, 1964),
    ("Gen X", 1965, 1980),
    ("Millennial", 1981, 1997),
    ("Gen Z", 1998, 2012),
    ("Gen A", 2013, 2025),
]

# The six popularity rankings, in publishing order.
RANK_BOARDS = [
    "overall_male_rank",
    "overall_female_rank",
    "latest_male_rank",
    "latest_female_rank",
    "trending_male_rank",
    "trending_female_rank",
]

# Columns of the per-name profile, in published order (name first, then the
# metrics alphabetically).
PROFILE_COLUMNS = [
    "name",
    "average_age",
    "average_year",
    "final_year",
    "first_year",
    "latest_change",
    "latest_count",
    "latest_female_rank",
    "latest_male_rank",
    "latest_percent_change",
    "median_age",
    "overall_count",
    "overall_female_rank",
    "overall_male_rank",
    "peak_generation",
    "peak_year",
    "percent_female",
    "percent_male",
    "recent_trend",
    "similar_names",
    "text_length",
    "top_gender",
    "top_state",
    "trending_female_rank",
    "trending_male_rank",
]

# Profile columns that hold text; every other metric is a whole number.
PROFILE_TEXT_COLUMNS = {"name", "peak_generation", "similar_names", "top_gender", "top_state"}
