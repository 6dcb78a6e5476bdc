"""The distributed dense rank equals a plain dense rank, whatever the buckets."""

from __future__ import annotations

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.operators.ranking import dense_rank_desc, dense_rank_within, value_bounds


def reference_ranks(values):
    series = pd.Series(values, dtype="float64")
    return series.rank(method="dense", ascending=False).astype(int).tolist()


def check(spark, values, bounds):
    rows = [(f"n{i}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "name string, v double")
    got = {r["name"]: r["rank"] for r in dense_rank_desc(df, "v", "rank", bounds).collect()}
    present = [(name, v) for name, v in rows if v is not None]
    expected = dict(zip([n for n, _ in present], reference_ranks([v for _, v in present])))
    assert got == expected


@settings(max_examples=25, deadline=None)
@given(
    values=st.lists(st.one_of(st.none(), st.integers(-5, 30).map(float)), min_size=0, max_size=60),
    bounds=st.lists(st.floats(-10, 40, allow_nan=False), max_size=6).map(lambda b: sorted(set(b))),
)
def test_dense_rank_any_bounds(spark, values, bounds):
    check(spark, values, bounds)


def test_dense_rank_with_computed_bounds(spark):
    values = [float(v % 17) for v in range(500)] + [1e9, -3.5, 0.0, -0.0]
    df = spark.createDataFrame([(f"n{i}", v) for i, v in enumerate(values)], "name string, v double")
    bounds = value_bounds(df, ["v"], 8)["v"]
    assert bounds == sorted(bounds)
    check(spark, values, bounds)


def test_dense_rank_of_longs(spark):
    df = spark.createDataFrame([("a", 5), ("b", 9), ("c", 5), ("d", 1)], "name string, total bigint")
    got = {r["name"]: r["r"] for r in dense_rank_desc(df, "total", "r").collect()}
    assert got == {"b": 1, "a": 2, "c": 2, "d": 3}


@settings(max_examples=20, deadline=None)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["g1", "g2", "g3"]), st.one_of(st.none(), st.integers(0, 12))),
        min_size=0,
        max_size=60,
    )
)
def test_grouped_dense_rank_matches_pandas(spark, rows):
    named = [(f"n{i}", g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(named, "name string, grp string, v bigint")
    got = {r["name"]: r["rank"] for r in dense_rank_within(df, ["grp"], "v", "rank").collect()}
    frame = pd.DataFrame([r for r in named if r[2] is not None], columns=["name", "grp", "v"])
    expected = {}
    if len(frame):
        frame["rank"] = frame.groupby("grp")["v"].rank(method="dense", ascending=False).astype(int)
        expected = dict(zip(frame["name"], frame["rank"]))
    assert got == expected


def test_grouped_dense_rank_keeps_rows_sharing_a_value(spark):
    # Many rows of one group share one value: each row keeps its own rank row.
    rows = [(f"n{i}", "hot", 5) for i in range(200)] + [("top", "hot", 9), ("solo", "cold", 1)]
    df = spark.createDataFrame(rows, "name string, grp string, v bigint")
    got = dense_rank_within(df, ["grp"], "v", "rank").collect()
    assert len(got) == 202
    ranks = {r["name"]: r["rank"] for r in got}
    assert ranks["top"] == 1 and ranks["n17"] == 2 and ranks["solo"] == 1
