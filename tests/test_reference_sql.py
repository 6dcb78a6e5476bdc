"""Each job equals its DuckDB reference statement over the staged tables.

Runs on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys.  Rows are compared as multisets; doubles to 1e-9
relative tolerance.
"""

from __future__ import annotations

import math

import duckdb
import pytest

from cohortlens.plans import jobs
from cohortlens.plans.reference_sql import reference_sql
from cohortlens.streaming import jobs as stream_jobs

SQL = reference_sql()
SINK_JOBS = {
    "name_directory",
    "shard_by_initial",
    "initial_shard_lookup",
    "fact_snapshot",
    "ingest_text_lines",
    "stats_snapshot",
    "export_stats",
    "publish_leaderboards",
    "export_all",
    "refresh_from_text_lines",
    "stream_text_line_ingest",
    "stream_yearly_count",
    "stream_name_stats",
}
TABLES = ["name_counts", "state_text_lines", "state_archives"]


def duck_rows(folder, sql):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.sql(sql).fetchall()


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, f"{value:.9e}")
    return (1, str(value))


def same_rows(actual, expected):
    """Multiset equality with a relative tolerance on doubles."""
    if len(actual) != len(expected):
        return False, f"{len(actual)} rows, expected {len(expected)}"
    left = sorted(actual, key=lambda r: tuple(_key(v) for v in r))
    right = sorted(expected, key=lambda r: tuple(_key(v) for v in r))
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{a} != {b}"
                elif not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, ""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, tmp_path, query, scale):
    folder = str(data_dir / scale)
    job = getattr(jobs, query, None) or getattr(stream_jobs, query)
    kwargs = {"out_dir": str(tmp_path / "out")} if query in SINK_JOBS else {}
    df = job(spark, folder, **kwargs)
    actual = [tuple(r) for r in df.collect()]
    expected = duck_rows(folder, SQL[query])
    ok, why = same_rows(actual, expected)
    assert ok, f"{query} on {scale}: {why}"
