"""Text files on storage, quarantine accounting and the approximate queries."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.operators import aggregates as agg
from cohortlens.plans import jobs
from cohortlens.sources.facts import load_facts
from cohortlens.sources.files import file_facts


def test_text_files_are_parsed_and_unioned(spark, tmp_path):
    # Made-up state files: CRLF endings, a repeated line, a malformed line and a non-data file.
    (tmp_path / "CA.TXT").write_bytes(b"CA,F,2000,Ana,5\r\nCA,F,2000,Ana,5\r\nCA,F,2000,Ana,x\r\n")
    (tmp_path / "ny.txt").write_bytes(b"NY,M,2001,Bo,7\n\n")
    (tmp_path / "FileLayout.pdf").write_bytes(b"%PDF not data\n")
    facts, rejects = file_facts(spark, str(tmp_path))
    assert sorted(tuple(r) for r in facts.collect()) == [
        ("CA", "F", 2000, "Ana", 5),
        ("CA", "F", 2000, "Ana", 5),
        ("NY", "M", 2001, "Bo", 7),
    ]
    assert [(r["line"], r["reason"]) for r in rejects.collect()] == [("CA,F,2000,Ana,x", "bad_count")]


def test_every_archive_line_is_accounted_for(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    lines = jobs.zip_ingest(spark, folder)
    facts = jobs.ingest_archives(spark, folder, out_dir=str(tmp_path))
    rejects = jobs.fact_quarantine(spark, folder).where(F.col("origin") == "archive")
    empty = lines.where(F.col("line") == "").count()
    assert facts.count() + rejects.count() + empty == lines.count()
    keys = facts.select("archive_id", "member", "line_no").union(rejects.select("ref_id", "file", "line_no"))
    assert keys.distinct().count() == keys.count()


def test_every_text_line_is_accounted_for(spark, data_dir, tmp_path):
    folder = str(data_dir / "odd")
    from cohortlens.sources.tables import read_text_lines

    data = read_text_lines(spark, folder).where(F.lower("path").endswith(".txt"))
    facts = jobs.ingest_text_lines(spark, folder, out_dir=str(tmp_path))
    rejects = jobs.fact_quarantine(spark, folder).where(F.col("origin") == "text")
    empty = data.where(F.col("line").isin("", "\r")).count()
    assert facts.count() + rejects.count() + empty == data.count()


def test_approx_distinct_names_within_bound(spark, data_dir):
    for scale in ["sf0.01", "odd"]:
        facts = load_facts(spark, str(data_dir / scale))
        exact = facts.select("name").distinct().count()
        estimate = agg.approx_distinct_names(facts).collect()[0]["estimated_names"]
        assert abs(estimate - exact) <= 0.05 * exact


def test_approx_median_age_position_bound(spark, data_dir):
    facts = load_facts(spark, str(data_dir / "sf0.01"))
    approx = {r["name"]: 2025 - r["approx_median_age"] for r in agg.approx_median_age(facts, 2025).collect()}
    years = {}
    for r in facts.select("name", "year").collect():
        years.setdefault(r["name"], []).append(r["year"])
    for name, values in years.items():
        values.sort()
        n = len(values)
        slack = max(1, int(0.01 * n))
        middle = (n - 1) / 2
        lo = values[max(0, int(middle - slack))]
        hi = values[min(n - 1, int(middle + slack + 0.5))]
        assert lo <= approx[name] <= hi, name
        if values[0] == values[-1]:
            assert approx[name] == values[0]
