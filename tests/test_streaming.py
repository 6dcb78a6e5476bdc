"""Streaming jobs: files staged in two rounds, with restarts in between.

After all files have arrived, each stream's table equals the batch job over
the same input, and re-running a stream with nothing new changes nothing.
"""

from __future__ import annotations

import io
import os
import zipfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from cohortlens.config import ARCHIVES_SCHEMA, FACT_COLUMNS
from cohortlens.plans import jobs
from cohortlens.plans.profile import build_profile
from cohortlens.sinks.publish import read_current
from cohortlens.streaming import jobs as streams


def stage(data_dir, staging, table, parts):
    """Copy ``table`` into ``staging/<table>.parquet/`` as numbered part files."""
    frame = pq.read_table(str(data_dir / "sf0.001" / f"{table}.parquet"))
    folder = os.path.join(staging, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = frame.num_rows
    bounds = [round(size * i / parts) for i in range(parts + 1)]
    return [(folder, i, frame.slice(bounds[i], bounds[i + 1] - bounds[i])) for i in range(parts)]


def write_part(folder, i, piece):
    pq.write_table(piece, os.path.join(folder, f"part-{i:05d}.parquet"))


def rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_text_line_ingest_survives_restarts(spark, data_dir, tmp_path):
    staging = str(tmp_path / "staging")
    out = str(tmp_path / "out")
    pieces = stage(data_dir, staging, "state_text_lines", 2)
    write_part(*pieces[0])
    first = streams.stream_text_line_ingest(spark, staging, out_dir=out)
    partial = first.count()
    write_part(*pieces[1])
    streams.stream_text_line_ingest(spark, staging, out_dir=out)
    final = streams.stream_text_line_ingest(spark, staging, out_dir=out)
    batch = jobs.ingest_text_lines(spark, staging, out_dir=str(tmp_path / "batch"))
    columns = batch.columns
    assert 0 < partial < batch.count()
    assert rows(final, columns) == rows(batch, columns)


def test_yearly_count_stream_equals_batch(spark, data_dir, tmp_path):
    staging = str(tmp_path / "staging")
    out = str(tmp_path / "out")
    pieces = stage(data_dir, staging, "state_text_lines", 2)
    write_part(*pieces[0])
    streams.stream_yearly_count(spark, staging, out_dir=out)
    write_part(*pieces[1])
    final = streams.stream_yearly_count(spark, staging, out_dir=out)
    facts = jobs.ingest_text_lines(spark, staging, out_dir=str(tmp_path / "batch"))
    expected = facts.groupBy("name", "year").sum("count")
    assert rows(final, ["name", "year", "count"]) == rows(expected, ["name", "year", "sum(count)"])


def test_archive_stream_keeps_newest_release(spark, data_dir, tmp_path):
    staging = str(tmp_path / "staging")
    out = str(tmp_path / "out")
    frame = pq.read_table(str(data_dir / "sf0.001" / "state_archives.parquet"))
    # Stage the newest releases first and the older ones later.
    order = frame.sort_by([("published_at", "descending")])
    folder = os.path.join(staging, "state_archives.parquet")
    os.makedirs(folder)
    half = order.num_rows // 2
    write_part(folder, 0, order.slice(0, half))
    streams.stream_archive_ingest(spark, staging, out_dir=out)
    write_part(folder, 1, order.slice(half))
    final = streams.stream_archive_ingest(spark, staging, out_dir=out)
    expected = jobs.newest_release_facts(spark, staging, out_dir=str(tmp_path / "batch"))
    columns = ["source_id", "published_at", *FACT_COLUMNS]
    assert rows(final, columns) == rows(expected, columns)


def test_name_stats_stream_equals_batch_profile(spark, data_dir, tmp_path):
    staging = str(tmp_path / "staging")
    out = str(tmp_path / "out")
    pieces = stage(data_dir, staging, "state_text_lines", 2)
    write_part(*pieces[0])
    streams.stream_name_stats(spark, staging, out_dir=out)
    write_part(*pieces[1])
    final = streams.stream_name_stats(spark, staging, out_dir=out)
    facts = jobs.ingest_text_lines(spark, staging, out_dir=str(tmp_path / "batch")).select(*FACT_COLUMNS)
    expected = build_profile(facts).table
    assert rows(final, expected.columns) == rows(expected, expected.columns)


def test_name_stats_stream_quarantines_and_survives_replay(spark, data_dir, tmp_path):
    staging = str(tmp_path / "staging")
    out = str(tmp_path / "out")
    root = os.path.join(out, "stream_name_stats")
    pieces = stage(data_dir, staging, "state_text_lines", 2)
    write_part(*pieces[0])
    streams.stream_name_stats(spark, staging, out_dir=out)
    write_part(*pieces[1])
    once = streams.stream_name_stats(spark, staging, out_dir=out)
    expected = rows(once, once.columns)
    # A crash after the profile was published but before the stream recorded
    # the batch as done: drop the newest commit marker so the batch replays.
    commits = os.path.join(root, "_checkpoints", "lines", "commits")
    newest = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(newest)))
    sidecar = os.path.join(commits, f".{newest}.crc")
    if os.path.exists(sidecar):
        os.remove(sidecar)
    replayed = streams.stream_name_stats(spark, staging, out_dir=out)
    assert rows(replayed, replayed.columns) == expected
    # Nothing new: a further run changes nothing.
    again = streams.stream_name_stats(spark, staging, out_dir=out)
    assert rows(again, again.columns) == expected
    quarantined = spark.read.parquet(os.path.join(root, "quarantine"))
    batch_root = str(tmp_path / "batch")
    jobs.ingest_text_lines(spark, staging, out_dir=batch_root)
    batch_rejects = read_current(spark, os.path.join(batch_root, "text_lines"), "quarantine")
    columns = ["ref_id", "file", "line_no", "line", "reason"]
    assert quarantined.count() > 0
    assert rows(quarantined, columns) == rows(batch_rejects, columns)


def test_archive_stream_keeps_a_newest_release_without_valid_lines(spark, tmp_path):
    import datetime
    import io
    import zipfile

    import pyarrow as pa

    def make_zip(text: str) -> bytes:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            archive.writestr("AK.TXT", text)
        return buffer.getvalue()

    def archive_table(rows):
        columns = ["archive_id", "source_id", "file_name", "published_at", "staged_at", "content"]
        return pa.table(
            {c: [r[i] for r in rows] for i, c in enumerate(columns)},
            schema=pa.schema(
                [
                    ("archive_id", pa.int64()),
                    ("source_id", pa.int64()),
                    ("file_name", pa.string()),
                    ("published_at", pa.timestamp("us")),
                    ("staged_at", pa.timestamp("us")),
                    ("content", pa.binary()),
                ]
            ),
        )

    # Made-up deliveries: feed 7's 2024 release holds only malformed lines,
    # and its 2023 release (valid lines) lands after it.
    day = datetime.datetime
    newer = (2, 7, "statefirstnames_2024_07.zip", day(2024, 3, 1), day(2024, 3, 2), make_zip("AK,F,2023,Ada\nAK,F,x,Ada,9\n"))
    other = (3, 8, "statefirstnames_2024_08.zip", day(2024, 3, 1), day(2024, 3, 2), make_zip("AK,M,2023,Bo,12\n"))
    older = (1, 7, "statefirstnames_2023_07.zip", day(2023, 3, 1), day(2024, 4, 1), make_zip("AK,F,2022,Ada,30\n"))
    staging = str(tmp_path / "staging")
    out = str(tmp_path / "out")
    folder = os.path.join(staging, "state_archives.parquet")
    os.makedirs(folder)
    pq.write_table(archive_table([newer, other]), os.path.join(folder, "part-00000.parquet"))
    streams.stream_archive_ingest(spark, staging, out_dir=out)
    pq.write_table(archive_table([older]), os.path.join(folder, "part-00001.parquet"))
    final = streams.stream_archive_ingest(spark, staging, out_dir=out)
    expected = jobs.newest_release_facts(spark, staging, out_dir=str(tmp_path / "batch"))
    columns = ["source_id", "published_at", *FACT_COLUMNS]
    assert rows(final, columns) == rows(expected, columns)
    assert [r["name"] for r in final.collect()] == ["Bo"]


def text_lines(lines, first_id=0):
    """Staged lines made up for the tests."""
    n = len(lines)
    return pa.table(
        {
            "line_id": pa.array(range(first_id, first_id + n), pa.int64()),
            "path": ["incoming/2024/b1/CA.txt"] * n,
            "line_no": pa.array(range(first_id + 1, first_id + n + 1), pa.int64()),
            "line": lines,
        }
    )


def test_profile_stream_starts_with_malformed_lines_only(spark, tmp_path):
    folder, out = str(tmp_path / "in" / "state_text_lines.parquet"), str(tmp_path / "out")
    os.makedirs(folder)
    write_part(folder, 0, text_lines(["not a fact", ""]))
    assert streams.stream_name_stats(spark, str(tmp_path / "in"), out_dir=out).count() == 0
    write_part(folder, 1, text_lines(["CA,F,2000,Ann,5", "CA,F,2001,Ann,6"], 2))
    for _ in range(2):
        got = streams.stream_name_stats(spark, str(tmp_path / "in"), out_dir=out).collect()
        assert [(r.name, r.overall_count) for r in got] == [("Ann", 11)]


def release(archive_id, source_id, year, text):
    """A made-up delivery of one feed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("CA.txt", text)
    when = datetime(year, 3, 1)
    return (archive_id, source_id, f"{archive_id}.zip", when, when, buffer.getvalue())


def test_archive_stream_keeps_rejects_of_other_feeds(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    first = [release(1, 10, 2023, "CA,F,2000,Ann,5\nbad\n")]
    second = [release(2, 20, 2023, "CA,F,2000,Bea,6\n")]
    third = [release(3, 10, 2024, "CA,F,2000,Ann,7\n")]
    for rows, rejected, births in ((first, 1, [5]), (second, 1, [5, 6]), (third, 0, [6, 7])):
        spark.createDataFrame(rows, ARCHIVES_SCHEMA).write.mode("append").parquet(f"{source}/state_archives.parquet")
        got = streams.stream_archive_ingest(spark, source, out_dir=out)
        assert sorted(r["count"] for r in got.collect()) == births
        assert read_current(spark, f"{out}/stream_archives", "quarantine").count() == rejected


def test_archive_stream_writes_only_feeds_with_a_newer_release(spark, tmp_path):
    source, out, known = str(tmp_path / "in"), str(tmp_path / "out"), set()
    batches = [
        ([release(1, 10, 2023, "CA,F,2000,Ann,5\n"), release(2, 20, 2023, "CA,F,2000,Bea,6\n")], ["source_id=10", "source_id=20"], [5, 6]),
        ([release(3, 20, 2024, "CA,F,2000,Bea,7\n"), release(4, 10, 2022, "CA,F,2000,Ann,1\n")], ["source_id=20"], [5, 7]),
        ([release(5, 20, 2022, "CA,F,2000,Bea,2\n")], [], [5, 7]),
    ]
    for rows, written, births in batches:
        spark.createDataFrame(rows, ARCHIVES_SCHEMA).write.mode("append").parquet(f"{source}/state_archives.parquet")
        reader = streams.stored_facts(spark, f"{out}/stream_archives")
        before = reader.count()
        got = streams.stream_archive_ingest(spark, source, out_dir=out)
        assert sorted(r["count"] for r in got.collect()) == births
        folders = set(tmp_path.glob("out/stream_archives/feed_facts/*/source_id=*"))
        assert sorted(f.name for f in folders - known) == written
        assert reader.count() == before  # its files are still there
        known = folders


def test_release_changes_between_releases_of_a_feed(spark, tmp_path):
    rows = [
        release(1, 10, 2022, "CA,F,2000,Ann,5\nCA,F,2000,Bea,6\n"),
        release(2, 10, 2023, "CA,F,2000,Ann,5\nCA,F,2000,Ann,2\nCA,F,2001,Cy,0\n"),
        release(3, 10, 2023, "CA,F,2000,Ann,99\n"),
        release(4, 20, 2023, "TX,M,2000,Dan,1\n"),
    ]
    spark.createDataFrame(rows, ARCHIVES_SCHEMA).write.parquet(f"{tmp_path}/state_archives.parquet")
    got = jobs.release_changes(spark, str(tmp_path)).collect()
    assert sorted((r.name, r.old_count, r.new_count, r.change) for r in got if r.name != "Cy") == [("Ann", 5, 7, 2), ("Bea", 6, None, -6)]
    assert [(r.old_count, r.new_count, r.change) for r in got if r.name == "Cy"] == [(None, 0, 0)]
