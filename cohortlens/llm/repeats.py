"""Remove long passages that occur more than once in a corpus, byte for byte.

Sorted suffixes bring equal passages together, and their common prefixes tell
how long they are.  For a collection of texts the suffixes can be sorted column
by column: each round inserts one symbol of every text, and the order (that is,
the Burrows-Wheeler transform) and the common prefixes follow from those of the
round before.

Rounds over whole documents would be as many as the longest document has bytes,
and all documents would have to meet.  So the texts are cut into overlapping
pieces first, in a way that equal passages are cut alike: every window of
``length`` bytes belongs to the smallest hash within it, its anchor, and a
piece holds the windows of one anchor.  Pieces whose anchors are equal are
aligned at them, and only these meet.  As equal windows stand in the same column
of aligned pieces, a round has to order suffixes of that column only.

Equal texts are handled as one text with a number of copies.  Anchors that very
many pieces share are not gathered: their windows are counted by hash instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.shipping import ship_by_value
from cohortlens.llm.text import read_corpus
from cohortlens.session import materialize

ship_by_value(__name__)

LENGTH = 400
# Bytes of a text that are hashed at a time, pieces that are sorted together
# (unless one anchor has more), and the most pieces of one anchor.
SLAB_BYTES = 1 << 19
BATCH_ROWS, GROUP_ROWS = 8192, 50_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256).astype(np.uint64)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base)]))


_UP, _DOWN = _powers(_BASE, SLAB_BYTES), _powers(_BASE_INVERSE, SLAB_BYTES)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """64-bit hashes of all stretches of ``width`` bytes (at most ``SLAB_BYTES`` in all)."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * _UP[: len(data)])])
    found = (total[width:] - total[:-width]) * _DOWN[: len(data) - width + 1]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def anchors(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of ``text`` as arrays ``(key, start, lead, size)``.

    ``key`` is the anchor's hash and ``lead`` its distance from the start of the piece.
    """
    width = max(1, length // 12)
    span = length - width + 1
    data = np.frombuffer(text, np.uint8)
    step = SLAB_BYTES - length
    for low in range(0, max(0, len(data) - length + 1), step):
        hashes = window_hashes(data[low : low + step + length - 1], width)
        # The place breaks ties, so that the leftmost of equal hashes is the anchor.
        marked = (hashes & ~np.uint64(SLAB_BYTES * 2 - 1)) | np.arange(len(hashes), dtype=np.uint64)
        blocks = np.full(-(-len(marked) // span) * span, np.iinfo(np.uint64).max)
        blocks[: len(marked)] = marked
        blocks = blocks.reshape(-1, span)
        before = np.minimum.accumulate(blocks, axis=1).ravel()
        after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(hashes) - span + 1
        place = np.minimum(after[:windows], before[span - 1 : span - 1 + windows]) & np.uint64(SLAB_BYTES * 2 - 1)
        place = place.astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], windows) - 1
        at = place[first]
        yield hashes[at].view(np.int64), first + low, at - first, last - first + length


def repeated_windows(pieces: list[bytes], lead: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts that occur in another piece of the same group, as ``(piece, first, last)``.

    Columns are inserted from right to left.  ``order`` lists the pieces by
    group and by their suffixes from the current column on, ``common`` the
    length of the prefix that each suffix shares with the one before it.
    """
    n, left = len(pieces), int(lead.max())
    sizes = np.fromiter(map(len, pieces), np.int64, n)
    width = left + int((sizes - lead).max())
    columns = np.zeros((width, n), np.int64)
    for i, piece in enumerate(pieces):
        begin = left - lead[i]
        columns[begin : begin + len(piece), i] = np.frombuffer(piece, np.uint8) + np.int64(1)
    order, common = np.argsort(group, kind="stable"), np.zeros(n + 1, np.int64)
    rank = np.unique(group, return_inverse=True)[1].astype(np.int64) << 9
    starts = width - length + 1
    hits = np.zeros((starts + 1, n), bool)
    for column in range(width - 1, -1, -1):
        symbols = (columns[column] + rank)[order]
        to = np.argsort(symbols, kind="stable")
        same = np.flatnonzero(symbols[to[1:]] == symbols[to[:-1]])
        # Shortest prefix between two neighbours that had others between them.
        between = np.column_stack([to[same] + 1, to[same + 1] + 1]).ravel()
        shortest = np.minimum.reduceat(common, between)[::2] if len(same) else same
        common = np.zeros(n + 1, np.int64)
        common[same + 1] = np.minimum(shortest + 1, length)
        order = order[to]
        if column < starts:
            equal = np.flatnonzero(common == length)
            hits[column, order[equal]] = hits[column, order[equal - 1]] = True
    # Windows that reach beyond their piece are not its own.
    begin = left - lead
    at = np.arange(starts + 1)[:, None]
    hits &= (at >= begin) & (at <= begin + sizes - length)
    change = np.diff(hits.T.astype(np.int8), axis=1, prepend=0)
    piece, first = np.nonzero(change == 1)
    last = np.nonzero(change == -1)[1] - 1
    return piece, first - begin[piece], last - begin[piece]


def _sort_groups(length: int):
    """Spans of repeated windows in rows that come sorted by ``key``."""

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        piece, first, last = repeated_windows(rows["piece"].tolist(), rows["lead"].to_numpy(np.int64), rows["key"].to_numpy(), length)
        start = rows["start"].to_numpy()[piece]
        return pd.DataFrame({"text_id": rows["text_id"].to_numpy()[piece], "low": start + first, "high": start + last + length})

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: pd.DataFrame | None = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            ends = np.flatnonzero(np.diff(rows["key"].to_numpy()) != 0) + 1
            start = 0
            while len(ends) and ends[-1] - start >= BATCH_ROWS:
                fits = ends[(ends > start) & (ends <= start + BATCH_ROWS)]
                end = fits[-1] if len(fits) else ends[ends > start][0]
                yield spans(rows.iloc[start:end])
                start = end
            rest = rows.iloc[start:]
        if rest is not None and len(rest):
            yield spans(rest)

    return sort


def _text_id(text: str) -> Column:
    return F.unhex(F.md5(F.col(text)))


def repeated_spans(texts: DataFrame, length: int = LENGTH, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Bytes of distinct texts that lie in a window found elsewhere, as ``(text_id, data, spans)``.

    ``texts`` has ``(text_id, data)``, where copies of a text count as one.
    ``spans`` are ``(low, high)`` in any order and may overlap; texts without
    any are left out.

    Only places are stored on the way.  Whole texts are dealt out once, by
    ``text_id``: the same shuffle serves to cut the pieces and to return the data.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text_id, data in zip(batch["text_id"], batch["data"], strict=True):
                for key, start, lead, size in anchors(data, length):
                    yield pd.DataFrame({"text_id": text_id, "key": key, "start": start, "lead": lead, "size": size})

    long_texts = texts.where(F.octet_length("data") >= length)
    found = long_texts.mapInPandas(_joined(cut), "text_id binary, key long, start int, lead int, size int").distinct()
    keys = found.groupBy("key").count().where("count > 1")
    piece = F.struct("key", "start", "lead", "size", (F.col("count") > group_rows).alias("hot"))
    wanted = materialize(found.join(keys, "key").groupBy("text_id").agg(F.collect_list(piece).alias("pieces")))
    held = long_texts.dropDuplicates(["text_id"])
    pieces = held.join(wanted, "text_id").select("text_id", "data", F.explode("pieces").alias("p")).select(
        "text_id", "p.*", F.substring("data", F.col("p.start") + 1, F.col("p.size")).alias("piece")
    )
    met = pieces.where("not hot").select("key", "text_id", "start", "lead", "piece").repartition("key").sortWithinPartitions("key")
    spans = met.mapInPandas(_sort_groups(length), "text_id binary, low int, high int")
    spans = spans.union(_counted_windows(pieces.where("hot"), length))
    return held.join(spans.groupBy("text_id").agg(F.collect_list(F.struct("low", "high")).alias("spans")), "text_id")


def _joined(cut):
    """``cut`` with its many small results joined to tables of some size."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for part in cut(batches):
            held.append(part)
            if len(held) >= 1000:
                yield pd.concat(held)
                held = []
        if held:
            yield pd.concat(held)

    return rows


def _counted_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Spans of repeated windows in pieces of very common anchors, found by counting 128-bit hashes."""
    windows = pieces.select(
        "text_id", "start", "piece", F.explode(F.sequence(F.lit(0), F.col("size") - length)).alias("at")
    ).select("text_id", (F.col("start") + F.col("at")).alias("low"), F.unhex(F.md5(F.substring("piece", F.col("at") + 1, F.lit(length)))).alias("window"))
    common = windows.groupBy("window").count().where("count > 1").select("window")
    return windows.join(common, "window").select("text_id", "low", (F.col("low") + length).alias("high"))


def remove_repeats(documents: DataFrame, length: int = LENGTH, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` for rows with ``doc_id`` and ``text``.

    A byte is removed if a string of ``length`` bytes that covers it also
    starts at any other place of the corpus, in the same text or in another.
    A null text counts as an empty one.  Repeated rows are texts of their own,
    so all of a long text that is there twice is removed.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    documents = documents.select("doc_id", data.alias("data")).withColumn("text_id", _text_id("data"))
    copies = documents.groupBy("text_id").count()

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text_id, text, spans in batch.itertuples(index=False):
                kept, at, removed, runs = hashlib.sha256(), 0, 0, 0
                for low, high in sorted((s["low"], s["high"]) for s in spans):
                    if low > at or not runs:
                        kept.update(text[at:low])
                        runs, at = runs + 1, low
                    removed, at = removed + max(0, high - at), max(at, high)
                kept.update(text[at:])
                rows.append((text_id, removed, runs, kept.hexdigest()))
            yield pd.DataFrame(rows, columns=["text_id", "removed", "runs", "sha"])

    changed = repeated_spans(documents.select("text_id", "data"), length, group_rows).mapInPandas(keep, "text_id binary, removed long, runs long, sha string")
    size = F.octet_length("data").cast("long")
    twice = (F.col("count") > 1) & (F.col("n_bytes") >= length)
    return (
        documents.select("doc_id", "text_id", size.alias("n_bytes"), F.sha2("data", 256).alias("whole"))
        .join(copies, "text_id")
        .join(changed, "text_id", "left")
        .select(
            "doc_id",
            "n_bytes",
            F.when(twice, F.col("n_bytes")).otherwise(F.coalesce("removed", F.lit(0))).cast("long").alias("n_removed"),
            F.when(twice, 1).otherwise(F.coalesce("runs", F.lit(0))).cast("long").alias("n_spans"),
            F.when(twice, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("sha", "whole")).alias("kept_sha256"),
        )
    )


def without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes that occur elsewhere are removed."""
    return remove_repeats(read_corpus(spark, source_dir))
