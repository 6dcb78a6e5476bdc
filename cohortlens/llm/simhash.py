"""Near-duplicate documents by SimHash, compared bit plane by bit plane.

A fingerprint takes one majority vote per bit over the hashes of a document's
word shingles, so similar texts differ in few of its 64 bits.  To find all
fingerprints within ``max_bits`` of each other without comparing every pair,
the bits are cut into ``max_bits + 2`` blocks: two fingerprints that close
agree in at least two whole blocks, so each pair of blocks is a join key.

Fingerprints that share a key are compared many at a time.  Their bits are
stored vertically (one plane per bit, 64 fingerprints per machine word); a
carry-save counter in bit planes of its own adds up the differing bits, and a
fingerprint is dropped from the comparison once all others exceed the radius.

Equal fingerprints are merged before the search, keys with very many
fingerprints are cut into parts that meet pair by pair, and each comparison
reports only enough links to keep its groups connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cohortlens.functions.shipping import ship_by_value
from cohortlens.llm.components import smallest_reachable
from cohortlens.llm.text import read_corpus
from cohortlens.session import materialize

ship_by_value(__name__)

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# Fingerprints of one key that are compared in one group, and at a time.
GROUP_ROWS = 4096
BATCH_ROWS = 1024
# Shingle hashes whose votes are counted at a time.
VOTE_BATCH = 1 << 15


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats included.

    A-Z count as a-z and words end at ASCII white space.  A text with fewer
    words is one shingle; a null text or one without words gives 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    total, votes = len(words) - n + 1, np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, total, VOTE_BATCH):
        count = min(VOTE_BATCH, total - start)
        hashes = np.fromiter((digest(s, HASH_SEED) for s in islice(shingles, count)), np.uint64, count).astype(">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > total).tobytes(), "big")


def with_fingerprints(rows: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``rows`` with their fingerprint ``print``, a signed long, in place of ``text``."""
    rows = rows.withColumn("doc_id", F.col("doc_id").cast("long"))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, words_per_shingle) for t in batch["text"]], np.uint64)
            yield batch.drop(columns="text").assign(print=prints.view(np.int64))

    return rows.mapInPandas(vote, StructType([*rows.drop("text").schema, StructField("print", LongType())]))


def close_pairs(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices ``i < j`` of fingerprints that differ in at most ``max_bits`` bits."""
    n = len(prints)
    width = -(-n // 64) * 8
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)
    planes = np.zeros((64, width), np.uint8)
    planes[:, : -(-n // 8)] = np.packbits(bits.T, axis=1)
    planes = planes.view(np.uint64)
    flip = np.where(bits.T == 1, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))

    # A query is compared with later fingerprints only: the others start as too far.
    later = np.zeros((n, width * 8), np.uint8)
    later[:, :n] = np.tri(n, n, 0, np.uint8) ^ 1
    far = ~np.packbits(later, axis=1).view(np.uint64)
    alive = np.arange(n)
    counter = [np.zeros_like(far) for _ in range(max(1, max_bits.bit_length()))]
    for plane in range(64):
        carry = planes[plane][None, :] ^ flip[plane][alive][:, None]
        for digit in range(len(counter)):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        far |= carry | _exceeds(counter, max_bits)
        if plane % 8 == 7:
            keep = ~(far == np.uint64(0xFFFFFFFFFFFFFFFF)).all(axis=1)
            if not keep.all():
                alive, far, counter = alive[keep], far[keep], [c[keep] for c in counter]
            if not len(alive):
                break
    near = np.unpackbits((~far).view(np.uint8), axis=1)
    rows, others = np.nonzero(near)
    return alive[rows], others


def _exceeds(counter: list[np.ndarray], most: int) -> np.ndarray:
    """Lanes whose bit-sliced count is greater than ``most``."""
    greater, equal = np.zeros_like(counter[0]), np.full_like(counter[0], 0xFFFFFFFFFFFFFFFF)
    for digit in reversed(range(len(counter))):
        if most >> digit & 1:
            equal = equal & counter[digit]
        else:
            greater, equal = greater | (equal & counter[digit]), equal & ~counter[digit]
    return greater


def _spanning_links(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Enough of the links ``a[i]-b[i]`` to keep the same nodes connected."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = x = root.get(up, up)
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        p, q = find(x), find(y)
        if p != q:
            root[max(p, q)] = min(p, q)
            kept.append((nodes[x], nodes[y]))
    return kept


def _link_groups(max_bits: int):
    """Compare the fingerprints of each run of equal keys, many short runs at a time."""

    def compare(node: np.ndarray, prints: np.ndarray) -> list[tuple[int, int]]:
        links = []
        for i in range(0, len(prints), BATCH_ROWS):
            for j in range(i, len(prints), BATCH_ROWS):
                one, two = slice(i, i + BATCH_ROWS), slice(j, j + BATCH_ROWS)
                part = np.concatenate([prints[one], prints[two]]) if j > i else prints[one]
                at = np.concatenate([node[one], node[two]]) if j > i else node[one]
                links += _spanning_links(at, *close_pairs(part, max_bits))
        return links

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: pd.DataFrame | None = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            ends = np.flatnonzero(np.diff(rows["key"].to_numpy()) != 0) + 1
            start = 0
            while len(ends) and ends[-1] - start >= BATCH_ROWS:
                fits = ends[(ends > start) & (ends <= start + BATCH_ROWS)]
                end = fits[-1] if len(fits) else ends[ends > start][0]
                part = rows.iloc[start:end]
                yield pd.DataFrame(compare(part["node"].to_numpy(), part["print"].to_numpy().view(np.uint64)), columns=["a", "b"])
                start = end
            rest = rows.iloc[start:]
        if rest is not None and len(rest):
            yield pd.DataFrame(compare(rest["node"].to_numpy(), rest["print"].to_numpy().view(np.uint64)), columns=["a", "b"])

    return link


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one row ``(node, print)`` per distinct fingerprint.
    """
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (high - low)) - 1) << low for low, high in zip(edges, edges[1:], strict=False)]
    keys = [
        F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(_signed(masks[x] | masks[y]))))
        for i, (x, y) in enumerate(combinations(range(blocks), 2))
    ]
    keyed = prints.select("node", "print", F.explode(F.array(*keys)).alias("key"))
    groups = keyed.groupBy("key").count().where("count > 1")
    parts = F.ceil(F.col("count") / (GROUP_ROWS // 2)).cast("int")
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    # A row of part p meets every part q: both go to the group (min, max).
    meeting = F.explode(
        F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1),
            lambda q: F.when(F.col("parts") == 1, F.col("key")).otherwise(F.xxhash64("key", F.least("part", q), F.greatest("part", q))),
        )
    )
    rows = (
        keyed.join(groups.select("key", parts.alias("parts")), "key")
        .withColumn("part", part)
        .select("node", "print", meeting.alias("key"))
    )
    return (
        rows.repartition("key").sortWithinPartitions("key").mapInPandas(_link_groups(max_bits), "a long, b long").distinct()
    )


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_duplicates(rows: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, print, group, component_id)`` for rows with ``doc_id`` and ``text``.

    ``group`` is the smallest fingerprint that can be reached over links of at
    most ``max_bits`` differing bits, and ``component_id`` the smallest
    ``doc_id`` in the group, null if it has no id at all.  Documents without
    words share the fingerprint 0 and are linked like any others.  Repeated rows
    and other columns stay.
    """
    prints = materialize(with_fingerprints(rows, words_per_shingle))
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("least_id"))
    links = near_links(distinct.select(F.col("print").alias("node"), "print"), max_bits)
    groups = smallest_reachable(links).select(F.col("node").alias("print"), F.col("component_id").alias("group"))
    classes = materialize(distinct.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print")))
    ids = classes.groupBy("group").agg(F.min("least_id").alias("component_id"))
    return prints.join(classes.join(ids, "group").drop("least_id"), "print").select(*prints.columns, "group", "component_id")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_corpus(spark, source_dir).select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
