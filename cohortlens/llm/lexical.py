"""Ranked search for texts by weighted terms, over posting lists cut into blocks.

Documents are searched in shards, each within one task.  A posting list holds
the documents of one term.  It is cut into blocks of documents that resemble each
other, and a block is summed up by the greatest value of each term in any of its
documents.  The summary times the weights of a query is an exact upper bound for
every document of the block, so a block is skipped only if none of its documents
can enter the result; the others are scored in full.

Values of terms, weights and scores are whole numbers, so results don't depend on
how documents are dealt out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.shipping import ship_by_value
from cohortlens.llm.text import read_corpus
from cohortlens.session import materialize

ship_by_value(__name__)

# Every ASCII sign but letters and digits ends a term.
TERM_BYTES = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()
TOP = 20
# Queries and distinct terms that are searched in one pass over the documents.
QUERIES_AT_ONCE = 2_000
TERMS_AT_ONCE = 200_000
SHARD_ROWS = 8_192
BLOCK_ROWS = 32
SKETCH = 16
# The value of a term in a document is below 1,000,000, however often it occurs.
VALUE_BITS = 20
NO_ID = np.iinfo(np.int64).max


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text, A-Z in lower case: runs of letters, digits and signs beyond ASCII."""
    return text.translate(TERM_BYTES).split() if text else []


def query_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, Counter]]]:
    """Queries ``(item_id, terms)`` in blocks of bounded size.

    Texts that share an id are one query with the terms of all; repeated rows count once.
    """
    texts = items.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    block, terms = [], set()
    for row in texts.groupBy("item_id").agg(F.collect_list("text").alias("texts")).toLocalIterator():
        found = Counter(term for text in row.texts for term in terms_of(bytes(text)))
        if block and (len(block) >= QUERIES_AT_ONCE or len(terms) + len(found) > TERMS_AT_ONCE):
            yield block
            block, terms = [], set()
        block.append((row.item_id, found))
        terms.update(found)
    if block:
        yield block


def term_vectors(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, counts)``: all terms counted, and those of ``terms`` by number."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, rows, numbers = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                words = terms_of(text)
                mine = [known[w] for w in words if w in known]
                sizes.append(len(words))
                rows.append(len(mine))
                numbers += mine
            width = len(known) + 1
            keys = np.repeat(np.arange(len(rows)), rows) * width + np.array(numbers, np.int64)
            keys, counts = np.unique(keys, return_counts=True)
            ends = np.searchsorted(keys, np.arange(len(rows) + 1) * width).astype(np.int32)
            vectors = [pa.ListArray.from_arrays(ends, v) for v in ((keys % width).astype(np.int32), counts.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *vectors], ["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions ``start .. start + size - 1`` of all runs, one after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values``; runs may be empty."""
    reached = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return reached[ends] - reached[ends - sizes]


class Shard:
    """Posting lists over some documents, cut into blocks when they are first searched."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int):
        self.ids, self.sizes, self.terms, self.values, self.width = ids, sizes, terms, values, width
        self.starts = np.cumsum(sizes) - sizes
        rows, order = np.repeat(np.arange(len(ids)), sizes), np.argsort(terms, kind="stable")
        self.postings = rows[order]
        self.lists = np.searchsorted(terms[order], np.arange(width + 1))
        self.greatest = np.zeros(width, np.int64)
        np.maximum.at(self.greatest, terms, values)
        signs = np.random.default_rng(0).choice(np.array([-1, 1], np.float32), (width, SKETCH))
        sketch = np.zeros((len(ids), SKETCH), np.float32)
        filled = sizes > 0
        if filled.any():
            sketch[filled] = np.add.reduceat(signs[terms] * values[:, None].astype(np.float32), self.starts[filled])
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1)
        self.blocks: dict[int, tuple] = {}

    def block_list(self, term: int) -> tuple:
        """Documents of a term by block, block sizes, and the summaries: terms, greatest values, entries per block."""
        if term not in self.blocks:
            docs = self.postings[self.lists[term] : self.lists[term + 1]]
            centres = docs[:: BLOCK_ROWS]
            block = np.argmax(self.sketch[docs] @ self.sketch[centres].T, axis=1)
            docs, block = docs[np.argsort(block, kind="stable")], np.sort(block)
            _, block, members = np.unique(block, return_inverse=True, return_counts=True)
            entries = _runs(self.starts[docs], self.sizes[docs])
            # Block, term and value in one number: once sorted, the last of each block and term has the greatest value.
            packed = np.repeat(block, self.sizes[docs]) * self.width + self.terms[entries] << VALUE_BITS | self.values[entries]
            packed.sort()
            keys = packed >> VALUE_BITS
            last = np.append(keys[1:] != keys[:-1], True)
            keys, summary = keys[last], packed[last] & (1 << VALUE_BITS) - 1
            self.blocks[term] = docs, members, keys % self.width, summary, np.bincount(keys // self.width, minlength=len(members))
        return self.blocks[term]

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of documents."""
        entries = _runs(self.starts[docs], self.sizes[docs])
        return _sums(self.values[entries] * weights[self.terms[entries]], self.sizes[docs])

    def search(self, terms: np.ndarray, factors: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge this shard's best documents into ``best``, ``(scores, ids)`` in order of rank.

        Lists are visited by the most that their term can add.  A document that
        was in no earlier list holds none of the earlier terms, so only the
        later terms count towards its bound.
        """
        most = factors * self.greatest[terms]
        order = np.argsort(-most, kind="stable")
        terms, factors, most = terms[order], factors[order], most[order]
        weights, later = np.zeros(self.width, np.int64), np.zeros(self.width, np.int64)
        weights[terms] = later[terms] = factors
        left, seen = int(most.sum()), np.zeros(len(self.ids), bool)
        for term, add in zip(terms.tolist(), most.tolist(), strict=True):
            least = int(best[0][-1]) if len(best[0]) == top else 1
            if left < least or not add:
                break
            docs, members, summed, summary, entries = self.block_list(term)
            bounds = _sums(summary * later[summed], entries)
            docs = docs[np.repeat(bounds >= least, members)]
            docs = docs[~seen[docs]]
            seen[docs] = True
            found = self.scores(docs, weights)
            hit = found >= least
            scores, ids = np.concatenate([best[0], found[hit]]), np.concatenate([best[1], self.ids[docs[hit]]])
            ranked = np.lexsort((ids, -scores))[:top]
            best = scores[ranked], ids[ranked]
            later[term], left = 0, left - add
        return best


def _search_task(queries: list[tuple], documents: int, total: int, width: int, top: int):
    """Function that searches the term vectors of one task for all queries."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for whole in batches:
            for start in range(0, whole.num_rows, SHARD_ROWS):
                batch = whole.slice(start, SHARD_ROWS)
                sizes = np.array(batch.column("terms").value_lengths(), np.int64)
                counts = np.array(batch.column("counts").flatten(), np.int64)
                length = 75 + 25 * np.array(batch.column("n"), np.int64) * documents // max(total, 1)
                values = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(length, sizes))
                ids = np.array(batch.column("doc_id").fill_null(NO_ID), np.int64)
                shard = Shard(ids, sizes, np.array(batch.column("terms").flatten(), np.int64), values, width)
                best = [shard.search(terms, factors, b, top) for (_, terms, factors), b in zip(queries, best, strict=True)]
        for (item, _, _), (scores, ids) in zip(queries, best, strict=True):
            found = [pa.array([item] * len(ids), pa.int64()), pa.array(ids, mask=ids == NO_ID), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(found, ["item_id", "doc_id", "score"])

    return search


def search_block(docs: DataFrame, queries: list[tuple[int | None, Counter]], top: int) -> DataFrame:
    """Candidates ``(item_id, doc_id, score)`` of one block of queries: the best of every task."""
    numbers = {term: i for i, term in enumerate(sorted({t for _, terms in queries for t in terms}))}
    vectors = materialize(term_vectors(docs, numbers))
    documents, total = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(numbers))]
    plans = []
    for item, terms in queries:
        mine = np.array([numbers[t] for t in terms], np.int64)
        factors = np.array([weight[numbers[t]] * n for t, n in terms.items()], np.int64)
        plans.append((item, mine[factors > 0], factors[factors > 0]))
    search = _search_task(plans, documents, total, max(len(numbers), 1), top)
    return vectors.where("size(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents of each item with a score above 0.

    A term counts more the fewer documents hold it, and the more often it occurs
    in a document, which levels off, sooner in short documents.  Equal scores are
    ranked by ``doc_id``; documents without an id come last among them.  Null and
    empty texts match nothing, and repeated documents are ranked each.
    """
    found = [search_block(docs, queries, top) for queries in query_blocks(items)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_documents(read_corpus(spark, source_dir), read_corpus(spark, source_dir, "benchmark"))
