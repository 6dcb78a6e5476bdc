"""Approximate nearest neighbours by inner product, on robust-pruned graphs.

Vectors are dealt into shards, and each shard gets a directed graph of its own.
A vector is inserted by a greedy search that proposes neighbours; pruning keeps
the nearest one and drops those that are much nearer to a kept neighbour than
to the vector, so that the few edges left point in different directions.  A
query walks every shard's graph with a beam of candidates, and the best finds
of all shards are merged.

Inner products become distances by one more coordinate, which gives all indexed
vectors of a shard the same length.  Equal vectors are one node of the graph.
Searches and insertions run for many vectors at a time.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.shipping import ship_by_value
from cohortlens.llm.text import read_corpus
from cohortlens.session import materialize

ship_by_value(__name__)

NEIGHBOURS = 20
QUERY_EVERY = 20

# Vectors in one shard, edges of a node, width of the beam, and how much nearer
# (in squared distance) a kept neighbour must be for an edge to be dropped.
SHARD_ROWS = 8192
EDGES, BEAM, RELAXED = 32, 64, 1.44
BATCH_ROWS = 512
QUERY_BLOCK = 8192


def beam_search(graph: np.ndarray, points: np.ndarray, queries: np.ndarray, entry: int, beam: int) -> np.ndarray:
    """The ``beam`` nodes nearest to each query that a greedy walk finds, nearest first (-1: none).

    ``graph`` holds the neighbours of each node, -1 where it has fewer.
    """
    n, rows = len(queries), np.arange(len(queries))[:, None]
    lengths = (points * points).sum(axis=1)
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, -1] = True  # node -1
    seen[:, entry] = True
    ids = np.full((n, beam), -1, np.int64)
    far = np.full((n, beam), np.inf, np.float32)
    ids[:, 0], far[:, 0] = entry, lengths[entry] - 2 * (queries @ points[entry])
    done = ids < 0
    while True:
        left = np.flatnonzero(~done.all(axis=1))
        if not len(left):
            return ids
        at = (~done[left]).argmax(axis=1)
        done[left, at] = True
        new = graph[ids[left, at]]
        fresh = ~seen[left[:, None], new]
        seen[left[:, None], new] = True
        gap = lengths[new] - 2 * np.einsum("ijk,ik->ij", points[new], queries[left])
        gap[~fresh] = np.inf
        every = np.concatenate([far[left], gap], axis=1)
        order = np.argsort(every, axis=1, kind="stable")[:, :beam]
        pick = rows[: len(left)], order
        far[left] = every[pick]
        ids[left] = np.where(np.isfinite(far[left]), np.concatenate([ids[left], new], axis=1)[pick], -1)
        done[left] = np.concatenate([done[left], ~fresh], axis=1)[pick] | (ids[left] < 0)


def robust_prune(points: np.ndarray, nodes: np.ndarray, proposed: np.ndarray, edges: int) -> np.ndarray:
    """Up to ``edges`` diverse neighbours for each of ``nodes`` out of its row of ``proposed`` (-1: none)."""
    ids = np.sort(proposed, axis=1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
    ids[ids == nodes[:, None]] = -1
    near = points[ids]
    own = ((near - points[nodes][:, None]) ** 2).sum(axis=2)
    own[ids < 0] = np.inf
    lengths = (near * near).sum(axis=2)
    between = lengths[:, :, None] + lengths[:, None, :] - 2 * near @ near.transpose(0, 2, 1)
    kept, rows = np.full((len(nodes), edges), -1, np.int64), np.arange(len(nodes))
    left = own.copy()
    for edge in range(edges):
        best = left.argmin(axis=1)
        some = np.isfinite(left[rows, best])
        if not some.any():
            break
        kept[some, edge] = ids[rows, best][some]
        left[RELAXED * between[rows, best] <= own] = np.inf
        left[rows, best] = np.inf
    return kept


def build_graph(points: np.ndarray, edges: int = EDGES, beam: int = BEAM) -> tuple[np.ndarray, int]:
    """Neighbours of every point, and the node where searches start."""
    n = len(points)
    graph = np.full((n, edges), -1, np.int64)
    entry = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = np.random.default_rng(n).permutation(n)
    order = np.concatenate([[entry], order[order != entry]])
    start = 1
    while start < n:
        batch = order[start : start + min(start, BATCH_ROWS)]
        found = beam_search(graph, points, points[batch], entry, beam)
        graph[batch] = robust_prune(points, batch, found, edges)
        # Edges back: nodes that gain proposals are pruned anew.
        source, target = np.repeat(batch, edges), graph[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        for low in range(0, int(count.max(initial=0)), edges):
            more = count > low
            place = first[more, None] + low + np.arange(edges)
            back = np.where(place < (first + count)[more, None], source[np.minimum(place, len(source) - 1)], -1)
            graph[nodes[more]] = robust_prune(points, nodes[more], np.concatenate([graph[nodes[more]], back], axis=1), edges)
        start += len(batch)
    return connect(graph, points, entry), entry


def connect(graph: np.ndarray, points: np.ndarray, entry: int) -> np.ndarray:
    """``graph`` with one more place for an edge per node, so that every node can be reached from ``entry``.

    Pruning may cut nodes off.  Each is linked from the nearest node that is within reach and has its place free.
    """
    n, extra, lengths = len(points), np.full(len(points), -1, np.int64), (points * points).sum(axis=1)
    reached, new = np.zeros(n + 1, bool), np.array([entry])
    reached[-1] = True  # node -1
    while True:
        while len(new):
            reached[new] = True
            new = np.unique(graph[new])
            new = new[~reached[new]]
        lost = np.flatnonzero(~reached)[:BATCH_ROWS]
        if not len(lost):
            return np.column_stack([graph, extra])
        free = np.flatnonzero(reached[:-1] & (extra < 0))
        near = free[(lengths[free] - 2 * points[lost] @ points[free].T).argmin(axis=1)]
        near, first = np.unique(near, return_index=True)
        extra[near] = new = lost[first]


def _with_equal_length(vectors: np.ndarray) -> np.ndarray:
    lengths = (vectors * vectors).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(0, lengths.max(initial=0) - lengths))]).astype(np.float32)


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has only finite components, not all of them zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query, as ``(query_id, rank, vec_id, score)``.

    ``vectors`` and ``queries`` have ``(vec_id, vector)``, ids unique and
    vectors (arrays of doubles) of one length.  A query's own id is no
    candidate.  Vectors that are null or zero, or hold null or non-finite
    components, take no part.  Ties go to the smaller id.
    """
    # Of equal vectors only the first k + 1 ids can be among a query's results.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    firsts = _usable(vectors).where("vec_id is not null").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    nodes = materialize(firsts.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    shards = max(1, round(nodes.count() / SHARD_ROWS))
    nodes = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))

    def index(shard: pd.DataFrame) -> pd.DataFrame:
        graph, entry = build_graph(_with_equal_length(np.stack(shard["vector"].to_list())))
        return shard.assign(node=np.arange(len(shard)), edges=list(graph), entry=entry)

    schema = "vector array<double>, ids array<long>, shard int, node int, edges array<long>, entry int"
    graphs = materialize(nodes.groupBy("shard").applyInPandas(index, schema))

    asked = materialize(_usable(queries).where("vec_id is not null"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    # Every block of queries meets every shard.
    spread = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    met = graphs.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        shard = shard.sort_values("node")
        vectors, wanted = np.stack(shard["vector"].to_list()), np.stack(block["vector"].to_list())
        points, graph = _with_equal_length(vectors), np.stack(shard["edges"].to_list())
        padded = np.column_stack([wanted, np.zeros(len(wanted))]).astype(np.float32)
        parts = []
        for at in range(0, len(block), BATCH_ROWS):
            found = beam_search(graph, points, padded[at : at + BATCH_ROWS], int(shard["entry"].iloc[0]), max(BEAM, 2 * k))
            rows, columns = np.nonzero(found >= 0)
            hit = found[rows, columns]
            scores = np.einsum("ij,ij->i", vectors[hit], wanted[at + rows])
            parts.append(pd.DataFrame({"query_id": block["vec_id"].to_numpy()[at + rows], "vec_id": shard["ids"].to_numpy()[hit], "score": scores}))
        every = pd.concat(parts).explode("vec_id").astype({"vec_id": "int64"})
        every = every[every["query_id"] != every["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return every.groupby("query_id").head(k)

    found = met.groupBy("shard", "block").cogroup(spread.groupBy("shard", "block")).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every row whose id is divisible by 20."""
    vectors = read_corpus(spark, source_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
