"""Approximate nearest neighbours by inner product, over robustly pruned graphs.

Vectors are dealt to shards of bounded size, and each shard gets a directed graph.
A vector's neighbours are proposed by a greedy search for it in the graph so far
and pruned by relaxed distance: a candidate goes if a kept neighbour is clearly
nearer to it. Queries walk every shard's graph with a beam and keep the best.
Equal vectors are one node that carries its smallest ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a shard and queries of a block, on average at most.
SHARD = 4096
DEGREE = 24
BUILD_BEAM = 64
SEARCH_BEAM = 160
#: How much nearer, in distance, a kept neighbour must be for a candidate to go.
RELAX = 1.2
_STEP = 512


def _flattened(x: np.ndarray) -> np.ndarray:
    """Vectors with a further component that gives all the same length, so that nearest means largest product."""
    squares = (x * x).sum(1)
    return np.hstack([x, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]]).astype(np.float32)


def beam_search(points: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes nearest to each query that a greedy walk finds, nearest first, and their squared distances.

    All queries walk at once. Missing nodes are -1 at infinite distance.
    """
    n, rows = len(queries), np.arange(len(queries))[:, None]
    ids = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf, np.float32)
    done = np.ones((n, beam), bool)
    seen = np.zeros((n, len(points) + 1), bool)
    ids[:, 0], done[:, 0], seen[:, entry], seen[:, -1] = entry, False, True, True
    far[:, 0] = ((queries - points[entry]) ** 2).sum(1)
    while True:
        at = np.where(done, np.inf, far).argmin(1)
        open_rows = np.flatnonzero(~done[rows[:, 0], at])
        if not len(open_rows):
            return ids, far
        r = open_rows[:, None]
        done[open_rows, at[open_rows]] = True
        near = edges[ids[open_rows, at[open_rows]]]
        fresh = ~seen[r, near]
        seen[r, near] = True
        gap = points[near] - queries[open_rows][:, None]
        distance = np.where(fresh, np.einsum("brd,brd->br", gap, gap), np.inf)
        all_ids = np.hstack([ids[open_rows], np.where(fresh, near, -1)])
        all_far = np.hstack([far[open_rows], distance]).astype(np.float32)
        all_done = np.hstack([done[open_rows], ~fresh])
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        k = np.arange(len(open_rows))[:, None]
        ids[open_rows], far[open_rows], done[open_rows] = all_ids[k, best], all_far[k, best], all_done[k, best]


def pruned(points: np.ndarray, candidates: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` neighbours of each row from candidates sorted by distance; -1 fills up."""
    n, rows = len(candidates), np.arange(len(candidates))
    near = points[candidates]
    squares = (near * near).sum(2)
    between = squares[:, :, None] + squares[:, None] - 2 * near @ near.transpose(0, 2, 1)
    left = (candidates >= 0) & np.isfinite(distances)
    kept = np.full((n, DEGREE), -1)
    for k in range(DEGREE):
        first = left.argmax(1)
        some = left[rows, first]
        if not some.any():
            break
        kept[some, k] = candidates[some, first[some]]
        left &= RELAX**2 * between[rows, first] > distances
        left[rows, first] = False
    return kept


def build_graph(points: np.ndarray) -> np.ndarray:
    """Neighbours of every node, entered at node 0; nodes join in growing batches."""
    n = len(points)
    edges = np.full((n + 1, DEGREE), -1)
    start = 1
    while start < n:
        new = np.arange(start, min(n, start + min(start, _STEP)))
        ids, far = beam_search(points, edges, 0, points[new], BUILD_BEAM)
        edges[new] = pruned(points, ids, far)
        source, slot = np.nonzero(edges[new] >= 0)
        _link_back(points, edges, edges[new][source, slot], new[source])
        start = new[-1] + 1
    return edges[:n]


def _link_back(points: np.ndarray, edges: np.ndarray, targets: np.ndarray, sources: np.ndarray) -> None:
    """Add each source to its target's neighbours; who then has too many is pruned."""
    gap = ((points[targets] - points[sources]) ** 2).sum(1)
    order = np.lexsort((gap, targets))
    targets, sources = targets[order], sources[order]
    nodes, first, counts = np.unique(targets, return_index=True, return_counts=True)
    place = np.arange(len(targets)) - np.repeat(first, counts)
    wide = np.full((len(nodes), DEGREE + min(int(counts.max()), 2 * DEGREE)), -1)
    wide[:, :DEGREE] = edges[nodes]
    fits = place < wide.shape[1] - DEGREE
    wide[np.repeat(np.arange(len(nodes)), counts)[fits], DEGREE + place[fits]] = sources[fits]
    gap = points[wide] - points[nodes][:, None]
    distance = np.where(wide >= 0, np.einsum("brd,brd->br", gap, gap), np.inf)
    order = np.argsort(distance, axis=1, kind="stable")
    rows = np.arange(len(nodes))[:, None]
    wide, distance = wide[rows, order], distance[rows, order]
    few = (wide >= 0).sum(1) <= DEGREE
    edges[nodes] = np.where(few[:, None], wide[:, :DEGREE], pruned(points, wide, distance))


def _index(shard: pd.DataFrame) -> pd.DataFrame:
    """Add each node's neighbours (as positions in the shard) to the nodes of one shard."""
    shard = shard.reset_index(drop=True)
    points = _flattened(np.stack(shard["vector"]))
    edges = build_graph(points)
    return shard.assign(position=np.arange(len(shard)), edges=list(edges.astype(np.int32)))


def _search(k: int):
    def search(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        """The best ``k`` ids of one shard for each query of one block."""
        none = pd.DataFrame({"query": np.empty(0, np.int64), "vec": np.empty(0, np.int64), "score": np.empty(0)})
        if not len(index) or not len(asked):
            return none
        index = index.sort_values("position")
        vectors, ids = np.stack(index["vector"]), index["ids"].tolist()
        points, edges = _flattened(vectors), np.stack(index["edges"])
        found = []
        for at in range(0, len(asked), _STEP):
            part = asked.iloc[at : at + _STEP]
            queries = np.stack(part["vector"])
            wide = np.hstack([queries, np.zeros((len(queries), 1))]).astype(np.float32)
            nodes, _ = beam_search(points, edges, 0, wide, max(SEARCH_BEAM, 2 * k))
            for name, query, near in zip(part["query"], queries, nodes, strict=True):
                near = near[near >= 0]
                scores = (vectors[near] * query).sum(1)
                rows = sorted((-s, v) for s, node in zip(scores.tolist(), near.tolist(), strict=True) for v in ids[node])
                found += [(name, v, -s) for s, v in rows[:k]]
        return pd.DataFrame(found, columns=["query", "vec", "score"]) if found else none

    return search


def usable(vectors: DataFrame, key: str, vector: str, is_query: Column) -> DataFrame:
    """``id``, ``vector`` (doubles) and ``asks`` (whether it is a query) of the vectors that can be compared.

    Those null, empty, zero or with a null or non-finite component are left out,
    as are null ids and vectors of another length than most.
    """
    numbers = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = numbers.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = good.agg(F.mode(F.size("vector"), True)).first()[0]
    return good.filter(F.size("vector") == F.lit(length))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` others with the largest inner product, for each vector that ``is_query`` selects.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double
    precision; equal scores go to the smaller id. Every usable vector is indexed.
    Of equal vectors only the ``k + 1`` smallest ids can ever be among the nearest.
    """
    good = usable(vectors, key, vector, is_query)
    rows, queries = good.drop("asks"), good.filter("asks").drop("asks")
    total, asked = rows.count(), queries.count()
    shards, blocks = total // SHARD + 1, asked // SHARD + 1

    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = (
        rows.distinct().withColumn("place", place).filter(F.col("place") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    )
    index = nodes.groupBy("shard").applyInPandas(_index, "vector array<double>, ids array<long>, shard int, position int, edges array<int>")
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    # Equal queries are searched once, under the smallest of their ids.
    distinct = queries.groupBy("vector").agg(F.min("id").alias("query"))
    blocked = distinct.withColumns({
        "block": F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int"), "shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))})
    found = index.groupBy("shard", "block").cogroup(blocked.groupBy("shard", "block")).applyInPandas(_search(k + 1), "query long, vec long, score double")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec")
    found = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1).drop("place")
    named = queries.distinct().join(distinct, "vector").select(F.col("id").alias("query_id"), "query")
    others = named.join(found, "query").filter(F.col("vec") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec"))
    return others.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("vec").alias("vec_id"), "score")
