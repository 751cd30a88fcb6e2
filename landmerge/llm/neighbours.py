"""Approximate nearest neighbours by learned partitions.

A sample of the vectors is joined to a neighbour graph, whose nodes are dealt to
parts of equal size so that neighbours share a part. A small classifier learns
the parts from the vectors. It then puts every vector of the table in a part and
sends each query to its most probable parts, where inner products are computed
exactly. How many parts a query visits is set on sample queries, so that the
share of true neighbours found reaches a goal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landmerge.llm.scratch import Scratch

_EPSILON = 1e-9


def neighbour_graph(x: np.ndarray, neighbours: int) -> np.ndarray:
    """The rows of ``x`` with the largest inner products with each row."""
    out = np.empty((len(x), min(neighbours, len(x) - 1)), dtype=np.int64)
    for at in range(0, len(x), 1024):
        near = x[at:at + 1024] @ x.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -np.inf
        out[at:at + 1024] = np.argpartition(-near, out.shape[1] - 1, axis=1)[:, :out.shape[1]]
    return out


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for each node, with few edges between parts and near equal sizes.

    Starts from halves along main directions. In each round, nodes go to the
    part that most of their neighbours are in, those with the most to gain first,
    as far as it has room.
    """
    part = np.zeros(len(x), dtype=np.int64)
    groups = [np.arange(len(x))]
    while len(groups) < parts:
        rows = groups.pop(int(np.argmax([len(g) for g in groups])))
        centred = x[rows] - x[rows].mean(axis=0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = rows[np.argsort(along, kind="stable")]
        groups += [order[:len(order) // 2], order[len(order) // 2:]]
    for number, rows in enumerate(groups):
        part[rows] = number
    room = int(np.ceil(1.1 * len(x) / parts))
    sizes = np.bincount(part, minlength=parts)
    edges = np.concatenate([np.stack([np.repeat(np.arange(len(x)), graph.shape[1]), graph.ravel()]),
                            np.stack([graph.ravel(), np.repeat(np.arange(len(x)), graph.shape[1])])], axis=1)
    for _ in range(rounds):
        votes = np.bincount(edges[0] * parts + part[edges[1]], minlength=len(x) * parts).reshape(-1, parts)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(len(x)), best] - votes[np.arange(len(x)), part]
        for node in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())].tolist():
            if sizes[best[node]] < room:
                sizes[part[node]] -= 1
                sizes[best[node]] += 1
                part[node] = best[node]
    return part


@dataclass
class Router:
    """A linear classifier of parts, and how many parts a query visits."""

    weights: np.ndarray
    visits: int = 1

    def ranked_parts(self, x: np.ndarray, most: int) -> np.ndarray:
        """The most probable parts of each vector, best first."""
        norm = np.linalg.norm(x, axis=1, keepdims=True)
        scores = np.c_[x / np.where(norm > 0, norm, 1), np.ones(len(x))] @ self.weights
        return np.argsort(-scores, axis=1, kind="stable")[:, :most]


def fit_router(x: np.ndarray, parts: int = 32, neighbours: int = 20, goal: float = 0.97, steps: int = 200) -> Router:
    """Partition the sample ``x``, learn the parts and set the number of visits.

    ``visits`` is the least number at which sample queries find the share
    ``goal`` of their true neighbours in the sample.
    """
    parts = max(1, min(parts, len(x) // 64))
    if parts == 1:
        return Router(np.zeros((x.shape[1] + 1, 1)))
    graph = neighbour_graph(x, neighbours)
    part = balanced_parts(x, graph, parts)
    inputs = np.c_[x / np.linalg.norm(x, axis=1, keepdims=True), np.ones(len(x))]
    wanted = np.eye(parts)[part]
    weights, speed = np.zeros((inputs.shape[1], parts)), 0.0
    for _ in range(steps):
        scores = inputs @ weights
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + inputs.T @ (wanted - chance) / len(x)
        weights = weights + 5.0 * speed
    router = Router(weights)
    ranked = router.ranked_parts(x, parts)
    place = np.empty_like(ranked)  # how many parts a query visits before each part
    np.put_along_axis(place, ranked, np.arange(parts)[None, :], axis=1)
    needed = np.take_along_axis(place, ranked[:, 0][graph], axis=1) + 1
    found = np.cumsum(np.bincount(needed.ravel(), minlength=parts + 1)) / needed.size
    router.visits = int(np.argmax(found >= goal))
    return router


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, all components finite."""
    finite = ~F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _cell_search(neighbours: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            x, ids = np.stack(rows["vector"]).astype(np.float64), rows["vec_id"].to_numpy()
            for at in range(0, len(queries), 256):
                some = queries.iloc[at:at + 256]
                q = np.stack(some["vector"]).astype(np.float64)
                near = q @ x.T
                near[some["query_id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
                k = min(neighbours, len(ids))
                least = np.partition(near, len(ids) - k, axis=1)[:, len(ids) - k]
                for i, query_id in enumerate(some["query_id"].tolist()):
                    at_least = least[i] - _EPSILON * (1 + abs(least[i])) if np.isfinite(least[i]) else -np.finfo(float).max
                    close = np.flatnonzero(near[i] >= at_least)
                    # One way of adding for all rows, so that equal vectors score the same.
                    score = (x[close] * q[i]).sum(axis=1)
                    best = np.lexsort((ids[close], -score))[:neighbours]
                    out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[close][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def nearest(vectors: DataFrame, queries: Column, neighbours: int = 20, sample_rows: int = 8192,
            parts: int = 32, rows_per_cell: int = 8192) -> DataFrame:
    """The ``neighbours`` largest inner products found for each query.

    ``vectors`` needs ``vec_id`` and ``vector``, all of one length; ``queries``
    says which rows are queries. All usable rows but the query's own are searched
    (see :func:`usable`; a row with a null id takes no part). The partition is
    fitted to the ``sample_rows`` rows first in hash order; every row is indexed.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, in double
    precision; ties go to the smaller id.

    A part is searched in cells of about ``rows_per_cell`` rows and as many
    queries. Of equal vectors only the first few ids can be among the nearest, so
    the others are left out before rows are dealt to parts.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "neighbours")
    usable_rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector").where(
        F.col("vec_id").isNotNull() & usable(F.col("vector")))
    sample = usable_rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").collect()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if not sample:
        return spark.createDataFrame([], schema)
    router = fit_router(np.array([r.vector for r in sample], dtype=np.float64), parts, neighbours)

    def route(most: int):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = np.stack(batch.column(1).to_numpy(zero_copy_only=False)).astype(np.float64)
                    ranked = pa.array(list(router.ranked_parts(x, most).astype(np.int32)), pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([*batch.columns, ranked], ["id", "vector", "parts"])

        return assign

    kind = vectors.schema["vector"].dataType.simpleString()
    routed = f"id bigint, vector {kind}, parts array<int>"
    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = usable_rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= neighbours + 1).select(
        "vec_id", "vector").mapInArrow(route(1), routed)
    rows = scratch.save(rows.select(F.col("id").alias("vec_id"), "vector", F.col("parts")[0].alias("part")), "rows")
    asked = usable_rows.where(queries).mapInArrow(route(router.visits), routed)
    asked = scratch.save(asked.select(F.col("id").alias("query_id"), "vector", F.explode("parts").alias("part")), "queries")

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("part").agg(F.ceil(F.count("*") / rows_per_cell).cast("bigint").alias(name))

    grid = F.broadcast(blocks(rows, "row_blocks").join(blocks(asked, "query_blocks"), "part"))  # a row a part
    asked = asked.join(grid, "part").select(
        "query_id", "vector", "part", F.pmod(F.xxhash64("query_id"), "query_blocks").alias("query_block"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("row_blocks") - 1)).alias("row_block"))
    rows = rows.join(grid, "part").select(
        "vec_id", "vector", "part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("query_blocks") - 1)).alias("query_block"),
        F.pmod(F.xxhash64("vec_id"), "row_blocks").alias("row_block"))
    cell = ["part", "query_block", "row_block"]
    found = asked.groupBy(*cell).cogroup(rows.groupBy(*cell)).applyInPandas(
        _cell_search(neighbours), "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")
