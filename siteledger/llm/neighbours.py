"""Nearest vectors by cosine, searched in learned partitions.

A neighbour graph of a bounded sample is cut into partitions of equal size with few edges between
them; a softmax classifier learns in which partitions a vector's neighbours lie.  Every vector is
stored in its most probable partition.  A query looks into the most probable ones until they make up
a set probability, which is about the share of neighbours found: few partitions where vectors form
clusters, most of them where they don't.  What it finds there is ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siteledger.llm.tables import written

#: Vectors from which the partitions are learned; all vectors are indexed.
SAMPLE = 8192
PARTITIONS = 64
#: The probability that a query's partitions reach, and the vectors that they hold at least.
MASS, LEAST_CANDIDATES = 0.9, 2000
#: Rows of one side that a task compares at a time.
BLOCK = 20_000


class Router(NamedTuple):
    """A linear classifier of unit vectors."""

    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, unit: np.ndarray) -> np.ndarray:
        raw = unit @ self.weights + self.bias
        share = np.exp(raw - raw.max(axis=1, keepdims=True))
        return share / share.sum(axis=1, keepdims=True)

    def order(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The partitions from most to least probable, and how many of them reach ``MASS``."""
        share = self.probabilities(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        order = np.argsort(-share, axis=1, kind="stable")
        share = np.take_along_axis(share, order, axis=1)
        return order, (np.cumsum(share, axis=1) - share < MASS).sum(axis=1)


def neighbour_graph(unit: np.ndarray, k: int = 10) -> np.ndarray:
    """The k nearest other rows of each row."""
    k = min(k, len(unit) - 1)
    found = []
    for at in range(0, len(unit), 256):
        near = unit[at : at + 256] @ unit.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k] if k else np.zeros((len(near), 0), np.int64))
    return np.concatenate(found)


def balanced_partition(unit: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Labels below ``parts``, about equally frequent, with few graph edges between labels.  Halving
    along the widest direction gives a start; then each vertex, surest first, moves to the part of
    most of its neighbours that has room."""
    groups = [np.arange(len(unit))]
    while len(groups) < parts:
        halves = []
        for g in groups:
            rows = unit[g] - unit[g].mean(axis=0) if len(g) else unit[g]
            axis = np.linalg.svd(rows.T @ rows)[0][:, 0]
            order = g[np.argsort(rows @ axis, kind="stable")]
            halves += [order[: len(g) // 2], order[len(g) // 2 :]]
        groups = halves
    label = np.empty(len(unit), np.int64)
    for i, g in enumerate(groups):
        label[g] = i
    most = int(np.ceil(1.1 * len(unit) / parts))
    for _ in range(rounds):
        votes = np.zeros((len(unit), parts))
        np.add.at(votes, (np.repeat(np.arange(len(unit)), graph.shape[1]), label[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(label, graph.shape[1])), 1)
        wish = np.argsort(-votes, axis=1, kind="stable")
        room = np.full(parts, most)
        for i in np.argsort(-votes.max(axis=1), kind="stable"):
            label[i] = next(p for p in wish[i] if room[p])
            room[label[i]] -= 1
    return label


def learn_router(sample: np.ndarray, parts: int = PARTITIONS, steps: int = 300) -> Router:
    """Partitions the sample's neighbour graph and fits the classifier by gradient descent."""
    router = Router(np.zeros((sample.shape[1], parts)), np.zeros(parts))
    if len(sample) < 2:
        return router
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    graph = neighbour_graph(unit)
    wanted = np.eye(parts)[balanced_partition(unit, graph, parts)[graph]].mean(axis=1)
    speed = np.zeros_like(router.weights)
    for _ in range(steps):
        error = (router.probabilities(unit) - wanted) / len(unit)
        speed = 0.9 * speed - 20 * (unit.T @ error + 1e-5 * router.weights)
        router = Router(router.weights + speed, router.bias - error.sum(axis=0))
    return router


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Vectors with a direction: not null, without null or non-finite components, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _compare(k: int):
    """The k best candidates of each query within a pair of blocks."""

    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = {"query": [], "query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and candidates.num_rows:
            right, ids, rows = _matrix(candidates["vector"]), candidates["id"].to_numpy(), candidates["other"].to_numpy()
            length = np.linalg.norm(right, axis=1)
            for at in range(0, queries.num_rows, 256):
                part = queries.slice(at, 256)
                left = _matrix(part["embedding"])
                scores = left @ right.T / (np.linalg.norm(left, axis=1)[:, None] * length)
                for score, row, query_id in zip(scores, part["row"].to_pylist(), part["vec_id"].to_pylist(), strict=True):
                    score[rows == row] = -np.inf
                    # Equal vectors may differ in the last bits of their products.
                    level = np.round(score, 12)
                    edge = np.partition(level, -k)[-k] if len(level) > k else -np.inf
                    best = np.flatnonzero((level >= edge) & (level > -np.inf))
                    best = best[np.lexsort((ids[best], -level[best]))][:k]
                    out["query"] += [row] * len(best)
                    out["query_id"] += [query_id] * len(best)
                    out["vec_id"] += ids[best].tolist()
                    out["score"] += score[best].tolist()
        types = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
        return pa.table({c: pa.array(v, t) for (c, v), t in zip(out.items(), types, strict=True)})

    return run


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For every row of ``embeddings`` (vec_id, embedding) that ``is_query`` picks, the ``k`` nearest
    other rows found: query_id, rank from 1, vec_id and score, the cosine in double precision.

    Ties go to the smaller vec_id.  A query's own row is no candidate, but other rows with its id or
    its vector are.  Vectors without direction (see ``usable``), of another length than the most
    frequent one, or without vec_id take no part.  Other columns are ignored.

    Partitions of any size are dealt out in blocks, so one vector may make up most of the rows.
    """
    rows = embeddings.select("vec_id", "embedding", is_query.alias("is_query")).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = sizes.n if sizes else 0
    rows = rows.where(F.size("embedding") == length)
    picked = rows.orderBy(F.xxhash64("row"), "row").limit(SAMPLE).select("embedding").collect()
    router = learn_router(np.array([r.embedding for r in picked], np.float64).reshape(len(picked), length))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order, probes = router.order(_matrix(batch["embedding"]))
                order = pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))
                yield batch.append_column("parts", order).append_column("probes", pa.array(probes, pa.int32()))

    routed = rows.mapInArrow(route, StructType([*rows.schema, *StructType.fromDDL("parts array<int>, probes int")]))
    counts = {r.part: (r.n, r.queries) for r in routed.groupBy(F.col("parts")[0].alias("part")).agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries")).collect()}
    held = F.array(*[F.lit(counts.get(p, (0, 0))[0]) for p in range(PARTITIONS)])
    blocks = F.array(*[F.lit(counts.get(p, (0, 0))[0] // BLOCK + 1) for p in range(PARTITIONS)])
    query_blocks = sum(q for _, q in counts.values()) // BLOCK + 1

    # A partition is probed while those before it are too few or hold too little.
    before = F.transform("parts", lambda p, i: F.struct(p.alias("part"), i.alias("i"), F.aggregate(F.slice("parts", 1, i), F.lit(0).cast("long"), lambda s, q: s + F.get(held, q)).alias("held")))
    probed = F.filter(before, lambda x: (x["i"] < F.col("probes")) | (x["held"] < LEAST_CANDIDATES))
    queries = routed.where("is_query").select("row", "vec_id", "embedding", F.explode(probed).alias("probe")).withColumn("part", F.col("probe.part"))
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.get(blocks, "part").cast("int") - 1)))
    queries = queries.withColumn("query_block", F.pmod(F.xxhash64("row"), F.lit(query_blocks)).cast("int"))
    stored = routed.select(F.col("row").alias("other"), F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), F.col("parts")[0].alias("part"))
    stored = stored.withColumn("block", F.pmod(F.xxhash64("other"), F.get(blocks, "part")).cast("int"))
    stored = stored.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    keys = ["part", "block", "query_block"]
    found = queries.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(_compare(k), "query long, query_id long, vec_id long, score double")
    order = Window.partitionBy("query").orderBy(F.desc(F.round("score", 12)), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
