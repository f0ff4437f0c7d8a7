"""Nearest neighbours through a forest of random-projection trees.

1. Equal vectors are one: with each goes a short list of its smallest ids, which is all that a
   result of ``k`` can use.
2. The trees split a sample at the median of its projections on random directions, down to leaves of
   ``LEAF`` sampled vectors. Every vector is then filed under one leaf of each tree.
3. A query walks all trees at once. One priority queue holds the branches not taken, nearest
   splitting plane first, until it has reached enough leaves. How many are enough is measured on the
   sample: as many as find ``RECALL`` of its true neighbours.
4. The vectors of these leaves are ranked by their exact distance. Each task keeps only the best for
   each query.

The trees are fitted on at most ``max_sample`` distinct vectors, so their size is bounded. Beyond
that, leaves are ranked in parts of about ``PART`` vectors.

Vectors that are null, empty or zero, or hold null or non-finite numbers, take no part, nor do those
of another length than most, or without an id. Repeated rows count once. Other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regflow.llm.common import batches_of, staged

TREES = 8
LEAF = 400
RECALL = 0.97
PART = 4_000
MAX_SAMPLE = 60_000
TRIALS = 60


class Forest:
    """Trees as arrays: at an inner node, its plane and its two children; at a leaf, minus its
    number."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, leaf: int = LEAF):
        rng = np.random.default_rng(11)
        self.planes: list[np.ndarray] = []
        self.offsets: list[float] = []
        self.children: list[list[int]] = []
        self.n_leaves = 0
        self.roots = [self._grow(sample, np.arange(len(sample)), leaf, rng) for _ in range(trees)]
        self.planes_array = np.array(self.planes, np.float32).reshape(len(self.planes), sample.shape[1])

    def _grow(self, x: np.ndarray, rows: np.ndarray, leaf: int, rng: np.random.Generator) -> int:
        if len(rows) > leaf:
            a, b = x[rng.choice(rows, 2, replace=False)]
            plane = (a - b) + 1e-3 * rng.normal(size=x.shape[1])  # two vectors of the node point across it
            plane = (plane / np.linalg.norm(plane)).astype(np.float32)
            along = x[rows] @ plane
            middle = float(np.median(along))
            low = along <= middle
            if low.any() and not low.all():
                node = len(self.planes)
                self.planes.append(plane)
                self.offsets.append(middle)
                self.children.append([0, 0])
                self.children[node] = [self._grow(x, rows[low], leaf, rng), self._grow(x, rows[~low], leaf, rng)]
                return node
        self.n_leaves += 1
        return -self.n_leaves

    def file(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the leaf of each vector."""
        offsets, children = np.array(self.offsets), np.array(self.children, np.int64).reshape(-1, 2)
        for root in self.roots:
            node = np.full(len(x), root, np.int64)
            while (inner := np.flatnonzero(node >= 0)).size:
                at = node[inner]
                high = np.einsum("ij,ij->i", x[inner], self.planes_array[at]) > offsets[at]
                node[inner] = children[at, high.astype(np.int64)]
            yield node

    def enough(self, sample: np.ndarray, k: int) -> int:
        """Leaves to reach for RECALL of the ``k`` nearest, measured with queries of the sample."""
        leaves, needed = np.array(list(self.file(sample))), []
        for i in range(min(TRIALS, len(sample))):
            far = ((sample - sample[i]) ** 2).sum(axis=1)
            far[i] = np.inf
            nearest = np.argsort(far)[: min(k, len(sample) - 1)]
            turn = {leaf: at for at, leaf in enumerate(self.search(sample[i], self.n_leaves))}
            needed += [min(map(turn.__getitem__, own)) + 1 for own in leaves[:, nearest].T.tolist()]
        return int(np.quantile(needed, RECALL)) + 1 if needed else 1

    def search(self, query: np.ndarray, reach: int) -> list[int]:
        """The ``reach`` leaves nearest to the query over all trees."""
        along = self.planes_array @ query - np.array(self.offsets) if len(self.planes) else []
        queue, leaves = [(0.0, root) for root in self.roots], []
        heapq.heapify(queue)
        while queue and len(leaves) < reach:
            far, node = heapq.heappop(queue)
            while node >= 0:
                high = int(along[node] > 0)
                heapq.heappush(queue, (max(far, abs(float(along[node]))), self.children[node][1 - high]))
                node = self.children[node][high]
            leaves.append(node)
        return leaves


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(column), -1)


_ROWS = "leaf long, part int, asks boolean, code long, vector array<float>"


def _per_vector(find, asks: bool, parts: int):
    """A row for each leaf that ``find`` names for a vector: a point goes to one part of the leaf, a
    question to all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("code").to_numpy()
            for rows, leaves in find(_matrix(batch.column("vector"))) if batch.num_rows else ():
                for part in range(parts) if asks else [None]:
                    own = codes[rows] % parts if part is None else np.full(len(rows), part)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(leaves), pa.array(own.astype(np.int32)), pa.array(np.full(len(rows), asks)), pa.array(codes[rows]), batch.column("vector").take(pa.array(rows))],
                        names=["leaf", "part", "asks", "code", "vector"],
                    )

    return run


def _nearest_in_leaves(k: int):
    """Rows come by leaf and part, points before questions. The best ``k`` points of each question
    are kept over all leaves of the task."""
    schema = pa.schema([("asked", pa.int64()), ("code", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, dict[int, float]] = {}
        place, codes, points = None, [], []

        def rows():
            for question, found in best.items():
                for code, score in found.items():
                    yield question, code, score

        for batch in batches:
            x, leaf, part, asks, code = _matrix(batch.column("vector")).astype(np.float64), *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("leaf", "part", "asks", "code"))
            cuts = np.flatnonzero((np.diff(leaf) != 0) | (np.diff(part) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(leaf)]):
                if a == b:
                    continue
                if place != (leaf[a], part[a]):
                    place, codes, points = (leaf[a], part[a]), [], []
                if not asks[a]:
                    codes.append(code[a:b])
                    points.append(x[a:b])
                elif points:
                    codes, points = [np.concatenate(codes)], [np.concatenate(points)]
                    _rank(x[a:b], code[a:b], points[0], codes[0], k, best)
            if len(best) > 100_000:
                yield from batches_of(rows(), schema, 50_000)
                best.clear()
        yield from batches_of(rows(), schema, 50_000)

    return run


def _rank(questions: np.ndarray, asked: np.ndarray, points: np.ndarray, codes: np.ndarray, k: int, best: dict[int, dict[int, float]]) -> None:
    lengths = (points**2).sum(axis=1)
    about = lengths - 2 * questions @ points.T
    n = min(k, len(points))
    # All that are as near as the k-th one, and a little further, as ``about`` is rounded.
    reach = np.partition(about, n - 1, axis=1)[:, n - 1] + 1e-11 * (lengths.max() + (questions**2).sum(axis=1))
    for q, i, row, far in zip(questions, asked.tolist(), about, reach):
        near = np.flatnonzero(row <= far)
        scores = np.sqrt(((points[near] - q) ** 2).sum(axis=1))
        found = best.setdefault(i, {})
        found.update(zip(codes[near].tolist(), scores.tolist()))
        if len(found) > k:
            best[i] = dict(sorted(found.items(), key=lambda f: (f[1], f[0]))[:k])


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, vector) of the rows that take part; components are read as 32-bit numbers."""
    v = F.col("vector")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<float>").alias("vector")).filter(F.col("key").isNotNull() & v.isNotNull() & sound)
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.filter(F.size("vector") == (usual["size"] if usual else 0))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", max_sample: int = MAX_SAMPLE) -> DataFrame:
    """The ``k`` nearest vectors found for each row whose ``key`` satisfies ``is_query``: (query_id,
    rank from 1, ``key``, score), by Euclidean distance and then by the smaller key."""
    rows = staged(usable_vectors(vectors, key, vector).distinct(), "vectors")
    # Spark keeps k + 1 ids of a vector in each task before it shuffles them.
    first = rows.withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("key"))).filter(F.col("n") <= k + 1)
    ones = staged(first.groupBy("vector").agg(F.sort_array(F.collect_list("key")).alias("keys")).withColumn("code", F.col("keys")[0]), "distinct-vectors")
    sample = ones.orderBy(F.xxhash64("code")).select("vector").limit(max_sample).toPandas()["vector"]
    fitted = np.array(sample.tolist(), np.float32) if len(sample) else np.empty((0, 1), np.float32)
    forest = Forest(fitted)
    reach = forest.enough(fitted, k)
    parts = max(1, ones.count() * TREES // (forest.n_leaves * PART))

    def filed(x: np.ndarray):
        return ((np.arange(len(x)), leaves) for leaves in forest.file(x))

    def searched(x: np.ndarray):
        return ((np.full(reach_found.size, i), reach_found) for i, reach_found in enumerate(np.array(forest.search(q, reach)) for q in x))

    queries = rows.withColumnRenamed("key", key).filter(is_query).select(F.col(key).alias("query_id"), "vector")
    asked = staged(queries.join(ones.select("vector", "code"), "vector").select("query_id", "code"), "queries")
    points = ones.select("code", "vector")
    wanted = points.join(asked.select("code").distinct(), "code")
    index = points.mapInArrow(_per_vector(filed, False, parts), _ROWS)
    probes = wanted.mapInArrow(_per_vector(searched, True, parts), _ROWS)
    met = index.union(probes).repartition("leaf", "part").sortWithinPartitions("leaf", "part", "asks")
    near = met.mapInArrow(_nearest_in_leaves(k + 1), "asked long, code long, score double").distinct()
    scored = near.join(ones.select("code", "keys"), "code")
    # Each vector brings k + 1 ids at most, and one more than k covers the query's own.
    by_distance = Window.partitionBy("asked").orderBy("score", "id")
    best = scored.select("asked", "score", F.explode("keys").alias("id")).withColumn("n", F.row_number().over(by_distance)).filter(F.col("n") <= k + 1)
    lists = best.groupBy("asked").agg(F.sort_array(F.collect_list(F.struct("score", "id"))).alias("found"))
    # A query sees the list of its vector without itself.
    own = asked.join(lists, asked["code"] == lists["asked"]).select("query_id", F.slice(F.filter("found", lambda f: f["id"] != F.col("query_id")), 1, k).alias("found"))
    return own.select("query_id", F.posexplode("found").alias("at", "f")).select("query_id", (F.col("at") + 1).alias("rank"), F.col("f.id").alias(key), F.col("f.score").alias("score"))
