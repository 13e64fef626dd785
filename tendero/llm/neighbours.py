"""Approximate nearest neighbours by learned partitions.

On a sample of vectors, the graph of nearest neighbours is cut into balanced parts that
keep neighbours together, and a small classifier learns which part a vector belongs to.
It then places every vector.  A second one learns in which parts a query's neighbours
lie and routes it to the most probable ones, where all vectors are compared exactly.
How many parts to search is measured on the sample.

Nearness is the inner product throughout, so long vectors are near to many queries.
The first classifier therefore knows a vector's length; for a query only its direction
matters.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.llm.common import stored

_PRODUCTS = 1 << 21


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor zero and has finite components only."""
    value = F.col(vector)
    return F.coalesce(
        F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists(value, lambda x: x != 0), F.lit(False))


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """For each vector the ``degree`` others with the largest inner product.

    Only about ``_PRODUCTS`` of the products are held at a time.
    """
    graph = np.empty((len(vectors), degree), np.int32)
    step = max(1, _PRODUCTS // max(1, len(vectors)))
    for at in range(0, len(vectors), step):
        far = -(vectors[at:at + step] @ vectors.T)
        far[np.arange(len(far)), at + np.arange(len(far))] = np.inf
        graph[at:at + step] = np.argpartition(far, degree - 1, axis=1)[:, :degree]
    return graph


def balanced_parts(graph: np.ndarray, parts: int, passes: int = 5) -> np.ndarray:
    """Cuts the graph into ``parts`` of nearly equal size with few edges between them.

    Each part grows from a free node by the node with most edges into it; afterwards
    nodes move to where most of their neighbours are, as long as there is room.
    """
    n = len(graph)
    links: list[list[int]] = graph.tolist()
    for a, row in enumerate(graph.tolist()):
        for b in row:
            links[b].append(a)
    part, room = np.full(n, -1), -(-n // parts)
    free = iter(range(n))
    for p in range(parts):
        pull, heap, size = np.zeros(n, int), [], 0
        while size < room:
            node = heapq.heappop(heap)[1] if heap else next((v for v in free if part[v] < 0), None)
            if node is None:
                break
            if part[node] >= 0:
                continue
            part[node], size = p, size + 1
            for b in links[node]:
                if part[b] < 0:
                    pull[b] += 1
                    heapq.heappush(heap, (-pull[b], b))
    sizes = np.bincount(part, minlength=parts)
    for _ in range(passes):
        for node in range(n):
            best = int(np.bincount(part[links[node]], minlength=parts).argmax())
            if best != part[node] and sizes[best] < room * 1.1:
                sizes[part[node]] -= 1
                sizes[best] += 1
                part[node] = best
    return part


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors with a constant added."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.hstack([unit, np.ones((len(unit), 1))])


def _softmax_weights(inputs: np.ndarray, goal: np.ndarray, steps: int) -> np.ndarray:
    """Fits a softmax classifier to the wanted shares of each row by gradient steps."""
    weights, moment = np.zeros((inputs.shape[1], goal.shape[1])), 0.0
    for _ in range(steps):
        odds = inputs @ weights
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        slope = inputs.T @ (odds / odds.sum(axis=1, keepdims=True) - goal) / len(inputs)
        moment = 0.9 * moment + slope
        weights -= moment * 10 / max(1.0, np.square(inputs).sum(axis=1).mean() / 2)
    return weights


@dataclass
class Router:
    """Softmax classifiers that place vectors in parts and rank the parts for a query."""

    placing: np.ndarray
    routing: np.ndarray
    mean_length: float = 0.0
    length_spread: float = 1.0
    probes: int = 1

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """The part of each vector."""
        return (self.inputs(vectors) @ self.placing).argmax(axis=1)

    def inputs(self, vectors: np.ndarray) -> np.ndarray:
        """Directions, and how much longer than the average each vector is."""
        length = (np.linalg.norm(vectors, axis=1) - self.mean_length) / self.length_spread
        return np.hstack([_directions(vectors), length[:, None]])

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """For each query all parts, the most probable first."""
        return np.argsort(-(_directions(vectors) @ self.routing), axis=1, kind="stable")


def fit_router(vectors: np.ndarray, parts: int, recall: float = 0.97, degree: int = 20,
               steps: int = 300) -> Router:
    """Learns the parts and their classifiers from a sample of usable vectors."""
    count, width = vectors.shape
    degree = min(degree, count - 1)
    if parts < 2 or degree < 1:
        return Router(np.zeros((width + 2, 1)), np.zeros((width + 1, 1)))
    length = np.linalg.norm(vectors, axis=1)
    graph = neighbour_graph(vectors, degree)
    # Lengths that differ by rounding only must tell the classifier nothing.
    router = Router(np.zeros(0), np.zeros(0), length.mean(),
                    max(length.std(), 1e-3 * length.mean()))
    part = balanced_parts(graph, parts)
    router.placing = _softmax_weights(router.inputs(vectors), np.eye(parts)[part], steps)
    home = router.places(vectors)
    held = np.zeros((count, parts))  # the share of each vector's neighbours in each part
    np.add.at(held, (np.arange(count)[:, None], home[graph]), 1 / degree)
    router.routing = _softmax_weights(_directions(vectors), held, steps)
    place = np.argsort(router.order(vectors), axis=1)
    visits = place[np.arange(count)[:, None], home[graph]]  # rank of each neighbour's part
    router.probes = int(np.quantile(visits, recall, method="higher")) + 1
    return router


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding", least_sample: int = 4096,
            most_sample: int = 32_768, part_rows: int = 1000, part_sample: int = 512,
            block: int = 32_768) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank``, id, ``score``.

    Nearest means the largest inner product in double precision, ties to the smaller
    id.  A query's own id is no candidate.  Vectors that are null, zero or hold null
    or non-finite components are left out, and so are rows without an id.  Of rows
    that repeat an id, the smallest vector counts.  The classifier is fitted on about
    a tenth of the vectors, but no fewer than ``least_sample`` and no more than
    ``most_sample``; all are indexed.  Each part has at least ``part_rows`` rows and
    ``part_sample`` sampled vectors on average, so the classifier knows it well and
    few lists of candidates have to be merged for a query.  The parts grow in number
    with the sample: a query in a large table sees a smaller share of it.
    """
    rows = stored(vectors.where(usable(vector_column) & F.col(id_column).isNotNull())
                  .groupBy(F.col(id_column).alias("id"))
                  .agg(F.min(F.col(vector_column).cast("array<double>")).alias("vector"),
                       F.max(is_query).alias("asks")), "vectors")
    n = rows.count()
    sample = min(most_sample, max(least_sample, n // 10))
    share = min(1.0, sample / max(1, n))
    known = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).select(
        "vector").toArrow()["vector"]  # not a Python object for each component
    if n and not len(known):
        known = rows.select("vector").limit(1).toArrow()["vector"]
    parts = max(1, min(n // part_rows, len(known) // part_sample))
    router = fit_router(np.stack(known.to_numpy()), parts) if n else Router(np.zeros((1, 1)), np.zeros((1, 1)))

    @F.pandas_udf("int")
    def home(vector: pd.Series) -> pd.Series:
        return pd.Series(router.places(np.stack(vector)).astype("int32"))

    placed = stored(rows.withColumn("part", home("vector")), "placed-vectors")
    sizes = np.zeros(parts, np.int64)
    for part, size in placed.groupBy("part").count().collect():  # a row for each part
        sizes[part] = size

    @F.pandas_udf("array<int>")
    def routes(vector: pd.Series) -> pd.Series:
        order = router.order(np.stack(vector))
        needed = (np.cumsum(sizes[order], axis=1) <= k).sum(axis=1) + 1
        return pd.Series([o[:max(router.probes, m)] for o, m in zip(order, needed)])

    blocks = [max(1, -(-int(s) // block)) for s in sizes]
    in_part = F.get(F.array(*map(F.lit, blocks)), F.col("part"))
    asked = placed.where("asks").select("id", "vector", F.explode(routes("vector")).alias("part"))
    split = F.pmod(F.xxhash64("id"), in_part).cast("int")
    each = F.explode(F.sequence(F.lit(0), in_part - 1))
    # A part's queries are at most as many as all queries: cut them into blocks, too.
    queries = asked.withColumn("own", split).withColumn("other", each)
    index = placed.select("id", "vector", "part", split.alias("other")).withColumn("own", each)
    keys = ["part", "own", "other"]

    def compare(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "id": [], "score": []}
        if len(asking) and len(there):
            there = there.sort_values("id")
            ids, targets = there["id"].to_numpy(), np.stack(there["vector"])
            for query, vector in zip(asking["id"], asking["vector"]):
                # einsum adds up in the same order for every row, so equal vectors tie.
                score = np.einsum("ij,j->i", targets, vector)
                score[ids == query] = -np.inf
                best = np.argsort(-score, kind="stable")[:k]
                best = best[ids[best] != query]
                found["query_id"].append(np.full(len(best), query))
                found["id"].append(ids[best])
                found["score"].append(score[best])
        return pd.DataFrame({c: np.concatenate(v) if v else [] for c, v in found.items()})

    near = queries.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInPandas(
        compare, "query_id long, id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
