"""Approximate nearest neighbours with an inverted multi-index.

Each half of the vectors is quantised on its own; a pair of centroids, one per
half, is a cell, so k centroids per half give k * k cells.  A query walks the
pairs by summed distance with a heap until the visited cells hold the wanted
share of all vectors, and every entry of these cells is then ranked by its
exact inner product.

For the exact step, index entries and queries are dealt into blocks of bounded
size by the hash of their ids, and each pair of blocks is one group: a cell or a
vector that very many entries share is spread like any other.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import checkpointed

CENTROIDS = 64
ENTRIES_PER_BLOCK, QUERIES_PER_BLOCK = 16_384, 4_096


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of rows that can take part, with components in double precision.

    Left out: null and zero vectors, vectors with a null, infinite or NaN
    component, and those whose length isn't the most frequent one.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (lengths["n"] if lengths else 0))


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(1) - 2 * points @ centroids.T).argmin(axis=1)


def k_means(points: np.ndarray, k: int, rounds: int, seed: int) -> np.ndarray:
    draw = np.random.default_rng(seed)
    distinct = np.unique(points, axis=0)
    centroids = distinct[draw.choice(len(distinct), min(k, len(distinct)), replace=False)].copy()
    for _ in range(rounds):
        own = nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        n = np.bincount(own, minlength=len(centroids))
        centroids[n > 0] = sums[n > 0] / n[n > 0, None]
    return centroids


class MultiIndex:
    """Centroids of both halves, and how many index entries each cell holds."""

    def __init__(self, sample: np.ndarray, centroids: int = CENTROIDS):
        self.half = max(1, sample.shape[1] // 2)
        self.first = k_means(sample[:, :self.half], centroids, 10, 1)
        self.second = k_means(sample[:, self.half:], centroids, 10, 2)
        self.sizes = np.zeros(len(self.first) * len(self.second), int)

    def cells(self, points: np.ndarray) -> np.ndarray:
        return (nearest_centroids(points[:, :self.half], self.first) * len(self.second)
                + nearest_centroids(points[:, self.half:], self.second))

    def walk(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Cells by summed distance until they hold ``wanted`` entries; a bit per cell, packed.

        The distance is the negative inner product, the measure that results are ranked by.
        """
        a, b = -(self.first @ query[:self.half]), -(self.second @ query[self.half:])
        by_a, by_b = a.argsort(kind="stable"), b.argsort(kind="stable")
        a, b, columns = a[by_a].tolist(), b[by_b].tolist(), len(b)
        visited, held = np.zeros(len(self.sizes), bool), 0
        #: The pairs next in line: each row of the sorted grid is entered once its predecessor was.
        heap = [(a[0] + b[0], 0, 0)]
        sizes = self.sizes.reshape(len(a), columns)[by_a][:, by_b].tolist()
        while heap and held < wanted:
            _, i, j = heappop(heap)
            visited[by_a[i] * columns + by_b[j]] = True
            held += sizes[i][j]
            if j + 1 < columns:
                heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return np.packbits(visited)


def build_index(vectors: DataFrame, sample_rows: int = 20_000) -> tuple[MultiIndex, DataFrame] | None:
    """Fit the centroids on about ``sample_rows`` vectors, then index every vector.

    ``vectors`` comes from ``usable_vectors``.  Returns the index and
    (vec_id, vector, cell) rows; None if there is no vector.
    """
    n = vectors.count()
    if not n:
        return None
    steps = 1 << 30
    upto = min(steps, max(1, int(steps * sample_rows / n)))
    picked = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(steps)) < upto).select("vec_id", "vector").collect()
    sample = sorted((r["vec_id"] or 0, r["vector"]) for r in picked or vectors.limit(1).collect())
    index = MultiIndex(np.array([v for _, v in sample]))

    def assign(batches):
        for b in batches:
            b["cell"] = index.cells(np.stack(b["vector"]))
            yield b

    entries = checkpointed(vectors.mapInPandas(assign, "vec_id long, vector array<double>, cell int"))
    for r in entries.groupBy("cell").count().collect():  # at most one row per cell
        index.sizes[r["cell"]] = r["count"]
    return index, entries


def rank_block(entries: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best entries of one block, looking only into the cells it visits."""
    entries = entries.sort_values(["cell", "vec_id"], ignore_index=True)
    vectors, ids = np.stack(entries["vector"]), entries["vec_id"].to_numpy()
    cells, starts = np.unique(entries["cell"].to_numpy(), return_index=True)
    ends, out = [*starts[1:], len(ids)], []
    for at in range(0, len(queries), 256):
        some = queries.iloc[at:at + 256]
        wanted = np.stack([np.unpackbits(np.frombuffer(v, np.uint8))[cells] for v in some["visits"]]).astype(bool)
        points = np.stack(some["vector"])
        near = np.full((len(some), len(ids)), -np.inf)
        for c, (a, z) in enumerate(zip(starts, ends)):
            who = np.flatnonzero(wanted[:, c])
            near[who, a:z] = points[who] @ vectors[a:z].T
        for q, point, row in zip(some["vec_id"], points, near):
            row[ids == q] = -np.inf
            found = np.isfinite(row)
            if found.sum() > k:
                # The sums above may differ in the last bit for equal vectors: leave room for ties.
                floor = np.partition(row, -k)[-k]
                found = row >= floor - 1e-9 * max(1.0, abs(floor))
            found = np.flatnonzero(found)
            score = (vectors[found] * point).sum(axis=1)
            best = np.lexsort((ids[found], -score))[:k]
            out.append(pd.DataFrame({"query_id": q, "vec_id": ids[found][best], "score": score[best]}))
    return pd.concat(out, ignore_index=True)


def nearest(vectors: DataFrame, is_query, k: int = 20, visit: float = 0.5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for every row where ``is_query`` holds.

    Uses vec_id and embedding; other columns are ignored.  ``is_query`` is a
    condition on vec_id.  Nearness is the inner product in double precision;
    ties go to the smaller vec_id.  A query visits cells until they hold
    ``visit`` of all vectors; 1.0 makes the search exact.  Rows that
    ``usable_vectors`` leaves out are neither queries nor answers.  Rows that
    repeat a vec_id never answer a query of that id.  No vectors give no rows.
    """
    spark = vectors.sparkSession
    built = build_index(usable_vectors(vectors))
    if built is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index, entries = built
    total = int(index.sizes.sum())
    wanted = max(min(total, 50 * k), int(np.ceil(visit * total)))

    def plan(batches):
        for b in batches:
            b["visits"] = [index.walk(v, wanted).tobytes() for v in b["vector"]]
            yield b[["vec_id", "vector", "visits"]]

    queries = checkpointed(entries.where(is_query).mapInPandas(plan, "vec_id long, vector array<double>, visits binary"))
    rows, columns = -(-total // ENTRIES_PER_BLOCK), max(1, -(-queries.count() // QUERIES_PER_BLOCK))

    def dealt(df, own, blocks, other, others):
        return df.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"),
                               other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))})

    found = dealt(entries, "_row", rows, "_column", columns).groupBy("_row", "_column").cogroup(
        dealt(queries, "_column", columns, "_row", rows).groupBy("_row", "_column")).applyInPandas(
        lambda e, q: rank_block(e, q, k) if len(e) and len(q) else
        pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"}),
        "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
