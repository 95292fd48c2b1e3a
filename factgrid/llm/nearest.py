"""Exact top-k search by inner product as a Voronoi join.

Vectors are lifted by one coordinate, after which the largest inner product is
the smallest distance. Queries and data are grouped around shared pivots. Each
query group's summary bounds how far its k-th neighbour can be, and a data vector
is copied only to the groups within whose bound it lies. Groups whose bound takes in
all data are joined, so that such data is not copied for each of them. Blocks of bounded size
then solve their part with one matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factgrid.llm.text import mix
from factgrid.sources.tables import read_table

LEAST_PIVOTS = 16
QUERY_BLOCK = 2048
DATA_BLOCK = 16384


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten()).reshape(len(vectors), -1).astype(float)


class Space:
    """Pivots in the lifted space, and distances to them."""

    def __init__(self, pivots: np.ndarray, largest: float):
        self.largest = largest
        self.pivots = self.lift(pivots)

    def lift(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        last = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.largest - (x * x).sum(axis=1), 0))
        return np.column_stack([x, last])

    def distances(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        lifted = self.lift(x, query)
        squares = (lifted**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1)[None, :] - 2 * lifted @ self.pivots.T
        return np.sqrt(np.maximum(squares, 0))


def _best(score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the first."""
    if len(score) <= k:
        return np.arange(len(score))
    least = np.partition(score, len(score) - k)[len(score) - k]
    above = np.flatnonzero(score > least)
    return np.concatenate([above, np.flatnonzero(score == least)[: k - len(above)]])


def _solve(k: int, kind: type):
    """Solve one block; `kind` is a number type that holds every score exactly."""

    def solve(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(data):
            data = data.sort_values("id")
            ids = data["id"].to_numpy()
            x, q = (np.frombuffer(b"".join(t["vector"]), "<i8").reshape(len(t), -1).astype(kind) for t in (data, queries))
            for start in range(0, len(q), 256):
                scores = q[start : start + 256] @ x.T
                for key, score in zip(queries["id"].iloc[start : start + 256], scores):
                    others = np.flatnonzero(ids != key)
                    best = others[_best(score[others], k)]
                    out["query_id"] += [key] * len(best)
                    out["vec_id"] += ids[best].tolist()
                    out["score"] += score[best].tolist()
        return pd.DataFrame(out).astype("int64")

    return solve


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The k vectors with the highest inner product for each query, exactly.

    `vector_col` holds integers, whose products must fit a long. Rows where `is_query` holds are
    the queries, and all rows but the query's own are candidates. Returns
    `query_id`, `rank` from 1, `vec_id` and `score`; ties go to the smaller id, and
    a query with fewer candidates returns them all. Null vectors, vectors with
    null elements and vectors whose length is not the most common one take no
    part. Ids must not repeat.
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"), is_query.alias("query")).where(
        F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    )
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    stats = usable.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.max(square).alias("largest")).orderBy(F.desc("n"), "width").first()
    if stats is None or not stats.width:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows = usable.where(F.size("vector") == stats.width)
    pivots = max(LEAST_PIVOTS, math.ceil(math.sqrt(stats.n) / 16))
    sample = rows.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(pivots).collect()
    space = Space(np.array([r.vector for r in sample], float), stats.largest)
    groups = _groups(rows, space, k)
    shards = math.ceil(stats.n / DATA_BLOCK)

    def deal(queries: bool):
        """Rows per (group, shard): a query goes to every shard of its group, data to its shard of every group in reach."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 4096):
                    part = batch.slice(start, 4096)
                    ids, x = np.asarray(part.column("id")), _matrix(part.column("vector"))
                    away = space.distances(x, queries)
                    scattered = mix(ids.astype(np.uint64)).view(np.int64) & 0x7FFFFFFF
                    if queries:
                        row, shard = np.divmod(np.arange(len(ids) * shards), shards)
                        own = groups.of_cell[away.argmin(axis=1)]
                        group = (groups.first_block[own] + scattered % groups.blocks[own])[row]
                    else:
                        row, own = np.nonzero(groups.in_reach(away))
                        row, group = np.repeat(row, groups.blocks[own]), groups.all_blocks(own)
                        shard = (scattered // 65536 % shards)[row]
                    packed = np.asarray(part.column("vector").flatten()).reshape(len(ids), -1).astype("<i8")
                    raw = pa.array([v.tobytes() for v in packed], pa.binary()).take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([pa.array(group.astype(np.int64)), pa.array(shard.astype(np.int64)), pa.array(ids[row]), raw], ["group", "shard", "id", "vector"])

        return run

    schema = "group long, shard long, id long, vector binary"
    asked = rows.where("query").select("id", "vector").mapInArrow(deal(True), schema).groupBy("group", "shard")
    offered = rows.select("id", "vector").mapInArrow(deal(False), schema).groupBy("group", "shard")
    kind = float if stats.largest < 2**53 else np.int64
    found = asked.cogroup(offered).applyInPandas(_solve(k, kind), "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class Groups:
    """Query groups: one for each pivot, but only one for all pivots whose bound takes in all data.

    `bound` says how far from each pivot a data vector can matter to its queries, `far` how far any is, and `queries`
    how many queries each pivot has. A group with many queries has several blocks.
    """

    def __init__(self, bound: np.ndarray, far: np.ndarray, queries: np.ndarray):
        self.bound, self.open = bound, (bound >= far) & (queries > 0)
        alone = np.flatnonzero(~self.open)
        self.of_cell = np.full(len(bound), len(alone))
        self.of_cell[alone] = np.arange(len(alone))
        sizes = np.bincount(self.of_cell, queries, len(alone) + 1)
        self.blocks = np.ceil(sizes / QUERY_BLOCK).astype(np.int64)
        self.first_block = np.cumsum(self.blocks) - self.blocks

    def in_reach(self, away: np.ndarray) -> np.ndarray:
        """Which vectors (rows) matter to which groups (columns), given their distances from the pivots."""
        return np.column_stack([(away <= self.bound)[:, ~self.open], np.full(len(away), self.open.any())])

    def all_blocks(self, groups: np.ndarray) -> np.ndarray:
        """The numbers of all blocks of each of these groups."""
        many = self.blocks[groups]
        return np.repeat(self.first_block[groups] - np.cumsum(many) + many, many) + np.arange(many.sum())


def _groups(rows: DataFrame, space: Space, k: int) -> Groups:
    """The query groups, from small summaries.

    For each pivot these are the queries' number and largest distance, the largest distance of any
    data vector, and the k + 1 data vectors nearest to it (one may be the query).
    """

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, query = _matrix(batch.column("vector")), np.asarray(batch.column("query").fill_null(False), bool)
                own, asked = space.distances(x), space.distances(x, True)[query]
                cells = [own.argmin(axis=1), asked.argmin(axis=1), np.arange(own.shape[1])]
                away = [own.min(axis=1), asked.min(axis=1), own.max(axis=0)]
                kinds = np.repeat(["data", "query", "far"], [len(c) for c in cells])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(cells)), pa.array(np.concatenate(away)), pa.array(kinds.tolist())], ["cell", "away", "kind"])

    assigned = rows.mapInArrow(assign, "cell long, away double, kind string")
    cells = len(space.pivots)
    radius, far, queries = np.full(cells, -np.inf), np.zeros(cells), np.zeros(cells)
    for r in assigned.where("kind <> 'data'").groupBy("cell", "kind").agg(F.max("away").alias("away"), F.count("*").alias("n")).collect():
        if r.kind == "far":
            far[r.cell] = r.away
        else:
            radius[r.cell], queries[r.cell] = r.away, r.n
    nearest = Window.partitionBy("cell").orderBy("away")
    close = assigned.where("kind = 'data'").withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1).collect()
    asked = np.flatnonzero(queries)
    bound = np.full(cells, -np.inf)
    if len(close) > k and len(asked):
        between = space.distances(space.pivots[:, :-1])[:, asked]
        at, away = np.array([r.cell for r in close]), np.array([r.away for r in close])
        known = np.partition(radius[asked] + between[at] + away[:, None], k, axis=0)[k]
        # A query's k-th neighbour is at most that far away, so no farther from the pivot than that plus the radius.
        bound[asked] = known + radius[asked] + 1e-6 * math.sqrt(space.largest + 1)
    elif len(asked):
        bound[asked] = np.inf
    return Groups(bound, far, queries)


def embedding_neighbours(spark: SparkSession, folder: str, k: int = 20, scale: int = 64) -> DataFrame:
    """The nearest embeddings of every twentieth one, on components scaled to integers.

    Embeddings that are null or hold null or non-finite components take no part.
    """
    rows = read_table(spark, folder, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)))
    return top_k(rows.select("vec_id", whole.alias("vector")), F.col("vec_id") % 20 == 0, k)
