"""Exact search for the vectors with the largest inner products.

Vectors are dealt into shards, and each shard becomes a ball tree. A query goes
down a tree by branch and bound: a ball is opened only if its centre and radius
allow a score that still matters. A first round looks at one leaf of every shard;
the best k-th score found there is shared with all shards before the full search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 256
NONE = 1 - 2**63
PACKED = "part int, dims int, ids binary, vectors binary, nodes binary, balls binary"


def top_matches(vectors: DataFrame, queries: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 1024, shard_rows: int = 20_000, block_rows: int = 4_096) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best rows for
    each row where the condition ``queries`` holds, itself left out.

    A component x counts as floor(scale * x), and the score is the integer inner
    product, which must fit a long; ties go to the smaller id. Rows without id, and
    vectors that are null, empty or hold a null or non-finite component, take no
    part. Only vectors of one length are compared. Of rows that repeat an id the least
    vector counts.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & sound).withColumn("dims", F.size("vector"))
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, -(-total // shard_rows)), max(1, -(-asked // block_rows))
    part = lambda n, c: F.pmod(F.xxhash64(c), F.lit(n)).cast("int").alias("part")
    trees = rows.select(part(shards, "id"), "dims", "id", "vector").groupBy("part", "dims").applyInArrow(_pack(scale), PACKED)
    # Every shard meets every block of queries, each pair under a key of its own.
    trees = trees.withColumn("shard", F.col("part")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asking = rows.where("asks").select(part(blocks, "id"), "dims", "id", "vector").groupBy("part", "dims").applyInArrow(_pack(scale, leaf=None), PACKED)
    asking = asking.select("part", "dims", F.col("ids").alias("asking"), F.col("vectors").alias("asking_vectors"))

    def search(asking: DataFrame, first_leaf: bool) -> DataFrame:
        asking = asking.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        return trees.join(asking, ["shard", "part", "dims"]).mapInArrow(_search(k, first_leaf), "query_id long, vec_id long, score long")

    seeds = search(asking.withColumn("floors", F.lit(None).cast("binary")), first_leaf=True)
    floors = seeds.groupBy("query_id").agg(F.max("score").alias("floor")).select(part(blocks, "query_id"), "query_id", "floor")
    floors = floors.groupBy("part").applyInArrow(_pack_floors, "part int, floors binary")
    best = search(asking.join(floors, "part", "left"), first_leaf=False)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _pack(scale: int, leaf: int | None = LEAF):
    """One row for each group: its ids and whole-number vectors, in the order of a ball tree if there is one."""

    def run(table: pa.Table) -> pa.Table:
        dims = table["dims"][0].as_py()
        ids = table["id"].to_numpy()
        vectors = np.floor(scale * table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dims)).astype(np.int64)
        order = np.lexsort([*vectors.T[::-1], ids])
        ids, vectors = ids[order], vectors[order]
        first = np.append(True, ids[1:] != ids[:-1])
        ids, vectors = ids[first], vectors[first]
        nodes, balls = np.zeros((0, 4), np.int32), np.zeros((0, dims + 1))
        if leaf:
            order, nodes, balls = _ball_tree(vectors.astype(float), leaf)
            ids, vectors = ids[order], vectors[order]
        packed = {name: pa.array([x.tobytes()], pa.binary()) for name, x in (("ids", ids), ("vectors", vectors), ("nodes", nodes), ("balls", balls))}
        return pa.table({"part": table["part"][:1], "dims": pa.array([dims], pa.int32())} | packed)

    return run


def _ball_tree(vectors: np.ndarray, leaf: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the vectors in which every node is a range; start, stop and
    children (0 for none) of each node; its centre and radius."""
    order, nodes, balls = np.arange(len(vectors)), [], []
    waiting = [(0, len(vectors), None, 0)]
    while waiting:
        start, stop, parent, side = waiting.pop()
        own = vectors[order[start:stop]]
        centre = own.mean(axis=0)
        balls.append(np.append(centre, np.sqrt(((own - centre) ** 2).sum(axis=1).max())))
        nodes.append([start, stop, 0, 0])
        if parent is not None:
            nodes[parent][side] = len(nodes) - 1
        if stop - start > leaf:
            middle = (start + stop) // 2
            widest = own[:, own.var(axis=0).argmax()]
            order[start:stop] = order[start:stop][np.argpartition(widest, middle - start)]
            waiting += [(start, middle, len(nodes) - 1, 2), (middle, stop, len(nodes) - 1, 3)]
    return order, np.array(nodes, np.int32), np.array(balls)


def _pack_floors(table: pa.Table) -> pa.Table:
    pairs = np.stack([table["query_id"].to_numpy(), table["floor"].to_numpy()], axis=1)
    return pa.table({"part": table["part"][:1], "floors": pa.array([pairs[np.argsort(pairs[:, 0])].tobytes()], pa.binary())})


class _Search:
    """The best ``k`` rows of one shard for one block of queries."""

    def __init__(self, row: dict, k: int):
        read = lambda name, kind, width: np.frombuffer(row[name], kind).reshape(-1, width)
        dims = row["dims"]
        self.ids, self.vectors = read("ids", np.int64, 1)[:, 0], read("vectors", np.int64, dims)
        self.nodes, self.balls = read("nodes", np.int32, 4), read("balls", np.float64, dims + 1)
        self.asking, self.asked = read("asking", np.int64, 1)[:, 0], read("asking_vectors", np.int64, dims)
        self.k = k
        self.scores = np.full((len(self.asking), k), NONE)
        self.found = np.full((len(self.asking), k), NONE)
        self.floor = np.full(len(self.asking), NONE)
        if row["floors"]:
            known = read("floors", np.int64, 2)
            at = np.minimum(np.searchsorted(known[:, 0], self.asking), len(known) - 1)
            self.floor = np.where(known[at, 0] == self.asking, known[at, 1], NONE)
        largest = float(np.abs(self.vectors).max(initial=0)) * float(np.abs(self.asked).max(initial=0)) * dims
        self.kind = np.float64 if largest < 2**53 else np.int64  # whole numbers below 2^53 are exact as floats
        self.length = np.sqrt((self.asked.astype(float) ** 2).sum(axis=1))

    def bound(self, node: int, rows: np.ndarray) -> np.ndarray:
        """No vector of the node scores higher."""
        centre, radius = self.balls[node, :-1], self.balls[node, -1]
        reach = self.length[rows] * radius
        return self.asked[rows].astype(float) @ centre + reach + 1 + 1e-9 * (reach + self.length[rows] * np.sqrt((centre**2).sum()))

    def open(self, node: int, rows: np.ndarray, first_leaf: bool) -> None:
        start, stop, *children = self.nodes[node]
        if not children[0]:
            return self.score(start, stop, rows)
        bounds = [self.bound(child, rows) for child in children]
        if first_leaf:
            left = bounds[0] >= bounds[1]
            for child, own in zip(children, (rows[left], rows[~left])):
                if len(own):
                    self.open(child, own, True)
            return
        for i in (0, 1) if bounds[0].sum() >= bounds[1].sum() else (1, 0):
            own = rows[bounds[i] >= self.floor[rows]]
            if len(own):
                self.open(children[i], own, False)

    def score(self, start: int, stop: int, rows: np.ndarray) -> None:
        scores = (self.asked[rows].astype(self.kind) @ self.vectors[start:stop].astype(self.kind).T).astype(np.int64)
        ids = np.broadcast_to(self.ids[start:stop], scores.shape)
        scores[ids == self.asking[rows][:, None]] = NONE
        useful = scores.max(axis=1) >= self.floor[rows]
        rows, scores, ids = rows[useful], scores[useful], ids[useful]
        scores, ids = np.hstack([self.scores[rows], scores]), np.hstack([self.found[rows], ids])
        best = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[rows], self.found[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)
        self.floor[rows] = np.maximum(self.floor[rows], self.scores[rows, -1])


def _search(k: int, first_leaf: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                search = _Search({name: batch[name][number].as_py() for name in batch.schema.names}, k)
                search.open(0, np.arange(len(search.asking)), first_leaf)
                held = search.scores > NONE
                if first_leaf:
                    held[:, :-1] = False
                query = np.broadcast_to(search.asking[:, None], held.shape)
                yield pa.RecordBatch.from_pydict({"query_id": query[held], "vec_id": search.found[held], "score": search.scores[held]})

    return run
