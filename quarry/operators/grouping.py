"""How many groups do points form? k-means for several k at once, compared by silhouette.

All k are fitted together: the points are read once for each step, however many k there
are. Nearby points are first summed up in cells, a bounded number of them. The search for good
starting centres runs on the cells. Most points are so far from a border between clusters that
small moves of the centres cannot change their cluster: steps between two passes over all points read
only the others. The silhouette, which compares every point with every other, is taken over cells as well.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS = 8_192
STARTS = 4
# How much farther than in the last step centres may go before all points are read again.
REACH = 32
Centres = dict[int, np.ndarray]


def _labels(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point, ties to the first, and the squared distance."""
    away = _away(points, centres)
    return away.argmin(axis=1), away.min(axis=1)


def _away(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The squared distance of each point to each centre."""
    return (points[:, :1] - centres[:, 0]) ** 2 + (points[:, 1:2] - centres[:, 1]) ** 2


def _columns(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.stack([batch["x"].to_numpy(), batch["y"].to_numpy()], axis=1)


def in_cells(distinct: DataFrame, cells: int = CELLS) -> DataFrame:
    """Mean x and y, variance, count and clusters of the points ``(x, y, n, clusters)`` that share a
    cell and all their clusters. Cells are the finest of which at most ``cells`` hold points; fewer
    distinct points stay as they are."""
    spans = distinct.agg(*[F.max(c) - F.min(c) for c in "xy"]).first()
    mean = lambda c: (F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c)
    square = F.sum((F.col("x") ** 2 + F.col("y") ** 2) * F.col("n")) / F.sum("n")
    found = distinct.select("x", "y", F.lit(0.0).alias("variance"), "n", "clusters")
    for halvings in range(12, -1, -1):
        if found.limit(cells + 1).count() <= cells:
            break
        place = [F.floor(F.col(c) / ((span or 1.0) / 2**halvings)).alias(f"{c}_cell") for c, span in zip("xy", spans)]
        found = distinct.groupBy(*place, "clusters").agg(mean("x"), mean("y"), square.alias("square"), F.sum("n").alias("n"))
        variance = F.greatest(F.col("square") - F.col("x") ** 2 - F.col("y") ** 2, F.lit(0.0)).alias("variance")
        found = found.select("x", "y", variance, "n", "clusters")
    return found


def _start(cells: np.ndarray, k: int, seed: int) -> np.ndarray:
    """The best of several k-means runs over weighted cells."""
    state, best, least = np.random.default_rng(seed + k), None, np.inf
    places, weights = cells[:, :2], cells[:, 2]
    for _ in range(STARTS):
        centres = places[[state.choice(len(places), p=weights / weights.sum())]]
        while len(centres) < k:
            chance = weights * _labels(places, centres)[1]
            centres = np.vstack([centres, places[state.choice(len(places), p=chance / chance.sum())]])
        before = None
        for _ in range(300):
            label, away = _labels(places, centres)
            if before is not None and (label == before).all():
                break
            before, total = label, np.bincount(label, weights, k)
            held = total > 0
            sums = np.stack([np.bincount(label, weights * places[:, i], k) for i in (0, 1)], axis=1)
            centres = np.where(held[:, None], sums / np.maximum(total, 1e-300)[:, None], centres)
        if (cost := (weights * away).sum()) < least:
            best, least = centres, cost
    return best


def _nothing(ks) -> tuple[Centres, dict[int, np.ndarray]]:
    """Sums and sizes of clusters without points."""
    return {k: np.zeros((k, 2)) for k in ks}, {k: np.zeros(k, np.int64) for k in ks}


def _step(points: DataFrame, centres: Centres, before: Centres, fixed: tuple[Centres, dict[int, np.ndarray]] | None = None) -> tuple[Centres, dict[int, np.ndarray], int]:
    """For each k the means of its clusters and their sizes, and how many points changed clusters.

    With ``fixed``, the sums and sizes of points that stay in their clusters, ``points`` are the others:
    those of each k are marked in a column of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, found = _columns(batch), []
            marked = np.stack([batch[f"open{k}"].to_numpy(zero_copy_only=False) for k in centres]) if fixed else None
            for i, (k, own) in enumerate(centres.items()):
                rows = every[marked[i]] if fixed else every
                label, away = _labels(rows, own)
                moved = np.bincount(label[label != _labels(rows, before[k])[0]], minlength=k)
                far = int(away.argmax()) if len(rows) else None
                for c, n in enumerate(np.bincount(label, minlength=k)):
                    mine = rows[label == c].sum(axis=0)
                    found.append((k, c, int(n), float(mine[0]), float(mine[1]), int(moved[c]), *((float(away[far]), *map(float, rows[far])) if far is not None else (-1.0, 0.0, 0.0))))
            names = ("k", "c", "n", "x", "y", "moved", "away", "far_x", "far_y")
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*found)))))

    parts = points.mapInArrow(run, "k long, c long, n long, x double, y double, moved long, away double, far_x double, far_y double")
    sums = parts.groupBy("k", "c").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "moved")], F.max(F.struct("away", "far_x", "far_y")).alias("far")).collect()
    means, sizes = ({k: own.copy() for k, own in start.items()} for start in fixed or _nothing(centres))
    for r in sums:
        means[r.k][r.c] += (r.x, r.y)
        sizes[r.k][r.c] += r.n
    for k, held in sizes.items():
        means[k] /= np.maximum(held, 1)[:, None]
    for r in sums:
        # A cluster that lost all of its points starts anew at the point farthest from its centre.
        if not sizes[r.k][r.c]:
            means[r.k][r.c] = (r.far.far_x, r.far.far_y)
    return means, sizes, sum(r.moved for r in sums) + sum((s == 0).any() for s in sizes.values())


def _settled(points: DataFrame, centres: Centres, means: Centres, sizes: dict[int, np.ndarray]) -> tuple[Centres, Centres]:
    """The last two centres of further steps, after one over all points led from ``centres`` to ``means``.

    No point changes its cluster while every centre stays within ``room`` of where it was, if its second nearest
    centre is farther than its nearest by more than twice that. Such points enter as sums. Steps end when no other
    point changes its cluster, when a centre leaves its room, or when moves are so small that far less room would do."""
    moved = lambda now: {k: np.sqrt(((now[k] - centres[k]) ** 2).sum(axis=1)).max() for k in centres}
    room = {k: REACH * far + 1e-9 * np.abs(centres[k]).max() for k, far in moved(means).items()}  # never less than rounding

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, marks = _columns(batch), {}
            for k, own in centres.items():
                two = np.sqrt(np.partition(_away(rows, own), 1, axis=1)[:, :2]) if len(rows) else np.zeros((0, 2))
                marks[f"open{k}"] = two[:, 1] - two[:, 0] <= 2 * room[k] + 1e-9 * two[:, 1]
            some = np.any(list(marks.values()), axis=0)
            yield pa.RecordBatch.from_pydict({"x": rows[some, 0], "y": rows[some, 1]} | {name: pa.array(mark[some]) for name, mark in marks.items()})

    others = points.mapInArrow(near, "x double, y double, " + ", ".join(f"open{k} boolean" for k in centres)).checkpoint()
    part, held, _ = _step(others, centres, centres, _nothing(centres))
    fixed = {k: means[k] * sizes[k][:, None] - part[k] * held[k][:, None] for k in centres}, {k: sizes[k] - held[k] for k in centres}
    before, now = centres, means
    while all(far <= room[k] for k, far in moved(now).items()):
        found, counts, changed = _step(others, now, before, fixed)
        if not changed or any((n == 0).any() for n in counts.values()):
            break
        last = sum(np.abs(found[k] - now[k]).max() for k in centres)
        before, now = now, found
        if 4 * REACH * last <= sum(room.values()):
            break
    return before, now


def fit_all(points: DataFrame, ks: list[int], seed: int = 42) -> tuple[Centres, dict[int, np.ndarray]]:
    """Centres and sizes of converged k-means splits of ``(x, y)`` for each k, up to the number of
    distinct points: every point is in the cluster whose mean is nearest. Clusters are in
    the order of their centres."""
    distinct = points.groupBy("x", "y").agg(F.count("*").alias("n")).withColumn("clusters", F.array().cast("array<int>")).checkpoint()
    cells = np.array([[r.x, r.y, r.n] for r in in_cells(distinct).orderBy("x", "y").collect()], np.float64).reshape(-1, 3)
    ks = [k for k in ks if k <= len(cells)]
    if not ks:
        return {}, {}
    centres = {k: _start(cells, k, seed) for k in ks}
    before = {k: c[::-1] for k, c in centres.items()}
    while True:
        means, sizes, moved = _step(points, centres, before)
        order = {k: np.lexsort(means[k].T[::-1]) for k in ks}
        if not moved:
            return {k: means[k][order[k]] for k in ks}, {k: sizes[k][order[k]] for k in ks}
        before, centres = _settled(points, centres, means, sizes)


def silhouettes(points: DataFrame, centres: Centres, cells: int = CELLS) -> dict[int, float]:
    """The mean silhouette for each k, with points summed up by cell and clusters.

    The distance of two cells' points is taken from their means and variances, as for normally
    spread points; with up to ``cells`` distinct points it is exact."""
    ks = sorted(centres)

    def clusters(x: pa.Array, y: pa.Array) -> pa.Array:
        rows = np.stack([x.to_numpy(), y.to_numpy()], axis=1)
        found = np.stack([_labels(rows, centres[k])[0] for k in ks], axis=1) if len(rows) else np.zeros((0, len(ks)))
        return pa.array(list(found.astype(np.int32)), pa.list_(pa.int32()))

    labelled = points.groupBy("x", "y").agg(F.count("*").alias("n")).withColumn("clusters", F.arrow_udf(clusters, "array<int>")("x", "y")).checkpoint()
    parts = [(np.array([r.x, r.y, r.variance, r.n]), r.clusters) for r in in_cells(labelled, cells).orderBy("x", "y", "clusters").collect()]
    table, label = np.array([p for p, _ in parts]).reshape(-1, 4), np.array([c for _, c in parts], np.int64).reshape(-1, len(ks))
    edges = np.append(0, np.cumsum(ks))
    member = np.zeros((len(table), edges[-1]))
    for i in range(len(ks)):
        member[np.arange(len(table)), edges[i] + label[:, i]] = table[:, 3]
    shared = points.sparkSession.sparkContext.broadcast((table, label, member))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, label, member = shared.value
        sizes = member.sum(axis=0)
        for batch in batches:
            rows = np.concatenate([np.arange(i * 256, min((i + 1) * 256, len(table))) for i in batch["id"].to_pylist()] or [np.zeros(0, int)])
            apart = ((table[rows, None, :2] - table[None, :, :2]) ** 2).sum(axis=2)
            away = np.sqrt(apart + np.pi / 4 * (table[rows, None, 2] + table[None, :, 2])) @ member
            itself = np.sqrt(np.pi / 2 * table[rows, 2])
            out = np.zeros(len(ks))
            for i, k in enumerate(ks):
                mine, held = np.arange(k) == label[rows, i][:, None], sizes[edges[i] : edges[i + 1]]
                total = away[:, edges[i] : edges[i + 1]]
                own = (total[mine] - itself) / np.maximum(held[label[rows, i]] - 1, 1)
                other = np.where(mine, np.inf, total / held).min(axis=1)
                value = (other - own) / np.maximum(np.maximum(other, own), 1e-300)
                out[i] = (np.where(held[label[rows, i]] > 1, value, 0.0) * table[rows, 3]).sum()
            yield pa.RecordBatch.from_pydict({"k": pa.array(ks, pa.int64()), "total": out})

    spark = points.sparkSession
    blocks = -(-len(table) // 256)
    tasks = spark.range(0, blocks, 1, blocks)
    totals = tasks.mapInArrow(compare, "k long, total double").groupBy("k").agg(F.sum("total")).collect()
    return {k: total / table[:, 3].sum() for k, total in totals}


def nearest_centre(centres: np.ndarray) -> Column:
    """The cluster of a point ``(x, y)``."""

    def run(x: pa.Array, y: pa.Array) -> pa.Array:
        rows = np.stack([x.to_numpy(), y.to_numpy()], axis=1)
        return pa.array(_labels(rows, centres)[0] if len(rows) else [], pa.int32())

    return F.arrow_udf(run, "int")("x", "y")
