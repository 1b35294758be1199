"""Nearest-neighbour search by squared Euclidean distance.

Queries and items are both tables, and neither passes through the driver. They
are dealt into blocks of bounded size; each task gets one block of queries and
one of items, scores them with matrix products and returns at most ``k`` items per
query. Spark then keeps the ``k`` best per query (``row_number`` over a
window, which it trims per partition before the shuffle). Candidates within a
rounding tolerance of a block's k-th best are scored again term by term in
double precision, so ties are kept and broken by the item key.

Queries that only see the items of one scope (a file, a session) are joined on
that scope instead: see :func:`nearest_pairs`.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The scoring functions run inside Python workers; ship them by value so workers
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Most rows of a block, and how few queries a block may hold to occupy more tasks.
QUERY_ROWS = 131072
LEAST_QUERY_ROWS = 256
ITEM_ROWS = 65536
# Queries and items compared by one matrix product, whose result stays in the processor's cache, and candidates scored again at once.
PRODUCT_ROWS = 256
TILE_ROWS = 2048
PAIRS_AT_ONCE = 1 << 16
# The items of a product are dealt into so many groups; their least distances bound a query's k-th distance from above.
GROUPS = 64
# Cells that a query may open one by one; beyond them it is compared with all items at once.
MOST_CELLS = 8


def _stored(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, in single precision if stored so; missing components are NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    values = values if values.dtype == np.float32 else values.astype(np.float64)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """As :func:`_stored`, always in double precision."""
    return _stored(column).astype(np.float64)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    difference = a - b
    return np.einsum("ij,ij->i", difference, difference)


def _best_places(queries: np.ndarray, items: np.ndarray, k: int, ids: tuple[np.ndarray, np.ndarray] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of each query and its ``k`` nearest items, and their distances; ties go
    to the earlier item. With ``ids`` of queries and items, equal ids never match.

    Products in single precision, where the vectors' range allows it, leave the candidates; ``slack`` bounds their error.
    One product gives each squared distance less the query's own part, which does not change the order."""
    squares = lambda rows: np.einsum("ij,ij->i", rows, rows, dtype=np.float64)
    item_norms, query_norms = squares(items), squares(queries)
    longest = item_norms[np.isfinite(item_norms)].max(initial=0.0)
    kind = np.float32 if max(longest, query_norms.max(initial=0.0)) < 1e30 else np.float64
    slack = (items.shape[1] + 16) * float(np.finfo(kind).eps)
    sound = np.isfinite(item_norms).all() and np.isfinite(query_norms).all()
    tiles = [_tile(items[start : start + TILE_ROWS], item_norms[start : start + TILE_ROWS], kind) for start in range(0, len(items), TILE_ROWS)]
    order, found = _alike(queries), [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for start in range(0, len(queries), PRODUCT_ROWS):
        places = order[start : start + PRODUCT_ROWS]
        part = queries[places].astype(np.float64)
        margin = slack * (query_norms[places] + longest) + 1e-30
        query, item = _by_sums(part, tiles, k, margin, sound, (ids[0][places], ids[1]) if ids else None)
        query, item, exact = _nearest_candidates(part, items, query, item, k)
        found.append((places[query], item, exact))
    query, item, exact = (np.concatenate(parts) for parts in zip(*found))
    by_query = np.argsort(query, kind="stable")
    return query[by_query], item[by_query], exact[by_query]


def _by_sums(queries: np.ndarray, tiles: list[np.ndarray], k: int, margin: np.ndarray, sound: bool, ids: tuple[np.ndarray, np.ndarray] | None) -> tuple[np.ndarray, np.ndarray]:
    """Candidates for the ``k`` items nearest each query, as places of queries and items.

    Only components that some query has are multiplied and summed. The least sums met so far at distinct
    items bound a query's k-th from above, so that most tiles hold no candidate for it."""
    used = np.append(np.flatnonzero(queries.any(axis=0)), queries.shape[1])
    kind = tiles[0].dtype if tiles else np.dtype(np.float32)
    factors = np.concatenate([-2.0 * queries, np.ones((len(queries), 1))], axis=1)[:, used].astype(kind)
    sums = np.empty((len(queries), TILE_ROWS), kind)
    least, reach = np.full((len(queries), k), np.inf, kind), np.full(len(queries), np.inf, kind)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind))]
    for number, tile in enumerate(tiles):
        np.matmul(factors, tile if len(used) == len(tile) else tile[used], out=sums)
        first = number * TILE_ROWS
        if ids:
            own = ids[1][first : first + TILE_ROWS]
            sums[:, : len(own)][ids[0][:, None] == own] = np.inf
        if not sound:
            sums[~np.isfinite(sums)] = np.inf
        closer = np.flatnonzero(sums.min(axis=1) <= reach)
        grouped = sums[closer].reshape(len(closer), TILE_ROWS // GROUPS, GROUPS)
        best = grouped.min(axis=1)
        distinct = best if k <= GROUPS else sums[closer]
        least[closer] = np.partition(np.concatenate([least[closer], distinct], axis=1), k - 1, axis=1)[:, :k]
        reach[closer] = least[closer].max(axis=1) + margin[closer]
        query, group = np.nonzero(best <= reach[closer, None])
        values = grouped[query, :, group]
        pair, place = np.nonzero(values <= reach[closer[query], None])
        found.append((closer[query[pair]], first + place * GROUPS + group[pair], values[pair, place]))
    query, item, value = (np.concatenate(parts) for parts in zip(*found))
    kept = np.isfinite(value) & (value <= reach[query])
    return query[kept], item[kept]


def _tile(items: np.ndarray, norms: np.ndarray, kind: type) -> np.ndarray:
    """Items as columns above their squared lengths, filled up to ``TILE_ROWS`` with columns that no query is near."""
    tile = np.zeros((items.shape[1] + 1, TILE_ROWS), kind)
    tile[:-1, : len(items)], tile[-1] = items.T, np.inf
    tile[-1, : len(items)] = norms
    return tile


def _alike(queries: np.ndarray) -> np.ndarray:
    """An order of the queries in which those that share their rarest components follow each other."""
    present = queries != 0
    rarest_first = np.packbits(present[:, np.argsort(present.sum(axis=0), kind="stable")], axis=1)
    return np.lexsort(rarest_first.T[::-1]) if rarest_first.size else np.arange(len(queries))


def _nearest_candidates(queries: np.ndarray, items: np.ndarray, query: np.ndarray, item: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest of each query's candidate items, by distances in double precision."""
    cuts = range(0, len(query), PAIRS_AT_ONCE)
    exact = np.concatenate([np.zeros(0), *[_squared(queries[query[c : c + PAIRS_AT_ONCE]].astype(np.float64), items[item[c : c + PAIRS_AT_ONCE]]) for c in cuts]])
    order = np.lexsort((item, exact, query))
    query, item, exact = query[order], item[order], exact[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], item[kept], exact[kept]


def squared_distance(a: Column, b: Column) -> Column:
    """The squared distance of two vectors of equal length, in Arrow batches."""

    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        lengths = left.value_lengths().to_numpy(zero_copy_only=False)
        out = np.zeros(len(left))
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            out[rows] = _squared(_matrix(left.take(pa.array(rows))), _matrix(right.take(pa.array(rows))))
        return pa.array(out)

    return F.arrow_udf(run, "double")(a, b)


def _ranked(hits: DataFrame, k: int, query_keys: list[str], item_keys: list[str]) -> DataFrame:
    order = Window.partitionBy(*query_keys).orderBy("distance", *item_keys)
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(*query_keys, F.col("rank").cast("int").alias("rank"), *item_keys, "distance")


def nearest_pairs(pairs: DataFrame, k: int, query_keys: list[str], item_keys: list[str], query_vector: str = "vector", item_vector: str = "embedding") -> DataFrame:
    """``(*query_keys, rank, *item_keys, distance)``: the ``k`` nearest items of each
    query among the candidate ``pairs``, which come from a join on the queries' scope."""
    comparable = pairs.where(F.size(query_vector) == F.size(item_vector))
    scored = comparable.select(*query_keys, *item_keys, squared_distance(F.col(query_vector), F.col(item_vector)).alias("distance"))
    # Incomparable pairs rank last. Leaving them out before would compute every distance twice.
    return _ranked(scored, k, query_keys, item_keys).where(~F.isnan("distance"))


def nearest(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    query_id: str = "query_id",
    query_vector: str = "vector",
    item_keys: tuple = ("item_id",),
    item_vector: str = "vector",
    exclude_self: str | None = None,
    query_list: str | None = None,
    item_list: str | None = None,
    lists: int = 1,
) -> DataFrame:
    """``(query_id, rank, *item_keys, distance)``: the ``k`` items nearest each query,
    nearest first, ties by ``item_keys``.

    With ``exclude_self`` an item whose key equals the query id is skipped. With
    ``query_list`` and ``item_list`` a query row only sees the items of its list (one of
    about ``lists``); a query may have a row for each of several lists. Vectors of
    different lengths are never compared. Both inputs are read twice, first for their
    sizes: checkpoint an input that is costly to compute.
    """
    spark = queries.sparkSession
    keys = [f"_key{i}" for i in range(len(item_keys))]
    group = ["_length", "_list"]
    shape = lambda vector, name: [F.size(vector).alias("_length"), (F.col(name) if name else F.lit(0)).cast("long").alias("_list"), F.col(vector).alias("_vector")]
    asked = queries.where(F.col(query_vector).isNotNull()).select(F.col(query_id).alias("_query"), *shape(query_vector, query_list))
    stored = items.where(F.col(item_vector).isNotNull()).select(*[F.col(c).alias(a) for c, a in zip(item_keys, keys)], *shape(item_vector, item_list))

    counts = asked.groupBy(*group).agg(F.count("*").alias("asked")).join(stored.groupBy(*group).agg(F.count("*").alias("stored")), group)
    counts = counts.withColumn("_item_blocks", F.ceil(F.col("stored") / ITEM_ROWS))
    occupied = F.least(F.ceil(F.col("asked") / LEAST_QUERY_ROWS), F.ceil(F.lit(spark.sparkContext.defaultParallelism / lists) / F.col("_item_blocks")))
    # one row for each list and vector length, whatever the number of vectors
    blocks = F.broadcast(counts.select(*group, "_item_blocks", F.greatest(F.ceil(F.col("asked") / QUERY_ROWS), occupied).alias("_query_blocks")))
    dealt = lambda names, into: F.pmod(F.xxhash64(*names), F.col(into))
    each = lambda number: F.explode(F.sequence(F.lit(0).cast("long"), F.col(number) - 1))
    asked = asked.join(blocks, group).select(*group, "_query", "_vector", dealt(["_query"], "_query_blocks").alias("_q"), each("_item_blocks").alias("_i"))
    stored = stored.join(blocks, group).select(*group, *keys, "_vector", dealt(keys, "_item_blocks").alias("_i"), each("_query_blocks").alias("_q"))

    fields = [T.StructField("_query", asked.schema["_query"].dataType), *[T.StructField(a, stored.schema[a].dataType) for a in keys], T.StructField("distance", T.DoubleType())]
    own_key = keys[item_keys.index(exclude_self)] if exclude_self else None

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by([(key, "ascending") for key in keys])
        ids = (left["_query"].to_numpy(), right[own_key].to_numpy()) if own_key else None
        query, item, distance = _best_places(_stored(left["_vector"]), _stored(right["_vector"]), k, ids)
        chosen = right.select(keys).take(pa.array(item))
        return pa.table([left["_query"].take(pa.array(query)), *chosen.columns, pa.array(distance)], names=["_query", *keys, "distance"])

    cells = [*group, "_q", "_i"]
    hits = asked.groupBy(*cells).cogroup(stored.groupBy(*cells)).applyInArrow(score, T.StructType(fields))
    best = _ranked(hits, k, ["_query"], keys)
    return best.select(F.col("_query").alias(query_id), "rank", *[F.col(a).alias(c) for a, c in zip(keys, item_keys)], "distance")


def nearest_once(queries: DataFrame, items: DataFrame, k: int, item_keys: tuple, item_vector: str = "embedding") -> DataFrame:
    """As :func:`nearest` for ``queries`` ``(query_id, vector)``, of which those with equal vectors are searched once."""
    leaders = queries.groupBy("vector").agg(F.min("query_id").alias("leader")).checkpoint()
    found = nearest(leaders, items, k, query_id="leader", item_keys=item_keys, item_vector=item_vector)
    return queries.join(leaders, "vector").select("query_id", "leader").join(found, "leader").drop("leader")


class CellSearch:
    """Exact nearest neighbours among items filed in cells, most of which need not be opened.

    Every item belongs to the nearest of up to ``cells`` pivots, which are items picked by a hash. A query is
    first answered in one cell near it. The k-th distance found there rules out every
    cell that, by the triangle inequality, lies wholly farther away; the rest are searched
    too. On clustered vectors few cells remain. A query left with more than ``MOST_CELLS``, as
    on uniform vectors, is compared with all items by :func:`nearest`, which copies its vector less often.

    Results equal those of :func:`nearest`. All vectors must have one length; those with
    missing or infinite components take no part.
    """

    def __init__(self, items: DataFrame, item_keys: tuple = ("item_id",), item_vector: str = "vector", cells: int = 256):
        self.keys, self.spark = list(item_keys), items.sparkSession
        rows = items.select(*self.keys, F.col(item_vector).alias("_item")).where(self._sound("_item")).checkpoint()
        pivots = rows.select("_item").orderBy(F.xxhash64(*self.keys), *self.keys).limit(cells).collect()
        if rows.where(F.size("_item") != (len(pivots[0][0]) if pivots else 0)).limit(1).count():
            raise ValueError("vectors must have one length")
        self.pivots = np.array([r[0] for r in pivots], np.float64)
        found = F.arrow_udf(self._nearest_pivot(), "struct<cell: long, away: double>")("_item")
        self.items = rows.select(*self.keys, "_item", found.alias("f")).select(*self.keys, "_item", "f.*").checkpoint()
        held = self.items.groupBy("cell").agg(F.count("*"), F.min("away"), F.max("away")).collect()
        self.counts, self.inner, self.outer = np.zeros(len(pivots), np.int64), np.full(len(pivots), np.inf), np.full(len(pivots), -np.inf)
        for cell, count, inner, outer in held:
            self.counts[cell], self.inner[cell], self.outer[cell] = count, inner, outer

    @staticmethod
    def _sound(name: str) -> Column:
        return F.col(name).isNotNull() & F.forall(name, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))

    def _nearest_pivot(self):
        pivots = self.pivots

        def run(vectors: pa.Array) -> pa.Array:
            away = _distances(_matrix(vectors), pivots) if len(vectors) else np.zeros((0, 1))
            return pa.StructArray.from_arrays([pa.array(away.argmin(axis=1)), pa.array(away.min(axis=1))], ["cell", "away"])

        return run

    def visits(self, queries: DataFrame, k: int, query_id: str = "query_id", query_vector: str = "vector", exclude_self: str | None = None) -> tuple[DataFrame, DataFrame]:
        """The best items of each query's first cell, and the further cells to search:
        rows of ``query_id``, the vector and ``cell``."""
        best, opened = self._opened(queries, k, query_id, query_vector, exclude_self)
        return best, opened.select("query_id", "vector", F.explode("cells").alias("cell"))

    def _opened(self, queries: DataFrame, k: int, query_id: str, query_vector: str, exclude_self: str | None) -> tuple[DataFrame, DataFrame]:
        """As :meth:`visits`, with one row for each query and its further ``cells``."""
        pivots, counts, inner, outer = self.pivots, self.counts, self.inner, self.outer

        def home(vectors: pa.Array) -> pa.Array:
            away = _distances(_matrix(vectors), pivots) if len(vectors) else np.zeros((0, len(pivots)))
            return pa.array(np.where(counts > k, away, 1e300 + away).argmin(axis=1) if len(vectors) else [], pa.int64())

        def further(vectors: pa.Array, first: pa.Array, reach: pa.Array) -> pa.Array:
            away = _distances(_matrix(vectors), pivots) if len(vectors) else np.zeros((0, len(pivots)))
            least = np.maximum(away - outer, inner - away)
            within = np.sqrt(reach.to_numpy(zero_copy_only=False))[:, None]
            open_ = (least <= within + 1e-6 * (1 + away)) & (counts > 0)
            open_[np.arange(len(open_)), first.to_numpy()] = False
            return pa.array([np.flatnonzero(row) for row in open_], pa.list_(pa.int64()))

        asked = queries.select(F.col(query_id).alias("query_id"), F.col(query_vector).alias("vector")).where(self._sound("vector") & (F.size("vector") == self.pivots.shape[1]))
        asked = asked.withColumn("first", F.arrow_udf(home, "long")("vector")).checkpoint()
        best = self._search(asked.withColumnRenamed("first", "cell"), k, exclude_self).checkpoint()
        reach = best.groupBy("query_id").agg(F.when(F.count("*") == k, F.max("distance")).alias("reach"))
        known = asked.join(reach, "query_id", "left").withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))
        return best, known.select("query_id", "vector", F.arrow_udf(further, "array<long>")("vector", "first", "reach").alias("cells")).checkpoint()

    def _search(self, visits: DataFrame, k: int, exclude_self: str | None) -> DataFrame:
        return nearest(visits, self.items, k, item_keys=tuple(self.keys), item_vector="_item", exclude_self=exclude_self, query_list="cell", item_list="cell", lists=len(self.pivots))

    def nearest(self, queries: DataFrame, k: int, query_id: str = "query_id", query_vector: str = "vector", exclude_self: str | None = None) -> DataFrame:
        """``(query_id, rank, *item_keys, distance)``, as :func:`nearest` returns it."""
        if not len(self.pivots):
            return nearest(queries, self.items, k, query_id, query_vector, tuple(self.keys), "_item", exclude_self)
        best, opened = self._opened(queries, k, query_id, query_vector, exclude_self)
        wide = opened.where(F.size("cells") > MOST_CELLS)
        visits = opened.where(F.size("cells") <= MOST_CELLS).select("query_id", "vector", F.explode("cells").alias("cell"))
        everywhere = nearest(wide, self.items, k, item_keys=tuple(self.keys), item_vector="_item", exclude_self=exclude_self)
        hits = best.join(wide.select("query_id"), "query_id", "left_anti").unionByName(self._search(visits, k, exclude_self)).unionByName(everywhere).drop("rank")
        return _ranked(hits, k, ["query_id"], self.keys).withColumnRenamed("query_id", query_id)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of each row to each pivot."""
    squared = np.einsum("ij,ij->i", rows, rows)[:, None] + np.einsum("ij,ij->i", pivots, pivots) - 2.0 * rows @ pivots.T
    return np.sqrt(np.maximum(squared, 0.0))


def approximate_nearest(
    vectors: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    lists: int = 32,
    probes: int | None = None,
    target_recall: float = 0.95,
    calibration_queries: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Approximate k nearest other vectors with an inverted-file layout.

    MLlib k-means deals the vectors into ``lists`` groups, and each query is scored only
    against its ``probes`` nearest groups. Without a fixed ``probes``, the exact answers of
    about ``calibration_queries`` queries (chosen by a hash of the id) show how many groups
    hold ``target_recall`` of the true neighbours. Distances are exact; only the candidates
    are approximate. A query whose groups hold fewer than ``k`` others is answered exactly.
    """
    usable = vectors.select(F.col(id_col).alias("query_id"), F.col(vector_col).alias("vector")).where(F.col(vector_col).isNotNull())
    parts = [
        _search_lists(usable.where(F.size("vector") == row["length"]), row["n"], k, lists, probes, target_recall, calibration_queries, seed)
        for row in usable.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).collect()
    ]
    kind = usable.schema["query_id"].dataType.simpleString()
    out = vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, item_id {kind}, distance double")
    for part in parts:
        out = out.unionByName(part)
    return out.withColumnRenamed("item_id", id_col)


def _search_lists(same: DataFrame, n: int, k: int, lists: int, probes: int | None, target_recall: float, calibration_queries: int, seed: int) -> DataFrame:
    """:func:`approximate_nearest` for ``n`` vectors of one length."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = same.sparkSession
    points = same.withColumn("features", array_to_vector("vector"))
    model = KMeans(k=max(2, min(lists, n)), seed=seed, predictionCol="list", maxIter=10).fit(points)
    centers = spark.sparkContext.broadcast(np.array(model.clusterCenters(), dtype=np.float64))

    def order(batch: pa.Array) -> pa.Array:
        middles, rows = centers.value, _matrix(batch)
        away = np.einsum("ij,ij->i", middles, middles) - 2.0 * rows @ middles.T
        return pa.array(list(np.argsort(away, axis=1, kind="stable")), pa.list_(pa.int64()))

    near_lists = F.arrow_udf(order, "array<long>")("vector")
    filed = model.transform(points).select("query_id", "vector", F.col("list").cast("long").alias("list")).checkpoint()
    items = filed.withColumnRenamed("query_id", "item_id")
    if probes is None:
        sample = filed.where(F.pmod(F.xxhash64("query_id"), F.lit(max(1, n // calibration_queries))) == 0)
        truth = nearest(sample, items, k, exclude_self="item_id").join(items.select("item_id", "list"), "item_id")
        placed = truth.join(sample.select("query_id", near_lists.alias("lists")), "query_id").select(F.array_position("lists", F.col("list")).alias("place"))
        probes = int(np.ceil(placed.agg(F.percentile("place", target_recall)).first()[0] or 1))
    probed = filed.select("query_id", "vector", F.explode(F.slice(near_lists, 1, probes)).alias("probe"))
    found = nearest(probed, items, k, exclude_self="item_id", query_list="probe", item_list="list", lists=lists).checkpoint()
    full = found.groupBy("query_id").count().where(F.col("count") >= min(k, n - 1)).select("query_id")
    short = filed.join(full, "query_id", "left_anti")
    return found.join(full, "query_id", "left_semi").unionByName(nearest(short, items, k, exclude_self="item_id"))
