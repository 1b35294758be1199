"""Search in cells against the search of all pairs, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.search import CellSearch, nearest


def frame(spark, vectors, first=0):
    return spark.createDataFrame([(first + i, None if v is None else [float(x) for x in v]) for i, v in enumerate(vectors)], "id long, vector array<double>")


@pytest.fixture(scope="module")
def clustered():
    pick = np.random.default_rng(81)
    centres = pick.normal(size=(40, 12)) * 10
    vectors = centres[pick.integers(0, 40, 3000)] + pick.normal(size=(3000, 12)) * 0.3
    vectors[100:160] = vectors[100]  # many ties
    return vectors


def test_same_rows_as_the_full_search(spark, clustered):
    items = frame(spark, [*clustered, None, [float("nan")] * 12])
    full = nearest(items.withColumnRenamed("id", "query_id"), items, 5, item_keys=("id",), exclude_self="id")
    found = CellSearch(items, ("id",), cells=64).nearest(items.withColumnRenamed("id", "query_id"), 5, exclude_self="id")
    key = lambda df: {(r.query_id, r["rank"]): r.id for r in df.collect()}
    assert key(found) == key(full)


def test_most_pairs_of_clustered_vectors_are_never_scored(spark, clustered):
    items = frame(spark, clustered)
    search = CellSearch(items, ("id",), cells=64)
    _, visits = search.visits(items.withColumnRenamed("id", "query_id"), 5, exclude_self="id")
    sizes = search.items.groupBy("cell").agg(F.count("*").alias("n"))
    further = visits.join(sizes, "cell").agg(F.sum("n")).first()[0] or 0
    assert (further + search.counts.max() * len(clustered)) / len(clustered) ** 2 < 0.2


def test_few_items_and_other_lengths(spark):
    items = frame(spark, [[0, 0], [1, 0], [5, 5]])
    found = CellSearch(items, ("id",)).nearest(frame(spark, [[0, 0.1], [1, 2, 3]], 10).withColumnRenamed("id", "query_id"), 5).collect()
    assert [(r.query_id, r["rank"], r.id) for r in sorted(found, key=lambda r: r["rank"])] == [(10, 1, 0), (10, 2, 1), (10, 3, 2)]
    assert CellSearch(items.limit(0), ("id",)).nearest(items.withColumnRenamed("id", "query_id"), 2).count() == 0
    with pytest.raises(ValueError):
        CellSearch(frame(spark, [[1], [1, 2]]), ("id",))


def test_queries_that_rule_out_few_cells_are_not_copied_to_each(spark, monkeypatch):
    vectors = np.random.default_rng(82).normal(size=(600, 24))
    items, copied = frame(spark, vectors), []
    search = CellSearch(items, ("id",), cells=64)
    of_cells = search._search
    monkeypatch.setattr(search, "_search", lambda visits, *rest: copied.append(visits.count()) or of_cells(visits, *rest))
    found = search.nearest(items.withColumnRenamed("id", "query_id"), 5, exclude_self="id")
    full = nearest(items.withColumnRenamed("id", "query_id"), items, 5, item_keys=("id",), exclude_self="id")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, full.collect()))
    assert sum(copied) < 9 * len(vectors)
