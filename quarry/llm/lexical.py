"""Exact ranked search by words: the best documents for each of a set of questions.

A document is reduced to how often it holds each word that some question asks for.
Documents are taken in shards, and each shard becomes a frequent-pattern tree: a
document's words are ordered from common to rare, and documents whose lists begin
alike share a path. Every subtree knows the highest count of each word in it and its
shortest document, which bound the score of all documents below. A depth-first search
opens a subtree only for the questions whose best ``k`` it can still change.

Documents are read once and never shuffled; only the best of each task travel.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.columns import ranges, utf8_bytes

# Bytes as parts of words: A-Z in lower case, other ASCII signs as blanks, the rest as they are.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
NO_ID = 2**63 - 1
VECTOR = "doc_id long, size long, terms array<int>, counts array<int>"


def words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters outside ASCII."""
    return text.translate(LETTERS).split()


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text", block_items: int = 1_000, shard_docs: int = 20_000) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents with a
    score above 0 for each row of ``items``; equal scores go by id.

    A word that ``df`` of the N documents with words hold weighs floor(1000 ln((2N + 2) / (2 df + 1))).
    Found ``tf`` times it scores its weight times 10^9 tf div (1000 tf + 8 m), where m is 10 plus
    90 times the document's length over the average length. All but the logarithm are whole numbers.

    Questions are answered in blocks of ``block_items``, each with one pass over the documents. Rows of ``items`` that
    repeat an id are one question. Documents that repeat an id are ranked each for
    itself; one without id comes last among equals. A null text has no words.
    """
    place = F.dense_rank().over(Window.orderBy("item_id"))  # over the questions only, never over documents
    asked = items.select(F.col(f"`{item_column}`").cast("long").alias("item_id"), F.col(f"`{item_text}`").cast("string").alias("text"))
    asked = asked.withColumn("block", F.floor((place - 1) / block_items)).checkpoint()
    blocks = asked.agg(F.max("block")).first()[0]
    texts = docs.select(F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    found = None
    for block in range((blocks or 0) + 1):
        part = _search(texts, asked.where(F.col("block") == block).select("item_id", "text").collect(), k, shard_docs)
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def _search(texts: DataFrame, items: list, k: int, shard_docs: int) -> DataFrame:
    """The best ``k`` of each task for each of the items, for all of which a task has room."""
    context = texts.sparkSession.sparkContext
    asked: dict[int | None, set[bytes]] = {}
    for item in items:
        asked.setdefault(item.item_id, set()).update(words((item.text or "").encode()))
    terms = sorted(set().union(*asked.values()))
    vectors = texts.mapInArrow(_vectors(context.broadcast({t: i for i, t in enumerate(terms)})), VECTOR).checkpoint()
    n_docs, n_words = vectors.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    # From common to rare: a term's place, and each item's weight for the term at that place.
    order = sorted(range(len(terms)), key=lambda t: (-held.get(t, 0), t))
    places = np.empty(len(terms), np.int64)
    places[order] = np.arange(len(terms))
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i, t in enumerate(terms)}
    weights = np.zeros((len(asked), len(terms)))
    for row, own in zip(weights, asked.values()):
        for term, at in zip(terms, places):
            row[at] = weight[term] if term in own else 0
    shared = context.broadcast({"items": list(asked), "places": places, "weights": weights, "n_docs": n_docs, "n_words": n_words or 1})
    return vectors.where(F.size("terms") > 0).mapInArrow(_best(shared, k, shard_docs), "item_id long, doc_id long, score long")


def _vectors(numbers):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.value.get
        for batch in batches:
            data, offsets = utf8_bytes(batch["text"])
            view, sizes, ends, terms, counts = memoryview(data), [], [0], [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                own = words(bytes(view[a:b]))
                held = Counter(map(number, own))
                held.pop(None, None)
                sizes.append(len(own))
                terms += held.keys()
                counts += held.values()
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "terms", "counts"])

    return run


def _best(shared, k: int, shard_docs: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, search, waiting = shared.value, None, []
        search = _Search(model["weights"], k)
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= shard_docs:
                search.run(_Tree(pa.Table.from_batches(waiting), model))
                waiting = []
        if waiting:
            search.run(_Tree(pa.Table.from_batches(waiting), model))
        item, place = np.nonzero(search.scores > 0)
        ids = pa.array([model["items"][i] for i in item.tolist()], pa.int64())
        yield pa.RecordBatch.from_pydict({"item_id": ids, "doc_id": search.found[item, place], "score": search.scores[item, place]})

    return run


def _value(count: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a unit of a term's weight scores: more for higher counts, less in longer documents."""
    return 1_000_000_000 * count // (1000 * count + 8 * m)


class _Tree:
    """A frequent-pattern tree of the documents of a shard.

    ``nodes`` has for each node the range of its documents in ``order``, its children, its terms,
    the highest count of each and the least m. Chains without branches are one node, and small
    neighbouring branches share a leaf.
    """

    LEAF = 128

    def __init__(self, table: pa.Table, model: dict):
        self.ids, size = table["doc_id"].to_numpy(), table["size"].to_numpy()
        self.m = 10 + 90 * size * model["n_docs"] // model["n_words"]
        lists = table["terms"].combine_chunks()
        length = lists.value_lengths().to_numpy().astype(np.int64)
        terms = model["places"][lists.flatten().to_numpy()]
        by_document = np.lexsort([terms, np.repeat(np.arange(len(length)), length)])
        self.terms, self.counts = terms[by_document], table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)[by_document]
        self.starts, self.length, self.width = np.cumsum(length) - length, length, len(model["places"])
        self.order, self.nodes = np.arange(len(length)), []
        waiting = [(0, len(length), 0, None)]
        while waiting:
            start, stop, depth, above = waiting.pop()
            self.nodes.append(self._node(start, stop))
            if above is not None:
                self.nodes[above]["below"].append(len(self.nodes) - 1)
            waiting += [(*branch, len(self.nodes) - 1) for branch in self._branches(start, stop, depth)]

    def _node(self, start: int, stop: int) -> dict:
        own = self.order[start:stop]
        at = ranges(self.starts[own], self.length[own])
        tops = np.zeros(self.width, np.int64)
        np.maximum.at(tops, self.terms[at], self.counts[at])
        terms = np.flatnonzero(tops)
        return {"start": start, "stop": stop, "below": [], "terms": terms, "tops": tops[terms], "m": self.m[own].min()}

    def _branches(self, start: int, stop: int, depth: int) -> list[tuple[int, int, int]]:
        """Start, stop and depth of the branches where the documents' lists first differ."""
        while stop - start > self.LEAF:
            own = self.order[start:stop]
            term = np.where(depth < self.length[own], self.terms[np.minimum(self.starts[own] + depth, len(self.terms) - 1)], -1)
            if term.min() < term.max():
                by_term = np.argsort(term, kind="stable")
                self.order[start:stop] = own[by_term]
                edges = [*(np.flatnonzero(np.diff(term[by_term])) + 1).tolist(), stop - start]
                branches, begin, last = [], 0, 0
                for edge in edges:
                    if edge - begin > self.LEAF and last > begin:
                        branches.append((start + begin, start + last, depth + 1))
                        begin = last
                    last = edge
                return branches + [(start + begin, stop, depth + 1)]
            if term[0] < 0:
                break
            depth += 1
        return []

    def scores_of(self, node: dict) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a node's documents, and what each term (a row) scores in each of them."""
        own = self.order[node["start"] : node["stop"]]
        at, column = ranges(self.starts[own], self.length[own]), np.repeat(np.arange(len(own)), self.length[own])
        values = np.zeros((len(node["terms"]), len(own)))
        values[np.searchsorted(node["terms"], self.terms[at]), column] = _value(self.counts[at], self.m[own][column])
        return self.ids[own], values


class _Search:
    """The best ``k`` documents for each item, over one shard after the other.

    Scores are sums of whole numbers far below 2^53, so they are exact as floats.
    """

    def __init__(self, weights: np.ndarray, k: int):
        self.weights, self.k = weights, k
        self.scores, self.found = np.zeros((len(weights), k), np.int64), np.full((len(weights), k), NO_ID)

    def bounds(self, node: dict) -> np.ndarray:
        """No document of the node scores higher."""
        most = np.zeros(self.weights.shape[1])
        most[node["terms"]] = _value(node["tops"], node["m"])
        return self.weights @ most

    def run(self, tree: _Tree) -> None:
        waiting = [(self.bounds(tree.nodes[0]), tree.nodes[0])]
        while waiting:
            bounds, node = waiting.pop()
            open_for = np.flatnonzero(bounds >= np.maximum(self.scores[:, -1], 1))
            if not len(open_for):
                continue
            if node["below"]:
                below = [(self.bounds(tree.nodes[i]), tree.nodes[i]) for i in node["below"]]
                waiting += sorted(below, key=lambda b: b[0][open_for].sum())
                continue
            ids, values = tree.scores_of(node)
            scores = (self.weights[np.ix_(open_for, node["terms"])] @ values).astype(np.int64)
            useful = scores.max(axis=1) >= np.maximum(self.scores[open_for, -1], 1)
            rows, scores = open_for[useful], scores[useful]
            scores, found = np.hstack([self.scores[rows], scores]), np.hstack([self.found[rows], np.broadcast_to(ids, scores.shape)])
            best = np.lexsort((found, -scores), axis=1)[:, : self.k]
            self.scores[rows], self.found[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(found, best, 1)
