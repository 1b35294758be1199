"""A text embedding learned from a collection, by randomised truncated SVD.

Texts are rows of a matrix of token weights (counts times inverse document frequency,
scaled to length 1). The embedding projects them on the perpendicular directions in token
space that keep most of these weights, so texts with related words lie close.

The matrix is never held whole. Texts are dealt into blocks, and each task gets one block
with the vectors of its own tokens. Starting from random vectors, each round multiplies
by the matrix and its transpose and makes the result perpendicular again; only square
matrices of the number of directions reach the driver. Rare tokens, most of a large vocabulary but little
of its weight, only get their vectors in the last round, as moving them costs the most.
"""

from __future__ import annotations

import hashlib
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import EMBED_DIM, TOKEN_PATTERN

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Texts of a block, and up to how many times more while a block holds few different tokens.
BLOCK_TEXTS, GROWTH = 4_096, 16
BLOCK_TOKENS = 32_768
TOKEN_PARTS = 32
# Directions followed beyond those wanted, and rounds of multiplication.
EXTRA, ROUNDS = 64, 3
# Of a larger vocabulary, about so many most common tokens take part in every round, the others in a last one.
COMMON = 16_384
COUNTED = "tokens array<string>, counts array<int>"

_TOKEN_RE = regex.compile(TOKEN_PATTERN)


def _counted(texts: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """``block``, the keys, and the distinct tokens of each text with their counts, in order."""

    def run(column: pa.Array) -> pa.Array:
        rows = [sorted(Counter(_TOKEN_RE.findall((t or "").lower())).items()) for t in column.to_pylist()]
        parts = [pa.array([[r[i] for r in row] for row in rows], pa.list_(kind)) for i, kind in enumerate((pa.string(), pa.int32()))]
        return pa.StructArray.from_arrays(parts, ["tokens", "counts"])

    found = texts.select(*keys, F.arrow_udf(run, f"struct<{COUNTED}>")(text_col).alias("found")).select(*keys, "found.tokens", "found.counts").checkpoint()
    block = lambda blocks: F.pmod(F.xxhash64(*keys), F.lit(blocks)).cast("int")
    return found.select(block(_blocks(found, block)).alias("block"), *keys, "tokens", "counts")


def _blocks(found: DataFrame, block) -> int:
    """How many blocks to deal the texts into. Each receives the vectors of all its tokens, so the
    fewer the blocks the less is moved; one block of each number tried shows how many tokens it would hold."""
    blocks = max(1, -(-found.count() // BLOCK_TEXTS))
    fewest = max(found.sparkSession.sparkContext.defaultParallelism, -(-blocks // GROWTH))
    while blocks > fewest:
        fewer = max(fewest, -(-blocks // 2))
        if found.where(block(fewer) == 0).select(F.explode("tokens")).distinct().count() > BLOCK_TOKENS:
            break
        blocks = fewer
    return blocks


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors stored as bytes, as the rows of a matrix."""
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float32).reshape(len(vectors), -1).astype(np.float64)


def _bytes(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows.astype(np.float32)], pa.binary())


def _rows(texts: pa.Table, vocabulary: pa.Table, unseen: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the places of its tokens in the vocabulary, and their weights."""
    lists = texts["tokens"].combine_chunks()
    ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    places = pc.fill_null(pc.index_in(lists.flatten(), vocabulary["token"].combine_chunks()), -1).to_numpy()
    idf = np.append(vocabulary["idf"].to_numpy(), unseen)
    weights = texts["counts"].combine_chunks().flatten().to_numpy() * idf[places]
    for start, stop in zip(ends[:-1].tolist(), ends[1:].tolist()):
        own = weights[start:stop] / np.sqrt((weights[start:stop] ** 2).sum()) if stop > start else weights[start:stop]
        known = places[start:stop] >= 0
        yield places[start:stop][known], own[known]


def _with_vectors(counted: DataFrame, vectors: DataFrame):
    """Each block of texts beside the vectors of its tokens."""
    present = counted.select(F.col("block").alias("part"), F.explode("tokens").alias("token")).distinct()
    return counted.groupBy("block").cogroup(present.join(vectors, "token").groupBy("part"))


def _multiplied(counted: DataFrame, vectors: DataFrame, width: int, every: bool) -> DataFrame:
    """The tokens' vectors, of length ``width``, after one multiplication by the matrix and its transpose. Empty
    vectors count as zeros; their tokens are only returned if ``every`` token is."""

    def block(texts: pa.Table, vocabulary: pa.Table) -> pa.Table:
        vocabulary = vocabulary.sort_by("token")
        given = pc.binary_length(vocabulary["vector"]).to_numpy() > 0
        before = np.zeros((len(given), width))
        if given.any():
            before[given] = _matrix(vocabulary["vector"].filter(pa.array(given)))
        after = np.zeros_like(before)
        if vocabulary.num_rows:
            for places, weights in _rows(texts, vocabulary, 0.0):
                after[places] += np.outer(weights, weights @ before[places])
        if not every:
            vocabulary, after = vocabulary.filter(pa.array(given)), after[given]
        number = texts["block"][0].as_py() if texts.num_rows else 0
        return pa.table({"token": vocabulary["token"], "idf": vocabulary["idf"], "block": pa.array([number] * len(after), pa.int32()), "vector": _bytes(after)})

    def total(table: pa.Table) -> pa.Table:
        table = table.sort_by([("token", "ascending"), ("block", "ascending")])
        tokens = table["token"].to_pylist()
        first = np.flatnonzero([i == 0 or t != tokens[i - 1] for i, t in enumerate(tokens)])
        return pa.table({"token": table["token"].take(first), "idf": table["idf"].take(first), "vector": _bytes(np.add.reduceat(_matrix(table["vector"]), first, axis=0))})

    parts = _with_vectors(counted, vectors).applyInArrow(block, "token string, idf double, block int, vector binary")
    # Groups of tokens small enough for a task, however many there are.
    groups = max(TOKEN_PARTS, vectors.count() // BLOCK_TEXTS)
    return parts.groupBy(F.pmod(F.xxhash64("token"), F.lit(groups)).alias("group")).applyInArrow(total, "token string, idf double, vector binary").checkpoint()


def _products(vectors: DataFrame) -> np.ndarray:
    """The inner products of all columns of the vectors, a small square matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, found = 0, None
        for batch in batches:
            if batch.num_rows:
                part, rows = batch["part"][0].as_py(), _matrix(batch["vector"])
                found = rows.T @ rows if found is None else found + rows.T @ rows
        if found is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "found": [found.tobytes()]})

    few = vectors.select(F.spark_partition_id().alias("part"), "vector").coalesce(TOKEN_PARTS)
    parts = [np.frombuffer(r.found, np.float64) for r in sorted(few.mapInArrow(run, "part int, found binary").collect(), key=lambda r: r.part)]
    size = int(np.sqrt(len(parts[0]))) if parts else 0
    return sum(parts, np.zeros(size * size)).reshape(size, size)


def _turned(vectors: DataFrame, by: np.ndarray) -> DataFrame:
    """The vectors, each multiplied by a small matrix."""
    turn = F.arrow_udf(lambda column: _bytes(_matrix(column) @ by) if len(column) else column, "binary")
    return vectors.withColumn("vector", turn("vector"))


def _axes(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directions of a matrix of inner products, longest first, and their squared lengths; a
    direction's sign is fixed by its largest part. Those without length are left out."""
    squares, axes = np.linalg.eigh(products)
    squares, axes = squares[::-1], axes[:, ::-1]
    kept = squares > 1e-9 * max(squares.max(initial=0.0), 1e-300)
    squares, axes = squares[kept], axes[:, kept]
    return squares, axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])]) if axes.size else axes


def _least_common(df: DataFrame, width: int) -> int:
    """How many texts hold a token that counts as common: about ``COMMON`` tokens do, and several times ``width``."""
    least, n, above = (
        df.select("count").orderBy(F.desc("count")).limit(COMMON + 1).groupBy("count").agg(F.count("*").alias("n"))
        .agg(F.min("count"), F.sum("n"), F.sum("n") - F.min_by("n", "count")).first()
    )
    if (n or 0) <= COMMON:
        return 1
    return least + 1 if above >= 8 * width else least


def learn_embedding(texts: DataFrame, keys: list[str], text_col: str = "text", dim: int = EMBED_DIM, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The learned model and the embedding of every text.

    The model has a row for each token: ``token``, ``idf`` and ``vector``, its part of each of
    up to ``dim`` perpendicular unit directions; the row of the empty token holds the weight of unseen ones. The
    embeddings are :func:`embed_learned` of the texts. ``keys`` must name each text uniquely.
    """
    counted = _counted(texts, keys, text_col)
    total = counted.count()
    df = counted.select(F.explode("tokens").alias("token")).groupBy("token").count().checkpoint()
    width = dim + EXTRA
    common = F.col("count") >= _least_common(df, width)
    weighted = ["token", (1 + F.log(F.lit(1.0 + total) / (1 + F.col("count")))).alias("idf")]
    rare = df.where(~common).select(*weighted, F.lit(b"").alias("vector"))

    def start(tokens: pa.Array) -> pa.Array:
        state = lambda t: np.random.default_rng(int.from_bytes(hashlib.sha256(f"{seed}:{t}".encode()).digest()[:8], "big"))
        return _bytes(np.stack([state(t).standard_normal(width) for t in tokens.to_pylist()])) if len(tokens) else pa.array([], pa.binary())

    vectors = df.where(common).select(*weighted).withColumn("vector", F.arrow_udf(start, "binary")("token")).checkpoint()
    for every in [False] * ROUNDS + [True] * (not rare.isEmpty()):
        vectors = _multiplied(counted, vectors.unionByName(rare), width, every)
        squares, axes = _axes(_products(vectors))
        vectors, width = _turned(vectors, axes / np.sqrt(squares)).checkpoint(), len(squares)
    # Within these directions, those that keep most of the texts' weights.
    _, axes = _axes(_products(_projected(counted, keys, vectors, 0.0)))
    vectors = _turned(vectors, axes[:, :dim])
    unseen = texts.sparkSession.createDataFrame([("", float(1 + np.log(1 + total)), b"")], "token string, idf double, vector binary")
    model = vectors.unionByName(unseen).checkpoint()
    return model, _embedded(counted, keys, model, dim)


def embed_learned(texts: DataFrame, keys: list[str], model: DataFrame, text_col: str = "text", dim: int = EMBED_DIM) -> DataFrame:
    """The keys and ``embedding``, ``dim`` coordinates along the model's directions; zeros
    where the text has no token that the model knows, and for surplus coordinates."""
    return _embedded(_counted(texts, keys, text_col), keys, model, dim)


def _projected(counted: DataFrame, keys: list[str], vectors: DataFrame, unseen: float) -> DataFrame:
    def run(texts: pa.Table, vocabulary: pa.Table) -> pa.Table:
        vocabulary = vocabulary.sort_by("token")
        vectors = _matrix(vocabulary["vector"]) if vocabulary.num_rows else np.zeros((0, 0))
        found = [weights @ vectors[places] for places, weights in _rows(texts, vocabulary, unseen)]
        return texts.select(keys).append_column("vector", _bytes(np.stack(found)) if found else pa.array([], pa.binary()))

    kinds = ", ".join(f"{k} {counted.schema[k].dataType.simpleString()}" for k in keys)
    return _with_vectors(counted, vectors).applyInArrow(run, f"{kinds}, vector binary")


def _embedded(counted: DataFrame, keys: list[str], model: DataFrame, dim: int) -> DataFrame:
    unseen = model.where("token = ''").first().idf

    def padded(column: pa.Array) -> pa.Array:
        rows = [np.frombuffer(v, np.float32) for v in column.to_pylist()]
        return pa.array([np.append(row, np.zeros(dim - len(row), np.float32)) for row in rows], pa.list_(pa.float32()))

    return _projected(counted, keys, model.where("token <> ''"), unseen).select(*keys, F.arrow_udf(padded, "array<float>")("vector").alias("embedding"))
