"""Removal of lines that many documents share.

One pass over the texts marks line hashes in two Bloom filters: those seen, and
those seen again. Only lines that the second filter suspects are shuffled; their
128-bit hashes are then counted exactly, so the filters decide how much travels
but never what is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import utf8_bytes
from quarry.llm.lookup import is_small, with_facts

SEGMENT = 1 << 15  # bytes


def drop_shared_lines(
    docs: DataFrame,
    text_column: str = "text",
    id_column: str = "doc_id",
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    filter_bits: int = 1 << 26,
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines are compared without white space at the ends and without regard to
    the case of A-Z; lines of fewer than ``min_chars`` characters stay. With
    ``keep_first`` the first occurrence stays (smallest id, then first line).

    Returns two columns: ``doc``, a struct of all input columns with the new
    text in its place, and ``lines``, a struct of ``n_lines`` and ``n_dropped``.

    ``filter_bits`` is the size of each Bloom filter, which every task holds;
    eight bits for each distinct line keep nearly all unique lines out of the
    shuffle. With fewer, more lines are shuffled and the result is the same.

    A null text counts as one empty line and becomes an empty text. Rows that
    repeat both id and text count as one document; each of them is returned.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    names = docs.columns
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names if c != text_column]).alias("others"), F.xxhash64(F.col(f"`{id_column}`"), text).alias("key"), F.col(f"`{id_column}`").alias("id"), text.alias("text"))
    seen_again = spark.sparkContext.broadcast(_seen_again(keyed.select("text"), min_chars, filter_bits))
    find = F.arrow_udf(_suspects(seen_again, min_chars), "array<struct<high: long, low: long, line: int>>")
    line = ["high", "low"]
    suspects = keyed.select("key", "id", F.inline(find("text"))).dropDuplicates([*line, "key"]).checkpoint()
    shared = suspects.groupBy(*line).agg(F.count("*").alias("n_docs"), F.min(F.struct("id", "key", "line")).alias("first")).where(F.col("n_docs") >= min_docs)
    shared = shared.select(*line, "first.key", "first.line").withColumnsRenamed({"key": "first_key", "line": "first_line"}).checkpoint()
    found = with_facts(suspects.select(*line, "key"), shared, line, is_small(shared), F.col("key"), "inner")
    stays = F.when(F.lit(keep_first) & (F.col("first_key") == F.col("key")), F.col("first_line")).otherwise(F.lit(-1))
    per_document = found.groupBy("key").agg(F.collect_list(F.struct(*line, stays.alias("stays"))).alias("shared")).hint("shuffle_hash")
    cut = F.arrow_udf(_cut(min_chars), "kept string, n_lines long, n_dropped long")
    joined = keyed.drop("id").join(per_document, "key", "left").withColumn("cut", cut("text", "shared"))
    back = [F.col("cut.kept").alias(c) if c == text_column else F.col("others")[c].alias(c) for c in names]
    return joined.select(F.struct(*back).alias("doc"), F.struct("cut.n_lines", "cut.n_dropped").alias("lines"))


def _line_keys(text: bytes, min_chars: int) -> list[int | None]:
    """A 128-bit hash for each line, None where the line is too short to count."""
    lines = [line.strip() for line in text.lower().split(b"\n")]
    return [xxhash.xxh3_128_intdigest(x) if x and (min_chars < 2 or len(x.decode("utf-8", "replace")) >= min_chars) else None for x in lines]


def _first_lines(column: pa.Array, min_chars: int) -> Iterator[dict[int, int]]:
    """For each text the keys of its lines, with the number of the first line of each."""
    for text in _texts(column):
        first: dict[int, int] = {}
        for number, key in enumerate(_line_keys(text, min_chars)):
            if key is not None:
                first.setdefault(key, number)
        yield first


def _texts(column: pa.Array) -> Iterator[bytes]:
    data, offsets = utf8_bytes(column)
    view = memoryview(data)
    return (bytes(view[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()))


def _halves(keys: list[int]) -> np.ndarray:
    return np.frombuffer(b"".join(k.to_bytes(16, "little") for k in keys), np.int64).reshape(-1, 2)


def _places(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of a Bloom filter that stand for each 128-bit key."""
    return tuple((keys[:, i].view(np.uint64) % np.uint64(bits)).astype(np.int64) for i in (0, 1))


def _seen_again(texts: DataFrame, min_chars: int, bits: int) -> np.ndarray:
    """The Bloom filter of the hashes that more than one document may hold."""
    bits = -(-bits // (8 * SEGMENT)) * 8 * SEGMENT

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits, bool), np.zeros(bits, bool)
        for batch in batches:
            keys = _halves([k for first in _first_lines(batch["text"], min_chars) for k in first])
            keys, counts = np.unique(keys, axis=0, return_counts=True) if len(keys) else (keys, np.zeros(0))
            one, two = _places(keys, bits)
            again = (counts > 1) | (once[one] & once[two])
            twice[one[again]] = twice[two[again]] = True
            once[one] = once[two] = True
        once, twice = (np.packbits(x).reshape(-1, SEGMENT) for x in (once, twice))
        for segment in np.flatnonzero(once.any(axis=1)):
            yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "once": [once[segment].tobytes()], "twice": [twice[segment].tobytes()]})

    def merge(table: pa.Table) -> pa.Table:
        once, twice = np.zeros(SEGMENT, np.uint8), np.zeros(SEGMENT, np.uint8)
        for new_once, new_twice in zip(table["once"].to_pylist(), table["twice"].to_pylist()):
            new_once = np.frombuffer(new_once, np.uint8)
            twice |= np.frombuffer(new_twice, np.uint8) | (once & new_once)
            once |= new_once
        return pa.table({"segment": table["segment"][:1], "twice": pa.array([twice.tobytes()], pa.binary())})

    marked = texts.mapInArrow(mark, "segment int, once binary, twice binary")
    merged = np.zeros((bits // 8 // SEGMENT, SEGMENT), np.uint8)
    for row in marked.groupBy("segment").applyInArrow(merge, "segment int, twice binary").collect():
        merged[row.segment] = np.frombuffer(row.twice, np.uint8)
    return merged.ravel()


def _suspects(seen_again, min_chars: int):
    def run(text: pa.Array) -> pa.Array:
        marks = seen_again.value
        found = list(_first_lines(text, min_chars))
        keys = _halves([k for first in found for k in first])
        held = np.ones(len(keys), bool)
        for place in _places(keys, len(marks) * 8):
            held &= (marks[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)
        line = np.array([n for first in found for n in first.values()], np.int32)
        before = np.concatenate([[0], np.cumsum(held)])
        edges = before[np.cumsum([0, *map(len, found)])]
        rows = pa.StructArray.from_arrays([pa.array(keys[held, 0]), pa.array(keys[held, 1]), pa.array(line[held])], ["high", "low", "line"])
        return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), rows)

    return run


def _cut(min_chars: int):
    def run(text: pa.Array, shared: pa.Array) -> pa.Array:
        rows = []
        for one, found in zip(_texts(text), shared.to_pylist()):
            stays = {(x["high"], x["low"]): x["stays"] for x in found or ()}
            lines = one.split(b"\n")
            if stays:
                keys = _line_keys(one, min_chars)
                pairs = iter(map(tuple, _halves([k for k in keys if k is not None]).tolist()))
                kept = [line for n, (line, key) in enumerate(zip(lines, keys)) if key is None or stays.get(next(pairs), n) == n]
            else:
                kept = lines
            rows.append((b"\n".join(kept).decode("utf-8", "replace"), len(lines), len(lines) - len(kept)))
        kept, n_lines, n_dropped = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], ["kept", "n_lines", "n_dropped"])

    return run
