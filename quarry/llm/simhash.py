"""Near duplicates by SimHash fingerprints.

A bit of a document's 64-bit fingerprint is set when it is set in over half of
the hashes of the document's word shingles; documents that share most shingles
differ in few bits. Fingerprints at most ``max_distance`` bits apart are linked,
and linked documents form a group.

Links come from a table that files every fingerprint under all values in small
Hamming balls around it, found by flipping bits. Two
fingerprints within ``max_distance`` bits always meet at a value half way between
them. Each value links what it holds to its least fingerprint only, after a check
of the complete distance, so a dense group of thousands costs work in proportion
to its size and no pairs are listed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.columns import utf8_bytes
from quarry.llm.components import connected_components

BITS = 64


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text as a long.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer than ``shingle_words`` words is one shingle; a null text or
    one without words has fingerprint 0.
    """

    def run(texts: pa.Array) -> pa.Array:
        data, offsets = utf8_bytes(texts)
        view = memoryview(data)
        return pa.array([_fingerprint(bytes(view[a:b]), shingle_words) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.int64())

    return F.arrow_udf(run, "long")(text)


def _fingerprint(text: bytes, width: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - width + 1)
    pairs = zip(starts[:count].tolist(), ends[-count:].tolist())
    hash_of = xxhash.xxh64_intdigest
    hashes = np.fromiter((hash_of(joined[a:b], 42) for a, b in pairs), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 1 << 16):
        ones += np.unpackbits(hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (long),
    ``component_id``, the smallest id that links lead to, its own included, and
    ``key`` and ``head_key``, hashes of id and text of the row and of its group's first row.

    ``max_distance`` must be even. Null ids are kept, and name a group only where
    all of its ids are null.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be an even number of bits")
    identity, text = F.col(f"`{id_column}`"), F.col(f"`{text_column}`")
    marked = docs.select(identity.alias("doc_id"), F.xxhash64(identity, text).alias("key"), fingerprint(text, shingle_words).alias("fingerprint")).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("first")
    distinct = marked.groupBy("fingerprint").agg(first).checkpoint()
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    grouped = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    named = grouped.join(grouped.groupBy("component").agg(F.min("first").alias("head")), "component").select("fingerprint", "head")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", F.col("head.doc_id").alias("component_id"), "key", F.col("head.key").alias("head_key"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id, and of rows
    that repeat this id the one with the least hash of its text."""
    heads = near_duplicates(docs, id_column, text_column, shingle_words, max_distance).where("key = head_key").select("key").distinct()
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    keyed = docs.select(columns, F.xxhash64(F.col(f"`{id_column}`"), F.col(f"`{text_column}`")).alias("key"))
    return keyed.join(heads, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_distance`` bits
    (an even number) of each other, directly or by others."""
    masks = F.array(*[F.lit(m) for m in _ball(max_distance // 2)])
    filed = fingerprints.select("fingerprint", F.explode(masks).alias("mask")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"))
    least = F.min("fingerprint").over(Window.partitionBy("value"))
    met = filed.select("fingerprint", least.alias("least"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("least"))) <= max_distance
    return met.where((F.col("fingerprint") != F.col("least")) & near).select(F.col("least").alias("a"), F.col("fingerprint").alias("b")).distinct()


def _ball(radius: int) -> list[int]:
    """Signed masks with up to ``radius`` bits."""
    masks = [sum(1 << i for i in chosen) for n in range(radius + 1) for chosen in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
