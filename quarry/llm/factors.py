"""Removal of word passages that an earlier document holds, by relative Lempel-Ziv parsing.

A document is parsed against what earlier documents left in a reference: from each
place the longest factor that the reference holds, if it has at least ``window`` words,
is a copied passage. Windows that cross a factor's end are looked up on their own.

The reference is held in blocks by content, so that each document meets every place
that can hold one of its passages and no other:

1. Every window is filed under its seed, the five words in it with the least hash.
   Neighbouring windows with one seed travel as one stretch. Of equal stretches all but
   the earliest document's are copies; a seed that one document alone uses is done.
2. Stretches that share a seed but not all of their words go to the reference block of that
   seed. There they are parsed in the order of documents, and what is new joins the
   reference. A seed with very many different stretches, as at the edge of a passage
   that a third of all documents hold, has no block of its own: its windows are dealt
   over all blocks by their words.

Repeats within a batch are settled before each shuffle, so a passage that very many
documents hold sends one record a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import slices, utf8_bytes

SEED = 5
CROWDED = 1_000
NO_ID = -(2**63)
GROUP_BYTES, BLOCK_BYTES = 1 << 26, 1 << 24
FACTOR = 0x9E3779B97F4A7C15
RECORD = np.dtype([("seed", "u8"), ("whole", "u8"), ("doc", "i8"), ("key", "i8"), ("start", "i4"), ("n", "i4")])
SPAN = "doc long, key long, start int, n int"


def drop_copied_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 13, keep_text: bool = True, groups: int | None = None, blocks: int | None = None) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and, with
    ``keep_text``, ``kept``: the remaining words, joined by one space.

    A word goes when ``window`` consecutive words that cover it also stand in a document
    with a smaller id. Passages that only repeat within a document stay. Words are
    runs of anything but ASCII white space and are compared as they are.

    ``groups`` and ``blocks`` are the numbers of groups that stretches and parsed pieces are
    dealt into; each must fit in a task. By default they grow with the text.

    A null text has no words. A null id comes before all others. Documents with one id
    never take words from each other; those that also share their text get one result each.
    """
    if window < SEED:
        raise ValueError(f"window must be at least {SEED} words")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    texts = docs.select(F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("key"), text.alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, blocks = groups or max(partitions, size // GROUP_BYTES), blocks or max(partitions, size // BLOCK_BYTES)
    dealt = texts.repartition(partitions, "doc", "key")
    stretches = texts.mapInArrow(_stretches(window, groups), "part int, settled boolean, records binary")
    met = stretches.groupBy("part").applyInArrow(_meet, SPAN + ", seed long, crowded boolean")
    pieces = dealt.join(_by_document(met, "start", "n", "seed", "crowded"), ["doc", "key"]).mapInArrow(_pieces(window, blocks), "block int, " + SPAN + ", words binary")
    copied = pieces.groupBy("block").applyInArrow(_parse(window), SPAN)
    columns = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept string" * keep_text
    return dealt.join(_by_document(copied, "start", "n"), ["doc", "key"], "left").mapInArrow(_cut(window, keep_text), columns)


def _by_document(found: DataFrame, *columns: str) -> DataFrame:
    return found.groupBy("doc", "key").agg(F.collect_list(F.struct(*columns)).alias("found")).hint("shuffle_hash")


def _texts(column: pa.Array) -> Iterator[bytes]:
    data, offsets = utf8_bytes(column)
    view = memoryview(data)
    return (bytes(view[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()))


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


class _Runs:
    """Hashes of any run of words, each from two running sums."""

    def __init__(self, words: np.ndarray):
        steps = lambda factor: np.cumprod(np.full(len(words) + 1, factor, np.uint64))
        self.sums = np.append(np.uint64(0), np.cumsum(words * steps(FACTOR)[:-1]))
        self.back = steps(pow(FACTOR, -1, 2**64))

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        mixed = (self.sums[stop] - self.sums[start]) * self.back[start]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(29))


def _filed(words: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of documents whose word hashes lie end to end, and the document of each."""
    count = len(words) - window + 1
    if count < 1:
        return np.zeros(0, RECORD), np.zeros(0, np.int64)
    runs, places = _Runs(words), np.arange(len(words) - SEED + 1)
    seeds = runs.of(places, places + SEED)
    # The least seed of each window, by half of its hash; of equal ones the first.
    least = (seeds & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    width, length = window - SEED + 1, 1
    while length < width:
        step = min(length, width - length)
        least = np.minimum(least[:-step], least[step:])
        length += step
    seed = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = places[:count]
    owner = np.searchsorted(offsets, starts, "right") - 1
    inside = starts + window <= offsets[owner + 1]
    new = np.append(True, (np.diff(seed) != 0) | (np.diff(owner) != 0) | (inside[1:] != inside[:-1]))
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, count))
    first, n = first[inside[first]], n[inside[first]]
    found, owner = np.zeros(len(first), RECORD), owner[first]
    found["seed"], found["whole"] = seeds[seed[first]], runs.of(first, first + n + window - 1)
    found["start"], found["n"] = first - offsets[owner], n
    return found, owner


def _copies(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The records by seed and words; whether each begins a new kind; whether an earlier document holds its words."""
    records = records[np.lexsort([records[k] for k in ("start", "doc", "n", "whole", "seed")])]
    new = np.ones(len(records), bool)
    new[1:] = (records["seed"][1:] != records["seed"][:-1]) | (records["whole"][1:] != records["whole"][:-1]) | (records["n"][1:] != records["n"][:-1])
    earliest = records["doc"][new][np.cumsum(new) - 1]
    return records, new, records["doc"] > earliest


def _stretches(window: int, groups: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, keys = batch["doc"].to_numpy(), batch["key"].to_numpy()
            _, offsets = utf8_bytes(batch["text"])
            parts = []
            for a, b in slices(offsets, 1 << 20):
                split = [t.split() for t in _texts(batch["text"].slice(a, b - a))]
                ends = np.cumsum([0, *map(len, split)])
                found, owner = _filed(_hashes([w for words in split for w in words]), ends, window)
                found["doc"], found["key"] = docs[a:b][owner], keys[a:b][owner]
                parts.append(found)
            records, _, copied = _copies(np.concatenate(parts) if parts else np.zeros(0, RECORD))
            # Settled records only pass through.
            rows = [(int(docs[0]) % groups, True, records[copied].tobytes())] if copied.any() else []
            records = records[~copied]
            part = (records["seed"] % np.uint64(groups)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1)).tolist() if len(part) else []
            rows += [(int(part[order[a]]), False, records[order[a:b]].tobytes()) for a, b in zip(edges, edges[1:])]
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.bool_(), pa.binary()))], names=["part", "settled", "records"])

    return run


def _meet(table: pa.Table) -> pa.Table:
    """Spans that an earlier document holds whole (no seed), and stretches to parse in the block of their seed."""
    read = lambda settled: np.concatenate([np.zeros(0, RECORD), *(np.frombuffer(r, RECORD) for r in table.filter(pa.array(settled))["records"].to_pylist())])
    settled = table["settled"].to_numpy()
    records, new, copied = _copies(read(~settled))
    seeds = np.cumsum(np.append(True, np.diff(records["seed"]) != 0)[: len(records)]) - 1
    kinds = np.bincount(seeds, new) if len(seeds) else np.zeros(0)
    earliest, latest = np.full(len(kinds), 2**63 - 1), np.full(len(kinds), NO_ID)
    np.minimum.at(earliest, seeds, records["doc"])
    np.maximum.at(latest, seeds, records["doc"])
    open_ = ~copied & (kinds[seeds] > 1) & (earliest < latest)[seeds]
    out = np.concatenate([read(settled), records[copied], records[open_]])
    is_open = np.arange(len(out)) >= len(out) - int(open_.sum())
    crowded = np.append(np.zeros(len(out) - int(open_.sum()), bool), kinds[seeds[open_]] > CROWDED)
    columns = {k: np.ascontiguousarray(out[k]) for k in ("doc", "key", "start", "n")}
    return pa.table(columns | {"seed": pa.array(out["seed"].astype(np.int64), mask=~is_open), "crowded": crowded})


def _pieces(window: int, blocks: int):
    """The words of stretches to parse, by block; settled spans go along without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, apart = [], {}
            for doc, key, text, found in zip(batch["doc"].to_pylist(), batch["key"].to_pylist(), _texts(batch["text"]), batch["found"].to_pylist()):
                words = text.split() if any(f["seed"] is not None for f in found) else []
                whole = []
                for start, n in sorted((f["start"], f["n"]) for f in found if f["seed"] is None):
                    if whole and start <= sum(whole[-1]):
                        whole[-1] = (whole[-1][0], max(sum(whole[-1]), start + n) - whole[-1][0])
                    else:
                        whole.append((start, n))
                rows += [(doc % blocks, doc, key, *span, None) for span in whole]
                for start, n, seed, crowded in ((f["start"], f["n"], f["seed"], f["crowded"]) for f in found if f["seed"] is not None):
                    own = _hashes(words[start : start + n + window - 1])
                    if not crowded:
                        rows.append((seed % blocks, doc, key, start, n, own.tobytes()))
                        continue
                    for at in range(n):
                        apart.setdefault(own[at : at + window].tobytes(), []).append((doc, key, start + at, 1))
            for own, spans in apart.items():
                earliest, block = min(spans)[0], xxhash.xxh64_intdigest(own) % blocks
                rows += [(block, *span, own if span[0] == earliest else None) for span in spans]
            columns = list(zip(*rows)) or [[]] * 6
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=["block", "doc", "key", "start", "n", "words"])

    return run


def _parse(window: int):
    """Factors of at least ``window`` words of each piece, against the pieces of earlier documents."""
    width = 8 * window

    def run(table: pa.Table) -> pa.Table:
        columns = {k: table[k].to_pylist() for k in ("doc", "key", "start", "n", "words")}
        rows = list(zip(*columns.values()))
        copied = [row[:4] for row in rows if row[4] is None]
        reference = {}  # for each window of the pieces so far, where it first stands
        for _, pieces in groupby(sorted((r for r in rows if r[4] is not None), key=lambda r: r[0]), key=lambda r: r[0]):
            pieces = list(pieces)
            for doc, key, start, _, words in pieces:
                at = 0
                while at + width <= len(words):
                    source, place = reference.get(words[at : at + width], (None, 0))
                    if source is None:
                        at += 8
                        continue
                    length = width
                    while at + length < len(words) and source[place + length : place + length + 8] == words[at + length : at + length + 8]:
                        length += 8
                    n = (length - width) // 8 + 1
                    copied.append((doc, key, start + at // 8, n))
                    at += 8 * n  # the first window that crosses the factor's end
            for *_, words in pieces:
                for at in range(0, len(words) - width + 1, 8):
                    reference.setdefault(words[at : at + width], (words, at))
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*copied)) or [[]] * 4, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], names=["doc", "key", "start", "n"])

    return run


def _cut(window: int, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(_texts(batch["text"]), batch["found"].to_pylist()):
                words = text.split()
                sizes.append(len(words))
                if found:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, [f["start"] for f in found], 1)
                    np.add.at(edges, [f["start"] + f["n"] + window - 1 for f in found], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            doc = batch["doc"].to_numpy()
            columns = {"doc_id": pa.array(doc, mask=doc == NO_ID), "n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            columns["kept_sha256"] = pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())
            if keep_text:
                columns["kept"] = pa.array([k.decode("utf-8", "replace") for k in kept], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return run
