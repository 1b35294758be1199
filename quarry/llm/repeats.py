"""Removal of passages that repeat anywhere in a collection, byte by byte.

A byte goes when some run of ``window`` bytes that covers it also starts
earlier: in a document with a smaller id, or before it in the same document.

The suffixes of all documents are ordered only through their first ``window``
bytes, by radix passes from coarse to fine digits; suffixes that stay equal to
the end are exactly the repeated windows. Neighbouring suffixes travel in
bundles, which keeps the shuffles well below one record a byte:

1. Every window has an anchor, its 32-byte part with the least hash (for
   windows under 64 bytes the part is shorter). Consecutive windows with one
   anchor form a bundle. The first digit of a bundle is its anchor, the second
   all of its bytes. Equal bundles are repeats; a bundle whose anchor nobody
   shares leaves after the first digit.
2. Bundles that share an anchor but not all bytes are opened into runs of up to
   eight suffixes. The first digit of a run is what all of its windows cover, so
   hardly any run but those at the edge of a repeated passage shares it.
3. The runs that do are opened, and each suffix is ordered by its whole window.

Digits are 64-bit hashes, two for each final comparison. Each pass settles
repeats within a batch before the shuffle, so a passage that a third of all
documents hold sends one record per batch to the task that compares it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import ranges, slices, utf8_bytes

NO_ID = -(2**63)
GROUP_BYTES = 1 << 26
FIELDS = {"digit": np.uint64, "rest": np.uint64, "doc": np.int64, "text_key": np.int64, "start": np.int32, "n": np.int32}
PACKED = "bucket int, settled boolean, size int, records binary"
FOUND = "doc long, text_key long, start int, n int, open boolean"


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 100, keep_text: bool = True, buckets: int | None = None
) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256`` and, with ``keep_text``, the remaining bytes
    as ``kept`` (binary, since a removed run may end inside a character).

    ``buckets`` is the number of groups that records are compared in, each of
    which must fit in a task; unless given, one for every 64 MB of text and at
    least one for each shuffle partition.

    A null text counts as empty. A null id comes before all others. Rows that
    repeat both id and text are one document and get the same result each;
    rows that repeat only the id are ordered by a hash of their text.
    Documents shorter than ``window`` lose nothing.
    """
    if window < 4:
        raise ValueError("window must be at least 4 bytes")
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    buckets = buckets or max(partitions, (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // GROUP_BYTES)
    texts = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("text_key"), text.alias("text")
    )
    dealt = texts.repartition(partitions, "doc", "text_key")
    bundles = texts.mapInArrow(_bundles(window, buckets), PACKED)
    repeated = bundles.groupBy("bucket").applyInArrow(_compare(opening=True), FOUND)
    for width in (min(8, window - _parts(window)[1] + 1), 1):
        opened = dealt.join(_by_document(repeated), ["doc", "text_key"]).mapInArrow(_open(window, width, buckets), PACKED)
        repeated = opened.groupBy("bucket").applyInArrow(_compare(opening=width > 1), FOUND)
    columns = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_text
    return dealt.join(_by_document(repeated), ["doc", "text_key"], "left").mapInArrow(_cut(window, keep_text), columns)


def _by_document(found: DataFrame) -> DataFrame:
    lists = [F.collect_list(name).alias(f"{name}s") for name in ("start", "n", "open")]
    return found.groupBy("doc", "text_key").agg(*lists).hint("shuffle_hash")


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two hashes, for each place."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed += right
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _parts(window: int) -> tuple[int, int]:
    """Lengths of the anchor and of the two overlapping halves of a window, powers of two."""
    half = 1 << (window.bit_length() - 1)
    return half // 2, half


def _hashes(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the anchor-long and of the half-long string at each place."""
    short, half = _parts(window)
    table = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)
    level, length, anchors = table[data], 1, None
    while length < half:
        if length == short:
            anchors = level
        level = _joined(level[:-length], level[length:])
        length *= 2
    return anchors, level


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    length = 1
    while 2 * length <= width:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    return np.minimum(values[: len(values) - (width - length)], values[width - length :]) if width > length else values


def _ranked(hashes: np.ndarray) -> np.ndarray:
    """Numbers that order places by half of their hash, then from left to right."""
    return (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)


def _place(ranked: np.ndarray) -> np.ndarray:
    return (ranked & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _whole(halves: np.ndarray, first: np.ndarray, last: np.ndarray, step: int) -> np.ndarray:
    """A hash of all bytes that the windows from ``first`` to ``last`` cover."""
    ends = _joined(_joined(halves[first], halves[first + step]), _joined(halves[last], halves[last + step]))
    return _joined(ends, (last - first).astype(np.uint64))


def _bundle(data: np.ndarray, offsets: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Bundles of texts laid end to end: digit, rest, owner (the text's number), start and n."""
    if len(data) < window:
        return {k: np.zeros(0, t) for k, t in (("digit", np.uint64), ("rest", np.uint64), ("owner", np.int64), ("start", np.int32), ("n", np.int32))}
    short, half = _parts(window)
    anchors, halves = _hashes(data, window)
    anchor = _place(_least(_ranked(anchors), window - short + 1))
    count = len(anchor)
    inside = np.zeros(len(data) + 1, np.int32)
    np.add.at(inside, offsets[:-1], 1)
    np.add.at(inside, np.maximum(offsets[:-1], offsets[1:] - window + 1), -1)
    inside = np.cumsum(inside[:count]) > 0
    breaks = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])]))
    first, last = breaks, np.append(breaks[1:], count) - 1
    held = inside[first]
    first, last = first[held], last[held]
    owner = np.searchsorted(offsets, first, "right") - 1
    n = last - first + 1
    return {"digit": anchors[anchor[first]], "rest": _whole(halves, first, last, window - half), "owner": owner, "start": (first - offsets[owner]).astype(np.int32), "n": n.astype(np.int32)}


def _records(doc: np.ndarray, text_key: np.ndarray, found: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    owner = found["owner"]
    return {"digit": found["digit"], "rest": found["rest"], "doc": doc[owner], "text_key": text_key[owner], "start": found["start"], "n": found["n"]}


def _take(records: dict[str, np.ndarray], rows) -> dict[str, np.ndarray]:
    return {k: v[rows] for k, v in records.items()}


def _all(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {k: np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, t) for k, t in FIELDS.items()}


def _ordered(records: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the records by digit, rest and position; whether each begins a
    new digit; whether it begins a new pair of digit and rest."""
    order = np.lexsort([records[k] for k in ("start", "text_key", "doc", "rest", "digit")])
    digit, rest = records["digit"][order], records["rest"][order]
    new_digit = np.ones(len(order), bool)
    new_digit[1:] = digit[1:] != digit[:-1]
    new_rest = new_digit.copy()
    new_rest[1:] |= rest[1:] != rest[:-1]
    return order, new_digit, new_rest


def _pack(records: dict[str, np.ndarray], settled: dict[str, np.ndarray], buckets: int) -> pa.RecordBatch:
    """Rows for the shuffle: the first record of each digit and rest by the
    bucket of its digit; later ones, which are repeats already, in one row."""
    order, _, first = _ordered(records)
    repeats = _take(records, np.sort(order[~first]))
    records = _take(records, np.sort(order[first]))
    bucket = (records["digit"] % np.uint64(buckets)).astype(np.int64)
    by_bucket = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[by_bucket], prepend=-1, append=-1)) if len(bucket) else []
    parts = [(int(bucket[by_bucket[start]]), False, _take(records, by_bucket[start:stop])) for start, stop in zip(edges[:-1], edges[1:])]
    settled = _all([repeats, settled])
    if len(settled["doc"]):
        parts.append((zlib.crc32(settled["doc"][:1].tobytes()) % buckets, True, settled))
    rows = [(bucket, done, len(part["doc"]), b"".join(v.tobytes() for v in part.values())) for bucket, done, part in parts]
    columns = list(zip(*rows)) or [[], [], [], []]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.bool_(), pa.int32(), pa.binary()))], names=["bucket", "settled", "size", "records"])


def _unpack(table: pa.Table) -> dict[str, np.ndarray]:
    parts = []
    for size, data in zip(table["size"].to_pylist(), table["records"].to_pylist()):
        at, part = 0, {}
        for name, kind in FIELDS.items():
            part[name] = np.frombuffer(data, kind, size, at)
            at += part[name].nbytes
        parts.append(part)
    return _all(parts)


def _bundles(window: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, text_key = batch["doc"].to_numpy(), batch["text_key"].to_numpy()
            data, offsets = utf8_bytes(batch["text"])
            parts = []
            for a, b in slices(offsets, 1 << 20):
                found = _bundle(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], window)
                parts.append(_records(doc[a:b], text_key[a:b], found))
            yield _pack(_all(parts), _all([]), buckets)

    return run


def _compare(opening: bool):
    """Find the repeats among all records of a bucket. With ``opening``, also
    return the first of each kind of bundle where one anchor has several kinds."""

    def run(table: pa.Table) -> pa.Table:
        settled = table["settled"].to_numpy()
        records, done = _unpack(table.filter(pa.array(~settled))), _unpack(table.filter(pa.array(settled)))
        order, new_digit, first = _ordered(records)
        repeats = _take(records, order[~first])
        parts, opened = [repeats, done], 0
        if opening:
            group = np.cumsum(new_digit) - 1
            kinds = np.bincount(group, first) if len(group) else np.zeros(0)
            several = _take(records, order[first & (kinds[group] > 1)])
            parts, opened = [repeats, done, several], len(several["doc"])
        out = _all(parts)
        is_open = np.zeros(len(out["doc"]), bool)
        is_open[len(is_open) - opened :] = True
        return pa.table({"doc": out["doc"], "text_key": out["text_key"], "start": out["start"], "n": out["n"], "open": is_open})

    return run


def _lists(batch: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The lists of a batch laid end to end, with the row that each item belongs to."""
    starts = batch["starts"]
    owner = np.repeat(np.arange(len(starts)), starts.value_lengths().fill_null(0).to_numpy())
    return owner, {k: batch[f"{k}s"].flatten().to_numpy(zero_copy_only=False) for k in ("start", "n", "open")}


def _merged(owner: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges by owner and place, with those that touch or overlap joined."""
    order = np.lexsort([begin, owner])
    owner, begin, end = owner[order], begin[order], end[order]
    if not len(order):
        return owner, begin, end
    base = owner.astype(np.int64) << 40
    reach = np.maximum.accumulate(base + end)
    new = np.append(True, (base + begin)[1:] > reach[:-1])
    last = np.append(np.flatnonzero(new)[1:], len(new)) - 1
    return owner[new], begin[new], (reach[last] - base[new]).astype(end.dtype)


def _runs(text: np.ndarray, n: np.ndarray, window: int, width: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Open bundles of ``n`` suffixes, whose bytes lie end to end, into runs of up to
    ``width``: their records, and the bundle that each came from. Runs are
    counted from the anchor, so equal windows fall into runs with equal digits."""
    short, half = _parts(window)
    anchors, halves = _hashes(text, window)
    lengths = n + window - 1
    begin = np.cumsum(lengths) - lengths
    anchor = begin
    if width > 1:
        bounds = np.stack([begin, begin + window - short + 1], axis=1).ravel()
        anchor = _place(np.minimum.reduceat(np.append(_ranked(anchors), np.uint64(2**64 - 1)), bounds)[::2])
    bundle = np.repeat(np.arange(len(n)), n)
    places = ranges(begin, n)
    block = (anchor[bundle] - places) // width
    new = np.ones(len(places), bool)
    new[1:] = (block[1:] != block[:-1]) | (bundle[1:] != bundle[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(places)) - 1
    bundle, common = bundle[first], anchor[bundle[first]] - width * block[first]
    first, last = places[first], places[last]
    digit = _joined(halves[common], halves[common + window - width + 1 - half])
    return {"digit": digit, "rest": _whole(halves, first, last, window - half), "start": first - begin[bundle], "n": (last - first + 1).astype(np.int32)}, bundle


def _open(window: int, width: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, text_key = batch["doc"].to_numpy(), batch["text_key"].to_numpy()
            data, offsets = utf8_bytes(batch["text"])
            owner, found = _lists(batch)
            known, parts = ~found["open"], []
            own, start, stop = _merged(owner[known], found["start"][known], found["start"][known] + found["n"][known])
            zeros = np.zeros(len(own), np.uint64)
            settled = _records(doc, text_key, {"digit": zeros, "rest": zeros, "owner": own, "start": start, "n": stop - start})
            opened = np.flatnonzero(found["open"])
            for some in np.array_split(opened, len(opened) // 8192 + 1) if len(opened) else []:
                start, n, own = found["start"][some].astype(np.int64), found["n"][some].astype(np.int64), owner[some]
                runs, bundle = _runs(data[ranges(offsets[own] + start, n + window - 1)], n, window, width)
                parts.append(_records(doc, text_key, runs | {"owner": own[bundle], "start": (start[bundle] + runs["start"]).astype(np.int32)}))
            yield _pack(_all(parts), settled, buckets)

    return run


def _cut(window: int, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch["text"])
            owner, found = _lists(batch)
            begin = offsets[owner] + found["start"]
            owner, begin, end = _merged(owner, begin, begin + found["n"] + window - 1)
            edges = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            kept, removed = [], []
            view = memoryview(data)
            for row in range(batch.num_rows):
                at, pieces = int(offsets[row]), []
                for span in range(edges[row], edges[row + 1]):
                    pieces.append(view[at : begin[span]])
                    at = int(end[span])
                pieces.append(view[at : offsets[row + 1]])
                kept.append(b"".join(pieces))
                removed.append(int(offsets[row + 1] - offsets[row]) - len(kept[-1]))
            doc = batch["doc"].to_numpy()
            columns = {
                "doc_id": pa.array(doc, mask=doc == NO_ID),
                "n_bytes": pa.array(np.diff(offsets)),
                "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(np.diff(edges).astype(np.int64)),
                "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
            }
            if keep_text:
                columns["kept"] = pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    return run
