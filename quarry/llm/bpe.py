"""Byte-level byte-pair encoding of texts, and decoding.

A text is first cut into pieces (a word with the blank before it, a number, a run
of punctuation, white space, an English contraction), then the bytes of each
piece are merged pair by pair, the pair of lowest rank first.

The cuts are found without regular expressions. Each code point gets a class;
a small automaton over the classes knows whether a piece begins at each place.
Since the automaton's transitions are functions from state to state, and joining
functions is associative, all blocks of a text are scanned at once.
"""

from __future__ import annotations

import base64
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import ranges, slices, utf8_bytes

LETTER, NUMBER, OTHER, BLANKS, SPACE, BLANK, SHORT, LONG, END = range(9)
"""Classes: letters, numbers, other signs; white space before more of it or the end;
a space, and another blank, before something else; an apostrophe that begins a
contraction with one or two more letters; the end of a text."""

FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_BLANKS, AFTER_SPACE, ONE_LEFT, TWO_LEFT = range(8)
"""States after a character: the next one begins a piece in any case; inside a run;
after a space that joins what follows; inside a contraction."""

WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
BLOCK = 64
END_MARK = 0xFFFFFFFF


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """For each class and state: the next state, and whether a piece begins."""
    step, begins = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for kind in range(9):
        for state in range(8):
            inside = state in (IN_OTHER, AFTER_SPACE)
            after = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, BLANKS: IN_BLANKS, SPACE: AFTER_SPACE, BLANK: FRESH, END: FRESH}
            after |= {SHORT: IN_OTHER if inside else ONE_LEFT, LONG: IN_OTHER if inside else TWO_LEFT}
            step[kind, state] = {TWO_LEFT: ONE_LEFT, ONE_LEFT: FRESH}.get(state, after[kind])
            run = {IN_LETTERS: [LETTER], IN_NUMBERS: [NUMBER], IN_OTHER: [OTHER, SHORT, LONG], IN_BLANKS: [BLANKS]}
            run |= {AFTER_SPACE: [LETTER, NUMBER, OTHER, SHORT, LONG], ONE_LEFT: [LETTER], TWO_LEFT: [LETTER]}
            begins[kind, state] = kind not in run.get(state, [])
    return step, begins


def code_point_classes() -> np.ndarray:
    """The class of every code point, white space as one class."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        general = unicodedata.category(chr(code))[0]
        if general in "LN":
            kinds[code] = LETTER if general == "L" else NUMBER
    kinds[WHITE_SPACE] = BLANKS
    return kinds


class PairEncoder:
    """Encodes texts by the ranks of byte strings, with a bounded cache of encoded pieces."""

    def __init__(self, ranks: dict[bytes, int], kinds: np.ndarray | None = None, cache_size: int = 1 << 17):
        self.cache_size = cache_size
        self.pairs = tiktoken.Encoding("pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.words = token_words(ranks)
        self.widths = np.fromiter(map(len, self.words), np.int32, len(self.words))
        self.kinds = code_point_classes() if kinds is None else kinds
        self.step, self.begins = _automaton()
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.ends = _Learning(self._learn), array("i"), array("q", [0])

    def classes(self, codes: np.ndarray) -> np.ndarray:
        """Classes of the code points of texts, each followed by the end mark."""
        end = codes == END_MARK
        kinds = self.kinds[np.where(end, 0, codes)]
        kinds[end] = END
        blank = kinds == BLANKS
        last = np.flatnonzero(blank[:-1] & ~blank[1:] & ~end[1:])
        kinds[last] = np.where(codes[last] == 0x20, SPACE, BLANK)
        marks = np.flatnonzero(codes == 0x27)
        if len(marks):
            one, two = codes[np.minimum(marks + 1, len(codes) - 1)], codes[np.minimum(marks + 2, len(codes) - 1)]
            kinds[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
            pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
            kinds[marks[np.logical_or.reduce(pairs)]] = LONG
        return kinds

    def starts(self, codes: np.ndarray) -> np.ndarray:
        """Whether a piece begins at each code point (an end counts as a beginning)."""
        kinds = self.classes(codes)
        rows = -(-len(kinds) // BLOCK)
        blocks = np.full(rows * BLOCK, END, np.uint8)
        blocks[: len(kinds)] = kinds
        blocks = np.ascontiguousarray(blocks.reshape(rows, BLOCK).T).astype(np.intp) * 8
        step, begins = self.step.ravel(), self.begins.ravel()
        whole = np.tile(np.arange(8, dtype=np.uint8), (rows, 1)).T
        for kind in blocks:
            whole = step[kind + whole]
        state = self._before(np.ascontiguousarray(whole.T))
        out = np.empty((BLOCK, rows), bool)
        for i, kind in enumerate(blocks):
            out[i] = begins[kind + state]
            state = step[kind + state]
        return out.T.ravel()[: len(kinds)]

    @staticmethod
    def _before(functions: np.ndarray) -> np.ndarray:
        """The state before each block: running compositions of the blocks' functions, by doubling."""
        reach, length = functions, 1
        while length < len(reach):
            reach = np.concatenate([reach[:length], np.take_along_axis(reach[length:], reach[:-length].astype(np.intp), axis=1)])
            length *= 2
        return np.concatenate([[FRESH], reach[:-1, FRESH]]).astype(np.uint8)

    def _learn(self, piece: str) -> int:
        self.ids.extend(self.pairs.encode_ordinary(piece))
        self.ends.append(len(self.ids))
        return len(self.ends) - 2

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts end to end, the bytes of each id, and the ids of each text."""
        if len(self.known) > self.cache_size:
            self._forget()
        joined = "\0".join(texts) + "\0"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        codes[ends] = END_MARK
        cuts = np.flatnonzero(self.starts(codes))
        is_end = codes[cuts] == END_MARK
        inside = np.flatnonzero(~is_end)
        pieces = [joined[a:b] for a, b in zip(cuts[inside].tolist(), cuts[inside + 1].tolist())]
        numbers = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        ids, bounds = np.array(self.ids), np.array(self.ends)
        lengths = bounds[numbers + 1] - bounds[numbers]
        ids = ids[ranges(bounds[numbers], lengths)]
        text = (np.cumsum(is_end) - is_end)[inside]
        return ids, self.widths[ids], np.bincount(text, lengths, len(texts)).astype(np.int64)


class _Learning(dict):
    """Numbers of encoded pieces; a new piece is encoded when it is first looked up."""

    def __init__(self, learn):
        self.learn = learn

    def __missing__(self, piece: str) -> int:
        self[piece] = number = self.learn(piece)
        return number


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks from a file with a base64 string and a rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text", decode: bool = False) -> DataFrame:
    """The tokens of every row: ``doc_id``, ``ids`` and ``ends``, where each token
    ends in the text's UTF-8 bytes. With ``decode`` also ``decoded``, the bytes read
    back from the ids. A null or empty text has no tokens.

    ``ranks`` is the vocabulary, which every task holds. Results leave a task in
    pieces of about 256 kB of text, so only a single long text needs more memory.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks, "kinds": code_point_classes()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value  # each worker keeps one encoder, with its cache, for all of its tasks
        if "encoder" not in kept:
            kept["encoder"] = PairEncoder(kept["ranks"], kept["kinds"])
        encoder = kept["encoder"]
        for batch in batches:
            data, offsets = utf8_bytes(batch["text"])
            view = memoryview(data)
            for a, b in slices(offsets, 1 << 18):
                texts = [str(view[x:y], "utf-8", "replace") for x, y in zip(offsets[a:b].tolist(), offsets[a + 1 : b + 1].tolist())]
                ids, widths, counts = encoder.encode(texts)
                reach = np.cumsum(widths, dtype=np.int64)
                bounds = np.concatenate([[0], np.cumsum(counts)])
                before = np.concatenate([[0], reach])[bounds[:-1]]
                lists = [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(x)) for x in (ids, (reach - np.repeat(before, counts)).astype(np.int32))]
                columns = {"doc_id": batch["doc_id"][a:b], "ids": lists[0], "ends": lists[1]}
                if decode:
                    columns["decoded"] = decoded(lists[0], encoder.words)
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids array<int>, ends array<int>" + ", decoded binary" * decode)


def token_words(ranks: dict[bytes, int]) -> np.ndarray:
    """The byte string of each id."""
    words = np.full(max(ranks.values(), default=-1) + 1, b"", object)
    words[list(ranks.values())] = list(ranks)
    return words


def decoded(ids: pa.ListArray, words: np.ndarray) -> pa.Array:
    """The bytes that each list of ids stands for."""
    bounds, parts = ids.offsets.to_pylist(), words[ids.values.to_numpy()]
    return pa.array([b"".join(parts[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary())
