"""Language of a text by cross-parsing against labelled samples.

For each language a suffix automaton accepts every substring of a sample of its
text. A new text is parsed into phrases, each the longest that the sample holds;
the language that needs the fewest phrases, weighed by the bits it takes to point
into its sample, wins. All languages and many pieces of text are parsed at once; a
phrase ends at the latest where its piece of 256 characters ends.
"""

from __future__ import annotations

import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.columns import ranges, slices, utf8_bytes

NOTHING, BLANK, RARE = 0, 1, 2
PIECE = 256
UNKNOWN = "und"


def fit_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", sample_docs: int = 64, sample_chars: int = 800, letters: int = 60) -> dict:
    """Automata for the languages of ``labelled``, to give to :func:`language_of`.

    Learns from ``sample_chars`` characters of ``sample_docs`` different texts of each
    language; a hash of the text picks both the texts and the place in them. The ``letters``
    most frequent letters of each language are told apart; all others count as one.
    Rows without text or label are left out.
    """
    text, lang = F.col(f"`{text_column}`"), F.col(f"`{lang_column}`")
    rows = labelled.where(text.isNotNull() & lang.isNotNull()).select(lang.alias("lang"), text.alias("text"), F.xxhash64(text).alias("place"))
    # Copies share a hash, so however many there are they take one place in the sample.
    order = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    chosen = rows.select("lang", "place").distinct().withColumn("n", order).where(F.col("n") <= sample_docs).drop("n")
    start = F.pmod("place", F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1) + 1
    pieces = rows.join(F.broadcast(chosen), ["lang", "place"]).select("lang", "place", F.substring(F.col("text"), start.cast("int"), F.lit(sample_chars)).alias("text"))
    texts: dict[str, list[str]] = {}
    for row in pieces.dropDuplicates(["lang", "place"]).sort("lang", "place").collect():
        texts.setdefault(row.lang, []).append(row.text.lower())
    texts = {lang: some for lang, some in texts.items() if any(c.isalpha() for t in some for c in t)}
    common = {c for some in texts.values() for c, _ in sorted(Counter(c for t in some for c in t if c.isalpha()).items(), key=lambda x: (-x[1], x[0]))[:letters]}
    classes = _letter_classes(sorted(common))
    tables, roots, bits = [], [], []
    for some in texts.values():
        codes = _codes("\n".join(some), classes)
        table = _suffix_automaton(codes.tolist(), len(common) + 3)
        start = sum(map(len, tables))
        roots.append(start)
        bits.append(np.log2(len(codes) + 1))
        tables.append(np.where(table < 0, -1, table + start).astype(np.int32))
    return {"names": list(texts), "classes": classes, "table": np.concatenate(tables) if tables else None, "roots": np.array(roots), "bits": np.array(bits)}


def language_of(docs: DataFrame, text: Column, model: dict) -> Column:
    """A struct of ``lang`` and ``score`` for a text; the score is 0 where two
    languages need equally many phrases and nears 1 as the best needs fewer.
    ``und`` with score 0 where the text is null or has no letters."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(column: pa.Array) -> pa.Array:
        model = shared.value
        data, offsets = utf8_bytes(column)
        langs, scores = [], []
        for a, b in slices(offsets, 1 << 20):
            texts = [bytes(data[x:y]).decode("utf-8", "replace").lower() for x, y in zip(offsets[a:b].tolist(), offsets[a + 1 : b + 1].tolist())]
            costs, has_letters = _costs(texts, model)
            best = costs.argmin(axis=1) if len(model["names"]) else np.zeros(len(texts), int)
            two = np.sort(np.column_stack([costs, np.full(len(texts), np.inf)]), axis=1)[:, :2] if len(model["names"]) else np.ones((len(texts), 2))
            score = 1 - two[:, 0] / np.maximum(two[:, 1], 1e-9)
            langs += [model["names"][i] if known else UNKNOWN for i, known in zip(best, has_letters)]
            scores.append(np.where(has_letters, score, 0.0))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["lang", "score"])

    return F.arrow_udf(run, "lang string, score double")(text)


def _letter_classes(letters: list[str]) -> np.ndarray:
    classes = np.full(0x110000, BLANK, np.uint16)
    for code in range(0x110000):
        if unicodedata.category(chr(code))[0] == "L":
            classes[code] = RARE
    for number, letter in enumerate(letters):
        classes[ord(letter)] = RARE + 1 + number
    return classes


def _codes(text: str, classes: np.ndarray) -> np.ndarray:
    return classes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]


def _suffix_automaton(codes: list[int], width: int) -> np.ndarray:
    """Transitions of the automaton of all substrings: states by codes, -1 for none."""
    moves, link, length, last = [[-1] * width], [-1], [0], 0
    for code in codes:
        state = len(moves)
        moves.append([-1] * width)
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and moves[at][code] < 0:
            moves[at][code] = state
            at = link[at]
        if at >= 0:
            target = moves[at][code]
            if length[target] > length[at] + 1:
                copy = len(moves)
                moves.append(moves[target][:])
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and moves[at][code] == target:
                    moves[at][code] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
    return np.array(moves, np.int32)


def _costs(texts: list[str], model: dict) -> tuple[np.ndarray, np.ndarray]:
    """Bits that each language needs for each text, and whether the text has letters."""
    codes = _codes("".join(texts), model["classes"])
    owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))
    repeated = np.zeros(len(codes), bool)
    repeated[1:] = (codes[1:] == BLANK) & (codes[:-1] == BLANK) & (owner[1:] == owner[:-1])
    codes, owner = codes[~repeated], owner[~repeated]
    has_letters = np.bincount(owner, codes != BLANK, len(texts)) > 0
    if model["table"] is None:
        return np.zeros((len(texts), 0)), np.zeros(len(texts), bool)
    sizes = np.bincount(owner, minlength=len(texts))
    pieces = -(-sizes // PIECE)
    piece_owner = np.repeat(np.arange(len(texts)), pieces)
    number = ranges(np.zeros(len(texts), np.int64), pieces)
    starts = (np.cumsum(sizes) - sizes)[piece_owner] + number * PIECE
    lengths = np.minimum(PIECE, sizes[piece_owner] - number * PIECE)
    longest = np.argsort(-lengths, kind="stable")
    starts, lengths, piece_owner = starts[longest], lengths[longest], piece_owner[longest]
    table, width = model["table"].ravel(), model["table"].shape[1]
    roots = np.repeat(model["roots"][:, None] * width, len(starts), axis=1)
    state = roots.copy()
    phrases = np.ones(roots.shape, np.int32)
    for step in range(int(lengths.max(initial=0))):
        live = int(np.searchsorted(-lengths, -step, "left"))
        code = codes[starts[:live] + step]
        to = table[state[:, :live] + code]
        ended = to < 0
        phrases[:, :live] += ended
        again = table[roots[:, :live][ended] + np.broadcast_to(code, ended.shape)[ended]]
        to[ended] = np.where(again < 0, roots[:, :live][ended] // width, again)
        state[:, :live] = to.astype(np.int64) * width
    counts = np.stack([np.bincount(piece_owner, row, len(texts)) for row in phrases], axis=1)
    return counts * model["bits"], has_letters
