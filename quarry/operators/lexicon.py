"""An inverted index over chunks of text, searched by BM25.

The index is a table of posting lists in segments of bounded size. New chunks become
new segments, so nothing is ever rewritten. A posting list comes in blocks that know
their highest count and shortest chunk: a bound for every score inside, by which a
search skips blocks that cannot change its best ``k``.

Segments hold counts and lengths, not scores. What depends on the whole collection
(how many chunks there are, and how many hold a token) is computed for each search, over
the chunks that count at that time.
"""

from __future__ import annotations

import sys
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import TOKEN_PATTERN

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEGMENT_CHUNKS = 16_384
# Most questions of a block, to which posting lists are copied, and how few it may hold to occupy more tasks.
QUESTIONS = 65_536
LEAST_QUESTIONS = 1_024
BLOCK = 128
MEMBERS = "segment string, number int, path string, digest string, chunk_id int, length int"
POSTINGS = "segment string, token string, numbers array<int>, counts array<int>, tops array<int>, shortest array<int>"
# Shares of a count and of a chunk's length in its score.
K1, B = 1.2, 0.75
# Scores count to six decimals; bounds leave room for that.
SLACK = 1e-6
# Chunks are dealt into so many groups; their best scores bound the k-th best of all from below.
GROUPS = 256
# Tokens that can add less than one part in so many of a question's highest score are left to its best chunks.
SHARE = 32

_TOKEN_RE = regex.compile(TOKEN_PATTERN)


def _tokens(text: str | None) -> list[str]:
    return _TOKEN_RE.findall((text or "").lower())


def new_segments(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members and postings for chunks ``(path, digest, chunk_id, chunk)``."""
    count = chunks.count()
    name = F.concat(F.lit(uuid.uuid4().hex + "-"), F.pmod(F.xxhash64("path", "digest", "chunk_id"), F.lit(max(1, -(-count // SEGMENT_CHUNKS)))).cast("string"))
    number = F.row_number().over(Window.partitionBy("segment").orderBy("path", "chunk_id", "digest")) - 1
    length = F.arrow_udf(lambda texts: pa.array([len(_tokens(t)) for t in texts.to_pylist()], pa.int32()), "int")("chunk")
    members = chunks.withColumn("segment", name).withColumn("number", number).withColumn("length", length).checkpoint()
    postings = members.select("segment", "number", "length", "chunk").groupBy("segment").applyInArrow(_postings, POSTINGS)
    return members.drop("chunk"), postings


def _postings(table: pa.Table) -> pa.Table:
    table = table.sort_by("number")
    lists: dict[str, tuple[list[int], list[int]]] = {}
    for number, text in zip(table["number"].to_pylist(), table["chunk"].to_pylist()):
        for token, n in Counter(_tokens(text)).items():
            numbers, counts = lists.setdefault(token, ([], []))
            numbers.append(number)
            counts.append(n)
    lengths = np.zeros(table["number"][-1].as_py() + 1, np.int32)
    lengths[table["number"].to_numpy()] = table["length"].to_numpy()
    rows = {"numbers": [], "counts": [], "tops": [], "shortest": []}
    for numbers, counts in lists.values():
        starts = np.arange(0, len(numbers), BLOCK)
        found = (numbers, counts, np.maximum.reduceat(counts, starts), np.minimum.reduceat(lengths[numbers], starts))
        for column, value in zip(rows.values(), found):
            column.append(value)
    columns = {k: pa.array(v, pa.list_(pa.int32())) for k, v in rows.items()}
    return pa.table({"segment": pa.array([table["segment"][0].as_py()] * len(lists), pa.string()), "token": pa.array(list(lists), pa.string())} | columns)


def question_tokens(text: Column) -> Column:
    """The distinct tokens of a question, in order; none for NULL."""
    return F.arrow_udf(lambda texts: pa.array([sorted(set(_tokens(t))) for t in texts.to_pylist()], pa.list_(pa.string())), "array<string>")(text)


def question_blocks(questions: int, segments: int, tasks: int) -> int:
    """Into how many blocks to deal the questions. Each receives all posting lists, so there are only as many
    as bound a task's memory, or as occupy all tasks where there are few segments."""
    return max(1, -(-questions // QUESTIONS), min(-(-questions // LEAST_QUESTIONS), -(-tasks // max(1, segments))))


def search(members: DataFrame, postings: DataFrame, questions: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, path, digest, chunk_id, score)``: the ``k`` chunks that score highest for
    each of ``questions`` ``(query_id, question)``.

    ``members`` are the chunks that count; postings of others are passed over. The score is
    BM25 over the question's distinct tokens, to six decimals; ties go by path and chunk.
    A chunk without any of the tokens is never found. Questions with equal tokens are
    searched once.
    """
    members = members.checkpoint()
    total, length = members.agg(F.count("*"), F.avg("length")).first()
    asked = questions.select("query_id", question_tokens(F.col("question")).alias("tokens")).where(F.size("tokens") > 0).checkpoint()
    distinct = asked.groupBy("tokens").agg(F.min("query_id").alias("leader"))
    leaders = distinct.join(asked, "tokens").select("leader", "query_id")
    wanted = distinct.select(F.explode("tokens").alias("token")).distinct()

    heads = members.groupBy("segment").agg(F.sort_array(F.collect_list(F.struct("number", "length"))).alias("l"))
    heads = heads.select("segment", F.col("l.number").alias("numbers"), F.col("l.length").alias("lengths")).checkpoint()
    found = postings.join(wanted, "token", "left_semi").join(heads.select("segment", F.col("numbers").alias("live")), "segment")
    # A chunk that no longer counts is missing from its segment's numbers, which else run without gaps.
    held = F.when(F.size("live") == F.element_at("live", -1) + 1, F.size(F.filter("numbers", lambda x: x < F.size("live")))).otherwise(F.size(F.array_intersect("numbers", "live")))
    found = found.withColumn("held", held).drop("live").where(F.col("held") > 0).checkpoint()
    df = found.groupBy("token").agg(F.sum("held").alias("df"))
    idf = df.select("token", F.log(1 + (F.lit(total) - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("idf"))
    lists = found.drop("held").join(idf, "token").unionByName(heads.select("segment", F.col("numbers"), F.col("lengths").alias("counts")), allowMissingColumns=True)

    blocks = question_blocks(distinct.count(), heads.count(), members.sparkSession.sparkContext.defaultParallelism)
    block = F.pmod(F.xxhash64("leader"), F.lit(blocks)).cast("int").alias("block")
    lists = lists.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # A question only visits segments that hold one of its tokens.
    visits = distinct.select(block, "leader", F.explode("tokens").alias("token")).join(found.select("token", F.col("segment").alias("place")), "token")
    visits = visits.groupBy("place", "block", "leader").agg(F.collect_list("token").alias("tokens")).withColumnRenamed("block", "part")
    kind = questions.schema["query_id"].dataType.simpleString()
    hits = visits.groupBy("place", "part").cogroup(lists.groupBy("segment", "block")).applyInArrow(_best(k, length or 1.0), f"leader {kind}, segment string, number int, score double")
    order = Window.partitionBy("leader").orderBy(F.desc("score"), "path", "chunk_id")
    ranked = hits.join(members.drop("length"), ["segment", "number"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return leaders.join(ranked, "leader").select("query_id", F.col("rank").cast("int").alias("rank"), "path", "digest", "chunk_id", "score")


class Segment:
    """The posting lists of a segment that some question asks for.

    ``skipped`` and ``read`` count the blocks that searches passed over and used.
    """

    def __init__(self, lists: dict[str, tuple], numbers: np.ndarray, lengths: np.ndarray, average: float):
        size = max([int(numbers.max()) + 1, *(int(entry[1][-1]) + 1 for entry in lists.values())])
        self.size = -(-size // GROUPS) * GROUPS
        live, weight = np.zeros(self.size), np.full(self.size, K1)
        live[numbers] = 1.0
        weight[numbers] = K1 * (1 - B + B * lengths / average)
        self.lists = {}
        for token, (idf, own, counts, tops, shortest) in lists.items():
            most = idf * (K1 + 1) * tops / (tops + K1 * (1 - B + B * shortest / average))
            # What the token adds to each chunk's score is the same for all questions; nothing for chunks that no longer count.
            added, dense = idf * (K1 + 1) * counts / (counts + weight[own]) * live[own], None
            if len(own) * 8 > self.size:
                dense = np.zeros(self.size)
                dense[own] = added
            self.lists[token] = float(most.max()), token, own, added, dense, most, own[::BLOCK]
        self.skipped = self.read = 0

    def best(self, tokens: list[str], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the best ``k`` chunks, ties by number."""
        entries = sorted((self.lists[t] for t in tokens), key=lambda e: (e[4] is not None, -e[0], e[1]))
        after = np.append(np.cumsum([e[0] for e in entries][::-1])[::-1], 0.0)
        scores, floor = np.zeros(self.size), 0.0
        for i, (_, _, numbers, added, dense, _, starts) in enumerate(entries):
            # Tokens of few chunks are cheap to add. The others come last; once they can add little, they only matter to the best so far.
            if dense is not None and k <= GROUPS and after[0] > SHARE * after[i]:
                groups = scores.reshape(-1, GROUPS)
                best = groups.max(axis=0)
                floor = np.partition(best, -k)[-k]
                if floor > after[i]:
                    least = floor - after[i] - SLACK
                    chosen = np.flatnonzero(best >= least)
                    rows, columns = np.nonzero(groups[:, chosen] >= least)
                    found, scores = self._completed(rows * GROUPS + chosen[columns], scores, floor, entries[i:], after[i:], k)
                    break
            self.read += len(starts)
            if dense is None:
                scores[numbers] += added
            else:
                scores += dense
        else:
            if k <= GROUPS:
                floor = np.partition(scores.reshape(-1, GROUPS).max(axis=0), -k)[-k]
            found = np.flatnonzero((scores > 0) & (scores >= floor - 2 * SLACK))
            scores = scores[found]
        rounded = np.round(scores, 6)
        order = np.lexsort((found, -rounded))[:k]
        order = order[rounded[order] > 0]
        return found[order], rounded[order]

    def _completed(self, found: np.ndarray, scores: np.ndarray, floor: float, entries: list[tuple], after: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The chunks ``found`` that may be among the best ``k``, and their scores with the tokens of ``entries``
        added. No other chunk gets in by these tokens alone, so only blocks around one of these are opened."""
        scores = scores[found]
        for i, (_, _, _, _, dense, most, starts) in enumerate(entries):
            blocks = np.maximum(starts.searchsorted(found, "right") - 1, 0)
            useful = scores + most[blocks] >= floor - after[i + 1] - SLACK
            if not useful.all():
                found, scores, blocks = found[useful], scores[useful], blocks[useful]
            opened = 1 + int(np.count_nonzero(blocks[1:] != blocks[:-1]))
            self.read += opened
            self.skipped += len(starts) - opened
            scores = scores + dense[found]
            if len(found) > 4 * k:
                floor = max(floor, np.partition(scores, -k)[-k])
        return found, scores


def _best(k: int, average: float):
    def run(visits: pa.Table, lists: pa.Table) -> pa.Table:
        names = ("idf", "numbers", "counts", "tops", "shortest")
        read = lambda row, name: lists[name][row].as_py() if name == "idf" else lists[name][row].values.to_numpy()
        tokens = lists["token"].to_pylist()
        head = tokens.index(None)
        segment = Segment({t: tuple(read(row, name) for name in names) for row, t in enumerate(tokens) if t is not None}, read(head, "numbers"), read(head, "counts"), average)
        leaders, numbers, scores = [], [], []
        for leader, own in zip(visits["leader"].to_pylist(), visits["tokens"].to_pylist()):
            found, score = segment.best(own, k)
            leaders += [leader] * len(found)
            numbers.append(found)
            scores.append(score)
        columns = {"leader": pa.array(leaders, visits.schema.field("leader").type), "segment": pa.array([lists["segment"][0].as_py()] * len(leaders), pa.string())}
        joined = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
        return pa.table(columns | {"number": joined(numbers, np.int32), "score": joined(scores, np.float64)})

    return run
