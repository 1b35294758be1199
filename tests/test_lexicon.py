"""The inverted index against a score of every chunk, on texts made up for the tests and on the library."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.operators import lexicon

TOKEN = re.compile(r"[^\W_]+")


def plain(chunks, questions, k=5):
    """Every chunk's BM25 score; ``chunks`` maps (path, chunk_id) to text."""
    bags = {key: Counter(TOKEN.findall(text.lower())) for key, text in chunks.items()}
    average = sum(b.total() for b in bags.values()) / len(bags)
    held = Counter(t for b in bags.values() for t in b)
    for query, text in questions.items():
        scores = []
        for key, bag in bags.items():
            weight = 1.2 * (0.25 + 0.75 * bag.total() / average)
            score = sum(math.log(1 + (len(bags) - held[t] + 0.5) / (held[t] + 0.5)) * 2.2 * bag[t] / (bag[t] + weight) for t in set(TOKEN.findall((text or "").lower())))
            if score:
                scores.append((-round(score, 6), *key))
        for rank, (score, *key) in enumerate(sorted(scores)[:k], 1):
            yield query, rank, *key, -score


def close(found, expected):
    """Equal but for the last decimal of scores."""
    found, expected = sorted(found), sorted(expected)
    assert [r[:-1] for r in found] == [r[:-1] for r in expected]
    assert all(abs(a[-1] - b[-1]) < 2e-6 for a, b in zip(found, expected))


@pytest.mark.parametrize("segment_chunks, block, questions", [(50, 4, 7), (16_384, 128, 4_096)])
def test_search_matches_a_score_of_every_chunk(spark, monkeypatch, segment_chunks, block, questions):
    for name, value in {"SEGMENT_CHUNKS": segment_chunks, "BLOCK": block, "QUESTIONS": questions}.items():
        monkeypatch.setattr(lexicon, name, value)
    pick = random.Random(61)
    words = ["w%d" % i for i in range(80)]
    text = lambda most: " ".join(words[min(int(pick.expovariate(0.08)), 79)] for _ in range(pick.randint(0, most)))
    chunks = {("f%d" % (i // 9), i % 9): text(60) for i in range(400)} | {("same%d" % i, 0): "w1 w2 w70" for i in range(20)}
    asked = {i: text(9) for i in range(40)} | {100: "w70 W1, w1", 101: "w1 w70", 102: None, 103: "nowhere", 104: " "}
    stale = [("f1", "old", 0, "w70 " * 9)] + [("gone", "old", i, text(30)) for i in range(30)]
    frame = spark.createDataFrame([(p, "new", c, t) for (p, c), t in chunks.items()] + stale, "path string, digest string, chunk_id int, chunk string")
    members, postings = lexicon.new_segments(frame)
    found = lexicon.search(members.where("digest = 'new'"), postings, spark.createDataFrame([*asked.items()], "query_id long, question string"))
    close([tuple(r) for r in found.drop("digest").collect()], plain(chunks, asked))


def test_blocks_that_cannot_matter_are_skipped():
    numbers = np.arange(10_000, dtype=np.int32)
    ones = np.ones(10_000, np.int32)
    tops = np.ones(-(-10_000 // lexicon.BLOCK), np.int32)
    rare = np.arange(40, 60, dtype=np.int32)
    lists = {"the": (0.01, numbers, ones, tops, 10 * tops), "rare": (8.0, rare, ones[:20], tops[:1], 10 * tops[:1])}
    segment = lexicon.Segment(lists, numbers, 10 * ones, 10.0)
    found, _ = segment.best(["the", "rare"], 5)
    assert found.tolist() == [40, 41, 42, 43, 44] and segment.read == 2 and segment.skipped == len(tops) - 1


def test_posting_lists_are_copied_to_few_blocks_of_questions():
    assert lexicon.question_blocks(60_000, 140, 12) == 1 and lexicon.question_blocks(600_000, 140, 12) == 10
    assert lexicon.question_blocks(60_000, 3, 12) == 4 and lexicon.question_blocks(900, 3, 12) == 1


def test_common_words_are_only_added_to_the_best_chunks():
    pick = np.random.default_rng(7)
    lists, scores, lengths = {}, {}, np.full(20_000, 10)
    for i, share in enumerate([0.9, 0.8, 0.7, 0.002, 0.004, 0.03]):
        numbers = np.flatnonzero(pick.random(20_000) < share).astype(np.int32)
        counts, starts = pick.integers(1, 4, len(numbers)), np.arange(0, len(numbers), lexicon.BLOCK)
        idf = 0.01 if share > 0.5 else -math.log(share)
        lists[f"w{i}"] = idf, numbers, counts, np.maximum.reduceat(counts, starts), np.full(len(starts), 10)
        scores[f"w{i}"] = np.zeros(20_000)
        scores[f"w{i}"][numbers] = idf * 2.2 * counts / (counts + 1.2)
    segment = lexicon.Segment(lists, np.arange(20_000, dtype=np.int32), lengths, 10.0)
    found, best = segment.best(list(lists), 5)
    total = np.round(sum(scores.values()), 6)
    assert found.tolist() == np.lexsort((np.arange(20_000), -total))[:5].tolist() and np.allclose(best, total[found])
    assert segment.skipped > 5 * segment.read
