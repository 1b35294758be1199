"""Ranked word search against a score of every document, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from quarry.llm import lexical

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain(docs, items, k):
    words = lambda text: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    bags = [(doc, Counter(words(text))) for doc, text in docs]
    n_docs, total = sum(bool(bag) for _, bag in bags), sum(bag.total() for _, bag in bags)
    held = Counter(t for _, bag in bags for t in bag)
    for item, text in items.items():
        scores = []
        for doc, bag in bags:
            m = 100 - 90 + 90 * bag.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in set(words(text)))
            scores.append((-score, math.inf if doc is None else doc, doc))
        for rank, (score, _, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1):
            yield item, rank, doc, -score


@pytest.mark.parametrize("leaf, shard_docs, block_items", [(3, 100, 7), (128, 20_000, 1_000)])
def test_best_documents_match_a_score_of_every_document(spark, monkeypatch, leaf, shard_docs, block_items):
    monkeypatch.setattr(lexical._Tree, "LEAF", leaf)
    pick = random.Random(41)
    vocabulary = ["w%d" % i for i in range(60)] + ["É", "é", "日本", "A", "a", "x\x85y"]
    text = lambda most: pick.choice([" ", "-", "_\n"]).join(pick.choice(vocabulary[: pick.randint(1, len(vocabulary))]) for _ in range(pick.randint(0, most)))
    docs = [(i, text(80)) for i in range(700)] + [(1000 + i, "w1 w2 w3 w59") for i in range(300)] + [(5, "w59 " * 3000), (None, "w59 w58"), (7, None), (8, "w7")]
    items = {i: text(12) for i in range(20)} | {100: "w59 w1", 101: "nowhere", 102: None, 103: ""}
    found = lexical.best_documents(
        spark.createDataFrame([(*d, 1.0) for d in docs], "doc_id long, text string, score double"), spark.createDataFrame([*items.items(), (100, "w1")], "item_id long, text string"), k=6, shard_docs=shard_docs, block_items=block_items
    ).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == sorted(plain(docs, items, 6), key=lambda r: r[:2])


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert lexical.best_documents(docs, none).count() == 0
    assert lexical.best_documents(docs.limit(0), spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0
