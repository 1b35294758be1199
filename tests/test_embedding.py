"""The learned embedding against a full decomposition, on texts made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from quarry.operators import embedding, search


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(71)
    topics = [["w%d" % pick.randint(0, 500) for _ in range(40)] for _ in range(15)]
    made = [" ".join(pick.choice(topic) for _ in range(pick.randint(1, 80))) for topic in topics for _ in range(30)]
    return dict(enumerate(made + ["", "!?", made[3].upper(), " ".join(reversed(made[3].split()))]))


def weights(texts):
    bags = [Counter(t.lower().replace("!?", "").split()) for t in texts.values()]
    held = Counter(t for b in bags for t in b)
    tokens = {t: i for i, t in enumerate(sorted(held))}
    out = np.zeros((len(bags), len(tokens)))
    for row, bag in zip(out, bags):
        for token, n in bag.items():
            row[tokens[token]] = n * (1 + math.log((1 + len(bags)) / (1 + held[token])))
    return out / np.maximum(np.linalg.norm(out, axis=1), 1e-12)[:, None]


@pytest.mark.parametrize("dim, block_texts", [(20, 100), (384, 4_096)])
def test_directions_keep_nearly_as_much_as_possible(spark, monkeypatch, texts, dim, block_texts):
    monkeypatch.setattr(embedding, "BLOCK_TEXTS", block_texts)
    frame = spark.createDataFrame([*texts.items()], "id long, text string")
    model, found = embedding.learn_embedding(frame, ["id"], dim=dim)
    rows = {r.id: np.array(r.embedding) for r in found.collect()}
    assert len(rows) == len(texts) and all(len(v) == dim for v in rows.values())
    whole = weights(texts)
    least = (np.linalg.svd(whole, compute_uv=False)[dim:] ** 2).sum()
    loss = (whole**2).sum() - sum((v**2).sum() for v in rows.values())
    assert -1e-3 < loss - least <= 0.05 * least + 1e-3
    vectors = np.stack([np.frombuffer(r.vector, np.float32) for r in model.where("token <> ''").collect()]).astype(float)
    assert np.abs(vectors.T @ vectors - np.eye(vectors.shape[1])).max() < 1e-4
    last = len(texts) - 1
    assert np.array_equal(rows[3], rows[last]) and np.array_equal(rows[3], rows[last - 1]) and not rows[last - 3].any()
    again = {r.id: np.array(r.embedding) for r in embedding.embed_learned(frame.where("id < 9"), ["id"], model, dim=dim).collect()}
    assert all(np.allclose(again[i], rows[i], atol=1e-6) for i in range(9))
    if dim == 20:
        repeated = {r.id: np.array(r.embedding) for r in embedding.learn_embedding(frame.repartition(3), ["id"], dim=dim)[1].collect()}
        assert all(np.allclose(repeated[i], rows[i], atol=1e-5) for i in rows)


def test_rare_tokens_only_take_part_in_the_last_round(spark, monkeypatch, texts):
    moved, multiplied = [], embedding._multiplied

    def counted(texts, vectors, *rest):
        moved.append(vectors.where("length(vector) > 0").count())
        return multiplied(texts, vectors, *rest)

    monkeypatch.setattr(embedding, "COMMON", 100)
    monkeypatch.setattr(embedding, "_multiplied", counted)
    frame = spark.createDataFrame([*texts.items()], "id long, text string")
    model, found = embedding.learn_embedding(frame, ["id"], dim=20)
    whole = weights(texts)
    least = (np.linalg.svd(whole, compute_uv=False)[20:] ** 2).sum()
    loss = (whole**2).sum() - sum((np.array(r.embedding) ** 2).sum() for r in found.collect())
    assert -1e-3 < loss - least <= 0.05 * least + 1e-3
    assert model.where("token <> ''").count() == whole.shape[1]
    assert len(moved) == embedding.ROUNDS + 1 and 100 <= max(moved) < whole.shape[1]


def test_texts_of_few_tokens_share_larger_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding, "BLOCK_TEXTS", 10)
    frame = spark.createDataFrame([(i, f"w{i % 7} w{i % 5}") for i in range(400)], "id long, text string")
    blocks = lambda: embedding._counted(frame, ["id"], "text").select("block").distinct().count()
    assert blocks() <= spark.sparkContext.defaultParallelism
    monkeypatch.setattr(embedding, "BLOCK_TOKENS", 3)
    assert blocks() > 30


def test_equal_vectors_are_searched_once(spark, monkeypatch):
    searched, nearest = [], search.nearest

    def counted(queries, *rest, **named):
        searched.append(queries.count())
        return nearest(queries, *rest, **named)

    monkeypatch.setattr(search, "nearest", counted)
    queries = spark.createDataFrame([(i, [float(i % 3), 1.0]) for i in range(30)], "query_id long, vector array<float>")
    items = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(600)], "item long, embedding array<float>")
    found = search.nearest_once(queries, items, 2, ("item",)).where("rank = 1").collect()
    assert searched == [3] and sorted((r.query_id, r.item, r.distance) for r in found) == [(i, i % 3, 0.0) for i in range(30)]
