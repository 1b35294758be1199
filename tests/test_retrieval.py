import hashlib
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.text import embed_one
from quarry.operators import retrieval as ops
from quarry.operators.search import nearest
from quarry.sources.documents import extract_text


def test_chunks_rebuild_text_and_count_code_points(spark):
    texts = ["", "a", "b" * 1000, "c" * 1001, "d" * 2500, "😀" * 1001 + "\r\n" * 3, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "path long, text string")
    chunks = ops.chunk_text(docs, ["path"]).collect()
    by_doc = {}
    for r in chunks:
        by_doc.setdefault(r["path"], []).append((r["chunk_id"], r["chunk"]))
    counts = [len(by_doc.get(i, [])) for i in range(len(texts))]
    assert counts == [0, 1, 1, 2, 3, 2, 0]
    for i, text in enumerate(texts):
        if not text:
            continue
        parts = [c for _, c in sorted(by_doc[i])]
        assert "".join(parts) == text
        assert all(len(p) == 1000 for p in parts[:-1])


def _reference_embedding(text, dim=384):
    # independent statement of the rule: lower-case, runs of letters/digits, md5 buckets, unit length
    lowered = text.lower()
    tokens, current = [], []
    for ch in lowered:
        if unicodedata.category(ch)[0] in "LN":
            current.append(ch)
        elif current:
            tokens.append("".join(current))
            current = []
    if current:
        tokens.append("".join(current))
    v = np.zeros(dim)
    for t in tokens:
        v[int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % dim] += 1
    n = np.linalg.norm(v)
    return (v / n if n else v).astype(np.float32)


def test_embedding_follows_the_rule(spark):
    texts = ["Hello, hello WORLD 42!", "", "   ", "naïve café — ÉTÉ 東京 x2", "emoji 😀 only"]
    df = ops.embed(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "e")
    for row, t in zip(df.collect(), texts):
        assert len(row["e"]) == 384
        assert np.allclose(row["e"], _reference_embedding(t))
        assert np.allclose(row["e"], embed_one(t))


def test_extract_text_records_errors_and_keeps_bytes(spark):
    files = spark.createDataFrame(
        [("a.txt", bytearray("héllo\r\n".encode())), ("bom.txt", bytearray(b"\xef\xbb\xbfhi")), ("bad.pdf", bytearray(b"%PDF\xff\xfe")), ("empty.txt", bytearray(b""))],
        "path string, content binary",
    )
    got = {r["path"]: (r["text"], r["error"]) for r in extract_text(files).collect()}
    assert got["a.txt"] == ("héllo\r\n", None)
    assert got["bom.txt"] == ("﻿hi", None)
    assert got["bad.pdf"][0] is None and got["bad.pdf"][1]
    assert got["empty.txt"] == ("", None)

    def failing(path, content):
        if path.endswith(".pdf"):
            raise ValueError("unreadable body")
        return content.decode("utf-8")

    custom = {r["path"]: (r["text"], r["error"]) for r in extract_text(files, failing).collect()}
    assert custom["bad.pdf"][0] is None and "unreadable" in custom["bad.pdf"][1]
    assert custom["a.txt"][0] == "héllo\r\n"


def _brute(queries, items, k, exclude_self=False):
    out = {}
    for qid, q in queries:
        cand = []
        for iid, v in items:
            if exclude_self and iid == qid or len(v) != len(q):
                continue
            d = float(np.sum((np.asarray(v, dtype=np.float64) - np.asarray(q, dtype=np.float64)) ** 2))
            cand.append((d, iid))
        cand.sort()
        out[qid] = cand[:k]
    return out


def test_nearest_fixture_returns_fewer_than_k(spark):
    items = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [3.0, 4.0])], "item_id long, vector array<float>")
    queries = spark.createDataFrame([(9, [0.0, 0.0])], "query_id long, vector array<float>")
    got = [(r["rank"], r["item_id"], r["distance"]) for r in nearest(queries, items, 5).orderBy("rank").collect()]
    assert got == [(1, 0, 1.0), (2, 1, 1.0), (3, 2, 25.0)]


def test_knn_matches_brute_force_with_ties(spark, sf_mid):
    vecs = [(r["vec_id"], list(r["embedding"])) for r in spark.read.parquet(f"{sf_mid}/embeddings.parquet").collect() if r["embedding"] is not None]
    vecs += [(10_000_001, vecs[0][1]), (10_000_002, vecs[0][1])]  # exact copies force distance ties
    df = spark.createDataFrame(vecs, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(df.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector")), df, 5, item_keys=("vec_id",), item_vector="embedding", exclude_self="vec_id").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["distance"]))
    want = _brute(vecs, vecs, 5, exclude_self=True)
    assert set(got) == set(want)
    for qid, rows in got.items():
        rows.sort()
        assert [i for _, i, _ in rows] == [i for _, i in want[qid]]
        assert np.allclose([d for _, _, d in rows], [d for d, _ in want[qid]], rtol=0, atol=1e-12)


def test_reader_picks_best_sentence(spark):
    hits = spark.createDataFrame(
        [(1, 1, "The cat sat. The dog ran fast!\nA cat and a dog met? End"), (2, 1, "Nothing shared here."), (3, 1, "x")],
        "query_id long, rank int, chunk string",
    )
    questions = spark.createDataFrame([(1, "Where did the dog and cat meet?"), (2, "zebra?"), (3, "   ")], "query_id long, question string")
    got = {r["query_id"]: (r["answer"], r["score"]) for r in ops.extract_answers(hits, questions).collect()}
    assert got[1][0] == "A cat and a dog met?"
    assert got[2] == (None, 0.0) and got[3] == (None, 0.0)


def test_prompts_cut_context_never_question(spark):
    hits = spark.createDataFrame([(1, 1, "c" * 50), (2, 1, "c" * 50)], "query_id long, rank int, chunk string")
    questions = spark.createDataFrame([(1, "why?"), (2, "q" * 100)], "query_id long, question string")
    got = {r["query_id"]: r for r in ops.build_prompts(hits, questions, max_chars=60).collect()}
    assert len(got[1]["prompt"]) == 60 and got[1]["prompt"].endswith(" Question: why? Answer:")
    assert got[2]["context_chars"] == 0 and "q" * 100 in got[2]["prompt"]


def test_context_joins_in_rank_order(spark):
    hits = spark.createDataFrame([(1, 2, "b,c"), (1, 1, "a"), (2, 1, "z")], "query_id long, rank int, chunk string")
    got = {r["query_id"]: (r["context"], r["n_chunks"]) for r in ops.assemble_context(hits).collect()}
    assert got == {1: ("a,b,c", 2), 2: ("z", 1)}


def test_conversation_context_orders_turns_and_drops_repeats(spark):
    rows = [(1, 2, "assistant", "D"), (1, 1, "user", "q"), (1, 2, "agent", "C"), (1, 1, "assistant", "B"), (1, 1, "agent", "A"), (1, 1, "agent", "A"), (2, 1, "user", "only")]
    df = spark.createDataFrame(rows, "session_id long, turn int, role string, text string")
    got = {r["session_id"]: (r["context"], r["n_turns"]) for r in ops.conversation_context(df).collect()}
    assert got == {1: ("ABCD", 2), 2: ("", 1)}


def test_document_files_are_read_with_their_paths(spark, tmp_path):
    from quarry.sources.documents import read_document_files

    (tmp_path / "a.txt").write_bytes("héllo".encode())
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "b.pdf").write_bytes(b"%PDF-1.4 \xff")
    files = read_document_files(spark, str(tmp_path))
    got = {r["path"].rsplit("/", 1)[-1]: (r["size_bytes"], r["error"]) for r in extract_text(files).join(files.select("path", "size_bytes"), "path").collect()}
    assert got["a.txt"] == (6, None)
    assert got["b.pdf"][0] == 10 and got["b.pdf"][1]


def test_approximate_search_fills_short_queries_exactly(spark):
    from quarry.operators.search import approximate_nearest

    rnd = np.random.default_rng(3)
    # made-up vectors: a large tight group and a few far-off points in lists of their own
    rows = [(i, [float(x) for x in rnd.normal(0, 0.01, 4)]) for i in range(60)]
    rows += [(100 + i, [float(x) for x in rnd.normal(0, 0.01, 4) + 50 * (i + 1)]) for i in range(3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = approximate_nearest(df, 5, lists=8, probes=1).collect()
    per_query = {}
    for r in got:
        per_query.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(per_query) == {r[0] for r in rows}
    assert all(len(v) == 5 and len(set(v)) == 5 for v in per_query.values())


def test_short_texts_are_compared_by_their_own_components(monkeypatch):
    from quarry.operators import search

    pick, calls, sums = np.random.default_rng(3), [], search._by_sums
    monkeypatch.setattr(search, "_by_sums", lambda *given: calls.append(1) or sums(*given))
    items = pick.poisson(0.3, (1_000, 384)).astype(np.float32)
    items[7], items[50:60] = 0, items[5]
    queries = np.zeros((60, 384), np.float32)
    for row in queries[1:]:
        np.add.at(row, np.minimum(pick.exponential(60, 9).astype(int), 383), 1)
    scaled = [rows / np.maximum(np.linalg.norm(rows, axis=1), 1e-9)[:, None] for rows in (queries, items)]
    query, item, distance = search._best_places(*scaled, 5, None)
    exact = ((scaled[0].astype(float)[:, None, :] - scaled[1]) ** 2).sum(axis=2)
    expected = np.argsort(exact, axis=1, kind="stable")[:, :5]
    assert calls and np.allclose(distance.reshape(60, 5), np.take_along_axis(exact, expected, 1), atol=1e-12)
    assert query.tolist() == np.repeat(np.arange(60), 5).tolist()
    assert np.allclose(distance, exact[query, item], atol=1e-12)


def test_blocks_are_compared_in_parts_of_bounded_size(monkeypatch):
    from quarry.operators import search

    pick, parts, sums = np.random.default_rng(5), [], search._by_sums
    monkeypatch.setattr(search, "_by_sums", lambda queries, *rest: parts.append(len(queries)) or sums(queries, *rest))
    items = pick.poisson(0.3, (5_000, 24)).astype(np.float32)
    items[4_000:4_100], items[17] = items[3], np.nan
    queries = np.zeros((600, 24), np.float32)
    np.add.at(queries, (np.arange(600), pick.integers(0, 24, 600)), 1)
    exact = ((queries.astype(float)[:, None, :] - items) ** 2).sum(axis=2)
    exact[17, 40] = exact[18, 4_999] = np.nan
    ids = np.full(600, -1), np.arange(5_000)
    ids[0][17], ids[0][18] = 40, 4_999
    expected = np.argsort(exact, axis=1, kind="stable")
    for k in (5, 100):
        query, item, distance = search._best_places(queries, items, k, ids)
        assert query.tolist() == np.repeat(np.arange(600), k).tolist()
        assert item.tolist() == expected[:, :k].ravel().tolist()
        assert np.allclose(distance, exact[query, item])
    assert max(parts) <= search.PRODUCT_ROWS


def test_reader_reads_each_chunk_once(spark, capsys):
    hits = spark.createDataFrame([(1, 1, "A cat sat. A dog ran.")], "query_id long, rank int, chunk string")
    answers = ops.extract_answers(hits, spark.createDataFrame([(1, "Which dog?")], "query_id long, question string"))
    answers.explain()
    assert capsys.readouterr().out.count("array_max(") == 1
    assert answers.collect()[0][2:] == ("A dog ran.", 0.5)


def test_questions_of_the_same_words_are_searched_once(spark, monkeypatch):
    # Made-up chunks and questions.
    index = ops.index_rows(spark.createDataFrame([("a", "red fox"), ("b", "blue whale"), ("c", "red whale")], "path string, text string"))
    texts = ["red fox", "Fox, red!", " red  fox ", "whale", "", None]
    questions = spark.createDataFrame(list(enumerate(texts)), "query_id long, question string")
    searched = []
    monkeypatch.setattr(ops, "nearest", lambda queries, *rest, **named: searched.append(queries.count()) or nearest(queries, *rest, **named))
    hits = {}
    for r in ops.retrieve(index, questions, 2).collect():
        hits.setdefault(r.query_id, {})[r["rank"]] = r.path
    assert searched == [3]
    assert hits == {0: {1: "a", 2: "c"}, 1: {1: "a", 2: "c"}, 2: {1: "a", 2: "c"}, 3: {1: "b", 2: "c"}, 4: {1: "a", 2: "b"}}
