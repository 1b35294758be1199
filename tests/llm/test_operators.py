"""The training-data operators against plain versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm.bpe import PairEncoder, encode_documents, read_ranks
from quarry.llm.chat import read_back, training_examples
from quarry.llm.language import _costs, fit_languages, language_of
from quarry.llm.lines import drop_shared_lines
from quarry.llm.mixing import sample_by_targets
from quarry.llm.personal import KINDS, candidates, checked_spans, personal_spans, weighted_examples
from quarry.llm.quality import judge, text_statistics
from quarry.llm.repeats import _hashes, _parts, _whole, remove_repeats
from quarry.llm.simhash import drop_near_duplicates, near_duplicates
from quarry.llm.topk import top_matches

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Columns whose names clash with those that the operators add.
DOCS = "doc_id long, text string, lang string, source string, doc string, key string, kept string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", "d", "k", "x") for i, t, lang in rows], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    word = "lorem ipsum dolor sit amet "
    rows = [(1, None, None), (2, "", "en"), (3, " \n\t", "en"), (4, word * 3000, "la"), (5, word, "la"), (5, word, "la"), (5, "other text", None), (None, "no id", "en"), (None, None, None)]
    return documents(spark, rows)


@pytest.mark.parametrize("window", [5, 12, 100])
def test_repeated_passages_match_a_scan_of_all_windows(spark, window):
    pick = random.Random(window)
    base = ["".join(pick.choice("ab é") for _ in range(pick.randint(0, 400))) for _ in range(8)]
    rows = [(i, "".join(pick.choice(base)[pick.randint(0, 90) :] for _ in range(pick.randint(0, 3)))) for i in range(50)] + [(50, "a" * 500), (51, None)]
    seen, expected = set(), {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1):
            gone[i : i + window] |= data[i : i + window] in seen
            seen.add(data[i : i + window])
        expected[doc] = (int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window=window).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in found} == expected


def test_one_changed_byte_keeps_a_passage_from_repeating(spark):
    pick = random.Random(13)
    letters = "abcdefghijklmnopqrstuvwxyz      "
    passage = "".join(pick.choice(letters) for _ in range(199))
    rows = [(0, passage)] + [(i + 1, passage[:i] + "#" + passage[i + 1 :]) for i in range(199)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window=100).collect()
    seen, expected = set(), {}
    for doc, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 99):
            gone[i : i + 100] |= text[i : i + 100] in seen
            seen.add(text[i : i + 100])
        expected[doc] = int(gone.sum())
    assert {r.doc_id: r.n_removed for r in found} == expected


def test_bundles_that_differ_in_one_byte_have_different_hashes():
    window, text = 100, np.frombuffer(random.Random(14).randbytes(168), np.uint8)
    step = window - _parts(window)[1]
    whole = lambda data: int(_whole(_hashes(data, window)[1], np.array([0]), np.array([68]), step)[0])
    changed = [np.where(np.arange(168) == i, text ^ 1, text).astype(np.uint8) for i in range(168)]
    assert len({whole(data) for data in [text, *changed]}) == 169


def test_near_duplicates_match_a_comparison_of_all_pairs(spark):
    pick = random.Random(3)
    words = ["w%d" % i for i in range(50)]
    rows = []
    for _ in range(12):
        text = [pick.choice(words) for _ in range(pick.randint(0, 150))]
        for _ in range(6):
            rows.append((len(rows), " ".join(text)))
            text = [pick.choice(words) if pick.random() < 0.01 else w for w in text]

    def mark(text):
        own = text.split()
        hashes = [xxhash.xxh64_intdigest(" ".join(own[i : i + 3]), 42) for i in range(max(1, len(own) - 2))] if own else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks, group = [mark(t) for _, t in rows], list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (marks[i] ^ marks[j]).bit_count() <= 2) for i in range(len(rows))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (marks[i], group[i]) for i, _ in rows}


def test_shared_lines_go_from_every_document(spark):
    pick = random.Random(4)
    rows = [(i, "\n".join(pick.choice(["A b", " a B\t", "", "c%d" % pick.randint(0, 9), "once %d" % i]) for _ in range(5))) for i in range(40)]
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    counts = Counter(k for _, t in rows for k in {key(x) for x in t.split("\n")} if k)
    expected = {i: "\n".join(x for x in t.split("\n") if counts[key(x)] < 10) for i, t in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_shared_lines(docs).select("doc.*").collect()} == expected
    first = drop_shared_lines(docs, keep_first=True).select("doc.*").collect()
    assert Counter(key(x) for r in first for x in r.text.split("\n"))["a b"] == 1


def test_one_of_many_equal_documents_passes_the_dedup_stages(spark):
    pick = random.Random(10)
    text = lambda: "\n".join(" ".join("w%d" % pick.randint(0, 999) for _ in range(12)) for _ in range(8))
    copied = text()
    docs = documents(spark, [(i, copied if i < 12 else text(), "en") for i in range(40)])
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    assert {r.doc_id: r.text for r in docs.collect()}.get(0) == copied and docs.count() == 29


def test_tokens_equal_the_tokenizer_library(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library, pick = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), random.Random(5)
    signs = [*" \n\t'strevlmdé1٣!-\0a日😀", "　", "\x1c", "\x85"]
    texts = ["".join(pick.choice(signs) for _ in range(pick.randint(0, 40))) for _ in range(3000)] + ["a" * 5000, "ab'" * 300]
    ids, _, counts = PairEncoder(ranks).encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode_ordinary(t) for t in texts]
    rows = encode_documents(spark.createDataFrame([*enumerate(texts[:50]), (50, None)], "doc_id long, text string"), ranks, decode=True).collect()
    assert all(bytes(r.decoded) == (texts[:50] + [""])[r.doc_id].encode() and (not r.ids or r.ends[-1] == len(r.decoded)) for r in rows)


def test_chat_examples_hold_each_reply_once_and_read_back(spark):
    # Made-up turns, some of which imitate the marks of the template.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>"), (1, 1, "assistant", "\\s<\\p|"), (1, 2, "a\nb", None), (1, 3, "assistant", "|x<"), (1, 4, "user", "bye"), (2, 0, None, ""), (None, 0, "assistant", "alone")]
    examples = training_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: r["count"] for r in examples.groupBy("conv_id").count().collect()} == {1: 3, 2: 1, None: 1}
    found = {r.conv_id: ([tuple(t) for t in r.turns], "".join(r.replies)) for r in read_back(examples).collect()}
    assert found[1] == ([(role, text or "") for c, _, role, text in turns if c == 1], "\\s<\\p||x<")
    assert found[2] == ([("", "")], "") and found[None] == ([("assistant", "alone")], "alone")


def test_vector_search_is_exact_with_ties_and_odd_rows(spark):
    pick = np.random.default_rng(6)
    vectors = np.round(pick.normal(size=(900, 6)), 1)
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [float("nan")] * 6), (2002, []), (None, [1.0] * 6), (3, vectors[3].tolist())]
    whole = np.floor(1024 * vectors).astype(np.int64)
    expected = set()
    for q in range(0, 900, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:7]
        expected |= {(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_matches(frame, F.col("vec_id") % 50 == 0, k=7, shard_rows=300, block_rows=5).collect()
    assert {tuple(r) for r in found if r.query_id < 2000} == expected


def test_text_statistics_and_outliers(spark):
    pick = random.Random(7)
    words = ["alpha", "beta", "gamma", "delta", "eps", "zeta", "eta", "theta"]
    rows = [(i, " ".join(pick.choice(words) + str(pick.randint(0, 99)) for _ in range(120)), "en") for i in range(200)]
    rows += [(1000, " ".join(pick.choice(words) + "%%%" + str(i) for i in range(120)), "en"), (1001, "too short", None), (1002, "a b c d\n" * 40, "en"), (1003, None, None)]
    found = {r.doc_id: r for r in judge(text_statistics(documents(spark, rows))).select("doc.doc_id", "stats.*", "base_failed", "kept").collect()}
    assert all(found[i].kept for i in range(200)) and not any(found[i].kept for i in range(1000, 1004))
    assert not found[1000].base_failed and found[1000].n_symbols == 360
    assert (found[1002].n_words, found[1002].n_dup_lines, found[1002].n_repeat_words) == (160, 39, 160)


def test_tables_are_outliers_and_a_repeated_sentence_is_not(spark):
    pick = random.Random(11)
    words = lambda n: [pick.choice(["alpha", "beta", "gamma", "delta", "eps", "zeta", "eta", "theta"]) + str(pick.randint(0, 99)) for _ in range(n)]
    sentence = " ".join(words(12))
    rows = [(i, " ".join(words(120)), "en") for i in range(200)]
    rows += [(1000, " | ".join(" ".join(words(3)) for _ in range(40)), "en"), (1001, "\n".join([sentence, " ".join(words(80)), sentence]), "en")]
    found = {r.doc_id: r.kept for r in judge(text_statistics(documents(spark, rows))).select("doc.doc_id", "kept").collect()}
    assert not found[1000] and found[1001] and all(found[i] for i in range(200))


def test_personal_data_matches_the_formats(spark):
    # Made-up addresses and numbers.
    text = "a@b.c_d@e.f @x.y@z.w 1.2.3.4.5 x 256.1.1.1 x 4111 1111-1111 1111 x 4111111111111112 x +1 (23) 456-789"
    kinds = [(KINDS[k], text[a:b]) for k, a, b in checked_spans(text)]
    assert kinds == [("email", "a@b.c"), ("email", "_d@e.f"), ("email", "x.y@z.w"), ("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (23) 456-789")]
    found = {r.doc_id: r for r in personal_spans(documents(spark, [(1, text, "en"), (2, None, None), (None, "x", None)])).collect()}
    assert len(found[1].checked) == 6 and found[2].spans == [] and {*map(tuple, found[1].checked)} <= {*map(tuple, found[1].spans)}


@pytest.mark.parametrize("address", ["kim[at]example.org", "kim at example.org", "kim at example[dot]org", "kim (at) example dot org", "kim @ example.org"])
def test_spelled_out_addresses_are_proposed_whatever_else_a_text_holds(address):
    # Made-up addresses.
    assert candidates(address) == [(0, 0, len(address))]


def test_looser_forms_of_personal_data_are_added(spark):
    # Made-up names, addresses and numbers.
    pick = random.Random(12)
    word = lambda: "".join(pick.choice("abcdeilmnorstu") for _ in range(pick.randint(2, 9)))
    words = lambda: " ".join(word() for _ in range(6))
    phone = lambda: "(%d) 555-%04d" % (pick.randint(200, 999), pick.randint(0, 9999))
    rows = [(i, f"{words()} {word()}.{word()}{i % 90}@{word()}.example.org {words()} +1 {phone()} {words()}", "en") for i in range(300)]
    loose = [(1000 + i, f"{words()} {word()}.{word()}{i % 90}[at]{word()}.example.org {words()} {phone()} {words()} 2024-01-15 {words()}", "en") for i in range(300)]
    found = {r.doc_id: [(KINDS[s.kind], s.start) for s in r.spans] for r in personal_spans(documents(spark, rows + loose)).collect()}
    for doc, text, _ in loose:
        assert [kind for kind, _ in found[doc]] == ["email", "phone"] and found[doc][1][1] == text.index("("), text


def test_every_example_of_personal_data_counts(spark):
    # Made-up spans, most of which look the same.
    rows = spark.range(50_000).selectExpr("id as key", "1 as kind", "0 as start", "array(double(id % 7)) as features", "if(id % 10 = 0, null, double(id % 2)) as label")
    known = weighted_examples(rows).collect()
    assert sum(r.n for r in known) == 45_000 and len(known) == 28
    assert 20_000 < sum(r.n for r in known if r.held) < 25_000


def test_sampling_meets_its_targets(spark):
    pick = random.Random(8)
    rows = [(i, "t%d" % i, pick.choice(["en", "en", "en", "de"])) for i in range(3000)]
    docs = documents(spark, rows)
    found = sample_by_targets(docs, {"lang": F.col("lang"), "third": F.col("doc_id") % 3}, F.lit(10), share=0.5, temper=0.0)
    by_lang = {r.lang: r.expected for r in found.groupBy("margins.lang").agg(F.sum(F.col("tokens") * F.col("probability")).alias("expected")).collect()}
    assert abs(sum(by_lang.values()) - 15000) < 30 and abs(by_lang["=en"] - by_lang["=de"]) < 500
    assert 1300 < found.where("sampled").count() < 1700


def test_full_cells_leave_their_targets_to_others(spark):
    """Rare German documents of the first source are all drawn; the second source's make up for them."""
    rows = [(i, "t%d" % i, "de" if i % 10 == 0 or i % 4 == 1 else "en") for i in range(2000)]
    docs = documents(spark, rows).withColumn("source", F.when(F.col("doc_id") % 4 == 1, "b").otherwise("a"))
    found = sample_by_targets(docs, {"lang": F.col("lang"), "source": F.col("source")}, F.lit(10), share=0.6, temper=0.9)
    for margin in ("lang", "source"):
        held = found.groupBy(f"margins.{margin}").agg(F.sum(F.col("tokens") * F.col("probability")).alias("tokens"), F.first(f"shares.{margin}").alias("s")).collect()
        total = sum(r.tokens for r in held)
        assert abs(total - 12000) < 30
        assert all(abs(r.tokens / total - r.s.expected) < 1e-6 and abs(r.s.expected - r.s.target) < 0.003 for r in held)


def test_language_of_held_out_text(spark):
    pick = random.Random(9)
    parts = {"en": ["the", "ing", "and", "th", "er"], "de": ["sch", "ung", "ein", "über", "ch"], "fr": ["eau", "oi", "é", "que", "les"]}
    text = lambda lang: " ".join("".join(pick.choice(parts[lang]) for _ in range(3)) for _ in range(60))
    learn = documents(spark, [(i, text(lang), lang) for i in range(20) for lang in parts] + [(99, None, "en"), (98, "1 2", "xx")])
    test = documents(spark, [(i, text(lang), lang) for i in range(20) for lang in parts] + [(99, None, "und"), (98, "12 !", "und")])
    found = test.select("lang", language_of(test, F.col("text"), fit_languages(learn)).alias("found")).collect()
    assert all(r.lang == r.found.lang and 0 <= r.found.score <= 1 for r in found)


def test_copies_take_one_place_in_the_language_sample(spark):
    pick = random.Random(15)
    letters = {"aa": "abcdefgh", "bb": "stuvwxyz"}
    text = lambda lang, n: "".join(pick.choice(letters[lang] + " ") for _ in range(n))
    copied = "a" * 900  # thousands of copies of one text that tells nothing
    rows = [(i, copied, "aa") for i in range(3000)] + [(5000 + i, text(lang, 500), lang) for i in range(70) for lang in letters]
    model = fit_languages(documents(spark, rows), sample_docs=64)
    start = {name: root for name, root in zip(model["names"], model["roots"])}
    assert start["bb"] - start["aa"] > 62 * 500  # an automaton has at least a state for each character


def test_phrase_counts_match_a_plain_parse(spark):
    pick = random.Random(16)
    text = lambda n: "".join(pick.choice("abcde ") for _ in range(n)).replace("  ", " ").replace("  ", " ")
    sample = text(700)
    model = fit_languages(documents(spark, [(1, sample, "xx")]))
    texts = [text(n) for n in (1, 9, 100, 250)]
    expected = []
    for one in texts:
        count = at = 0
        while at < len(one):
            length = 1
            while at + length < len(one) and one[at : at + length + 1] in sample:
                length += 1
            count, at = count + 1, at + length
        expected.append(count)
    costs, _ = _costs(texts, model)
    assert np.allclose(costs[:, 0] / model["bits"][0], expected)


def test_operators_return_every_odd_row(spark, odd):
    empty = odd.limit(0)
    ranks = {bytes([i]): i for i in range(256)}
    runs = {
        "repeats": remove_repeats, "groups": near_duplicates, "lines": drop_shared_lines, "quality": lambda d: judge(text_statistics(d)), "personal": personal_spans,
        "tokens": lambda d: encode_documents(d, ranks), "mix": lambda d: sample_by_targets(d, {"lang": F.col("lang")}, F.length("text")),
        "language": lambda d: d.select(language_of(d, F.col("text"), fit_languages(d))),
    }
    for name, run in runs.items():
        assert (run(odd).count(), run(empty).count()) == (9, 0), name
    assert drop_near_duplicates(odd).count() < 9
