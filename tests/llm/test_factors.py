"""Copied word passages against a scan of all windows, on texts made up for the tests."""

import random

import pytest

from quarry.llm import factors

ROWS = "doc_id long, text string, key string, kept string"


def plain(docs, window):
    """Words and kept words of each document, given as id and text, ids ascending."""
    seen, out = {}, []
    for doc, text in docs:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[i : i + window]), doc) != doc:
                gone |= {*range(i, i + window)}
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


@pytest.mark.parametrize("window, crowded", [(5, 1_000), (6, 2), (13, 1_000), (13, 1)])
def test_copied_passages_match_a_scan_of_all_windows(spark, monkeypatch, window, crowded):
    monkeypatch.setattr(factors, "CROWDED", crowded)
    pick = random.Random(51)
    word = lambda: pick.choice(["a", "b", "é", "w%d" % pick.randint(0, 400)])
    passages = [[word() for _ in range(pick.randint(1, 60))] for _ in range(12)]
    def text():
        words = []
        for _ in range(pick.randint(0, 6)):
            passage = pick.choice(passages)
            words += [word() for _ in range(pick.randint(0, 20))] + passage[pick.randint(0, len(passage)) // 2 :]
        return pick.choice([" ", "\n ", "\t"]).join(words)
    docs = [(i, text()) for i in range(250)] + [(i, " ".join(passages[0])) for i in range(250, 280)] + [(300, "a " * 400), (301, "b a " + "a " * 300), (302, None), (303, "")]
    frame = spark.createDataFrame([(*d, "k", "x") for d in docs], ROWS).repartition(5)
    found = factors.drop_copied_passages(frame, window=window).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found) == plain(docs, window)


def test_rows_that_share_an_id_and_empty_tables(spark):
    passage = " ".join("w%d" % i for i in range(20))
    rows = [(None, passage + " x", "", ""), (5, passage, "", ""), (5, passage, "", ""), (5, "y " + passage, "", ""), (None, passage, "", "")]
    found = factors.drop_copied_passages(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.kept) for r in found) == [(0, 0, passage), (0, 0, passage + " x"), (5, 20, ""), (5, 20, ""), (5, 20, "y")]
    assert factors.drop_copied_passages(spark.createDataFrame([], ROWS)).count() == 0
