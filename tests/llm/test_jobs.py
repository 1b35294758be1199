"""The jobs over a data folder: their digests against plain versions, on rows made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quarry.llm import jobs

# Made-up personal data: addresses, numbers and near misses.
PERSONAL = ["ann.b@mail.example.org", "a@b.c@d.e", "10.0.0.255", "256.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111-1111 1111", "4111111111111112", "+1 (23) 456-789", "+44 20 7946 0958", "+123", "x", "word"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pick = random.Random(21)
    rows = [(i, " ".join(pick.choice(PERSONAL) for _ in range(pick.randint(0, 9))), "en", "s") for i in range(60)] + [(60, None, None, None), (61, "", "en", "s"), (62, "7" * 200_000, "en", "s")]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    return path, {i: text or "" for i, text, *_ in rows}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    if len(text) > 100_000:  # the plain patterns take quadratic time on it, and it is one long number
        return {kind: [] for kind in checks}
    return {kind: [m.span() for m in re.finditer(pattern, text) if good(m)] for kind, (pattern, good) in checks.items()}


def test_personal_data_counts_and_places(spark, folder):
    path, texts = folder
    found = {r.doc_id: r for r in jobs.personal_data(spark, path).collect()}
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        spans = plain_spans(text)
        listed = ",".join(f"{kind}:{a}:{b}" for kind in spans for a, b in spans[kind])
        row = found[doc]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(map(len, spans.values())), text
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert {*listed.split(",")} - {""} <= {*row.spans.split(",")}


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_repeated_passages_digests(spark, folder):
    path, texts = folder
    seen, expected = set(), {}
    for doc, text in sorted(texts.items()):
        data, gone = text.encode(), np.zeros(len(text.encode()), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[doc] = (len(data), int(gone.sum()), spans, sha(np.frombuffer(data, np.uint8)[~gone].tobytes()))
    assert {r.doc_id: tuple(r)[1:] for r in jobs.repeated_passages(spark, path).collect()} == expected


def test_shared_lines_digests(spark, folder):
    path, texts = folder
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    held = Counter(k for t in texts.values() for k in {key(x) for x in t.split("\n")} if k)
    expected = {}
    for doc, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if held[key(x)] < 10]
        expected[doc] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert {r.doc_id: tuple(r)[1:] for r in jobs.shared_lines(spark, path).collect()} == expected


def test_near_duplicate_and_language_columns(spark, folder):
    path, texts = folder
    groups = {r.doc_id: r for r in jobs.near_duplicate_groups(spark, path).collect()}
    assert groups.keys() == texts.keys() and all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) and r.component_id <= doc for doc, r in groups.items())
    assert groups[60].fingerprint == groups[61].fingerprint == "0" * 16
    found = {r.doc_id: r for r in jobs.languages(spark, path).collect()}
    assert all(r.held_out == (zlib.crc32(str(doc).encode()) % 5 == 0) and 0 <= r.score <= 1 for doc, r in found.items())
    assert all(found[doc].lang_pred == ("en" if any(c.isalpha() for c in text) else "und") for doc, text in texts.items())
