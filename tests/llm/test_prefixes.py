"""The trie of conversations against a plain count of all prefixes, on turns made up for the tests."""

import hashlib
import random

import pytest

from quarry.llm.jobs import trie_digests
from quarry.llm.prefixes import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def plain(conversations):
    """Every prefix as a tuple of turns, with the columns that the job returns."""
    members, ends = {}, {}
    for conv, turns in conversations.items():
        ends.setdefault(turns, []).append(conv)
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves[node], saved[node], digest))
    return rows


@pytest.fixture(scope="module")
def conversations():
    pick = random.Random(31)
    say = lambda: (pick.choice(["user", "assistant", ""]), pick.choice(["", "a", "é", "long " * 9]))
    made = {i: tuple(say() for _ in range(pick.randint(0, 5))) for i in range(300)}
    made |= {i: (("user", "hello"), ("assistant", "hello")) for i in range(1000, 1200)}  # many equal ones
    return made | {2000: tuple(("user", "again") for _ in range(3000))}


@pytest.mark.parametrize("shard_turns", [7, 100, 200_000])
def test_nodes_match_a_count_of_all_prefixes(spark, conversations, shard_turns, monkeypatch):
    monkeypatch.setattr("quarry.llm.jobs.conversation_trie", lambda t, c: conversation_trie(t, c, shard_turns))
    rows = [(c, n, role or None, text or None, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows + [(None, 0, "user", "no id", "x")], TURNS)
    found = trie_digests(frame, spark.createDataFrame([(c,) for c in conversations], "conv_id long")).collect()
    assert len(found) == len(plain(conversations)) and {tuple(r) for r in found} == plain(conversations)


def test_empty_tables_have_no_nodes(spark):
    assert trie_digests(spark.createDataFrame([], TURNS)).count() == 0
    only_root = trie_digests(spark.createDataFrame([], TURNS), spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only_root] == [(5, 0, None, 1, 0, 1, 0)]
