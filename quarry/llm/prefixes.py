"""The prefix trie of all conversations: which of them begin alike, and what that saves.

A node stands for a sequence of first turns; its members are the conversations that
begin so. Turns travel as short keys, never as texts. Conversations are sorted by
their turns and dealt into range shards. In each shard the turns get small numbers
from a dictionary, and the distinct conversations enter a ternary search tree: the
middle one first, then the middles of both halves, which keeps it balanced. Every
node is made after its parent, so one pass from the last node to the first adds up
members, leaves and savings without recursion.

Only nodes on the way to a shard's first or last conversation can reach into other
shards. Their parts, a few for each shard, are added up at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
NODE = "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"
PART = NODE + ", last_bytes long, shared boolean, ends array<long>"
ROOT = b""


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 200_000) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name
    further ids in ``conv_id``, whose conversations have no turns. Turns go by
    ``turn``, nulls first, ties in a fixed order. A null role or text counts as
    empty. Repeated rows are repeated turns. Rows without ``conv_id`` take no part.
    Other columns are ignored. Without conversations there is no node.

    Nodes: ``node`` (a key), ``parent`` (the parent's), ``conv_id``, the smallest member; ``depth``,
    0 for the root; ``parent_conv_id``, the smallest member of the parent;
    ``n_convs``, members; ``n_children``; ``n_leaves``, nodes without children among the
    node and all below it; ``saved_bytes``, the bytes of text that need not be stored or
    computed again there, if each node's last turn is kept once.

    Ends: ``node`` and ``conv_ids``, ascending ids of conversations that end there. A
    node may have several rows, whose ids do not interleave.

    ``shard_turns`` bounds what a task holds at once; a longer conversation is held whole, at
    some 20 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.struct("turn", F.xxhash64(role, text).alias("high"), F.xxhash64(F.lit(1), role, text).alias("low"), F.octet_length(text).alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), key.alias("key"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    whole = whole.select("conv_id", F.transform("keys", lambda k: F.struct(k["high"], k["low"], k["size"])).alias("keys"))
    parts = whole.sort("keys", "conv_id").mapInArrow(_trees(shard_turns), PART).checkpoint()
    merged = parts.where("shared").drop("parent_conv_id", "ends").groupBy("shared").applyInArrow(_merge, NODE).checkpoint()
    above = F.broadcast(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))  # two paths for each shard
    inner = parts.where("not shared").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    ends = parts.where(F.size("ends") > 0).select("node", F.col("ends").alias("conv_ids"))
    return inner.select(merged.columns).union(merged), ends


class _Tree:
    """A ternary search tree. Each node stands for one turn after those above it:
    ``less`` and ``more`` lead to its siblings, ``first`` to the turns that follow it."""

    def __init__(self):
        self.turn, self.less, self.more, self.first, self.above = [-1], [-1], [-1], [-1], [-1]

    def _new(self, turn: int, above: int) -> int:
        for column, value in ((self.turn, turn), (self.less, -1), (self.more, -1), (self.first, -1), (self.above, above)):
            column.append(value)
        return len(self.turn) - 1

    def add(self, turns: list[int]) -> int:
        """The node of a sequence of turns, made where it is missing."""
        node = 0
        for turn in turns:
            at = self.first[node]
            if at < 0:
                at = self.first[node] = self._new(turn, node)
            while self.turn[at] != turn:
                side = self.less if turn < self.turn[at] else self.more
                if side[at] < 0:
                    side[at] = self._new(turn, node)
                at = side[at]
            node = at
        return node


def _middles(count: int) -> Iterator[int]:
    """All numbers below ``count``: the middle one, then those of both halves, and so on."""
    waiting = [(0, count)]
    for start, stop in waiting:
        if start < stop:
            middle = (start + stop) // 2
            yield middle
            waiting += [(start, middle), (middle + 1, stop)]


def _trees(shard_turns: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            # A batch of long conversations may itself be many shards.
            weights = np.cumsum(batch["keys"].value_lengths().to_numpy() + 1)
            start = 0
            while start < batch.num_rows:
                spent = weights[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(weights, spent + shard_turns - size, "right")))
                held.append(batch.slice(start, stop - start))
                size += int(weights[stop - 1] - spent)
                start = stop
                if size >= shard_turns or start < batch.num_rows:
                    yield _shard(pa.Table.from_batches(held))
                    held, size = [], 0
        if held:
            yield _shard(pa.Table.from_batches(held))

    return run


def _shard(table: pa.Table) -> pa.RecordBatch:
    """The nodes of a run of sorted conversations; ``shared`` ones are parts."""
    keys, ids = table["keys"].combine_chunks(), table["conv_id"].to_numpy()
    high, low, size = (x.to_numpy(zero_copy_only=False) for x in keys.flatten().flatten())
    order = np.lexsort([low, high])
    new = np.append(True, (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0))[: len(order)]
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(new) - 1
    entry = order[new]  # the dictionary: a place of each distinct turn
    stops = np.cumsum(keys.value_lengths().to_numpy())
    turns = [numbers[a:b].tolist() for a, b in zip([0, *stops[:-1].tolist()], stops.tolist())]
    firsts = [i for i in range(len(ids)) if not i or turns[i] != turns[i - 1]]
    tree, ends = _Tree(), {}
    for i in _middles(len(firsts)):
        start, stop = firsts[i], firsts[i + 1] if i + 1 < len(firsts) else len(ids)
        ends[tree.add(turns[start])] = ids[start:stop]
    count = len(tree.turn)
    shared = [False] * count
    for edge in (turns[0], turns[-1]):
        node = tree.add(edge)
        while node >= 0:
            shared[node], node = True, tree.above[node]
    last_bytes = [0, *size[entry[tree.turn[1:]]].tolist()] if count > 1 else [0]
    name = [ROOT] * count
    pairs = np.stack([high, low], axis=1)[entry] if len(entry) else None
    for node in range(1, count):
        name[node] = xxhash.xxh3_128_digest(name[tree.above[node]] + pairs[tree.turn[node]].tobytes())
    members = [len(ends.get(node, ())) for node in range(count)]
    least = [int(ends[node][0]) if node in ends else None for node in range(count)]
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for node in range(count - 1, -1, -1):
        above = tree.above[node]
        if not shared[node]:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * last_bytes[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
        if above >= 0:
            members[above] += members[node]
            least[above] = least[node] if least[above] is None else min(least[above], least[node])
    depth = [0] * count
    for node in range(1, count):
        depth[node] = depth[tree.above[node]] + 1
    above = tree.above
    columns = {
        "node": pa.array(name, pa.binary()),
        "parent": pa.array([name[a] if a >= 0 else None for a in above], pa.binary()),
        "conv_id": pa.array(least, pa.int64()),
        "depth": pa.array(depth, pa.int64()),
        "parent_conv_id": pa.array([None if a < 0 or shared[a] else least[a] for a in above], pa.int64()),
    }
    columns |= {k: pa.array(v, pa.int64()) for k, v in zip((*COUNTS, "last_bytes"), (members, children, leaves, saved, last_bytes))}
    columns |= {"shared": pa.array(shared), "ends": pa.array([ends.get(node, ()) for node in range(count)], pa.list_(pa.int64()))}
    return pa.RecordBatch.from_pydict(columns)


def _merge(table: pa.Table) -> pa.Table:
    """Whole nodes from the parts that shards hold of them."""
    nodes: dict[bytes, dict] = {}
    for part in table.to_pylist():
        node = nodes.setdefault(part["node"], part)
        if node is not part:
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            # Members counted below in this shard are in its own count already.
            for count in COUNTS:
                node[count] += part[count]
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_bytes"] += (node["n_convs"] - 1) * node["last_bytes"]
        if above := nodes.get(node["parent"]):
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_bytes"] += node["saved_bytes"]
    for node in nodes.values():
        node["parent_conv_id"] = nodes[node["parent"]]["conv_id"] if node["depth"] else None
    kinds = [("node", pa.binary()), ("parent", pa.binary()), *[(k, pa.int64()) for k in ("conv_id", "depth", "parent_conv_id", *COUNTS)]]
    return pa.Table.from_pylist(list(nodes.values()), pa.schema(kinds))
