"""The trie of conversations against one built turn by turn in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import conversation_trie
from salesmart.llm.conversation_trie import SlotTable, prefix_trie
from salesmart.llm.words import whole_groups

SCHEMA = "conv_id long, turn long, role string, text string, depth string, size int"


def _expected(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for node, ids in members.items():
        subtree = [x for x in members if x[: len(node)] == node]
        leaves = sum(not any(len(y) > len(x) and y[: len(x)] == x for y in subtree) for x in subtree)
        children = sum(len(x) == len(node) + 1 for x in subtree)
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in subtree if x)
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), children, leaves, saved, sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("turns", [conversation_trie.SHARD_TURNS, 20, 0])
def test_random_conversations(spark, monkeypatch, turns):
    """Also with shards so small that most of the trie, or all of its upper part, lies above them."""
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", turns)
    monkeypatch.setattr(conversation_trie, "SHARD_DEPTH", 5)
    chance = random.Random(8)
    said = [("user", "a"), ("user", "bé"), ("assistant", "a"), ("", ""), ("userb", "é")]  # made up for the test
    conversations = {i * 7: chance.choices(said, [5, 2, 1, 1, 1], k=chance.randint(0, 7)) for i in range(60)}
    conversations |= {1000 + i: [said[0]] * 9 for i in range(15)} | {5000: [said[1]] * 300}
    rows = [(i, None if n == 0 else n * 3, role or None, text or None, "x", n) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    chance.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in [*conversations, 0, None]], "conv_id long")
    found = prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "a", "x", 1)], SCHEMA), ids)
    assert sorted(map(tuple, found.collect()), key=str) == _expected(conversations)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty, empty).count() == 0
    silent = prefix_trie(empty, spark.createDataFrame([(12,), (5,)], "conv_id long")).collect()
    assert [tuple(r) for r in silent] == [(5, 0, None, 2, 0, 1, 0, sha256(b"5,12").hexdigest())]


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(4).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    table = SlotTable(keys[:4000])
    assert sorted(table.slots) == list(range(4000))
    assert (table.find(keys) == np.r_[table.slots, np.full(1000, -1)]).all()


def test_groups_stay_whole():
    keys = np.sort(np.random.default_rng(2).integers(0, 40, 500))
    batches = pa.table({"key": keys}).to_batches(max_chunksize=7)
    tables = [t["key"].to_numpy() for t in whole_groups(iter([batches[0].slice(0, 0), *batches]), "key", 30)]
    assert np.concatenate(tables).tolist() == keys.tolist()
    assert sum(len(set(t)) for t in tables) == len(set(keys)) and len(tables) > 5
