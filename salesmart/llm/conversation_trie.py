"""Prefix trie of conversations: which openings are shared, by how many, and what that saves.

A node stands for one sequence of first turns and is known by a digest of it.
Nodes are counted with plain grouping. Totals over subtrees follow parents
upwards: nodes are dealt out so that a subtree of bounded size lies in one
shard. There, a minimal perfect hash gives every digest a slot in flat arrays,
and children are added to their parents' slots from the deepest level up.
The few nodes above the shards go through the same arrays afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.words import mix, whole_groups

#: Most turns below the first node of a shard, unless that is less than this share of all turns.
SHARD_TURNS = 1_000_000
SHARD_SHARE = 20_000
#: Shards start at this depth at the latest. With the share, this bounds the number of nodes above them.
SHARD_DEPTH = 32
_EMPTY = hashlib.sha256(b"").hexdigest()
_NODE = "a long, b long, parent_a long, parent_b long, depth long, conv_id long, n_convs long, size long"
_TOTALS = "parent_conv_id long, n_children long, n_leaves long, saved_tokens long"


class SlotTable:
    """Minimal perfect hash of distinct 128-bit keys: n keys take the slots 0 to n - 1.

    Keys that meet no other key on their place of a level keep a slot there, the
    rest go on to the next level. The key in each slot is kept, so that a key
    outside the table is never taken for one in it.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.slots = np.empty(len(keys), dtype=np.int64)
        todo, taken = np.arange(len(keys)), 0
        while len(todo):
            place = self._places(keys[todo], len(self.levels), 2 * len(todo))
            marks = np.bincount(place, minlength=2 * len(todo)) == 1
            ranks = np.cumsum(marks) - 1 + taken
            alone = marks[place]
            self.slots[todo[alone]] = ranks[place[alone]]
            self.levels.append((marks, ranks))
            todo, taken = todo[~alone], taken + int(alone.sum())
        self.keys = np.empty_like(keys)
        self.keys[self.slots] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] ^ mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 for keys that the table lacks."""
        found, todo = np.full(len(keys), -1), np.arange(len(keys))
        for level, (marks, ranks) in enumerate(self.levels):
            place = self._places(keys[todo], level, len(marks))
            hit = marks[place]
            slots = ranks[place[hit]]
            same = (self.keys[slots] == keys[todo[hit]]).all(axis=1)
            found[todo[hit][same]] = slots[same]
            todo = todo[~hit]
        return found


def _subtree_totals(batches: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Children, leaves and saved tokens of every node, from tables that hold whole subtrees.

    ``below_*`` are what subtrees outside the table add to a node.
    """
    for table in batches:
        columns = {name: table[name].to_numpy() for name in table.column_names}
        nodes = SlotTable(np.stack([columns["a"], columns["b"]], axis=1).view(np.uint64))
        at = nodes.slots
        flat = {name: np.empty(len(at), dtype=np.int64) for name in columns}
        for name, values in columns.items():
            flat[name][at] = values
        parent = nodes.find(np.stack([flat["parent_a"], flat["parent_b"]], axis=1).view(np.uint64))
        parent[flat["depth"] == 0] = -1
        inside = parent >= 0
        children = flat["below_children"] + np.bincount(parent[inside], minlength=len(at))
        leaves = flat["below_leaves"] + (children == 0)
        saved = flat["below_saved"] + (flat["n_convs"] - 1) * flat["size"]
        order = np.flatnonzero(inside)
        order = order[np.argsort(-flat["depth"][order], kind="stable")]
        for level in np.split(order, np.flatnonzero(np.diff(flat["depth"][order])) + 1):
            np.add.at(leaves, parent[level], leaves[level])
            np.add.at(saved, parent[level], saved[level])
        own = [pa.array(flat[field.split()[0]]) for field in _NODE.split(", ")]
        above = pa.array(flat["conv_id"][parent], mask=~inside)
        yield pa.RecordBatch.from_arrays([*own, above, *map(pa.array, (children, leaves, saved))], names=[f.split()[0] for f in f"{_NODE}, {_TOTALS}".split(", ")])


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node; the rows come sorted by node and id."""
    node, digest = None, None
    for batch in batches:
        a, b, ids = (batch[x].to_numpy() for x in ("a", "b", "conv_id"))
        cuts = np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1
        done = []
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)], strict=True):
            text = ",".join(map(str, ids[start:end].tolist())).encode()
            if node == (a[start], b[start]):
                digest.update(b"," + text)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a[start], b[start]), hashlib.sha256(text)
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, texts = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(texts, pa.string())], names=["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations, the empty one included.

    ``turns`` holds conv_id, turn, role and text; ``conversations`` holds the
    conv_id of every conversation, also of those without turns. Columns:

    * conv_id: smallest id of a conversation that starts with the sequence;
    * depth: number of turns; parent_conv_id: conv_id of the node one turn shorter, null at the root;
    * n_convs, n_children: conversations that start so, and nodes one turn longer;
    * n_leaves: nodes without children in the subtree, the node itself included;
    * saved_tokens: code points not stored again if every node of the subtree is stored once;
    * ends_sha256: digest of the ids, rising and comma-joined, of conversations that end here.

    Turns are taken by rising ``turn``, null first, and equal ones in a fixed order. A null role or
    text is empty. Rows without conv_id are left out, and repeated ids count once. Without
    conversations there is no row. The turns of one conversation are read in order by one task, hashes only.
    """
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("first"), F.xxhash64(F.lit("second"), role, text).alias("second"), F.length(text).cast("long").alias("size")
    )
    whole = Window.partitionBy("conv_id")
    in_order = whole.orderBy(F.col("turn").asc_nulls_first(), "first", "second")
    numbered = hashed.withColumn("depth", F.row_number().over(in_order).cast("long")).withColumn("turns", F.count(F.lit(1)).over(whole))
    # The digest of a sequence joins those of its turns, each taken together with its place.
    own = numbered.withColumn("own_a", F.xxhash64("depth", "first")).withColumn("own_b", F.xxhash64("depth", "second"))
    by_depth = whole.orderBy("depth")
    digests = own.select("*", *(F.bit_xor(f"own_{x}").over(by_depth).alias(x) for x in "ab"))
    parents = (F.expr(f"{x} ^ own_{x}").alias(f"parent_{x}") for x in "ab")
    paths = digests.select("conv_id", "depth", "size", "a", "b", *parents, (F.col("turns") - F.col("depth") + 1).alias("left")).checkpoint()

    # Shards start where few enough turns follow.
    bound = max(SHARD_TURNS, paths.count() // SHARD_SHARE)
    high = paths.where(F.col("depth") < SHARD_DEPTH).groupBy("a", "b").agg(F.sum("left").alias("below")).where(F.col("below") > bound)
    marked = paths.join(F.broadcast(high.select("a", "b", F.lit(True).alias("high"))), ["a", "b"], "left")
    head = F.min(F.when(F.col("high").isNull(), F.struct("depth", "a", "b"))).over(whole)
    placed = marked.withColumn("shard", F.when(F.col("high").isNull(), F.xxhash64(head)))
    facts = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("size").alias("size"), F.first("shard").alias("shard")]
    nodes = placed.groupBy("a", "b", "parent_a", "parent_b", "depth").agg(*facts).checkpoint()

    fields = [field.split()[0] for field in _NODE.split(", ")]
    nothing = [F.lit(0).cast("long").alias(f"below_{x}") for x in ("children", "leaves", "saved")]
    low = nodes.where("shard is not null").select(*fields, *nothing, "shard").repartition("shard").sortWithinPartitions("shard")
    sharded = low.mapInArrow(lambda batches: _subtree_totals(whole_groups(batches, "shard", SHARD_TURNS)), f"{_NODE}, {_TOTALS}").checkpoint()

    # The root and the nodes above the shards, at most SHARD_DEPTH x SHARD_SHARE, get the totals of the shards.
    ids = conversations.select("conv_id").where("conv_id is not null").distinct()
    zero = F.lit(0).cast("long")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select(*(F.col(x) if x in ("conv_id", "n_convs") else zero.alias(x) for x in fields))
    top = nodes.where("shard is null").select(*fields).union(root)
    heads = sharded.where("parent_conv_id is null").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count(F.lit(1)).alias("below_children"), F.sum("n_leaves").alias("below_leaves"), F.sum("saved_tokens").alias("below_saved")
    )
    fed = top.join(heads, ["a", "b"], "left").fillna(0, ["below_children", "below_leaves", "below_saved"]).select(*fields, "below_children", "below_leaves", "below_saved")
    upper = fed.repartition(1).mapInArrow(lambda batches: _subtree_totals(iter([pa.Table.from_batches(rows)] if (rows := list(batches)) else [])), f"{_NODE}, {_TOTALS}").checkpoint()
    above = F.broadcast(upper.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("above")))
    lower = sharded.join(above, ["parent_a", "parent_b"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).drop("above")

    last = paths.where("left = 1").select("a", "b", "conv_id")
    silent = ids.join(last, "conv_id", "left_anti").select(zero.alias("a"), zero.alias("b"), "conv_id")
    ends = last.union(silent).repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_id_digests, "a long, b long, ends_sha256 string")
    joined = upper.unionByName(lower).join(ends, ["a", "b"], "left")
    return joined.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256")
    )
