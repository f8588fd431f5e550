"""The prefix tree of conversations: which beginnings they share, and what sharing saves.

Each task puts batches of conversations into a z-fast trie: a compacted tree
whose nodes lie in a hash table, so that a conversation finds the node where it
leaves the tree in steps logarithmic in its length. Every batch yields one row for each
beginning it holds, and equal beginnings of all batches then add up over the cluster.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tabula.llm.common import join_groups, settle

BATCH_TURNS = 200_000
ROOT = bytes(16)
ID_BLOCK = 1000


def ordered_turns(table: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of a turn table, with its ``turns`` (role, text) in order.

    A null ``turn`` comes first, equal ones go by role and text; a null role or text is empty. Rows without a ``conv_id`` belong to no conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return table.where("conv_id is not null").groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


class Node:
    """The beginnings of ``path`` that are longer than ``top`` and up to ``depth`` turns, which all conversations below share."""

    __slots__ = ("up", "top", "depth", "path", "sizes", "members", "least")

    def __init__(self, up: Node | None, top: int, depth: int, path: list[bytes], sizes: list[int]):
        self.up, self.top, self.depth, self.path, self.sizes = up, top, depth, path, sizes
        self.members, self.least = 0, None


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that a power of two divides most often."""
    return high & -1 << (low ^ high).bit_length() - 1


class ZFastTrie:
    """Conversations by their beginnings.

    A conversation is a list of hashes, one for each beginning from the empty one on. A node is kept under the hash of
    its beginning of the :func:`fattest` length, which a binary search over lengths is sure to try.
    """

    def __init__(self) -> None:
        self.root = Node(None, -1, 0, [ROOT], [0])
        self.handles: dict[bytes, Node] = {}
        self.edges: dict[bytes, Node] = {}
        self.turns = 0

    def exit_node(self, path: list[bytes]) -> Node:
        """The deepest node with a beginning of ``path`` beyond its parent."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            length = fattest(low, high)
            found = self.handles.get(path[length])
            if found is None:
                high = length - 1
            else:
                node, low = found, found.depth
        if node.depth + 1 < len(path) and node.path[node.depth] == path[node.depth]:
            return self.edges.get(path[node.depth + 1], node)
        return node

    def add(self, path: list[bytes], sizes: list[int], conv_id: int) -> None:
        node, end = self.exit_node(path), len(path) - 1
        low, high = max(node.top, 0), min(node.depth, end)
        while low < high:  # how much of the node is shared
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.path[middle] == path[middle] else (low, middle - 1)
        if low < node.depth:
            node = self.split(node, low)
        if low < end:
            node = self.hang(Node(node, low, end, path, sizes))
        node.members += 1
        node.least = conv_id if node.least is None else min(node.least, conv_id)
        self.turns += end + 1

    def hang(self, node: Node) -> Node:
        self.edges[node.path[node.top + 1]] = node
        self.handles[node.path[fattest(node.top, node.depth)]] = node
        return node

    def split(self, node: Node, depth: int) -> Node:
        """Cut ``node`` at ``depth``; returns the new upper part."""
        del self.handles[node.path[fattest(node.top, node.depth)]]
        upper = self.hang(Node(node.up, node.top, depth, node.path, node.sizes))
        node.up, node.top = upper, depth
        self.hang(node)
        return upper

    def beginnings(self):
        """Every beginning: its hash, its parent's, depth, last turn's size, conversations and the smallest conv_id."""
        nodes = [self.root, *self.edges.values()]
        for node in sorted(nodes, key=lambda n: -n.depth):
            if node.up is not None and node.members:
                node.up.members += node.members
                node.up.least = node.least if node.up.least is None else min(node.up.least, node.least)
        for node in nodes:
            if node.members:
                for depth in range(node.top + 1, node.depth + 1):
                    yield (node.path[depth], node.path[depth - 1] if depth else None, depth, node.sizes[depth], node.members, node.least)


def paths(conversations: DataFrame) -> DataFrame:
    """Per conversation a hash of each beginning (``path``, from the empty one on) and the code points of its last text (``sizes``)."""

    @F.arrow_udf("array<binary>")
    def chained(marks: pa.Array) -> pa.Array:
        done = []
        for turns in marks.to_pylist():
            path = [ROOT]
            for mark in turns:
                path.append(xxh3_128_digest(path[-1] + mark))
            done.append(path)
        return pa.array(done, pa.list_(pa.binary()))

    mark = lambda t: F.unhex(F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])))
    sizes = F.concat(F.array(F.lit(0)), F.transform("turns", lambda t: F.length(t["text"])))
    return conversations.select("conv_id", chained(F.transform("turns", mark)).alias("path"), sizes.alias("sizes"))


def beginnings(walks: DataFrame, batch_turns: int = BATCH_TURNS) -> DataFrame:
    """One row per distinct beginning: ``node``, ``parent``, ``depth``, ``size``, ``n_convs`` and the smallest ``conv_id``."""
    names = ["node", "parent", "depth", "size", "n_convs", "conv_id"]
    kinds = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]

    def rows(trie: ZFastTrie):
        found = list(trie.beginnings())
        for at in range(0, len(found), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found[at:at + 50_000]), kinds)], names)

    def insert(batches):
        trie = ZFastTrie()
        for batch in batches:
            for conv_id, path, sizes in zip(*(c.to_pylist() for c in batch.columns)):
                trie.add(path, sizes, conv_id)
                if trie.turns >= batch_turns:
                    yield from rows(trie)
                    trie = ZFastTrie()
        yield from rows(trie)

    parts = walks.select("conv_id", "path", "sizes").mapInArrow(
        insert, "node binary, parent binary, depth long, size long, n_convs long, conv_id long")
    return parts.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.max("size").alias("size"),
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))


def id_digests(walks: DataFrame) -> DataFrame:
    """Per beginning that is a whole conversation (``node``), the SHA-256 of those conversations' ids.

    Ids are joined to text in blocks first; one digest needs its blocks in order, so they pass through it one by one.
    """
    block = F.col("conv_id") - F.pmod("conv_id", F.lit(ID_BLOCK))
    blocks = (
        walks.groupBy(F.element_at("path", -1).alias("node"), block.alias("block"))
        .agg(F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids"))  # at most ID_BLOCK ids
    )

    def digest(batches):
        node, state = None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])
        for batch in batches:
            for key, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    yield done()
                node, state = key, sha256(ids.encode())
        if node is not None:
            yield done()

    return blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the ``conversations`` (conv_id, turns), the empty one included.

    ``conv_id``, the smallest member, and ``depth`` name a node; ``parent_conv_id`` names its parent's smallest member.
    ``n_convs`` counts members, ``n_children`` the beginnings one turn longer. Over the node's subtree, itself
    included, ``n_leaves`` counts nodes without a child and ``saved_tokens`` sums (n_convs - 1) times the code points of
    the last text. ``ends_sha256`` is a digest of the conversations that end here. No conversations give no rows.

    A conversation is the smallest member of its last beginnings from some depth on (its chain), so subtree sums need no
    walk from level to level: each chain sums up from its end and sends its total to the beginnings above it.
    """
    walks = settle(paths(conversations))
    nodes = settle(beginnings(walks))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = settle(nodes.join(children, "node", "left").fillna(0, ["n_children"]))

    saved, leaf = (F.col("n_convs") - 1) * F.col("size"), F.when(F.col("n_children") == 0, 1).otherwise(0)
    upwards = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    chained = nodes.withColumns({"saved": F.sum(saved).over(upwards), "leaves": F.sum(leaf).over(upwards)})
    tops = settle(nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum(saved).alias("more_saved"), F.sum(leaf).alias("more_leaves")))
    above = (
        tops.where("top > 0").join(walks, "conv_id")
        .select(F.explode(F.slice("path", F.lit(1), F.col("top").cast("int"))).alias("node"), "more_saved", "more_leaves")
        .groupBy("node").agg(F.sum("more_saved").alias("more_saved"), F.sum("more_leaves").alias("more_leaves"))
    )
    # within a chain the parent has the same smallest member; only its top hangs on another one
    parents = settle(nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("group_rows")))
    heads = settle(nodes.join(tops, "conv_id").where("depth = top and top > 0").select("node", "parent"))
    hanging = join_groups(heads, parents, "parent").select("node", "parent_conv_id")
    zero = F.lit(0)
    parent: Column = F.coalesce("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    return (
        chained.join(above, "node", "left").join(hanging, "node", "left").join(id_digests(walks), "node", "left")
        .select("conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children",
                (F.col("leaves") + F.coalesce("more_leaves", zero)).alias("n_leaves"),
                (F.col("saved") + F.coalesce("more_saved", zero)).alias("saved_tokens"),
                F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))
    )
