"""The trie of conversations: which of them begin with the same turns, and what computing those once would save.

Conversations are sorted by their turns, so those that share a beginning are
neighbours, and the number of turns shared with the neighbour says how much.
Blocks of neighbours become forests side by side: a union-find joins neighbours
from the longest shared beginning to the shortest, and every merge is a place
where conversations branch.  Nodes inside a block are complete.  The only others
are the beginnings of a block's first and last conversation; they are few, and
are added up across blocks, less what two blocks have counted twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heldout.session import RunFolder
from heldout.sources.tables import read_table

DIGEST = 16  # bytes that stand for a turn
NO_ENDS = hashlib.sha256(b"").hexdigest()
FOREST = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends_sha256 string, ends string, first binary, last binary, sizes array<long>")
FIELDS = {name: pa.binary() if kind == "binary" else pa.string() if kind == "string" else pa.list_(pa.int64()) if "array" in kind
          else pa.int64() for name, kind in (part.split() for part in FOREST.split(", "))}


def node_name(key: bytes, depth: int) -> bytes:
    """A name for the first ``depth`` turns of a conversation, the same in every block."""
    return hashlib.blake2b(key[:DIGEST * depth], digest_size=16).digest()


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two conversations have in common at their beginning."""
    if a[:len(b)] == b[:len(a)]:
        return min(len(a), len(b)) // DIGEST
    x, y = np.frombuffer(a, "V16", min(len(a), len(b)) // DIGEST), np.frombuffer(b, "V16", min(len(a), len(b)) // DIGEST)
    return int(np.argmax(x != y))


@dataclass
class Branch:
    """Neighbours ``first`` to ``last`` that share ``depth`` turns: a node whose members are still being joined."""

    first: int
    last: int
    depth: int
    conv_id: int
    n_convs: int
    sizes: list[int]  # bytes of each turn
    ends: str | None = None
    children: list[int] = field(default_factory=list)
    n_leaves: int = 0
    saved: int = 0


@dataclass
class Run:
    """Conversations with the same turns, in ascending order."""

    key: bytes
    conv_ids: list[int]
    sizes: list[int]


def forest(runs: list[Run]) -> tuple[list[Branch], list[int]]:
    """All nodes of the trie of some sorted runs, and each node's parent in that list (-1: none)."""
    nodes: list[Branch] = []
    parents: list[int] = []
    owner = list(range(len(runs)))
    open_nodes = [Branch(i, i, len(run.sizes), run.conv_ids[0], len(run.conv_ids), run.sizes,
                         hashlib.sha256(",".join(map(str, run.conv_ids)).encode()).hexdigest()) for i, run in enumerate(runs)]

    def find(i: int) -> int:
        while owner[i] != i:
            owner[i] = i = owner[owner[i]]
        return i

    def close(branch: Branch) -> int:
        branch.n_leaves = branch.n_leaves or 1
        if branch.depth:
            branch.saved += (branch.n_convs - 1) * branch.sizes[branch.depth - 1]
        for child in branch.children:
            parents[child] = len(nodes)
        nodes.append(branch)
        parents.append(-1)
        return len(nodes) - 1

    def lift(branch: Branch, depth: int) -> Branch:
        """The node above ``branch`` with ``depth`` turns; the same conversations pass all nodes between them."""
        while branch.depth > depth:
            child = close(branch)
            branch = Branch(branch.first, branch.last, branch.depth - 1, branch.conv_id, branch.n_convs, branch.sizes,
                            None, [child], branch.n_leaves, branch.saved)
        return branch

    shared = np.array([shared_turns(a.key, b.key) for a, b in zip(runs, runs[1:])], "i8")
    for i in np.argsort(-shared, kind="stable").tolist():
        a, b, depth = find(i), find(i + 1), int(shared[i])
        left, right = lift(open_nodes[a], depth), lift(open_nodes[b], depth)
        owner[b] = a
        open_nodes[a] = Branch(left.first, right.last, depth, min(left.conv_id, right.conv_id), left.n_convs + right.n_convs,
                               left.sizes, left.ends or right.ends, left.children + right.children,
                               left.n_leaves + right.n_leaves, left.saved + right.saved)
    close(lift(open_nodes[find(0)], 0))
    return nodes, parents


def forest_rows(runs: list[Run], chunk: int = 100_000) -> Iterator[dict]:
    """The nodes of a block; those that other blocks may share have a name, and come with what joins the blocks."""
    nodes, parents = forest(runs)
    first, last, end = runs[0], runs[-1], len(runs) - 1

    def name(i: int) -> bytes | None:
        node = nodes[i]
        if node.first and node.last < end:
            return None
        return node_name((last if node.first else first).key, node.depth)

    names = [name(i) for i in range(len(nodes))]
    for i, node in enumerate(nodes):
        parent = parents[i]
        at_edge = node.ends and any(node.depth == len(run.sizes) and names[i] == node_name(run.key, node.depth) for run in (first, last))
        yield {"node": names[i], "parent": names[parent] if parent >= 0 else None, "conv_id": node.conv_id, "depth": node.depth,
               "parent_conv_id": nodes[parent].conv_id if parent >= 0 and not names[parent] else None, "n_convs": node.n_convs,
               "n_children": len(node.children), "n_leaves": node.n_leaves, "saved_tokens": node.saved,
               "ends_sha256": None if at_edge or names[i] and not node.ends else node.ends or NO_ENDS}
    for run in [first] if end == 0 else [first, last]:  # their conversations may go on in the next block
        for at in range(0, len(run.conv_ids), chunk):
            part = run.conv_ids[at:at + chunk]
            yield {"node": node_name(run.key, len(run.sizes)), "conv_id": part[0], "ends": ",".join(map(str, part))}
    yield {"first": first.key, "last": last.key, "sizes": first.sizes, "conv_id": first.conv_ids[0]}


def joined_twice(first: bytes, sizes: list[int], before: bytes) -> Iterator[tuple]:
    """What the nodes shared by a block's first conversation and the one before it must be corrected by."""
    shared = shared_turns(before, first)
    childless = -1 if shared * DIGEST == len(before) else 0  # its end was taken for a leaf
    saved = sum(sizes[:shared])
    for depth in range(shared + 1):
        saved -= sizes[depth - 2] if depth > 1 else 0
        yield node_name(first, depth), -1 if depth < shared else 0, childless, saved


def prefix_trie(spark: SparkSession, conversations: DataFrame, block: int = 20_000) -> DataFrame:
    """A row for every distinct beginning of the conversations, the empty one included.

    ``conversations`` has unique longs ``conv_id`` and arrays ``turns`` of
    ``struct<digest binary, size long>``: 16 bytes that tell turns apart, and
    the bytes of their text.  Other columns are ignored; rows without a
    ``conv_id`` are left out.  A conversation without turns ends at the root.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` in turns,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (bytes of text below that a cache of beginnings need not
    read again) and ``ends_sha256``, of the ascending numbers of conversations
    that end there, joined by commas.  No conversations give no rows.  A block
    holds up to ``block`` conversations in memory, each whole.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[Run] = []
        held = 0

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(list(forest_rows(runs)), pa.schema(FIELDS))

        for batch in batches:
            for key, conv_id, sizes in zip(*(batch[name].to_pylist() for name in ("key", "conv_id", "sizes"))):
                if held == block:
                    yield rows()
                    runs, held = [], 0
                if not runs or runs[-1].key != key:
                    runs.append(Run(key, [], sizes))
                runs[-1].conv_ids.append(conv_id)
                held += 1
        if runs:
            yield rows()

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for row in batch.to_pylist() if row["before"] is not None
                     for x in joined_twice(row["first"], row["sizes"], row["before"])]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["node", "n_children", "n_leaves", "saved_tokens"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for name, part in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
                if name != node:
                    done.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256(part.encode())
                else:
                    state.update(b"," + part.encode())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), (pa.binary(), pa.string()))], ["node", "ends_sha256"]) \
                if done else pa.RecordBatch.from_pydict({"node": pa.array([], pa.binary()), "ends_sha256": pa.array([], pa.string())})
        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [state.hexdigest()]})

    rows = conversations.where("conv_id IS NOT NULL").select(
        F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), "")).alias("key"), "conv_id",
        F.transform("turns", lambda t: t["size"]).alias("sizes"))
    folder = RunFolder(spark, "prefix_trie")
    found = folder.table(rows.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(build, FOREST), "forest")

    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    blocks = found.where("first IS NOT NULL").select(  # a row a block
        "first", "sizes", F.lag("last").over(Window.orderBy("first", "conv_id")).alias("before"))
    corrections = blocks.mapInArrow(correct, "node binary, n_children long, n_leaves long, saved_tokens long")
    ends = (found.where("ends IS NOT NULL").select("node", "conv_id", "ends").repartition("node")
            .sortWithinPartitions("node", "conv_id").mapInArrow(digest, "node binary, ends_sha256 string").where("node IS NOT NULL"))
    shared = (found.where("node IS NOT NULL AND ends IS NULL").unionByName(corrections, True).unionByName(ends, True)
              .groupBy("node").agg(F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
                                   *[F.sum(name).alias(name) for name in sums],
                                   F.coalesce(F.max("ends_sha256"), F.lit(NO_ENDS)).alias("ends_sha256")))
    shared = folder.table(shared, "shared")
    complete = found.where("depth IS NOT NULL AND node IS NULL").drop("ends", "first", "last", "sizes")
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return complete.unionByName(shared, True).join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *sums, "ends_sha256")


def turn_digests(role: Column, text: Column) -> Column:
    """What the trie keeps of a turn; a null role or text is empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.struct(F.unhex(F.md5(whole)).alias("digest"), F.octet_length(text).cast("long").alias("size"))


def shared_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations, each replayed from the first turns of a neighbour.

    Conversation c takes its first ``crc32(c) % 9`` turns from conversation
    ``c - c % 5``, as when several users continue one thread, and its further
    turns from itself.  Turns are ordered by ``turn``, null first, then by
    role and text.
    """
    turns = read_table(spark, data_dir, "conversations").where("conv_id IS NOT NULL").select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    own = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t")).select(
        "conv_id", F.transform("t", lambda t: turn_digests(t["role"], t["text"])).alias("own"))
    own = RunFolder(spark, "conversations").table(own, "turns")
    taken = (F.crc32(F.col("conv_id").cast("string")) % 9).cast("int")
    first = own.select(F.col("conv_id").alias("thread"), F.slice("own", 1, 8).alias("thread_turns"))
    joined = own.withColumn("thread", F.col("conv_id") - F.col("conv_id") % 5).join(first, "thread", "left")
    none = F.array().cast("array<struct<digest: binary, size: bigint>>")
    return prefix_trie(spark, joined.select("conv_id", F.concat(
        F.slice(F.coalesce("thread_turns", none), F.lit(1), taken), F.slice("own", taken + 1, F.size("own"))).alias("turns")))
