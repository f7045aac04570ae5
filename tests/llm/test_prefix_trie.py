"""The conversation trie against a dictionary of all beginnings, in one block and in many."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import duckdb
import pytest

from heldout.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def by_dictionary(conversations):
    """``conversations``: number -> tuple of (role, text)."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(c for c in m if conversations[c] == node))).encode()).hexdigest())
        for node, m in members.items())


def rows_of(df):
    assert df.columns == COLUMNS
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_replayed_conversations_match_a_dictionary(spark, sf001, size):
    folder, own = sf001.replace("sf0.01", size), defaultdict(list)
    for c, turn, role, text in duckdb.sql(f"SELECT conv_id, turn, role, text FROM '{folder}/conversations.parquet'").fetchall():
        own[c].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in own.items()}
    taken = {c: zlib.crc32(str(c).encode()) % 9 for c in own}
    replayed = {c: own.get(c - c % 5, ())[:taken[c]] + turns[taken[c]:] for c, turns in own.items()}
    assert rows_of(prefix_trie.shared_conversations(spark, folder)) == by_dictionary(replayed)


@pytest.mark.parametrize("block", [1, 2, 7, 1000])
def test_blocks_are_joined_without_a_trace(spark, block):
    """Made-up turns; many equal conversations, some that end inside others, and one without turns."""
    from pyspark.sql import functions as F
    turns = [("u", "é"), ("u", ""), ("a", "xyz"), ("", "u")]
    conversations = {i: tuple(turns[int(d)] for d in str(i * 7 % 97)[:i % 5]) for i in range(120)
                     if set(str(i * 7 % 97)[:i % 5]) <= set("0123")}
    conversations |= {i: (turns[0], turns[2], turns[0]) for i in range(200, 240)}
    rows = [(c, [t for t in ts]) for c, ts in conversations.items()] + [(None, [turns[0]])]
    df = spark.createDataFrame(rows, "conv_id long, said array<struct<role: string, text: string>>").repartition(5)
    df = df.select("conv_id", F.lit(1).alias("node"), F.transform("said", lambda t: prefix_trie.turn_digests(t["role"], t["text"])).alias("turns"))
    assert rows_of(prefix_trie.prefix_trie(spark, df, block)) == by_dictionary(conversations)
    assert prefix_trie.prefix_trie(spark, df.where("conv_id < 0"), block).count() == 0
