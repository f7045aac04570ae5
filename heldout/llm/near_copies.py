"""Near-equal texts: SimHash fingerprints at most a few bits apart, and the groups that such links form.

Distinct fingerprints are joined with themselves in a binary trie: pairs of
nodes go down together, count the bits in which they differ, and end where the
count exceeds the bound.  To spread that over a cluster, fingerprints are cut
into k + 2 blocks.  Two that differ in at most k bits agree in at least two
blocks, so they meet in the trie of one choice of two blocks, which come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.components import connected_components
from heldout.llm.exact_copies import keep_one_row
from heldout.llm.columns import free_names
from heldout.session import RunFolder
from heldout.sources.tables import read_table


def fingerprint(text: str | None, words: int, seed: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number.

    A bit is set if more than half of the shingles' XXH64 values have it.
    """
    from xxhash import xxh64_intdigest

    parts = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(part) + 1 for part in parts])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[min(words, len(parts)) - 1:]
    hashes = np.fromiter(map(xxh64_intdigest, (joined[a:b] for a, b in zip(starts, ends)), repeat(seed)), "<u8", len(ends))
    ones = np.zeros(64, "i8")
    for part in np.array_split(hashes, len(hashes) // 10_000 + 1):
        ones += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, name: str = "fingerprint", words: int = 3, seed: int = 42,
                      text_col: str = "text") -> DataFrame:
    """``docs`` with the fingerprint of each text as a long column ``name``; a text without words has 0."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text, words, seed) for text in batch[text_col].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks, pa.int64())], [*batch.schema.names, name])

    return docs.mapInArrow(add, docs.withColumn(name, F.lit(0).cast("long")).schema)


def close_pairs(values: np.ndarray, first_bits: int, most: int, together: int = 500_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of distinct sorted 64-bit ``values`` that share their first bits and differ in at most ``most``.

    A trie node is a range of ``values``.  At most about ``together`` node pairs
    wait at each depth.
    """
    roots = np.flatnonzero(np.r_[True, np.diff(values >> np.uint64(64 - first_bits)) != 0])
    ends = np.r_[roots[1:], len(values)]
    waiting = [(first_bits, np.stack([roots, ends, roots, ends, np.zeros_like(roots)]))]
    while waiting:
        depth, pairs = waiting.pop()
        own = (pairs[0] == pairs[2])
        pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= most) & ~(own & (pairs[1] - pairs[0] < 2))]
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single], pairs[2, single]
        close = np.bitwise_count(values[a] ^ values[b]) <= most  # the rest of two single paths at once
        yield a[close], b[close]
        pairs = pairs[:, ~single]
        if pairs.shape[1] > together:
            waiting.extend((depth, part) for part in np.array_split(pairs, pairs.shape[1] // together + 1, axis=1))
        elif pairs.shape[1]:
            waiting.append((depth + 1, _children(values, depth, pairs)))


def _children(values: np.ndarray, depth: int, pairs: np.ndarray) -> np.ndarray:
    """The pairs of child nodes below node pairs that start to differ, or not, at bit ``depth``."""
    a0, a2, b0, b2, apart = pairs
    a1, b1 = _first_one(values, depth, a0, a2), _first_one(values, depth, b0, b2)
    own = a0 == b0
    mixed = np.stack([a1, a2, b0, b1, apart + 1])[:, ~own]  # for a node and itself, the same as the pair before it
    return np.concatenate([np.stack([a0, a1, b0, b1, apart]), np.stack([a1, a2, b1, b2, apart]),
                           np.stack([a0, a1, b1, b2, apart + 1]), mixed], axis=1)


def _first_one(values: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Where the values of each node begin to have bit ``depth`` set, by bisection."""
    low, high, bit = low.copy(), high.copy(), np.uint64(63 - depth)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        one = (values[np.minimum(middle, len(values) - 1)] >> bit & np.uint64(1)).astype(bool)
        high = np.where(open_ & one, middle, high)
        low = np.where(open_ & ~one, middle + 1, low)
    return low


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each entry names a smaller or equal one) with every ``a`` and ``b`` in one group."""
    while len(a):
        a, b = labels[a], labels[b]
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(labels, a, b)
        while (next_ := labels[labels]).tobytes() != labels.tobytes():
            labels = next_
    return labels


def fingerprint_links(distinct: DataFrame, most: int = 2, column: str = "fingerprint") -> DataFrame:
    """Links ``a, b`` that join all fingerprints at most ``most`` bits apart, directly or through others."""
    count = most + 2
    cuts = [64 * i // count for i in range(count + 1)]
    choices = []
    for first in combinations(range(count), count - most):
        order = [*first, *(i for i in range(count) if i not in first)]
        choices.append((sum(cuts[i + 1] - cuts[i] for i in first), [(cuts[i], cuts[i + 1]) for i in order]))

    def arrange(values: np.ndarray, blocks: list[tuple[int, int]]) -> np.ndarray:
        out = np.zeros_like(values)
        for low, high in blocks:
            out = out << np.uint64(high - low) | values >> np.uint64(low) & np.uint64((1 << high - low) - 1)
        return out

    def restore(values: np.ndarray, blocks: list[tuple[int, int]]) -> np.ndarray:
        out = np.zeros_like(values)
        for low, high in reversed(blocks):
            out |= (values & np.uint64((1 << high - low) - 1)) << np.uint64(low)
            values = values >> np.uint64(high - low)
        return out

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch[column].to_numpy().view("u8")
            for k, (first_bits, blocks) in enumerate(choices):
                turned = arrange(values, blocks)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), k, "i4")), pa.array((turned >> np.uint64(64 - first_bits)).view("i8")),
                     pa.array(turned.view("i8"))], ["choice", "trie", "value"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:  # sorted by choice and trie
            held.append(np.stack([batch[name].to_numpy() for name in ("choice", "trie", "value")]))
            if sum(x.shape[1] for x in held) > 1_000_000:
                rows = np.concatenate(held, axis=1)
                whole = np.flatnonzero((np.diff(rows[:2]) != 0).any(axis=0))
                cut = int(whole[-1]) + 1 if len(whole) else 0  # the last trie may go on in the next batch
                yield from links(rows[:, :cut])
                held = [rows[:, cut:]]
        if held:
            yield from links(np.concatenate(held, axis=1))

    def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        for k in np.unique(rows[0]):
            first_bits, blocks = choices[k]
            values = np.sort(rows[2, rows[0] == k].view("u8"))
            labels = np.arange(len(values))
            for a, b in close_pairs(values, first_bits, most):
                labels = join_labels(labels, a, b)
            found = np.flatnonzero(labels != np.arange(len(values)))
            original = restore(values, blocks).view("i8")
            yield pa.RecordBatch.from_arrays([pa.array(original[found]), pa.array(original[labels[found]])], ["a", "b"])

    return (distinct.select(column).mapInArrow(deal, "choice int, trie long, value long")
            .repartition("choice", "trie").sortWithinPartitions("choice", "trie").mapInArrow(link, "a long, b long"))


def near_copy_groups(marked: DataFrame, folder: RunFolder, most: int = 2) -> DataFrame:
    """Groups of near copies by fingerprint: ``fingerprint, component_id, keep_rows``.

    ``marked`` has ``doc_id`` and ``fingerprint`` and should be a stored table.
    ``component_id`` is the smallest id of the group (null only if all are).
    ``keep_rows`` is how many rows with this fingerprint are the group's first
    document: 0 for all fingerprints of a group but one.
    """
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "fingerprint", "rows")
    distinct = folder.table(marked.groupBy("fingerprint", "doc_id").agg(F.count("*").alias("rows"))
                            .groupBy("fingerprint").agg(F.min(first).alias("first")), "fingerprints")
    components = connected_components(fingerprint_links(distinct, most), folder)
    named = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    firsts = named.groupBy("component").agg(F.min("first").alias("first"))
    return named.drop("first").join(firsts, "component").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"),
        F.when(F.col("first.fingerprint") == F.col("fingerprint"), F.col("first.rows")).otherwise(0).alias("keep_rows"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, words: int = 3, most: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near copies: that with the smallest ``doc_id``.

    Needs the columns ``doc_id`` and ``text`` and keeps all others as they are.
    Texts without words are near copies of each other (and of texts with almost
    no bit set); a null ``doc_id`` comes last; of repeated rows one stays; an
    empty table stays empty.
    """
    folder = RunFolder(spark, "near_copies")
    print_, keep_id, rows = free_names(docs, "_fingerprint", "_keep_id", "_rows")
    marked = with_fingerprints(docs, print_, words)
    ids = folder.table(marked.select(F.col("doc_id").cast("long"), F.col(print_).alias("fingerprint")), "marks")
    keep = folder.table(near_copy_groups(ids, folder, most).where("keep_rows > 0"), "keep").select(
        F.col("fingerprint").alias(print_), F.col("component_id").alias(keep_id), F.col("keep_rows").alias(rows))
    first = marked.join(keep, print_).where(F.col("doc_id").eqNullSafe(F.col(keep_id)))
    return keep_one_row(first, print_, F.col(rows) > 1).select(*docs.columns)


def near_copy_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its fingerprint and its group of near copies: ``doc_id, fingerprint, component_id``."""
    folder = RunFolder(spark, "near_copies")
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    marks = folder.table(with_fingerprints(docs).select("doc_id", "fingerprint"), "marks")
    return marks.join(near_copy_groups(marks, folder), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
