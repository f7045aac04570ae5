"""Passages that an earlier document already holds, found byte by byte over the whole corpus.

Prefix-free parsing makes a small dictionary of a repetitive corpus.  A rolling
hash picks the trigger of each window of ``LENGTH`` bytes: the smallest hash of
``TRIGGER`` bytes inside it.  Neighbouring windows with one trigger form a
phrase, and equal windows always have equal triggers, wherever they stand.

1. Texts are stored in blocks of a few megabytes.
2. Each block sends its trigger hashes to their owners, which answer which of
   them occur in several documents: one bit each.  Most do not.
3. Phrases with such triggers go to the owners, distinct ones once a block.
   There a suffix array of the dictionary brings equal windows together, and the
   smallest document that has one is known to all of them.
4. The answers, again bits, go back to the blocks, which cut their texts.

The parse itself needs no order of its own, as a phrase holds all of its
windows.  A passage in very many documents is one phrase per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.session import RunFolder
from heldout.sources.tables import read_table

LENGTH, TRIGGER = 50, 24
NO_ID = np.iinfo("i8").max  # documents without a number come after all others
BLOCK = 4_000_000


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """A hash of the ``TRIGGER`` (24) bytes from each position on, from those of 1, 2, 4, 8 and 16 bytes."""
    factor = 0x9E3779B97F4A7C15
    h = (data.astype("u8") + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    eight, size = h, 1
    while size < 16:
        h = h[:-size] * np.uint64(pow(factor, size, 1 << 64)) + h[size:]
        size *= 2
        eight = h if size == 8 else eight
    h = h[:-8] * np.uint64(pow(factor, 8, 1 << 64)) + eight[16:16 + len(h) - 8]
    h ^= h >> np.uint64(31)
    return h * np.uint64(0xBF58476D1CE4E5B9)


class Phrases:
    """The phrases of a block: trigger ``key``, first and last window start, and document, in text order."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, together: int = 1 << 18):
        starts = np.r_[0, ends[:-1]]
        edge = np.zeros(len(data) + 1, "i1")  # where the windows that cross a document's end start and stop
        np.add.at(edge, np.maximum(starts, ends - LENGTH + 1), 1)
        np.add.at(edge, ends, -1)
        whole = np.cumsum(edge[:-1], dtype="i1") == 0
        reach, low = LENGTH - TRIGGER + 1, np.uint64((1 << 20) - 1)
        found = []
        for at in range(0, len(data) - LENGTH + 1, together):
            h = rolling_hash(data[at:at + together + LENGTH - 1])
            least, size = h & ~low | np.arange(len(h), dtype="u8"), 1  # the leftmost of equal hashes
            while 2 * size <= reach:
                least = np.minimum(least[:-size], least[size:])
                size *= 2
            if size < reach:
                least = np.minimum(least[:size - reach], least[reach - size:])
            windows = np.flatnonzero(whole[at:at + len(least)])
            if len(windows):
                trigger = (least[windows] & low).astype("i8")
                new = np.flatnonzero(np.diff(trigger, prepend=-1))
                found.append((h[trigger[new]] & ~np.uint64(1), at + windows[new], at + windows[np.r_[new[1:] - 1, len(windows) - 1]]))
        empty = (np.zeros(0, "u8"), np.zeros(0, "i8"), np.zeros(0, "i8"))
        self.key, self.first, self.last = (np.concatenate(x) for x in zip(*found or [empty]))
        self.document = np.searchsorted(ends, self.first, "right")

    def keys_by_owner(self, owners: int) -> dict[int, np.ndarray]:
        """Each owner's distinct keys; the lowest bit is set if several documents of this block have the key."""
        order = np.argsort(self.key, kind="stable")
        key, document = self.key[order], self.document[order]
        new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, "i8")
        last = np.r_[new[1:] - 1, len(key) - 1] if len(key) else new
        keys = key[new] | (document[new] != document[last])
        owner = owner_of(keys, owners)
        order = np.argsort(owner, kind="stable")
        present, at = np.unique(owner[order], return_index=True)
        return dict(zip(present.tolist(), np.split(keys[order], at[1:])))


def owner_of(keys: np.ndarray, owners: int) -> np.ndarray:
    return (keys >> np.uint64(33)).astype("i8") % owners


class Block:
    """Some documents in order of their number, their texts end to end."""

    def __init__(self, row: dict):
        self.number = row["block"]
        self.ids = np.frombuffer(row["ids"], "i8")
        self.ends = np.frombuffer(row["ends"], "i8")
        size = int(self.ends[-1])
        self.data = np.frombuffer(pa.decompress(row["text"], size, "zstd") if size else b"", "u1")
        self.phrases = Phrases(self.data, self.ends)

    def repeated(self, flags: dict[int, bytes], owners: int) -> dict[int, tuple[dict[bytes, int], list[tuple]]]:
        """By owner, the distinct phrases with flagged keys and the first document with each, and all occurrences.

        An occurrence is its first and last window start, its document and the number of its phrase.
        """
        chosen = [keys[np.unpackbits(np.frombuffer(flags[owner], "u1"), count=len(keys)).astype(bool)]
                  for owner, keys in self.phrases.keys_by_owner(owners).items() if owner in flags]
        keys = np.sort(np.concatenate(chosen) & ~np.uint64(1)) if chosen else np.zeros(0, "u8")
        if not len(keys):
            return {}
        p = self.phrases
        at = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, p.key), len(keys) - 1)] == p.key)
        text, found = self.data.tobytes(), {}
        for owner, first, last, document in zip(owner_of(p.key[at], owners).tolist(), p.first[at].tolist(),
                                                p.last[at].tolist(), p.document[at].tolist()):
            distinct, places = found.setdefault(owner, ({}, []))
            number = distinct.setdefault(text[first:last + LENGTH], (len(distinct), document))
            places.append((first, last, document, *number))
        return found


def store_blocks(docs: DataFrame, folder: RunFolder, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            held.sort(key=lambda x: x[0])
            ends = np.cumsum([len(text) for _, text in held], dtype="i8")
            return pa.RecordBatch.from_pydict({
                "block": [number], "size": [int(ends[-1])], "ids": [np.array([x for x, _ in held], "i8").tobytes()],
                "ends": [ends.tobytes()], "text": [pa.compress(b"".join(text for _, text in held), "zstd", asbytes=True)]})

        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                held.append((NO_ID if doc is None else doc, text or b""))
                size += len(held[-1][1])
                if size > BLOCK:
                    yield block()
                    number, held, size = number + 1, [], 0
        if held:
            yield block()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return folder.table(rows.mapInArrow(pack, "block long, size long, ids binary, ends binary, text binary"), "blocks")


def repeated_passages(docs: DataFrame, folder: RunFolder) -> DataFrame:
    """What stays of each text without the bytes that an earlier document holds in a window of 50 bytes.

    Returns ``doc_id, spans, kept``: the removed spans as (start, end) byte
    offsets, and the remaining bytes.  "Earlier" is a smaller ``doc_id``; rows
    without one come after all others.  Rows with the same number do not count
    as earlier than each other.  Null texts are empty.
    """
    blocks = store_blocks(docs, folder)
    owners = 1 + int(blocks.agg(F.sum("size")).first()[0] or 0) // BLOCK

    def send_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                keys = block.phrases.keys_by_owner(owners)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array([block.number] * len(keys), pa.int64()),
                     pa.array([x.tobytes() for x in keys.values()], pa.binary())], ["owner", "block", "keys"])

    def flag_keys(rows: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x, "u8") for x in rows["keys"].to_pylist()]
        every = np.sort(np.concatenate(keys))  # a key with its lowest bit set comes after the same key without
        plain = every >> np.uint64(1)
        same = plain[1:] == plain[:-1]
        repeated = np.unique(np.concatenate([plain[1:][same], plain[every & np.uint64(1) == 1]]))
        flags = [np.packbits(np.isin(x >> np.uint64(1), repeated, assume_unique=True)) for x in keys]
        some = np.array([x.any() for x in flags], bool)
        return rows.drop_columns("keys").append_column("flags", pa.array([x.tobytes() for x in flags])).filter(pa.array(some))

    def send_phrases(block: pa.Table, answers: pa.Table) -> pa.Table:
        block, out = Block(block.to_pylist()[0]), []
        flags = dict(zip(answers["owner"].to_pylist(), answers["flags"].to_pylist()))
        for owner, (distinct, _) in block.repeated(flags, owners).items():
            out.append((owner, block.number, flags[owner], b"".join(distinct), np.array([len(x) for x in distinct], "u1").tobytes(),
                        block.ids[[document for _, document in distinct.values()]].tobytes()))
        names = ["owner", "block", "flags", "phrases", "lengths", "first_ids"]
        types = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*out) if out else [[]] * 6, types)], names)

    def find_earlier(rows: pa.Table) -> pa.Table:
        lengths = [np.frombuffer(x, "u1").astype("i8") for x in rows["lengths"].to_pylist()]
        length = np.concatenate(lengths)
        windows = length - LENGTH + 1
        dictionary = np.frombuffer(b"".join(rows["phrases"].to_pylist()), "u1")
        first_window = np.cumsum(windows) - windows
        starts = np.repeat(np.cumsum(length) - length - first_window, windows) + np.arange(windows.sum())
        ids = np.repeat(np.frombuffer(b"".join(rows["first_ids"].to_pylist()), "i8"), windows)
        suffixes = np.lib.stride_tricks.sliding_window_view(dictionary, LENGTH)[starts].view(f"S{LENGTH}").ravel()
        order = np.argsort(suffixes, kind="stable")  # the dictionary's suffix array, as deep as a window
        suffixes = suffixes[order]
        new = np.flatnonzero(np.r_[True, suffixes[1:] != suffixes[:-1]])
        earliest = np.empty_like(ids)
        earliest[order] = np.repeat(np.minimum.reduceat(ids[order], new), np.diff(np.r_[new, len(ids)]))
        cuts = np.cumsum([(x - LENGTH + 1).sum() for x in lengths])[:-1]
        earlier = [np.packbits(x).tobytes() for x in np.split(earliest < ids, cuts)]
        return rows.select(["owner", "block", "flags"]).append_column("earlier", pa.array(earlier))

    def cut(block: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(block.to_pylist()[0])
        rows = {row["owner"]: row for row in answers.to_pylist()}
        change = np.zeros(len(block.data) + 1, "i4")
        for owner, (distinct, places) in block.repeated({k: row["flags"] for k, row in rows.items()}, owners).items():
            first, last, document, number, source = np.array(places).T
            copied = block.ids[document] > block.ids[source]  # the whole phrase is in an earlier document of the block
            np.add.at(change, first[copied], 1)
            np.add.at(change, last[copied] + LENGTH, -1)
            windows = np.array([len(x) - LENGTH + 1 for x in distinct])
            earlier = np.unpackbits(np.frombuffer(rows[owner]["earlier"], "u1"), count=windows.sum())
            first, number, count = first[~copied], number[~copied], windows[number[~copied]]
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            found = earlier[np.repeat((np.cumsum(windows) - windows)[number], count) + step] == 1
            starts = (np.repeat(first, count) + step)[found]
            np.add.at(change, starts, 1)
            np.add.at(change, starts + LENGTH, -1)
        gone = np.cumsum(change[:-1]) > 0
        out, start = [], 0
        for doc, end in zip(block.ids.tolist(), block.ends.tolist()):
            mask = gone[start:end]
            spans = np.flatnonzero(np.diff(mask.astype("i1"), prepend=0, append=0)).reshape(-1, 2)
            kept = block.data[start:end][~mask] if len(spans) else block.data[start:end]
            out.append((None if doc == NO_ID else doc, [{"start": a, "end": b} for a, b in spans.tolist()], kept.tobytes()))
            start = end
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*out), (pa.int64(), span, pa.binary()))], ["doc_id", "spans", "kept"])

    flagged = (blocks.mapInArrow(send_keys, "owner long, block long, keys binary").groupBy("owner")
               .applyInArrow(flag_keys, "owner long, block long, flags binary"))
    by_block = blocks.groupBy("block")
    phrases = by_block.cogroup(flagged.groupBy("block")).applyInArrow(
        send_phrases, "owner long, block long, flags binary, phrases binary, lengths binary, first_ids binary")
    answers = phrases.groupBy("owner").applyInArrow(find_earlier, "owner long, block long, flags binary, earlier binary")
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        cut, "doc_id long, spans array<struct<start: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What earlier documents leave of every document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    cut = repeated_passages(read_table(spark, data_dir, "documents"), RunFolder(spark, "repeats"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
