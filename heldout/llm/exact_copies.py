"""Equal texts: every text goes into a Patricia trie, whose ends know the smallest document that has it.

Texts are dealt to their owners by length and content hash, so equal texts meet
in one partition, and there they are compared byte by byte.  A trie on each
input partition joins copies first; a text that a third of all documents share
is then one row per input partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.columns import free_names
from heldout.session import RunFolder
from heldout.sources.tables import read_table


class Node:
    """A trie node: the bytes on the edge that leads to it, its children by first byte, and the text ending here."""

    __slots__ = ("label", "children", "found")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node] = {}
        self.found: tuple[int | None, int, int] | None = None


def merge(a: tuple[int | None, int, int] | None, b: tuple[int | None, int, int]) -> tuple[int | None, int, int]:
    """Two findings of one text: smallest id (null last), rows, and rows with that id."""
    if a is None:
        return b
    if a[0] == b[0]:
        return a[0], a[1] + b[1], a[2] + b[2]
    first = min(a, b, key=lambda x: (x[0] is None, x[0]))
    return first[0], a[1] + b[1], first[2]


class PatriciaTrie:
    """Byte strings with shared beginnings stored once."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.size = 0

    def insert(self, text: bytes, found: tuple[int | None, int, int]) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.size += len(text) - at + 200
            elif not text.startswith(child.label, at):
                child = node.children[text[at]] = self._split(child, text, at)
            node, at = child, at + len(child.label)
        node.found = merge(node.found, found)

    @staticmethod
    def _split(node: Node, text: bytes, at: int) -> Node:
        """A new node for the common beginning of ``node``'s edge and ``text[at:]``, above ``node``."""
        same, differs = 0, min(len(node.label), len(text) - at)
        while same < differs:
            middle = (same + differs + 1) // 2
            if node.label[same:middle] == text[at + same:at + middle]:
                same = middle
            else:
                differs = middle - 1
        upper = Node(node.label[:same])
        node.label = node.label[same:]
        upper.children[node.label[0]] = node
        return upper

    def release(self, until: bytes | None = None) -> Iterator[tuple[bytes, tuple[int | None, int, int]]]:
        """Give out and forget the texts, or only the subtrees before ``until`` in byte order."""
        path, beginning = self.root, b""
        while until is not None and len(beginning) < len(until):
            if path.found:
                yield beginning, path.found
                path.found = None
            for first in [x for x in path.children if x < until[len(beginning)]]:
                yield from self._texts(path.children.pop(first), beginning)
            path = path.children.get(until[len(beginning)])
            if path is None or not until.startswith(path.label, len(beginning)):
                break
            beginning += path.label
        if until is None:
            yield from self._texts(self.root, b"")
            self.root = Node(b"")
        self.size = len(until or b"")

    @staticmethod
    def _texts(node: Node, before: bytes) -> Iterator[tuple[bytes, tuple[int | None, int, int]]]:
        waiting = [(node, before)]
        while waiting:
            node, before = waiting.pop()
            text = before + node.label
            if node.found:
                yield text, node.found
            waiting.extend((child, text) for child in node.children.values())


def one_space(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 held_bytes: int = 32_000_000) -> DataFrame:
    """A row per distinct text: ``text_sha256, keep_id, group_size, keep_rows``.

    ``keep_id`` is the smallest id (null only if all are), ``group_size`` the
    number of rows and ``keep_rows`` how many of them have that id.  Texts that
    differ only in runs of ASCII white space are equal.  A trie that holds more
    than ``held_bytes`` gives out what is complete.
    """
    def join_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie()
        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                trie.insert(text, (doc, 1, 1))
                if trie.size > held_bytes:
                    yield from rows(trie.release())
        yield from rows(trie.release())

    def rows(found: Iterator[tuple[bytes, tuple]]) -> Iterator[pa.RecordBatch]:
        part, size = [], 0
        for text, (keep, count, same) in found:
            part.append((text, keep, count, same))
            size += len(text)
            if size > 4_000_000:
                yield batch_of(part)
                part, size = [], 0
        if part:
            yield batch_of(part)

    def batch_of(part: list[tuple]) -> pa.RecordBatch:
        text, *numbers = zip(*part)
        return pa.RecordBatch.from_arrays([pa.array(text, pa.binary()), *(pa.array(x, pa.int64()) for x in numbers)],
                                          ["text", "keep_id", "group_size", "keep_rows"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        def digests(found: Iterator[tuple[bytes, tuple]]) -> Iterator[pa.RecordBatch]:
            part = [(hashlib.sha256(text).hexdigest(), *numbers) for text, numbers in found]
            if part:
                digest, *numbers = zip(*part)
                yield pa.RecordBatch.from_arrays([pa.array(digest), *(pa.array(x, pa.int64()) for x in numbers)],
                                                 ["text_sha256", "keep_id", "group_size", "keep_rows"])

        trie = PatriciaTrie()
        for batch in batches:  # in byte order
            for text, keep, count, same in zip(*(batch[name].to_pylist() for name in batch.schema.names)):
                if trie.size > held_bytes:
                    yield from digests(trie.release(text))
                trie.insert(text, (keep, count, same))
        yield from digests(trie.release())

    numbers = "keep_id long, group_size long, keep_rows long"
    joined = docs.select(F.col(id_col).cast("long").alias("id"), one_space(F.col(text_col)).cast("binary").alias("text")
                         ).mapInArrow(join_copies, f"text binary, {numbers}")
    return (joined.repartition(F.length("text"), F.xxhash64("text")).sortWithinPartitions("text")
            .mapInArrow(own, f"text_sha256 string, {numbers}"))


def keep_one_row(marked: DataFrame, group: str, repeated: Column) -> DataFrame:
    """``marked`` with one row of each ``group``; only groups marked ``repeated`` can have more."""
    return marked.where(~repeated).unionByName(marked.where(repeated).dropDuplicates([group]))


def drop_exact_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text: that with the smallest ``doc_id``.

    Needs the columns ``doc_id`` and ``text`` and keeps all others as they are.
    Null and empty texts are equal; a null ``doc_id`` comes last; of repeated
    rows one stays; an empty table stays empty.
    """
    digest, keep, rows = free_names(docs, "_text_sha256", "_keep_id", "_rows")
    classes = RunFolder(spark, "exact_copies").table(text_classes(docs), "classes").select(
        F.col("text_sha256").alias(digest), F.col("keep_id").alias(keep), F.col("keep_rows").alias(rows))
    marked = (docs.withColumn(digest, F.sha2(one_space(F.col("text")).cast("binary"), 256))
              .join(classes, digest).where(F.col("doc_id").eqNullSafe(F.col(keep))))
    return keep_one_row(marked, digest, F.col(rows) > 1).select(*docs.columns)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the equal document that stays: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    docs = read_table(spark, data_dir, "documents")
    digests = docs.select("doc_id", F.sha2(one_space(F.col("text")).cast("binary"), 256).alias("text_sha256"))
    return digests.join(text_classes(docs), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
