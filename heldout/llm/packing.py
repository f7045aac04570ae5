"""Packing token sequences: every document placed whole into sequences of a fixed length, with little room lost.

Best-fit decreasing: pieces are placed from the longest to the shortest, each
into the open sequence that it fills best.  A segment tree over the remaining
capacities finds that sequence in logarithmic time.  Pieces are dealt at random
to groups of ``group_pieces``, which are packed side by side; a group that
large leaves about one sequence partly filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from heldout.llm.encoding import read_tokenizer, worker_encoder
from heldout.session import RunFolder
from heldout.sources.tables import read_table


PIECE = ["doc_id", "piece", "start", "length", "ids_crc32"]


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree that knows which capacities occur."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, capacity: int, sequence: int) -> None:
        self.open[capacity].append(sequence)
        self._change(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The capacity and number of the tightest sequence with room for ``need``, which is removed."""
        capacity = self._tightest(need)
        if capacity is None:
            return None
        self._change(capacity, -1)
        return capacity, self.open[capacity].pop()

    def _change(self, capacity: int, by: int) -> None:
        node = self.leaves + capacity
        while node:
            self.count[node] += by
            node >>= 1

    def _tightest(self, need: int) -> int | None:
        node = self.leaves + need
        while not self.count[node]:
            while node & 1:  # a right child: what follows it hangs from an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; sequences are numbered from 0."""
    sequences, offsets = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    still_open, used = OpenSequences(length), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = still_open.take(need)
        if found is None:
            found = length, used
            used += 1
        capacity, sequences[i] = found
        offsets[i] = length - capacity
        if capacity > need:
            still_open.add(capacity - need, int(sequences[i]))
    return sequences, offsets


def cut_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """The token pieces of each document: ``doc_id, piece, start, length, ids_crc32``.

    A document is its text's ids and ``end_id``; a null text has only the
    latter.  Documents longer than ``length`` are cut into pieces of that
    length, the last of which may be shorter.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        encoder = worker_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["id"].to_pylist(), encoder.encode(batch["text"], end_id)):
                for piece, at in enumerate(range(0, len(ids), length)):
                    part = ids[at:at + length]
                    rows.append((doc, piece, at, len(part), zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int32() if name == "piece" else pa.int64())
                 for name, column in zip(PIECE, zip(*rows))], PIECE)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_pieces(pieces: DataFrame, length: int = 2048, group_pieces: int = 20_000, seed: int = 42) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; no sequence exceeds ``length``.

    ``pieces`` has a column ``length`` with values from 1 to ``length``.  The
    rows are counted first, so they should come from a stored table.  Full
    pieces are sequences of their own.
    """
    groups = max(1, -(-pieces.where(F.col("length") < length).count() // group_pieces))
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def pack(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        group = group.drop_columns("_group")
        group = group.sort_by([(name, "ascending") for name in group.column_names])
        sequences, offsets = best_fit(group["length"].to_numpy(), length)
        first = key[0].as_py() + 1 << 32
        return group.append_column("sequence_id", [first + sequences]).append_column("offset", [offsets])

    short = (pieces.where(F.col("length") < length)
             .withColumn("_group", F.pmod(F.xxhash64(F.lit(seed), *pieces.columns), F.lit(groups)))
             .groupBy("_group").applyInArrow(pack, schema))
    full = pieces.where(F.col("length") == length).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return short.unionByName(full)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Documents as packed pieces of at most 2048 tokens.

    Needs the columns ``doc_id`` and ``text``; others are ignored.  Null and
    empty texts are one end token, rows with a null ``doc_id`` are packed like
    others, repeated rows each get a place, and no rows give no pieces.
    """
    pieces = cut_pieces(docs, tokenizer or read_tokenizer("word_bpe_49k.json"))
    return pack_pieces(RunFolder(spark, "packing").table(pieces, "pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens, one row per piece."""
    return pack_documents(spark, read_table(spark, data_dir, "documents"))
