"""Token files: the ids of many documents in one array, with document boundaries in near-minimal space.

A file holds one block and a closing line feed, all numbers little-endian:

====================  =====================================================
``magic``             8 bytes, ``TOKENS02``
``order``             int64; blocks in this order hold ascending documents
``documents``         int64, the number of documents
``tokens``            int64, the number of ids
``nulls``             int64, how many of the last documents have no number
``width``             int64, bytes of an id: 2 or 4
``first``             int64, the smallest document number
``spread``            int64, the largest document number less the smallest
``numbers``           the document numbers less the smallest, Elias-Fano coded
``ends``              where each document's ids end, Elias-Fano coded
``ids``               all ids
====================  =====================================================

Elias-Fano coding of an ascending sequence keeps the low bits of each value as
they are, and sets bit ``high part + i`` of a bit vector for value i; both
parts are padded to 8 bytes.  The i-th set bit, found from counts of set bits
per word, gives value i back, in about ``2 + log2(largest / length)`` bits a
value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heldout.llm.encoding import read_tokenizer, worker_encoder
from heldout.session import RunFolder
from heldout.sources.tables import read_table

MAGIC = b"TOKENS02"


class EliasFano:
    """An ascending sequence of ``count`` whole numbers up to ``top``, each found without decoding the others."""

    def __init__(self, count: int, top: int, content: np.ndarray):
        self.count, self.low_bits = count, max(0, (top // max(count, 1)).bit_length() - 1)
        low = -(-count * self.low_bits // 64) * 8
        self.size = low + -(-(count + (top >> self.low_bits) + 1) // 64) * 8
        self.low, self.high = content[:low], content[low:self.size].reshape(-1, 8)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high).sum(axis=1), dtype="i8")])

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        count, top = len(values), int(values[-1]) if len(values) else 0
        empty = cls(count, top, np.zeros(0, "u1"))
        low = np.zeros(count * empty.low_bits, "u1")
        for bit in range(empty.low_bits):
            low[bit::empty.low_bits] = (values >> bit) & 1
        high = np.zeros(count + (top >> empty.low_bits) + 1, "u1")
        high[(values >> empty.low_bits) + np.arange(count)] = 1
        return b"".join(part + bytes(-len(part) % 8) for part in (
            np.packbits(bits, bitorder="little").tobytes() for bits in (low, high)))

    def select(self, i: np.ndarray | int) -> np.ndarray:
        """The values at the places ``i``."""
        i = np.asarray(i, "i8")
        word = np.searchsorted(self.before, i, "right") - 1
        rank = np.cumsum(np.unpackbits(self.high[word], axis=-1, bitorder="little"), axis=-1, dtype="u1")
        high = 64 * word + np.argmax(rank == (i - self.before[word] + 1)[..., None], axis=-1) - i
        at = i[..., None] * self.low_bits + np.arange(self.low_bits)
        low = ((self.low[at >> 3] >> (at & 7).astype("u1")) & 1).astype("i8") << np.arange(self.low_bits)
        return (high << self.low_bits) + low.sum(axis=-1)


def write_block(order: int, doc_ids: list[int | None], ids: list[np.ndarray], width: int) -> bytes:
    """One block from documents in ascending order, those without a number last."""
    numbers = np.array([x for x in doc_ids if x is not None], "i8")
    first, spread = (int(numbers[0]), int(numbers[-1] - numbers[0])) if len(numbers) else (0, 0)
    tokens = np.concatenate(ids).astype(f"<u{width}")
    head = np.array([order, len(ids), len(tokens), len(ids) - len(numbers), width, first, spread], "<i8")
    return b"".join([MAGIC, head.tobytes(), EliasFano.encode(numbers - first),
                     EliasFano.encode(np.cumsum([len(x) for x in ids], dtype="i8")), tokens.tobytes()])


class TokenBlock:
    """A block as read from its file: ``block[i]`` is the ids of its document i."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("not a token file")
        head = np.frombuffer(content, "<i8", 7, 8).tolist()
        self.order, self.documents, self.tokens, self.nulls, width, self.first, spread = head
        rest = np.frombuffer(content, "u1", offset=64)
        self.numbers = EliasFano(self.documents - self.nulls, spread, rest)
        self.ends = EliasFano(self.documents, self.tokens, rest[self.numbers.size:])
        self.ids = np.frombuffer(content, f"<u{width}", self.tokens, 64 + self.numbers.size + self.ends.size)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[int(self.ends.select(i - 1)) if i else 0:int(self.ends.select(i))]

    def all(self, together: int = 10_000) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's number, the ids before it in the block, and its own ids."""
        start, numbered = 0, self.documents - self.nulls
        for at in range(0, self.documents, together):
            places = np.arange(at, min(at + together, self.documents))
            numbers = (self.first + self.numbers.select(places[places < numbered])).tolist()
            numbers += [None] * (len(places) - len(numbers))
            for number, end in zip(numbers, self.ends.select(places).tolist()):
                yield number, start, self.ids[start:end]
                start = end


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, block_tokens: int = 2_000_000,
                      partitions: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, add ``end_id`` to it and write the ids to files under the new folder ``path``.

    A file holds whole documents with ``block_tokens`` ids or a little more.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = worker_encoder(tokenizer)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        order, doc_ids, ids, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc, doc_tokens in zip(batch["id"].to_pylist(), encoder.encode(batch["text"], end_id)):
                if held >= block_tokens or ids and doc is not None and doc - doc_ids[0] >= 1 << 62:
                    yield pa.RecordBatch.from_pydict({"block": [write_block(order, doc_ids, ids, width)]})
                    order, doc_ids, ids, held = order + 1, [], [], 0
                doc_ids.append(doc)
                ids.append(doc_tokens)
                held += len(doc_tokens)
        if ids:
            yield pa.RecordBatch.from_pydict({"block": [write_block(order, doc_ids, ids, width)]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    by = F.col("id").asc_nulls_last()
    ranged = rows.repartitionByRange(partitions, by) if partitions else rows.repartitionByRange(by)
    # Spark's text sink writes the bytes as they are, a row a file, and commits each task's files once.
    (ranged.sortWithinPartitions(by, "text").mapInArrow(blocks, "block binary")
     .select(F.col("block").cast("string")).write.option("maxRecordsPerFile", 1).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold: ``block, doc_id, n_tokens, block_start, ids_crc32`` for each document.

    ``block`` is the block's order and ``block_start`` the ids before the
    document in it; ``ids_crc32`` is that of its ids as 32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        for batch in batches:
            for content in batch["content"].to_pylist():
                block = TokenBlock(content)
                rows = [(block.order, doc, len(ids), start, zlib.crc32(ids.astype("<u4")))
                        for doc, start, ids in block.all()]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)],
                                                 ["block", "doc_id", "n_tokens", "block_start", "ids_crc32"])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        read, "block long, doc_id long, n_tokens long, block_start long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to token files in ascending order of ``doc_id``, and each document's place in them.

    Null texts are empty: one end token.  Documents without a ``doc_id`` come
    last, repeated rows are written each time, and an empty table gives no rows.
    """
    path = RunFolder(spark, "token_files").sub("tokens")
    write_token_files(read_table(spark, data_dir, "documents"), path, read_tokenizer("byte_bpe_50k.json"))
    rows = read_token_files(spark, path)
    blocks = rows.groupBy("block").agg(F.sum("n_tokens").alias("tokens"))  # a row a file
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("block", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return rows.join(starts, "block").select(
        "doc_id", (F.col("before") + F.col("block_start")).alias("start"), "n_tokens", "ids_crc32")
