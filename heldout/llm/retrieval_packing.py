"""Token sequences of related documents, without padding.

Documents that share words are packed together, so that a model sees related
text in one window.  A document's first tokens fill windows of their own; what
is left of it joins a shard of similar texts.  There, the longest text left is
the seed of the next window.  An inverted index with BM25 weights, over token
ids as terms, returns the seed's nearest texts, and those not placed yet fill
the window, best first.  The last one is cut where the window ends and its rest
goes back to the shard.

Texts are sorted by four minimum hashes of their tokens and cut into shards in
that order, so a shard holds similar texts and a common text fills many shards.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.encoding import read_tokenizer, worker_encoder
from heldout.session import RunFolder
from heldout.sources.tables import read_table

PLACED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
PLACED_NAMES = [field.split()[0] for field in PLACED.split(", ")]
HASHES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], "<u4")  # odd factors, one a hash


class LexicalIndex:
    """An inverted index over the token ids of some texts, with BM25 weights.

    ``rarity`` is each token's weight by its number of documents, ``average``
    the mean length of a text.
    """

    def __init__(self, texts: list[np.ndarray], rarity: np.ndarray, average: float, k1: float = 1.2, b: float = 0.75):
        self.count, lengths = len(texts), np.array([len(text) for text in texts])
        pairs, times = np.unique(np.concatenate(texts).astype("i8") * self.count + np.repeat(np.arange(self.count), lengths),
                                 return_counts=True)
        tokens, self.texts = np.divmod(pairs, self.count)
        self.weights = rarity[tokens] * times * (k1 + 1) / (times + k1 * (1 - b + b * lengths[self.texts] / average))
        new = np.diff(tokens, prepend=-1) > 0
        self.lists, self.bounds = np.cumsum(new) - 1, np.append(np.flatnonzero(new), len(pairs))
        self.by_text = np.argsort(self.texts, kind="stable")  # the postings of each text
        self.text_bounds = np.concatenate([[0], np.cumsum(np.bincount(self.texts, minlength=self.count))])

    def scores(self, text: int, terms: int) -> np.ndarray:
        """The BM25 score of every text for the ``terms`` most telling tokens of one."""
        own = self.by_text[self.text_bounds[text]:self.text_bounds[text + 1]]
        if len(own) > terms:
            own = own[np.argpartition(-self.weights[own], terms)[:terms]]
        lists = self.lists[own]
        spans = [slice(a, b) for a, b in zip(self.bounds[lists].tolist(), self.bounds[lists + 1].tolist())]
        return np.bincount(np.concatenate([self.texts[s] for s in spans]),
                           np.concatenate([self.weights[s] for s in spans]), self.count)


def related_windows(texts: list[np.ndarray], rarity: np.ndarray, average: float, length: int,
                    terms: int = 24) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Full windows of ``length`` tokens, and the rest, which fills none.

    Both hold parts of texts as ``(text, first token, end)``.
    """
    index, windows = LexicalIndex(texts, rarity, average), []
    ends = np.array([len(text) for text in texts])
    left, total = ends.copy(), int(ends.sum())
    for seed in np.argsort(-ends, kind="stable").tolist():
        while left[seed] and total >= length:
            window, room, near = [], length, np.array([seed])
            while room:
                near = near[left[near] > 0]
                if not len(near):  # the seed is placed, or no text that shares a token with it is left
                    near = np.flatnonzero(left)
                    scores = index.scores(seed, terms)[near]
                    if len(window) == 1 and scores.any():
                        near, scores = near[scores > 0], scores[scores > 0]
                    near = near[np.argsort(-scores, kind="stable")]
                fits = near[left[near] <= room]
                text = int(fits[0] if len(fits) else near[0])
                part = min(room, int(left[text]))
                first = int(ends[text] - left[text])
                window.append((text, first, first + part))
                left[text] -= part
                room -= part
            windows.append(window)
            total -= length
    return windows, [(i, int(ends[i] - left[i]), int(ends[i])) for i in np.flatnonzero(left).tolist()]


def powers_of_two(parts: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """The parts cut into windows whose lengths are different powers of two."""
    total = sum(end - first for _, first, end in parts)
    parts = parts[::-1]
    for bit in reversed(range(total.bit_length())):
        window, room = [], total & 1 << bit
        while room:
            text, first, end = parts.pop()
            cut = min(end, first + room)
            if cut < end:
                parts.append((text, cut, end))
            window.append((text, first, cut))
            room -= cut - first
        if window:
            yield window


def cut_full_windows(docs: DataFrame, tokenizer: str, length: int, end_id: int, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The pieces of ``length`` tokens that each document fills alone, and its rest with the token ids.

    ``rest`` holds the ids of a piece shorter than ``length`` as 32-bit numbers
    and is null for others; ``likeness`` orders such pieces by their tokens.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["id"].to_pylist(), encoder.encode(batch["text"], end_id)):
                for at in range(0, len(ids), length):
                    part = ids[at:at + length]
                    if len(part) == length:
                        rows.append((doc, at, length, len(ids), zlib.crc32(part), None, None))
                    else:
                        least = ((part[:, None] * HASHES) >> 16).min(axis=0).astype("i8")
                        likeness = int((least << np.array([47, 31, 15, 0])).sum())
                        rows.append((doc, at, len(part), len(ids), None, likeness, part.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.binary() if name == "rest" else pa.int64()) for name, column in zip(names, zip(*rows))], names)

    schema = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long, likeness long, rest binary"
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


def token_rarity(rests: DataFrame, vocabulary: int) -> tuple[np.ndarray, float]:
    """BM25's weight of each token over all rows of ``rests``, and the mean number of tokens in a row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary + 2)
        for batch in batches:
            for rest in batch["rest"]:
                ids = np.frombuffer(rest.as_buffer(), "<u4")
                total[np.unique(ids)] += 1
                total[-2:] += 1, len(ids)
        yield pa.RecordBatch.from_pydict({"total": pa.array([total], pa.list_(pa.float64()))})

    total = rests.select("rest").mapInArrow(count, "total array<double>").select(
        Summarizer.sum(array_to_vector("total"))).first()[0].toArray()
    rows, tokens = total[-2:]
    return np.log1p((rows - total[:-2] + 0.5) / (total[:-2] + 0.5)), max(tokens, 1) / max(rows, 1)


def pack_related(spark: SparkSession, docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
                 shard_tokens: int = 1_500_000, shard_texts: int = 5000) -> DataFrame:
    """Every token of every document in one sequence of at most ``length`` tokens, next to related text.

    Needs the columns ``doc_id`` and ``text``; others are ignored.  A document
    is its text's ids and ``end_id``; a null or empty text has only the latter.
    Returns a row per piece of a document: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset``.  All sequences are full, but for a few
    per task whose lengths are smaller powers of two.  Rows with a null
    ``doc_id`` are packed like others, repeated rows each get their place, equal
    scores go to the text that comes first in its shard, and no rows give no
    pieces.  ``shard_tokens`` and ``shard_texts`` bound a shard's memory.
    """
    from tokenizers import Tokenizer

    pieces = RunFolder(spark, "retrieval_packing").table(cut_full_windows(docs, tokenizer, length, end_id), "pieces")
    rests = pieces.where("rest IS NOT NULL")
    vocabulary = max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1)
    rarity, average = token_rarity(rests, vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sequence = TaskContext.get().partitionId() << 32
        shard: list[tuple[int | None, int, int, np.ndarray]] = []  # document, start, its tokens, ids

        def placed(windows: list[list[tuple[int, int, int]]]) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for window in windows:
                offset = 0
                for text, first, end in window:
                    doc, start, tokens, ids = shard[text]
                    rows.append((doc, start + first, end - first, zlib.crc32(ids[first:end]), tokens, sequence, offset))
                    offset += end - first
                sequence += 1
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], PLACED_NAMES)

        held = 0
        for batch in batches:
            for doc, start, tokens, rest in zip(*(batch[name].to_pylist() for name in ("doc_id", "start", "doc_tokens", "rest"))):
                shard.append((doc, start, tokens, np.frombuffer(rest, "<u4")))
                held += len(rest) // 4
                if held >= shard_tokens or len(shard) >= shard_texts and held >= length:
                    windows, others = related_windows([row[3] for row in shard], rarity, average, length)
                    yield placed(windows)
                    shard = [(shard[i][0], shard[i][1] + a, shard[i][2], shard[i][3][a:b]) for i, a, b in others]
                    held = sum(len(row[3]) for row in shard)
        if shard:
            windows, others = related_windows([row[3] for row in shard], rarity, average, length)
            yield placed(windows + list(powers_of_two(others)))

    order = ["likeness", "doc_id", "start", "rest"]
    packed = (rests.select("likeness", "doc_id", "start", "doc_tokens", "rest").repartitionByRange(*order[:3])
              .sortWithinPartitions(*order).mapInArrow(pack, PLACED))
    alone = pieces.where("rest IS NULL").select(
        *PLACED_NAMES[:5], (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone)


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens next to lexically related ones, one row per piece."""
    return pack_related(spark, read_table(spark, data_dir, "documents"), read_tokenizer("byte_bpe_50k.json"))
