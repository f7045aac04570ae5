"""A quality score for texts: logistic regression over hashed word n-grams.

Words and runs of marks are hashed, alone and in pairs, into a fixed number of
weights.  The model is trained row by row with follow-the-regularised-leader
steps, which keep rare n-grams at zero, on a bounded sample of labelled texts.
A text's score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.language import fold
from heldout.sources.tables import read_table

FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
REPEATED = 1  # stands for a word that was one of the two before it


class WordGrams:
    """Sparse unit vectors of texts: hashed words, runs of marks and their pairs, by how often they occur."""

    def __init__(self, bits: int):
        self.shift = np.uint64(64 - bits)
        self.kind = np.ones(256, "u1")  # 0 white space, 1 letters and digits, 2 marks
        self.kind[[9, 10, 11, 12, 13, 32]] = 0
        self.kind[[x for x in range(33, 127) if not chr(x).isalnum()]] = 2
        self.powers = self.inverses = np.ones(1, "u8")

    def _reach(self, length: int) -> None:
        if len(self.powers) < length:
            steps = np.full(2 * length, FACTOR, "u8"), np.full(2 * length, pow(FACTOR, -1, 1 << 64), "u8")
            for x in steps:
                x[0] = 1
            self.powers, self.inverses = (np.cumprod(x, dtype="u8") for x in steps)

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), "u1")
        self._reach(len(data) + 1)
        kinds = self.kind[data]
        bounds = np.flatnonzero(np.diff(kinds, prepend=255, append=255))
        starts, ends = bounds[:-1], bounds[1:]
        kind = kinds[starts]
        starts, ends, kind = starts[kind > 0], ends[kind > 0], kind[kind > 0]
        sums = np.concatenate([np.zeros(1, "u8"), np.cumsum((data + np.uint64(7)) * self.powers[:len(data)], dtype="u8")])
        words = (sums[ends] - sums[starts]) * self.inverses[starts]
        again = np.zeros(len(words), bool)
        for back in (1, 2):
            again[back:] |= words[back:] == words[:-back]
        words[again & (kind == 1)] = REPEATED
        grams = np.concatenate([words, words[:-1] * np.uint64(31) + words[1:] + np.uint64(5)]) if len(words) else words
        grams = (grams ^ grams >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        places, counts = np.unique((grams >> self.shift).astype("i8"), return_counts=True)
        return places, counts / np.sqrt(np.square(counts, dtype="f8").sum() or 1)


def follow_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], bits: int, passes: int = 4, rate: float = 1.0,
                  l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """The weights after ``passes`` over rows of places, values and label; the last weight is the constant."""
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((1 + np.sqrt(n[at])) / rate + l2)

    for _ in range(passes):
        for places, values, label in rows:
            at, x = np.append(places, 1 << bits), np.append(values, 0.3)
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] += slope - (np.sqrt(n[at] + slope ** 2) - np.sqrt(n[at])) / rate * w
            n[at] += slope ** 2
    return weights(slice(None))


def learn_quality(docs: DataFrame, labels: DataFrame, bits: int = 18, most_rows: int = 20_000) -> np.ndarray:
    """Weights for ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs``, from at most ``most_rows`` of them.

    Labels without a number or a quality are not used.  Without labels all
    weights are 0, which scores every text 0.5.
    """
    order = F.xxhash64(F.lit("sample"), "doc_id")
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality", order.alias("order"))
              .orderBy("order", "doc_id", "quality").limit(most_rows))

    def fit(rows: pa.Table) -> pa.Table:
        grams = WordGrams(bits)
        rows = rows.sort_by([("order", "ascending"), ("doc_id", "ascending"), ("quality", "ascending")])
        weights = follow_leader([(*grams(text.as_py()), label.as_py())
                                 for text, label in zip(rows["text"], rows["quality"])], bits)
        return pa.table({"weights": [weights.astype("<f4").tobytes()]})

    sample = docs.select("doc_id", "text", F.lit(0).alias("model")).join(F.broadcast(chosen), "doc_id")  # most_rows at most
    found = sample.groupBy("model").applyInArrow(fit, "weights binary").first()
    return np.frombuffer(found["weights"], "<f4") if found else np.zeros((1 << bits) + 1, "f4")


def with_quality(docs: DataFrame, weights: np.ndarray, bits: int = 18, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1; null and empty texts get that of the constant alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # 2^bits numbers

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, w = WordGrams(bits), shared.value
        for batch in batches:
            sums = [float(w[places] @ values) for places, values in map(grams, batch[text_col].to_pylist())]
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums, "f8") + 0.3 * float(w[-1]), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, name])

    return docs.mapInArrow(add, docs.withColumn(name, F.lit(0.0)).schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from labels of two thirds: ``doc_id, held_out, score, predicted``."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    weights = learn_quality(docs, labels.where(fold(F.col("doc_id")) != 1))
    held_out = F.coalesce(fold(F.col("doc_id")) == 1, F.lit(False)).alias("held_out")
    return with_quality(docs.select("doc_id", held_out, "text"), weights).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
