"""Packing by lexical retrieval: every token in one place, full windows, related texts together."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from heldout.llm import retrieval_packing
from heldout.llm.encoding import read_tokenizer

TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents on four subjects with words of their own, copies, a long text and odd rows."""
    draw = random.Random(5)
    words = [["".join(draw.choice("abcdefghijklm") for _ in range(6)) for _ in range(80)] for _ in range(4)]
    out = [(i, " ".join(draw.choices(words[i % 4], k=draw.randint(5, 250)))) for i in range(400)]
    return [*out, (900, " ".join(draw.choices(words[0], k=9000))), (901, None), (902, ""), (903, out[7][1]), out[8], out[8],
            (None, "a text without a number"), *[(1000 + i, "the same words each time") for i in range(600)]]


def test_every_token_is_placed_once_in_full_windows_of_related_text(spark, rows):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, sequence_id int, rest string")
    pieces = retrieval_packing.pack_related(spark, docs.repartition(6), read_tokenizer(TOKENIZER), shard_tokens=30_000).toPandas()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    windows = pieces.groupby("sequence_id")
    assert (pieces["offset"] == windows["length"].cumsum() - pieces["length"]).all()
    lengths = windows["length"].sum()
    assert ((lengths == 2048) | (lengths & (lengths - 1) == 0) & (lengths < 2048)).all()
    assert (lengths < 2048).sum() <= 11 * 8  # a few for each task

    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER))
    expected = defaultdict(list)
    for i, text in rows:
        expected[i].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
    once = pieces[(pieces["doc_id"] != 8) & pieces["doc_id"].notna()].sort_values("start")
    for i, part in once.groupby("doc_id"):
        ids, at = expected[i][0], 0
        for piece in part.itertuples():
            assert piece.start == at and piece.doc_tokens == len(ids)
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(np.array(ids[piece.start:at], "<u4").tobytes())
        assert at == len(ids)
    assert pieces["length"].sum() == sum(len(ids) for found in expected.values() for ids in found)

    subject = once[once["doc_id"] < 400].assign(subject=once["doc_id"] % 4).groupby("sequence_id")["subject"]
    assert (subject.nunique() == 1).mean() > 0.6  # by chance, almost none


def test_no_rows_give_no_pieces(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert retrieval_packing.pack_related(spark, docs, read_tokenizer(TOKENIZER)).count() == 0


def test_index_scores_equal_the_formula():
    texts = [np.array(t, "<u4") for t in ([1, 2, 2, 3], [2, 4], [5], [3, 3, 3, 1, 6, 7])]
    rarity, average = np.arange(8) / 10, 3.0
    index = retrieval_packing.LexicalIndex(texts, rarity, average)
    for seed, text in enumerate(texts):
        expected = [sum(rarity[t] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(other) / average))
                        for t in set(text.tolist()) if (n := (other == t).sum())) for other in texts]
        assert np.allclose(index.scores(seed, 10), expected)
