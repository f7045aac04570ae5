"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up tables."""

from __future__ import annotations

import functools
import hashlib
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heldout.llm import exact_copies, language, line_copies, mixing, near_copies, neighbours, packing, quality, repeats, token_files
from heldout.llm.encoding import TextEncoder, read_tokenizer, worker_encoder
from heldout.session import RunFolder

# "text_sha256", "size" and "block" are no columns that the operators may trip over.
SCHEMA = "doc_id long, text string, lang string, source string, text_sha256 string, size int, block int"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near and exact copies, nulls, blanks, a long text, and a repeated row."""
    draw = random.Random(7)
    words = ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(300)]
    texts = ["\n".join(" ".join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(draw.randint(1, 5))) for _ in range(150)]
    texts += [texts[3], texts[3].replace(" ", "  "), texts[5] + " zz", texts[6][20:] + texts[7][:200], "", None, " \n ", "12 !?"]
    texts += [" ".join(draw.choices(words, k=20_000)), texts[8].replace(texts[8].split()[4], "new", 1)]
    out = [(i, t, draw.choice(["x", "y", None]), draw.choice(["a", "b", "b", None]), "s", 1, 2) for i, t in enumerate(texts)]
    return [*out, out[9], (None, texts[10], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def order(row):
    return (row[0] is None, row[0] or 0)


@functools.cache
def plain_tokenizer(name):
    """The tokenizers library's own; special tokens in a text are ordinary characters."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def plain_ids(name, texts):
    tokenizer = plain_tokenizer(name)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_tokenizers_ids(rows, name):
    texts = ["", "  a  b \n\n c\t", "it's  's x\r\n", "don't-stop 12½ x² _a_", None, "Ünï  　x y ", "a" * 300 + " " * 40 + "b",
             "x\x85y \u2003z ×é÷a. «É» (é).\n'll|\n|\n", "<|endoftext|> hi", "中文 字 かな。", "İzmir alpha beta", "", *[row[1] for row in rows]]
    expected = plain_ids(name, texts)
    for encoder in (TextEncoder(read_tokenizer(name)), TextEncoder(read_tokenizer(name), keep=3, window=1700)):
        for _ in range(2):
            assert [x.tolist() for x in encoder.encode(texts, 7)] == [ids + [7] for ids in expected]
        assert encoder.encode([]) == [] and [len(x) for x in encoder.encode([None, ""])] == [0, 0]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aé×ßZ9 \n\t\r'.,s|-_\u3000\u2009¿«日\x00\u0301")), max_size=4))
def test_encoder_parts_words_where_the_tokenizers_do(name, texts):
    assert [x.tolist() for x in worker_encoder(read_tokenizer(name)).encode(texts)] == plain_ids(name, texts)


def test_exact_copies_match_a_dictionary(spark, docs, rows, empty):
    groups = {}
    for row in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or ""), []).append(row[0])
    expected = {hashlib.sha256(t.encode()).hexdigest(): (min((i for i in ids if i is not None), default=None), len(ids))
                for t, ids in groups.items()}
    assert {r[0]: (r[1], r[2]) for r in exact_copies.text_classes(docs, held_bytes=2000).collect()} == expected
    kept = exact_copies.drop_exact_copies(spark, docs)
    assert kept.columns == docs.columns and kept.count() == len(expected)
    assert exact_copies.drop_exact_copies(spark, empty).count() == 0


def test_near_copies_match_all_pairs(spark, docs, empty):
    marks = np.random.default_rng(1).integers(0, 1 << 62, 300)
    marks = np.unique(np.concatenate([marks, marks[:80] ^ 1, marks[:60] ^ 0b110 << 30, marks[:40] ^ (1 << 50 | 2)]))
    table = spark.createDataFrame([(i, int(x)) for i, x in enumerate(marks)], "doc_id long, fingerprint long")
    label = np.arange(len(marks))
    for _ in range(20):
        for i, x in enumerate(marks):
            near = np.bitwise_count(marks ^ x) <= 2
            label[near] = label[near].min()
    found = near_copies.near_copy_groups(table, RunFolder(spark, "test")).collect()
    assert {r["fingerprint"]: r["component_id"] for r in found} == dict(zip(marks.tolist(), label.tolist()))
    kept = near_copies.drop_near_copies(spark, docs)
    assert kept.columns == docs.columns and 100 < kept.count() < docs.count()
    assert near_copies.drop_near_copies(spark, empty).count() == 0


def test_repeated_passages_match_all_windows(spark, docs, rows, empty):
    windows = {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        for p in range(len(data) - 49):
            windows.setdefault(data[p:p + 50], []).append(repeats.NO_ID if i is None else i)
    expected = []
    for i, text, *_ in rows:
        data, number = (text or "").encode(), repeats.NO_ID if i is None else i
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if min(windows[data[p:p + 50]]) < number:
                gone[p:p + 50] = True
        expected.append((i, bytes(np.frombuffer(data, "u1")[~gone])))
    found = repeats.repeated_passages(docs, RunFolder(spark, "test")).select("doc_id", "kept").collect()
    assert sorted(((r[0], bytes(r[1])) for r in found), key=order) == sorted(expected, key=order)
    assert repeats.repeated_passages(empty, RunFolder(spark, "test")).count() == 0


def test_repeated_lines_match_all_pairs(spark, docs, rows, empty):
    lines = sorted({(i is None, i or 0, k, tuple(line.split())) for i, text, *_ in rows
                    for k, line in enumerate((text or "").split("\n")) if line.split()})
    expected = {(None if none else i, k) for at, (none, i, k, words) in enumerate(lines) if any(
        words == other or (line_copies.one_edit(words, other) if min(len(words), len(other)) >= 5
                           else line_copies.one_edit(" ".join(words), " ".join(other)))
        for *_, other in lines[:at])}
    found = line_copies.repeated_lines(docs, RunFolder(spark, "test"))[1].collect()
    assert {(r["doc_id"], r["line"]) for r in found} == expected
    assert line_copies.repeated_lines(empty, RunFolder(spark, "test"))[1].count() == 0


def test_lines_with_words_added_repeat_the_line_without_them(spark):
    texts = ["x a b c d e f", "a b c d e f", "a b c d e f y", "a b c z d e f"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = line_copies.repeated_lines(docs, RunFolder(spark, "test"))[1].collect()
    assert {r["doc_id"]: r["first_doc"] for r in found} == {1: 0, 2: 1, 3: 1}


def test_short_lines_repeat_up_to_one_character(spark):
    texts = ["Chapter one", "Chapter  ones", "天地玄黄宇宙洪荒", "天地玄宇宙洪荒", "天地\u3000宇宙洪荒", "a-b cd ef gh", "a b cd ef gh", "\u3000", "Chapters on"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = line_copies.repeated_lines(docs, RunFolder(spark, "test"))[1].collect()
    assert {r["doc_id"]: r["first_doc"] for r in found} == {1: 0, 3: 2, 4: 3, 6: 5}


def test_packing_places_every_piece_once(spark, docs, empty):
    pieces = packing.pack_documents(spark, docs).toPandas()
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert (part["offset"] == part["length"].cumsum() - part["length"]).all() and part["length"].sum() <= 2048
    assert pieces["sequence_id"].nunique() <= -(-pieces["length"].sum() // 2048) + 1
    assert (pieces["piece"] == 0).sum() == docs.count()
    assert packing.pack_documents(spark, empty).count() == 0


def test_token_files_give_all_ids_back(spark, docs, rows, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "tokens"), read_tokenizer("byte_bpe_50k.json"), block_tokens=3000)
    ids = [np.array(x + [0], "<u4").tobytes() for x in plain_ids("byte_bpe_50k.json", [row[1] for row in rows])]
    found = {}
    for name in os.listdir(tmp_path / "tokens"):
        if name.startswith("part"):
            block = token_files.TokenBlock((tmp_path / "tokens" / name).read_bytes())
            assert all((block[i] == x).all() for i, (_, _, x) in enumerate(block.all()))
            found[block.order] = [(doc, x.astype("<u4").tobytes()) for doc, _, x in block.all()]
    in_order = [x for _, block in sorted(found.items()) for x in block]
    assert len(found) > 3 and in_order == sorted(in_order, key=order)
    assert sorted(in_order, key=str) == sorted(((row[0], x) for row, x in zip(rows, ids)), key=str)


def test_mix_meets_its_targets(spark, docs, empty):
    folder = RunFolder(spark, "test")
    some = docs.where("text is null or length(text) < 20000")  # one text beyond its source's target can't come near it
    sizes = folder.table(mixing.measured(some).select("doc_id", "source", "_size", "_draw"), "sizes")
    taken = mixing.with_shards(sizes, *mixing.plan_blocks(sizes, folder, block_documents=20))
    by_source = taken.groupBy("source").agg(F.sum(F.col("_size") * F.size("_shards")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r["taken"] - r["target"]) <= 0.1 * r["target"] + 30 for r in by_source.collect())
    assert taken.agg(F.max(F.size("_shards"))).first()[0] <= 3
    mixed = mixing.mix_sources(spark, docs)
    assert mixed.columns == docs.columns and mixed.exceptAll(mixing.mix_sources(spark, docs)).count() == 0
    assert mixing.mix_sources(spark, empty).count() == 0


def test_a_long_text_leaves_room_for_short_ones(spark):
    folder = RunFolder(spark, "test")
    sizes = folder.table(spark.range(61 * 30).select(
        F.concat(F.lit("s"), F.col("id") % 30).alias("source"), F.when(F.col("id") < 30, 900).otherwise(20).cast("long").alias("_size"),
        F.xxhash64("id").alias("_draw")), "sizes")
    for block_documents in (1000, 20):
        taken = mixing.with_shards(sizes, *mixing.plan_blocks(sizes, RunFolder(spark, "test"), block_documents=block_documents))
        by_source = taken.groupBy("source").agg(F.sum(F.col("_size") * F.size("_shards")).alias("taken"), F.first("target").alias("target"))
        assert all(abs(r["taken"] - r["target"]) <= 20 for r in by_source.collect())


def test_larger_tables_are_mixed_to_more_shards(spark, docs):
    sizes = spark.createDataFrame([(30 << 30,), (None,)], "_bytes long")
    assert mixing.shard_levels(sizes) == 8 and mixing.shard_levels(sizes.limit(0)) == 4
    assert mixing.mix_sources(spark, docs).rdd.getNumPartitions() == 16


def test_neighbours_reach_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(600, 16)).astype("f4").astype("f8")
    vectors[50:80] = vectors[50]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, [1.0] * 16)],
        "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), RunFolder(spark, "test"), 10, most_rows=250).collect()
    hits = 0
    for i in range(0, 600, 20):
        scores = np.where(np.arange(600) == i, -np.inf, (vectors * vectors[i]).sum(axis=1))
        hits += len(set(np.lexsort((np.arange(600), -scores))[:10]) & {r["vec_id"] for r in found if r["query_id"] == i})
    assert len(found) == 300 and hits >= 270


def test_neighbour_graphs_stay_in_their_tasks(spark):
    vectors = np.random.default_rng(4).normal(size=(2000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    folder = RunFolder(spark, "test")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 500 = 0"), folder, 5, most_rows=700).collect()
    assert len(found) == 20
    stored = sum(path.stat().st_size for path in Path(folder.path.removeprefix("file:")).rglob("*.parquet"))
    assert stored < vectors.nbytes / 10  # the answers alone, no copy of the vectors for each block of queries


def test_texts_stay_if_no_language_is_given(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !?", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in language.known_language_only(spark, docs).collect()] == [1]


def test_grams_of_grouped_texts_match_a_plain_count():
    # Made-up texts for the test: several scripts, numbers that are no letters, control characters and empty texts.
    texts = ["Two  words, two WORDS", None, "", " ", "1 2 3", "\u00bd \u00b2", "\u00bd a", "_a_b_", "\u0130stanbul", "\u6f22\u5b57 \U0001f600 \U00010400x",
             "\0a\0\0b", "a", *("".join(map(chr, range(0x4e00 + 90 * i, 0x4e90 + 90 * i))) for i in range(220)), "long text " * 9_000, "end"] * 2
    words = [group_words for group in language.groups(texts) for group_words in language.letters_only(group)]
    assert len(words) == len(texts)
    for first in range(0, len(texts), language.TEXTS):
        part = words[first:first + language.TEXTS]
        place, grams, counts = language.count_grams(part)
        for k, text in enumerate(texts[first:first + language.TEXTS]):
            plain = " ".join(re.findall(r"[^\W\d_]+", (text or "").lower()))
            plain = f" {plain} " if any(map(str.isalpha, plain)) else ""
            assert "".join(map(chr, part[k])) == plain
            expected = Counter(sum(ord(c) << 21 * i for i, c in enumerate(reversed(plain[at:at + n])))
                               for n in (1, 2, 3) for at in range(len(plain) - n + 1))
            assert list(zip(grams[place == k].tolist(), counts[place == k].tolist())) == sorted(expected.items())


def test_language_of_a_text_does_not_depend_on_its_neighbours(spark):
    # Made-up rows for the test: a repeated row, a null, and texts without letters between others.
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (2, "der Hund und die Katze", "de"), (3, None, "en"),
            (4, "12, 34!", None), (5, "the hound", None), (6, "", "de"), (7, "und", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs, 40)
    together = [tuple(r) for r in language.with_language(docs.coalesce(1), profiles, 40).select("doc_id", "lang_pred", "score").collect()]
    alone = [tuple(r) for r in language.with_language(docs.repartition(8, "doc_id"), profiles, 40).select("doc_id", "lang_pred", "score").collect()]
    assert sorted(together) == sorted(alone) and len(together) == len(rows)
    assert {k: lang for k, lang, _ in together} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "en", 6: "und", 7: "de"}
    assert {score for _, lang, score in together if lang == "und"} == {0.0}
    assert {r.lang_pred for r in language.with_language(docs, {}).collect()} == {"und"}


def test_language_and_quality_on_unseen_texts(spark, empty):
    draw = random.Random(5)

    def text(words, end=""):
        return " ".join(draw.choice(words) + end for _ in range(40))

    rows = [(i, text(["der", "und", "nicht", "auch"]) if i % 2 else text(["the", "and", "with", "have"], "###" if i % 3 else ""),
             "de" if i % 2 else "en", int(i % 2 == 1 or i % 3 == 0)) for i in range(240)]
    docs = spark.createDataFrame([*rows, (240, None, "en", None), (241, "12 !?", None, 0)], "doc_id long, text string, lang string, quality int")
    found = language.with_language(docs, language.learn_profiles(docs.where("doc_id < 120"))).collect()
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 240 else "und") and 0 <= r["score"] <= 1 for r in found)
    scored = quality.with_quality(docs, quality.learn_quality(docs, docs.where("doc_id < 120"))).where("doc_id between 120 and 239").collect()
    assert np.mean([(r["score"] >= 0.5) == (r["quality"] == 1) for r in scored]) > 0.95
    assert language.known_language_only(spark, empty).count() == 0
    assert quality.with_quality(empty, quality.learn_quality(empty, docs.limit(0))).count() == 0


def test_stages_keep_columns_named_like_their_own_helpers(spark, rows):
    names = ["_lang", "_score", "_keep_id", "_rows", "_fingerprint", "_text_sha256", "_FINGERPRINT_", "__rows", "_row"]
    docs = spark.createDataFrame([(*row[:4], *names) for row in rows], ", ".join(
        ["doc_id long, text string, lang string, source string", *[f"{name} string" for name in names]]))
    for stage in (language.known_language_only, exact_copies.drop_exact_copies, near_copies.drop_near_copies, mixing.mix_sources):
        kept = stage(spark, docs)
        assert kept.columns == docs.columns
        assert kept.select(*names).distinct().collect() == [tuple(names)] and kept.count() > 50
