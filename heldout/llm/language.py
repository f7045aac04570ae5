"""The language of a text, from the ranks of its character n-grams.

A language's profile is its most frequent n-grams of one to three characters in
order.  A text is compared with each profile by the out-of-place distance: how
far the text's own most frequent n-grams lie from their places in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heldout.llm.columns import free_names
from heldout.sources.tables import read_table

UNKNOWN = "und"


# Texts are handled together up to so many characters: many calls on short arrays cost more than few on longer ones,
# and arrays that outgrow a core's cache are slow again.
CHARACTERS, TEXTS = 60_000, 256


def groups(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in lower case, in order, in groups that end with the text that fills them; null counts as empty."""
    group: list[str] = []
    length = 0
    for text in texts:
        group.append((text or "").lower())
        length += len(group[-1])
        if length >= CHARACTERS or len(group) == TEXTS:
            yield group
            group, length = [], 0
    if group:
        yield group


def letters_only(texts: list[str]) -> list[np.ndarray]:
    """The character codes of each text's words, one space around each word; empty if the text has no letters."""
    spaced = [f" {text} " for text in texts]
    codes = np.frombuffer("".join(spaced).encode("utf-32-le", "surrogatepass"), "<u4")
    seen = np.flatnonzero(np.bincount(codes))
    in_word, letter = np.zeros((2, seen[-1] + 1), bool)
    in_word[seen] = [chr(c).isalnum() and not chr(c).isdecimal() for c in seen]
    letter[seen] = [chr(c).isalpha() for c in seen]
    starts = np.cumsum([0, *map(len, spaced)])[:-1]
    kept = in_word[codes]
    codes = np.where(kept, codes, 32)
    kept[1:] |= kept[:-1]  # the first of the spaces behind a word
    kept[starts] = True
    lengths = np.add.reduceat(kept, starts, dtype=int)
    has_letters = np.logical_or.reduceat(letter[codes], starts)
    words = np.split(codes[kept], np.cumsum(lengths)[:-1])
    return [text if found else text[:0] for text, found in zip(words, has_letters)]


def count_grams(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three characters of each text: the text's place, the n-gram as a number, its count.

    The n-grams of a text come in the order of their numbers.  Only those of
    three characters are sorted; the shorter ones are their beginnings.  At
    most ``TEXTS`` texts fit, so that a text's place and an n-gram are one number.
    """
    codes = np.concatenate([part for text in texts for part in (text, np.zeros(2, "<u4"))])  # zeros part the texts
    seen = np.flatnonzero(np.bincount(codes))
    bits = len(seen).bit_length()  # 18 at most, as Unicode has fewer than 2^18 letters
    kind = "i4" if len(texts).bit_length() + 3 * bits < 32 else "i8"  # an alphabet of usual size sorts faster
    ranks = np.zeros(seen[-1] + 1, kind)
    ranks[seen] = np.arange(len(seen))
    one = ranks[codes]
    grams = np.repeat(np.arange(len(texts), dtype=kind), [len(text) + 2 for text in texts])[:-2]
    for following in (one[:-2], one[1:-1], one[2:]):
        grams = grams << bits | following
    grams = grams[one[:-2] > 0]
    grams.sort()
    found, at, end = [], np.arange(len(grams)), len(grams)
    for length in (3, 2, 1):
        new = np.ones(len(grams), bool)
        new[1:] = grams[1:] != grams[:-1]
        grams, at = grams[new], at[new]
        characters = [seen[grams >> bits * k & (1 << bits) - 1] for k in reversed(range(length))]
        number = characters[0]
        for character in characters[1:]:
            number = number << 21 | character
        whole = characters[-1] > 0  # the others reach beyond their text
        found.append(((grams >> bits * length)[whole], number[whole], np.diff(at, append=end)[whole]))
        grams = grams >> bits
    text, number, counts = map(np.concatenate, zip(*reversed(found)))
    return text, number, counts


def learn_profiles(docs: DataFrame, size: int = 300, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each language, from all rows that have a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        for batch in batches:
            texts = (text for group in groups(batch["text"].to_pylist()) for text in letters_only(group))
            for text, lang in zip(texts, batch["lang"].to_pylist()):
                words = held.setdefault(lang, [])
                words.append(text.copy())  # without the group that it is part of
                if len(words) % 100 == 0 and sum(map(len, words)) > 300_000:
                    yield counted(lang, held.pop(lang))
        for lang, words in held.items():
            yield counted(lang, words)

    def counted(lang: str, words: list[np.ndarray]) -> pa.RecordBatch:
        _, grams, counts = count_grams([np.concatenate(words)])
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                          ["lang", "gram", "n"])

    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():  # size rows a language
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams) for lang, grams in profiles.items()}


def with_language(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = 300, text_col: str = "text",
                  lang_name: str = "lang_pred", score_name: str = "score") -> DataFrame:
    """``docs`` with the nearest profile's language and a score from 0 to 1.

    The score is the share of the greatest possible distance that the text
    stays below.  A text that is null or has no letters gets ``und`` and 0.
    """
    langs = sorted(profiles)
    known = np.unique(np.concatenate([*profiles.values(), np.array([-1])]))
    places = np.full((len(langs), len(known)), -1)
    for lang, row in zip(langs, places):
        row[np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def nearest(texts: list[str]) -> list[tuple[str, float]]:
        words = letters_only(texts)
        found = [(UNKNOWN, 0.0)] * len(words)
        if langs and (filled := [k for k, text in enumerate(words) if len(text)]):
            text, grams, counts = count_grams([words[k] for k in filled])
            order = np.lexsort((-counts, text))  # equal counts stay in the order of their n-grams
            text, grams = text[order], grams[order]
            starts = np.searchsorted(text, np.arange(len(filled)))
            rank = np.arange(len(text)) - starts[text]
            text, grams, rank = text[rank < size], grams[rank < size], rank[rank < size]
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            place = np.where(known[at] == grams, places[:, at], -1)
            starts = np.searchsorted(text, np.arange(len(filled)))
            distance = np.add.reduceat(np.where(place < 0, size, np.abs(place - rank)), starts, axis=1)
            share = distance.min(axis=0) / (size * np.bincount(text))
            for k, best, far in zip(filled, distance.argmin(axis=0), share):
                found[k] = langs[best], 1 - float(far)
        return found

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for group in groups(batch[text_col].to_pylist()) for x in nearest(group)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                [*batch.schema.names, lang_name, score_name])

    schema = docs.withColumn(lang_name, F.lit("")).withColumn(score_name, F.lit(0.0)).schema
    return docs.mapInArrow(add, schema)


def fold(doc_id: Column) -> Column:
    """One of three parts of the documents, by a checksum of the number's text; null without a number."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3


def known_language_only(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without texts in no known language: those that are null or have no letters.

    Profiles are learnt from the rows with a language.  Needs the columns
    ``text`` and ``lang`` and keeps all columns as they are; repeated rows stay.
    Without any language to learn from, all texts with letters stay.
    """
    profiles = learn_profiles(docs) or {"any": np.zeros(0, "i8")}
    lang, score = free_names(docs, "_lang", "_score")
    return with_language(docs, profiles, lang_name=lang, score_name=score).where(F.col(lang) != UNKNOWN).select(*docs.columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them: ``doc_id, held_out, lang_pred, score``."""
    docs = read_table(spark, data_dir, "documents")
    profiles = learn_profiles(docs.where(fold(F.col("doc_id")) != 1))
    held_out = F.coalesce(fold(F.col("doc_id")) == 1, F.lit(False)).alias("held_out")
    return with_language(docs.select("doc_id", held_out, "text"), profiles).select("doc_id", "held_out", "lang_pred", "score")
