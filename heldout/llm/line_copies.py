"""Lines that repeat an earlier line of the corpus, exactly or up to one word or character.

Lines of at least five words are near copies if one word was changed, added or
left out.  Such lines have a common variant: both without the changed word, or
the longer one without the added word.  So each line sends all its variants as
hashed keys, equal keys are joined, and a word-by-word comparison confirms the
earliest line that a key brings.  Lines with the same word changed are all near
copies of each other.  Longer lines that are one line but for an added word need
not be, so they are compared with that line, and it with the earliest of them.

Lines of fewer words are near copies if one character was changed, added or left
out, and are searched for in the same way, with characters in place of words.
Lines of just five words take part in both, as a character can part two words.

Most lines have no near copy.  Two lines one edit apart share the first or the
last half of the shorter one, so only lines that share a half, and only variants
that change the other half, take part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.session import RunFolder
from heldout.sources.tables import read_table

FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
LEAST_WORDS = 5
# The halves of a line by bit: as the shorter line of a pair (first, last half), then as the longer one.
# Four more bits are the same for the halves by characters.
SHORT_FIRST, SHORT_LAST, LONG_FIRST, LONG_LAST = 1, 2, 4, 8
# What a variant leaves out of its line: nothing, a word that was added, or one that was changed.
WHOLE, ADDED, CHANGED = 0, 1, 2


def mix(values: np.ndarray, *more: np.ndarray | int) -> np.ndarray:
    """One well-spread number from several."""
    for x in (*more, 0):
        values = (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + np.asarray(x).astype("u8")
    return values ^ values >> np.uint64(32)


class Powers:
    """Powers of ``FACTOR`` and of its inverse, as far as they were needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, "u8")

    def reach(self, count: int) -> Powers:
        if len(self.up) <= count:
            for name, factor in (("up", FACTOR), ("down", pow(FACTOR, -1, 1 << 64))):
                steps = np.full(2 * count + 1, factor, "u8")
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype="u8"))
        return self


class Sums:
    """Hashes of any part of a sequence of numbers, from running sums of powers."""

    def __init__(self, values: np.ndarray, powers: Powers):
        self.down = powers.reach(len(values) + 1).down
        self.sums = np.zeros(len(values) + 1, "u8")
        np.cumsum(values * powers.up[:len(values)], out=self.sums[1:])

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]


def plain(line: str) -> str:
    """The line's words with one space between them."""
    return " ".join(re.findall(r"[^\t-\r ]+", line))


class Runs:
    """Lines as runs of words or characters: where each starts and ends, and hashes of any part."""

    words: Sums
    first: np.ndarray
    end: np.ndarray

    def halves(self) -> np.ndarray:
        """Keys of the four halves of each line."""
        keys = []
        for shorter in (self.end - self.first, self.end - self.first - 1):
            half = shorter // 2
            keys += [mix(self.words.part(self.first, self.first + half), shorter, 1),
                     mix(self.words.part(self.end - shorter + half, self.end), shorter, 2)]
        return np.stack(keys, axis=1)

    def variants(self, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of the variants of all lines, for the ``halves`` that each shares, and the line and kind of each key."""
        count = self.end - self.first
        whole = np.flatnonzero(halves & (SHORT_FIRST | SHORT_LAST))
        keys, lines = [mix(self.words.part(self.first[whole], self.end[whole]), count[whole], 0)], [whole]
        kinds = [np.full(len(whole), WHOLE, "i1")]
        for length, first, last, kind in ((count, SHORT_FIRST, SHORT_LAST, CHANGED), (count - 1, LONG_FIRST, LONG_LAST, ADDED)):
            low = np.where(halves & last, 0, length // 2)
            high = np.where(halves & first, count, count - length + length // 2)
            number = np.where(halves & (first | last), high - low, 0)
            line = np.repeat(np.arange(len(count)), number)
            without = low[line] + np.arange(len(line)) - np.repeat(np.cumsum(number) - number, number)
            start, word = self.first[line], self.first[line] + without
            rest = (self.words.sums[self.end[line]] - self.words.sums[word + 1]) * self.words.down[start + 1]
            # A changed word has one place in both lines; an added one leaves the other line whole.
            keys.append(mix(self.words.part(start, word) + rest, count[line] - 1, (kind == CHANGED) * (without + 1)))
            lines.append(line)
            kinds.append(np.full(len(line), kind, "i1"))
        return np.concatenate(keys), np.concatenate(lines), np.concatenate(kinds)


class Letters(Runs):
    """Lines as runs of characters."""

    def __init__(self, lines: list[str], powers: Powers):
        letters = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4")
        self.words = Sums(mix(letters.astype("u8"), 1), powers)
        self.end = np.cumsum([len(line) for line in lines], dtype="i8")
        self.first = np.r_[0, self.end][:len(lines)]


class Lines(Runs):
    """The lines of a text with words: number, first word, end of words, and hashes of any run of words."""

    def __init__(self, text: str, powers: Powers):
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), "u1")
        space = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])[data]
        edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        self.words = Sums(mix(Sums(data.astype("u8") + np.uint64(7), powers).part(starts, ends)), powers)
        lines = np.searchsorted(np.flatnonzero(data == 10), starts)
        self.first = np.flatnonzero(np.diff(lines, prepend=-1))
        self.number = lines[self.first]
        self.end = np.r_[self.first[1:], len(starts)][:len(self.first)]
        self.hash = mix(self.words.part(self.first, self.end), self.end - self.first)


def one_edit(a: Sequence[str], b: Sequence[str]) -> bool:
    """Whether one word or character changed, added or left out turns ``a`` into ``b``."""
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def near_copy(a: str, b: str) -> bool:
    """Whether two lines differ by one word or, if one of them is short, by one character."""
    words = a.split(" "), b.split(" ")
    return one_edit(*words) if min(map(len, words)) >= LEAST_WORDS else one_edit(a, b)


def repeated_lines(docs: DataFrame, folder: RunFolder) -> tuple[DataFrame, DataFrame]:
    """All lines with words, ``doc_id, line, hash``, and the repeated ones: ``doc_id, line, first_doc, first_line``.

    Lines are ordered by ``doc_id`` (null last) and number, from 0.  The first
    line is the earliest equal one or else the earliest near copy.  Lines are
    equal if their words are, whatever white space parts them; blank lines are
    never repeated.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()

        def rows_of(docs: list[tuple[int | None, str]]) -> pa.RecordBatch:
            text = "\n".join(text for _, text in docs)
            parts, lines = text.split("\n"), Lines(text, powers)
            starts = np.cumsum([0] + [text.count("\n") + 1 for _, text in docs])
            doc = np.searchsorted(starts, lines.number, "right") - 1
            count = lines.end - lines.first
            short = np.flatnonzero(count <= LEAST_WORDS)
            at = np.r_[0, np.cumsum(np.where(count <= LEAST_WORDS, 8, 4))]
            keys, none = np.zeros(at[-1], "u8"), np.zeros(at[-1], bool)
            keys[at[:-1, None] + np.arange(4)] = lines.halves()
            none[at[:-1, None] + np.arange(4)] = (count < LEAST_WORDS)[:, None]
            keys[at[short][:, None] + np.arange(4, 8)] = Letters([plain(parts[i]) for i in lines.number[short]], powers).halves()
            halves = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(keys.view("i8"), mask=none))
            return pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in docs], pa.int64()).take(pa.array(doc)), pa.array((lines.number - starts[doc]).astype("i4")),
                 pa.array(lines.hash.view("i8")), halves],
                ["doc_id", "line", "hash", "halves"])

        for batch in batches:
            held, size = [], 0
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                held.append((doc, text))
                size += len(text)
                if size > 200_000:  # small enough for the processor's cache
                    yield rows_of(held)
                    held, size = [], 0
            if held:
                yield rows_of(held)

    rows = docs.select(F.col("doc_id").cast("long"), "text").where(F.length("text") > 0)
    lines = folder.table(rows.mapInArrow(read, "doc_id long, line int, hash long, halves array<long>"), "lines")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "line")
    distinct = folder.table(lines.groupBy("hash").agg(F.min(place).alias("first"), F.first("halves").alias("halves")), "distinct")

    halves = distinct.select("hash", F.posexplode("halves").alias("half", "key")).where("key is not null")
    shorter = F.col("half") % 4 < 2
    short = F.when(shorter, F.col("hash"))
    shared = halves.groupBy("key").agg(F.min(short).alias("low"), F.max(short).alias("high"), F.count_if(~shorter).alias("long"))
    partners = F.when(shorter, (F.col("low") != F.col("high")) | (F.col("long") > 0)).otherwise(F.col("low").isNotNull())
    chosen = (halves.join(shared.where("low is not null and (low != high or long > 0)"), "key").where(partners).groupBy("hash")
              .agg(F.bit_or(F.expr("shiftleft(1, half)")).alias("halves")))
    wanted = (distinct.select("hash", "first").join(chosen, "hash").groupBy("first.doc_id")
              .agg(F.collect_list(F.struct("hash", "halves", "first")).alias("wanted")))  # of one document

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for row in batch.to_pylist():
                parts, lines = row["text"].split("\n"), Lines(row["text"], powers)
                at = dict(zip(lines.hash.view("i8").tolist(), lines.number.tolist()))
                found = [x | {"words": plain(parts[at[x["hash"]]])} for x in row["wanted"] if x["hash"] in at]
                yield pa.RecordBatch.from_pylist(found, pa.schema([
                    ("hash", pa.int64()), ("halves", pa.int32()), ("first", batch.schema.field("wanted").type.value_type.field("first").type),
                    ("words", pa.string())]))

    first_type = distinct.schema["first"].dataType.simpleString()
    texts = folder.table(rows.join(wanted, rows["doc_id"].eqNullSafe(wanted["doc_id"])).select("text", "wanted")
                         .mapInArrow(pick, f"hash long, halves int, first {first_type}, words string"), "texts")

    def vary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                texts, halves = part["words"].to_pylist(), part["halves"].to_numpy()
                short = np.flatnonzero(halves >> 4)
                by_word = Lines("\n".join(texts), powers).variants(halves & 15)
                keys, line, kinds = Letters([texts[i] for i in short], powers).variants(halves[short] >> 4)
                keys, line, kinds = map(np.concatenate, zip(by_word, (keys, short[line], kinds)))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view("i8")), pa.array(kinds), part["hash"].take(pa.array(line)),
                                                  part["first"].take(pa.array(line))], ["key", "kind", "hash", "first"])

    variants = texts.select("words", "halves", "hash", "first").mapInArrow(vary, f"key long, kind byte, hash long, first {first_type}")
    at = F.struct("first", "hash")
    earliest = (variants.groupBy("key").agg(
        F.min(F.when(F.col("kind") == WHOLE, at)).alias("whole"), F.min(F.when(F.col("kind") != WHOLE, at)).alias("part"),
        F.max("kind").alias("most"), F.count("*").alias("lines"))
        .where(F.col("part").isNotNull() & (F.col("whole").isNotNull() | (F.col("most") == CHANGED) & (F.col("lines") > 1))))
    other = F.when(F.col("kind") == ADDED, F.col("whole")).otherwise(F.col("part"))
    pairs = variants.join(earliest, "key").where(other < at).select("hash", other["hash"].alias("other")).distinct()

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([near_copy(a, b) for a, b in zip(
                batch["words"].to_pylist(), batch["earlier"].to_pylist())], pa.bool_())).select(["hash", "near"])

    others = texts.select(F.col("hash").alias("other"), F.col("words").alias("earlier"), F.col("first").alias("near"))
    near = (pairs.join(texts.select("hash", "words"), "hash").join(others, "other").select("hash", "words", "earlier", "near")
            .mapInArrow(confirm, f"hash long, near {first_type}").groupBy("hash").agg(F.min("near").alias("near")))
    # Stored, so that Spark can split the copies of a very common line between tasks.
    firsts = folder.table(distinct.select("hash", "first").join(near, "hash", "left"), "firsts")
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "line")
    origin = F.when(F.col("first") != own, F.col("first")).otherwise(F.col("near"))
    found = (lines.select("doc_id", "line", "hash").join(firsts, "hash").select("doc_id", "line", origin.alias("origin"))
             .where("origin is not null").select("doc_id", "line", F.col("origin.doc_id").alias("first_doc"), F.col("origin.line").alias("first_line")))
    return lines.select("doc_id", "line", "hash"), found


def documents_by_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its lines that an earlier line of the corpus repeats: ``doc_id, n_repeated, lines``."""
    docs = read_table(spark, data_dir, "documents")
    _, found = repeated_lines(docs, RunFolder(spark, "line_copies"))
    by_doc = found.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("lines")).withColumnRenamed("doc_id", "_doc")
    return docs.select("doc_id").join(by_doc, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(
        "doc_id", F.coalesce(F.size("lines"), F.lit(0)).alias("n_repeated"), F.coalesce("lines", F.array().cast("array<int>")).alias("lines"))
