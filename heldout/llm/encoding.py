"""Token ids of whole texts, with the tokenizer called once per distinct word.

Natural text repeats its words.  Texts are cut into words as bytes, with NumPy,
at places where the common byte-level and lower-case tokenizers always part
them: before the last white space of a run, behind a line break and between a letter and the
punctuation behind it.  Arrow finds the distinct words, the tokenizer encodes
those that are new, and their stored ids are joined in the order of the text.
"""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, BREAK, LETTER, MARK, DIGIT = 1, 2, 4, 8, 16


def _byte_kinds() -> np.ndarray:
    """What each byte stands for in UTF-8; 0 where that takes more than the byte."""
    kinds = np.zeros(256, "u1")
    for code in range(33, 127):
        kinds[code] = LETTER if chr(code).isalpha() else DIGIT if chr(code).isdigit() else MARK
    kinds[[9, 10, 11, 12, 13]] = BREAK
    kinds[32] = SPACE
    return kinds


KINDS = _byte_kinds()


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON description of a tokenizer; ``folder`` defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def word_starts(data: np.ndarray) -> np.ndarray:
    """Whether a word surely starts at each byte of UTF-8 text ``data``; the first byte starts one."""
    kinds = KINDS[data]
    accented = data == 0xC3  # leads the Latin-1 letters, two of which are the signs for times and divided by
    ink = (kinds >= LETTER) | accented
    letter = kinds == LETTER
    letter[1:] |= accented[:-1] & (data[1:] != 0x97) & (data[1:] != 0xB7)
    before, after = kinds[:-1], kinds[1:]
    starts = np.zeros(len(data), bool)
    starts[:1] = True
    starts[1:] = letter[:-1] & ((after == MARK) | (after == BREAK)) | (before == MARK) & (after == BREAK)
    starts[1:] |= (before == BREAK) & ink[1:]
    starts[1:-1] |= (after[:-1] < LETTER) & (after[:-1] > 0) & ink[2:]
    return starts


class TextEncoder:
    """Encodes texts to 32-bit ids.

    ``keep`` bounds the words whose ids stay in memory, ``window`` the bytes
    of text that are cut into words at a time.  Special tokens that occur in
    a text are ordinary characters.
    """

    def __init__(self, description: str, keep: int = 1_000_000, window: int = 1 << 23):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.encode_special_tokens = True
        self.keep, self.window = keep, window
        # A mark with one id of its own stands between words that are encoded together.
        self.between = next(mark for mark in ("\n", "\n|\n") if len(self._ids([mark])[0]) == 1)
        self.between_id = self._ids([self.between])[0][0]
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.binary())
        self.uses = np.zeros(0, "i4")  # windows that each word occurred in
        self.ids = np.zeros(0, "<u4")  # of all known words, in their order
        self.ends = np.zeros(1, "i8")  # where those of each word end, after a leading 0

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array | Sequence[str | None], end_id: int | None = None) -> list[np.ndarray]:
        """The ids of each text, with ``end_id`` behind them if given; a null text has no others."""
        column = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).cast(pa.large_string())
        column = column.fill_null("")
        bounds = np.frombuffer(column.buffers()[1], "<i8", len(column) + 1, 8 * column.offset)
        if not len(column) or bounds[0] == bounds[-1]:
            ids, ends = np.zeros(0, "<u4"), np.zeros(len(column), "i8")
        else:
            ids, ends = self._encode(np.frombuffer(column.buffers()[2], "u1")[bounds[0]:bounds[-1]], bounds - bounds[0])
        if end_id is not None:
            ids, ends = np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
        return np.split(ids, ends[:-1]) if len(ends) else []

    def _encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts between ``bounds``, and where those of each text end."""
        parts, ends, at, done, window = [], np.zeros(len(bounds) - 1, "i8"), 0, 0, self.window
        while at < len(data):
            piece = data[at:at + window]
            first, last = np.searchsorted(bounds, [at, at + len(piece)], "left")
            starts = word_starts(piece)
            starts[bounds[first:last] - at] = True
            cuts = np.flatnonzero(starts)
            if at + len(piece) == len(data):
                cuts = np.append(cuts, len(piece))
            elif len(cuts) == 1:  # one word fills the window
                window *= 2
                continue
            known = self._known(pa.Array.from_buffers(
                pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype("<i4")), pa.py_buffer(piece)]))
            lengths = self.ends[known + 1] - self.ends[known]
            until = np.concatenate([[0], np.cumsum(lengths)])
            parts.append(self.ids[np.repeat(self.ends[known] - until[:-1], lengths) + np.arange(until[-1])])
            inside = np.flatnonzero((bounds[1:] > at) & (bounds[1:] <= at + cuts[-1]))
            ends[inside] = done + until[np.searchsorted(cuts, bounds[1:][inside] - at)]
            done, at, window = done + int(until[-1]), at + int(cuts[-1]), self.window
        return np.concatenate(parts), np.maximum.accumulate(ends)  # empty texts end where the text before them does

    def _known(self, words: pa.Array) -> np.ndarray:
        """The number of each word among the known ones, which the new words join."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        if len(self.words) + len(distinct) > self.keep:
            self._drop_rare()
        numbers = pc.index_in(distinct, value_set=self.words).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(numbers < 0)
        if len(new):
            order, ids, lengths = self._encode_words([word.decode() for word in distinct.take(pa.array(new)).to_pylist()])
            new = new[order]
            numbers[new] = np.arange(len(self.words), len(self.words) + len(new))
            self.words = pa.concat_arrays([self.words, distinct.take(pa.array(new))])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), "i4")])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, ids])
        self.uses[numbers] += 1
        return numbers[coded.indices.to_numpy()]

    def _drop_rare(self) -> None:
        """Keep the half of the words that occurred in the most windows."""
        stay = np.sort(np.argsort(-self.uses, kind="stable")[:len(self.words) // 2])
        lengths = self.ends[stay + 1] - self.ends[stay]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        self.ids = self.ids[np.repeat(self.ends[stay] - ends[:-1], lengths) + np.arange(ends[-1])]
        self.words, self.uses, self.ends = self.words.take(pa.array(stay)), self.uses[stay], ends

    def _encode_words(self, words: list[str], together: int = 200) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An order of ``words``, all ids in that order and their number for each word; most are encoded many at a time."""
        mark = self.between.strip("\n") or "\n"
        plain = np.array([w.isprintable() and w[-1] != " " and " " not in w[1:] and mark not in w for w in words])
        order, alone, ids, lengths = [], [np.flatnonzero(~plain)], [], []
        groups = np.split(np.flatnonzero(plain), np.arange(together, plain.sum(), together))
        texts = [self.between.join([words[i] for i in group.tolist()]) for group in groups]
        for group, found in zip(groups, self._ids(texts)):
            array = np.array(found, "<u4")
            marks = np.flatnonzero(array == self.between_id)
            if len(marks) != len(group) - 1:  # a word holds what the tokenizer takes for the mark
                alone.append(group)
                continue
            order.append(group)
            ids.append(np.delete(array, marks))
            lengths.append(np.diff(marks, prepend=-1, append=len(array)) - 1)
        alone = np.concatenate(alone)
        for found in self._ids([words[i] for i in alone.tolist()]):
            ids.append(np.array(found, "<u4"))
            lengths.append([len(found)])
        return np.concatenate([*order, alone]), np.concatenate(ids), np.concatenate(lengths).astype("i8")


def worker_encoder(description: str) -> TextEncoder:
    """The encoder of this process, which later tasks find with the words it has learnt.

    Functions come to a worker anew with every task and modules stay, so the
    encoder is kept in a module of its own.
    """
    module = sys.modules.setdefault("heldout_worker_state", types.ModuleType("heldout_worker_state"))
    kept = module.__dict__.setdefault("encoders", {})
    if description not in kept:
        kept.clear()  # one tokenizer at a time
        kept[description] = TextEncoder(description)
    return kept[description]
