"""Token ids of distinct words, kept by a worker process so that each word is encoded rarely."""

from __future__ import annotations

import functools
import os
from collections.abc import Callable
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .frames import ragged

# About 100 MB a worker.
KNOWN_WORDS = 500_000
JOINED = 64
LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
MARKED = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:-@\[-`{-~]*)$"


class WordTable:
    """Ids of the words met so far, as one flat array. A full table keeps the half met most often.

    ``encode_words`` maps a list of distinct words to their flat ids and the number of ids of each.
    """

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = KNOWN_WORDS):
        self.encode_words, self.most = encode_words, most
        self.number: dict[str, int] = {}
        # The arrays have room for more than is in use: ``used`` ids of ``len(number)`` words.
        self.used = 0
        self.ids, self.starts, self.lengths, self.met = (np.zeros(1024, t) for t in (np.int32, np.int64, np.int64, np.int64))

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of texts given as word lists, and the number of ids of each text."""
        if len(self.number) > self.most:
            self._keep_frequent()
        words = list(chain.from_iterable(texts))
        at = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(at < 0).tolist()
        if missing:
            self._add(list(dict.fromkeys([words[i] for i in missing])))
            at[missing] = [self.number[words[i]] for i in missing]
        return self._ids(at, np.fromiter(map(len, texts), np.int64, len(texts)))

    def encode_column(self, words: pa.Array, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts given as one column of words and the number of words of each text.

        Arrow numbers the words, so each distinct one is looked up once, and copies the ids of each.
        """
        if len(self.number) > self.most:
            self._keep_frequent()
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        at = np.fromiter(map(self.number.get, distinct, repeat(-1)), np.int64, len(distinct))
        missing = np.flatnonzero(at < 0)
        if len(missing):
            at[missing] = np.arange(len(self.number), len(self.number) + len(missing))
            self._add([distinct[i] for i in missing.tolist()])
        self.met[at] += np.bincount(coded.indices.to_numpy(), minlength=len(at))
        lengths = self.lengths[at]
        offsets = np.r_[0, np.cumsum(lengths)] * self.ids.itemsize
        each = pa.py_buffer(self.ids[ragged(self.starts[at], lengths)])
        _, ends, ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets), each]).take(coded.indices).buffers()
        ends = np.frombuffer(ends, np.int64)[np.r_[0, np.cumsum(sizes)]] // self.ids.itemsize
        return np.frombuffer(ids or b"", self.ids.dtype, ends[-1]), np.diff(ends)

    def _ids(self, at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.met += np.bincount(at, minlength=len(self.met))
        lengths = self.lengths[at]
        ends = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(sizes)]]
        return self.ids[ragged(self.starts[at], lengths)], np.diff(ends)

    def _add(self, fresh: list[str]) -> None:
        ids, lengths = self.encode_words(fresh)
        first, last = len(self.number), len(self.number) + len(fresh)
        self.number.update(zip(fresh, range(first, last)))
        self.starts, self.lengths, self.met = (with_room(x, last) for x in (self.starts, self.lengths, self.met))
        self.ids = with_room(self.ids, self.used + len(ids))
        self.starts[first:last] = self.used + np.cumsum(lengths) - lengths
        self.lengths[first:last] = lengths
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)

    def _keep_frequent(self) -> None:
        words = list(self.number)
        kept = np.sort(np.argsort(-self.met[: len(words)], kind="stable")[: self.most // 2])
        lengths = self.lengths[kept]
        self.ids = self.ids[ragged(self.starts[kept], lengths)]
        self.starts, self.lengths, self.met = np.cumsum(lengths) - lengths, lengths, self.met[kept]
        self.used = len(self.ids)
        self.number = {words[i]: n for n, i in enumerate(kept.tolist())}


def with_room(values: np.ndarray, size: int) -> np.ndarray:
    """The array with room for ``size`` values, and for half as many again where it has to grow."""
    if size <= len(values):
        return values
    return np.concatenate([values, np.zeros(size + size // 2 - len(values), values.dtype)])


def largest_id(path: str) -> int:
    """The largest id of a tokenizers file."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_file(path).get_vocab().values())


@functools.lru_cache(maxsize=1)
def tokenizer_words(path: str) -> WordTable:
    """The word table of a tokenizers file whose merges stay between spaces and line feeds, as they
    do when its pre-tokenizer drops white space."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    suffix = tokenizer.model.end_of_word_suffix
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True

    def encode_each(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum())), lengths

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Words of letters are encoded many at a time, which halves the cost, and parted at word ends.
        plain = pc.match_substring_regex(pa.array(words, pa.string()), LETTERS).to_numpy(zero_copy_only=False)
        letters = [w for w, x in zip(words, plain.tolist()) if x]
        joined, _ = encode_each([" ".join(letters[i : i + JOINED]) for i in range(0, len(letters), JOINED)])
        last = np.flatnonzero(ends[joined])
        if len(last) != len(letters):
            return encode_each(words)
        others, sizes = encode_each([w for w, x in zip(words, plain.tolist()) if not x])
        place = np.argsort(np.r_[np.flatnonzero(plain), np.flatnonzero(~plain)])
        lengths = np.r_[np.diff(np.r_[-1, last]), sizes]
        starts = np.cumsum(lengths) - lengths
        return np.r_[joined, others][ragged(starts[place], lengths[place])], lengths[place]

    # Words that differ only in case or the marks after them share the entry of their letters.
    plain = WordTable(encode_words)
    return WordTable(lambda words: plain.encode_column(plain_parts(words), np.full(len(words), 2)))


def plain_parts(words: list[str]) -> pa.Array:
    """Two parts of each word, one after the other: of a word of Latin letters its lower-case letters
    and the marks after them, else the word itself and an empty text.

    The tokenizer lower-cases letters and never merges them with marks.
    """
    column = pa.array(words, pa.string())
    found = pc.extract_regex(column, MARKED)
    first = pc.coalesce(pc.utf8_lower(pc.struct_field(found, "letters")), column)
    second = pc.fill_null(pc.struct_field(found, "marks"), "")
    return pa.concat_arrays([first, second]).take(pa.array(np.arange(2 * len(words)).reshape(2, -1).T.ravel()))


def encode_with_end(table: WordTable, texts: pa.Array | list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Flat ids of whole texts, each with ``end_id`` after it, and the number of ids of each."""
    column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
    words = pc.split_pattern(pc.replace_substring(pc.fill_null(column, ""), "\n", " "), " ")
    ids, lengths = table.encode_column(words.flatten(), words.value_lengths().to_numpy())
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
