"""SentencePiece encoding by vectorised merge rounds, and decoding.

A BPE model merges the best-ranked pair of neighbouring symbols again and again, leftmost first.
Merges never cross the start of a space or a line feed, so the distinct words of a batch are
encoded together: all their symbols lie in one flat array, each round finds the best pair rank
of every word by a segmented minimum, merges there, and compacts the array until no pair is left.
Results are kept per word for the batches that follow, in a table of bounded size.

Vocabulary and scores come from the model file; the ids equal those of the library's own encoder
(no begin or end ids, no sampling). Decoding calls the library.

Defined cases: null texts count as empty and give no ids; characters the model lacks become byte
pieces; strings like ``</s>`` in a text are ordinary text; ties are settled leftmost first; repeated
rows are encoded alike; an empty table gives an empty result; only the key column is carried along.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import list_array, map_batches, text_slices
from .word_table import WordTable

SPACE = "▁"
NO_PAIR = np.int64(1) << 40
# A word is a line feed, or a run of spaces with what follows it up to the next space or line feed.
WORDS = re.compile(r"\n| *[^ \n]+| +")


def split_words(text: str | None) -> list[str]:
    """The words of a text after the leading space that the model adds; the model's own space sign
    counts as a space."""
    return WORDS.findall(" " + text.replace(SPACE, " ")) if text else []


class PieceModel:
    """Vocabulary of a SentencePiece BPE model as flat tables.

    Symbols are numbered like pieces; characters that are no piece get a negative number
    (-1 - code point) and never merge.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        lib = self.library
        self.pieces = {}
        self.byte_ids = np.zeros(256, np.int32)
        for i in range(lib.get_piece_size()):
            if lib.is_byte(i):
                self.byte_ids[int(lib.id_to_piece(i)[1:-1], 16)] = i
            elif not (lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i)):
                self.pieces[lib.id_to_piece(i)] = i
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError(f"{path}: pieces that cross a space or line feed are not supported")
        by_rank = sorted(self.pieces.values(), key=lambda i: (-lib.get_score(i), i))
        self.rank = np.full(lib.get_piece_size(), NO_PAIR, np.int64)
        self.rank[by_rank] = np.arange(len(by_rank))
        pairs = sorted(
            (self.pieces[p[:k]] << 32 | self.pieces[p[k:]], i)
            for p, i in self.pieces.items()
            for k in range(1, len(p))
            if p[:k] in self.pieces and p[k:] in self.pieces
        )
        self.pair_keys = np.array([k for k, _ in pairs] + [np.iinfo(np.int64).max], np.int64)
        self.pair_ids = np.array([i for _, i in pairs] + [0], np.int64)
        self.char_ids = np.full(0x110000, 0, np.int32)
        self.char_ids[:] = -1 - np.arange(0x110000)
        for p, i in self.pieces.items():
            if len(p) == 1:
                self.char_ids[ord(p)] = i

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair forms, or -1."""
        keys = left << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        found = (self.pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_ids[at], -1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        piece = self.merged(left, right)
        return np.where(piece >= 0, self.rank[piece], NO_PAIR)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all words, and the number of ids of each."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = "".join(words).replace(" ", SPACE)
        symbols = self.char_ids[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.int64)
        done_words, done_symbols = [], []
        word = np.repeat(np.arange(len(words)), lengths)
        rank = self._pair_ranks(symbols, word)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            best = np.minimum.reduceat(rank, starts)
            open_words = best < NO_PAIR
            if not open_words.all():
                over = np.repeat(~open_words, sizes)
                done_words.append(word[over])
                done_symbols.append(symbols[over])
                symbols, word, rank = symbols[~over], word[~over], rank[~over]
                best, sizes = best[open_words], sizes[open_words]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, sizes))
            at = self._leftmost(symbols, word, rank, at)
            symbols[at] = self.merged(symbols[at], symbols[at + 1])
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            self._update(symbols, word, rank, moved)
        if not done_words:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        order = np.argsort(word, kind="stable")
        return self._with_bytes(word[order], symbols[order], len(words))

    def _pair_ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The rank of each symbol with its right neighbour in the same word."""
        rank = np.full(len(symbols), NO_PAIR)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        return rank

    def _leftmost(self, symbols: np.ndarray, word: np.ndarray, rank: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The merges of this round: per word its best pair, at the places where merging one after
        the other from the left would merge it too.

        Overlapping places (as in "aaa") take every other one. Where a merge makes a pair that
        ranks better than the current one, the word stops there until the next round.
        """
        same = word[at[1:]] == word[at[:-1]]
        if not same.any():
            return at
        first = np.r_[True, ~(same & (at[1:] == at[:-1] + 1))]
        run_start = np.flatnonzero(first)
        offset = np.arange(len(at)) - np.repeat(run_start, np.diff(np.r_[run_start, len(at)]))
        at = at[offset % 2 == 0]
        new = self.merged(symbols[at], symbols[at + 1])
        before = np.maximum(at - 1, 0)
        left = symbols[before]
        follows = np.r_[False, at[1:] == at[:-1] + 2]
        left = np.where(follows, np.r_[0, new[:-1]], left)
        has_left = (at > 0) & (word[before] == word[at])
        after = np.minimum(at + 2, len(symbols) - 1)
        has_right = (at + 2 < len(symbols)) & (word[after] == word[at])
        better = (has_left & (self.ranks(left, new) < rank[at])) | (has_right & (self.ranks(new, symbols[after]) < rank[at]))
        if not better.any():
            return at
        starts = np.flatnonzero(np.r_[True, word[at[1:]] != word[at[:-1]]])
        seen = np.cumsum(better) - better
        return at[seen == np.repeat(seen[starts], np.diff(np.r_[starts, len(at)]))]

    def _update(self, symbols: np.ndarray, word: np.ndarray, rank: np.ndarray, at: np.ndarray) -> None:
        """New ranks of the pairs on both sides of the merged symbols."""
        touched = np.concatenate([at, at[at > 0] - 1])
        after = np.minimum(touched + 1, len(symbols) - 1)
        inside = (touched + 1 < len(symbols)) & (word[touched] == word[after])
        rank[touched] = np.where(inside, self.ranks(symbols[touched], symbols[after]), NO_PAIR)

    def _with_bytes(self, word: np.ndarray, symbols: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Final ids: characters that are no piece are spelled in byte pieces."""
        unknown = np.flatnonzero(symbols < 0)
        if len(unknown):
            spelled = [chr(-1 - c).encode("utf-8", "surrogatepass") for c in symbols[unknown].tolist()]
            times = np.ones(len(symbols), np.int64)
            times[unknown] = np.fromiter(map(len, spelled), np.int64, len(spelled))
            is_byte = np.repeat(symbols < 0, times)
            symbols, word = np.repeat(symbols, times), np.repeat(word, times)
            symbols[is_byte] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return symbols.astype(np.int32), np.bincount(word, minlength=n_words)


@functools.lru_cache(maxsize=1)
def load(path: str) -> tuple[PieceModel, WordTable]:
    """The model and its word table, once per worker process."""
    model = PieceModel(path)
    return model, WordTable(model.encode_words)


def encode(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, the ids of each whole text, and the text that they decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table = load(model_path)
        for batch in batches:
            for part in text_slices(batch):
                texts = part.column("text").to_pylist()
                ids, lengths = table.encode(list(map(split_words, texts)))
                column = list_array(ids, lengths)
                decoded = [model.library.decode(x) if x else "" for x in column.to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), column, pa.array(decoded, pa.string())], ["key", "ids", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_batches(rows, run, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)
