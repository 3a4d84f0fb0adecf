"""SentencePiece codec, token files and packing against the tokenizers' own libraries."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobsignal.llm import packing, piece_codec, token_files
from jobsignal.llm.word_table import WordTable, encode_with_end, tokenizer_words

from .rows import TEXTS, documents

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(text, end):
    return [*Tokenizer.from_file(WORDS).encode(text or "", add_special_tokens=False).ids, end]


def test_pieces_equal_the_library(spark):
    library = piece_codec.load(PIECES)[0].library
    got = {r.doc_id: r for r in piece_codec.encode(documents(spark), PIECES).collect()}
    for i, text in enumerate(TEXTS):
        assert got[i].ids == library.encode(text or ""), text
        assert got[i].decoded == library.decode(got[i].ids)


def test_merge_rounds_on_random_texts():
    model, table = piece_codec.load(PIECES)
    draw = random.Random(5)
    texts = ["".join(draw.choices("aabh ▁\nthe.<é漢", k=draw.randint(0, 80))) for _ in range(3000)]
    ids, lengths = table.encode(list(map(piece_codec.split_words, texts)))
    assert np.split(ids, np.cumsum(lengths)[:-1])[-1].tolist() == model.library.encode(texts[-1])
    assert ids.tolist() == [i for x in model.library.encode(texts) for i in x]


def test_token_files_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_token_files(documents(spark), path, WORDS, end_id=1)
    rows = token_files.read_token_files(spark.read.parquet(path)).orderBy("start").collect()
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    start = 0
    for row, text in zip(rows, TEXTS):
        want = ids_of(text, 1)
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == want
        start += len(want)


def test_a_full_word_table_keeps_frequent_words_and_right_ids():
    table = tokenizer_words(WORDS)
    most, table.most = table.most, 300
    draw = random.Random(9)
    common = ["The", "of,", "É", "naïve.", "it's", "3rd", "ÀÉ", "Odd&%%", "so'", "a''b"]
    try:
        for _ in range(20):
            texts = [" ".join(draw.choice(common) if draw.random() < 0.5 else "".join(draw.choices("abcdÉ1-.", k=5)) for _ in range(80)) for _ in range(3)]
            ids, lengths = encode_with_end(table, texts, 7)
            assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == [ids_of(t, 7) for t in texts]
        assert set(common) <= set(table.number) and len(table.number) < 1000
    finally:
        table.most = most


def test_repeated_words_are_looked_up_once():
    class Counted(dict):
        lookups = 0

        def get(self, *args):
            self.lookups += 1
            return super().get(*args)

    table = WordTable(lambda words: (np.array([len(w) for w in words]), np.ones(len(words), np.int64)))
    table.number = Counted()
    ids, lengths = encode_with_end(table, ["of the of", "the\nthe of"], 9)
    assert ids.tolist() == [2, 3, 2, 9, 3, 3, 2, 9] and lengths.tolist() == [4, 4]
    assert table.number.lookups == 2


def test_changed_stream_is_noticed():
    ids = np.random.default_rng(0).integers(0, 50, 40_000)
    x = token_files.encode_blocks(ids)
    stream = bytearray(x["stream"])
    stream[9] ^= 1
    parts = (x["symbols"], x["frequencies"].astype(np.int64), x["states"], x["block_words"].astype(np.int64), x["block_crc32"])
    assert (token_files.decode_blocks(len(ids), *parts, x["stream"]) == ids).all()
    with pytest.raises(ValueError):
        token_files.decode_blocks(len(ids), *parts, bytes(stream))


def test_packed_windows_hold_every_token_once(spark):
    rows = packing.pack(documents(spark), WORDS, end_id=2).collect()
    for i, text in enumerate(TEXTS):
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == i)
        assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == ids_of(text, 2)
    windows = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == windows.get(r.sequence_id, 0)
        windows[r.sequence_id] = r.offset + r.length
    assert all(n <= packing.WINDOW and n & (n - 1) == 0 for n in windows.values())
    assert packing.pack(documents(spark).limit(0), WORDS, end_id=2).count() == 0


def test_stored_ids_take_no_more_bytes_than_they_need(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    for end, width in ((2, 2), (70_000, 4)):
        earlier = set(root.rglob("part-*.parquet"))
        rows = packing.pack(documents(spark), WORDS, end_id=end).collect()
        stored = spark.read.parquet(*{str(f.parent) for f in set(root.rglob("part-*.parquet")) - earlier})
        assert {r.key: len(r.ids) for r in stored.collect()} == {r.doc_id: width * r.doc_tokens for r in rows}
        ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows if r.length == r.doc_tokens}
        assert ids and all(x == ids_of(TEXTS[i], end) for i, x in ids.items())


def test_documents_alike_share_windows_in_a_corpus_of_many_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 4000)
    draw = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    topics = [["".join(draw.choices(letters, k=5)) for _ in range(30)] for _ in range(40)]
    texts = [" ".join(draw.choices(topics[i % 40], k=40)) for i in range(1200)]
    rows = packing.pack(documents(spark, texts), WORDS, end_id=2, window=512).orderBy("sequence_id", "offset").collect()
    assert len({r.sequence_id >> 32 for r in rows}) > 10
    pairs = [(a.doc_id, b.doc_id) for a, b in zip(rows, rows[1:]) if a.sequence_id == b.sequence_id]
    assert sum(a % 40 == b % 40 for a, b in pairs) > 0.7 * len(pairs)


def test_neighbours_of_the_seed_come_first():
    # Documents 0 and 2 share rare terms; 1 and 3 have others.
    terms = np.array([1, 2, 3, 4, 1, 2, 5, 6])
    lengths = np.array([2, 2, 2, 2])
    index = packing.Index(terms, np.ones(8), np.array([2, 2, 2, 2]), lengths, np.ones(7), 2.0)
    assert [p[0] for p in packing.fill_windows(lengths, index, 4)] == [0, 2, 1, 3]
