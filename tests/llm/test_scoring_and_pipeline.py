"""Language-model scores on small texts, and the corpus pipeline end to end."""

from __future__ import annotations

import math
import random
import zlib
from pathlib import Path

import pyarrow as pa

import corpus_pipeline
from jobsignal.llm import lm_scoring

from ..conftest import data_dir
from .rows import documents


def test_scores(spark):
    draw = random.Random(1)
    vocabulary = ["stone", "water", "window", "letter", "garden", "evening"]
    texts = [" ".join(draw.choices(vocabulary, k=40)) for _ in range(200)] + [None, "", "xqzzkw vbnpqr wqxzjk " * 13 + "zq"]
    rows = {r.doc_id: r for r in lm_scoring.score(documents(spark, texts)).collect()}
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    trained = [w for t, h in zip(texts, held) if not h for w in [*(t or "").lower().split(), ""]]
    for i, t in enumerate(texts):
        words = [*(t or "").lower().split(), ""]
        base = sum(math.log10((trained.count(w) + 0.1) / (len(trained) + 0.1 * (len(set(trained)) + 1))) for w in words)
        assert (rows[i].held_out, rows[i].n_tokens, rows[i].train_tokens) == (held[i], len(words), len(trained))
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
    unseen = [r for i, r in rows.items() if r.held_out and r.n_tokens == 41 and i < 200]
    # Six equally likely words cost log2(6) bits each.
    assert unseen and all(-r.score * math.log2(10) / 40 < 1.3 * math.log2(6) for r in unseen)
    assert rows[202].bits_per_byte > 2 * unseen[0].bits_per_byte


def test_arrow_parts_words_as_bytes_are_split():
    draw = random.Random(4)
    # Made up for the test: random runs of letters and white space.
    texts = [None, "", " ", *("".join(draw.choices("aBÉ. \t\n\x0b\x0c\r\x1c\x85\xa0", k=draw.randint(0, 30))) for _ in range(2000))]
    words, lengths = lm_scoring.split_words(pa.array(texts))
    want = [[*(t or "").replace("B", "b").encode().split(), b""] for t in texts]
    assert words.cast(pa.binary()).to_pylist() == [w for x in want for w in x]
    assert lengths.tolist() == list(map(len, want))


def test_word_order_counts(spark):
    draw = random.Random(2)
    order = ["stone", "water", "window", "letter", "garden", "evening", "bridge", "candle"]
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 10 == 0]
    texts = [" ".join(order * 4) for _ in range(400)]
    for i in held[::2]:
        texts[i] = " ".join(draw.sample(order * 4, 32))
    rows = {r.doc_id: r for r in lm_scoring.score(documents(spark, texts)).collect()}
    assert max(rows[i].score for i in held[::2]) < min(rows[i].score for i in held[1::2]) - 10


def test_pipeline_stages_pass_documents_on(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir("odd")).persist()
        assert kept.columns == columns, name
        assert 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.run(spark, data_dir("odd"))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_stored_tables_stay_smaller_than_the_texts(spark):
    draw = random.Random(3)
    vocabulary = [f"{draw.choice('bcdfgklmnprst')}{i:x}" for i in range(20000)]
    texts = [" ".join(vocabulary[int(20000 * draw.random() ** 3)] for _ in range(300)) for _ in range(4000)]
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    earlier = set(root.rglob("*.parquet"))
    assert lm_scoring.score(documents(spark, texts)).count() == len(texts)
    stored = sum(f.stat().st_size for f in set(root.rglob("*.parquet")) - earlier if f.is_file())
    assert stored < sum(map(len, texts))
