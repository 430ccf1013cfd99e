"""Token ids against the tokenizer library, and exact round trips."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from corpora import SCHEMA, odd_rows, text
from tokenizers import Tokenizer

from fleetlane.llm import lexicon, token_files, words

SIGNS = [*"abE'stéß \n\t\r\x0b\x1c\x85\xa0　 12½!?<>|-.🙂中̸́=", "<|endoftext|>", "<|ENDOFTEXT|>", "'ll", " the", "  "]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(6)
    rows = odd_rows() + [(100 + i, text(rng, rng.choice(["aa", "bb"])), "aa", "s", 1, "x", 0) for i in range(40)]
    return rows + [(200 + i, "".join(rng.choices(SIGNS, k=rng.randint(0, 60))), "aa", "s", 1, "x", 0) for i in range(400)]


def library(name, texts):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [e.ids for e in coder.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_lexicon_matches_the_library(spark, corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame(corpus, SCHEMA).repartition(3)
    for size in (0, 50, 5000):  # the lexicon must not change any id
        coded = lexicon.encode(docs, path, size)
        got = (lexicon.decode(coded, path) if size else lexicon.encode(docs, path, size, decoded=True)).collect()
        found = sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in got)
        want = library("byte_bpe_50k.json", [r[1] for r in corpus])
        assert found == sorted((str(r[0]), ids, r[1] or "") for r, ids in zip(corpus, want, strict=True))


def test_automaton_finds_its_words_only():
    rng = random.Random(1)
    entries = sorted({"".join(rng.choices("abc", k=rng.randint(1, 7))).encode() for _ in range(300)})
    table = lexicon.Automaton(lexicon.compile_automaton([(w, [i, i + 1]) for i, w in enumerate(entries)]))
    asked = [*entries, *(w + b"d" for w in entries), b"d", b"a" * 50]
    data, offsets = words.text_bytes(pa.array([w.decode() for w in asked]))
    got = table.find(data, words.Words(offsets[:-1], np.diff(offsets), np.arange(len(asked))))
    assert got.tolist() == [entries.index(w) if w in entries else -1 for w in asked]
    assert len(table.final) < len(entries)  # endings are shared


def test_pack_round_trip():
    for seed in range(80):
        rng = np.random.default_rng(seed)
        n = int(rng.integers(0, 9000))
        ids = rng.integers(0, 1 << int(rng.integers(1, 64)), n, dtype=np.uint64) >> rng.integers(0, 60, n, dtype=np.uint64)
        packed, offsets, aside = token_files.pack(ids)
        assert (token_files.unpack(packed, offsets, aside, n) == ids).all()
    assert len(token_files.pack(np.ones(6000, np.uint64))[0]) == 101  # 60 ids of one bit in a word


def test_token_files(spark, corpus, tmp_path):
    docs = spark.createDataFrame(corpus, SCHEMA).repartition(3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write(docs, str(tmp_path / "ids"), path, end_id=2)
    got = sorted(token_files.read(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    want = library("word_bpe_49k.json", [r[1] for r in corpus])
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in got) == sorted(
        (str(r[0]), [*ids, 2]) for r, ids in zip(corpus, want, strict=True))
    assert [r.start for r in got] == [0, *np.cumsum([len(r.ids) // 4 for r in got])[:-1]]
    assert [r.doc_id or 0 for r in got] == sorted(r.doc_id or 0 for r in got)
    token_files.write(docs.limit(0), str(tmp_path / "none"), path, end_id=2)
    assert token_files.read(spark, str(tmp_path / "none")).count() == 0
