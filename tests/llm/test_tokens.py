"""Token ids against the public libraries, and exact round trips."""

from __future__ import annotations

import gc
import os
import struct
import weakref
import zlib

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtside.llm import byte_bpe, chunks, token_store
from tests.llm.rows import empty_docs, odd_docs

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = byte_bpe.read_ranks(os.path.join(FOLDER, byte_bpe.VOCABULARY))
PAIRS = byte_bpe.BytePairs(RANKS)
TOKENS = {rank: token for token, rank in RANKS.items()}
ENCODER = chunks.ChunkEncoder(PAIRS.encode_part)
PUBLIC = tiktoken.Encoding("test", pat_str=chunks.SPLIT.pattern, mergeable_ranks=RANKS, special_tokens={})
DEFINITION = open(os.path.join(FOLDER, token_store.VOCABULARY), encoding="utf-8").read()
LIBRARY = token_store.LibraryEncoder(DEFINITION)
CHUNKED = chunks.ChunkEncoder(LIBRARY.encode_part)
WHOLE = Tokenizer.from_str(DEFINITION)
WHOLE.encode_special_tokens = True

TEXTS = st.text(st.one_of(st.sampled_from(" \n\t\u00a0\x1f'aeinrst12.,é"), st.characters(exclude_categories=["Cs"])),
                max_size=60)


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_ids_equal_the_public_encoders(text):
    ids = ENCODER.encode([text])[0]
    want = PUBLIC.encode_ordinary(text)
    assert ids == struct.pack(f"<{len(want)}I", *want)
    assert byte_bpe.decode_ids(TOKENS, ids) == text.encode()
    stored = np.frombuffer(CHUNKED.encode([text])[0], LIBRARY.type)
    assert stored.tolist() == WHOLE.encode(text, add_special_tokens=False).ids


def test_long_parts_stay_exact():
    for text in ("a" * 5000, " " * 3000, "abcab" * 700, "-=" * 900):
        assert np.frombuffer(ENCODER.encode([text])[0], "<u4").tolist() == PUBLIC.encode_ordinary(text)


def test_only_tokens_are_merged_and_each_once(monkeypatch):
    merged, merge = [], byte_bpe.BytePairs.merge
    monkeypatch.setattr(byte_bpe.BytePairs, "merge", lambda self, part, *below: merged.append(part) or merge(self, part, *below))
    pairs = byte_bpe.BytePairs(RANKS)
    for a in ("thatt", "onen", "berl", "strass", "ingl"):
        for b in ("ionble", "herent", "ingness", "yand", "enes"):
            assert list(map(RANKS.get, pairs.tokens_of((a + b).encode()))) == PUBLIC.encode_ordinary(a + b)
    assert merged and len(set(merged)) == len(merged) and all(part in RANKS for part in merged)


def test_a_token_that_merging_never_gives():
    pairs = byte_bpe.BytePairs({bytes([i]): i for i in range(256)} | {b"abc": 256, b"xy": 257})
    assert not pairs.compatible(b"abc", b"xy") and not pairs.compatible(b"xy", b"abc")
    assert pairs.compatible(b"c", b"xy") and not pairs.compatible(b"x", b"y")


def test_a_finished_encoder_is_freed_at_once():
    encoder = chunks.ChunkEncoder(byte_bpe.BytePairs(RANKS).encode_part)
    encoder.encode(["some words and more words"])
    memory = weakref.ref(encoder.chunks)
    gc.disable()
    try:
        del encoder
        assert memory() is None
    finally:
        gc.enable()


def test_memories_are_bounded_by_bytes(monkeypatch):
    monkeypatch.setattr(chunks, "MEMORY_BYTES", 5_000)
    memory = chunks.Memory(str.encode)
    for i in range(200):
        assert memory[str(i) * 20] == (str(i) * 20).encode()
        assert memory.size <= 5_000 and len(memory) <= 25


def test_documents_round_trip(spark):
    docs = odd_docs(spark)
    rows = byte_bpe.encode_documents(docs, os.path.join(FOLDER, byte_bpe.VOCABULARY)).collect()
    assert len(rows) == docs.count()
    assert all(bytes(r.decoded).decode() == (r.row.text or "") for r in rows)


def test_perfect_hash_is_minimal():
    keys = np.arange(-500, 5000, 7, dtype=np.int64)
    table = token_store.PerfectHash.unpack(token_store.PerfectHash.build(keys).pack())
    assert sorted(table.slots(keys)) == list(range(len(keys)))


def test_store_is_read_back_by_key(spark, tmp_path):
    docs, path = odd_docs(spark), str(tmp_path / "store")
    token_store.write_store(docs, DEFINITION, path)
    places = token_store.locate(docs, path)
    assert {r.key for r in places.collect()} == set(range(1, 12))
    texts = {}
    for r in docs.collect():
        ids = [*WHOLE.encode(r.text or "", add_special_tokens=False).ids, token_store.END_ID]
        texts.setdefault(r.doc_id, set()).add(zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
    for r in token_store.read_documents(places, path).collect():
        assert r.ids_crc32 in texts[r.key]
    missing = spark.createDataFrame([(10**9 + i,) for i in range(500)], "doc_id long")
    assert token_store.locate(missing, path).count() == 0


def test_store_of_no_documents(spark, tmp_path):
    docs, path = empty_docs(spark), str(tmp_path / "store")
    token_store.write_store(docs, DEFINITION, path)
    assert token_store.locate(docs, path).count() == 0
