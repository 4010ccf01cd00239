"""Exact, near and substring de-duplication against brute force on small rows."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import xxhash

from courtside.llm import components, exact_dedup, simhash, substring_dedup
from tests.llm.rows import DOCS_DDL, empty_docs, odd_docs, prose


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies_match_brute_force(spark):
    docs = odd_docs(spark)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[plain(r.text)].append(r.doc_id)
    found = defaultdict(list)
    for r in exact_dedup.find_copies(docs).collect():
        found[r.text_sha256].append(r)
    assert len(found) == len(groups)
    for text, ids in groups.items():
        rows = found[hashlib.sha256(text.encode()).hexdigest()]
        first = min((i for i in ids if i is not None), default=None)
        assert {(r.keep_id, r.group_size) for r in rows} == {(first, len(ids))}
        assert sum(r.kept for r in rows) == 1
        assert all(r.doc_id == first for r in rows if r.kept)


def test_dropping_copies_keeps_columns_and_one_row_each(spark):
    docs = odd_docs(spark)
    kept = exact_dedup.drop_copies(docs)
    assert kept.schema == docs.schema
    texts = [plain(r.text) for r in kept.collect()]
    assert sorted(texts) == sorted({plain(r.text) for r in docs.collect()})


def naive_fingerprint(text, size=3):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not words:
        return 0
    size = min(size, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42)
              for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    docs = odd_docs(spark)
    rows = docs.collect()
    prints = [naive_fingerprint(r.text) for r in rows]
    root = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            root = [root[a] if x == root[b] else x for x in root]
    least = {c: min((rows[i].doc_id for i in range(len(rows)) if root[i] == c and rows[i].doc_id is not None),
                    default=None) for c in root}
    want = sorted(((r.doc_id, f"{p:016x}", least[c]) for r, p, c in zip(rows, prints, root)), key=str)
    found = simhash.near_duplicates(docs)
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in found.collect()), key=str) == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert kept.count() == len(set(root))


def test_masks_find_every_close_pair():
    rng = np.random.default_rng(3)
    sample = rng.integers(0, 1 << 63, 500, dtype=np.uint64)
    for rows in (100, 10**6, 10**10):
        for bits in (0, 1, 2, 3):
            masks = simhash.agreement_masks(sample, rows, bits)
            for value in sample[:40]:
                other = int(value)
                for b in rng.choice(64, bits, replace=False):
                    other ^= 1 << int(b)
                assert any(not (int(value) ^ other) & m for m in masks)


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 8)
    near = [0] + [1 << a | 1 << b for a in range(0, 12) for b in range(12, 20)]
    prints = spark.createDataFrame([(v,) for v in near], "fingerprint long")
    links = simhash.close_links(prints, [((1 << 64) - 1) ^ ((1 << 20) - 1)], 2)
    roots = {r.root for r in components.component_roots(links).collect()}
    assert roots == {0}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in components.component_roots(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, 101: 100}


def brute_repeats(rows, size):
    first = {}
    cut = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in rows]
    for i, words in cut:
        for k in range(len(words) - size + 1):
            key = tuple(words[k:k + size])
            first[key] = min(first.get(key, i), i) if i is not None else first.get(key, 1 << 60)
    out = []
    for i, words in cut:
        hit = [False] * len(words)
        for k in range(len(words) - size + 1):
            if i is not None and first[tuple(words[k:k + size])] < i:
                hit[k:k + size] = [True] * size
        out.append((i, len(words), sum(hit), " ".join(w for w, h in zip(words, hit) if not h)))
    return sorted(out, key=str)


def test_repeated_passages_match_brute_force(spark):
    shared = prose(50, 55)
    rows = [(20 + k, f"{prose(60 + k, 20 + k)} {shared[k:]} {prose(80 + k, 9)}") for k in range(6)]
    extra = spark.createDataFrame([(i, t, "en", None, None, None, None) for i, t in rows], DOCS_DDL)
    docs = odd_docs(spark).union(extra)
    for size in (5, 13, 30):
        found = [tuple(r) for r in substring_dedup.remove_repeats(docs, size).collect()]
        assert sorted(found, key=str) == brute_repeats(docs.collect(), size)


def test_empty_tables(spark):
    docs = empty_docs(spark)
    assert exact_dedup.find_copies(docs).count() == 0
    assert exact_dedup.drop_copies(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert substring_dedup.remove_repeats(docs).count() == 0
