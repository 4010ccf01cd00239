"""Spelling variants against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from courtside.llm import spelling
from tests.llm.rows import empty_docs, odd_docs


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(words, min_chars, min_count, ratio):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= min_chars).items() if n >= min_count}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(xs, key=lambda x: (-counts[x], x)) for w, xs in near.items() if xs}
    form = {w: x for w, x in best.items() if counts[x] >= ratio * counts[w]}
    out = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root))
    return sorted(out)


def sample(letters: str, n: int):
    """Words of few letters, so that many are near each other, some far more frequent."""
    rng = random.Random(len(letters))
    words = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]
    return [w for w in words for _ in range(int(3 ** rng.uniform(0, 5)))]


@pytest.mark.parametrize("index_words", [1 << 15, 20])
def test_forms_match_brute_force(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 50)
    words = sample("abÉ", 250) + ["x" * 300, "x" * 301, "x" * 299 + "y"] * 2 + [None, "", "a", "😀bab", "bab", "bab"]
    table = spark.createDataFrame([(w, None, 1) for w in words], "word string, root string, n int")
    found = spelling.variant_forms(table, min_chars=2, min_count=2, ratio=3)
    assert sorted(map(tuple, found.collect())) == brute_force(words, 2, 2, 3)


def test_chains_of_forms_end_at_the_last(spark):
    words = ["centre"] * 1000 + ["centr"] * 100 + ["cent"] * 10 + ["cen"]
    rows = spelling.variant_forms(spark.createDataFrame([(w,) for w in words], "word string"), 3, 1, 10).collect()
    assert {r.word: r.root for r in rows} == dict.fromkeys(["centre", "centr", "cent", "cen"], "centre")


def test_index_finds_long_words():
    words = ["a" * 400, "a" * 401, "a" * 200 + "b" + "a" * 200, "b"]
    index = spelling.WordIndex(words)
    sizes = np.array([len(w) for w in words])
    a, b = index.near(words, sizes - sizes // 2)
    assert {(0, 1), (0, 2)} <= set(zip(a.tolist(), b.tolist())) and (0, 3) not in set(zip(a, b))


def test_words_of_odd_documents(spark):
    words = spelling.text_words(odd_docs(spark), min_chars=3)
    assert {r.word for r in words.where("doc_id = 10").collect()} == {"endoftext", "end"}
    assert spelling.variant_forms(spelling.text_words(empty_docs(spark))).count() == 0
