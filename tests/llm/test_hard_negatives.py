"""Hard negatives against brute force, with odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import hard_negatives

DDL = "vec_id long, embedding array<float>, label int, score string, rank int"


def brute_force(rows, every, positives=5, negatives=5):
    """The rows of ``mine`` for anchors whose vec_id ``every`` divides."""
    usable = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label in rows
              if i is not None and label is not None and v is not None
              and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for i, label, v in usable:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable if j != i)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:negatives]
            out += [(i, positive, rank, j, -score, -s) for rank, (s, j, _) in enumerate(fit, 1)]
    return sorted(out)


def vectors(seed: int, n: int, size: int = 20):
    """Unit vectors around a few centres, so that labels overlap."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    for i in range(n):
        v = [c + rng.gauss(0, 0.6) for c in rng.choice(centres)]
        norm = math.sqrt(sum(x * x for x in v))
        yield i, [float(np.float32(x / norm)) for x in v], rng.randrange(3)


@pytest.mark.parametrize("block", [1 << 13, 4])
def test_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "HITS", 100)
    rows = list(vectors(1, 400))
    same = rows[10][1]
    rows += [(1000 + i, same, i % 2) for i in range(150)]  # one very common vector: ties by id
    rows += [(2000, [0.0] * 20, 1), (2010, [0.0] * 20, 2), (2020, [-x for x in same], 9), (2030, [1.5, -0.5], 0)]
    rows += [rows[20], rows[20], (None, same, 1), (3000, None, 1), (3010, same, None),
             (3020, [None, *same[1:]], 1), (3030, [float("nan"), *same[1:]], 1), (3040, [float("inf"), *same[1:]], 1)]
    table = spark.createDataFrame([(*r, "x", None) for r in rows], DDL).repartition(5)
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10)


def test_pruning_loses_no_pair():
    rng = np.random.default_rng(3)
    anchors = np.floor(rng.normal(size=(30, 21)) * 50)
    rows = np.floor(rng.normal(size=(300, 21)) * rng.uniform(0, 90, (300, 1)))
    scores = anchors @ rows.T
    for share in (-1.0, 0.0, 0.2, 0.6, 0.9, 2.0):
        least = share * scores.max(axis=1)
        a, r, score = hard_negatives.pairs_above(anchors, rows, least)
        assert set(zip(a, r)) == set(zip(*np.nonzero(scores >= least[:, None])))
        assert (score == scores[a, r]).all()


def test_no_vectors_and_no_partners(spark):
    assert hard_negatives.mine(spark.createDataFrame([], DDL), F.lit(True)).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1, None, None)], DDL)
    assert hard_negatives.mine(alone, F.lit(True)).count() == 0
