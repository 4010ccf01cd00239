"""Toxicity scores from averaged subword embeddings and a linear softmax.

Every word is a bag of character n-grams, so a misspelling that was never seen
shares most of its vectors with the word it imitates. Embeddings and softmax
are trained together, in numpy, on a bounded sample of labelled documents.
"""

from __future__ import annotations

import sys
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import read_table
from courtside.session import ship_by_value

BUCKETS = 1 << 17
SIZES = (3, 4, 5)
#: Labelled documents of each class that the model is fitted on, at most.
FIT_ROWS = 1500
#: Chi-square of presence and label below which a bucket is left out; chance alone reaches it
#: in about one of 130,000 buckets.
LEAST_CHI_SQUARE = 20.0
#: Words, and n-grams, remembered with their score inside a task.
MEMORY = 400_000
FOLDS = 5


def grams(word: str) -> dict[str, None]:
    """A word and its character n-grams, each once and in order, outer punctuation aside."""
    core = word.strip(".,;:!?()[]{}\"'*%$#&|-_")
    if not core:
        return {}
    w = f"<{core}>"
    return dict.fromkeys([w, *(w[i:i + n] for n in SIZES for i in range(len(w) - n + 1))])


def bucket(gram: str) -> int:
    return zlib.crc32(gram.encode("utf-8", "replace")) % BUCKETS


def subwords(word: str) -> list[int]:
    """Buckets of a word's n-grams."""
    return [bucket(g) for g in grams(word)]


def bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text with weights: the mean over its words of each word's mean."""
    words = (text or "").lower().split()
    buckets, weights = [], []
    for word, n in Counter(words).items():
        found = subwords(word)
        buckets += found
        weights += [n / len(words) / len(found)] * len(found) if found else []
    where, inverse = np.unique(np.array(buckets, dtype=np.int32), return_inverse=True)
    return where, np.bincount(inverse, weights, len(where)).astype(np.float32)


class Model:
    """Embeddings and softmax, trained jointly by Adagrad."""

    def __init__(self, dim: int = 8, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.vectors = np.zeros((BUCKETS, dim), dtype=np.float32)
        self.out = rng.normal(0, 1, (dim, 2)).astype(np.float32)
        self.bias = np.zeros(2, dtype=np.float32)

    def fit(self, bags: list[tuple[np.ndarray, np.ndarray]], labels: list[int], epochs: int = 12,
            rate: float = 50.0, least: float = LEAST_CHI_SQUARE, seed: int = 1) -> Model:
        """Train on bags. Buckets that hardly depend on the label stay zero.

        Most n-grams of a text say nothing about its label, and a model free to
        use them all learns the sample by heart. So a bucket takes part only if
        its presence and the label have a chi-square of ``least`` or more.
        """
        if len(set(labels)) < 2:
            self.bias[labels[0] if labels else 0] = 5
            return self
        count = np.bincount(labels, minlength=2)
        share = count / len(labels)
        seen = [np.bincount(np.concatenate([b for (b, _), y in zip(bags, labels) if y == k]),
                            minlength=BUCKETS) for k in (0, 1)]
        rate_all = (seen[0] + seen[1]) / len(labels)
        spread = rate_all * (1 - rate_all) * (1 / count[0] + 1 / count[1])
        useful = (seen[1] / count[1] - seen[0] / count[0]) ** 2 >= least * np.maximum(spread, 1e-9)
        bags = [(b[useful[b]], w[useful[b]]) for b, w in bags]
        squares, out_squares = np.full(BUCKETS, 1e-8, np.float32), 1e-2
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            for i in rng.permutation(len(bags)):
                b, w = bags[i]
                hidden = w @ self.vectors[b]
                error = _softmax(hidden @ self.out + self.bias)
                error[labels[i]] -= 1
                error *= 0.5 / share[labels[i]]
                back = self.out @ error
                squares[b] += w * w * float(back @ back)
                out_squares += float(error @ error)
                self.vectors[b] -= rate * np.outer(w / np.sqrt(squares[b]), back)
                self.out -= 0.05 / np.sqrt(out_squares) * np.outer(hidden, error)
                self.bias -= 0.05 / np.sqrt(out_squares) * error
        return self

    def weights(self) -> tuple[np.ndarray, float]:
        """What each bucket, and every text, adds to the log-odds of class 1."""
        return self.vectors @ (self.out[:, 1] - self.out[:, 0]), float(self.bias[1] - self.bias[0])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


class Scores(dict):
    """Scores of words or n-grams, remembered up to a bound."""

    def __init__(self, score: Callable[[str], float]) -> None:
        self.score = score

    def __missing__(self, text: str) -> float:
        if len(self) >= MEMORY:
            self.clear()
        value = self[text] = self.score(text)
        return value


def word_scores(weights: np.ndarray) -> Scores:
    """The mean weight of each word's n-grams. N-grams return far more often than words."""
    of = Scores(lambda gram: float(weights[bucket(gram)]))

    def score(word: str) -> float:
        found = grams(word)
        return sum(map(of.__getitem__, found)) / len(found) if found else 0.0

    return Scores(score)


def scorer(weights: np.ndarray, bias: float, spark: SparkSession):
    """A column function giving the probability of class 1 for a text."""
    shared = spark.sparkContext.broadcast((weights, bias))
    ship_by_value(sys.modules[__name__])

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of, start = word_scores(shared.value[0]), shared.value[1]
        for texts in batches:
            odds = []
            for text in texts.to_pylist():
                words = (text or "").lower().split()
                odds.append(start + sum(map(of.__getitem__, words)) / max(1, len(words)))
            yield pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return score


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, target: str = "toxic", rows: int = FIT_ROWS) -> Model:
    """Fit on at most ``rows`` labelled documents of each class, outside the held-out fold.

    A document labelled more than once counts as class 1 if any label says so.
    The rows are those with the smallest hash of their id. Null labels and ids
    are left out.
    """
    known = (labels.where(~held_out() & F.col(target).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(target).cast("int").alias("label")))
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
              for k in (0, 1)]
    ship_by_value(sys.modules[__name__])

    @F.arrow_udf("struct<buckets: array<int>, weights: array<float>>")
    def bags(texts: pa.Array) -> pa.Array:
        found = [bag(t) for t in texts.to_pylist()]
        return pa.array([{"buckets": b, "weights": w} for b, w in found],
                        pa.struct([("buckets", pa.list_(pa.int32())), ("weights", pa.list_(pa.float32()))]))

    # At most 2 * rows ids are broadcast, and as many bags reach the driver.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
              .select("doc_id", "label", bags("text").alias("bag")).toArrow().sort_by("doc_id"))
    pairs = []
    for chunk in sample["bag"].chunks:
        buckets, weights = chunk.field("buckets"), chunk.field("weights")
        pairs += [(buckets[i].values.to_numpy(), weights[i].values.to_numpy()) for i in range(len(chunk))]
    return Model().fit(pairs, sample["label"].to_pylist())


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; null and empty texts get the model's base rate."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    score = scorer(*train(docs, read_table(spark, root, "labels")).weights(), spark)
    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
