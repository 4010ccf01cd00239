"""Remove passages that an earlier document already has, by level-wise doubling.

Short windows of words are compared first. Only those that repeat in another
document are extended to windows of about twice the length, and so on up to the
length asked for, or until no candidates survive. Most text drops out at the
first level and is never compared again.

At the first level one short window stands for all longer windows in which it
has the smallest hash. Equal windows choose the same one, so nothing is lost.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import bloom
from courtside.llm.bloom import probe
from courtside.llm.common import read_table, stored
from courtside.session import ship_by_value

WINDOW = 13
#: Windows of this many words or fewer are not halved further.
SHORTEST = 8
#: Words of a text that are hashed together, and the odd base of their hashes.
RUN_WORDS, STEP = 1 << 16, 0xC2B2AE3D27D4EB4F
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def levels(window: int) -> list[int]:
    """Window lengths from the shortest to ``window``, each at most twice the one before."""
    out = [(window + 1) // 2, window]
    while out[0] > SHORTEST:
        out.insert(0, (out[0] + 1) // 2)
    return out


class WordHashes:
    """64-bit hashes of the words of a text, computed for all its words at once.

    A byte at place i adds a random number times the i-th power of ``STEP``. The
    sum over a word is a difference of running sums, moved back to place 0.
    """

    def __init__(self) -> None:
        self.letters = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
        self.white = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def of(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
        edges = np.flatnonzero(np.diff(self.white[data], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        parts = [np.zeros(0, dtype=np.uint64)]
        for k in range(0, len(starts), RUN_WORDS):
            first, last = starts[k:k + RUN_WORDS], ends[k:k + RUN_WORDS]
            parts.append(self._of_run(data[first[0]:last[-1]], first - first[0], last - first[0]))
        return mixed(np.concatenate(parts))

    def _of_run(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.up) < len(data):
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(2 * len(data), x, dtype=np.uint64)))
                                  for x in (STEP, pow(STEP, -1, 1 << 64)))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.letters[data] * self.up[:len(data)], out=sums[1:])
        return (sums[ends] - sums[starts]) * self.down[starts]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    out = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, in order of its first word.

    Runs of 1, 2, 4, ... words are hashed in turn and put together to ``size``.
    """
    n = max(0, len(words) - size + 1)
    out, done, run, width = np.zeros(n, dtype=np.uint64), 0, words, 1
    while n and done < size:
        shift = np.uint64(pow(0x9E3779B97F4A7C15, width, 1 << 64))
        if size & width:
            out = out * shift + run[done:done + n]
            done += width
        if done < size:
            run = run[:-width] * shift + run[width:]
            width *= 2
    return mixed(out)


def anchors(words: np.ndarray, short: int, size: int) -> np.ndarray:
    """For each run of ``size`` words, the smallest hash of the runs of ``short`` words in it."""
    least, width, span = windows(words, short), 1, size - short + 1
    if len(words) < size:
        return least[:0]
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def distinct(hashes: np.ndarray) -> np.ndarray:
    """``hashes`` without those that equal the one before."""
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


def is_in(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each hash is in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(hashes), dtype=bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def candidates(words: np.ndarray, repeated: np.ndarray, short: int, size: int, first: bool) -> np.ndarray:
    """Hashes of the runs of ``size`` words whose shorter parts are all in ``repeated``."""
    if first:
        return distinct(windows(words, size)[is_in(anchors(words, short, size), repeated)])
    known = is_in(windows(words, short), repeated)
    long = windows(words, size)
    return distinct(long[known[:len(long)] & known[size - short:size - short + len(long)]])


def strip(text: str | None, known: WordHashes, repeated: np.ndarray, size: int) -> tuple[int, bytes]:
    """The number of words inside repeated windows, and the other words joined by a space."""
    words = words_of(text)
    if not len(repeated):
        return 0, b" ".join(words)
    hit = is_in(windows(known.of(text), size), repeated)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[:len(hit)] += hit
    edges[size:size + len(hit)] -= hit
    covered = np.cumsum(edges[:-1]) > 0
    return int(covered.sum()), b" ".join(w for w, c in zip(words, covered.tolist()) if not c)


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _unsigned(values: pa.Scalar) -> np.ndarray:
    if not values.is_valid:
        return np.zeros(0, dtype=np.uint64)
    return np.sort(values.values.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))


def _lists(found: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.concatenate([np.zeros(0, np.int64), *map(_signed, found)])))


def _probed(hashes: np.ndarray, among: Broadcast | None) -> np.ndarray:
    """``hashes``, without most of those that are not in the Bloom filter ``among``."""
    return hashes if among is None else hashes[probe(among.value, hashes)]


def _anchor_hashes(short: int, size: int, among: Broadcast | None = None):
    @F.arrow_udf("array<long>")
    def hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordHashes()
        for texts in batches:
            found = []
            for text in texts.to_pylist():
                found.append(_probed(distinct(anchors(known.of(text), short, size)), among))
            yield _lists(found)
    return hashes


def _candidate_hashes(short: int, size: int, first: bool, among: Broadcast | None = None):
    @F.arrow_udf("array<long>")
    def hashes(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = WordHashes()
        for texts, repeated in batches:
            yield _lists([_probed(candidates(known.of(t.as_py()), _unsigned(r), short, size, first), among)
                          for t, r in zip(texts, repeated)])
    return hashes


def _stripped(size: int):
    @F.arrow_udf("struct<n_removed: long, kept: string>")
    def stripped(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = WordHashes()
        for texts, repeated in batches:
            counts, kept = [], []
            for text, hashes in zip(texts, repeated):
                n, rest = strip(text.as_py(), known, _unsigned(hashes), size)
                counts.append(n)
                kept.append(rest.decode())
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(kept, pa.string())],
                                             ["n_removed", "kept"])
    return stripped


def _shared(found: Callable[[Broadcast | None], DataFrame], last: bool) -> DataFrame:
    """(doc_id, repeated) with the window hashes that another document has too.

    ``found`` gives (doc_id, hash) of all windows, or of those in a Bloom
    filter. The first pass finds the owners of repeated windows, and only
    windows that pass the filter of these are shuffled to meet them. At the
    last level the other document must have a smaller doc_id.
    """
    every = found(None)
    owners = every.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    # Stored, so that Spark can split the join at a passage that very many documents share.
    owners = stored(owners.where("low < high").select("hash", "low"), "window-owners")
    among = every.sparkSession.sparkContext.broadcast(bloom.filter_table(owners, "hash"))
    both = found(among).join(owners, "hash")
    return (both.where("low < doc_id") if last else both).groupBy("doc_id").agg(
        F.collect_list("hash").alias("repeated"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of each row of ``docs`` (doc_id, text).

    Words are removed if a window of ``window`` words that covers them also
    starts in a document with a smaller doc_id. ``kept`` joins the others by one
    space. All windows are judged on the texts as given. Null texts have no
    words. Rows without a doc_id are neither earlier nor later than others and
    stay whole; rows that share a doc_id are one document.
    """
    ship_by_value(sys.modules[__name__])
    ship_by_value(bloom)
    docs = docs.select("doc_id", "text")
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " "))
    sizes = levels(window)
    named = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")

    def anchored(among: Broadcast | None) -> DataFrame:
        return named.select("doc_id", F.explode(_anchor_hashes(*sizes[:2], among)("text")).alias("hash"))

    repeated = stored(_shared(anchored, last=False), "repeated-windows")
    suspect = bloom.membership(repeated.select(F.xxhash64("doc_id").alias("key")), "key")
    maybe = F.coalesce(suspect(F.xxhash64("doc_id")) & F.col("doc_id").isNotNull(), F.lit(False))
    texts = stored(docs.where(maybe).join(repeated, "doc_id", "left"), "repeated-texts")
    for short, size in zip(sizes, sizes[1:]):
        def extended(among: Broadcast | None) -> DataFrame:
            hashes = _candidate_hashes(short, size, short == sizes[0], among)("text", "repeated")
            return texts.select("doc_id", F.explode(hashes).alias("hash"))

        repeated = stored(_shared(extended, last=size == window), "repeated-windows")
        texts = texts.drop("repeated").join(repeated, "doc_id", "left")
    cut = texts.select("doc_id", plain.alias("plain"), _stripped(window)("text", "repeated").alias("s")).select(
        "doc_id", "plain", "s.n_removed", "s.kept")
    clear = docs.where(~maybe).select("doc_id", plain.alias("plain")).selectExpr(
        "doc_id", "plain", "0L AS n_removed", "plain AS kept")
    spaces = F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit("")))
    n_words = F.when(F.col("plain") == "", 0).otherwise(spaces + 1).cast("long")
    return clear.unionByName(cut).select("doc_id", n_words.alias("n_words"), "n_removed", "kept")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from every document, and a digest of what is left of it."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
