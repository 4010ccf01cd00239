"""Group spelling variants: words that differ by one character from a far more frequent one.

Two words within one edit of each other agree on the first or on the last half
of the shorter word. So each word meets those that share one of its halves. An
FM-index of them matches that half exactly and extends across the other half,
allowing one error. It runs over the words and over the reversed words, which
makes it a search in both directions. All steps work on suffix-rank intervals
of the words joined by delimiters.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import stored
from courtside.session import ship_by_value

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words in one index, about. More words that share a half are spread over several indexes.
INDEX_WORDS = 1 << 15
#: Words that are looked up together.
BLOCK_WORDS = 1 << 12


def text_words(docs: DataFrame, min_chars: int = 7, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, word) for each run of at least ``min_chars`` letters in ``docs``, repeats included.

    Letters are those of Latin-1, and A-Z become lower case. Null texts have no words.
    """
    runs = F.regexp_extract_all(F.translate(F.col(text), UPPER, LOWER), F.lit(f"[{LETTERS}]{{{min_chars},}}"), 0)
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word"))


def suffix_order(codes: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Places of ``codes`` in the order of the suffixes that start there.

    ``room`` is the number of codes from each place to the delimiter of its word,
    where the suffix ends. Equal suffixes keep the order of their places.
    """
    n, bits = len(codes), max(1, int(codes.max(initial=0)).bit_length())
    width, longest = 63 // bits, int(room.max(initial=0))
    width = min(width, max(1, longest))
    padded, keys = np.append(codes, np.zeros(width, dtype=np.int64)), np.zeros(n, dtype=np.int64)
    for k in range(width):
        keys = keys << bits | np.where(room > k, padded[k:k + n], 0)
    order = np.argsort(keys, kind="stable")
    while width < longest:
        ranked = keys[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.append(0, ranked[1:] != ranked[:-1]))
        more = np.flatnonzero(room > width)
        keys = rank * (n + 1)
        keys[more] += rank[more + width] + 1
        order, width = np.argsort(keys, kind="stable"), 2 * width
    return order


def flat_codes(words: list[str], alphabet: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words as codes with a 0 after each, their first places and lengths, and the alphabet.

    Codes count from 1 in the order of ``alphabet``, by default that of the
    words. Other characters get a code beyond it.
    """
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if alphabet is None:
        alphabet = np.unique(points)
    place = np.searchsorted(alphabet, points)
    known = np.append(alphabet, np.uint32(0))[place] == points
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    first = np.cumsum(sizes + 1) - sizes - 1
    codes = np.zeros(int(sizes.sum()) + len(words), dtype=np.int64)
    letters = np.ones(len(codes), dtype=bool)
    letters[first + sizes] = False
    codes[letters] = np.where(known, place + 1, len(alphabet) + 1)
    return codes, first, sizes, alphabet


class WordIndex:
    """FM-index of different words."""

    def __init__(self, words: list[str]) -> None:
        codes, self.first, sizes, self.alphabet = flat_codes(words)
        self.n, self.letters = len(codes), len(self.alphabet) + 1
        room = np.repeat(self.first + sizes, sizes + 1) - np.arange(self.n)
        self.order = suffix_order(codes, room)
        self.before = codes[self.order - 1]
        self.ranks = np.sort(self.before * self.n + np.arange(self.n))

    def extend(self, code: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where an interval bound moves when ``code`` is put before the suffixes."""
        return np.searchsorted(self.ranks, code * self.n + row)

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an interval's number and a letter that may precede its suffixes, each once."""
        size = high - low
        few, many = np.flatnonzero(size <= self.letters), np.flatnonzero(size > self.letters)
        own = np.repeat(few, size[few])
        rows = np.arange(len(own)) - np.repeat(np.cumsum(size[few]) - size[few], size[few]) + low[own]
        pairs = np.unique(np.concatenate([own * self.letters + self.before[rows],
                                          (many[:, None] * self.letters + np.arange(self.letters)).ravel()]))
        pairs = pairs[pairs % self.letters > 0]
        return pairs // self.letters, pairs % self.letters

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number in ``words``, number in the index) with one replaced or one more character.

        The last ``exact[i]`` characters of word i must match, and the error lies before them.
        """
        codes, first, sizes, _ = flat_codes(words, self.alphabet)
        word, left = np.arange(len(words)), sizes.copy()
        low, high = np.zeros(len(words), dtype=np.int64), np.full(len(words), len(self.first))
        wrong: list[tuple[np.ndarray, ...]] = []
        while len(word):
            branching = np.flatnonzero(left <= sizes[word] - exact[word])
            which, letter = self.next_letters(low[branching], high[branching])
            which = branching[which]
            bounds = self.extend(letter, low[which]), self.extend(letter, high[which])
            more = np.flatnonzero(bounds[0] < bounds[1])
            wrong.append((word[which[more]], left[which[more]], bounds[0][more], bounds[1][more]))
            expected = codes[first[word[which]] + np.maximum(left[which], 1) - 1]
            other = np.flatnonzero((bounds[0] < bounds[1]) & (left[which] > 0) & (letter != expected))
            wrong.append((word[which[other]], left[which[other]] - 1, bounds[0][other], bounds[1][other]))
            word, left, low, high = self._match(codes, first, word, left, low, high)
        word, left, low, high = (np.concatenate(x) for x in zip(*wrong)) if wrong else (word, left, low, high)
        found = []
        while len(word):
            done = np.flatnonzero(left == 0)
            # Delimiters come first in the ranks, so a rank is the row that a word starts from.
            row = self.ranks[np.minimum(np.searchsorted(self.ranks, low[done]), self.n - 1)]
            whole = row < high[done]
            start = np.searchsorted(self.first, self.order[row[whole]])
            found.append(word[done[whole]] * len(self.first) + start)
            word, left, low, high = self._match(codes, first, word, left, low, high)
        pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)
        return pairs // max(1, len(self.first)), pairs % max(1, len(self.first))

    def _match(self, codes, first, word, left, low, high) -> tuple[np.ndarray, ...]:
        """Match one more character of each word, and drop those that are done or not found."""
        go = left > 0
        word, left, low, high = word[go], left[go] - 1, low[go], high[go]
        letter = codes[first[word] + left]
        low, high = self.extend(letter, low), self.extend(letter, high)
        go = low < high
        return word[go], left[go], low[go], high[go]


NEAR_DDL = "backward boolean, word string, n long, near string, near_n long"


def search_index(table: pa.Table) -> pa.Table:
    """All near pairs, in both orders, between the asking and the held words of one index."""
    backward = table["backward"][0].as_py()
    counts = dict(zip(table["word"].to_pylist(), table["n"].to_pylist()))
    held = sorted(set(table.filter(table["held"])["word"].to_pylist()))
    asking = sorted(set(table.filter(table["asks"])["word"].to_pylist()))
    found: list[tuple[str, str]] = []
    index = WordIndex(held) if held else None
    for at in range(0, len(asking) if held else 0, BLOCK_WORDS):
        words = asking[at:at + BLOCK_WORDS]
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        a, b = index.near(words, sizes // 2 if backward else sizes - sizes // 2)
        found += zip(map(words.__getitem__, a.tolist()), map(held.__getitem__, b.tolist()))
    pairs = found + [(b, a) for a, b in found if len(a) < len(b)]
    left, right = [a for a, _ in pairs], [b for _, b in pairs]
    return pa.table({
        "backward": pa.array([backward] * len(pairs), pa.bool_()), "word": pa.array(left, pa.string()),
        "n": pa.array(map(counts.__getitem__, left), pa.int64()), "near": pa.array(right, pa.string()),
        "near_n": pa.array(map(counts.__getitem__, right), pa.int64())})


def half_keys(word: Column, backward: bool) -> Column:
    """The ends by which ``word`` is found: by words as long, and by words one character shorter.

    The first is also the end by which it looks for others.
    """
    size = F.char_length(word)
    exact = (lambda n: F.floor(n / 2)) if backward else (lambda n: n - F.floor(n / 2))
    return F.array_distinct(F.array(*[F.right(word, exact(n)) for n in (size, size - 1)]))


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for each pair of words in ``counts`` (word, n) within one edit, in both orders.

    Words need at least two characters and occur once in ``counts``. A pair may be returned twice.
    """
    ship_by_value(sys.modules[__name__])
    sides = []
    for backward in (False, True):
        word = F.reverse("word") if backward else F.col("word")
        side = counts.select(F.lit(backward).alias("backward"), word.alias("word"), "n")
        sides.append(side.select("*", F.posexplode(half_keys(F.col("word"), backward)).alias("place", "half")))
    rows = stored(sides[0].union(sides[1]), "word-halves")
    large = stored(rows.groupBy("backward", "half").count().where(F.col("count") > INDEX_WORDS)
                   .select("backward", "half", F.ceil(F.col("count") / INDEX_WORDS).cast("int").alias("parts")), "large-halves")
    shards = max(1, rows.count() // INDEX_WORDS)
    dealt = (rows.join(large, ["backward", "half"], "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("word"), "parts"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("backward", "word", "n", (F.col("place") == 0).alias("asks"), (F.col("own") == F.col("part")).alias("held"),
                     F.pmod(F.xxhash64("half", "part"), F.lit(shards)).alias("shard"))
             .where("asks OR held"))
    pairs = dealt.groupBy("backward", "shard").applyInArrow(search_index, NEAR_DDL)
    turned = [F.when(F.col("backward"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")]
    return pairs.select(turned[0], "n", turned[1], "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) where ``root`` is reached from ``word`` by following ``forms`` (word, form).

    Each pass doubles the steps taken, so a few passes reach the end of any chain.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if not links.where("moved").take(1):
            return links.select("word", "root")
        links = links.select("word", "root")


def variant_forms(words: DataFrame, min_chars: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """(word, n, n_near, form, form_n, root) of each different word in ``words`` (word).

    Only words of at least ``min_chars`` characters (2 or more) that occur
    ``min_count`` times count. ``n_near`` is the number of words that differ by
    exactly one inserted, deleted or replaced character. ``form`` is the most
    frequent of them, the first in code-point order of equals, if it occurs at
    least ``ratio`` times as often; else null. ``root`` is the last word reached
    by following forms. Null words are left out, and other columns are ignored.
    """
    counts = stored(words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= min_count), "word-counts")
    near = stored(near_words(counts).distinct().groupBy("word").agg(
        F.count("*").alias("n_near"), F.first("n").alias("own_n"),
        F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
        .withColumn("close", -F.col("best.less") >= ratio * F.col("own_n"))
        .select("word", "n_near", F.expr("CASE WHEN close THEN best.near END").alias("form"),
                F.expr("CASE WHEN close THEN -best.less END").alias("form_n")), "near-words")
    roots = last_forms(near.where("form IS NOT NULL"))
    return (counts.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form", "form_n",
                    F.coalesce("root", "word").alias("root")))
