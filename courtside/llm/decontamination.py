"""Find passages of benchmark items in documents by Wu-Manber multi-pattern search.

Words are the symbols. A table of short word blocks tells how far the search
may jump, the last block of a window selects the bucket of benchmark windows to
look at, and a direct comparison confirms the occurrence.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import read_table, stored
from courtside.session import ship_by_value

WINDOW = 13
BLOCK = 3
#: Text of benchmark items searched in one pass; it bounds what is broadcast.
PASS_BYTES = 4 << 20
#: Lower-cases A-Z, keeps 0-9, a-z and all bytes of non-ASCII characters, and blanks the rest.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

FOUND = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())),
                   ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
FOUND_DDL = "struct<n_words: long, items: array<string>, spans: array<struct<start: long, end: long>>>"


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple((text or "").encode("utf-8", "replace").translate(WORD_BYTES).split())


class WindowTable:
    """Shift table and buckets for benchmark windows of one length."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]) -> None:
        self.length, self.block = length, min(BLOCK, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, list]] = {}
        for window, owners in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.far), length - end)
            starts = self.buckets.setdefault(window[-self.block:], {})
            starts.setdefault(window[:self.block], []).append((window, owners))

    def occurrences(self, words: tuple[bytes, ...]) -> Iterator[tuple[int, set[str]]]:
        """(start, item ids) of each benchmark window in ``words``."""
        end = self.length
        while end <= len(words):
            block = words[end - self.block:end]
            jump = self.shift.get(block, self.far)
            if not jump:
                start = end - self.length
                for window, owners in self.buckets[block].get(words[start:start + self.block], ()):
                    if words[start:end] == window:
                        yield start, owners
            end += jump or 1


def build_tables(items: list[tuple[str, str | None]], window: int = WINDOW) -> list[WindowTable]:
    """One table for each window length; an item shorter than ``window`` words is one window."""
    lengths: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            lengths.setdefault(size, {}).setdefault(words[start:start + size], set()).add(item)
    return [WindowTable(size, windows) for size, windows in sorted(lengths.items())]


def search(text: str | None, tables: list[WindowTable], before: dict | None = None) -> dict:
    """Items found in a text and the merged word spans that their windows cover."""
    words = words_of(text)
    items = set(before["items"]) if before else set()
    spans = [(s["start"], s["end"]) for s in before["spans"]] if before else []
    for table in tables:
        for start, owners in table.occurrences(words):
            items |= owners
            spans.append((start, start + table.length))
    merged: list[dict] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return {"n_words": len(words), "items": sorted(items), "spans": merged}


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each row of ``docs`` as ``row``, with the benchmark passages in its text as ``found``.

    ``benchmark`` has item_id and text. ``found`` holds n_words, the sorted
    item ids, and the merged word spans. Null texts have no words; items
    without an id or without words are never found. A benchmark above
    ``PASS_BYTES`` is searched part by part, each part in a pass of its own.
    """
    ship_by_value(sys.modules[__name__])
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PASS_BYTES + 1
    out = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                      F.lit(None).cast(FOUND_DDL).alias("found"))
    for part in range(parts):
        here = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in here.collect()])
        if part:
            out = stored(out, "benchmark-matches")
        out = out.withColumn("found", _searcher(shared, window)(F.col("row.text"), F.col("found")))
    return out


def _searcher(shared, window: int):
    @F.arrow_udf(FOUND_DDL)
    def found(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tables = build_tables(shared.value, window)
        for texts, before in batches:
            rows = zip(texts.to_pylist(), before.to_pylist())
            yield pa.array([search(t, tables, b) for t, b in rows], FOUND)
    return found


def hit_words() -> Column:
    return F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated() -> Column:
    """At least one word in twenty lies in a benchmark passage."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("found.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated rows, all columns unchanged."""
    return find_items(docs, benchmark).where(~is_contaminated()).select("row.*")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document: word counts, items and the verdict."""
    found = find_items(read_table(spark, root, "documents").select("doc_id", "text"),
                       read_table(spark, root, "benchmark"))
    return found.select(
        "row.doc_id", "found.n_words", hit_words().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
