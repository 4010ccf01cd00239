"""Mine hard negatives: rows of another label that score almost as high as a positive.

Every anchor is compared with all rows by threshold joins. A task keeps an
inverted index of its rows by groups of dimensions. The index omits the groups
that a row's remaining norm proves too small to reach the threshold. Partial
scores add up over the index, pairs are pruned by the norms that remain, and
only the others get a full score. Thresholds start high and are lowered for the
windows that have not filled, until they have or reach their lower end.

Anchors are compared in blocks of bounded size, each broadcast to all rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.llm.common import stored
from courtside.session import scratch_path, ship_by_value

#: Anchors that are broadcast at once, about, and those scored together.
BLOCK_ANCHORS, TILE_ANCHORS = 1 << 13, 1 << 9
#: Dimensions in one group of the index.
GROUP = 8
#: Hits that a task holds before it reduces them to the best of each window.
HITS = 1 << 19
#: Thresholds of positives, as shares of the highest score possible. The last round has none.
POSITIVE_STEPS = (0.7, 0.4)
#: First threshold of negatives, as a share of the positive's score. The last round has the window's end.
NEGATIVE_STEPS = (0.95,)
FOUND_DDL = "anchor_id long, slot int, vec_id long, score long"


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) with components as whole numbers, of the rows that can take part."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    odd = F.exists("x", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), x.alias("x"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("x").isNotNull() & ~odd)
            .select("vec_id", "label", F.transform("x", lambda v: F.floor(v * scale).cast("double")).alias("vector")))


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors as rows of ``size`` components; missing ones are 0."""
    ends = vectors.offsets.to_numpy()
    values = vectors.values.to_numpy()
    lengths = np.diff(ends)
    if (lengths == size).all():
        return values[ends[0]:ends[-1]].reshape(len(lengths), size)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(ends[0], ends[-1]) - np.repeat(ends[:-1], lengths)
    out, fits = np.zeros((len(lengths), size)), place < size
    out[row[fits], place[fits]] = values[ends[0]:ends[-1]][fits]
    return out


def remaining_norms(rows: np.ndarray) -> np.ndarray:
    """The norm of each row from each group of dimensions on, and 0 at last."""
    squares = np.add.reduceat(rows * rows, np.arange(0, rows.shape[1], GROUP), axis=1)
    left = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])
    return np.hstack([left, np.zeros((len(rows), 1))])


def pairs_above(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of all pairs that score at least ``least[anchor]``."""
    anchor_left, row_left = remaining_norms(anchors), remaining_norms(rows)
    groups = anchor_left.shape[1] - 1
    # Bounds are rounded up, so that no exact score is pruned by a rounding error.
    indexed = np.full(len(rows), groups)
    if least.min() > 0:
        indexed = (anchor_left.max(axis=0) * row_left * (1 + 1e-9) >= least.min()).sum(axis=1)
    scores = np.zeros((len(anchors), len(rows)))
    for k in range(groups):
        holds = np.flatnonzero(indexed > k)
        if not len(holds):
            break
        part = slice(k * GROUP, (k + 1) * GROUP)
        scores[:, holds] += anchors[:, part] @ rows[holds, part].T
    rest = row_left[np.arange(len(rows)), indexed] * (1 + 1e-9)
    a, r = np.nonzero((scores + anchor_left[:, indexed] * rest >= least[:, None]) & (indexed > 0))
    score = scores[a, r]
    for k in range(groups):
        late = np.flatnonzero(indexed[r] <= k)
        if len(late):
            part = slice(k * GROUP, (k + 1) * GROUP)
            score[late] += np.einsum("ij,ij->i", anchors[a[late], part], rows[r[late], part])
            keep = score + anchor_left[a, k + 1] * row_left[r, k + 1] * (1 + 1e-9) >= least[a]
            keep[indexed[r] > k] = True
            a, r, score = a[keep], r[keep], score[keep]
    keep = score >= least[a]
    return a[keep], r[keep], score[keep]


def best_hits(hits: list[np.ndarray], most: int) -> np.ndarray:
    """Of the rows (window, -score, vec_id), the first ``most`` of each window, repeats once."""
    rows = np.unique(np.concatenate(hits), axis=0)
    starts = np.flatnonzero(np.append(True, rows[1:, 0] != rows[:-1, 0])) if len(rows) else np.zeros(0, dtype=np.int64)
    sizes = np.diff(np.append(starts, len(rows)))
    return rows[np.arange(len(rows)) - np.repeat(starts, sizes) < most]


class Block:
    """Some anchors with their vectors, labels and windows, ready to be compared with rows.

    ``low`` and ``high`` have a line for each anchor and a column for each slot.
    """

    def __init__(self, table: pa.Table) -> None:
        self.ids, self.labels = table["anchor_id"].to_numpy(), table["label"].to_numpy()
        vectors = table["vector"].combine_chunks()
        self.vectors = matrix(vectors, max(1, int(np.diff(vectors.offsets.to_numpy()).max())))
        windows = table["windows"].to_pylist()
        slots = 1 + max(w["slot"] for ws in windows for w in ws)
        self.low, self.high = np.full((len(windows), slots), np.inf), np.full((len(windows), slots), -np.inf)
        for i, ws in enumerate(windows):
            for w in ws:
                self.low[i, w["slot"]], self.high[i, w["slot"]] = w["low"], w["high"]

    def search(self, batches: Iterator[pa.RecordBatch], same: bool, most: int) -> np.ndarray:
        """The best rows of each window, as (window, -score, vec_id)."""
        hits, size, low = [np.zeros((0, 3), dtype=np.int64)], 0, self.low.copy()
        for batch in batches:
            ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            rows = matrix(batch["vector"], self.vectors.shape[1])
            for at in range(0, len(self.ids), TILE_ANCHORS):
                tile = slice(at, at + TILE_ANCHORS)
                a, r, score = pairs_above(self.vectors[tile], rows, low[tile].min(axis=1))
                a = a + at
                fits = ((self.labels[a] == labels[r]) == same) & (self.ids[a] != ids[r])
                a, r, score = a[fits], r[fits], score[fits]
                for slot in range(low.shape[1]):
                    inside = np.flatnonzero((score >= low[a, slot]) & (score <= self.high[a, slot]))
                    hits.append(np.column_stack([a[inside] * low.shape[1] + slot, -score[inside].astype(np.int64), ids[r[inside]]]))
                    size += len(inside)
                if size > HITS:
                    hits = [best_hits(hits, most)]
                    size = len(hits[0])
                    last = np.flatnonzero(np.bincount(hits[0][:, 0], minlength=low.size) >= most)
                    ends = np.searchsorted(hits[0][:, 0], last, side="right") - 1
                    # A full window only takes rows that are as good as its last one.
                    low.ravel()[last] = -hits[0][ends, 1]
        return best_hits(hits, most)


def search_windows(rows: DataFrame, anchors: DataFrame, windows: DataFrame, same: bool, most: int) -> DataFrame:
    """The best ``most`` rows for each window (anchor_id, slot, low, high), as (anchor_id, slot, vec_id, score, rank).

    Rows have the anchor's label if ``same``, else another one. Higher scores
    come first, and of equal ones the smaller vec_id.
    """
    spark = rows.sparkSession
    ship_by_value(sys.modules[__name__])
    queries = stored(windows.groupBy("anchor_id").agg(F.collect_list(F.struct("slot", "low", "high")).alias("windows"))
                     .join(anchors, "anchor_id"), "anchor-windows")
    blocks = -(-queries.count() // BLOCK_ANCHORS)
    path = scratch_path(spark, "window-hits")
    spark.createDataFrame([], FOUND_DDL).write.parquet(path)
    for number in range(blocks):
        table = queries.where(F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)) == number).toArrow()
        if not table.num_rows:
            continue
        shared = spark.sparkContext.broadcast(Block(table))
        rows.mapInArrow(_searcher(shared, same, most), FOUND_DDL).write.mode("append").parquet(path)
        shared.destroy()
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    found = spark.read.schema(FOUND_DDL).parquet(path).distinct()
    return stored(found.withColumn("rank", place).where(F.col("rank") <= most), "window-rows")


def _searcher(shared, same: bool, most: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        found = block.search(batches, same, most)
        slots = block.low.shape[1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.ids[found[:, 0] // slots]), pa.array((found[:, 0] % slots).astype(np.int32)),
             pa.array(found[:, 2]), pa.array(-found[:, 1])], ["anchor_id", "slot", "vec_id", "score"])

    return search


def filled(rows: DataFrame, anchors: DataFrame, windows: DataFrame, steps: list[Column], same: bool, most: int) -> DataFrame:
    """``search_windows`` with the thresholds ``steps`` first, one after the other, for windows not yet full."""
    done = None
    for step in [*steps, None]:
        raised = windows if step is None else windows.withColumn("low", F.greatest("low", step))
        found = search_windows(rows, anchors, raised.select("anchor_id", "slot", "low", "high"), same, most)
        if step is not None:
            full = found.where(F.col("rank") == most).select("anchor_id", "slot")
            found = found.join(full, ["anchor_id", "slot"], "left_semi")
            windows = stored(windows.join(full, ["anchor_id", "slot"], "left_anti"), "open-windows")
        done = found if done is None else done.union(found)
    return stored(done, "window-rows")


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
         percent: int = 80, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``vectors``.

    ``vectors`` has vec_id, label and embedding. Scores are inner products of
    the components times ``scale``, rounded down, and exact up to 53 bits. The
    rows that ``is_anchor`` names are anchors. The best ``positives`` other rows
    of an anchor's label are its positives. For each of them the best
    ``negatives`` rows of other labels are returned that score at most as high
    and at least ``percent`` percent of it. Of equal scores the smaller vec_id
    comes first.

    Rows without an id, label or vector take no part, nor do those with a null,
    NaN or infinite component. Missing components count as 0. Rows repeated as
    a whole count once; of different rows that share an anchor's id, the one
    with the least label and vector is the anchor. Other columns are ignored.
    """
    rows = stored(usable_vectors(vectors, scale), "usable-vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    anchors = stored(rows.where(is_anchor).groupBy(F.col("vec_id").alias("anchor_id"))
                     .agg(F.min(F.struct("label", "vector")).alias("row")).select("anchor_id", "row.*")
                     .withColumn("norm", norm), "anchors")
    longest = rows.agg(F.max(norm)).first()[0] or 0.0
    open_end = F.lit(float("inf"))
    everything = anchors.select("anchor_id", F.lit(0).alias("slot"), (-open_end).alias("low"), open_end.alias("high"), "norm")
    vectors_of = anchors.select("anchor_id", "label", "vector")
    found = filled(rows, vectors_of, everything, [F.col("norm") * (longest * s) for s in POSITIVE_STEPS], True, positives)
    chosen = stored(found.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"),
                                 F.col("score").alias("positive_score")), "positives")
    high = F.col("positive_score").cast("double")
    windows = chosen.where("positive_score >= 0").select(
        "anchor_id", "slot", F.ceil(F.col("positive_score") * percent / 100).cast("double").alias("low"), high.alias("high"))
    near = filled(rows, vectors_of, windows, [F.col("high") * s for s in NEGATIVE_STEPS], False, negatives)
    return near.join(chosen, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
