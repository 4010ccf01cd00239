"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found by the generalised
pigeonhole principle. Correlated bits are grouped into parts, each part gets
its own error threshold, and the thresholds add up to the distance less the
number of parts plus one. Two close fingerprints then agree within the
threshold on at least one part. Dynamic programming picks the thresholds with
the fewest estimated candidates, and every candidate is verified.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import memory
from courtside.llm.common import keep_rows, read_table, row_key, stored
from courtside.llm.components import component_roots
from courtside.llm.memory import released
from courtside.session import ship_by_value

BITS = 64
SEED = 42
#: Fingerprints read to learn the bits' correlations and estimate candidate counts.
FIT_ROWS = 4096
#: Fingerprints compared in one group. Larger groups are split by further bits.
#: A group that agrees on all but 16 bits cannot be larger, so splitting ends.
GROUP_ROWS = 1 << 16
#: Time to compare two fingerprints of a group, as a share of the time to look one up at a mask.
PAIR_COST = 1e-3


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The unsigned fingerprint of a text: each bit's majority over its word shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    spans = zip([0, *ends], [e - 1 for e in ends[size - 1:]])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for block in np.array_split(hashes, len(hashes) // 65536 + 1):
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, text: str, shingle: int) -> DataFrame:
    ship_by_value(sys.modules[__name__], memory)

    @F.arrow_udf("long")
    @released
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([fingerprint(t, shingle) for t in texts.to_pylist()], dtype=np.uint64)
            yield pa.array(found.view(np.int64))

    return docs.withColumn("fingerprint", fingerprints(F.col(text)))


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Split the columns of ``bits`` (rows of 0 and 1) into parts of correlated ones."""
    with np.errstate(invalid="ignore", divide="ignore"):
        strength = np.abs(np.nan_to_num(np.corrcoef(bits.T)))
    free, out = set(range(BITS)), []
    for k in range(parts):
        room = len(free) // (parts - k)
        part = [max(sorted(free), key=lambda b: strength[b, sorted(free)].sum())]
        free.discard(part[0])
        while len(part) < room:
            part.append(max(sorted(free), key=lambda b: strength[b, part].sum()))
            free.discard(part[-1])
        out.append(sorted(part))
    return out


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds that add up to ``total`` at the least cost.

    ``costs[i][t + 1]`` is the cost of threshold t at part i; -1 leaves it out.
    """
    best = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, more in enumerate(part, start=-1):
                if spent + t not in step or cost + more < step[spent + t][0]:
                    step[spent + t] = (cost + more, [*chosen, t])
        best = step
    return best[total]


def agreement_masks(sample: np.ndarray, rows: int, max_bits: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_bits`` agree on one of them.

    A part with threshold t contributes one mask for each choice of t of its
    bits left out. Costs are masks to look up plus pairs expected to meet.
    """
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    if len(sample) < 2:
        bits = np.vstack([bits, np.zeros((2, BITS), np.uint8)])
    half = len(bits) // 2
    plans = []
    for parts in range(1, max_bits + 3):
        groups, costs = correlated_parts(bits, parts), []
        for group in groups:
            differ = (bits[:half, group] != bits[half:2 * half, group]).sum(axis=1)
            size, cost = len(group), [0.0]
            for t in range(max_bits + 1):
                # A pair that differs in fewer bits than t meets at several masks.
                met = np.mean([comb(size - d, t - d) if d <= t else 0 for d in differ])
                meet = max(comb(size, t) / 2.0 ** (size - t), met)
                cost.append(rows * comb(size, t) + PAIR_COST * 0.5 * rows * rows * meet)
            costs.append(cost)
        plans.append((*allocate(costs, max_bits - parts + 1), groups))
    _, thresholds, groups = min(plans, key=lambda p: p[0])
    return [sum(1 << b for b in group) - sum(1 << b for b in out)
            for group, t in zip(groups, thresholds) if t >= 0 for out in combinations(group, t)]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def stars(values: list[int], max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join the values reachable from each other in steps of ``max_bits`` or less."""
    rest = np.array(values, dtype=np.int64).view(np.uint64)
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        waiting = [root]
        while waiting and len(rest):
            near = np.bitwise_count(rest ^ waiting.pop()) <= max_bits
            found, rest = rest[near], rest[~near]
            waiting.extend(found)
            yield from ((int(root.view(np.int64)), int(v)) for v in found.view(np.int64))


def close_links(prints: DataFrame, masks: list[int], max_bits: int) -> DataFrame:
    """Links (a, b) that connect all values of ``prints`` (fingerprint) within ``max_bits``.

    Values that agree on a mask form a group. Groups above ``GROUP_ROWS`` are
    split again by the pigeonhole principle on the bits still free, so no group
    outgrows a task and no link is lost.
    """
    spark = prints.sparkSession

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def verify(groups: pa.Array) -> pa.Array:
        links = [[{"a": a, "b": b} for a, b in stars(g, max_bits)] for g in groups.to_pylist()]
        return pa.array(links, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    ship_by_value(sys.modules[__name__])
    found = None
    keyed = prints.withColumn("mask", F.explode(F.array(*[F.lit(signed(m)).cast("long") for m in masks])))
    while True:
        keyed = keyed.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = stored(keyed.groupBy("mask", "key").count().where("count > 1"), "group-sizes")
        groups = stored(keyed.join(sizes, ["mask", "key"]), "fingerprint-groups")
        links = (groups.where(F.col("count") <= GROUP_ROWS).groupBy("mask", "key")
                 .agg(F.collect_list("fingerprint").alias("members"))
                 .select(F.explode(verify("members")).alias("link")).select("link.*"))
        found = links if found is None else found.union(links)
        large = groups.where(F.col("count") > GROUP_ROWS).select("fingerprint", "mask")
        used = [r.mask for r in large.select("mask").distinct().collect()]
        if not used:
            return found
        finer = []
        for mask in used:
            free = [b for b in range(BITS) if not mask >> b & 1]
            finer += [(mask, signed((mask | sum(1 << b for b in free[k::max_bits + 1])) % (1 << 64)))
                      for k in range(max_bits + 1)]
        steps = spark.createDataFrame(finer, "mask long, finer long")
        keyed = large.join(steps, "mask").select("fingerprint", F.col("finer").alias("mask"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """For each row of ``docs``: its fingerprint and its component of linked fingerprints.

    Returns doc_id, fingerprint (16 hex digits), component_id (the component's
    smallest doc_id), kept (one row of each component) and row_key. Texts
    without words have fingerprint zero. Null doc_ids count as the largest.
    Other columns of ``docs`` are not read.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                        row_key(doc_id, text).alias("row_key"))
    rows = stored(with_fingerprints(keyed, "text", shingle).drop("text")
                  .withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    classes = stored(rows.groupBy("fingerprint").agg(F.min(order).alias("first")), "fingerprint-classes")
    prints = classes.select("fingerprint")
    sample = [r[0] for r in prints.orderBy(F.xxhash64("fingerprint")).limit(FIT_ROWS).collect()]
    masks = agreement_masks(np.array(sample, dtype=np.int64).view(np.uint64), classes.count(), max_bits)
    roots = component_roots(close_links(prints, masks, max_bits))
    linked = roots.union(roots.select("root", "root").distinct()).toDF("fingerprint", "root")
    firsts = (classes.join(linked, "fingerprint").groupBy("root").agg(F.min("first").alias("least")))
    components = stored(classes.join(linked.join(firsts, "root"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("least", "first").alias("first")), "fingerprint-components")
    return rows.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"),
        "row_key")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row left of each near-duplicate component, all columns unchanged."""
    return keep_rows(docs, near_duplicates(docs, shingle, max_bits))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints and near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, root, "documents")).drop("kept", "row_key")
