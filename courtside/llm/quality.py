"""Text quality by the perplexity of a Kneser-Ney language model.

An interpolated modified Kneser-Ney model of character n-grams is trained on
trusted documents. A document is rejected when its perplexity lies above the
limit of its language: the one that misjudges the fewest labelled documents, and
at most one set by quantiles of the trusted ones.

Every character counts as itself, and the model keeps every n-gram, so it grows
with the trusted text. It is a table of weights that add up: the surprise of a
text is a constant for each character less the weights of all its n-grams. The
most frequent n-grams are broadcast, a bounded number; the others are joined
with the documents that hold them. What a trusted document alone has taught the
model does not count for that document.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.llm import bloom, memory
from courtside.llm.bloom import probe
from courtside.llm.common import read_table, stored
from courtside.llm.memory import released
from courtside.session import ship_by_value

ORDER = 5
#: Code points that no text has a use for: the place before a text, its end, and a stand-in for
#: NUL, which NumPy cuts off strings.
START, END, NUL = 0x10FFFE, 0x10FFFF, 0xFFFF
CODE_POINTS = 0x110000
#: N-grams that are broadcast at most.
FREQUENT = 1 << 18
#: Characters' worth of the language's median that is mixed into each score, so that very
#: short texts are not judged on a few characters.
PRIOR_CHARS = 40.0
#: Upper quantile of trusted documents, and how far beyond it a document may go, as a multiple
#: of its distance from the median.
UPPER, SLACK = 0.99, 1.5
#: Steps of a bit in which labelled documents are counted, to find the limit between good and bad ones.
STEPS = 1000
#: Texts of one batch are scored in blocks of about this many characters.
BLOCK_CHARS = 1 << 19


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)


def blocks(texts: list[str | None]) -> Iterator[list[str]]:
    """``texts`` in runs of bounded length; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        text = text or ""
        if run and size + len(text) > BLOCK_CHARS:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def text_flow(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array, the place before each text's first character, and their lengths.

    ``START`` fills the n-grams that begin before a text, and ``END`` follows it.
    """
    before, after = np.full(ORDER - 1, START, dtype=np.uint32), np.array([END], dtype=np.uint32)
    parts = [after]
    for text in texts:
        parts += [before, characters(text), after]
    flow = np.concatenate(parts)
    flow[flow == 0] = NUL
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    return flow, np.cumsum(sizes + ORDER) - sizes - 1, sizes


def places_from(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes[i]`` successive places from ``first[i]`` on, for each i."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def mixed(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each code point."""
    x = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Factor of a character's hash by its distance from the end of the n-gram.
FACTORS = np.array([pow(0xD6E8FEB86659FD93, k, 1 << 64) for k in range(ORDER)], dtype=np.uint64)


def window_keys(flow: np.ndarray) -> Iterator[np.ndarray]:
    """For each size up to ``ORDER``, the keys of the n-grams that end at each place."""
    hashes = mixed(flow)
    keys = hashes.copy()
    yield keys
    for k in range(1, ORDER):
        keys[k:] += hashes[:-k] * FACTORS[k]
        yield keys


def gram_keys(grams: pa.Array) -> pa.Array:
    """The keys that ``window_keys`` gives to n-grams."""
    texts = grams.to_pylist()
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    back = np.repeat(ends, sizes) - 1 - np.arange(sizes.sum())
    parts = mixed(characters("".join(texts))) * FACTORS[back]
    return pa.array((np.add.reduceat(parts, ends - sizes) if texts else parts).view(np.int64))


def count_grams(trusted: DataFrame) -> DataFrame:
    """(gram, n, seen, low, high) of each n-gram of the highest order in ``trusted`` (key, text).

    ``low`` and ``high`` are the least and greatest key of the documents that hold it.
    """
    @released
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, done = batch["key"].to_numpy(zero_copy_only=False), 0
            for run in blocks(batch["text"].to_pylist()):
                flow, before, sizes = text_flow(run)
                places = places_from(before + 1, sizes + 1)
                for grams in window_keys(flow):
                    pass
                grams = grams[places]
                order = np.argsort(grams, kind="stable")
                grams = grams[order]
                first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
                holder = np.repeat(keys[done:done + len(run)], sizes + 1)[order]
                done += len(run)
                shown = flow[places[order[first]][:, None] + np.arange(1 - ORDER, 1)]
                n = np.diff(np.append(first, len(grams)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.ascontiguousarray(shown).view(f"<U{ORDER}").ravel().tolist(), pa.string()),
                     pa.array(n), pa.array(np.minimum.reduceat(holder, first)),
                     pa.array(np.maximum.reduceat(holder, first))], ["gram", "n", "low", "high"])

    return (trusted.select("key", "text").mapInArrow(count, "gram string, n long, low long, high long")
            .groupBy("gram").agg(F.sum("n").alias("n"), F.sum("n").alias("seen"),
                                 F.min("low").alias("low"), F.max("high").alias("high")))


def discounts(level: DataFrame) -> list[float]:
    """What is taken off counts of 1, 2, and 3 or more."""
    seen = {r["n"]: r["k"] for r in level.where("n <= 4").groupBy("n").agg(F.count("*").alias("k")).collect()}
    n1, n2, n3, n4 = (max(1, seen.get(i, 0)) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return [min(max(c, 0.05), i - 0.05) for i, c in
            ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]


def kneser_ney(grams: DataFrame) -> tuple[DataFrame, float]:
    """The model as (gram, gain, rest, seen, low, high), and the bits of a character without any n-gram.

    ``gain`` is what an n-gram adds to the log probability of its last
    character over the next shorter one. ``rest`` is the log of what it leaves
    to shorter contexts, as the context of a character. Lower orders count the
    different characters that precede an n-gram, not its occurrences.
    """
    holders = [F.sum("seen").alias("seen"), F.min("low").alias("low"), F.max("high").alias("high")]
    levels = [stored(grams, "gram-counts")]
    for _ in range(1, ORDER):
        shorter = F.expr("substring(gram, 2)").alias("gram")
        levels.append(stored(levels[-1].groupBy(shorter).agg(F.count("*").alias("n"), *holders), "gram-counts"))
    weights, below, alone = None, None, np.log2(CODE_POINTS)
    for size, level in enumerate(reversed(levels), 1):
        cuts = discounts(level)
        cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
        cells = level.withColumn("cut", cut).withColumn("context", F.substring("gram", 1, size - 1))
        sums = [F.sum("n").alias("total"), F.sum("cut").alias("cuts")]
        if size == 1:
            every = cells.agg(*sums).first()
            if every.total:
                alone -= np.log2(every.cuts / every.total)
            cells = (cells.withColumn("total", F.lit(every.total)).withColumn("cuts", F.lit(every.cuts))
                     .withColumn("shorter", F.lit(1 / CODE_POINTS)))
        else:
            contexts = stored(cells.groupBy("context").agg(*sums, *holders), "gram-contexts")
            cells = (cells.join(contexts.select("context", "total", "cuts"), "context")
                     .withColumn("suffix", F.expr("substring(gram, 2)"))
                     .join(below.select(F.col("gram").alias("suffix"), F.col("p").alias("shorter")), "suffix"))
            weights = weights.union(contexts.select(
                "context", F.lit(0.0), F.log2(F.col("cuts") / F.col("total")), "seen", "low", "high"))
        left = F.col("cuts") / F.col("total") * F.col("shorter")
        p = (F.col("n") - F.col("cut")) / F.col("total") + left
        below = stored(cells.select("gram", p.alias("p"), F.log2(p / left).alias("gain"), "seen", "low", "high"),
                       "gram-shares")
        own = below.select("gram", "gain", F.lit(0.0).alias("rest"), "seen", "low", "high")
        weights = own if weights is None else weights.union(own)
    return weights.groupBy("gram").agg(F.sum("gain").alias("gain"), F.sum("rest").alias("rest"),
                                       F.max("seen").alias("seen"), F.min("low").alias("low"), F.max("high").alias("high")), float(alone)


def frequent_from(model: DataFrame) -> int:
    """The least power of two such that at most ``FREQUENT`` n-grams were seen as often."""
    sizes = model.groupBy(F.floor(F.log2("seen")).alias("power")).agg(F.count("*").alias("k")).collect()
    least, total = 63, 0
    for r in sorted(sizes, key=lambda r: -r.power):
        total += r.k
        if total > FREQUENT:
            break
        least = r.power
    return 1 << least if least < 63 else (1 << 63) - 1


class QualityModel:
    """Scores texts by their bits of surprise, after training on ``trusted`` (key, text)."""

    def __init__(self, trusted: DataFrame) -> None:
        ship_by_value(sys.modules[__name__], bloom, memory)
        weights, self.alone = kneser_ney(count_grams(trusted))
        holder = F.when(F.col("low") == F.col("high"), F.col("low")).alias("holder")
        model = stored(weights.select(F.arrow_udf(gram_keys, "long")("gram").alias("gram"),
                                      (F.col("gain") + F.col("rest")).alias("weight"), "seen", holder), "gram-weights")
        frequent = (F.col("seen") >= frequent_from(model)) & F.col("holder").isNull()
        top = model.where(frequent).select("gram", F.col("weight").cast("float").alias("weight")).toArrow()
        self.others = stored(model.where(~frequent).select("gram", "weight", "holder"), "rare-grams")
        self.shared = trusted.sparkSession.sparkContext.broadcast(
            (top["gram"].to_numpy(), np.append(top["weight"].to_numpy(), np.float32(0)),
             bloom.filter_table(self.others, "gram")))

    def _partly(self):
        """Column function: ``bits`` by the frequent n-grams, ``n`` and the other n-grams of a text."""
        shared, alone = self.shared, self.alone

        @F.arrow_udf("struct<bits: double, n: long, others: array<struct<gram: long, times: long>>>")
        @released
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            grams, weights, rare = shared.value
            known = pa.array(grams)
            for texts in batches:
                done = [score_block(run, known, weights, rare, alone) for run in blocks(texts.to_pylist())]
                yield pa.concat_arrays(done) if done else pa.array([], SCORE_TYPE)

        return score

    def scores(self, docs: DataFrame) -> DataFrame:
        """``docs`` (key, text, ...) with ``bits`` and ``n`` (characters and end) instead of the text."""
        rest = [c for c in docs.columns if c != "text"]
        partly = stored(docs.select(*rest, self._partly()("text").alias("s"))
                        .withColumn("at", F.monotonically_increasing_id()), "text-scores")
        more = (partly.select("at", "key", F.explode("s.others").alias("o")).select("at", "key", "o.*")
                .join(self.others, "gram").where("holder IS NULL OR holder <> key")
                .groupBy("at").agg(F.sum(F.col("weight") * F.col("times")).alias("more")))
        return partly.join(more, "at", "left").select(
            *rest, (F.col("s.bits") - F.coalesce("more", F.lit(0.0))).alias("bits"), F.col("s.n").alias("n"))


SCORE_TYPE = pa.struct([("bits", pa.float64()), ("n", pa.int64()),
                        ("others", pa.list_(pa.struct([("gram", pa.int64()), ("times", pa.int64())])))])


def score_block(texts: list[str], known: pa.Array, weights: np.ndarray, rare: np.ndarray, alone: float) -> pa.Array:
    """Bits by the ``known`` n-grams, length, and the n-grams that pass the filter ``rare``, for each text."""
    flow, before, sizes = text_flow(texts)
    places = places_from(before, sizes + 2)
    starts = np.cumsum(sizes + 2) - sizes - 2
    gained, found_at, found = np.zeros(len(places), dtype=np.float32), [], []
    for keys in window_keys(flow):
        keys = keys[places].view(np.int64)
        at = pc.index_in(pa.array(keys), value_set=known).fill_null(len(known)).to_numpy()
        gained += weights[at]
        open_at = np.flatnonzero(at == len(known))
        open_at = open_at[probe(rare, keys[open_at])]
        found_at.append(open_at)
        found.append(keys[open_at])
    text = np.searchsorted(starts, np.concatenate(found_at), side="right") - 1
    grams = np.concatenate(found)
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    others = pa.StructArray.from_arrays(
        [pa.array(grams[first]), pa.array(np.diff(np.append(first, len(grams))))], ["gram", "times"])
    offsets = np.searchsorted(text[first], np.arange(len(texts) + 1)).astype(np.int32)
    bits = alone * (sizes + 1) - np.add.reduceat(gained.astype(np.float64), starts)
    return pa.StructArray.from_arrays(
        [pa.array(bits), pa.array(sizes + 1), pa.ListArray.from_arrays(pa.array(offsets), others)],
        ["bits", "n", "others"])


def language_limits(scores: DataFrame) -> DataFrame:
    """(lang, middle, most) from the trusted documents in ``scores`` (lang, bits, n).

    The row with ``every`` set is for languages without trusted documents.
    """
    rate = F.col("bits") / F.col("n")
    quantiles = F.percentile_approx(rate, F.array(F.lit(0.5), F.lit(UPPER)), F.lit(10000)).alias("q")
    each = scores.groupBy("lang").agg(quantiles).withColumn("every", F.lit(False))
    every = scores.agg(quantiles).select(F.lit(None).cast("string").alias("lang"), "q", F.lit(True).alias("every"))
    return each.unionByName(every).where("q IS NOT NULL").select(
        "lang", "every", F.col("q")[0].alias("middle"),
        (F.col("q")[1] + SLACK * (F.col("q")[1] - F.col("q")[0])).alias("most"))


def parting_limits(marked: DataFrame) -> DataFrame:
    """(part_lang, part): for each language, the rate that best parts good from bad texts.

    ``marked`` has lang, rate and trusted. The fewest documents are misjudged
    there: trusted ones above it, and others below. A language without both
    kinds, or without any labelled document above the limit, has no row.
    """
    counts = marked.groupBy("lang", F.floor(F.col("rate") * STEPS).alias("step")).agg(
        F.count_if("trusted").alias("good"), F.count_if(~F.col("trusted")).alias("bad"))
    by_rate = Window.partitionBy("lang").orderBy("step")
    above = by_rate.rowsBetween(1, Window.unboundedFollowing)
    below = by_rate.rowsBetween(Window.unboundedPreceding, 0)
    wrong = F.coalesce(F.sum("good").over(above), F.lit(0)) + F.sum("bad").over(below)
    cuts = counts.select("lang", "good", "bad", wrong.alias("wrong"), "step", F.lead("step").over(by_rate).alias("next"))
    return (cuts.groupBy(F.col("lang").alias("part_lang"))
            .agg(F.min_by((F.col("step") + 1 + F.col("next")) / (2 * STEPS), F.struct("wrong", "step")).alias("part"),
                 F.sum("good").alias("good"), F.sum("bad").alias("bad"))
            .where("good > 0 AND bad > 0 AND part IS NOT NULL").select("part_lang", "part"))


def document_key() -> Column:
    """A 64-bit key of all that a verdict depends on."""
    return F.xxhash64("doc_id", "text", "lang")


def judge(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """(key, doc_id, lang, perplexity, most, accepted) for each row of ``docs``.

    ``docs`` has doc_id, text and lang; ``marks`` (doc_id, trusted) names the
    documents to learn from, and known bad ones to set the limits by. Perplexity
    is per character. Null texts count as empty, and null is a language of its
    own. Without any trusted document every row is accepted.
    """
    marks = stored(marks, "document-marks")
    ids = stored(marks.where("trusted").select("doc_id").withColumn("id_key", F.xxhash64("doc_id")), "trusted-ids")
    known = bloom.membership(ids, "id_key")
    texts = docs.select(document_key().alias("key"), "doc_id", "lang", "text")
    trusted = texts.where(known(F.xxhash64("doc_id"))).join(ids, "doc_id", "left_semi")
    scores = stored(QualityModel(trusted).scores(texts), "document-scores")
    marked = stored(scores.join(marks, "doc_id").select("lang", "bits", "n", "trusted"), "marked-scores")
    limits = stored(language_limits(marked.where("trusted")), "language-limits")
    own = limits.where("NOT every").select(F.col("lang").alias("own_lang"), "middle", "most")
    every = limits.where("every").agg(F.first("middle").alias("middle"), F.first("most").alias("most")).first()
    middle = F.coalesce("middle", F.lit(every.middle).cast("double"), F.lit(0.0))
    most = F.coalesce("most", F.lit(every.most).cast("double"), F.lit(float("inf")))
    rate = (F.col("bits") + PRIOR_CHARS * middle) / (F.col("n") + PRIOR_CHARS)

    def rated(rows: DataFrame) -> DataFrame:
        return (rows.join(F.broadcast(own), F.col("lang").eqNullSafe(F.col("own_lang")), "left")
                .withColumns({"rate": rate, "most": most}))

    parts = stored(parting_limits(rated(marked)), "parting-limits")
    return (rated(scores).join(F.broadcast(parts), F.col("lang").eqNullSafe(F.col("part_lang")), "left")
            .withColumn("most", F.least("most", "part"))
            .select("key", "doc_id", "lang", F.pow(F.lit(2.0), F.col("rate")).alias("perplexity"),
                    F.pow(F.lit(2.0), F.col("most")).alias("most"), (F.col("rate") <= F.col("most")).alias("accepted")))


def document_marks(labels: DataFrame) -> DataFrame:
    """(doc_id, trusted): labelled as good text and never as bad, or as bad at least once."""
    return (labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("least"))
            .where("least IN (0, 1)").select("doc_id", (F.col("least") == 1).alias("trusted")))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text the model rejects, all columns unchanged.

    A Bloom filter of the rejected keys lets most other rows pass without a shuffle.
    """
    poor = stored(judge(docs, document_marks(labels)).where("NOT accepted")
                  .select(F.col("key").alias("poor_key")).distinct(), "rejected-texts")
    touched = bloom.membership(poor, "poor_key")
    # Packing the row keeps its columns apart from the key.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), document_key().alias("key"))
    checked = rows.where(touched(F.col("key"))).join(poor, F.col("key") == F.col("poor_key"), "left_anti")
    return rows.where(~touched(F.col("key"))).union(checked).select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity, limit and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    return judge(docs, document_marks(read_table(spark, root, "labels"))).select(
        "doc_id", "lang", "perplexity", "most", "accepted")
