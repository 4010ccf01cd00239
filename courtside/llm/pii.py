"""Find personal data by patterns, and more of it by bootstrapped contexts.

Emails, IP addresses, card numbers and phone numbers in their usual form are
found first. They are the seeds: the words before them become lexical patterns.
Identifiers in a disguised or local form are candidates. Spark scores the graph
of patterns and identifiers until nothing changes: a pattern is as good as the
identifiers that it introduces, and an identifier as good as its best pattern.
Candidates that good patterns introduce are added wherever they occur, and help
to find further patterns. Everything runs on column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.llm.common import read_table, stored

KINDS = ("email", "ip", "card", "phone")
#: Usual forms. Possessive parts and look-behinds keep long runs linear; \G lets a match begin
#: where the one before it ended.
USUAL = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Disguised or local forms, which count only after a good pattern.
OTHER = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]+"
             r"(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]+)+",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:[(\[]\.[)\]][0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9./_])[0-9]{4}(?:[./_][0-9]{4}){3}(?![0-9./_])",
    "phone": r"(?<![0-9+().-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}(?![0-9.-])",
}
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: The last two words of a text that is read backwards. Possessive parts keep long words linear.
CONTEXT = r"^\s*+([^\s]++\s++[^\s]++)"
#: Known identifiers that a pattern needs, and the score from which patterns and identifiers are trusted.
LEAST_KNOWN, TRUSTED = 3, 0.8
#: Scores that rise by less have settled.
SETTLED = 1e-9


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    doubled = F.transform(F.regexp_extract_all(F.reverse(number), F.lit("[0-9]"), F.lit(0)),
                          lambda c, i: c.cast("int") * (1 + i % 2))
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + d - F.when(d > 9, 9).otherwise(0))
    return total % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits(value)).between(13, 19) & passes_luhn(digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    return F.lit(True)


def matches(text: Column, kind: str, pattern: str, usual: bool) -> Column:
    """Array of all matches: kind, seed, number, gap (characters since the match before), size, value, valid, context.

    Every part of the text is read once, however many matches there are. Only
    usual forms are checked and serve as seeds.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.array().cast("array<struct<gap: string, value: string>>")
    found = F.filter(F.when(text.rlike(pattern), pairs).otherwise(none), lambda p: p["value"].isNotNull())
    return F.transform(found, lambda p, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), F.lit(usual).alias("seed"), i.alias("number"),
        F.length(p["gap"]).cast("long").alias("gap"), F.length(p["value"]).cast("long").alias("size"),
        p["value"].alias("value"), (is_valid(kind, p["value"]) if usual else F.lit(True)).alias("valid"),
        context(p["gap"]).alias("context")))


def placed(matches: DataFrame) -> DataFrame:
    """Valid mentions (row, kind, start, end, value, context, seed) of ``matches``; places in code points, end exclusive."""
    before = Window.partitionBy("row", "kind", "seed").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    return (matches.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before)).where("valid")
            .select("row", "kind", (F.col("end") - F.col("size")).alias("start"), "end", "value", "context", "seed"))


def context(gap: Column) -> Column:
    """The last two words of the text since the match before, however long, lower-cased; empty if there are fewer."""
    words = F.reverse(F.regexp_extract(F.reverse(gap), CONTEXT, 1))
    return F.lower(F.regexp_replace(words, r"\s+", " "))


def free_mentions(mentions: DataFrame) -> DataFrame:
    """``mentions`` (row, start, end, seed, ...) without those that overlap a seed of the same row.

    Running figures over the mentions in order tell how far the seeds before a
    mention reach, and where the next seed begins.
    """
    reach = F.max(F.when(F.col("seed"), F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
    following = F.min(F.when(F.col("seed"), F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start")))
    return (mentions.withColumn("reach", reach).withColumn("following", following)
            .where("seed OR (coalesce(reach <= start, true) AND coalesce(following >= end, true))")
            .drop("reach", "following"))


def trusted_mentions(mentions: DataFrame) -> DataFrame:
    """The mentions (kind, context, value, seed, ...) of identifiers that are no seeds but follow a trusted pattern somewhere.

    A pattern is a kind with its context. Its score is the mean score of the
    different identifiers it introduces, with one unknown identifier added.
    Identifiers that owe their score to the pattern itself would raise it a
    little in every round; leaving them out of the mean gives the score at
    which that ends. So the rounds follow the chains of patterns only.
    """
    edges = stored(mentions.where("context <> ''").groupBy("kind", "context", "value")
                   .agg(F.max("seed").alias("seed")), "context-graph")
    candidates = stored(edges.where("NOT seed").drop("seed"), "context-candidates")
    patterns = stored(edges.groupBy("kind", "context")
                      .agg(F.count("*").alias("n"), F.sum(F.col("seed").cast("int")).alias("seeds"))
                      .where("seeds < n").withColumn("score", F.lit(0.0)), "context-patterns")
    while True:
        linked = candidates.join(patterns.select("kind", "context", "score"), ["kind", "context"])
        best = stored(linked.groupBy("kind", "value").agg(F.max("score").alias("best")), "candidate-scores")
        better = F.col("best") > F.col("score")
        support = linked.join(best, ["kind", "value"]).groupBy("kind", "context").agg(
            F.sum(F.when(better, F.col("best")).otherwise(0.0)).alias("others"),
            F.sum(F.when(better, 0).otherwise(1)).alias("own"),
            F.sum((F.col("best") >= TRUSTED).cast("int")).alias("found"))
        score = F.when(F.col("seeds") + F.col("found") >= LEAST_KNOWN,
                       (F.col("seeds") + F.col("others")) / (F.col("n") + 1 - F.col("own"))).otherwise(0.0)
        scored = stored(patterns.withColumnRenamed("score", "before").join(support, ["kind", "context"])
                        .select("kind", "context", "n", "seeds", "before", score.alias("score")), "context-patterns")
        if scored.where(F.col("score") > F.col("before") + SETTLED).isEmpty():
            break
        patterns = scored.drop("before")
    return mentions.where("NOT seed").join(best.where(F.col("best") >= TRUSTED).drop("best"), ["kind", "value"])


def find_identifiers(docs: DataFrame) -> DataFrame:
    """(doc_id, base, added) for each row of ``docs`` (doc_id, text).

    Both hold (kind, start, end, value, context). ``base`` has the usual forms:
    leftmost matches of each kind that pass its check. ``added`` has all mentions
    of what trusted contexts introduce, if no base span overlaps. Null texts count as empty.
    Repeated rows are searched, and returned, as often as they occur.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.concat(*[matches(text, kind, forms[kind], forms is USUAL) for forms in (USUAL, OTHER) for kind in KINDS])
    rows = stored(docs.select("doc_id", found.alias("found"))
                  .withColumn("row", F.monotonically_increasing_id()), "identifiers")
    # All windows below keep a text's mentions together, so they share this one shuffle.
    mentions = rows.select("row", F.inline("found")).repartition("row")
    mentions = stored(free_mentions(placed(mentions)), "mentions")
    span = F.struct("kind", "start", "end", "value", "context")
    base = mentions.where("seed").groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("base"))
    added = trusted_mentions(mentions).groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("added"))
    none = F.array().cast(base.schema["base"].dataType)
    return (rows.select("doc_id", "row").join(base, "row", "left").join(added, "row", "left")
            .select("doc_id", F.coalesce("base", none).alias("base"), F.coalesce("added", none).alias("added")))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans by kind and start, joined by commas."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["kind"], s["start"], s["end"])))
    name = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(order, lambda s: F.concat_ws(
        ":", F.get(name, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the usual forms, and all spans."""
    found = find_identifiers(read_table(spark, root, "documents").select("doc_id", "text"))
    counts = [F.size(F.array_remove(F.transform("base", lambda s: s["kind"] == F.lit(k)), False))
              .cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"))
