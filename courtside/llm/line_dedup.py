"""Drop lines that many documents share, such as menus, notices and footers.

Lines are exploded and reduced to a hash of their key, the line without outer
white space and in lower case. A key that enough different documents hold stays
in one of them only. Texts are put together again from the lines left, in their
order. Everything runs as DataFrame functions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import read_table, stored

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: What ``document_lines`` returns for the documents table.
LINES_SQL = r"""
WITH texts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts
), keys AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keep_id FROM keys WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT keys.*, keep_id IS NOT NULL AND doc_id <> keep_id AS dropped
    FROM keys LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def text_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column, min_chars: int) -> Column:
    """Array of (place, h1, h2) of the lines whose key has at least ``min_chars`` characters.

    Both hashes together have 128 bits, enough to tell all lines of a large corpus apart.
    """
    trimmed = F.transform(text_lines(F.translate(text, UPPER, LOWER)),
                          lambda line, place: F.struct(place.alias("place"), F.trim(line, F.lit(WHITE_SPACE)).alias("key")))
    long = F.filter(trimmed, lambda line: F.char_length(line["key"]) >= min_chars)
    return F.transform(long, lambda line: F.struct(
        line["place"].alias("place"), F.xxhash64(line["key"]).alias("h1"),
        F.xxhash64(F.lit(1), line["key"]).alias("h2")))


def shared_lines(keys: DataFrame, min_docs: int) -> DataFrame:
    """(h1, h2, keep_id) of the lines in ``keys`` that at least ``min_docs`` documents hold.

    A document's copies of a line are counted once. Counting them first by line
    and document, and then by line, never brings a frequent line to one task.
    """
    lines = keys.select("doc_id", F.explode("lines").alias("line")).select("doc_id", "line.h1", "line.h2")
    return (lines.groupBy("h1", "h2").agg(
        (F.count_distinct("doc_id") + F.max(F.col("doc_id").isNull().cast("int"))).alias("docs"),
        F.max("doc_id").alias("keep_id"))
        .where(F.col("docs") >= min_docs).select("h1", "h2", "keep_id"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``kept_text``, ``n_lines`` and ``n_dropped``.

    A line of at least ``min_chars`` characters that ``min_docs`` documents hold
    loses all its places except those in the document with the largest id. Line
    breaks are ``\\n``; keys ignore outer white space and the case of A-Z. Null
    and empty texts have one empty line, and a text that loses every line is
    empty. Rows with the same id count as one document. So do all rows without
    an id, which rank below the others. Rows repeated as a whole stay repeated.
    Other columns are carried along unread.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    identity = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    keys = stored(packed.select(*identity, line_keys(F.col("text"), min_chars).alias("lines"))
                  .where(F.size("lines") > 0), "line-keys")
    shared = stored(shared_lines(keys, min_docs), "shared-lines")
    places = keys.select("doc_id", "text_hash", F.explode("lines").alias("line")).select(
        "doc_id", "text_hash", "line.*")
    # A row that is repeated drops the same places each time, so a set of them is enough.
    dropped = stored(
        places.join(shared, ["h1", "h2"]).where("NOT doc_id <=> keep_id")
        .groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("places")), "dropped-lines")
    same = F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("d.text_hash") == F.col("t.text_hash"))
    texts = packed.select("row", text_lines(F.col("text")).alias("text_lines"), *identity)
    every = F.sequence(F.lit(0), F.size("text_lines") - 1)
    left = F.transform(F.array_except(every, "places"), lambda place: F.get("text_lines", place))
    return texts.alias("t").join(dropped.alias("d"), same, "left").select(
        "row", F.array_join(F.when(F.col("places").isNull(), F.col("text_lines")).otherwise(left), "\n").alias("kept_text"),
        F.size("text_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Counts of lines and of dropped ones, and a digest of the text left, for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
