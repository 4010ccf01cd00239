"""Exact de-duplication of texts by two-pass Bloom filtering.

The first pass sets the filter places that two rows share. The second pass
probes it: a row whose places are not shared has no copy and passes straight
through. Only the others are shuffled and compared by their full digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import bloom
from courtside.llm.common import keep_rows, read_table, row_key, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: What ``find_copies`` returns for the documents table, apart from row_key.
COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``: the row that stays of its group of equal texts.

    Returns doc_id, keep_id, group_size, kept, text_sha256 and row_key. The
    smallest doc_id stays; a null doc_id comes last, and of rows that share the
    doc_id exactly one is kept. Null and empty texts are equal. Other columns
    of ``docs`` are not read.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias("text_sha256"),
                              row_key(doc_id, text).alias("row_key"))
                  .withColumn("row", F.monotonically_increasing_id())
                  .withColumn("hash", F.xxhash64("text_sha256")), "text-digests")
    repeated = bloom.repetition(rows, "hash")
    rows = rows.withColumn("repeated", repeated(F.col("hash")))
    single = rows.where("NOT repeated").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256", "row_key")
    suspects = rows.where("repeated")
    # Stored, so that the join below reads plain rows and Spark can split a large group.
    groups = stored(suspects.groupBy("text_sha256").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first"),
        F.count("*").alias("group_size")), "text-groups")
    compared = suspects.join(groups, "text_sha256").selectExpr(
        "doc_id", "first.doc_id AS keep_id", "group_size", "row = first.row AS kept",
        "text_sha256", "row_key")
    return single.unionByName(compared)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns unchanged."""
    return keep_rows(docs, find_copies(docs))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """The copies among all documents, dropped rows included."""
    return find_copies(read_table(spark, root, "documents")).drop("row_key")
