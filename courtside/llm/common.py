"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.llm import bloom
from courtside.session import scratch_path


#: Session setting of the rows that go to a Python worker at once, and their number here. Texts
#: are long, and both the JVM and the worker hold a whole batch.
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "1000"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the landing folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    This cuts the lineage, survives lost executors, and gives Spark the true
    size of the data for choosing later joins.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    usual = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_ROWS)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, usual)
    return spark.read.schema(df.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of a row's id and text; repeated rows share it."""
    return F.xxhash64(doc_id, text)


def keep_rows(docs: DataFrame, decisions: DataFrame, doc_id: str = "doc_id",
              text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``decisions`` (row_key, kept) keeps, all columns unchanged.

    Of rows that repeat both id and text, one stays. A Bloom filter of the
    affected keys lets all other rows pass without a shuffle.
    """
    affected = stored(
        decisions.groupBy("row_key").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
        .where("NOT kept OR n > 1").select("row_key", "kept"), "affected-rows")
    touched = bloom.membership(affected, "row_key")
    # Packing the row keeps its columns apart from the ones added here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       row_key(doc_id, text).alias("row_key"))
    clear = rows.where(~touched(F.col("row_key")))
    one = Window.partitionBy("row_key").orderBy("row_key")
    checked = (rows.where(touched(F.col("row_key"))).join(affected, "row_key", "left")
               .where("kept IS NULL OR kept")
               .withColumn("copy", F.row_number().over(one)).where("copy = 1"))
    return clear.select("row.*").unionByName(checked.select("row.*"))
