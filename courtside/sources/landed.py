"""Read landed tables with their declared schemas.

A landing root holds one Parquet dataset per table, ``<root>/<name>.parquet``.
Column pruning and filters reach the Parquet scan because nothing is read
eagerly here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.schemas import LANDED_DDL


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``root``, read with its declared schema.

    Fails if the files lack a declared column, which Spark would read as nulls.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    table = spark.read.schema(LANDED_DDL[name]).parquet(path)
    there = {c.lower() for c in spark.read.parquet(path).columns}
    missing = [c for c in table.columns if c.lower() not in there]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return table
