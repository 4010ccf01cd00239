"""Data-quality operators. Each returns the violating rows; empty means pass.

Row-level checks of one table share a single aggregation pass (``count_if`` per
check) when only counts are wanted. Grouped checks combine map-side before
their shuffle, so a hot key costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, failures, passed) per column, in one scan.

    NaN is a value, not a null.
    """
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    pairs = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                      F.col(f"n{i}").alias("failures")) for i, c in enumerate(columns)]
    return agg.select(F.inline(F.array(*pairs))) \
              .withColumn("passed", F.col("failures") == 0)


def repeated_values(df: DataFrame, value: Column, check_name: str) -> DataFrame:
    """(check_name, key_value, occurrences) for non-null values seen more than once."""
    keyed = df.select(value.cast("string").alias("key_value")).where(F.col("key_value").isNotNull())
    return (keyed.groupBy("key_value").agg(F.count(F.lit(1)).alias("occurrences"))
                 .where(F.col("occurrences") > 1)
                 .select(F.lit(check_name).alias("check_name"), "key_value", "occurrences"))


def groups_with_count_above(df: DataFrame, keys: Sequence[str], limit: int = 1,
                            count_name: str = "occurrences") -> DataFrame:
    """Groups of ``keys`` (null keys form groups) with more than ``limit`` rows."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > limit))


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """(value, occurrences) of non-null values outside ``accepted``."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
              .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))


def out_of_range(df: DataFrame, ranges: dict[str, tuple[float, float]],
                 id_columns: Sequence[str]) -> DataFrame:
    """One row per row and column outside its inclusive range: (column_name, ids, value).

    Nulls pass. The row filter runs before the rows are split per column, so
    rows within every range are dropped in the scan stage.
    """
    def outside(c: str) -> Column:
        lo, hi = ranges[c]
        return F.col(c).isNotNull() & ~F.col(c).between(lo, hi)
    any_outside = None
    for c in ranges:
        any_outside = outside(c) if any_outside is None else (any_outside | outside(c))
    cells = [F.struct(F.lit(c).alias("column_name"), *[F.col(i) for i in id_columns],
                      F.col(c).cast("double").alias("value"), outside(c).alias("_bad"))
             for c in ranges]
    return (df.where(any_outside).select(F.inline(F.array(*cells)))
              .where(F.col("_bad")).drop("_bad"))


def orphans(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``column`` has no ``field`` in ``parent``."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return (child.where(F.col(column).isNotNull())
                 .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))
