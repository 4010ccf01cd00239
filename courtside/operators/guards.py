"""Guards that fail a job from inside the plan.

A ``raise_error`` placed in a projected column is pruned when nobody selects
that column; placed in a filter it always runs. So guards are filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require(df: DataFrame, violated: Column, message: str) -> DataFrame:
    """Keep every row, but fail the job on the first row where ``violated`` holds."""
    return df.where(F.when(violated, F.raise_error(F.lit(message))).otherwise(F.lit(True)))
