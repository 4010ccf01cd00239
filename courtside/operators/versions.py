"""Latest version per key, with a conflict guard, in one partial aggregation.

Landed data repeats itself: re-landed copies, and several versions of the same
line landed over time. The newest version wins. The aggregation runs map-side
first, so a key or a group of copies holding a large share of all rows is
collapsed before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.guards import require


def _newest(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Per key the largest and the smallest row at the newest time, as _hi.r and _lo.r."""
    row = F.struct(*[F.col(c) for c in df.columns if c not in keys])
    newest = F.max(F.struct(F.col(order_col).alias("o"), row.alias("r")))
    newest_low = F.min(F.struct((-F.unix_micros(F.col(order_col))).alias("o"), row.alias("r")))
    return df.groupBy(*keys).agg(newest.alias("_hi"), newest_low.alias("_lo"))


def newest_rows(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Per key the newest row, or two of the rows if different ones share the newest time.

    The result can be merged with more rows later: a conflict stays visible
    until a newer row settles it.
    """
    rows = F.explode(F.array_distinct(F.array("_hi.r", "_lo.r"))).alias("_r")
    return _newest(df, keys, order_col).select(*keys, rows).select(*keys, "_r.*").select(*df.columns)


def latest_per_key(df: DataFrame, keys: list[str], order_col: str,
                   conflict_message: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col`` (a timestamp).

    Exact copies count once. Two different rows sharing the greatest value fail
    the job. Both extremes come from the same aggregation: the largest row
    among those at the newest time, and the smallest row among them (found by
    negating the time), which differ only when the newest time is shared by
    different rows.
    """
    values = [c for c in df.columns if c not in keys]
    agg = _newest(df, keys, order_col)
    agg = require(agg, ~F.col("_hi.r").eqNullSafe(F.col("_lo.r")), conflict_message)
    return agg.select(*[F.col(k) for k in keys], *[F.col(f"_hi.r.{c}").alias(c) for c in values]) \
              .select(*df.columns)
