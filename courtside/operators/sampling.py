"""Row sampling that does not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 53


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the row's values and the seed, so the same seed on the
    same rows keeps the same rows however the input is partitioned or ordered,
    and a recomputed partition keeps what it kept before. Rows must be distinct
    for the draws to be independent.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    unit = F.shiftrightunsigned(draw, 64 - _BITS).cast("double") / F.lit(float(1 << _BITS))
    return df.where(unit < F.lit(fraction))
