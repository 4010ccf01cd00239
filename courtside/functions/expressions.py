"""Column expressions: id handling, clocks, dates and flags.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_game_id(c: str | Column) -> Column:
    """Drop the leading zeros of a game id ('0022200001' gives '22200001').

    Equal to reading the id as an integer and writing it back, without failing
    on text that is not a number. A run of zeros keeps one zero.
    """
    trimmed = F.ltrim(_col(c), F.lit("0"))
    return F.when((trimmed == F.lit("")) & (_col(c) != F.lit("")), F.lit("0")).otherwise(trimmed)


def request_game_id(c: str | Column) -> Column:
    """The id the box-score source expects: '00' followed by the integer id.

    A prefix, not a pad to a fixed width.
    """
    return F.concat(F.lit("00"), _col(c).cast("bigint").cast("string"))


def decode_season_id(c: str | Column) -> Column:
    """Season start year from a season id: drop the first digit (22022 gives 2022)."""
    return F.substring(_col(c).cast("string"), 2, 1 << 20).cast("bigint")


def _clock_parts(c: str | Column) -> tuple[Column, Column]:
    parts = F.split(_col(c), ":", -1)
    return F.get(parts, 0).try_cast("double"), F.get(parts, 1).try_cast("double")


def clock_to_minutes(c: str | Column) -> Column:
    """Decimal minutes of a 'minutes:seconds' clock ('36:30' gives 36.5).

    Each part is read as a number, so '34.000000:15' gives 34.25; a third part
    is ignored and null gives null. Pair with :func:`clock_parse_failed` to fail
    on clocks that are not of that form.
    """
    minutes, seconds = _clock_parts(c)
    return minutes + seconds / F.lit(60.0)


def clock_parse_failed(c: str | Column) -> Column:
    """True for a non-null clock without ':' or with a part that is not a number."""
    minutes, seconds = _clock_parts(c)
    return _col(c).isNotNull() & (minutes.isNull() | seconds.isNull())


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; Spark treats NaN as a value that passes null checks."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def classify_side(matchup: str | Column) -> Column:
    """'HG' (home) when the matchup contains the literal 'vs.', else 'AG' (away)."""
    return F.when(_col(matchup).contains("vs."), F.lit("HG")).otherwise(F.lit("AG"))


def flag_30_plus(pts: str | Column, threshold: float = 30) -> Column:
    """1 for a game of at least ``threshold`` points, else 0 (null gives 0)."""
    return F.when(_col(pts) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def date_epoch_millis(c: str | Column) -> Column:
    """Milliseconds since 1970-01-01 at midnight UTC of a date."""
    return F.unix_date(_col(c)).cast("bigint") * F.lit(86_400_000)


def composite_key(a: str | Column, b: str | Column) -> Column:
    """'a-b' as text; null when either part is null (unlike concat_ws)."""
    return F.concat(_col(a).cast("string"), F.lit("-"), _col(b).cast("string"))


def season_url(base: str, year: str | Column) -> Column:
    """Page address of one season: base, year, '.html'."""
    return F.concat(F.lit(base), _col(year).cast("string"), F.lit(".html"))
