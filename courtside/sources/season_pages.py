"""Season summary pages: pick each season's page, parse its team totals table.

The pages are landed as (url, fetched_at, status, html); a url may have been
fetched more than once, and the latest fetch counts. Parsing runs in Python
workers over the pages' partitions; everything else is plain DataFrame work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.expressions import season_url
from courtside.operators.guards import require
from courtside.session import ship_by_value
from courtside.sources.html_tables import extract_table

PAGE_BASE = "https://archive.example.org/leagues/SL_"
TOTALS_TABLE_ID = "totals-team"

# Column types of the season totals table, under their cleaned names.
SEASON_TOTALS_DDL = (
    "Rk double, Team string, G bigint, MP bigint, FG bigint, FGA bigint, `FG%` double, "
    "ThreeP bigint, ThreePA bigint, `ThreeP%` double, TwoP bigint, TwoPA bigint, "
    "`TwoP%` double, FT bigint, FTA bigint, `FT%` double, ORB bigint, DRB bigint, "
    "TRB bigint, AST bigint, STL bigint, BLK bigint, TOV bigint, PF bigint, PTS bigint, "
    "season_year bigint")

# Leading digits of a header and the words that replace them ('3P%' gives 'ThreeP%').
DIGIT_WORDS = {"2": "Two", "3": "Three"}


def clean_column_name(name: str) -> str:
    """Replace a leading 2 or 3 with a word; everything else stays as it is."""
    if name and name[0] in DIGIT_WORDS:
        return DIGIT_WORDS[name[0]] + name[1:]
    return name


def _columns_of(ddl: str) -> list[tuple[str, str]]:
    out = []
    for part in ddl.split(", "):
        name, typ = part.rsplit(" ", 1)
        out.append((name.strip("`"), typ))
    return out


def season_page_scan(pages: DataFrame, start: int, final: int,
                     base: str = PAGE_BASE) -> DataFrame:
    """(season_year, url, html) for each season from ``start`` to ``final`` inclusive.

    The latest fetch with status 200 counts for each url, so a failed refetch
    does not block a page. A season without such a fetch fails the job.
    """
    spark = pages.sparkSession
    years = spark.range(start, final + 1).select(F.col("id").alias("season_year"))
    wanted = years.withColumn("url", season_url(base, F.col("season_year")))
    latest = pages.where("status = 200").groupBy("url").agg(F.max_by(F.struct("html"), "fetched_at").alias("page"))
    joined = wanted.join(latest, "url", "left")
    joined = require(joined, F.col("page").isNull(), "a season has no page that was fetched with status 200")
    return joined.select("season_year", "url", F.col("page.html").alias("html"))


def _parse_pages(table_id: str):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for year, url, html in zip(batch["season_year"], batch["url"], batch["html"]):
                try:
                    header, rows = extract_table(html, table_id)
                except ValueError as exc:
                    raise ValueError(f"{url}: {exc}") from None
                names = [clean_column_name(h) for h in header]
                for row_no, row in enumerate(rows):
                    out.append((int(year), row_no, dict(zip(names, row))))
            yield pd.DataFrame(out, columns=["season_year", "row_no", "cells"])
    return parse


def html_table_extract(pages: DataFrame, table_id: str = TOTALS_TABLE_ID) -> DataFrame:
    """(season_year, row_no, cells) per body row of the table with ``table_id``.

    ``cells`` maps each cleaned header to the cell's text. A page without the
    table fails the job.
    """
    import courtside.sources.html_tables as html_tables
    import courtside.sources.season_pages as season_pages
    ship_by_value(html_tables, season_pages)
    return pages.mapInPandas(_parse_pages(table_id),
                             "season_year bigint, row_no int, cells map<string,string>")


def typed_season_totals(cells: DataFrame, ddl: str = SEASON_TOTALS_DDL) -> DataFrame:
    """Cells to typed columns; an empty cell (the summary row's rank) is null."""
    exprs = []
    for name, typ in _columns_of(ddl):
        if name == "season_year":
            exprs.append(F.col("season_year").cast("bigint").alias(name))
            continue
        text = F.col("cells").getItem(name)
        text = F.when(F.trim(text) == "", F.lit(None)).otherwise(text)
        exprs.append(text.cast(typ).alias(name))
    return cells.select(*exprs)


def load_season_totals(pages: DataFrame, start: int, final: int,
                       base: str = PAGE_BASE) -> DataFrame:
    """Team totals of every season from ``start`` to ``final``, stacked, one row per
    table row (the unranked summary row included), tagged with ``season_year``."""
    return typed_season_totals(html_table_extract(season_page_scan(pages, start, final, base)))
