"""Season totals from landed summary pages, and their reconciliation with games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.plans.warehouse import LandedData
from courtside.session import checkpoint_root
from courtside.sources.catalog import Warehouse
from courtside.sources.season_pages import load_season_totals

FIRST_PAGE_YEAR = 2016
LAST_PAGE_YEAR = 2025
SUMMARY_ROW = "league average"


def run_season_totals(spark: SparkSession, root: str, start: int = FIRST_PAGE_YEAR,
                      final: int = LAST_PAGE_YEAR,
                      table_name: str = "seasons_stats_tab") -> DataFrame:
    """Parse the season pages from ``start`` to ``final`` and replace the totals table.

    Every page is parsed and validated before the table is touched: the parsed
    rows are checkpointed first, then published.
    """
    pages = LandedData(spark, root).read("season_pages")
    checkpoint_root(spark)
    totals = load_season_totals(pages, start, final).checkpoint(eager=True)
    return Warehouse(spark).publish(totals, table_name)


def _name_key(name: F.Column) -> F.Column:
    return F.lower(F.trim(F.regexp_replace(F.trim(name), r"\*$", "")))


def season_totals_reconcile(totals: DataFrame, union: DataFrame) -> DataFrame:
    """Each page team row against the points summed from its season's games.

    Names match without a trailing '*', outer spaces or case; page year Y is
    season Y - 1. The summary row is skipped. Games are summed per season and
    name before the join, so the join sees one row per team and season.
    """
    page = totals.where(_name_key(F.col("Team")) != SUMMARY_ROW).select(
        "season_year",
        F.trim(F.regexp_replace(F.trim(F.col("Team")), r"\*$", "")).alias("team_name"),
        F.col("PTS").alias("page_points"))
    games = union.where(F.col("team_name").isNotNull()).groupBy(
        (F.col("season_id") + 1).alias("season_year"),
        _name_key(F.col("team_name")).alias("_key")).agg(
        F.sum("points").alias("game_points"))
    joined = page.withColumn("_key", _name_key(F.col("team_name"))).join(
        games, ["season_year", "_key"], "left")
    return joined.select("season_year", "team_name", "page_points",
                         F.col("game_points").cast("bigint").alias("game_points"),
                         (F.col("page_points") - F.col("game_points")).cast("bigint").alias("diff"))


def season_totals_report(spark: SparkSession, root: str) -> DataFrame:
    """Scraped season points against points summed from published games."""
    totals = run_season_totals(spark, root)
    return season_totals_reconcile(totals, LandedData(spark, root).games_union)
