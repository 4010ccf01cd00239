"""Hand the season reports to outside tools as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.reshape import cast_present_columns
from courtside.plans import warehouse
from courtside.session import scratch_path
from courtside.sources.csv_files import read_csv, write_csv

ID_COLUMNS = ["player_id", "team_id"]


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that occur more often in one frame than in the other, found with one aggregation."""
    marked = left.withColumn("_n", F.lit(1)).unionByName(right.withColumn("_n", F.lit(-1)))
    return marked.groupBy(*left.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")


def export_csv(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` to the fresh folder ``path`` with its ids as text, and return the rows read back.

    Fails if the files do not load back as the same rows.
    """
    rows = cast_present_columns(table, ID_COLUMNS)
    write_csv(rows, path)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    back = read_csv(table.sparkSession, path, schema)
    if not differing_rows(rows, back).isEmpty():
        raise ValueError(f"the CSV files in {path} do not hold the rows of the table")
    return back


def report_csv_export(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Publish both season reports and export them as CSV; returns the player report as read back.

    The folders lie below ``output_root``, or below the shared checkpoint folder.
    """
    out = output_root or scratch_path(spark, "report_csv")
    # The reports are stored first: sums of doubles may differ in the last digit when they are computed again.
    players = export_csv(warehouse.build_rpt_player_season_stats(spark, root), f"{out}/rpt_player_season_stats")
    export_csv(warehouse.build_rpt_team_season_stats(spark, root), f"{out}/rpt_team_season_stats")
    return players


# Reference SQL (DuckDB over the landed tables), for the tests.
REPORT_CSV_SQL = f"""
SELECT * REPLACE (CAST(player_id AS VARCHAR) AS player_id, CAST(team_id AS VARCHAR) AS team_id)
FROM ({warehouse.models.RPT_PLAYER_SEASON_STATS_SQL})"""
