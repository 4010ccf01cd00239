"""Keep every landed version of each game row, with the time during which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.expressions import normalize_game_id
from courtside.session import run_token
from courtside.streaming.game_store import PART, PART_LENGTH, GameStore

KEY = ["GAME_ID", "TEAM_ID"]


class GameRowHistory(GameStore):
    """All distinct landed game rows under ``root``, for one writer at a time.

    Parts, commits and the ledger of batches work as in the games store. When a
    version ceased to be current is worked out on reading, so a late batch simply
    puts its versions between those already stored.
    """

    def merge(self, landed_rows: DataFrame) -> list[str]:
        """Add landed game rows of any season type; exact copies add nothing. Returns the parts written."""
        part = F.substring(normalize_game_id("GAME_ID"), 1, PART_LENGTH)
        touched = sorted(r[0] for r in landed_rows.select(part).distinct().collect())
        if not touched:
            return []
        commits = self._commits()
        known = {p: commits[p] for p in touched if p in commits}
        rows = self._read("rows", known).unionByName(landed_rows) if known else landed_rows
        run = run_token()
        (rows.distinct().withColumn(PART, part).repartition(PART)
         .write.partitionBy(PART).parquet(f"{self.root}/rows/{run}"))
        self._commit(commits, run, touched)
        return touched

    def history(self) -> DataFrame:
        """Every version with ``valid_from``, its landing time, and ``valid_to``, the next one of its game and team.

        Different rows that landed at the same time have the same two times.
        """
        rows = self._read("rows", self._commits())
        order = Window.partitionBy(*KEY).orderBy("landed_at")
        times = rows.select(*KEY, "landed_at").distinct().withColumn("valid_to", F.lead("landed_at").over(order))
        columns = [c for c in rows.columns if c != "landed_at"]
        return rows.join(times, [*KEY, "landed_at"]).select(*columns, F.col("landed_at").alias("valid_from"), "valid_to")


# Reference SQL (DuckDB over the landed tables), for the tests.
ROW_HISTORY_SQL = """
WITH versions AS (SELECT DISTINCT * FROM game_log),
times AS (
  SELECT *, lead(landed_at) OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY landed_at) AS valid_to
  FROM (SELECT DISTINCT GAME_ID, TEAM_ID, landed_at FROM game_log)
)
SELECT v.* EXCLUDE (landed_at), v.landed_at AS valid_from, t.valid_to
FROM versions v JOIN times t USING (GAME_ID, TEAM_ID, landed_at)"""
