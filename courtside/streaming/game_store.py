"""Keep the games table current as landed game rows arrive in batches.

State is split into parts of about a thousand consecutive games. A batch writes
the parts that it touches to new folders: the newest version of every (GAME_ID,
TEAM_ID), and the wide games rows built from them. Then one small file names
the new folders, and only named folders are read. A stop in between therefore
loses nothing, and the batch is applied again.

Merging is order-independent and idempotent: the newest landed_at wins and a
repeated batch changes nothing. Two different rows landed at the same time for
one game and team are both kept; the games table cannot be read until a newer
row settles them. So it equals the full rebuild whatever the batch split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.expressions import decode_season_id
from courtside.operators.guards import require
from courtside.operators.reshape import pivot_sides
from courtside.operators.versions import newest_rows
from courtside.plans import ingest
from courtside.schemas import GAME_SIDE_COLUMNS, GAMES_COLUMNS, GAMES_DDL
from courtside.session import checkpoint_root, run_token
from courtside.sources.catalog import path_exists

PART = "part"
#: Leading characters of a game id that name its part: season type, year and all but three digits.
PART_LENGTH = 8


class GameStore:
    """Newest game-row versions and wide games rows under ``root``, for one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits_path = f"{self.root}/commits"
        self.ledger_path = f"{self.root}/applied_batches"
        checkpoint_root(spark)

    # -- state ---------------------------------------------------------------
    def _commits(self) -> dict[str, tuple[int, str]]:
        """The number and folder of the latest run that wrote each part."""
        if not path_exists(self.spark, self.commits_path):
            return {}
        commits = self.spark.read.schema("number long, run string, part string").parquet(self.commits_path)
        latest = commits.groupBy(PART).agg(F.max(F.struct("number", "run")).alias("last"))
        return {r[PART]: (r.last.number, r.last.run) for r in latest.collect()}

    def _read(self, kind: str, commits: dict[str, tuple[int, str]]) -> DataFrame:
        folders = [f"{self.root}/{kind}/{run}/{PART}={part}" for part, (_, run) in sorted(commits.items())]
        return self.spark.read.parquet(*folders)

    def _commit(self, commits: dict[str, tuple[int, str]], run: str, parts: list[str]) -> None:
        """Name ``run`` as the folder of ``parts``, which makes what it wrote visible."""
        number = 1 + max((n for n, _ in commits.values()), default=0)
        (self.spark.createDataFrame([(number, run, p) for p in parts], "number long, run string, part string")
         .coalesce(1).write.mode("append").parquet(self.commits_path))

    def merge(self, landed_rows: DataFrame) -> list[int]:
        """Fold landed game rows into the store; returns the seasons whose games may have changed."""
        part, season = F.substring("GAME_ID", 1, PART_LENGTH).alias(PART), decode_season_id("SEASON_ID").alias("season")
        typed = ingest.typed_game_rows(landed_rows)
        landed = typed.select(part, season).distinct().collect()
        touched, seasons = sorted({r[PART] for r in landed}), {r["season"] for r in landed}
        if not touched:
            return []
        commits = self._commits()
        known = {p: commits[p] for p in touched if p in commits}
        rows = typed
        if known:
            stored = self._read("versions", known)
            seasons |= {r["season"] for r in stored.select(season).distinct().collect()}
            rows = stored.unionByName(typed)
        run = run_token()
        versions, games = (f"{self.root}/{kind}/{run}" for kind in ("versions", "games"))
        # The rows of a part are shuffled together, which then also holds for the rows of a game.
        (newest_rows(rows.withColumn(PART, part).repartition(PART), [PART, "GAME_ID", "TEAM_ID"], "landed_at")
         .write.partitionBy(PART).parquet(versions))
        merged = self.spark.read.schema(typed.schema).parquet(versions)
        # Tied rows of a team stand on one side, or on both sides as the same team.
        conflict = (F.col("_rows") > 1) | F.coalesce(F.col("TEAM_ID_AG") == F.col("TEAM_ID_HG"), F.lit(False))
        (pivot_sides(merged, "GAME_ID", GAME_SIDE_COLUMNS).withColumn("conflict", conflict).drop("_rows")
         .withColumn(PART, part).repartition(PART).write.partitionBy(PART).parquet(games))
        self._commit(commits, run, touched)
        return sorted(s for s in seasons if s is not None)

    # -- batches with a ledger ------------------------------------------------
    def applied(self, batch_id: str) -> bool:
        if not path_exists(self.spark, self.ledger_path):
            return False
        ledger = self.spark.read.parquet(self.ledger_path)
        return ledger.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def apply_batch(self, batch_id: str, landed_rows: DataFrame) -> bool:
        """Apply one named batch once; a batch already in the ledger is skipped.

        The ledger row is written after the data, so a stop in between reapplies
        the batch on restart, which the idempotent merge absorbs.
        """
        if self.applied(batch_id):
            return False
        self.merge(landed_rows)
        (self.spark.createDataFrame([(batch_id,)], "batch_id string")
             .withColumn("applied_at", F.current_timestamp())
             .write.mode("append").parquet(self.ledger_path))
        return True

    # -- outputs -------------------------------------------------------------
    def games(self, settled_only: bool = False) -> DataFrame:
        """The games table: one wide row per regular-season game (empty before any game).

        Reading fails while rows of a game are in conflict. ``settled_only``
        leaves such games out instead.
        """
        commits = self._commits()
        if not commits:
            return self.spark.createDataFrame([], GAMES_DDL)
        games = self._read("games", commits)
        games = games.where("NOT conflict") if settled_only else require(
            games, F.col("conflict"), "different rows landed at the same time for one game and team or side")
        return games.select(*GAMES_COLUMNS)
