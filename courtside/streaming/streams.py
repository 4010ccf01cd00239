"""Structured Streaming jobs over landed files.

Each job reads a landing folder as a file stream with a declared schema and
runs with ``availableNow`` (drain what has landed, then stop), so it can be
scheduled like a batch job and resumed from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.expressions import nan_to_null
from courtside.plans import ingest
from courtside.schemas import BOX_SCORES_DDL, GAME_LOG_DDL
from courtside.session import checkpoint_root
from courtside.sources.catalog import path_exists
from courtside.streaming.game_store import GameStore
from courtside.streaming.warehouse_store import WarehouseStore




def _drain(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_landing(spark: SparkSession, folder: str, ddl: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(ddl).option("maxFilesPerTrigger", files_per_batch)
                 .parquet(folder))


def upsert_games_stream(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Keep the games table current from streamed game rows; returns the games table.

    Every micro-batch is merged into the :class:`GameStore` by game. Replaying
    a micro-batch after a failure is harmless because the merge is idempotent.
    """
    store = GameStore(spark, store_root)
    stream = read_landing(spark, landing, GAME_LOG_DDL, files_per_batch)
    _drain(stream.writeStream.foreachBatch(lambda df, _: store.merge(df)), checkpoint)
    return store.games()


def team_season_stats_stream(spark: SparkSession, landing: str, seasons: DataFrame, store_root: str,
                             checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Maintain the team season report from streamed game rows; returns the report.

    Every micro-batch goes to the :class:`WarehouseStore`, which reports the
    seasons anew that it touches. A correction replaces its earlier version,
    also where it moves a game to another season. If different rows of a game
    still share the newest landing time when all files are read, the job fails.
    """
    store = WarehouseStore(spark, store_root)
    store.load_master_lists(seasons=seasons)
    stream = read_landing(spark, landing, GAME_LOG_DDL, files_per_batch)
    _drain(stream.writeStream.foreachBatch(lambda df, _: store.refresh(game_rows=df)), checkpoint)
    return store.table("rpt_team_season_stats")


def append_box_lines_stream(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                            files_per_batch: int = 1) -> DataFrame:
    """Keep a table of distinct normalized box lines from streamed ones; returns the table.

    A micro-batch is compared with the stored lines of its own games only, so
    the stream itself keeps no state, and copies that land much later still
    add nothing. Replaying a micro-batch after a failure changes nothing.
    """
    store = WarehouseStore(spark, store_root)
    stream = read_landing(spark, landing, BOX_SCORES_DDL, files_per_batch)
    _drain(stream.writeStream.foreachBatch(lambda df, _: store.refresh(box_lines=df)), checkpoint)
    return store.table("box_lines")


ALERT_KEYS = ["GAME_ID", "TEAM_ID", "PLAYER_ID", "PTS"]
# Leading characters of a normalized game id (season-type digit and year): the
# alert table's partition key, so a batch only reads the alerts of its seasons.
ALERT_PARTITION = "game_prefix"
ALERT_PREFIX_LENGTH = 3


def thirty_point_alerts_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                               threshold: float = 30, files_per_batch: int = 1) -> DataFrame:
    """One alert per (game, team, player, points) of at least ``threshold`` points.

    Each micro-batch reduces its qualifying lines to one row per key with the
    earliest landing time, drops keys already alerted, and appends the rest.
    Re-running a micro-batch appends nothing new, so alerts never repeat.
    Only the alert partitions of the batch's game-id prefixes are read.
    """
    checkpoint_root(spark)

    def emit(batch: DataFrame, _: int) -> None:
        hits = batch.select(ingest.normalize_game_id("GAME_ID").alias("GAME_ID"), "TEAM_ID",
                            "PLAYER_ID", nan_to_null("PTS").alias("PTS"), "landed_at") \
                    .where(F.col("PTS") >= threshold)
        fresh = hits.groupBy(*ALERT_KEYS).agg(F.min("landed_at").alias("first_landed")) \
                    .withColumn(ALERT_PARTITION,
                                F.substring("GAME_ID", 1, ALERT_PREFIX_LENGTH)).checkpoint()
        prefixes = sorted(r[0] for r in fresh.select(ALERT_PARTITION).distinct().collect())
        if not prefixes:
            return
        if path_exists(spark, sink):
            seen = spark.read.parquet(sink).where(F.col(ALERT_PARTITION).isin(prefixes))
            fresh = fresh.join(seen.select(*ALERT_KEYS, ALERT_PARTITION),
                               [*ALERT_KEYS, ALERT_PARTITION], "left_anti")
        fresh.write.mode("append").partitionBy(ALERT_PARTITION).parquet(sink)

    stream = read_landing(spark, landing, BOX_SCORES_DDL, files_per_batch)
    _drain(stream.writeStream.foreachBatch(emit), checkpoint)
    if not path_exists(spark, sink):
        return spark.createDataFrame([], "GAME_ID string, TEAM_ID bigint, PLAYER_ID bigint, "
                                         "PTS double, first_landed timestamp")
    return spark.read.parquet(sink).select(*ALERT_KEYS, "first_landed")


# Reference SQL (DuckDB over the landed tables) of the drained alert table, for the tests.
THIRTY_POINT_ALERTS_SQL = """
SELECT CAST(CAST(GAME_ID AS BIGINT) AS VARCHAR) AS GAME_ID, TEAM_ID, PLAYER_ID, PTS,
       min(landed_at) AS first_landed
FROM box_scores WHERE PTS >= 30 AND NOT isnan(PTS)
GROUP BY 1, 2, 3, 4"""
