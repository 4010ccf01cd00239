"""End-to-end jobs: game ingest, box-score ingest, season seed, raw registration,
JSON hand-off and the warehouse build.

Raw datasets are written under the storage root of the ``raw`` database, each run
to a folder of its own, and their tables then move to it. Warehouse
models are published with :class:`~courtside.sources.catalog.Warehouse`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.sampling import bernoulli_sample
from courtside.plans import checks, ingest, models
from courtside.plans.warehouse import LandedData
from courtside.schemas import GAMES_COLUMNS, PLAYERS_FACT_DDL
from courtside.session import checkpoint_root, run_token, scratch_path
from courtside.sources.catalog import Warehouse, ensure_database, publish_dataset
from courtside.sources.json_records import read_json_records, record_column, write_json_records

RAW_DATABASE = "raw"


def validated_games(spark: SparkSession, data: LandedData) -> DataFrame:
    """The games table, evaluated once into the checkpoint folder.

    Conflicting versions or two rows on one side fail here, before any
    dataset is replaced; later steps read the checkpointed rows.
    """
    checkpoint_root(spark)
    return data.games.checkpoint(eager=True)


def run_game_ingest(spark: SparkSession, landing_root: str, output_root: str | None = None,
                    database: str = RAW_DATABASE) -> DataFrame:
    """Publish games, players_fact, teams and players from landed data.

    Regular-season games only, all seasons. The box-score lookup takes its game
    ids from the written games dataset. Returns the written games rows.
    """
    return ingest_games(spark, landing_root, output_root, database)[0]


def ingest_games(spark: SparkSession, landing_root: str, output_root: str | None = None,
                 database: str = RAW_DATABASE) -> tuple[DataFrame, dict[str, int]]:
    """``run_game_ingest``, with the row checks of box lines taken as they are written."""
    location, run = ensure_database(spark, database), run_token()
    out = output_root or location
    data = LandedData(spark, landing_root)
    games = publish_dataset(validated_games(spark, data), out, run, database, "games")
    lines, seen = checks.watched(ingest.build_players_fact(data.read("box_scores"), games.select("GAME_ID")), "players_fact")
    publish_dataset(lines, out, run, database, "players_fact")
    publish_dataset(data.read("teams"), out, run, database, "teams")
    publish_dataset(data.read("players"), out, run, database, "players")
    return games.select(*GAMES_COLUMNS), seen.get


def run_box_score_ingest(spark: SparkSession, landing_root: str, output_root: str | None = None,
                         database: str = RAW_DATABASE) -> DataFrame:
    """Publish players_fact: distinct box lines of the published regular-season games."""
    location = ensure_database(spark, database)
    return publish_dataset(published_lines(spark, landing_root), output_root or location, run_token(),
                           database, "players_fact")


def published_lines(spark: SparkSession, landing_root: str) -> DataFrame:
    """The rows of players_fact, built from the landed data and not published."""
    data = LandedData(spark, landing_root)
    games = validated_games(spark, data)
    return ingest.build_players_fact(data.read("box_scores"), games.select("GAME_ID"))


def run_seed_load(spark: SparkSession, landing_root: str) -> DataFrame:
    """Load the season list into the warehouse with 64-bit integers, replacing it."""
    seasons = LandedData(spark, landing_root).read("seasons").select(
        F.col("season_id").cast("bigint"), F.col("season_label").cast("string"),
        F.col("start_year").cast("bigint"), F.col("end_year").cast("bigint"),
        F.col("is_active").cast("boolean"))
    return Warehouse(spark).publish(seasons, "seasons")


def games_json_records(spark: SparkSession, landing_root: str) -> DataFrame:
    """Write the games table as JSON lines (the hand-off form) and return
    (GAME_ID, record) read back from the written files."""
    games = validated_games(spark, LandedData(spark, landing_root))
    path = scratch_path(spark, "games_json")
    games.select(record_column(games).alias("value")).write.mode("errorifexists").text(path)
    back = spark.read.text(path)
    return back.select(F.get_json_object("value", "$.GAME_ID").alias("GAME_ID"),
                       F.col("value").alias("record"))


def json_records_roundtrip(spark: SparkSession, landing_root: str) -> DataFrame:
    """Write published box lines as JSON records and read them back, fail-fast,
    with the declared 29-column schema."""
    path = scratch_path(spark, "box_lines_json")
    write_json_records(published_lines(spark, landing_root), path)
    return read_json_records(spark, path, PLAYERS_FACT_DDL)


def sampled_box_lines(spark: SparkSession, landing_root: str, fraction: float = 0.01,
                      seed: int = 20240601) -> DataFrame:
    """A Bernoulli sample of the published box lines, repeatable for a seed."""
    # The sample hashes whole rows, which reads better from stored columns than from their formulas.
    path = scratch_path(spark, "box_lines")
    published_lines(spark, landing_root).write.parquet(path)
    return bernoulli_sample(spark.read.schema(PLAYERS_FACT_DDL).parquet(path), fraction, seed)


def warehouse_tables(spark: SparkSession, landing_root: str) -> "PublishedTables":
    """Build the warehouse in dependency order, each model reading stored tables."""
    _, measured = ingest_games(spark, landing_root)
    run_seed_load(spark, landing_root)
    wh = Warehouse(spark)
    raw = f"{RAW_DATABASE}."
    games = spark.read.table(raw + "games")
    players_fact = spark.read.table(raw + "players_fact")
    wh.publish(models.games_union(games), "games_union")
    wh.publish(models.dim_players(spark.read.table(raw + "players")), "dim_players")
    wh.publish(models.dim_teams(spark.read.table(raw + "teams")), "dim_teams")
    wh.publish(models.int_player_game_stats(players_fact, wh.table("games_union")),
               "int_player_game_stats")
    fact, seen = checks.watched(models.fct_player_games(wh.table("int_player_game_stats")), "fct_player_games")
    wh.publish(fact, "fct_player_games")
    wh.publish(models.fct_player_season(wh.table("fct_player_games")), "fct_player_season")
    wh.publish(models.rpt_player_season_stats(wh.table("fct_player_games"),
                                              wh.table("dim_players"), wh.table("dim_teams"),
                                              wh.table("seasons")), "rpt_player_season_stats")
    wh.publish(models.rpt_team_season_stats(wh.table("games_union"), wh.table("seasons")),
               "rpt_team_season_stats")
    return PublishedTables(spark, wh, measured | seen.get)


class PublishedTables:
    """Stored raw and warehouse tables, in the shape the check suite reads.

    ``measured`` has the row checks taken while the tables were written.
    """

    RAW = ("games", "players_fact", "teams", "players")

    def __init__(self, spark: SparkSession, wh: Warehouse, measured: dict[str, int]):
        self.spark = spark
        self.wh = wh
        self.measured = measured

    def read(self, name: str) -> DataFrame:
        if name in self.RAW:
            return self.spark.read.table(f"{RAW_DATABASE}.{name}")
        return self.wh.table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "wh", "measured"):
            raise AttributeError(name)
        return self.read(name)


def check_suite(spark: SparkSession, landing_root: str) -> DataFrame:
    """Build and publish the warehouse, then run all 32 checks over the stored tables."""
    tables = warehouse_tables(spark, landing_root)
    return checks.run_check_suite(tables, tables.measured)


def warehouse_build(spark: SparkSession, landing_root: str) -> DataFrame:
    """Seeds, raw tables, the eight models and the check report, published in order.

    Returns the check report, also stored as table ``check_report``; the checks
    run after the tables are published, so they report and do not block.
    """
    tables = warehouse_tables(spark, landing_root)
    return tables.wh.publish(checks.run_check_suite(tables, tables.measured), "check_report")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the landed tables), for the tests.
# ---------------------------------------------------------------------------

SEED_LOAD_SQL = """
SELECT CAST(season_id AS BIGINT) AS season_id, CAST(season_label AS VARCHAR) AS season_label,
       CAST(start_year AS BIGINT) AS start_year, CAST(end_year AS BIGINT) AS end_year,
       CAST(is_active AS BOOLEAN) AS is_active
FROM seasons"""

_GAMES_RECORD_SQL = ", ".join(
    f"'{c}': epoch_ms(CAST({c} AS TIMESTAMP))" if c.startswith("GAME_DATE_") else f"'{c}': {c}"
    for c in GAMES_COLUMNS)

GAMES_JSON_RECORDS_SQL = (f"WITH {ingest.GAMES_CTE_SQL}\n"
                          f"SELECT GAME_ID, CAST(to_json({{{_GAMES_RECORD_SQL}}}) AS VARCHAR) "
                          f"AS record FROM games")
