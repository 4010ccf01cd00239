"""Properties: round trips, partition independence, and expressions against plain Python."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtside.functions.expressions import (clock_parse_failed, clock_to_minutes,
                                             decode_season_id, normalize_game_id)
from courtside.plans import ingest, models
from courtside.plans.warehouse import LandedData
from tests.compare import assert_same_rows
from tests.conftest import tables_dir


def test_games_union_has_two_rows_per_game_and_returns_the_sides(spark):
    data = LandedData(spark, tables_dir("sf0.01"))
    games, union = data.games, data.games_union
    assert union.count() == 2 * games.count()
    latest = ingest.latest_game_rows(ingest.typed_game_rows(data.read("game_log")))
    sides = latest.select(
        F.col("GAME_ID").alias("game_id"), F.col("TEAM_ID").alias("team_id"),
        F.when(F.col("MATCHUP").contains("vs."), "HOME").otherwise("AWAY").alias("home_away"),
        F.col("PTS").alias("points"), F.col("GAME_DATE").alias("game_date"))
    back = union.where(F.col("team_id").isNotNull()).select(
        "game_id", "team_id", "home_away", "points", "game_date")
    assert back.exceptAll(sides).count() == 0 and sides.exceptAll(back).count() == 0


def test_results_do_not_depend_on_shuffle_partitions(spark):
    data = LandedData(spark, tables_dir("sf0.01"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        runs = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            report = models.fct_player_season(LandedData(spark, data.root).fct_player_games)
            runs.append([tuple(r) for r in report.collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(spark.createDataFrame(runs[0], report.schema), runs[1], report.columns)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 10**9)), min_size=1, max_size=60))
def test_game_ids_lose_only_leading_zeros(spark, ids):
    texts = ["0" * zeros + str(n) for zeros, n in ids]
    df = spark.createDataFrame([(t,) for t in texts], "g string")
    got = [r.n for r in df.select(normalize_game_id("g").alias("n")).collect()]
    assert got == [str(int(t)) for t in texts]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 70), st.integers(0, 59), st.booleans()),
                min_size=1, max_size=60))
def test_clock_is_minutes_plus_seconds_over_sixty(spark, clocks):
    texts = [f"{m}.000000:{s:02d}" if old else f"{m}:{s:02d}" for m, s, old in clocks]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    rows = df.select(clock_to_minutes("c").alias("m"), clock_parse_failed("c").alias("bad")) \
             .collect()
    assert [r.bad for r in rows] == [False] * len(texts)
    for (m, s, _), r in zip(clocks, rows):
        assert abs(r.m - (m + s / 60)) < 1e-12


def test_season_ids_drop_their_first_digit(spark):
    df = spark.createDataFrame([(22022,), (12015,), (42024,), (None,)], "s bigint")
    got = [r.y for r in df.select(decode_season_id("s").alias("y")).collect()]
    assert got == [2022, 2015, 2024, None]
