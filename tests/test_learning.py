"""Learned models: held-out quality and structural properties."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from courtside.plans import learning
from courtside.plans.warehouse import LandedData
from tests.conftest import tables_dir


def test_season_to_date_uses_only_earlier_games(spark):
    # Made-up sides of one team: a win then a loss then a game.
    rows = [("1", 2020, "2020-11-01", "HOME", 5, 6, 100, 90),
            ("2", 2020, "2020-11-03", "AWAY", 5, 7, 80, 95),
            ("3", 2020, "2020-11-05", "HOME", 5, 8, 88, 88)]
    sides = spark.createDataFrame(rows, "game_id string, season_id bigint, game_date string, "
                                        "home_away string, team_id bigint, opp_team_id bigint, "
                                        "points bigint, opp_points bigint") \
                 .withColumn("game_date", F.to_date("game_date"))
    got = {r.game_id: r for r in learning.season_to_date(sides).collect()}
    assert got["1"].prior_games == 0 and got["1"].prior_win_pct == 0.5
    assert got["2"].prior_games == 1 and got["2"].prior_win_pct == 1.0
    assert got["3"].prior_win_pct == 0.5 and got["3"].prior_avg_points == 90.0


def test_home_win_model_beats_a_constant_on_held_out_games(spark):
    games = LandedData(spark, tables_dir("sf0.01")).games
    preds = learning.home_win_model(games).collect()
    assert preds and all(0.0 < r.p_home_win < 1.0 for r in preds)
    examples = learning.home_win_examples(games)
    last = examples.select(F.max("season_id")).first()[0]
    assert {r.season_id for r in preds} == {last}
    assert len(preds) == examples.where(F.col("season_id") == last).count()
    base = examples.where(F.col("season_id") < last).select(F.avg("home_won")).first()[0]

    def log_loss(ps):
        return -sum(r.home_won * math.log(p) + (1 - r.home_won) * math.log(1 - p)
                    for r, p in zip(preds, ps)) / len(preds)
    model_loss = log_loss([r.p_home_win for r in preds])
    constant_loss = log_loss([base] * len(preds))
    assert model_loss <= constant_loss + 0.02


def test_home_win_probability_is_the_fitted_models_own(spark):
    # Made-up examples; the last feature never varies.
    rows = [(float(i % 7), float(i * i % 11), 3.0, float(i % 7 + i % 3 > 4)) for i in range(60)]
    examples = spark.createDataFrame(rows, "a double, b double, c double, home_won double")
    model = learning.fit_home_wins(examples, ["a", "b", "c"])
    scored = model.transform(examples).select("probability", learning.home_win_probability(model, ["a", "b", "c"]).alias("p"))
    assert all(math.isclose(r.probability[1], r.p, abs_tol=1e-12) for r in scored.collect())


def test_home_win_predictions_ship_no_functions(spark):
    preds = learning.home_win_model(LandedData(spark, tables_dir("sf0.01")).games)
    assert "UDF" not in preds._jdf.queryExecution().toString()


def test_archetypes_assign_every_player_season_once(spark):
    fact = LandedData(spark, tables_dir("sf0.01")).fct_player_games
    out = learning.player_archetypes(fact)
    rates = learning.player_season_rates(fact)
    assert out.count() == rates.count()
    assert out.select("season_id", "player_id").distinct().count() == out.count()
    assert {r.archetype for r in out.select("archetype").distinct().collect()} <= {0, 1, 2, 3}
