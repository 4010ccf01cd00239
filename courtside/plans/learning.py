"""Learned models on the published games: home-win probability and player styles.

Features are built with window functions over each team's or player's
season, and models are fitted with Spark ML, so training data never leaves
the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.pipeline import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.plans.reports import decided_sides
from courtside.plans.warehouse import LandedData
from courtside.session import checkpoint_root

PRIOR_FEATURES = ["prior_games", "prior_win_pct", "prior_avg_points", "prior_avg_allowed"]


def season_to_date(sides: DataFrame) -> DataFrame:
    """Each decided side with the team's figures from its earlier games that season.

    A team with no earlier games gets zero games, a 0.5 win rate and the
    league-neutral 0 margin (points equal to points allowed).
    """
    order = Window.partitionBy("season_id", "team_id").orderBy(
        "game_date", F.col("game_id").cast("bigint")).rowsBetween(Window.unboundedPreceding, -1)
    won = (F.col("points") > F.col("opp_points")).cast("double")
    out = sides.select(
        "game_id", "season_id", "game_date", "home_away", "team_id", "opp_team_id",
        "points", "opp_points",
        F.count(F.lit(1)).over(order).cast("double").alias("prior_games"),
        F.avg(won).over(order).alias("prior_win_pct"),
        F.avg("points").over(order).alias("prior_avg_points"),
        F.avg("opp_points").over(order).alias("prior_avg_allowed"))
    return out.fillna({"prior_win_pct": 0.5}).withColumn(
        "prior_avg_points", F.coalesce("prior_avg_points", F.lit(0.0))).withColumn(
        "prior_avg_allowed", F.coalesce("prior_avg_allowed", F.lit(0.0)))


def home_win_examples(games: DataFrame) -> DataFrame:
    """One row per decided game: both teams' season-to-date figures and the result."""
    feats = season_to_date(decided_sides(games).where(F.col("points") != F.col("opp_points")))
    home = feats.where(F.col("home_away") == "HOME").select(
        "game_id", "season_id", "game_date", F.col("team_id").alias("home_team_id"),
        F.col("opp_team_id").alias("away_team_id"),
        (F.col("points") > F.col("opp_points")).cast("double").alias("home_won"),
        *[F.col(c).alias("home_" + c) for c in PRIOR_FEATURES])
    away = feats.where(F.col("home_away") == "AWAY").select(
        "game_id", *[F.col(c).alias("away_" + c) for c in PRIOR_FEATURES])
    return home.join(away, "game_id")


def fit_home_wins(examples: DataFrame, features: list[str]) -> PipelineModel:
    """A logistic model of ``home_won`` on the standardized features."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(labelCol="home_won", featuresCol="features", maxIter=50,
                           regParam=0.01)]).fit(examples)


def home_win_probability(model: PipelineModel, features: list[str]) -> Column:
    """The fitted probability that the home side wins, as arithmetic on the feature columns.

    The model is linear in the features, so its predictions need no vectors and
    no function objects that Spark would have to ship to its tasks.
    """
    scaler, logistic = model.stages[1], model.stages[2]
    score = F.lit(float(logistic.intercept))
    for name, weight, deviation in zip(features, logistic.coefficients, scaler.std):
        if deviation > 0:
            score = score + F.col(name) * F.lit(float(weight / deviation))
    return 1 / (1 + F.exp(-score))


def home_win_model(games: DataFrame, holdout_seasons: int = 1) -> DataFrame:
    """Fit a logistic model on earlier seasons; predict the latest ``holdout_seasons``.

    The examples (one row per game) are checkpointed once, because the
    optimizer reads its input on every iteration.

    Returns the held-out games with the predicted home-win probability and the
    actual result.
    """
    checkpoint_root(games.sparkSession)
    examples = home_win_examples(games).checkpoint(eager=True)
    cut = examples.select(F.max("season_id")).first()[0] - holdout_seasons
    features = [p + c for p in ("home_", "away_") for c in PRIOR_FEATURES]
    model = fit_home_wins(examples.where(F.col("season_id") <= cut), features)
    held_out = examples.where(F.col("season_id") > cut)
    return held_out.select("game_id", "season_id", "game_date", "home_team_id", "away_team_id",
                           home_win_probability(model, features).alias("p_home_win"),
                           F.col("home_won").cast("int").alias("home_won"))


def player_season_rates(fact: DataFrame) -> DataFrame:
    """Per player and season: minutes and points, rebounds and assists per minute."""
    agg = fact.groupBy("season_id", "player_id").agg(
        F.sum("min").alias("minutes"), F.sum("pts").alias("pts"), F.sum("reb").alias("reb"),
        F.sum("ast").alias("ast"))
    played = agg.where(F.col("minutes") > 0)
    return played.select("season_id", "player_id", "minutes",
                         *[(F.coalesce(F.col(c), F.lit(0.0)) / F.col("minutes")).alias(
                             f"{c}_per_min") for c in ("pts", "reb", "ast")])


def player_archetypes(fact: DataFrame, clusters: int = 4, seed: int = 7) -> DataFrame:
    """Cluster player seasons by standardized per-minute scoring, rebounding and passing."""
    checkpoint_root(fact.sparkSession)
    rates = player_season_rates(fact).checkpoint(eager=True)
    cols = ["pts_per_min", "reb_per_min", "ast_per_min"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=clusters, seed=seed, featuresCol="features", predictionCol="archetype")])
    model = pipeline.fit(rates)
    return model.transform(rates).select("season_id", "player_id", "minutes", *cols,
                                         F.col("archetype").cast("int").alias("archetype"))


def home_win_report(spark: SparkSession, root: str) -> DataFrame:
    return home_win_model(LandedData(spark, root).games)


def archetypes_report(spark: SparkSession, root: str) -> DataFrame:
    return player_archetypes(LandedData(spark, root).fct_player_games)
