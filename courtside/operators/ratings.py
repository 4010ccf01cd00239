"""Team ratings per season: simple rating (SRS), PageRank of wins, and Elo.

Spark does the heavy part: it reduces every season's games to a small table of
(team, opponent) counts and margins, whose size is bounded by the number of
teams squared, not by the number of games. One Python task per season then
solves the season's small system exactly with numpy. Elo is sequential by
definition (each game uses the ratings left by the previous one), so each
season's games, one compact row per game, stream in order through one task,
which holds the current ratings only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import ship_by_value

SRS_SCHEMA = "season_id bigint, team_id bigint, games bigint, avg_margin double, rating double"
PAGERANK_SCHEMA = "season_id bigint, team_id bigint, rank double"
ELO_SCHEMA = "season_id bigint, team_id bigint, games bigint, rating double"


def _connected(teams: list, pairs: list[tuple]) -> bool:
    index = {t: i for i, t in enumerate(teams)}
    parent = list(range(len(teams)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i
    for a, b in pairs:
        ra, rb = find(index[a]), find(index[b])
        if ra != rb:
            parent[ra] = rb
    return len({find(i) for i in range(len(teams))}) <= 1


def solve_srs(pairs: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one season from (team_id, opp_team_id, games, margin_sum) rows.

    r_t = avg_margin_t + sum_o (games_to / games_t) * r_o, with the ratings
    summing to zero; null ratings when the season's game graph is split.
    """
    season = pairs["season_id"].iloc[0]
    teams = sorted(set(pairs["team_id"]) | set(pairs["opp_team_id"]))
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    games = np.zeros(n)
    margin = np.zeros(n)
    counts = np.zeros((n, n))
    for t, o, g, m in zip(pairs["team_id"], pairs["opp_team_id"], pairs["games"],
                          pairs["margin_sum"]):
        counts[idx[t], idx[o]] += g
        games[idx[t]] += g
        margin[idx[t]] += m
    avg_margin = margin / games
    if _connected(teams, list(zip(pairs["team_id"], pairs["opp_team_id"]))):
        system = np.vstack([np.eye(n) - counts / games[:, None], np.ones((1, n))])
        rating = np.linalg.lstsq(system, np.append(avg_margin, 0.0), rcond=None)[0]
    else:
        rating = np.full(n, np.nan)
    return pd.DataFrame({"season_id": season, "team_id": teams, "games": games.astype("int64"),
                         "avg_margin": avg_margin, "rating": rating})


def solve_pagerank(edges: pd.DataFrame, damping: float = 0.85) -> pd.DataFrame:
    """Stationary PageRank of one season from (loser, winner, weight) rows.

    Teams without losses spread their rank evenly over all teams. Solved as
    a linear system, so the answer is exact rather than iterated.
    """
    season = edges["season_id"].iloc[0]
    teams = sorted(set(edges["loser"]) | set(edges["winner"]))
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    weight = np.zeros((n, n))
    for lo, wi, w in zip(edges["loser"], edges["winner"], edges["weight"]):
        weight[idx[lo], idx[wi]] += w
    out = weight.sum(axis=1)
    transition = np.where(out[:, None] > 0, weight / np.where(out > 0, out, 1)[:, None], 1.0 / n)
    system = np.eye(n) - damping * transition.T
    rank = np.linalg.solve(system, np.full(n, (1 - damping) / n))
    rank = rank / rank.sum()
    return pd.DataFrame({"season_id": season, "team_id": teams, "rank": rank})


def replay_elo(batches: Iterator[pd.DataFrame], start: float, k: float) -> Iterator[pd.DataFrame]:
    """Replay games that come season by season and in order; only current ratings are held."""
    season, rating, played = None, {}, {}

    def table() -> pd.DataFrame:
        teams = sorted(rating)
        return pd.DataFrame({"season_id": season, "team_id": teams, "games": [played[t] for t in teams],
                             "rating": [rating[t] for t in teams]})

    for games in batches:
        for now, a, b, a_won in zip(games["season_id"], games["team_a"], games["team_b"], games["a_won"]):
            if now != season:
                if rating:
                    yield table()
                season, rating, played = now, {}, {}
            ra, rb = rating.get(a, start), rating.get(b, start)
            change = k * ((1.0 if a_won else 0.0) - 1.0 / (1.0 + 10.0 ** ((rb - ra) / 400.0)))
            rating[a], rating[b] = ra + change, rb - change
            played[a], played[b] = played.get(a, 0) + 1, played.get(b, 0) + 1
    if rating:
        yield table()


def _ship() -> None:
    import courtside.operators.ratings as module
    ship_by_value(module)


def srs_ratings(sides: DataFrame) -> DataFrame:
    """SRS per season from decided game sides (team, opponent, points, opp_points)."""
    _ship()
    pairs = sides.groupBy("season_id", "team_id", "opp_team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.col("points") - F.col("opp_points")).cast("double").alias("margin_sum"))
    return pairs.groupBy("season_id").applyInPandas(solve_srs, SRS_SCHEMA)


def win_pagerank(sides: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank per season over loser-to-winner edges of decided games."""
    _ship()
    losses = sides.where(F.col("points") < F.col("opp_points"))
    edges = losses.groupBy("season_id", F.col("team_id").alias("loser"),
                           F.col("opp_team_id").alias("winner")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    return edges.groupBy("season_id").applyInPandas(
        lambda pdf: solve_pagerank(pdf, damping), PAGERANK_SCHEMA)


def elo_ratings(games: DataFrame, start: float = 1500.0, k: float = 20.0) -> DataFrame:
    """End-of-season Elo from one row per decided game:
    (season_id, game_date, game_no, team_a, team_b, a_won)."""
    _ship()
    ordered = (games.where("season_id IS NOT NULL").repartition("season_id")
               .sortWithinPartitions("season_id", "game_date", "game_no"))
    return ordered.mapInPandas(lambda batches: replay_elo(batches, start, k), ELO_SCHEMA)
