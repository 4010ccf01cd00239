"""Players matched by name, on made-up rows."""

from __future__ import annotations

from courtside.plans import audits
from courtside.schemas import PLAYERS_DDL

UNKNOWN_DDL = "PLAYER_ID bigint, lines bigint, games bigint, names array<string>"


def test_names_match_without_accents_case_and_spaces(spark):
    listed = [(1, "Łukasz  Ćosić"), (2, " lukasz cosic "), (2, "LUKASZ COSIC"), (3, "Lukasz Cosic Jr."), (4, "Ana Núñez"),
              (5, None), (6, ""), (7, "Ana Nunez"), (7, "Somebody Else")]
    players = spark.createDataFrame([(i, name, None, None, True) for i, name in listed], PLAYERS_DDL)
    unknown = spark.createDataFrame([
        (90, 3, 1, ["Lukasz Cosić", "Łukasz Cosic"]), (91, 1, 1, ["Lukasz Cosic jr."]), (92, 1, 1, ["Ana\tNUÑez", "Nobody"]),
        (93, 1, 1, ["Nobody"]), (94, 1, 1, [])], UNKNOWN_DDL)
    found = sorted(map(tuple, audits.player_matches(unknown, players).collect()), key=repr)
    assert found == sorted([(90, 1, 2), (90, 2, 2), (91, 3, 1), (92, 4, 2), (92, 7, 2), (93, None, 0), (94, None, 0)], key=repr)


def test_no_unknown_players(spark):
    players = spark.createDataFrame([], PLAYERS_DDL)
    assert audits.player_matches(spark.createDataFrame([], UNKNOWN_DDL), players).count() == 0
