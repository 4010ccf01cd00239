"""CSV export of the season reports and the dated team dimension."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from courtside.plans import dated_names, exports
from tests.compare import assert_matches_sql
from tests.conftest import tables_dir


def test_csv_keeps_every_value(spark, tmp_path):
    texts = ["plain", None, "", " outer space ", 'say "hi", \\ "', "two\nlines", "a\r\nb", "lone\rreturn", "Łukasz Jović",
             "#1", '"', "\\", "null", "NaN"]
    numbers = [0.1 + 0.2, None, -0.0, 1e-300, 1.7976931348623157e308, 1 / 3]
    rows = [(i, t, numbers[i % len(numbers)]) for i, t in enumerate(texts)]
    schema = "player_id long, `a name` string, x double"
    back = exports.export_csv(spark.createDataFrame(rows, schema).repartition(3), str(tmp_path / "t"))
    assert sorted((int(i), t, x) for i, t, x in back.collect()) == rows
    for file in (tmp_path / "t").glob("*.csv"):
        assert file.read_text().startswith("player_id,a name,x\n")


def test_reports_load_back_from_csv(spark, duck):
    root = tables_dir("sf0.001")
    back = exports.report_csv_export(spark, root)
    assert_matches_sql(back, duck(root), exports.REPORT_CSV_SQL)
    assert not any(math.isnan(r.total_points) for r in back.collect() if r.total_points is not None)


def test_dated_team_names_match_sql(spark, duck):
    root = tables_dir("sf0.01")
    assert_matches_sql(dated_names.dated_team_names(spark, root), duck(root), dated_names.DATED_TEAM_NAMES_SQL)


def test_returning_names_start_new_periods(spark):
    day = lambda n: dt.date(2020, 1, n)
    rows = [("9", 1, "Old", day(1)), ("10", 1, "New", day(5)), ("9", 1, "Old", day(5)), ("11", 1, "New", day(7)),
            ("12", 1, "Old", day(9)), ("13", None, "None", day(9))]
    union = spark.createDataFrame(rows, "game_id string, team_id long, team_name string, game_date date")
    periods = sorted(tuple(r) for r in dated_names.team_name_periods(union).collect())
    assert periods == [(1, "New", day(5), day(8)), (1, "Old", day(1), day(4)), (1, "Old", day(9), None)]
