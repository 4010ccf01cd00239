"""The history of game rows equals its SQL for batches out of order, repeated and restarted."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtside.session import scratch_path
from courtside.sources.landed import read_landed
from courtside.streaming.row_history import ROW_HISTORY_SQL, GameRowHistory
from tests.compare import assert_matches_sql
from tests.conftest import tables_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_of_late_and_repeated_batches(spark, duck, name):
    root = tables_dir(name)
    rows = read_landed(spark, root, "game_log")
    early = F.col("landed_at") < F.lit("2020-01-01").cast("timestamp")
    path = scratch_path(spark, "row_history")
    store = GameRowHistory(spark, path)
    assert store.apply_batch("late", rows.where(~early))
    store.merge(rows.where(~early).limit(50))
    store = GameRowHistory(spark, path)
    assert not store.apply_batch("late", rows.where(~early))
    assert store.apply_batch("early", rows.where(early))
    assert_matches_sql(store.history(), duck(root), ROW_HISTORY_SQL)
