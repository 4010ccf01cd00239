"""Session helpers and the command line."""

from __future__ import annotations

import pytest

from courtside import cli
from courtside.session import checkpoint_root, run_token, scratch_path
from tests.conftest import tables_dir


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def getCheckpointDir(self):
        return None


class _SessionWithoutCheckpoints:
    conf = _Conf()
    sparkContext = _Context()


def test_checkpoint_root_is_read_not_invented():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_SessionWithoutCheckpoints())


def test_scratch_paths_are_fresh_and_below_the_checkpoint_root(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b
    assert a.startswith(checkpoint_root(spark) + "/courtside/x/")
    assert run_token() != run_token()


def test_cli_runs_a_job(spark, capsys):
    cli.main(["seed-load", "--landing", tables_dir("sf0.001"), "--show", "3"])
    assert "season_label" in capsys.readouterr().out
