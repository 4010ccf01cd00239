"""Run the end-to-end jobs from the command line.

    python -m courtside.cli warehouse-build --landing hdfs:///landing/basketball

The session comes from the environment (spark-submit settings or defaults);
``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse

from courtside.plans import jobs, season_totals
from courtside.session import build_session

JOBS = {
    "game-ingest": jobs.run_game_ingest,
    "box-score-ingest": jobs.run_box_score_ingest,
    "seed-load": jobs.run_seed_load,
    "season-totals": season_totals.run_season_totals,
    "warehouse-build": jobs.warehouse_build,
    "check-suite": jobs.check_suite,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="courtside", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--landing", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"courtside-{args.job}")
    result = JOBS[args.job](spark, args.landing)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
