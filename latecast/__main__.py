"""Run a delay-prediction experiment from the command line."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from latecast.columns import FOLDS, SEED, TEST_FRACTION
from latecast.experiments.runner import MODES, run_experiment, run_suite
from latecast.experiments.workbench import ExperimentSettings
from latecast.models.grid import GRIDS
from latecast.session import build_session
from latecast.sources.trip_input import FORMATS, read_trips

ALL_MODES = "all"


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="latecast", description=__doc__)
    add_arg = parser.add_argument
    add_arg("trips", help="labelled trips: a CSV or Parquet path, or a table name")
    add_arg("output", help="the folder for models, reports and the run history")
    add_arg(
        "--mode",
        choices=[*MODES, ALL_MODES],
        default="train",
        help="'all' resumes after a stop",
    )
    add_arg(
        "--format",
        choices=FORMATS,
        help="default: csv for a .csv path, otherwise parquet",
    )
    add_arg("--grid", choices=GRIDS, default="standard")
    add_arg(
        "--outside-boosters",
        action="store_true",
        help="also search those that are installed",
    )
    add_arg(
        "--features",
        nargs="+",
        help="default: every column but ids, raw times and outcomes",
    )
    add_arg("--test-share", type=float, default=TEST_FRACTION)
    add_arg("--folds", type=int, default=FOLDS)
    add_arg("--seed", type=int, default=SEED)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("latecast").setLevel(logging.INFO)
    grid = GRIDS[args.grid]
    settings = ExperimentSettings(
        grid=grid.with_installed_boosters() if args.outside_boosters else grid,
        features=args.features,
        test_share=args.test_share,
        folds=args.folds,
        seed=args.seed,
    )
    bad_lines_dir = f"{args.output}/bad_lines"
    trips_df = read_trips(build_session(), args.trips, args.format, bad_lines_dir)
    if args.mode == ALL_MODES:
        results_df = run_suite(trips_df, args.output, settings=settings)
    else:
        results_df = run_experiment(trips_df, args.output, args.mode, settings).table
    results_df.show(100, truncate=40)


if __name__ == "__main__":
    main()
