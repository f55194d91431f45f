"""Command-line interface: ``python -m shelfcast JOB --data FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from shelfcast.errors import ShelfcastError
from shelfcast.jobs import JOBS
from shelfcast.session import create_session
from shelfcast.settings import DEFAULTS, Settings, from_document

# Job-specific CLI options, keyed by the job's parameter name.
_OPTIONS = {
    "output_dir": (
        "--output",
        {
            "help": "folder to publish to; a new one under spark.checkpoint.dir by default"
        },
    ),
    "prepared_dir": (
        "--prepared",
        {"help": "output folder of data_preparation_run, to train on its splits"},
    ),
    "backtest_dir": ("--backtest", {"help": "output folder of expanding_backtest"}),
    "reference_dir": (
        "--reference",
        {"help": "output folder of build_drift_reference"},
    ),
    "monitoring_dir": (
        "--monitoring",
        {"help": "output folder of daily_monitoring_run"},
    ),
    "history_dir": (
        "--history",
        {"help": "data folder from which the first run fixes its baseline"},
    ),
    "skus": ("--skus", {"nargs": "+", "help": "only these SKUs"}),
    "origin": (
        "--origin",
        {"type": date.fromisoformat, "help": "the origin to check at"},
    ),
    "version": ("--version", {"help": "the registered version to check"}),
    "export_csv": (
        "--export-csv",
        {"action": "store_true", "help": "also write the panels as gzip CSV"},
    ),
    "recorded_dir": (
        "--recorded",
        {"help": "fail unless the digests equal those published in this folder"},
    ),
    "trial_no": ("--trial", {"type": int, "help": "fail unless this trial passes"}),
    "run_id": ("--run-id", {"help": "name of the run; the same name resumes it"}),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        "shelfcast", description="Weekly demand forecasting and monitoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--save",
            metavar="NEW_FOLDER",
            help="write the result as Parquet instead of showing it",
        )
        if "settings" in parameters:
            subparser.add_argument(
                "--settings", type=Path, help="JSON file with the settings to change"
            )
            subparser.add_argument(
                "--strict",
                action="store_true",
                help="fail on faults instead of reporting them",
            )
        for parameter, (flag, options) in _OPTIONS.items():
            if parameter in parameters:
                subparser.add_argument(
                    flag, dest=parameter, default=argparse.SUPPRESS, **options
                )
    return parser


def _get_job_options(arguments: argparse.Namespace) -> dict:
    options = {
        name: value for name, value in vars(arguments).items() if name in _OPTIONS
    }
    if "settings" in arguments:
        overrides = (
            json.loads(arguments.settings.read_text(encoding="utf-8"))
            if arguments.settings
            else {}
        )
        settings = from_document(Settings, overrides, DEFAULTS)
        options["settings"] = replace(
            settings, strict=settings.strict or arguments.strict
        )
    return options


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status, which is 1 on a ``ShelfcastError``."""
    arguments = build_parser().parse_args(argv)
    try:
        options = _get_job_options(arguments)
        result_df = JOBS[arguments.job](create_session(), arguments.data, **options)
    except ShelfcastError as error:
        print(f"{arguments.job}: {error}", file=sys.stderr)
        return 1
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(30, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
