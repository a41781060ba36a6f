"""Command-line interface: ``python -m barloom JOB [--settings FILE] [--data DIR] [--output DIR]``."""

import argparse
import dataclasses
import logging
import sys
from collections.abc import Sequence

from barloom.errors import BarloomError, SettingsError
from barloom.plans import JOBS
from barloom.plans.registry import JOBS_WITH_OUTPUTS
from barloom.session import session_builder
from barloom.settings import DEFAULT_SETTINGS, Settings
from barloom.sources.store import Outputs


def _build_parser() -> argparse.ArgumentParser:
    job_summaries = [
        f"  {name:<29}{job_fn.__doc__.splitlines()[0]}"
        for name, job_fn in sorted(JOBS.items())
    ]
    parser = argparse.ArgumentParser(
        prog="barloom",
        description="Market time-series analytics on Apache Spark.",
        epilog="jobs:\n" + "\n".join(job_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=sorted(JOBS), metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--settings", metavar="FILE", help="a TOML or JSON settings file"
    )
    parser.add_argument(
        "--data", dest="data_dir", metavar="DIR", help="the folder of landed tables"
    )
    parser.add_argument(
        "--output",
        dest="output_dir",
        metavar="DIR",
        help="where to keep tables and reports",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="how many result rows to print",
    )
    return parser


def _load_settings(args: argparse.Namespace) -> Settings:
    base_settings = Settings.load(args.settings) if args.settings else DEFAULT_SETTINGS
    overrides = {
        name: value
        for name in ("data_dir", "output_dir")
        if (value := getattr(args, name))
    }
    settings = dataclasses.replace(base_settings, **overrides)
    if not settings.data_dir:
        raise SettingsError("give --data, or data_dir in the settings file")
    if args.job in JOBS_WITH_OUTPUTS and not settings.output_dir:
        raise SettingsError(
            f"give --output, or output_dir in the settings file: {args.job} saves tables there"
        )
    return settings


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    try:
        settings = _load_settings(args)
        spark = session_builder(f"barloom {args.job}").getOrCreate()
        result_df = JOBS[args.job](spark, settings.data_dir, settings)
        if settings.output_dir:
            result_df = Outputs(spark, settings.output_dir).save(
                f"results/{args.job}", result_df
            )
        result_df.show(args.show, truncate=32)
    except BarloomError as error:
        print(f"barloom: {error}", file=sys.stderr)
        return 1
    return 0
