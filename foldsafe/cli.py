"""Command-line interface: `python -m foldsafe JOB --input FOLDER --output FOLDER`."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from foldsafe.errors import FoldsafeError
from foldsafe.jobs import JOBS, Job
from foldsafe.models.recipes import FULL_BUDGET, QUICK_BUDGET, TrainingBudget
from foldsafe.plans.release.stages import STAGES
from foldsafe.session import start_session
from foldsafe.sources.tables import find_input_dir
from foldsafe.sources.workspace import Workspace

logger = logging.getLogger("foldsafe")


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.add_argument(
        "--input",
        nargs="+",
        required=True,
        metavar="FOLDER",
        help="where the input tables lie; of several, the first with both manifests is used",
    )
    subparser.add_argument(
        "--output", required=True, metavar="FOLDER", help="where outputs are kept"
    )
    subparser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for Spark",
    )
    job_params = inspect.signature(job).parameters
    if "effort" in job_params:
        subparser.add_argument(
            "--quick", action="store_true", help="use few trees and seeds"
        )
        subparser.add_argument(
            "--max-trees", type=int, metavar="N", help="the most trees per model"
        )
    if {"effort", "seeds"} & job_params.keys():
        subparser.add_argument(
            "--seeds", type=int, nargs="+", help="those of the repeated trainings"
        )
    if "strict" in job_params:
        subparser.add_argument(
            "--report-only", action="store_true", help="exit 0 if a gate fails"
        )
    if "stages" in job_params:
        subparser.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "foldsafe", description="Run one job and store its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        _add_options(subparser, job)
    return parser


def _resolve_effort(args: argparse.Namespace) -> TrainingBudget:
    preset = QUICK_BUDGET if args.quick else FULL_BUDGET
    seeds = tuple(args.seeds or preset.seeds)
    return replace(preset, seeds=seeds, max_trees=args.max_trees or preset.max_trees)


def _get_job_options(job: Job, args: argparse.Namespace) -> dict:
    job_params = inspect.signature(job).parameters
    options = {}
    if "output_dir" in job_params:
        options["output_dir"] = args.output
    if "effort" in job_params:
        options["effort"] = _resolve_effort(args)
    if "seeds" in job_params and args.seeds:
        options["seeds"] = args.seeds
    if "report_only" in args:
        options["strict"] = not args.report_only
    if "stages" in args:
        options["stages"] = args.stages
    return options


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run a job and write to `results/<job>`; return 1 on bad input or a failed quality gate."""
    args = _build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = start_session(args.master, dict(args.conf))
    try:
        input_dirs = args.input
        data_dir = (
            input_dirs[0] if len(input_dirs) == 1 else find_input_dir(spark, input_dirs)
        )
        result_df = job(spark, data_dir, **_get_job_options(job, args))
        Workspace(spark, args.output).write_table(
            f"results/{args.job}", result_df
        ).show()
    except FoldsafeError as error:
        logger.error("%s", error)
        return 1
    return 0
