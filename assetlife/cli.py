"""The command line: list the jobs, or run one over a folder of tables."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from assetlife.plans.catalog import Job, all_jobs
from assetlife.session import build_session
from assetlife.sources.reports import read_reports
from assetlife.workspace import output_folder

_REPORT_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    jobs = all_jobs()
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; 'list' shows them all")
    job = jobs[args.job]
    defaults = _get_optional_parameters(job)
    if args.command == "describe":
        print(inspect.getdoc(job))
        for name, default in defaults.items():
            print(f"  --set {name}={json.dumps(default, default=lambda _: None)}")
        return

    settings = dict(args.settings)
    if args.output:
        settings["output"] = args.output
    unknown_params = sorted(set(settings) - set(defaults))
    if unknown_params:
        parser.error(
            f"{args.job} takes {list(defaults) or 'no parameters'}, not {unknown_params}"
        )
    _run_job(build_session(args.master), job, args.tables, settings, args.result)


def _run_job(
    spark: SparkSession,
    job: Job,
    tables_dir: str,
    settings: dict,
    result_path: str | None,
) -> None:
    if "output" in _get_optional_parameters(job):
        settings["output"] = output_folder(spark, settings.get("output"))
    result_df = job(spark, tables_dir, **settings)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()
    if "output" in settings:
        for name, report_df in read_reports(spark, settings["output"]).items():
            print(f"Report {name}:")
            report_df.orderBy(report_df.columns).show(_REPORT_ROWS, truncate=False)
        print(f"The job's files are in {settings['output']}")


def _get_optional_parameters(job: Job) -> dict[str, object]:
    """Return a job's optional keyword-only parameters and their defaults."""
    return job.__kwdefaults__ or {}


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="assetlife", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="show what a job does and its parameters"
    )
    describe_parser.add_argument("job")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job")
    run_parser.add_argument("tables", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--result", help="write the result to this new folder instead of showing it"
    )
    run_parser.add_argument(
        "--output", help="the folder for the job's stored tables, models and reports"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    run_parser.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text",
    )
    return parser
