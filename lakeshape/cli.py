"""Command-line interface for running jobs by name."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from lakeshape.jobs import JOBS
from lakeshape.session import build_session
from lakeshape.sources.lake import Lake

log = logging.getLogger(__name__)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_json_or_string(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakeshape", description="Land, clean and publish data with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe = subparsers.add_parser(
        "describe", help="say what a job does and which options it takes"
    )
    manifest = subparsers.add_parser(
        "manifest", help="show a lake's latest publications"
    )
    manifest.add_argument("lake")
    manifest.add_argument("--rows", type=int, default=50)
    run = subparsers.add_parser("run", help="run a job")
    for subparser in (describe, run):
        subparser.add_argument("job")
    run.add_argument(
        "source",
        help="a folder of Parquet tables, database:NAME, or a streaming job's inbox",
    )
    run.add_argument("--lake", help="the root folder that the job writes under")
    run.add_argument(
        "--output",
        help="a new folder for the job's result, as Parquet; without it, a preview is shown",
    )
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    run.add_argument(
        "--option",
        help="one of the job's options, as JSON or plain text",
        **key_value_kwargs,
    )
    run.add_argument("--conf", help="a Spark or library setting", **key_value_kwargs)
    return parser


def _get_option_defaults(job: Callable) -> dict[str, object]:
    """Map a job's parameter names to their defaults, skipping the session and source parameters."""
    return {
        param.name: param.default
        for param in list(inspect.signature(job).parameters.values())[2:]
    }


def _run_job(
    job: Callable, options: dict[str, object], args: argparse.Namespace
) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(settings=dict(args.conf))
    if "lake" in _get_option_defaults(job):
        options["lake"] = Lake.open(spark, args.lake or options.get("lake")).root
        log.info("The lake is %s", options["lake"])
    result_df = job(spark, args.source, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """List, describe or run jobs, or show the manifest of published datasets."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:30}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in jobs.items()
            )
        )
        return
    if args.command == "manifest":
        manifest_df = Lake.open(build_session(), args.lake).manifest()
        manifest_df.orderBy("finished_at", "dataset", ascending=[False, True]).show(
            args.rows, truncate=False
        )
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; see 'lakeshape list'")
    job = jobs[args.job]
    if args.command == "describe":
        print(inspect.getdoc(job))
        for name, default in _get_option_defaults(job).items():
            print(f"  {name} (default {getattr(default, '__name__', repr(default))})")
        return
    options = {name: _parse_json_or_string(value) for name, value in args.option}
    if unknown_options := sorted(options.keys() - _get_option_defaults(job).keys()):
        parser.error(f"{args.job} has no option {', '.join(unknown_options)}")
    _run_job(job, options, args)
