"""Daily temperatures for hotels: run one job over tables, or serve the streaming application."""

import argparse
import inspect
import json
import signal
from collections.abc import Sequence
from datetime import datetime, timedelta
from threading import Event
from typing import Any

from pyspark.sql import SparkSession

from innclime.plans.catalog import Job, get_jobs
from innclime.session import build_session
from innclime.sources.folders import Folder, scratch_scope
from innclime.sources.outputs import save_table
from innclime.sources.topics import open_topic
from innclime.streaming.hotel_daily import HotelDailyJob
from innclime.streaming.jobs import PUBLISH_INTERVAL


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    session_parser.add_argument(
        "--conf",
        type=_assignment,
        action="append",
        default=[],
        help="a Spark setting, KEY=VALUE",
    )

    parser = argparse.ArgumentParser(prog="innclime", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run = commands.add_parser(
        "run", parents=[session_parser], help="run one job over the input tables"
    )
    run.set_defaults(command=_run)
    run.add_argument("job", choices=get_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="the folder of the input tables")
    run.add_argument(
        "--out", help="the folder for the job's tables and state, or for its report"
    )
    run.add_argument(
        "--report", action="store_true", help="store the report beside the tables too"
    )
    run.add_argument(
        "--option",
        type=_assignment,
        action="append",
        default=[],
        help="a job option, NAME=VALUE",
    )

    serve = commands.add_parser(
        "serve", parents=[session_parser], help="run the streaming application"
    )
    serve.set_defaults(command=_serve)
    for topic in ("hotels", "days", "weather"):
        serve.add_argument(
            f"--{topic}", required=True, help="kafka://host:port/topic, or a folder"
        )
    serve.add_argument(
        "--out", required=True, help="the folder for state, table and quarantine"
    )
    serve.add_argument(
        "--publish-to", help="the output topic; by default a folder under --out"
    )
    serve.add_argument(
        "--every",
        type=float,
        default=PUBLISH_INTERVAL.total_seconds(),
        help="seconds between publications (default: %(default)s)",
    )
    serve.add_argument(
        "--once", action="store_true", help="stop when the input is caught up with"
    )
    serve.add_argument(
        "--reset", action="store_true", help="start with empty state and replay"
    )
    serve.add_argument("--strict", action="store_true", help="fail on a bad message")
    serve.add_argument(
        "--wall-clock", action="store_true", help="time records when they are read"
    )
    serve.add_argument(
        "--forget-after",
        type=lambda seconds: timedelta(seconds=float(seconds)),
        help="free join state, allowing records to trail the latest by so many seconds",
    )
    serve.add_argument(
        "--clean-output", action="store_true", help="keep a folder topic compact"
    )
    return parser


def _list(_: argparse.Namespace) -> None:
    for name, job in get_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    job = get_jobs()[arguments.job]
    options = {
        name: _parse_job_option(job, name, text) for name, text in arguments.option
    }
    writes_own_output = "out_dir" in inspect.signature(job).parameters
    if writes_own_output:
        options["out_dir"] = arguments.out

    spark = _create_session(arguments)
    with scratch_scope():
        result = job(spark, arguments.data, **options)
        if arguments.out and (arguments.report or not writes_own_output):
            result = save_table(result, Folder(spark, arguments.out) / arguments.job)
        result.show()


def _serve(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    inputs = (arguments.hotels, arguments.days, arguments.weather)
    job = HotelDailyJob.from_messages(
        Folder(spark, arguments.out),
        *(open_topic(spark, address).stream() for address in inputs),
        topic=open_topic(spark, arguments.publish_to) if arguments.publish_to else None,
        reset=arguments.reset,
        strict=arguments.strict,
        wall_clock=arguments.wall_clock,
        forget_after=arguments.forget_after,
        clean_output=arguments.clean_output,
    )
    if arguments.once:
        job.catch_up()
        return
    stop_event = Event()
    for signal_number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signal_number, lambda *_: stop_event.set())
    job.run_until(stop_event, timedelta(seconds=arguments.every))


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(arguments.master, dict(arguments.conf))


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_job_option(job: Job, name: str, text: str) -> Any:
    """Parse a job option, inferring its type from the parameter's default value."""
    parameters = inspect.signature(job).parameters.values()
    defaults = {
        p.name: timedelta(0) if p.annotation == timedelta | None else p.default
        for p in parameters
        if p.default is not p.empty
    }
    defaults.pop("out_dir", None)
    if name not in defaults:
        raise SystemExit(
            f"{job.__name__} has no option {name!r}, only {sorted(defaults)}"
        )
    try:
        match defaults[name]:
            case bool() | int() | float():
                return json.loads(text.lower())
            case datetime():
                return datetime.fromisoformat(text)
            case timedelta():
                return timedelta(seconds=float(text))
            case _:
                return text
    except ValueError as error:
        raise SystemExit(
            f"{name} takes a value like {defaults[name]}, not {text!r}"
        ) from error
