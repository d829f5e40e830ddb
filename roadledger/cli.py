"""Command-line interface to list jobs, run batch or streaming jobs, and query the tables in SQL."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from roadledger import plans
from roadledger.runtime.session import get_session
from roadledger.sources.tables import register_views
from roadledger.streaming.launch import STREAM_JOBS

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in `roadledger.plans` that take a session and a `data_dir`."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in vars(module).items():
            is_module_function = (
                inspect.isfunction(function) and function.__module__ == module.__name__
            )
            if (
                is_module_function
                and not name.startswith("_")
                and "data_dir" in function.__annotations__
            ):
                jobs[name] = function
    return jobs


def parse_settings(job: Job, settings: Sequence[str]) -> dict[str, Any]:
    """Parse `name=value` strings into keyword arguments using the job's type hints.

    Repeat a setting to pass multiple values to a list or sequence parameter.
    """
    hints = get_type_hints(job)
    parameters = inspect.signature(job).parameters
    allowed = list(parameters)[2:]
    arguments = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in allowed:
            raise ValueError(
                f"{job.__name__} takes {allowed or 'no settings'}, not {name}"
            )
        value_type = (get_args(hints[name]) or [hints[name]])[0]
        value = (
            date.fromisoformat(raw_value)
            if value_type is date
            else value_type(raw_value)
        )
        is_sequence = get_origin(hints[name]) in (list, Sequence)
        arguments[name] = [*arguments.get(name, []), value] if is_sequence else value
    required = {
        name for name in allowed if parameters[name].default is inspect.Parameter.empty
    }
    if missing := required - set(arguments):
        raise ValueError(f"{job.__name__} needs {sorted(missing)}")
    return arguments


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. `argv` defaults to the process's command-line arguments."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    match options.command:
        case "list":
            _print_summaries("run", discover_jobs())
            _print_summaries(
                "stream", {name: job.function for name, job in STREAM_JOBS.items()}
            )
        case "run":
            job = discover_jobs()[options.job]
            try:
                arguments = parse_settings(job, options.settings)
            except ValueError as error:
                parser.error(str(error))
            _output_result(
                job(get_session(options.job), options.data_dir, **arguments), options
            )
        case "sql":
            spark = get_session("sql")
            register_views(spark, options.data_dir)
            _output_result(spark.sql(options.query), options)
        case "stream":
            trigger = (
                {"processingTime": options.every}
                if options.every
                else {"availableNow": True}
            )
            directories = (options.data_dir, options.inbox, options.output_dir)
            query = STREAM_JOBS[options.job].start(
                get_session(options.job), *directories, **trigger
            )
            query.awaitTermination()


def _print_summaries(command: str, functions: Mapping[str, Callable]) -> None:
    for name, function in functions.items():
        print(f"{command:8}{name:30}{inspect.getdoc(function).splitlines()[0]}")


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.explain:
        result.explain("formatted")
    elif options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadledger", description="A traffic-police registry."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run a batch job and show its first rows")
    sql = commands.add_parser("sql", help="run Spark SQL over the six tables")
    stream = commands.add_parser("stream", help="start or resume a streaming job")

    run.add_argument("job", choices=discover_jobs(), metavar="job")
    stream.add_argument("job", choices=STREAM_JOBS, metavar="job")
    for command in (run, sql, stream):
        command.add_argument("data_dir", help="a folder of Parquet tables, or a store")
    for command in (run, sql):
        output_group = command.add_mutually_exclusive_group()
        output_group.add_argument(
            "--save", metavar="FOLDER", help="write all rows to a new folder"
        )
        output_group.add_argument(
            "--explain", action="store_true", help="show the result's plan"
        )
    run.add_argument(
        "settings", nargs="*", metavar="name=value", help="e.g. output_dir=/registry"
    )
    sql.add_argument("query")
    stream.add_argument(
        "inbox", help="Parquet files arrive here, in a subfolder per table"
    )
    stream.add_argument("output_dir", help="the store to keep current")
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )
    return parser
