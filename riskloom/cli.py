"""Command-line interface for batch and streaming jobs."""

import argparse
import dataclasses
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom import plans
from riskloom.models.request_scorer import RequestScorer
from riskloom.runtime import get_session
from riskloom.sources.schemas import (
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
)
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table
from riskloom.streaming import scoring
from riskloom.streaming.drift import start_drift_monitor
from riskloom.streaming.payments import start_repayment_features
from riskloom.streaming.runner import read_file_stream

Job = Callable[..., DataFrame]

_REQUEST_STREAMS = {
    "scoring": scoring.start_scoring,
    "decision_counts": scoring.start_decision_counts,
    "latest_decisions": scoring.start_latest_decisions,
}
STREAMS = [*_REQUEST_STREAMS, "repayment_features", "drift_monitor"]


def find_jobs() -> dict[str, Job]:
    """Discover the public functions in ``riskloom.plans`` whose first parameters are ``spark, data_dir``."""
    jobs = {}
    for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(info.name), inspect.isfunction
        ):
            is_public = function.__module__ == info.name and not name.startswith("_")
            if is_public and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return jobs


def parse_options(job: Job, overrides: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` overrides into job keyword arguments. Values that are not valid JSON remain strings.

    ``name.field=value`` overrides one field of a dataclass parameter such as ``rules``, ``prices`` or ``learner``.
    """
    parameters = inspect.signature(job).parameters.values()
    options = {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}
    for override in overrides:
        key, _, text = override.partition("=")
        name, _, field = key.partition(".")
        if name not in options:
            raise ValueError(
                f"{job.__name__} has no option {name}; it has: {', '.join(options) or 'none'}"
            )
        if field and not (
            dataclasses.is_dataclass(options[name])
            and field in dataclasses.asdict(options[name])
        ):
            raise ValueError(f"The option {name} has no field {field}")
        options[name] = (
            dataclasses.replace(options[name], **{field: _value(text)})
            if field
            else _value(text)
        )
    if missing := [
        name for name, value in options.items() if value is inspect.Parameter.empty
    ]:
        raise ValueError(f"{job.__name__} needs --set {missing[0]}=...")
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments to ``python -m riskloom`` and run the requested command."""
    jobs = find_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "stream":
        _start_stream(args).awaitTermination()
    else:
        try:
            options = parse_options(jobs[args.job], args.set)
        except ValueError as error:
            parser.error(str(error))
        _run_job(jobs[args.job], args, options)


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit-risk analytics on Spark"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show all batch jobs")

    run = commands.add_parser(
        "run", help="run a batch job and show the start of its result"
    )
    run.add_argument("job", choices=job_names, metavar="job", help="a name from 'list'")
    run.add_argument("--data", required=True, help="the folder of input tables")
    run.add_argument("--output", required=True, help="the store for the job's outputs")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change an option of the job",
    )
    run.add_argument(
        "--keep-result",
        action="store_true",
        help="store the result even if the job has other outputs",
    )

    stream = commands.add_parser("stream", help="run a streaming job")
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--data",
        default=".",
        help="the folder with the model, or with the past applications",
    )
    stream.add_argument(
        "--output",
        required=True,
        help="the store for the stream's outputs and progress",
    )
    stream.add_argument(
        "--interval", help="keep running and look for files this often, e.g. '1 minute'"
    )
    return parser


def _value(text: str) -> Any:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _run_job(job: Job, args: argparse.Namespace, options: dict[str, Any]) -> None:
    store = Store(get_session(), args.output)
    name = f"{job.__name__}_result"
    output_args = [args.output] if "output" in inspect.signature(job).parameters else []
    result = job(store.spark, args.data, *output_args, **options)
    if args.keep_result or not output_args:
        result = store.write_table(name, result)
        print(f"The result is in {store.current(name)}")
    result.show()


def _start_stream(args: argparse.Namespace) -> StreamingQuery:
    spark = get_session()
    store = Store(spark, args.output)
    if args.stream == "repayment_features":
        payments = read_file_stream(spark, args.inbox, "installments_payments")
        return start_repayment_features(payments, store, args.interval)
    if args.stream == "drift_monitor":
        reference_df = read_table(spark, args.data, "application_train")
        current_df = read_file_stream(spark, args.inbox, "application_test")
        return start_drift_monitor(
            reference_df,
            current_df,
            APPLICATION_NUMERIC_COLUMNS,
            APPLICATION_STRING_COLUMNS,
            store,
            args.interval,
        )
    requests = read_file_stream(spark, args.inbox, "scoring_requests")
    scorer = RequestScorer.load(spark, args.data)
    return _REQUEST_STREAMS[args.stream](requests, scorer, store, args.interval)
