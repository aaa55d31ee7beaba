"""Command-line interface to ``refresh`` a warehouse, ``stream`` into it, and ``list`` or ``run`` the built-in jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.nightly import refresh_incrementally
from tillhouse.plans.refresh import refresh
from tillhouse.plans.settings import Settings
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import build_session
from tillhouse.sources.invoice_csv import stream_files
from tillhouse.sources.serving import CatalogPublisher
from tillhouse.streaming import loads, marts, matching
from tillhouse.streaming.feeds import catch_up, stream_lines
from tillhouse.streaming.sinks import TRIGGER_INTERVAL

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("plans", "quality", "reports", "mining", "models", "streaming")

# Maps each stream name to the functions that start its streaming queries.
_STREAMS = {
    "bronze": [loads.ingest_files],
    "facts": [loads.append_facts],
    "product-history": [loads.version_products],
    "months": [marts.track_months],
    "days": [marts.track_days, marts.set_aside_late_lines],
    "top-products": [marts.track_top_products],
    "customers": [marts.track_customers],
    "distinct-lines": [matching.drop_copies],
    "quick-cancellations": [matching.alert_on_quick_cancellations],
}


def find_jobs() -> dict[str, Job]:
    """Return the public functions defined in each job package's ``jobs`` module, keyed by name."""
    modules = [import_module(f"tillhouse.{package}.jobs") for package in _JOB_PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command. Exceptions propagate so that the process exits with a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    warehouse_parser.add_argument(
        "--settings", help="a TOML file with names, labels and options"
    )

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[warehouse_parser],
        help="load CSV files and publish all tables",
    )
    refresh_parser.add_argument(
        "--input", required=True, help="a CSV file or a folder of them"
    )
    refresh_parser.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC).replace(microsecond=0),
        help="ISO time of the load, by default now; repeat that of a failed run to finish it",
    )
    refresh_parser.add_argument(
        "--incremental",
        action="store_true",
        help="add only new files, and keep earlier sales",
    )
    refresh_parser.set_defaults(command=_refresh)

    stream_parser = subparsers.add_parser(
        "stream",
        parents=[warehouse_parser],
        help="bring a live table up to date from a landing folder",
    )
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--input",
        required=True,
        help="the landing folder: CSV for bronze, otherwise typed Parquet",
    )
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every so often, such as '1 minute'"
    )
    stream_parser.set_defaults(command=_stream)

    subparsers.add_parser("list", help="describe the ready-made jobs").set_defaults(
        command=_list
    )

    run_parser = subparsers.add_parser("run", help="run a ready-made job")
    run_parser.add_argument("job", choices=find_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, rows are shown",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    run_parser.set_defaults(command=_run)
    return parser


def _refresh(options: argparse.Namespace) -> None:
    spark = _get_or_create_session()
    settings = _load_settings(options.settings)
    is_in_memory_catalog = (
        spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    )
    if is_in_memory_catalog and isinstance(settings.publisher, CatalogPublisher):
        log.warning(
            "The catalog is in memory: the tables are stored for good, but their names end with this run."
        )
    if options.incremental:
        refresh_incrementally(
            Warehouse(spark, options.warehouse, settings),
            options.input,
            options.load_time,
        )
    else:
        refresh(spark, options.input, options.warehouse, options.load_time, settings)


def _stream(options: argparse.Namespace) -> None:
    spark = _get_or_create_session()
    warehouse = Warehouse(spark, options.warehouse, _load_settings(options.settings))
    streams = [
        partial(start_stream, warehouse) for start_stream in _STREAMS[options.name]
    ]
    if options.name == "bronze":
        stream_df = stream_files(spark, options.input, warehouse.settings.csv_options)
    else:
        stream_df = stream_lines(spark, options.input)

    if options.every:
        spark.conf.set(TRIGGER_INTERVAL, options.every)
        for start_stream in streams:
            start_stream(stream_df)
        spark.streams.awaitAnyTermination()
    else:
        catch_up(stream_df, *streams)


def _list(_options: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        defaults = "".join(
            f" [{parameter}={default}]"
            for parameter, default in _get_default_parameters(job).items()
        )
        print(f"{name}{defaults}\n    {inspect.getdoc(job)}")


def _run(options: argparse.Namespace) -> None:
    job = find_jobs()[options.job]
    parameters = dict(_parse_parameter(job, assignment) for assignment in options.set)
    result_df = job(_get_or_create_session(), options.data, **parameters)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _parse_parameter(job: Job, assignment: str) -> tuple[str, object]:
    """Parse ``name=value``, converting the value to the type of the parameter's default."""
    name, _, raw_value = assignment.partition("=")
    defaults = _get_default_parameters(job)
    if name not in defaults:
        raise SystemExit(
            f"{job.__name__} has no parameter {name!r}; it has {list(defaults)}."
        )
    parameter_type = type(defaults[name])
    try:
        return name, getattr(parameter_type, "fromisoformat", parameter_type)(raw_value)
    except ValueError:
        raise SystemExit(
            f"{name} takes a value like {defaults[name]}, not {raw_value!r}."
        ) from None


def _get_default_parameters(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _load_settings(path: str | None) -> Settings:
    """Load TOML settings, or defaults if no path is given. Reads via Spark to support the same storage as the data."""
    if not path:
        return Settings()
    return Settings.from_toml(
        "\n".join(
            row.value
            for row in _get_or_create_session()
            .read.text(path, wholetext=True)
            .collect()
        )
    )


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()
