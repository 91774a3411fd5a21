"""Run a job, a stream or a report from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle import plans
from tabcycle.errors import DataQualityError
from tabcycle.plans.cover import exports, feed
from tabcycle.plans.cover.exploration import profile_plots
from tabcycle.plans.cover.schema import REPLY_SCHEMA
from tabcycle.plans.cover.serving import (
    score_instance_requests,
    score_positional_requests,
)
from tabcycle.plans.cover.training import (
    compare_preparations,
    retrain_on_feed,
    train_cover_forest,
    train_with_growing_vocabulary,
)
from tabcycle.plans.encounters.exploration import profile_csv
from tabcycle.plans.encounters.layers import ingest_csv
from tabcycle.plans.encounters.serving import (
    score_any_readmission_requests,
    score_readmission_requests,
)
from tabcycle.plans.encounters.training import crown_forest_from_csv, ingest_and_promote
from tabcycle.plans.listings import layers
from tabcycle.plans.listings.retraining import retrain_on_drift
from tabcycle.plans.listings.schema import RAW_SCHEMA
from tabcycle.plans.listings.serving import score_price_requests, sort_price_requests
from tabcycle.plans.models.inputs import check_inputs
from tabcycle.plans.penguins.loading import load_landed_csv, refresh_curated
from tabcycle.plans.penguins.search import search_families
from tabcycle.plans.penguins.serving import (
    score_encoded_requests,
    score_species_requests,
)
from tabcycle.plans.penguins.training import refresh_and_train
from tabcycle.plans.serving.schema import LOG_SCHEMA, REQUEST_SCHEMA
from tabcycle.session import STREAM_SETTINGS, build_session
from tabcycle.sources.csv import CsvSource
from tabcycle.sources.landed import audit_source_folder
from tabcycle.sources.tables import Workspace
from tabcycle.streaming.dedup import stream_first_requests
from tabcycle.streaming.feed import stream_encode, stream_ingest
from tabcycle.streaming.gate import stream_listing_gate
from tabcycle.streaming.monitor import stream_monitor
from tabcycle.streaming.scoring import stream_price_answers
from tabcycle.streaming.triggers import run_available_now, landed_files

MAX_DISPLAY_ROWS = 20

Runner = Callable[[Callable, SparkSession, argparse.Namespace], DataFrame]


def _build_csv_source(arguments: argparse.Namespace) -> CsvSource:
    return CsvSource(
        arguments.input,
        arguments.columns and arguments.columns.split(","),
        arguments.multi_line,
    )


def _from_csv(
    job: Callable, spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    return job(_build_csv_source(arguments), Workspace(spark, arguments.output))


def _csv_to_csv(
    job: Callable, spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    return job(spark, _build_csv_source(arguments), arguments.output)


def _get_job_options(job: Callable, arguments: argparse.Namespace) -> dict[str, str]:
    return {
        name: getattr(arguments, name)
        for name in OPTIONS
        if name in inspect.signature(job).parameters
    }


def _from_parquet(
    job: Callable, spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    return job(
        spark.read.parquet(arguments.input),
        Workspace(spark, arguments.output),
        **_get_job_options(job, arguments),
    )


def _from_requests(
    job: Callable, spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    """Run a job on one service's requests. A table without a `service` column is treated as single-service."""
    requests = spark.read.parquet(arguments.input)
    if "service" in requests.columns:
        if arguments.service is None:
            raise DataQualityError(
                "The table holds the requests of several services; choose one with --service."
            )
        requests = requests.filter(F.col("service") == arguments.service)
    options = _get_job_options(job, arguments)
    if "inside" in options:
        options["inside"] = options["inside"] or ENVELOPES.get(arguments.service)
    return job(requests, Workspace(spark, arguments.output), **options)


# Job parameters with these names are exposed as CLI options.
OPTIONS = {
    "inside": "the key of the object that holds a body's fields; by default, as the service sends them",
    "model_name": "the registered model",
    "store": "a JDBC URL or a folder for the tables; by default, the workspace",
}
# The default service per command, and the envelope key under which a service nests its named fields.
SERVICES = {
    "birds-score": "species",
    "plots-score": "cover",
    "plots-score-many": "cover_batch",
    "stays-score": "readmission",
    "listings-validate": "price",
    "listings-score": "price",
}
ENVELOPES = {"readmission": "features"}
JOBS: dict[str, tuple[Callable, Runner]] = {
    "birds-load-landed": (load_landed_csv, _from_parquet),
    "birds-refresh": (refresh_curated, _from_csv),
    "birds-train": (refresh_and_train, _from_csv),
    "birds-search": (search_families, _from_csv),
    "birds-score": (score_species_requests, _from_requests),
    "birds-score-encoded": (score_encoded_requests, _from_requests),
    "plots-convert": (exports.convert_wide_csv, _csv_to_csv),
    "plots-export": (exports.export_datasets, _csv_to_csv),
    "plots-profile": (profile_plots, _from_parquet),
    "plots-encode": (feed.prepare_encoded, _from_parquet),
    "plots-standardize": (feed.prepare_standardized, _from_parquet),
    "plots-compare": (compare_preparations, _from_parquet),
    "plots-train": (train_cover_forest, _from_parquet),
    "plots-train-growing": (train_with_growing_vocabulary, _from_parquet),
    "plots-retrain": (retrain_on_feed, _from_parquet),
    "plots-score": (score_positional_requests, _from_requests),
    "plots-score-many": (score_instance_requests, _from_requests),
    "stays-profile": (profile_csv, _from_csv),
    "stays-ingest": (ingest_csv, _from_csv),
    "stays-promote": (ingest_and_promote, _from_csv),
    "stays-crown-forest": (crown_forest_from_csv, _from_csv),
    "stays-score": (score_readmission_requests, _from_requests),
    "stays-score-any": (score_any_readmission_requests, _from_requests),
    "listings-land": (layers.land_replies, _from_parquet),
    "listings-flatten": (layers.flatten_listings, _from_parquet),
    "listings-clean": (layers.build_clean_layer, _from_parquet),
    "listings-retrain": (retrain_on_drift, _from_parquet),
    "listings-validate": (sort_price_requests, _from_requests),
    "listings-score": (score_price_requests, _from_requests),
    "models-check-inputs": (check_inputs, _from_requests),
}
# Each streaming job with the schema of its input files.
STREAMS: dict[str, tuple[Callable, str]] = {
    "stream-plots-land": (stream_ingest, REPLY_SCHEMA),
    "stream-plots-encode": (stream_encode, REPLY_SCHEMA),
    "stream-listings-gate": (stream_listing_gate, RAW_SCHEMA),
    "stream-requests-dedup": (stream_first_requests, REQUEST_SCHEMA),
    "stream-requests-price": (stream_price_answers, REQUEST_SCHEMA),
    "stream-log-monitor": (stream_monitor, LOG_SCHEMA),
}


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public `(spark, data_dir)` functions in `plans`, excluding the `read_*` table readers."""
    modules = [
        import_module(info.name)
        for info in walk_packages(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if "data_dir" in inspect.signature(function).parameters
        and not name.startswith(("_", "read_"))
    }


def _run_stream(
    job: Callable, schema: str, spark: SparkSession, arguments: argparse.Namespace
) -> None:
    stream_df = landed_files(
        spark, arguments.input, schema, arguments.format, arguments.files_per_trigger
    )
    writer = job(stream_df, Workspace(spark, arguments.output))
    if arguments.every is None:
        run_available_now(writer)
    else:
        writer.trigger(processingTime=arguments.every).start().awaitTermination()


def _run_report(
    report: Callable, spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    result = report(spark, arguments.input)
    if arguments.output is None:
        return result
    result.write.parquet(arguments.output)
    return spark.read.parquet(arguments.output)


def _show_table(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Print the first rows of a workspace table."""
    return Workspace(spark, arguments.input).table(arguments.table).read()


def _add_command(
    subparsers, name: str, help_func: Callable, run: Callable, input_help: str
) -> argparse.ArgumentParser:
    """Add a subcommand with an `input` argument, using the docstring of `help_func` as its help text."""
    description = inspect.getdoc(help_func)
    command = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    command.add_argument("input", help=input_help)
    command.set_defaults(run=run, settings={})
    return command


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabcycle", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, runner) in JOBS.items():
        reads_csv = runner in (_from_csv, _csv_to_csv)
        input_help = f"a {'CSV' if reads_csv else 'Parquet'} file or folder"
        command = _add_command(subparsers, name, job, partial(runner, job), input_help)
        command.add_argument(
            "output",
            help="a new folder" if runner is _csv_to_csv else "the workspace folder",
        )
        if reads_csv:
            command.add_argument(
                "--columns", help="comma-separated names for files that have no header"
            )
            command.add_argument(
                "--multi-line",
                action="store_true",
                help="quoted cells may hold line breaks",
            )
        if runner is _from_requests:
            command.add_argument(
                "--service",
                default=SERVICES.get(name),
                help="whose requests to take from the table",
            )
        for option, parameter in inspect.signature(job).parameters.items():
            if option in OPTIONS:
                required = parameter.default is parameter.empty
                command.add_argument(
                    f"--{option.replace('_', '-')}",
                    required=required,
                    help=OPTIONS[option],
                )

    for name, (job, schema) in STREAMS.items():
        command = _add_command(
            subparsers,
            name,
            job,
            partial(_run_stream, job, schema),
            "the folder to watch",
        )
        command.add_argument("output", help="the workspace folder")
        command.add_argument("--format", choices=["parquet", "json"], default="parquet")
        command.add_argument("--files-per-trigger", type=int)
        command.add_argument(
            "--every",
            help="keep running at an interval such as '5 minutes'; else catch up and stop",
        )
        command.set_defaults(settings=STREAM_SETTINGS)

    report_parser = subparsers.add_parser(
        "report", help="Compute a result from a folder of tables."
    )
    report_subparsers = report_parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in {
        **discover_reports(),
        "audit_source_folder": audit_source_folder,
    }.items():
        command = _add_command(
            report_subparsers,
            name,
            report,
            partial(_run_report, report),
            "the folder to read",
        )
        command.add_argument(
            "output", nargs="?", help="a new folder for the whole result as Parquet"
        )

    _add_command(
        subparsers, "show", _show_table, _show_table, "the workspace folder"
    ).add_argument("table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, logging its steps, and print the first rows of its result."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabcycle").setLevel(logging.INFO)
    result = arguments.run(build_session(settings=arguments.settings), arguments)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS)
