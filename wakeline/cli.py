"""Command-line interface: run a job on a folder of files, or a query on a folder of tables."""

import argparse
import inspect
import json
import math
from collections.abc import Callable, Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from wakeline.learning.grid import PARAM_GRID
from wakeline.learning.sittings import Budget
from wakeline.operators.outings import MAX_GAP_HOURS, Colony
from wakeline.plans.analysis import analyse_files, save_stages
from wakeline.plans.charts import map_stages
from wakeline.plans.datasets import compose_archive
from wakeline.plans.ingest import check_files, ingest_files, salvage_lines
from wakeline.plans.modelling import tune_network
from wakeline.plans.outings import cut_outings
from wakeline.plans.pipelines import pipeline_exists, load_pipeline
from wakeline.plans.resume import analyse_folder
from wakeline.plans.season import report_trips, score_files
from wakeline.plans.selection import CANDIDATES, select_model
from wakeline.plans.study import run_study
from wakeline.plans.track_store import TrackStore
from wakeline.plans.track_table import (
    add_delivery,
    compact_track_table,
    open_track_table,
    store_track_table,
)
from wakeline.queries import (
    datasets,
    evaluation,
    logger,
    models,
    searches,
    streams,
    tracks,
)
from wakeline.schema import FEATURES, LABEL, LINE_KEYS
from wakeline.session import build_session
from wakeline.sources.sinks import read_result
from wakeline.sources.versions import has_complete_version

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (logger, tracks, datasets, models, evaluation, searches, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _upsert(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Upsert a folder's files into the track store; a newer export replaces the whole track."""
    store = TrackStore(spark, output_dir)
    store.load(folder)
    return store.rows()


JOBS: dict[str, Callable[[SparkSession, str, str], DataFrame]] = {
    "study": run_study,
    "analyse": analyse_files,
    "resume": analyse_folder,
    "upsert": _upsert,
    "stages": save_stages,
    "maps": map_stages,
    "trips": report_trips,
    "check": check_files,
    "ingest": ingest_files,
    "salvage": salvage_lines,
    "compose": compose_archive,
}


def _read(spark: SparkSession, path: str) -> DataFrame:
    """Read a versioned job output, falling back to plain Parquet."""
    return (
        read_result(spark, path)
        if has_complete_version(spark, path)
        else spark.read.parquet(path)
    )


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0].replace("``", "'")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("wakeline", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=_get_doc_summary(job)
        )
        subparser.add_argument("folder", help="the folder of input files")
        subparser.add_argument(
            "output_dir", help="the folder under which the results are stored"
        )

    def add_table_command(
        name: str, job: Callable, example_table: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=_get_doc_summary(job)
        )
        subparser.add_argument("table", help=f"Parquet rows, such as {example_table}")
        subparser.add_argument(
            "output_dir", help="the folder under which the results are stored"
        )
        return subparser

    arrange_parser = add_table_command(
        "arrange", store_track_table, "the 'fixes' of 'trips' or 'outings'"
    )
    delivery_parser = add_table_command(
        "add", add_delivery, "the 'fixes' of 'trips' or 'outings'"
    )
    delivery_parser.add_argument(
        "delivery", help="a name for these readings, such as their date"
    )
    compact_parser = subparsers.add_parser(
        "compact", help=_get_doc_summary(compact_track_table)
    )
    compact_parser.add_argument("output_dir", help="the output folder of 'arrange'")
    for subparser in (arrange_parser, compact_parser):
        subparser.add_argument("--buckets", type=int, help="the number of buckets")
    for subparser in (arrange_parser, delivery_parser, compact_parser):
        subparser.add_argument("--name", help="the name of the table in the catalog")
    outings_parser = add_table_command(
        "outings", cut_outings, "the 'fixes' of 'trips' or 'arrange'"
    )
    outings_parser.add_argument(
        "--colony",
        type=float,
        nargs=3,
        default=astuple(Colony()),
        metavar=("LON", "LAT", "KM"),
    )
    outings_parser.add_argument(
        "--pause", type=float, default=MAX_GAP_HOURS, metavar="HOURS"
    )
    tune_parser = add_table_command("tune", tune_network, "another job's 'dataset'")
    for subparser in (tune_parser, subparsers.choices["study"]):
        subparser.add_argument(
            "--grid",
            type=json.loads,
            default=PARAM_GRID,
            help="JSON: each setting's values",
        )
        subparser.add_argument(
            "--minutes",
            type=float,
            default=math.inf,
            help="train so long; run again to go on",
        )
    select_parser = add_table_command("select", select_model, "another job's 'dataset'")
    select_parser.add_argument(
        "--candidates",
        type=json.loads,
        default=CANDIDATES,
        help="JSON: family and params by name",
    )
    for subparser in (tune_parser, select_parser):
        subparser.add_argument(
            "--features", nargs="+", default=FEATURES, help="the input columns"
        )
        subparser.add_argument("--label", default=LABEL, help="the column to predict")
        subparser.add_argument(
            "--ids", nargs="+", default=LINE_KEYS, help="the columns naming a row"
        )
    score_parser = subparsers.add_parser("score", help=_get_doc_summary(score_files))
    score_parser.add_argument("folder", help="the folder of input files")
    score_parser.add_argument(
        "models", help="another job's 'model', or one of the 'models' of 'select'"
    )
    score_parser.add_argument(
        "output_dir", help="the folder under which the results are stored"
    )
    query_parser = subparsers.add_parser(
        "query", help="Run a query on a folder of Parquet tables."
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command 'queries'"
    )
    query_parser.add_argument(
        "tables_dir", help="the folder that holds <table>.parquet"
    )
    query_parser.add_argument(
        "--save", metavar="PATH", help="a new folder for the result, as Parquet"
    )
    subparsers.add_parser("queries", help="List the queries.")
    return parser


def _get_search_progress(spark: SparkSession, search_dir: str) -> DataFrame:
    print("Paused; run the same command again to go on. The fits of the search:")
    return read_result(spark, f"{search_dir}/fit_log").groupBy("status").count()


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "study":
        budget = Budget(seconds=60 * args.minutes)
        results_df = run_study(spark, args.folder, args.output_dir, args.grid, budget)
        return (
            _get_search_progress(spark, f"{args.output_dir}/search")
            if results_df.isEmpty()
            else results_df
        )
    if args.command in JOBS:
        return JOBS[args.command](spark, args.folder, args.output_dir)
    if args.command == "query":
        return QUERIES[args.name](spark, args.tables_dir)
    if args.command == "score":
        load_model = load_pipeline if pipeline_exists(spark, args.models) else _read
        return score_files(
            spark, args.folder, load_model(spark, args.models), args.output_dir
        )
    if args.command == "compact":
        compact_track_table(spark, args.output_dir, args.buckets)
        return open_track_table(spark, args.output_dir, args.name)

    input_df = _read(spark, args.table)
    if args.command == "arrange":
        return store_track_table(input_df, args.output_dir, args.name, args.buckets)
    if args.command == "add":
        add_delivery(input_df, args.output_dir, args.delivery)
        return open_track_table(spark, args.output_dir, args.name)
    if args.command == "outings":
        return cut_outings(input_df, args.output_dir, Colony(*args.colony), args.pause)
    column_args = args.features, args.label, args.ids
    if args.command == "tune":
        budget = Budget(seconds=60 * args.minutes)
        search = tune_network(
            input_df, args.output_dir, args.grid, *column_args, budget=budget
        )
        return (
            _get_search_progress(spark, args.output_dir)
            if search.paused
            else search.ranking
        )
    return select_model(
        input_df, args.output_dir, args.candidates, *column_args
    ).ranking


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        print(
            "\n".join(
                f"{name:32}{_get_doc_summary(query)}" for name, query in QUERIES.items()
            )
        )
        return
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.set)
    )
    result = _run_command(spark, args)
    if args.command == "query" and args.save:
        result.write.parquet(args.save)
    else:
        result.show()
