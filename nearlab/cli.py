"""Command-line interface: run a job and print the first rows of its result."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from nearlab.plans import csv_jobs
from nearlab.plans.ingest import ingest_csv
from nearlab.plans.model import fit_model, score_requests
from nearlab.plans.promotion import published_model
from nearlab.protocol import FEATURES, MAX_NEIGHBOURS, SEED, Grid, Protocol, Scaling
from nearlab.session import build_session
from nearlab.sources.csv_table import get_majority_columns
from nearlab.sources.store import Store

_CSV_JOBS = {
    "study": csv_jobs.run_study,
    "explore": csv_jobs.explore,
    "prepare": csv_jobs.prepare,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.command == "query"
        and options.store
        and "out_folder" not in inspect.signature(options.name).parameters
    ):
        parser.error("this query stores no tables, so it takes no --store")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("nearlab").setLevel(logging.INFO)
    options.run(build_session(options.master), options).show(
        options.rows, truncate=False
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nearlab", description="Run a job and print the first rows of its result."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default, whatever spark-submit names"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, description: str, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    csv_paths = ("csv_folder", "out_folder")
    study = add_command(
        "study", _run_csv_job, "run the whole study on CSV files", *csv_paths
    )
    explore = add_command(
        "explore",
        _run_csv_job,
        "write the tables behind the exploratory charts",
        *csv_paths,
    )
    prepare = add_command(
        "prepare", _run_csv_job, "write cleaned training and test sets", *csv_paths
    )
    ingest = add_command(
        "ingest", _ingest, "load CSV files into a typed table", *csv_paths
    )
    fit = add_command(
        "fit",
        _fit,
        "tune and store a classifier on a Parquet table",
        "patients",
        "model_folder",
    )
    add_command(
        "score",
        _score,
        "classify a Parquet table of requests",
        "requests",
        "model_folder",
        "out_folder",
    )
    query = add_command(
        "query", _query, "run a ready-made query, such as tuning.cv_grid_search"
    )
    query.add_argument("name", type=_find_query)
    query.add_argument("data_dir")
    query.add_argument("--out", help="a new folder to write the whole result to")
    query.add_argument(
        "--store",
        help="the folder for the tables that the query stores, and for a stream's progress",
    )

    for job in (study, explore, prepare, ingest, fit):
        job.add_argument(
            "--features",
            nargs="+",
            help="for CSV files, by default the columns that most files have",
        )
    for job in (study, explore, prepare, ingest):
        job.add_argument(
            "--record-lines",
            type=int,
            default=1,
            help="the most lines that one CSV record may take",
        )
    for job in (study, explore, prepare, fit):
        job.add_argument("--seed", type=int, default=SEED)
        job.add_argument(
            "--max-k",
            type=int,
            default=MAX_NEIGHBOURS,
            help="the most neighbours to try",
        )
        job.add_argument(
            "--scaling", choices=get_args(Scaling), default=Protocol.scaling
        )
        job.add_argument(
            "--recall", type=float, default=1.0, help="below 1, search approximately"
        )
    return parser


def _run_csv_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    protocol = replace(
        _build_protocol(options, _get_csv_feature_columns(spark, options)),
        record_lines=options.record_lines,
    )
    return _CSV_JOBS[options.command](
        spark, options.csv_folder, options.out_folder, protocol
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = Store(spark, options.out_folder)
    features = _get_csv_feature_columns(spark, options)
    return ingest_csv(options.csv_folder, store, features, options.record_lines)


def _fit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    protocol = _build_protocol(options, options.features or FEATURES)
    return fit_model(
        spark.read.parquet(options.patients),
        Store(spark, options.model_folder),
        protocol,
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    model_store = Store(spark, options.model_folder)
    out_store = Store(spark, options.out_folder)
    return score_requests(
        spark.read.parquet(options.requests),
        published_model(model_store) or model_store,
        out_store,
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    result = options.name(
        spark,
        options.data_dir,
        **({"out_folder": options.store} if options.store else {}),
    )
    if options.out is None:
        return result
    result.write.parquet(options.out)
    return spark.read.parquet(options.out)


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"nearlab.queries.{module}"), function)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"nearlab.queries has no {name}") from error


def _get_csv_feature_columns(
    spark: SparkSession, options: argparse.Namespace
) -> list[str]:
    columns = options.features or get_majority_columns(
        spark, options.csv_folder, options.record_lines
    )
    return [name for name in columns if name not in ("id", "diagnosis")]


def _build_protocol(options: argparse.Namespace, features: Sequence[str]) -> Protocol:
    grid = Grid(ks=tuple(range(1, options.max_k + 1)))
    return Protocol(
        tuple(features), grid, options.scaling, options.seed, recall=options.recall
    )
