"""Command-line interface for loading CSV files, running jobs, and querying and maintaining tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.errors import TicscopeError
from ticscope.jobs import Job, all_jobs, get_job_description
from ticscope.loading.catalogue import (
    DEFAULT_QUESTIONNAIRE,
    build_default_map_titles,
    build_default_questionnaire,
)
from ticscope.loading.core import measure_sessions
from ticscope.loading.folders import merge_upload_folder
from ticscope.loading.merge import append_rows
from ticscope.loading.staging import ACCEPTED, FILE_VERDICTS, stage_uploads
from ticscope.model import empty_table
from ticscope.operators.relational import row_counts
from ticscope.plans.lookups import SampleLookup
from ticscope.plans.publishing import UX_SUMMARY, execute_sql, refresh_ux_summary
from ticscope.plans.study import StudyInputs, run_study_pipeline, player_overview
from ticscope.schema import MODEL_TABLES, SCORE_FEED, STAGING, TELEMETRY
from ticscope.session import build_session
from ticscope.sources.layouts import LAYOUTS, refresh_layouts
from ticscope.sources.tables import open_folder, open_model
from ticscope.sources.uploads import read_score_csv, read_telemetry_csv, read_uploads
from ticscope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_OPTION_TYPES = {"int": int, "float": float}
_UPLOADS_HELP = "a telemetry CSV file, or a folder or pattern of them"
_TABLES_HELP = "a warehouse, or a folder with one <table>.parquet per table"
_TARGET_HELP = "the warehouse to write to, which may be the one read (default: a trial copy in the shared folder)"


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the Spark session and input folder."""
    return list(inspect.signature(job).parameters.values())[2:]


def _handle_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    catalogue = open_model(spark, args.catalogue) if args.catalogue else None
    inputs = StudyInputs(
        uploads=partial(read_uploads, spark, args.uploads),
        scores=(
            read_score_csv(spark, args.scores)
            if args.scores
            else empty_table(spark, SCORE_FEED.schema)
        ),
        map_titles=(
            catalogue.game_maps if catalogue else build_default_map_titles(spark)
        ),
        definitions=(
            catalogue.ux_items if catalogue else build_default_questionnaire(spark)
        ),
        questionnaire=args.questionnaire,
    )
    warehouse = Warehouse(spark, args.warehouse)
    reports = run_study_pipeline(inputs, warehouse, args.run_name)
    if (
        rejected_count := warehouse.read(FILE_VERDICTS)
        .where(F.col("verdict") != ACCEPTED)
        .count()
    ):
        log.warning(
            "%d uploaded files were refused; the table %s says where they go wrong",
            rejected_count,
            FILE_VERDICTS,
        )
    return player_overview(reports)


def _handle_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return args.job(
        spark,
        args.tables,
        **{
            option.name: getattr(args, option.name)
            for option in _get_job_options(args.job)
        },
    )


def _handle_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return execute_sql(spark, args.tables, args.query)


def _handle_samples(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lookup = SampleLookup(open_folder(spark, args.tables))
    if args.cell:
        map_code, *cell = args.cell
        return lookup.in_cell(map_code, *map(int, cell))
    return (
        lookup.of_player(args.player) if args.map is None else lookup.on_map(args.map)
    )


def _handle_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    with Warehouse(spark, args.warehouse).change() as txn:
        if args.strict:
            txn.drop(FILE_VERDICTS)
            txn.replace({STAGING.name: read_telemetry_csv(spark, args.uploads)})
        else:
            stage_uploads(txn, read_uploads(spark, args.uploads))
    return (
        row_counts({STAGING.name: txn.read(STAGING.name)})
        if args.strict
        else txn.read(FILE_VERDICTS)
    )


def _handle_merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return merge_upload_folder(Warehouse(spark, args.warehouse), args.uploads)


def _handle_append(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    table = MODEL_TABLES[args.table]
    with Warehouse(spark, args.warehouse).change() as txn:
        append_rows(txn, table, spark.read.parquet(args.parquet))
    return row_counts(
        {name: txn.read(name) for name in (table.name, table.refused_name)}
    )


def _handle_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    with Warehouse(spark, open_folder(spark, args.warehouse).root).change() as txn:
        refresh_ux_summary(txn)
        refresh_layouts(
            txn,
            [layout for layout in LAYOUTS if args.all_layouts or layout.name in txn],
        )
        if TELEMETRY.name in txn:
            measure_sessions(txn)
    return txn.read(UX_SUMMARY)


def _handle_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in Warehouse(
        spark, open_folder(spark, args.warehouse).root
    ).superseded_folders():
        print(folder)


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=40)


def _build_output_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show (default: 20)"
    )
    return parser


def add_job_commands(
    parser: argparse.ArgumentParser,
    jobs: Mapping[str, Job],
    target_help: str = _TARGET_HELP,
) -> None:
    """Add one subcommand per job, with an option for each of its parameters."""
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        job_parser = subparsers.add_parser(
            name,
            parents=[_build_output_parser()],
            help=get_job_description(job),
            description=job.__doc__,
        )
        job_parser.add_argument("tables", help=_TABLES_HELP)
        for option in _get_job_options(job):
            job_parser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=_OPTION_TYPES.get(option.annotation, str),
                default=option.default,
                help=(
                    target_help if option.name == "target" else "(default: %(default)s)"
                ),
            )
        job_parser.set_defaults(command=_handle_run, job=job)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ticscope", description=__doc__)
    output_parser = _build_output_parser()
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    study_parser = subparsers.add_parser(
        "study", parents=[output_parser], help="load CSV files and publish all reports"
    )
    study_parser.add_argument("uploads", help=_UPLOADS_HELP)
    study_parser.add_argument(
        "warehouse", help="the folder that receives the model and the reports"
    )
    study_parser.add_argument(
        "--scores", help="CSV files of submitted questionnaire scores"
    )
    study_parser.add_argument(
        "--catalogue", help="tables with the study's own game_maps and ux_items"
    )
    study_parser.add_argument(
        "--questionnaire", default=DEFAULT_QUESTIONNAIRE, help="(default: %(default)s)"
    )
    study_parser.add_argument(
        "--run-name", help="give the same name again to resume a stopped run"
    )
    study_parser.set_defaults(command=_handle_study)

    ingest_parser = subparsers.add_parser(
        "ingest",
        parents=[output_parser],
        help="replace the staging table with CSV files",
    )
    ingest_parser.add_argument("uploads", help=_UPLOADS_HELP)
    ingest_parser.add_argument("warehouse")
    ingest_parser.add_argument(
        "--strict",
        action="store_true",
        help="stage nothing at all if any line is malformed",
    )
    ingest_parser.set_defaults(command=_handle_ingest)

    merge_parser = subparsers.add_parser(
        "merge",
        parents=[output_parser],
        help="add a folder's new CSV files to the model",
    )
    merge_parser.add_argument(
        "uploads", help="the folder that telemetry CSV files arrive in"
    )
    merge_parser.add_argument("warehouse")
    merge_parser.set_defaults(command=_handle_merge)

    add_job_commands(subparsers.add_parser("run", help="run one job"), all_jobs())

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[output_parser],
        help="query the tables, views and stored reports",
    )
    sql_parser.add_argument("tables", help=_TABLES_HELP)
    sql_parser.add_argument("query")
    sql_parser.set_defaults(command=_handle_sql)

    samples_parser = subparsers.add_parser(
        "samples",
        parents=[output_parser],
        help="look up the samples of a cell, map or player",
    )
    samples_parser.add_argument("tables", help=_TABLES_HELP)
    filter_group = samples_parser.add_mutually_exclusive_group(required=True)
    filter_group.add_argument("--cell", nargs=3, metavar=("MAP_CODE", "X", "Y"))
    filter_group.add_argument("--map", metavar="MAP_CODE")
    filter_group.add_argument("--player", metavar="NAME")
    samples_parser.set_defaults(command=_handle_samples)

    append_parser = subparsers.add_parser(
        "append",
        parents=[output_parser],
        help="add rows to a table under its defaults and rules",
    )
    append_parser.add_argument("warehouse")
    append_parser.add_argument("table", choices=MODEL_TABLES)
    append_parser.add_argument(
        "parquet", help="the rows to add; columns may be left out"
    )
    append_parser.set_defaults(command=_handle_append)

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[output_parser],
        help="bring the stored summary and layouts up to date",
    )
    refresh_parser.add_argument("warehouse")
    refresh_parser.add_argument(
        "--all-layouts",
        action="store_true",
        help="also store the layouts that are not there yet",
    )
    refresh_parser.set_defaults(command=_handle_refresh)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the data folders that are no longer in use"
    )
    superseded_parser.add_argument("warehouse")
    superseded_parser.set_defaults(command=_handle_superseded)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run one command and return the exit status."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("ticscope").setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
        if result is not None:
            _output_result(result, args)
    except (TicscopeError, AnalysisException) as error:
        print(f"ticscope: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1
    return 0
