"""Command-line interface. Run `keyferry <command> --help` for usage."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from keyferry.functions.times import utc_now
from keyferry.jobs.landing import load_and_update, load_landed_files
from keyferry.jobs.routine import Outcome, run_jobs
from keyferry.jobs.update import UpdateOptions
from keyferry.model import ARRIVED_AT, STAMPED_AT, FeedFormat, LayoutError
from keyferry.plans import find_plans
from keyferry.session import build_session
from keyferry.sources.lake import Lake, TableJob, read_jobs
from keyferry.sources.raw import is_raw_table, open_raw_table
from keyferry.sources.tables import StoredTable

_WATERMARK_COLUMNS = {"run-time": STAMPED_AT, "arrival": ARRIVED_AT, "noted": None}

Command = Callable[[SparkSession, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 if it or any of its jobs failed, else 0."""
    parsed = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        return parsed.command(
            SparkSession.getActiveSession() or build_session(), parsed
        )
    except (LayoutError, FileExistsError, FileNotFoundError) as error:
        print(f"keyferry: {error}", file=sys.stderr)
        return 1


def _update(spark: SparkSession, parsed: argparse.Namespace) -> int:
    """Bring one current-state table up to date, creating it if need be."""
    return _run_and_report(spark, {1: _build_table_job(parsed)}, parsed)


def _run_update_all(spark: SparkSession, parsed: argparse.Namespace) -> int:
    """Update every table of a job list. A job that fails stops no other."""
    return _run_and_report(spark, read_jobs(spark.read.parquet(parsed.jobs)), parsed)


def _run_load(spark: SparkSession, parsed: argparse.Namespace) -> int:
    """Load a source table's newly landed JSON files into its raw table and its full load."""
    lake = Lake(spark, parsed.lake)
    arrived_at = parsed.run_time or utc_now()
    print(
        json.dumps(vars(load_landed_files(lake, _build_table_job(parsed), arrived_at)))
    )
    return 0


def _run_sync(spark: SparkSession, parsed: argparse.Namespace) -> int:
    """Load a source table's newly landed files, and apply every change not yet applied."""
    lake = Lake(spark, parsed.lake, in_catalog=parsed.catalog)
    job = _build_table_job(parsed)
    loaded, report = load_and_update(
        lake, job, parsed.run_time or utc_now(), _build_update_options(parsed)
    )
    print(
        json.dumps(
            {"table": job.target_folder, **vars(loaded), **vars(report)}, default=str
        )
    )
    return int(report.outcome is Outcome.FAILED)


def _run_compact(spark: SparkSession, parsed: argparse.Namespace) -> int:
    """Merge a stored table's small files, and list the files that it no longer needs."""
    table = StoredTable(spark, parsed.path, target_file_bytes=parsed.target_file_bytes)
    if is_raw_table(table):
        table.partition_by = open_raw_table(spark, parsed.path).partition_by
    if parsed.cluster_by:
        table.cluster(parsed.cluster_by)
    else:
        table.compact()
    print(*table.unused_files(), sep="\n")
    return 0


def _run_plan(spark: SparkSession, parsed: argparse.Namespace) -> int:
    """Run a ready-made plan on a folder of tables, and show or save its result."""
    plan = find_plans()[parsed.name]
    accepts_output_dir = "output_dir" in inspect.signature(plan).parameters
    plan_kwargs = {"output_dir": parsed.output_dir} if accepts_output_dir else {}
    result = plan(spark, parsed.data_dir, **plan_kwargs)
    if parsed.save:
        result.write.parquet(parsed.save)
    else:
        result.show()
    return 0


def _run_and_report(
    spark: SparkSession, jobs: dict[int, TableJob], parsed: argparse.Namespace
) -> int:
    options = replace(
        _build_update_options(parsed),
        watermark_column=_WATERMARK_COLUMNS[parsed.watermark],
    )
    lake = Lake(spark, parsed.lake, parsed.raw_format, parsed.catalog)
    reports = run_jobs(lake, jobs, parsed.run_time or utc_now(), options)
    for job_id, report in reports.items():
        print(
            json.dumps(
                {"table": jobs[job_id].target_folder, **vars(report)}, default=str
            )
        )
    return int(any(report.outcome is Outcome.FAILED for report in reports.values()))


def _build_update_options(parsed: argparse.Namespace) -> UpdateOptions:
    return UpdateOptions(
        protect=tuple(parsed.protect),
        require_keys=parsed.require_keys,
        compare_keys=parsed.compare_keys,
        masks_by_file=parsed.masks_by_file,
        publish_feed=parsed.publish_feed,
    )


def _build_table_job(parsed: argparse.Namespace) -> TableJob:
    job = TableJob(
        **{field.name: getattr(parsed, field.name, "") for field in fields(TableJob)}
    )
    return replace(job, feed_format=FeedFormat(parsed.iso_times, parsed.sized_integers))


def _parse_utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="keyferry")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    update = add_command("update", _update)
    _add_lake_args(update)
    _add_source_table_args(update)
    _add_target_table_args(update)
    _add_raw_args(update)
    _add_update_args(update)

    update_all = add_command("update-all", _run_update_all)
    _add_lake_args(update_all)
    update_all.add_argument(
        "--jobs", required=True, help="a parquet table with one row per job"
    )
    _add_raw_args(update_all)
    _add_update_args(update_all)

    load = add_command("load", _run_load)
    _add_lake_args(load)
    _add_source_table_args(load)

    sync = add_command("sync", _run_sync)
    _add_lake_args(sync)
    _add_source_table_args(sync)
    _add_target_table_args(sync)
    _add_update_args(sync)

    compact = add_command("compact", _run_compact)
    compact.add_argument("path", help="the table's folder")
    compact.add_argument(
        "--target-file-bytes", type=int, help="default: by the table's size"
    )
    compact.add_argument(
        "--cluster-by", nargs="+", help="rewrite all files, sorted by columns"
    )

    plan = add_command("plan", _run_plan)
    plan.add_argument(
        "name", choices=find_plans(), metavar="name", help="one of: %(choices)s"
    )
    plan.add_argument(
        "--data-dir", required=True, help="a folder with one <table>.parquet each"
    )
    plan.add_argument(
        "--output-dir", help="where the plan keeps the tables that it stores"
    )
    plan.add_argument("--save", help="a new folder to write the result to")
    return parser


def _add_lake_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--lake", required=True, help="the folder that holds landed/ and raw/"
    )
    parser.add_argument(
        "--run-time", type=_parse_utc_time, help="in ISO form; default: now, in UTC"
    )


def _add_source_table_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--product", required=True, help="the product that the source belongs to"
    )
    parser.add_argument("--source-database", required=True)
    parser.add_argument(
        "--owner", required=True, help="the table's schema in the source"
    )
    parser.add_argument(
        "--table-name", required=True, help="as spelled in its landed folder"
    )
    parser.add_argument(
        "--iso-times",
        action="store_true",
        help="read times with T, any decimals or a zone",
    )
    parser.add_argument(
        "--sized-integers",
        action="store_true",
        help="keep the manifest's integer widths",
    )


def _add_target_table_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--keys", dest="key_list", required=True, help="comma-separated columns"
    )
    parser.add_argument(
        "--ods-database", required=True, help="the database to keep the table in"
    )


def _add_raw_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--raw-format", default="parquet", help="a Spark format, such as orc"
    )
    parser.add_argument(
        "--watermark",
        choices=_WATERMARK_COLUMNS,
        default="run-time",
        help="start at the last run's time, its newest applied arrival, or the end of its batch",
    )


def _add_update_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--catalog", action="store_true", help="keep the table in the session's catalog"
    )
    parser.add_argument(
        "--masks-by-file",
        action="store_true",
        help="read masks by their own file's manifest",
    )
    parser.add_argument(
        "--protect",
        nargs="*",
        default=[],
        help="columns to keep although the feed lacks them",
    )
    parser.add_argument(
        "--require-keys", action="store_true", help="skip changes without a key"
    )
    parser.add_argument(
        "--compare-keys",
        action="store_true",
        help="tell key changes by values, not by masks",
    )
    parser.add_argument(
        "--publish-feed", action="store_true", help="store what the run did"
    )
