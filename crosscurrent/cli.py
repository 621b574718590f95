"""Run the jobs from the command line: ``python -m crosscurrent COMMAND --help``."""

import argparse
import os
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.functions.payloads import Layout
from crosscurrent.operators.requests import all_requests
from crosscurrent.operators.reshape import series_annual_totals
from crosscurrent.plans import (
    analysis,
    backfill,
    clean,
    compaction,
    gate,
    ingest,
    refresh,
    scripts,
    updates,
)
from crosscurrent.queries import catalog
from crosscurrent.schema import SCHEMAS
from crosscurrent.session import get_session
from crosscurrent.sources.api import LiveApi, ReplySource, recorded
from crosscurrent.sources.archive import Archive, read_folder_stream
from crosscurrent.sources.files import list_folder
from crosscurrent.sources.inputs import read_input_stream, read_input
from crosscurrent.sources.tables import BUCKETS, BY_YEAR, Table, by_entity, publish
from crosscurrent.streaming import alerts, figures, monitors

API_KEY_ENV_VAR = "CROSSCURRENT_API_KEY"

# Maps each streaming job name to its function and input table.
STREAMS = {
    "long": (figures.maintain_long, "raw_files"),
    "wide": (figures.maintain_wide, "raw_records"),
    "annual-growth": (figures.maintain_annual_growth, "observations_long"),
    "crossover-alerts": (alerts.maintain_crossover_alerts, "raw_records"),
    "load-audit": (monitors.maintain_load_audit, "raw_records"),
    "fetch-health": (monitors.maintain_fetch_health, "api_replies"),
}

_OPTIONS = {
    "--output": {"required": True, "help": "folder for the published tables"},
    "--archive": {"required": True, "help": "folder of envelope files"},
    "--packed": {
        "help": "older files: a compacted archive, or a table of file_name and content"
    },
    "--series": {
        "required": True,
        "help": "series list: dataset, series_code, start_period, end_period",
    },
    "--keywords": {"help": "searches: dataset, keyword"},
    "--registry": {
        "required": True,
        "help": "which files feed which series: prefix, entity_id, metric",
    },
    "--day": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "run day (default: today)",
    },
    "--base-url": {
        "help": f"address of the live API; its key is read from ${API_KEY_ENV_VAR}"
    },
    "--replies": {"help": "recorded replies to answer from instead of the live API"},
    "--concurrency": {
        "type": int,
        "default": 4,
        "help": "requests open at a time (default: 4)",
    },
    "--wave-size": {
        "type": int,
        "default": 5000,
        "help": "requests archived at a time (default: 5000)",
    },
    "--on-issue": {
        "choices": ["withhold", "stop", "quarantine"],
        "default": "withhold",
        "help": "leave out the entity (default), publish no figures, or leave out only the files at fault",
    },
    "--strict": {
        "action": "store_true",
        "help": "end with a non-zero status if any request failed",
    },
    "--record-paths": {
        "required": True,
        "nargs": "+",
        "help": "where records lie, such as result.pages[0].rows",
    },
    "--period-fields": {
        "required": True,
        "nargs": "+",
        "help": "the names of the period field, in order of choice",
    },
    "--value-fields": {
        "required": True,
        "nargs": "+",
        "help": "the names of the value field, in order of choice",
    },
    "script": {"type": Path, "help": "file of queries, separated by semicolons"},
    "--tables": {
        "required": True,
        "help": "folder of published tables, which the script opens by name",
    },
    "--results": {
        "help": "folder in which to publish the whole results as query_1, query_2, ..."
    },
    "--wide": {"required": True, "help": "the wide table"},
    "--long": {"required": True, "help": "the long table"},
    "--records": {"required": True, "help": "newly fetched records"},
    "--revise": {
        "action": "store_true",
        "help": "let later revisions replace stored figures",
    },
    "--buckets": {
        "type": int,
        "default": BUCKETS,
        "help": "entity buckets of a new table (default: %(default)s)",
    },
    "job": {"choices": list(STREAMS)},
    "--landing": {
        "required": True,
        "help": "where Parquet files arrive, or envelope files for the job 'long'",
    },
    "--with-registry": {
        "metavar": "REGISTRY",
        "help": "the registry, for the job 'long'",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute' (default: work off and end)"
    },
    "name": {
        "choices": list(catalog()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--data": {
        "required": True,
        "help": "folder that holds the input tables as NAME.parquet",
    },
    "--save": {"metavar": "TABLE", "help": "publish the whole result here"},
}
_FETCH_OPTIONS = (
    "--series",
    "--archive",
    "--output",
    "--day",
    "--base-url",
    "--replies",
    "--concurrency",
    "--wave-size",
)
_LAYOUT_OPTIONS = ("--record-paths", "--period-fields", "--value-fields")


def _get_response_source(spark: SparkSession, args: argparse.Namespace) -> ReplySource:
    return (
        recorded(read_input(spark, args.replies, "api_replies"))
        if args.replies
        else args.live_api
    )


def _open_archive(spark: SparkSession, args: argparse.Namespace) -> Archive:
    return Archive(
        spark, args.archive, args.packed and read_input(spark, args.packed, "raw_files")
    )


def _read_archive_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the archived files. A mistyped path must fail here rather than overwrite the tables with empty ones."""
    return (
        _open_archive(spark, args).files()
        if args.packed
        else read_input(spark, args.archive, "raw_files")
    )


def _prepare_daily_run(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, ReplySource, Archive]:
    if args.keywords:
        keywords = read_input(spark, args.keywords, "search_keywords")
    else:
        keywords = spark.createDataFrame([], SCHEMAS["search_keywords"])
    requests = all_requests(read_input(spark, args.series, "series_list"), keywords)
    return requests, _get_response_source(spark, args), _open_archive(spark, args)


def _show_counts(df: DataFrame, column: str) -> None:
    df.groupBy(column).count().orderBy(column).show(truncate=False)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Request the catalog, every series and every search, and archive the responses."""
    _show_counts(
        ingest.ingest(
            *_prepare_daily_run(spark, args), args.day, args.output, args.wave_size
        ),
        "action",
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Finish a stopped ingest, requesting only what the day still lacks."""
    _show_counts(
        ingest.resume(
            *_prepare_daily_run(spark, args), args.day, args.output, args.wave_size
        ),
        "state",
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the whole range of every series in windows, following up capped responses."""
    series = read_input(spark, args.series, "series_list")
    archive = Archive(spark, args.archive)
    result = backfill.backfill(
        series,
        _get_response_source(spark, args),
        archive,
        args.day,
        args.output,
        wave_size=args.wave_size,
    )
    _show_counts(result, "state")


def _strict_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, and rebuild the tables only if no request failed and no file is broken."""
    registry = read_input(spark, args.registry, "metric_registry")
    report = gate.run_strict_pipeline(
        *_prepare_daily_run(spark, args),
        registry,
        args.day,
        args.output,
        args.wave_size,
    )
    _show_counts(report, "verdict")
    if not report.filter(~report["run_passed"]).isEmpty():
        raise SystemExit(
            f"the run failed and published no figures; see {args.output}/run_report"
        )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the archive's structural issues."""
    registry = read_input(spark, args.registry, "metric_registry")
    _show_counts(
        clean.validate(_read_archive_files(spark, args), registry, args.output), "issue"
    )


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the tables from the archive."""
    inputs = (
        _read_archive_files(spark, args),
        read_input(spark, args.registry, "metric_registry"),
        args.output,
    )
    if args.on_issue == "quarantine":
        _show_counts(clean.salvage(*inputs), "metric")
    else:
        clean.rebuild(*inputs, strict=args.on_issue == "stop")
        Table(spark, f"{args.output}/coverage").read().show()


def _load_declared(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the long table, reading the archive by the given record paths and field names."""
    layout = Layout(args.record_paths, args.period_fields, args.value_fields)
    registry = read_input(spark, args.registry, "metric_registry")
    _show_counts(
        clean.load_declared(
            _read_archive_files(spark, args), registry, layout, args.output
        ),
        "metric",
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a script of queries against the current versions of the published tables."""
    candidates = {
        name: Table(spark, f"{args.tables}/{name}")
        for name in list_folder(spark, args.tables)
    }
    tables = {
        name: table
        for name, table in candidates.items()
        if name.isidentifier() and table.exists()
    }
    for query_number, result in enumerate(
        scripts.run_script(spark, tables, args.script.read_text(encoding="utf-8")), 1
    ):
        if args.results:
            publish(result, f"{args.results}/query_{query_number}")
        result.show(30)


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish annual growth, average tickets, volume indexes and crossover months."""
    for name in analysis.run_analyses(
        read_input(spark, args.wide, "payments"), args.output
    ):
        print(name)
        Table(spark, f"{args.output}/{name}_preview").read().orderBy(
            "entity_id", "row_no"
        ).show(30)


def _charts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the data behind the value chart and the ticket chart."""
    analysis.prepare_charts(read_input(spark, args.wide, "payments"), args.output)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, clean, analyse and prepare the charts, resuming where the day's run stopped."""
    registry = read_input(spark, args.registry, "metric_registry")
    report = refresh.refresh(
        *_prepare_daily_run(spark, args),
        registry,
        args.day,
        args.output,
        args.wave_size,
    )
    report.orderBy("entity_id", "yr").show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pack envelope files into one typed table, split by fetch day."""
    compaction.compact(_read_archive_files(spark, args), args.output)


def _merge_long(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply new records to the published long table."""
    job = updates.upsert_long if args.revise else updates.merge_long
    records = read_input(spark, args.records, "raw_records")
    _show_counts(job(Table.open(spark, args.long), records, args.output), "action")


def _merge_wide(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill the blanks of the published wide table from new records."""
    records = read_input(spark, args.records, "raw_records")
    _show_counts(
        updates.merge_wide(Table.open(spark, args.wide), records, args.output),
        "cells_filled",
    )


def _totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Revise the published long table by new records and keep the table annual_totals in step."""
    long_table = Table.open(spark, args.long)
    totals_path = f"{args.output}/annual_totals"
    if not Table(spark, totals_path).exists():
        publish(
            series_annual_totals(long_table.read()),
            totals_path,
            by_entity(args.buckets, within=BY_YEAR),
        )
    records = read_input(spark, args.records, "raw_records")
    _show_counts(
        updates.refresh_totals(
            Table.open(spark, totals_path), long_table, records, args.output
        ),
        "changed",
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current as files arrive."""
    job, input_name = STREAMS[args.job]
    if input_name == "raw_files":
        inputs = [
            read_folder_stream(spark, args.landing),
            read_input(spark, args.with_registry, "metric_registry"),
        ]
    else:
        inputs = [read_input_stream(spark, args.landing, input_name)]
    options = {} if job.__module__ == monitors.__name__ else {"buckets": args.buckets}
    job(*inputs, args.output, args.every, **options).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder and show its first rows."""
    result = catalog()[args.name](spark, args.data)
    (publish(result, args.save) if args.save else result).show()


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, argparse.Namespace], None], Sequence[str]]
] = {
    "ingest": (_ingest, [*_FETCH_OPTIONS, "--keywords", "--packed", "--strict"]),
    "resume": (_resume, [*_FETCH_OPTIONS, "--keywords", "--packed", "--strict"]),
    "backfill": (_backfill, [*_FETCH_OPTIONS, "--strict"]),
    "strict-run": (
        _strict_run,
        [*_FETCH_OPTIONS, "--registry", "--keywords", "--packed"],
    ),
    "validate": (_validate, ["--archive", "--registry", "--output", "--packed"]),
    "clean": (
        _clean,
        ["--archive", "--registry", "--output", "--packed", "--on-issue"],
    ),
    "load-declared": (
        _load_declared,
        ["--archive", "--registry", "--output", "--packed", *_LAYOUT_OPTIONS],
    ),
    "sql": (_sql, ["script", "--tables", "--results"]),
    "analyse": (_analyse, ["--wide", "--output"]),
    "charts": (_charts, ["--wide", "--output"]),
    "refresh": (_refresh, [*_FETCH_OPTIONS, "--registry", "--keywords", "--packed"]),
    "compact": (_compact, ["--archive", "--output", "--packed"]),
    "merge-long": (_merge_long, ["--long", "--records", "--output", "--revise"]),
    "merge-wide": (_merge_wide, ["--wide", "--records", "--output"]),
    "totals": (_totals, ["--long", "--records", "--output", "--buckets"]),
    "stream": (
        _stream,
        ["job", "--landing", "--output", "--with-registry", "--every", "--buckets"],
    ),
    "query": (_query, ["name", "--data", "--save"]),
}


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        "crosscurrent", description="Collect, clean and compare payment statistics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    if args.command == "stream" and args.job == "long" and not args.with_registry:
        parser.error("the job 'long' needs --with-registry")
    if "base_url" in args and bool(args.base_url) == bool(args.replies):
        parser.error("give either --base-url or --replies")
    if getattr(args, "base_url", None):
        try:
            args.live_api = LiveApi(
                args.base_url, os.environ.get(API_KEY_ENV_VAR), args.concurrency
            )
        except ValueError as error:
            parser.error(f"{error}; set ${API_KEY_ENV_VAR}")
    return args


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = _parse_args(argv)
    spark = spark or get_session(f"crosscurrent {args.command}")
    args.run(spark, args)
    if (
        getattr(args, "strict", False)
        and not Table(spark, f"{args.output}/failed_requests").read().isEmpty()
    ):
        raise SystemExit(f"some requests failed; see {args.output}/failed_requests")
