"""Command-line interface for running jobs and named queries from a shell or a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.feeds import ALL_FEEDS, CALENDAR, COSTS, TRANSACTIONS
from tillroll.functions.periods import delivered_before
from tillroll.jobs.crawl import crawl
from tillroll.jobs.ingest import clean_deliveries
from tillroll.jobs.new_files import load_new_files
from tillroll.jobs.nightly import (
    compact_weekly_table,
    publish_weekly_view,
    refresh_from_staging,
    run_nightly,
)
from tillroll.jobs.staging import Staging
from tillroll.jobs.upsert import KeyedCosts, KeyedTransactions
from tillroll.jobs.warehouse import Warehouse
from tillroll.jobs.weekly import apply_corrections, open_weekly_table
from tillroll.operators import headers, line_checks
from tillroll.operators.cleaning import FillPolicy
from tillroll.operators.frames import literal_rows
from tillroll.queries import all_queries
from tillroll.session import session_builder
from tillroll.sources.deliveries import find_files, list_files, read_lines
from tillroll.sources.tables import read_table, store
from tillroll.sources.versioned_table import Version
from tillroll.streaming.over_returns import OverReturnedLines
from tillroll.streaming.runner import read_table_stream
from tillroll.streaming.staging import TransactionDeduplicator, TransactionIngest
from tillroll.streaming.totals import HourlySiteSalesAggregator, WeeklySalesAggregator

_FEEDS = {feed.name: feed for feed in ALL_FEEDS}
_FILE_CHECKS = {
    "header_drift": headers.drifted_headers,
    "ragged_records": line_checks.ragged_records,
    "invalid_cells": line_checks.invalid_cells,
    "overlong_cells": line_checks.overlong_delivered_cells,
}
_STREAMS = {
    "ingest": TransactionIngest,
    "drop-resent": TransactionDeduplicator,
    "weekly-sales": WeeklySalesAggregator,
    "hourly-sales": HourlySiteSalesAggregator,
    "over-returns": OverReturnedLines,
}
# Parsers for query parameters, keyed by type annotation. Parameters of any other type remain strings.
_PARAMETER_TYPES = {
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "Feed": _FEEDS.__getitem__,
}
_ARGUMENTS = {
    "deliveries": dict(help="folder of delivered .dlm.gz files, at any depth"),
    "cleaned": dict(help="folder of the cleaned CSV files"),
    "warehouse": dict(help="folder of the stored tables"),
    "store": dict(
        help="root of tables that are published together, on an object store or any file system"
    ),
    "file_paths": dict(
        nargs="+",
        help="paths of transaction files within the folder that they were delivered to",
    ),
    "table": dict(help="folder of a weekly table, or the root of published tables"),
    "findings": dict(help="new folder for one Parquet table per check"),
    "name": dict(help="a name that the list command shows"),
    "statement": dict(
        help="Spark SQL, with tables named as in staging.fact_transactions"
    ),
    "stream": dict(choices=_STREAMS, help="the streaming job"),
    "state": dict(help="the job's own folder, for its tables and its progress"),
    "data_dir": dict(help="folder of <table>.parquet tables"),
    "--batch": dict(
        type=int,
        required=True,
        help="number of this load; repeating a number loads nothing twice",
    ),
    "--schema": dict(
        default="staging", help="catalog schema of the tables (default: staging)"
    ),
    "--feeds": dict(nargs="+", choices=_FEEDS, metavar="FEED", help="default: all ten"),
    "--fill": dict(
        choices=[policy.value for policy in FillPolicy],
        default="typed",
        help="which nulls to fill",
    ),
    "--full": dict(
        action="store_true",
        help="rebuild every staged week, not only those with new rows",
    ),
    "--plain": dict(
        action="store_true",
        help="write only the declared columns, for another warehouse's loader",
    ),
    "--keep": dict(
        type=int,
        default=2,
        help="how many of the newest versions must stay readable (default: 2)",
    ),
    "--since": dict(
        type=datetime.fromisoformat,
        default=datetime.min,
        help="take only rows delivered from then on",
    ),
    "--every": dict(
        help='keep running, with a batch at an interval such as "5 minutes"'
    ),
    "--set": dict(
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    ),
    "--output": dict(
        help="new folder for the result as Parquet; without it the first rows are printed"
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        subparser.set_defaults(run=handler, feeds=list(_FEEDS))

    add_command(
        "nightly",
        _nightly,
        "deliveries",
        "cleaned",
        "warehouse",
        "--batch",
        "--schema",
        "--feeds",
        "--fill",
    )
    add_command("crawl", _crawl, "deliveries", "warehouse", "--schema")
    add_command("audit", _audit, "deliveries", "findings")
    add_command(
        "clean", _clean, "deliveries", "cleaned", "--feeds", "--fill", "--plain"
    )
    add_command("load", _load, "cleaned", "warehouse", "--batch", "--schema", "--feeds")
    add_command(
        "load-new",
        _load_new,
        "deliveries",
        "warehouse",
        "--schema",
        "--feeds",
        "--fill",
    )
    add_command("verify", _verify, "warehouse", "--schema")
    add_command("refresh", _refresh, "warehouse", "--schema", "--full")
    add_command("compact", _compact, "warehouse", "--schema")
    add_command("sql", _sql, "warehouse", "statement", "--schema", "--output")
    add_command("publish", _publish, "deliveries", "store", "--feeds", "--fill")
    add_command("withdraw", _withdraw, "store", "file_paths")
    add_command("unused", _unused, "table", "--keep")
    add_command("merge", _merge, "data_dir", "state", "--batch", "--since")
    add_command("follow", _follow, "stream", "data_dir", "state", "--every")
    add_command("query", _query, "name", "data_dir", "--set", "--output")
    add_command("list", _list)
    options = parser.parse_args(argv)
    options.feeds = [_FEEDS[name] for name in options.feeds]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    options.run(options)


def _nightly(options: argparse.Namespace) -> None:
    """Run the full batch pipeline: clean, load, validate and refresh."""
    paths = options.deliveries, options.cleaned, options.warehouse
    kwargs = dict(
        batch=options.batch,
        feeds=options.feeds,
        schema=options.schema,
        policy=FillPolicy(options.fill),
    )
    _print_version(run_nightly(_get_spark_session(), *paths, **kwargs))


def _crawl(options: argparse.Namespace) -> None:
    """Infer the schemas of delivered files and register each feed as a catalog table."""
    lines_df = _read_delivered_lines(options)
    crawl(lines_df, options.warehouse, options.schema).orderBy(
        "file_path", "ordinal"
    ).show(200, truncate=False)


def _audit(options: argparse.Namespace) -> None:
    """Check delivered files for header drift, ragged records, and invalid or overlong cells."""
    lines_df = _read_delivered_lines(options)
    for name, check in _FILE_CHECKS.items():
        print(f"{name}: {store(check(lines_df), name, options.findings).count()}")


def _clean(options: argparse.Namespace) -> None:
    """Clean delivered files into one CSV folder per feed, resuming any interrupted run."""
    kwargs = dict(policy=FillPolicy(options.fill), traced=not options.plain)
    for summary in clean_deliveries(
        _get_spark_session(),
        options.deliveries,
        options.cleaned,
        options.feeds,
        **kwargs,
    ):
        print(summary)


def _load(options: argparse.Namespace) -> None:
    """Load cleaned CSV folders into the staging tables and validate the row counts."""
    _open_staging(options).load_cleaned(options.cleaned, options.batch)


def _load_new(options: argparse.Namespace) -> None:
    """Clean and stage the delivered files that have not been processed yet."""
    staging = _open_staging(options)
    files_df = list_files(staging.spark, options.deliveries)
    for feed in staging.feeds:
        print(
            f"{feed.name}: run {load_new_files(staging, feed, files_df, FillPolicy(options.fill))}"
        )


def _verify(options: argparse.Namespace) -> None:
    """Show the staged row counts, ten transactions and the five latest load errors."""
    staging = _open_staging(options)
    for feed in staging.feeds:
        print(f"{feed.name}: {staging.read(feed).count()} rows")
    staging.read(TRANSACTIONS).show(10)
    staging.latest_errors().select(
        "landed_at", "file_path", "line_no", "column_name", "reason"
    ).show(truncate=False)


def _refresh(options: argparse.Namespace) -> None:
    """Refresh the weekly sales table from the staging tables."""
    _print_version(refresh_from_staging(_open_staging(options), full=options.full))


def _compact(options: argparse.Namespace) -> None:
    """Compact the weekly sales table into one version, so that readers no longer depend on older versions."""
    _print_version(compact_weekly_table(_open_staging(options)))


def _sql(options: argparse.Namespace) -> None:
    """Run SQL against the staging tables, the load errors and the weekly sales."""
    staging = _open_staging(options)
    publish_weekly_view(staging)
    _write_or_show(staging.spark.sql(options.statement), options.output)


def _publish(options: argparse.Namespace) -> None:
    """Stage new files, refresh weekly sales and publish all tables atomically. Supports object stores."""
    files_df = list_files(_get_spark_session(), options.deliveries)
    warehouse = Warehouse(_get_spark_session(), options.store)
    _print_version(
        warehouse.load(
            files_df, feeds=options.feeds, policy=FillPolicy(options.fill)
        ).weekly
    )


def _withdraw(options: argparse.Namespace) -> None:
    """Roll back published transaction files and recompute the affected weeks."""
    paths_df = literal_rows(
        _get_spark_session(),
        ({"file_path": path} for path in options.file_paths),
        "file_path string",
    )
    _print_version(
        Warehouse(_get_spark_session(), options.store).withdraw(paths_df).weekly
    )


def _unused(options: argparse.Namespace) -> None:
    """List data folders that no retained version references. They are safe to delete while no job is writing."""
    for path in open_weekly_table(_get_spark_session(), options.table).unused_folders(
        options.keep
    ):
        print(path)


def _merge(options: argparse.Namespace) -> None:
    """Upsert transactions and costs by key, and update weekly sales, counting each order line once."""
    spark, root = _get_spark_session(), options.state
    is_new = ~delivered_before(options.since)
    KeyedCosts(spark, f"{root}/costs").merge(
        read_table(spark, options.data_dir, COSTS).filter(is_new)
    )
    transactions_table = KeyedTransactions(spark, f"{root}/transactions")
    weekly_table = open_weekly_table(spark, f"{root}/weekly_sales")
    updates_df = read_table(spark, options.data_dir, TRANSACTIONS).filter(is_new)
    _print_version(
        apply_corrections(
            transactions_table,
            weekly_table,
            updates_df,
            read_table(spark, options.data_dir, CALENDAR),
            options.batch,
        )
    )


def _follow(options: argparse.Namespace) -> None:
    """Run a streaming job on the files added to its source table since the last run."""
    spark = _get_spark_session()
    job_class = _STREAMS[options.stream]
    lookup_dfs = (
        [read_table(spark, options.data_dir, CALENDAR)]
        if job_class is WeeklySalesAggregator
        else []
    )
    job = job_class(spark, options.state, *lookup_dfs)
    job.follow(
        read_table_stream(spark, options.data_dir, job.SOURCE), options.every
    ).awaitTermination()


def _query(options: argparse.Namespace) -> None:
    """Run a named query."""
    query = all_queries().get(options.name)
    if query is None:
        raise SystemExit(
            f"There is no query {options.name}. The list command shows all names."
        )
    params = dict(_parse_parameter(query, assignment) for assignment in options.set)
    _write_or_show(
        query(_get_spark_session(), options.data_dir, **params), options.output
    )


def _parse_parameter(query: Callable, assignment: str) -> tuple[str, object]:
    name, _, raw_value = assignment.partition("=")
    optional_params = dict(list(inspect.signature(query).parameters.items())[2:])
    try:
        return name, _PARAMETER_TYPES.get(optional_params[name].annotation, str)(
            raw_value
        )
    except (KeyError, ValueError):
        raise SystemExit(
            f"Cannot set {assignment}. The parameters are: {', '.join(optional_params) or 'none'}."
        ) from None


def _list(_options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _print_version(version: Version) -> None:
    print(f"weekly_sales is at version {version.number}")


def _read_delivered_lines(options: argparse.Namespace) -> DataFrame:
    """Decompress and materialize the delivered lines once, since a crawl or an audit scans them several times."""
    return store(
        read_lines(
            _get_spark_session(), find_files(_get_spark_session(), options.deliveries)
        ),
        "delivered_lines",
    )


def _open_staging(options: argparse.Namespace) -> Staging:
    return Staging(
        _get_spark_session(), options.warehouse, options.schema, options.feeds
    )


def _get_spark_session() -> SparkSession:
    return session_builder().getOrCreate()
