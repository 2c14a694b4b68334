"""Run the poster warehouse jobs. Exits with code 3 if a load is rejected."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timezone

from lobbycard.errors import LoadRejectedError
from lobbycard.jobs import JOBS
from lobbycard.model import DIMENSION, WAREHOUSE
from lobbycard.plans.crawl import create_url_df
from lobbycard.plans.live import (
    LiveSystems,
    export_table,
    import_table,
    load_live_dimension,
    load_live_sales,
)
from lobbycard.session import build_session
from lobbycard.sources.jdbc import Database
from lobbycard.sources.store import Store
from lobbycard.sources.web import WebService
from lobbycard.streaming.runner import TriggerConfig

EXIT_LOAD_REJECTED = 3

# Read credentials from the environment so they do not appear in process listings.
_CREDENTIAL_ENV_VARS = {
    "user": "LOBBYCARD_DB_USER",
    "password": "LOBBYCARD_DB_PASSWORD",
}
# Maps job parameter names to the ``run`` flags that only some jobs accept.
_JOB_OPTIONS = {
    "store_dir": "--store",
    "load_date": "--load-date",
    "start_urls": "--start-url",
    "pace": "--every",
}
_CRAWL_LIMITS = {
    "tasks": "how many tasks send requests at once",
    "threads": "how many requests each of them has open",
    "guesses_per_page": "how many page numbers are tried ahead for each page found",
}
_LIVE_LOADS = {WAREHOUSE: load_live_sales, DIMENSION: load_live_dimension}


def _today_utc() -> date:
    return datetime.now(timezone.utc).date()


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _open_store(arguments: argparse.Namespace) -> Store:
    return Store(build_session(), arguments.store_dir)


def _build_database(arguments: argparse.Namespace) -> Database:
    properties = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(arguments.jdbc_url, properties, arguments.connections)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    job_params = inspect.signature(job).parameters
    cli_options = {
        name: value for name in _JOB_OPTIONS if (value := getattr(arguments, name))
    }
    if unsupported_flags := [
        _JOB_OPTIONS[name] for name in cli_options if name not in job_params
    ]:
        raise SystemExit(
            f"{arguments.job} does not take {' or '.join(unsupported_flags)}"
        )
    options = {"load_date": _today_utc(), "strict": True, **cli_options}
    options = {name: value for name, value in options.items() if name in job_params}
    result_df = job(build_session(), arguments.data_dir, **options)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)


def _load_live(arguments: argparse.Namespace) -> None:
    store = _open_store(arguments)
    limits = {name: getattr(arguments, name) for name in _CRAWL_LIMITS}
    service = replace(WebService.for_sites_of(arguments.start_urls), **limits)
    start_urls_df = create_url_df(store.spark, arguments.start_urls)
    systems = LiveSystems(
        _build_database(arguments),
        arguments.table,
        service,
        start_urls_df,
        arguments.date_column,
    )
    _LIVE_LOADS[arguments.name](store, systems, arguments.load_date or _today_utc())


def _import(arguments: argparse.Namespace) -> None:
    store = _open_store(arguments)
    database = _build_database(arguments)
    import_table(
        store, arguments.name, database, arguments.table, arguments.date_column
    )


def _export(arguments: argparse.Namespace) -> None:
    store = _open_store(arguments)
    database = _build_database(arguments)
    export_table(
        store, arguments.name, database, arguments.table, arguments.date_column
    )


def _list_unused(arguments: argparse.Namespace) -> None:
    for folder in _open_store(arguments).unused_folders():
        print(folder)


def _add_store_option(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--store",
        dest="store_dir",
        required=required,
        help="the folder of the published tables",
    )


def _add_database_options(parser: argparse.ArgumentParser, table_help: str) -> None:
    parser.add_argument("jdbc_url")
    parser.add_argument("table", help=table_help)
    parser.add_argument("--connections", type=int, default=Database.connections)
    parser.add_argument(
        "--name", choices=_LIVE_LOADS, default=WAREHOUSE, help="the store's table"
    )
    _add_store_option(parser)


def _add_load_options(parser: argparse.ArgumentParser, live: bool) -> None:
    parser.add_argument(
        "--start-url",
        dest="start_urls",
        action="append",
        required=live,
        help="the first page of a series in the live catalogue; may be repeated",
    )
    parser.add_argument(
        "--load-date", type=date.fromisoformat, help="default: today in UTC"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lobbycard", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name all jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run a job on a data folder")
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "data_dir", help="the folder that holds the input tables as NAME.parquet"
    )
    run_parser.add_argument(
        "--output", help="a new folder for the result; default: print its first rows"
    )
    run_parser.add_argument(
        "--every",
        dest="pace",
        metavar="SECONDS",
        type=lambda seconds: TriggerConfig(every_seconds=int(seconds)),
        help="keep a stream running; default: end when it has caught up",
    )
    _add_store_option(run_parser, required=False)
    _add_load_options(run_parser, live=False)

    live_parser = subparsers.add_parser(
        "load-live", help="load from a database and the live catalogue"
    )
    live_parser.set_defaults(command=_load_live)
    _add_database_options(live_parser, "the sales table")
    live_parser.add_argument(
        "--date-column", default="sale_date", help="the column with the sale date"
    )
    _add_load_options(live_parser, live=True)
    for name, help_text in _CRAWL_LIMITS.items():
        flag = f"--{name.replace('_', '-')}"
        live_parser.add_argument(
            flag, type=_positive_int, default=getattr(WebService, name), help=help_text
        )

    import_parser = subparsers.add_parser(
        "import", help="start a store from a database's warehouse"
    )
    import_parser.set_defaults(command=_import)
    _add_database_options(import_parser, "the table to read")
    import_parser.add_argument(
        "--date-column", default="load_date", help="the column with the load date"
    )

    export_parser = subparsers.add_parser(
        "export", help="copy a published table to a database"
    )
    export_parser.set_defaults(command=_export)
    _add_database_options(
        export_parser, "the table whose rows to replace, in one transaction"
    )
    export_parser.add_argument(
        "--date-column", default="load_date", help="the column with the load date"
    )

    unused_parser = subparsers.add_parser(
        "unused", help="name a store's folders that no table uses"
    )
    unused_parser.set_defaults(command=_list_unused)
    _add_store_option(unused_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("lobbycard").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except LoadRejectedError as error:
        print(error, file=sys.stderr)
        return EXIT_LOAD_REJECTED
    return 0
