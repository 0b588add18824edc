"""The command line: `python -m tillhouse <command>`, or the same arguments after spark-submit."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import discover_queries
from tillhouse.plans import exports
from tillhouse.plans.load import (
    LoadError,
    LoadOptions,
    LoadReport,
    load_from_api,
    load_warehouse,
)
from tillhouse.plans.publish import control_totals, publish_warehouse
from tillhouse.schemas import FACT_ORDERS, TABLES
from tillhouse.session import build_session
from tillhouse.sources.api import LiveApi, RecordedApi, build_page_requests
from tillhouse.sources.database import Database
from tillhouse.sources.feeds import Feeds, read_feeds
from tillhouse.sources.folder import SCHEMAS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import StarSchema
from tillhouse.streaming.carts import (
    CartFacts,
    CartSessions,
    CartVersions,
    DailyCategorySales,
)
from tillhouse.streaming.customers import CustomerValues, UserUpserts
from tillhouse.streaming.prices import PriceChanges
from tillhouse.streaming.responses import ResponseIngest
from tillhouse.transforms.orders import OrderHistory

Arguments = argparse.Namespace

# Each streaming job's input, and how to make the job from a warehouse and the job's own folder.
_STREAMS = {
    "responses": (
        "api_responses",
        lambda house, folder: ResponseIngest(house.spark, folder),
    ),
    "users": ("raw_users", UserUpserts),
    "price-changes": (
        "raw_products",
        lambda house, folder: PriceChanges(house.spark, folder, house.star().products),
    ),
    "cart-facts": (
        "raw_carts",
        lambda house, folder: CartFacts(house.spark, folder, house.star),
    ),
    "cart-versions": (
        "raw_carts",
        lambda house, folder: CartVersions(house.spark, folder),
    ),
    "cart-sessions": (
        "raw_carts",
        lambda house, folder: CartSessions(house.spark, folder),
    ),
    "daily-sales": (
        "raw_carts",
        lambda house, folder: DailyCategorySales(house.spark, folder, house.star),
    ),
    "customer-values": (
        "fact_orders",
        lambda house, folder: CustomerValues(house.spark, folder),
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        arguments.run(arguments)
    except (LoadError, AnalysisException, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"tillhouse: {error}") from error


def load(arguments: Arguments) -> None:
    """Load users, products and carts into a new or existing warehouse."""
    history = OrderHistory(arguments.start, arguments.end, arguments.cycles)
    options = LoadOptions(arguments.fact_mode, arguments.load_id)
    spark = _get_or_create_session()
    warehouse = Warehouse(spark, arguments.warehouse).create(arguments.copy_of)
    if arguments.api:
        pages = build_page_requests(
            spark,
            {f"/{name}": count for name, count in zip(Feeds._fields, arguments.pages)},
        )
        report = load_from_api(
            LiveApi(arguments.api), pages, warehouse, history, options
        )
    elif arguments.saved:
        api = RecordedApi.from_files(spark, arguments.saved)
        report = load_from_api(api, api.pages, warehouse, history, options)
    else:
        report = load_warehouse(
            arguments.json or read_feeds(spark, arguments.data),
            warehouse,
            history,
            options,
        )
    _print_report(report)


def stream(arguments: Arguments) -> None:
    """Run a streaming job on the files that arrive in a folder. It keeps its state in <warehouse>/streams/<job>."""
    warehouse = _open_existing_warehouse(arguments)
    table, new_job = _STREAMS[arguments.job]
    job = new_job(warehouse, f"{warehouse.path}/streams/{arguments.job}")
    files = warehouse.spark.readStream.option(
        "maxFilesPerTrigger", arguments.batch_files
    )
    job.start(
        files.load(arguments.inbox, arguments.format, SCHEMAS[table]), arguments.every
    ).awaitTermination()
    _write_or_show(job.result(), arguments)


def retry(arguments: Arguments) -> None:
    """Try the cart-facts stream's quarantine again with the current dimensions, and show the recovered lines."""
    warehouse = _open_existing_warehouse(arguments)
    job = CartFacts(
        warehouse.spark, f"{warehouse.path}/streams/cart-facts", warehouse.star
    )
    _write_or_show(job.retry_quarantine(), arguments)


def loads(arguments: Arguments) -> None:
    """Show the stored report of every load."""
    _write_or_show(_open_existing_warehouse(arguments).load_reports.read(), arguments)


def export(arguments: Arguments) -> None:
    """Store the eight analysis reports. The warehouse is a folder or a JDBC address."""
    stored = exports.export_analysis_reports(
        _load_star_schema(arguments), arguments.output
    )
    exports.export_totals(stored, "report").show(truncate=False)


def dashboard(arguments: Arguments) -> None:
    """Store the datasets and display tables of the dashboard. The warehouse is a folder or a JDBC address."""
    stored = exports.refresh_dashboard(_load_star_schema(arguments), arguments.output)
    exports.export_totals(stored, "dataset").show(truncate=False)


def publish(arguments: Arguments) -> None:
    """Copy the warehouse to a database. The login is read from DATABASE_USER and DATABASE_PASSWORD."""
    warehouse = _open_existing_warehouse(arguments)
    database = _connect_database(arguments.url)
    publish_warehouse(warehouse.star(), database, replace_facts=arguments.replace_facts)
    control_totals(database.star()).show(truncate=False)


def sql(arguments: Arguments) -> None:
    """Answer a Spark SQL query over the four tables. The warehouse is a folder or a JDBC address."""
    _write_or_show(_load_star_schema(arguments).sql(arguments.statement), arguments)


def unused(arguments: Arguments) -> None:
    """List the warehouse's folders that no current table needs, for a retention job."""
    warehouse = _open_existing_warehouse(arguments)
    for table in (
        *map(warehouse.table, TABLES),
        warehouse.quarantine,
        warehouse.load_reports,
    ):
        for folder in table.unused_folders():
            print(folder)


def query(arguments: Arguments) -> None:
    """Run a ready-made query on a data folder."""
    _write_or_show(
        discover_queries()[arguments.name](_get_or_create_session(), arguments.data),
        arguments,
    )


def queries(_: Arguments) -> None:
    """List the ready-made queries."""
    for name, function in discover_queries().items():
        print(f"{name:30}{function.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillhouse", description="A retail data warehouse on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[Arguments], None], *positional: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in positional:
            command.add_argument(name)
        return command

    _add_load_options(add(load, "warehouse"))
    add(export, "warehouse", "output")
    add(dashboard, "warehouse", "output")
    publishing = add(publish, "warehouse", "url")
    publishing.add_argument(
        "--replace-facts",
        action="store_true",
        help="needed after a load overwrote the fact",
    )
    add(unused, "warehouse")
    add(queries)
    ready_made = add(query)
    ready_made.add_argument("name", choices=discover_queries(), metavar="name")
    ready_made.add_argument("data")
    streaming = add(stream, "warehouse")
    _add_stream_options(streaming)
    upkeep = (add(loads, "warehouse"), add(retry, "warehouse"))
    for command in (ready_made, streaming, add(sql, "warehouse", "statement"), *upkeep):
        command.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="otherwise, show this many rows"
        )
    return parser


def _add_load_options(command: argparse.ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--json", metavar="FOLDER", help="JSON Lines in users/, products/ and carts/"
    )
    source.add_argument(
        "--data", metavar="FOLDER", help="a data folder with the three raw feeds"
    )
    source.add_argument(
        "--api",
        metavar="URL",
        help="such as 'https://shop.example{endpoint}?page={page_no}'",
    )
    source.add_argument(
        "--saved",
        metavar="FOLDER",
        help="saved API answers, as <endpoint>/<page number>.json",
    )
    command.add_argument(
        "--pages",
        type=int,
        nargs=3,
        default=[1, 1, 1],
        metavar=("USERS", "PRODUCTS", "CARTS"),
    )
    command.add_argument(
        "--copy-of",
        metavar="FOLDER",
        help="start a new warehouse from a data folder's tables",
    )
    command.add_argument("--start", type=date.fromisoformat, default=OrderHistory.start)
    command.add_argument("--end", type=date.fromisoformat, default=OrderHistory.end)
    command.add_argument(
        "--cycles",
        type=int,
        default=OrderHistory.cycles,
        help="how often the carts are repeated",
    )
    command.add_argument(
        "--fact-mode", choices=("append", "overwrite"), default="append"
    )
    command.add_argument(
        "--load-id", help="run again under the same id to finish a load that stopped"
    )


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("job", choices=_STREAMS)
    command.add_argument("inbox")
    command.add_argument("--format", choices=("json", "parquet"), default="json")
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running; otherwise stop once the inbox is done",
    )
    command.add_argument(
        "--batch-files",
        type=int,
        default=1000,
        help="the most files to take in one batch",
    )


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_existing_warehouse(arguments: Arguments) -> Warehouse:
    warehouse = Warehouse(_get_or_create_session(), arguments.warehouse)
    if not warehouse.table(FACT_ORDERS).exists():
        raise FileNotFoundError(f"No warehouse at {arguments.warehouse}")
    return warehouse


def _connect_database(url: str) -> Database:
    login = {
        name: os.environ.get(f"DATABASE_{name.upper()}")
        for name in ("user", "password")
    }
    return Database(
        _get_or_create_session(),
        url,
        {name: value for name, value in login.items() if value},
    )


def _load_star_schema(arguments: Arguments) -> StarSchema:
    if arguments.warehouse.startswith("jdbc:"):
        return _connect_database(arguments.warehouse).snapshot()
    return _open_existing_warehouse(arguments).star()


def _write_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)


def _print_report(report: LoadReport) -> None:
    print(
        f"Load {report.load_id} stored: {', '.join(report.published) or 'nothing, it had finished before'}"
    )
    for check in report.checks:
        print(f"  {check.status:6}{check.check_name}: {check.violations}")
    for name, value in (report.summary.asDict() if report.summary else {}).items():
        print(f"  {name}: {value}")
