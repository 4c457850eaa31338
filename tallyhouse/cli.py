"""Load a retail warehouse from raw files, maintain it, and query it."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from tallyhouse.plans import all_plans
from tallyhouse.retail.backfill import backfill
from tallyhouse.retail.dataset import RetailData
from tallyhouse.retail.job import run_job
from tallyhouse.retail.monthly_export import export_months, export_one_month
from tallyhouse.retail.schema import FACT_SALES, PRODUCT_FEED
from tallyhouse.retail.warehouse import open_warehouse
from tallyhouse.session import build_session
from tallyhouse.sources.database import DatabaseTable
from tallyhouse.sources.files import CsvFiles, JsonFiles, Source
from tallyhouse.storage.housekeeping import Housekeeper
from tallyhouse.storage.table_store import TableStore

_WAREHOUSE_HELP = "folder of the star schema"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(
        filename=options.log_file, format="%(asctime)s %(name)s: %(message)s"
    )
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    return options.action(options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("--log-file", help="log here and not to standard error")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    add_argument = add_command("run", _run)
    add_argument("--orders", required=True, help="CSV file or folder")
    add_argument("--customers", required=True, help="CSV file or folder")
    add_argument("--products", required=True, help="JSON file or folder")
    add_argument(
        "--stores-url", help="JDBC URL of the database that has the stores table"
    )
    add_argument("--warehouse", required=True, help=_WAREHOUSE_HELP)
    add_argument(
        "--output", required=True, help="folder for the rejects and the report"
    )
    add_argument(
        "--multi-line",
        nargs="+",
        default=[],
        choices=["orders", "customers"],
        help="CSV feeds with quoted line breaks; each of their files is read by one task",
    )
    add_argument(
        "--json-lines",
        action="store_true",
        help="products are one per line, not an array",
    )
    add_argument(
        "--sort-rejects", action="store_true", help="by reason, then as they arrived"
    )
    add_argument(
        "--strict", action="store_true", help="exit with 1 if validation fails"
    )

    add_argument = add_command("backfill", _backfill)
    add_argument("--data", required=True, help="folder of the raw Parquet tables")
    add_argument("--warehouse", required=True, help=_WAREHOUSE_HELP)
    add_argument(
        "--output", required=True, help="folder for the rejects and the reports"
    )

    add_argument = add_command("export", _export)
    add_argument("--warehouse", required=True, help=_WAREHOUSE_HELP)
    add_argument(
        "--output", required=True, help="folder that gets one subfolder per month"
    )
    add_argument(
        "--month",
        type=_parse_month_start,
        metavar="YYYY-MM",
        help="export only this month",
    )

    add_argument = add_command("compact", _compact)
    add_argument("--warehouse", required=True, help=_WAREHOUSE_HELP)

    add_argument = add_command("query", _query)
    add_argument(
        "name", choices=all_plans(), metavar="name", help="see the list command"
    )
    add_argument(
        "--data",
        required=True,
        help="folder of the retail Parquet tables, or a warehouse",
    )
    add_argument(
        "--output", help="new folder for the result as Parquet; else a preview is shown"
    )

    add_command("list", _list)
    return parser


def _parse_month_start(month: str) -> date:
    return date.fromisoformat(f"{month}-01")


def _run(options: argparse.Namespace) -> int:
    """Clean the feeds, load the warehouse and validate it."""
    sources: dict[str, Source] = {
        "orders": CsvFiles(options.orders, "orders" in options.multi_line),
        "customers": CsvFiles(options.customers, "customers" in options.multi_line),
        "products": JsonFiles(options.products, PRODUCT_FEED, not options.json_lines),
    }
    if options.stores_url:
        sources["stores"] = DatabaseTable(options.stores_url, "stores")
    paths = options.warehouse, options.output
    report = run_job(
        build_session(), sources, *paths, sort_rejects=options.sort_rejects
    )
    metrics = report.first().asDict()
    print(json.dumps(metrics))
    return int(options.strict and metrics["status"] != "PASS")


def _backfill(options: argparse.Namespace) -> None:
    """Load every batch of the raw tables, oldest first."""
    spark = build_session()
    feeds = RetailData(spark, options.data).feeds()
    reports = backfill(feeds, open_warehouse(spark, options.warehouse), options.output)
    for report in reports.orderBy("batch_date").collect():
        print(json.dumps(report.asDict(), default=str))


def _export(options: argparse.Namespace) -> None:
    """Export the fact table as CSV, one folder per month."""
    facts = TableStore(build_session(), options.warehouse).read(FACT_SALES)
    if options.month:
        export_one_month(facts, options.output, options.month)
    else:
        export_months(facts, options.output)


def _compact(options: argparse.Namespace) -> None:
    """Compact small files and print the folders that the warehouse no longer needs."""
    for folder in Housekeeper(TableStore(build_session(), options.warehouse)).tidy():
        print(folder)


def _query(options: argparse.Namespace) -> None:
    """Run a predefined query."""
    result = all_plans()[options.name](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _list(options: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, plan in all_plans().items():
        print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")
