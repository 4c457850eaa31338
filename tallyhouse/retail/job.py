"""The end-to-end ETL job: extract, clean, quarantine, load and validate.

The job is idempotent and writes three outputs::

    <warehouse_dir>/             the star schema
    <output_dir>/rejects/        rejected orders as CSV, each with its reject reason
    <output_dir>/validation/     the validation report as JSON
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from tallyhouse.operators.joins import AllKeysExcept
from tallyhouse.operators.sizing import fits_broadcast, repartition_if_needed
from tallyhouse.retail import policy
from tallyhouse.retail.cleaning import (
    deduplicate_customers,
    deduplicate_orders,
    deduplicate_products,
)
from tallyhouse.retail.orders import (
    Feeds,
    classify_orders,
    get_known_ids,
    select_rejects,
    select_sales,
)
from tallyhouse.retail.schema import (
    CUSTOMER_FIELDS,
    FACT_SALES,
    ORDER_FIELDS,
    PRODUCT_FIELDS,
    QUARANTINE,
    REJECT_FIELDS,
)
from tallyhouse.retail.validation import validate
from tallyhouse.retail.warehouse import load, open_warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_text import CSV_DIALECT
from tallyhouse.sources.files import Source
from tallyhouse.storage.exports import write_csv, write_report
from tallyhouse.storage.scratch import materialise, temporary_tables
from tallyhouse.storage.table_store import TableStore

log = logging.getLogger(__name__)

REJECTS_FOLDER = "rejects"
REPORT_FOLDER = "validation"


@dataclass(frozen=True)
class Delivery:
    """A batch of cleaned, deduplicated feeds. Each order has a reject reason, null if accepted.

    All three DataFrames are backed by materialised tables, so they are cheap to reread.
    """

    customers: DataFrame
    products: DataFrame
    orders: DataFrame

    @property
    def sales(self) -> DataFrame:
        return select_sales(self.orders)

    @property
    def rejects(self) -> DataFrame:
        return select_rejects(self.orders)


def extract(spark: SparkSession, sources: Mapping[str, Source]) -> dict[str, DataFrame]:
    """Read all sources concurrently and return their DataFrames keyed by source name."""
    dfs = run_concurrently(
        spark, *(partial(source.read, spark) for source in sources.values())
    )
    return dict(zip(sources, dfs))


def run_job(
    spark: SparkSession,
    sources: Mapping[str, Source],
    warehouse_dir: str,
    output_dir: str,
    *,
    sort_rejects: bool = False,
) -> DataFrame:
    """Run the job and return its validation report.

    ``sources`` must contain ``orders``, ``customers`` and ``products``. Any other source, such as
    ``stores``, is read only as an availability check and does not affect the output.
    """
    raw = extract(spark, sources)
    feeds = Feeds(
        repartition_if_needed(raw.pop("orders"), "seq"),
        raw.pop("customers"),
        raw.pop("products"),
    )
    for name, df in raw.items():
        log.info("Read %d rows of %s", df.count(), name)
    with temporary_tables(spark) as materialise_fn:
        delivery = transform(feeds, materialise_fn)
        warehouse = open_warehouse(spark, warehouse_dir)
        return publish(delivery, warehouse, output_dir, sort_rejects=sort_rejects)


def transform(
    feeds: Feeds, materialise_fn: Callable[[DataFrame], DataFrame] = materialise
) -> Delivery:
    """Clean the feeds and classify the orders. ``materialise_fn`` stores each result for reuse."""
    cleaned = (
        deduplicate_customers(feeds.customers).select(*CUSTOMER_FIELDS),
        deduplicate_products(feeds.products).select(*PRODUCT_FIELDS),
    )
    spark = feeds.orders.sparkSession
    customers, products = run_concurrently(
        spark, *(partial(materialise_fn, df) for df in cleaned)
    )
    # Validate orders against the materialised dimensions so each feed is parsed only once.
    orders = deduplicate_orders(feeds.orders).select("seq", *ORDER_FIELDS)
    dimension_ids = customers.select("customer_id"), products.select("product_id")
    return Delivery(
        customers,
        products,
        _classify_and_materialise(orders, dimension_ids, materialise_fn),
    )


def _classify_and_materialise(
    orders: DataFrame,
    dimension_ids: tuple[DataFrame, DataFrame],
    materialise_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Classify orders, materialising as needed so the result can be reread without a shuffle."""
    if all(map(fits_broadcast, dimension_ids)):
        return materialise_fn(classify_orders(orders, *dimension_ids))
    orders = materialise_fn(orders)
    known_ids = get_known_ids(orders, *dimension_ids, keep=materialise_fn)
    avoids_shuffle = all(
        isinstance(ids, AllKeysExcept) or fits_broadcast(ids) for ids in known_ids
    )
    classified = classify_orders(orders, *known_ids)
    return classified if avoids_shuffle else materialise_fn(classified)


def publish(
    delivery: Delivery,
    warehouse: TableStore,
    output_dir: str,
    *,
    sort_rejects: bool = False,
) -> DataFrame:
    """Quarantine a batch's rejects, load the remaining rows and validate the load.

    Rejects are written first so they can be inspected even if the load fails.
    """
    write_rejects(
        delivery.rejects, f"{output_dir}/{REJECTS_FOLDER}", ordered=sort_rejects
    )
    log.info("Wrote the rejects to %s/%s", output_dir, REJECTS_FOLDER)
    load(warehouse, delivery.customers, delivery.products, delivery.sales, on_disk=True)
    log.info("Loaded the warehouse at %s", warehouse.root.uri)
    report = validate(delivery.sales, warehouse.read(FACT_SALES))
    return write_report(report, f"{output_dir}/{REPORT_FOLDER}")


def write_rejects(rejects: DataFrame, path: str, *, ordered: bool = False) -> None:
    """Overwrite the rejects CSV. ``ordered`` sorts by reason and ``seq``, which costs a shuffle."""
    if ordered:
        precedence = array_position(
            lit(list(policy.REJECT_REASONS)), col("reject_reason")
        )
        rejects = rejects.orderBy(precedence, "seq")
    write_csv(rejects.select(*REJECT_FIELDS), path)


def read_rejects(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rejects written to ``output_dir`` by the last run."""
    path = f"{output_dir}/{REJECTS_FOLDER}"
    return spark.read.csv(path, QUARANTINE, multiLine=True, **CSV_DIALECT)
