"""Individual pipeline steps, exposed as jobs for tracing how each one transforms the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyhouse.analysis.quality import summarise_cleaning_effects
from tallyhouse.functions.totals import compute_exact_totals, row_count
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.frames import aggregate_per_label, union_with_label, union_all
from tallyhouse.operators.joins import filter_matched, filter_unmatched
from tallyhouse.operators.reconcile import TOTAL_DECIMAL_PLACES
from tallyhouse.operators.rules import first_failure
from tallyhouse.retail import cleaning
from tallyhouse.retail.dataset import RetailData
from tallyhouse.retail.orders import (
    accepted_sales,
    amounts,
    order_field_rules,
    fields_valid,
    is_paid,
    classify_feed_orders,
    flag_known_ids,
    select_rejects,
)
from tallyhouse.retail.schema import (
    AMOUNTS,
    ORDER_FIELDS,
    ORDER_KEYS,
    PRODUCT_FIELDS,
    TABLE_KEYS,
)


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three warehouse tables and list their columns with row and non-null counts."""
    snapshot = RetailData(spark, data_dir).copy_of_warehouse().snapshot()

    def describe_table(table: str, key: str) -> DataFrame:
        column_stats = {
            field.name: {
                "data_type": lit(field.dataType.simpleString()),
                "is_key": lit(field.name == key),
                "row_count": count("*"),
                "filled_count": count(field.name),
            }
            for field in snapshot.schema(table)
        }
        return aggregate_per_label(snapshot.read(table), "column_name", column_stats)

    return union_with_label(
        "table_name",
        {name: describe_table(name, key) for name, key in TABLE_KEYS.items()},
    )


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested fields of every raw product row into columns, without cleaning."""
    flattened_df = cleaning.flatten_products(
        RetailData(spark, data_dir).read("raw_products")
    )
    return flattened_df.select("seq", *PRODUCT_FIELDS)


def count_cleaning_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per raw column that cleaning rewrites, defaults or cannot parse."""
    return summarise_cleaning_effects(RetailData(spark, data_dir).feeds())


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders by id, keeping the first raw row along with its delivery."""
    orders_df = RetailData(spark, data_dir).orders()
    return keep_first(
        cleaning.nullify_missing(orders_df, ["order_id"]), "order_id", ["seq"]
    )


def filter_valid_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that pass field validation, regardless of status."""
    return (
        _read_deduplicated_orders(spark, data_dir)
        .filter(fields_valid())
        .select(*ORDER_FIELDS)
    )


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid or completed orders, regardless of field validity."""
    return (
        _read_deduplicated_orders(spark, data_dir)
        .filter(is_paid())
        .select(*ORDER_FIELDS)
    )


def split_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders quarantined by field or status checks and report the first failing field."""
    failed_field = first_failure({**order_field_rules(), "status": is_paid()})
    return _read_deduplicated_orders(spark, data_dir).select(
        "order_id",
        failed_field.isNotNull().alias("is_quarantined"),
        failed_field.alias("failed_field"),
    )


def lookup_with_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each order's customer and product exist in the feeds."""
    feeds = RetailData(spark, data_dir).feeds()
    orders_df = cleaning.deduplicate_orders(feeds.orders).select(*ORDER_KEYS)
    return flag_known_ids(orders_df, feeds.customer_ids(), feeds.product_ids())


def keep_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose customer already exists in the warehouse."""
    customers_df = RetailData(spark, data_dir).read("stored_customers")
    return filter_matched(
        _read_deduplicated_orders(spark, data_dir), customers_df, "customer_id"
    ).select(*ORDER_KEYS)


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose customer is in neither the feed nor the warehouse."""
    data = RetailData(spark, data_dir)
    known_customers_df = union_all(
        [data.feeds().customer_ids(), data.read("stored_customers")]
    )
    return filter_unmatched(
        _read_deduplicated_orders(spark, data_dir), known_customers_df, "customer_id"
    ).select(*ORDER_KEYS)


def union_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all records the load rejects: rejected orders and dimension rows without an id."""
    feeds = RetailData(spark, data_dir).feeds()
    customers_df = cleaning.nullify_missing(feeds.customers, ["customer_id"])
    missing_id_reason = lit("missing_id").alias("reject_reason")
    rejects_by_feed = {
        "orders": select_rejects(classify_feed_orders(feeds)).select(
            "seq", "reject_reason", "order_id"
        ),
        "customers": customers_df.filter(col("customer_id").isNull()).select(
            "seq", missing_id_reason
        ),
        "products": feeds.products.filter(col("product_id").isNull()).select(
            "seq", missing_id_reason
        ),
    }
    return union_with_label("feed", rejects_by_feed)


def sales_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amounts for every valid order, including pending and cancelled orders."""
    valid_df = _read_deduplicated_orders(spark, data_dir).filter(fields_valid())
    return valid_df.withColumns(amounts()).select("order_id", "status", *AMOUNTS)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pre-load row counts and totals, to the cent, for incoming sales and stored facts."""
    data = RetailData(spark, data_dir)
    sides = {
        "source": accepted_sales(data.feeds()),
        "warehouse": data.read("stored_sales"),
    }
    amounts = {name: col(name) for name in AMOUNTS}
    totals = {
        side: compute_exact_totals(
            df, [], amounts, TOTAL_DECIMAL_PLACES, row_count=row_count()
        )
        for side, df in sides.items()
    }
    return union_with_label("side", totals)


def _read_deduplicated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.deduplicate_orders(RetailData(spark, data_dir).orders())
