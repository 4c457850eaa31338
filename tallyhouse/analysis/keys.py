"""Checks for duplicate business keys and orphaned foreign keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    col,
    collect_set,
    count,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.text import fold, nullify_tokens
from tallyhouse.operators.dedupe import (
    compute_key_statistics,
    find_duplicate_rows,
    find_duplicate_keys,
)
from tallyhouse.operators.frames import union_with_label
from tallyhouse.operators.joins import filter_unmatched, lookup
from tallyhouse.retail.cleaning import (
    nullify_missing,
    standardise_orders,
    deduplicate_orders,
)
from tallyhouse.retail.orders import Feeds, amount_if_accepted, classify_orders, outcome
from tallyhouse.retail.schema import ORDER_FIELDS

_BUSINESS_KEYS = {
    "raw_orders": "order_id",
    "raw_customers": "customer_id",
    "raw_products": "product_id",
}


def count_duplicates_per_delivery(feeds: Feeds) -> DataFrame:
    """Count duplicate business keys per feed and delivery. All missing keys count as one key."""
    key_stats = {
        name: compute_key_statistics(df, _BUSINESS_KEYS[name], by="batch_date")
        for name, df in feeds.as_sent().items()
    }
    return union_with_label("table_name", key_stats)


def find_dropped_duplicates(raw_orders: DataFrame) -> DataFrame:
    """Return order rows dropped by deduplication, with ``kept_seq`` identifying the retained row.

    ``is_exact`` is true if the raw values match the retained row, and false if they conflict.
    """
    keyed_orders = raw_orders.withColumn("key", nullify_tokens(col("order_id")))
    return find_duplicate_rows(keyed_orders, "key", "seq", ORDER_FIELDS).select(
        "seq",
        col("key").alias("order_id"),
        col("first_position").alias("kept_seq"),
        "copy_no",
        "is_exact",
    )


def find_ignored_corrections(feeds: Feeds) -> DataFrame:
    """Return orders whose first and last versions differ after cleaning.

    The job keeps only the first version. Reporting the outcome and sales amount of both exposes
    late payments, cancellations and corrections that never reach the warehouse.
    """
    keyed_orders = nullify_missing(feeds.orders, ["order_id"]).filter(
        col("order_id").isNotNull()
    )
    seq_ranges = find_duplicate_keys(
        keyed_orders, "order_id", array(F.min("seq"), F.max("seq")).alias("ends")
    )
    boundary_seqs = seq_ranges.select(
        "row_count", posexplode("ends").alias("end", "seq")
    )
    order_versions = standardise_orders(feeds.orders.join(boundary_seqs, "seq"))
    version = struct(
        struct(*ORDER_FIELDS).alias("fields"),
        outcome().alias("outcome"),
        zeroifnull(amount_if_accepted()).alias("sales"),
    )
    return (
        classify_orders(order_versions, feeds.customer_ids(), feeds.product_ids())
        .groupBy("order_id", "row_count")
        .agg(
            min_by(version, "end").alias("first"), max_by(version, "end").alias("last")
        )
        .filter(col("first.fields") != col("last.fields"))
        .select(
            "order_id",
            "row_count",
            col("first.outcome").alias("first_outcome"),
            col("last.outcome").alias("last_outcome"),
            col("first.sales").alias("first_sales"),
            col("last.sales").alias("last_sales"),
        )
    )


def classify_references(feeds: Feeds) -> DataFrame:
    """Classify each order row by when its customer and product records were delivered.

    Each reference gets the first applicable label of ``same_delivery``, ``earlier_delivery``,
    ``later_delivery`` and ``none``.
    """
    tables = feeds.as_sent()
    orders = tables["raw_orders"]
    for dimension in ("customer", "product"):
        # Collect distinct delivery dates per id, so duplicate rows add no extra entries.
        join_key = f"{dimension}_id"
        dimension_df = tables[f"raw_{dimension}s"]
        delivery_dates = dimension_df.groupBy(join_key).agg(
            collect_set("batch_date").alias(dimension)
        )
        orders = lookup(orders, delivery_dates, join_key).withColumn(
            dimension, _classify_reference(col(dimension))
        )
    return orders.select(
        "seq",
        col("customer").alias("customer_match"),
        col("product").alias("product_match"),
    )


def _classify_reference(delivery_dates: Column) -> Column:
    batch_date = col("batch_date")
    return (
        when(delivery_dates.isNull(), "none")
        .when(array_contains(delivery_dates, batch_date), "same_delivery")
        .when(array_min(delivery_dates) < batch_date, "earlier_delivery")
        .otherwise("later_delivery")
    )


def orphan_keys(feeds: Feeds) -> DataFrame:
    """Return ids referenced by orders but missing from the dimension feeds, with order counts.

    ``suggested_id`` is a known id that differs from the orphan only in case or padding.
    """
    referenced_ids = (
        deduplicate_orders(feeds.orders)
        .select(
            col("customer_id").alias("customer"), col("product_id").alias("product")
        )
        .unpivot([], ["customer", "product"], "dimension", "id")
        .groupBy("dimension", "id")
        .agg(count("*").alias("order_count"))
    )
    ids = {
        "customer": feeds.customer_ids().toDF("id"),
        "product": feeds.product_ids().toDF("id"),
    }
    known_ids = union_with_label("dimension", ids)
    normalised_id = fold(col("id")).alias("folded")
    suggestions = known_ids.groupBy("dimension", normalised_id).agg(
        F.min("id").alias("suggested_id")
    )
    orphans = filter_unmatched(referenced_ids, known_ids, ["dimension", "id"]).select(
        "*", normalised_id
    )
    return lookup(orphans, suggestions, ["dimension", "folded"]).select(
        "dimension", col("id").alias("orphan_id"), "order_count", "suggested_id"
    )
