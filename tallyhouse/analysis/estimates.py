"""Approximate queries with known error bounds, for when an exact result is not worth the cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, count, inline, lit, percentile_approx

from tallyhouse.analysis.labels import with_category
from tallyhouse.operators import sketches
from tallyhouse.operators.frames import union_all
from tallyhouse.retail.cleaning import nullify_missing
from tallyhouse.retail.schema import ORDER_KEYS


def build_delivery_sketches(raw_orders: DataFrame) -> DataFrame:
    """Build distinct-count sketches of the three id columns, with one row per delivery.

    The sketches are small and worth persisting for reuse.
    """
    orders = nullify_missing(raw_orders, ORDER_KEYS)
    return sketches.build_distinct_sketches(orders, ORDER_KEYS, "batch_date")


def distinct_keys(delivery_sketches: DataFrame) -> DataFrame:
    """Estimate distinct id counts from sketches, per delivery and overall (null ``batch_date``)."""
    per_delivery = sketches.estimate_distinct(
        delivery_sketches, ORDER_KEYS, "batch_date"
    )
    return union_all(
        [per_delivery, sketches.estimate_distinct(delivery_sketches, ORDER_KEYS)]
    )


def find_hot_keys(raw_orders: DataFrame, support_denominator: int = 1000) -> DataFrame:
    """Return ids that appear in at least ``1 / support_denominator`` of all rows.

    Typical causes are a stuck retry loop or a catch-all account.
    """
    return sketches.frequent_values(
        nullify_missing(raw_orders, ORDER_KEYS), ORDER_KEYS, support_denominator
    )


def estimate_amount_quantiles(
    facts: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate order value percentiles per category, with relative rank error <= 1/``accuracy``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        with_category(facts.filter(col("sales_amount").isNotNull()), products)
        .groupBy("category")
        .agg(
            count("*").alias("order_count"),
            lit(list(percentiles)).alias("pct"),
            percentile_approx("sales_amount", quantiles, accuracy).alias("amount"),
        )
        .select("category", "order_count", inline(arrays_zip("pct", "amount")))
        .select("category", "pct", "order_count", "amount")
    )


def build_order_bloom_filter(facts: DataFrame) -> DataFrame:
    """Build a Bloom filter of stored order ids as a table, which is worth persisting for reuse."""
    return sketches.build_bloom_table(facts, "order_id")


def probe_order_bloom_filter(
    raw_orders: DataFrame, bloom_filter: DataFrame
) -> DataFrame:
    """Flag each distinct incoming order id with ``maybe_stored``, using only the Bloom filter.

    False means the id is definitely new.
    """
    incoming_ids = (
        nullify_missing(raw_orders.select("order_id"), ["order_id"]).dropna().distinct()
    )
    return sketches.probe_bloom_table(
        incoming_ids, bloom_filter, "order_id", "maybe_stored"
    )
