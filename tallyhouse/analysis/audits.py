"""Audits for anomalies in sales and stored facts that pass load validation."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, lit, when, xxhash64

from tallyhouse.functions.dates import seconds_between
from tallyhouse.operators.changes import change_kind, differences
from tallyhouse.operators.joins import filter_matched, lookup
from tallyhouse.operators.ordered import order_statistics, with_previous_row
from tallyhouse.operators.rules import all_not_null, list_failures
from tallyhouse.retail.orders import amounts, fields_valid, is_paid, flag_known_ids
from tallyhouse.retail.schema import AMOUNTS, ORDER_NUMBERS
from tallyhouse.storage.scratch import materialise

_DUPLICATE_MATCH_COLUMNS = (
    "customer_id",
    "product_id",
    "order_date",
    "qty",
    "unit_price",
)


def find_price_outliers(sales: DataFrame, factor: float = 4) -> DataFrame:
    """Return sales priced over ``factor`` times above or below their product's exact median."""
    prices = materialise(sales.select("order_id", "product_id", "unit_price"))
    median_ranks = {"lower": lambda n: ceil(n / 2), "upper": lambda n: floor(n / 2) + 1}
    medians = order_statistics(prices, "product_id", "unit_price", median_ranks).select(
        "product_id",
        (col("lower") / 2 + col("upper") / 2).alias("median_price"),
        col("value_count").alias("product_sales"),
    )
    price = col("unit_price")
    median = col("median_price")
    too_high = price > median * factor
    too_low = price < median / factor
    outliers = lookup(prices, medians, "product_id", "inner").filter(too_high | too_low)
    return outliers.withColumn("direction", when(too_high, "high").otherwise("low"))


def find_duplicate_sales(
    sales: DataFrame, within: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return likely duplicates: sales sent at most ``within`` after a matching sale.

    Sales match on customer, product, date, quantity and price. Key-based deduplication misses
    them because each has a different order id.
    """
    match_hash = xxhash64(*_DUPLICATE_MATCH_COLUMNS).alias("likeness")
    required_columns = [
        *_DUPLICATE_MATCH_COLUMNS,
        "sent_at",
        "seq",
        "order_id",
        "sales_amount",
    ]
    sales = materialise(sales.select(match_hash, *required_columns))
    # Duplicates are rare, so sort only the rows whose hash occurs more than once.
    duplicate_hashes = sales.groupBy("likeness").count().filter(col("count") > 1)
    candidates = filter_matched(sales, duplicate_hashes, "likeness")
    gaps = with_previous_row(
        candidates, _DUPLICATE_MATCH_COLUMNS, ["sent_at", "seq"], ["order_id"]
    ).select(
        "order_id",
        col("previous.order_id").alias("previous_order_id"),
        seconds_between(col("previous.sent_at"), col("sent_at")).alias("gap_seconds"),
        "sales_amount",
    )
    return gaps.filter(col("gap_seconds") <= within.total_seconds())


def find_fact_mismatches(
    sales: DataFrame, facts: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return orders that differ or are missing on either side, to debug a failed reconciliation.

    Numeric differences within ``tolerance`` are ignored. ``changed_columns`` lists the mismatched
    columns.
    """
    return differences(facts, sales, "order_id", tolerance).select(
        "order_id",
        change_kind("only_stored", "only_source", "changed").alias("difference"),
        "changed_columns",
        col("new.sales_amount").alias("source_sales"),
        col("old.sales_amount").alias("warehouse_sales"),
    )


def find_integrity_violations(
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    tolerance: float = 0.005,
) -> DataFrame:
    """Check facts against constraints the warehouse does not enforce; return one row per violation.

    An amount is wrong if it differs from its recomputed value by more than ``tolerance``.
    """
    # Skip equal amounts, because subtracting two equal infinities would give NaN.
    amount_errors = (
        when(col(name) != expected, F.abs(col(name) - expected))
        for name, expected in amounts().items()
    )
    has_wrong_amount = all_not_null(ORDER_NUMBERS) & (
        greatest(lit(0.0), *amount_errors) > tolerance
    )
    rules = {
        "orphan_customer": col("customer_known"),
        "orphan_product": col("product_known"),
        "invalid_fields": fields_valid(),
        "invalid_status": is_paid(),
        "missing_amount": all_not_null(AMOUNTS),
        "wrong_amount": ~has_wrong_amount,
    }
    return list_failures(
        flag_known_ids(facts, customers, products), "order_id", rules, "violation"
    )
