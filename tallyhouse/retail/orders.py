"""Classify orders as accepted or rejected, assign reject reasons, and compute sales amounts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.operators.frames import flatten
from tallyhouse.operators.joins import (
    KnownKeys,
    filter_matched,
    known_keys,
    lookup,
    flag_matched,
)
from tallyhouse.operators.rules import Rules, first_failure, passes_all
from tallyhouse.retail import policy
from tallyhouse.retail.cleaning import (
    customer_ids,
    nullify_missing,
    product_ids,
    deduplicate_customers,
    deduplicate_orders,
    deduplicate_products,
)
from tallyhouse.retail.schema import CUSTOMER_FIELDS, ORDER_FIELDS
from tallyhouse.session import cache_per_application, run_concurrently
from tallyhouse.storage.scratch import materialise


@dataclass(frozen=True)
class Feeds:
    """The three raw feeds. Each has a ``seq`` column that defines arrival order."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame

    def customer_ids(self, group_cols: Sequence[str] = ()) -> DataFrame:
        """Return the ids in the customer feed, grouped by ``group_cols``."""
        return customer_ids(self.customers, group_cols)

    def product_ids(self, group_cols: Sequence[str] = ()) -> DataFrame:
        """Return the ids in the product feed, grouped by ``group_cols``."""
        return product_ids(self.products, group_cols)

    def as_sent(self) -> dict[str, DataFrame]:
        """Return the raw feeds by table name, flattened and with missing values set to null."""
        return {
            "raw_orders": nullify_missing(self.orders, ORDER_FIELDS),
            "raw_customers": nullify_missing(self.customers, CUSTOMER_FIELDS),
            "raw_products": flatten(self.products, keep=["seq"]),
        }


def order_field_rules() -> Rules:
    """Return the field validation rules for typed orders. Fractional quantities are allowed."""
    return {
        "order_id": col("order_id").isNotNull(),
        "order_date": col("order_date").isNotNull(),
        "qty": col("qty") > 0,
        "unit_price": col("unit_price") > 0,
        "discount_pct": col("discount_pct").between(0, 100),
    }


@cache_per_application
def fields_valid() -> Column:
    """Return whether a typed order passes every field rule; never null."""
    return passes_all(order_field_rules())


@cache_per_application
def is_paid() -> Column:
    """Return whether a typed order's status counts as a sale; never null."""
    return col("status").isin(*policy.SALE_STATUSES).eqNullSafe(True)


def amounts() -> dict[str, Column]:
    """Return unrounded amount expressions, using the price charged, not the catalogue price."""
    gross = col("qty") * col("unit_price")
    discount = gross * col("discount_pct") / 100
    return {
        "gross_amount": gross,
        "discount_amount": discount,
        "sales_amount": gross - discount,
    }


def get_known_ids(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    group_cols: Sequence[str] = (),
    keep: Callable[[DataFrame], DataFrame] = materialise,
) -> list[KnownKeys]:
    """Return :func:`known_keys` for both dimensions. May eagerly scan the ids in ``orders``."""
    return run_concurrently(
        orders.sparkSession,
        partial(known_keys, customers, orders, ["customer_id", *group_cols], keep),
        partial(known_keys, products, orders, ["product_id", *group_cols], keep),
    )


def flag_known_ids(
    orders: DataFrame,
    customers: KnownKeys,
    products: KnownKeys,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``customer_known`` and ``product_known``. Both dimensions must have one row per id."""
    orders = flag_matched(
        orders, customers, ["customer_id", *group_cols], "customer_known"
    )
    return flag_matched(orders, products, ["product_id", *group_cols], "product_known")


def classify_orders(
    orders: DataFrame,
    customers: KnownKeys,
    products: KnownKeys,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``reject_reason`` to typed orders: the first failed check, or null if accepted."""
    flagged = flag_known_ids(orders, customers, products, group_cols)
    return flagged.select(*orders.columns, _reject_reason().alias("reject_reason"))


@cache_per_application
def _reject_reason() -> Column:
    return first_failure(
        {
            policy.INVALID_FIELDS: fields_valid(),
            policy.UNPAID: is_paid(),
            policy.UNKNOWN_CUSTOMER: col("customer_known"),
            policy.UNKNOWN_PRODUCT: col("product_known"),
        }
    )


def classify_feed_orders(feeds: Feeds, group_cols: Sequence[str] = ()) -> DataFrame:
    """Classify the first record of each order against the customers and products in ``feeds``."""
    known_ids = get_known_ids(
        feeds.orders,
        feeds.customer_ids(group_cols),
        feeds.product_ids(group_cols),
        group_cols,
    )
    return classify_orders(
        deduplicate_orders(feeds.orders, group_cols), *known_ids, group_cols
    )


def outcome() -> Column:
    """Return a classified order's reject reason, or ``accepted``."""
    return coalesce("reject_reason", lit(policy.ACCEPTED))


def amount_if_accepted() -> Column:
    """Return a classified order's net amount, or null if it is rejected."""
    return when(col("reject_reason").isNull(), amounts()["sales_amount"])


def select_sales(classified_orders: DataFrame) -> DataFrame:
    """Return the accepted orders with their amounts."""
    accepted = classified_orders.filter(col("reject_reason").isNull())
    return accepted.drop("reject_reason").withColumns(amounts())


def select_rejects(classified_orders: DataFrame) -> DataFrame:
    """Return the rejected orders with their reject reasons."""
    return classified_orders.filter(col("reject_reason").isNotNull())


def valid_paid_orders(raw_orders: DataFrame) -> DataFrame:
    """Return valid, paid orders with their amounts, without checking customer or product ids."""
    return (
        deduplicate_orders(raw_orders)
        .filter(fields_valid() & is_paid())
        .withColumns(amounts())
    )


def accepted_sales(feeds: Feeds) -> DataFrame:
    """Return the same rows as ``select_sales(classify_feed_orders(feeds))``.

    Intended for jobs that do not need rejects: they are filtered out early instead of being
    carried through the joins.
    """
    customers, products = get_known_ids(
        feeds.orders, feeds.customer_ids(), feeds.product_ids()
    )
    with_customer = filter_matched(
        valid_paid_orders(feeds.orders), customers, "customer_id"
    )
    return filter_matched(with_customer, products, "product_id")


def enriched_sales(feeds: Feeds) -> DataFrame:
    """Enrich sales with province, category and catalogue price. Amounts are unaffected."""
    customers = deduplicate_customers(feeds.customers).select("customer_id", "province")
    products = deduplicate_products(feeds.products).select(
        "product_id", "category", "price"
    )
    # The inner joins also filter out orders with an unknown customer or product.
    sales = lookup(valid_paid_orders(feeds.orders), customers, "customer_id", "inner")
    return lookup(sales, products, "product_id", "inner").select(
        "order_id",
        "province",
        "category",
        "unit_price",
        col("price").alias("catalogue_price"),
        (col("unit_price") - col("price")).alias("price_gap"),
        "sales_amount",
    )
