"""Parse, standardise and deduplicate raw feeds, keeping the first row per key.

The ``standardise`` functions are stateless, so they also work on streams. Other columns pass
through unchanged. Column expressions are cached to avoid rebuilding them for every micro-batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, struct

from tallyhouse.functions.dates import parse_date, null_if_out_of_range
from tallyhouse.functions.numbers import parse_number
from tallyhouse.functions.text import (
    fold,
    map_aliases,
    nullify_tokens,
    strip,
    fill_missing,
)
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.frames import flatten
from tallyhouse.retail import policy
from tallyhouse.retail.schema import CUSTOMER_FIELDS, ORDER_KEYS, ORDER_NUMBERS
from tallyhouse.session import cache_per_application

PER_DELIVERY = ("batch_date",)


def nullify_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace CSV missing-value tokens with nulls in the given columns."""
    return df.withColumns({name: _null_if_missing(name) for name in columns})


def standardise_province(province: Column) -> Column:
    """Return the canonical province name, or ``Unknown`` for an unrecognised spelling."""
    return fill_missing(
        map_aliases(fold(province), policy.PROVINCE_ALIASES), policy.UNKNOWN
    )


def catalogue_price(price: Column) -> Column:
    """Parse a catalogue price. Unlike numeric order fields, it may use comma separators."""
    return parse_number(price, group_separator=",")


def standardise_customers(raw: DataFrame) -> DataFrame:
    """Standardise the province and fill missing emails. Ids and names are not reformatted."""
    return nullify_missing(raw, CUSTOMER_FIELDS).withColumns(_customer_columns())


def flatten_products(raw: DataFrame) -> DataFrame:
    """Flatten any nested product fields and rename them to match the dimension schema."""
    column_mapping = {"category.name": "category", "pricing.price": "price"}
    return flatten(raw, keep=["seq"]).withColumnsRenamed(column_mapping)


def standardise_products(raw: DataFrame) -> DataFrame:
    """Flatten the records, fill missing categories and parse the price."""
    return flatten_products(raw).withColumns(_product_columns())


def standardise_orders(raw: DataFrame) -> DataFrame:
    """Parse the date and numeric columns (null if invalid) and normalise the status."""
    orders = nullify_missing(raw, (*ORDER_KEYS, "status"))
    for step in _order_steps():
        orders = orders.withColumns(step)
    return orders


def deduplicate_customers(raw: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the first standardised row per customer id and ``group_by`` group."""
    return _deduplicate_customers_by(raw, group_by, ["seq"])


def deduplicate_products(raw: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the first standardised row per product id and ``group_by`` group."""
    return standardise_products(keep_first(raw, ["product_id", *group_by], ["seq"]))


def deduplicate_orders(raw: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the first standardised row per order id, even if only a later one is valid."""
    return keep_first(standardise_orders(raw), ["order_id", *group_by], ["seq"])


def latest_customers(raw: DataFrame) -> DataFrame:
    """Return the latest record per customer, equivalent to upserting each batch in order."""
    return _deduplicate_customers_by(raw, (), [recency_key().desc()])


def latest_products(raw: DataFrame) -> DataFrame:
    """Return the latest record per product, equivalent to upserting each batch in order."""
    return standardise_products(keep_first(raw, "product_id", [recency_key().desc()]))


def recency_key() -> Column:
    """Build a dimension sort key that is highest for the first row of the latest batch."""
    return struct("batch_date", bitwise_not("seq"))


def customer_ids(raw: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct non-missing customer ids per ``group_by`` group."""
    ids = raw.select("customer_id", *group_by)
    return ids.filter(_null_if_missing("customer_id").isNotNull()).distinct()


def product_ids(raw: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct non-null product ids per ``group_by`` group."""
    ids = raw.select("product_id", *group_by)
    return ids.filter(col("product_id").isNotNull()).distinct()


def _deduplicate_customers_by(
    raw: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate before standardising, since most rows in a dimension feed are duplicates."""
    deduplicated = keep_first(
        nullify_missing(raw, ["customer_id"]), ["customer_id", *group_by], order_by
    )
    return standardise_customers(deduplicated)


@cache_per_application
def _null_if_missing(name: str) -> Column:
    return nullify_tokens(col(name))


@cache_per_application
def _customer_columns() -> dict[str, Column]:
    return {
        "province": standardise_province(col("province")),
        "email": fill_missing(strip(col("email")), policy.UNKNOWN_EMAIL, [""]),
    }


@cache_per_application
def _product_columns() -> dict[str, Column]:
    return {
        "category": fill_missing(
            col("category"), policy.UNKNOWN, policy.CATEGORY_PLACEHOLDERS
        ),
        "price": catalogue_price(col("price")),
    }


@cache_per_application
def _order_steps() -> list[dict[str, Column]]:
    """Build the order projections, with three date steps so each is evaluated only once."""
    order_date = col("order_date")
    numeric_columns = {name: parse_number(col(name)) for name in ORDER_NUMBERS}
    return [
        {
            "order_date": strip(order_date),
            "status": fold(col("status")),
            **numeric_columns,
        },
        {"order_date": parse_date(order_date, policy.DATE_FORMATS)},
        {"order_date": null_if_out_of_range(order_date)},
    ]
