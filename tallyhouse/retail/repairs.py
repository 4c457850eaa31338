"""Repair rejected orders whose invalid fields have an unambiguous correction.

The main job stays strict and never infers values. Repairs are only proposals: once approved,
they can be loaded as is with :func:`tallyhouse.retail.warehouse.insert_facts`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    translate,
    when,
)

from tallyhouse.functions.dates import parse_date, null_if_out_of_range
from tallyhouse.functions.numbers import parse_number
from tallyhouse.functions.text import fold, strip
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.frames import filter_without_pushdown
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rules import all_not_null
from tallyhouse.retail import policy
from tallyhouse.retail.cleaning import standardise_orders
from tallyhouse.retail.orders import (
    Feeds,
    amounts,
    fields_valid,
    is_paid,
    flag_known_ids,
)
from tallyhouse.retail.schema import (
    FACT_FIELDS,
    ORDER_FIELDS,
    ORDER_KEYS,
    ORDER_NUMBERS,
)

_PARSED_FIELDS = ("order_date", *ORDER_NUMBERS)
_THAI_DIGITS = "๐๑๒๓๔๕๖๗๘๙"
_BUDDHIST_ERA_OFFSET = 543
_BUDDHIST_ERA_YEAR = "(?<![0-9])25[0-9]{2}(?![0-9])"
_TIME_OF_DAY = r"[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?\z"
_GROUPED_NUMBER = r"^[0-9]{1,3}(?:,[0-9]{3})++\.[0-9]++\z"
# Month-first is tried last, so it applies only when day-first does not yield a valid date.
_LENIENT_DATE_FORMATS = (*policy.DATE_FORMATS, "d.M.yyyy", "M/d/yyyy")
# Regex for the optional unit prefix or suffix of each numeric field.
_UNITS = {"qty": r" ?pcs\z", "unit_price": r"^฿ ?| ?THB\z", "discount_pct": r" ?%\z"}


def repair_rejects(feeds: Feeds) -> DataFrame:
    """Return rejected orders that are valid sales after repair, as facts with ``mended_fields``.

    Handles dates with a time of day, a Buddhist-era year, dot separators or the month first, and
    numbers with a unit, Thai digits or, in decimals, thousands separators. An unknown id is
    corrected if it matches exactly one known id, ignoring case and padding. Successfully parsed
    values and statuses are never changed.
    """
    orders = _find_repair_candidates(feeds)
    for key, known_ids in (
        ("customer_id", feeds.customer_ids()),
        ("product_id", feeds.product_ids()),
    ):
        orders = _repair_id(orders, known_ids, key)
    repaired = filter_without_pushdown(
        _repair_values(orders), fields_valid() & all_not_null(ORDER_KEYS)
    )
    return repaired.withColumns(amounts()).select(*FACT_FIELDS, "mended_fields")


def _find_repair_candidates(feeds: Feeds) -> DataFrame:
    """Return paid orders with unparseable values or unknown ids.

    Those fields are set to null, and their original text is kept in ``sent_*`` columns.
    """
    typed = standardise_orders(
        feeds.orders.withColumns({f"sent_{name}": col(name) for name in _PARSED_FIELDS})
    )
    paid = keep_first(typed, "order_id", ["seq"]).filter(is_paid())
    flagged = flag_known_ids(
        paid, feeds.customer_ids(), feeds.product_ids()
    ).withColumns(
        {
            "sent_customer_id": col("customer_id"),
            "sent_product_id": col("product_id"),
            "customer_id": when(col("customer_known"), col("customer_id")),
            "product_id": when(col("product_known"), col("product_id")),
        }
    )
    invalid_fields = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in ORDER_FIELDS)
    )
    return flagged.filter(~all_not_null(ORDER_FIELDS)).withColumn(
        "mended_fields", invalid_fields
    )


def _repair_id(orders: DataFrame, known_ids: DataFrame, key: str) -> DataFrame:
    unambiguous_id = when(count("*") == 1, F.min(key)).alias("listed_as")
    id_lookup = known_ids.groupBy(fold(col(key)).alias("folded")).agg(unambiguous_id)
    matched = lookup(
        orders.withColumn("folded", fold(col(f"sent_{key}"))), id_lookup, "folded"
    )
    return matched.withColumn(key, coalesce(key, "listed_as")).drop(
        "folded", "listed_as"
    )


def _repair_values(orders: DataFrame) -> DataFrame:
    raw_cols = {name: col(f"sent_{name}") for name in _PARSED_FIELDS}
    normalised_cols = {
        f"sent_{name}": translate(strip(text), _THAI_DIGITS, "0123456789")
        for name, text in raw_cols.items()
    }
    cleaned_cols = {
        f"sent_{name}": regexp_replace(raw_cols[name], unit, "")
        for name, unit in _UNITS.items()
    }
    cleaned_cols["sent_order_date"] = _to_common_era(
        regexp_replace(raw_cols["order_date"], _TIME_OF_DAY, "")
    )
    parsed_cols = {
        name: parse_number(_strip_thousands_separators(raw_cols[name]))
        for name in ORDER_NUMBERS
    }
    parsed_cols["order_date"] = parse_date(
        raw_cols["order_date"], _LENIENT_DATE_FORMATS
    )
    return (
        orders.withColumns(normalised_cols)
        .withColumns(cleaned_cols)
        .withColumns(
            {name: coalesce(name, parsed) for name, parsed in parsed_cols.items()}
        )
        .withColumn("order_date", null_if_out_of_range(col("order_date")))
    )


def _to_common_era(text: Column) -> Column:
    """Convert a Buddhist-era year before date parsing, as leap years depend on the year number."""
    year = regexp_substr(text, lit(_BUDDHIST_ERA_YEAR))
    common_era_year = (year.cast("int") - _BUDDHIST_ERA_OFFSET).cast("string")
    return coalesce(replace(text, year, common_era_year), text)


def _strip_thousands_separators(text: Column) -> Column:
    """Strip commas only if there is a decimal point; otherwise they could be decimal commas."""
    return when(text.rlike(_GROUPED_NUMBER), replace(text, lit(","))).otherwise(text)
