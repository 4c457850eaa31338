"""Data quality reports for the feeds: dropped rows, rule violations and trends over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    least,
    levenshtein,
    lit,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import parse_date, null_if_out_of_range
from tallyhouse.functions.text import (
    MISSING_TOKENS,
    fold,
    map_aliases,
    nullify_tokens,
    strip,
)
from tallyhouse.functions.totals import compute_exact_totals, row_count, sum_or_zero
from tallyhouse.operators.frames import (
    aggregate_per_label,
    filter_without_pushdown,
    union_with_label,
    union_all,
)
from tallyhouse.operators.ordered import percentile_rank
from tallyhouse.operators.profile import profile_columns
from tallyhouse.operators.reconcile import TOTAL_DECIMAL_PLACES
from tallyhouse.operators.rules import count_failures
from tallyhouse.operators.sampling import sample_per_group
from tallyhouse.retail import policy
from tallyhouse.retail.cleaning import (
    flatten_products,
    nullify_missing,
    standardise_customers,
    standardise_orders,
    standardise_products,
    deduplicate_orders,
)
from tallyhouse.retail.orders import (
    Feeds,
    amount_if_accepted,
    order_field_rules,
    fields_valid,
    is_paid,
    classify_feed_orders,
    flag_known_ids,
    outcome,
    select_rejects,
)
from tallyhouse.retail.schema import (
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
    PRODUCT_FIELDS,
    INGESTION_METADATA_FIELDS,
)
from tallyhouse.storage.scratch import materialise

_DEFAULTS = {
    "province": policy.UNKNOWN,
    "email": policy.UNKNOWN_EMAIL,
    "category": policy.UNKNOWN,
}


def build_outcome_funnel(feeds: Feeds) -> DataFrame:
    """Summarise raw order rows by outcome, with row count, share of rows and net sales.

    The outcomes are ``duplicate``, the four reject reasons and ``accepted``. All six always
    appear, and their counts sum to the feed's row count.
    """
    outcome_totals = compute_exact_totals(
        classify_feed_orders(feeds).withColumn("amount", amount_if_accepted()),
        [outcome().alias("judged_as")],
        {"net": col("amount")},
        TOTAL_DECIMAL_PLACES,
        rows=row_count(),
    )
    totals = union_all(
        [outcome_totals, feeds.orders.agg(F.count("*").alias("received"))]
    )
    received_count = F.sum("received")

    def sum_for_outcome(measure: str, outcome_name: str) -> Column:
        return sum_or_zero(when(col("judged_as") == outcome_name, col(measure)))

    counts = {policy.DUPLICATE: received_count - sum_or_zero(col("rows"))} | {
        name: sum_for_outcome("rows", name)
        for name in (*policy.REJECT_REASONS, policy.ACCEPTED)
    }
    metrics_by_outcome = {
        name: {
            "row_count": count,
            "row_share": zeroifnull(try_divide(count, received_count)),
            "net_sales": sum_for_outcome("net", name),
        }
        for name, count in counts.items()
    }
    return aggregate_per_label(totals, "outcome", metrics_by_outcome)


def rule_violations(feeds: Feeds) -> DataFrame:
    """Count the orders that fail each validation rule, and those that fail only that rule.

    A rejected order has a single reason, which masks any other failures. Here each rule is checked
    independently, and ``sole_failures`` counts the orders that fixing it alone would recover.
    """
    orders = flag_known_ids(
        deduplicate_orders(feeds.orders), feeds.customer_ids(), feeds.product_ids()
    )
    rules = {
        **order_field_rules(),
        "status": is_paid(),
        "customer": col("customer_known"),
        "product": col("product_known"),
    }
    return count_failures(orders, rules)


def sample_rejects(feeds: Feeds, rows_per_reason: int = 50, seed: int = 0) -> DataFrame:
    """Return a reproducible random sample of rejects, stratified by reason to cover rare ones.

    ``reason_total`` is the number of rejects with that reason, and ``weight`` is the number of
    rejects each sampled row represents.
    """
    rejects = materialise(
        select_rejects(classify_feed_orders(feeds)).select(
            "order_id", "reject_reason", "seq"
        )
    )
    sample = sample_per_group(rejects, "reject_reason", "seq", rows_per_reason, seed)
    return sample.drop("seq").withColumnRenamed("group_size", "reason_total")


def profile_feeds(feeds: Feeds) -> DataFrame:
    """Profile each raw column for missing, distinct, padded, longest and most frequent values."""
    profiles = {
        name: profile_columns(df.drop(*INGESTION_METADATA_FIELDS))
        for name, df in feeds.as_sent().items()
    }
    return union_with_label("table_name", profiles).withColumnRenamed(
        "null_count", "missing_count"
    )


def summarise_cleaning_effects(feeds: Feeds) -> DataFrame:
    """Count the values that cleaning rewrites, fills with a default or discards, per raw column.

    A value is filled if it was missing or blank and received the column default. It is discarded
    (``given_up_count``) if it was present but became null or the default.
    """
    tables = {
        "raw_orders": (feeds.orders, ORDER_FIELDS, standardise_orders),
        "raw_customers": (feeds.customers, CUSTOMER_FIELDS, standardise_customers),
        "raw_products": (
            flatten_products(feeds.products),
            PRODUCT_FIELDS,
            standardise_products,
        ),
    }
    summaries = {}
    for table, (raw_df, fields, standardise) in tables.items():
        cleaned_df = standardise(
            raw_df.withColumns({f"sent_{name}": col(name) for name in fields})
        )
        dtypes = dict(cleaned_df.dtypes)
        missing_tokens = () if table == "raw_products" else MISSING_TOKENS
        metrics = {
            name: _build_cleaning_metrics(name, dtypes[name], missing_tokens)
            for name in fields
        }
        summaries[table] = aggregate_per_label(cleaned_df, "column_name", metrics)
    return union_with_label("table_name", summaries)


def _build_cleaning_metrics(
    name: str, data_type: str, missing_tokens: Sequence[str]
) -> dict[str, Column]:
    raw, cleaned = col(f"sent_{name}"), col(name)
    if name == "category":
        missing_tokens = policy.CATEGORY_PLACEHOLDERS
    is_present = nullify_tokens(raw, missing_tokens).isNotNull() & (strip(raw) != "")
    is_default = (cleaned == _DEFAULTS[name]) if name in _DEFAULTS else lit(False)
    is_filled = ~is_present & is_default
    is_discarded = is_present & (
        cleaned.isNull() | is_default & (strip(raw) != cleaned.cast("string"))
    )
    if data_type == "double":
        is_changed = cleaned.isNotNull() & raw.rlike("[^0-9.eE+-]")
    else:
        is_changed = raw != cleaned.cast("string")
    return {
        "row_count": F.count("*"),
        "rewritten_count": count_if(is_changed & ~is_filled & ~is_discarded),
        "filled_count": count_if(is_filled),
        "given_up_count": count_if(is_discarded),
    }


def compute_daily_alerts(
    raw_orders: DataFrame, baseline_days: int = 14, factor: int = 2
) -> DataFrame:
    """Compare each send date's invalid-row rate with a rolling baseline of the preceding days.

    ``is_alert`` is true when the rate exceeds ``factor`` times the baseline. The rates are
    cross-multiplied to keep the comparison exact.
    """
    daily_counts = (
        standardise_orders(raw_orders)
        .groupBy(to_date("sent_at").alias("day"))
        .agg(F.count("*").alias("rows"), count_if(~fields_valid()).alias("invalid"))
    )
    # Explode each day's counts to that day and to every later day whose baseline includes it.
    is_current_day = col("age") == 0
    totals = (
        daily_counts.withColumn("age", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy(date_add("day", "age").alias("sent_day"))
        .agg(
            F.sum(when(is_current_day, col("rows"))).alias("row_count"),
            F.sum(when(is_current_day, col("invalid"))).alias("invalid_rows"),
            sum_or_zero(when(~is_current_day, col("rows"))).alias("earlier_rows"),
            sum_or_zero(when(~is_current_day, col("invalid"))).alias("earlier_invalid"),
        )
        .filter(col("row_count").isNotNull())
    )

    def multiply_exact(left: str, right: str) -> Column:
        return col(left).cast("decimal(18,0)") * col(right).cast("decimal(18,0)")

    is_alert = multiply_exact("invalid_rows", "earlier_rows") > factor * multiply_exact(
        "earlier_invalid", "row_count"
    )
    return totals.select(
        "sent_day",
        "row_count",
        "invalid_rows",
        (col("invalid_rows") / col("row_count")).alias("invalid_share"),
        try_divide("earlier_invalid", "earlier_rows").alias("baseline_share"),
        is_alert.alias("is_alert"),
    )


def alias_suggestions(raw_customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return province spellings that default to Unknown, with the nearest alias if one is close."""
    spelling = col("spelling")
    unmapped = (
        nullify_missing(raw_customers.groupBy("province").count(), ["province"])
        .groupBy(fold(col("province")).alias("spelling"))
        .agg(F.sum("count").alias("row_count"))
    )
    unmapped = filter_without_pushdown(
        unmapped, ~spelling.isin("", *policy.PROVINCE_ALIASES)
    )

    def match_alias(alias: str) -> Column:
        distance = levenshtein(spelling, lit(alias), max_edits)
        return when(
            distance >= 0, struct(distance.alias("edits"), lit(alias).alias("alias"))
        )

    return unmapped.withColumn(
        "nearest", least(*map(match_alias, policy.PROVINCE_ALIASES))
    ).select(
        "spelling",
        "row_count",
        col("nearest.alias").alias("nearest_alias"),
        col("nearest.edits").alias("distance"),
        map_aliases(col("nearest.alias"), policy.PROVINCE_ALIASES).alias(
            "suggested_province"
        ),
    )


def find_suspected_month_first_dates(raw_orders: DataFrame) -> DataFrame:
    """Return rows whose date is valid only as M/d/yyyy, or is closer to the send date that way."""
    date_text = col("text")
    formats = {"day_first": "d/M/yyyy", "month_first": "M/d/yyyy"}
    parsed_dates = (
        raw_orders.withColumn("text", strip(col("order_date")))
        .withColumns(
            {name: parse_date(date_text, [fmt]) for name, fmt in formats.items()}
        )
        .select(
            "seq",
            to_date("sent_at").alias("sent_day"),
            *(null_if_out_of_range(col(name)).alias(name) for name in formats),
        )
    )
    day_first_gap, month_first_gap = (
        F.abs(datediff(name, "sent_day")) for name in formats
    )
    is_likely_month_first = coalesce(
        month_first_gap < day_first_gap, month_first_gap.isNotNull()
    )
    return filter_without_pushdown(parsed_dates, is_likely_month_first)


def compute_arrival_lag(raw_orders: DataFrame, on_time_days: int = 1) -> DataFrame:
    """Summarise the lag in days from order date to send date per delivery, with exact percentiles.

    Use this to decide how long to wait for late data before treating a period's sales as complete.
    """
    lag, count = col("lag"), col("count")
    histogram = (
        deduplicate_orders(raw_orders)
        .filter(col("order_date").isNotNull())
        .groupBy("batch_date", datediff(to_date("sent_at"), "order_date").alias("lag"))
        .count()
    )
    # Each window partition has at most one row per lag value, regardless of order volume.
    delivery_window = Window.partitionBy("batch_date")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum(count).over(delivery_window.orderBy(lag)),
            "size": F.sum(count).over(delivery_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("reached") >= percentile_rank(percent)(col("size")), lag))

    return cumulative.groupBy("batch_date").agg(
        F.sum(count).alias("order_count"),
        sum_or_zero(when(lag < 0, count)).alias("future_orders"),
        sum_or_zero(when(lag > on_time_days, count)).alias("late_orders"),
        percentile(50).alias("p50_days"),
        percentile(99).alias("p99_days"),
        F.max(lag).alias("max_days"),
    )
