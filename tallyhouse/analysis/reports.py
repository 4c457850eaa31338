"""Sales reports on the star schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    year,
    zeroifnull,
)

from tallyhouse.analysis.labels import with_category, with_province
from tallyhouse.functions.dates import format_iso_month
from tallyhouse.functions.text import fill_missing
from tallyhouse.functions.totals import (
    compute_exact_sums,
    compute_exact_totals,
    excess_to_double,
    row_count,
    sum_or_zero,
    sum_to_double,
)
from tallyhouse.operators.dedupe import top_n_per_group
from tallyhouse.operators.ordered import (
    order_statistics,
    percentile_rank,
    with_preceding_aggregates,
)
from tallyhouse.operators.rules import all_not_null
from tallyhouse.retail.policy import UNKNOWN
from tallyhouse.storage.scratch import materialise

# Upper bounds in percent: the discount for each band and the cumulative sales share for each class.
DISCOUNT_BANDS = {"none": 0, "low": 10, "medium": 25, "high": 100}
REVENUE_CLASSES = {"A": 80, "B": 95, "C": 100}

_QUINTILES = (20, 40, 60, 80)


def sales_cube(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate orders, distinct customers and sales by month, province and category.

    All subtotals are included, with null in the rolled-up dimensions. Each customer has one
    province, so pre-aggregating by customer, month and category turns the distinct counts into
    plain row counts.
    """
    month = fill_missing(format_iso_month(col("order_date")), UNKNOWN)
    subtotals = [["order_month", "category"], ["order_month"], ["category"], []]
    per_customer = (
        with_category(facts, products)
        .withColumn("order_month", month)
        .groupingSets(
            [["customer_id", *cols] for cols in subtotals], "customer_id", *subtotals[0]
        )
        .agg(*_build_sales_aggregates())
    )
    dimensions = ["order_month", "province", "category"]
    return (
        with_province(per_customer, customers)
        .groupingSets([dimensions, ["order_month", "category"]], *dimensions)
        .agg(
            F.sum("order_count").alias("order_count"),
            count("*").alias("customer_count"),
            *(
                F.sum(name).alias(name)
                for name in ("gross_sales", "discounts", "net_sales")
            ),
        )
    )


def compute_daily_trend(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return gap-filled daily sales per province, with rolling 7-day and month-to-date totals."""
    daily = materialise(
        with_province(facts.filter(col("order_date").isNotNull()), customers)
        .groupBy("province", col("order_date").alias("sales_day"))
        .agg(count("*").alias("order_count"), F.sum("sales_amount").alias("net_sales"))
    )
    date_range = daily.agg(sequence(F.min("sales_day"), F.max("sales_day"))).scalar()
    date_spine = (
        daily.select("province").distinct().withColumn("sales_day", explode(date_range))
    )
    series = date_spine.join(daily, ["province", "sales_day"], "left").withColumns(
        {name: zeroifnull(name) for name in ("order_count", "net_sales")}
    )
    # Partitions of both windows contain one row per day.
    week_window = Window.partitionBy("province").orderBy("sales_day").rowsBetween(-6, 0)
    month_window = Window.partitionBy("province", trunc("sales_day", "month")).orderBy(
        "sales_day"
    )
    return series.withColumns(
        {
            "sales_7d": F.sum("net_sales").over(week_window),
            "month_to_date": F.sum("net_sales").over(month_window),
        }
    )


def rank_best_sellers(facts: DataFrame, products: DataFrame, top: int = 5) -> DataFrame:
    """Return the ``top`` products by net sales per month and category, breaking ties by id."""
    monthly = compute_exact_totals(
        facts.filter(all_not_null(["order_date", "sales_amount"])),
        [trunc("order_date", "month").alias("month"), "product_id"],
        {"net_sales": col("sales_amount")},
        order_count=row_count(),
    )
    top_products = top_n_per_group(
        with_category(monthly, products, "product_name"),
        by=["month", "category"],
        order=[desc("net_sales"), "product_id"],
        limit=top,
        rank="rank_no",
    )
    return top_products.select(
        format_iso_month(col("month")).alias("order_month"),
        "category",
        "rank_no",
        "product_id",
        "product_name",
        "order_count",
        "net_sales",
    )


def compute_customer_rfm(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute recency, frequency and spend per customer, with a 1-5 spend score for buyers.

    The score is one plus the number of exact quintile thresholds the spend exceeds, so equal
    spend gets the same score and no global ranking is needed.
    """
    purchases = compute_exact_totals(
        facts.filter(all_not_null(["order_date", "sales_amount"])),
        ["customer_id"],
        {"net_sales": col("sales_amount")},
        order_count=row_count(),
        first_date=(F.min("order_date"), F.min),
        last_date=(F.max("order_date"), F.max),
    )
    customer_metrics = materialise(
        customers.select("customer_id").join(purchases, "customer_id", "left")
    )
    ranks = {f"p{percent}": percentile_rank(percent) for percent in _QUINTILES}
    thresholds = order_statistics(customer_metrics, [], "net_sales", ranks).select(
        struct(*ranks)
    )
    exceeded_count = sum(
        (col("net_sales") > col("limits")[name]).cast("int") for name in ranks
    )
    return customer_metrics.withColumn("limits", thresholds.scalar()).select(
        "customer_id",
        zeroifnull("order_count").alias("order_count"),
        zeroifnull("net_sales").alias("net_sales"),
        "first_date",
        "last_date",
        datediff(facts.agg(F.max("order_date")).scalar(), "last_date").alias(
            "recency_days"
        ),
        (exceeded_count + 1).alias("spend_score"),
    )


def summarise_discount_bands(
    facts: DataFrame, products: DataFrame, bands: Mapping[str, float] = DISCOUNT_BANDS
) -> DataFrame:
    """Aggregate sales and discounts by category and discount band.

    ``bands`` maps each band to its maximum discount, in ascending order. Discounts outside all
    bands are labelled ``invalid``.
    """
    band_cases = (
        when(col("discount_pct").between(0, max_pct), name)
        for name, max_pct in bands.items()
    )
    return (
        with_category(facts, products)
        .groupBy("category", coalesce(*band_cases, lit("invalid")).alias("band"))
        .agg(*_build_sales_aggregates())
        .withColumn("effective_pct", try_divide(100 * col("discounts"), "gross_sales"))
    )


def classify_products_by_revenue(
    facts: DataFrame, classes: Mapping[str, int] = REVENUE_CLASSES
) -> DataFrame:
    """Rank products with positive net sales and add their cumulative share and ABC class.

    Each product gets the first of ``classes`` whose threshold exceeds the cumulative sales share
    of all higher-ranked products.
    """
    product_sum = col("own")
    products = materialise(
        compute_exact_sums(facts, ["product_id"], {"own": col("sales_amount")})
        .withColumns(
            {
                "net_sales": sum_to_double(product_sum),
                "excess": excess_to_double(product_sum),
            }
        )
        .filter(col("net_sales") > 0)
        .select("product_id", "net_sales", struct("own.exact", "excess").alias("own"))
    )
    fields = ("exact", "excess")
    ranked = with_preceding_aggregates(
        products,
        by=[],
        order=[desc("net_sales"), desc("own.exact"), "product_id"],
        sums={"ahead": lit(1), **{field: product_sum[field] for field in fields}},
    )
    grand_total_df = products.agg(
        struct(*(F.sum(product_sum[field]).alias(field) for field in fields))
    )
    total = col("total")

    def combine_fields(get_field: Callable[[str], Column]) -> Column:
        return get_field("exact").cast("double") + get_field("excess")

    def is_below_threshold(percent: int) -> Column:
        return (
            combine_fields(lambda field: 100 * col(field) - percent * total[field]) < 0
        )

    *bounded_classes, default_class = classes
    class_cases = (
        when(is_below_threshold(classes[name]), name) for name in bounded_classes
    )
    share = combine_fields(
        lambda field: col(field) + product_sum[field]
    ) / combine_fields(total.getField)
    return ranked.withColumn("total", grand_total_df.scalar()).select(
        "product_id",
        "net_sales",
        (col("ahead") + 1).alias("rank_no"),
        share.alias("cumulative_share"),
        coalesce(*class_cases, lit(default_class)).alias("revenue_class"),
    )


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first purchase."""
    monthly = (
        facts.filter(col("order_date").isNotNull())
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(F.sum("sales_amount").alias("net_sales"))
    )
    # Partitions of both windows contain at most one row per month.
    cohorts = (
        monthly.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("active"), sum_or_zero(col("net_sales")).alias("net_sales")
        )
        .withColumn("cohort_size", F.max("active").over(Window.partitionBy("cohort")))
    )
    month_offset = (
        12 * (year("month") - year("cohort")) + F.month("month") - F.month("cohort")
    )
    return cohorts.select(
        format_iso_month(col("cohort")).alias("cohort_month"),
        month_offset.alias("month_no"),
        "cohort_size",
        col("active").alias("active_customers"),
        (col("active") / col("cohort_size")).alias("retention"),
        "net_sales",
    )


def _build_sales_aggregates() -> list[Column]:
    return [
        count("*").alias("order_count"),
        sum_or_zero(col("gross_amount")).alias("gross_sales"),
        sum_or_zero(col("discount_amount")).alias("discounts"),
        sum_or_zero(col("sales_amount")).alias("net_sales"),
    ]
