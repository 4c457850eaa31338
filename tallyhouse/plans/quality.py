"""Data quality reports for the source feeds. See :mod:`tallyhouse.analysis.quality`."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import quality
from tallyhouse.retail.dataset import RetailData


def order_outcome_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down all raw order rows by outcome: duplicate, rejected (by reason) or accepted."""
    return quality.build_outcome_funnel(RetailData(spark, data_dir).feeds())


def count_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each order rule's failures independently, including those masked by an earlier rule."""
    return quality.rule_violations(RetailData(spark, data_dir).feeds())


def sample_rejects_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic random sample of 50 rejected orders per reject reason."""
    return quality.sample_rejects(RetailData(spark, data_dir).feeds())


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: missing, distinct and padded counts, max length and top value."""
    return quality.profile_feeds(RetailData(spark, data_dir).feeds())


def daily_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rate of invalid order rows, alerting at twice the two-week baseline."""
    return quality.compute_daily_alerts(RetailData(spark, data_dir).orders())


def suggest_province_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases within an edit distance of 2 for province values that default to Unknown."""
    return quality.alias_suggestions(RetailData(spark, data_dir).read("raw_customers"))


def suspect_month_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slash-separated dates that are likely month-first and so are misparsed or rejected."""
    return quality.find_suspected_month_first_dates(
        RetailData(spark, data_dir).orders()
    )


def order_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lag in days between order date and send date for each delivery."""
    return quality.compute_arrival_lag(RetailData(spark, data_dir).orders())
