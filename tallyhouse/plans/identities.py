"""Customer identity resolution jobs.

See :mod:`tallyhouse.analysis.identities` and :mod:`tallyhouse.analysis.matching`.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import identities, matching
from tallyhouse.retail.dataset import RetailData


def match_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair accounts in the same province whose names differ only by case, spacing or one edit."""
    return identities.find_similar_names(
        RetailData(spark, data_dir).read("raw_customers")
    )


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account to a person using connected components over shared email addresses."""
    return identities.resolve_identities(
        RetailData(spark, data_dir).read("raw_customers")
    )


def merge_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a golden record per person from the latest non-placeholder name, province and email."""
    return identities.build_golden_records(
        RetailData(spark, data_dir).read("raw_customers")
    )


def score_customer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account pair's match probability with an unsupervised field agreement model."""
    return matching.score_candidate_pairs(
        RetailData(spark, data_dir).read("raw_customers")
    )
