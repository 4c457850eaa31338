"""Export the fact table as CSV for downstream systems, partitioned by month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last_day, lit

from tallyhouse.functions.dates import format_iso_month
from tallyhouse.functions.text import fill_missing
from tallyhouse.functions.totals import sum_or_zero
from tallyhouse.retail.policy import UNKNOWN
from tallyhouse.retail.schema import FACT_FIELDS, string_schema
from tallyhouse.sources.csv_text import CSV_DIALECT
from tallyhouse.storage.exports import write_csv_partitions


def export_months(facts: DataFrame, path: str) -> None:
    """Overwrite the partition of each month in ``facts``. Null dates go under ``Unknown``."""
    month = fill_missing(format_iso_month(col("order_date")), UNKNOWN)
    write_csv_partitions(facts.withColumn("order_month", month), path, "order_month")


def export_one_month(facts: DataFrame, path: str, day: date) -> None:
    """Re-export the month containing ``day``, leaving other partitions unchanged."""
    in_month = col("order_date").between(day.replace(day=1), last_day(lit(day)))
    export_months(facts.filter(in_month), path)


def measure_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the export back and return each month's row count, date range and net sales."""
    schema = string_schema((*FACT_FIELDS, "order_month"))
    exported = spark.read.csv(path, schema, multiLine=True, **CSV_DIALECT)
    return exported.groupBy("order_month").agg(
        count("*").alias("row_count"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        sum_or_zero(col("sales_amount").cast("double")).alias("net_sales"),
    )
