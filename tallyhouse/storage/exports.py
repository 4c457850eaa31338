"""CSV and JSON exports for users and downstream systems. Each is a folder of part files."""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col

from tallyhouse.functions.dates import ISO_DATE
from tallyhouse.sources.csv_text import CSV_DIALECT
from tallyhouse.storage.scratch import materialise

# Files with quoted line breaks are not splittable, so keep each small enough for one task.
_RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Overwrite ``path`` with UTF-8 CSV files that have a header.

    Dates use ISO format, nulls and empty strings become empty fields, and leading and trailing
    whitespace is preserved.
    """
    _csv_writer(df).mode("overwrite").save(path, compression=compression)


def write_csv_partitions(df: DataFrame, path: str, by: str) -> None:
    """Write CSV partitioned on ``by``, overwriting only the partitions present in ``df``.

    Rows are rebalanced on that column first, so the file count scales with data size rather than
    task count. A large partition is still written by multiple tasks.
    """
    _replace_partitions(_csv_writer(df.hint("rebalance", col(by))), path, by)


def write_report(report: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Write a small report as UTF-8 JSON and return a materialised copy unaffected by later runs.

    Overwrites ``path`` with a single file or, if ``by`` is set, only the partitions in the report.
    """
    materialised = materialise(report)
    writer = (
        materialised.coalesce(1).write.format("json").option("ignoreNullFields", False)
    )
    if by:
        _replace_partitions(writer, path, by)
    else:
        writer.mode("overwrite").save(path)
    return materialised


def _replace_partitions(writer: DataFrameWriter, path: str, by: str) -> None:
    writer.partitionBy(by).option("partitionOverwriteMode", "dynamic").mode(
        "overwrite"
    ).save(path)


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("csv").options(
        **CSV_DIALECT,
        emptyValue="",
        dateFormat=ISO_DATE,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_RECORDS_PER_FILE,
    )
