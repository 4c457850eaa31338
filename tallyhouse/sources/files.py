"""CSV, JSON and Parquet file sources, using Spark's built-in readers."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    format_string,
    from_csv,
    inline,
    monotonically_increasing_id,
    raise_error,
    row_number,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.text import MISSING_TOKENS, nullify_tokens
from tallyhouse.operators.frames import flatten, quoted_col
from tallyhouse.session import cache_per_application
from tallyhouse.sources.csv_text import CSV_DIALECT, ends_inside_quotes, split_fields

ARRIVAL_ORDER = "seq"
_CORRUPT_RECORD = "_ragged_record"
_CSV_OPTIONS = CSV_DIALECT | {
    "enforceSchema": False,
    "columnPruning": False,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD,
}
# The separator and quote are Unicode non-characters, so they should never occur in the data.
_WHOLE_LINE_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "sep": "\uffff",
    "quote": "\ufffe",
}


class Source(Protocol):
    """A data source that can be read as a DataFrame."""

    def read(self, spark: SparkSession) -> DataFrame: ...


@dataclass(frozen=True)
class CsvFiles:
    """UTF-8 CSV files with a common header. All fields are read as strings.

    Records with too few fields are padded with nulls. Extra fields or a mismatched header fail the
    read, because values would end up in the wrong columns. Use :mod:`tallyhouse.retail.landed`
    for files that may have these problems.

    By default each line is a record, so large files are splittable and a quoted line break fails
    the read. Set ``multi_line`` to allow such breaks; each file is then read by a single task.
    """

    path: str
    multi_line: bool = False
    missing_tokens: tuple[str, ...] = MISSING_TOKENS

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.options(**_CSV_OPTIONS, multiLine=self.multi_line)
        columns = reader.csv(self.path).columns
        schema = StructType(
            [StructField(name, StringType()) for name in (*columns, _CORRUPT_RECORD)]
        )
        if self.multi_line:
            records = with_arrival_order(reader.csv(self.path, schema), self.path)
        else:
            records = with_arrival_order(self._parsed_lines(spark, schema), self.path)
        has_extra_fields = size(split_fields(col(_CORRUPT_RECORD))) > len(columns)
        error_message = format_string(
            "CSV record starting with %s is too long", quoted_col(columns[0])
        )
        validated = records.filter(
            when(has_extra_fields, raise_error(error_message)).otherwise(True)
        )
        fields = (
            _field(name, self.missing_tokens)
            for name in columns
            if name != ARRIVAL_ORDER
        )
        return validated.select(ARRIVAL_ORDER, *fields)

    def _parsed_lines(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read whole lines and parse them, failing on the unclosed quotes that Spark tolerates.

        Lines are loaded with the CSV reader because, unlike the text reader, it validates and
        skips each file's header.
        """
        reader = spark.read.options(**_WHOLE_LINE_OPTIONS)
        lines = reader.csv(self.path).toDF("line")
        line = col("line")
        error_message = format_string(
            "CSV line %.40s ends inside quotes; set multi_line", line
        )
        record = when(ends_inside_quotes(line), raise_error(error_message)).otherwise(
            line
        )
        fields = from_csv(record, schema.toDDL(), _CSV_OPTIONS)
        return lines.select("_metadata", inline(array(fields)))


@cache_per_application
def _field(name: str, missing_tokens: tuple[str, ...]) -> Column:
    return nullify_tokens(quoted_col(name), missing_tokens).alias(name)


@dataclass(frozen=True)
class JsonFiles:
    """UTF-8 files that each hold an array of objects, or JSON Lines if ``multi_line`` is false.

    Nested fields are flattened to dotted columns. Declare a field as a string in ``schema`` if it
    mixes numbers and strings. If ``schema`` is omitted, it is inferred with an extra pass over
    the files. Malformed JSON fails the read.
    """

    path: str
    schema: str | None = None
    multi_line: bool = True

    def read(self, spark: SparkSession) -> DataFrame:
        df = spark.read.json(
            self.path, self.schema, multiLine=self.multi_line, mode="FAILFAST"
        )
        return flatten(with_arrival_order(df, self.path), keep=[ARRIVAL_ORDER])


@dataclass(frozen=True)
class ParquetFiles:
    """A Parquet file or folder, read with its stored schema."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


def with_arrival_order(df: DataFrame, path: str) -> DataFrame:
    """Add a ``seq`` column to a scan of ``path``, ordering rows by file name and then position.

    An existing ``seq`` column is preserved. Spark packs splits into tasks by size, so
    ``monotonically_increasing_id`` alone would order rows only within a split.
    """
    if ARRIVAL_ORDER in df.columns:
        return df.withColumn(ARRIVAL_ORDER, col(ARRIVAL_ORDER).cast("long"))
    # One row per file, like Spark's own file listing. No file contents are read.
    file_numbers = (
        df.sparkSession.read.load(path, "binaryFile")
        .select(col("_metadata.file_path").alias("_file"))
        .withColumn("_file_no", row_number().over(Window.orderBy("_file")))
    )
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("row")
    )
    return (
        df.withColumns({"_file": col("_metadata.file_path"), "_place": position})
        .join(broadcast(file_numbers), "_file", "left")
        .select(
            *map(quoted_col, df.columns),
            struct("_file_no", "_place.*").alias(ARRIVAL_ORDER)
        )
    )
