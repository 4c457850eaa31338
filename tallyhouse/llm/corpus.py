"""Document and label conventions shared by all operators.

Operators read only ``doc_id`` and ``text``, so other columns can have any name. Row-level
operators start from :func:`select_texts`; those that compare documents start from
:func:`deduplicate_by_id`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    length,
    lit,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructField

from tallyhouse.operators.dedupe import keep_first, find_duplicate_keys
from tallyhouse.operators.frames import filter_without_pushdown, quoted_col
from tallyhouse.session import override_setting
from tallyhouse.storage.scratch import materialise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id``, preserving all columns.

    Rows with a null id are dropped because results cannot reference them. For duplicate ids, the
    row whose text sorts last is kept. Texts are shuffled only if duplicates exist.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if find_duplicate_keys(docs_with_id, "doc_id").isEmpty():
        return docs_with_id
    packed = docs_with_id.select("doc_id", struct("*").alias("row"))
    return keep_first(packed, "doc_id", [desc("row.text"), to_json("row")]).select(
        "row.*"
    )


def join_by_id(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Sort-merge join per-document results. They grow with the corpus, so are never broadcast."""
    return docs.join(results.hint("merge"), "doc_id", how)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is not in ``excluded_docs``, preserving all columns."""
    remaining = join_by_id(docs, excluded_docs.select("doc_id"), "left_anti")
    return remaining.select(*map(quoted_col, docs.columns))


def has_word(text: Column) -> Column:
    """Check whether the text contains any character other than ASCII whitespace."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def replace_texts(df: DataFrame, new_text: Column) -> DataFrame:
    """Unpack the ``row`` struct, replacing ``text`` wherever ``new_text`` is not null.

    ``n_chars`` is updated if present. Documents whose new text is empty or only ASCII whitespace
    are dropped.
    """
    text = col("new_text")
    updates = {"text": text, "n_chars": length(text)}
    remaining = filter_without_pushdown(
        df.select("row", new_text.alias("new_text")), text.isNull() | has_word(text)
    )

    def update_field(field: StructField) -> Column:
        value = col("row")[field.name]
        if field.name in updates:
            value = coalesce(updates[field.name].cast(field.dataType), value)
        return value.alias(field.name)

    return remaining.select(*map(update_field, df.schema["row"].dataType))


def select_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, ignoring nulls and ids with conflicting labels."""
    label = col(label_col).cast("int")
    return (
        labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )


def sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``doc_id``, independent of partitioning.

    Only about ``2 * limit`` rows reach the final sort, regardless of the number of tasks.
    """
    id_hash = xxhash64("doc_id")
    fraction = 2 * limit / max(1, df.count())
    return (
        df.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, *df.columns)
        .limit(limit)
    )


def fold(fold_count: int) -> Column:
    """Assign each document to one of ``fold_count`` folds by the CRC-32 of its id as a string."""
    return crc32(col("doc_id").cast("string")) % fold_count


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared storage, clean up its shuffle files and read it back.

    A long pipeline then only needs disk space for its largest step, not for all steps combined.
    """
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with override_setting(df.sparkSession, cleanup_key, "true"):
        return materialise(df)
