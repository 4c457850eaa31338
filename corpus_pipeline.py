"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last return documents with the same columns as their input.

Every stage drops rows with a null ``doc_id``, treats rows with the same ``doc_id`` as one
document, treats null text as empty, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import line_dedup, packing, passage_dedup, quality, simhash
from tallyhouse.llm.corpus import read_table, stored
from tallyhouse.llm.queries import get_word_tokenizer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or anomalous."""
    return quality.filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left empty."""
    return line_dedup.remove_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (SimHash Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 100 bytes and drop documents left empty."""
    return passage_dedup.remove_repeats(docs, min_bytes=100)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack their chunks into 4096-token sequences."""
    return packing.pack_documents(docs, get_word_tokenizer(), capacity=4096)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = stored(stage(spark, df, sf_dir))
    return df
