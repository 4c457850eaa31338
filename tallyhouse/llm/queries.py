"""Predefined queries over the ``documents``, ``labels`` and ``embeddings`` Parquet tables.

Each query applies one operator to a whole table and returns digests in place of large outputs.
Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tallyhouse.llm import (
    byte_bpe,
    language_model,
    line_dedup,
    packing,
    passage_dedup,
    quality,
    simhash,
    toxicity,
    vector_search,
)
from tallyhouse.llm.corpus import fold, read_table

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

# Reference implementation of :func:`top_inner_products` in DuckDB SQL. Not designed to scale.
TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def get_word_tokenizer(directory: str | None = None) -> packing.TokenizerFile:
    path = get_tokenizer_path(WORD_TOKENIZER_FILE, directory)
    return packing.TokenizerFile(path, end_id=2, word_by_word=True)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by fixed-point inner product for every 100th vector."""
    fixed_point = transform("embedding", lambda x: floor(1024 * x.cast("double")))
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .filter(vector_search.is_finite("embedding"))
        .select("vec_id", fixed_point.alias("embedding"))
    )
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return vector_search.find_nearest_neighbours(
        queries, vectors, k=10, skip_own_id=True
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.evaluate_quality(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly_score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a third of labels for testing."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = fold(3).eqNullSafe(1)
    _, scores = toxicity.train_toxicity_model(docs, labels.filter(~held_out))
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 90% of the corpus."""
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), fold(10) == 0
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the location of each piece."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"), get_word_tokenizer(), capacity=4096
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    ranks_path = get_tokenizer_path(BYTE_RANKS_FILE)
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks_path)
    return byte_bpe.decode(encoded, ranks_path).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on the removal of repeated passages of 100 bytes or more."""
    repeats = passage_dedup.find_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=100
    )
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeats.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without later duplicates of lines, and the number removed."""
    return line_dedup.deduplicate_lines_with_stats(
        read_table(spark, data_dir, "documents")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicates(docs, shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
