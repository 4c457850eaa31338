"""Score texts with a maximum-entropy language model trained on the corpus itself.

Texts are tokenized into ASCII-lowercased words followed by an end token. The vocabulary is not
truncated, so it grows with the corpus: every distinct training token is counted and assigned its
own id, which :mod:`~tallyhouse.llm.maxent` uses as both context and target. Ids are resolved with a
broadcast lookup for the most frequent words and with a join for the rest.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): each shard runs gradient
descent from the same weights, and the mean weight delta is applied before the next step.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    transform,
    xxhash64,
)

from tallyhouse.llm.batches import (
    Columns,
    Words,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    map_shards,
    map_slices,
    split_words,
)
from tallyhouse.llm.corpus import stored, select_texts
from tallyhouse.llm.maxent import MaxEnt
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_preceding_aggregates

# Words are never empty, so the empty string is a safe sentinel for the end token.
_END_TOKEN = ""
_END_ID, _UNSEEN_ID, _FIRST_WORD_ID = 0, 1, 2
_FREQUENT_ID_DTYPE = np.dtype("<u2")
_WEIGHT_DELTA_DTYPE = np.dtype("<f2")
_WEIGHT_BLOCKS = 16
_AGGREGATION_FAN_IN = 64
# Much of the work on a slice of text is per distinct word, so larger slices amortize it better.
_SLICE_BYTES = 2**23


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and model size, which bounds the broadcast size."""

    # Number of words resolved by broadcast lookup instead of a join. Does not affect the model.
    frequent_words: int = 2**16 - 2
    hash_bits: int = 18
    smoothing: float = 0.1
    learning_rate: float = 0.5
    # Every training text is used once, in one shard of one mixing step.
    mixing_steps: int = 3
    shard_tokens: int = 2**21

    def __post_init__(self):
        if self.frequent_words + 1 > np.iinfo(_FREQUENT_ID_DTYPE).max:
            raise ValueError("frequent_words must leave room for two more 16-bit ids")


@dataclass(frozen=True)
class _Vocabulary:
    """The frequent words, plus the smoothed count and size of each run of equal-frequency ids."""

    words: pa.Array
    masses: np.ndarray
    sizes: np.ndarray
    train_tokens: int


def score_documents(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on rows where ``held_out``, a predicate on ``doc_id``, is not true, and score all rows.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is that of a
    unigram model with additive smoothing. The output also has ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``perplexity``.

    Null text is treated as empty and has only the end token. Each row is used for training and
    scoring individually, including duplicates and rows with a null id; other columns are ignored.
    Training order depends on the input's physical layout, as do the last digits of ``score``.
    """
    texts = select_texts(docs).withColumn("held_out", coalesce(held_out, lit(False)))
    train_texts = texts.filter(~col("held_out"))
    counts = stored(
        map_slices(train_texts, _count_tokens, "word string, count long", _SLICE_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    word_ids = stored(_assign_word_ids(counts))
    vocabulary = _build_vocabulary(counts, word_ids, config)
    encoded = stored(
        _encode_texts(texts, vocabulary).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    encoded = stored(_with_rare_ids(encoded, word_ids, int(vocabulary.sizes.sum())))
    model = _train(encoded.filter(~col("held_out")), vocabulary, config)
    return _score_encoded_texts(encoded, vocabulary, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(vocabulary.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _count_tokens(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = Words.of(pc.ascii_lower(batch["text"]))
    yield {"word": words.vocabulary, "count": np.bincount(words.ids)}
    yield {"word": [_END_TOKEN], "count": [batch.num_rows]}


def _assign_word_ids(counts: DataFrame) -> DataFrame:
    """Assign a consecutive ``id`` to each training ``word`` in descending order of frequency."""
    words = counts.filter(col("word") != _END_TOKEN)
    ranked = with_preceding_aggregates(
        words, [], [desc("count"), "word"], sums={"rank": lit(1)}
    )
    return ranked.select("word", (col("rank") + _FIRST_WORD_ID).alias("id"))


def _build_vocabulary(
    counts: DataFrame, word_ids: DataFrame, config: TrainingConfig
) -> _Vocabulary:
    is_end = (col("word") == _END_TOKEN).alias("is_end")
    # Safe to collect: n tokens have fewer than sqrt(2n) distinct counts.
    histogram = counts.groupBy(is_end, "count").agg(F.count("*")).collect()
    end_count = sum(count for is_end_token, count, _ in histogram if is_end_token)
    runs = sorted(
        ((count, size) for is_end_token, count, size in histogram if not is_end_token),
        reverse=True,
    )
    run_counts, sizes = np.array([(end_count, 1), (0, 1), *runs]).T
    top_words = word_ids.filter(col("id") < _FIRST_WORD_ID + config.frequent_words)
    frequent_words = top_words.toArrow().sort_by("id")["word"].combine_chunks()
    return _Vocabulary(
        frequent_words, run_counts + config.smoothing, sizes, int(run_counts @ sizes)
    )


def _encode_texts(texts: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Encode each text as word ``ids``, with ``_UNSEEN_ID`` as a placeholder for ``rare_words``."""
    broadcast_words = texts.sparkSession.sparkContext.broadcast(vocabulary.words)

    def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        words, doc_indices = split_words(pc.ascii_lower(batch["text"]))
        vocab_indices = (
            pc.index_in(words, broadcast_words.value).fill_null(-1).to_numpy()
        )
        ids = (vocab_indices + _FIRST_WORD_ID).astype(_FREQUENT_ID_DTYPE)
        rare_positions = np.flatnonzero(vocab_indices < 0)
        offsets = doc_indices.searchsorted(np.arange(batch.num_rows + 1))
        yield {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "ids": to_binary_array(
                np.insert(ids, offsets[1:], _END_ID),
                lengths_to_offsets(np.diff(offsets) + 1),
            ),
            "rare_words": pa.ListArray.from_arrays(
                rare_positions.searchsorted(offsets), words.take(rare_positions)
            ),
        }

    schema = "doc_id long, held_out boolean, ids binary, rare_words array<string>"
    return map_slices(texts, encode_batch, schema, _SLICE_BYTES)


def _with_rare_ids(
    encoded: DataFrame, word_ids: DataFrame, vocab_size: int
) -> DataFrame:
    """Replace ``rare_words`` with ``rare_ids`` in the same order, or null if there are none."""
    tokens = encoded.select("row", posexplode("rare_words").alias("place", "word"))
    # Pack the position and id into one long, which sorts much faster than a struct.
    packed_id = col("place").cast("long") * vocab_size + coalesce("id", lit(_UNSEEN_ID))
    ordered_ids = transform(sort_array(collect_list("found")), lambda x: x % vocab_size)
    rare_ids = (
        lookup(tokens, word_ids.hint("shuffle_hash"), "word")
        .select("row", packed_id.alias("found"))
        .repartition("row")
        .groupBy("row")
        .agg(ordered_ids.alias("rare_ids"))
    )
    return encoded.drop("rare_words").join(rare_ids.hint("merge"), "row", "left")


def _unpack_word_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    buffer, byte_offsets = flatten_bytes(batch["ids"])
    ids = buffer.view(_FREQUENT_ID_DTYPE).astype(np.int64)
    ids[ids == _UNSEEN_ID] = batch["rare_ids"].flatten().to_numpy()
    return ids, byte_offsets // _FREQUENT_ID_DTYPE.itemsize


def _train(
    encoded: DataFrame, vocabulary: _Vocabulary, config: TrainingConfig
) -> MaxEnt:
    model = MaxEnt.of_counts(vocabulary.masses, config.hash_bits, vocabulary.sizes)
    shard_count = (
        vocabulary.train_tokens // (config.mixing_steps * config.shard_tokens) + 1
    )
    # Hash the row id so that neither a single source nor a group of duplicates can skew a shard.
    sharded = encoded.select(
        pmod(F.hash("row"), lit(shard_count)).alias("shard"),
        xxhash64("row").alias("lot"),
        "ids",
        "rare_ids",
    )
    for step in range(config.mixing_steps):
        shards = sharded.filter(pmod("lot", lit(config.mixing_steps)) == step)
        learning_rate = config.learning_rate / (step + 1) ** 0.5
        delta = _compute_mean_weight_delta(shards, shard_count, model, learning_rate)
        model = replace(model, weights=model.weights + delta)
    return model


def _compute_mean_weight_delta(
    shards: DataFrame, shard_count: int, model: MaxEnt, learning_rate: float
) -> np.ndarray:
    """Run gradient descent on each shard and average the deltas per block by tree aggregation."""
    broadcast_model = shards.sparkSession.sparkContext.broadcast(model)
    schema = "source int, block int, shard_count int, change binary"

    def train_shard(shard: pa.RecordBatch) -> Columns:
        delta = broadcast_model.value.descend(
            *_unpack_word_ids(shard.sort_by("lot")), learning_rate
        ).astype(_WEIGHT_DELTA_DTYPE)
        return {
            "source": [shard["shard"][0].as_py()] * _WEIGHT_BLOCKS,
            "block": range(_WEIGHT_BLOCKS),
            "shard_count": [1] * _WEIGHT_BLOCKS,
            "change": [block.tobytes() for block in delta.reshape(_WEIGHT_BLOCKS, -1)],
        }

    deltas = map_shards(shards, train_shard, schema, shard_count)
    source_count = shard_count
    while source_count > 1:
        group = (col("source") / _AGGREGATION_FAN_IN).cast("int")
        grouped = deltas.withColumns(
            {"source": group, "shard": group * _WEIGHT_BLOCKS + col("block")}
        )
        deltas = map_shards(grouped, _average_weight_deltas, schema)
        source_count = -(-source_count // _AGGREGATION_FAN_IN)
    mean_delta = np.zeros_like(model.weights)
    for row in stored(deltas).collect():
        mean_delta.reshape(_WEIGHT_BLOCKS, -1)[row.block] = np.frombuffer(
            row.change, _WEIGHT_DELTA_DTYPE
        )
    broadcast_model.destroy()
    return mean_delta


def _average_weight_deltas(changes: pa.RecordBatch) -> Columns:
    shard_counts = changes["shard_count"].to_numpy()
    blocks = (
        flatten_bytes(changes["change"])[0]
        .view(_WEIGHT_DELTA_DTYPE)
        .reshape(len(shard_counts), -1)
    )
    mean_delta = sum(
        np.float32(count / shard_counts.sum()) * block
        for count, block in zip(shard_counts, blocks)
    )
    return {
        "source": changes["source"][:1],
        "block": changes["block"][:1],
        "shard_count": [shard_counts.sum()],
        "change": [mean_delta.astype(_WEIGHT_DELTA_DTYPE).tobytes()],
    }


def _score_encoded_texts(
    encoded: DataFrame, vocabulary: _Vocabulary, model: MaxEnt
) -> DataFrame:
    """Compute each text's token counts and its scores under the model and the unigram baseline."""
    # Without training data, the unigram model's only outcome is the out-of-vocabulary token.
    is_trained = vocabulary.train_tokens > 0
    unigram_log_probs = is_trained * np.log10(
        vocabulary.masses / (vocabulary.masses @ vocabulary.sizes)
    )
    block_to_run = np.cumsum(vocabulary.sizes).searchsorted(
        model.classes.starts[:-1], "right"
    )
    broadcast_models = encoded.sparkSession.sparkContext.broadcast(
        (model, unigram_log_probs[block_to_run])
    )

    def score_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        (maxent, log_probs_by_block), (ids, offsets) = (
            broadcast_models.value,
            _unpack_word_ids(batch),
        )
        yield dict(
            zip(batch.column_names, batch.columns),
            n_tokens=np.diff(offsets),
            n_known=is_trained * np.add.reduceat(ids != _UNSEEN_ID, offsets[:-1]),
            base_score=np.add.reduceat(
                log_probs_by_block.take(maxent.classes.blocks_of(ids)), offsets[:-1]
            ),
            score=maxent.log10_probabilities(ids, offsets),
        )

    schema = (
        "row long, doc_id long, held_out boolean, "
        "n_tokens long, n_known long, base_score double, score double"
    )
    return map_slices(encoded, score_batch, schema)
