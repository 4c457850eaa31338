"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids are packed into one binary value per document as little-endian unsigned 32-bit integers.
Training data loaders memory-map this format, and Spark transfers it without processing each id.
"""

import base64
import functools
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from tallyhouse.llm.batches import Columns, map_slices
from tallyhouse.llm.corpus import select_texts

TOKEN_ID_DTYPE = np.dtype("<u4")

# The pre-tokenization pattern that the rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A pre-token never spans a transition from non-whitespace to whitespace, or from a letter or digit
# to punctuation. Whether a split is safe depends only on the two adjacent characters.
_CHUNK_BOUNDARY_PATTERN = re.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[!-/:-@\[-`{-~、。，]"
)
# Matches whitespace pre-tokens long enough to risk a stack overflow in tiktoken's regex engine.
_LONG_WHITE_SPACE_PATTERN = re.compile(
    r"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{65536,})(?![\S\x1c-\x1f])"
)
_CHUNK_CHARS = 2**15


def split_at_token_boundaries(text: str, chunk_size: int) -> Iterator[str]:
    """Split text at the first safe token boundary after every ``chunk_size`` characters.

    Encoding the chunks in order produces the same tokens as encoding the whole text.
    """
    start = 0
    while boundary := _CHUNK_BOUNDARY_PATTERN.search(text, start + chunk_size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class ByteBpe:
    """Byte-level BPE tokenizer built from a rank file with one base64 token and rank per line."""

    def __init__(self, rank_lines: bytes):
        entries = (line.split() for line in rank_lines.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = self._split_by(SPLIT_PATTERN)

    def _split_by(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @functools.cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._split_by(r"(?s).+")

    def encode_chunk(self, chunk: str) -> list[int]:
        if len(chunk) < 2 * _CHUNK_CHARS:
            return self._encoding.encode_ordinary(chunk)
        ids = []
        for index, part in enumerate(_LONG_WHITE_SPACE_PATTERN.split(chunk)):
            ids += (self._unsplit if index % 2 else self._encoding).encode_ordinary(
                part
            )
        return ids

    def encode(self, text: str) -> bytes:
        chunks = map(self.encode_chunk, split_at_token_boundaries(text, _CHUNK_CHARS))
        return b"".join(np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in chunks)

    def decode(self, packed_ids: bytes) -> bytes:
        ids = np.frombuffer(packed_ids, TOKEN_ID_DTYPE)
        chunks = (
            ids[start : start + _CHUNK_CHARS]
            for start in range(0, len(ids), _CHUNK_CHARS)
        )
        return b"".join(self._encoding.decode_bytes(chunk.tolist()) for chunk in chunks)


@functools.lru_cache(maxsize=2)
def _tokenizer(rank_lines: bytes) -> ByteBpe:
    return ByteBpe(rank_lines)


def broadcast_tokenizer(spark: SparkSession, rank_file: str) -> Callable[[], ByteBpe]:
    """Broadcast a local rank file and return a getter for the worker's cached tokenizer."""
    rank_lines = spark.sparkContext.broadcast(Path(rank_file).read_bytes())
    return lambda: _tokenizer(rank_lines.value)


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Tokenize each full text without a shuffle, returning ``doc_id``, ``n_tokens`` and ``ids``.

    Special tokens are encoded as ordinary text. Null or empty text produces no token ids. Each
    input row produces one output row, including duplicates and rows with a null ``doc_id``.
    Other columns are ignored.
    """
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, rank_file)

    def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids = list(map(get_tokenizer().encode, batch["text"].to_pylist()))
        token_counts = [
            len(packed_ids) // TOKEN_ID_DTYPE.itemsize for packed_ids in ids
        ]
        yield {"doc_id": batch["doc_id"], "n_tokens": token_counts, "ids": ids}

    return map_slices(
        select_texts(docs), encode_batch, "doc_id long, n_tokens long, ids binary"
    )


def decode(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Decode ``ids`` to raw bytes, adding or replacing the ``decoded`` column.

    If the ids end mid-character, the partial bytes are returned rather than a replacement
    character. Null ``ids`` decode to null, and an id missing from the rank file raises an error.
    """
    get_tokenizer = broadcast_tokenizer(encoded_df.sparkSession, rank_file)
    input_df = encoded_df.drop("decoded")

    def decode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        tokenizer = get_tokenizer()
        decoded = [ids and tokenizer.decode(ids) for ids in batch["ids"].to_pylist()]
        yield dict(zip(batch.column_names, batch.columns), decoded=decoded)

    schema = StructType([*input_df.schema, StructField("decoded", BinaryType())])
    return map_slices(input_df, decode_batch, schema)
