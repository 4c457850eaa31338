"""Pack tokenised documents into training sequences of nearly equal length.

Documents are tokenised once and split into pieces no longer than a sequence. The pieces are
hash-partitioned into shards of bounded size, and :mod:`~tallyhouse.llm.differencing` balances each
shard's pieces across as few sequences as it can, splitting any that overflow. This takes one
shuffle for any corpus and wastes about one sequence per shard on padding.
"""

import functools
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, filterfalse, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    Columns,
    Words,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    map_shards,
    map_slices,
    concat_ranges,
)
from tallyhouse.llm.byte_bpe import TOKEN_ID_DTYPE
from tallyhouse.llm.corpus import deduplicate_by_id, select_texts
from tallyhouse.llm.differencing import pack_windows_with_splitting

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_MAX_CACHED_WORDS = 2**19
_MAX_CACHED_WORD_CHARS = 32
_WORDS_PER_CALL = 128
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Exclude "|", which follows a letter in the names of special tokens.
_IS_PUNCTUATION = np.isin(
    np.arange(256), list(string.punctuation.replace("|", "").encode())
)


@dataclass(frozen=True)
class TokenizerFile:
    """The path to a local ``tokenizers`` JSON file and its end-of-document token id.

    Set ``word_by_word`` for a BPE tokenizer that uses an end-of-word suffix, lower-cases, drops
    whitespace and splits letters from punctuation. It produces the same ids but caches each word's
    encoding, which is several times faster.
    """

    path: str
    end_id: int
    word_by_word: bool = False


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int = 4096,
    shard_bytes: int = 2**22,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens and return one row per piece.

    Each row has the ``doc_id``, the piece's ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``ids`` (little-endian uint32), its ``sequence_id`` and its ``offset`` in
    that sequence. Sequence ids are unique but not consecutive. Each shard of about ``shard_bytes``
    of text is balanced independently.

    A null or empty text yields only the end id. Ties in length are broken by ``doc_id``, so the
    result does not depend on input order or partitioning. Rows with a null id are dropped, and the
    rest are deduplicated by id. Other columns are ignored.
    """
    texts = select_texts(deduplicate_by_id(docs))
    # Add a per-row overhead, since even an empty text takes up space in a shard.
    total_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
    shard = pmod(xxhash64("doc_id", "start"), lit(total_bytes // shard_bytes + 1))
    return map_shards(
        _tokenize_into_pieces(texts, tokenizer, capacity).withColumn(
            "shard", shard.cast("int")
        ),
        functools.partial(_place, capacity),
        f"{_PIECES_SCHEMA}, sequence_id long, offset long",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into one row per sequence.

    The result has ``sequence_id``, ``n_tokens`` and ``ids``, padded to ``capacity`` tokens.
    """
    ordered_ids = array_sort(collect_list(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate(
        ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        rpad(concatenated_ids, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias(
            "ids"
        ),
    )


class _TextEncoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        ids = list(map(self._ids, texts.to_pylist()))
        return np.concatenate(ids), np.array(list(map(len, ids)))

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


class _CachingWordEncoder(_TextEncoder):
    """Encoder that caches the first words it sees, since frequent words appear early."""

    def __init__(self, definition: str):
        super().__init__(definition)
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        suffix = self._tokenizer.model.end_of_word_suffix
        self._ends_word = np.array([token.endswith(suffix) for token in tokens])
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(_insert_space_before_punctuation(texts))
        # Lower-case only alphabetic words here, because case affects how accents are composed.
        vocab = words.vocabulary
        lowercased = pc.if_else(pc.utf8_is_alpha(vocab), pc.ascii_lower(vocab), vocab)
        vocab_words = lowercased.to_numpy(zero_copy_only=False).tolist()
        content, offsets = flatten_bytes(
            pa.array(self._recall(vocab_words), pa.binary())
        )
        offsets //= TOKEN_ID_DTYPE.itemsize
        lengths = np.diff(offsets)
        ids = content.view(TOKEN_ID_DTYPE)[
            concat_ranges(offsets[words.ids], lengths[words.ids])
        ]
        return ids, words.total(lengths)

    def _recall(self, words: list[str]) -> list[bytes]:
        cached = list(map(self._known.get, words))
        missing = [word for word, ids in zip(words, cached) if ids is None]
        alpha_words = list(filter(str.isalpha, missing))
        encoded = {
            word: self._ids(word).tobytes()
            for word in filterfalse(str.isalpha, missing)
        }
        for start in range(0, len(alpha_words), _WORDS_PER_CALL):
            chunk = alpha_words[start : start + _WORDS_PER_CALL]
            encoded.update(zip(chunk, self._encode_plain(chunk)))
        cacheable = (
            entry
            for entry in encoded.items()
            if len(entry[0]) <= _MAX_CACHED_WORD_CHARS
        )
        self._known.update(islice(cacheable, _MAX_CACHED_WORDS - len(self._known)))
        return [
            encoded[word] if ids is None else ids for word, ids in zip(words, cached)
        ]

    def _encode_plain(self, words: list[str]) -> list[bytes]:
        """Encode alphabetic words in one call and split the result at end-of-word tokens.

        Falls back to one call per word in the rare case that a word yields several such tokens.
        """
        ids = self._ids(" ".join(words))
        ends = (
            (np.flatnonzero(self._ends_word[ids]) + 1) * TOKEN_ID_DTYPE.itemsize
        ).tolist()
        if len(ends) != len(words):
            return [self._ids(word).tobytes() for word in words]
        content = ids.tobytes()
        return [content[start:end] for start, end in zip([0, *ends], ends)]


def _insert_space_before_punctuation(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    before_punctuation = np.flatnonzero(_IS_PUNCTUATION.take(data[1:]))
    splits = before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1
    spaced = to_binary_array(
        np.insert(data, splits, ord(" ")), offsets + np.searchsorted(splits, offsets)
    )
    return spaced.view(pa.string())


@functools.lru_cache(maxsize=1)
def _create_encoder(definition: str, word_by_word: bool) -> _TextEncoder:
    return _CachingWordEncoder(definition) if word_by_word else _TextEncoder(definition)


def _tokenize_into_pieces(
    texts: DataFrame, tokenizer: TokenizerFile, capacity: int
) -> DataFrame:
    definition = texts.sparkSession.sparkContext.broadcast(
        Path(tokenizer.path).read_text("utf-8")
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids, counts = _create_encoder(definition.value, tokenizer.word_by_word).encode(
            batch["text"]
        )
        ids = np.insert(ids, np.cumsum(counts), tokenizer.end_id)
        counts = counts + 1
        piece_counts = -(-counts // capacity)
        rows = np.repeat(np.arange(len(counts)), piece_counts)
        starts = concat_ranges(0, piece_counts)
        starts *= capacity
        lengths = np.minimum(capacity, counts[rows] - starts)
        yield {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": counts[rows],
            "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
        }

    return map_slices(texts, tokenize_batch, _PIECES_SCHEMA)


def _place(capacity: int, pieces: pa.RecordBatch) -> Columns:
    pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    sequences = pack_windows_with_splitting(pieces["length"].to_pylist(), capacity)
    assignments = sorted(
        (*part, sequence_id, offset)
        for sequence_id, parts in enumerate(sequences, pieces["shard"][0].as_py() << 32)
        for part, offset in zip(parts, accumulate((p.size for p in parts), initial=0))
    )
    rows, starts, lengths, sequence_ids, offsets = np.array(assignments).T
    # The parts are sorted in piece order, so the id buffer can be reused with new offsets.
    ids = flatten_bytes(pieces["ids"])[0].view(TOKEN_ID_DTYPE)
    return {
        "doc_id": pieces["doc_id"].take(rows),
        "start": pieces["start"].to_numpy()[rows] + starts,
        "length": lengths,
        "doc_tokens": pieces["doc_tokens"].take(rows),
        "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
        "sequence_id": sequence_ids,
        "offset": offsets,
    }
