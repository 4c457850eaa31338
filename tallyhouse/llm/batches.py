"""Helpers for running NumPy on size-limited slices of Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.session import cache_per_application, shuffle_partitions
from tallyhouse.storage.scratch import application_folder

# Maps output column names to Arrow arrays or values convertible to them.
Columns = Mapping[str, object]

SLICE_BYTES = 2**21


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch slice of ``df`` and return the rows it yields.

    A slice is at most ``slice_bytes`` in size, unless it consists of a single larger row.
    """
    schema, to_batch = _prepare_arrow_output(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _split_batch(batch, slice_bytes):
                yield from map(to_batch, func(batch_slice))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_shards(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    shard_count: int | None = None,
) -> DataFrame:
    """Group by the 0-based ``shard`` column and apply ``func`` to each group as one batch.

    The caller must limit the shard size. If ``shard_count`` is given, shards are assigned to
    partitions round-robin. This suits compute-heavy work, because adaptive query execution sizes
    partitions by bytes alone.
    """
    schema, to_batch = _prepare_arrow_output(schema)

    def process_shard(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_batch(func(pa.concat_batches(table.to_batches())))]
        )

    if shard_count:
        partition_count = min(shard_count, shuffle_partitions(df.sparkSession))
        df = df.repartitionById(partition_count, "shard")
    return df.groupBy("shard").applyInArrow(process_shard, schema)


def _prepare_arrow_output(
    schema: str | StructType,
) -> tuple[StructType, Callable[[Columns], pa.RecordBatch]]:
    _ship_library_to_executors()
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    return schema, lambda columns: pa.RecordBatch.from_pydict(columns, arrow_schema)


@cache_per_application
def _ship_library_to_executors() -> None:
    """Ship the library source to the executors so it does not have to be installed there."""
    spark = SparkSession.active()
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # The package was submitted as an archive, which Spark already distributes.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    folder = application_folder(spark)
    name = f"{package_dir.name}-source.zip"
    folder.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.path(name))


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        midpoint = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, midpoint), max_bytes)
        yield from _split_batch(batch.slice(midpoint), max_bytes)
    elif batch.num_rows:
        yield batch


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its value offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into a binary array. Inverse of :func:`flatten_bytes`."""
    offset_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths of consecutive segments to start offsets, plus the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the words in order, with each word's text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).to_numpy()[non_empty],
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a slice of texts, as ``ids`` into a per-slice ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    docs: np.ndarray
    doc_count: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, doc_indices = split_words(texts)
        encoded = words.dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.int64)
        return cls(encoded.dictionary, ids, doc_indices, len(texts))

    def count(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the words in each document, optionally restricted to ``selection``."""
        return np.bincount(self.docs[selection], minlength=self.doc_count)

    def total(self, vocab_weights: np.ndarray | pa.Array) -> np.ndarray:
        """Sum word weights per document, given an integer weight for each vocabulary entry."""
        weights = np.asarray(vocab_weights)[self.ids]
        return np.bincount(self.docs, weights, self.doc_count).astype(np.int64)


def assign_dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Assign consecutive 0-based ids to distinct values, in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def first_occurrence_mask(ids: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each id from :func:`assign_dense_ids`."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0
