"""Utilities for processing Arrow batches of text inside a task with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BLOCK_BYTES = 2 << 20


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused and would otherwise retain every operator's peak allocation."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizers use the system allocator.
    pa.system_memory_pool().release_unused()


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily calls ``factory`` once per Python worker.

    The result is cached in the worker's copy of a broadcast variable, which Spark evicts at the first task that does
    not use it.
    """
    broadcast_cache = spark.sparkContext.broadcast([])

    def get_or_create():
        if not broadcast_cache.value:
            broadcast_cache.value.append(factory())
        return broadcast_cache.value[0]

    return get_or_create


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, each exceeding ``block_bytes`` by at most one text.

    Unused memory is released before the first slice and after the last.
    """
    byte_lengths = pc.binary_length(texts).to_numpy()
    block_ids = (np.cumsum(byte_lengths, dtype=np.int64) - byte_lengths) // block_bytes
    block_starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    release_memory()
    yield from (
        slice(start, stop) for start, stop in pairwise([*block_starts, len(texts)])
    )
    release_memory()


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their text column, since Spark sizes them mainly by row count."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_block_slices(batch[column], block_bytes)
    )


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges_to_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand ranges, given as starts and lengths, into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of all batches as tuples, converting one batch at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Group row tuples into record batches. Inverse of :func:`batches_to_rows`."""
    return (
        pa.record_batch(list(map(list, zip(*batch_rows))), schema)
        for batch_rows in batched(rows, batch_size)
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of all texts, and each text's offset into it."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of :func:`to_utf8_buffers`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


class ChunkCache:
    """Encodes texts as lists of numbers chunk by chunk, memoizing the result for each distinct chunk.

    ``boundary_fn`` flags the bytes before which a text can be split without changing its encoding, and ``encode_fn``
    encodes an array of chunks. Words repeat so often that this saves most of a tokenizer's work. Above ``max_bytes``
    the cache evicts the most recently added chunks, which are the rarest. Eviction does not affect results.
    """

    def __init__(
        self,
        boundary_fn: Callable[[np.ndarray], np.ndarray],
        encode_fn: Callable[[pa.Array], pa.LargeListArray],
        max_bytes: int,
    ):
        self._cuts = boundary_fn
        self._compute = encode_fn
        self._max_bytes = max_bytes
        self._chunks = pa.array([], pa.large_string())
        self._lists = self._compute(self._chunks)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the encodings of all texts as one flat array, and each text's offset into it."""
        if (cache_bytes := self._chunks.nbytes + self._lists.nbytes) > self._max_bytes:
            num_retained = len(self._chunks) * self._max_bytes // cache_bytes
            self._chunks, self._lists = (
                self._chunks[:num_retained],
                self._lists[:num_retained],
            )
        data, offsets = to_utf8_buffers(texts)
        is_boundary = np.append(self._cuts(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        num_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays(
            [self._chunks, from_utf8_buffers(data, boundaries)]
        ).dictionary_encode()
        self._chunks = dict_encoded.dictionary
        self._lists = pa.concat_arrays(
            [self._lists, self._compute(self._chunks[num_cached:])]
        )
        encodings = self._lists.take(dict_encoded.indices[num_cached:])
        return (
            encodings.values.to_numpy(),
            encodings.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )
