"""Store a tokenized corpus as flat binary files that a training data loader can memory-map.

For each part, the output directory contains three headerless little-endian arrays:

- ``<name>.ids``: the documents' token ids, as 16-bit unsigned integers, or 32-bit if the ids require it;
- ``<name>.offsets``: 64-bit unsigned offsets into those ids, one per document plus a final end offset;
- ``<name>.docs``: the 64-bit document ids. Documents with a null id come last and are omitted from this file.

The Parquet table ``manifest`` lists the parts in order, each with its ``base``: the total token count of the
preceding parts. Each task attempt writes under a unique name, and only attempts that Spark commits are recorded
in the manifest, so a lost executor can leave orphaned files but never a corrupt corpus.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapcube.llm.batches import cache_per_worker, split_batches_by_bytes
from gapcube.llm.columns import sanitize_text
from gapcube.llm.token_ids import Encoder
from gapcube.scratch import hadoop_path, write_table

SUFFIXES = ("ids", "offsets", "docs")
TOKENS_PER_READ = 2 << 20

_MANIFEST_SCHEMA = "part int, name string, id_bytes int, n_docs long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    parts: int | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and write the documents in ascending ``doc_id`` order.

    Returns the manifest. ``output_dir`` must not exist, and must be on a file system that both Spark and PyArrow
    can access from every executor. By default Spark chooses the number of parts, as for any shuffle.

    A null or empty text yields only the EOS id. Duplicate rows are preserved, ties on ``doc_id`` are broken by a
    hash of the text, and null ids sort last. Empty input gives an empty manifest. Long texts are not truncated
    and need about 12 times their size in memory.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    id_bytes = 2 if max(Encoder(tokenizer_json).largest_id(), eos_id) < 2**16 else 4
    fs, path = hadoop_path(spark, output_dir)
    if fs.exists(path):
        raise FileExistsError(output_dir)
    fs.mkdirs(path)
    uri = _qualify_uri(spark, output_dir)
    get_encoder = cache_per_worker(spark, lambda: Encoder(tokenizer_json))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounded_batches = split_batches_by_bytes(batches)
        if (first_batch := next(bounded_batches, None)) is not None:
            partition_id = TaskContext.get().partitionId()
            name = f"part-{partition_id:06d}-{uuid.uuid4().hex[:12]}"
            n_docs, n_tokens = _write_part(
                chain([first_batch], bounded_batches),
                uri,
                name,
                get_encoder(),
                eos_id,
                id_bytes,
            )
            columns = [
                pa.array([partition_id], pa.int32()),
                [name],
                pa.array([id_bytes], pa.int32()),
                [n_docs],
                [n_tokens],
            ]
            yield pa.record_batch(
                columns, ["part", "name", "id_bytes", "n_docs", "n_tokens"]
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    # The input partition id acts as a salt, so range partitioning can split even a large group of identical rows.
    texts_df = texts_df.withColumns(
        {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.asc("digest"), F.asc("origin")]
    partitioned_df = (
        texts_df.repartitionByRange(parts, *sort_keys)
        if parts
        else texts_df.repartitionByRange(*sort_keys)
    )
    manifest_df = (
        partitioned_df.sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    base_offset = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    return write_table(
        manifest_df.withColumn("base", base_offset), f"{output_dir}/manifest"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per stored document: ``doc_id``, ``start`` (its corpus-wide offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, regardless of the width on disk.
    """
    uri = _qualify_uri(spark, input_dir)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenPart(uri, row["name"], row["id_bytes"]) as part:
                yield from part.batches(row["base"])

    manifest_df = spark.read.schema(f"{_MANIFEST_SCHEMA}, base long").parquet(
        f"{input_dir}/manifest"
    )
    partitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return partitioned_df.mapInArrow(
        read_parts, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenPart(ExitStack):
    """Random-access reader for one part's documents. Local files are memory-mapped; others use range reads."""

    def __init__(self, dir_uri: str, name: str, id_bytes: int):
        super().__init__()
        fs, dir_path = _resolve_file_system(dir_uri)
        self._ids, offsets_file, docs_file = (
            self.enter_context(fs.open_input_file(f"{dir_path}/{name}.{s}"))
            for s in SUFFIXES
        )
        self._id_bytes = id_bytes
        self.offsets = np.frombuffer(offsets_file.read_buffer(), "<i8")
        self.doc_ids = np.frombuffer(docs_file.read_buffer(), "<i8")

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in this part."""
        return self.tokens(int(self.offsets[index]), int(self.offsets[index + 1]))

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return a contiguous range of this part's token ids, such as one training sequence."""
        self._ids.seek(start * self._id_bytes)
        return np.frombuffer(
            self._ids.read_buffer((stop - start) * self._id_bytes),
            f"<u{self._id_bytes}",
        )

    def batches(self, base_offset: int) -> Iterator[pa.RecordBatch]:
        """Yield the rows of :func:`read_token_files` in batches with a bounded number of tokens."""
        doc_ids = pa.concat_arrays(
            [
                pa.array(self.doc_ids),
                pa.nulls(len(self) - len(self.doc_ids), pa.int64()),
            ]
        )
        batch_starts = np.flatnonzero(
            np.diff(self.offsets[:-1] // TOKENS_PER_READ, prepend=-1)
        ).tolist()
        for start, stop in pairwise([*batch_starts, len(self)]):
            offsets = self.offsets[start : stop + 1]
            ids = self.tokens(int(offsets[0]), int(offsets[-1])).astype("<u4")
            if len(ids) != offsets[-1] - offsets[0]:
                raise EOFError("a token file is shorter than its offsets say")
            buffers = [
                None,
                pa.py_buffer((4 * (offsets - offsets[0])).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": base_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(pa.binary(), stop - start, buffers),
                }
            )


def _write_part(
    batches: Iterator[pa.RecordBatch],
    dir_uri: str,
    name: str,
    encoder: Encoder,
    eos_id: int,
    id_bytes: int,
) -> tuple[int, int]:
    """Stream one part to its three files, and return its document and token counts."""
    fs, dir_path = _resolve_file_system(dir_uri)
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        ids_file, offsets_file, docs_file = (
            stack.enter_context(fs.open_output_stream(f"{dir_path}/{name}.{s}"))
            for s in SUFFIXES
        )
        offsets_file.write(np.zeros(1, "<u8").tobytes())
        for batch in batches:
            token_ids, offsets = encoder.encode(batch["text"])
            ids_file.write(
                np.insert(
                    token_ids.astype(f"<u{id_bytes}"), offsets[1:], eos_id
                ).tobytes()
            )
            end_offsets = n_tokens + offsets[1:] + np.arange(1, len(offsets))
            offsets_file.write(end_offsets.astype("<u8").tobytes())
            docs_file.write(
                batch["doc_id"].drop_null().to_numpy().astype("<i8").tobytes()
            )
            n_docs, n_tokens = n_docs + len(batch), int(end_offsets[-1])
    return n_docs, n_tokens


def _qualify_uri(spark: SparkSession, dir_path: str) -> str:
    """Return the fully qualified URI, so that PyArrow resolves a bare path to the same file system as Spark."""
    fs, path = hadoop_path(spark, dir_path)
    return fs.makeQualified(path).toUri().toASCIIString()


def _resolve_file_system(dir_uri: str) -> tuple[FileSystem, str]:
    fs, dir_path = FileSystem.from_uri(dir_uri.replace("s3a://", "s3://", 1))
    return (
        LocalFileSystem(use_mmap=True) if isinstance(fs, LocalFileSystem) else fs
    ), dir_path
