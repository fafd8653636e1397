"""Read and write token ids as flat binary files that a trainer can memory-map.

Each partition writes parts of bounded size, each as three arrays of little-endian integers::

    <path>/parts/<name>.tokens    concatenated token ids of its documents; uint16 if they fit, else uint32
    <path>/parts/<name>.offsets   start offset of each document, plus the final end offset; uint64
    <path>/parts/<name>.docs      non-null doc_ids, which sort first; int64
    <path>/manifest               Parquet, one row per part

A part's ``base`` in the manifest is the prefix sum of the preceding parts' token counts, so tasks
write independently. Every task attempt uses a unique name, and parts are committed only by the
manifest, which is written last. A lost executor therefore causes a retry and at worst leaves orphan files.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklane.llm.binary_files import open_input, open_output, qualify_path
from ticklane.llm.encoding import Encoder
from ticklane.llm.texts import (
    broadcast,
    chunks,
    lengths_to_offsets,
    run_start_mask,
    use_small_batches,
)

_PART_SCHEMA = "name string, id_bytes long, n_docs long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_ENCODE_CHUNK_BYTES = 2 << 20
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenPart:
    """The arrays of a single part. ``part[i]`` is a view of the token ids of its ``i``-th document."""

    tokens: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def open(cls, path: str, name: str, id_bytes: int) -> "TokenPart":
        """Memory-map the files of a manifest row. Does not require a Spark session."""

        def mmap_array(suffix: str, dtype: str) -> np.ndarray:
            with open_input(f"{path}/parts/{name}.{suffix}") as file:
                return np.frombuffer(file.read_buffer(), dtype)

        return cls(
            mmap_array("tokens", f"<u{id_bytes}"),
            mmap_array("offsets", "<u8"),
            mmap_array("docs", "<i8"),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens[self.offsets[:-1][index] : self.offsets[1:][index]]


class _EncodedBatch(NamedTuple):
    """A batch of consecutive documents: their non-null doc ids, token counts and concatenated tokens."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    part_tokens: int = 1 << 26,
) -> None:
    """Encode every text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Texts are never truncated, and a null or empty text encodes to just ``end_id``. Duplicate rows are
    kept. Rows with the same ``doc_id`` are ordered by a hash of the text, and null ids sort last.
    Other columns are ignored, and empty input produces an empty manifest. The write fails if ``path``
    already contains a manifest. A part is closed after the batch in which it reaches ``part_tokens``.
    """
    spark = docs.sparkSession
    output_dir = qualify_path(spark, path)
    broadcast_encoder = broadcast(spark, encoder)
    id_bytes = 2 if max(encoder.highest_id, end_id) < 2**16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = _encode_batches(batches, broadcast_encoder.value, end_id)
        for part_index, first_batch in enumerate(encoded_batches):
            name = f"{TaskContext.get().partitionId():08d}-{part_index:05d}-{uuid.uuid4().hex}"
            counts = _write_part(
                chain([first_batch], encoded_batches),
                f"{output_dir}/parts/{name}",
                id_bytes,
                part_tokens,
            )
            yield pa.RecordBatch.from_pylist(
                [{"name": name, "id_bytes": id_bytes, **counts}]
            )

    # Salt with the source partition id so that heavily duplicated rows can still spread across several parts.
    salted_df = docs.select(
        F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("origin")
    )
    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin")
    sorted_df = salted_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    parts_df = sorted_df.select(
        "doc_id", F.make_valid_utf8("text").alias("text")
    ).mapInArrow(write_partition, _PART_SCHEMA)
    base_offset = F.sum("n_tokens").over(Window.orderBy("name")) - F.col("n_tokens")
    with use_small_batches(spark):
        parts_df.withColumn("base", base_offset).write.parquet(f"{output_dir}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per part: ``name`` (the sort key), ``id_bytes``, ``n_docs``, ``n_tokens`` and ``base``."""
    return spark.read.schema(f"{_PART_SCHEMA}, base long").parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    Token ids are packed as little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    input_dir = qualify_path(spark, path)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _iter_document_batches(
                TokenPart.open(input_dir, entry["name"], entry["id_bytes"]),
                entry["base"],
            )

    manifest = read_manifest(spark, path)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_parts, _DOCUMENT_SCHEMA
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[_EncodedBatch]:
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in chunks(batch["text"], _ENCODE_CHUNK_BYTES):
            chunk_doc_ids = doc_ids[: len(texts)]
            doc_ids = doc_ids[len(texts) :]
            encoded = encoder.encode(texts)
            lengths = encoded.value_lengths().to_numpy()
            tokens = np.insert(
                encoded.flatten().to_numpy(), lengths_to_offsets(lengths)[1:], end_id
            )
            yield _EncodedBatch(
                chunk_doc_ids.drop_null().to_numpy(), lengths + 1, tokens
            )


def _write_part(
    batches: Iterator[_EncodedBatch], path_prefix: str, id_bytes: int, part_tokens: int
) -> dict[str, int]:
    n_docs = n_tokens = 0
    with (
        open_output(f"{path_prefix}.tokens") as tokens_file,
        open_output(f"{path_prefix}.offsets") as offsets_file,
        open_output(f"{path_prefix}.docs") as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            doc_ids_file.write(batch.doc_ids.astype("<i8"))
            tokens_file.write(batch.tokens.astype(f"<u{id_bytes}"))
            offsets_file.write(
                (n_tokens + lengths_to_offsets(batch.lengths)[1:]).astype("<u8")
            )
            n_docs, n_tokens = n_docs + len(batch.lengths), n_tokens + len(batch.tokens)
            if n_tokens >= part_tokens:
                break
    return {"n_docs": n_docs, "n_tokens": n_tokens}


def _iter_document_batches(
    part: TokenPart, base_offset: int
) -> Iterator[pa.RecordBatch]:
    batch_starts = np.flatnonzero(
        run_start_mask(part.offsets[:-1] // _TOKENS_PER_BATCH)
    )
    for start, end in zip(batch_starts, [*batch_starts[1:], len(part)]):
        offsets = part.offsets[start : end + 1].astype(np.int64)
        non_null_doc_ids = pa.array(part.doc_ids[start:end])
        buffers = (4 * (offsets - offsets[0])).astype(np.int32), part.tokens[
            offsets[0] : offsets[-1]
        ].astype("<u4")
        columns = {
            "doc_id": pa.concat_arrays(
                [
                    non_null_doc_ids,
                    pa.nulls(end - start - len(non_null_doc_ids), pa.int64()),
                ]
            ),
            "start": base_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pa.Array.from_buffers(
                pa.binary(), end - start, [None, *map(pa.py_buffer, buffers)]
            ),
        }
        yield pa.record_batch(columns)
