"""Utilities for applying vectorized functions to a text column in size-bounded chunks."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ticklane.settings import session_settings

CHUNK_BYTES = 4 << 20

# Spark's default buffers are sized for short rows. With whole documents, each uses tens of megabytes per task.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Each vectored read thread retains an off-heap buffer as large as a column chunk.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap a function that returns one value per text as an Arrow UDF. Nulls are passed to it as empty strings."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(batch_fn, chunks(texts, chunk_bytes))

    text_udf = F.arrow_udf(process_batches, return_type)
    return lambda text: text_udf(F.make_valid_utf8(text))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` without splitting a text, then release unused memory."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(run_start_mask(byte_offsets // chunk_bytes))
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(texts)]):
        yield texts[start:end]
    release_memory()


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce Parquet and Arrow batch sizes so that a task does not load its whole input at once."""
    return session_settings(spark, SMALL_BATCH_CONF)


def release_memory() -> None:
    """Release unused memory to the operating system.

    The Arrow and NumPy allocators retain freed memory, and Spark keeps idle Python workers alive,
    so one stage's peak allocation would otherwise stay resident on the executor in all later stages.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. Text ``i`` has ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split each text on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Build from one list of strings per text, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, codes[is_word], offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across machines."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each span's start offset, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package. Each Python worker receives it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


@dataclass(frozen=True)
class _PickleByValue:
    """A wrapper that unpickles as ``value``, even where the value's class cannot be imported."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
