"""Column functions that compute sets of hashed word n-grams (shingles).

Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``n`` words
produces a single shingle of all its words, and a null or blank text produces none.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from ticklane.llm.texts import (
    Words,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    make_text_udf,
)

# Use small chunks: hashing holds several 64-bit values per word in memory, and larger chunks are no faster.
_SHINGLE_CHUNK_BYTES = 512 << 10


def shingle_set(text: Column | str, n: int, sample_fraction: float = 1.0) -> Column:
    """Return the distinct 64-bit shingle hashes that fall in the lowest ``sample_fraction`` of the hash space."""
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1)

    def sample_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = _compute_shingle_sets(texts, n)
        is_sampled = hashes <= max_hash
        return to_list_array(
            hashes[is_sampled].view(np.int64), lengths_to_offsets(is_sampled)[offsets]
        )

    return make_text_udf(sample_shingles, "array<long>", _SHINGLE_CHUNK_BYTES)(text)


def shingle_summary(text: Column | str, n: int) -> Column:
    """Return a struct with the shingle set's 64-bit digest (``set_id``) and its ``size``."""

    def summarize_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = _compute_shingle_sets(texts, n)
        digests = np.diff(
            lengths_to_offsets(_splitmix64(hashes).view(np.int64))[offsets]
        )
        return pa.StructArray.from_arrays(
            [pa.array(digests), pa.array(np.diff(offsets))], ["set_id", "size"]
        )

    return make_text_udf(
        summarize_shingles, "struct<set_id: long, size: long>", _SHINGLE_CHUNK_BYTES
    )(text)


def _compute_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than n words still forms a full shingle.
    text_starts = words.offsets[:-1] + n * np.arange(len(texts))
    padded_hashes = np.zeros(len(words.codes) + n * len(texts), np.uint64)
    padded_hashes[concat_ranges(text_starts, words.counts)] = words.hashes()
    shingle_counts = np.maximum(words.counts - n + 1, words.counts > 0)
    shingle_starts = concat_ranges(text_starts, shingle_counts)
    hashes = padded_hashes[shingle_starts]
    for i in range(1, n):
        hashes = _splitmix64(hashes) + padded_hashes[shingle_starts + i]
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    is_first_occurrence = run_start_mask(
        hashes, np.repeat(np.arange(len(texts)), shingle_counts)
    )
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer (Steele, Lea and Flood, 2014)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
