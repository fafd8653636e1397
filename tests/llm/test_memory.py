"""Tests for Python worker memory usage during text processing. All words and obfuscations are synthetic."""

import itertools
import os
import string
import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from ticklane.llm import deobfuscation, texts
from ticklane.llm.encoding import Encoder

MODEL = deobfuscation.CharModel.from_counts(
    ["    i", "   id", "  idi", " idio", "idiot", "diot "], np.full(6, 100)
)
# An Arrow memory pool must outlive every array allocated from it.
TRACKED_MEMORY_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


def test_deobfuscation_memory_is_bounded_with_many_distinct_words():
    words = map("".join, itertools.permutations(string.ascii_lowercase, 9))
    plain_texts = [" ".join(itertools.islice(words, 200)) for _ in range(1_000)]
    obfuscated = pa.array([f"{text} 1d10t" for text in plain_texts])
    tracemalloc.start()
    try:
        restored = MODEL.restore(obfuscated)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert restored.to_pylist() == [f"{text} idiot" for text in plain_texts]
    assert peak_bytes < 25 * obfuscated.nbytes


def test_deobfuscating_blank_texts_returns_empty_strings():
    assert MODEL.restore(pa.array(["", " \n"])).to_pylist() == ["", ""]


def test_unused_memory_is_released_after_each_batch(monkeypatch):
    pools = {name: Mock() for name in ("default_memory_pool", "system_memory_pool")}
    for name, pool in pools.items():
        monkeypatch.setattr(pa, name, pool)
    assert [chunk.to_pylist() for chunk in texts.chunks(pa.array(["ab", "cd"]), 2)] == [
        ["ab"],
        ["cd"],
    ]
    assert [pool.return_value.release_unused.call_count for pool in pools.values()] == [
        1,
        1,
    ]


def test_encoding_new_word_does_not_copy_word_cache():
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Encoder(tokenizer_path, by_words=True)
    words = map("".join, itertools.permutations(string.ascii_lowercase))
    warmup_texts = [" ".join(itertools.islice(words, 10_000)) for _ in range(8)]
    for text in warmup_texts:
        encoder.encode(pa.array([text]))
    batch = pa.array([f"{text[:26]} unseen" for text in warmup_texts])
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(TRACKED_MEMORY_POOL)
    try:
        token_ids = encoder.encode(batch).to_pylist()
    finally:
        pa.set_memory_pool(original_pool)
    assert token_ids == Encoder(tokenizer_path).encode(batch).to_pylist()
    assert TRACKED_MEMORY_POOL.max_memory() < 2 << 20
