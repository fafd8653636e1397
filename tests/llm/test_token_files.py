"""Tests that compare token files with the result of encoding each document individually."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)
from ticklane.llm import queries
from ticklane.llm.encoding import Encoder
from ticklane.llm.token_files import TokenPart, read_manifest, read_tokens, write_tokens
from ticklane.settings import session_settings

EDGE_CASE_STRINGS = [
    *" \t\n\x0b\x1c\x85\xa0 \0Σİ́'",
    "it's",
    "'ll",
    "a1",
    "J̌",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_path(), by_words=True)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def read_stored_tokens(spark, path):
    rows = read_tokens(spark, str(path)).orderBy("start").collect()
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(encode, texts)
    )


def test_round_trip_with_multiple_memory_mapped_parts(spark, tmp_path, encoder, encode):
    rows = [
        (doc_id, generate_text(doc_id, 200_000 if doc_id == 3 else 20))
        for doc_id in range(-20, 20)
    ]
    path = tmp_path / "with space"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_tokens(documents(spark, rows[::-1]), str(path), encoder, end_id=1)
    expected = [(doc_id, [*encode(text), 1]) for doc_id, text in rows]
    assert read_stored_tokens(spark, path) == expected

    manifest = read_manifest(spark, str(path)).orderBy("name").collect()
    token_arrays = [
        np.memmap(path / "parts" / f"{entry.name}.tokens", "<u2", "r")
        for entry in manifest
    ]
    assert len(manifest) > 1 and np.concatenate(token_arrays).tolist() == [
        token for _, ids in expected for token in ids
    ]
    last_part = TokenPart.open(f"file:{path}", manifest[-1].name, 2)
    assert (last_part.doc_ids[-1], last_part[-1].tolist()) == expected[-1]


def test_handles_nulls_duplicates_and_conflicting_columns(
    spark, tmp_path, encoder, encode
):
    rows = [(None, "last"), (2, "twice"), (1, None), (2, "twice"), (3, "")]
    write_tokens(
        with_conflicting_columns(documents(spark, rows), "origin", "part"),
        str(tmp_path),
        encoder,
        end_id=1,
    )
    duplicate_row = (2, [*encode("twice"), 1])
    assert read_stored_tokens(spark, tmp_path) == [
        (1, [1]),
        duplicate_row,
        duplicate_row,
        (3, [1]),
        (None, [*encode("last"), 1]),
    ]


def test_splits_large_partition_into_multiple_parts(spark, tmp_path, encoder, encode):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_tokens(
            documents(spark, ["word" + " " * 9_000_000] * 3),
            str(tmp_path),
            encoder,
            end_id=1,
            part_tokens=2,
        )
    assert read_manifest(spark, str(tmp_path)).count() == 3
    assert read_stored_tokens(spark, tmp_path) == [
        (doc_id, [*encode("word"), 1]) for doc_id in range(3)
    ]


def test_supports_32_bit_ids_and_whitespace_preserving_tokenizer(spark, tmp_path):
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    text = "two  spaces\n"
    write_tokens(
        documents(spark, [text]), str(tmp_path), Encoder(tokenizer_file), end_id=70_000
    )
    assert read_stored_tokens(spark, tmp_path) == [
        (0, [*Tokenizer.from_file(tokenizer_file).encode(text).ids, 70_000])
    ]


def test_ignores_parts_missing_from_manifest(spark, tmp_path, encoder):
    write_tokens(documents(spark, [""]), str(tmp_path), encoder, end_id=1)
    Path(tmp_path, "parts", "000000-lost.tokens").write_bytes(
        b"left by a task that died"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, ["again"]), str(tmp_path), encoder, end_id=1)
    assert read_stored_tokens(spark, tmp_path) == [(0, [1])]


def test_handles_empty_input(spark, tmp_path, encoder):
    write_tokens(documents(spark, []), str(tmp_path), encoder, end_id=1)
    assert read_stored_tokens(spark, tmp_path) == []


def test_token_file_index_covers_all_documents(spark, tiny_dir, encode):
    expected, start = [], 0
    for row in (
        queries.read_corpus_table(spark, tiny_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ):
        ids = np.array([*encode(row.text), 1], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_rows(queries.token_file_index(spark, tiny_dir)) == sorted(
        expected, key=repr
    )
