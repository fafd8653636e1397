"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ticklane.llm.texts import Words, to_list_array, lengths_to_offsets

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": _TOKEN_IDS_TYPE})
_MAX_CACHE_BYTES = 64 << 20
_PAGE_BYTES = 1 << 20


class Encoder:
    """Encodes whole texts without adding special tokens, padding or truncating.

    ``by_words`` requires a tokenizer that discards whitespace and never uses context across it. It
    produces the same ids several times faster by encoding each distinct word once and caching the result.
    """

    def __init__(self, tokenizer_path: str, by_words: bool = False):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._by_words = by_words
        self._pages: list[pa.RecordBatch] = []
        self.highest_id = max(Tokenizer.from_str(self._definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        if not self._by_words:
            return pa.array(
                [self._encode_text(text) for text in texts.to_pylist()], _TOKEN_IDS_TYPE
            )
        words = Words.of(texts)
        ids_per_word = self._ids_of(words.vocabulary).take(words.codes)
        return to_list_array(
            ids_per_word.flatten(),
            lengths_to_offsets(ids_per_word.value_lengths().to_numpy())[words.offsets],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for distinct words, encoding only the cache misses."""
        cache = pa.Table.from_batches(self._pages, _WORD_CACHE_SCHEMA)
        word_indices = pc.index_in(cache["word"], value_set=words)
        cached_ids = cache["ids"].filter(word_indices.is_valid())
        positions = np.full(len(words), -1)
        positions[word_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        new_words = words.filter(positions < 0)
        positions[positions < 0] = len(cached_ids) + np.arange(len(new_words))
        new_ids = pa.array(self._encode_words(new_words), _TOKEN_IDS_TYPE)
        self._remember(pa.record_batch([new_words, new_ids], schema=_WORD_CACHE_SCHEMA))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(positions)

    def _remember(self, entries: pa.RecordBatch) -> None:
        """Cache words and their ids if they fit. The cache is paged to avoid copying all of it on each append."""
        if sum(page.nbytes for page in self._pages) + entries.nbytes > _MAX_CACHE_BYTES:
            return
        if self._pages and self._pages[-1].nbytes < _PAGE_BYTES:
            entries = pa.concat_batches([self._pages.pop(), entries])
        self._pages.append(entries)

    def _encode_words(self, words: pa.Array) -> list[list[int]]:
        """Call the normalizer, pre-tokenizer and model directly to avoid the overhead of a full encode per word."""
        tokenizer = self._tokenizer
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = tokenizer.model.tokenize
        may_contain_added_token = np.zeros(len(words), bool)
        for added_token in tokenizer.get_added_tokens_decoder().values():
            contains_token = pc.match_substring(words, added_token.content).to_numpy(
                zero_copy_only=False
            )
            may_contain_added_token |= contains_token | added_token.normalized

        def encode_plain(word: str) -> list[int]:
            return [
                token.id
                for piece, _ in pre_tokenize(normalize(word))
                for token in tokenize(piece)
            ]

        pairs = zip(
            words.to_numpy(zero_copy_only=False), may_contain_added_token.tolist()
        )
        return [
            self._encode_text(word) if needs_full_encode else encode_plain(word)
            for word, needs_full_encode in pairs
        ]
