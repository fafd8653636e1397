"""Restore obfuscated words, such as ``1d10t``, ``i d i o t`` or ``idiooot``, with a noisy-channel model.

Each text segment is modeled as a lattice in which a character can be kept, replaced by a similar
letter, or deleted. Viterbi decoding weighs the cost of these edits against a character n-gram
model trained on the unobfuscated words in the corpus.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane.llm.texts import (
    Words,
    chunks,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    make_text_udf,
)

# Candidate replacement letters for each character: leetspeak first, then Cyrillic homoglyphs.
CHAR_SUBSTITUTIONS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "tl",
        "8": "b",
        "9": "g",
    },
    **{
        "@": "a",
        "$": "s",
        "!": "il",
        "|": "il",
        "+": "t",
        "(": "c",
        "<": "c",
        "#": "h",
        "€": "e",
        "£": "l",
    },
    **{
        "а": "a",
        "е": "e",
        "і": "i",
        "о": "o",
        "р": "p",
        "с": "c",
        "ѕ": "s",
        "у": "y",
        "х": "x",
    },
}

# Channel model costs, as negative log probabilities.
_SUBSTITUTION_COST = 2.5
_SEPARATOR_INSERTION_COST = 3.0
_SEPARATOR_CONTINUATION_COST = 0.2
_SYMBOL_IN_WORD_COST = 2.5
_DOUBLED_CHAR_COST = 8.0
_ELONGATION_COST = 1.5

_NGRAM_ORDER = 5
_SYMBOL_BITS = 12
_SMOOTHING = 4.0
_WORD_EDGE, _NOTHING = 0, -1
_MIN_SPACED_LETTERS = 3
_MAX_LATTICE_CHARS = 256
# A lattice needs over 100 bytes per character, so decode in chunks to limit memory use.
_DECODE_CHUNK_BYTES = 256 << 10
_PLAIN_WORD_PATTERN = r"""^["(]?([\p{L}\p{M}]{1,64})[.,;:!?")]*$"""


@dataclass(frozen=True)
class CharModel:
    """Within-word character n-gram counts; ``grams[k]`` holds the sorted keys of length ``k + 1``."""

    grams: tuple[np.ndarray, ...]
    running_counts: tuple[np.ndarray, ...]

    @classmethod
    def from_counts(cls, ngrams: list[str], counts: np.ndarray) -> "CharModel":
        """Build a model from highest-order n-gram counts. A space in an n-gram marks a word boundary."""
        keys = _pack_ngrams(ngrams)
        tables = [
            np.unique(_key_suffix(keys, length), return_inverse=True)
            for length in range(1, _NGRAM_ORDER + 1)
        ]
        cumulative_counts = [
            lengths_to_offsets(np.bincount(inverse, counts).astype(np.int64))
            for _, inverse in tables
        ]
        return cls(tuple(keys for keys, _ in tables), tuple(cumulative_counts))

    def costs(self, keys: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each n-gram's last symbol, interpolated with lower orders."""
        keys, inverse = np.unique(keys, return_inverse=True)
        probability = np.full(len(keys), 1 / (len(self.grams[0]) + 32))
        for length, (known_keys, cumulative_counts) in enumerate(
            zip(self.grams, self.running_counts), 1
        ):
            ngram = _key_suffix(keys, length)
            context = ngram - _key_suffix(ngram, 1)
            bounds = cumulative_counts[
                np.searchsorted(
                    known_keys,
                    [ngram, ngram + 1, context, context + (1 << _SYMBOL_BITS)],
                )
            ]
            probability = (bounds[1] - bounds[0] + _SMOOTHING * probability) / (
                bounds[3] - bounds[2] + _SMOOTHING
            )
        return -np.log(probability)[inverse]

    def word_cost(self, word: str) -> float:
        """Return the negative log probability of a whole word."""
        padded = f"{' ' * (_NGRAM_ORDER - 1)}{word} "
        return float(
            self.costs(
                _pack_ngrams(
                    [padded[i : i + _NGRAM_ORDER] for i in range(len(word) + 1)]
                )
            ).sum()
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each text, lowercased and with whitespace collapsed."""
        segments = _split_segments(pc.utf8_lower(texts))
        vocab_chunks = chunks(
            pc.utf8_normalize(segments.vocabulary, "NFKC"), _DECODE_CHUNK_BYTES
        )
        decoded = pa.chunked_array(
            [_decode(chunk, self) for chunk in vocab_chunks], pa.string()
        ).combine_chunks()
        return pc.binary_join(
            to_list_array(decoded.take(segments.codes), segments.offsets), " "
        )


def fit_char_model(docs: DataFrame, max_ngrams: int = 500_000) -> CharModel:
    """Fit a model on the unobfuscated words of all documents, keeping the ``max_ngrams`` most frequent n-grams."""

    def count_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(0)):
                segments = _split_segments(pc.utf8_lower(texts))
                counts = np.bincount(segments.codes, minlength=len(segments.vocabulary))
                yield pa.record_batch({"stretch": segments.vocabulary, "uses": counts})

    segment_counts = docs.select(F.make_valid_utf8("text")).mapInArrow(
        count_segments, "stretch string, uses long"
    )
    total_count = F.sum("uses").alias("uses")
    words = segment_counts.groupBy(
        F.regexp_extract("stretch", _PLAIN_WORD_PATTERN, 1).alias("word")
    ).agg(total_count)
    plain_words = words.filter((F.col("word") != "") & ~F.col("word").rlike(r"(.)\1\1"))
    padded = F.concat(F.lit(" " * (_NGRAM_ORDER - 1)), "word", F.lit(" "))
    exploded = plain_words.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length("word") + 1))
    )
    ngram_counts = exploded.groupBy(
        F.substr(padded, "at", F.lit(_NGRAM_ORDER)).alias("gram")
    ).agg(total_count)
    top_ngrams = (
        ngram_counts.orderBy(F.desc("uses"), "gram").limit(max_ngrams).toArrow()
    )
    return CharModel.from_counts(
        top_ngrams["gram"].to_pylist(), top_ngrams["uses"].to_numpy()
    )


def deobfuscate_text(text: Column | str, model: CharModel) -> Column:
    """Return the deobfuscated text, or an empty string for null input."""
    return make_text_udf(model.restore, "string")(text)


def _split_segments(texts: pa.Array) -> Words:
    """Split on whitespace, except within a run of single characters, which may be one spaced-out word."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    is_single_char = pc.utf8_length(pc.utf8_rtrim(words, ".,;:?!")).to_numpy() <= 1
    is_single_char &= pc.binary_length(words).to_numpy() > 0
    starts_run = ~is_single_char | run_start_mask(
        is_single_char, pc.list_parent_indices(word_lists).to_numpy()
    )
    run_ids = np.cumsum(starts_run)
    starts_segment = starts_run | (np.bincount(run_ids)[run_ids] < _MIN_SPACED_LETTERS)
    segments = pc.binary_join(
        to_list_array(words, np.append(np.flatnonzero(starts_segment), len(words))), " "
    )
    return Words.from_lists(
        to_list_array(segments, lengths_to_offsets(starts_segment)[offsets])
    )


def _decode(segments: pa.Array, model: CharModel) -> pa.Array:
    """Decode each segment along its lowest-cost lattice path. Long segments are decoded in chunks."""
    chars = _code_points(
        "".join(segment + "\n" for segment in segments.to_numpy(zero_copy_only=False))
    )
    lengths = pc.utf8_length(segments).to_numpy() + 1
    outputs, costs = _build_lattice(chars, lengths)
    starts = np.flatnonzero(
        concat_ranges(np.zeros(len(lengths), np.int64), lengths) % _MAX_LATTICE_CHARS
        == 0
    )
    ends = np.append(starts, len(chars))[1:]
    ambiguous_cumsum = lengths_to_offsets(np.isfinite(costs[:, 1:]).any(axis=1))
    is_ambiguous = ambiguous_cumsum[ends] > ambiguous_cumsum[starts]
    path = _viterbi(outputs, costs, starts[is_ambiguous], ends[is_ambiguous], model)
    restored = outputs[np.arange(len(chars)), path]
    return pa.array(
        restored[restored != _NOTHING].tobytes().decode("utf-32-le").split("\n")[:-1],
        pa.string(),
    )


def _build_lattice(
    chars: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the outputs and costs of four arcs per character: keep, two substitutions, and delete."""
    is_letter = _is_letter(chars)
    is_digit = (chars >= ord("0")) & (chars <= ord("9"))
    letter_cumsum = lengths_to_offsets(is_letter)
    offsets = lengths_to_offsets(lengths)
    letter_before = letter_cumsum[:-1] > np.repeat(letter_cumsum[offsets[:-1]], lengths)
    letter_after = letter_cumsum[1:] < np.repeat(letter_cumsum[offsets[1:]], lengths)
    in_word = letter_before | letter_after

    outputs = np.full((len(chars), 4), _NOTHING, "<i4")
    costs = np.full((len(chars), 4), np.inf, np.float32)
    outputs[:, 0] = chars
    costs[:, 0] = _SYMBOL_IN_WORD_COST * (
        ~is_letter & (letter_after | is_digit & letter_before)
    )
    substitutable = np.flatnonzero(
        np.isin(chars, _code_points("".join(CHAR_SUBSTITUTIONS))) & in_word
    )
    for char, replacements in CHAR_SUBSTITUTIONS.items():
        positions = substitutable[chars[substitutable] == ord(char)]
        outputs[positions, 1 : 1 + len(replacements)] = _code_points(replacements)
        costs[positions, 1 : 1 + len(replacements)] = _SUBSTITUTION_COST

    letterlike_cumsum = lengths_to_offsets(is_letter | np.isfinite(costs[:, 1]))
    word_continues = letterlike_cumsum[1:] < np.repeat(
        letterlike_cumsum[offsets[1:]], lengths
    )
    separators = np.flatnonzero(~is_letter & ~is_digit & in_word & word_continues)
    is_continuation = letter_before[separators] & (
        chars[separators] == chars[separators - 2]
    )
    costs[separators, 3] = np.where(
        is_continuation, _SEPARATOR_CONTINUATION_COST, _SEPARATOR_INSERTION_COST
    )
    starts_run = run_start_mask(chars)
    run_ids = np.cumsum(starts_run)
    is_repeat = ~starts_run & in_word
    costs[is_repeat, 3] = np.where(
        np.bincount(run_ids)[run_ids[is_repeat]] > 2,
        _ELONGATION_COST,
        _DOUBLED_CHAR_COST,
    )
    return outputs, costs


def _viterbi(
    outputs: np.ndarray,
    costs: np.ndarray,
    pos: np.ndarray,
    ends: np.ndarray,
    model: CharModel,
) -> np.ndarray:
    """Return each character's arc on the lowest-cost path, vectorized across lattices.

    A hypothesis consists of a position, a context (the last emitted symbols) and a cost. Only the
    lowest-cost hypothesis per position and context is kept, and just one remains at the end of a lattice.
    """
    is_last = np.zeros(len(outputs), bool)
    is_last[ends - 1] = True
    context = np.zeros(len(pos), np.int64)
    cost = np.zeros(len(pos))
    backpointer = np.arange(len(pos))
    steps = []
    while len(pos):
        parent, arc = np.nonzero(np.isfinite(costs[pos]))
        pos, context = pos[parent], context[parent]
        is_deleted = outputs[pos, arc] == _NOTHING
        symbol = _encode_symbols(np.maximum(outputs[pos, arc], 0))
        ngram = (context << _SYMBOL_BITS) + symbol
        cost = (
            cost[parent]
            + costs[pos, arc]
            + np.where(is_deleted | (ngram == _WORD_EDGE), 0, model.costs(ngram))
        )
        context = np.where(
            is_deleted,
            context,
            np.where(
                symbol == _WORD_EDGE, _WORD_EDGE, _key_suffix(ngram, _NGRAM_ORDER - 1)
            ),
        )
        context[is_last[pos]] = _WORD_EDGE
        order = np.lexsort((cost, context, pos))
        best = order[run_start_mask(pos[order], context[order])]
        steps.append((pos[best], arc[best], backpointer[parent[best]]))
        backpointer = np.flatnonzero(~is_last[pos[best]])
        pos = pos[best[backpointer]] + 1
        context = context[best[backpointer]]
        cost = cost[best[backpointer]]

    path = np.zeros(len(outputs), np.int64)
    best_hypotheses = np.zeros(0, np.int64)
    for pos, arc, backpointer in reversed(steps):
        best_hypotheses = np.concatenate(
            [best_hypotheses, np.flatnonzero(is_last[pos])]
        )
        path[pos[best_hypotheses]] = arc[best_hypotheses]
        best_hypotheses = backpointer[best_hypotheses]
    return path


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _is_letter(chars: np.ndarray) -> np.ndarray:
    lookup = np.bincount(chars) > 0
    unique_chars = np.flatnonzero(lookup)
    lookup[unique_chars] = [
        unicodedata.category(chr(char))[0] in "LM" for char in unique_chars
    ]
    return lookup[chars]


def _encode_symbols(chars: np.ndarray) -> np.ndarray:
    """Map code points to model symbols: letters are hashed to 12 bits, and anything else is a word boundary."""
    return np.where(
        _is_letter(chars),
        chars.astype(np.int64) % (2**_SYMBOL_BITS - 1) + 1,
        _WORD_EDGE,
    )


def _pack_ngrams(ngrams: list[str]) -> np.ndarray:
    """Pack each n-gram into one integer, with the last symbol in the least significant bits."""
    return _encode_symbols(_code_points("".join(ngrams))).reshape(-1, _NGRAM_ORDER) @ (
        1 << _SYMBOL_BITS * np.arange(_NGRAM_ORDER)[::-1]
    )


def _key_suffix(keys: np.ndarray, num_symbols: int) -> np.ndarray:
    return keys & ((1 << _SYMBOL_BITS * num_symbols) - 1)
