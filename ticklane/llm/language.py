"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's sample text, which a
suffix automaton finds in one step per byte. The language that needs the fewest phrases, adjusted
for sample length, is the one under which the text has the lowest cross-entropy.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklane.llm.frames import join_lookup, with_struct_fields
from ticklane.llm.texts import (
    broadcast,
    lengths_to_offsets,
    concat_ranges,
    make_text_udf,
    utf8_bytes,
)

UNDETERMINED = "und"

_CHUNK_CHARS = 512
_BLOCK_BYTES = 256
_SPACE, _PADDING = ord(" "), 0
# Normalises automaton input: ASCII digits, punctuation and control characters all map to a space.
_BYTE_NORMALISATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class SuffixAutomaton:
    """Suffix automaton for one language's sample. ``edges`` has one (source, byte, target) row per edge."""

    lang: str
    sample_bytes: int
    edges: np.ndarray

    @property
    def phrase_bits(self) -> float:
        """Bits needed to encode a phrase: its offset in the sample plus one byte for its length."""
        return math.log2(self.sample_bytes) + 8

    def count_phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of bytes. A byte missing from the sample counts as one phrase."""
        table, byte_to_column = self._table()
        states = np.zeros(blocks.shape[1], np.int32)
        counts = np.zeros(blocks.shape[1], np.int32)
        for row in blocks:
            transitions = table.take(states + byte_to_column.take(row))
            counts += transitions & 1
            states = transitions >> 1
        return counts

    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the transition table. Each entry is twice the target's row offset, plus 1 if it starts a phrase."""
        sources, labels, targets = self.edges.T
        alphabet = np.flatnonzero(np.bincount(labels))
        byte_to_column = np.ones(256, np.int32)
        byte_to_column[_PADDING], byte_to_column[alphabet] = 0, 2 + np.arange(
            len(alphabet)
        )
        width = len(alphabet) + 2
        restart_row = np.ones(width, np.int32)
        restart_row[byte_to_column[_PADDING]] = 0
        restart_row[byte_to_column[labels[sources == 0]]] += (
            2 * width * targets[sources == 0]
        )
        table = np.tile(restart_row, targets.max() + 1)
        table[sources * width + byte_to_column[labels]] = 2 * width * targets + (
            sources == 0
        )
        return table, byte_to_column


@dataclass(frozen=True)
class LanguageModel:
    """One automaton per language, sorted by language name."""

    automata: tuple[SuffixAutomaton, ...]

    def identify(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.automata and has_letter.any():
            blocks, block_offsets = _to_block_matrix(texts.filter(has_letter))
            bits = np.array([automaton.phrase_bits for automaton in self.automata])
            counts = [
                np.add.reduceat(automaton.count_phrases(blocks), block_offsets)
                for automaton in self.automata
            ]
            costs = np.stack(counts, axis=1) * (bits / bits.max())
            predictions[has_letter] = [
                self.automata[best].lang for best in costs.argmin(axis=1)
            ]
            scores[has_letter] = 1 / np.exp(
                costs.min(axis=1, keepdims=True) - costs
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)],
            ["lang_pred", "score"],
        )


def fit_languages(
    examples: DataFrame, sample_bytes: int = 65_536, max_languages: int = 256
) -> LanguageModel:
    """Build each language's automaton in a separate task, from ``examples`` with ``text`` and ``lang`` columns.

    Each language is trained on at most ``sample_bytes`` of text: distinct chunks from many
    documents, sampled by text hash. Rows with a null ``lang`` or no letters are ignored.
    Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    # Oversample, because short documents do not fill a whole chunk.
    max_chunks = 6 * math.ceil(sample_bytes / _CHUNK_CHARS)
    valid = examples.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    valid = valid.select(
        "lang",
        F.make_valid_utf8("text").alias("text"),
        F.xxhash64("lang", "text").alias("draw"),
    )
    sample_rates = valid.groupBy("lang").agg(
        (max_chunks / F.approx_count_distinct("draw")).alias("share")
    )
    is_sampled = F.col("draw") / 2.0**64 + 0.5 <= F.col("share")
    texts = join_lookup(valid, F.col("lang"), sample_rates, "lang", "inner").filter(
        is_sampled
    )
    last_chunk = (
        F.least(F.ceil(F.length("text") / _CHUNK_CHARS), F.lit(max_chunks)).cast("int")
        - 1
    )
    numbered = texts.withColumn("number", F.explode(F.sequence(F.lit(0), last_chunk)))
    chunk = F.substr(
        "text", F.col("number") * _CHUNK_CHARS + 1, F.lit(_CHUNK_CHARS)
    ).alias("piece")
    chunks = numbered.groupBy("lang", chunk).agg(
        F.min(F.struct("number", "draw")).alias("turn")
    )

    def build_automaton(sample: pa.Table) -> pa.Table:
        sample_text = " ".join(sample.sort_by("place")["piece"].to_pylist())
        data = _normalise_texts(pa.array([sample_text]))[0][:sample_bytes].tobytes()
        return pa.table(
            {
                "lang": sample["lang"][:1],
                "size": [len(data)],
                "edges": [_build_suffix_automaton(data).tobytes()],
            }
        )

    ranked = chunks.withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("turn"))
    )
    samples = ranked.filter(F.col("place") <= max_chunks).groupBy("lang")
    rows = (
        samples.applyInArrow(build_automaton, "lang string, size long, edges binary")
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(rows) > max_languages:
        raise ValueError(f"The examples hold more than {max_languages} languages.")
    return LanguageModel(
        tuple(
            SuffixAutomaton(lang, size, np.frombuffer(edges, "<i4").reshape(-1, 3))
            for lang, size, edges in rows
        )
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1 that increases with the best language's phrase-count margin.

    The prediction depends only on the text, which is parsed in full in 256-byte blocks. Ties go to
    the first language by name. The result is ``und`` with a score of 0 if the text is null or has
    no letters, or if the model has no languages.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    identify_udf = make_text_udf(
        lambda texts: broadcast_model.value.identify(texts),
        "struct<lang_pred: string, score: double>",
    )
    return with_struct_fields(docs, identify_udf("text"))


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse each run of ASCII non-letters to a space. Return the bytes and offsets."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    data = _BYTE_NORMALISATION_TABLE[data]
    keep_mask = (data != _SPACE) | np.roll(data != _SPACE, 1)
    keep_mask[offsets[:-1]] = True
    return data[keep_mask], lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)
    )


def _to_block_matrix(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one text block per column, for vectorised parsing, and each text's first column index."""
    data, offsets = _normalise_texts(texts)
    lengths = np.diff(offsets)
    block_offsets = lengths_to_offsets(-(-lengths // _BLOCK_BYTES))
    blocks = np.full(block_offsets[-1] * _BLOCK_BYTES, _PADDING, np.uint8)
    blocks[concat_ranges(block_offsets[:-1] * _BLOCK_BYTES, lengths)] = data
    return np.ascontiguousarray(blocks.reshape(-1, _BLOCK_BYTES).T), block_offsets[:-1]


def _build_suffix_automaton(data: bytes) -> np.ndarray:
    """Return the edges of the minimal automaton that accepts every substring (Blumer et al., 1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in data:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte], state = last, suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = suffix_links[target] = suffix_links[last] = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte], state = clone, suffix_links[state]
    return np.array(
        [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ],
        "<i4",
    )
