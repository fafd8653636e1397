"""Document statistics that distinguish prose from lists, all-caps text, symbols and repetitive content."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticklane.llm.texts import Words, run_start_mask

# Each pattern defines one statistic: the fraction of a text's words that contain a match.
_WORD_PATTERNS = {
    "without_letter": r"^\PL+$",
    "with_digit": r"\pN",
    "with_symbol": r"[\pS#%&*@\\_{}]",
    "capitalised": r"^\p{Lu}",
    "in_capitals": r"\p{Lu}\p{Lu}",
    "ending_clause": r"[.,;:]$",
    "exclaimed": r"[!?]$",
    "short": r"^\pL{1,3}$",
}

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "distinct_words",
    "distinct_word_pairs",
    "distinct_lines",
    "commonest_word",
    "stuttered",
    *_WORD_PATTERNS,
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Texts with no words get all zeros."""
    words = Words.of(texts)
    lines = Words.from_lists(pc.split_pattern(pc.ascii_trim_whitespace(texts), "\n"))
    text_indices = words.owners
    codes = words.codes.astype(np.int64)

    def average_per_word(
        values: np.ndarray | None, group_indices: np.ndarray = text_indices
    ) -> np.ndarray:
        return np.bincount(group_indices, values, len(texts)) / np.maximum(
            words.counts, 1
        )

    previous_codes = np.where(run_start_mask(text_indices), -1, np.roll(codes, 1))
    bigram_codes = (
        pa.array((previous_codes << 32) + codes).dictionary_encode().indices.to_numpy()
    )
    term_text_indices, term_counts = _count_pair_occurrences(text_indices, codes)
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, term_text_indices, term_counts)
    distinct_line_counts = np.bincount(
        _count_pair_occurrences(lines.owners, lines.codes)[0], minlength=len(texts)
    )
    pattern_masks = (
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in _WORD_PATTERNS.values()
    )
    columns = [
        np.log1p(words.counts),
        np.log1p(average_per_word(pc.utf8_length(words.vocabulary).to_numpy()[codes])),
        np.log1p(words.counts / np.maximum(lines.counts, 1)),
        average_per_word(None, term_text_indices),
        average_per_word(None, _count_pair_occurrences(text_indices, bigram_codes)[0]),
        distinct_line_counts / np.maximum(lines.counts, 1),
        max_term_counts / np.maximum(words.counts, 1),
        average_per_word(codes == previous_codes),
        *(
            average_per_word(mask.to_numpy(zero_copy_only=False)[codes])
            for mask in pattern_masks
        ),
    ]
    return np.stack(columns, axis=1)


def _count_pair_occurrences(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text index, code) pair."""
    pairs, counts = np.unique((text_indices << 32) + codes, return_counts=True)
    return pairs >> 32, counts
