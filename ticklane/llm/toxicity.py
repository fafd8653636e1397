"""Toxicity scoring that is robust to leetspeak, inserted spaces and repeated letters.

A text is first normalized by ``deobfuscation`` and then scored by a noisy-OR over its terms, which
are its words and their stems. A single term can make a text toxic, regardless of the text's length.
A frequently repeated word or stem adds a separate term, since some are only toxic when repeated.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.llm.deobfuscation import CharModel, fit_char_model, deobfuscate_text
from ticklane.llm.frames import with_struct_fields
from ticklane.llm.texts import (
    Words,
    to_list_array,
    lengths_to_offsets,
    use_small_batches,
    make_text_udf,
)
from ticklane.sources.scratch import materialize, scratch_scope

_STEM_LENGTHS = (4, 5, 6, 7)
_STEM, _RECURS = "-", "+"
_WORDS_PER_RECURRENCE = 250
# A term in this many toxic examples gets a penalty equal to one clean example. It decays quickly with more support.
_LOW_SUPPORT_THRESHOLD = 3
_FIT_ITERATIONS = 400
# Number of folds that word families are split into, and number of random splits. Each fit holds out one fold.
_HANDS, _DEALS = 3, 3
# A term is well supported if it has this many toxic examples, plus this many more per clean example.
_WELL_SUPPORTED_ODDS = 6


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model in which a text is clean with probability ``exp(-leak - sum of its term weights)``."""

    chars: CharModel
    terms: tuple[str, ...]
    weights: np.ndarray
    leak: float

    def scores(self, texts: pa.Array) -> pa.Array:
        _, term_indices = _find_terms(self.chars.restore(texts), self.terms)
        text_indices = pc.list_parent_indices(term_indices).to_numpy()
        weight_sums = np.bincount(
            text_indices, self.weights[term_indices.flatten().to_numpy()], len(texts)
        )
        return pa.array(-np.expm1(-self.leak - weight_sums))


def fit_toxicity(
    docs: DataFrame,
    examples: DataFrame,
    max_examples: int = 40_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and the term weights on ``examples`` with ``text`` and ``label``.

    The classifier is fitted on at most ``max_examples`` distinct examples, sampled by a hash of the
    text, and uses the ``max_terms`` terms most associated with label 1. Examples without a 0 or 1
    label are ignored. If there are no toxic examples, every score is close to 0.
    """
    with scratch_scope(docs.sparkSession), use_small_batches(docs.sparkSession):
        char_model = fit_char_model(docs)
        sample = materialize(
            _sample_by_hash(examples, max_examples).withColumn(
                "text", deobfuscate_text("text", char_model)
            )
        )
        total_count, toxic_count = sample.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        candidates = (
            _select_candidate_terms(sample, toxic_count / max(total_count, 1))
            .limit(max_terms)
            .toArrow()
        )
        terms = tuple(candidates["term"].to_pylist())
        term_indices = make_text_udf(
            lambda texts: _find_terms(texts, terms)[1], "array<int>"
        )("text").alias("terms")
        toxic_terms = (
            materialize(sample.filter(F.col("label") == 1).select(term_indices))
            .orderBy("terms")
            .toArrow()
        )
    # The leak is fitted as an extra term that is present in every text.
    penalties = (
        candidates["clean"].to_numpy()
        + (_LOW_SUPPORT_THRESHOLD / candidates["toxic"].to_numpy()) ** 3
    )
    weights = _fit_ensemble_weights(
        toxic_terms["terms"].combine_chunks(),
        terms,
        np.append(penalties, total_count - toxic_count + 1),
    )
    return ToxicityModel(char_model, terms, weights[:-1], float(weights[-1]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if the score is at or above the threshold.

    The score depends only on the full text, so duplicate rows get the same score. A null or empty
    text has no terms and gets the model's lowest score.
    """
    scored_df = with_struct_fields(
        docs, F.struct(make_text_udf(model.scores, "double")("text").alias("score"))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below the threshold, with the schema unchanged."""
    return docs.filter(make_text_udf(model.scores, "double")("text") < threshold)


def _sample_by_hash(examples: DataFrame, max_rows: int) -> DataFrame:
    """Sample the examples with the lowest hashes. Only hashes are sorted, so no single task collects the texts."""
    row_hash = F.xxhash64("text", "label").alias("draw")
    labeled_df = examples.filter(F.col("label").isin(0, 1)).select(
        "text", "label", row_hash
    )
    cutoff = (
        labeled_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    return labeled_df.filter(F.col("draw") <= F.lit(cutoff)).dropDuplicates(["draw"])


def _select_candidate_terms(sample: DataFrame, base_rate: float) -> DataFrame:
    """Select terms in multiple toxic examples whose toxic rate is closer to 1 than to the base rate, strongest first."""

    def extract_terms(texts: pa.Array) -> pa.Array:
        terms, term_indices = _find_terms(texts)
        return pa.ListArray.from_arrays(
            term_indices.offsets, terms.take(term_indices.values)
        )

    labeled_terms = sample.select(
        "label",
        F.explode(make_text_udf(extract_terms, "array<string>")("text")).alias("term"),
    )
    is_toxic = F.col("label") == 1
    counts = labeled_terms.groupBy("term").agg(
        F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean")
    )
    margin = F.col("toxic") - (F.col("toxic") + F.col("clean")) * (1 + base_rate) / 2
    return counts.filter((F.col("toxic") > 1) & (margin > 0)).orderBy(
        margin.desc(), "term"
    )


def _find_terms(
    texts: pa.Array, vocabulary: tuple[str, ...] | None = None
) -> tuple[pa.Array, pa.ListArray]:
    """Return the vocabulary, built from the texts if none is given, and each text's term indices into it."""
    tokens = Words.of(texts)
    vocabulary = None if vocabulary is None else pa.array(vocabulary, pa.string())
    forms, pairs, counts = _count_word_forms(
        tokens,
        None if vocabulary is None else pc.utf8_rtrim(vocabulary, _RECURS).unique(),
    )
    is_frequent = (counts > 1) & (
        counts * _WORDS_PER_RECURRENCE > tokens.counts[pairs >> 32]
    )
    pairs = np.sort(np.concatenate([pairs, pairs[is_frequent] + len(forms)]))
    terms = pa.concat_arrays([forms, pc.binary_join_element_wise(forms, _RECURS, "")])
    term_indices = pairs.astype(np.int32)
    if vocabulary is not None:
        terms, term_indices = vocabulary, _find_indices(terms, vocabulary)[term_indices]
    terms_per_text = np.bincount(pairs[term_indices >= 0] >> 32, minlength=len(texts))
    return terms, to_list_array(
        term_indices[term_indices >= 0], lengths_to_offsets(terms_per_text)
    )


def _count_word_forms(
    tokens: Words, vocabulary: pa.Array | None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Count the word forms (words and stems) in each text, restricted to ``vocabulary`` if given.

    Returns the forms, each (text, form) index pair packed into one integer, and the count of each pair.
    """
    words = Words.from_lists(pc.split_pattern_regex(tokens.vocabulary, r"[^\pL\pM]+"))
    unique_words = words.vocabulary
    lengths = pc.utf8_length(words.vocabulary)
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(unique_words, 0, n), _STEM, ""
        )
        for n in _STEM_LENGTHS
    ]
    stems = [
        pc.if_else(pc.greater_equal(lengths, n), stem, None)
        for n, stem in zip(_STEM_LENGTHS, stems)
    ]
    forms = pa.concat_arrays([unique_words, *stems])
    vocabulary = forms.drop_null().unique() if vocabulary is None else vocabulary

    forms_by_word = (
        _find_indices(forms, vocabulary)
        .reshape(len(stems) + 1, len(unique_words))
        .T[words.codes]
    )
    forms_by_token = to_list_array(
        forms_by_word[forms_by_word >= 0],
        lengths_to_offsets((forms_by_word >= 0).sum(axis=1))[words.offsets],
    )
    form_indices = forms_by_token.take(tokens.codes)
    pairs = (
        np.repeat(tokens.owners, form_indices.value_lengths().to_numpy()) << 32
    ) + form_indices.flatten().to_numpy()
    return vocabulary, *np.unique(pairs, return_counts=True)


def _find_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.index_in(values, value_set=value_set), -1).to_numpy()


def _fit_ensemble_weights(
    toxic_terms: pa.ListArray, vocabulary: tuple[str, ...], penalties: np.ndarray
) -> np.ndarray:
    """Fit the weights, then raise well-supported ones to their mean over random subspace fits (Ho, 1998).

    A single fit favours a sparse solution, so it misses an insult that only co-occurs with others.
    A word is held out together with its family: all terms that share its shortest stem.
    """
    examples = np.arange(len(toxic_terms))
    example_indices = np.concatenate(
        [np.repeat(examples, toxic_terms.value_lengths().to_numpy()), examples]
    )
    term_indices = np.concatenate(
        [toxic_terms.flatten().to_numpy(), np.full(len(examples), len(vocabulary))]
    )
    stems = [term.rstrip(_RECURS + _STEM)[: min(_STEM_LENGTHS)] for term in vocabulary]
    families, family_indices = np.unique(stems, return_inverse=True)
    base_weights = _fit_noisy_or(example_indices, term_indices, penalties)
    rng = np.random.default_rng(0)
    weight_sums = np.zeros(len(penalties))
    for _ in range(_DEALS):
        term_folds = rng.permutation(len(families))[family_indices] % _HANDS
        for held_out_fold in range(_HANDS):
            is_included = np.append(term_folds != held_out_fold, True)
            weight_sums += is_included * _fit_noisy_or(
                example_indices[is_included[term_indices]],
                term_indices[is_included[term_indices]],
                penalties,
            )
    # When an example's only insult is held out, spurious terms and the leak absorb its weight, so do not raise those.
    is_well_supported = np.bincount(
        term_indices, minlength=len(penalties)
    ) >= _WELL_SUPPORTED_ODDS * (penalties + 1)
    is_well_supported[-1] = False
    return np.maximum(
        base_weights, is_well_supported * weight_sums / (_DEALS * (_HANDS - 1))
    )


def _fit_noisy_or(
    example_indices: np.ndarray, term_indices: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit weights by penalised maximum likelihood, using multiplicative updates to keep them positive.

    Toxic example ``example_indices[i]`` contains term ``term_indices[i]``. A weight grows while its
    log-likelihood gradient over the toxic examples exceeds its penalty: the number of clean examples
    containing the term, plus regularization. The weight of a term that only co-occurs with others decays.
    """
    weights = np.full(len(penalties), 0.1)
    for _ in range(_FIT_ITERATIONS):
        example_gradients = 1 / np.expm1(
            np.bincount(example_indices, weights[term_indices]).clip(1e-12, 50)
        )
        update_ratios = (
            np.bincount(term_indices, example_gradients[example_indices], len(weights))
            / penalties
        )
        weights *= update_ratios.clip(0.1, 10) ** 0.125
    return weights
