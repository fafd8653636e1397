"""PII detection by weak supervision, without hand-labelled spans (Ratner et al., 2016).

Regex, gazetteer and context labelers vote on every candidate span in the corpus.
Expectation-maximisation estimates each labeler's reliability from their agreement (Dawid and Skene, 1979).
The resulting soft labels train a span classifier, which also uses span shapes and neighbouring words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane.llm.frames import with_struct_fields
from ticklane.llm.pii_candidates import find_candidate_spans
from ticklane.llm.pii_labelers import LABELERS, Labeler
from ticklane.sources.scratch import materialize, scratch_scope

_FEATURE_BUCKETS = 4_096
_ROWS_PER_TASK = 100_000
_EM_ITERATIONS = 200
# Prior on each labeler's accuracy, and its strength as a pseudo-count.
_PRIOR_ACCURACY, _PRIOR_CASES = 0.8, 10


@dataclass(frozen=True)
class LabelModel:
    """The fraction of candidates that are PII, and each labeler's sensitivity and specificity."""

    personal_share: float
    sensitivity: np.ndarray
    specificity: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.personal_share / (1 - self.personal_share)))

    @property
    def vote_log_odds(self) -> np.ndarray:
        """Each labeler's contribution to the log odds that a span is PII, for votes of -1, 0 and 1."""
        negative_ratio = (1 - self.sensitivity) / self.specificity
        positive_ratio = self.sensitivity / (1 - self.specificity)
        return np.log(
            np.stack(
                [negative_ratio, np.ones_like(negative_ratio), positive_ratio], axis=1
            )
        )


@dataclass(frozen=True)
class PiiModel:
    """The labelers, their reliabilities, and a logistic classifier over hashed span features."""

    labelers: tuple[Labeler, ...]
    reliabilities: LabelModel
    weights: np.ndarray
    intercept: float

    def probability(self, span: Column) -> Column:
        """Return the probability that a candidate span is PII."""
        weights = F.split(F.lit(",".join(map(repr, self.weights.tolist()))), ",").cast(
            "array<double>"
        )
        features = _hash_features(span, _apply_labelers(span, self.labelers))
        return _sigmoid(
            F.aggregate(
                features,
                F.lit(self.intercept),
                lambda acc, bucket: acc + weights[bucket],
            )
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by expectation-maximisation on distinct vote patterns and their counts.

    Assumes that labelers make independent errors and are better than chance.
    """
    is_positive = votes == 1
    is_negative = votes == -1
    labeler_indices = np.arange(votes.shape[1])

    def estimate_accuracy(
        class_counts: np.ndarray, is_correct: np.ndarray
    ) -> np.ndarray:
        num_correct = class_counts @ is_correct
        num_votes = class_counts @ (is_positive | is_negative)
        return np.maximum(
            (num_correct + _PRIOR_ACCURACY * _PRIOR_CASES) / (num_votes + _PRIOR_CASES),
            0.55,
        )

    log_odds = votes.sum(axis=1).astype(float)
    for _ in range(_EM_ITERATIONS):
        pii_counts = counts / (1 + np.exp(-log_odds))
        class_prior = (pii_counts.sum() + _PRIOR_CASES / 2) / (
            counts.sum() + _PRIOR_CASES
        )
        model = LabelModel(
            class_prior,
            estimate_accuracy(pii_counts, is_positive),
            estimate_accuracy(counts - pii_counts, is_negative),
        )
        log_odds = model.prior_log_odds + model.vote_log_odds[
            labeler_indices, votes + 1
        ].sum(axis=1)
    return model


def fit_pii(docs: DataFrame, labelers: Sequence[Labeler] = LABELERS) -> PiiModel:
    """Fit a PII model on all candidate spans in the corpus. If there are none, the model predicts no extra spans."""
    spans = docs.select(F.explode(find_candidate_spans("text")).alias("span"))
    with_votes = spans.withColumn("votes", _apply_labelers(F.col("span"), labelers))
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            with_votes.groupBy(
                "votes", _hash_features(F.col("span"), F.col("votes")).alias("buckets")
            ).count()
        )
        # Safe to collect: there are at most 3 ** len(labelers) vote patterns.
        patterns = sorted(
            examples.groupBy("votes").agg(F.sum("count").alias("spans")).collect()
        )
        votes = np.array([pattern.votes for pattern in patterns], int).reshape(
            -1, len(labelers)
        )
        label_model = fit_label_model(
            votes, np.array([pattern.spans for pattern in patterns], float)
        )
        if not patterns:
            return PiiModel(
                tuple(labelers), label_model, np.zeros(_FEATURE_BUCKETS), -np.inf
            )
        coalesced = examples.coalesce(examples.count() // _ROWS_PER_TASK + 1)
        return PiiModel(
            tuple(labelers), label_model, *_fit_classifier(coalesced, label_model)
        )


def find_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.5) -> DataFrame:
    """Add ``spans``: all base spans, plus other candidates whose probability exceeds the threshold.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive), ``is_base`` and
    ``probability``. Spans are sorted by kind, then start, and may overlap. They depend only on the text,
    which is searched in full, so duplicate rows get identical spans. Null or empty text has no spans.
    """

    def score_span(span: Column) -> Column:
        fields = (
            span[name].alias(name) for name in ("kind", "start", "end", "is_base")
        )
        return F.struct(*fields, model.probability(span).alias("probability"))

    with_candidates = with_struct_fields(
        docs, F.struct(find_candidate_spans("text").alias("spans"))
    )
    pii_spans = F.filter(
        F.transform("spans", score_span),
        lambda span: span["is_base"] | (span["probability"] > threshold),
    )
    return with_candidates.withColumn("spans", pii_spans)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind in brackets. Overlapping spans share one placeholder."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = F.substr(text, acc["end"] + 1, span["start"] - acc["end"])
        with_placeholder = F.concat(
            acc["text"], gap_text, F.lit("["), F.upper(span["kind"]), F.lit("]")
        )
        redacted = F.when(span["start"] >= acc["end"], with_placeholder).otherwise(
            acc["text"]
        )
        return F.struct(
            redacted.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    sorted_spans = F.array_sort(
        spans, lambda left, right: left["start"] - right["start"]
    )
    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(
        sorted_spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )


def _apply_labelers(span: Column, labelers: Sequence[Labeler]) -> Column:
    return F.array(*(labeler(span) for labeler in labelers))


def _hash_features(span: Column, votes: Column) -> Column:
    """Hash the non-abstaining votes and the span's shape, length and neighbouring words into feature buckets."""
    shape = F.regexp_replace(
        F.regexp_replace(span["text"], r"\p{L}+", "a"), "[0-9]+", "0"
    )
    log_length = F.floor(F.log2(F.length(span["text"])))
    word_before = F.regexp_extract(F.lower(span["before"]), r"(\p{L}+)\P{L}*$", 1)
    word_after = F.regexp_extract(F.lower(span["after"]), r"\p{L}+", 0)
    features = (shape, log_length, word_before, word_after)
    span_hashes = F.array(
        *(
            F.hash(F.lit(index), span["kind"], feature)
            for index, feature in enumerate(features)
        )
    )
    vote_hashes = F.transform(
        votes, lambda vote, index: F.when(vote != 0, F.hash(index, vote))
    )
    hashes = F.filter(
        F.concat(span_hashes, vote_hashes), lambda value: value.isNotNull()
    )
    return F.transform(hashes, lambda value: F.pmod(value, F.lit(_FEATURE_BUCKETS)))


def _fit_classifier(
    examples: DataFrame, label_model: LabelModel
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression in which each example appears in both classes, weighted by its soft label."""
    labeler_log_odds = enumerate(label_model.vote_log_odds.tolist())
    evidence = sum(
        F.lit(log_odds)[F.col("votes")[index] + 1]
        for index, log_odds in labeler_log_odds
    )
    soft_label = _sigmoid(evidence + label_model.prior_log_odds)
    weighted_labels = F.stack(
        F.lit(2),
        F.lit(1.0),
        F.col("count") * soft_label,
        F.lit(0.0),
        F.col("count") * (1 - soft_label),
    )
    training_data = examples.select(
        F.col("buckets").cast("array<string>"), weighted_labels.alias("label", "weight")
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, range(_FEATURE_BUCKETS))), "buckets", "features"
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-5, standardization=False, maxIter=40
    )
    model = estimator.fit(vectorizer.transform(training_data))
    return model.coefficients.toArray(), model.intercept


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
