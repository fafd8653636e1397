"""Tests for language identification by cross-parsing."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_column_by_id,
    documents,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)
from ticklane.llm import queries
from ticklane.llm.language import (
    SuffixAutomaton,
    _build_suffix_automaton,
    fit_languages,
    identify_language,
)

# Synthetic languages. The first two share an alphabet.
LANGUAGE_SYLLABLES = {
    "aa": "ba ke mi lo tu".split(),
    "bb": "ab ek im ol ut".split(),
    "cc": "да не ко ми 語".split(),
}


def make_examples(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    sample_sizes = {"aa": 200, "bb": 3, "cc": 20}
    rows = [
        (lang, generate_text(seed, 80, LANGUAGE_SYLLABLES[lang]))
        for lang, size in sample_sizes.items()
        for seed in range(size)
    ]
    return fit_languages(
        make_examples(
            spark, [*rows, (None, "no language"), ("dd", None), ("ee", "123")]
        )
    )


@given(
    st.text("abc", min_size=1, max_size=40), st.text("abcd", min_size=1, max_size=40)
)
def test_automaton_matches_greedy_longest_match_parsing(sample, text):
    phrase_count, remaining = 0, text
    while remaining:
        match_length = max(
            (
                size
                for size in range(1, len(remaining) + 1)
                if remaining[:size] in sample
            ),
            default=1,
        )
        phrase_count, remaining = phrase_count + 1, remaining[match_length:]
    automaton = SuffixAutomaton(
        "xx", len(sample), _build_suffix_automaton(sample.encode())
    )
    assert automaton.count_phrases(
        np.frombuffer(text.encode() + b"\0\0", np.uint8)[:, None]
    ) == [phrase_count]


def test_classifies_unseen_texts_despite_class_imbalance(spark, model):
    texts = [
        generate_text("new", 15, syllables).upper()
        for syllables in LANGUAGE_SYLLABLES.values()
    ]
    assert [automaton.lang for automaton in model.automata] == list(LANGUAGE_SYLLABLES)
    assert collect_column_by_id(
        identify_language(documents(spark, texts), model), "lang_pred"
    ) == list(LANGUAGE_SYLLABLES)


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(1, 30_000, LANGUAGE_SYLLABLES['aa'])} {generate_text(2, 90_000, LANGUAGE_SYLLABLES['cc'])}"
    assert collect_rows(
        identify_language(documents(spark, [text]), model), "lang_pred", "score"
    ) == [("cc", 1.0)]


def test_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(1, None), (1, None), (None, ""), (3, "12 € + 3…")]),
        "lang_pred",
    )
    assert (
        collect_rows(identify_language(docs, model), "lang_pred", "score", "fields")
        == [("und", 0.0, "mine")] * 4
    )


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_languages(
        make_examples(spark, [("yy", "same text"), ("xx", "same text")])
    )
    assert collect_rows(
        identify_language(documents(spark, ["same"]), tied_model), "lang_pred", "score"
    ) == [("xx", 0.5)]


def test_empty_tables(spark, model):
    assert identify_language(documents(spark, []), model).isEmpty()
    untrained_model = fit_languages(make_examples(spark, []))
    assert collect_column_by_id(
        identify_language(documents(spark, ["text"]), untrained_model), "lang_pred"
    ) == ["und"]


def test_query_accuracy_on_held_out_set(spark, data_dir):
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    held_out = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert (
        held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.97
    )
