"""Tests for deobfuscation and toxicity scoring, using synthetic text with injected insults."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_column_by_id,
    documents,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)
from ticklane.llm import deobfuscation, queries
from ticklane.llm.frames import join_labels
from ticklane.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

INSULTS = ("idiot", "stupid", "worthless")


@pytest.fixture(scope="module")
def model(spark):
    def make_text(doc_id):
        return f"{generate_text(doc_id)} {INSULTS[doc_id % 3] if doc_id % 4 == 0 else 'a good book'} {generate_text(-doc_id)}."

    docs = documents(spark, [make_text(doc_id) for doc_id in range(400)])
    labels = spark.range(400).selectExpr(
        "id AS doc_id", "if(id = 7, NULL, int(id % 4 = 0)) AS toxic"
    )
    return fit_toxicity(docs, join_labels(docs, labels.union(labels), "toxic"))


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("ba 1d10t ke", "ba idiot ke"),
        ("$TUP1D!", "stupid!"),
        ("ba i d i o t. ke", "ba idiot. ke"),
        ("a s t u p i d book", "a stupid book"),
        ("w.o.r.t.h.l.e.s.s", "worthless"),
        ("stuuuuupiiiid", "stupid"),
        ("w 0 r t h l 3 s s", "worthless"),
        ("id​iot іdіоt ｉｄｉｏｔ", "idiot idiot idiot"),
        ("A goooood book, 2024", "a good book, 2024"),
        ("", ""),
    ],
)
def test_restores_obfuscated_text(model, disguised, plain):
    assert model.chars.restore(pa.array([disguised])).to_pylist() == [plain]


def test_plain_text_is_unchanged(model):
    texts = [generate_text(("new", i)) for i in range(20)]
    assert model.chars.restore(pa.array(texts)).to_pylist() == texts


@pytest.mark.parametrize("stretch", ["1d!0tt", "b00k", "s.3n", "l||l1", "7u-r@"])
def test_viterbi_finds_minimum_cost_path(model, stretch):
    chars = deobfuscation._code_points(stretch + "\n")
    outputs, costs = deobfuscation._build_lattice(chars, np.array([len(chars)]))

    def path_cost(path):
        decoded = "".join(
            chr(outputs[pos, arc])
            for pos, arc in enumerate(path)
            if outputs[pos, arc] >= 0
        )
        words = "".join(char if char.isalpha() else " " for char in decoded).split()
        return sum(costs[pos, arc] for pos, arc in enumerate(path)) + sum(
            map(model.chars.word_cost, words)
        )

    all_paths = itertools.product(
        *(np.flatnonzero(np.isfinite(arcs)) for arcs in costs)
    )
    best_path = deobfuscation._viterbi(
        outputs, costs, np.array([0]), np.array([len(chars)]), model.chars
    )
    assert path_cost(best_path) == pytest.approx(min(map(path_cost, all_paths)))


def test_detects_obfuscated_insult_in_long_text(spark, model):
    long_text = generate_text("long", 100_000)
    texts = [long_text, f"{long_text} 5tup1d", "i d i o t", f"{'x-' * 50_000} idiots"]
    assert collect_column_by_id(
        score_toxicity(documents(spark, texts), model), "predicted"
    ) == [0, 1, 1, 1]


def test_learns_insults_that_only_co_occur_with_others(spark):
    """Every toxic example contains "idiot", so that word alone would separate the training classes."""
    other_insults = ("stupid", "worthless", "pathetic", "loser")

    def make_text(doc_id):
        insults = (
            f"idiot {other_insults[doc_id % 4]} {other_insults[(doc_id + 1) % 4]}"
            if doc_id < 40
            else ""
        )
        return f"{generate_text(doc_id)} {insults}"

    docs = documents(spark, [make_text(doc_id) for doc_id in range(200)])
    fitted_model = fit_toxicity(
        docs, docs.withColumn("label", (F.col("doc_id") < 40).cast("int"))
    )
    unseen_texts = [
        f"{generate_text('unseen')} {' '.join(other_insults[:3])}",
        *(generate_text(("clean", i)) for i in range(100)),
    ]
    assert (fitted_model.scores(pa.array(unseen_texts)).to_numpy() >= 0.7).tolist() == [
        True
    ] + [False] * 100


def test_handles_nulls_duplicates_and_conflicting_columns(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(1, None), (2, ""), (None, "idiot"), (None, "idiot")]),
        "score",
    )
    scored = score_toxicity(docs, model).filter(F.col("score").between(0, 1))
    expected = [(1, 0, "mine"), (2, 0, "mine"), (None, 1, "mine"), (None, 1, "mine")]
    assert collect_rows(scored, "doc_id", "predicted", "fields") == expected
    assert collect_rows(drop_toxic(docs, model), "doc_id", "score") == [
        (1, "mine"),
        (2, "mine"),
    ]


def test_model_fitted_on_empty_input_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    untrained_model = fit_toxicity(empty_df, empty_df.withColumn("label", F.lit(1)))
    assert score_toxicity(empty_df, untrained_model).isEmpty()
    assert collect_column_by_id(
        score_toxicity(documents(spark, ["1d10t"]), untrained_model), "predicted"
    ) == [0]


def test_toxicity_query_held_out_accuracy(spark, data_dir):
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    scored = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    accuracy, toxic_rate = scored.selectExpr(
        "avg(int(predicted = toxic))", "avg(toxic)"
    ).first()
    assert accuracy > 1 - toxic_rate / 1.5
