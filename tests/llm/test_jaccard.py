"""Tests for the n-gram Jaccard similarity join, checked against brute-force pairwise comparison."""

import random
import re

import pytest

from tests.llm.corpus import (
    documents,
    generate_text,
    collect_rows,
    run_sql,
    with_conflicting_columns,
    replace_words,
)
from ticklane.llm import jaccard, queries, sql
from ticklane.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join


def brute_force_jaccard_join(rows, similarity):
    def get_shingles(text):
        words = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(words) - similarity.ngram + 1, bool(words)))
        return {tuple(words[start : start + similarity.ngram]) for start in starts}

    def are_similar(left, right):
        return left and len(left & right) >= similarity.ratio * len(left | right)

    sets = [get_shingles(text) for _, text in rows]
    adjacency = [
        {j for j, right in enumerate(sets) if i != j and are_similar(left, right)}
        for i, left in enumerate(sets)
    ]
    expected = []
    for i, (doc_id, _) in enumerate(rows):
        component = {i}
        while frontier := set().union(*(adjacency[j] for j in component)) - component:
            component |= frontier
        component_id = min(
            (rows[j][0] for j in component if rows[j][0] is not None), default=None
        )
        expected.append((doc_id, len(sets[i]), component_id, len(adjacency[i])))
    return sorted(expected, key=repr)


def make_overlapping_corpus():
    """Build a corpus with a near-duplicate cluster, a sliding-window chain, shared passages and very short texts."""
    rng = random.Random(1)
    base_text = generate_text("crowd", 90)
    chain_words = generate_text("chain", 200).split()
    near_duplicates = [
        replace_words(base_text, rng.sample(range(90), rng.randint(0, 3)))
        for _ in range(60)
    ]
    chain = [" ".join(chain_words[start : start + 60]) for start in range(0, 100, 2)]
    composite_texts = [
        " ".join(generate_text(seed, 25) for seed in rng.sample(range(6), 4))
        for _ in range(40)
    ]
    short_texts = [
        " ".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(60)
    ]
    texts = (
        near_duplicates
        + chain
        + composite_texts
        + short_texts
        + [generate_text(("alone", i)) for i in range(20)]
    )
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 0.9), SimilarityConfig(2, 0.5, orders=2, block_sets=7)],
    ids=str,
)
def test_matches_brute_force(spark, similarity):
    rows = make_overlapping_corpus()
    assert collect_rows(
        jaccard_join(documents(spark, rows), similarity)
    ) == brute_force_jaccard_join(rows, similarity)


def test_clusters_where_only_some_pairs_need_verification(spark):
    rows = make_overlapping_corpus()
    similarity = SimilarityConfig(3, 0.85, block_sets=7, crowd_sets=2)
    docs = documents(spark, rows)
    expected = brute_force_jaccard_join(rows, similarity)
    assert collect_rows(jaccard_join(docs, similarity)) == expected
    component_ids = sorted(
        {(component_id,) for _, _, component_id, _ in expected}, key=repr
    )
    assert (
        collect_rows(drop_near_duplicates(docs, similarity), "doc_id") == component_ids
    )


def test_templated_documents_skip_pairwise_verification(spark, monkeypatch):
    """Changing one field leaves long-template pages above the similarity threshold and short-template pages below it."""
    visit_counts = []
    original_visits = jaccard._visits

    def spy_visits(*args):
        visits = original_visits(*args)
        visit_counts.append(visits.count())
        return visits

    monkeypatch.setattr(jaccard, "_visits", spy_visits)
    templates = (generate_text("long form", 50), generate_text("short form", 34))
    texts = [
        replace_words(template, [15], f"field{page}-")
        for template in templates
        for page in range(2_000)
    ]
    result = jaccard_join(documents(spark, texts))
    expected = [
        (page, 0, 1_999) if page < 2_000 else (page, page, 0) for page in range(4_000)
    ]
    assert collect_rows(result, "doc_id", "component_id", "n_links") == sorted(
        expected, key=repr
    )
    assert visit_counts == [0]


def test_edge_case_rows_and_pair_at_exact_threshold(spark):
    long_text = generate_text("long", 30_000)
    text = generate_text("short")
    rows = [
        *[(1, None), (2, ""), (3, " \n\t")],
        *[(4, "One two"), (5, "one\x0bTWO "), (6, "É"), (7, "é"), (8, "one\xa0two")],
        *[(9, long_text), (10, replace_words(long_text, [5, 20_000]))],
        *[
            (11, text),
            (11, text),
            (None, text),
            (11, "another text"),
            (None, "all alone"),
        ],
        *[(12, "a b c d e f g h i"), (13, "a b c d e f g h"), (14, "a b c d e f g")],
    ]
    result = jaccard_join(
        with_conflicting_columns(documents(spark, rows), "set_id", "component_id")
    )
    assert collect_rows(result) == brute_force_jaccard_join(rows, SimilarityConfig())


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text("kept", 200)
    rows = [
        (5, text),
        (3, replace_words(text, [9])),
        (3, replace_words(text, [9])),
        (None, text),
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *rows,
                (7, generate_text("other")),
                (8, None),
                (9, ""),
                (None, "a"),
                (None, "a"),
            ],
        )
    )
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert collect_rows(deduplicated_docs, "doc_id", "row_key") == [
        (doc_id, "mine") for doc_id in (3, 7, 8, 9, None)
    ]


def test_empty_table(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_query_matches_reference_sql(spark, data_dir):
    assert collect_rows(queries.similar_documents(spark, data_dir)) == run_sql(
        sql.SIMILAR_DOCUMENTS, data_dir
    )
