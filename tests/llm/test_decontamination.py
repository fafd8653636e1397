"""Tests for spaced-seed benchmark decontamination, checked against brute-force alignment."""

import random
import re

import pytest

from tests.builders import get_physical_plan
from tests.llm.corpus import (
    collect_column_by_id,
    documents,
    generate_text,
    collect_rows,
    run_sql,
    with_conflicting_columns,
    replace_words,
)
from ticklane.llm import queries, sql
from ticklane.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)

BENCHMARK_ITEM = generate_text("item", 30)


def make_benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def contains_item(text, item):
    words, item_words = text.split(), item.split()
    window = min(len(item_words), 16)
    min_matches = window - window * 3 // 16
    for shift in range(-len(item_words), len(words)):
        matches = [
            0 <= shift + i < len(words) and words[shift + i] == word
            for i, word in enumerate(item_words)
        ]
        if len(item_words) >= 8 and any(
            sum(matches[i : i + 16]) >= min_matches for i in range(len(item_words))
        ):
            return True
    return False


@pytest.mark.parametrize("limits", [None, "tight_limits"])
def test_matches_brute_force(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    rng = random.Random(3)
    items = [
        generate_text(("item", length), length) for length in (5, 8, 11, 15, 16, 24)
    ]
    texts = []
    for seed in range(240):
        item = rng.choice(items)
        mutated_words = replace_words(
            item, rng.sample(range(len(item.split())), rng.randint(0, 5))
        ).split()
        excerpt = mutated_words[rng.choice([0, 0, 2]) :]
        texts.append(
            " ".join(
                [
                    generate_text(seed, rng.choice([0, 9])),
                    *excerpt,
                    generate_text(-seed, rng.choice([0, 9])),
                ]
            )
        )
    expected = [
        [item_id for item_id, item in enumerate(items) if contains_item(text, item)]
        for text in texts
    ]
    assert 50 < sum(map(bool, expected)) < 190
    assert (
        collect_column_by_id(
            flag_contaminated(documents(spark, texts), make_benchmark(spark, items)),
            "item_ids",
        )
        == expected
    )


def test_finds_item_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    docs = documents(
        spark,
        [
            f"{generate_text('long', 50_000)} {', '.join(BENCHMARK_ITEM.upper().split())}"
        ],
    )
    overlaps = find_overlaps(docs, make_benchmark(spark, [BENCHMARK_ITEM]))
    assert collect_rows(overlaps, "doc_id", "item_id", "first_token", "end_token") == [
        (0, 0, 50_000, 50_030)
    ]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (3, "clean"),
        (None, BENCHMARK_ITEM),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "item_ids", "position")
    items = make_benchmark(
        spark,
        [
            (7, BENCHMARK_ITEM),
            (7, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (8, None),
            (9, ""),
        ],
    )
    expected = [
        (doc_id, text == BENCHMARK_ITEM, [None, 7] if text == BENCHMARK_ITEM else [])
        for doc_id, text in rows
    ]
    assert collect_rows(
        flag_contaminated(docs, items), "doc_id", "contaminated", "item_ids"
    ) == sorted(expected, key=repr)
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns and collect_rows(
        clean_docs, "doc_id", "text"
    ) == [(1, None), (2, ""), (3, "clean")]


def test_empty_tables(spark):
    assert flag_contaminated(
        documents(spark, []), make_benchmark(spark, [BENCHMARK_ITEM])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [BENCHMARK_ITEM]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask hits"):
        OverlapConfig(masks=("11111",))


def test_plan_has_no_python_operators_or_cross_joins(spark, tiny_dir):
    tables = (
        queries.read_corpus_table(spark, tiny_dir, name)
        for name in ("documents", "benchmark")
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        get_physical_plan(find_overlaps(*tables)),
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert collect_rows(queries.benchmark_overlaps(spark, data_dir)) == run_sql(
        sql.BENCHMARK_OVERLAPS, data_dir
    )
