"""Tests for the corpus pipeline stages, using synthetic toxic, duplicate and contaminated documents."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    replace_words,
)
from ticklane.settings import session_settings
from ticklane.sources.scratch import materialize

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(60)] + [
    (60, generate_text("long", 5_000)),
    (None, generate_text("unnamed")),
]
BLANK_DOCS = [(70, None), (71, "")]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id)} idiot") for doc_id in range(100, 112)
] + [(150, f"{generate_text('sly')} 1 d 1 0 t")]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (200, CLEAN_DOCS[1][1]),
    (201, replace_words(CLEAN_DOCS[2][1], [50])),
]
CONTAMINATED_DOCS = [
    (300, f"{generate_text('leak')} {replace_words(BENCHMARK_ITEM, [7, 15, 23])}")
]
LARGE_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "4096",
    "parquet.hadoop.vectored.io.enabled": "true",
}


@pytest.fixture(autouse=True)
def large_batches(spark):
    with session_settings(spark, LARGE_BATCH_CONF):
        yield


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.range(112).selectExpr(
        "id AS doc_id", "int(id >= 100) AS toxic"
    ).write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def collect_ids_by_stage(spark, rows, corpus_dir):
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "taken", "label", "document"
    )
    docs = docs.withColumn("source", F.when(F.col("doc_id") < 30, "web"))
    columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpus_dir))
        ids_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    return ids_by_stage


def test_each_stage_removes_expected_documents(spark, folder):
    *filtered, mixed, written = collect_ids_by_stage(
        spark,
        CLEAN_DOCS + BLANK_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        folder,
    )
    expected_by_stage = (
        CLEAN_DOCS + BLANK_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + BLANK_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + BLANK_DOCS,
    )
    assert filtered == [
        Counter(doc_id for doc_id, _ in rows) for rows in expected_by_stage
    ]
    assert {mixed[doc_id] for doc_id in range(30)} == {2, 3}
    assert {mixed[doc_id] for doc_id in range(30, 72)} == {0, 1}
    assert written == mixed


def test_lazily_evaluated_stage_output_uses_small_batches(spark, folder):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"size": [batch.nbytes], "rows": [batch.num_rows]})
            for batch in batches
        )

    docs = spark.range(200, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('balomi ', 10000) AS text"
    )
    batches = (
        corpus_pipeline.remove_toxic(spark, docs, folder)
        .mapInArrow(get_batch_sizes, "size long, rows long")
        .collect()
    )
    assert sum(batch.rows for batch in batches) == 200
    assert max(batch.size for batch in batches) < 5 << 20


def test_handles_empty_corpus(spark, folder):
    assert not any(collect_ids_by_stage(spark, [], folder))


def test_run_writes_contiguous_token_stream(spark, tiny_dir):
    index = corpus_pipeline.run(spark, tiny_dir).orderBy("start").collect()
    assert {key: spark.conf.get(key) for key in LARGE_BATCH_CONF} == LARGE_BATCH_CONF
    assert index[0].start == 0
    assert all(
        a.start + a.n_tokens == b.start and a.doc_id <= b.doc_id
        for a, b in zip(index, index[1:])
    )
