"""Corpus pipeline: filter toxic text, remove near-duplicates, decontaminate, mix sources and write token files.

Each stage takes ``(spark, docs, data_dir)``, where ``data_dir`` contains the ``labels`` and ``benchmark`` tables.
All stages except the last return rows of ``docs`` with their columns unchanged, regardless of column names.
Null and blank texts pass the three filters but are excluded from the mix because they have no words. Null ids
and sources are passed through. Texts are never truncated, and empty input produces empty output.

Stages are evaluated lazily when the caller writes their output, so calling a stage directly leaves the
``SMALL_BATCH_CONF`` buffer sizes set on the session. ``run`` restores the caller's original settings.
"""

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ticklane.llm.decontamination import drop_contaminated
from ticklane.llm.frames import join_labels
from ticklane.llm.jaccard import drop_near_duplicates
from ticklane.llm.mixing import resample_documents
from ticklane.llm.queries import (
    read_corpus_table,
    source_weights,
    write_and_index_tokens,
)
from ticklane.llm.texts import SMALL_BATCH_CONF, use_small_batches
from ticklane.llm.toxicity import drop_toxic, fit_toxicity
from ticklane.sources.scratch import materialize, scratch_path

logger = logging.getLogger(__name__)


def _with_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Apply ``SMALL_BATCH_CONF`` to the session before running the stage.

    Executors retain allocated buffers, so large batches in one stage would raise memory usage in all later stages.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        for key, value in SMALL_BATCH_CONF.items():
            spark.conf.set(key, value)
        return stage(spark, *args, **kwargs)

    return wrapper


@_with_small_batches
def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents scoring 0.7 or higher."""
    labelled_docs = join_labels(
        docs, read_corpus_table(spark, data_dir, "labels"), "toxic"
    )
    return drop_toxic(docs, fit_toxicity(docs, labelled_docs))


@_with_small_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact or near-duplicates.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    return drop_near_duplicates(docs)


@_with_small_batches
def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, allowing for some word substitutions."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


@_with_small_batches
def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Each document appears zero to three times."""
    return resample_documents(docs, source_weights(docs))


@_with_small_batches
def write_token_files(
    spark: SparkSession, docs: DataFrame, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write token files (to the shared scratch directory by default) and return each row's location and checksum."""
    output = output or scratch_path(spark, "tokens")
    logger.info("Writing token files to %s", output)
    return write_and_index_tokens(docs, output)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_to_weights),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, data_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    with use_small_batches(spark):
        for _, stage in transform_stages:
            docs = materialize(stage(spark, docs, data_dir))
        return write_stage(spark, docs, data_dir, output)
