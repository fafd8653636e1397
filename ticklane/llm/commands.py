"""CLI commands, one per corpus operator. Inputs are Parquet, and the output directory must not already exist."""

import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ticklane.llm.decontamination import drop_contaminated
from ticklane.llm.encoding import Encoder
from ticklane.llm.fixity import build_trees, locate_corruption
from ticklane.llm.frames import join_labels
from ticklane.llm.jaccard import SimilarityConfig, drop_near_duplicates
from ticklane.llm.language import fit_languages, identify_language
from ticklane.llm.mixing import resample_documents
from ticklane.llm.pii import find_pii, fit_pii, redact_spans
from ticklane.llm.quality import fit_quality, score_quality
from ticklane.llm.token_files import write_tokens
from ticklane.llm.top_k import quantize, top_k
from ticklane.llm.toxicity import fit_toxicity, score_toxicity


def search(
    spark: SparkSession,
    queries: str,
    embeddings: str,
    output: str,
    k: int = 5,
    scale: int = 256,
) -> None:
    """Find the top k embeddings for each query by inner product, quantizing components to steps of 1/scale."""
    vector = quantize(F.col("embedding"), scale).alias("vector")
    queries_df, corpus_df = (
        spark.read.parquet(path).select("vec_id", vector)
        for path in (queries, embeddings)
    )
    top_k(queries_df, corpus_df, k).write.parquet(output)


def dedupe(
    spark: SparkSession,
    documents: str,
    output: str,
    ngram: int = SimilarityConfig.ngram,
    percent: int = 80,
) -> None:
    """Keep one document per near-duplicate cluster, using percent as the word n-gram Jaccard threshold."""
    drop_near_duplicates(
        spark.read.parquet(documents), SimilarityConfig(ngram, percent / 100)
    ).write.parquet(output)


def toxicity(spark: SparkSession, documents: str, labels: str, output: str) -> None:
    """Score each document for toxicity with a model trained on the "toxic" column of the labels."""
    docs = spark.read.parquet(documents)
    model = fit_toxicity(docs, join_labels(docs, spark.read.parquet(labels), "toxic"))
    score_toxicity(docs, model).write.parquet(output)


def language(spark: SparkSession, documents: str, examples: str, output: str) -> None:
    """Identify each document's language with a model trained on the "text" and "lang" columns of the examples."""
    identify_language(
        spark.read.parquet(documents), fit_languages(spark.read.parquet(examples))
    ).write.parquet(output)


def quality(spark: SparkSession, documents: str, labels: str, output: str) -> None:
    """Score each document for quality with a model trained on the "quality" column of the labels."""
    docs = spark.read.parquet(documents)
    score_quality(
        docs, fit_quality(join_labels(docs, spark.read.parquet(labels), "quality"))
    ).write.parquet(output)


def redact(spark: SparkSession, documents: str, output: str) -> None:
    """Replace PII in each document with placeholders such as [EMAIL]."""
    docs = spark.read.parquet(documents)
    docs_with_spans = find_pii(docs, fit_pii(docs))
    docs_with_spans.withColumn(
        "text", redact_spans(F.col("text"), F.col("spans"))
    ).write.parquet(output)


def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, output: str
) -> None:
    """Drop documents that contain a passage from the benchmark."""
    drop_contaminated(
        spark.read.parquet(documents), spark.read.parquet(benchmark)
    ).write.parquet(output)


def mix(
    spark: SparkSession,
    documents: str,
    weights: str,
    output: str,
    max_epochs: int = 3,
    seed: int = 0,
) -> None:
    """Resample documents so each source's share of words matches the weights, given as a JSON object."""
    docs = spark.read.parquet(documents)
    resample_documents(
        docs, json.loads(weights), max_epochs=max_epochs, seed=seed
    ).write.parquet(output)


def tokenize(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    output: str,
    by_words: bool = False,
) -> None:
    """Write the documents' token ids as flat binary files.

    --by-words is faster, and produces the same ids if the tokenizer discards whitespace.
    """
    write_tokens(
        spark.read.parquet(documents), output, Encoder(tokenizer, by_words), end_id
    )


def audit_archives(spark: SparkSession, replicas: str, output: str) -> None:
    """List WARC records that differ between replicas, given as a JSON object mapping names to directories."""
    locate_corruption(build_trees(spark, json.loads(replicas))).write.parquet(output)


COMMANDS = (
    search,
    dedupe,
    toxicity,
    language,
    quality,
    redact,
    decontaminate,
    mix,
    tokenize,
    audit_archives,
)
