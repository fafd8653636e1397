"""Corpus queries over a directory of ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.llm.decontamination import flag_contaminated
from ticklane.llm.encoding import Encoder
from ticklane.llm.frames import join_labels
from ticklane.llm.jaccard import SimilarityConfig, jaccard_join
from ticklane.llm.language import fit_languages, identify_language
from ticklane.llm.mixing import list_sources, mix_sources, word_count
from ticklane.llm.pii import find_pii, fit_pii
from ticklane.llm.pii_candidates import BASE_KINDS
from ticklane.llm.quality import fit_quality, score_quality
from ticklane.llm.token_files import read_tokens, write_tokens
from ticklane.llm.top_k import quantize, top_k
from ticklane.llm.toxicity import fit_toxicity, score_toxicity
from ticklane.sources.dataset import table_path
from ticklane.sources.scratch import scratch_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}

_SOURCE_WEIGHTS = (5, 2, 1)
_TOKENIZER_FILE = "word_bpe_49k.json"
_EOS_TOKEN_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``TABLES`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, quantizing to steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5).drop(
        "rows_scored"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, linking pairs with word trigram Jaccard >= 0.9."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(ngram=3, threshold=0.9),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(1, of=3)
    examples = join_labels(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out), "toxic"
    )
    return score_toxicity(docs, fit_toxicity(docs, examples)).select(
        "doc_id", held_out, "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(2, of=4)
    model = fit_languages(docs.filter(~held_out))
    return identify_language(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(2, of=4)
    examples = join_labels(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out), "quality"
    )
    return score_quality(docs, fit_quality(examples)).select(
        "doc_id", held_out, "score", "predicted"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts by kind, a digest of its base spans, and a list of all its spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    span_cols = F.sha2(format_spans(base_spans), 256).alias(
        "base_sha256"
    ), format_spans(F.col("spans")).alias("spans")
    return find_pii(docs, fit_pii(docs)).select(
        "doc_id", *map(count_base_spans, BASE_KINDS), *span_cols
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, and the count and ids of the benchmark items it overlaps."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    item_ids_csv = F.array_join(F.col("item_ids").cast("array<string>"), ",").alias(
        "items"
    )
    return flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", n_items, item_ids_csv
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix, capped at three epochs per source."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mix = mix_sources(
        docs.select("doc_id", "source", word_count("text").alias("size")),
        source_weights(docs),
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files for the whole corpus and return each document's offset, token count and checksum."""
    return write_and_index_tokens(
        read_corpus_table(spark, data_dir, "documents"), scratch_path(spark, "tokens")
    )


def source_weights(docs: DataFrame) -> dict[str | None, int]:
    """Assign weights to the sources in name order, cycling through 5, 2 and 1."""
    return dict(zip(list_sources(docs), cycle(_SOURCE_WEIGHTS)))


def write_and_index_tokens(
    docs: DataFrame, path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files with the word-level tokenizer (in ``TOKENIZER_DIR`` by default), then read and index them."""
    encoder = Encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE),
        by_words=True,
    )
    write_tokens(docs, path, encoder, _EOS_TOKEN_ID)
    return read_tokens(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out(fold: int, of: int) -> Column:
    """Return whether a document is in the held-out fold. Always false for a null ``doc_id``."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )
