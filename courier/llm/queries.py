"""Every operator of this package applied to the tables of a folder, with the settings meant for production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.llm import (
    fingerprints,
    mixing,
    neighbours,
    personal_data,
    phrases,
    quality,
    search,
    segmentation,
    token_counts,
    token_files,
    toxicity,
)
from courier.llm.vocab import tokenizer_file
from courier.session import scratch_path


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, counted through a digest cache."""
    cache = scratch_path(spark, "token-counts")
    return token_counts.count_tokens(documents(spark, sf_dir), tokenizer_file(), cache)


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's ids stand in the grammar-compressed token files, read back from them."""
    folder = scratch_path(spark, "token-files")
    return token_files.read_token_files(token_files.write_token_files(documents(spark, sf_dir), tokenizer_file(), folder))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix of sources takes from every document."""
    docs = documents(spark, sf_dir).select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    return mixing.take_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; labels of held-out documents are not used."""
    docs = documents(spark, sf_dir)
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited text of it."""
    return fingerprints.compare_with_edits(documents(spark, sf_dir))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return neighbours.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the fixed patterns find, and all spans."""
    docs = documents(spark, sf_dir)
    found = personal_data.find_personal_data(docs, personal_data.train_classifier(docs))
    fixed = F.filter("spans", lambda span: span["fixed"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(fixed, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(listed(fixed), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, personal_data.BASE_KINDS), digest, listed(F.col("spans")).alias("spans"))


def best_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three best segmentations of every document into pieces."""
    return segmentation.encode_documents(documents(spark, sf_dir), tokenizer_file("piece_bpe_32k.model"))


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each language's best phrases of two to four words."""
    return phrases.mine_collocations(documents(spark, sf_dir))


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document, and whether it passes the quality rules."""
    judged = quality.judge_documents(documents(spark, sf_dir).select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.rank_documents(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
