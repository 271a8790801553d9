"""Jobs of ``(spark, source_dir)`` that run the corpus operators over a folder's tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loadcast.llm.decontaminate import find_passages
from loadcast.llm.divergence import source_divergence
from loadcast.llm.filter_audit import filter_interactions
from loadcast.llm.jaccard import ngram_jaccard_join
from loadcast.llm.knn import integer_vectors, top_k
from loadcast.llm.language import identify_languages
from loadcast.llm.mixing import mix_report
from loadcast.llm.neardup import near_duplicates
from loadcast.llm.personal import find_personal_data
from loadcast.llm.secrets import find_secrets
from loadcast.llm.sharding import sharded_digest
from loadcast.llm.tokens import count_tokens

SHARDS = 40


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark passage, so that it can be kept out of training."""
    return find_passages(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of every document in a reproducible shuffle."""
    return sharded_digest(table(spark, source_dir, "documents"), SHARDS)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of weighted sources takes."""
    return mix_report(table(spark, source_dir, "documents"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    return find_secrets(table(spark, source_dir, "documents"))


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token count of every document; the tokenizer file defaults to the one in the folder ``TOKENIZER_DIR``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(table(spark, source_dir, "documents"), path)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(table(spark, source_dir, "documents"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(table(spark, source_dir, "documents"), words=3, percent=85)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_k(integer_vectors(table(spark, source_dir, "embeddings")), is_query="id % 50 = 0", k=5)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document, and the terms that reveal it."""
    return find_personal_data(table(spark, source_dir, "documents"))


def document_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by sharing at least 90 % of their three-word shingles."""
    return ngram_jaccard_join(table(spark, source_dir, "documents"), words=3, percent=90)


def vocabulary_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far apart the vocabularies of a language's sources are, and the terms that set each source apart."""
    return source_divergence(table(spark, source_dir, "documents"))


def filter_chain_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each quality filter removes from each source in every order of the filters."""
    return filter_interactions(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
