"""The corpus operators applied to whole tables: each query takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewave.llm.embedding_links import link_embeddings
from pricewave.llm.language import predict_languages
from pricewave.llm.license_scan import license_report
from pricewave.llm.mixing import mix_documents
from pricewave.llm.near_duplicates import join_near_duplicates
from pricewave.llm.packing import packing_report
from pricewave.llm.quality_classifier import predict_quality
from pricewave.llm.quality_rules import apply_quality_rules
from pricewave.llm.ranked_search import search_documents
from pricewave.llm.suffix_index import removal_digest
from pricewave.llm.toxicity import predict_toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and its source's target."""
    return mix_documents(_table(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that aren't held out."""
    return predict_languages(_table(spark, tables_dir, "documents"))


def link_near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links of every embedding and the component it belongs to."""
    return link_embeddings(_table(spark, tables_dir, "embeddings"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur earlier."""
    return removal_digest(_table(spark, tables_dir, "documents"))


def score_text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels that aren't held out."""
    return predict_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def score_text_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels that aren't held out."""
    return predict_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def filter_by_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the adaptive quality rules keep it."""
    return apply_quality_rules(_table(spark, tables_dir, "documents"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy class, near-duplicate links and component of every document."""
    return join_near_duplicates(_table(spark, tables_dir, "documents"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document lies in training sequences."""
    return packing_report(_table(spark, tables_dir, "documents"))


def search_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark passage best."""
    return search_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def scan_for_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and license wording in every document."""
    return license_report(_table(spark, tables_dir, "documents"))
