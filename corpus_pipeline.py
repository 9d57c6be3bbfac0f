"""From raw documents to training sequences, as stages that each keep their result as Parquet.

Every stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with their columns; the last one returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewave.config import run_dir
from pricewave.llm.language import UNDETERMINED, identify_language, train_language_model
from pricewave.llm.mixing import mix_documents
from pricewave.llm.near_duplicates import join_near_duplicates
from pricewave.llm.packing import pack_documents, write_buckets
from pricewave.llm.suffix_index import remove_repeats
from pricewave.operators.joins import stage


# Bits that a byte takes if nothing is known about the text.
PLAIN_BITS = 8


def renamed(docs: DataFrame, used: set[str]) -> tuple[DataFrame, list[Column]]:
    """Documents whose columns other than the ``used`` ones have names that no operator gives, and the way back."""
    names = {c: c if c in used else f"column {i}" for i, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(f"`{names[c]}`").alias(c) for c in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language: nulls, texts without a letter, and texts that no language's model shortens.

    If no document has a lang value to learn from, the letters alone decide.
    """
    trees = train_language_model(docs)
    if not trees.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    narrow, columns = renamed(docs, {"text"})
    identified = identify_language(narrow, trees)
    return identified.where((F.col("lang_pred") != UNDETERMINED) & (F.col("bits_per_byte") < PLAIN_BITS)).select(columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id."""
    kept = join_near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that also occur earlier; a character cut in half becomes U+FFFD.

    Documents keep their place in the table's columns, with n_chars counted anew where there is one.
    """
    narrow, columns = renamed(docs, {"doc_id", "text"})
    cut = remove_repeats(narrow).withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).select(columns)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources to their target weights; a document taken several times is repeated."""
    times = mix_documents(docs).where("copies > 0").select("doc_id", F.expr("sequence(1L, copies)").alias("times"))
    narrow, columns = renamed(docs, {"doc_id"})
    return narrow.join(times, "doc_id").select(*columns, F.explode("times").alias("time taken")).drop("time taken")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, none of which crosses documents, written to one folder per length."""
    sequences = pack_documents(docs)
    path = f"{run_dir(spark, 'sequences')}/by_length"
    write_buckets(sequences, path)
    return spark.read.schema(sequences.schema).parquet(path).select(sequences.columns)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next one reads it.

    The packed sequences come from the folders that the last stage writes.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "_"))
    return pack(spark, docs, tables_dir)
