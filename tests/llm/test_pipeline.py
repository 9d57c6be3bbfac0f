"""Stages of the corpus pipeline. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from pricewave.llm.packing import pack_documents
from pricewave.operators.joins import stage


def test_texts_stay_if_no_language_is_known(spark, documents):
    docs = documents((1, "some words"), (2, None), (3, "12 + 3"), (4, "über"), (5, ""))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_sequences_are_written_by_length(spark, documents):
    docs = documents(*[(i, "word " * (37 * i)) for i in range(40)], (90, None))
    packed = corpus_pipeline.pack(spark, docs, "")
    assert packed.dtypes == pack_documents(docs).dtypes
    rows = packed.withColumn("file", F.input_file_name()).collect()
    assert len({r.length for r in rows}) == 11
    assert all(f"/length={r.length}/" in r.file and len(r.ids) == 4 * r.length for r in rows)
    assert sorted((r.doc_id, r.start, r.ids) for r in rows) == sorted((r.doc_id, r.start, r.ids) for r in pack_documents(docs).collect())


def test_stages_carry_every_column(spark, tmp_path):
    rng = random.Random(8)
    words = "the of and that with have this from they which would there their what about when were into them some".split()
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(40)]
    passage, before, after = (" ".join(rng.choice(words) for _ in range(n)) for n in (50, 60, 60))
    texts += [texts[0], f"{texts[1]} once more", f"{passage} {after}", f"{before} {passage}", None, "", "12 + 3", "\u4e00\u9fa5\u3400\u4dff" * 9]
    # The names that the stages' operators give to their own results.
    clashing = ["score", "lang_pred", "bits_per_byte", "kept", "removed", "n_bytes", "copies", "times", "size", "held_out", "class_id"]
    rows = [(i, text, "en" if i < 30 else None, "ab"[i % 2], len(text or ""), *[f"{c} {i}" for c in clashing]) for i, text in enumerate(texts)]
    columns = ["doc_id", "text", "lang", "source", "n_chars", *clashing]
    types = ["long", "string", "string", "string", "int", *["string"] * len(clashing)]
    docs = spark.createDataFrame(rows, ", ".join(map(" ".join, zip(columns, types, strict=True))))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply(spark, docs, str(tmp_path)), "documents")
        assert docs.columns == columns
        found = docs.collect()
        assert all([r[c] for c in clashing] == [f"{c} {r.doc_id}" for c in clashing] for r in found)
        kept[name] = {r.doc_id: r.text for r in found}
    assert kept["language"].keys() == set(range(44))
    assert kept["near duplicates"].keys() == set(range(44)) - {40, 41}
    assert kept["repeated passages"][43] == f"{before} "
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.where("start = 0").count() == len(found)


def test_empty_table_passes_all_stages(spark, documents, tmp_path):
    documents((1, "x")).where("false").selectExpr("*", "1 AS n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
