"""Rule-based quality filter whose cutoffs adapt to each language and source.

Every step is a DataFrame expression. Texts are measured in place (no explode,
so a very long text stays one row and nothing is shuffled), the measures of
each (lang, source) group go into mergeable KLL quantile sketches, and each
document is compared with the upper fence of its own group:

    fence = Q3 + FENCE_WIDTH * max(Q3 - Q1, least spread of the measure)

A group with fewer than ``min_group`` measured documents takes the merged
sketch of its language, and a small language the merged sketch of the corpus.

Defined results: a null or empty text has no words and fails the base rules;
null languages and sources form groups of their own; repeated rows are
measured and returned once each; an empty table gives an empty table; extra
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewave.operators.joins import stage

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
FENCE_WIDTH = 3.0
MIN_GROUP = 200
SKETCH_K = 800

# Measure: (expression over the text statistics, least spread assumed between the quartiles).
MEASURES = {
    "symbol_share": ("n_symbols / word_chars", 0.01),
    "repeat_share": ("n_repeat_words / n_words", 0.1),
    "dup_line_share": ("n_dup_lines / n_words", 0.01),
    "word_length": ("word_chars / n_words", 0.5),
}

# Words of the text that lie in a 3-word window occurring at least twice in it.
# ``s`` holds (window hash, position) sorted by hash, so equal windows are
# neighbours; ``p`` holds the start positions of repeated windows in order, and
# each start adds the words up to the next one, three at most. A one-element
# array around an expression makes the lambda evaluate it once.
REPEAT_WORDS = """
CASE WHEN size(array_distinct(windows)) = size(windows) THEN 0L ELSE
  transform(array(sort_array(transform(windows, (h, i) -> struct(h AS h, i AS i)))), s ->
    transform(array(sort_array(transform(
        filter(s, (x, j) -> x.h = get(s, j - 1).h OR x.h = get(s, j + 1).h), x -> x.i))), p ->
      aggregate(p, struct(0L AS n, -3 AS last),
        (acc, i) -> struct(acc.n + least(3, i - acc.last) AS n, i AS last), acc -> acc.n))[0])[0]
END
"""

WINDOWS = """
transform(array(transform(words, w -> xxhash64(w))), h ->
  CASE WHEN size(h) < 3 THEN cast(array() AS array<bigint>) ELSE
    zip_with(slice(h, 1, size(h) - 2),
             zip_with(slice(h, 2, size(h) - 2), slice(h, 3, size(h) - 2), (b, c) -> xxhash64(b, c)),
             (a, bc) -> xxhash64(a, bc)) END)[0]
"""
COUNTS = ["word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _distinct_excess(lines: Column) -> Column:
    return F.transform(F.array(lines), lambda a: F.size(a) - F.size(F.array_distinct(a)))[0]


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` plus the counts the rules use, one row per document.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words (words inside
    3-word windows that occur twice or more).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = docs.select(*keep, text.alias("text")).select(
        *keep,
        F.length(F.translate("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _distinct_excess(F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)))
        .cast("long")
        .alias("n_dup_lines"),
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
    )
    windowed = measured.select(
        *keep, *COUNTS[:-1], F.size("words").cast("long").alias("n_words"), F.expr(WINDOWS).alias("windows")
    )
    return windowed.select(*keep, "n_words", *COUNTS[:-1], F.expr(REPEAT_WORDS).cast("long").alias("n_repeat_words"))


def _fences(stats: DataFrame, min_group: int) -> DataFrame:
    """One row per (lang, source): the upper fence of every measure."""
    names = list(MEASURES)
    groups = stats.groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(m, F.lit(SKETCH_K)).alias(m) for m in names],
        F.count(F.lit(1)).alias("n"),
    )
    groups = stage(groups, "group_sketches")
    merged = [F.kll_merge_agg_double(m).alias(f"{m}_up") for m in names]
    by_lang = groups.groupBy("lang").agg(*merged, F.sum("n").alias("n_up"))
    overall = groups.agg(*merged, F.sum("n").alias("n_up"))

    def settled(df: DataFrame, wider: DataFrame, on: Column | None) -> DataFrame:
        """Replace the sketches of small groups by those of the wider group."""
        joined = df.join(wider, on, "left") if on is not None else df.crossJoin(F.broadcast(wider))
        small = F.col("n") < min_group
        return joined.select(
            *[c for c in ("lang", "source") if c in df.columns],
            *[F.when(small, F.col(f"{m}_up")).otherwise(F.col(m)).alias(m) for m in names],
            F.when(small, F.col("n_up")).otherwise(F.col("n")).alias("n"),
        )

    renamed = by_lang.withColumnRenamed("lang", "_lang")
    groups = settled(groups, renamed, F.col("lang").eqNullSafe(F.col("_lang")))
    # The corpus-wide sketch is a single row.
    groups = settled(groups, overall, None)

    def fence(m: str) -> Column:
        low = F.kll_sketch_get_quantile_double(F.col(m), F.lit(0.25))
        high = F.kll_sketch_get_quantile_double(F.col(m), F.lit(0.75))
        spread = F.greatest(high - low, F.lit(MEASURES[m][1]))
        # Two decimals: sketches are random in their last digits.
        return F.round(high + FENCE_WIDTH * spread, 2).alias(f"{m}_max")

    return groups.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *[fence(m) for m in names])


def apply_quality_rules(docs: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Judge every document: its statistics, base_failed, failed_rules and kept.

    ``docs`` has doc_id, text, lang and source. base_failed marks texts under
    MIN_WORDS words or with more than half of their words in repeated windows.
    The other texts define the adaptive fences; ``failed_rules`` names the
    measures beyond them, and ``kept`` is true when nothing failed.
    """
    keys = ["doc_id", "lang", "source"]
    stats = stage(text_statistics(docs, keys), "text_statistics")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = stats.withColumn("base_failed", base_failed).withColumns(
        {m: F.when(~F.col("base_failed"), F.expr(rule)) for m, (rule, _) in MEASURES.items()}
    )
    fences = _fences(stats.where(~F.col("base_failed")), min_group)
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    failed = F.filter(
        F.array(*[F.when(F.col(m) > F.col(f"{m}_max"), F.lit(m)) for m in MEASURES]), lambda m: m.isNotNull()
    )
    return (
        stats.join(fences, same_group, "left")
        .withColumn("failed_rules", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .select("doc_id", "n_words", *COUNTS, "base_failed", "kept", "failed_rules", "lang", "source", *MEASURES)
    )
