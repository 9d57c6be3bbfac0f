"""Min-max ranges of model inputs and targets, and the scaling expressions.

Ranges are global aggregates computed map-side; only their handful of numbers
reach the driver, where they become literals in the scaling expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewave.schemas import FEATURES, N_IN, N_OUT


@dataclass(frozen=True)
class Ranges:
    """Per-position min and max, e.g. one pair per feature or per horizon."""

    lo: tuple[float, ...]
    hi: tuple[float, ...]

    def to_rows(self, kind: str) -> list[tuple[str, int, float, float]]:
        return [(kind, i, lo, hi) for i, (lo, hi) in enumerate(zip(self.lo, self.hi))]


def step_ranges_frame(rows: DataFrame) -> DataFrame:
    """Min and max of each feature over the given step rows, one row per feature."""
    aggs = []
    for f in FEATURES:
        v = F.col(f).cast("double")
        aggs += [F.min(v).alias(f"{f}__lo"), F.max(v).alias(f"{f}__hi")]
    wide = rows.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__lo`, `{f}__hi`" for f in FEATURES)
    return wide.select(F.expr(f"stack({len(FEATURES)}, {stack}) as (feature, lo, hi)"))


def collect_ranges(frame: DataFrame, key: str, keys: list) -> Ranges:
    """Bring a ranges frame (at most a few dozen rows) to the driver, in key order."""
    found = {r[key]: (r["lo"], r["hi"]) for r in frame.collect()}
    lo = tuple(float(found[k][0]) if k in found and found[k][0] is not None else 0.0 for k in keys)
    hi = tuple(float(found[k][1]) if k in found and found[k][1] is not None else 0.0 for k in keys)
    return Ranges(lo, hi)


def feature_ranges(rows: DataFrame) -> Ranges:
    """Feature ranges over the given step rows, brought to the driver."""
    return collect_ranges(step_ranges_frame(rows), "feature", FEATURES)


def input_rows_of_samples(positioned: DataFrame, n_in: int = N_IN, n_out: int = N_OUT) -> DataFrame:
    """Rows that fall inside at least one sample's input window (no sample arrays built)."""
    return positioned.where(
        (F.col("n") >= n_in + n_out + 1) & (F.col("pos") <= F.col("n") - F.lit(n_out + 2))
    )


def target_ranges_frame(positioned: DataFrame, n_in: int = N_IN, n_out: int = N_OUT) -> DataFrame:
    """Min and max of y[pos] for pos 1..n_out over all samples, from the rows themselves.

    Row p of a series of n rows is target h of sample p - n_in - h + 1, which
    exists for h in [max(1, p - n + n_out + 2), min(n_out, p - n_in + 1)]. Each
    row is expanded to those h only and aggregated map-side, instead of
    materialising every sample's target array. Rows in the middle of a series
    are targets at every h: they count once, as 0, and are expanded afterwards.
    """
    p, n = F.col("pos"), F.col("n")
    h_lo = F.greatest(F.lit(1), p - n + F.lit(n_out + 2))
    h_hi = F.least(F.lit(n_out), p - F.lit(n_in - 1))
    rows = positioned.where((n >= n_in + n_out + 1) & (h_lo <= h_hi))
    every = (h_lo == 1) & (h_hi == n_out)
    exploded = rows.select(
        F.explode(F.when(every, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(h_lo, h_hi))).alias("pos"),
        F.col("priceUsd").cast("double").alias("v"),
    )
    ends = exploded.groupBy("pos").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    all_pos = F.sequence(F.lit(1).cast("long"), F.lit(n_out).cast("long"))
    ends = ends.select(F.explode(F.when(F.col("pos") == 0, all_pos).otherwise(F.array("pos"))).alias("pos"), "lo", "hi")
    return ends.groupBy("pos").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).select(
        F.col("pos").cast("int").alias("pos"), "lo", "hi"
    )


def target_ranges(positioned: DataFrame, n_out: int = N_OUT) -> Ranges:
    """Per-position target ranges over all samples, brought to the driver."""
    return collect_ranges(target_ranges_frame(positioned), "pos", list(range(1, n_out + 1)))


def _span(lo: float, hi: float) -> float:
    return hi - lo


def scale_steps(x: Column | str, ranges: Ranges) -> Column:
    """(v - lo) / (hi - lo) per feature of every step; a zero range scales to 0."""
    x = F.col(x) if isinstance(x, str) else x
    lo = F.array(*[F.lit(v) for v in ranges.lo])
    span = F.array(*[F.lit(_span(a, b)) for a, b in zip(ranges.lo, ranges.hi)])
    return F.transform(
        x,
        lambda s: F.transform(
            s, lambda v, f: F.when(span[f] == 0, F.lit(0.0)).otherwise((v - lo[f]) / span[f])
        ),
    )


def scale_targets(y: Column | str, ranges: Ranges) -> Column:
    """Scale each target position by its own range; a zero range scales to 0."""
    y = F.col(y) if isinstance(y, str) else y
    lo = F.array(*[F.lit(v) for v in ranges.lo])
    span = F.array(*[F.lit(_span(a, b)) for a, b in zip(ranges.lo, ranges.hi)])
    return F.transform(
        y, lambda v, h: F.when(span[h] == 0, F.lit(0.0)).otherwise((v - lo[h]) / span[h])
    )


def unscale_targets(s: Column | str, ranges: Ranges) -> Column:
    """v * (hi - lo) + lo per target position, unclipped."""
    s = F.col(s) if isinstance(s, str) else s
    lo = F.array(*[F.lit(v) for v in ranges.lo])
    span = F.array(*[F.lit(_span(a, b)) for a, b in zip(ranges.lo, ranges.hi)])
    return F.transform(s, lambda v, h: v * span[h] + lo[h])


def unscale_global(s: Column | str, lo: float, hi: float) -> Column:
    """v * (hi - lo) + lo with one range for every position."""
    s = F.col(s) if isinstance(s, str) else s
    return F.transform(s, lambda v: v * F.lit(hi - lo) + F.lit(lo))


def ranges_frame(spark, ranges: Ranges, kind: str) -> DataFrame:
    """Ranges as a (kind, pos, lo, hi) table, for saving with a model."""
    return spark.createDataFrame(ranges.to_rows(kind), "kind string, pos int, lo double, hi double")
