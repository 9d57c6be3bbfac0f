"""How published forecasts turned out: each one against the first live price once it came due."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewave.functions.parse import price_is_readable
from pricewave.operators.ordering import carry_forward
from pricewave.schemas import HORIZONS

DAY_US = 86_400_000_000


def followed_forecasts(reports: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Every published forecast with its due time, prediction, the live price it started from and the actual price.

    The actual price, null if there is none yet, is that of the same asset's first report row at or after
    the due time with a readable live price. Forecasts and prices of an asset
    are sorted into one sequence, newest first, and each forecast takes the
    last price before it, so no forecast is paired with more than one row. One
    asset's sequence may span many tasks.
    Copies of a report row count once.
    """
    live = F.when(price_is_readable("priceUsd"), F.trim("priceUsd").try_cast("double"))
    rows = reports.dropDuplicates(["id", "snapshot_offset", "snapshot_at"]).select(
        "id", "snapshot_offset", F.unix_micros("snapshot_at").alias("at"), live.alias("live"),
        *[report for _, _, report in HORIZONS],
    )
    # Horizon 0 is the live price itself, which serves as an actual price.
    entries = [F.struct(F.lit(0).alias("horizon"), F.col("at").alias("due"), F.col("live").alias("prediction"))]
    for days, _, report in HORIZONS:
        due = F.col("at") + F.lit(days * DAY_US)
        entries.append(F.struct(F.lit(days).alias("horizon"), due.alias("due"), F.col(report).alias("prediction")))
    timeline = rows.select("id", "snapshot_offset", "live", F.inline(F.array(*entries))).where(
        F.col("live").isNotNull() & F.col("prediction").isNotNull() & ~F.isnan("prediction")
    )
    newest_first = [F.col("due").desc(), (F.col("horizon") > 0).asc(), F.col("snapshot_offset").desc()]
    price = F.when(F.col("horizon") == 0, F.col("live"))
    return (
        carry_forward(timeline, newest_first, "id", price, "actual", num_partitions)
        .where(F.col("horizon") > 0)
        .select("id", "snapshot_offset", "horizon", F.timestamp_micros("due").alias("due_at"), "prediction", "actual", "live")
    )


def due_forecasts(reports: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """The followed forecasts that came due and have an actual price."""
    return followed_forecasts(reports, num_partitions).where(F.col("actual").isNotNull())


def track_record(scored: DataFrame) -> DataFrame:
    """Per asset and horizon: scored forecasts, their mean error and that of assuming an unchanged price."""
    return scored.groupBy("id", "horizon").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("prediction") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("live") - F.col("actual"))).alias("naive_mae"),
    )


def picks_return(forecasts: DataFrame, k: int = 5) -> DataFrame:
    """What each report's ``k`` most promising assets returned until each horizon, beside all its assets.

    The picks have the highest predicted rise, whatever came of it; ties go to
    the smaller id. Forecasts from a live price of 0 or less don't take part.
    """
    at = F.timestamp_micros(F.unix_micros("due_at") - F.col("horizon") * F.lit(DAY_US))
    rise = F.col("prediction") / F.col("live")
    report = Window.partitionBy("snapshot_offset", "snapshot_at", "horizon")
    # A report lists a few thousand assets at most.
    ranked = (
        forecasts.where(F.col("live") > 0)
        .withColumn("snapshot_at", at)
        .withColumn("rank", F.row_number().over(report.orderBy(rise.desc(), "id")))
        .withColumn("return", F.col("actual") / F.col("live") - 1)
    )
    returns = ranked.groupBy("snapshot_offset", "snapshot_at", "horizon").agg(
        F.avg(F.when(F.col("rank") <= k, F.col("return"))).alias("picks_return"), F.avg("return").alias("market_return")
    )
    return returns.where(F.col("market_return").isNotNull())


def usual_misses(scored: DataFrame, percents: tuple[int, int] = (10, 90), least: int = 10) -> DataFrame:
    """Per asset and horizon how far prices ended from their forecasts, as two percentiles, relative to the live price.

    The p-th percentile of n misses is the smallest that at least p percent of
    them don't exceed. Assets with fewer than ``least`` misses at a horizon have none.
    """
    misses = scored.where(F.col("live") > 0).withColumn("miss", (F.col("actual") - F.col("prediction")) / F.col("live"))
    group = Window.partitionBy("id", "horizon")
    # Sorted by miss within a group; the sort spills, so nothing of a group is held in memory.
    ranked = misses.select("id", "horizon", "miss", F.row_number().over(group.orderBy("miss")).alias("rank"))
    counted = misses.groupBy("id", "horizon").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    places = [F.ceil(F.col("n") * p / 100) for p in percents]
    chosen = ranked.join(counted, ["id", "horizon"]).where(F.col("rank").isin(*places))
    return chosen.groupBy("id", "horizon").agg(
        *[F.max(F.when(F.col("rank") == place, F.col("miss"))).alias(name) for place, name in zip(places, ("low", "high"))]
    )


def add_ranges(report: DataFrame, misses: DataFrame) -> DataFrame:
    """Add to each predicted price level the range in which past misses say the price should end up."""
    wide = misses.groupBy(F.col("id").alias("_id")).agg(
        *[
            F.max(F.when(F.col("horizon") == days, F.col(end))).alias(f"_{end}_{column}")
            for days, _, column in HORIZONS
            for end in ("low", "high")
        ]
    )
    live = F.col("priceUsd").try_cast("double")
    ranges = [
        (F.col(column) + live * F.col(f"_{end}_{column}")).alias(column.replace("pred", end))
        for _, _, column in HORIZONS
        for end in ("low", "high")
    ]
    return report.join(wide, F.col("id") == F.col("_id"), "left").select(*report.columns, *ranges)
