"""Which assets moved alike: correlations of daily returns between all assets, block against block.

Assets are dealt to blocks, and every pair of blocks is compared at once by a
matrix product over the calendar. A block is written once and read from the
shared folder by every task that needs it, so no copies are shuffled. Each pair
of blocks keeps an asset's best peers only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewave.operators.joins import stage

BLOCK_ASSETS = 512


def daily_returns(daily: DataFrame) -> DataFrame:
    """Per asset the days and values of its returns from one day with a close above 0 to the next."""
    by_day = Window.partitionBy("crypto").orderBy("day")
    closes = daily.where(F.col("close") > 0).select("crypto", F.unix_date("day").alias("day"), F.col("close").cast("double").alias("close"))
    moves = closes.withColumn("move", F.col("close") / F.lag("close").over(by_day) - 1).where(F.col("move").isNotNull())
    listed = moves.groupBy("crypto").agg(F.array_sort(F.collect_list(F.struct("day", "move"))).alias("moves"))
    return listed.select("crypto", F.col("moves.day").alias("days"), F.col("moves.move").alias("moves"))


def _by_day(block: pa.Scalar, first: int, last: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Names of a block's assets, their returns and the days they are held on: one row per asset, one column per day."""
    assets = block.values
    days, moves = (assets.field(name) for name in ("days", "moves"))
    row = np.repeat(np.arange(len(assets)), np.asarray(days.value_lengths()))
    day, move = (np.asarray(column.flatten()) for column in (days, moves))
    held = np.zeros((len(assets), last - first + 1))
    held[row, day - first] = 1.0
    values = np.zeros_like(held)
    values[row, day - first] = move
    return assets.field("crypto").to_pylist(), values, held


def _centred(values: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Returns less the asset's mean, so that little is lost when sums are subtracted; correlations stay the same.

    Returns that are all equal become exactly 0.
    """
    lowest, highest = (end(np.where(held > 0, values, away), 1) for end, away in ((np.min, np.inf), (np.max, -np.inf)))
    mean = np.clip(values.sum(1) / held.sum(1), lowest, highest)
    return (values - mean[:, None]) * held


def _sums_on_days_of(held: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of each row of ``values`` over the days of each row of ``held``; from running totals where no day is missing."""
    start, stop = held.argmax(1), held.shape[1] - held[:, ::-1].argmax(1)
    gaps = stop - start != held.sum(1)
    running = np.hstack([np.zeros((len(values), 1)), np.cumsum(values, 1)])
    sums = running[:, stop] - running[:, start]
    sums[:, gaps] = values @ held[gaps].T
    return sums


def _correlations(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of each row of ``a`` with each row of ``b``.

    Each side is (returns, held): one row per asset and one column per day, with
    returns of 0 on days that the asset lacks. The correlation is NaN where a side
    doesn't vary on the common days, or if there are fewer than ``min_days``.
    """
    (raw_x, held_x), (raw_y, held_y) = a, b
    x, y = _centred(raw_x, held_x), _centred(raw_y, held_y)
    n = np.rint(_sums_on_days_of(held_y, held_x))
    sum_x, sum_y = _sums_on_days_of(held_y, x), _sums_on_days_of(held_x, y).T
    spread_x = n * _sums_on_days_of(held_y, x**2) - sum_x**2
    spread_y = n * _sums_on_days_of(held_x, y**2).T - sum_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (n * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
    # An asset that hardly moved on the common days, beside its other days, drowns in rounding: look at the returns themselves.
    total_x, total_y = (x**2).sum(1)[:, None], (y**2).sum(1)
    faint = (spread_x <= 1e-4 * n * total_x) | (spread_y <= 1e-4 * n * total_y)
    for i, j in np.argwhere(faint & (total_x > 0) & (total_y > 0) & (n >= min_days)):
        common = (held_x[i] > 0) & (held_y[j] > 0)
        own, other = raw_x[i, common], raw_y[j, common]
        varied = np.ptp(own) > 0 and np.ptp(other) > 0
        found[i, j] = np.corrcoef(own, other)[0, 1] if varied else np.nan
    return n, np.where(n >= min_days, found, np.nan)


def _best_peers(names: list[str], peers: list[str], n: np.ndarray, found: np.ndarray, k: int) -> pa.Table:
    """The ``k`` best of ``peers``, which are in ascending order, for each of ``names``."""
    order = np.argsort(np.nan_to_num(-np.round(found, 9), nan=np.inf), axis=1, kind="stable")[:, :k]
    row = np.repeat(np.arange(len(names)), order.shape[1])
    known = ~np.isnan(found[row, order.ravel()])
    row, column = row[known], order.ravel()[known]
    columns = [pa.array(names, pa.string()).take(pa.array(row)), pa.array(peers, pa.string()).take(pa.array(column))]
    columns += [pa.array(found[row, column]), pa.array(n[row, column].astype("int64"))]
    return pa.table(columns, ["crypto", "peer", "correlation", "n_days"])


def most_correlated(returns: DataFrame, k: int = 5, min_days: int = 365, block_assets: int = BLOCK_ASSETS) -> DataFrame:
    """For each asset its ``k`` peers with the highest correlation over at least ``min_days`` common days.

    Correlations are compared to nine decimals, ties go to the smaller peer id.
    """
    count = max(1, -(-returns.count() // block_assets))
    dealt = returns.withColumn("block", F.pmod(F.xxhash64("crypto"), F.lit(count)).cast("int")).repartition(count, "block")
    assets = F.array_sort(F.collect_list(F.struct("crypto", "days", "moves")))
    days = F.min(F.array_min("days")).alias("first"), F.max(F.array_max("days")).alias("last")
    blocks = stage(dealt.groupBy("block").agg(assets.alias("assets"), *days), "blocks")
    own, other = (blocks.select(*[F.col(c).alias(f"{side}_{c}") for c in blocks.columns]) for side in ("own", "other"))
    # Every block meets every other one once, and itself.
    pairs = own.join(other, F.col("own_block") <= F.col("other_block"))

    def compare(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in batch.schema.names}
                first = min(row["own_first"].as_py(), row["other_first"].as_py())
                last = max(row["own_last"].as_py(), row["other_last"].as_py())
                names, *a = _by_day(row["own_assets"], first, last)
                peers, *b = _by_day(row["other_assets"], first, last)
                n, found = _correlations(a, b, min_days)
                if row["own_block"] == row["other_block"]:
                    np.fill_diagonal(found, np.nan)
                else:
                    yield from _best_peers(peers, names, n.T, found.T, k).to_batches()
                yield from _best_peers(names, peers, n, found, k).to_batches()

    best = pairs.mapInArrow(compare, "crypto string, peer string, correlation double, n_days long")
    ranked = Window.partitionBy("crypto").orderBy(F.round("correlation", 9).desc(), "peer")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "crypto", "rank", "peer", "correlation", "n_days"
    )
