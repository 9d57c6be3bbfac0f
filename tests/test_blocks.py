"""Samples cut from blocks equal samples cut from single rows. All prices are made up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricewave.operators import blocks as B
from pricewave.operators.clean import typed_rows
from pricewave.operators.windows import cut_samples, series_positions

KEYS = ["crypto", "split"]


@pytest.mark.parametrize("batch_rows", [7, 100, 10_000])
def test_samples_across_blocks_equal_samples_of_rows(spark, batch_rows):
    rng = np.random.default_rng(5)
    rows = [
        (f"coin-{a}", "train" if i % 3 else "test", f"2025-01-01T00:{i // 60:02d}:{i % 60:02d}.{(i * 7) % 1000:03d}Z", float(np.float32(rng.random())), 1735689600.0 + i, float(a))
        for a, n in enumerate((10, 90, 92, 400))
        for i in range(n)
    ]
    clean = spark.createDataFrame(rows, "crypto string, split string, date string, priceUsd double, timestamp double, crypto_index double")
    clean = clean.withColumn("priceUsd", F.col("priceUsd").cast("float"))
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, batch_rows)
    try:
        blocks = B.link_blocks(B.lay_out_blocks(clean.withColumn("ms", B.instant_ms()), KEYS), KEYS)
        blocks = blocks.join(clean.select("crypto", "crypto_index").distinct(), "crypto")

        def samples(found):
            for row, x, y in found:
                first = [row["start"] + i for i in range(len(x))]
                yield pa.RecordBatch.from_pydict({"crypto": [row["crypto"]] * len(x), "split": [row["split"]] * len(x), "i": pa.array(first, pa.int32()), "x": list(x), "y": list(y)})

        schema = "crypto string, split string, i int, x array<double>, y array<double>"
        got = B.map_block_samples(blocks, samples, schema, [*KEYS, "start"]).collect()
        ranges = {r.crypto: r for r in B.sample_ranges(blocks.where("split = 'train'")).collect()}
    finally:
        spark.conf.set(batch, before)
    expected = cut_samples(series_positions(clean, KEYS), KEYS).select(*KEYS, "window_idx", F.flatten("x"), "y").collect()
    assert len(got) > 200 and sorted(map(tuple, got)) == sorted(map(tuple, expected))
    for asset, found in ranges.items():
        steps = np.array([r[3] for r in expected if r.crypto == asset and r.split == "train"]).reshape(-1, 3)
        assert found.m == len(steps) / 30
        assert [found.timestamp__lo, found.priceUsd__lo] == steps.min(0)[1:].tolist()
        assert [found.timestamp__hi, found.priceUsd__hi] == steps.max(0)[1:].tolist()


def test_price_tables_are_parsed_after_their_rows_are_dealt(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [(f"coin-{a}", f"2025-{1 + i // 28:02d}-{1 + i % 28:02d}T00:00:00.{i % 7:03d}Z", str(rng.random())) for a in range(9) for i in range(150)]
    # Made-up dirt: unreadable texts, nulls, a repeated row and a second price for the same instant.
    rows += [("coin-1", "2025-02-30T00:00:00.000Z", "1"), ("coin-1", None, "1"), ("coin-2", "2025-01-05T00:00:00.000Z", "n/a"), ("coin-2", "2025-01-05T00:00:00.000Z", None)]
    rows += [rows[200], (*rows[200][:2], " 7.5")]
    spark.createDataFrame(rows, "crypto string, date string, priceUsd string").write.parquet(f"{tmp_path}/prices")
    history = spark.read.parquet(f"{tmp_path}/prices")
    typed = B.typed_in_order(history)
    before_shuffle = typed._jdf.queryExecution().executedPlan().toString().split("Exchange rangepartitioning")[1]
    assert "RLIKE" not in before_shuffle and "try_cast" not in before_shuffle
    columns = ["crypto", "date", "priceUsd", "timestamp"]
    expected = typed_rows(history).select(*columns).collect()
    assert len(expected) == 9 * 150 + 2 and sorted(map(tuple, typed.select(*columns).collect())) == sorted(map(tuple, expected))

    blocks = B.lay_out_blocks(typed.withColumn("ms", B.instant_ms()), ["crypto"]).orderBy("block").collect()
    found = [(b.crypto, t, p) for b in blocks for t, p in zip(b.timestamps, b.prices)]
    assert found == [(r.crypto, r.timestamp, r.priceUsd) for r in sorted(expected)]
