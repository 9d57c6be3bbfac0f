"""Whole texts as flat byte arrays, so that NumPy works on many documents at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text handled in one go; a longer text is handled alone.
BLOCK_BYTES = 1 << 20
LINE_BREAK = 10


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (or binary values) in a row, and the bounds of each in them; nulls are empty."""
    array = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``flat_bytes`` of successive groups of whole texts of about BLOCK_BYTES each."""
    flat, bounds = flat_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1)
        yield flat[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def padded(flat: np.ndarray, bounds: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``pad`` line breaks before every text; also return the text number of every byte, pads included."""
    lengths = np.diff(bounds)
    owner = np.repeat(np.arange(len(lengths)), lengths + pad)
    out = np.full(len(owner), LINE_BREAK, np.uint8)
    out[np.arange(len(flat)) + pad * (np.repeat(np.arange(len(lengths)), lengths) + 1)] = flat
    return out, owner


def with_text_columns(
    df: DataFrame, fields: list[T.StructField], compute: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """Append columns computed from the ``text`` column; columns of the same names are replaced."""
    names = [f.name for f in fields]
    df = df.drop(*names)
    schema = T.StructType(df.schema.fields + fields)
    at = df.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = [*batch.columns, *compute(batch.column(at))]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *names])

    return df.mapInArrow(run, schema)


def bounded_sample(rows: DataFrame, group: str, per_group: int) -> DataFrame:
    """A repeatable sample of about ``per_group`` rows for each value of ``group``, drawn by doc_id.

    Smaller groups are taken whole. One row per group is counted, so no group
    is sorted or gathered in a task.
    """
    counts = rows.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_n"))
    share = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), F.col("doc_id")), 33) / F.lit(2.0**31)
    return (
        rows.join(counts, F.col(group) == F.col("_group"))
        .where(share * F.col("_n") < per_group)
        .drop("_group", "_n")
    )
