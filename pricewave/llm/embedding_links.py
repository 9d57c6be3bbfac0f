"""Near-duplicate embeddings by lattice hashing.

Vectors are scaled to length 1 and projected to 8 random dimensions, once per
table. The nearest E8 lattice point of a projection names its cell, and each
vector also enters the closest neighbouring cells, so that pairs on both sides
of a cell wall still meet. Vectors of one label that share a cell are compared
by cosine in double precision.

Links found that way give the components. Every component is then compared
within itself, which counts each vector's links completely and once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewave.llm.clusters import connected_components, links_in_groups
from pricewave.llm.lattice import nearest_cells
from pricewave.operators.joins import stage

MIN_COSINE = 0.98
# With these, pairs at the least cosine share a cell in more than 99.9% of cases.
TABLES = 6
PROBES = 1
CELL = 0.4
PART_ROWS = 512


def _unit_vectors(embeddings: pa.Array) -> np.ndarray:
    values = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = values.reshape(len(embeddings), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def lattice_cells(vectors: DataFrame, tables: int = TABLES, probes: int = PROBES, seed: int = 0) -> DataFrame:
    """id, embedding and cell, one row per vector, table and probed cell."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column("embedding")).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                some = batch.take(pa.array(rows))
                unit = _unit_vectors(some.column("embedding"))
                rng = np.random.default_rng([seed, int(size)])
                # Same label and number of dimensions: others never share a cell.
                base = some.column("label").to_numpy(zero_copy_only=False).astype(np.int64) * 4099 + int(size)
                for table in range(tables):
                    directions = np.linalg.qr(rng.normal(size=(max(8, int(size)), 8)))[0][: int(size)]
                    points = nearest_cells(unit @ directions * (np.sqrt(size / 8) / CELL), probes)
                    weights = rng.integers(-(2**62), 2**62, 8)
                    cells = (2 * points).astype(np.int64) @ weights + (base * 1_000_003 + table)[:, None] * 0x9E3779B97F4A7
                    for probe in range(cells.shape[1]):
                        columns = [some.column("id"), some.column("embedding"), pa.array(cells[:, probe])]
                        yield pa.RecordBatch.from_arrays(columns, ["id", "embedding", "cell"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("id", "embedding", "label").mapInArrow(assign, f"id long, embedding {kind}, cell long")


def link_embeddings(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``embeddings`` has vec_id (unique), embedding and label. Vectors link when
    their labels are equal and their cosine is at least ``min_cosine``.
    component_id is the smallest vec_id reachable by links, and kept marks
    that vector. Null labels and vectors that are null, empty, zero or hold
    null or non-finite components link with nothing and are kept. Vectors of
    different sizes never link. An empty table gives an empty table; extra
    columns are ignored.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = embeddings.where(F.col("label").isNotNull() & finite & F.exists(value, lambda x: x != 0))
    vectors = usable.select(F.col("vec_id").alias("id"), "embedding", "label")

    def linked(column: pa.Array) -> np.ndarray:
        unit = _unit_vectors(column)
        return unit @ unit.T >= min_cosine

    weight = F.lit(1).cast("long").alias("weight")
    found = links_in_groups(lattice_cells(vectors).select("*", weight), "cell", "embedding", linked, PART_ROWS)
    components = stage(connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))), "components")
    grouped = vectors.join(components, "id").select("id", "component", "embedding", weight)
    counts = links_in_groups(grouped, "component", "embedding", linked, PART_ROWS).groupBy("id").agg(F.sum("n_links").alias("n"))
    return (
        embeddings.select("vec_id")
        .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .join(counts.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )
