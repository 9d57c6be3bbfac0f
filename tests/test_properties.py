"""Property tests over generated tables (all rows are made up by the generator)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricewave.operators.ordering import number_rows
from pricewave.operators.scaling import Ranges, scale_targets, unscale_targets

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot", None]), st.integers(min_value=0, max_value=9)),
    min_size=1,
    max_size=60,
)


@SLOW
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=9))
def test_numbering_equals_a_stable_rank(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, v long")
    got = number_rows(df, ["v"], ["g"], size_col="n", num_partitions=parts).collect()
    by_group: dict = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    seen: dict = {}
    for r in got:
        seen.setdefault(r["g"], []).append((r["pos"], r["v"], r["n"]))
    assert {g: len(v) for g, v in seen.items()} == {g: len(v) for g, v in by_group.items()}
    for g, items in seen.items():
        items.sort()
        assert [p for p, _, _ in items] == list(range(len(items)))
        assert [v for _, v, _ in items] == sorted(by_group[g])
        assert all(n == len(items) for _, _, n in items)


@SLOW
@given(
    values=st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=3, max_size=3),
    bounds=st.lists(
        st.tuples(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
                  st.floats(min_value=0.001, max_value=1e6, allow_nan=False)),
        min_size=3, max_size=3,
    ),
)
def test_unscale_inverts_scale(spark, values, bounds):
    ranges = Ranges(tuple(lo for lo, _ in bounds), tuple(lo + w for lo, w in bounds))
    df = spark.createDataFrame([(values,)], "y array<double>")
    (row,) = df.select(unscale_targets(scale_targets("y", ranges), ranges).alias("back")).collect()
    for a, b in zip(row["back"], values):
        assert abs(a - b) <= 1e-6 * max(1.0, abs(b))


@SLOW
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.text(min_size=1, max_size=6)), min_size=1, max_size=40))
def test_hash_split_is_disjoint_complete_and_order_free(spark, rows):
    from pricewave.operators.windows import hash_split

    df = spark.createDataFrame(rows, "crypto string, date string")
    once = {(r["crypto"], r["date"], r["split"]) for r in hash_split(df).collect()}
    shuffled = {(r["crypto"], r["date"], r["split"]) for r in hash_split(df.repartition(5).orderBy(F.rand(3))).collect()}
    assert once == shuffled
    assert {(c, d) for c, d, _ in once} == set(rows)
    assert len({(c, d) for c, d, _ in once}) == len(once)
