"""Every job with a DuckDB statement of its result must return exactly those rows."""

from __future__ import annotations

import pytest

from compare import diff, duck_connection
from pricewave.plans import expected_sql, market_jobs
from pricewave.streaming import jobs as stream_jobs


def _job(name):
    return getattr(market_jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(expected_sql.ORACLES))
def test_job_matches_sql(spark, data_dir, tables, name):
    folder = str(data_dir / tables)
    got = _job(name)(spark, folder).collect()
    expected = duck_connection(folder).execute(expected_sql.ORACLES[name]).fetchall()
    problem = diff(got, expected, digits=6 if name == "describe_history" else 9)
    assert not problem, problem
