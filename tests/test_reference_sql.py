"""Every job with a reference statement returns exactly what the statement returns.

The statements (``matchlake/operators/*.sql``) are written from the rules, not
from the Spark code, and run in DuckDB over the same landed tables.
"""

from __future__ import annotations

import pytest

from matchlake.operators.reference import reference_sql
from matchlake.plans import jobs

from .conftest import rows_of_duck, rows_of_spark

STATEMENTS = reference_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference(name, spark, sf001, duck):
    job = getattr(jobs, name)
    df = job(spark, sf001)
    expected = duck.sql(STATEMENTS[name])
    assert list(df.columns) == list(expected.columns)
    got, want = rows_of_spark(df), rows_of_duck(expected)
    assert len(got) == len(want)
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:3]
