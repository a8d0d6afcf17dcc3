"""Each job that SQL can state gives the same multiset of rows as its SQL.

The SQL runs in DuckDB over the raw tables, the job in Spark; both read the same
files, the small scale and the odd copy with NULLs and repeated keys.
"""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.sql import oracle_queries

from .conftest import diff, duck, rows, sql_rows

STATED = oracle_queries()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(STATED))
def test_job_matches_its_sql(spark, request, folder, name):
    source_dir = request.getfixturevalue(folder)
    got = rows(getattr(jobs, name)(spark, source_dir))
    want = sql_rows(duck(source_dir), STATED[name])
    assert got == want, diff(got, want)
