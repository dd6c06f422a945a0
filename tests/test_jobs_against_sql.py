"""Compare every job that has an exact result with its reference SQL query, run in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from assetlife.plans import sql
from assetlife.plans.catalog import all_jobs
from tests.helpers import (
    LARGE_SCALE_CONFIG,
    assert_same_rows,
    configured,
    get_physical_plan,
    run_sql,
)

JOBS = all_jobs()
SQL_STATEMENTS = sql.get_statements()
CONF_BY_FIXTURE = {"small_tables": {}, "awkward_tables": LARGE_SCALE_CONFIG}


def check(spark, folder: str, name: str) -> None:
    result = JOBS[name](spark, folder)
    columns, expected = run_sql(folder, SQL_STATEMENTS[name])
    assert result.columns == columns
    assert_same_rows(result, expected)
    for slow_operator in ("CartesianProduct", "NestedLoop", "EvalPython"):
        assert slow_operator not in get_physical_plan(result)


@pytest.fixture(scope="module", params=CONF_BY_FIXTURE)
def checks(spark, request):
    """Yield a future per job check on one dataset. Small jobs mostly wait, so run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    with configured(spark, CONF_BY_FIXTURE[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        yield {
            name: pool.submit(check, spark, data_dir, name) for name in SQL_STATEMENTS
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(checks, name):
    checks[name].result()
