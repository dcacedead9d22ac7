"""Check that each job with a SQL statement matches DuckDB's result for it on sample, fuzzed and empty tables."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from quaywatch.catalog import table_jobs
from quaywatch.plans.portable_sql import load_portable_sql, find_sql_files
from tests.odd_tables import PRESERVED_COLUMNS, write_fuzzed_tables
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    settings,
    query_duckdb,
    write_tables,
)

JOBS_WITH_SQL = [name for name in table_jobs() if name in find_sql_files()]

# Results must not depend on any of these settings.
ALTERNATE_SPARK_SETTINGS = NO_BROADCASTS | {
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.shuffle.partitions": "3",
}


class Run(NamedTuple):
    rows: list[dict]
    plan: str
    expected: list[dict]


def run_selected_jobs(request, spark, data_dir: str) -> dict[str, Future[Run]]:
    """Run the jobs for all selected tests that use the requesting fixture. Small jobs finish much faster concurrently."""

    def run_job(name: str) -> Run:
        result_df = table_jobs()[name](spark, data_dir)
        expected = (
            query_duckdb(data_dir, load_portable_sql(name))
            if name in JOBS_WITH_SQL
            else []
        )
        return Run(collect_rows(result_df), get_physical_plan(result_df), expected)

    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    return run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def damaged_runs(request, spark, sample_dir, tmp_path_factory):
    with settings(spark, ALTERNATE_SPARK_SETTINGS):
        return run_selected_jobs(
            request,
            spark,
            write_fuzzed_tables(sample_dir, tmp_path_factory.mktemp("odd"), seed=1),
        )


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    return run_selected_jobs(
        request,
        spark,
        write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(PRESERVED_COLUMNS, ())
        ),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_duckdb_on_sample_tables(sample_runs, name):
    run = sample_runs[name].result()
    assert run.expected
    assert_same_rows(run.rows, run.expected)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", run.plan)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_duckdb_on_fuzzed_tables_with_alternate_settings(
    damaged_runs, name
):
    run = damaged_runs[name].result()
    assert_same_rows(run.rows, run.expected)


@pytest.mark.parametrize("name", table_jobs())
def test_job_handles_empty_tables(empty_runs, name):
    run = empty_runs[name].result()
    assert_same_rows(run.rows, run.expected)
