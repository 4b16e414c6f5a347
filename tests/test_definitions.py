"""Check that every job with a SQL definition returns the same rows as that SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import to_multiset, sql
from tillwatch.catalog import discover_jobs
from tillwatch.definitions import list_definition_names, get_definition

JOBS = discover_jobs()
DEFINED_BY = {name: name for name in JOBS if name in list_definition_names()} | {
    "stream_deduplicate_transactions": "distinct_transactions",
    "stream_different_cities": "rule_different_cities",
    "stream_selection_amount": "rule_selection_amount",
}


@pytest.fixture(scope="module")
def results(request, spark, strained, small_tables, odd_tables, empty_tables):
    """Yield futures for each selected case's input directory and result. The jobs are small, so they run concurrently."""
    inputs = {
        "sample": (spark, small_tables),
        "odd": (strained, odd_tables),
        "empty": (spark, empty_tables),
    }

    def run_job(job: str, data: str):
        result_df = JOBS[job](*inputs[data])
        return inputs[data][1], result_df.columns, to_multiset(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=3)
    yield {
        (case["job"], case["data"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("job", DEFINED_BY)
def test_job_matches_sql_definition(results, job, data):
    data_dir, columns, rows = results[job, data].result()
    expected = sql(data_dir, get_definition(DEFINED_BY[job]))
    assert columns == [column for column, *_ in expected.description]
    assert rows == to_multiset(expected.fetchall())
    assert rows or data != "odd", "the odd tables must give every job something to find"
