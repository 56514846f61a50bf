"""Tests that each job with a reference SQL query matches it exactly on generated, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

import pytest
from pyspark.sql import DataFrameWriter

from flightstar.cli import discover_jobs
from flightstar.plain_sql import list_statement_names
from tests.compare import assert_same_table, get_expected_result

EXACT_JOBS = sorted(set(discover_jobs()) & list_statement_names())

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def find_slow_operators(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected test cases in a thread pool, since jobs on small tables spend most of their time waiting.

    Each future returns the job's result and the slow operators found in its result plan and write plans. Streaming
    queries write on their own threads, so slow operators from any streaming write count against every case.
    """
    streaming_operators = []
    write_operators = ContextVar("written", default=streaming_operators)
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        write_operators.get().extend(find_slow_operators(df))
        original_init(writer, df)

    def run_job(name, data_dir):
        write_operators.set(job_operators := [])
        result = discover_jobs()[name](spark, data_dir)
        return result.toArrow(), [
            *job_operators,
            *streaming_operators,
            *find_slow_operators(result),
        ]

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        patch.setattr(DataFrameWriter, "__init__", capture_plan)
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_JOBS)
@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(outcomes, request, name, tables):
    result, slow_operators = outcomes[name, tables].result()
    assert_same_table(
        result, get_expected_result(request.getfixturevalue(tables), name)
    )
    assert not slow_operators
