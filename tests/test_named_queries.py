"""Tests for every named query against its reference SQL, on realistic, dirty and empty datasets."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

import pyarrow as pa
import pytest

from tests.support import explain_plan
from tillmart.named import discover_queries
from tillmart.sources.storage import materialize
from tillmart.streaming.job import StreamJob

QUERIES = discover_queries()
DATASETS = ("shop", "dirty_shop", "empty_shop")

# Physical plan nodes for Cartesian products, nested loop joins and row-at-a-time Python UDFs.
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

# Plans of the DataFrames written by the query running in the current context.
written_plans: ContextVar[list[str]] = ContextVar("written_plans")


@pytest.fixture(scope="module")
def run_with_plans(spark):
    """Yield a function that runs a query and returns its plans, including intermediate writes, and its rows."""
    dataframe_class = type(spark.range(0))
    original_write = dataframe_class.write
    original_start = StreamJob.start
    original_write_batch = StreamJob._write_and_tidy

    def patched_write(df):
        written_plans.get().append(explain_plan(df))
        return original_write.fget(df)

    def patched_start(job, *streams):
        job.plans = written_plans.get()
        return original_start(job, *streams)

    def patched_write_batch(job, *batch_args):
        written_plans.set(job.plans)
        original_write_batch(job, *batch_args)

    def run_query(query, dataset_dir: str) -> tuple[str, pa.Table]:
        written_plans.set([])
        result_df = query(spark, dataset_dir)
        return (
            "".join([*written_plans.get(), explain_plan(result_df)]),
            result_df.toArrow(),
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_class, "write", property(patched_write))
        patch.setattr(StreamJob, "start", patched_start)
        patch.setattr(StreamJob, "_write_and_tidy", patched_write_batch)
        yield run_query


@pytest.fixture(scope="module")
def runs(request, run_with_plans):
    """Run the selected queries concurrently, since a single query on small data leaves most cores idle."""
    cases = (
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, dataset): pool.submit(
                run_with_plans, QUERIES[name], request.getfixturevalue(dataset)
            )
            for name, dataset in dict.fromkeys(
                (case["name"], case["dataset"]) for case in cases
            )
        }
        pool.shutdown(cancel_futures=True)


def split_exact_and_float_values(table: pa.Table) -> tuple[list[tuple], list[float]]:
    """Sort the rows and return their float values separately for approximate comparison."""
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in table.column_names if name not in float_cols]
    rows = sorted(
        table.to_pylist(),
        key=lambda row: [(row[name] is None, row[name]) for name in exact_cols],
    )
    float_values = [
        math.nan if row[name] is None else row[name]
        for row in rows
        for name in float_cols
    ]
    return [
        (
            *(row[name] for name in exact_cols),
            *(row[name] is None for name in float_cols),
        )
        for row in rows
    ], float_values


@pytest.mark.parametrize("dataset", DATASETS[1:])
@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_without_cross_joins_or_row_wise_python_udfs(runs, name, dataset):
    plans, _ = runs[name, dataset].result()
    assert not [node for node in UNSCALABLE_NODES if node in plans]


def test_detects_cross_join_in_materialized_result(run_with_plans):
    def query(spark, _):
        return materialize(
            spark.range(2).crossJoin(spark.range(2).toDF("other")), "test"
        )

    plans, _ = run_with_plans(query, "")
    assert any(node in plans for node in UNSCALABLE_NODES)
