"""Test helpers for comparing results with SQL definitions and with each other."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4
from unittest.mock import patch

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from gridtide.definitions import get_sql_definition
from gridtide.sources.keyed_table import KeyedTable
from gridtide.sources.outputs import from_records

FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def table(spark: SparkSession, schema: str, *rows) -> DataFrame:
    """Create a DataFrame from tuples, or from scalars for a single-column schema."""
    names = StructType.fromDDL(schema).names
    records = [dict(zip(names, row if len(names) > 1 else [row])) for row in rows]
    return from_records(spark, records, schema)


def values(df: DataFrame, column=None) -> list:
    """Collect the values of one column, in row order."""
    return (df if column is None else df.select(column)).toArrow().column(0).to_pylist()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, as `explain` would print it."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no cross joins or row-at-a-time Python UDFs."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    forbidden_nodes = [node for node in FORBIDDEN_PLAN_NODES if node in plan]
    assert not forbidden_nodes, f"{', '.join(forbidden_nodes)} in\n{plan}"


@contextmanager
def checked_plans() -> Iterator[None]:
    """Apply `assert_scalable` to every table that is materialized, stored or upserted."""
    original_write = DataFrameWriter.parquet

    def check_and_write(self: DataFrameWriter, *args, **kwargs) -> None:
        assert_scalable(self._df)
        original_write(self, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", check_and_write):
        yield


def lose_shuffle_outputs(spark: SparkSession) -> None:
    """Unregister all shuffle map outputs to simulate the loss of every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def run_selected_concurrently(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run`` with the ``name`` parameter of each selected test that uses the fixture.

    Calls run under `checked_plans`, and concurrently because small jobs mostly wait.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with checked_plans(), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run, name) for name in names}


def run_sql(data_dir: str, statement: str) -> pd.DataFrame:
    """Run a DuckDB statement against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table().to_pandas()


def run_sql_definition(data_dir: str, name: str) -> pd.DataFrame:
    """Run the named SQL definition in DuckDB and return the result."""
    return run_sql(data_dir, get_sql_definition(name))


def assert_same_rows(
    actual: DataFrame | pd.DataFrame, expected: DataFrame | pd.DataFrame
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        to_pandas(df) if isinstance(df, DataFrame) else df for df in (actual, expected)
    )
    assert list(actual.columns) == list(expected.columns)
    sort_keys = sorted(actual.columns, key=lambda name: actual[name].dtype.kind == "f")
    actual, expected = (
        df.sort_values(sort_keys, ignore_index=True) for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-8, atol=1e-8)


@contextmanager
def stopped_before(table_name: str, load: int) -> Iterator[None]:
    """Inject a failure before ``load`` is upserted into the table; expect the block to raise."""
    original_upsert = KeyedTable.upsert

    def upsert_or_fail(self: KeyedTable, load_id: int, df: DataFrame) -> DataFrame:
        if self.path.endswith(f"/{table_name}") and load_id == load:
            raise InterruptedError("stopped by the test")
        return original_upsert(self, load_id, df)

    with patch.object(KeyedTable, "upsert", upsert_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def jobs_run(spark):
    """Yield a list that is filled on exit with per-stage task counts for each job in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        task_counts.append(
            [
                stage.numTasks
                for stage in map(tracker.getStageInfo, job.stageIds)
                if stage
            ]
        )
