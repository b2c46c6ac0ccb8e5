"""Helpers shared by the tests."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratecast.sources.datasets import SCHEMAS

_COMMIT_FAILPOINTS = {}
_CAPTURED_PLANS = ContextVar("plans", default=None)


def _make_arrow_table(schema, rows):
    schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or an input table name; missing fields are null."""
    return spark.createDataFrame(_make_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_dataset(folder, **tables):
    """Write a dataset from tuples and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def with_line_numbers(rows):
    """Prepend a 1-based ``line_no`` to each row."""
    return [(line_no, *row) for line_no, row in enumerate(rows, start=1)]


def collect_sorted_tuples(df):
    """Collect a DataFrame as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def physical_plan(df):
    """Return the current physical plan of a DataFrame without executing it."""
    return df._jdf.queryExecution().executedPlan().toString()


def executed_plan(df):
    """Execute a DataFrame and return the final plan chosen by adaptive query execution."""
    df.collect()
    return physical_plan(df)


def with_plan_capture(write):
    """Wrap a ``DataFrameWriter`` method to record the physical plan for :func:`written_plans`."""

    def record_and_write(writer, *args, **options):
        if (plans := _CAPTURED_PLANS.get()) is not None:
            plans.append(physical_plan(writer._df))
        write(writer, *args, **options)

    return record_and_write


@contextmanager
def written_plans():
    """Capture the plan of every non-streaming table write in the block, including scratch tables."""
    token = _CAPTURED_PLANS.set([])
    try:
        yield _CAPTURED_PLANS.get()
    finally:
        _CAPTURED_PLANS.reset(token)


def run_sql(query, data_dir):
    """Run a DuckDB query over a dataset and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def run_sql_to_pandas(query, data_dir):
    """Run a DuckDB query over a dataset and return a pandas DataFrame."""
    return run_sql(query, data_dir).to_pandas()


def assert_same_rows(actual, expected):
    """Assert that two pandas DataFrames have the same rows, ignoring row order and floating-point error."""

    def sort_rows(pdf):
        sort_columns = sorted(pdf.columns, key=lambda name: pdf[name].dtype.kind == "f")
        return pdf.loc[pdf.round(7).sort_values(sort_columns).index].reset_index(
            drop=True
        )

    pd.testing.assert_frame_equal(
        sort_rows(actual), sort_rows(expected), check_dtype=False, rtol=1e-9, atol=1e-10
    )


def assert_matches_sql(df, query, data_dir):
    """Assert that a DataFrame has the same columns, types and rows as the result of a DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual.to_pandas(), expected.to_pandas())


def with_commit_failpoints(commit):
    """Wrap ``CommitLog.commit`` to raise at the failpoints set by :func:`inject_commit_failure`."""

    def commit_or_fail(log, entry, follows):
        fail_after_commit = _COMMIT_FAILPOINTS.pop(
            (log.path, follows.get("version", 0) + 1), None
        )
        if fail_after_commit is not False:
            commit(log, entry, follows)
        if fail_after_commit is not None:
            raise RuntimeError("stopped by the test")

    return commit_or_fail


def inject_commit_failure(path, version, fail_after_commit=False):
    """Set a failpoint on one table version and return a context manager that expects the failure.

    The failure occurs just before the commit, or just after it if ``fail_after_commit`` is true.
    """
    _COMMIT_FAILPOINTS[str(path), version] = fail_after_commit
    return pytest.raises(Exception, match="stopped by the test")


@contextmanager
def started_together(request, test, check):
    """Run ``check`` concurrently for all selected cases of a parametrised test, as one small job leaves most cores idle.

    Yields a function that waits for the case with the given parameters and re-raises any exception from it.
    """
    cases = [
        item.callspec.params for item in request.session.items if item.function is test
    ]
    pool = ThreadPoolExecutor(6)
    futures = [pool.submit(check, **case) for case in cases]
    try:
        yield lambda **case: futures[cases.index(case)].result()
    finally:
        pool.shutdown(cancel_futures=True)
