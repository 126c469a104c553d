"""Helpers for building small test tables and comparing results."""

import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from inboxframe.plans import examples
from inboxframe.schemas import SCHEMAS
from inboxframe.session import settings

# Disable auto-broadcast and partition coalescing so small tables get large-table query plans.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def at(time_of_day, day="2024-01-01"):
    """Build a datetime on ``day``, e.g. ``at("09:30")``. Return None if no time is given."""
    return datetime.fromisoformat(f"{day} {time_of_day}") if time_of_day else None


def message(message_id, direction, phone, text, received_at, read_at=None):
    """Build a message log row with its status derived from ``read_at``."""
    status = "read" if read_at else None
    return (message_id, direction, phone, text, received_at, read_at, status, "phone")


def make_arrow_table(table_name, rows):
    """Build an Arrow table from tuples using the declared schema of ``table_name``."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(spark, table_name, rows):
    """Build a DataFrame from tuples using the declared schema of ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_data_folder(folder, **tables):
    """Append one Parquet file to each named table under ``folder`` and return the folder path."""
    for table_name, rows in tables.items():
        table_path = Path(folder) / f"{table_name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_path / f"{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def to_multiset(rows):
    """Convert a DataFrame or a list of rows to a multiset of tuples."""
    return Counter(map(tuple, rows if isinstance(rows, list) else rows.collect()))


def collect_column(df, column, order_by=None):
    """Collect one column into a list, optionally sorted by ``order_by``."""
    return [row[column] for row in (df.orderBy(order_by) if order_by else df).collect()]


def count_scanned_rows(df):
    """Execute a DataFrame and return the total number of rows output by its file scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "Scan" in leaf.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def query_duckdb(data_dir, sql):
    """Return a DuckDB relation for ``sql`` over the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        table_path = Path(data_dir) / f"{table_name}.parquet"
        if table_path.exists():
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_name)
    return connection.sql(sql)


def get_reference_sql(job):
    """Return the reference SQL for a job, or None if it has none."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def with_reference_params(job):
    """Return the job bound to the parameters that its reference SQL assumes."""
    return (
        vars(examples)[job.__name__]
        if callable(vars(examples).get(job.__name__))
        else job
    )


def assert_matches_sql(actual, data_dir, sql):
    """Assert that an Arrow table has exactly the columns, types and rows of the SQL result."""
    expected = query_duckdb(data_dir, sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual = to_multiset([row.values() for row in actual.to_pylist()])
    expected = to_multiset([row.values() for row in expected.to_pylist()])
    assert (
        actual == expected
    ), f"surplus: {actual - expected}\nmissing: {expected - actual}"


def run_cases_concurrently(request, test_func, run_case):
    """Call ``run_case`` concurrently on the parameter of each selected case of ``test_func``.

    Small Spark jobs spend most of their time waiting, so this is much faster than running them
    sequentially. Returns one future per parameter, so ``result()`` raises any exception in the
    corresponding test case.
    """
    cases = [item for item in request.session.items if item.function is test_func]
    parameters = [value for case in cases for value in case.callspec.params.values()]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {parameter: pool.submit(run_case, parameter) for parameter in parameters}
