"""Helpers for building small test inputs and comparing results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tillcast.schemas import SNAPSHOT_SCHEMAS
from tillcast.session import create_local_dataframe
from tillcast.sources.retail_data import RetailData

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)
ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
}

# Rounded results may differ by one in the last decimal place.
COLUMN_TOLERANCES = {
    "adf_stat": 1e-6,
    "p_value": 1e-6,
    "intercept": 1e-4,
    "coef_x": 1e-4,
    "coef_y": 1e-4,
    "amplitude": 1e-4,
}


def collect_sorted_rows(df):
    """Collect the rows as plain tuples, sorted with nulls first."""
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def apply_column_function(spark, function, values, sql_type="string"):
    """Apply a column function to each value."""
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {sql_type}"
    )
    return [row[0] for row in df.select(function(df.value)).collect()]


def make_retail_data(spark, **tables):
    """Build ``RetailData`` from the given rows; omitted tables are empty."""
    return RetailData(
        lambda name: create_local_dataframe(
            spark, tables.get(name, []), SNAPSHOT_SCHEMAS[name]
        )
    )


def write_snapshot(folder, **tables):
    """Write the given rows as a Parquet snapshot; omitted tables are empty."""
    for name, ddl in SNAPSHOT_SCHEMAS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[sql_type])
            for column, sql_type in map(str.split, ddl.split(","))
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def write_files(folder, files):
    """Write text files under ``folder`` from a mapping of relative paths to lines."""
    for name, lines in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(target, method_name, after_calls=0):
    """Patch a method to raise ``SimulatedCrash`` after ``after_calls`` calls, and assert that the block raises it."""
    original, calls = getattr(target, method_name), []

    def crash_or_delegate(*args, **kwargs):
        if len(calls) >= after_calls:
            raise SimulatedCrash
        calls.append(method_name)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(target, method_name, crash_or_delegate)
        yield


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql, snapshot):
    with duckdb.connect() as connection:
        for name in SNAPSHOT_SCHEMAS:
            connection.read_parquet(f"{snapshot}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, snapshot, check_row_order=False):
    assert_tables_equal(df.toArrow(), run_sql(sql, snapshot), check_row_order)


def assert_tables_equal(actual, expected, check_row_order=False):
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    if not check_row_order:
        fields_floats_last = sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        sort_keys = [(field.name, "ascending") for field in fields_floats_last]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            atol = 1.01 * COLUMN_TOLERANCES.get(field.name, 1e-9)
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=atol,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(
                    pair
                    for pair in row_pairs
                    if pair[0][field.name] != pair[1][field.name]
                )
            )
