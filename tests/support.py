"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketpanel.queries.catalog import load_reference_queries
from marketpanel.sources.tables import REQUIRED_COLUMNS

SPECIFICATIONS = load_reference_queries()


def create_arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(create_arrow_table(ddl, rows), ddl)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return _sort_rows(map(tuple, df.collect()))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so rounding errors cannot misalign the compared rows."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (v is None, v) for v in (None if isinstance(v, float) else v for v in row)
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order. Only floats use ``tolerance``."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in pairs
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@cache
def _get_duckdb_connection(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in REQUIRED_COLUMNS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    return _get_duckdb_connection(data_dir).cursor().sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: Path, sql: str) -> list[tuple]:
    return _get_duckdb_connection(data_dir).cursor().sql(sql).fetchall()


def assert_matches_specification(
    df: DataFrame, data_dir: Path, query_name: str
) -> None:
    """Assert that ``df`` has the same columns, types and rows as the named reference query."""
    assert_equals_sql(df, data_dir, SPECIFICATIONS[query_name])


def assert_equals_sql(df: DataFrame, data_dir: Path, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    actual_schema = to_arrow_schema(df.schema)
    assert list(zip(actual_schema.names, actual_schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_rows(df, zip(*expected.to_pydict().values()))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark session configuration for the duration of the block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def scanned_paths(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the location of every file scan in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_execution_ids() -> list[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(0, status_store.executionsCount() - 200), 200
        )
        return [executions.apply(n).executionId() for n in range(executions.size())]

    baseline_id = max(get_recent_execution_ids(), default=-1)
    paths = []
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield paths
    for execution_id in (
        recent_id for recent_id in get_recent_execution_ids() if recent_id > baseline_id
    ):
        nodes = status_store.planGraph(execution_id).allNodes()
        descriptions = (nodes.apply(n).desc() for n in range(nodes.size()))
        paths += [
            text.partition("Location:")[2]
            for text in descriptions
            if "FileScan" in text
        ]


def count_shuffle_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    return _sum_shuffle_metric(df, "shuffleRecordsWritten")


def count_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total shuffle size in bytes, before compression."""
    return _sum_shuffle_metric(df, "dataSize")


def _sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    def sum_subtree(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = node.metrics().apply(metric).value() if name == "Exchange" else 0
        return node_value + sum(
            sum_subtree(children.apply(n)) for n in range(children.size())
        )

    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return sum_subtree(execution.executedPlan())
