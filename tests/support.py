"""Helpers for comparing results and building small test tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirhouse.definitions import build_definition_query
from weirhouse.sources.schemas import to_ddl, create_literal_table
from weirhouse.sources.tables import SCHEMAS

Rows = DataFrame | pa.Table | Sequence[tuple]


class SimulatedFailure(Exception):
    """Raised by tests to simulate a job failing mid-run."""


@contextmanager
def stopping(owner: object, name: str, on_call: int = 1) -> Iterator[None]:
    """Inject ``SimulatedFailure`` on the given call of a function or method and expect the block to raise it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == on_call:
            raise SimulatedFailure
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(owner, name, fail_on_nth_call)
        yield


def create_session(spark: SparkSession, spark_conf: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in spark_conf.items():
        session.conf.set(key, value)
    return session


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result."""
    return run_duckdb_query(build_definition_query(name), data_dir)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return conn.sql(sql).to_arrow_table()


def read_source_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def write_source(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write a source table to Parquet, filling missing columns with null."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(SCHEMAS[table_name])))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), data_dir / f"{table_name}.parquet"
    )


def create_source_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    schema = SCHEMAS[table_name]
    return create_literal_table(
        spark, ([row.get(name) for name in schema] for row in rows), schema
    )


def to_tuples(rows: Rows) -> list[tuple]:
    if isinstance(rows, Sequence):
        return list(rows)
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        actual, expected = _except_all(actual, expected), _except_all(expected, actual)
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(to_tuples(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra {actual_rows[len(expected_rows):][:3]}, missing {expected_rows[len(actual_rows):][:3]}"


def assert_matches_definition(
    actual: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql_definition(name, data_dir)
    assert table.column_names == expected.column_names
    with duckdb.connect() as conn:
        assert conn.from_arrow(table).types == conn.from_arrow(expected).types
    assert_rows(table, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def iter_plan_nodes(df: DataFrame) -> Iterator:
    """Execute the DataFrame and traverse its final physical plan, including AQE query stages."""

    def walk(node) -> Iterator:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    df = df.select("*")
    df.collect()
    return walk(df._jdf.queryExecution().executedPlan())


def count_files_scanned(df: DataFrame) -> int:
    return _sum_scan_metric(df, "numFiles")


def count_rows_scanned(df: DataFrame) -> int:
    return _sum_scan_metric(df, "numOutputRows")


def _sum_scan_metric(df: DataFrame, name: str) -> int:
    scans = (
        node
        for node in iter_plan_nodes(df)
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    )
    return sum(scan.metrics().apply(name).value() for scan in scans)


def _except_all(left: pa.Table, right: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        conn.register("these", left)
        conn.register("those", right)
        return conn.sql("FROM these EXCEPT ALL FROM those").to_arrow_table()


def _sort_key(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not _has_double(value)]), repr(row)


def _has_double(value: object) -> bool:
    return isinstance(value, float) or (
        isinstance(value, list) and any(map(_has_double, value[:1]))
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-12)
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return found == wanted
