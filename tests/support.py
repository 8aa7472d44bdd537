"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from marketlens.definitions import render_sql_definition
from marketlens.sources.schemas import CSV_RECORDS, MODEL_TABLES, ORDER_UPDATES, Table

ALL_TABLES = (*MODEL_TABLES, ORDER_UPDATES, CSV_RECORDS)


def make_arrow_table(table: Table, rows: Sequence[Mapping | tuple]) -> pa.Table:
    """Build a table from dicts or column-ordered tuples. Missing columns are null; strings are cast to the column type."""
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    schema = to_arrow_schema(table.schema)
    columns = [
        pa.array([row.get(field.name) for row in row_dicts]).cast(field.type)
        for field in schema
    ]
    return pa.table(columns, schema=schema)


def make_df(
    spark: SparkSession, table: Table, rows: Sequence[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(folder: Path, **rows_by_table: Sequence[Mapping | tuple]) -> str:
    """Write each table's rows to a Parquet file in `folder`. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.pop(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def csv_records(files: Mapping[tuple[str, str], Sequence[bytes]]) -> list[tuple]:
    """Build `raw_csv_records` rows from records keyed by (table, file). Each file's first record is its header."""
    records = [
        (*key, record_no, raw)
        for key, content in files.items()
        for record_no, raw in enumerate(content)
    ]
    return [(record_id, *record) for record_id, record in enumerate(records, start=1)]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition against the tables in `data_dir`."""
    return run_sql(data_dir, render_sql_definition(name))


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_sorted_tuples(
    result: DataFrame | pa.Table | Sequence[tuple],
) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, sorting by non-float values and then by rounded floats."""
    rows = (
        result
        if isinstance(result, Sequence)
        else [tuple(row.values()) for row in collect_dicts(result)]
    )

    def sort_key(row: tuple) -> tuple:
        floats = [round(value, 6) for value in row if isinstance(value, float)]
        return (
            repr(["float" if isinstance(value, float) else value for value in row]),
            floats,
        )

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order. Floats are compared within `tolerance`, other values exactly."""
    if not isinstance(expected, Sequence):
        assert list(actual.schema.names) == list(expected.schema.names)

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return type(left) is type(right) and left == right

    actual = collect_sorted_tuples(actual)
    expected = collect_sorted_tuples(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(values_match, got, wanted)
        ), f"\n got    {got}\n wanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
