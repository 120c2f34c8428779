"""Shared test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from staywise.sources.batch_tables import BatchTable
from staywise.sources.schemas import TABLE_SCHEMAS
from staywise.sql_text import load_sql

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "struct<device:string,page_path:string>": pa.struct(
        {"device": pa.string(), "page_path": pa.string()}
    ),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def build_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table from partial records, parsing date and timestamp strings.

    IDs default to a sequence starting at 1, ``received_at`` to 2025-01-01 and all other columns to null.
    """
    columns = TABLE_SCHEMAS[table_name]
    parsers = {"timestamp": at, "date": date.fromisoformat}

    def build_row(row_number: int, record: Mapping) -> dict:
        assert set(record) <= set(columns), set(record) - set(columns)
        key_column = (
            "line_no" if table_name == "document_exports" else next(iter(columns))
        )
        row = {key_column: row_number, "received_at": "2025-01-01", **record}
        for column, data_type in columns.items():
            value = row.get(column)
            if isinstance(value, str) and data_type in parsers:
                row[column] = parsers[data_type](value)
            elif value is not None and data_type.startswith("decimal"):
                row[column] = Decimal(str(value))
        return row

    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [build_row(row_number, record) for row_number, record in enumerate(records, 1)],
        schema,
    )


def table(
    spark: SparkSession, table_name: str, columns: str = "", *rows: Sequence
) -> DataFrame:
    """Create an input DataFrame from tuples of values for the space-separated ``columns``."""
    return spark.createDataFrame(
        build_arrow_table(
            table_name, (dict(zip(columns.split(), row, strict=True)) for row in rows)
        )
    )


def write_snapshot(snapshot_dir: Path, records: Mapping[str, Iterable[Mapping]]) -> str:
    """Write a Parquet snapshot and return its path. Tables missing from ``records`` are written empty."""
    snapshot_dir.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, records.get(table_name, [])),
            snapshot_dir / f"{table_name}.parquet",
        )
    return str(snapshot_dir)


def append_table_file(
    snapshot_dir: Path, table_name: str, arrow_table: pa.Table
) -> None:
    """Append a Parquet file to a table directory in the snapshot."""
    table_dir = snapshot_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def crash_after_writing(folder_name: str) -> Iterator[None]:
    """Inject and expect a crash right after a batch is written to a table with ``folder_name`` as a path component."""
    original_write = BatchTable.write

    def write_then_crash(
        self: BatchTable, batch: str | int, rows: DataFrame
    ) -> DataFrame:
        written_df = original_write(self, batch, rows)
        if folder_name in Path(self.path).parts:
            raise SimulatedCrash("killed for the test")
        return written_df

    with patch.object(BatchTable, "write", write_then_crash), pytest.raises(
        Exception, match="killed for the test"
    ):
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query against a snapshot using DuckDB."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def expected(data_dir: str, query_name: str) -> pa.Table:
    """Return the result of one of the library's reference SQL queries."""
    return run_sql(data_dir, load_sql(query_name))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and casting timestamps to UTC."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected_rows: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, comparing doubles with a relative tolerance of 1e-9."""
    expected_rows = (
        collect_rows(expected_rows)
        if isinstance(expected_rows, DataFrame | pa.Table)
        else list(expected_rows)
    )
    actual_rows = collect_rows(actual)
    for got, want in zip(
        sorted(actual_rows, key=_sort_key),
        sorted(expected_rows, key=_sort_key),
        strict=False,
    ):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_tables_equal(actual: DataFrame | pa.Table, expected_table: pa.Table) -> None:
    """Assert that column names, column types and rows match."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"{_get_column_types(actual_table)} != {_get_column_types(expected_table)}"
    assert_rows_equal(actual_table, expected_table)


def _get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0]) for field in arrow_table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    values = [
        value.normalize() if isinstance(value, Decimal) else value for value in row
    ]
    non_float_values = [str(value) for value in values if not isinstance(value, float)]
    return non_float_values, [
        value for value in values if isinstance(value, float) and not math.isnan(value)
    ]


def _values_equal(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want
