"""Helpers for building test tables and collecting results for comparison."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.model.feeds import FEEDS
from tillhouse.model.shop import SHOP_TABLES
from tillhouse.model.table import Table
from tillhouse.model.warehouse import PERSISTENT_TABLES
from tillhouse.sources.database import Database

INPUT_TABLES = (*SHOP_TABLES, *PERSISTENT_TABLES, *FEEDS)

Rows = Iterable[Sequence | Mapping]


def create_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Create an Arrow table from tuples in column order or from dicts (missing keys become null)."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: Table | str, rows: Rows) -> DataFrame:
    spark_schema = (
        schema.schema if isinstance(schema, Table) else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(create_arrow_table(spark_schema, rows), spark_schema)


def write_tables(data_dir: Path, tables: Mapping[Table, Rows]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = create_arrow_table(table.schema, tables.get(table, []))
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def read_records(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return sort_rows(zip(*column_values))


def read_committed_rows(
    spark: SparkSession, root: str, table: Table, *columns: str
) -> list[tuple]:
    """Read a table's committed rows through a new `Database` instance."""
    return collect_sorted_rows(Database(spark, root).read(table), *columns)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows in any row order, with a tolerance for doubles."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    for got, wanted in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
