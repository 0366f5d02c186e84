"""Register a database's tables in the Spark catalog for SQL access."""

from __future__ import annotations

from collections.abc import Iterable

from tillhouse.functions.columns import sql_name, sql_text
from tillhouse.model.table import Table
from tillhouse.sources.database import Snapshot


def publish_namespace(
    database: Snapshot, namespace: str, tables: Iterable[Table]
) -> None:
    """Expose the current snapshot of each table to SQL as `namespace.table`.

    Each table is registered as a view over its files, and each view is replaced atomically.
    Publish again after a commit so that readers see the new data.
    """
    spark = database.spark
    location = database.folder.resolve("_catalog")
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {sql_name(namespace)} LOCATION {sql_text(location)}"
    )
    for table in tables:
        view_name = f"{sql_name(namespace)}.{sql_name(table.name)}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS {_build_select_sql(table, database.locations(table))}"
        )


def _build_select_sql(table: Table, paths: list[str]) -> str:
    if not paths:
        null_columns = (
            f"CAST(NULL AS {field.data_type.simpleString()}) AS {sql_name(field.name)}"
            for field in table.fields
        )
        return f"SELECT {', '.join(null_columns)} LIMIT 0"
    columns = ", ".join(map(sql_name, table.columns))
    return " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.{sql_name(path)}" for path in paths
    )
