"""Column profiling. All columns of a table are profiled in a single scan."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model.table import INT, TEXT, Field, Table


def profile_columns(
    df: DataFrame, table: Table, build_metrics: Callable[[Field], Mapping[str, Column]]
) -> DataFrame:
    """Return one row per column of `table`, with the aggregates and literals from `build_metrics`."""
    profiles = (
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            *(metric.alias(name) for name, metric in build_metrics(field).items()),
        )
        for field in table.fields
    )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def completeness_metrics(field: Field) -> dict[str, Column]:
    return {"row_count": F.count("*"), "null_count": F.count("*") - F.count(field.name)}


def describe(df: DataFrame, table: Table) -> DataFrame:
    """Return each column's schema metadata, row and null counts, and maximum string length."""

    def build_metrics(field: Field) -> dict[str, Column]:
        max_length = (
            F.max(F.length(field.name)) if field.data_type == TEXT else F.lit(None)
        )
        return {
            "ordinal": F.lit(table.fields.index(field) + 1),
            "data_type": F.lit(field.data_type.simpleString()),
            "declared_length": F.lit(field.length).cast(INT),
            "is_nullable": F.lit(not field.required),
            "default_value": F.lit(field.default).cast(TEXT),
            **completeness_metrics(field),
            "longest": max_length.cast(INT),
        }

    return profile_columns(df, table, build_metrics)
