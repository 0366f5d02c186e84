"""Classes for declaring table schemas: column types, lengths, defaults and primary keys."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TEXT_LIST = ArrayType(TEXT)
TIMESTAMP = TimestampNTZType()

MONEY = DecimalType(10, 2)
# Wide enough for any 32-bit quantity times any price.
LINE_VALUE = DecimalType(20, 2)
MONEY_SUM = DecimalType(38, 2)


class SchemaMismatch(ValueError):
    """Raised when a DataFrame or file does not match its table's declared schema."""


@dataclass(frozen=True)
class Field:
    """A column definition. `required` and `length` are enforced by rule checks, not by Parquet."""

    name: str
    data_type: DataType
    required: bool = False
    length: int | None = None
    default: str | int | bool | None = None


@dataclass(frozen=True)
class Partitioning:
    """A partition column that `derive` computes from `column`. It is hidden from readers."""

    name: str
    data_type: DataType
    column: str
    derive: Callable[[Column], Column]

    @property
    def value(self) -> Column:
        return self.derive(F.col(self.column))


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns, partitioning and sort order within files.

    `key` is the primary key column, if there is one.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def extended(self, *fields: Field, **overrides) -> Table:
        """Return a copy with extra columns, which read as null for stored rows that lack them."""
        return replace(self, fields=self.fields + fields, **overrides)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df` by name and cast them to their declared types.

        Missing columns are filled with their default, or null. Explicit nulls are preserved.
        """
        input_columns = set(df.columns)

        def resolve_column(field: Field) -> Column:
            if field.name in input_columns:
                return F.col(field.name)
            if field.required and field.default is None:
                raise SchemaMismatch(f"{self.name} requires the column {field.name}")
            return F.lit(field.default)

        return df.select(
            *(
                resolve_column(field).cast(field.data_type).alias(field.name)
                for field in self.fields
            )
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Repartition `df` so that output files are evenly sized with non-overlapping ranges."""
        partition_cols = [self.partitioning.value] if self.partitioning else []
        range_cols = [*partition_cols, *self.sort_by]
        return (
            df.repartitionByRange(*range_cols) if range_cols else df.hint("rebalance")
        )
