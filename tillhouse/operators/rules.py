"""Integrity constraints implemented as data quality checks, since Parquet cannot declare them.

Row rules are row-level predicates, so all row rules for a table share one scan. Key rules first
aggregate their column to a count per value, so a skewed value is reduced to a single row.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import is_true
from tillhouse.model.table import Table
from tillhouse.operators.joins import broadcast_if_small, flag_matches, union_by_name
from tillhouse.sources.scratch import pin

Reader = Callable[[Table], DataFrame]


class RuleViolation(ValueError):
    """Raised when validation fails. `counts` maps rule names to the number of violating rows."""

    def __init__(self, counts: dict[str, int]):
        super().__init__(
            "; ".join(f"{count} rows break {name}" for name, count in counts.items())
        )
        self.counts = counts


@dataclass(frozen=True)
class Rule(ABC):
    """A constraint on one column, named `table.column.kind` unless `label` is set."""

    table: Table
    column: str
    label: str | None = field(default=None, kw_only=True)

    kind: ClassVar[str]

    @property
    def name(self) -> str:
        return self.label or f"{self.table.name}.{self.column}.{self.kind}"

    @property
    @abstractmethod
    def text(self) -> str:
        """A human-readable description of the rule."""


class RowRule(Rule):
    """A rule evaluated on each row independently."""

    @abstractmethod
    def broken(self) -> Column:
        """Return a non-null boolean column that is true for rows violating the rule."""


class KeyRule(Rule):
    """A rule that depends on other rows in the same table or a parent table."""

    @abstractmethod
    def offending_values(self, df: DataFrame, read_table: Reader) -> DataFrame:
        """Return the distinct values that violate the rule, with their row counts in `holders`."""

    def flag(
        self, df: DataFrame, flagged_df: DataFrame, read_table: Reader, flag_col: str
    ) -> DataFrame:
        """Add a violation flag to `flagged_df`, which is `df` with additional columns."""
        invalid_values_df = pin(
            self.offending_values(df, read_table).select(self.column)
        )
        return flag_matches(
            flagged_df, broadcast_if_small(invalid_values_df), self.column, flag_col
        )

    def _holders(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.column).agg(F.count("*").alias("holders"))


class NotNull(RowRule):
    kind = "not_null"

    @property
    def text(self) -> str:
        return f"{self.column} is not null"

    def broken(self) -> Column:
        return F.col(self.column).isNull()


class MaxLength(RowRule):
    """Strings must not exceed the column's declared length, measured in code points."""

    kind = "length"

    @property
    def text(self) -> str:
        return f"{self.column} has at most {self.table.field(self.column).length} characters"

    def broken(self) -> Column:
        return is_true(F.length(self.column) > self.table.field(self.column).length)


@dataclass(frozen=True)
class Check(RowRule):
    """A SQL condition must not be false. As in a standard CHECK constraint, null passes."""

    clause: str

    kind = "check"

    @property
    def text(self) -> str:
        return self.clause

    def broken(self) -> Column:
        return is_true(~F.expr(self.clause))


class Unique(KeyRule):
    """Values must be unique. Null counts as a value, so at most one null is allowed."""

    kind = "unique"

    @property
    def text(self) -> str:
        return f"{self.column} is unique"

    def offending_values(self, df: DataFrame, read_table: Reader) -> DataFrame:
        return self._holders(df).filter(F.col("holders") > 1)


class PrimaryKey(KeyRule):
    kind = "primary_key"

    @property
    def text(self) -> str:
        return f"{self.column} is unique and not null"

    def offending_values(self, df: DataFrame, read_table: Reader) -> DataFrame:
        return self._holders(df).filter(
            (F.col("holders") > 1) | F.col(self.column).isNull()
        )


@dataclass(frozen=True)
class ForeignKey(KeyRule):
    """Every non-null value must match a key in the parent table."""

    parent: Table

    kind = "foreign_key"

    @property
    def text(self) -> str:
        return f"{self.column} exists in {self.parent.name}"

    def offending_values(self, df: DataFrame, read_table: Reader) -> DataFrame:
        return self.orphans(self._holders(df), read_table)

    def orphans(self, df: DataFrame, read_table: Reader) -> DataFrame:
        """Return the rows whose non-null foreign key has no matching parent."""
        non_null_df = df.filter(F.col(self.column).isNotNull())
        return non_null_df.join(self._parents(read_table), self.column, "left_anti")

    def flag(
        self, df: DataFrame, flagged_df: DataFrame, read_table: Reader, flag_col: str
    ) -> DataFrame:
        """Flag orphans by joining directly to the parent table, which must be unique on its key."""
        joined_df = flag_matches(
            flagged_df, self._parents(read_table), self.column, flag_col
        )
        return joined_df.withColumn(
            flag_col, F.col(self.column).isNotNull() & ~F.col(flag_col)
        )

    def _parents(self, read_table: Reader) -> DataFrame:
        return read_table(self.parent).select(F.col(self.parent.key).alias(self.column))


class RuleSet:
    """Named rules for any number of tables. Adding or dropping a rule returns a new set."""

    def __init__(self, rules: Iterable[Rule] = ()):
        self._rules: dict[str, Rule] = {}
        for rule in rules:
            if rule.name in self._rules:
                raise ValueError(f"there already is a rule named {rule.name}")
            self._rules[rule.name] = rule

    def __iter__(self) -> Iterator[Rule]:
        return iter(self._rules.values())

    def __len__(self) -> int:
        return len(self._rules)

    def __getitem__(self, name: str) -> Rule:
        return self._rules[name]

    def on(self, table: Table) -> RuleSet:
        """Return the rules that apply to `table`."""
        return RuleSet(rule for rule in self if rule.table.name == table.name)

    def add(self, rule: Rule, read_table: Reader) -> RuleSet:
        """Return a new set with `rule`. Raises `RuleViolation` if existing rows violate it."""
        updated_rules = RuleSet([*self, rule])
        RuleSet([rule]).require(read_table)
        return updated_rules

    def drop(self, *names: str) -> RuleSet:
        """Return a new set without the named rules. Raises `KeyError` for an unknown name."""
        if unknown := set(names) - self._rules.keys():
            raise KeyError(f"there is no rule named {', '.join(sorted(unknown))}")
        return RuleSet(rule for rule in self if rule.name not in names)

    def audit(self, read_table: Reader) -> DataFrame:
        """Return one row per rule with its violation count and whether it passed (`holds`)."""
        result_dfs = []
        for table in dict.fromkeys(rule.table for rule in self):
            df, rules = read_table(table), self.on(table)
            row_rule_results = [
                _rule_result_struct(rule, F.count_if(rule.broken()))
                for rule in rules
                if isinstance(rule, RowRule)
            ]
            if row_rule_results:
                result_dfs.append(df.agg(F.array(*row_rule_results).alias("findings")))
            for rule in rules:
                if isinstance(rule, KeyRule):
                    key_rule_result = _rule_result_struct(
                        rule, F.coalesce(F.sum("holders"), F.lit(0))
                    )
                    invalid_values_df = rule.offending_values(df, read_table)
                    result_dfs.append(
                        invalid_values_df.agg(
                            F.array(key_rule_result).alias("findings")
                        )
                    )
        audit_df = union_by_name(result_dfs).select(F.inline("findings"))
        return audit_df.withColumn("holds", F.col("violations") == 0)

    def require(self, read_table: Reader) -> None:
        """Raise `RuleViolation` if any rule fails."""
        if self and (
            failures := self.audit(read_table).filter(~F.col("holds")).collect()
        ):
            raise RuleViolation(
                {failure.rule_name: failure.violations for failure in failures}
            )

    def flag(self, table: Table, df: DataFrame, read_table: Reader) -> DataFrame:
        """Add `broken_rules`, an array of the names of the table's rules that each row violates."""
        flagged_df, violation_exprs = df, []
        for index, rule in enumerate(self.on(table)):
            if isinstance(rule, RowRule):
                is_violation = rule.broken()
            else:
                flagged_df = rule.flag(df, flagged_df, read_table, f"_breaks_{index}")
                is_violation = F.col(f"_breaks_{index}")
            violation_exprs.append(F.when(is_violation, rule.name))
        violated_rules = F.array_compact(
            F.array(*violation_exprs).cast("array<string>")
        )
        return flagged_df.select(*df.columns, violated_rules.alias("broken_rules"))


def _rule_result_struct(rule: Rule, violation_count: Column) -> Column:
    parent_name = rule.parent.name if isinstance(rule, ForeignKey) else None
    return F.struct(
        F.lit(rule.name).alias("rule_name"),
        F.lit(rule.table.name).alias("table_name"),
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.kind).alias("rule_kind"),
        F.lit(parent_name).cast("string").alias("parent_table"),
        F.lit(rule.text).alias("rule_text"),
        violation_count.alias("violations"),
    )
