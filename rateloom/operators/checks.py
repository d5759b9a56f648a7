"""Data quality checks. Each check can list its failures, and a suite produces a single report."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    every,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from rateloom.operators.skew import salted_join
from rateloom.schema import STAGED_COLUMNS

# The base currencies that the models accept.
ACCEPTED_BASES = ("USD", "EUR", "GBP")


@dataclass(frozen=True)
class Check(ABC):
    """An assertion about one column of a model. It passes if there are no failures."""

    column: str
    name: ClassVar[str]

    @abstractmethod
    def failures(self, model: DataFrame) -> DataFrame:
        """Return the rows or values that fail the check."""

    def count_failures(self, model: DataFrame) -> DataFrame:
        """Return a single row with the number of ``failures``."""
        return self.failures(model).agg(count("*").alias("failures"))


@dataclass(frozen=True)
class RowCheck(Check):
    """A check that evaluates each row independently, so it can also be used as a filter."""

    @abstractmethod
    def violated(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column has no nulls. Empty strings and NaN pass."""

    name = "not_null"

    def violated(self) -> Column:
        """Return a predicate that is true where the column is null."""
        return isnull(self.column)

    def failures(self, model: DataFrame) -> DataFrame:
        """Return the rows where the column is null."""
        return model.filter(self.violated())


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that every value exactly matches one of ``values``. Nulls pass."""

    values: Sequence[str]
    name = "accepted_values"

    def violated(self) -> Column:
        """Return a predicate that is true where the column is non-null and not in ``values``."""
        return isnotnull(self.column) & ~col(self.column).isin(*self.values)

    def failures(self, model: DataFrame) -> DataFrame:
        """Return each distinct invalid value with its count in ``n_rows``."""
        return _value_counts(model.filter(self.violated()), self.column)


@dataclass(frozen=True)
class Unique(Check):
    """Check that the column has no duplicate values. Nulls pass."""

    name = "unique"

    def failures(self, model: DataFrame) -> DataFrame:
        """Return one row per duplicated value with its count in ``n_rows``."""
        return _value_counts(model, self.column).filter(col("n_rows") > 1)


@dataclass(frozen=True)
class Relationships(Check):
    """Check referential integrity against the column ``field`` of ``parent``. Nulls pass, and NaN matches NaN."""

    parent: DataFrame
    field: str
    name = "relationships"

    def failures(self, model: DataFrame) -> DataFrame:
        """Return the rows whose value has no match in the parent."""
        children = model.filter(isnotnull(self.column))
        orphaned_keys = self._orphaned_values(model).select(self.column)
        return salted_join(children, orphaned_keys, [self.column], "left_semi").select(
            *model.columns
        )

    def count_failures(self, model: DataFrame) -> DataFrame:
        """Return a single row with the number of failing rows, computed without a join."""
        return self._orphaned_values(model).agg(
            coalesce(F.sum("n_rows"), lit(0)).alias("failures")
        )

    def _orphaned_values(self, model: DataFrame) -> DataFrame:
        child_keys = model.select(self.column, lit(True).alias("orphaned"))
        parent_keys = self.parent.select(
            col(self.field).alias(self.column), lit(False).alias("orphaned")
        )
        grouped_keys = (
            child_keys.unionByName(parent_keys)
            .filter(isnotnull(self.column))
            .groupBy(self.column)
        )
        return grouped_keys.agg(
            count("*").alias("n_rows"), every("orphaned").alias("orphaned")
        ).filter("orphaned")


def staged_row_checks(accepted_bases: Sequence[str] = ACCEPTED_BASES) -> list[RowCheck]:
    """Return the row-level checks that every staged rate must pass."""
    return [
        *(NotNull(column) for column in STAGED_COLUMNS),
        AcceptedValues("base_currency", accepted_bases),
    ]


def get_failing_rows(model: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each row once per failed check, with the failing ``column_name`` first. Uses a single scan."""
    failed_columns = array_compact(
        array(*(when(check.violated(), check.column) for check in checks))
    )
    failing_rows = model.filter(
        reduce(lambda left, right: left | right, (check.violated() for check in checks))
    )
    return failing_rows.select(
        explode(failed_columns).alias("column_name"), *model.columns
    )


def failed_check_names(checks: Sequence[RowCheck]) -> Column:
    """Return a row's failed checks as a string like ``not_null_ts,not_null_rate``, empty if all pass."""
    return concat_ws(
        ",",
        *(when(check.violated(), f"{check.name}_{check.column}") for check in checks),
    )


def run_suite(
    models: Mapping[str, DataFrame], suite: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Return one report row per model and check, with its failure count and a ``pass`` or ``fail`` status."""
    reports = (
        failure_counts.select(
            lit(model_name).alias("model"), "column_name", "check_name", "failures"
        )
        for model_name, checks in suite.items()
        for failure_counts in _count_failures(models[model_name], checks)
    )
    status = when(col("failures") == 0, "pass").otherwise("fail")
    return reduce(DataFrame.unionByName, reports).withColumn("status", status)


def _count_failures(model: DataFrame, checks: Sequence[Check]) -> list[DataFrame]:
    """Return the failure counts for one model. All row-level checks share a single scan."""
    counts = [
        check.count_failures(model).withColumns(
            {"column_name": lit(check.column), "check_name": lit(check.name)}
        )
        for check in checks
        if not isinstance(check, RowCheck)
    ]
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    return [*counts, _count_row_failures(model, row_checks)] if row_checks else counts


def _count_row_failures(model: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Count row-level failures by grouping on unaccepted values, so all valid rows fall into a single group."""
    group_keys = []
    group_aggs = [count("*")]
    check_totals = []
    for index, check in enumerate(checks):
        alias = f"check_{index}"
        if isinstance(check, AcceptedValues):
            group_keys.append(when(check.violated(), col(check.column)).alias(alias))
            failure_count = count_distinct(alias)
        else:
            group_aggs.append(count_if(check.violated()).alias(alias))
            failure_count = zeroifnull(F.sum(alias))
        check_totals.append(struct(lit(check.column), lit(check.name), failure_count))
    report = (
        model.groupBy(*group_keys)
        .agg(*group_aggs)
        .agg(array(*check_totals).alias("report"))
    )
    return report.select(
        inline("report").alias("column_name", "check_name", "failures")
    )


def _value_counts(model: DataFrame, column: str) -> DataFrame:
    return (
        model.filter(isnotnull(column)).groupBy(column).agg(count("*").alias("n_rows"))
    )
