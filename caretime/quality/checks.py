"""Declarative data quality checks. A check passes when it has no failing rows."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, inline, lit

from caretime.layers.tables import get_table_layer
from caretime.operators.joins import null_safe_join, union_all

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True, kw_only=True)
class Check:
    """Base class for a named check on one table. Severity ``warn`` does not fail a run."""

    table: str
    name: str
    severity: str = "error"

    def failing_rows(self, tables: Tables) -> DataFrame:
        raise NotImplementedError

    def count_failures(self, tables: Tables) -> DataFrame:
        """Return a single row with the ``failures`` count."""
        return self.failing_rows(tables).selectExpr("count(*) AS failures")


@dataclass(frozen=True, kw_only=True)
class RowRule(Check):
    """Check that rows matching ``where`` satisfy the SQL predicate ``holds``; null results pass."""

    holds: str
    where: str = "true"

    @property
    def fails(self) -> str:
        return f"({self.where}) AND NOT ({self.holds})"

    def failing_rows(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.fails)


@dataclass(frozen=True, kw_only=True)
class UniqueCheck(Check):
    """Check that ``column`` is unique. Each duplicated value counts as one failure; nulls pass."""

    column: str

    def failing_rows(self, tables: Tables) -> DataFrame:
        return _value_counts(tables[self.table], self.column).filter("n_rows > 1")


@dataclass(frozen=True, kw_only=True)
class RelationshipCheck(Check):
    """Check that every ``column`` value exists in ``target_column`` of ``target``; nulls pass."""

    column: str
    target: str
    target_column: str

    def missing_values(self, tables: Tables) -> DataFrame:
        """Return unmatched values with ``n_rows``, aggregating before the join to avoid skew."""
        keys = (
            tables[self.target]
            .select(col(self.target_column).alias(self.column))
            .distinct()
        )
        return _value_counts(tables[self.table], self.column).join(
            keys, self.column, "left_anti"
        )

    def failing_rows(self, tables: Tables) -> DataFrame:
        missing_keys = self.missing_values(tables).select(self.column)
        return null_safe_join(
            tables[self.table], missing_keys, [self.column], "left_semi"
        )

    def count_failures(self, tables: Tables) -> DataFrame:
        return self.missing_values(tables).selectExpr(
            "coalesce(sum(n_rows), 0) AS failures"
        )


@dataclass(frozen=True, kw_only=True)
class ZeroSumCheck(Check):
    """Check that ``amount`` sums to zero per ``group``. All rows of an unbalanced group fail."""

    group: str
    amount: str
    tolerance: float = 1.0

    def unbalanced_groups(self, tables: Tables) -> DataFrame:
        """Return the unbalanced groups with ``imbalance``, ``n_rows`` and ``n_nonzero``."""
        totals = (
            tables[self.table]
            .groupBy(self.group)
            .agg(
                F.sum(self.amount).alias("imbalance"),
                count("*").alias("n_rows"),
                count_if(col(self.amount) != 0).alias("n_nonzero"),
            )
        )
        return totals.filter(
            col(self.group).isNotNull() & (F.abs("imbalance") >= self.tolerance)
        )

    def failing_rows(self, tables: Tables) -> DataFrame:
        groups = self.unbalanced_groups(tables).select(self.group)
        return null_safe_join(tables[self.table], groups, [self.group], "left_semi")

    def count_failures(self, tables: Tables) -> DataFrame:
        return self.unbalanced_groups(tables).selectExpr(
            "coalesce(sum(n_rows), 0) AS failures"
        )


@dataclass(frozen=True, kw_only=True)
class QueryCheck(Check):
    """A custom check defined by a function that returns the failing rows."""

    find: Callable[[Tables], DataFrame]

    def failing_rows(self, tables: Tables) -> DataFrame:
        return self.find(tables)


def not_null(table: str, *columns: str) -> list[RowRule]:
    return [
        RowRule(table=table, name=f"not_null_{column}", holds=f"`{column}` IS NOT NULL")
        for column in columns
    ]


def unique(table: str, column: str) -> UniqueCheck:
    return UniqueCheck(table=table, name=f"unique_{column}", column=column)


def foreign_key(
    table: str, column: str, target: str, target_column: str
) -> RelationshipCheck:
    return RelationshipCheck(
        table=table,
        name=f"relationships_{column}",
        column=column,
        target=target,
        target_column=target_column,
    )


def in_range(
    table: str, column: str, low: float, high: float, inclusive: bool = True
) -> RowRule:
    operator = "<=" if inclusive else "<"
    predicate = f"{low} {operator} `{column}` AND `{column}` {operator} {high}"
    return RowRule(table=table, name=f"accepted_range_{column}", holds=predicate)


def evaluate_checks(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Return ``table_name``, ``layer``, ``check_name``, ``severity`` and ``failures`` per check.

    All row rules of a table share one scan; every other check reads only its own columns.
    """
    exprs_by_table, dfs = defaultdict(list), []
    for check in checks:
        if isinstance(check, RowRule):
            exprs_by_table[check.table].append(
                _build_result_expr(check, f"count_if({check.fails})")
            )
        else:
            count_df = check.count_failures(tables)
            dfs.append(
                count_df.selectExpr(
                    f"array({_build_result_expr(check, 'failures')}) AS results"
                )
            )
    for table, exprs in exprs_by_table.items():
        dfs.append(tables[table].selectExpr(f"array({', '.join(exprs)}) AS results"))
    return union_all(dfs).select(inline("results"))


def get_all_failing_rows(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Return one table's failing rows, tagged with ``check_name``. Row rules share one scan."""
    rules = [check for check in checks if isinstance(check, RowRule)]
    dfs = [
        check.failing_rows(tables).withColumn("check_name", lit(check.name))
        for check in checks
        if check not in rules
    ]
    if rules:
        failing_rows = tables[rules[0].table].filter(
            " OR ".join(rule.fails for rule in rules)
        )
        dfs.insert(
            0, failing_rows.withColumn("check_name", explode(failed_rule_names(rules)))
        )
    return union_all(dfs)


def failed_rule_names(rules: Sequence[RowRule]) -> Column:
    """Return an array column with the names of the rules that each row fails."""
    name_exprs = ", ".join(
        f"IF({rule.fails}, array({rule.name!r}), array())" for rule in rules
    )
    return expr(f"concat({name_exprs})")


def summarize_check_results(results: DataFrame) -> DataFrame:
    """Aggregate check results per table; ``status`` is ``error``, ``warn`` or ``pass``."""
    status = """CASE WHEN bool_or(failures > 0 AND severity = 'error') THEN 'error'
                     WHEN bool_or(failures > 0) THEN 'warn' ELSE 'pass' END"""
    return results.groupBy("table_name", "layer").agg(
        count("*").alias("n_checks"),
        count_if(col("failures") > 0).alias("failed_checks"),
        F.sum("failures").alias("failures"),
        expr(status).alias("status"),
    )


def has_errors(results: DataFrame) -> bool:
    """Return whether any evaluated check with severity ``error`` failed."""
    return not results.filter("failures > 0 AND severity = 'error'").isEmpty()


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("n_rows"))
    )


def _build_result_expr(check: Check, failure_count_expr: str) -> str:
    return f"""struct({check.table!r} AS table_name, {get_table_layer(check.table)!r} AS layer,
                      {check.name!r} AS check_name, {check.severity!r} AS severity,
                      {failure_count_expr} AS failures)"""
