"""Row rules, quarantine, constraints and declarative checks.

A rule is a name and a boolean column. NULL fails a rule, so every row is
either kept or quarantined: the two outputs always partition the input.
All checks of a table are evaluated in one aggregation, never one action
per check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, Column | str]


def _rule_col(rule: Column | str) -> Column:
    return F.expr(rule) if isinstance(rule, str) else rule


def passes(rule: Column | str) -> Column:
    """True only when the rule holds; NULL counts as a failure."""
    return F.coalesce(_rule_col(rule), F.lit(False))


def all_pass(rules: Rules) -> Column:
    ok = F.lit(True)
    for rule in rules.values():
        ok = ok & passes(rule)
    return ok


def failed_rules(rules: Rules) -> Column:
    """Names of the rules a row breaks, in rule order (an empty array when none)."""
    flags = [F.when(~passes(r), F.lit(name)) for name, r in rules.items()]
    return F.array_compact(F.array(*flags))


def flag_rules(df: DataFrame, rules: Rules, flag: str = "_passed", reasons: str | None = None) -> DataFrame:
    """Adds a pass flag (and optionally the failed rule names) in one projection."""
    out = df.withColumn(flag, all_pass(rules))
    if reasons:
        out = out.withColumn(reasons, failed_rules(rules))
    return out


def quarantine(df: DataFrame, rules: Rules, reasons: str = "_failed_rules") -> DataFrame:
    """Rows that break any rule, with the names of the broken rules."""
    return df.where(~all_pass(rules)).withColumn(reasons, failed_rules(rules))


def split(df: DataFrame, rules: Rules, reasons: str = "_failed_rules") -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined) from one flagged frame."""
    flagged = flag_rules(df, rules, "_passed", reasons)
    kept = flagged.where("_passed").drop("_passed", reasons)
    bad = flagged.where(~F.col("_passed")).drop("_passed")
    return kept, bad


def violation_counts(df: DataFrame, rules: Rules) -> DataFrame:
    """One row per rule with its violation count, all from a single aggregation."""
    if not rules:
        return df.sparkSession.createDataFrame([], "rule string, violations bigint")
    aggs = [F.count_if(~passes(r)).alias(f"c{i}") for i, r in enumerate(rules.values())]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{name}', c{i}" for i, name in enumerate(rules))
    return wide.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, violations)")


# ---------------------------------------------------------------- constraints

@dataclass(frozen=True)
class Constraint:
    """A NOT NULL column or a named CHECK; a CHECK passes when true or NULL."""

    name: str
    condition: str
    not_null: bool = False

    def violated(self) -> Column:
        if self.not_null:
            return F.col(self.condition).isNull()
        return F.coalesce(~F.expr(self.condition), F.lit(False))


def not_null(*cols: str) -> list[Constraint]:
    return [Constraint(f"not_null_{c}", c, True) for c in cols]


def check(name: str, condition: str) -> Constraint:
    return Constraint(name, condition)


def constraint_report(df: DataFrame, table: str, constraints: Sequence[Constraint]) -> DataFrame:
    """(table_name, constraint_name, violations) for every constraint, in one pass."""
    aggs = [F.count_if(c.violated()).alias(f"c{i}") for i, c in enumerate(constraints)]
    pairs = ", ".join(f"'{c.name}', c{i}" for i, c in enumerate(constraints))
    return (
        df.agg(*aggs)
        .selectExpr(f"stack({len(constraints)}, {pairs}) as (constraint_name, violations)")
        .select(F.lit(table).alias("table_name"), "constraint_name", "violations")
    )


class ConstraintViolation(RuntimeError):
    """Raised when a write is refused; ``violations`` counts the failing rows per constraint."""

    def __init__(self, table: str, violations: dict[str, int]):
        super().__init__(f"{table}: " + ", ".join(f"{name}={n}" for name, n in violations.items()))
        self.violations = violations


def enforce_constraints(df: DataFrame, table: str, constraints: Sequence[Constraint]) -> DataFrame:
    """Refuse (raise) when any constraint fails; return the report otherwise."""
    report = constraint_report(df, table, constraints)
    bad = [r for r in report.where("violations > 0").collect()]
    if bad:
        raise ConstraintViolation(table, {r.constraint_name: r.violations for r in bad})
    return report


# ---------------------------------------------------------------- declarative checks

@dataclass(frozen=True)
class Check:
    """One declarative check: a name, its level and the column that flags a failing row.

    A uniqueness check has columns instead, as it depends on other rows.
    """

    name: str
    failing: Column | None
    criticality: str = "error"
    unique_cols: tuple[str, ...] = ()


def is_not_null(col: str, criticality: str = "error") -> Check:
    return Check(f"is_not_null:{col}", F.col(col).isNull(), criticality)


def is_not_less_than(col: str, limit, criticality: str = "error") -> Check:
    return Check(f"is_not_less_than:{col}", ~F.coalesce(F.col(col) >= F.lit(limit), F.lit(False)), criticality)


def is_in_list(col: str, values: Sequence, criticality: str = "error") -> Check:
    return Check(f"is_in_list:{col}", ~F.coalesce(F.col(col).isin(*values), F.lit(False)), criticality)


def is_latitude(col: str, criticality: str = "warn") -> Check:
    return Check(f"is_latitude:{col}", ~F.coalesce(F.col(col).between(-90, 90), F.lit(False)), criticality)


def is_longitude(col: str, criticality: str = "warn") -> Check:
    return Check(f"is_longitude:{col}", ~F.coalesce(F.col(col).between(-180, 180), F.lit(False)), criticality)


def sql_expression(name: str, condition: str, criticality: str = "error") -> Check:
    return Check(name, ~F.coalesce(F.expr(condition), F.lit(False)), criticality)


def is_unique(cols: Sequence[str], criticality: str = "error") -> Check:
    """Every row of a repeated value set fails; NULLs count as equal."""
    return Check(f"is_unique:{','.join(cols)}", None, criticality, tuple(cols))


def apply_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Adds ``_errors`` and ``_warnings``: names of the failed checks per level, in the given order.

    Repeated value sets are counted apart and joined back, so no value set is gathered in one task.
    """
    failing = {}
    for i, c in enumerate(checks):
        failing[c.name] = c.failing
        if c.unique_cols:
            repeated = df.groupBy(*c.unique_cols).count().where("count > 1").select(*[F.col(u).alias(f"__{i}_{u}") for u in c.unique_cols], F.lit(True).alias(f"__repeated_{i}"))
            df = df.join(repeated, reduce(and_, [F.col(u).eqNullSafe(F.col(f"__{i}_{u}")) for u in c.unique_cols]), "left").drop(*[f"__{i}_{u}" for u in c.unique_cols])
            failing[c.name] = F.col(f"__repeated_{i}")

    def names(level: str) -> Column:
        failed = [F.when(failing[c.name], F.lit(c.name)) for c in checks if c.criticality == level]
        return F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")

    return df.withColumns({"_errors": names("error"), "_warnings": names("warn")}).drop(*[f"__repeated_{i}" for i in range(len(checks))])


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid): a row is invalid if it failed a check of level error; invalid rows keep the names of their checks."""
    bad = F.size("_errors") > 0
    return checked.where(~bad).drop("_errors", "_warnings"), checked.where(bad)


def check_report(df: DataFrame, table: str, checks: Sequence[Check]) -> DataFrame:
    """(table_name, check_name, criticality, failing_rows).

    Row checks share one aggregation. A uniqueness check counts rows per value
    set with a grouped count (combined map-side, so a hot value set does not
    gather in one task) and sums the groups larger than one.
    """
    spark = df.sparkSession
    parts = []
    row_checks = [c for c in checks if not c.unique_cols]
    if row_checks:
        aggs = [F.count_if(c.failing).alias(f"c{i}") for i, c in enumerate(row_checks)]
        pairs = ", ".join(f"'{c.name}', '{c.criticality}', c{i}" for i, c in enumerate(row_checks))
        parts.append(df.agg(*aggs).selectExpr(f"stack({len(row_checks)}, {pairs}) as (check_name, criticality, failing_rows)"))
    for c in checks:
        if c.unique_cols:
            n = (
                df.groupBy(*c.unique_cols).count()
                .agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).cast("bigint").alias("failing_rows"))
            )
            parts.append(n.select(F.lit(c.name).alias("check_name"), F.lit(c.criticality).alias("criticality"), "failing_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(table).alias("table_name"), "check_name", "criticality", "failing_rows")
