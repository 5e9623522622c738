"""Quality gates: a one-pass report of named checks, and ``require`` to enforce it.

A report has one row per check with ``check, violations, passed, value``. All checks of
a report are computed in a single aggregation. A uniqueness check first counts rows per
key (pre-aggregated in every map task, and free of any extra shuffle when the input is
already partitioned by the key), then sums those counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class GateError(RuntimeError):
    """Raised by ``require`` when a report has a failed check; carries the report rows."""

    def __init__(self, message: str, failures: list[dict]):
        super().__init__(message)
        self.failures = failures


@dataclass(frozen=True)
class Check:
    """A named check. ``kind`` is one of not_empty, unique, never, not_null, row_count."""

    name: str
    kind: str
    condition: Column | None = None
    keys: tuple[str, ...] = field(default_factory=tuple)


def not_empty(name: str = "not_empty") -> Check:
    """Violated (1) when the table has no rows."""
    return Check(name, "not_empty")


def unique(*keys: str, name: str | None = None) -> Check:
    """Violations: row count minus the number of distinct keys (NULL is one key)."""
    return Check(name or "unique_" + "_".join(keys), "unique", keys=tuple(keys))


def never(name: str, condition: Column) -> Check:
    """Violations: rows where ``condition`` is true. A NULL condition is no violation."""
    return Check(name, "never", condition=condition)


def not_null(column: str, name: str | None = None) -> Check:
    """Violations: rows where ``column`` is NULL; value equals the violations."""
    return Check(name or f"{column}_not_null", "not_null", condition=F.col(column).isNull())


def row_count(name: str = "rows") -> Check:
    """Informational: never violated; value is the row count."""
    return Check(name, "row_count")


def gate_report(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate every check in one aggregation and return one row per check."""
    uniques = [c for c in checks if c.kind == "unique"]
    if len({c.keys for c in uniques}) > 1:
        raise ValueError("one report can check uniqueness of one key only")
    predicates = {c.name: c.condition for c in checks if c.kind in ("never", "not_null")}

    if uniques:
        keys = list(uniques[0].keys)
        per_key = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_v{i}") for i, cond in enumerate(predicates.values())],
        )
        totals = per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("_rows"),
            F.count(F.lit(1)).alias("_keys"),
            *[F.coalesce(F.sum(f"_v{i}"), F.lit(0)).alias(f"_v{i}") for i in range(len(predicates))],
        )
    else:
        totals = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_v{i}") for i, cond in enumerate(predicates.values())],
        )

    index = {name: i for i, name in enumerate(predicates)}
    rows = []
    for c in checks:
        if c.kind == "not_empty":
            violations = F.when(F.col("_rows") == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
            value = F.col("_rows")
        elif c.kind == "unique":
            violations = (F.col("_rows") - F.col("_keys")).cast("bigint")
            value = violations
        elif c.kind == "row_count":
            violations = F.lit(0).cast("bigint")
            value = F.col("_rows")
        else:
            violations = F.col(f"_v{index[c.name]}").cast("bigint")
            value = violations
        rows.append(
            F.struct(
                F.lit(c.name).alias("check"),
                violations.alias("violations"),
                (violations == 0).alias("passed"),
                value.cast("bigint").alias("value"),
            )
        )
    return totals.select(F.inline(F.array(*rows)))


def require(report: DataFrame, what: str = "table") -> None:
    """Raise ``GateError`` when any check failed. The report is a handful of rows."""
    rows = [r.asDict() for r in report.collect()]
    failures = [r for r in rows if not r["passed"]]
    if failures:
        detail = ", ".join(f"{f['check']}={f['violations']}" for f in failures)
        raise GateError(f"quality gate failed for {what}: {detail}", failures)
