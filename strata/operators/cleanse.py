"""Row cleansing: projection, casts, text normalisation, row rules, defaults, domains,
quality flags and deterministic deduplication.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst fuses consecutive steps into one projection and filter and
pushes what it can into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.ordering import nulls_last_fields
from strata.functions.text import strip_spaces


def rule_passes(condition: Column) -> Column:
    """A row rule holds only when its condition is true; NULL fails it."""
    return F.coalesce(condition, F.lit(False))


def keep_valid(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Keep the rows that pass every rule (one conjunctive filter)."""
    if not rules:
        return df
    return df.where(reduce(lambda a, b: a & b, (rule_passes(c) for c in rules.values())))


def reject_reasons(rules: Mapping[str, Column]) -> Column:
    """Names of the failed rules, in rule order; empty when the row passes."""
    failed = [F.when(~rule_passes(cond), F.lit(name)) for name, cond in rules.items()]
    return F.array_compact(F.array(*failed))


def keep_rejected(df: DataFrame, rules: Mapping[str, Column], reasons: str = "reject_reasons") -> DataFrame:
    """Rows failing at least one rule, with the list of failed rule names."""
    passes_all = reduce(lambda a, b: a & b, (rule_passes(c) for c in rules.values()))
    return df.where(~passes_all).withColumn(reasons, reject_reasons(rules))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs by per-column defaults."""
    return df.withColumns({name: F.coalesce(F.col(name), F.lit(v)) for name, v in defaults.items()})


def conform_domain(df: DataFrame, column: str, allowed: Sequence[str], fallback: str) -> DataFrame:
    """Map every value outside ``allowed`` (NULL included) to ``fallback``."""
    c = F.col(column)
    return df.withColumn(column, F.when(c.isin(*allowed), c).otherwise(F.lit(fallback)))


def flag_issues(
    df: DataFrame,
    rules_by_reason: Mapping[str, Column],
    flag: str = "has_quality_issues",
    reason: str = "quality_issue_reason",
) -> DataFrame:
    """Flag rows matching an issue condition and record the first matching reason.

    A NULL condition does not flag. Flagged rows stay in the table; ``trusted`` drops
    them for downstream consumers.
    """
    hit = [(name, rule_passes(cond)) for name, cond in rules_by_reason.items()]
    any_hit = reduce(lambda a, b: a | b, (h for _, h in hit)) if hit else F.lit(False)
    first_reason = None
    for name, h in hit:
        first_reason = F.when(h, F.lit(name)) if first_reason is None else first_reason.when(h, F.lit(name))
    return df.withColumns(
        {
            flag: any_hit,
            reason: first_reason if first_reason is not None else F.lit(None).cast("string"),
        }
    )


def trusted(df: DataFrame, flag: str = "has_quality_issues") -> DataFrame:
    """Rows whose quality flag is false; the input of every gold table."""
    return df.where(~F.col(flag))


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per key: the smallest by ``order_by`` ascending, NULLs last.

    Implemented as ``min(struct(order keys, remaining columns))`` grouped by the key,
    which Spark pre-aggregates inside every map task. A hot key therefore costs one
    partial winner per task in the shuffle, never all of its rows in a single task.
    Rows equal on every order column are tied on the remaining columns (NULLs first)
    so the survivor is always the same.
    """
    keys = list(keys)
    in_order = {c: f"_k{i}" for i, c in enumerate(order_by)}  # where the order keys hold a column
    payload = [c for c in df.columns if c not in keys and c not in in_order]
    order_fields = nulls_last_fields(order_by)
    payload_fields = [F.col(c).alias(c) for c in payload]
    winner = F.min(F.struct(*order_fields, *payload_fields)).alias("_winner")
    grouped = df.groupBy(*keys).agg(winner)
    out = {c: F.col(c) for c in keys}
    out.update({c: F.col("_winner").getField(in_order.get(c, c)) for c in df.columns if c not in keys})
    return grouped.select(*[out[c].alias(c) for c in df.columns])
