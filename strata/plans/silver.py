"""Silver for the film catalogue: prepare, enforce row rules, keep one row per film,
default and conform the rating, flag quality issues and stamp audit columns, plus the
audit reports that explain where every source row went.

Order of work (each step a lazy projection or filter, fused by Catalyst):
prepare (cast, trim title, upper-case rating) -> row rules -> one survivor per film id
-> NULL rating to UNRATED -> audit columns -> release-year flag -> rating domain.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import strip_spaces
from strata.operators import checks
from strata.operators.audit import with_audit
from strata.operators.cleanse import (
    conform_domain,
    dedupe,
    fill_defaults,
    flag_issues,
    keep_rejected,
    keep_valid,
    rule_passes,
    trusted,
)
from strata.plans import film as spec


def extract(source: DataFrame) -> DataFrame:
    """The bronze snapshot: the seven source columns, values unchanged."""
    return source.select(*spec.SOURCE_COLUMNS)


def prepared_values() -> dict[str, Column]:
    """Prepared (cast and normalised) values of the extracted columns."""
    typed = {name: F.col(name).try_cast(t) for name, t in spec.SILVER_TYPES.items()}
    return {
        "film_id": typed["film_id"],
        "title": strip_spaces("title"),
        "release_year": typed["release_year"],
        "language_id": F.col("language_id"),
        "rental_rate": typed["rental_rate"],
        "length": typed["length"],
        "rating": F.upper(F.col("rating")),
    }


def source_prefilter(bronze: DataFrame) -> DataFrame:
    """Conditions on the raw columns that every rule-passing row meets.

    Each is implied by a row rule (a positive id, a title, a non-negative rate, a
    positive length), so filtering on them first changes nothing, but plain column
    comparisons reach the Parquet scan as pushed filters and skip row groups there.
    """
    return bronze.where(
        (F.col("film_id") > 0) & F.col("title").isNotNull() & (F.col("rental_rate") >= 0) & (F.col("length") > 0)
    )


def prepare(bronze: DataFrame) -> DataFrame:
    """Cast id, year and length to int and the rate to double; trim the title of
    U+0020 spaces; upper-case the rating without trimming it."""
    values = prepared_values()
    return bronze.select(*[values[c].alias(c) for c in spec.SOURCE_COLUMNS])


def valid_rows(prepared: DataFrame) -> DataFrame:
    """Prepared rows passing all four row rules (a NULL fails its rule)."""
    return keep_valid(prepared, spec.row_rules())


def survivors(valid: DataFrame) -> DataFrame:
    """One rule-passing row per film id: the smallest by the survivor order.

    Skew-safe: a film id holding a large share of all rows is reduced inside every
    map task before the shuffle.
    """
    return dedupe(valid, ["film_id"], spec.SURVIVOR_ORDER)


def finish_silver(
    winners: DataFrame,
    at: datetime | None = None,
    environment: str = spec.DEFAULT_ENVIRONMENT,
    source_table: str = "film",
) -> DataFrame:
    """Default and conform the rating, stamp audit columns and flag quality issues."""
    out = fill_defaults(winners.drop("language_id"), {"rating": spec.RATING_FALLBACK})
    out = with_audit(out, spec.SILVER_LAYER, source_table, spec.PIPELINE_VERSION, environment, at)
    out = flag_issues(out, spec.quality_issues())
    out = conform_domain(out, "rating", spec.ALLOWED_RATINGS, spec.RATING_FALLBACK)
    return out.select(*spec.SILVER_COLUMNS)


def build_silver(
    bronze: DataFrame,
    at: datetime | None = None,
    environment: str = spec.DEFAULT_ENVIRONMENT,
    source_table: str = "film",
) -> DataFrame:
    """The silver film table from the bronze snapshot (lazy; gate before publishing)."""
    return finish_silver(survivors(valid_rows(prepare(source_prefilter(bronze)))), at, environment, source_table)


def trusted_films(silver: DataFrame) -> DataFrame:
    """Silver rows without a quality flag: the input of every gold table."""
    return trusted(silver)


def gate_checks() -> list[checks.Check]:
    """What silver must satisfy before it is published."""
    return [
        checks.not_empty("not_empty"),
        checks.unique("film_id", name="unique_film_id"),
        checks.never("film_id_positive", F.col("film_id") <= 0),
        checks.never("title_not_null", F.col("title").isNull()),
        checks.never("rental_rate_non_negative", F.col("rental_rate") < 0),
        checks.never("length_positive", F.col("length") <= 0),
    ]


def gate_report(silver: DataFrame) -> DataFrame:
    """The silver gate report: ``check, violations, passed``."""
    return checks.gate_report(silver, gate_checks()).select("check", "violations", "passed")


def deduplicated(bronze: DataFrame) -> DataFrame:
    """Prepared, rule-passing survivors, one per film id, rating not yet conformed."""
    return survivors(valid_rows(prepare(source_prefilter(bronze)))).select(
        "film_id", "title", "release_year", "rating", "rental_rate", "length"
    )


def rejected_rows(bronze: DataFrame) -> DataFrame:
    """Source rows failing at least one row rule, unchanged, with the failed rules."""
    values = prepared_values()
    staged = bronze.select(*spec.SOURCE_COLUMNS, *[values[c].alias(f"_p_{c}") for c in spec.SOURCE_COLUMNS])
    rules = {
        name: cond
        for name, cond in {
            "film_id_positive": F.col("_p_film_id") > 0,
            "title_not_null": F.col("_p_title").isNotNull(),
            "rental_rate_non_negative": F.col("_p_rental_rate") >= 0,
            "length_positive": F.col("_p_length") > 0,
        }.items()
    }
    return keep_rejected(staged, rules).select(*spec.SOURCE_COLUMNS, "reject_reasons")


def rejection_summary(bronze: DataFrame) -> DataFrame:
    """Rows failing each rule (a row may count under several) and failing any rule."""
    rules = spec.row_rules()
    prepared = prepare(bronze)
    fails = {name: ~rule_passes(cond) for name, cond in rules.items()}
    any_fail = F.lit(False)
    for f in fails.values():
        any_fail = any_fail | f
    totals = prepared.agg(
        *[F.count_if(f).alias(name) for name, f in fails.items()],
        F.count_if(any_fail).alias("any"),
    )
    names = [*fails, "any"]
    return totals.select(
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"`{n}`").cast("bigint").alias("rejected_rows")) for n in names])
        )
    )


def reconciliation(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """One-row balance: source rows = rejected + duplicates dropped + silver, and
    silver = flagged + trusted. Two aggregations joined by scalar subqueries."""
    any_fail = F.lit(False)
    for cond in spec.row_rules().values():
        any_fail = any_fail | ~rule_passes(cond)
    source = prepare(bronze).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(any_fail).alias("rejected_rows")
    )
    result = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(F.col("has_quality_issues")).alias("flagged_rows"),
        F.count_if(~F.col("has_quality_issues")).alias("trusted_rows"),
    )
    raw = source.select("raw_rows").scalar()
    rejected = source.select("rejected_rows").scalar()
    return result.select(
        raw.cast("bigint").alias("raw_rows"),
        rejected.cast("bigint").alias("rejected_rows"),
        (raw - rejected - F.col("silver_rows")).cast("bigint").alias("duplicate_rows_dropped"),
        F.col("silver_rows").cast("bigint"),
        F.col("flagged_rows").cast("bigint"),
        F.col("trusted_rows").cast("bigint"),
    )


def duplicate_ids(bronze: DataFrame) -> DataFrame:
    """Film ids with two or more rule-passing rows: copies and distinct versions."""
    version = F.struct("title", "release_year", "rating", "rental_rate", "length")
    valid = valid_rows(prepare(source_prefilter(bronze)))
    per_version = valid.groupBy("film_id", version.alias("_version")).agg(F.count(F.lit(1)).alias("_n"))
    per_film = per_version.groupBy("film_id").agg(
        F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    return per_film.where(F.col("copies") >= 2)


def rating_conformance(bronze: DataFrame) -> DataFrame:
    """How each raw rating spelling (NULL included) maps to its silver rating."""
    counts = bronze.groupBy(F.col("rating").alias("raw_rating")).agg(F.count(F.lit(1)).alias("rows"))
    upper = F.upper(F.col("raw_rating"))
    allowed = [r for r in spec.ALLOWED_RATINGS if r != spec.RATING_FALLBACK]
    silver_rating = F.when(upper.isin(*allowed), upper).otherwise(F.lit(spec.RATING_FALLBACK))
    return counts.select("raw_rating", silver_rating.alias("silver_rating"), F.col("rows").cast("bigint"))


def flagged_films(silver: DataFrame) -> DataFrame:
    """Silver films kept out of gold, with the reason."""
    return silver.where(F.col("has_quality_issues")).select(
        "film_id", "title", "release_year", "quality_issue_reason"
    )


def issue_summary(silver: DataFrame) -> DataFrame:
    """Silver films per quality issue reason; unflagged films form the NULL group."""
    return silver.groupBy("quality_issue_reason").agg(F.count(F.lit(1)).cast("bigint").alias("films"))


def films_by_language(bronze: DataFrame, languages: DataFrame) -> DataFrame:
    """Trusted survivors per spoken language, with the trimmed language name.

    Film-side counts are pre-aggregated (one row per language id) before the join, so
    the join sees two small inputs; adaptive execution broadcasts whichever it measures
    to be small and falls back to a sort-merge join otherwise.
    """
    winners = survivors(valid_rows(prepare(source_prefilter(bronze))))
    kept = winners.where(
        F.col("release_year").isNull() | (F.col("release_year") >= spec.FIRST_VALID_RELEASE_YEAR)
    )
    counts = kept.groupBy(F.col("language_id").cast("bigint").alias("language_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("films")
    )
    names = languages.select("language_id", strip_spaces("name").alias("language_name"))
    return counts.join(names, "language_id", "left").select("language_id", "language_name", "films")


def language_dimension(languages: DataFrame) -> DataFrame:
    """One row per language id with its name stripped of padding spaces."""
    return languages.select("language_id", strip_spaces("name").alias("language_name"))
