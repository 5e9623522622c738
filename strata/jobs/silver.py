"""Bronze and silver jobs for the film catalogue, and the audits of the silver build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.inputs import film_bronze, film_feed, film_source, film_versions, languages
from strata.operators.profile import profile
from strata.plans import silver as plan
from strata.plans import versions
from strata.session import ensure_checkpoint_dir


def bronze_film_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full extract of the film source: seven columns, every row, values unchanged."""
    return plan.extract(film_source(spark, tables_dir))


def snapshot_report(snapshot: DataFrame) -> DataFrame:
    """One row per snapshot column: name, Spark type, position and the row count."""
    fields = snapshot.schema.fields
    counted = snapshot.agg(F.count(F.lit(1)).alias("row_count"))
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(i).cast("int").alias("position"),
            F.col("row_count").cast("bigint").alias("row_count"),
        )
        for i, f in enumerate(fields, start=1)
    ]
    return counted.select(F.inline(F.array(*rows)))


def bronze_snapshot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and schema of the bronze film snapshot."""
    return snapshot_report(film_bronze(spark, tables_dir))


def silver_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean, typed, one-row-per-film silver table with audit columns and flags."""
    return plan.build_silver(film_bronze(spark, tables_dir))


def silver_gate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate report silver must pass before it is written."""
    return plan.gate_report(silver_film(spark, tables_dir))


def trusted_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows without a quality flag."""
    return plan.trusted_films(silver_film(spark, tables_dir))


def deduplicated_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One prepared, rule-passing row per film id."""
    return plan.deduplicated(film_bronze(spark, tables_dir))


def rejected_film_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows rejected by the row rules, with the rules each breaks."""
    return plan.rejected_rows(film_bronze(spark, tables_dir))


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows failing each row rule and failing any."""
    return plan.rejection_summary(film_bronze(spark, tables_dir))


def silver_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every source row went: rejected, dropped as a duplicate, flagged, trusted."""
    bronze = film_bronze(spark, tables_dir)
    return plan.reconciliation(bronze, plan.build_silver(bronze))


def duplicate_film_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film ids with several rule-passing rows: copies and distinct versions."""
    return plan.duplicate_ids(film_bronze(spark, tables_dir))


def rating_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw rating spelling, the silver rating it maps to and its row count."""
    return plan.rating_conformance(film_bronze(spark, tables_dir))


def quality_flagged_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver films kept out of gold by a quality flag."""
    return plan.flagged_films(silver_film(spark, tables_dir))


def quality_issue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver films per quality issue reason (NULL for unflagged films)."""
    return plan.issue_summary(silver_film(spark, tables_dir))


def films_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted films per spoken language with the language name."""
    return plan.films_by_language(film_bronze(spark, tables_dir), languages(spark, tables_dir))


def dim_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language dimension with names stripped of padding."""
    return plan.language_dimension(languages(spark, tables_dir))


def film_rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films whose rental rate differs between their versions."""
    return versions.rate_changes(film_versions(spark, tables_dir))


def same_title_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films probably entered twice: same title and release year under different ids."""
    return versions.same_title(silver_film(spark, tables_dir))


def bronze_film_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, blank and distinct values and the range of each column of the raw snapshot."""
    return profile(film_bronze(spark, tables_dir))


def catalogue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted films in force at each month's end, with their mean rental rate and length."""
    ensure_checkpoint_dir(spark)
    history = versions.spans(film_versions(spark, tables_dir))
    return versions.by_month(history.drop("film_id", "title", "rating").checkpoint())


def film_source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films on which the database extract and the text feed disagree."""
    return versions.source_differences(film_bronze(spark, tables_dir), film_feed(spark, tables_dir))


def feed_price_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines whose rental rate differs from the catalogue's when they were received."""
    return versions.price_audit(versions.spans(film_versions(spark, tables_dir)), film_feed(spark, tables_dir))
