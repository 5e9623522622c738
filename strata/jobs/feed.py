"""Jobs for the text catalogue feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.inputs import film_feed
from strata.plans import feed as plan


def bronze_film_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed landed unchanged with its declared all-text schema."""
    return plan.bronze_feed(film_feed(spark, tables_dir))


def feed_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed values present but not readable as numbers."""
    return plan.cast_failures(film_feed(spark, tables_dir))


def silver_film_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver film table built from the feed with silver's rules and survivors."""
    return plan.build_feed_silver(film_feed(spark, tables_dir))
