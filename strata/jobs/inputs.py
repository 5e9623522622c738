"""Input tables of the jobs, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from strata.plans import film as spec
from strata.plans.silver import extract
from strata.sources.tables import read_declared, table_path


def film_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The film source: only the seven extracted columns are read."""
    return read_declared(spark, table_path(tables_dir, "film"), spec.SOURCE_SCHEMA)


def film_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The film source with the time at which each row was last changed."""
    schema = StructType([*spec.SOURCE_SCHEMA.fields, StructField("last_update", TimestampNTZType())])
    return read_declared(spark, table_path(tables_dir, "film"), schema)


def film_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze snapshot as the extract produces it."""
    return extract(film_source(spark, tables_dir))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The languages lookup."""
    return read_declared(spark, table_path(tables_dir, "languages"), spec.LANGUAGES_SCHEMA)


def film_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue feed; input whose columns differ from the declared ones is refused."""
    return read_declared(spark, table_path(tables_dir, "film_feed"), spec.FEED_SCHEMA, exact=True)
