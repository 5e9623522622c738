"""Audit stamps: layer metadata on silver rows and job metadata on gold tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JOB_COLUMNS = ("job_name", "job_version", "execution_ts")


def run_time(at: datetime | None) -> Column:
    """The run's timestamp: a fixed literal when given, else the query's start time.

    Pass one ``at`` to every table of a refresh so they all carry the same stamp.
    """
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def with_audit(
    df: DataFrame,
    layer: str,
    source: str,
    version: str,
    environment: str,
    at: datetime | None = None,
    processed_column: str = "silver_processed_at",
) -> DataFrame:
    """Append the processing time and the layer, source, version and environment."""
    return df.withColumns(
        {
            processed_column: run_time(at),
            "data_layer": F.lit(layer),
            "source_table": F.lit(source),
            "pipeline_version": F.lit(version),
            "environment": F.lit(environment),
        }
    )


def with_job(df: DataFrame, name: str, version: str = "v1", at: datetime | None = None) -> DataFrame:
    """Append ``job_name``, ``job_version`` and ``execution_ts``."""
    return df.withColumns(
        {"job_name": F.lit(name), "job_version": F.lit(version), "execution_ts": run_time(at)}
    )
