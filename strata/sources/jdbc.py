"""Extracting a table over JDBC with a source-side projection and parallel reads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConnection:
    """Where and how to connect. ``properties`` carries user, password, driver..."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class JdbcPartitioning:
    """Split the extract into ``partitions`` range queries on a numeric column."""

    column: str
    lower_bound: int
    upper_bound: int
    partitions: int


def read_jdbc(
    spark: SparkSession,
    connection: JdbcConnection | None,
    table: str | None,
    columns: Sequence[str],
    partitioning: JdbcPartitioning | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Full extract of ``columns`` from ``table``, projected by the database.

    Refuses to start without a connection URL, a table or columns. Without
    ``partitioning`` one task reads everything; with it, ``partitions`` tasks read
    disjoint ranges (rows outside the bounds still land in the edge ranges).
    """
    if connection is None or not connection.url:
        raise ValueError("JDBC extract needs a connection URL")
    if not table:
        raise ValueError("JDBC extract needs a source table")
    if not columns:
        raise ValueError("JDBC extract needs the columns to read")
    select_list = ", ".join(columns)
    reader = (
        spark.read.format("jdbc")
        .option("url", connection.url)
        .option("dbtable", f"(SELECT {select_list} FROM {table}) src")
        .option("fetchsize", str(fetch_size))
    )
    for key, value in connection.properties.items():
        reader = reader.option(key, value)
    if partitioning is not None:
        if partitioning.partitions < 1 or partitioning.upper_bound < partitioning.lower_bound:
            raise ValueError("JDBC partitioning needs ascending bounds and at least one partition")
        reader = (
            reader.option("partitionColumn", partitioning.column)
            .option("lowerBound", str(partitioning.lower_bound))
            .option("upperBound", str(partitioning.upper_bound))
            .option("numPartitions", str(partitioning.partitions))
        )
    # Databases that fold unquoted names to upper case report FILM_ID for film_id;
    # the extract keeps the names it was asked for, in order.
    return reader.load().toDF(*columns)
