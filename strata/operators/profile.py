"""Column profiles and reports in reading order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.session import ensure_checkpoint_dir


def profile(df: DataFrame) -> DataFrame:
    """One row per column of text or exact numbers: ``column_name``, ``null_count``,
    ``blank_count`` (texts of nothing but white space; NULL for numbers), ``distinct_count``,
    ``min_value`` and ``max_value`` as text.

    The table is read once. Each task counts its pairs of column and value, so that only
    distinct pairs are shuffled, and a value that fills a column costs one row for each task.
    """
    texts = {f.name for f in df.schema if isinstance(f.dataType, StringType)}
    pairs = [
        F.struct(
            F.lit(i).alias("at"),
            F.col(f"`{c}`").cast("string").alias("value"),
            (F.lit(None) if c in texts else F.col(f"`{c}`")).cast("decimal(38,6)").alias("number"),
        )
        for i, c in enumerate(df.columns)
    ]
    counts = df.select(F.inline(F.array(*pairs))).groupBy("at", "value", "number").agg(F.count("*").alias("rows"))
    ordered = F.when(F.col("value").isNotNull(), F.struct("number", "value"))
    found = counts.groupBy("at").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.col("value").rlike(r"^[\x09-\x0D\x20]*\z"), F.col("rows")).otherwise(0)).alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.min(ordered)["value"].alias("min_value"),
        F.max(ordered)["value"].alias("max_value"),
    )
    names = df.sparkSession.createDataFrame([(i, c, c in texts) for i, c in enumerate(df.columns)], "at int, column_name string, text boolean")
    filled = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("null_count", "blank_count", "distinct_count")}
    return names.join(found, "at", "left").select(
        "column_name",
        filled["null_count"].alias("null_count"),
        F.when(F.col("text"), filled["blank_count"]).alias("blank_count"),
        filled["distinct_count"].alias("distinct_count"),
        "min_value",
        "max_value",
    )


def with_position(df: DataFrame, group: str, order: Sequence[Column]) -> DataFrame:
    """Add ``position``, a row's place from 1 among those of its ``group`` (never NULL).

    Rows are sorted over all partitions, and numbered by what each partition holds of a
    group, so no group has to fit a task. Rows that tie in ``order`` get any order, but each
    its own position.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(F.col(group), *order).sortWithinPartitions(group, *order)
    placed = ordered.withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}).checkpoint()
    parts = placed.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    position = (F.col("_before") + F.col("_at") - F.col("_first") + 1).alias("position")
    return placed.join(parts, [group, "_part"]).select(*df.columns, position)
