"""The category operators applied to other tables: order lines and parts.

These run the same coverage, ranking, mode, quantile and overview operators on tables
with very different shapes: a few flag pairs over many lines, a key with very many
values (orders), and a catalogue with many small categories (part types).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import analytics as A
from strata.operators.marts import overview
from strata.sources.tables import table_path

QUARTILES = (0.25, 0.5, 0.75)


def _table(spark: SparkSession, tables_dir: str, name: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def lineitem_flag_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all order lines per (return flag, line status)."""
    lines = _table(spark, tables_dir, "lineitem", ["l_returnflag", "l_linestatus"])
    return A.coverage(lines, ["l_returnflag", "l_linestatus"], "lines")


def order_line_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order densely ranked by its number of lines, most first."""
    lines = _table(spark, tables_dir, "lineitem", ["l_orderkey"])
    return A.rank_by_frequency(lines, ["l_orderkey"], "lines", "rank").select("l_orderkey", "lines", "rank")


def part_type_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per part type: count, mean price and size, share, rank, low-data and dominance."""
    parts = _table(spark, tables_dir, "part", ["p_type", "p_retailprice", "p_size"])
    return overview(parts, ["p_type"], "parts", {"avg_retailprice": "p_retailprice", "avg_size": "p_size"})


def part_brand_mode_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per part size: the most frequent brand, its count and whether it occurs 3 times."""
    parts = _table(spark, tables_dir, "part", ["p_size", "p_brand"])
    return A.mode_reliability(parts, "p_brand", ["p_size"], 3, "mode_brand", "mode_frequency")


def lineitem_quantity_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of line quantity per return flag (sketch-based, one pass)."""
    lines = _table(spark, tables_dir, "lineitem", ["l_returnflag", "l_quantity"])
    present = lines.where(F.col("l_quantity").isNotNull())
    names = ["p25_quantity", "median_quantity", "p75_quantity"]
    return A.quantiles(present, "l_quantity", QUARTILES, names, by=["l_returnflag"])
