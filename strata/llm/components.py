"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (two columns of one type): ``node`` and ``component``, the
    smallest node that it can reach.

    Each round first hangs the larger neighbours of every node on the smallest one, then
    its smaller neighbours; the links become stars after about log(nodes) rounds. Every
    round shuffles the links by key, whatever their form, and is checkpointed. Rows with
    NULL and links of a node with itself are passed over.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v")))
    edges = edges.distinct().checkpoint()
    before = None
    while (state := _sum(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        hung = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        hung = hung.distinct()
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        rest = hung.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = rest.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
    roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _sum(edges: DataFrame) -> tuple:
    """Count and checksum: equal for equal sets of links."""
    h = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.sum(h.cast("decimal(38,0)")), F.bit_xor(h)).first())
