"""Near-duplicate vectors by an inverted file with product quantisation.

Every vector is filed in the list of its nearest centroid, with what is left of it coded in
subspaces. A vector is compared with the lists of its ``PROBES`` nearest centroids: a table
of distances to all code words gives the distance to each coded vector, and a coded vector is
passed over only if its coding error can't make up the difference. The rest are compared
exactly. Long lists are dealt into blocks, so no task holds a whole one. A link counts for both
vectors, also if only one of them looks into the other's list.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.session import ensure_checkpoint_dir

#: Vectors on which centroids and code words are fitted, at most about.
SAMPLE = 16_384
#: Vectors in a list, about, while there are at most ``LISTS`` of them.
LIST, LISTS = 200, 1024
PROBES, SUBSPACES, WORDS = 24, 8, 128
#: Filed vectors and compared vectors in one task.
FILED, ASKING = 4096, 16_384


def nearest(points: np.ndarray, centres: np.ndarray, count: int = 1) -> np.ndarray:
    """Indices of the nearest centres of each point, the nearest first."""
    far = (centres**2).sum(axis=1) - 2 * points @ centres.T
    return np.argsort(far, axis=1, kind="stable")[:, :count] if count > 1 else far.argmin(axis=1)[:, None]


def centres(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """k-means; a centre without points stays where it is."""
    found = points[np.random.default_rng(0).permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        own = nearest(points, found)[:, 0]
        sums, sizes = np.zeros_like(found), np.bincount(own, minlength=len(found))
        np.add.at(sums, own, points)
        found[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return found


@dataclass(frozen=True)
class Quantiser:
    """Centroids of the lists and, for each slice of the dimensions, its code words."""

    lists: np.ndarray
    slices: tuple[slice, ...]
    words: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        coarse = centres(sample, lists)
        rest = sample - coarse[nearest(sample, coarse)[:, 0]]
        cuts = np.linspace(0, sample.shape[1], min(SUBSPACES, sample.shape[1]) + 1).astype(int)
        slices = tuple(slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True))
        return cls(coarse, slices, tuple(centres(rest[:, s], WORDS) for s in slices))

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code words of residuals, and how far each is from what its code stands for."""
        codes = np.column_stack([nearest(rest[:, s], w)[:, 0] for s, w in zip(self.slices, self.words, strict=True)])
        read = np.column_stack([w[codes[:, i]] for i, w in enumerate(self.words)])
        return codes, np.sqrt(((rest - read) ** 2).sum(axis=1))

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distance of each residual to each coded one, by table."""
        total = np.zeros((len(rest), len(codes)))
        for i, (s, words) in enumerate(zip(self.slices, self.words, strict=True)):
            table = (rest[:, s] ** 2).sum(axis=1)[:, None] + (words**2).sum(axis=1) - 2 * rest[:, s] @ words.T
            total += table[:, codes[:, i]]
        return total


def joined(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` nodes, the smallest one it reaches over links ``a``-``b``."""
    label, before = np.arange(count), None
    while before is None or (label != before).any():
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
    return label


def _comparing(quantiser: Quantiser, similarity: float):
    """Compares the vectors that ask with those filed in one block of a list. Gives each one
    with a link its number of links here, and one that it is connected with."""
    reach = np.sqrt(2 - 2 * similarity) + 1e-9

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        centre = quantiser.lists[rows["list"].iloc[0]]
        filed, asking = rows[~rows["asks"]], rows[rows["asks"]]
        if not len(filed) or not len(asking):
            return pd.DataFrame({"id": [], "links": [], "other": []}, dtype="i8")
        x, q = (_unit(np.stack(side["vector"].to_numpy()).astype("f8")) for side in (filed, asking))
        codes, error = quantiser.encode(x - centre)
        ids, copies, asked, askers = (side[c].to_numpy() for side in (filed, asking) for c in ("id", "copies"))
        homes = np.array([lists[0] for lists in asking["lists"]])
        asks_back = np.zeros((len(x), len(quantiser.lists)), bool)
        for i, lists in enumerate(filed["lists"]):
            asks_back[i, lists] = True
        nodes = np.unique(np.concatenate([asked, ids]))
        asked_at, filed_at = np.searchsorted(nodes, asked), np.searchsorted(nodes, ids)
        links, met, label = np.zeros(len(nodes), "i8"), np.zeros(len(nodes), bool), np.arange(len(nodes))
        # Slice by slice, so that a dense list's links are counted and never kept.
        for i in range(0, len(q), 512):
            some = slice(i, i + 512)
            near = quantiser.distances(q[some] - centre, codes) <= (reach + error) ** 2
            seen = np.flatnonzero(near.any(axis=0))
            linked = near[:, seen] & (q[some] @ x[seen].T >= similarity) & (asked[some, None] != ids[seen])
            alone = linked & ~asks_back[np.ix_(seen, homes[some])].T
            here, there = asked_at[some], filed_at[seen]
            links[here] += linked @ copies[seen]
            links[there] += askers[some] @ alone
            met[here] |= linked.any(axis=1)
            met[there] |= linked.any(axis=0)
            linked &= label[here][:, None] != label[there]
            if linked.any():
                one, other = np.nonzero(linked)
                label = joined(np.concatenate([here[one], np.arange(len(nodes))]), np.concatenate([there[other], label]), len(nodes))
        return pd.DataFrame({"id": nodes[met], "links": links[met], "other": nodes[label[met]]})

    return compare


def near_duplicates(df: DataFrame, similarity: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row: ``key``, ``n_links`` (other rows with at least this cosine),
    ``component_id`` (smallest key reachable over links, its own included).

    Equal vectors are compared once for all. Vectors that are NULL or zero, hold NULL or
    non-finite numbers or have another length than most link with nothing.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kind = "float" if df.schema[vector].dataType.simpleString() == "array<float>" else "double"
    values = F.col(vector).cast(f"array<{kind}>")  # floats stay as they are and take half the room
    limit = F.lit(float("inf"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)) & F.exists(values, lambda x: x != 0)
    rows = df.select(F.col(key).alias("key"), F.when(usable, values).alias("v"))
    classes = rows.where("v IS NOT NULL").groupBy("v").agg(F.min("key").alias("id"), F.count("*").alias("copies")).checkpoint()
    alone = rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    lengths = classes.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return alone
    total, compared = lengths["count"], classes.where(F.size("v") == lengths["n"])
    share = min(1.0, SAMPLE / total)
    sample = compared.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < max(int(share * 1_000_000), 1)).select("v").toPandas()["v"]
    points = np.stack(sample.to_numpy()) if len(sample) else np.ones((1, lengths["n"]))
    points = _unit(points)
    quantiser = Quantiser.fit(points, int(np.clip(total // LIST, 1, min(LISTS, len(points)))))

    def file(batches):
        for batch in batches:
            if len(batch):
                unit = _unit(np.stack([np.asarray(v, "f8") for v in batch.column("v").to_pylist()]))
                lists = nearest(unit, quantiser.lists, max(2, PROBES))
                yield pa.record_batch({"id": batch.column("id"), "copies": batch.column("copies"), "vector": batch.column("v"), "lists": list(lists.astype("i4"))})

    filed = compared.mapInArrow(file, f"id long, copies long, vector array<{kind}>, lists array<int>").checkpoint()
    # At most LISTS rows each: how many blocks the lists and those who ask need.
    sizes = {r["list"]: r["count"] for r in filed.groupBy(F.col("lists")[0].alias("list")).count().collect()}
    asking = {r["list"]: r["count"] for r in filed.select(F.explode("lists").alias("list")).groupBy("list").count().collect()}
    numbers = range(len(quantiser.lists))
    blocks = F.array(*[F.lit(-(-sizes.get(i, 0) // FILED)) for i in numbers])
    sides = F.array(*[F.lit(-(-asking.get(i, 0) // ASKING)) for i in numbers])

    def deal(lists, own, other, asks):
        """To its own block of a list, once for each block of the other side."""
        known = F.slice("lists", 1, 1) if asks else F.col("lists")
        one = filed.select("id", "copies", "vector", known.alias("lists"), F.explode(lists).alias("list"))
        mine = F.pmod(F.xxhash64("id"), F.get(own, F.col("list").cast("int"))).cast("int")
        count = F.get(other, F.col("list").cast("int"))
        theirs = F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)))
        one = one.withColumn("mine", mine).withColumn("theirs", theirs).withColumn("asks", F.lit(asks))
        names = {"mine": "side", "theirs": "block"} if asks else {"mine": "block", "theirs": "side"}
        return one.withColumnsRenamed(names)

    both = deal(F.slice("lists", 1, 1), blocks, sides, False).unionByName(deal(F.col("lists"), sides, blocks, True))
    linked = both.groupBy("list", "block", "side").applyInPandas(_comparing(quantiser, similarity), "id long, links long, other long")
    linked = linked.checkpoint()
    reached = components(linked.select("id", "other")).withColumnRenamed("node", "id")
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    found = classes.join(counts, "id", "left").join(reached, "id", "left").select(
        F.col("v").alias("w"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")
    )
    return rows.join(found, F.col("v") == F.col("w"), "left").select(
        F.col("key").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "key").alias("component_id")
    )


def _unit(points: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled first, so that squares neither overflow nor vanish."""
    points = points / np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)
