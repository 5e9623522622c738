"""Fingerprints of texts that tell how few edits lead from one to another.

An order MinHash of a text takes its runs of ``K`` characters, each with the number of equal
runs before it, and hashes them. For each of its ``PARTS`` parts the hashes are drawn anew; the
``TUPLE`` runs with the smallest ones are put in the order in which they stand in the text, and
the hash of that tuple is the part. Equal parts need equal runs in equal order, which edit
distance asks for and a set of runs does not.

A long text is stood for by the ``SAMPLE`` runs whose first hash is smallest. Similar texts share
most of these, wherever they stand, so all of a text counts alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K, PARTS, TUPLE, SAMPLE = 5, 64, 2, 512
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _C
    return x ^ (x >> np.uint64(31))


#: Odd factors that give each part its own order of the hashes.
_DRAWS = _mix(np.arange(1, PARTS + 1, dtype="<u8") * _A)[:, None] | np.uint64(1)


def _runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all numbered runs, and where they stand. A shorter text is one run."""
    letters = np.frombuffer(text.encode("utf-32-le"), "<u4").astype("<u8")
    k = min(K, len(letters))
    runs = np.zeros(len(letters) - k + 1, "<u8")
    for i in range(k):
        runs = runs * _A + letters[i : i + len(runs)] + np.uint64(1)
    runs = _mix(runs)
    # Sorting by hash with the place in the low bits brings equal runs together in order.
    low = np.uint64((1 << len(runs).bit_length()) - 1)
    ordered = np.sort((runs & ~low) | np.arange(len(runs), dtype="<u8"))
    place, number = (ordered & low).astype("i8"), np.arange(len(runs))
    first = np.concatenate([[True], (ordered[1:] & ~low) != (ordered[:-1] & ~low)])
    number -= np.maximum.accumulate(np.where(first, number, 0))
    return _mix(runs[place] + number.astype("<u8") * _A), place


def fingerprint(text: str) -> str:
    """``PARTS`` parts of four hexadecimal digits; all are 0000 for an empty text."""
    parts = np.zeros(PARTS, "<u8")
    if text:
        hashes, places = _runs(text)
        if len(hashes) > SAMPLE:
            small = np.argpartition(hashes, SAMPLE)[:SAMPLE]
            hashes, places = hashes[small], places[small]
        hashes = hashes[np.argsort(places)]
        drawn, rows, chosen = hashes * _DRAWS, np.arange(PARTS), []
        for _ in range(min(TUPLE, len(hashes))):
            chosen.append(drawn.argmin(axis=1))
            drawn[rows, chosen[-1]] = np.iinfo("u8").max
        for column in np.sort(chosen, axis=0):  # as the text has them
            parts = parts * _A + hashes[column]
        parts = _mix(parts) % np.uint64(65_535) + np.uint64(1)
    return parts.astype(">u2").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Share of equal parts; 1 for two empty texts."""
    a, b = (np.frombuffer(bytes.fromhex(x), ">u2") for x in (one, other))
    return float((a == b).mean())


def edit(text: str, other: str) -> str:
    """``text`` with its last third replaced by as many of the first characters of ``other``."""
    third = len(text) // 3
    return text[: len(text) - third] + other[:third]


def compare_neighbours(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its ``fingerprint``, that of its edited text (see ``edit``), and the
    likeness to it and to the next text, by descending integer ``key``; after the last comes
    the first. NULL texts are empty. A single row is its own neighbour.

    Rows are dealt by ranges of the key and read in order. The first row of each range is
    also sent to the range before, so no text but these moves twice.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.approxQuantile("key", [i / parts for i in range(1, parts)], 0.2 / parts) or []))
    above = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut >= F.col("key"))) if cuts else F.lit(0)
    rows = rows.withColumn("part", above)
    heads = sorted(rows.groupBy("part").agg(F.max("key").alias("key")).collect())  # one for each range
    before = [(head.key, heads[i - 1].part) for i, head in enumerate(heads)]
    also = F.broadcast(spark.createDataFrame(before, "key long, also int"))
    copies = rows.join(also, "key").select("key", "text", F.col("also").alias("part"), F.lit(True).alias("copy"))
    dealt = rows.withColumn("copy", F.lit(False)).unionByName(copies).repartitionById(parts, "part")

    def compare(batches):
        last = None
        for batch in batches:
            found = []
            for row_key, value, copy in zip(*(batch.column(c) for c in ("key", "text", "copy")), strict=True):
                value = value.as_py() or ""
                own = fingerprint(value)
                if last:
                    edited = edit(last[1], value)
                    other = fingerprint(edited)
                    found.append((*last, edited, other, likeness(last[2], other), likeness(last[2], own)))
                last = None if copy.as_py() else (row_key.as_py(), value, own)
            names = (key, "text", "fingerprint", "edited", "edited_fingerprint", "near_edited", "near_next")
            if found:
                yield pa.record_batch(dict(zip(names, map(list, zip(*found, strict=True)), strict=True)))

    types = "text string, fingerprint string, edited string, edited_fingerprint string, near_edited double, near_next double"
    return dealt.sortWithinPartitions("copy", F.desc("key")).mapInArrow(compare, f"`{key}` long, {types}")
