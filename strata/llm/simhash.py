"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint is cut into segments, and the number of set bits in each makes it a point; the
Manhattan distance of two points is never more than the number of differing bits. So points of
fingerprints that differ in ``d`` bits agree in all but ``d`` segments at most. The segments are
dealt into ``d + AGREEING`` blocks, of which ``AGREEING`` then agree, and points are joined in
the grid of every choice of so many blocks. Pairs that meet are compared exactly.
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import texts, with_column
from strata.llm.components import components
from strata.session import ensure_checkpoint_dir

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Blocks of bit counts in which two fingerprints have to agree to be compared. With more, fewer
#: pairs are compared, and each fingerprint is entered more often.
AGREEING = 4
#: The lower bit of each segment of two bits.
LOWER = 0x5555555555555555


def fingerprint(text: str, shingle: int) -> int:
    """64 bits, each set if it is in over half the hashes of the text's word shingles.

    A-Z are lower-cased. A text of fewer words is one shingle; without words it gives 0.
    """
    words = WORD.findall(text.encode().lower())  # bytes.lower changes A-Z only
    if not words:
        return 0
    ends = np.cumsum([len(word) + 1 for word in words]).tolist()
    starts, joined, digest = [0, *ends], b" ".join(words), xxhash.xxh64_intdigest
    stops = ends[shingle - 1 :] or ends[-1:]
    hashes = [digest(joined[a : b - 1], 42) for a, b in zip(starts, stops, strict=False)]
    bits = np.zeros(64, "i8")
    for i in range(0, len(hashes), 4096):
        some = np.array(hashes[i : i + 4096], ">u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(some, axis=1).sum(axis=0, dtype="i8")
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def fingerprints(df: DataFrame, shingle: int = 3, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add ``name`` (the 64 bits as a long) to the other columns in place of ``text``.
    NULL is an empty text; a column already called ``name`` is replaced."""
    kept = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in (name, text)], F.col(text))
    out = kept.drop(text)

    def add(batches):
        for batch in batches:
            found = np.array([fingerprint(value, shingle) for value in texts(batch, text)], "<u8").view("<i8")
            yield with_column(batch.drop_columns([text]), name, pa.array(found))

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema]
    return kept.mapInArrow(add, ", ".join([*types, f"`{name}` long"]))


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct longs in the only column that differ in at most
    ``distance`` bits."""
    (column,) = prints.columns
    higher = F.shiftrightunsigned(column, 1)
    both, one = (bits.bitwiseAND(F.lit(LOWER)) for bits in (higher.bitwiseAND(F.col(column)), higher.bitwiseXOR(F.col(column))))
    counts = F.shiftleft(both, 1).bitwiseOR(one)  # the number of set bits of each segment, in its place
    blocks = np.array_split(np.arange(32), distance + AGREEING)
    cells = [
        F.col("counts").bitwiseAND(F.lit(_signed(sum(3 << 2 * int(i) for block in chosen for i in block))))
        for chosen in itertools.combinations(blocks, AGREEING)
    ]
    # Spread first: few tasks may hold all fingerprints, and each becomes many rows.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = prints.repartition(parts, column).select(column, counts.alias("counts"))
    left = points.select(F.col(column).alias("a"), F.posexplode(F.array(*cells)).alias("choice", "cell"))
    right = left.withColumnRenamed("a", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return left.join(right, ["choice", "cell"]).where(near).select("a", "b").distinct()


def _signed(bits: int) -> int:
    """64 bits as Spark's long."""
    return bits - (bits >> 63 << 64)


def near_duplicates(df: DataFrame, distance: int = 2, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each input row: ``key``, ``fingerprint`` (long) and ``component_id``, the
    smallest key that can be reached over fingerprints differing in ``distance`` bits.

    Equal fingerprints are joined first, so copies cost one comparison. Texts without words
    have fingerprint 0 and are near duplicates of each other.
    """
    ensure_checkpoint_dir(df.sparkSession)
    printed = fingerprints(df.select(key, text), shingle, text).checkpoint()
    classes = printed.groupBy("fingerprint").agg(F.min(key).alias("first"))
    found = components(links(classes.select("fingerprint"), distance))  # by fingerprint
    of_class = classes.join(found, classes["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = of_class.groupBy("component").agg(F.min("first").alias("component_id"))
    named = of_class.join(smallest, "component").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select(key, "fingerprint", "component_id")
