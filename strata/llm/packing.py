"""Packing documents into as few training sequences of fixed length as possible.

Documents are cut only where they are longer than a sequence. Groups of pieces are packed
apart by best-fit decreasing, and dual-feasible functions give each group a number of
sequences that no packing can beat. A group that reaches its bound gives up only its
emptiest sequence; any other gives up all that have a gap. What was given up is dealt
into fewer groups and packed again, until one group is left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import free_name, texts
from strata.llm.words import library_encoder
from strata.session import ensure_checkpoint_dir

#: Pieces that are packed together in one task.
GROUP = 50_000


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing of ``lengths`` needs: the best bound of the functions that
    count lengths over ``capacity - k`` as full, and lengths below ``k`` as nothing."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(1, capacity // 2 + 1)
    full = number[-1] - number[capacity - k]
    between = total[capacity - k] - total[k - 1]
    return int(max(-(-total[-1] // capacity), (full - (-between // capacity)).max(initial=0)))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each length, by best-fit decreasing, and each sequence's gap."""
    sequence, offset = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    gaps: list[int] = []
    with_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_gaps = 0  # bit g is set if a sequence with gap g is open
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = open_gaps >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            found = with_gap[gap].pop()
            if not with_gap[gap]:
                open_gaps ^= 1 << gap
        else:
            gap, found = capacity, len(gaps)
            gaps.append(capacity)
        sequence[i], offset[i], gaps[found] = found, capacity - gap, gap - length
        if gap > length:
            with_gap[gap - length].append(found)
            open_gaps |= 1 << (gap - length)
    return sequence, offset, np.array(gaps, "i8")


def token_pieces(df: DataFrame, tokenizer_path: str, end_id: int, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of whole texts (NULL: empty) and ``end_id``, cut into pieces of at most
    ``capacity``: key, piece, start, length, ids (binary, little-endian unsigned 32 bit)."""

    def cut(batches):
        encoder, end, step = library_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            keys, starts, pieces = [], [], []
            for k, found in zip(batch.column(0).to_pylist(), encoder(texts(batch, text)), strict=True):
                ids = found + end
                for start in range(0, len(ids), step):
                    keys.append(k)
                    starts.append(start // 4)
                    pieces.append(ids[start : start + step])
            columns = {
                key: pa.array(keys, pa.int64()),
                "piece": pa.array([s // capacity for s in starts], pa.int32()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array([len(p) // 4 for p in pieces], pa.int64()),
                "ids": pa.array(pieces, pa.binary()),
            }
            yield pa.record_batch(columns)

    return df.select(F.col(key).cast("long").alias(key), text).mapInArrow(
        cut, f"`{key}` long, piece int, start long, length long, ids binary"
    )


def _placing(capacity: int, level: int, last: bool):
    """Packs a group; marks what it gives up for another round unless this is the last."""

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy("i8")
        sequence, offset, gaps = best_fit(lengths, capacity)
        again = np.zeros(len(gaps), bool)
        if not last:
            again[np.argmax(gaps)] = True
            if len(gaps) > lower_bound(lengths, capacity):
                again |= gaps > 0
        number = (level << 56) + (int(rows["_group"].iloc[0]) << 32) + sequence
        places = {"sequence_id": number, "offset": offset, "again": again[sequence]}
        return rows[["_row", "length"]].assign(**places)

    return place


def pack(pieces: DataFrame, capacity: int, group: int = GROUP) -> DataFrame:
    """``pieces``, with a ``length`` from 1 to ``capacity``, with ``sequence_id`` and
    ``offset`` added. Each row is packed once, repeated rows too; columns of these two names
    are replaced. The pieces are checkpointed once, so hand over no more columns than needed."""
    ensure_checkpoint_dir(pieces.sparkSession)
    row = free_name(pieces, "_row")
    pieces = pieces.drop("sequence_id", "offset").withColumn(row, F.monotonically_increasing_id()).checkpoint()
    rest, placed, level, before, packed = pieces.select(F.col(row).alias("_row"), "length"), [], 0, float("inf"), None
    count = rest.count()
    while count:
        groups = -(-count // group)
        dealt = rest.withColumn("_group", F.pmod(F.xxhash64("_row", F.lit(level)), F.lit(groups)))
        tried = dealt.groupBy("_group").applyInPandas(
            _placing(capacity, level, groups == 1), "_row long, length long, sequence_id long, offset long, again boolean"
        )
        tried = tried.checkpoint()
        sums = tried.groupBy("again").agg(F.count("*").alias("pieces"), F.count_if(F.col("offset") == 0).alias("sequences")).collect()
        saved = before - sum(r.sequences for r in sums)
        if saved < 0:  # these pieces were better off as packed before
            placed.append(packed.where("again"))
            break
        packed = tried
        if 1000 * saved < before < float("inf"):  # little is gained by now
            placed.append(packed)
            break
        placed.append(packed.where("NOT again"))
        count, before = next(((r.pieces, r.sequences) for r in sums if r.again), (0, 0))
        rest, level = packed.where("again").select("_row", "length"), level + 1
    if not placed:
        return pieces.drop(row).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    found = placed[0]
    for more in placed[1:]:
        found = found.unionByName(more)
    return pieces.join(found.select(F.col("_row").alias(row), "sequence_id", "offset"), row).drop(row)
