"""Hashed n-gram indicators of texts, and their statistics over labelled rows.

A text's features are distinct integers below ``SPACE``; how often one occurs is not kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import texts

SPACE = 1 << 18
Features = Callable[[str], np.ndarray]

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
#: Small letters and bytes beyond ASCII become a, capitals A, digits 0, white space one space.
_KINDS = bytes.maketrans(
    _LETTERS + _LETTERS.upper() + b"0123456789\t\n\r" + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"   " + b"a" * 128,
)
_IN_WORD = np.frombuffer(_KINDS, np.uint8) == ord("a")


def _hash(codes: np.ndarray) -> np.ndarray:
    return ((codes.astype("<u8") + np.uint64(1)) * _MULTIPLIER) >> np.uint64(64 - 18)


def shapes(text: str) -> np.ndarray:
    """How a text is written, whatever its words: n-grams of 1 to 5 kinds of characters,
    runs of letters, digits and spaces as one, and of 2 to 5 equal words in a row."""
    kinds = np.frombuffer(text.encode().translate(_KINDS), np.uint8)
    if not len(kinds):
        return np.empty(0, "i8")
    run = (kinds[1:] == kinds[:-1]) & np.isin(kinds[1:], np.frombuffer(b"aA0 ", np.uint8))
    kinds = kinds[np.concatenate([[True], ~run])].astype("<u8")
    grams, code = [kinds], kinds
    for n in range(1, 5):
        code = (code[:-1] << np.uint64(8)) | kinds[n:]
        grams.append(code)
    words = text.split()
    same = np.fromiter(map(eq, words, words[1:]), bool, max(len(words) - 1, 0))
    repeats = []
    for n in range(2, 6):
        if same.any():
            repeats.append((1 << 48) + n)
        same = same[:-1] & same[1:]
    return np.unique(_hash(np.concatenate([*grams, np.array(repeats, "<u8")]))).astype("i8")


def word_starts(text: str) -> np.ndarray:
    """The first 3 to 7 bytes of all words, and whole words of up to 12: with the endings
    left out, inflected forms of a word share features."""
    data = np.frombuffer(text.lower().encode() + b" " * 12, np.uint8)
    inside = _IN_WORD[data]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    code, grams = np.zeros(len(starts), "<u8"), []
    for n in range(12):
        byte = data[starts + n]
        letter = _IN_WORD[byte]
        if n >= 1:
            grams.append(code[~letter] * np.uint64(31))
        starts, code = starts[letter], code[letter] * np.uint64(0x100000001B3) + byte[letter]
        if 2 <= n < 7:
            grams.append(code)
    return np.unique(_hash(np.concatenate(grams))).astype("i8")


def count_features(labelled: DataFrame, features: Features, labels: Sequence[str], text: str = "text") -> pd.DataFrame:
    """In how many texts each feature occurs (``texts``), and in how many of those that have 1
    in each column of ``labels`` (0 or 1, never NULL), over all rows. Feature -1 counts all
    texts. Each task adds up its own rows, so at most ``SPACE`` rows leave it, and as many come
    back."""

    def count(batches):
        seen = np.zeros((len(labels) + 1, SPACE + 1), "i8")
        for batch in batches:
            ones = zip(*(batch.column(label).to_pylist() for label in labels), strict=True)
            for value, marks in zip(texts(batch, text), ones, strict=True):
                found = np.append(features(value), SPACE)
                seen[0, found] += 1
                for i, mark in enumerate(marks, 1):
                    if mark:
                        seen[i, found] += 1
        used = np.flatnonzero(seen[0])
        names = np.where(used == SPACE, -1, used)
        yield pa.record_batch({"feature": names, "texts": seen[0, used]} | {c: seen[i, used] for i, c in enumerate(labels, 1)})

    rows = labelled.select(text, *[F.col(c).cast("int").alias(c) for c in labels])
    counts = rows.mapInArrow(count, "feature long, texts long" + "".join(f", `{c}` long" for c in labels))
    return counts.groupBy("feature").agg(*[F.sum(c).alias(c) for c in ("texts", *labels)]).toPandas().set_index("feature")


def sample_rows(labelled: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` of the labelled rows, chosen by a hash of their key; all if there are
    fewer. Only the keys are read to count them."""
    share = rows / max(labelled.select(key).count(), 1)
    return labelled.where(F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000)) if share < 1 else labelled
