"""Tokenizing texts word by word, so that repeated words are encoded once.

A byte-level or word-level BPE tokenizer never merges across the start of a word, so a
text cut at the spaces before words has the same ids as the whole text. Words repeat
far more often than texts, and a lookup costs a small part of an encoding.

Tokenizers of two widespread kinds, GPT-2's and CLIP's, cut texts into pieces by a known
pattern before they merge anything. For these the pieces are remembered instead: there are
fewer of them than words, as the same word comes with many marks around it.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np

#: A space that certainly starts a new token: no white space stands on either side.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
#: Stands between words that are encoded in one call; words that hold it go alone.
MARK = "\0"
#: Characters of text whose new words are encoded together.
TOGETHER = 500_000

#: Patterns of pieces; L, N and S stand for all letters, numbers and white space up to U+FFFF.
GPT2_PIECES = " [{L}]+|[{L}]+|'(?:[stmd]|re|ve|ll)| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
CLIP_PIECES = "[{L}]+|'(?:[stmd]|re|ve|ll)|[{N}]|[^{S}{L}{N}]+"
#: CLIP's settings in a ``tokenizers`` file.
CLIP_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
CLIP_SPLIT = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
#: Characters beyond U+FFFF, some of them letters or numbers; emoji are neither.
RARE = "\U00010000-\U0001f2ff\U0001fb00-\U0010ffff"


class WordEncoder:
    """Encodes texts by ``encode``, which maps a string to its ids, and remembers up to
    about ``limit`` words. Ids are bytes: little-endian, unsigned, 32 bit."""

    def __init__(self, encode: Callable[[str], list[int]], limit: int = 400_000):
        self._encode, self._limit, self._known = encode, limit, {}
        self._mark = encode(" " + MARK)

    def __call__(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each whole text, in order; the empty text has none."""
        some: list[str] = []
        size = 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size > TOGETHER:
                yield from self._texts(some)
                some, size = [], 0
        yield from self._texts(some)

    def _texts(self, texts: list[str]) -> Iterator[bytes]:
        if len(self._known) > self._limit:
            self._known.clear()
        look, new, cut = self._known.get, set(), []
        for text in texts:
            first, *words = text.split(" ")
            ids = list(map(look, words))
            missing = {word for word, found in zip(words, ids, strict=True) if found is None}
            if any(not word or word[0].isspace() for word in missing):  # a run of white space was cut
                first, *words = WORD_START.split(text)
                ids = list(map(look, words))
                missing = {word for word, found in zip(words, ids, strict=True) if found is None}
            new |= missing
            cut.append((first, words, ids))
        if new:
            self._learn(list(new))
        for first, words, ids in cut:
            rest = [found or self._known[word] for word, found in zip(words, ids, strict=True)]
            yield b"".join([array("I", self._encode(first)).tobytes(), *rest])

    def _learn(self, words: list[str]) -> None:
        joined = f" {MARK} ".join(words)
        if joined.count(MARK) >= len(words):
            self._known.update((word, array("I", self._encode(" " + word)).tobytes()) for word in words)
            return
        ids = np.array(self._encode(f" {joined} {MARK}"), "<u4")
        ends = np.flatnonzero(ids == self._mark[-1]) + 1
        data, cuts, mark = ids.tobytes(), [0, *(ends * 4).tolist()], 4 * len(self._mark)
        self._known.update((word, data[a : b - mark]) for word, a, b in zip(words, cuts[:-1], cuts[1:], strict=True))


class Pieces(dict):
    """The ids of pieces, each encoded by ``encode`` when it is first asked for. Of about
    ``limit`` pieces, those not asked for lately are forgotten."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = 800_000):
        super().__init__()
        self._encode, self._half, self._older = encode, limit // 2, {}

    def __missing__(self, piece: str) -> bytes:
        found = self[piece] = self._older.pop(piece, None) or self._encode(piece)
        return found

    def forget(self) -> None:
        """Drop what was not asked for since the last time, if there is much."""
        if len(self) > self._half:
            self._older = dict(self)
            self.clear()


class PieceEncoder:
    """Encodes texts by the model of a ``tokenizers`` tokenizer, piece by piece. Texts with
    rare characters are cut by the library, others by an expression that cuts them alike."""

    def __init__(self, tokenizer, pattern: str, lower: bool):
        from tokenizers import Regex, normalizers, pre_tokenizers

        common = [chr(i) for i in range(0x10000) if not 0xD800 <= i < 0xE000]

        def only(others: str) -> str:
            return normalizers.Replace(Regex(others), "").normalize_str("".join(common))

        self._cut = re.compile(pattern.format(L=only(r"\P{L}+"), N=only(r"\P{N}+"), S=only(r"\S+"))).findall
        self._lower, self._normalizer, self._splitter = lower, tokenizer.normalizer, tokenizer.pre_tokenizer
        rare = RARE
        if lower:  # Python and the library know different versions of Unicode; accents show how marks are ordered
            normal, tried = self._normalizer.normalize_str, {c: f"\u0301{c}\u0334" for c in common if not c.isspace()}
            rare += "".join(c for c, t in tried.items() if normal(t) != lowered(t) or lowered(c) > "\uffff")
        self._rare = re.compile(f"[{rare}]").search
        letters = set(pre_tokenizers.ByteLevel.alphabet())  # a byte's letter is itself or, in order, one from U+0100 on
        others = iter(sorted(c for c in letters if c > "\xff"))
        table = {i: chr(i) if chr(i) in letters else next(others) for i in range(256)}
        tokenize, space = tokenizer.model.tokenize, table[ord(" ")]

        def encode(piece: str) -> bytes:
            if piece.isascii() and piece.isprintable():  # all but the space stand for themselves
                piece = piece.replace(" ", space)
            else:
                piece = piece.encode().decode("latin-1").translate(table)
            return array("I", [token.id for token in tokenize(piece)]).tobytes()

        self.known = Pieces(encode)

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text, as the tokenizer cuts it."""
        if text.isascii() or not self._rare(text):
            return self._cut(lowered(text) if self._lower else text)
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]

    def __call__(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each whole text, in order; the empty text has none."""
        for text in texts:
            yield b"".join(map(self.known.__getitem__, self.pieces(text)))
            self.known.forget()


def lowered(text: str) -> str:
    """Composed characters in lower case, each by itself: a sigma that ends a word is like others."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def known_pieces(path: str) -> tuple[str, bool] | None:
    """The pattern by which a ``tokenizers`` file cuts texts and whether it lowers them first;
    None if it is of another kind."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    if settings["model"].get("type", "BPE") != "BPE" or settings["truncation"] or settings["padding"]:
        return None
    if not all(token["special"] for token in settings["added_tokens"]):
        return None
    normalizer, splitter = settings["normalizer"], settings["pre_tokenizer"] or {}
    bytewise = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
    if normalizer is None and splitter == bytewise | {"use_regex": True}:
        return GPT2_PIECES, False
    split = {"type": "Split", "pattern": CLIP_SPLIT, "behavior": "Removed", "invert": True}
    clip = {"type": "Sequence", "pretokenizers": [split, bytewise | {"use_regex": False}]}
    if normalizer == {"type": "Sequence", "normalizers": CLIP_NORMALIZERS} and splitter == clip:
        return CLIP_PIECES, True
    return None


@functools.lru_cache(maxsize=1)
def library_encoder(path: str) -> WordEncoder | PieceEncoder:
    """Encoder for a ``tokenizers`` file; strings of special tokens are ordinary text. A
    Python worker keeps it, with the words that it knows, for its next tasks."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = known_pieces(path)
    if pieces:
        return PieceEncoder(tokenizer, *pieces)

    def encode(string: str) -> list[int]:
        return tokenizer.encode_batch_fast([string], add_special_tokens=False)[0].ids if string else []

    return WordEncoder(encode)
