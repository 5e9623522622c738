"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A sequence of tokens is the BPE encoding of its bytes exactly if every two neighbours
are the encoding of their own bytes. So a nondeterministic machine that guesses the next
token and checks only the pair accepts exactly one path per string. ``Transducer``
determinises it while it reads: a state holds all paths still alive, and a token is
emitted as soon as all of them agree on it. States and transitions are kept for the next
string, so text costs one lookup per byte.
"""

from __future__ import annotations

import base64
import codecs
import functools
import gc
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from strata.llm.columns import in_parts, lists_from_bytes, texts, with_column
from strata.llm.words import WordEncoder

#: How the rank files' tokenizers cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose ids a worker remembers.
PIECES_KEPT = 200_000
#: Ids decoded at a time.
DECODE_STEP = 65_536


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 bytes and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(ranks: dict[bytes, int], piece: bytes, below: int | None = None) -> list[int]:
    """BPE by its definition: join the neighbours of lowest rank, leftmost first, as long as
    there are any with a rank (less than ``below``)."""
    none = len(ranks) if below is None else below
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
        best = min(pairs)
        if best >= none:
            break
        at = pairs.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[part] for part in parts]


class Borders:
    """Tells which tokens can stand side by side.

    While a token is merged, its outermost part grows, and each such part is there until the
    merge that makes the next one. Two tokens are merged across their border if parts that
    are there at the same time have a rank below those merges. Of equal merges the leftmost
    comes first.
    """

    def __init__(self, ranks: dict[bytes, int], tokens: list[bytes]):
        self._ranks, self._tokens = ranks, tokens
        self._halves: dict[int, list[int]] = {}
        self._parts: tuple[dict[int, list], dict[int, list]] = {}, {}

    def parts(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """A token's outermost parts on the left (0) or right (-1), each with the rank that
        ends it; none for a token that merging never makes."""
        found = self._parts[side].get(token)
        if found is None:
            part, until, found = token, len(self._ranks), []
            while part is not None:
                found.append((self._tokens[part], until))
                part, until = self._half(part, side), part
            self._parts[side][token] = found = [] if len(self._halves.get(token, ())) > 2 else found
        return found

    def _half(self, token: int, side: int) -> int | None:
        """The left or right one of the two tokens that are merged into this one."""
        if len(self._tokens[token]) == 1:
            return None
        if token not in self._halves:
            self._halves[token] = merge(self._ranks, self._tokens[token], token)
        return self._halves[token][side]

    def hold(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border of the two tokens."""
        rank, none = self._ranks.get, len(self._ranks)
        before, after = self.parts(left, -1), self.parts(right, 0)
        for a, a_until in before:
            for b, b_until in after:
                crossing = rank(a + b, none)
                if crossing < a_until and crossing <= b_until and crossing != none:
                    return False
        return bool(before and after)


class State:
    """Paths alive after the same bytes: (last token, bytes since, tokens not emitted). They
    stand in order, that with most bytes first; at most one has none, as encodings are unique."""

    __slots__ = ("end", "next", "paths")

    def __init__(self, paths: tuple):
        self.paths = paths
        self.next: dict[int, tuple[State, tuple[int, ...]]] = {}
        self.end = paths[-1][2] if paths and not paths[-1][1] else ()


class Transducer:
    """Encodes byte strings by ``ranks``; starts afresh after ``limit`` states."""

    def __init__(self, ranks: dict[bytes, int], limit: int = 300_000):
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must number the tokens from 0 without gaps")
        self._ranks, self._limit = ranks, limit
        self._tokens = sorted(ranks, key=ranks.__getitem__)
        self._prefixes = {token[:i] for token in ranks for i in range(1, len(token))}
        self._borders, self._fits = Borders(ranks, self._tokens), {}
        self._reset()

    def _reset(self) -> None:
        self._start = State(((-1, b"", ()),))
        self._states = {self._start.paths: self._start}
        self._fits.clear()

    def _neighbours(self, last: int, token: int) -> bool:
        """Whether ``token`` can follow ``last`` (-1: can come first)."""
        if last < 0:
            return bool(self._borders.parts(token, 0))
        pair = last * len(self._tokens) + token
        found = self._fits.get(pair)
        if found is None:
            found = self._fits[pair] = self._borders.hold(last, token)
        return found

    def _follow(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        paths, whole, letter = [], None, bytes((byte,))
        for last, rest, out in state.paths:
            grown = rest + letter
            if grown in self._prefixes:
                paths.append((last, grown, out))
            if whole is None:
                token = self._ranks.get(grown)
                if token is not None and self._neighbours(last, token):
                    whole = token, b"", (*out, token)
        if whole:
            paths.append(whole)
        emitted: tuple[int, ...] = ()
        if len(paths) == 1:
            ((last, rest, emitted),) = paths
            paths = [(last, rest, ())]
        while paths[0][2] and len({out[:1] for _, _, out in paths}) == 1:
            emitted += paths[0][2][:1]
            paths = [(last, rest, out[1:]) for last, rest, out in paths]
        found = tuple(paths)
        after = self._states.get(found)
        if after is None:
            after = self._states[found] = State(found)
        state.next[byte] = after, emitted
        return after, emitted

    def encode(self, piece: bytes) -> list[int]:
        """The ids of one piece; a piece that is itself a token is that token."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        if len(self._states) > self._limit:
            self._reset()
        ids: list[int] = []
        state = self._start
        for byte in piece:
            try:
                state, emitted = state.next[byte]
            except KeyError:
                state, emitted = self._follow(state, byte)
            if emitted:
                ids += emitted
        ids += state.end
        return ids


@functools.lru_cache(maxsize=1)
def text_encoder(ranks_path: str) -> WordEncoder:
    """Encoder of whole texts: each match of the split pattern goes through the machine. A
    Python worker keeps it, with the words that it knows, for its next tasks."""
    gc.set_threshold(200_000)  # states are many and live long; looking them over is a third of the time
    ranks = read_ranks(ranks_path)
    transducer, split = Transducer(ranks), regex.compile(SPLIT_PATTERN)
    known: dict[str, list[int]] = {}  # words differ by their punctuation more than by their letters

    def encode(string: str) -> list[int]:
        if len(known) > PIECES_KEPT:
            known.clear()
        ids: list[int] = []
        for piece in split.findall(string):
            found = known.get(piece)
            if found is None:
                found = known[piece] = transducer.encode(piece.encode())
            ids += found
        return ids

    return WordEncoder(encode, limit=300_000)


def decode_stream(ids: Iterable[list[int]], tokens: list[bytes]) -> Iterator[str]:
    """Text of ids that arrive in lists. The UTF-8 decoder keeps the state of a character
    whose bytes are spread over tokens or lists; impossible bytes become U+FFFD."""
    characters = codecs.getincrementaldecoder("utf-8")("replace")
    for some in ids:
        yield characters.decode(b"".join(map(tokens.__getitem__, some)))
    yield characters.decode(b"", final=True)


def _encoding(ranks_path: str, ids: str):
    """Puts the ids of the texts in column ``ids`` in their place."""

    def encode(batches):
        encoder = text_encoder(ranks_path)
        for batch in in_parts(batches):
            found = lists_from_bytes(list(encoder(texts(batch, ids))))
            columns = [found if n == ids else c for n, c in zip(batch.schema.names, batch.columns, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return encode


def _decoding(ranks_path: str, ids: str, text: str):
    """Adds a column with what the ids spell."""

    def decode(batches):
        ranks = read_ranks(ranks_path)
        tokens = sorted(ranks, key=ranks.__getitem__)
        for batch in in_parts(batches):
            found = []
            for row in batch.column(ids):
                values = row.values.to_numpy(zero_copy_only=False) if row.is_valid else []
                steps = (values[i : i + DECODE_STEP].tolist() for i in range(0, len(values), DECODE_STEP))
                found.append("".join(decode_stream(steps, tokens)))
            yield with_column(batch, text, pa.array(found, pa.string()))

    return decode


def _types(df: DataFrame, ids: str) -> str:
    return ", ".join(f"`{f.name}` {'array<int>' if f.name == ids else f.dataType.simpleString()}" for f in df.schema)


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Replace the column ``text`` by ``ids`` (array<int>), the ids of the whole text.

    NULL and empty texts have no ids; other columns, repeated rows included, stay as
    they are. A column already named ``ids`` is replaced.
    """
    kept = df.drop(ids).withColumnRenamed(text, ids) if text != ids else df
    return kept.mapInArrow(_encoding(ranks_path, ids), _types(kept, ids))


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text``: what the token ids of column ``ids`` spell (NULL: empty)."""
    kept = df.drop(text)
    return kept.mapInArrow(_decoding(ranks_path, ids, text), f"{_types(kept, ids)}, `{text}` string")


def encode_and_decode(
    df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded"
) -> DataFrame:
    """``encode_texts``, then ``decode_ids``, in one Python worker, which holds few rows at a
    time."""
    kept = df.drop(ids, decoded).withColumnRenamed(text, ids)
    encode, decode = _encoding(ranks_path, ids), _decoding(ranks_path, ids, decoded)
    return kept.mapInArrow(lambda batches: decode(encode(batches)), f"{_types(kept, ids)}, `{decoded}` string")
