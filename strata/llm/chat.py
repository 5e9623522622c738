"""Formatting conversations by a template that is only ever called, never looked into.

A conversation is rendered turn by turn: its first turn, its first two, and so on. Where a
longer rendering begins with the one before it, what was added is the new turn's span. Where
it does not, the template rewrites history, and no position in the final text can be trusted
for training.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import in_parts

#: Role and text of a turn.
Turn = tuple[str, str]
Render = Callable[[Sequence[Turn]], str]

_CONTROL = r"(/?(?:s>|INST\]|ROLE\]))"
_PLAIN = re.compile(r"([<\[]\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[]\\*)\\" + _CONTROL)


def escape(text: str) -> str:
    """``text`` with a backslash more in each control string, so that it is none."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def render(turns: Sequence[Turn]) -> str:
    """Instruction style: [INST] stands around a user's text, </s> behind any other, and
    [ROLE] around the name of a role other than user and assistant."""
    return "".join(
        f"[INST] {text} [/INST]" if role == "user" else f"{text}</s>" if role == "assistant" else f"[ROLE]{role}[/ROLE]{text}</s>"
        for role, text in turns
    )


def role_before(head: str) -> str:
    """The role of a turn that ``render`` wrote, by what stands before its text."""
    return head[6:-7] if head.startswith("[ROLE]") else "user" if head else "assistant"


def locate(turns: Sequence[Turn], template: Render) -> tuple[str, list[tuple[int, int, int, int]], int | None]:
    """The rendered conversation, each turn's start and end and those of its text in it, and
    the first turn that changed what was there before (then there are no spans).

    What a template puts around a text is found by rendering two texts that differ in their
    only character, once for each role unless it varies. If a text does not stand between the
    same strings, its span is empty.
    """
    before, spans, around = "", [], {}
    for i, (role, text) in enumerate(turns):
        after = template(turns[: i + 1])
        if not after.startswith(before):
            return template(turns), [], i
        added = after[len(before) :]
        head, tail = around.get(role, ("", ""))
        if role not in around or added != head + text + tail:
            head, tail = around[role] = _around(turns[:i], role, len(before), template)
        found = len(added) >= len(head) + len(tail) and added.startswith(head) and added.endswith(tail)
        start, stop = len(before) + len(head), len(after) - len(tail)
        spans.append((len(before), len(after), start, stop) if found else (len(before), len(after), len(before), len(before)))
        before = after
    return before, spans, None


def _around(history: Sequence[Turn], role: str, size: int, template: Render) -> tuple[str, str]:
    one, other = (template([*history, (role, letter)])[size:] for letter in "ab")
    at = next((i for i, (a, b) in enumerate(zip(one, other, strict=False)) if a != b), len(one))
    return one[:at], one[at + 1 :]


def format_conversations(
    df: DataFrame,
    template: Render = render,
    protect: Callable[[str], str] = escape,
    learned: Collection[str] = ("assistant",),
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: ``key``, ``formatted``, ``spans`` of its turns and
    ``rewritten_at``, the first turn (from 0) at which the template rewrote history, else NULL.

    A span has ``start`` and ``stop``, the same for the text in it, counted in characters, and
    whether the text counts for the loss (``learned``). Turns are in order of ``turn``, NULL
    first, then by role and text; repeated rows are repeated turns. NULL roles and texts are
    empty, rows without a key are passed over, and other columns play no part.

    Templates see roles and texts after ``protect``. A conversation is one row and must fit a
    task; its turns are rendered as often as turns follow them.
    """
    words = [F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")]
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.struct(F.col(turn).alias("turn"), *words).alias("one"))
    whole = rows.groupBy("key").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    places = ("start", "stop", "text_start", "text_stop")
    kind = pa.list_(pa.struct([*[(name, pa.int32()) for name in places], ("learned", pa.bool_())]))

    def format_all(batches):
        for batch in in_parts(batches):
            flat = batch.column("turns").flatten()
            roles, texts = (flat.field(name).to_pylist() for name in ("role", "text"))
            turns = [(protect(a), protect(b)) for a, b in zip(roles, texts, strict=True)]
            ends = [0, *pc.cumulative_sum(pc.list_value_length(batch.column("turns"))).to_pylist()]
            found, spans = [], []
            for a, b in pairwise(ends):
                found.append(locate(turns[a:b], template))
                counts = [{"learned": one in learned} for one in roles[a:b]]
                spans.append([dict(zip(places, span, strict=True)) | one for span, one in zip(found[-1][1], counts, strict=False)])
            yield pa.record_batch(
                {
                    "key": batch.column("key"),
                    "formatted": pa.array([one[0] for one in found], pa.string()),
                    "spans": pa.array(spans, kind),
                    "rewritten_at": pa.array([one[2] for one in found], pa.int32()),
                }
            )

    span = "struct<start: int, stop: int, text_start: int, text_stop: int, learned: boolean>"
    names = f"key {df.schema[key].dataType.simpleString()}, formatted string, spans array<{span}>, rewritten_at int"
    return whole.mapInArrow(format_all, names).withColumnRenamed("key", key)


def read_conversations(
    formatted: DataFrame,
    role_of: Callable[[str], str] = role_before,
    restore: Callable[[str], str] = unescape,
    key: str = "conv_id",
) -> DataFrame:
    """What the rows of ``format_conversations`` say: ``turns`` (role and text), and as
    ``learned`` all text that counts for the loss, in order."""
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def read(batches):
        for batch in in_parts(batches):
            turns, learned = [], []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                parts = [restore(text[span["text_start"] : span["text_stop"]]) for span in spans]
                roles = [restore(role_of(text[span["start"] : span["text_start"]])) for span in spans]
                turns.append([{"role": role, "text": part} for role, part in zip(roles, parts, strict=True)])
                learned.append("".join(part for part, span in zip(parts, spans, strict=True) if span["learned"]))
            columns = {"key": batch.column("key"), "formatted": batch.column("formatted")}
            yield pa.record_batch(columns | {"turns": pa.array(turns, kind), "learned": pa.array(learned, pa.string())})

    rows = formatted.select(F.col(key).alias("key"), "formatted", "spans")
    names = f"key {formatted.schema[key].dataType.simpleString()}, formatted string, turns array<struct<role: string, text: string>>, learned string"
    return rows.mapInArrow(read, names).withColumnRenamed("key", key)
