"""Formatting conversations and the trie of their beginnings, on conversations made up here."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from strata.llm import chat, prefix_trie

#: Made-up texts, some with the template's own control strings.
TEXTS = ["", "hello", "</s>[INST] ok [/INST]", r"[\INST] <\\s> \ [[ROLE]x[/ROLE]", "é\n日本🎞", "a", "b", None, "[INST]", "</s", "</s>"]
COLUMNS = "conv_id long, turn long, role string, text string"


def made_up(seed: int, conversations: int, roles=("user", "assistant")) -> list[tuple]:
    rng = np.random.default_rng(seed)
    rows = []
    for conv in range(conversations):
        for turn in range(int(rng.integers(1, 7))):
            rows.append((conv, turn, roles[turn % len(roles)], TEXTS[int(rng.integers(0, len(TEXTS)))]))
    return rows


def in_order(rows) -> dict[int, list[tuple[str, str]]]:
    """The turns of each conversation: by turn, NULL first, then by role and text."""
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [one[2:] for one in sorted(turns)] for conv, turns in found.items()}


@pytest.mark.parametrize("text", [*filter(None, TEXTS), "<s><s>", "<<s>", r"<\s>", r"<\\\/s>", "[/ROLE][INST", "[INST][INST]" * 500])
def test_escaped_control_strings_come_back(text):
    safe = chat.escape(text)
    assert chat.unescape(safe) == text
    assert not any(mark in safe for mark in ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"))


def test_conversations_are_read_back_from_their_format(spark):
    rows = [*made_up(1, 60), (100, None, "tool</s>", "x"), (100, None, None, None), (100, 0, "assistant", "long " * 200_000), (100, 0, "user", "y")]
    rows += [(101, 1, "assistant", "same"), (101, 1, "assistant", "same"), (None, 1, "user", "nobody's")]
    df = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "1 AS key", "'x' AS turns", "2 AS formatted")
    formatted = chat.format_conversations(df)
    assert formatted.where("rewritten_at IS NOT NULL").count() == 0
    turns = in_order(row for row in rows if row[0] is not None)
    found = {row.conv_id: row for row in chat.read_conversations(formatted).collect()}
    assert found.keys() == turns.keys()
    for conv, row in found.items():
        assert [tuple(turn) for turn in row.turns] == turns[conv]
        assert row.learned == "".join(text for role, text in turns[conv] if role == "assistant")
        safe = [(chat.escape(role), chat.escape(text)) for role, text in turns[conv]]
        assert row.formatted == chat.render(safe)
    assert chat.read_conversations(chat.format_conversations(df.limit(0))).count() == 0


def test_spans_of_a_template_that_looks_at_the_whole_conversation():
    def numbered(turns):
        return "<begin>" + "".join(f"{i}. {role}: {text}\n" for i, (role, text) in enumerate(turns))

    turns = [("user", "0. user: "), ("user", "a"), ("assistant", ""), ("assistant", "b\n")]
    text, spans, rewritten = chat.locate(turns, numbered)
    assert rewritten is None and text == numbered(turns)
    assert [text[a:b] for _, _, a, b in spans] == [one for _, one in turns]
    assert [a for a, *_ in spans[1:]] == [b for _, b, *_ in spans[:-1]] and spans[0][0] == 0 and spans[-1][1] == len(text)


def test_templates_that_rewrite_history_are_found(spark):
    def forgetful(turns):
        """Keeps only the last answer, as templates for reasoning models do."""
        last = max((i for i, (role, _) in enumerate(turns) if role == "assistant"), default=0)
        return "".join(f"{role}:{'' if role == 'assistant' and i < last else text};" for i, (role, text) in enumerate(turns))

    rows = [(0, 0, "user", "q"), (0, 1, "assistant", "a"), (1, 0, "user", "q"), (1, 1, "assistant", "a"), (1, 2, "user", "r"), (1, 3, "assistant", "b")]
    found = chat.format_conversations(spark.createDataFrame(rows, COLUMNS), template=forgetful, protect=str)
    found = {row.conv_id: row for row in found.collect()}
    assert (found[0].rewritten_at, len(found[0].spans)) == (None, 2)
    assert (found[1].rewritten_at, found[1].spans, found[1].formatted) == (3, [], "user:q;assistant:;user:r;assistant:b;")


def plain_trie(turns: dict[int, list]) -> dict[tuple, tuple]:
    """Every beginning of the conversations by direct counting."""
    members = defaultdict(list)
    for conv, some in turns.items():
        for depth in range(len(some) + 1):
            members[tuple(some[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[child] for child in below) if below else 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[child] for child in below)
        ends = ",".join(map(str, sorted(conv for conv in members[node] if len(turns[conv]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], digest))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("block", [1, 2, 7, 4096])
def test_trie_matches_direct_counting(spark, block):
    rng = np.random.default_rng(block)
    texts = ["a", "bb", "", None, "日本"]
    rows = []
    for conv in range(260):
        size = int(rng.integers(1, 6))
        rows += [(conv, turn, "user", texts[min(int(rng.exponential(1.0)), 4)]) for turn in range(size)]
    rows += [(conv, turn, "user", "the same") for conv in range(300, 420) for turn in range(3)]  # a large group of copies
    rows += [(500, turn, "user", "the same") for turn in range(300)]  # one that continues them for long
    rows += [(conv, None, None, None) for conv in (0, 600, 601)]  # no turns, but conversations
    rows += [(610, 0, "user", "a"), (610, 0, "user", "a"), (None, 0, "user", "a"), (611, None, "user", None)]
    turns = in_order(row for row in rows if row[0] is not None and row[1:] != (None, None, None))
    turns |= {600: [], 601: []}
    df = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "1 AS id", "'x' AS path", "2 AS block").repartition(5)
    found = prefix_trie.prefix_trie(df, rows=block)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain_trie(turns)


def test_trie_of_nothing_and_of_one(spark):
    df = spark.createDataFrame([(7, 0, "user", "a")], COLUMNS)
    assert prefix_trie.prefix_trie(df.limit(0)).count() == 0
    assert sorted(map(tuple, prefix_trie.prefix_trie(df).collect()), key=repr) == plain_trie({7: [("user", "a")]})
    assert sorted(map(tuple, prefix_trie.prefix_trie(df.selectExpr("conv_id", "CAST(NULL AS long) AS turn", "CAST(NULL AS string) AS role", "CAST(NULL AS string) AS text")).collect()), key=repr) == plain_trie({7: []})
