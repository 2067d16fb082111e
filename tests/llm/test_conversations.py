"""Conversation formatting and the prefix tree against plain Python."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from vaxflow.llm.chat_format import conversation_digests, escape, format_conversations, parse, render, unescape
from vaxflow.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, part int"
# Made up for the tests: texts that hold the template's own marks, also escaped ones.
MARKED = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<\\\\|im_start|>x<", "<|im_", "|im_end|>", "\n<|im_end|>\n", "<|break|>", "\\", "", "é\n\n"]


def table(spark, conversations: dict, more=()):
    """Turns as rows; the clashing column ``part`` must do no harm."""
    rows = [(c, i, *turn, 7) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    return spark.createDataFrame([*rows, *more], SCHEMA)


def by_conversation(rows) -> dict:
    turns = collections.defaultdict(list)
    for r in rows:
        turns[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    return {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("text", MARKED)
@pytest.mark.parametrize("role", ["assistant", "", "a\nb", "<|break|>\n", "<|im_start|>"])
def test_a_turn_is_read_back(role, text):
    formatted, start, end = render(role, text)
    assert parse(formatted * 2) == [(role, text)] * 2
    assert unescape(formatted[start:end]) == text and unescape(escape(text)) == text


def test_plain_text_is_not_escaped():
    assert render("user", "a < b | c\\")[0] == "<|im_start|>user\na < b | c\\<|im_end|>\n"


@pytest.mark.parametrize("broken", ["x", "<|im_start|>user", "<|im_start|>user\nhello", "<|im_start|>user\nhello<|im_end|>", "<|im_start|>a\n<|im_start|><|im_end|>\n"])
def test_malformed_text_is_refused(broken):
    with pytest.raises(ValueError):
        parse(broken)


def odd_conversations(spark):
    return table(spark, {1: [("user", t) for t in MARKED], 2: [("assistant", t) for t in MARKED] * 2, 3: [("assistant", "x" * 300_000), ("user", "y")]},
                 [(4, None, None, None, 7), (4, 0, "user", "b", 7), (4, 0, "user", "b", 7), (4, 0, "user", "a", 7), (None, 0, "assistant", "lost", 7)])


@pytest.mark.parametrize("part_chars", [1, 200, 1 << 20])
def test_formatting_round_trip(spark, part_chars):
    turns = odd_conversations(spark)
    formatted = format_conversations(turns, part_chars)
    got = {r.conv_id: tuple(r)[1:] for r in conversation_digests(formatted).collect()}
    length = collections.Counter()
    for r in formatted.collect():
        length[r.conv_id] += len(r.text)
    for conv_id, said in by_conversation(turns.collect()).items():
        learned = "".join(text for role, text in said if role == "assistant")
        assert got.pop(conv_id) == (len(said), sha("".join(f"{r}\n{t}\n" for r, t in said)), len(learned), sha(learned), length[conv_id])
    assert not got


def expected_tree(conversations: dict) -> list:
    members, children, ends = collections.defaultdict(list), collections.defaultdict(set), collections.defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
        ends[tuple(turns)].append(conv_id)
    leaves, saved = collections.Counter(), collections.Counter()
    for node in list(members):
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), leaves[n], saved[n],
                   sha(",".join(map(str, ends[n])))) for n in list(members))


def tree_rows(tree) -> list:
    return sorted(tuple(-1 if v is None else v for v in r) for r in tree.collect())


@pytest.mark.parametrize("seed, shard_turns", [(1, 3), (2, 20), (3, 1_000_000)])
def test_tree_equals_plain_counting(spark, seed, shard_turns):
    """Few different turns, so beginnings are shared and cross many shards."""
    rng = random.Random(seed)
    conversations = {c: [(rng.choice("ab"), "x" * rng.randint(0, 2)) for _ in range(rng.choice([1, 2, 3, 4, 9, 30]))] for c in range(80)}
    conversations |= {c: conversations[0] for c in range(100, 400)}
    silent = spark.createDataFrame([(c,) for c in (1000, 7, 1001)], "conv_id long")
    tree = prefix_tree(table(spark, conversations), silent, shard_turns)
    assert tree_rows(tree) == expected_tree(conversations | {1000: [], 1001: []})


def test_tree_of_odd_rows(spark):
    turns = odd_conversations(spark)
    expected = by_conversation(turns.filter("conv_id IS NOT NULL").collect())
    # Turns with an equal number may come in any order, so only their count is certain.
    got, want = tree_rows(prefix_tree(turns)), expected_tree(expected)
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert prefix_tree(turns.limit(0)).count() == 0


def test_tree_of_turnless_conversations(spark):
    nobody = spark.createDataFrame([], SCHEMA)
    silent = spark.createDataFrame([(c,) for c in range(30)], "conv_id long")
    assert tree_rows(prefix_tree(nobody, silent)) == expected_tree({c: [] for c in range(30)})


def test_one_very_long_conversation(spark):
    long = spark.range(20_000).selectExpr("1L AS conv_id", "id AS turn", "'user' AS role", "'text' AS text")
    tree = prefix_tree(long.union(long.filter("turn < 15000").selectExpr("2L", "turn", "role", "text")))
    root = tree.filter("depth = 0").first()
    assert (tree.count(), root.n_convs, root.n_leaves, root.saved_tokens) == (20_001, 2, 1, 4 * 15_000)
