"""Conversation repair against trying all edits, and whole conversations by hand."""

import hashlib
import itertools
import random
import re

import pytest

from caremap.llm import conversations
from caremap.llm.common import stored

SOUND = re.compile(r"(s?(ua)+)?")
TURNS = "conv_id long, turn long, role string, text string, audit string"


def all_ways(rows, inserts=2):
    """Cost and audit of every sound result with at most ``inserts`` insertions at each place."""
    gaps = ["".join(x) for n in range(inserts + 1) for x in itertools.product("ua", repeat=n)]
    options = []
    for initial, must_go, truncated in rows:
        ways = [("D", 4, "")]
        if not must_go:
            ways += [("K", 3 * truncated, initial)] * bool(initial) + [("R", 3 + 3 * truncated, x) for x in "ua"]
        options.append(ways)
    for ways in itertools.product(*options):
        for added in itertools.product(gaps, repeat=len(rows) + 1):
            roles = added[0] + "".join(w[2] + a for w, a in zip(ways, added[1:], strict=True))
            if SOUND.fullmatch(roles):
                audit = "I" * len(added[0]) + "".join(w[0] + "I" * len(a) for w, a in zip(ways, added[1:], strict=True))
                yield sum(w[1] for w in ways) + 3 * audit.count("I"), audit


def test_edits_equal_trying_everything():
    draw = random.Random(5)
    for length in (0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 3):
        for _ in range(6):
            rows = [(draw.choice("suaax"), draw.random() < 0.2, False) for _ in range(length)]
            rows = [(a, b, not b and draw.random() < 0.3) for a, b, _ in rows]
            assert conversations.cheapest_edits(rows) == min(all_ways(rows)), rows


def test_a_long_conversation_needs_no_more_than_its_faults():
    rows = [("ua"[i % 2], i % 50 == 7, i % 50 == 9) for i in range(20_000)]
    cost, audit = conversations.cheapest_edits(rows)
    assert cost == 400 * (4 + 3 + 3)  # one of each fault in fifty rows; a deleted row leaves a place to fill
    assert audit.count("D") == audit.count("I") == 400


@pytest.fixture
def repaired(spark):
    def run(rows):
        turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS)
        edits = stored(conversations.conversation_edits(turns), "edits-test")
        new = conversations.repaired_turns(turns, edits)
        texts = {r.conv_id: r.repaired_sha256 for r in conversations.text_digests(new).collect()}
        found = {}
        for r in new.collect():
            found.setdefault(r.conv_id, []).append((r.position, r.role, r.text))
        return {r.conv_id: tuple(r)[1:] for r in edits.collect()}, found, texts
    return run


# The chats are made up for the test.
def test_faults_and_texts_by_hand(repaired):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi! \n"),
            (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 5, "assistant", "Becau"), (2, 6, "user", " \t"),
            (3, None, "user", None), (4, 3, None, "Yes."), (4, 1, "user", "Is it?"),
            (None, 1, "user", "Lost."), (None, 2, "assistant", "Found.")]
    edits, new, texts = repaired(rows)
    assert edits == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (4, 1, 1, 1, 1, 11, "KDKD"), 3: (0, 1, 0, 0, 0, 4, "D"),
                     4: (1, 0, 0, 0, 1, 3, "KR"), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert new[2] == [(1, "user", "Why?"), (2, "assistant", "Becau")]
    assert new[4] == [(1, "user", "Is it?"), (2, "assistant", "Yes.")]
    assert 3 not in new and 3 not in texts
    for conv, turns in new.items():
        assert texts[conv] == hashlib.sha256("\n".join(f"{r}:{t}" for _, r, t in turns).encode()).hexdigest()


def test_many_conversations_and_an_empty_table(repaired):
    rows = [(i, t, "user" if t % 2 == 0 else "assistant", f"Text {t} {'long ' * (i % 7)}.") for i in range(3000) for t in range(1, 5)]
    edits, new, texts = repaired(rows)
    assert len(edits) == len(new) == len(texts) == 3000
    assert {e[6] for e in edits.values()} == {conversations.cheapest_edits([(x, False, False) for x in "auau"])[1]}
    assert repaired([]) == ({}, {}, {})
