"""Conversation repair against trying every sequence of edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from almanac.llm import conversation_repair
from almanac.llm.conversation_repair import cheapest_repair, conversation_digests, repaired_conversations


def _all_repairs(letters, most_inserted=3):
    """Every way to edit the turns, cheapest first: (cost, edits, roles left)."""
    found = []

    def go(at, cost, edits, roles, inserted):
        if at == len(letters):
            if re.fullmatch("(s?(ua)+)?", roles):
                found.append((cost, edits))
        else:
            letter = letters[at]
            go(at + 1, cost + 3, edits + "D", roles, inserted)
            if letter != "x":
                broken = letter.isupper()
                go(at + 1, cost + broken, edits + "K", roles + letter.lower(), inserted)
                for role in "ua":
                    go(at + 1, cost + 2 + broken, edits + "R", roles + role, inserted)
        if inserted < most_inserted:
            for role in "ua":
                go(at, cost + 2, edits + "I", roles + role, inserted + 1)

    go(0, 0, "", "", 0)
    return min(found)


def test_repairs_are_the_cheapest_and_alphabetically_first():
    for length in range(4):
        for letters in itertools.product("suaoxUA", repeat=length):
            assert cheapest_repair("".join(letters))[:2] == _all_repairs("".join(letters)), letters


def test_blocks_change_nothing(monkeypatch):
    rng = random.Random(3)
    turns = ["".join(rng.choices("suaoxSUA", k=rng.randrange(60))) for _ in range(200)]
    whole = list(map(cheapest_repair, turns))
    monkeypatch.setattr(conversation_repair, "BLOCK", 7)
    assert list(map(conversation_repair._repair, turns)) == whole
    assert len(cheapest_repair("ua" * 100_000)[1]) == 200_000


def test_repaired_turns_and_counts(spark):
    # Made-up chats with faults put in on purpose.
    rows = [
        (1, 0, "system", "Be kind.", 9), (1, 1, "user", "Hi.", 9), (1, 1, "user", "Hi.", 9), (1, 3, "assistant", "Hello", 9),
        (2, None, "user", "First?", 9), (2, 5, "user", " \t", 9), (2, 6, None, "Who?", 9),
        (3, 0, "user", None, 9),
        (None, 0, "user", "No chat.", 9),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, place int")
    repaired, left = repaired_conversations(turns)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in repaired.collect()}
    assert found == {1: (1, 0, 1, 1, 1, 4, "KKDK"), 2: (0, 1, 0, 0, 2, 5, "KDR"), 3: (0, 1, 0, 0, 0, 3, "D")}
    texts = {}
    for row in left.orderBy("conv_id", "step").collect():
        texts.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert texts == {1: ["system:Be kind.", "user:Hi.", "assistant:Hello"], 2: ["user:First?", "assistant:Who?"]}
    digests = {r.conv_id: r.sha256 for r in conversation_digests(left).collect()}
    assert digests == {i: hashlib.sha256("\n".join(lines).encode()).hexdigest() for i, lines in texts.items()}
    assert repaired_conversations(turns.limit(0))[0].count() == 0
    assert conversation_digests(repaired_conversations(turns.limit(0))[1]).count() == 0
