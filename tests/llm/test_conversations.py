"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from surveyspark.llm.conversations import (cheapest_edits, conversation_digests, find_repairs,
                                           repair_conversations)

AFTER = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def shortest_path(rows):
    """Cost and initials of the cheapest edits; faults are 1 (must go) and 2 (truncated)."""
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, state = heapq.heappop(waiting)
        if at == len(rows) and state in ("", "a"):
            return cost, edits
        if (at, state) in done:
            continue
        done.add((at, state))
        options = [(2, "I", at, AFTER[state][r]) for r in "ua" if r in AFTER[state]]
        if at < len(rows):
            role, fault = rows[at]
            options.append((3, "D", at + 1, state))
            if fault != 1:
                more = int(fault == 2)
                options += [(more, "K", at + 1, AFTER[state].get(role))] * (role in AFTER[state])
                options += [(2 + more, "R", at + 1, AFTER[state][r]) for r in "ua"
                            if r in AFTER[state]]
        for extra, edit, *rest in options:
            heapq.heappush(waiting, (cost + extra, edits + edit, *rest))


def test_edits_are_the_cheapest_and_first_ones():
    draw = random.Random(3)
    for _ in range(3000):
        rows = [(draw.choice("suaau?"), draw.choice([0, 0, 0, 1, 2]))
                for _ in range(draw.randint(0, 14))]
        initials, faults = "".join(r for r, _ in rows).encode(), bytes(f for _, f in rows)
        assert cheapest_edits(initials, faults) == shortest_path(rows)


# Chat turns made up for this test.
MESSAGES = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "cut off"),
    (3, None, "assistant", "First."), (3, 5, None, "No role."), (3, 7, "user", None),
    (4, 0, "user", " \n"), (None, 1, "user", "No id."), (5, 0, "tool", "Result!"),
    *((6, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(700))]


def test_conversations_are_repaired(spark):
    messages = spark.createDataFrame([(*m, "x") for m in MESSAGES],
                                     "conv_id long, turn long, role string, text string, fault string")
    repairs = find_repairs(messages)
    found = {r.conv_id: r for r in repairs.collect()}
    repaired = repair_conversations(messages, repairs)
    texts: dict = {}
    for row in repaired.orderBy("conv_id", "place").collect():
        texts.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert {k: (r.audit, r.cost) for k, r in found.items() if k != 6} == {
        1: ("KKK", 0), 2: ("KDK", 4), 3: ("RRD", 7), 4: ("D", 3), None: ("KI", 2), 5: ("D", 3)}
    assert found[6].audit == "K" * 700 and found[2].duplicate == found[2].truncated == 1
    assert found[2].gaps == 2 and found[4].blank == 1 and found[3].illegal >= 1
    assert texts[2] == ["user:One.", "assistant:cut off"] and 4 not in texts
    for lines in texts.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest()
                       for k, v in texts.items()}


def test_no_messages_need_no_repair(spark):
    messages = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert find_repairs(messages).isEmpty()
    assert repair_conversations(messages, find_repairs(messages)).isEmpty()
