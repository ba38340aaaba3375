"""Conversation repair against a search of all edits, on turns made up for the test."""

import hashlib
import heapq
import random

import pytest

from vitalwatch.llm import conversations

SCHEMA = "conv_id string, turn int, role string, text string, place int"


def cheapest(turns):
    """Least cost, then first letters, over (initial, fault) pairs."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return letters
        if (at, last) in seen:
            continue
        seen.add((at, last))
        follow = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        new = [(3, "I", at, r) for r in follow if r != "s"]
        if at < len(turns):
            initial, fault = turns[at]
            new.append((4, "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault == "truncated" else 0
                new += [(more, "K", at + 1, r) for r in follow if r == initial] + [(3 + more, "R", at + 1, r) for r in follow if r != "s"]
        for paid, letter, then, role in new:
            heapq.heappush(heap, (cost + paid, letters + letter, then, role))


@pytest.mark.parametrize("block", [1, 3, 256])
def test_cheapest_edits(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    monkeypatch.setattr(conversations, "_COST_AT", block * 9)
    conversations._steps.cache_clear()
    rng = random.Random(block)
    for size in [*range(8)] * 40 + [300]:
        turns = [(rng.choice(["s", "u", "a", "u", "a", ""]), rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(size)]
        assert conversations.cheapest_edits(turns) == cheapest(turns)
    conversations._steps.cache_clear()


def test_report(spark):
    rows = [
        ("whole", 0, "system", "Be kind.", 0), ("whole", 1, "user", "Hi!", 0), ("whole", 2, "assistant", "Hello.", 0),
        ("faulty", 0, "user", "One.", 0), ("faulty", 1, "user", " \n", 0), ("faulty", 3, "assistant", "Two", 0), ("faulty", 3, "assistant", "Two", 0), ("faulty", 6, "user", "Three? ", 0),
        ("nulls", None, None, None, None), ("nulls", None, None, "A word.", None),
        (None, 5, "user", "No id.", 0), (None, 9, "tool", "Data.", 0),
    ]
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(spark, spark.createDataFrame(rows, SCHEMA)).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        "whole": (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        "faulty": (3, 1, 1, 1, 2, 14, "KDKDKI", sha("user:One.", "assistant:Two", "user:Three? ", "assistant:")),
        "nulls": (0, 1, 0, 0, 1, 8, "DD", sha("")),
        None: (3, 0, 0, 0, 1, 3, "KR", sha("user:No id.", "assistant:Data.")),
    }


def test_repaired_turns_stand_in_order(spark):
    rows = [("long", i, "user", f"Text {i}.", 0) for i in range(700)]
    found = conversations.repaired_turns(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.place for r in found] == list(range(len(found)))
    assert [r.role for r in found if r.role] == ["user", "assistant"] * (sum(bool(r.role) for r in found) // 2)
    assert [r.text for r in found if r.edit in "KR"] == [f"Text {i}." for i in range(700) if found[i].edit != "D"]
    empty = spark.createDataFrame([], SCHEMA)
    assert conversations.repaired_turns(spark, empty).count() == conversations.repair_report(spark, empty).count() == 0
