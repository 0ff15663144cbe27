"""Conversation repair against a search over all edits. All turns below are made up for these tests."""

from __future__ import annotations

import heapq
import random

import numpy as np

from wardbook.llm import conversations

SYSTEM, USER, ASSISTANT, OTHER = 0, 4, 8, 12


def cheapest_by_search(codes: list[int]) -> tuple[int, str]:
    """The least cost and, of the edits at that cost, the first in the alphabet, by trying edits in order of cost."""
    waiting, seen, found = [(0, "", 0, "")], set(), []
    while waiting:
        cost, edits, at, roles = heapq.heappop(waiting)
        if found and cost > found[0][0]:
            return min(found)
        last = roles[-1:]
        if (cost, edits, at, last) in seen:
            continue
        seen.add((cost, edits, at, last))
        if at == len(codes) and last in ("", "a"):
            found.append((cost, edits))
        answer = "a" if last == "u" else "u"
        if not edits.endswith("III"):
            heapq.heappush(waiting, (cost + 2, edits + "I", at, answer))
        if at < len(codes):
            role, fault = "sua?"[codes[at] // 4], codes[at] % 4
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, last))
            if fault in (conversations.SOUND, conversations.CUT_OFF):
                heapq.heappush(waiting, (cost + 2 + fault, edits + "R", at + 1, answer))
                if role == answer or role == "s" and not last:
                    heapq.heappush(waiting, (cost + fault, edits + "K", at + 1, role))
    return min(found)


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(3)
    codes = [*range(16), USER, USER, ASSISTANT, ASSISTANT]
    sequences = [np.array([rng.choice(codes) for _ in range(rng.randrange(8))], np.uint8) for _ in range(600)]
    found = zip(*conversations.cheapest_edits(sequences), strict=True)
    assert list(found) == [cheapest_by_search(s.tolist()) for s in sequences]


def test_long_conversations_take_few_rules():
    turns = np.tile([USER, ASSISTANT], 100_000)
    costs, audits = conversations.cheapest_edits([turns, np.append(turns, USER), np.full(50_001, USER)])
    assert costs[:2] == [0, 2] and audits[0] == "K" * 200_000
    assert audits[1] == "K" * 200_001 + "I"
    assert costs[2] == 2 * 25_001


def test_odd_turns(spark):
    rows = [(1, 0, "user", "Hello."), (1, 2, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"), (1, None, None, "Yes."),
            (None, 5, "user", "No id."), (2, None, None, None), (3, 1, "user", None), (3, 4, "", "\u00a0"),
            (4, 7, "system", "Be kind."), (4, 8, "user", "x" * 100_000)]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, mark int")
    plans = conversations.repair_plans(turns)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {
        1: (1, 0, 1, 0, 3 - 1, 6, "DKKD"), None: (0, 0, 0, 0, 0, 2, "KI"), 2: (0, 0, 0, 0, 0, 0, ""),
        3: (2, 1, 0, 1, 1, 6, "DD"), 4: (0, 0, 0, 1, 0, 3, "KKI")}
    repaired = [tuple(r) for r in conversations.repaired_turns(turns, plans).where("conv_id = 1 or conv_id is null").collect()]
    assert sorted(repaired, key=str) == sorted([
        (1, 0, 0, "user", "Hello.", "K"), (1, 1, 2, "assistant", "Hi!", "K"),
        (None, 0, 5, "user", "No id.", "K"), (None, 1, None, "assistant", "", "I")], key=str)
    assert conversations.repaired_conversations(turns).count() == 5
    assert conversations.repaired_conversations(turns.limit(0)).count() == 0
