"""Repair of conversations, against a plain search on made-up turns."""

import heapq
import random
import re

import pytest

from playlytics.llm.structure_repair import repair, repair_conversations

GOOD = re.compile("(s?(ua)+)?")


def _brute(initials, faults):
    """Cheapest edits by trying all, cheapest first and then in order of letters."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(initials) and GOOD.fullmatch(roles):
            return cost, edits
        tail = roles[-1:] + str(len(roles) > 0)
        if (at, tail) in seen or len(edits) > 3 * len(initials) + 3:
            continue
        seen.add((at, tail))

        def grow(more, letter, to, role):
            grown = roles + role
            if any(GOOD.fullmatch(grown + rest) for rest in ("", "a", "ua")):
                heapq.heappush(queue, (cost + more, edits + letter, to, grown))

        for role in "ua":
            grow(2, "I", at, role)
        if at < len(initials):
            grow(3, "D", at + 1, "")
            if faults[at] not in "bd":
                extra = int(faults[at] == "t")
                grow(extra, "K", at + 1, initials[at])
                for role in "ua":
                    grow(2 + extra, "R", at + 1, role)


@pytest.mark.parametrize("section", [1, 3, 32])
def test_cheapest_edits_equal_brute_force(section):
    pick = random.Random(section)
    for _ in range(400):
        size = pick.randint(0, 9)
        turns = "".join(pick.choices("suuaa-", k=size)), "".join(pick.choices("bdt...", k=size))
        assert repair(*turns, section) == _brute(*turns), turns


def test_long_conversations_take_little_time():
    pick = random.Random(1)
    turns = "".join(pick.choices("suuuaaa-", k=20_000)), "".join(pick.choices("bdt......", k=20_000))
    cost, edits = repair(*turns)
    assert cost > 20_000 / 3 and sum(edit != "I" for edit in edits) == 20_000


def test_faults_and_repaired_turns(spark):
    # Made-up turns with every kind of fault.
    rows = [
        (1, 0, "user", "Hi"), (1, 1, "assistant", "Hello!\n"), (1, 1, "assistant", "Hello!\n"), (1, 4, "user", "Bye."),
        (2, None, None, None), (3, None, "tool", "Ok."), (4, 3, "system", " Be kind. "), (None, 1, "user", "Lost."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    report, mended = repair_conversations(turns)
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert sorted(tuple(r[c] for c in columns) for r in report.collect()) == [
        (1, 2, 0, 1, 1, 1, 6, "KKDKI"), (2, 0, 1, 0, 0, 0, 3, "D"), (3, 0, 0, 0, 0, 0, 3, "D"), (4, 0, 0, 0, 0, 0, 3, "D"),
    ]
    assert sorted((r.conv_id, r.place, r.role, r.text) for r in mended.collect()) == [
        (1, 0, "user", "Hi"), (1, 1, "assistant", "Hello!\n"), (1, 2, "user", "Bye."), (1, 3, "assistant", ""),
    ]
    assert [df.count() for df in repair_conversations(turns.limit(0))] == [0, 0]
