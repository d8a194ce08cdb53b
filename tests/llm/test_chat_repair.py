"""Repair of turn structure against a search over all edits, on made-up conversations."""

import heapq
import random

from tidemark.llm.chat_repair import cheapest_repair, repair_conversations

FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _search(roles, faults):
    """The cheapest edits, of equals the alphabetically first, by a search over turn and last role."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if i == len(roles) and last in ("", "a"):
            return cost, edits
        if (i, last, edits) in done:
            continue
        done.add((i, last, edits))
        if i < len(roles):
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, last))
            extra = 3 if faults[i] == "t" else 0
            for role in "sua" if faults[i] in "-t" else "":
                if (last, role) in FOLLOWS and (role == roles[i] or role != "s"):
                    edit, price = ("K", 0) if role == roles[i] else ("R", 3)
                    heapq.heappush(heap, (cost + price + extra, edits + edit, i + 1, role))
        for role in "ua":
            if (last, role) in FOLLOWS:
                heapq.heappush(heap, (cost + 3, edits + "I", i, role))


def test_repair_is_the_cheapest_and_first():
    r = random.Random(2)
    for _ in range(700):
        n = r.randint(0, 6)
        roles = "".join(r.choices("sua?", weights=[1, 4, 4, 1], k=n))
        faults = "".join(r.choices("-tbd", weights=[6, 2, 1, 1], k=n))
        assert cheapest_repair(roles, faults)[:2] == _search(roles, faults), (roles, faults)


def test_long_conversations_stay_affordable():
    roles = "s" + "ua" * 300 + "a" + "ua" * 200
    cost, edits, target = cheapest_repair(roles, "-" * len(roles))
    assert cost == 3 and edits.count("I") == 1 and len(target) == len(roles) + 1


def test_faults_and_repaired_turns(spark):
    # Made-up turns, damaged on purpose.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "And"),
        (2, None, None, None), (3, 5, "system", "Be brief. "), (3, 7, "assistant", "Yes?\n"), (None, 1, "user", "lost"),
        (4, 0, "tool", "x."), (4, 1, "user", "y."), (4, 2, "assistant", ".z."),
    ]
    turns = spark.createDataFrame([(*t, "x") for t in rows], "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert tuple(got[1])[1:8] == (2, 0, 1, 1, 1, 8, "KKDD")
    assert tuple(got[2])[1:] == (0, 1, 0, 0, 0, 4, "D", [])
    assert tuple(got[3])[1:8] == (1, 0, 0, 0, 1, 3, "KIK")
    assert [tuple(t) for t in got[3].repaired] == [("system", "Be brief. "), ("user", ""), ("assistant", "Yes?\n")]
    assert got[4].audit == "DKK" and got[4].illegal == 1
    assert repair_conversations(turns.limit(0)).count() == 0
