import random
from itertools import product

import pytest

from fieldpulse.llm.turn_repair import cheapest_repair, repair_conversations


def cheapest_of_all(code, most_inserts=3):
    """Tries every edit of every turn with up to so many inserted turns in each gap."""
    turns, best = [code[i : i + 2] for i in range(0, len(code), 2)], None
    for edits in product("DKR", repeat=len(turns)):
        for inserts in product(range(most_inserts), repeat=len(turns) + 1):
            audit = "I" * inserts[0] + "".join(e + "I" * n for e, n in zip(edits, inserts[1:]))
            cost = _cost(turns, audit)
            if cost is not None and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def _cost(turns, audit):
    cost, last, turn = 0, "", iter(turns)
    for edit in audit:
        due = "a" if last == "u" else "u"
        role, mark = next(turn) if edit != "I" else ("", "")
        if edit != "D" and mark == "x":
            return None
        if edit == "K" and role != due and (role != "s" or last):
            return None
        cost += {"D": 3, "I": 2, "K": 0, "R": 2}[edit] + (edit != "D" and mark == "-")
        last = last if edit == "D" else role if edit == "K" else due
    return cost if last in ("", "a") else None


def test_repairs_equal_an_exhaustive_search():
    rng = random.Random(4)
    for _ in range(150):
        code = "".join(rng.choice("suuaa?") + rng.choice("...--x") for _ in range(rng.randint(0, 3)))
        expected = cheapest_of_all(code)
        assert [tuple(cheapest_repair(code, stretch)) for stretch in (48, 2, 1)] == [expected] * 3


def test_stretches_do_not_change_long_repairs():
    rng = random.Random(5)
    for _ in range(20):
        code = "".join(rng.choice("suuaa?") + rng.choice("...--x") for _ in range(60))
        assert cheapest_repair(code, 60) == cheapest_repair(code, 7)


def test_faults_and_messages_of_a_table(spark):
    # Chat turns made up for the test.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Who?"), (1, 1, "user", "Who?"), (1, 2, "assistant", "I am"), (1, 5, "user", " \n"),
        (2, None, None, "Hm."), (2, 3, "assistant", "Yes!\t"),
        (3, None, "user", None),
        (4, 7, "assistant", "So."), (4, 8, "user", "And?"), (4, 9, "assistant", "Then."),
    ]
    table = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn int, role string, text string, cost string")
    found = {r.conv_id: r for r in repair_conversations(table).collect()}
    summary = {c: tuple(r)[1:8] for c, r in found.items()}
    assert summary == {
        1: (2, 1, 1, 1, 1, 7, "KKDKD"),
        2: (0, 0, 0, 0, 1, 2, "RK"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 0, 2, "IKKK"),
    }
    messages = {c: [tuple(m) for m in r.messages] for c, r in found.items()}
    assert messages[1] == [("system", "Be kind."), ("user", "Who?"), ("assistant", "I am")]
    assert messages[2] == [("user", "Hm."), ("assistant", "Yes!\t")]
    assert messages[3] == []
    assert messages[4][0] == ("user", "")
    assert repair_conversations(table.limit(0)).collect() == []
