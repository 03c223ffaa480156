"""Repairs the order of turns in conversations with the fewest edits.

A repaired conversation is empty, or has user and assistant turns in alternation, ends with the
assistant, and may open with a system turn. Faults are found in Spark. What is left of each turn is one
letter and one mark, and a depth-first search finds the cheapest edits of that short text:
it keeps the open branches on a stack, drops a branch that cannot beat the best whole repair
found so far even if all later turns cost only what their faults demand, and drops one that
reaches a turn in the same state as a better one did.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: What keeping a turn that breaks off costs besides.
TRUNCATED_COST = 1
#: What the last turn kept so far may be: nothing yet, system, user or assistant.
NOTHING, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
#: Marks of a turn's fault, next to the initial of its role.
SOUND, TRUNCATED, UNUSABLE = ".", "-", "x"
#: Turns searched at once. Of a longer conversation, the best repair of each state is carried on.
STRETCH = 48
#: Less than so much can be gained later by ending a stretch in another state.
STATE_WORTH = 8


class Repair(NamedTuple):
    cost: int
    audit: str


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired `messages`.

    Turns are taken in order of `turn`, null first, then `role` and `text`. A turn is `blank` if its
    text has no character but white space, else `duplicate` if an earlier turn has the same role and
    text, else `truncated` if its text does not end in a full stop, question or exclamation mark.
    `illegal` counts neighbours whose roles may not follow each other, and `gaps` the numbers
    missing between the first and last turn.

    `audit` has one letter per edit: K keeps a turn (free), R makes it a user or assistant turn (2),
    D deletes it (3, a must for blank and duplicate turns), and I inserts an empty user or assistant
    turn (2). A truncated turn that stays costs 1 more. Of equally cheap repairs the first in
    alphabetical order is taken.

    Null roles and texts count as empty. Repeated rows are duplicates, extra columns are
    ignored, and an empty table gives an empty result. A conversation is put in order within one task,
    so it must fit into its memory.
    """
    faults = _with_faults(turns).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "seen", "code"))).alias("turns"),
        (F.max("turn") - F.min("turn") + 1).alias("span"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
    )
    coded = faults.withColumn("code", F.array_join(F.transform("turns", lambda t: t["code"]), ""))
    found = coded.withColumn("repair", _repairs()(F.col("code")))
    numbers = F.array_distinct(F.array_compact(F.col("turns.turn")))
    message = F.transform(
        "repair.sources",
        lambda source, i: F.struct(
            F.coalesce(F.get("repair.roles", i), F.get("turns", source)["role"]).alias("role"),
            F.coalesce(F.get("turns", source)["text"], F.lit("")).alias("text"),
        ),
    )
    return found.select(
        "conv_id",
        F.coalesce(F.col("span") - F.size(numbers), F.lit(0)).cast("long").alias("gaps"),
        "blank",
        "duplicate",
        "truncated",
        "repair.illegal",
        "repair.cost",
        "repair.audit",
        message.alias("messages"),
    )


def _with_faults(turns: DataFrame) -> DataFrame:
    """Adds each turn's first `fault`, and its `code`: the initial of its role and a mark for the fault."""
    filled = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    said = F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     "))
    fault = (
        F.when(said == "", "blank")
        .when(F.col("seen") > 1, "duplicate")
        .when(~F.substring(said, -1, 1).isin(*".!?"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin(SYSTEM, USER, ASSISTANT), initial).otherwise("?")
    mark = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", TRUNCATED).otherwise(UNUSABLE)
    # Grouped by conversation first, the turns cross the network once.
    together = filled.repartition("conv_id").withColumn("seen", F.row_number().over(same))
    return together.withColumn("fault", fault).withColumn("code", F.concat(letter, mark))


def _repairs():
    @F.pandas_udf("illegal long, cost long, audit string, sources array<int>, roles array<string>")
    def repair(codes: pd.Series) -> pd.DataFrame:
        rows = []
        for code in codes:
            best = cheapest_repair(code)
            sources, roles = _edited(code, best.audit)
            rows.append((illegal_neighbours(code), best.cost, best.audit, sources, roles))
        return pd.DataFrame(rows, columns=["illegal", "cost", "audit", "sources", "roles"])

    return repair


def illegal_neighbours(code: str) -> int:
    """Neighbouring turns other than system and user, user and assistant, or assistant and user."""
    initials = code[::2]
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


@lru_cache(maxsize=50_000)
def cheapest_repair(code: str, stretch: int = STRETCH) -> Repair:
    """The cheapest edits of a conversation whose turns are written as two characters each."""
    reached = {NOTHING: Repair(0, "")}
    for at in range(0, len(code), 2 * stretch):
        reached = _search(code[at : at + 2 * stretch], reached, at + 2 * stretch >= len(code))
    return min(reached[state] for state in (NOTHING, ASSISTANT) if state in reached)


def _search(code: str, reached: dict[str, Repair], last: bool) -> dict[str, Repair]:
    """The best repair up to the end of a stretch for each state that it may leave.

    `reached` has the same for its beginning. At the end of the conversation only whole
    repairs count.
    """
    size = len(code) // 2
    # What the turns from here on cost at least.
    bound = [0] * (size + 1)
    for i in reversed(range(size)):
        mark = code[2 * i + 1]
        bound[i] = bound[i + 1] + (COST[DELETE] if mark == UNUSABLE else TRUNCATED_COST if mark == TRUNCATED else 0)
    slack = 0 if last else STATE_WORTH
    # For each turn and state, the best repair that got there.
    best: list[dict[str, Repair]] = [{} for _ in range(size + 1)]
    incumbent: Repair | None = None
    open_ = sorted(((0, state, repair) for state, repair in reached.items()), key=lambda branch: branch[2], reverse=True)
    while open_:
        at, state, repair = open_.pop()
        if incumbent and (repair.cost + bound[at] - slack, repair.audit) > incumbent:
            continue
        if state in best[at] and best[at][state] <= repair:
            continue
        best[at][state] = repair
        if at == size and (not last or state in (NOTHING, ASSISTANT)):
            incumbent = min(incumbent, repair) if incumbent else repair
        # The most promising branch comes last, so it is followed first.
        open_ += sorted(_branches(code, at, state, repair), key=lambda b: (b[2].cost + bound[b[0]], b[2].audit), reverse=True)
    return best[size]


def _branches(code: str, at: int, state: str, repair: Repair) -> list[tuple[int, str, Repair]]:
    """What one more edit leads to: the next turn, the state and the repair so far."""
    due = ASSISTANT if state == USER else USER
    found = [(at, due, INSERT, 0)]
    if 2 * at < len(code):
        initial, mark = code[2 * at : 2 * at + 2]
        found.append((at + 1, state, DELETE, 0))
        if mark != UNUSABLE:
            more = TRUNCATED_COST if mark == TRUNCATED else 0
            if initial == due or (initial == SYSTEM and state == NOTHING):
                found.append((at + 1, initial, KEEP, more))
            found.append((at + 1, due, REROLE, more))
    return [(to, then, Repair(repair.cost + COST[edit] + more, repair.audit + edit)) for to, then, edit, more in found]


def _edited(code: str, audit: str) -> tuple[list[int], list[str | None]]:
    """For each turn after the repair, which turn it was (-1: none) and its role if it is a new one."""
    sources: list[int] = []
    roles: list[str | None] = []
    at, state = 0, NOTHING
    for edit in audit:
        if edit != DELETE:
            state = code[2 * at] if edit == KEEP else ASSISTANT if state == USER else USER
            sources.append(-1 if edit == INSERT else at)
            roles.append(None if edit == KEEP else {USER: "user", ASSISTANT: "assistant"}[state])
        at += edit != INSERT
    return sources, roles
