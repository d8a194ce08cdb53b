"""Repair the turn structure of conversations: the cheapest edits that make the roles alternate.

A sound conversation is empty, or an optional system turn and then one or more
pairs of user and assistant.  The roles of the turns are aligned with each
target of that form whose length can still win, by edit distance.  The best
cost so far bounds which lengths are tried and how far an alignment may leave
the diagonal.

Spark brings each conversation together, finds the faults and builds the
repaired turns.  Only one short code for each turn goes to Python, where equal
sequences of codes are aligned once per worker.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT = 3, 4, 3  # costs; an unchanged turn is free
TRUNCATED = 3  # added for each truncated turn that stays
ROLES = {"u": "user", "a": "assistant"}  # what a turn can be made into
ALTERNATING = ("su", "ua", "au")
SPACES = " \t\n\x0b\x0c\r"

NEVER = 10**9


def _stay_costs(roles: str, faults: str) -> list[dict[str, int]]:
    """For each turn, what it costs to stay as system, user or assistant."""
    costs = []
    for role, fault in zip(roles, faults, strict=True):
        extra = {"-": 0, "t": TRUNCATED}.get(fault, NEVER)
        costs.append({to: extra if to == role else extra + REROLE if to in ROLES else NEVER for to in "sua"})
    return costs


def align(roles: str, stay: list[dict[str, int]], target: str, limit: int) -> tuple[int, str] | None:
    """Cost and edits that turn ``roles`` into ``target``; None if they cost more than ``limit``.

    ``stay`` comes from :func:`_stay_costs`.  Of equally cheap edits the alphabetically first are taken.
    """
    n, m = len(roles), len(target)
    insert = [INSERT if role in ROLES else NEVER for role in target]
    rest = [[NEVER] * (m + 2) for _ in range(n + 2)]  # rest[i][j]: the cheapest way on from turn i and target place j
    for i in range(n, -1, -1):
        row, below = rest[i], rest[i + 1]
        # A cell off the diagonal is reached by so many deletions or insertions at least.
        for j in range(min(m, i + limit // INSERT), max(0, i - limit // DELETE) - 1, -1):
            best = below[j] + DELETE
            if j < m:
                best = min(best, row[j + 1] + insert[j])
                if i < n:
                    best = min(best, below[j + 1] + stay[i][target[j]])
            row[j] = best if i < n or j < m else 0
    if rest[0][0] > limit:
        return None
    i = j = 0
    edits = ""
    while (i, j) != (n, m):
        if rest[i + 1][j] + DELETE == rest[i][j]:
            edits, i = edits + "D", i + 1
        elif rest[i][j + 1] + insert[j] == rest[i][j]:
            edits, j = edits + "I", j + 1
        else:
            edits, i, j = edits + ("K" if roles[i] == target[j] else "R"), i + 1, j + 1
    return rest[0][0], edits


@lru_cache(maxsize=100_000)
def cheapest_repair(roles: str, faults: str) -> tuple[int, str, str]:
    """(cost, edits, roles afterwards) of the cheapest repair, the alphabetically first of equals.

    ``roles`` has the initial of each turn's role; ``faults`` has b (blank) or d
    (duplicate) for turns that must go, t for truncated ones and - for the others.
    """
    best = (len(roles) * DELETE, "D" * len(roles), "")
    stay = _stay_costs(roles, faults)
    live = sum(cost["u"] < NEVER for cost in stay)
    system = any(cost["s"] < NEVER for cost in stay)  # a system turn can only be kept
    longest = live + best[0] // INSERT
    for length in sorted(range(2, longest + 1), key=lambda n: abs(n - live)):  # near lengths soon lower the bound
        apart = (live - length) * DELETE if live > length else (length - live) * INSERT
        if (len(roles) - live) * DELETE + apart <= best[0] and (system or length % 2 == 0):
            target = "s" * (length % 2) + "ua" * (length // 2)
            if found := align(roles, stay, target, best[0]):
                best = min(best, (*found, target))
    return best


def _repair(roles: str, faults: str) -> tuple[int, int, str, list[int | None], list[str | None]]:
    """Role pairs out of order, cost, edits, and each repaired turn's source turn and new role (null: none)."""
    cost, edits, target = cheapest_repair(roles, faults)
    sources, new_roles, turn = [], [], 0
    for edit in edits:
        if edit != "D":
            new_roles.append(None if edit == "K" else ROLES[target[len(new_roles)]])
            sources.append(None if edit == "I" else turn)
        turn += edit != "I"
    illegal = sum(roles[k : k + 2] not in ALTERNATING for k in range(len(roles) - 1))
    return illegal, cost, edits, sources, new_roles


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, edits and repaired turns.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault; ``illegal`` counts neighbours
    whose roles do not follow each other.  ``audit`` has one letter for each edit
    (Keep, Rerole, Delete, Insert) and ``cost`` their sum.  ``repaired`` is an array
    of (role, text); inserted turns have an empty text.

    Turns are ordered by number, null first, then by role and text.  A null role
    or text counts as empty.  A role other than system, user and assistant fits
    nowhere.  Rows without a conversation id are left out.  Other columns are
    ignored.  An empty table gives no rows.  A conversation is repaired as a whole,
    so its turns meet in one task.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    # One shuffle by conversation serves the search for duplicates, too.
    turns = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role, text).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    bare = F.rtrim(F.col("text"), F.lit(SPACES))
    fault = F.when(bare == "", "b").when(F.col("seen"), "d").when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "t").otherwise("-")
    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("?")
    entry = F.struct("turn", "role", "text", "seen", initial.alias("initial"), "fault")
    talks = turns.withColumn("seen", seen).withColumn("fault", fault).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        F.count_if(F.col("fault") == "b").alias("blank"),
        F.count_if(F.col("fault") == "d").alias("duplicate"),
        F.count_if(F.col("fault") == "t").alias("truncated"),
        F.array_sort(F.collect_list(entry)).alias("turns"),
    )
    repair = F.udf(
        _repair, "illegal long, cost long, audit string, sources array<int>, new_roles array<string>", useArrow=True
    )
    edited = talks.withColumn("edits", repair(F.concat_ws("", "turns.initial"), F.concat_ws("", "turns.fault")))

    def repaired(source, new_role):
        old = F.get("turns", source)
        return F.struct(F.coalesce(new_role, old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    return edited.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "edits.illegal", "edits.cost", "edits.audit",
        F.zip_with("edits.sources", "edits.new_roles", repaired).alias("repaired"),
    )
