"""Repair the structure of conversations at the least cost.

A well-formed conversation is an optional system turn followed by pairs of a
user and an assistant turn, or nothing at all. Turns can be kept, given
another role, deleted or inserted, each at a cost. The cheapest repair is the
lightest derivation of a weighted deduction system, found as by Knuth's
generalisation of Dijkstra's algorithm: an item says how many turns have been
read and what the repaired conversation ends with, and every edit deduces one
item from another. Items wait in an agenda by cost and then by the text of
their edits. An edit never lowers either, and keeps the order of any two
derivations, so an item is final when it is popped, and the first complete
conversation popped is the answer.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# Added for a turn that stays although it breaks off.
TRUNCATED_COST = 1

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# What a repaired conversation may end with, and what may follow: by the last role, the next ones.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_COMPLETE = ("", "a")


class Audit:
    """The edits up to an item, as one more letter after an earlier audit.

    Compares like the text of the letters. Each audit also points to one far
    back, so that the place where two differ is found in a few steps.
    """

    __slots__ = ("before", "letter", "step", "size", "far")

    def __init__(self, before: Audit | None = None, letter: str = "", step: tuple | None = None) -> None:
        self.before, self.letter, self.step = before, letter, step
        self.size = before.size + 1 if before else 0
        far = before.far if before else self
        even = before is not None and before.size - far.size == far.size - far.far.size
        self.far = far.far if even else before or self

    def cut(self, size: int) -> Audit:
        """The first ``size`` letters."""
        now = self
        while now.size > size:
            now = now.far if now.far.size >= size else now.before
        return now

    def __lt__(self, other: Audit) -> bool:
        size = min(self.size, other.size)
        a, b = self.cut(size), other.cut(size)
        if a is b:
            return self.size < other.size
        while a.before is not b.before:
            a, b = (a.far, b.far) if a.far is not b.far else (a.before, b.before)
        return a.letter < b.letter

    def steps(self) -> list[tuple[str, int | None, str | None]]:
        """All edits in order: letter, turn number (none if inserted) and role initial (none if deleted)."""
        out, now = [], self
        while now.before:
            out.append((now.letter, *now.step))
            now = now.before
        return out[::-1]


def lightest_repair(initials: str, faults: str) -> tuple[int, list[tuple[str, int | None, str | None]]]:
    """The cheapest edits of a conversation; of equally cheap ones the first by their letters.

    Turn ``i`` has the role initial ``initials[i]`` and the fault ``faults[i]``:
    ``x`` for one that has to go, ``t`` for a truncated one, else a blank.
    Returns the cost and the edits in order.
    """
    agenda: list[tuple[int, Audit, int, str]] = [(0, Audit(), 0, "")]
    final = set()
    while True:
        cost, audit, read, last = heapq.heappop(agenda)
        if (read, last) in final:
            continue
        final.add((read, last))
        if read == len(initials) and last in _COMPLETE:
            return cost, audit.steps()
        follows = _FOLLOWS[last]
        edits = [(INSERT, COSTS[INSERT], 0, follows[-1])]
        if read < len(initials):
            edits.append((DELETE, COSTS[DELETE], 1, None))
            if faults[read] != "x":
                extra = TRUNCATED_COST * (faults[read] == "t")
                edits.append((REROLE, COSTS[REROLE] + extra, 1, follows[-1]))
                if initials[read] in follows:
                    edits.append((KEEP, COSTS[KEEP] + extra, 1, initials[read]))
        for letter, more, taken, role in edits:
            item = (read + taken, last if role is None else role)
            if item not in final:
                step = (read if taken else None, role)
                heapq.heappush(agenda, (cost + more, Audit(audit, letter, step), *item))


@lru_cache(1 << 14)
def _short_repair(initials: str, faults: str) -> tuple[int, list[tuple[str, int | None, str | None]]]:
    """``lightest_repair`` for short conversations, which repeat each other's patterns."""
    return lightest_repair(initials, faults)


_REPAIR = T.StructType(
    [
        T.StructField("cost", T.LongType()),
        T.StructField("audit", T.StringType()),
        T.StructField(
            "turns",
            T.ArrayType(T.StructType([T.StructField("place", T.IntegerType()), T.StructField("initial", T.StringType())])),
        ),
    ]
)
_REPAIR_ARROW = pa.struct(
    [
        ("cost", pa.int64()),
        ("audit", pa.string()),
        ("turns", pa.list_(pa.struct([("place", pa.int32()), ("initial", pa.string())]))),
    ]
)


@F.arrow_udf(_REPAIR)
def _repair(initials: pa.Array, faults: pa.Array) -> pa.Array:
    """``lightest_repair`` as a column: cost, letters of the edits, and the turns that the result consists of."""
    out = []
    for roles, wrong in zip(initials.to_pylist(), faults.to_pylist()):
        cost, edits = (_short_repair if len(roles) <= 64 else lightest_repair)(roles, wrong)
        turns = [{"place": at, "initial": role} for _, at, role in edits if role]
        out.append({"cost": cost, "audit": "".join(edit[0] for edit in edits), "turns": turns})
    return pa.array(out, _REPAIR_ARROW)


def _initial(role: str) -> Column:
    """First character of a role; one that no grammar has for an empty role."""
    return F.when(F.length(role) > 0, F.substring(role, 1, 1)).otherwise(F.lit(" "))


def number_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name the first fault of each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. They are taken
    by ``turn``, nulls first, and ties by role and text; a null role or text
    counts as empty. Returns these columns with ``place`` (from 0) and
    ``fault``: ``blank`` for a text of white space only, ``duplicate`` for a
    role and text that the conversation had before, ``truncated`` for a text
    that does not end in a full stop, an exclamation mark or a question mark,
    else null.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text", "copy")
    rows = rows.withColumn("copy", F.row_number().over(copies)).withColumn("place", F.row_number().over(order) - 1)
    end = F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     "))
    fault = (
        F.when(end == "", BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~F.substring(end, -1, 1).isin(".", "!", "?"), TRUNCATED)
    )
    return rows.withColumn("fault", fault).drop("copy")


def plan_repairs(numbered: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation of ``number_turns``.

    Returns one row per ``conv_id``: how many turns are ``blank``,
    ``duplicate`` and ``truncated``, how many neighbours are ``illegal`` (not
    system and user, user and assistant, or assistant and user), ``gaps`` (turn
    numbers that are missing between the first and the last), ``cost``,
    ``audit`` (the initials of the edits: keep, rerole, delete, insert), and
    ``turns``: what the repaired conversation consists of, by old ``place``
    (null for an inserted turn) and role ``initial``.

    A conversation's texts never meet. Only two letters a turn do, as one task
    has to see a conversation's whole structure.
    """
    wrong = F.when(F.col("fault") == TRUNCATED, "t").when(F.col("fault").isNull(), " ").otherwise("x")
    codes = F.array_sort(F.collect_list(F.struct("place", _initial("role").alias("initial"), wrong.alias("fault"))))
    counts = [F.count_if(F.col("fault") == name).alias(name) for name in (BLANK, DUPLICATE, TRUNCATED)]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps")
    found = numbered.groupBy("conv_id").agg(gaps, *counts, codes.alias("codes"))
    initials = F.array_join("codes.initial", "")
    found = found.select("*", initials.alias("initials"), _repair(initials, F.array_join("codes.fault", "")).alias("repair"))
    neighbours = F.zip_with(
        F.slice("codes.initial", F.lit(1), F.size("codes") - 1), F.slice("codes.initial", F.lit(2), F.size("codes")), lambda a, b: F.concat(a, b)
    )
    illegal = F.size(F.filter(neighbours, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long")
    return found.select("conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, illegal.alias("illegal"), "repair.*")


def repaired_turns(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``turn`` (from 0), ``role`` and ``text``.

    A conversation of which nothing is left has no rows. Inserted turns have
    an empty text. A missing ``conv_id`` is a conversation of its own.
    """
    kept = plans.select("conv_id", F.posexplode("turns").alias("turn", "kept"))
    kept = kept.select(F.col("conv_id").alias("id"), "turn", F.col("kept.place").alias("at"), F.col("kept.initial").alias("initial"))
    old = F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("place"))
    rows = kept.join(numbered.select("conv_id", "place", "role", "text"), old, "left")
    same = F.substring("role", 1, 1) == F.col("initial")
    role = F.when(same, F.col("role")).when(F.col("initial") == "u", "user").otherwise("assistant")
    return rows.select(F.col("id").alias("conv_id"), "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
