"""Fingerprints of texts that tell which paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup table: every paragraph's digest is
added to three of 24 cells, each holding a count and the exclusive or of its
digests. Subtracting two fingerprints cancels what the texts share. A cell
left with a single digest gives it away; taking that digest out of its other
cells uncovers more, until the table is empty and all differences are known.

If too many paragraphs differ, the peeling gets stuck. The paragraphs are then
dealt into as many tables as all of them need, and stuck tables are dealt
again. All of it is column expressions on the rows where the texts are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.rows import let

# A table has three parts of eight cells, and a digest goes to one cell of each.
PARTS, PART_CELLS = 3, 8
CELLS = PARTS * PART_CELLS

# Digests per table after a first failure. One table in ten gets stuck again,
# so that no more than one in 10**12 is left after the last attempt.
TABLE_DIGESTS = 8
ATTEMPTS = 12

# A paragraph is a line. Long lines end after a sentence past 160 characters, or after 320.
PARAGRAPH = r"[^\n]{160}[^\n.!?]{0,160}[.!?]*|[^\n]+"

# A digest is 42 bits of hash, followed by 21 bits that check them.
_CHECK_BITS = 21


def _checked(upper: Column) -> Column:
    """Append check bits to 42 bits of hash."""
    check = F.shiftrightunsigned(F.xxhash64(upper), 64 - _CHECK_BITS)
    return F.shiftleft(upper, _CHECK_BITS).bitwiseOR(check)


def paragraphs(text: Column) -> Column:
    """Digests of the distinct paragraphs of a text; none for null."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(found, lambda p: _checked(F.shiftrightunsigned(F.xxhash64(p), 64 - 42))))


def _placed(digests: Column, attempt: Column) -> Column:
    """Digests with the random bits that place them in this attempt."""
    return F.transform(digests, lambda d: F.struct(d.alias("digest"), F.xxhash64(d, attempt).alias("place")))


# Each cell takes the digests whose place has ``bits`` under ``mask``.
_PLACES = [
    (PART_CELLS - 1 << 3 * part, value << 3 * part) for part in range(PARTS) for value in range(PART_CELLS)
]


def _cells() -> Column:
    return F.array(*[F.struct(F.lit(m).cast("bigint").alias("mask"), F.lit(b).cast("bigint").alias("bits")) for m, b in _PLACES])


def _hits(place: Column, cell: Column) -> Column:
    return place.bitwiseAND(cell["mask"]) == cell["bits"]


def _cell(count: Column, total: Column) -> Column:
    return F.struct(count.cast("bigint").alias("count"), total.cast("bigint").alias("sum"))


def _table(placed: Column) -> Column:
    """The 24 cells of a table with the given digests."""

    def fill(cell: Column) -> Column:
        inside = F.filter(placed, lambda d: _hits(d["place"], cell))
        return F.aggregate(inside, _cell(F.lit(0), F.lit(0)), lambda c, d: _cell(c["count"] + 1, c["sum"].bitwiseXOR(d["digest"])))

    return F.transform(_cells(), fill)


def _subtract(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: _cell(a["count"] - b["count"], a["sum"].bitwiseXOR(b["sum"])))


def _peel(table: Column, attempt: Column) -> Column:
    """Take single digests out of a table until none is left.

    Returns ``found`` (each with a count of 1 if only the left side had it,
    -1 for the right) or null if the table got stuck.
    """
    nothing = F.array().cast("array<struct<count: bigint, sum: bigint>>")

    def step(state: Column, _: Column) -> Column:
        single = F.filter(
            state["cells"],
            lambda c: (F.abs(c["count"]) == 1) & (_checked(F.shiftrightunsigned(c["sum"], _CHECK_BITS)) == c["sum"]),
        )
        return F.when(state["open"], let(F.array_distinct(single), lambda new: take(state, new))).otherwise(state)

    def take(state: Column, new: Column) -> Column:
        placed = F.transform(new, lambda c: F.struct(c["count"].alias("count"), c["sum"].alias("sum"), F.xxhash64(c["sum"], attempt).alias("place")))
        cells = let(placed, lambda known: F.zip_with(state["cells"], _cells(), lambda cell, at: remove(cell, at, known)))
        return _peeled(F.size(new) > 0, F.when(F.size(new) > 0, cells).otherwise(state["cells"]), F.concat(state["found"], new))

    def remove(cell: Column, at: Column, known: Column) -> Column:
        return F.aggregate(
            F.filter(known, lambda d: _hits(d["place"], at)),
            cell,
            lambda c, d: _cell(c["count"] - d["count"], c["sum"].bitwiseXOR(d["sum"])),
        )

    def finish(state: Column) -> Column:
        empty = F.forall(state["cells"], lambda c: (c["count"] == 0) & (c["sum"] == 0))
        return F.when(empty, state["found"])

    # Every round but the last empties a cell.
    rounds = F.sequence(F.lit(0), F.lit(CELLS))
    return F.aggregate(rounds, _peeled(F.lit(True), table, nothing), step, finish)


def _peeled(open_: Column, cells: Column, found: Column) -> Column:
    return F.struct(open_.alias("open"), cells.alias("cells"), found.alias("found"))


def sketch(text: Column) -> Column:
    """A text's fingerprint as a struct: ``digests`` of its paragraphs and ``cells``.

    Keep it in a column of its own, to be used by ``fingerprint`` and
    ``differences``. Null counts as the empty text.
    """
    return let(
        paragraphs(text), lambda p: F.struct(p.alias("digests"), _table(_placed(p, F.lit(0))).alias("cells"))
    )


def fingerprint(of: Column) -> Column:
    """The cells of a sketch as text: count and sum in hexadecimal, joined by spaces."""
    return F.array_join(F.transform(of["cells"], lambda c: F.concat_ws(":", F.hex(c["count"]), F.hex(c["sum"]))), " ")


def differences(left: Column, right: Column) -> Column:
    """Digests of the paragraphs that only one of two sketched texts has.

    An array of ``count`` (1: only the left text has it, -1: only the right)
    and ``sum``, the digest. Null if even the last attempt got stuck.
    """
    nothing = F.array().cast("array<struct<count: bigint, sum: bigint>>")

    def again() -> Column:
        state = F.struct(left["digests"].alias("left"), right["digests"].alias("right"), nothing.alias("found"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ATTEMPTS)), state, attempt, solved)

    def solved(state: Column) -> Column:
        return F.when(F.size(state["left"]) + F.size(state["right"]) == 0, state["found"])

    def attempt(state: Column, number: Column) -> Column:
        size = F.size(state["left"]) + F.size(state["right"])
        sides = F.struct(_placed(state["left"], number).alias("left"), _placed(state["right"], number).alias("right"))
        count = F.ceil(size / TABLE_DIGESTS).cast("int")
        return F.when(size > 0, let(sides, lambda both: deal(state, both, count, number))).otherwise(state)

    def deal(state: Column, both: Column, count: Column, number: Column) -> Column:
        def seated(side: str) -> Column:
            return F.transform(both[side], lambda d: F.struct(
                F.pmod(F.shiftrightunsigned(d["place"], 9), count).alias("table"), F.lit(side).alias("side"), d["digest"].alias("digest"), d["place"].alias("place")
            ))

        def solve(run: Column) -> Column:
            return let(F.struct(own(run, "left"), own(run, "right")), table)

        def own(run: Column, side: str) -> Column:
            return F.filter(run, lambda d: d["side"] == side).alias(side)

        def runs(seats: Column) -> Column:
            # Sorted by table, so that each table's digests lie together.
            starts = F.filter(
                F.sequence(F.lit(1), F.size(seats)),
                lambda at: (at == 1) | (F.get(seats, at - 1)["table"] != F.get(seats, at - 2)["table"]),
            )
            return let(starts, lambda firsts: F.transform(
                firsts, lambda first, at: F.slice(seats, first, F.coalesce(F.get(firsts, at + 1), F.size(seats) + 1) - first)
            ))

        def table(own: Column) -> Column:
            found = _peel(_subtract(_table(own["left"]), _table(own["right"])), number)
            return let(found, lambda f: F.struct(*[left_over(own, f, side) for side in ("left", "right")], f.alias("found")))

        def left_over(own: Column, found: Column, side: str) -> Column:
            # The paragraphs of a stuck table go on to the next attempt.
            digests = F.transform(own[side], lambda d: d["digest"])
            return F.when(found.isNull(), digests).otherwise(F.array().cast("array<bigint>")).alias(side)

        tables = F.transform(let(F.sort_array(F.concat(seated("left"), seated("right"))), runs), solve)
        return let(tables, lambda done: F.struct(
            F.flatten(F.transform(done, lambda t: t["left"])).alias("left"),
            F.flatten(F.transform(done, lambda t: t["right"])).alias("right"),
            F.concat(state["found"], F.flatten(F.transform(done, lambda t: F.coalesce(t["found"], nothing)))).alias("found"),
        ))

    return let(_peel(_subtract(left["cells"], right["cells"]), F.lit(0)), lambda first: F.when(first.isNotNull(), first).otherwise(again()))


def likeness(left: Column, right: Column) -> Column:
    """Share of the paragraphs of two sketched texts that both have; 1 for two empty texts."""
    total = F.size(left["digests"]) + F.size(right["digests"])
    return let(F.size(differences(left, right)), lambda d: F.when(total == 0, 1.0).otherwise((total - d) / (total + d)))
