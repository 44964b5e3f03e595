"""Fingerprints of documents that tell which passages two versions don't share.

A text's passages are its lines, or the sentences of very long lines.  Each becomes a digest.  The fingerprint is an invertible Bloom lookup table: every digest is added by
exclusive or to three of a fixed number of cells.  Subtracting two fingerprints
cancels what both texts hold.  A cell with one digest left shows it, since a digest names
its own cells; taking it out of the others uncovers more, until all cells are empty and
the differing digests are known (peeling).

If more passages differ than the cells can tell apart, the comparison is repeated with a
larger table: the digests are dealt into blocks, each with cells of its own, and blocks
that fail are dealt again.  Everything here is a DataFrame expression.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS = 16
CHECK_BITS = 12
TAIL = CELLS + CHECK_BITS
LONG_LINE = 1000  # characters, from which on a line's sentences are passages of their own
SENTENCE_END = r"(?<=[.!?])\s+"
BLOCK_BITS = 3  # of a digest, that deal it into blocks when a table is too small
LARGEST = 8  # how often a table may grow; by then only digests equal in 24 bits are together
ROUNDS = 8  # of peeling, before a table counts as too small

_CHOICES = np.array([1 << a | 1 << b | 1 << c for a, b, c in itertools.combinations(range(CELLS), 3)])


def _with(value: Column, then) -> Column:
    """``then(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _tail(name: Column) -> Column:
    """A digest's last bits, drawn from the others: a bit for each of its cells, and a checksum before them."""
    mixed = F.xxhash64(name)
    cells = F.get(F.lit(_CHOICES), F.pmod(mixed, F.lit(len(_CHOICES))).cast("int"))
    return cells.bitwiseOR(F.shiftright(mixed, 32).bitwiseAND(((1 << CHECK_BITS) - 1) << CELLS))


def passages(text: Column) -> Column:
    """array<bigint>: a digest of each distinct passage.  Null has none."""
    lines = F.split(F.coalesce(text, F.lit("")), r"\n+")
    parts = F.flatten(F.transform(lines, lambda n: F.when(F.length(n) >= LONG_LINE, F.split(n, SENTENCE_END)).otherwise(F.array(n))))
    found = F.filter(parts, lambda p: p != "")
    names = F.transform(found, lambda p: F.shiftright(F.xxhash64(p), TAIL))
    return F.transform(F.array_distinct(names), lambda n: F.shiftleft(n, TAIL).bitwiseOR(_tail(n)))


def _add(cells: Column, digests: Column) -> Column:
    """Add digests to their cells, or take them out again."""
    return F.transform(cells, lambda c, i: F.aggregate(F.filter(digests, lambda d: F.getbit(d, i) == 1), c, lambda a, d: a.bitwiseXOR(d)))


def sketch(digests: Column) -> Column:
    """array<bigint>: the table of a text's digests."""
    return _add(F.array_repeat(F.lit(0).cast("long"), CELLS), digests)


def fingerprint(text: Column) -> Column:
    """struct<digests, cells>: a text's digests and their table.  Equal texts have equal ones."""
    return _with(passages(text), lambda digests: F.struct(digests.alias("digests"), sketch(digests).alias("cells")))


def subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))


def peel(cells: Column) -> Column:
    """array<bigint>: the digests in a table, or null if they can't all be recovered."""
    def step(state: Column, _: Column) -> Column:
        alone = F.filter(state["cells"], lambda c: (c != 0) & (c.bitwiseAND((1 << TAIL) - 1) == _tail(F.shiftright(c, TAIL))))
        further = _with(F.array_distinct(alone), lambda d: F.struct(_add(state["cells"], d).alias("cells"), F.concat(state["found"], d).alias("found"), (F.size(d) > 0).alias("moving")))
        return F.when(state["moving"], further).otherwise(state)

    start = F.struct(cells.alias("cells"), F.slice(cells, 1, 0).alias("found"), F.lit(True).alias("moving"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.when(~F.exists(s["cells"], lambda c: c != 0), s["found"]))


def as_text(found: Column) -> Column:
    """A fingerprint as text: the number of passages, then all cells in hexadecimal."""
    return F.concat(F.size(found["digests"]).cast("string"), F.lit(":"), F.array_join(F.transform(found["cells"], lambda c: F.lpad(F.hex(c), 16, "0")), ""))


def _dealt(part: Column, grown: Column) -> Column:
    """A struct of two lists of digests, ``a`` and ``b``, dealt into blocks by bits of their own for each size."""
    def own(digests: Column, number: Column) -> Column:
        return F.filter(digests, lambda d: F.call_function("shiftright", d, TAIL + BLOCK_BITS * grown).bitwiseAND((1 << BLOCK_BITS) - 1) == number)

    return F.transform(F.sequence(F.lit(0), F.lit((1 << BLOCK_BITS) - 1)), lambda k: F.struct(own(part["a"], k).alias("a"), own(part["b"], k).alias("b")))


def _apart_in_larger_tables(a: Column, b: Column) -> Column:
    """How many digests only one side has; blocks that fail are dealt again until none is left."""
    def step(state: Column, grown: Column) -> Column:
        blocks = F.flatten(F.transform(state["failed"], lambda part: _dealt(part, grown)))
        tried = F.transform(blocks, lambda p: F.struct(p.alias("part"), F.size(peel(subtract(sketch(p["a"]), sketch(p["b"])))).alias("n")))
        return F.when(F.size(state["failed"]) == 0, state).otherwise(_with(tried, lambda t: F.struct(
            F.transform(F.filter(t, lambda x: x["n"].isNull() | (x["n"] < 0)), lambda x: x["part"]).alias("failed"),
            F.aggregate(t, state["apart"], lambda total, x: total + F.greatest(F.coalesce(x["n"], F.lit(0)), F.lit(0))).alias("apart"),
        )))

    start = F.struct(F.array(F.struct(a.alias("a"), b.alias("b"))).alias("failed"), F.lit(0).alias("apart"))
    left = lambda state: F.aggregate(state["failed"], state["apart"], lambda total, p: total + F.size(p["a"]) + F.size(p["b"]))
    return F.aggregate(F.sequence(F.lit(0), F.lit(LARGEST - 1)), start, step, left)


def likeness(a: Column, b: Column) -> Column:
    """Passages that two fingerprinted texts share, as a share of those that either holds; 1 if neither has any."""
    total = F.size(a["digests"]) + F.size(b["digests"])
    apart = _with(peel(subtract(a["cells"], b["cells"])), lambda found: F.when(found.isNotNull(), F.size(found)).otherwise(_apart_in_larger_tables(a["digests"], b["digests"])))
    return F.when(total == 0, 1.0).otherwise(_with(apart, lambda n: (total - n) / (total + n)))
