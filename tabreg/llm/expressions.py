"""Small builders for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements walked before their results join the others.
_BLOCK = 256


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often
    ``use`` refers to it, also inside lambda functions."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def walked(items: Column, start: Column, none: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """All elements that ``step`` hands out while walking an array in order.

    ``step(carried, item)`` returns what to carry on, ``start`` at first, and an
    array to add to the result; ``none`` is an empty one.  Adding to an array
    copies it, so results are gathered in blocks, and long arrays take little
    more time per item than short ones.
    """

    def walk(found: Column) -> Column:
        def block(state: Column, at: Column) -> Column:
            def one(inner: Column, item: Column) -> Column:
                carried, added = step(inner["carried"], item)
                return F.struct(carried.alias("carried"), F.concat(inner["out"], added).alias("out"))

            def join(inner: Column) -> Column:
                return F.struct(inner["carried"].alias("carried"), F.concat(state["out"], inner["out"]).alias("out"))

            return F.aggregate(F.slice(found, at + 1, F.lit(_BLOCK)), F.struct(state["carried"].alias("carried"), none.alias("out")), one, join)

        return F.aggregate(_block_starts(found), F.struct(start.alias("carried"), none.alias("out")), block, lambda state: state["out"])

    return computed_once(items, walk)


def substrings(text: Column, spans: Column) -> Column:
    """The parts of a text at ``spans`` (structs with ``start`` and ``end``, in
    order, in code points).  Finding a place means reading up to it, so a
    stretch of text is cut out for each block of spans first."""

    def cut(found: Column) -> Column:
        def block(at: Column) -> Column:
            def parts(near: Column) -> Column:
                first = near[0]["start"]
                stretch = F.substring(text, first + 1, F.element_at(near, -1)["end"] - first)
                return computed_once(stretch, lambda part: F.transform(near, lambda s: F.substring(part, s["start"] - first + 1, s["end"] - s["start"])))

            return computed_once(F.slice(found, at + 1, F.lit(_BLOCK)), parts)

        return F.flatten(F.transform(_block_starts(found), block))

    return F.when(F.size(spans) > 0, computed_once(spans, cut)).otherwise(F.array().cast("array<string>"))


def _block_starts(items: Column) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(_BLOCK))
