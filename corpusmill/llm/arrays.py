"""Array expressions whose time does not grow with the square of the length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def blocks(values: Column) -> Column:
    """``values`` cut into about as many blocks as a block has elements (one
    empty block when there are none)."""
    def cut(v: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(v))), F.lit(1)).cast("int")
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), size), lambda at: F.slice(v, at, size))
    return let(values, cut)


def running(values: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """State after each element, beginning from ``start``.

    Appending to an array copies it. States are therefore gathered block by
    block, so that only short arrays are ever appended to.
    """
    def within(state: Column, block: Column) -> Column:
        return F.aggregate(block, F.array(state), lambda seen, v: F.concat(
            seen, F.array(step(F.element_at(seen, -1), v))))

    states = F.aggregate(blocks(values), F.array(F.array(start)), lambda done, block: F.concat(
        done, F.array(within(F.element_at(F.element_at(done, -1), -1), block))))
    return F.flatten(F.transform(states, lambda s: F.slice(s, F.lit(2), F.size(s))))
