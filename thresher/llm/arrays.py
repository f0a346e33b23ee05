"""Array expressions that stay near-linear in the length of a document.

A *range* is a ``struct<start, end>`` of places counted from 0, the end excluded.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once. A plain column may be inlined into a lambda and redone per item."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Running totals, by doubling strides. Appending to an accumulator would copy it once for every item."""

    def widen(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda x, i: F.when(i >= stride, combine(totals[i - stride], x)).otherwise(
                x
            ),
        )

    def strides(items: Column) -> Column:
        doublings = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.transform(
            doublings, lambda no: F.call_function("shiftleft", F.lit(1), no)
        )

    return let(values, lambda items: F.aggregate(strides(items), items, widen))


def places(start: Column, end: Column) -> Column:
    """The whole numbers from ``start`` up to but without ``end``; none if ``end`` is not larger."""
    return F.when(end > start, F.sequence(start, end - 1)).otherwise(F.array())


def make_range(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_ranges(ranges: Column) -> Column:
    """The maximal runs that the ranges cover, in order. They may overlap, touch or come in any order; null is none."""

    def merge(ordered: Column, reach: Column) -> Column:
        numbers = places(F.lit(0), F.size(ordered))
        firsts = F.filter(
            numbers,
            lambda i: F.coalesce(
                ordered[i]["start"] > F.get(reach, i - 1), F.lit(True)
            ),
        )
        lasts = F.filter(
            numbers,
            lambda i: F.coalesce(
                F.get(ordered, i + 1)["start"] > reach[i], F.lit(True)
            ),
        )
        return F.zip_with(
            firsts,
            lasts,
            lambda first, last: make_range(ordered[first]["start"], reach[last]),
        )

    given = F.sort_array(F.coalesce(ranges, F.array()))
    return let(
        given,
        lambda ordered: let(
            prefix_scan(ordered["end"], F.greatest), lambda reach: merge(ordered, reach)
        ),
    )


def total_length(merged: Column) -> Column:
    return F.aggregate(
        merged,
        F.lit(0).cast("bigint"),
        lambda total, run: total + run["end"] - run["start"],
    )


def complement_ranges(merged: Column, size: Column) -> Column:
    """The ranges before, between and after merged ranges, in a sequence of ``size`` places. Some may be empty."""
    return F.zip_with(
        F.array_prepend(merged["end"], 0),
        F.array_append(merged["start"], size),
        make_range,
    )


def items_outside_ranges(items: Column, merged: Column) -> Column:
    """The items that no merged range covers, in order."""

    def pick(bound: Column) -> Column:
        kept = F.flatten(
            F.transform(
                complement_ranges(merged, F.size(bound)),
                lambda gap: places(gap["start"], gap["end"]),
            )
        )
        return F.transform(kept, lambda place: bound[place])

    return let(items, pick)


def text_outside_ranges(text: Column, merged: Column) -> Column:
    """What lies around merged ranges of a text's bytes. The strings keep their bytes even where a character is cut."""

    def cut(data: Column) -> Column:
        around = complement_ranges(merged, F.length(data))
        return F.transform(
            around,
            lambda gap: F.substring(data, gap["start"] + 1, gap["end"] - gap["start"]),
        )

    return let(text.cast("binary"), cut).cast("array<string>")
