"""Column expressions shared by the operators.

Each helper returns a built-in Spark expression, so it stays in whole-stage
code generation.  Arithmetic follows a fixed order in double precision
(divide, subtract one, multiply by 100), because truncation later turns tiny
floating-point differences into different integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.config import GENERATIONS


def share_percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` in doubles; null when either is null or whole is 0."""
    return F.try_divide(part, whole) * F.lit(100.0)


def growth_percent(new: Column, old: Column) -> Column:
    """``(new / old - 1) * 100`` in doubles; null when ``old`` is 0 or null.

    Growth from zero is undefined, so such rows carry null and are dropped by
    the callers.  A fall to zero gives -100.
    """
    ratio = F.try_divide(new.cast("double"), F.when(old != 0, old.cast("double")))
    return (ratio - F.lit(1.0)) * F.lit(100.0)


def generation(year: Column) -> Column:
    """Generation label of a year; null outside every range."""
    expr = None
    for label, first, last in GENERATIONS:
        cond = (year >= first) & (year <= last)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def modal_values(weighted: Column) -> Column:
    """Render the most frequent values of ``array<struct<rows, value>>``.

    Every value whose ``rows`` equals the maximum is kept; ties are sorted by
    code point and joined by single spaces, so a gender tie reads ``F M``.
    """
    top = F.array_max(F.transform(weighted, lambda x: x["rows"]))
    winners = F.transform(F.filter(weighted, lambda x: x["rows"] == top), lambda x: x["value"])
    return F.array_join(F.array_sort(winners), " ")


def english_list(items: Column) -> Column:
    """``''``, ``A``, ``A and B`` or ``A, B, and C`` from an array of strings.

    Three or more items use commas and the serial comma before the last one.
    """
    n = F.size(items)
    last = F.element_at(items, -1)
    head = F.array_join(F.slice(items, 1, F.greatest(n - 1, F.lit(1))), ", ")
    return (
        F.when(n == 0, F.lit(""))
        .when(n == 1, last)
        .when(n == 2, F.array_join(items, " and "))
        .otherwise(F.concat(head, F.lit(", and "), last))
    )


def initial(name: Column) -> Column:
    """First character of a name, lower-cased."""
    return F.lower(F.substring(name, 1, 1))


def whole_number(value: Column) -> Column:
    """Truncate toward zero to a long; -33.7 gives -33, 19.999... gives 19."""
    return value.cast("bigint")
