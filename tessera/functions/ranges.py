"""Cutting ordered values into ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_of(value: Column, bounds: list[Column]) -> Column:
    """How many of the rising constants ``bounds`` are at most ``value``: the number of its range, from 0.

    The constants are searched by halves, so a row costs the logarithm of their number.
    """
    if not bounds:
        return F.lit(0)
    table = F.array(*bounds)
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda low, step: F.when(
        (low + step <= len(bounds)) & (F.get(table, low + step - 1) <= value), low + step).otherwise(low))
