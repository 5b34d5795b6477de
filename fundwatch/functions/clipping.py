"""Iterative sigma clipping of an array, as a native expression."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from fundwatch.functions.numbers import TOLERANCE


def sigma_clip(values: Column, sigmas: float) -> Column:
    """A struct with `kept`, `mean`, `stddev` and `rounds` for an array of at least two doubles.

    Values more than `sigmas` sample deviations from the mean are removed, again and again until none is.
    What remains is always a range of values, so the state is just that range. Each pass but the last
    removes something, so there are at most as many passes as values, and idle ones cost nothing.
    """
    zero = lit(0.0)

    def next_pass(previous: Column, _: Column) -> Column:
        def add(moments: Column, value: Column) -> Column:
            # Welford's update, which leaves a deviation of exactly 0 for equal values.
            kept = moments["kept"] + 1
            distance = value - moments["mean"]
            updated = _named_struct(
                kept=kept,
                mean=moments["mean"] + distance / kept,
                squares=moments["squares"] + distance * (distance - distance / kept),
            )
            return when(
                value.between(previous["low"], previous["high"]), updated
            ).otherwise(moments)

        def conclude(moments: Column) -> Column:
            stddev = sqrt(try_divide(moments["squares"], moments["kept"] - 1))
            reach = stddev * sigmas + TOLERANCE
            return _named_struct(
                low=greatest(previous["low"], moments["mean"] - reach),
                high=least(previous["high"], moments["mean"] + reach),
                kept=moments["kept"],
                mean=moments["mean"],
                stddev=stddev,
                rounds=previous["rounds"]
                + (moments["kept"] < previous["kept"]).cast("int"),
                settled=moments["kept"] == previous["kept"],
            )

        one_pass = aggregate(
            values, _named_struct(kept=lit(0), mean=zero, squares=zero), add, conclude
        )
        return when(previous["settled"], previous).otherwise(one_pass)

    start = _named_struct(
        low=lit(-math.inf),
        high=lit(math.inf),
        kept=lit(0),
        mean=zero,
        stddev=zero,
        rounds=lit(0),
        settled=lit(False),
    )
    return aggregate(values, start, next_pass)


def _named_struct(**fields: Column) -> Column:
    return struct(*[column.alias(name) for name, column in fields.items()])
