"""Column expressions used across feature blocks.

All are built from Spark's own functions, so they stay inside generated code.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds on zone-less timestamps, whatever the session's zone."""
    seconds = (col(end) - col(start)).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional hours, exact to the microsecond."""
    return micros_between(start, end) / F.lit(3.6e9)


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing in the inputs; Spark would treat it as a value."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def n_if(predicate: Column) -> Column:
    """Count of rows where ``predicate`` holds, NULL (not 0) when there are none."""
    return F.sum(F.when(predicate, F.lit(1)))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Smoothed ratio (a + 0.5) / (b + 1) on doubles.

    0 over 0 gives 0.5; NULL propagates; a denominator of -1 gives NULL
    instead of an infinite value.
    """
    a = col(numerator).cast("double")
    b = col(denominator).cast("double")
    return F.try_divide(a + F.lit(0.5), b + F.lit(1.0))


def null_skipping_sum(columns: list[str | Column]) -> Column:
    """Row-wise sum that skips NULL and is NULL only when every input is."""
    cols = [col(c) for c in columns]
    total = reduce(lambda acc, c: acc + F.coalesce(c, F.lit(0)), cols[1:], F.coalesce(cols[0], F.lit(0)))
    return F.when(F.coalesce(*cols).isNotNull(), total)


def decay_weight(hours: str | Column, half_life: float) -> Column:
    """2^(-h / H): weight of an event h hours old at half-life H."""
    return F.exp(F.lit(-math.log(2.0) / half_life) * col(hours))


def slot_text(c: str | Column) -> Column:
    """A slot number as decimal text with one fractional digit, '2.0' for 2."""
    c = nan_to_null(c)
    return F.when(c.isNotNull(), F.format_string("%.1f", c))


def null_as_text(c: str | Column, token: str) -> Column:
    return F.coalesce(col(c).cast("string"), F.lit(token))


def entropy_from_counts(total: Column, sum_n_log_n: Column) -> Column:
    """Shannon entropy in nats from n and the sum of n_v ln n_v over values.

    H = ln n - (1/n) sum n_v ln n_v; clamped at 0 so a single value gives 0,
    never -0 or a rounding residue below zero.
    """
    h = F.log(total.cast("double")) - sum_n_log_n / total.cast("double")
    return F.when(h > F.lit(1e-12), h).otherwise(F.lit(0.0))
