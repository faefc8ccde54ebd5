"""Exact half-up rounding of non-negative ratios with integer arithmetic.

``round_half_up(a / b, d)`` equals ``((2 * a * 10^d + b) div (2 * b)) / 10^d`` for
a >= 0, b > 0. ``div`` drops the remainder, so nothing is rounded on the way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _half_up_scaled(num: Column, den: Column, digits: int) -> Column:
    scale = 10**digits
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    return F.call_function("div", F.lit(2 * scale) * n + d, F.lit(2) * d)


def ratio_half_up(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half up to ``digits`` places, as decimal(20,2)-compatible value."""
    scaled = _half_up_scaled(num, den, digits)
    return (scaled.cast("decimal(38,0)") / F.lit(10**digits)).cast(f"decimal(20,{max(digits, 2)})")


def bounce_rate(uj: Column, sv: Column) -> Column:
    """100 * uj / sv, two places."""
    return ratio_half_up(uj * F.lit(100), sv, 2)


def visit_seconds(dur_ms: Column, sv: Column) -> Column:
    """dur / sv rounded to whole ms, then ms / 1000 rounded to one place."""
    ms = _half_up_scaled(dur_ms, sv, 0)
    tenths = F.call_function("div", ms + F.lit(50), F.lit(100))
    return (tenths.cast("decimal(38,0)") / F.lit(10)).cast("decimal(20,2)")


def pages_per_visit(pv: Column, sv: Column) -> Column:
    return ratio_half_up(pv, sv, 2)
