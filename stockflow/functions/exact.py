"""Exact rounding of ratios.

Planning figures are defined on the exact rational value (e.g. half-even
rounding of ``consumption / days * 365``). Doubles cannot promise that at a
.5 boundary, so the numerator is scaled to an integer and the ratio is
rounded with integer arithmetic on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _floor_parts(numerator: Column, denominator: Column, scale: int):
    # numerator has at most `scale` fraction digits; denominator > 0.
    factor = F.lit(10 ** scale).cast("decimal(20,0)")
    n = (numerator * factor).cast(_WIDE)
    d = denominator.cast(_WIDE) * factor
    d = d.cast(_WIDE)
    r = F.pmod(n, d)
    q = ((n - r) / d).cast(_WIDE)
    return q, r, d


def round_half_even_ratio(numerator: Column, denominator: Column,
                          scale: int = 8) -> Column:
    """``numerator / denominator`` rounded half to even, as a long.

    ``numerator`` is a decimal with at most ``scale`` fraction digits and
    ``denominator`` a positive integer; NULL in, NULL out.
    """
    q, r, d = _floor_parts(numerator, denominator, scale)
    twice = r * 2
    up = (twice > d) | ((twice == d) & (F.pmod(q, F.lit(2)) == 1))
    return (q + F.when(up, 1).otherwise(0)).cast("long")


def ceil_ratio(numerator: Column, denominator: Column, scale: int = 8) -> Column:
    """Smallest integer not below ``numerator / denominator``, as a long."""
    q, r, _ = _floor_parts(numerator, denominator, scale)
    return (q + F.when(r > 0, 1).otherwise(0)).cast("long")
