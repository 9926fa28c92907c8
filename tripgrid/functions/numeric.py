"""Exact decimal rounding for report averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_rounded_2dp(total, count) -> Column:
    """total / count rounded half away from zero to two decimals, as decimal(10,2).

    Computed in integers: hundredths = (200 * total + count) div (2 * count) for a
    non-negative total, so 201/200 gives 1.01 and 202/201 gives 1.00 exactly.
    A zero or NULL count gives 0.00.
    """
    t = _col(total).cast("long")
    n = _col(count).cast("long")
    magnitude = F.call_function("div", F.abs(t) * F.lit(200) + n, n * F.lit(2))
    hundredths = F.when(t < 0, -magnitude).otherwise(magnitude)
    value = (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")
    return F.when(n > 0, value).otherwise(F.lit(0).cast("decimal(10,2)"))


def _power_of_two_decimal(n: Column) -> Column:
    # 2**n exactly as decimal(38,0), for 0 <= n <= 124.
    one = F.lit(1).cast("long")
    low = F.call_function("shiftleft", one, F.least(n, F.lit(62))).cast("decimal(38,0)")
    high = F.call_function("shiftleft", one, F.greatest(n - F.lit(62), F.lit(0))).cast("decimal(38,0)")
    return low * high


def double_to_8dp_bound(value, rounding: str, limit: float = 1000.0) -> Column:
    """The exact binary value of a double rounded up ("ceiling") or down ("floor") to
    8 decimals, as decimal(12,8), after clamping to [-limit, limit].

    For 8-decimal data, ``x >= d`` equals ``x >= ceiling(d)`` and ``x <= d`` equals
    ``x <= floor(d)``, so comparing with these decimals is comparing with the
    double's exact value. The double is scaled by a power of two to an exact
    integer m (|m| < 2**55), and m * 10**8 / 2**n is rounded with integer division.
    """
    if rounding not in ("ceiling", "floor"):
        raise ValueError("rounding must be 'ceiling' or 'floor'")
    d = F.least(F.greatest(_col(value).cast("double"), F.lit(-limit)), F.lit(limit))
    magnitude = F.abs(d)
    tiny = magnitude < F.lit(2.0**-30)
    n = (F.lit(53) - F.floor(F.log2(F.when(tiny, F.lit(1.0)).otherwise(magnitude)))).cast("int")
    m = (d * F.pow(F.lit(2.0), n.cast("double"))).cast("long")
    scaled = m.cast("decimal(38,0)") * F.lit(100000000).cast("decimal(38,0)")
    unit = _power_of_two_decimal(n)
    quotient = F.call_function("div", scaled, unit)
    remainder = scaled % unit
    if rounding == "ceiling":
        units = quotient + F.when(remainder > 0, F.lit(1)).otherwise(F.lit(0))
        tiny_units = F.when(d > 0, F.lit(1)).otherwise(F.lit(0))
    else:
        units = quotient - F.when(remainder < 0, F.lit(1)).otherwise(F.lit(0))
        tiny_units = F.when(d < 0, F.lit(-1)).otherwise(F.lit(0))
    chosen = F.when(tiny, tiny_units).otherwise(units).cast("decimal(20,0)")
    return (chosen / F.lit(100000000)).cast("decimal(12,8)")
