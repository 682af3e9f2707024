"""Exact half-up rounding of quotients.

Spark's ``avg`` on decimals keeps only a few extra digits, and doubles cannot hold cents
exactly, so rounding a mean to two places can go the wrong way on large groups. Here a
quotient is formed from two integers and rounded with integer division, which is exact:
for ``a >= 0`` and ``b > 0``, ``round_half_up(a / b) = (2a + b) div 2b``; the sign is
applied separately, so halves round away from zero.

Aggregations therefore carry sums and counts, and the rounded mean or rate is formed once
at the end of the plan.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _integer_units(col: Column, scale: int) -> Column:
    """The value times ``10**scale`` as an exact ``decimal(38,0)``."""
    if scale:
        col = col * F.lit(10**scale)
    return col.cast("decimal(38,0)")


def half_up_ratio(
    num: Column,
    den: Column,
    scale: int = 2,
    num_scale: int = 0,
    den_scale: int = 0,
    factor: int = 1,
    result_type: str | None = None,
) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num`` and ``den`` may carry at most ``num_scale`` and ``den_scale`` decimals. The result
    is NULL when either side is NULL or ``den`` is zero. ``result_type`` casts the result,
    for instance to ``decimal(16,2)``.
    """
    n = _integer_units(num, num_scale) * F.lit(factor * 10 ** (scale + den_scale))
    d = _integer_units(den, den_scale) * F.lit(10**num_scale)
    d = F.nullif(d, F.lit(0))
    magnitude = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    out = signed.cast("decimal(38,0)")
    if scale:
        out = out * F.lit(Decimal(1).scaleb(-scale))
    return out.cast(result_type) if result_type else out


def mean_money(total: Column, count: Column) -> Column:
    """Mean of a money column from its sum and non-NULL count, as ``decimal(16,2)``."""
    return half_up_ratio(total, count, num_scale=2, result_type="decimal(16,2)")


def percent(part: Column, whole: Column, result_type: str = "decimal(5,2)") -> Column:
    """``100 * part / whole`` for counts, rounded half up to two places."""
    return half_up_ratio(part, whole, factor=100, result_type=result_type)


def sum_money(col: Column) -> Column:
    """Exact sum of a ``decimal(12,2)`` money column, as ``decimal(22,2)``.

    The sum runs over integer cents in a ``bigint`` buffer, which Spark aggregates in
    generated code, instead of a wide decimal buffer backed by ``BigDecimal``; it is
    converted back to dollars once per group. ANSI mode turns an overflow into an error.
    """
    cents = F.sum((col * F.lit(100)).cast("bigint"))
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(22,2)")
