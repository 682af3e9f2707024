"""Text of SQL expressions used by the reference queries that check the analyses in DuckDB.

They spell out the same rules as the Spark expressions: exact half-up rounding through
integer division on HUGEINT, and months as the first day of the month.
"""

from decimal import Decimal


def half_up(num: str, den: str, scale: int = 2, num_scale: int = 0, den_scale: int = 0, factor: int = 1,
            type_: str = "DECIMAL(16,2)") -> str:
    """SQL for ``factor * num / den`` rounded half away from zero, exactly."""
    n = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {factor * 10 ** (scale + den_scale)})"
    d = f"NULLIF(CAST(({den}) * {10 ** den_scale} AS HUGEINT) * {10 ** num_scale}, 0)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    unit = Decimal(1).scaleb(-scale) if scale else Decimal(1)
    return f"CAST(CAST({signed} AS DECIMAL(38,0)) * {unit} AS {type_})"


def mean_money(total: str, count: str) -> str:
    return half_up(total, count, num_scale=2, type_="DECIMAL(16,2)")


def pct(part: str, whole: str, type_: str = "DECIMAL(5,2)") -> str:
    return half_up(part, whole, factor=100, type_=type_)


def month(col: str) -> str:
    return f"CAST(date_trunc('month', {col}) AS DATE)"


NOT_CANCELLED = "order_status IS NOT NULL AND order_status <> 'Cancelled'"

DISCOUNT_BAND = """CASE WHEN coalesce(discount_percent, 0) = 0 THEN 'No Discount'
            WHEN coalesce(discount_percent, 0) <= 10 THEN 'Low (1-10%)'
            WHEN coalesce(discount_percent, 0) <= 20 THEN 'Medium (11-20%)'
            ELSE 'High (21%+)' END"""
