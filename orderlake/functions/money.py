"""Exact money arithmetic.

Prices and refunds arrive as doubles.  Summing doubles depends on row order
and rounding a double at an exact half is unreliable, so amounts are carried
as decimals: unit prices to cents, discounts to four places and revenue to
six places.  Rounded outputs are computed half-up from exact values and only
cast to double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(18,4)"
REVENUE_TYPE = "decimal(38,6)"
REVENUE_SCALE = 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(amount: Column | str) -> Column:
    """A double amount taken to cents (half-up); NaN and NULL give NULL."""
    return _col(amount).try_cast(PRICE_TYPE)


def to_rate(rate: Column | str) -> Column:
    """A double fraction taken to four places; NaN and NULL give NULL."""
    return _col(rate).try_cast(RATE_TYPE)


def net_revenue(quantity: Column | str, unit_price: Column | str, discount: Column | str) -> Column:
    """``quantity * unit_price * (1 - discount)``, exact; NULL if any part is NULL."""
    return (
        _col(quantity).cast("decimal(10,0)") * to_cents(unit_price) * (F.lit(1) - to_rate(discount))
    ).cast(REVENUE_TYPE)


def line_cost(quantity: Column | str, cost_price: Column | str) -> Column:
    """``quantity * cost_price`` with the cost taken to cents, exact."""
    return (_col(quantity).cast("decimal(10,0)") * to_cents(cost_price)).cast(REVENUE_TYPE)


def round_money(amount: Column | str, places: int = 2) -> Column:
    """Half-up rounding of an exact decimal, returned as double."""
    return F.round(_col(amount), places).cast("double")


def _scaled_integer(value: Column, scale: int) -> Column:
    """An exact decimal or integer as an integer count of 10^-scale units."""
    if scale == 0:
        return value.cast("decimal(38,0)")
    return (value * F.lit(10**scale)).cast("decimal(38,0)")


def ratio_half_up(
    numerator: Column,
    denominator: Column,
    places: int,
    *,
    num_scale: int = 0,
    den_scale: int = 0,
    multiplier: int = 1,
) -> Column:
    """``multiplier * numerator / denominator`` rounded half-up (away from zero) to ``places``.

    Both operands must be exact (integers or decimals with the given scales).
    The quotient is formed with exact integer division, so there is no double
    rounding; a zero or NULL denominator gives NULL.
    """
    n = _scaled_integer(numerator, num_scale)
    d = _scaled_integer(denominator, den_scale)
    top = F.abs(n) * F.lit(multiplier * 10 ** (places + den_scale))
    bottom = F.abs(d) * F.lit(10**num_scale)
    # Exact integral division; operands are non-negative, so this floors.
    units = F.call_function("div", (top * 2 + bottom).cast("decimal(38,0)"), (bottom * 2).cast("decimal(38,0)"))
    negative = (F.signum(n) * F.signum(d)) < 0
    signed = F.when(negative, -units).otherwise(units)
    result = (signed.cast("decimal(38,0)") / F.lit(10**places)).cast("double")
    return F.when(d != 0, result)


def ratio(numerator: Column, denominator: Column, multiplier: int = 1) -> Column:
    """Unrounded ``multiplier * numerator / denominator`` as double; NULL on a zero denominator."""
    top = (numerator * F.lit(multiplier)).cast("double")
    return F.when(denominator != 0, top / denominator.cast("double"))


def sql_ratio_half_up(
    numerator: str,
    denominator: str,
    places: int,
    num_scale: int = 0,
    den_scale: int = 0,
    multiplier: int = 1,
) -> str:
    """The SQL text of :func:`ratio_half_up`, for check queries in DuckDB."""
    n = f"CAST(({numerator}) * {10**num_scale} AS HUGEINT)"
    d = f"CAST(({denominator}) * {10**den_scale} AS HUGEINT)"
    top = f"abs({n}) * {multiplier * 10 ** (places + den_scale)}"
    bottom = f"abs({d}) * {10**num_scale}"
    units = f"((2 * {top} + {bottom}) // (2 * {bottom}))"
    return (
        f"CASE WHEN ({denominator}) <> 0 THEN CAST(sign({n}) * sign({d}) * {units} AS DOUBLE)"
        f" / CAST({10**places} AS DOUBLE) END"
    )


def sql_money(expr: str, places: int = 2) -> str:
    """SQL text: half-up rounding of an exact decimal, as double."""
    return f"CAST(ROUND({expr}, {places}) AS DOUBLE)"


SQL_REVENUE = (
    "CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(12,2))"
    " * (1 - TRY_CAST(discount_pct AS DECIMAL(10,4)))"
)
