"""Exact money arithmetic.

The discount is a single-precision float. Casting it straight to a decimal keeps the
binary noise (0.15 becomes 0.150000005960...). A float carries about six significant
decimal digits, so the discount is first rounded to six significant digits, which
keeps 0.15 as 0.15 and 0.0333333 as 0.0333333. All later arithmetic is exact decimal
arithmetic: ``quantity * price * (1 - d)`` is typed ``decimal(36,14)`` and its sums
``decimal(38,14)``, so nothing is lost before the single rounding to cents.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..specs import MONEY_MAX, MONEY_TYPE

DISCOUNT_TYPE = "decimal(13,12)"
TAX_RATE = Decimal("0.1")
# Decimal exponents covered by the six-digit rounding; smaller magnitudes round to
# zero at the twelve places that the discount type keeps.
_EXPONENTS = range(1, -13, -1)
# Exponents whose six-digit rounding is done exactly in double arithmetic.
_FAST_EXPONENTS = (-7, 0)


def real_to_decimal(c: Column | str) -> Column:
    """Round a float to six significant digits as an exact ``decimal(13,12)``.

    The result is the float's value rounded half-even at the decimal place that
    leaves six significant digits. The place follows from the decimal exponent
    ``e = floor(log10(|x|))``, found in double arithmetic (exact at powers of ten, and
    no float lies close enough to one to be misplaced).

    For ``e >= -7`` the value times ``10^(5-e)`` is computed in double arithmetic,
    where it is exact (a float's 24-bit mantissa times ``5^(5-e)`` fits the 53 bits of
    a double), and rounded half-even to an integer, which is then scaled back as a
    decimal. This keeps the hot path in long arithmetic instead of parsing each value
    into a big decimal. Smaller magnitudes go through the double's decimal
    representation instead, and below ``10^-7``, where six digits would need more
    than the twelve places kept, are rounded once to twelve places. NULL stays NULL. Magnitudes must be below 10, the limit
    of ``decimal(13,12)``.
    """
    c = F.col(c) if isinstance(c, str) else c
    d = c.cast("double")
    e = F.floor(F.log10(F.abs(d))).cast("int")
    expr = F.when(d.isNull(), F.lit(None).cast(DISCOUNT_TYPE)).when(d == 0, F.lit(Decimal(0)).cast(DISCOUNT_TYPE))
    for k in _EXPONENTS:
        # values in [10^k, 10^(k+1)) keep 5 - k decimal places
        if _FAST_EXPONENTS[0] <= k <= _FAST_EXPONENTS[1]:
            digits = F.rint(d * F.lit(10.0 ** (5 - k))).cast("long").cast("decimal(7,0)")
            value = digits * F.lit(Decimal(10) ** (k - 5))
        else:
            # below 10^-7 six digits need more than the twelve places kept: round once
            value = F.bround(d.cast("decimal(38,18)"), min(5 - k, 12))
        expr = expr.when(e == k, value.cast(DISCOUNT_TYPE))
    return expr.otherwise(F.bround(d.cast("decimal(38,18)"), 12).cast(DISCOUNT_TYPE))


def net_amount(quantity: Column | str, price: Column | str, discount: Column | str) -> Column:
    """Exact ``quantity * price * (1 - d)`` with ``d = real_to_decimal(discount)``.

    NULL when any factor is NULL. The result is ``decimal(36,14)``.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    d = real_to_decimal(discount)
    return q.cast("int") * p * (F.lit(1) - d)


def tax_amount(net: Column | str, rate: Decimal = TAX_RATE) -> Column:
    """A flat tax of the unrounded net amount (``decimal(38,15)`` for a 10% rate)."""
    n = F.col(net) if isinstance(net, str) else net
    return n * F.lit(rate)


def to_money(c: Column | str, name: str = "amount") -> Column:
    """Round half away from zero to cents as ``decimal(10,2)``.

    A value whose rounded magnitude exceeds 99,999,999.99 fails the query instead of
    being clipped or nulled, whatever the session's ANSI setting.
    """
    c = F.col(c) if isinstance(c, str) else c
    r = F.round(c, 2)
    return (
        F.when(
            F.abs(r) > F.lit(Decimal(MONEY_MAX)),
            F.raise_error(F.concat(F.lit(f"{name} out of range for {MONEY_TYPE}: "), r.cast("string"))),
        )
        .otherwise(r)
        .cast(MONEY_TYPE)
    )


def fits_money(c: Column) -> Column:
    """True when a full-width amount fits ``decimal(10,2)`` after rounding to cents."""
    return F.abs(F.round(c, 2)) <= F.lit(Decimal(MONEY_MAX))
