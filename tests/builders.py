"""Small made-up rows of the raw feeds, for tests (no real orders or people)."""

from __future__ import annotations

import datetime
import struct
from decimal import ROUND_HALF_UP, Decimal

from starmart.sources.tables import source_schema


def frame(spark, feed: str, rows: list[dict]):
    """A DataFrame of ``feed`` rows given as dicts; missing columns are NULL."""
    schema = source_schema(feed)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def day(n: int) -> datetime.date:
    return datetime.date(2024, 12, 28) + datetime.timedelta(days=n)


def header(order_id, customer_id, order_date, employee_id=1, ship_via=1) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "employee_id": employee_id,
        "order_date": order_date,
        "ship_via": ship_via,
    }


def f32(x: float | None) -> float | None:
    """The value a single-precision float column gives back for ``x``."""
    return None if x is None else struct.unpack("f", struct.pack("f", x))[0]


def line(order_id, product_id, price, quantity, discount) -> dict:
    return {
        "order_id": order_id,
        "product_id": product_id,
        "unit_price": None if price is None else Decimal(price),
        "quantity": quantity,
        "discount": f32(discount),
    }


def six_digits(x: float | None) -> Decimal | None:
    """The float rounded to six significant digits, as the loads read discounts."""
    if x is None:
        return None
    return Decimal(f"{x:.6g}") if x else Decimal(0)


def net(ln: dict) -> Decimal | None:
    d = six_digits(ln["discount"])
    if ln["quantity"] is None or ln["unit_price"] is None or d is None:
        return None
    return ln["quantity"] * ln["unit_price"] * (1 - d)


def cents(x: Decimal | None) -> Decimal | None:
    return None if x is None else x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
