"""The seven dimension loads as raw selects, and the rows each would write.

A raw select keeps the source values at full width (64-bit ids, untrimmed text), so
that the load can check ranges and lengths before :func:`conform` narrows them.
None of these loads filters, deduplicates or keeps history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import specs
from ..functions.dates import date_bounds, date_parts, date_spine
from ..operators.conform import conform


def dim_date_raw(headers: DataFrame) -> DataFrame:
    """One row per day from the first to the last order date, days without orders
    included, keyed chronologically from 1.

    The spine has no gaps, so a day's key is its distance from the first day plus
    one: the key is computed, not numbered, and it is the same formula that
    :func:`~starmart.operators.joins.date_key_lookup` uses.
    """
    bounds = date_bounds(headers, "order_date")
    spine = date_spine(bounds)
    parts = date_parts(spine, "date")
    lo = bounds.select("lo").scalar()
    return parts.select((F.datediff("date", lo) + 1).alias("date_id"), *parts.columns)


def dim_calendar_raw(headers: DataFrame) -> DataFrame:
    """One row per day that an order was placed or shipped on, and every day between.

    Days have the keys of :func:`dim_date_raw`, continued past the last order date and
    below 1 before the first.
    """
    first, last = F.least("order_date", "shipped_date"), F.greatest("order_date", "shipped_date")
    span = headers.agg(F.min(first).alias("lo"), F.max(last).alias("hi"))
    parts = date_parts(date_spine(span), "date")
    lo = date_bounds(headers, "order_date").select("lo").scalar()
    return parts.select((F.datediff("date", lo) + 1).alias("date_id"), *parts.columns)


def dim_category_raw(categories: DataFrame) -> DataFrame:
    """Id, name and description; the picture is not loaded."""
    return categories.select("category_id", "category_name", "description")


def dim_product_raw(products: DataFrame) -> DataFrame:
    """Every product, discontinued ones included; supplier and category unchecked."""
    return products.select(
        "product_id",
        "product_name",
        "supplier_id",
        "category_id",
        "quantity_per_unit",
        "unit_price",
        "units_in_stock",
    )


def dim_supplier_raw(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(*[c.name for c in specs.DIM_SUPPLIER.columns])


def dim_customer_raw(customers: DataFrame) -> DataFrame:
    """Every column but the contact name, which the load leaves NULL."""
    listed = [c.name for c in specs.DIM_CUSTOMER.columns if c.name != "contact_name"]
    return customers.select(*listed)


def dim_employee_raw(employees: DataFrame) -> DataFrame:
    return employees.select(*[c.name for c in specs.DIM_EMPLOYEE.columns])


def dim_shipper_raw(shippers: DataFrame) -> DataFrame:
    return shippers.select(*[c.name for c in specs.DIM_SHIPPER.columns])


RAW_DIMENSIONS = {
    "dim_category": ("categories", dim_category_raw),
    "dim_product": ("products", dim_product_raw),
    "dim_supplier": ("suppliers", dim_supplier_raw),
    "dim_customer": ("customers", dim_customer_raw),
    "dim_employee": ("employees", dim_employee_raw),
    "dim_shipper": ("shippers", dim_shipper_raw),
}


def dimension_raw(name: str, sources: dict[str, DataFrame]) -> DataFrame:
    """The raw select of any dimension from the eight feeds."""
    if name == "dim_date":
        return dim_date_raw(sources["order_headers"])
    source, build = RAW_DIMENSIONS[name]
    return build(sources[source])


def dimension_rows(name: str, sources: dict[str, DataFrame]) -> DataFrame:
    """The rows a dimension load writes: declared columns and types, excess spaces cut."""
    return conform(dimension_raw(name, sources), specs.TABLES[name], cut=True)


def dimensions(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {s.name: dimension_rows(s.name, sources) for s in specs.DIMENSIONS}
