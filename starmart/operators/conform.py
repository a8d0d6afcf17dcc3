"""Projection of a raw select onto a table declaration, and the computed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import net_amount, tax_amount, to_money
from ..specs import TableSpec
from .quality import cut_to_length


def conform(df: DataFrame, spec: TableSpec, cut: bool = False, narrow: bool = True) -> DataFrame:
    """Selects the declared columns in declared order, cast to their declared types.

    Declared columns missing from ``df`` are NULL; other columns of ``df`` are dropped.
    With ``cut`` a value longer than its declared length whose excess is spaces only is
    shortened to that length. The casts narrow integers and round money, and fail on values
    out of range; without ``narrow`` those columns stay as they are, so that checks can
    report such values instead.
    """
    wide = set() if narrow else {c.name for c in (*spec.int_columns, *spec.money_columns)}
    cols = []
    for c in spec.columns:
        if c.name in df.columns:
            v = F.col(c.name)
            if cut and c.length is not None:
                v = cut_to_length(v, c.length)
            cols.append((v if c.name in wide else v.cast(c.dtype)).alias(c.name))
        elif not c.generated and not (spec.serial and c.name == spec.primary_key):
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
    return df.select(*cols)


class ComputedColumnSupplied(ValueError):
    """A caller tried to supply a stored computed column."""


def reject_supplied_computed(df: DataFrame, spec: TableSpec | None = None) -> None:
    """Raises when ``df`` already carries a stored computed column."""
    names = ("total_amount", "tax_amount") if spec is None else tuple(
        c.name for c in spec.columns if c.generated
    )
    supplied = [n for n in names if n in df.columns]
    if supplied:
        raise ComputedColumnSupplied(f"computed columns cannot be supplied: {', '.join(supplied)}")


def generated_columns(df: DataFrame, spec: TableSpec | None = None) -> DataFrame:
    """Adds the sales fact's stored computed columns from quantity, price and discount.

    ``total_amount`` is the exact net rounded to cents; ``tax_amount`` is 10% of the
    unrounded net, rounded to cents. Both are NULL when any input is NULL. An input
    that already carries either column is rejected, never overwritten.
    """
    reject_supplied_computed(df, spec)
    net = net_amount("quantity_sold", "unit_price", "discount")
    return df.withColumn("_net", net).withColumns(
        {
            "total_amount": to_money(F.col("_net"), "total_amount"),
            "tax_amount": to_money(tax_amount(F.col("_net")), "tax_amount"),
        }
    ).drop("_net")
