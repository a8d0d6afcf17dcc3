"""Load checks over the rows the eleven loads would write, and raw-feed profiles.

Every check is one distributed job that reduces its input to violations with
counts; nothing is collected to the driver except the final, small report. The
rows checked here are the ones :mod:`~starmart.plans.warehouse` would write, built
lazily from the feeds, so a report can run before anything is written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import specs
from ..operators.conform import conform
from ..operators.joins import dimension_filter, mark_known
from ..operators.keys import surrogate_key
from ..operators.quality import (
    BatchProfile,
    check_foreign_key,
    check_length,
    check_not_null,
    check_primary_key,
    check_range,
    keys_out_of_range,
    union_all,
)
from ..session import StoredCopy
from .dimensions import dimension_raw, dimension_rows
from .facts import fact_raw, with_wide_generated

SOURCE_COLUMNS_ISSUES = "table_name string, column_name string, issue string, n_rows bigint"
LINE_COLUMNS = ("order_id", "product_id", "unit_price", "quantity", "discount")
#: Share of a column's range that a supplier's lines may use up without being looked at one by one.
SAFE_SHARE = 0.99


def wide_rows(name: str, sources: dict[str, DataFrame], dim_date: DataFrame) -> DataFrame:
    """A load's raw select with its computed columns, at full width (before narrowing)."""
    if name.startswith("dim_"):
        return dimension_raw(name, sources)
    return with_wide_generated(fact_raw(name, sources, dim_date), specs.TABLES[name])


def wide_tables(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of all eleven loads at full width, lazily."""
    cal = calendar_rows(sources)
    return {name: wide_rows(name, sources, cal) for name in specs.REPORT_ORDER}


def _beyond_int(column: str) -> Column:
    return ~F.col(column).between(specs.INT_MIN, specs.INT_MAX)


def _most_repeats(df: DataFrame, key: str) -> int:
    """How often the most frequent value of ``key`` occurs, at least 1."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.max("n")).first()[0] or 1


def _range_share() -> Column:
    """The largest share of an ``int`` or money column's range that an order line can add to a sum or count.

    Doubles suffice to tell sums that stay clear of the limits. A discount that no load can
    read counts as infinite, so that its line is looked at.
    """
    quantity, price, discount = (F.abs(F.col(c).cast("double")) for c in ("quantity", "unit_price", "discount"))
    amount = F.when(discount >= 10, F.lit(float("inf"))).otherwise(quantity * price * (1 + discount))
    return F.greatest(amount / float(specs.MONEY_MAX), quantity / specs.INT_MAX, F.lit(1 / specs.INT_MAX))


def _whole_facts(sources: dict[str, DataFrame], repeats: int, lengths: bool) -> bool:
    """Whether any line may violate a check: by an id beyond ``int``, the number of keys or a long customer code."""
    ids = {"products": ("product_id", "category_id", "supplier_id"), "employees": ("employee_id",), "shippers": ("shipper_id",)}
    odd = [sources[name].where(reduce(or_, map(_beyond_int, columns))) for name, columns in ids.items()]
    if lengths:
        odd.append(sources["customers"].where(F.char_length("customer_id") > specs.FACT_SALES.column("customer_id").length))
    return sources["order_details"].count() * repeats > specs.INT_MAX or not all(df.isEmpty() for df in odd)


def _lines_in_doubt(sources: dict[str, DataFrame], repeats: int) -> DataFrame:
    """The order lines of all suppliers that are unknown or whose sums may come near a limit.

    A day's sum can leave its column's range only if the absolute values of all the supplier's
    lines, whatever their day, add up to as much. Those are summed per product, without a join and
    mostly before any shuffle, and then per supplier.
    """
    details = sources["order_details"]
    share = details.groupBy("product_id").agg(F.sum(_range_share()).alias("share"))
    supplied = sources["products"].select("product_id", "supplier_id").join(share, "product_id")
    supplied = mark_known(supplied, "supplier_id", sources["suppliers"], "supplier_id", "known")
    of_supplier = F.sum("share").over(Window.partitionBy("supplier_id")) * repeats
    unknown = F.col("supplier_id").isNotNull() & F.col("known").isNull()
    found = supplied.withColumn("of_supplier", of_supplier).where((F.col("of_supplier") >= SAFE_SHARE) | unknown)
    # Stored, these few products have a known size, and are sent to the lines instead of shuffling both.
    return dimension_filter(details, StoredCopy(found.select("product_id"), "products-in-doubt").rows, "product_id")


def doubtful_tables(sources: dict[str, DataFrame], lengths: bool = False) -> dict[str, DataFrame]:
    """The rows of all eleven loads at full width, but of the facts only what can violate a check.

    Every group that can hold a violation keeps all its lines; what is left of other groups can't
    hold one. The sales fact has no sums, so each of its lines is judged by itself. The customer fact
    is whole: it reduces lines to orders first. With ``lengths`` the rows also serve checks of text.
    """
    repeats = _most_repeats(sources["order_headers"], "order_id") * _most_repeats(sources["products"], "product_id")
    if _whole_facts(sources, repeats, lengths):
        return wide_tables(sources)
    groups = {**sources, "order_details": _lines_in_doubt(sources, repeats)}
    single = {**sources, "order_details": sources["order_details"].where(_range_share() >= SAFE_SHARE)}
    read = {"fact_supplier_purchases": groups, "fact_product_sales": groups, "fact_sales": single}
    cal = calendar_rows(sources)
    return {name: wide_rows(name, read.get(name, sources), cal) for name in specs.REPORT_ORDER}


def numbered_tables(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The same rows, but of the facts only their keys, numbered over all their rows.

    A fact's rows are stored once, as numbering reads them twice; of the ordered rows only the
    places are stored, from which the keys follow.
    """
    tables = wide_tables(sources)
    for spec in specs.FACTS:
        order = spec.key_order or [c.name for c in spec.loaded]
        copy = StoredCopy(tables[spec.name].select(*order), spec.name)
        tables[spec.name] = surrogate_key(copy.rows, spec.primary_key, order, keep=())
        copy.remove()
    return tables


def _declared(tables: dict[str, DataFrame], spec: specs.TableSpec) -> DataFrame:
    """Declared columns, wide enough to hold what a check must report."""
    return conform(tables[spec.name], spec, narrow=False)


def calendar_rows(sources: dict[str, DataFrame]) -> DataFrame:
    return dimension_rows("dim_date", sources)


def primary_key_report(sources: dict[str, DataFrame], tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """NULL or repeated primary keys in the rows of all eleven loads."""
    tables = tables or numbered_tables(sources)
    return union_all([check_primary_key(_declared(tables, specs.TABLES[n]), specs.TABLES[n]) for n in specs.REPORT_ORDER])


def not_null_report(sources: dict[str, DataFrame], tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """NULLs in the NOT NULL columns of the seven dimension loads."""
    tables = tables or wide_tables(sources)
    return union_all([check_not_null(_declared(tables, s), s) for s in specs.DIMENSIONS])


def length_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Over-long source values of the six non-calendar dimensions: cut or too long."""
    dims = [s for s in specs.DIMENSIONS if s.name != "dim_date"]
    return union_all([check_length(dimension_raw(s.name, sources), s) for s in dims])


def range_report(sources: dict[str, DataFrame], tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Integer and money values of all loads that do not fit their declared type."""
    tables = tables or doubtful_tables(sources)
    return union_all([check_range(tables[n], specs.TABLES[n]) for n in specs.REPORT_ORDER])


def quality_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Every load check of the eleven tables in one report, before any write.

    Keys, NOT NULL, lengths, ranges and the facts' foreign keys. Each table's rows, of the facts
    those that can violate a check, are scanned once, and keys that come with the rows once more. Keys that the load will number can't
    repeat, so only their range is checked. A table may be written only when its only rows, if
    any, have rule ``cut``.
    """
    tables = doubtful_tables(sources, lengths=True)
    dims = {s.name: _declared(tables, s) for s in specs.DIMENSIONS}

    def check(name: str) -> tuple[DataFrame, StoredCopy]:
        spec = specs.TABLES[name]
        rows = _declared(tables, spec)
        profile = BatchProfile(rows, spec, F.lit(0))
        copy = StoredCopy(profile.counts, f"{name}-profile")
        if spec.primary_key in rows.columns:
            keys = check_primary_key(rows, spec)
        else:
            keys = keys_out_of_range(profile.parts(copy.rows), spec, 1)
        return profile.violations(copy.rows, dims).unionByName(keys), copy

    with ThreadPoolExecutor(len(specs.REPORT_ORDER)) as pool:
        found, copies = zip(*pool.map(check, specs.REPORT_ORDER), strict=True)
    report = StoredCopy(union_all(list(found)), "quality-report").rows
    for copy in copies:
        copy.remove()
    return report


def source_foreign_keys(sources: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL references in the raw feeds that point to no parent row."""
    parts = [
        check_foreign_key(sources[child], child, col, sources[parent], pcol)
        for child, col, parent, pcol in specs.SOURCE_RELATIONS
    ]
    return union_all(parts)


def _null_counts(name: str, df: DataFrame) -> DataFrame:
    cols = df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_rows")) for c in cols])
    return counts.select(F.explode(pairs).alias("v")).select(
        F.lit(name).alias("table_name"), "v.column_name", F.lit("null").alias("issue"), "v.n_rows"
    )


def validate_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Profile of the raw feeds before loading, as counts per table, column and issue.

    ``null`` per column; ``orphan`` per reference column; ``repeated_row`` for order
    lines (copies beyond the first); ``case_or_space`` for order customer codes that
    only match once trimmed and upper-cased; ``no_lines`` for orders without lines.
    """
    parts = [_null_counts(name, sources[name]) for name in specs.SOURCES]
    orphans = source_foreign_keys(sources).groupBy("table_name", "column_name").agg(
        F.sum("n_rows").alias("n_rows")
    )
    parts.append(orphans.select("table_name", "column_name", F.lit("orphan").alias("issue"), "n_rows"))

    details = sources["order_details"].select(*LINE_COLUMNS)
    repeats = details.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts.append(
        repeats.agg(F.sum(F.col("n") - 1).alias("n_rows")).select(
            F.lit("order_details").alias("table_name"),
            F.lit("*").alias("column_name"),
            F.lit("repeated_row").alias("issue"),
            "n_rows",
        )
    )

    customers = sources["customers"].select("customer_id")
    headers = sources["order_headers"].select("order_id", "customer_id")
    orphan_codes = headers.where(F.col("customer_id").isNotNull()).join(customers, "customer_id", "left_anti")
    cleaned = customers.select(F.upper(F.trim(F.col("customer_id"))).alias("_clean")).distinct()
    dirty = orphan_codes.withColumn("_clean", F.upper(F.trim(F.col("customer_id")))).join(
        cleaned, "_clean", "left_semi"
    )
    parts.append(
        dirty.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit("order_headers").alias("table_name"),
            F.lit("customer_id").alias("column_name"),
            F.lit("case_or_space").alias("issue"),
            "n_rows",
        )
    )

    no_lines = headers.join(details.select("order_id"), "order_id", "left_anti")
    parts.append(
        no_lines.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit("order_headers").alias("table_name"),
            F.lit("order_id").alias("column_name"),
            F.lit("no_lines").alias("issue"),
            "n_rows",
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("n_rows") > 0)


def duplicate_lines(details: DataFrame) -> DataFrame:
    """Order lines that occur more than once with identical values, with their count.

    Grouping treats NULLs as equal and compares float discounts by value; partial
    counts are taken on the map side, so a line repeated very often costs one row
    per task before the shuffle.
    """
    counted = details.select(*LINE_COLUMNS).groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


FACT_REASONS = {
    "fact_supplier_purchases": ("no_order", "no_date", "no_product"),
    "fact_product_sales": ("no_order", "no_date", "no_product"),
    "fact_customer_sales": ("no_order", "no_date", "no_customer"),
    "fact_sales": (
        "no_order",
        "no_date",
        "no_product",
        "no_customer",
        "no_employee",
        "no_shipper",
        "no_category",
        "no_supplier",
    ),
}


def line_fact_coverage(sources: dict[str, DataFrame]) -> DataFrame:
    """Which order lines reach each fact, and the first reason the others drop.

    Headers and products are resolved against their dimensions first (header- and
    product-sized semi joins expressed as flags), then each line meets one header and
    one product row: two line-sized joins for all four facts. The four facts' reasons
    are one array per line, exploded and counted in one aggregate.
    """
    s = sources
    h = s["order_headers"].select("order_id", "customer_id", "employee_id", "ship_via", "order_date")
    h = mark_known(h, "customer_id", s["customers"], "customer_id", "_cust")
    h = mark_known(h, "employee_id", s["employees"], "employee_id", "_emp")
    h = mark_known(h, "ship_via", s["shippers"], "shipper_id", "_ship")
    h = h.select("order_id", F.lit(True).alias("_order"), F.col("order_date").isNotNull().alias("_date"),
                 "_cust", "_emp", "_ship")
    p = s["products"].select("product_id", "category_id", "supplier_id")
    p = mark_known(p, "category_id", s["categories"], "category_id", "_cat")
    p = mark_known(p, "supplier_id", s["suppliers"], "supplier_id", "_sup")
    p = p.select("product_id", F.lit(True).alias("_prod"), "_cat", "_sup")
    lines = s["order_details"].select("order_id", "product_id", "quantity")
    joined = lines.join(h, "order_id", "left").join(p, "product_id", "left")
    tests = {
        "no_order": "_order",
        "no_date": "_date",
        "no_product": "_prod",
        "no_customer": "_cust",
        "no_employee": "_emp",
        "no_shipper": "_ship",
        "no_category": "_cat",
        "no_supplier": "_sup",
    }
    entries = []
    for fact, reasons in FACT_REASONS.items():
        reason = F.lit("kept")
        for r in reversed(reasons):
            reason = F.when(~F.coalesce(F.col(tests[r]), F.lit(False)), F.lit(r)).otherwise(reason)
        entries.append(F.struct(F.lit(fact).alias("fact_name"), reason.alias("reason")))
    exploded = joined.select(F.explode(F.array(*entries)).alias("e"), "quantity")
    return exploded.groupBy("e.fact_name", "e.reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").cast("bigint").alias("quantity")
    )
