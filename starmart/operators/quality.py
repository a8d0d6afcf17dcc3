"""Load checks as distributed DataFrame jobs.

Parquet tables enforce no keys, lengths or ranges, so every rule a declaration
states is checked here before a batch is written. Each check returns its violations
as rows ``(table_name, rule, column_name, bad_value, n_rows)``; an empty result means
the batch passes. Rows are reduced by value before anything is joined, so a value
held by a third of all rows costs no more than any other (map-side partial counts).

Rules: ``primary_key`` (NULL or repeated key), ``not_null``, ``cut`` (too long, but
the excess is spaces only: the value is shortened and the load goes on),
``too_long``, ``range`` (beyond ``int`` or ``decimal(10,2)``) and ``foreign_key``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, ShortType, StringType

from ..functions.money import fits_money
from ..specs import INT_MAX, INT_MIN, TableSpec

VIOLATION_SCHEMA = "table_name string, rule string, column_name string, bad_value string, n_rows bigint"
VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "bad_value", "n_rows"]
BLOCKING = "rule <> 'cut'"


def empty_violations(spark) -> DataFrame:
    return spark.createDataFrame([], VIOLATION_SCHEMA)


def union_all(frames: list[DataFrame], spark=None) -> DataFrame:
    frames = [f for f in frames if f is not None]
    if not frames:
        return empty_violations(spark)
    return reduce(lambda a, b: a.unionByName(b), frames)


def _as_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("NULL"))


def _explode_entries(df: DataFrame, table: str, entries: list[Column]) -> DataFrame | None:
    """Counts ``(column_name, rule, bad_value)`` structs; NULL entries are skipped.

    One pass over ``df``: each row yields only its violating entries, mostly none.
    """
    if not entries:
        return None
    arr = F.filter(F.array(*entries), lambda e: e.isNotNull())
    v = df.select(F.explode(arr).alias("v"))
    counted = v.groupBy("v.column_name", "v.rule", "v.bad_value").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.lit(table).alias("table_name"), "rule", "column_name", "bad_value", "n_rows")


def check_primary_key(df: DataFrame, spec: TableSpec, stored: DataFrame | None = None) -> DataFrame:
    """NULL or repeated keys among the batch and the rows already stored."""
    pk = spec.primary_key
    keys = df.select(pk)
    if stored is not None:
        keys = keys.unionByName(stored.select(pk))
    counted = keys.groupBy(pk).agg(F.count(F.lit(1)).alias("n_rows"))
    bad = counted.where(F.col(pk).isNull() | (F.col("n_rows") > 1))
    return bad.select(
        F.lit(spec.name).alias("table_name"),
        F.lit("primary_key").alias("rule"),
        F.lit(pk).alias("column_name"),
        _as_text(F.col(pk)).alias("bad_value"),
        "n_rows",
    )


def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Per declared NOT NULL column (the primary key included), its NULL rows."""
    cols = [c.name for c in spec.not_null_columns if c.name in df.columns]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_rows")) for c in cols])
    rows = counts.select(F.explode(pairs).alias("v")).select("v.*")
    return rows.where(F.col("n_rows") > 0).select(
        F.lit(spec.name).alias("table_name"),
        F.lit("not_null").alias("rule"),
        "column_name",
        F.lit("NULL").alias("bad_value"),
        "n_rows",
    )


def fits_length(c: Column, n: int) -> Column:
    """True when the value is at most ``n`` code points once trailing spaces are cut."""
    return F.char_length(F.rtrim(c)) <= n


def cut_to_length(c: Column, n: int) -> Column:
    """Shortens a value whose excess beyond ``n`` code points is all spaces."""
    return F.when((F.char_length(c) > n) & fits_length(c, n), F.substring(c, 1, n)).otherwise(c)


def length_entries(df: DataFrame, spec: TableSpec) -> list[Column]:
    """Per text column, a violation or NULL: ``cut`` when only spaces are lost."""
    entries = []
    for col in spec.text_limits:
        if col.name not in df.columns:
            continue
        c = F.col(col.name)
        rule = F.when(fits_length(c, col.length), F.lit("cut")).otherwise(F.lit("too_long"))
        entries.append(F.when(F.char_length(c) > col.length, _entry(col.name, rule, c)))
    return entries


def check_length(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Values longer than their declared length: ``cut`` when only spaces are lost."""
    return _explode_entries(df, spec.name, length_entries(df, spec)) or empty_violations(df.sparkSession)


_NARROW_INTS = (IntegerType, ShortType, ByteType)


def range_entries(df: DataFrame, spec: TableSpec) -> list[Column]:
    """Per integer and money column, a violation or NULL."""
    entries = []
    for col in spec.int_columns:
        if col.name not in df.columns or isinstance(df.schema[col.name].dataType, (*_NARROW_INTS, StringType)):
            continue
        c = F.col(col.name)
        out = (c < F.lit(INT_MIN)) | (c > F.lit(INT_MAX))
        entries.append(F.when(out, _entry(col.name, F.lit("range"), c)))
    for col in spec.money_columns:
        if col.name in df.columns:
            c = F.col(col.name)
            entries.append(F.when(~fits_money(c), _entry(col.name, F.lit("range"), c)))
    return entries


def check_range(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Integers beyond ``int`` and amounts beyond ``decimal(10,2)``, at full width."""
    return _explode_entries(df, spec.name, range_entries(df, spec)) or empty_violations(df.sparkSession)


def _entry(name: str, rule: Column, c: Column) -> Column:
    return F.struct(F.lit(name).alias("column_name"), rule.alias("rule"), _as_text(c).alias("bad_value"))


def null_entries(df: DataFrame, spec: TableSpec) -> list[Column]:
    """Per NOT NULL column, a violation or NULL."""
    names = [c.name for c in spec.not_null_columns if c.name in df.columns]
    return [F.when(F.col(n).isNull(), _entry(n, F.lit("not_null"), F.col(n))) for n in names]


class BatchProfile:
    """What the checks of a batch need, taken from one scan of its rows.

    One aggregate with a grouping set per foreign key counts the different keys, another
    set the rows' own violations, and a last one the rows of each part that ``part`` deals them
    to. Partial counts are taken on the map side, so the result is as large as the number of
    different keys, however many rows hold them.
    """

    def __init__(self, rows: DataFrame, spec: TableSpec, part: Column):
        self.spec = spec
        self.keys = [f"key_{i}" for i in range(len(spec.foreign_keys))]
        own = [*range_entries(rows, spec), *length_entries(rows, spec), *null_entries(rows, spec)]
        bad = reduce(lambda a, b: a | b, [e.isNotNull() for e in own], F.lit(False))
        found = F.when(bad, F.filter(F.array(*own), lambda e: e.isNotNull())) if own else F.lit(None).cast("array<string>")
        named = rows.select(
            *[F.col(fk.column).alias(k) for k, fk in zip(self.keys, spec.foreign_keys, strict=True)],
            found.alias("found"),
            part.alias("part"),
        )
        self.sets = [*self.keys, "found", "part"]
        counted = named.groupingSets([[F.col(c)] for c in self.sets], *self.sets)
        self.counts = counted.agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n_rows"))

    def _of(self, stored: DataFrame, column: str) -> DataFrame:
        """The counts of one grouping set; its id has a bit for every column left out."""
        n = len(self.sets)
        gid = (1 << n) - 1 - (1 << n - 1 - self.sets.index(column))
        return stored.where(F.col("gid") == gid).select(column, "n_rows")

    def parts(self, stored: DataFrame) -> DataFrame:
        return self._of(stored, "part")

    def violations(self, stored: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
        """All violations but those of the primary key; ``stored`` holds this profile's counts."""
        each = self._of(stored, "found").where("found is not null").select(F.explode("found").alias("v"), "n_rows")
        parts = []
        if stored.schema["found"].dataType.simpleString() != "array<string>":
            own = each.groupBy("v.column_name", "v.rule", "v.bad_value").agg(F.sum("n_rows").alias("n_rows"))
            parts.append(own.select(F.lit(self.spec.name).alias("table_name"), "rule", "column_name", "bad_value", "n_rows"))
        for key, fk in zip(self.keys, self.spec.foreign_keys, strict=True):
            known = parents[fk.parent].select(F.col(fk.parent_column).alias(key))
            lost = self._of(stored, key).where(F.col(key).isNotNull()).join(known, key, "left_anti")
            parts.append(
                lost.select(
                    F.lit(self.spec.name).alias("table_name"),
                    F.lit("foreign_key").alias("rule"),
                    F.lit(fk.column).alias("column_name"),
                    F.col(key).cast("string").alias("bad_value"),
                    "n_rows",
                )
            )
        return union_all(parts, stored.sparkSession)


def check_foreign_key(
    df: DataFrame,
    table: str,
    column: str,
    parent: DataFrame,
    parent_column: str,
) -> DataFrame:
    """Non-NULL values of ``column`` that match no ``parent_column``, with row counts.

    The child is reduced to one row per value first (partial counts on the map
    side), so only distinct values meet the parent keys.
    """
    values = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    keys = parent.select(F.col(parent_column).alias(column))
    orphans = values.join(keys, column, "left_anti")
    return orphans.select(
        F.lit(table).alias("table_name"),
        F.lit("foreign_key").alias("rule"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("bad_value"),
        "n_rows",
    )


def keys_out_of_range(parts: DataFrame, spec: TableSpec, start: int) -> DataFrame:
    """A violation if numbering all rows from ``start`` on would pass the largest integer."""
    last = parts.agg((F.coalesce(F.sum("n_rows"), F.lit(0)) + F.lit(start - 1)).alias("last"))
    return last.where(F.col("last") > INT_MAX).select(
        F.lit(spec.name).alias("table_name"),
        F.lit("range").alias("rule"),
        F.lit(spec.primary_key).alias("column_name"),
        F.col("last").cast("string").alias("bad_value"),
        (F.col("last") - INT_MAX).alias("n_rows"),
    )


def blocking(violations: DataFrame) -> DataFrame:
    """Violations that reject a load (everything except ``cut``)."""
    return violations.where(BLOCKING)


class LoadRejected(Exception):
    """A batch failed its checks; nothing was written.

    ``violations`` are a few examples of ``total``; the table ``report`` holds all of them.
    """

    def __init__(self, table: str, violations: list, total: int | None = None, report: str | None = None):
        self.table = table
        self.violations = violations
        self.total = len(violations) if total is None else total
        self.report = report
        shown = "; ".join(f"{v['rule']} {v['column_name']}={v['bad_value']!r} x{v['n_rows']}" for v in violations)
        where = f", all in {report}" if report else ""
        super().__init__(f"load of {table} rejected with {self.total} violations{where}: {shown}")


class MissingParent(LookupError):
    """A load refers to a table that does not exist yet, so its keys can't be checked."""
