"""The mart warehouse: snapshots, declared tables and all-or-nothing loads.

A :class:`Warehouse` is one Spark database whose folder lies on shared storage. It

* snapshots the raw feeds as ``staging_<feed>`` tables, keeping an existing snapshot
  unchanged even when its source has changed;
* declares the eleven mart tables (``CREATE TABLE ... USING parquet``), failing if
  one exists;
* loads a raw select into a declared table with :meth:`Warehouse.insert_select`:
  the batch is checked against the declaration (ranges, lengths, keys, NOT NULL,
  foreign keys into the stored dimensions) and written only if no check fails;
* drops everything again, facts first, with :meth:`Warehouse.reset`.

A load writes its files to a folder of its own, which no reader looks at. The catalog then
takes the folder in as the table's next partition, in one step. Stopped before that step, a
load has changed nothing and can run again; after it, all rows are there. The partition
column ``load_id`` names the load, so a named batch can't be taken in twice.

:func:`rebuild_marts` is the full refresh: reset, snapshot, declare, load. Every step
depends only on its inputs, so a rerun writes the same tables, surrogate keys included. A
named rebuild that was stopped keeps the tables it had finished and goes on with the others.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import specs
from ..operators.conform import conform, reject_supplied_computed
from ..operators.keys import dealt, number_parts
from ..operators.quality import (
    BatchProfile,
    LoadRejected,
    MissingParent,
    blocking,
    check_primary_key,
    keys_out_of_range,
    union_all,
)
from ..session import StoredCopy, shared_dir
from ..sources.tables import conform_source, scan_source
from .dimensions import dimension_raw
from .facts import fact_raw, with_wide_generated

LOAD_ID = "load_id"
#: Database property that names the rebuild which the present tables belong to.
REBUILD = "rebuild"
#: Violations shown in the message of a rejected load; its report table holds all.
EXAMPLES = 10
#: Feeds stored by order, and the lines in one bucket, about.
ORDER_FEEDS = ("order_details", "order_headers")
BUCKET_ROWS, MIN_BUCKETS = 5_000_000, 8
#: Rows that a task numbers at a time when a load gives them their keys, about.
NUMBERED_ROWS = 250_000


class Warehouse:
    """A Spark database on shared storage that holds snapshots and marts."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.db = database
        self.location = location or f"{shared_dir(spark)}/warehouse/{database}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.location}'")

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "marts") -> Warehouse:
        """A new, empty database with a unique name."""
        return cls(spark, f"{prefix}_{uuid.uuid4().hex[:10]}")

    # catalog helpers -----------------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"{self.db}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.db}.{name}")

    def read(self, name: str) -> DataFrame:
        """The table's declared columns."""
        return self.spark.table(self.qualified(name)).drop(LOAD_ID)

    def loads(self, name: str) -> set[str]:
        """Names of the loads that a mart table holds."""
        return {r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect()}

    def row_count(self, name: str) -> DataFrame:
        return self.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )

    # snapshots ------------------------------------------------------------------------
    def stage(self, feed: str, df: DataFrame, buckets: int = 0) -> DataFrame:
        """Snapshots a raw feed as ``staging_<feed>`` unless the snapshot exists.

        The copy is exact: every row and column with its type and value. An existing
        snapshot is kept unchanged, even if the source has changed since. With ``buckets`` the
        rows are stored by ``order_id``, so that snapshots with equally many buckets join on it
        without a shuffle.
        """
        name = f"staging_{feed}"
        if buckets and not self.exists(name):
            dealt_out = df.repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id")
            dealt_out.format("parquet").saveAsTable(self.qualified(name))
        else:
            df.write.mode("ignore").format("parquet").saveAsTable(self.qualified(name))
        return self.read(name)

    def staged_sources(self) -> dict[str, DataFrame]:
        """The eight snapshots, read with their declared source columns."""
        return {
            feed: conform_source(scan_source(self.spark, self.db, f"staging_{feed}"), feed)
            for feed in specs.SOURCES
        }

    def write_version(self, name: str, version: int, df: DataFrame) -> DataFrame:
        """Writes one version of a table, in place of what a stopped run left of it."""
        table = self.qualified(f"{name}_v{version}")
        df.write.mode("overwrite").format("parquet").saveAsTable(table)
        return self.spark.table(table)

    # declarations ---------------------------------------------------------------------
    def create_tables(self, tables=None) -> None:
        """Declares the mart tables, empty and typed; fails if one already exists."""
        for spec in specs.TABLES.values() if tables is None else tables:
            self.spark.sql(
                f"CREATE TABLE {self.qualified(spec.name)} ({spec.ddl()}, {LOAD_ID} string) "
                f"USING parquet PARTITIONED BY ({LOAD_ID})"
            )

    def reset(self) -> None:
        """Drops the facts, then the dimensions, then the snapshots; missing tables are
        ignored and the raw feeds are left alone."""
        names = [s.name for s in specs.FACTS] + [s.name for s in reversed(specs.DIMENSIONS)]
        names += [f"staging_{feed}" for feed in specs.SOURCES]
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def rebuild_under_way(self) -> str | None:
        """Name of the rebuild that the present tables belong to."""
        info = self.spark.sql(f"DESCRIBE DATABASE EXTENDED {self.db}").where("info_name = 'Properties'").first()
        found = re.search(rf"\({REBUILD},([\w.-]+)\)", info[1] or "") if info else None
        return found[1] if found else None

    def begin_rebuild(self, run: str) -> None:
        self.spark.sql(f"ALTER DATABASE {self.db} SET DBPROPERTIES ('{REBUILD}'='{run}')")

    # loads ----------------------------------------------------------------------------
    def _reject(self, found: DataFrame, spec: specs.TableSpec) -> None:
        """Raises if there are violations that block the load, after storing them all."""
        total = blocking(found).count()
        if total:
            report = self.qualified(f"rejected_{spec.name}_{uuid.uuid4().hex[:10]}")
            blocking(found).write.format("parquet").saveAsTable(report)
            examples = [r.asDict() for r in self.spark.table(report).take(EXAMPLES)]
            raise LoadRejected(spec.name, examples, total, report)

    def _parents(self, spec: specs.TableSpec) -> dict[str, DataFrame]:
        for fk in spec.foreign_keys:
            if not self.exists(fk.parent):
                raise MissingParent(f"{spec.name}.{fk.column} refers to {fk.parent}, which does not exist")
        return {fk.parent: self.read(fk.parent) for fk in spec.foreign_keys}

    def _publish(self, rows: DataFrame, spec: specs.TableSpec, load_id: str) -> None:
        """Writes the rows to a new folder and makes it part of the table in one step."""
        folder = f"{self.location}/{spec.name}/{load_id}-{uuid.uuid4().hex[:10]}"
        typed = rows.select(*[F.col(c).cast(spec.column(c).dtype) for c in spec.names])
        typed.write.mode("error").parquet(folder)
        self._take_in(spec.name, load_id, folder)

    def _take_in(self, name: str, load_id: str, folder: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD PARTITION ({LOAD_ID}='{load_id}') LOCATION '{folder}'")

    def insert_select(self, raw: DataFrame, spec: specs.TableSpec, batch: str | None = None) -> DataFrame:
        """Appends a raw select to a declared table, all or nothing.

        Raises :class:`LoadRejected`, naming a table with all violations, and leaves the
        table unchanged when any check fails, when a load-once table already has rows, or
        when the named ``batch`` was loaded before. Returns the table as read back. One load
        at a time may write to a table.

        The batch is stored once, so its joins run once. Computed columns are derived whenever the
        copy is read, so neither it nor the numbering's shuffle carries them. One scan of the copy gives all checks
        what they need, and the row counts from which a serial key is numbered while the rows
        are written. A key supplied by the select is compared with the stored ones in a scan of
        its own.
        """
        if not self.exists(spec.name):
            self.create_tables([spec])
        load_id = uuid.uuid4().hex if batch is None else batch
        if not re.fullmatch(r"[\w.-]+", load_id):
            raise ValueError(f"a batch is named by letters, digits, dots and hyphens, not {batch!r}")
        if load_id in self.loads(spec.name):
            raise LoadRejected(spec.name, [_reason("batch", f"batch {batch!r} already loaded")])
        if spec.load_once and not self.read(spec.name).isEmpty():
            raise LoadRejected(spec.name, [_reason("load_once", "table already has rows")])
        parents = self._parents(spec)

        pk = spec.primary_key
        reject_supplied_computed(raw, spec)
        copies = [StoredCopy(raw, spec.name)]
        try:
            rows = copies[0].rows
            numbered = spec.serial and pk not in rows.columns
            order = spec.key_order or [c.name for c in spec.loaded]
            # A calendar is numbered as a whole, in the order of its days.
            parts = 1 if spec.load_once or not numbered else 1 + rows.count() // NUMBERED_ROWS
            wide = with_wide_generated(rows, spec)
            profile = BatchProfile(conform(wide, spec, narrow=False), spec, dealt(order, parts))
            copies.append(StoredCopy(profile.counts, f"{spec.name}-profile"))
            counts = copies[1].rows
            found = [profile.violations(counts, parents)]
            if numbered:
                start = (self.read(spec.name).agg(F.max(pk)).first()[0] or 0) + 1
                found.append(keys_out_of_range(profile.parts(counts), spec, start))
                rows = number_parts(rows, pk, order, parts, profile.parts(counts), start)
            else:
                found.append(check_primary_key(rows, spec, self.read(spec.name)))
            self._reject(union_all(found), spec)
            self._publish(conform(with_wide_generated(rows, spec), spec, cut=True), spec, load_id)
        finally:
            for copy in copies:
                copy.remove()
        return self.read(spec.name)

    def load(self, name: str, sources: dict[str, DataFrame], batch: str | None = None) -> DataFrame:
        """Loads one mart table from the raw feeds (facts use the stored calendar)."""
        spec = specs.TABLES[name]
        if name.startswith("dim_"):
            raw = dimension_raw(name, sources)
        else:
            raw = fact_raw(name, sources, self.read("dim_date"))
        return self.insert_select(raw, spec, batch)

    def load_all(self, names, sources: dict[str, DataFrame], batch: str | None = None) -> None:
        """Loads several tables: the dimensions side by side, then the facts side by side.

        Most loads are far too small to keep a cluster busy on their own. If one fails, those
        beside it still end before the error is raised.
        """
        dims = [n for n in names if n.startswith("dim_")]
        for group in (dims, [n for n in names if n not in dims]):
            with ThreadPoolExecutor(max(1, len(group))) as pool:
                list(pool.map(lambda name: self.load(name, sources, batch=batch), group))

    def report(self, names) -> DataFrame:
        """Row count and money total of each named table, as stored."""
        parts = []
        for name in names:
            amount = specs.FACT_AMOUNT.get(name)
            total = F.sum(amount).cast("decimal(38,2)") if amount else F.lit(None).cast("decimal(38,2)")
            parts.append(
                self.read(name).agg(
                    F.lit(name).alias("table_name"),
                    F.count(F.lit(1)).alias("row_count"),
                    total.alias("amount_total"),
                )
            )
        return union_all(parts)


def _reason(rule: str, text: str) -> dict:
    return {"table_name": None, "rule": rule, "column_name": None, "bad_value": text, "n_rows": 0}


def stage_all(wh: Warehouse, sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Snapshots all feeds; order lines and headers in the same buckets, as all facts join them."""
    buckets = MIN_BUCKETS + sources["order_details"].count() // BUCKET_ROWS
    return {feed: wh.stage(feed, df, buckets if feed in ORDER_FEEDS else 0) for feed, df in sources.items()}


def rebuild_marts(wh: Warehouse, sources: dict[str, DataFrame], run: str | None = None) -> DataFrame:
    """Full refresh from the raw feeds; one row per rebuilt table.

    Drops all marts and snapshots, snapshots the eight feeds, declares the eleven
    tables and loads them, each dimension before the facts that reference it. A load
    whose checks fail raises :class:`LoadRejected` and stops the rebuild.

    If a rebuild named ``run`` was stopped, calling it again keeps the snapshots and tables it
    had finished and loads the others. Any other rebuild starts afresh.
    """
    run = run or uuid.uuid4().hex
    if wh.rebuild_under_way() != run:
        wh.reset()
        wh.begin_rebuild(run)
    stage_all(wh, sources)
    staged = wh.staged_sources()
    wh.create_tables([s for s in specs.TABLES.values() if not wh.exists(s.name)])
    wh.load_all([n for n in specs.LOAD_ORDER if run not in wh.loads(n)], staged, batch=run)
    return wh.report(specs.REPORT_ORDER)


def load_mart(wh: Warehouse, sources: dict[str, DataFrame], prerequisites, tables) -> DataFrame:
    """Loads the prerequisite dimensions, then the mart's own tables in order; one row
    ``(table_name, row_count)`` per table of the mart."""
    wh.create_tables([specs.TABLES[n] for n in list(prerequisites) + list(tables)])
    wh.load_all([*prerequisites, *tables], sources)
    return union_all([wh.row_count(n) for n in tables])


SUPPLIER_MART = (("dim_date",), ("dim_supplier", "fact_supplier_purchases"))
PRODUCT_MART = (("dim_date", "dim_product"), ("fact_product_sales",))
CUSTOMER_MART = (("dim_date",), ("dim_customer", "fact_customer_sales"))
SALES_MART = (
    ("dim_date", "dim_category", "dim_product", "dim_supplier", "dim_customer"),
    ("dim_employee", "dim_shipper", "fact_sales"),
)
