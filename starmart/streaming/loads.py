"""Continuous loads: order lines and headers arriving as growing folders of files.

Every stream reads its feed with the declared schema (never inferred) and keeps its
progress in a checkpoint folder on shared storage, so a query stopped at any point,
or losing executors, resumes where it left off without losing or repeating rows.

The loads form a chain of queries, each reading the table that the one before wrote:

* :func:`start_snapshot` appends every new line file to the line snapshot.
* :func:`start_dated_lines` joins the line stream to the header stream on
  ``order_id``. Every row that arrives is stored, and each micro-batch joins its new lines to all
  headers so far and its new headers to all earlier lines. So a line that arrives before its
  header is matched when the header comes, however late, and a header meets lines added to its
  order later. Each matched line is written once to the dated-lines table.
* :func:`start_fact_sales` resolves the dated lines against the static dimensions
  and appends the line-level sales fact.
* :func:`start_product_totals` and :func:`start_order_totals` keep exact sums per day and
  product, and per order, in tables of changing groups (:mod:`starmart.streaming.change_log`).
  No day is ever closed: a late line updates its day whenever it comes.
* :func:`daily_product_sales`, :func:`daily_supplier_purchases` and
  :func:`daily_customer_sales` read the daily facts from these sums. Products and customers
  are joined there, to groups instead of lines, so a best seller's lines never meet in one task.

No day may be closed and no line dropped for being late, so what a later row may meet grows with
the data. It is therefore kept in Parquet tables that joins and aggregations read in parts
(:mod:`starmart.streaming.batch_table`), not in state stores, which would hold every line in the
executors' memory or look it up row by row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.money import net_amount, tax_amount, to_money
from ..operators.joins import dimension_filter, resolved_products
from ..session import size_shuffles
from ..sources.tables import source_schema
from . import batch_table, change_log

# Rows of both feeds as they are stored for later matches; ``feed`` names the one that a row is from.
ARRIVALS_DDL = (
    "feed string, order_id bigint, product_id bigint, unit_price decimal(10,2), quantity int, discount float, "
    "customer_id string, employee_id bigint, ship_via bigint, order_date date"
)
# Columns and types of the streaming results.
DATED_LINES_DDL = (
    "order_id bigint, product_id bigint, unit_price decimal(10,2), quantity int, discount float, "
    "customer_id string, employee_id bigint, ship_via bigint, order_date date"
)
FACT_SALES_DDL = (
    "order_date date, customer_id string, product_id int, employee_id int, category_id int, "
    "shipper_id int, supplier_id int, quantity_sold int, unit_price decimal(10,2), discount float, "
    "total_amount decimal(10,2), tax_amount decimal(10,2)"
)
# Exact sums that the daily facts are read from, and the columns that they are kept by.
PRODUCT_TOTALS_DDL = "order_date date, product_id bigint, quantity bigint, net decimal(38,14)"
PRODUCT_TOTALS_KEYS = ["order_date", "product_id"]
ORDER_TOTALS_DDL = "order_date date, customer_id string, order_id bigint, quantity bigint, net decimal(38,14)"
ORDER_TOTALS_KEYS = ["order_date", "customer_id", "order_id"]


def schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


@dataclass(frozen=True)
class StreamFolder:
    """Where one query keeps its output table and checkpoint."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def arrivals(self) -> str:
        return f"{self.root}/arrivals"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def read_feed(spark: SparkSession, path: str, feed: str, max_files: int | None = None) -> DataFrame:
    """A stream of the files dropped into the folder ``path``, read with the feed's schema.

    The folder must exist when the query starts; files whose names begin with ``_``
    or ``.`` are ignored.
    """
    reader = spark.readStream.schema(source_schema(feed))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Waits for a query started with an ``availableNow`` trigger; raises its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


# --- snapshot -------------------------------------------------------------------------


def start_snapshot(
    spark: SparkSession, lines_path: str, out: StreamFolder, trigger: dict | None = None, max_files: int | None = None
) -> StreamingQuery:
    """Appends the rows of every new line file to the snapshot at ``out.table``.

    Rows are copied as they are, repeats included. The checkpoint records which
    files were taken, and the file sink's log records which output files were
    committed, so a restart neither reads a file twice nor keeps a half-written batch.
    """
    lines = read_feed(spark, lines_path, "order_details", max_files)
    w = lines.writeStream.format("parquet").option("checkpointLocation", out.checkpoint)
    return _trigger(w, trigger).start(out.table)


def read_snapshot(spark: SparkSession, out: StreamFolder) -> DataFrame:
    return spark.read.schema(source_schema("order_details")).parquet(out.table)


# --- stream-stream join ---------------------------------------------------------------


def dated_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines joined to their header's customer, employee, shipper and order date.

    Headers without a date are left out: no fact keeps their lines.
    """
    h = headers.where(F.col("order_date").isNotNull()).select(
        F.col("order_id").alias("h_order_id"), "customer_id", "employee_id", "ship_via", "order_date"
    )
    lines = lines.select("order_id", "product_id", "unit_price", "quantity", "discount")
    joined = lines.join(h, lines["order_id"] == h["h_order_id"], "inner")
    return joined.select(*schema(DATED_LINES_DDL).fieldNames())


def _of(arrivals: DataFrame, feed: str) -> DataFrame:
    return arrivals.where(F.col("feed") == feed)


def _near(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored rows whose order lies between the first and last order of ``new``.

    No other can match. Files of other orders are skipped by their statistics.
    """
    return stored.where(F.col("order_id").between(*new.agg(F.min("order_id"), F.max("order_id")).first()))


def newly_matched(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """Matches of lines and headers of which at least one is new, each once.

    Lines that no header can match yet are not shuffled.
    """
    lines, headers = _of(new, "lines"), _of(new, "headers")
    known = _near(_of(earlier, "headers"), lines).unionByName(headers)
    pairs = [(lines, known), (_near(_of(earlier, "lines"), headers), headers)]
    matched = [dated_lines(x, h) for x, h in pairs if not (h.isEmpty() or x.isEmpty())]
    return reduce(DataFrame.unionByName, matched, new.sparkSession.createDataFrame([], schema(DATED_LINES_DDL)))


def start_dated_lines(
    spark: SparkSession,
    lines_path: str,
    headers_path: str,
    out: StreamFolder,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Starts the join of the line and header streams into ``out.table``."""
    lines = read_feed(spark, lines_path, "order_details", max_files).withColumn("feed", F.lit("lines"))
    headers = read_feed(spark, headers_path, "order_headers", max_files).withColumn("feed", F.lit("headers"))
    names = schema(ARRIVALS_DDL).fieldNames()
    both = lines.select(*[c for c in names if c in lines.columns]).unionByName(
        headers.select(*[c for c in names if c in headers.columns]), allowMissingColumns=True
    )
    batch_table.create(spark, out.table)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_table.append(batch.select(*names), batch_id, out.arrivals)
        stored = batch_table.folders(spark, out.arrivals)
        earlier, new = (
            batch_table.read(spark, out.arrivals, schema(ARRIVALS_DDL), only)
            for only in ([f for b, f in stored.items() if b < batch_id], [stored[batch_id]])
        )
        size_shuffles(spark, earlier.count() + new.count())
        batch_table.append(newly_matched(earlier, new), batch_id, out.table)

    w = both.writeStream.option("checkpointLocation", out.checkpoint).foreachBatch(write)
    return _trigger(w, trigger).start()


def _start_on_dated(
    spark: SparkSession, dated_path: str, write, out: StreamFolder, trigger: dict | None, max_batches: int | None
) -> StreamingQuery:
    """Calls ``write(rows, batch_id)`` with the dated lines added since the last call."""

    def write_rows(batch: DataFrame, batch_id: int) -> None:
        added = [r["rows"] for r in batch.collect()]
        write(batch_table.read(spark, dated_path, schema(DATED_LINES_DDL), added), batch_id)

    batches = batch_table.follow(spark, dated_path, max_batches)
    w = batches.writeStream.option("checkpointLocation", out.checkpoint).foreachBatch(write_rows)
    return _trigger(w, trigger).start()


# --- line-level sales fact ------------------------------------------------------------


def sales_fact_rows(dated: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Dated lines that resolve customer, employee, shipper, product, category and
    supplier, with their line total and 10% tax in cents.

    The dimensions are static; the product side is resolved product-sized first, so
    each streamed line meets one product join and three semi joins.
    """
    out = dimension_filter(dated, dims["customers"], "customer_id")
    out = dimension_filter(out, dims["employees"], "employee_id")
    out = dimension_filter(out, dims["shippers"], "ship_via", "shipper_id")
    p = resolved_products(dims["products"], dims["categories"], dims["suppliers"])
    out = out.join(p, "product_id", "inner")
    net = net_amount("quantity", "unit_price", "discount")
    return out.select(
        "order_date",
        "customer_id",
        F.col("product_id").cast("int"),
        F.col("employee_id").cast("int"),
        F.col("category_id").cast("int"),
        F.col("ship_via").cast("int").alias("shipper_id"),
        F.col("supplier_id").cast("int"),
        F.col("quantity").alias("quantity_sold"),
        "unit_price",
        "discount",
        to_money(net, "total_amount").alias("total_amount"),
        to_money(tax_amount(net), "tax_amount").alias("tax_amount"),
    )


def start_fact_sales(
    spark: SparkSession,
    dated_path: str,
    dims: dict[str, DataFrame],
    out: StreamFolder,
    trigger: dict | None = None,
    max_batches: int | None = None,
) -> StreamingQuery:
    """Appends the sales fact rows of every newly joined line to ``out.table``."""

    def write(dated: DataFrame, batch_id: int) -> None:
        batch_table.append(sales_fact_rows(dated, dims), batch_id, out.table)

    return _start_on_dated(spark, dated_path, write, out, trigger, max_batches)


def read_fact_sales(spark: SparkSession, out: StreamFolder) -> DataFrame:
    return batch_table.read(spark, out.table, schema(FACT_SALES_DDL))


# --- daily aggregates -----------------------------------------------------------------


def _start_totals(
    spark: SparkSession,
    dated_path: str,
    ddl: str,
    keys: list[str],
    out: StreamFolder,
    trigger: dict | None,
    max_batches: int | None,
) -> StreamingQuery:
    net = net_amount("quantity", "unit_price", "discount")

    def write(dated: DataFrame, batch_id: int) -> None:
        change_log.add(dated.select(*keys, "quantity", net.alias("net")), batch_id, out.table, schema(ddl), keys)

    return _start_on_dated(spark, dated_path, write, out, trigger, max_batches)


def start_product_totals(
    spark: SparkSession, dated_path: str, out: StreamFolder, trigger: dict | None = None, max_batches: int | None = None
) -> StreamingQuery:
    """Keeps the exact quantity and revenue per order date and product."""
    return _start_totals(spark, dated_path, PRODUCT_TOTALS_DDL, PRODUCT_TOTALS_KEYS, out, trigger, max_batches)


def start_order_totals(
    spark: SparkSession, dated_path: str, out: StreamFolder, trigger: dict | None = None, max_batches: int | None = None
) -> StreamingQuery:
    """Keeps the exact quantity and revenue per order, with its date and customer."""
    return _start_totals(spark, dated_path, ORDER_TOTALS_DDL, ORDER_TOTALS_KEYS, out, trigger, max_batches)


def daily_product_sales(spark: SparkSession, totals: StreamFolder, products: DataFrame) -> DataFrame:
    """Per order date and known product: quantity, and revenue rounded to cents once."""
    rows = change_log.latest(spark, totals.table, schema(PRODUCT_TOTALS_DDL), PRODUCT_TOTALS_KEYS)
    return dimension_filter(rows, products, "product_id").select(
        "order_date",
        F.col("product_id").cast("int"),
        F.col("quantity").cast("int").alias("quantity_sold"),
        to_money(F.col("net"), "total_sales").alias("total_sales"),
    )


def daily_supplier_purchases(spark: SparkSession, totals: StreamFolder, products: DataFrame) -> DataFrame:
    """Per order date and product supplier: revenue and exact number of distinct products.

    Products without a supplier form a group of their own.
    """
    rows = change_log.latest(spark, totals.table, schema(PRODUCT_TOTALS_DDL), PRODUCT_TOTALS_KEYS)
    supplied = rows.join(products.select("product_id", "supplier_id"), "product_id")
    by_product = supplied.groupBy("order_date", "supplier_id", "product_id").agg(F.sum("net").alias("net"))
    return by_product.groupBy("order_date", F.col("supplier_id").cast("int").alias("supplier_id")).agg(
        to_money(F.sum("net"), "total_purchase_amount").alias("total_purchase_amount"),
        F.count(F.lit(1)).cast("int").alias("number_of_products"),
    )


def daily_customer_sales(spark: SparkSession, totals: StreamFolder, customers: DataFrame) -> DataFrame:
    """Per order date and known customer: revenue, quantity and number of orders.

    An order counts once however many of its lines arrive, and when.
    """
    rows = change_log.latest(spark, totals.table, schema(ORDER_TOTALS_DDL), ORDER_TOTALS_KEYS)
    return dimension_filter(rows, customers, "customer_id").groupBy("order_date", "customer_id").agg(
        to_money(F.sum("net"), "total_amount").alias("total_amount"),
        F.sum("quantity").cast("int").alias("total_quantity"),
        F.count(F.lit(1)).cast("int").alias("number_of_transactions"),
    )
