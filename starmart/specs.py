"""Declarations of the eleven mart tables and the eight raw order-entry feeds.

A ``TableSpec`` is written once per table and drives everything that depends on the
table's shape: the ``CREATE TABLE`` statement, the projection that conforms a raw
select to the table, and the load checks (keys, NOT NULL, lengths, ranges, foreign
keys). Lengths are counted in Unicode code points, as ``VARCHAR(n)`` does.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

INT_MIN = -2147483648
INT_MAX = 2147483647
# decimal(10,2): the largest magnitude a money column can hold.
MONEY_MAX = "99999999.99"
MONEY_TYPE = "decimal(10,2)"


@dataclass(frozen=True)
class Col:
    """One declared column.

    ``dtype`` is the Spark SQL type stored in the table; ``length`` is the declared
    ``VARCHAR`` length (``None`` for unbounded text and non-text columns).
    """

    name: str
    dtype: str
    length: int | None = None
    not_null: bool = False
    generated: bool = False


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    primary_key: str
    serial: bool = False
    foreign_keys: tuple[ForeignKey, ...] = ()
    # The load refuses to add rows when the table already holds some.
    load_once: bool = False
    # Order in which a serial key numbers the rows. Rows equal in all of these
    # columns are interchangeable; ``None`` takes all
    # loaded columns in their declared order.
    key_order: tuple[str, ...] | None = None

    def column(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def loaded(self) -> list[Col]:
        """Columns a load supplies: everything except the serial key and computed columns."""
        return [
            c
            for c in self.columns
            if not c.generated and not (self.serial and c.name == self.primary_key)
        ]

    @property
    def text_limits(self) -> list[Col]:
        return [c for c in self.columns if c.length is not None]

    @property
    def int_columns(self) -> list[Col]:
        return [c for c in self.columns if c.dtype == "int"]

    @property
    def money_columns(self) -> list[Col]:
        return [c for c in self.columns if c.dtype == MONEY_TYPE]

    @property
    def not_null_columns(self) -> list[Col]:
        return [c for c in self.columns if c.not_null or c.name == self.primary_key]

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype}" for c in self.columns)


def _pk(name: str, dtype: str = "int", length: int | None = None) -> Col:
    return Col(name, dtype, length, not_null=True)


DIM_DATE = TableSpec(
    "dim_date",
    (
        _pk("date_id"),
        Col("date", "date", not_null=True),
        Col("day", "int", not_null=True),
        Col("month", "int", not_null=True),
        Col("year", "int", not_null=True),
        Col("quarter", "int", not_null=True),
        Col("week_of_year", "int", not_null=True),
    ),
    primary_key="date_id",
    serial=True,
    load_once=True,
    key_order=("date",),
)

DIM_CATEGORY = TableSpec(
    "dim_category",
    (
        _pk("category_id"),
        Col("category_name", "string", 15),
        Col("description", "string"),
    ),
    primary_key="category_id",
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    (
        _pk("product_id"),
        Col("product_name", "string", 40),
        Col("supplier_id", "int"),
        Col("category_id", "int"),
        Col("quantity_per_unit", "string", 20),
        Col("unit_price", MONEY_TYPE),
        Col("units_in_stock", "int"),
    ),
    primary_key="product_id",
)

DIM_SUPPLIER = TableSpec(
    "dim_supplier",
    (
        _pk("supplier_id"),
        Col("company_name", "string", 40),
        Col("contact_name", "string", 30),
        Col("contact_title", "string", 30),
        Col("address", "string", 60),
        Col("city", "string", 15),
        Col("region", "string", 15),
        Col("postal_code", "string", 10),
        Col("country", "string", 15),
        Col("phone", "string", 24),
    ),
    primary_key="supplier_id",
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    (
        _pk("customer_id", "string", 5),
        Col("company_name", "string", 40),
        Col("contact_name", "string", 30),
        Col("contact_title", "string", 30),
        Col("address", "string", 60),
        Col("city", "string", 15),
        Col("region", "string", 15),
        Col("postal_code", "string", 10),
        Col("country", "string", 15),
        Col("phone", "string", 24),
        Col("fax", "string", 24),
    ),
    primary_key="customer_id",
)

DIM_EMPLOYEE = TableSpec(
    "dim_employee",
    (
        _pk("employee_id"),
        Col("last_name", "string", 20),
        Col("first_name", "string", 10),
        Col("title", "string", 30),
        Col("city", "string", 15),
        Col("country", "string", 15),
    ),
    primary_key="employee_id",
)

DIM_SHIPPER = TableSpec(
    "dim_shipper",
    (
        _pk("shipper_id"),
        Col("company_name", "string", 40),
        Col("phone", "string", 24),
    ),
    primary_key="shipper_id",
)


def _fk(column: str, parent: TableSpec) -> ForeignKey:
    return ForeignKey(column, parent.name, parent.primary_key)


FACT_SUPPLIER_PURCHASES = TableSpec(
    "fact_supplier_purchases",
    (
        _pk("purchase_id"),
        Col("date_id", "int"),
        Col("supplier_id", "int"),
        Col("total_purchase_amount", MONEY_TYPE),
        Col("number_of_products", "int"),
    ),
    primary_key="purchase_id",
    serial=True,
    foreign_keys=(_fk("date_id", DIM_DATE), _fk("supplier_id", DIM_SUPPLIER)),
    key_order=("date_id", "supplier_id"),
)

FACT_PRODUCT_SALES = TableSpec(
    "fact_product_sales",
    (
        _pk("fact_sales_id"),
        Col("date_id", "int"),
        Col("product_id", "int"),
        Col("quantity_sold", "int"),
        Col("total_sales", MONEY_TYPE),
    ),
    primary_key="fact_sales_id",
    serial=True,
    foreign_keys=(_fk("date_id", DIM_DATE), _fk("product_id", DIM_PRODUCT)),
    key_order=("date_id", "product_id"),
)

FACT_CUSTOMER_SALES = TableSpec(
    "fact_customer_sales",
    (
        _pk("fact_customer_sales_id"),
        Col("date_id", "int"),
        Col("customer_id", "string", 5),
        Col("total_amount", MONEY_TYPE),
        Col("total_quantity", "int"),
        Col("number_of_transactions", "int"),
    ),
    primary_key="fact_customer_sales_id",
    serial=True,
    foreign_keys=(_fk("date_id", DIM_DATE), _fk("customer_id", DIM_CUSTOMER)),
    key_order=("date_id", "customer_id"),
)

FACT_SALES = TableSpec(
    "fact_sales",
    (
        _pk("fact_sales_id"),
        Col("date_id", "int"),
        Col("customer_id", "string", 5),
        Col("product_id", "int"),
        Col("employee_id", "int"),
        Col("category_id", "int"),
        Col("shipper_id", "int"),
        Col("supplier_id", "int"),
        Col("quantity_sold", "int"),
        Col("unit_price", MONEY_TYPE),
        Col("discount", "float"),
        Col("total_amount", MONEY_TYPE, generated=True),
        Col("tax_amount", MONEY_TYPE, generated=True),
    ),
    primary_key="fact_sales_id",
    serial=True,
    foreign_keys=(
        _fk("date_id", DIM_DATE),
        _fk("customer_id", DIM_CUSTOMER),
        _fk("product_id", DIM_PRODUCT),
        _fk("employee_id", DIM_EMPLOYEE),
        _fk("category_id", DIM_CATEGORY),
        _fk("shipper_id", DIM_SHIPPER),
        _fk("supplier_id", DIM_SUPPLIER),
    ),
    key_order=None,
)

# The calendar continued over shipping days, and the sales fact that refers to it twice.
DIM_CALENDAR = replace(DIM_DATE, name="dim_calendar")
FACT_SALES_BY_SHIP_DATE = replace(
    FACT_SALES,
    name="fact_sales_by_ship_date",
    columns=(*FACT_SALES.columns[:2], Col("ship_date_id", "int"), *FACT_SALES.columns[2:]),
    foreign_keys=(
        _fk("date_id", DIM_CALENDAR),
        _fk("ship_date_id", DIM_CALENDAR),
        *FACT_SALES.foreign_keys[1:],
    ),
)

DIMENSIONS = (
    DIM_DATE,
    DIM_CATEGORY,
    DIM_PRODUCT,
    DIM_SUPPLIER,
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_SHIPPER,
)
FACTS = (FACT_SUPPLIER_PURCHASES, FACT_PRODUCT_SALES, FACT_CUSTOMER_SALES, FACT_SALES)
TABLES = {t.name: t for t in DIMENSIONS + FACTS}

# Load order of a full rebuild: each dimension before the facts that reference it.
LOAD_ORDER = (
    "dim_date",
    "dim_category",
    "dim_product",
    "dim_supplier",
    "fact_supplier_purchases",
    "fact_product_sales",
    "dim_customer",
    "fact_customer_sales",
    "dim_employee",
    "dim_shipper",
    "fact_sales",
)
# Report order of a full rebuild: the seven dimensions, then the four facts.
REPORT_ORDER = tuple(t.name for t in DIMENSIONS + FACTS)
# Money column whose total a rebuild reports for each fact.
FACT_AMOUNT = {
    "fact_supplier_purchases": "total_purchase_amount",
    "fact_product_sales": "total_sales",
    "fact_customer_sales": "total_amount",
    "fact_sales": "total_amount",
}

# The eight raw feeds with the types they are read as.
SOURCE_SCHEMAS: dict[str, str] = {
    "categories": "category_id bigint, category_name string, description string, picture binary",
    "customers": (
        "customer_id string, company_name string, contact_name string, contact_title string, "
        "address string, city string, region string, postal_code string, country string, "
        "phone string, fax string"
    ),
    "employees": (
        "employee_id bigint, last_name string, first_name string, title string, "
        "title_of_courtesy string, birth_date date, hire_date date, address string, city string, "
        "region string, postal_code string, country string, home_phone string, extension string, "
        "notes string, reports_to bigint, photo_path string"
    ),
    "order_details": (
        "order_id bigint, product_id bigint, unit_price decimal(10,2), quantity int, discount float"
    ),
    "order_headers": (
        "order_id bigint, customer_id string, employee_id bigint, order_date date, "
        "required_date date, shipped_date date, ship_via bigint, freight decimal(10,2), "
        "ship_name string, ship_address string, ship_city string, ship_region string, "
        "ship_postal_code string, ship_country string"
    ),
    "products": (
        "product_id bigint, product_name string, supplier_id bigint, category_id bigint, "
        "quantity_per_unit string, unit_price decimal(10,2), units_in_stock int, "
        "units_on_order int, reorder_level int, discontinued boolean"
    ),
    "shippers": "shipper_id bigint, company_name string, phone string",
    "suppliers": (
        "supplier_id bigint, company_name string, contact_name string, contact_title string, "
        "address string, city string, region string, postal_code string, country string, "
        "phone string, fax string, home_page string"
    ),
}
SOURCES = tuple(SOURCE_SCHEMAS)

# When a load took in each order's header and each order line (UTC, without a time zone).
LOAD_LOG_SCHEMAS = {
    "header_loads": "order_id bigint, loaded_at timestamp_ntz",
    "line_loads": SOURCE_SCHEMAS["order_details"] + ", loaded_at timestamp_ntz",
}

# Source references that the raw feeds are expected to honour (child -> parent key).
SOURCE_RELATIONS = (
    ("order_details", "order_id", "order_headers", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_headers", "employee_id", "employees", "employee_id"),
    ("order_headers", "ship_via", "shippers", "shipper_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("products", "category_id", "categories", "category_id"),
    ("employees", "reports_to", "employees", "employee_id"),
)
