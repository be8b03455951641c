"""Schema definitions for all feeds and warehouse tables: types, keys, constraints and defaults.

Parquet does not enforce these definitions; the jobs do. Changing a constraint here therefore
affects both the loads and the data quality checks.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

DEFAULT_CATEGORY = "General"

MONEY = "decimal(10,2)"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Rule:
    """A column constraint. `broken` is a SQL predicate that is true only for violating rows."""

    column: str
    kind: str
    broken: str


@dataclass(frozen=True)
class Field:
    """A column definition. Nulls fail only `required`, not `width`, `allowed` or `parent`."""

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = False
    allowed: str | None = None
    default: str | None = None
    parent: Table | None = None

    @property
    def rules(self) -> list[Rule]:
        checks = [
            (self.required, "not_null", f"{self.name} IS NULL"),
            (self.allowed, "range", f"NOT ({self.name} {self.allowed})"),
            (self.width, "length", f"char_length({self.name}) > {self.width}"),
        ]
        return [
            Rule(self.name, kind, predicate)
            for enabled, kind, predicate in checks
            if enabled
        ]


@dataclass(frozen=True)
class Table:
    """A table definition. `small` allows broadcasting; set it only if constraints bound the size.

    `by_month` optionally names the timestamp column used to partition the stored table by month.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    small: bool = False
    by_month: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def values(self) -> list[str]:
        """The non-key columns, in schema order."""
        return [name for name in self.columns if name not in self.key]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def rules(self) -> list[Rule]:
        return [rule for field in self.fields for rule in field.rules]

    @property
    def rejects(self) -> str:
        """The name of the table that stores this table's rejected rows."""
        return f"{self.name}_rejects"

    def named(self, name: str, *extra_fields: Field) -> Table:
        """Return a copy of this definition with a new name and `extra_fields` appended."""
        return replace(self, name=name, fields=self.fields + extra_fields)


# Valid ranges for zip prefixes, coordinates, amounts and weights.
_ZIP_CHECK = "BETWEEN 0 AND 99999"
_LATITUDE_CHECK = "BETWEEN -90 AND 90"
_LONGITUDE_CHECK = "BETWEEN -180 AND 180"
_AMOUNT_CHECK = ">= 0"
_WEIGHT_CHECK = "> 0"

# The nine source feeds. Column names, order and spelling match the marketplace's files.
CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", width=50),
        Field("customer_unique_id", width=50, required=True),
        Field("customer_zip_code_prefix", "int", allowed=_ZIP_CHECK),
        Field("customer_city", width=100),
        Field("customer_state", width=2),
    ),
    key=("customer_id",),
)
GEOLOCATION = Table(
    "geolocation",
    (
        Field("geolocation_zip_code_prefix", "int", allowed=_ZIP_CHECK),
        Field("geolocation_lat", "decimal(10,8)", allowed=_LATITUDE_CHECK),
        Field("geolocation_lng", "decimal(11,8)", allowed=_LONGITUDE_CHECK),
        Field("geolocation_city", width=100),
        Field("geolocation_state", width=2, required=True),
    ),
)
ORDER_ITEMS = Table(
    "order_items",
    (
        Field("order_id", width=50),
        Field("order_item_id", "int"),
        Field("product_id", width=50),
        Field("seller_id", width=50),
        Field("shipping_limit_date", TIME),
        Field("price", MONEY, required=True, allowed=_AMOUNT_CHECK),
        Field("freight_value", MONEY, allowed=_AMOUNT_CHECK),
    ),
    key=("order_id", "order_item_id"),
)
PAYMENTS = Table(
    "payments",
    (
        Field("order_id", width=50),
        Field("payment_sequential", "int"),
        Field("payment_type", width=50),
        Field("payment_installments", "int"),
        Field("payment_value", MONEY),
    ),
)
REVIEWS = Table(
    "reviews",
    (
        Field("review_id", width=50),
        Field("order_id", width=50),
        Field("review_score", "int"),
        Field("review_comment_title"),
        Field("review_comment_message"),
        Field("review_creation_date", TIME),
        Field("review_answer_timestamp", TIME),
    ),
)
ORDERS = Table(
    "orders",
    (
        Field("order_id", width=50),
        Field("customer_id", width=50),
        Field("order_status", width=20),
        Field("order_purchase_timestamp", TIME),
        Field("order_approved_at", TIME),
        Field("order_delivered_carrier_date", TIME),
        Field("order_delivered_customer_date", TIME),
        Field("order_estimated_delivery_date", TIME),
    ),
    key=("order_id",),
)
PRODUCTS = Table(
    "products",
    (
        Field("product_id", width=50),
        Field("product_category_name", width=100),
        Field("product_name_lenght", "int"),
        Field("product_description_lenght", "int"),
        Field("product_photos_qty", "int"),
        Field("product_weight_g", "int", allowed=_WEIGHT_CHECK),
        Field("product_length_cm", "int"),
        Field("product_height_cm", "int"),
        Field("product_width_cm", "int"),
    ),
    key=("product_id",),
)
SELLERS = Table(
    "sellers",
    (
        Field("seller_id", width=50),
        Field("seller_zip_code_prefix", "int", allowed=_ZIP_CHECK),
        Field("seller_city", width=100),
        Field("seller_state", width=2),
    ),
    key=("seller_id",),
)
TRANSLATION = Table(
    "translation",
    (
        Field("product_category_name", width=100),
        Field("product_category_name_english", width=100),
    ),
)
FEEDS = (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    TRANSLATION,
)
WAREHOUSE_FEEDS = tuple(feed for feed in FEEDS if feed not in (PAYMENTS, REVIEWS))

# The primary key and its range constraint cap this table at 100,000 rows for any input size.
DIM_GEO = Table(
    "dim_geo",
    (
        Field("zip_code_prefix", "int", allowed=_ZIP_CHECK),
        Field("state", width=2, required=True),
        Field("lat", "decimal(10,8)", allowed=_LATITUDE_CHECK),
        Field("lng", "decimal(11,8)", allowed=_LONGITUDE_CHECK),
    ),
    key=("zip_code_prefix",),
    small=True,
)
DIM_PRODUCT = Table(
    "dim_product",
    (
        Field("product_id", width=100),
        Field("product_category_name", width=100, default=DEFAULT_CATEGORY),
        Field("product_weight_g", "int", allowed=_WEIGHT_CHECK),
    ),
    key=("product_id",),
)
DIM_CUSTOMER = Table(
    "dim_customer",
    (
        Field("customer_id", width=100),
        Field("customer_unique_id", width=100, required=True),
        Field(
            "customer_zip_code_prefix",
            "int",
            required=True,
            allowed=_ZIP_CHECK,
            parent=DIM_GEO,
        ),
        Field("customer_city", width=100),
    ),
    key=("customer_id",),
)
DIM_SELLER = Table(
    "dim_seller",
    (
        Field("seller_id", width=100),
        Field(
            "seller_zip_code_prefix",
            "int",
            required=True,
            allowed=_ZIP_CHECK,
            parent=DIM_GEO,
        ),
        Field("seller_city", width=100),
    ),
    key=("seller_id",),
)
DIMENSIONS = (DIM_GEO, DIM_PRODUCT, DIM_CUSTOMER, DIM_SELLER)

_SALE_FIELDS = (
    Field("order_id", width=100),
    Field("order_item_id", "int"),
    Field("customer_id", width=100, parent=DIM_CUSTOMER),
    Field("product_id", width=100, parent=DIM_PRODUCT),
    Field("seller_id", width=100, parent=DIM_SELLER),
    Field("price", MONEY, required=True, allowed=_AMOUNT_CHECK),
    Field("freight_value", MONEY, allowed=_AMOUNT_CHECK),
    Field("purchase_date", TIME),
)
SALE_COLUMNS = tuple(field.name for field in _SALE_FIELDS)

# Denormalize the attributes that reports group by into the fact table to avoid large joins. The
# load already joins every dimension, and stored dimension rows change only through corrections.
_DENORMALIZED_FIELDS = (
    Field("customer_unique_id", required=True),
    Field("customer_zip", "int", required=True),
    Field("state", required=True),
    Field("seller_zip", "int", required=True),
    Field("seller_state", required=True),
    Field("category"),
    Field("product_weight_g", "int"),
    Field("shipping_limit_date", TIME),
)
FACT_SALES = Table(
    "fact_sales",
    _SALE_FIELDS + _DENORMALIZED_FIELDS,
    key=ORDER_ITEMS.key,
    by_month="purchase_date",
)
WAREHOUSE_TABLES = (*DIMENSIONS, FACT_SALES)

# Included in every load's fingerprint, so a schema change causes completed loads to rerun.
DECLARATIONS = repr((FEEDS, WAREHOUSE_TABLES))

REASON = "reason"
REJECTED_LINES = ORDER_ITEMS.named("rejected_lines", Field(REASON))
REJECTED_DELIVERY_LINES = REJECTED_LINES.named(
    "rejected_delivery_lines", Field("delivery", "int"), Field("first_reason")
)

# Each stored product's source category, retained for retranslation when the lookup changes.
SOURCE_CATEGORIES = Table(
    "source_categories", DIM_PRODUCT.fields[:2], key=DIM_PRODUCT.key
)

# The merge target for orders. Most changes are to recent orders, so they touch few partitions.
ORDERS_BY_MONTH = replace(ORDERS, by_month="order_purchase_timestamp")

_CORRECTION_FIELDS = (Field("correction_id", "bigint"), Field("corrected_at", TIME))
CUSTOMER_CORRECTIONS = Table(
    "customer_corrections",
    (
        *_CORRECTION_FIELDS,
        Field("customer_id", required=True, parent=DIM_CUSTOMER),
        Field("customer_zip_code_prefix", "int", required=True, parent=DIM_GEO),
    ),
    key=("correction_id",),
)
PRODUCT_CORRECTIONS = Table(
    "product_corrections",
    (
        *_CORRECTION_FIELDS,
        Field("product_id", required=True, parent=DIM_PRODUCT),
        Field("product_category_name", width=100),
    ),
    key=("correction_id",),
)

# The landing table: one row per record of each CSV file, holding the raw text.
CSV_RECORDS = Table(
    "csv_records",
    (
        Field("record_id", "bigint"),
        Field("feed"),
        Field("file_name"),
        Field("record_no", "int"),
        Field("received_at", TIME),
        Field("record_text"),
    ),
    key=("record_id",),
)
CSV_FOLLOWUP = CSV_RECORDS.named("csv_followup")

INPUT_TABLES = (
    *FEEDS,
    CSV_RECORDS,
    CSV_FOLLOWUP,
    CUSTOMER_CORRECTIONS,
    PRODUCT_CORRECTIONS,
)
