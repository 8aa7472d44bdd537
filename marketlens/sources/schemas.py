"""Column, type and key definitions for the marketplace tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()
PRICE = DecimalType(10, 2)
MEASURE = DecimalType(12, 2)
DEGREES = DecimalType(23, 20)


@dataclass(frozen=True)
class Field:
    """A column definition. `max_length` is the maximum string length in code points."""

    name: str
    data_type: DataType
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition.

    `foreign_keys` maps a column to the parent table whose first column it references. A
    `surrogate_key` is assigned at load time, so it is absent from the CSV files.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    surrogate_key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.data_type) for column in self.fields]
        )

    @property
    def csv_fields(self) -> tuple[Field, ...]:
        """The columns present in the CSV files."""
        return tuple(
            column for column in self.fields if column.name != self.surrogate_key
        )

    @property
    def required(self) -> tuple[str, ...]:
        """The CSV columns that must not be null."""
        return self.primary_key + self.not_null


CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", TEXT, 64),
        Field("customer_unique_id", TEXT, 64),
        Field("customer_zip_code_prefix", TEXT, 10),
        Field("customer_city", TEXT, 100),
        Field("customer_state", TEXT, 2),
    ),
    primary_key=("customer_id",),
    not_null=("customer_unique_id",),
)

SELLERS = Table(
    "sellers",
    (
        Field("seller_id", TEXT, 64),
        Field("seller_zip_code_prefix", TEXT, 10),
        Field("seller_city", TEXT, 100),
        Field("seller_state", TEXT, 2),
    ),
    primary_key=("seller_id",),
)

TRANSLATIONS = Table(
    "product_category_name_translation",
    (
        Field("product_category_name", TEXT, 100),
        Field("product_category_name_english", TEXT, 100),
    ),
    primary_key=("product_category_name",),
)

# The "lenght" misspelling matches the source exports.
PRODUCTS = Table(
    "products",
    (
        Field("product_id", TEXT, 64),
        Field("product_category_name", TEXT, 100),
        Field("product_name_lenght", INT),
        Field("product_description_lenght", INT),
        Field("product_photos_qty", INT),
        Field("product_weight_g", MEASURE),
        Field("product_length_cm", MEASURE),
        Field("product_height_cm", MEASURE),
        Field("product_width_cm", MEASURE),
    ),
    primary_key=("product_id",),
)

GEOLOCATION = Table(
    "geolocation",
    (
        Field("geolocation_zip_code_prefix", TEXT, 10),
        Field("geolocation_lat", DEGREES),
        Field("geolocation_lng", DEGREES),
        Field("geolocation_city", TEXT, 100),
        Field("geolocation_state", TEXT, 2),
    ),
)

ORDERS = Table(
    "marketplace_orders",
    (
        Field("order_id", TEXT, 64),
        Field("customer_id", TEXT, 64),
        Field("order_status", TEXT, 20),
        Field("order_purchase_timestamp", TIME),
        Field("order_approved_at", TIME),
        Field("order_delivered_carrier_date", TIME),
        Field("order_delivered_customer_date", TIME),
        Field("order_estimated_delivery_date", TIME),
    ),
    primary_key=("order_id",),
    foreign_keys={"customer_id": CUSTOMERS.name},
)

ITEMS = Table(
    "order_items",
    (
        Field("order_id", TEXT, 64),
        Field("order_item_id", INT),
        Field("product_id", TEXT, 64),
        Field("seller_id", TEXT, 64),
        Field("shipping_limit_date", TIME),
        Field("price", PRICE),
        Field("freight_value", PRICE),
    ),
    primary_key=("order_id", "order_item_id"),
    foreign_keys={
        "order_id": ORDERS.name,
        "product_id": PRODUCTS.name,
        "seller_id": SELLERS.name,
    },
)

PAYMENTS = Table(
    "order_payments",
    (
        Field("order_id", TEXT, 64),
        Field("payment_sequential", INT),
        Field("payment_type", TEXT, 20),
        Field("payment_installments", INT),
        Field("payment_value", PRICE),
    ),
    primary_key=("order_id", "payment_sequential"),
    foreign_keys={"order_id": ORDERS.name},
)

REVIEWS = Table(
    "order_reviews",
    (
        Field("review_pk", LONG),
        Field("review_id", TEXT, 64),
        Field("order_id", TEXT, 64),
        Field("review_score", INT),
        Field("review_comment_title", TEXT),
        Field("review_comment_message", TEXT),
        Field("review_creation_date", TIME),
        Field("review_answer_timestamp", TIME),
    ),
    foreign_keys={"order_id": ORDERS.name},
    surrogate_key="review_pk",
)

MODEL_TABLES = (
    CUSTOMERS,
    SELLERS,
    TRANSLATIONS,
    PRODUCTS,
    GEOLOCATION,
    ORDERS,
    ITEMS,
    PAYMENTS,
    REVIEWS,
)
TABLES_BY_NAME = {table.name: table for table in MODEL_TABLES}

# Change data capture (CDC) feed: each message contains the full order state after the change.
ORDER_UPDATES = Table(
    "order_updates",
    (
        Field("update_id", LONG),
        *ORDERS.fields,
        Field("changed_at", TIME),
        Field("sent_at", TIME),
    ),
)

# Raw, unvalidated CSV input, one row per record. Record 0 of each file is the header.
CSV_RECORDS = Table(
    "raw_csv_records",
    (
        Field("record_id", LONG),
        Field("table_name", TEXT),
        Field("file_name", TEXT),
        Field("record_no", LONG),
        Field("raw_bytes", BinaryType()),
    ),
    primary_key=("record_id",),
)
