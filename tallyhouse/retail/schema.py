"""Column definitions for the three feeds and the star schema."""

from collections.abc import Sequence

ORDER_FIELDS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "qty",
    "unit_price",
    "discount_pct",
    "status",
)
ORDER_KEYS = ("order_id", "customer_id", "product_id")
ORDER_NUMBERS = ("qty", "unit_price", "discount_pct")
AMOUNTS = ("gross_amount", "discount_amount", "sales_amount")
CUSTOMER_FIELDS = ("customer_id", "name", "province", "email")
PRODUCT_FIELDS = ("product_id", "product_name", "category", "price")
FACT_FIELDS = (*ORDER_FIELDS, *AMOUNTS)
REJECT_FIELDS = (*ORDER_FIELDS, "reject_reason")


def string_schema(columns: Sequence[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in columns)


# Added to every feed row at ingestion: arrival sequence number, batch date and send time.
INGESTION_METADATA = "seq bigint, batch_date date, sent_at timestamp_ntz"
INGESTION_METADATA_FIELDS = ("seq", "batch_date", "sent_at")

ORDER_FEED = string_schema(ORDER_FIELDS)
CUSTOMER_FEED = string_schema(CUSTOMER_FIELDS)
# The price is a JSON number in some records and a string such as "2,450.50" in others.
PRODUCT_FEED = (
    "product_id string, product_name string, "
    "category struct<name: string>, pricing struct<price: string>"
)

# Schemas for uploaded files (one row per file) and for the relational source table.
LANDED_FILES = "file_id bigint, feed string, file_name string, body string"
STORES = "store_id bigint, store_name string, province string, opened_on date, floor_area double"

_TYPED_ORDER = (
    "order_id string, customer_id string, product_id string, order_date date, "
    "qty double, unit_price double, discount_pct double, status string"
)
QUARANTINE = f"{_TYPED_ORDER}, reject_reason string"

DIM_CUSTOMER = "dim_customer"
DIM_PRODUCT = "dim_product"
FACT_SALES = "fact_sales"

STAR_SCHEMA = {
    DIM_CUSTOMER: string_schema(CUSTOMER_FIELDS),
    DIM_PRODUCT: "product_id string, product_name string, category string, price double",
    FACT_SALES: f"{_TYPED_ORDER}, gross_amount double, discount_amount double, sales_amount double",
}
TABLE_KEYS = {
    DIM_CUSTOMER: "customer_id",
    DIM_PRODUCT: "product_id",
    FACT_SALES: "order_id",
}
