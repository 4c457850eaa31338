"""Build small retail tables. All people, addresses and orders in the tests are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.retail.schema import (
    AMOUNTS,
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
    ORDER_NUMBERS,
)


def _string_fields(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, pa.string())


_INGESTION_FIELDS = {
    "seq": pa.int64(),
    "batch_date": pa.date32(),
    "sent_at": pa.timestamp("us"),
}
_NESTED_FIELDS = {
    "category": pa.struct(_string_fields("name")),
    "pricing": pa.struct(_string_fields("price")),
}
_NUMERIC_FIELDS = dict.fromkeys((*ORDER_NUMBERS, *AMOUNTS), pa.float64())

SCHEMAS = {
    "raw_orders": _INGESTION_FIELDS | _string_fields(*ORDER_FIELDS),
    "raw_customers": _INGESTION_FIELDS | _string_fields(*CUSTOMER_FIELDS),
    "raw_products": _INGESTION_FIELDS
    | _string_fields("product_id", "product_name")
    | _NESTED_FIELDS,
    "landed_files": {"file_id": pa.int64()}
    | _string_fields("feed", "file_name", "body"),
    "stores": {
        "store_id": pa.int64(),
        **_string_fields("store_name", "province"),
        "opened_on": pa.date32(),
        "floor_area": pa.float64(),
    },
    "stored_customers": _string_fields(*CUSTOMER_FIELDS),
    "stored_products": _string_fields("product_id", "product_name", "category")
    | {"price": pa.float64()},
    "stored_sales": _string_fields(*ORDER_FIELDS)
    | {"order_date": pa.date32()}
    | _NUMERIC_FIELDS,
}

_DEFAULT_INGESTION_METADATA = {
    "batch_date": date(2025, 2, 1),
    "sent_at": datetime(2025, 1, 15, 12),
}


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write every table as Parquet. ``seq`` and ``file_id`` default to the 1-based row number."""
    for table, fields in SCHEMAS.items():
        numbered_rows = [
            {"seq": i, "file_id": i} | row
            for i, row in enumerate(rows.pop(table, []), start=1)
        ]
        arrow_table = pa.Table.from_pylist(numbered_rows, pa.schema(fields))
        pq.write_table(arrow_table, data_dir / f"{table}.parquet")
    assert not rows, f"unknown tables: {list(rows)}"
    return str(data_dir)


def order(order_id: str | None, **overrides) -> dict:
    """Build a raw order with a net amount of 90, valid if its customer and product exist."""
    values = (order_id, "C1", "P1", "2025-01-15", "2", "50", "10", "paid")
    return _DEFAULT_INGESTION_METADATA | dict(zip(ORDER_FIELDS, values)) | overrides


def customer(customer_id: str | None = "C1", **overrides) -> dict:
    values = (customer_id, "Ada Test", "bkk", "ada@mail.example")
    return _DEFAULT_INGESTION_METADATA | dict(zip(CUSTOMER_FIELDS, values)) | overrides


def product(
    product_id: str | None = "P1", category="Pantry", price="50", **overrides
) -> dict:
    nested = {"category": {"name": category}, "pricing": {"price": price}}
    return (
        _DEFAULT_INGESTION_METADATA
        | {"product_id": product_id, "product_name": "Jam"}
        | nested
        | overrides
    )


def fact(order_id: str, **overrides) -> dict:
    """Build a valid stored sales fact with a net amount of 90."""
    values = (
        order_id,
        "C1",
        "P1",
        date(2024, 6, 1),
        2.0,
        50.0,
        10.0,
        "paid",
        100.0,
        10.0,
        90.0,
    )
    return dict(zip(SCHEMAS["stored_sales"], values)) | overrides


def make_landed_file(feed: str, body: str | None) -> dict:
    return {"feed": feed, "file_name": f"{feed}.upload", "body": body}
