"""Synthetic tables with boundary values for each data type."""

import json
import math
from datetime import date, datetime

from tests.support.tables import (
    SCHEMAS,
    customer,
    fact,
    make_landed_file,
    order,
    product,
)

_LONG_TEXT = "ก x" * 40_000
_ORDER_HEADER = (
    "order_id,customer_id,product_id,order_date,qty,unit_price,discount_pct,status\n"
)
_MIN_INGESTION_METADATA = {
    "seq": -(2**63),
    "batch_date": date(1, 1, 1),
    "sent_at": datetime(1, 1, 2),
}
_MAX_INGESTION_METADATA = {
    "seq": 2**63 - 1,
    "batch_date": date(9999, 12, 1),
    "sent_at": datetime(9999, 12, 1),
}


def build_extreme_tables() -> dict[str, list[dict]]:
    """Build tables with overflowing amounts, min/max dates and ``seq`` values, and very long text."""
    amounts = [math.inf, -math.inf, 1.7e308, 1.7e308, 9e17, 5e-324, -0.0]
    nested_record = json.loads('{"a":' * 12 + "1" + "}" * 12)
    return {
        "raw_orders": [
            order(
                "first",
                order_date="1677-09-22",
                status="pending",
                **_MIN_INGESTION_METADATA,
            ),
            order("last", order_date="2262-04-11", **_MAX_INGESTION_METADATA),
            order("overflow", qty="1e308", unit_price="1e308", discount_pct="0"),
            order("underflow", qty="5e-324", unit_price="5e-324", discount_pct="-0"),
            order("huge", qty="9" * 20, unit_price="9" * 21, status="cancelled"),
            order(_LONG_TEXT, qty=_LONG_TEXT, order_date=_LONG_TEXT, status=_LONG_TEXT),
            order("\0", customer_id="\U0010ffff"),
        ],
        "raw_customers": [
            customer(name=_LONG_TEXT, **_MIN_INGESTION_METADATA),
            customer("\U0010ffff", name=f"{_LONG_TEXT}!", **_MAX_INGESTION_METADATA),
            customer("C2", province=_LONG_TEXT, email=f"{_LONG_TEXT}@"),
        ],
        "raw_products": [
            product(price="1e308", **_MIN_INGESTION_METADATA),
            product(price="5e-324", **_MAX_INGESTION_METADATA),
            product(
                "P2", category=_LONG_TEXT, price=_LONG_TEXT, product_name=_LONG_TEXT
            ),
        ],
        "landed_files": [
            make_landed_file(
                "orders", _ORDER_HEADER + '"' + '""' * 100_000 + '",' + "," * 50_000
            ),
            make_landed_file(
                "orders", f"{_ORDER_HEADER}A,C1,P1,2025-1-1,1e308,1e308,0,paid"
            ),
            make_landed_file(
                "customers", f'customer_id,name,province,email\nC1,"{_LONG_TEXT}",,'
            ),
            make_landed_file(
                "products",
                json.dumps([{"product_id": "P1", "x": '"' * 100_000}, nested_record]),
            ),
        ],
        "stores": [
            {
                "store_id": -(2**63),
                "store_name": _LONG_TEXT,
                "opened_on": date(9999, 12, 31),
            },
            {"store_id": 2**63 - 1, "floor_area": 1.7e308},
        ],
        "stored_customers": [customer(name=_LONG_TEXT)],
        "stored_products": [
            {"product_id": "P1", "category": "a/b=c", "price": math.inf}
        ],
        "stored_sales": [
            fact("old", order_date=date(1500, 1, 1), qty=math.inf),
            *(
                fact(
                    f"O{i}",
                    customer_id=f"C{i // 2}",
                    product_id=f"P{i // 2}",
                    sales_amount=x,
                )
                for i, x in enumerate(amounts)
            ),
        ],
    }


def build_null_tables() -> dict[str, list[dict]]:
    """Build one row per table with only the non-nullable columns populated."""
    required = {
        "batch_date": date(2025, 2, 1),
        "sent_at": datetime(2025, 1, 1),
        "store_id": 1,
    }
    return {table: [required] for table in SCHEMAS} | {
        "landed_files": [make_landed_file("orders", None)],
        "stored_customers": [{"customer_id": ""}],
        "stored_products": [{"product_id": ""}],
        "stored_sales": [{"order_id": "", "customer_id": "", "product_id": ""}],
    }
