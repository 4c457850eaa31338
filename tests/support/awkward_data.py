"""Small synthetic tables with many nulls, ties, skewed keys and deliberately malformed strings."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from tallyhouse.retail.schema import CUSTOMER_FIELDS, ORDER_FIELDS

_NOISE = [
    None,
    "",
    " ",
    "NA",
    "null",
    " N/A",
    "none",
    "\t",
    'a,"b"\\',
    "line\nbreak",
    "ไทย",
    "🌿",
]
_DATES = [
    "2025-03-04",
    "2025/3/4",
    "4/3/2025",
    "04-mar-2025",
    " 3/4/2025\u00a0",
    "9-FEB-2025",
]
_BAD_DATES = [
    "03/25/2025",
    "31/02/2025",
    "4/3/25",
    "4/3/2568",
    "2025-03-04 00:00",
    "1677-09-21",
]
_NUMBERS = ["1", "1.0", "+2", "2", "03", ".5", "1e1", " 4\u3000", "12.25"]
_BAD_NUMBERS = [
    "0",
    "-0",
    "-1",
    "1,5",
    "5%",
    "inf",
    "1e999",
    "0x1p3",
    "2d",
    "๓",
    "100.01",
    ".",
]
_STATUSES = [
    "paid",
    "paid",
    "PAID ",
    "Completed",
    "pending",
    "Pending",
    "cancelled",
    "refunded",
]
_PROVINCES = ["BKK", "\xa0bangkok", "ชลบุรี", "Chon Buri", "Rayong"]
_PROVINCES += ["Rayon", "ระยอ", "bk", "Phuket"]
_NAMES = [
    "Ana Li",
    "ana  LI ",
    "Anna Li",
    "Ana Lo",
    "Zoë",
    "Zoe\u0308",
    "Zoe",
    "A",
    "B",
    "มาลี",
]
_CATEGORIES = ["Pantry", "Pantry", "pantry", "Home, Bath", "None", "Unknown"]
_PRICE_SAMPLES = ["10", "1,250.00", "1250", "-3", "0", "12.5 THB", " 7.5 "]
# Time gaps that fall exactly on, and just beyond, the thresholds of the time-based jobs.
_TIME_GAPS = [
    timedelta(seconds=600),
    timedelta(hours=24),
    timedelta(hours=72),
    timedelta(hours=168),
]
_BATCH_DATES = [date(2025, month, 1) for month in (2, 3, 4, 5)]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    return {
        "raw_orders": generator.feed(generator.order, 1500, _BATCH_DATES[:3]),
        "raw_customers": generator.feed(generator.customer, 150, _BATCH_DATES),
        "raw_products": generator.feed(generator.product, 90, _BATCH_DATES),
        "landed_files": [generator.file(7 * i) for i in range(60)],
        "stores": [generator.store(i**5 - 50) for i in range(12)],
        "stored_customers": [
            generator.stored_customer(f"C{i}") for i in range(0, 40, 2)
        ],
        "stored_products": [generator.stored_product(f"P{i}") for i in range(0, 20, 2)],
        "stored_sales": [generator.fact(f"O{i}") for i in range(0, 1500, 4)],
    }


class _EdgeCaseGenerator(random.Random):
    def pick(
        self,
        common_values: list,
        edge_cases: list = _NOISE,
        edge_case_rate: float = 0.08,
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )

    def key(self, prefix: str, cardinality: int) -> str | None:
        """Return a skewed key: one gets a third of the rows; a few are missing, padded or lowercased."""
        key = f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"
        return self.pick([key], [*_NOISE, key.lower(), f" {key}", f"{key}\u00a0"])

    def feed(self, make_row, row_count: int, batch_dates: list[date]) -> list[dict]:
        return [
            {"seq": seq, "batch_date": self.choice(batch_dates), "sent_at": self.time()}
            | make_row()
            for seq in self.sample(range(-(2**61), 2**61), row_count)
        ]

    def time(self) -> datetime:
        # The base timestamp falls in a daylight saving gap in the test session's time zone.
        offset = sum((gap * self.randrange(2) for gap in _TIME_GAPS), timedelta())
        return (
            datetime(2025, 3, 9, 2, 30)
            + offset
            + timedelta(microseconds=self.pick([0], [1]))
        )

    def order(self) -> dict:
        return {
            "order_id": self.key("O", 900),
            "customer_id": self.key("C", 36),
            "product_id": self.key("P", 16),
            "order_date": self.pick(_DATES, _BAD_DATES + _NOISE),
            "qty": self.pick(_NUMBERS[:4], _NUMBERS + _BAD_NUMBERS + _NOISE),
            "unit_price": self.pick(_NUMBERS, _BAD_NUMBERS + _NOISE),
            "discount_pct": self.pick(["0", "10", "7.5", "100"], _BAD_NUMBERS + _NOISE),
            "status": self.pick(_STATUSES),
        }

    def customer(self) -> dict:
        email = f"m{self.randrange(120)}@mail.example"
        return {
            "customer_id": self.key("C", 32),
            "name": self.pick(_NAMES),
            "province": self.pick(_PROVINCES),
            "email": self.pick([email, f" {email.upper()}", "unknown@example.com"]),
        }

    def product(self) -> dict:
        return {
            "product_id": self.key("P", 14),
            "product_name": self.pick(["Jam", "Towel"]),
            "category": self.pick([{"name": self.pick(_CATEGORIES)}], [None]),
            "pricing": self.pick([{"price": self.pick(_PRICE_SAMPLES)}], [None]),
        }

    def store(self, store_id: int) -> dict:
        return {
            "store_id": store_id,
            "store_name": self.choice([*_NOISE, "x" * 40_000]),
            "province": self.pick(_PROVINCES),
            "opened_on": self.choice([None, date(2001, 2, 3)]),
            "floor_area": self.choice([None, 0.1, 250.0]),
        }

    def stored_customer(self, customer_id: str) -> dict:
        province = self.choice(["Bangkok", "Rayong", "Unknown", None])
        return self.customer() | {"customer_id": customer_id, "province": province}

    def stored_product(self, product_id: str) -> dict:
        values = {
            "category": self.pick(_CATEGORIES),
            "price": self.choice([None, -3.0, 10.0]),
        }
        return self.product() | {"product_id": product_id} | values

    def fact(self, order_id: str) -> dict:
        qty = self.choice([-1.0, 1.0, 1.0, 2.0])
        price = self.choice([0.0, 1.0, 2.0, 10.0])
        discount_pct = self.choice([-5.0, 0.0, 10.0, 25.0, 100.0, 101.0])
        gross = qty * price
        values = {
            "order_date": self.pick(
                [date(2025, 3, 4) - timedelta(9 * n) for n in range(12)], [None]
            ),
            "qty": qty,
            "unit_price": price,
            "discount_pct": discount_pct,
            "status": self.pick(["paid", "completed"]),
            "gross_amount": gross + self.pick([0], [0.004, 0.006]),
            "discount_amount": gross * discount_pct / 100,
            "sales_amount": self.pick(
                [gross - gross * discount_pct / 100], [1e-3, 4e4, 3e9], 0.02
            ),
        }
        keys = {
            "order_id": order_id,
            "customer_id": self.key("C", 36) or "C0",
            "product_id": self.key("P", 16) or "P0",
        }
        return keys | {
            name: self.pick([value], [None], 0.03) for name, value in values.items()
        }

    def file(self, file_id: int) -> dict:
        feed = self.choice(["orders", "customers", "products"])
        if feed == "products":
            body = self.json_text()
        elif feed == "orders":
            body = self.csv_text(ORDER_FIELDS, self.order)
        else:
            body = self.csv_text(CUSTOMER_FIELDS, self.customer)
        body = self.pick(
            [body, body, f"\ufeff{body}"], [None, "", "\ufeff", " \n\u00a0"]
        )
        feed_label = self.pick([feed], ["Orders"])
        return {"file_id": file_id, "feed": feed_label, "file_name": "f", "body": body}

    def csv_text(self, fields: tuple[str, ...], make_row) -> str:
        incomplete_headers = [fields[1:], (*fields[2:], "ID")]
        header = self.pick([fields, (*fields, "note", "a,b")], incomplete_headers, 0.2)
        header = self.sample(header, len(header))
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=self.choice(["\n", "\r\n"]),
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerows([[]] * self.randrange(2) + [header])
        for row in (make_row() for _ in range(self.randrange(25))):
            values = [row.get(name, "x") for name in header]
            writer.writerow(
                self.pick([values], [[], [""], [" "], values[:2], [*values, ""]], 0.2)
            )
        return self.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])

    def json_text(self) -> str:
        extras = [
            {},
            {"pricing": {"price": self.choice([5, 1.25, 1e21, -2e-7]), "vat": True}},
            {"Product_ID": "x", "tags": [{"a": 1}], "none": {}, "": {"": "{}"}},
            {
                "a.b": 1,
                "a": {"b": 2, "c": {"d": {"e": {"f": {'q"\\': None, "t": "true"}}}}},
            },
        ]
        records = [
            self.product() | self.choice(extras) for _ in range(self.randrange(8))
        ]
        text = json.dumps(
            records, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )
        edge_cases = [text[:-1], f"{text} x", '{"error": 1}', "[{}, null]", "[{}]"]
        return self.pick([text], edge_cases, 0.25)
