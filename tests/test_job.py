"""End-to-end tests of the job on hand-written files. Customers and orders are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.operators.profile import describe_sources
from tallyhouse.retail.dataset import RetailData
from tallyhouse.retail.drills import run_repeatedly
from tallyhouse.retail.job import read_rejects, write_rejects
from tallyhouse.retail.orders import classify_feed_orders, select_rejects
from tallyhouse.retail.schema import PRODUCT_FEED
from tallyhouse.sources.files import CsvFiles, JsonFiles
from tallyhouse.storage.table_store import TableStore
from tests.support.compare import read_csv_folder, collect_sorted_rows
from tests.support.tables import customer, order, product

ORDER_HEADER = (
    "order_id,customer_id,product_id,order_date,qty,unit_price,discount_pct,status\n"
)
ORDERS = f"""{ORDER_HEADER}\
sale,C1,P1,01/08/2026,2,100.25,10, PAID
sale,C1,P1,01/08/2026,9,100.25,10,paid
free,C2,P2,3-aug-2026,0.5,40,100,completed
mended later,C1,P1,someday,1,10,0,paid
mended later,C1,P1,2026-08-01,1,10,0,paid
comma,C1,P1,2026/08/02,1,"2,500.00",0,cancelled
,C1,P1,2026-08-01,1,10,0,paid
no status,C9,P9,2026-08-01,1,10,0,
padded, C1,P9,2026-08-01,1,10,0,paid
nobody,,P1,2026-08-01,1,10,0,paid
lost,C1,P9,2026-08-01,1,10,0,paid
"""
CUSTOMERS = """customer_id,name,province,email
C1,"Li, Ana",ชลบุรี, Ana@mail.example
C1,Second Row,bkk,
C2,Bo,Phuket,N/A
,No Id,bkk,
"""
PRODUCTS = [
    {
        "product_id": "P1",
        "category": {"name": "none"},
        "pricing": {"price": "2,500.00"},
    },
    {"product_id": "P2", "product_name": "Jam", "category": {"name": "None"}},
]


@pytest.fixture
def run(spark, tmp_path: Path, capsys):
    """Return a function that runs the CLI on file contents and returns (exit code, report)."""

    def run_job(orders=ORDERS, customers=CUSTOMERS, *flags: str) -> tuple[int, dict]:
        products = json.dumps(PRODUCTS, indent=2)
        files = {"orders": orders, "customers": customers, "products": products}
        for name, text in files.items():
            (tmp_path / name).write_text(text, encoding="utf-8")
        path_args = [
            f"--{name}={tmp_path / name}" for name in (*files, "warehouse", "output")
        ]
        return main(["run", *path_args, *flags]), json.loads(capsys.readouterr().out)

    return run_job


def stored(spark, tmp_path: Path) -> dict[str, list[tuple]]:
    snapshot = TableStore(spark, str(tmp_path / "warehouse")).snapshot()
    return {
        table: collect_sorted_rows(snapshot.read(table)) for table in snapshot.tables
    }


def test_job_cleans_quarantines_loads_and_reports(spark, run, tmp_path):
    exit_code, report = run()

    assert stored(spark, tmp_path) == {
        "dim_customer": [
            ("C1", "Li, Ana", "Chonburi", "Ana@mail.example"),
            ("C2", "Bo", "Unknown", "unknown@example.com"),
        ],
        "dim_product": [("P1", None, "none", 2500), ("P2", "Jam", "Unknown", None)],
        "fact_sales": [
            (
                "free",
                "C2",
                "P2",
                date(2026, 8, 3),
                0.5,
                40,
                100,
                "completed",
                20,
                20,
                0,
            ),
            (
                "sale",
                "C1",
                "P1",
                date(2026, 8, 1),
                2,
                100.25,
                10,
                "paid",
                200.5,
                20.05,
                180.45,
            ),
        ],
    }
    rejects = {
        row["order_id"]: row for row in read_csv_folder(tmp_path / "output/rejects")
    }
    assert {order_id: row["reject_reason"] for order_id, row in rejects.items()} == {
        "mended later": "invalid_order_fields",
        "comma": "invalid_order_fields",
        "": "invalid_order_fields",
        "no status": "status_not_paid_or_completed",
        "padded": "unknown_customer",
        "nobody": "unknown_customer",
        "lost": "unknown_product",
    }
    assert (rejects["comma"]["order_date"], rejects["comma"]["unit_price"]) == (
        "2026-08-02",
        "",
    )
    assert rejects["padded"]["customer_id"] == " C1"

    (report_file,) = (tmp_path / "output/validation").glob("*.json")
    assert exit_code == 0
    assert report == json.loads(report_file.read_text())
    assert report == {
        "source_valid_rows": 2,
        "warehouse_rows": 2,
        "duplicate_order_ids": 0,
        "source_total_sales": 180.45,
        "warehouse_total_sales": 180.45,
        "status": "PASS",
    }


def test_job_is_idempotent(spark, run, tmp_path):
    def run_and_collect() -> tuple:
        return (
            run(),
            stored(spark, tmp_path),
            len(read_csv_folder(tmp_path / "output/rejects")),
        )

    assert run_and_collect() == run_and_collect()


def test_later_batch_updates_dimensions_but_not_facts(spark, run, tmp_path):
    run()
    before = stored(spark, tmp_path)
    orders = f"{ORDER_HEADER}sale,C1,P1,2027-01-01,5,1,0,paid\n"
    customers = "customer_id,name,province,email\nC1,,rayong,\n"
    exit_code, report = run(orders, customers)

    updated = ("C1", None, "Rayong", "unknown@example.com")
    unchanged = before["dim_customer"][1]
    assert stored(spark, tmp_path) == before | {"dim_customer": [updated, unchanged]}
    assert (exit_code, report["status"]) == (0, "FAIL")
    assert read_csv_folder(tmp_path / "output/rejects") == []
    assert run(orders, customers, "--strict")[0] == 1


def test_ordered_rejects_are_sorted_by_reason_and_arrival(spark, tables, tmp_path):
    orders = [
        order("c"),
        order("z", qty="0"),
        order("b", status="pending"),
        order("a", qty="0"),
    ]
    rejects = select_rejects(
        classify_feed_orders(RetailData(spark, tables(raw_orders=orders)).feeds())
    )
    write_rejects(rejects, f"{tmp_path}/rejects", ordered=True)
    assert [row["order_id"] for row in read_csv_folder(tmp_path / "rejects")] == list(
        "zabc"
    )


def test_cli_lists_and_runs_queries_by_name(spark, datasets, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "order_outcome_funnel" in capsys.readouterr().out
    output = str(tmp_path / "funnel")
    command = [
        "query",
        "order_outcome_funnel",
        "--data",
        datasets["small"],
        "--output",
        output,
    ]
    assert main(command) == 0
    assert spark.read.parquet(output).count() == 6


def test_cli_compacts_queries_and_exports_warehouse(spark, run, tmp_path, capsys):
    run()
    run(f"{ORDER_HEADER}later,C1,P1,2026-09-30,1,10,0,paid\n")
    before = stored(spark, tmp_path)
    warehouse = tmp_path / "warehouse"

    main(["compact", f"--warehouse={warehouse}"])
    assert "fact_sales/load-" in capsys.readouterr().out
    assert stored(spark, tmp_path) == before

    main(["query", "sales_cube", f"--data={warehouse}", f"--output={tmp_path}/cube"])
    grand_total = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/cube"))[0]
    assert grand_total[:5] == (None, None, None, 3, 2)

    main(
        [
            "export",
            f"--warehouse={warehouse}",
            f"--output={tmp_path}/csv",
            "--month=2026-09",
        ]
    )
    (month_dir,) = (tmp_path / "csv").glob("order_month=*")
    assert [row["order_id"] for row in read_csv_folder(month_dir)] == ["later"]


def test_large_file_is_split_and_multi_line_is_opt_in(spark, run, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    lines = (
        f"O{i % 50},C1,P1,2026-08-01,{i // 50 + 1},1,0,paid\n" for i in range(3000)
    )
    customers = 'customer_id,name,province,email\nC1,"Two\nLines",bkk,\n'
    _, report = run(
        ORDER_HEADER + "".join(lines), customers, "--multi-line", "customers"
    )
    assert (report["warehouse_rows"], report["warehouse_total_sales"]) == (50, 50)
    assert stored(spark, tmp_path)["dim_customer"][0][1] == "Two\nLines"


def test_reports_source_counts_rerun_metrics_and_rejects(spark, run, tmp_path):
    run()
    sources = {name: CsvFiles(str(tmp_path / name)) for name in ("orders", "customers")}
    sources["products"] = JsonFiles(str(tmp_path / "products"), PRODUCT_FEED)
    feeds = {name: source.read(spark).drop("seq") for name, source in sources.items()}
    profile_df = describe_sources(feeds)
    assert {(row[0], row.row_count) for row in profile_df.collect()} == {
        ("orders", 11),
        ("customers", 4),
        ("products", 2),
    }
    runs = run_repeatedly(
        spark, sources, f"{tmp_path}/again", f"{tmp_path}/output", runs=2
    )
    assert collect_sorted_rows(runs) == [
        (1, 2, 2, 2, 2, 7, 180.45, "PASS"),
        (2, 2, 2, 2, 0, 7, 180.45, "PASS"),
    ]
    assert collect_sorted_rows(
        read_rejects(spark, f"{tmp_path}/output").filter("order_id = 'padded'")
    ) == [
        ("padded", " C1", "P9", date(2026, 8, 1), 1, 10, 0, "paid", "unknown_customer")
    ]


def test_backfill_prints_one_report_per_batch(spark, tables, tmp_path, capsys):
    orders = [order("a"), order("b", batch_date=date(2025, 3, 1))]
    data_dir = tables(
        raw_orders=orders, raw_customers=[customer()], raw_products=[product()]
    )
    main(
        [
            "backfill",
            f"--data={data_dir}",
            f"--warehouse={tmp_path}/w",
            f"--output={tmp_path}/o",
        ]
    )
    reports = map(json.loads, capsys.readouterr().out.splitlines())
    outcomes = [
        (row["batch_date"], row["inserted_facts"], row["status"]) for row in reports
    ]
    assert outcomes == [("2025-02-01", 1, "PASS"), ("2025-03-01", 0, "FAIL")]
