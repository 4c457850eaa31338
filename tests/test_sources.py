"""Tests for file and database sources and the CSV export. Edge-case strings are synthetic."""

import random
from datetime import date

import pytest

from tallyhouse.operators.dedupe import keep_first
from tallyhouse.retail.schema import PRODUCT_FEED
from tallyhouse.sources.files import CsvFiles, JsonFiles
from tallyhouse.storage.exports import write_csv
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, multi_line):
    rng, characters = random.Random(0), "\",\\ \t#'aก🌿\0" + "\n\r" * multi_line

    def generate_text() -> str:
        return "".join(rng.choices(characters, k=rng.randint(1, 5)))

    rows = [
        (seq, generate_text(), rng.choice([None, generate_text()]))
        for seq in range(5000)
    ]
    write_csv(
        spark.createDataFrame(rows, "seq long, a string, b string"), f"{tmp_path}/out"
    )
    assert (
        collect_sorted_rows(CsvFiles(f"{tmp_path}/out", multi_line).read(spark)) == rows
    )


def test_csv_reads_fields_as_strings_and_null_tokens_as_null(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'\xef\xbb\xbfid,v\r\n007,"NA"\r\n\r\n 8, null\r\n9\r\n'
    )
    rows = (
        CsvFiles(str(tmp_path)).read(spark).orderBy("seq").select("id", "v").collect()
    )
    assert rows == [("007", None), (" 8", " null"), ("9", None)]


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_read_fails_on_extra_fields(spark, tmp_path, multi_line):
    (tmp_path / "a.csv").write_text("id,price\nA,1\nB,1,299.00\n")
    with pytest.raises(Exception, match="starting with B is too long"):
        CsvFiles(str(tmp_path), multi_line).read(spark).count()


@pytest.mark.parametrize("record", ['"A\nB",1', 'A,"1\nB,2"', 'A,"1""\r\n"'])
def test_csv_quoted_newline_requires_multi_line(spark, tmp_path, record):
    (tmp_path / "a.csv").write_text(f"id,note\n{record}\n", newline="")
    with pytest.raises(Exception, match="ends inside quotes"):
        CsvFiles(str(tmp_path)).read(spark).count()
    assert CsvFiles(str(tmp_path), multi_line=True).read(spark).count() == 1


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_read_fails_on_mismatched_headers(spark, tmp_path, multi_line):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        CsvFiles(str(tmp_path), multi_line).read(spark).collect()


def test_arrival_order_is_preserved_across_files_and_splits(spark, tmp_path, configure):
    for name, positions in (("1 é.csv", range(300)), ("2%.csv", range(300, 3000))):
        lines = (f"{position % 700},{position}\n" for position in positions)
        (tmp_path / name).write_text("id,place\n" + "".join(lines))
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    df = CsvFiles(str(tmp_path)).read(spark)
    assert df.rdd.getNumPartitions() > 10
    assert [int(row.place) for row in df.orderBy("seq").collect()] == list(range(3000))
    assert keep_first(df, "id", ["seq"]).filter("id <> place").isEmpty()


def test_json_accepts_numeric_and_string_prices(spark, tmp_path):
    (tmp_path / "p.json").write_text(
        '[{"product_id": "A", "pricing": {"price": 9.5}, "category": {"name": "ครัว"}},\n'
        ' {"product_id": "B", "pricing": {"price": "1,200.00"}, "category": null}]',
        encoding="utf-8",
    )
    df = JsonFiles(str(tmp_path), PRODUCT_FEED).read(spark).orderBy("seq").drop("seq")
    assert df.columns == [
        "product_id",
        "product_name",
        "category.name",
        "pricing.price",
    ]
    assert df.collect() == [("A", None, "ครัว", "9.5"), ("B", None, None, "1,200.00")]


def test_json_schema_is_inferred_when_omitted(spark, tmp_path):
    (tmp_path / "p.json").write_text(
        '[{"a": {"b": 1.5}}, {"a": {"b": "1,5", "c": [1]}}]'
    )
    df = JsonFiles(str(tmp_path)).read(spark).orderBy("seq").drop("seq")
    assert (df.columns, df.collect()) == (["a.b", "a.c"], [("1.5", None), ("1,5", [1])])


def test_json_read_fails_on_truncated_file(spark, tmp_path):
    (tmp_path / "p.json").write_text('[{"product_id": "A"}, {"product_')
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        JsonFiles(str(tmp_path), PRODUCT_FEED).read(spark).collect()


SHOPS = [
    (None, "no id", None),
    (-5, "", date(2001, 2, 3)),
    (2, " ร้าน ", None),
    (10**9, None, None),
]


@pytest.fixture(scope="module")
def database(spark) -> str:
    """Create an in-memory Derby database in the test JVM and return its JDBC URL."""
    silent_log_property = (
        "derby.stream.error.method",
        "java.io.OutputStream.nullOutputStream",
    )
    spark.sparkContext.setSystemProperty(*silent_log_property)
    url = "jdbc:derby:memory:shops"
    shops = spark.createDataFrame(SHOPS, "id long, name string, opened date")
    shops.write.jdbc(f"{url};create=true", "shops")
    shops.limit(0).write.jdbc(url, "no_shops")
    return url
