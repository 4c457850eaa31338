"""Test column expressions on hand-picked and generated strings, some deliberately malformed."""

import math
import random
import sys
import unicodedata
from datetime import date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, decode, levenshtein, lpad, unhex, when

from tallyhouse.functions import dates, numbers, text, totals
from tallyhouse.retail.cleaning import catalogue_price, standardise_province
from tallyhouse.retail.policy import DATE_FORMATS

hypothesis_settings = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column_fn, values: list) -> list:
    df = spark.createDataFrame(pa.table({"value": pa.array(values, pa.string())}))
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_maps(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, list(cases)))) == cases


def parse_order_date(value):
    return dates.null_if_out_of_range(dates.parse_date(text.strip(value), DATE_FORMATS))


def test_whitespace_matches_python_isspace():
    assert text.WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


@hypothesis_settings
@given(st.lists(st.text(f"{text.WHITE_SPACE}aก🌿\u200b"), min_size=30))
def test_strip_matches_python(spark, values):
    assert evaluate(spark, text.strip, values) == [value.strip() for value in values]


def test_nullify_tokens_requires_exact_match(spark):
    unchanged = {value: value for value in (" N/A", "none", "Null", " ", "NAB")}
    assert_maps(
        spark,
        text.nullify_tokens,
        unchanged | dict.fromkeys([*text.MISSING_TOKENS, None]),
    )


def test_province_lookup_ignores_only_case_and_surrounding_whitespace(spark):
    cases = {
        "\tBKK\xa0": "Bangkok",
        "ชลบุรี\u3000": "Chonburi",
        "Chantaburi": "Chanthaburi",
        "Rayong": "Rayong",
    }
    unknown = dict.fromkeys(["chon  buri", "Phuket", "bkk\u200b", "", None], "Unknown")
    assert_maps(spark, standardise_province, cases | unknown)


@hypothesis_settings
@given(st.lists(st.text("aEeéΣİ \u0301\u0308\xa0\nก🌿"), min_size=30))
def test_normalise_name_matches_python(spark, names):
    expected = [
        " ".join(unicodedata.normalize("NFC", name).lower().split()) for name in names
    ]
    assert evaluate(spark, text.normalise_name, [*names, None]) == [*expected, None]


def test_whitespace_regex_class_matches_character_list(spark):
    character = decode(unhex(lpad(F.hex("id"), 4, "0")), "UTF-16BE")
    characters = spark.range(0xD000).select(character.alias("value"))
    matching_rows = characters.filter(
        col("value").rlike(text.WHITE_SPACE_CLASS)
    ).collect()
    assert "".join(sorted(row.value for row in matching_rows)) == text.WHITE_SPACE


def test_edit_distance_matches_spark_levenshtein_on_long_strings(spark):
    rng = random.Random(0)

    def apply_random_edits(value: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(value) + 1)
            inserted = rng.choice(["", "a", "🌿"])
            value = value[:position] + inserted + value[position + rng.randrange(2) :]
        return value

    texts = ["".join(rng.choices("aaaก🌿\n", k=length)) for length in range(0, 600, 2)]
    pairs = spark.createDataFrame(
        pa.table({"a": [*texts, None], "b": [*map(apply_random_edits, texts), "x"]})
    )
    exact = levenshtein("a", "b")
    results = pairs.select(
        text.edit_distance(pairs.a, pairs.b, 2), when(exact <= 2, exact)
    )
    actual, expected = zip(*results.collect())
    assert actual == expected and set(actual) == {None, 0, 1, 2}


def test_parse_number_accepts_only_finite_decimal_numbers(spark):
    valid = {
        "+2": 2,
        "03": 3,
        "3.": 3,
        ".5": 0.5,
        "1E1": 10,
        " -4\xa0": -4,
        "1e-999": 0,
    }
    invalid = [
        None,
        "",
        ".",
        "1,000",
        "1_000",
        "5%",
        "2d",
        "0x1p3",
        "๓",
        "NaN",
        "inf",
        "1e999",
    ]
    assert_maps(spark, numbers.parse_number, valid | dict.fromkeys(invalid))


@hypothesis_settings
@given(st.lists(st.text("0123456789.eE+- \n", max_size=7), min_size=50))
def test_parse_number_matches_python(spark, values):
    def parse_finite_float(value: str) -> float | None:
        try:
            return float(value) if math.isfinite(float(value)) else None
        except ValueError:
            return None

    assert evaluate(spark, numbers.parse_number, values) == list(
        map(parse_finite_float, values)
    )


def test_parse_number_rejects_long_invalid_input_without_backtracking(spark):
    assert evaluate(spark, numbers.parse_number, ["9" * 1_000_000 + "x"]) == [None]


def test_catalogue_price_accepts_commas(spark):
    assert_maps(
        spark,
        catalogue_price,
        {"2,450.50": 2450.5, "-1,0": -10, ",": None, "9 THB": None},
    )


def test_parses_only_valid_dates_in_supported_formats(spark):
    march_4 = ["2030/03/04", "2030-3-4", "4/3/2030", "04-MAR-2030", " 4-mar-2030\t"]
    boundaries = {"1677-09-22": date(1677, 9, 22), "2262-04-11": date(2262, 4, 11)}
    invalid = [
        *(
            "03/25/2030",
            "31/02/2030",
            "29-Feb-2030",
            "04/03/30",
            "04/03/2573",
            "4-March-2030",
        ),
        *(
            "2030-03-04 00:00:00",
            "2030-003-04",
            "+2030-03-04",
            "1677-09-21",
            "2262-04-12",
        ),
        *("0000-01-01", "", None),
    ]
    cases = (
        dict.fromkeys(march_4, date(2030, 3, 4)) | boundaries | dict.fromkeys(invalid)
    )
    assert_maps(spark, parse_order_date, cases)


@hypothesis_settings
@given(st.lists(st.dates(*dates.PLAUSIBLE_DATES), min_size=20))
def test_dates_round_trip_through_each_format(spark, days):
    formats = (
        "{0:%Y/%m/%d}",
        "{0.year}-{0.month}-{0.day}",
        "{0.day}/{0:%m/%Y}",
        "{0:%d-%b-%Y}",
    )
    assert_maps(
        spark,
        parse_order_date,
        {fmt.format(day): day for day in days for fmt in formats},
    )


def test_unsupported_date_field_raises_value_error(spark):
    with pytest.raises(ValueError, match="'yy'"):
        dates.parse_date(col("value"), ["d/M/yy"])


def test_seconds_between_ignores_session_time_zone(spark):
    dst_timestamps = {
        "a": [datetime(2025, 3, 9, 1)],
        "b": [datetime(2025, 3, 9, 4, 0, 0, 5)],
    }
    df = spark.createDataFrame(
        pa.table(dst_timestamps), "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(dates.seconds_between(df.a, df.b)).first()[0] == 10800.000005


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([], 0),
        ([None, 1.005], 1.01),
        ([-0.125], -0.13),
        ([1e16, 0.01, -1e16], 0.01),
        ([1e300, 1.0], 1e300),
        ([math.inf, 1.0], math.inf),
        ([math.nan, 1.0], 1),
        ([1e300, 3e18, -1e300, 1e308, 1e308, -1e308, -1e308], 3e18),
        ([2.0**120] + [2.0**63] * 64, 2.0**120 + 2.0**69),
        ([2.0**63] * 64 + [2.0**120], 2.0**120 + 2.0**69),
    ],
)
def test_totals_are_exact_and_round_half_up(spark, amounts, expected):
    df = spark.createDataFrame(pa.table({"amount": pa.array(amounts, pa.float64())}))
    assert (
        totals.compute_exact_totals(df, [], {"total": df.amount}, places=2).first()[0]
        == expected
    )
