from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat_ws, lit

from tallygrid.functions.a1 import (
    COLUMN_NUMBERS,
    column_letters,
    column_number,
    parse_range,
)
from tallygrid.functions.date_text import header_date, normalize_header
from tallygrid.functions.labels import crown_tier, language_segment, payment_type
from tallygrid.functions.money import diamond_dollars, multiply_dollars
from tallygrid.functions.numbers import parse_number
from tallygrid.functions.periods import (
    DayRange,
    micros_between,
    report_window,
    time_bucket,
)


def evaluate(spark, inputs, expression):
    df = spark.createDataFrame(pa.table({"input": list(inputs)}))
    return dict(
        zip(inputs, df.select(expression(col("input"))).toArrow().column(0).to_pylist())
    )


def normalize(text):
    return normalize_header(text, header_date(text))


VALID_DATES = {
    "2024-1-2": "2024-01-02",
    "2024/1/2": "2024-01-02",
    "2024-01/02": "2024-01-02",
    "03/04/2024": "2024-03-04",
    "13/02/2024": "2024-02-13",
    "2/29/2024": "2024-02-29",
    "29/2/2000": "2000-02-29",
    "2024年1月2日": "2024-01-02",
    "0001/1/1": "0001-01-01",
    "1582-10-10": "1582-10-10",
}
INVALID_DATES = {
    "31/02/2024": "2024-31-02",
    "2/29/1900": "1900-02-29",
    "2024/2/30": "2024-02-30",
    "0/0/2024": "2024-00-00",
}
NON_DATE_TEXTS = [
    "2024年2月30日",
    " 2024-01-02",
    "2024-01-02\n",
    "2024/1/002",
    "２０２４-01-02",
    "1-2-2024",
    "2024",
    "Total",
    "",
]


def test_normalize_header_reformats_date_patterns_idempotently(spark):
    expected = VALID_DATES | INVALID_DATES | {text: text for text in NON_DATE_TEXTS}
    assert evaluate(spark, expected, normalize) == expected
    assert all(
        once == twice
        for once, twice in evaluate(spark, expected.values(), normalize).items()
    )


def test_header_date_parses_only_valid_dates(spark):
    expected = {
        text: date.fromisoformat(iso_date) for text, iso_date in VALID_DATES.items()
    }
    expected |= dict.fromkeys([*INVALID_DATES, *NON_DATE_TEXTS])
    assert evaluate(spark, expected, header_date) == expected


def test_header_date_tries_month_first_then_day_first(spark):
    def date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    expected = {
        f"{a}/{b}/{year}": date_or_none(year, a, b) or date_or_none(year, b, a)
        for year in (2024, 2025)
        for a in range(33)
        for b in range(33)
    }
    assert evaluate(spark, expected, header_date) == expected


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    expected = {
        "7": 7.0,
        "+6": 6.0,
        "-.75": -0.75,
        "8.": 8.0,
        "2.5E3": 2500.0,
        "1e-999": 0.0,
    }
    expected |= dict.fromkeys(
        [
            *"1d 1,280 NaN inf 0x1p3 1e999 . １".split(),
            " 1.5 ",
            "1\n",
            "9" * 25000,
            "",
            None,
        ]
    )
    assert evaluate(spark, expected, parse_number) == expected


def test_converts_between_column_letters_and_numbers(spark):
    expected_letters = {number: name for name, number in COLUMN_NUMBERS.items()} | {
        703: "AAA",
        18278: "ZZZ",
        0: "",
        -4: "",
    }
    assert evaluate(spark, expected_letters, column_letters) == expected_letters
    expected_numbers = COLUMN_NUMBERS | {"AAA": 703, "aAbA": 27, "": 0}
    assert evaluate(spark, expected_numbers, column_number) == expected_numbers


def test_parse_range_splits_at_last_exclamation_mark(spark):
    def format_range_parts(text):
        return concat_ws("|", *parse_range(text).values())

    expected = {"report!K5": "report|5|11|11", "q2!A1!AA10:AAA12": "q2!A1|10|27|703"}
    assert evaluate(spark, expected, format_range_parts) == expected
    with pytest.raises(PySparkException, match="not a range: report!3P"):
        evaluate(spark, ["report!3P"], format_range_parts)


def test_tier_boundaries(spark):
    expected = {
        15: "golden",
        11: "golden",
        10: "pla",
        6: "pla",
        5: "red",
        1: "red",
        0: "no_crown",
        -2: "unranked",
    }
    assert evaluate(spark, expected, crown_tier) == expected


def test_payment_type_is_internal_only_for_zero_amount(spark):
    expected = {0: "internal", 5: "external", -5: "external", None: "external"}
    assert evaluate(spark, expected, payment_type) == expected


def test_language_segment_uses_first_matching_rule(spark):
    expected = [
        ("en", "SA", "en"),
        ("tr", None, "tr"),
        ("ar", "KW", "mena-gulf"),
        ("ar", "US", "mena-na"),
        ("fr", "CH", "mena-na"),
        ("fr", "SA", "other"),
        ("ar", "sa", "mena-other"),
        ("ar", None, "mena-other"),
        ("AR", "SA", "other"),
        (None, "SA", "other"),
    ]
    accounts_df = spark.createDataFrame(
        pa.table(dict(zip(("language", "country"), zip(*expected))))
    )
    assert accounts_df.withColumn("segment", language_segment()).collect() == expected


def test_multiply_dollars_preserves_fractional_diamond_precision(spark):
    dollars_df = spark.range(1).select(
        diamond_dollars(lit(Decimal("-99999999999999.9999"))).alias("dollars")
    )
    assert dollars_df.select(multiply_dollars("dollars", "3")).first()[0] == Decimal(
        "29999999999.99999997"
    )


@pytest.mark.parametrize(
    "report_date, start",
    [
        ("2025-06-15", "2025-03-01"),
        ("2025-05-31", "2025-02-01"),
        ("2025-01-01", "2024-10-01"),
    ],
)
def test_report_window_covers_three_full_months_and_excludes_report_date(
    report_date, start
):
    today = date.fromisoformat(report_date)
    assert report_window(today) == DayRange(date.fromisoformat(start), today)


def test_time_arithmetic_ignores_daylight_saving(spark):
    def to_timestamp_ntz(time):
        return lit(str(time)).cast("timestamp_ntz")

    before_dst = to_timestamp_ntz(datetime(2025, 3, 9, 1))
    in_dst_gap = to_timestamp_ntz(datetime(2025, 3, 9, 2, 30, 0, 1))
    bucket_diff = time_bucket(in_dst_gap, timedelta(hours=1)) - time_bucket(
        before_dst, timedelta(hours=1)
    )
    assert spark.range(1).select(
        micros_between(before_dst, in_dst_gap), bucket_diff
    ).first() == (5_400_000_001, 1)


def test_column_letters_raises_above_max_column(spark):
    assert evaluate(spark, [18_278], column_letters) == {18_278: "ZZZ"}
    with pytest.raises(PySparkException, match="18279 lies beyond ZZZ"):
        evaluate(spark, [18_279], column_letters)
