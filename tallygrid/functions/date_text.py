"""Parsing of manually entered dates in sheet headers.

A format must match the entire untrimmed string, using ASCII digits:

* ``2025-3-9`` or ``2025/3/9``: year, month, day.
* ``3/9/2025``: month first if that is a valid date, otherwise day first.
* ``2025年3月9日``: year, month, day.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    dayofmonth,
    lit,
    month,
    regexp_replace,
    replace,
    split_part,
    when,
)

YEAR_FIRST_PATTERN = r"\A(\d{4})[-/](\d{1,2})[-/](\d{1,2})\z"
YEAR_LAST_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(\d{4})\z"
CHINESE_DATE_PATTERN = r"\A(\d{4})年(\d{1,2})月(\d{1,2})日\z"


def header_date(text: Column) -> Column:
    """Parse a header as a date, returning null if the format is unsupported or the date is invalid."""

    def replace_separators(replacements: dict[str, str]) -> Column:
        return reduce(
            lambda acc, separator: replace(
                acc, lit(separator), lit(replacements[separator])
            ),
            replacements,
            text,
        )

    first, second, year = (
        split_part(text, lit("/"), lit(position)) for position in (1, 2, 3)
    )
    # The day-first fallback only helps when the first number is too large to be a month.
    year_last = when(
        first.try_cast("int") <= 12, concat_ws("-", year, first, second)
    ).otherwise(concat_ws("-", year, second, first))
    return (
        when(text.rlike(YEAR_FIRST_PATTERN), replace_separators({"/": "-"}))
        .when(text.rlike(YEAR_LAST_PATTERN), year_last)
        .when(
            text.rlike(CHINESE_DATE_PATTERN),
            replace_separators({"年": "-", "月": "-", "日": ""}),
        )
        .try_cast("date")
    )


def normalize_header(text: Column, parsed_date: Column) -> Column:
    """Normalize a header to a ``yyyy-mm-dd`` string, given its ``header_date`` result.

    The two numeric formats are reordered and zero-padded even if the date is invalid. Other strings are unchanged.
    """

    def reorder_and_pad(pattern: str, replacement: str) -> Column:
        return when(
            text.rlike(pattern),
            regexp_replace(
                regexp_replace(text, pattern, replacement), r"\b\d\b", "0$0"
            ),
        )

    return coalesce(
        parsed_date.cast("string"),
        reorder_and_pad(YEAR_FIRST_PATTERN, "$1-$2-$3"),
        reorder_and_pad(YEAR_LAST_PATTERN, "$3-$1-$2"),
        text,
    )


def is_ambiguous(text: Column, parsed_date: Column) -> Column:
    """Check whether swapping day and month in a year-last header would give a different valid date."""
    day = dayofmonth(parsed_date)
    return text.rlike(YEAR_LAST_PATTERN) & (day <= 12) & (day != month(parsed_date))
