"""A1 notation: column 1 is A, 27 is AA, 703 is AAA, and ``K2`` is column 11 of row 2."""

from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    char,
    col,
    concat,
    concat_ws,
    floor,
    format_string,
    greatest,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    when,
)

# Sheets are read up to column ZZ.
_COLUMN_NAMES = [
    first + second for first in ("", *ascii_uppercase) for second in ascii_uppercase
]
COLUMN_NUMBERS = {name: number for number, name in enumerate(_COLUMN_NAMES, start=1)}
LAST_COLUMN = COLUMN_NUMBERS["ZZ"]

# Unanchored, so that both Python and Spark can use them for full-string matches.
START_CELL_PATTERN = r"([A-Z]{1,2})([0-9]{1,7})"
COLUMN_RANGE_PATTERN = r"([A-Z]{1,2}):([A-Z]{1,2})"

# A sheet name, which may itself contain '!', followed by a start cell and an optional end cell.
_RANGE_PATTERN = r"(?s)\A(.*)!([A-Z]{1,3})([0-9]+)(?::([A-Z]{1,3})[0-9]+)?\z"

_ALPHABET_SIZE = len(ascii_uppercase)
_MAX_COLUMN_LETTERS = 3
_MAX_SHEET_COLUMNS = sum(
    _ALPHABET_SIZE**length for length in range(1, _MAX_COLUMN_LETTERS + 1)
)


def column_letters(number: Column) -> Column:
    """Convert a column number to letters. Numbers below 1 give ''; those beyond ZZZ, the sheet limit, fail the job."""
    letters, min_number_for_place = [], 0
    for place in range(_MAX_COLUMN_LETTERS):
        min_number_for_place += _ALPHABET_SIZE**place
        digit = (
            floor((number - min_number_for_place) / _ALPHABET_SIZE**place)
            % _ALPHABET_SIZE
        )
        letters.append(when(number >= min_number_for_place, char(digit + ord("A"))))
    out_of_range_error = raise_error(format_string("column %d lies beyond ZZZ", number))
    return when(number > _MAX_SHEET_COLUMNS, out_of_range_error).otherwise(
        concat_ws("", *reversed(letters))
    )


def column_number(letters: Column) -> Column:
    """Convert column letters to a column number, ignoring characters other than uppercase A to Z."""
    uppercase_letters = regexp_extract_all(letters, lit("[A-Z]"), 0)
    return aggregate(
        uppercase_letters,
        lit(0),
        lambda number, letter: number * _ALPHABET_SIZE + F.ascii(letter) - ord("A") + 1,
    )


def cell_name(col_no: Column, row_no: Column) -> Column:
    return concat(column_letters(col_no), row_no.cast("string"))


def format_row_range(first_col: Column, last_col: Column | None = None) -> Column:
    """Format a range such as ``report!K5`` or ``report!K5:Z5`` using the ``sheet_name`` and ``row_no`` columns."""
    cell_refs = [
        cell_name(col_no, col("row_no"))
        for col_no in (first_col, last_col)
        if col_no is not None
    ]
    return concat("sheet_name", lit("!"), concat_ws(":", *cell_refs))


def parse_range(text: Column) -> dict[str, Column]:
    """Parse a range such as ``report!K5:Z9`` into sheet, first row and column bounds. Invalid input fails the job."""
    validated_text = when(text.rlike(_RANGE_PATTERN), text).otherwise(
        raise_error(concat_ws(" ", lit("not a range:"), text))
    )
    sheet, first_letters, row, last_letters = (
        regexp_extract(validated_text, _RANGE_PATTERN, group) for group in (1, 2, 3, 4)
    )
    return {
        "sheet_name": sheet,
        "row_no": row.cast("int"),
        "first_col": column_number(first_letters),
        "last_col": greatest(column_number(first_letters), column_number(last_letters)),
    }
