"""Numeric conversion of loosely typed report values."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import DataType, NumericType, StringType

# Spark's cast also accepts ' 7 ', '3d' and 'NaN'. Possessive quantifiers keep matching linear on long strings.
DECIMAL_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null unless the entire string is a finite decimal number."""
    number = text.try_cast("double")
    return when(
        text.rlike(DECIMAL_NUMBER_PATTERN) & (F.abs(number) <= sys.float_info.max),
        number,
    )


def metric_value(value: Column, data_type: DataType) -> Column:
    """Convert a report value to the number shown in a sheet. Null and non-numeric values become 0."""
    if isinstance(data_type, NumericType):
        return coalesce(value.cast("double"), lit(0.0))
    if isinstance(data_type, StringType):
        return coalesce(parse_number(value), lit(0.0))
    return lit(0.0)
