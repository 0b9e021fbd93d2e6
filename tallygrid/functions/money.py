"""Exact dollar arithmetic.

Amounts stay decimal until the final output, so sums do not depend on how rows are partitioned and
stored values can be compared for equality.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide
from pyspark.sql.types import DecimalType

DIAMONDS_PER_DOLLAR = 10000

# A scale of 8 can represent fractional diamonds. The two precisions add up to less than Spark's limit of 38,
# beyond which a product would be rounded.
DOLLARS_TYPE = "decimal(27,8)"
_COUNT_TYPE = "decimal(10,0)"


def diamond_dollars(diamonds: Column) -> Column:
    """Convert a diamond amount to dollars. Spent diamonds are negative and convert to a positive value."""
    return (diamonds * lit(Decimal(-1) / DIAMONDS_PER_DOLLAR)).cast(DOLLARS_TYPE)


def total(dollars: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(dollars).cast(DOLLARS_TYPE)


def multiply_dollars(dollars: str, count: str) -> Column:
    """Multiply ``dollars`` by ``count`` without rounding. Both are column names or SQL expressions."""
    return expr(
        f"CAST(CAST({dollars} AS {DOLLARS_TYPE}) * CAST({count} AS {_COUNT_TYPE}) AS {DOLLARS_TYPE})"
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
