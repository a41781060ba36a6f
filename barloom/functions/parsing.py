"""Strict string parsing. Spark's casts alone would also accept '12.5d', 'NaN' or '2024-1'."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures the sign, integer digits, fraction digits and exponent of a decimal number with at least one digit.
DECIMAL_PATTERN = (
    r"\A([+-]?)(?=\.?[0-9])([0-9]*+)(?:\.([0-9]*+))?(?:[eE]([+-]?[0-9]++))?\z"
)
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
BIGINT_DIGITS = 19


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double, returning null if it is invalid or not finite."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def parse_whole(text: Column) -> Column:
    """Parse an integral value such as '300.0' or '3e2' as a bigint, returning null if it is invalid or overflows.

    The exponent is applied with string operations, because a double would lose precision on large values.
    """
    sign, integer, fraction, exponent = (
        F.regexp_extract(text, DECIMAL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = F.rtrim(F.concat(integer, fraction), F.lit("0"))
    power = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    trailing_zeros = power + F.length(integer) - F.length(digits)
    expanded = F.concat(
        sign, digits, F.repeat(F.lit("0"), trailing_zeros.try_cast("int"))
    )
    return (
        F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
        .when(~text.rlike(DECIMAL_PATTERN), F.lit(None))
        .when(digits == "", 0)
        .when(trailing_zeros.between(0, BIGINT_DIGITS), expanded.try_cast("bigint"))
    )
