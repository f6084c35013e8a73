"""Parsers for numbers and prices entered as text. Formats vary by sheet, so there are several parsers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetspark.functions.text import ColumnOrName, as_column, extract_group, trim

MONEY_TYPE = "decimal(15,2)"
MONEY_TOTAL_TYPE = "decimal(25,2)"


def as_money(value: Column) -> Column:
    """Cast to two decimal places, rounding half away from zero. Nulls and overflows become 0."""
    return F.coalesce(value.try_cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE))


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate amounts into an exact decimal sum, treating nulls as 0."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def number(text: ColumnOrName) -> Column:
    """Parse a number with a dot as decimal point: ``1,500`` is 1500, ``Rp 45.000`` is 45, invalid input is 0."""
    col = as_column(text)
    as_long = col.cast("string").try_cast("long")
    stripped = F.regexp_replace(col, "[^0-9.-]+", "")
    # Integers parse faster than decimals, and a failed cast on text with no digits is slower than either.
    integer_case = F.when(col.rlike(r"^[0-9]{1,13}\z"), as_long.try_cast(MONEY_TYPE))
    return as_money(
        integer_case.when(col.rlike("[0-9]"), stripped.try_cast(MONEY_TYPE))
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse with ``number`` and truncate to an integer."""
    return number(text).cast("long")


def currency(text: ColumnOrName) -> Column:
    """Parse rupiah with dots and commas as thousands separators: ``Rp 15.000`` is 15000, invalid input is 0."""
    return as_money(
        extract_group(
            F.regexp_replace(trim(text), "Rp|[ .,]", ""), r"^[+-]?[0-9]+\z", 0
        )
    )


def digits(text: ColumnOrName) -> Column:
    """Parse all digits as one integer: ``12.345 km`` is 12345. Return 0 for no digits or more than 15."""
    digit_string = extract_group(
        F.regexp_replace(text, "[^0-9]+", ""), r"^[0-9]{1,15}\z", 0
    )
    return F.coalesce(digit_string.cast("long"), F.lit(0))


def shorthand_price(text: Column) -> Column:
    """Parse a price in mechanics' shorthand: ``75k``, ``75`` and ``7500`` all mean 75,000 rupiah."""
    amount = digits(text) * F.when(text.rlike("[kK]"), 1000).otherwise(1)
    return amount * F.when(amount < 1000, 1000).when(amount < 10000, 10).otherwise(1)


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))
