"""Monetary amounts whose sums are independent of row order and batching.

An amount is the sum of two fields. Typical prices and quantities multiply losslessly into the decimal
field, `exact`. A product that exceeds the supported scale or range is stored unrounded in the double
field, `rest`. No finite amount is truncated or rejected, and typical totals stay exact.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    rint,
    struct,
    try_add,
    when,
)

_DECIMAL_TYPE = "DECIMAL(38, 12)"
MONEY_TYPE = f"STRUCT<exact: {_DECIMAL_TYPE}, rest: DOUBLE>"

# Any decimal with this many significant digits round-trips through a double.
_MAX_EXACT_DIGITS = 15
_PRICE_PLACES, _QUANTITY_PLACES = 6, 3


def amount(price: Column, quantity: Column) -> Column:
    """Return price times quantity, or null if either is null or the product is not finite."""
    price = price.cast("double")
    quantity = quantity.cast("double")
    product = price * quantity
    magnitude = F.abs(price * quantity)
    is_exact = (
        _fits_decimal(price, _PRICE_PLACES)
        & _fits_decimal(quantity, _QUANTITY_PLACES)
        & (magnitude < 10.0**_MAX_EXACT_DIGITS)
    )
    exact = _to_decimal(price, _PRICE_PLACES) * _to_decimal(quantity, _QUANTITY_PLACES)
    return when(is_exact, _make_amount(exact, lit(0.0))).when(
        magnitude < float("inf"), _make_amount(lit(0), product)
    )


def amount_with_defaults(price: Column, quantity: Column) -> Column:
    """Return price times quantity, defaulting a null price to 0 and a null quantity to 1."""
    return coalesce(amount(price, coalesce(quantity, lit(1))), from_units(0))


def from_units(units: int) -> Column:
    """Create an amount from a whole number of currency units."""
    return _make_amount(lit(units), lit(0.0))


def value(amount: Column | str) -> Column:
    """Convert the amount to a double for reporting or comparison."""
    exact, residual = _parts(amount)
    return exact.cast("double") + residual


def total(amounts: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum `amounts` over a group or `window`; return null if all amounts are null."""
    exact, residual = (
        F.sum(part).over(window) if window else F.sum(part) for part in _parts(amounts)
    )
    return when(residual.isNotNull(), _make_amount(exact, residual))


def total_value(amounts: Column | str) -> Column:
    return value(total(amounts))


def add(one: Column, other: Column) -> Column:
    """Add two amounts, ignoring nulls; return null if both are null."""
    summed = _make_amount(one["exact"] + other["exact"], one["rest"] + other["rest"])
    return when(one.isNull(), other).when(other.isNull(), one).otherwise(summed)


def multiply(amount: Column | str, count: Column) -> Column:
    """Multiply a single purchase's amount by `count`. The amount must not be null."""
    exact, residual = _parts(amount)
    scale = _PRICE_PLACES + _QUANTITY_PLACES
    return _make_amount(
        exact.cast(f"DECIMAL({_MAX_EXACT_DIGITS + scale}, {scale})")
        * count.cast("DECIMAL(13)"),
        residual * count,
    )


def round_to_cents(amount: Column | str) -> Column:
    """Round the amount to two decimal places, ties away from zero, and return a double."""
    return coalesce(_rounded_decimal(amount).cast("double"), value(amount))


def format_amount(amount: Column | str) -> Column:
    """Format the amount with two decimal places, rounded as in `round_to_cents`."""
    return coalesce(
        _rounded_decimal(amount).cast("string"), format_string("%.2f", value(amount))
    )


def _rounded_decimal(amount: Column | str) -> Column:
    exact, residual = _parts(amount)
    return F.round(
        when(residual == 0, exact).otherwise(
            try_add(exact, residual.try_cast(_DECIMAL_TYPE))
        ),
        2,
    )


def _make_amount(exact: Column, residual: Column) -> Column:
    return struct(
        exact.cast(_DECIMAL_TYPE).alias("exact"), residual.alias("rest")
    ).cast(MONEY_TYPE)


def _parts(amount: Column | str) -> tuple[Column, Column]:
    amount = col(amount) if isinstance(amount, str) else amount
    return amount["exact"], amount["rest"]


def _fits_decimal(number: Column, scale: int) -> Column:
    return (F.abs(number) < 10.0 ** (_MAX_EXACT_DIGITS - scale)) & (
        rint(number * 10**scale) / 10**scale == number
    )


def _to_decimal(number: Column, scale: int) -> Column:
    return number.try_cast(f"DECIMAL({_MAX_EXACT_DIGITS}, {scale})")
