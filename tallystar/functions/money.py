"""Exact monetary arithmetic. Amounts are decimals, so totals do not depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.schemas import MONEY

_HALF_CENT = Decimal("0.005")
_HALF_CENTS_PER_UNIT = 200


def line_amount(qty_col: str = "qty", unit_cost_col: str = "unitcost") -> Column:
    """Multiply quantity by unit price without rounding; null if either is null."""
    return F.col(qty_col) * F.col(unit_cost_col)


def round_to_cents(amount: Column) -> Column:
    """Round to cents, with ties away from zero (HALF_UP)."""
    return amount.cast(MONEY)


def round_to_cents_or_zero(amount: Column) -> Column:
    """Round to cents, treating null as 0."""
    return round_to_cents(F.coalesce(amount, F.lit(0)))


def mean_rounded_to_cents(total: Column, count: Column) -> Column:
    """Return the exact mean rounded to cents, or null if the count is 0.

    Decimal division would round to six places first, which turns 0.0049996 into 0.01. Truncating
    the quotient to half cents keeps enough precision while avoiding this double rounding.
    """
    half_cents = (total * _HALF_CENTS_PER_UNIT).cast("bigint")
    mean_half_cents = F.when(count > 0, F.call_function("div", half_cents, count))
    return round_to_cents(mean_half_cents * F.lit(_HALF_CENT))


def share(amount: Column, total: Column) -> Column:
    """Return ``amount / total`` at full double precision, or null if the total is 0."""
    return F.try_divide(amount.cast("double"), total.cast("double"))
