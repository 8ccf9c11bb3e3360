"""Money arithmetic.

Tables store amounts as doubles, but sums use integer cents in a high-precision decimal. Totals are
therefore exact and deterministic across partitioning, batching and retries. The rare amounts that
would overflow the decimal are summed separately as doubles.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, rint, signum, try_divide, when, zeroifnull
from pyspark.sql.window import WindowSpec

from cupel.functions.numbers import is_finite

CENTS_TYPE = "decimal(28,0)"
_CENTS_OVERFLOW_THRESHOLD = 1e26


def _round_to_cent(amount: Column) -> tuple[Column, Column]:
    """Round to cents using double arithmetic, and return the result and whether it is reliable.

    Decimal rounding formats and reparses each value, so it is reserved for the few amounts that
    are very large or close to a half-cent boundary.
    """
    scaled = amount * 100
    rounded_cents = rint(scaled)
    return rounded_cents, (F.abs(scaled - rounded_cents) < 0.49) & (
        F.abs(scaled) < 1e13
    )


def line_total(unit_price: Column, quantity: Column) -> Column:
    """Multiply price by an integer quantity, rounding HALF_UP to cents; null if either is null.

    The price is interpreted as its printed decimal value, so 1.005 times 3 is 3.02. It is cast to
    the largest scale that fits; at precision 27, multiplying by an int loses no digits.
    """
    rounded_cents, is_reliable = _round_to_cent(unit_price * quantity)
    exact_totals = (
        F.round(unit_price.try_cast(f"decimal(27,{scale})") * quantity, 2).cast(
            "double"
        )
        for scale in (27, 18, 8, 0)
    )
    fallback_total = coalesce(*exact_totals, unit_price * quantity)
    return when(is_reliable, rounded_cents.cast("bigint") / 100).otherwise(
        fallback_total
    )


@dataclass(frozen=True)
class Money:
    """An amount in exact ``cents``, with terms of 10**26 or more overflowing into ``excess``."""

    cents: Column
    excess: Column

    @classmethod
    def of(cls, amount: Column | str) -> Money:
        """Convert a double to integer cents, rounding HALF_UP. Non-finite values become null."""
        amount = F.col(amount) if isinstance(amount, str) else amount
        rounded_cents, is_reliable = _round_to_cent(amount)
        fits_decimal = F.abs(amount) < _CENTS_OVERFLOW_THRESHOLD
        finite = is_finite(amount)
        cents = (
            when(is_reliable, rounded_cents.cast("bigint").cast(CENTS_TYPE))
            .when(fits_decimal, (amount.cast("decimal(28,2)") * 100).cast(CENTS_TYPE))
            .when(finite, 0)
        )
        return cls(cents, when(fits_decimal, 0.0).when(finite, amount))

    @classmethod
    def named(cls, name: str) -> Money:
        """Reference the columns that :meth:`columns` produced for ``name``."""
        return cls(F.col(f"{name}_cents"), F.col(f"{name}_excess"))

    def columns(self, name: str) -> tuple[Column, Column]:
        return self.cents.alias(f"{name}_cents"), self.excess.alias(f"{name}_excess")

    def _map(self, func: Callable[[Column], Column]) -> Money:
        return Money(func(self.cents), func(self.excess))

    def sum(self, window: WindowSpec | None = None) -> Money:
        return self._map(lambda col: F.sum(col).over(window) if window else F.sum(col))

    def only_if(self, condition: Column) -> Money:
        return self._map(lambda col: when(condition, col))

    def or_zero(self) -> Money:
        return self._map(zeroifnull)

    def __mul__(self, count: Column) -> Money:
        return self._map(lambda col: col * count)

    def __sub__(self, other: Money) -> Money:
        return Money(self.cents - other.cents, self.excess - other.excess)

    def __truediv__(self, other: Money) -> Column:
        """Return the ratio of two amounts, or null if the divisor is 0."""
        return try_divide(
            *(money.cents + 100 * money.excess for money in (self, other))
        )

    def amount(self) -> Column:
        return (self.cents * Decimal("0.01")).cast("double") + self.excess

    def descending(self) -> list[Column]:
        """Return descending sort keys. Exact cents break ties between amounts equal as doubles."""
        return [self.amount().desc(), self.excess.desc(), self.cents.desc()]

    def mean(self, count: Column) -> Column:
        """Divide the amount by ``count``, rounding HALF_UP. Return null when ``count`` is 0.

        Rounding is based on the remainder. Rounding a decimal quotient would round twice, because
        the division itself keeps only six decimal places.
        """
        remainder = self.cents % count
        adjustment = when(
            F.abs(remainder) * 2 >= count, signum(self.cents).cast("int")
        ).otherwise(0)
        average = Money(
            (self.cents - remainder) / count + adjustment, self.excess / count
        )
        return when(count > 0, average.amount())


def revenue() -> Money:
    """Sum ``total_price`` over orders or silver rows."""
    return Money.of("total_price").sum()
