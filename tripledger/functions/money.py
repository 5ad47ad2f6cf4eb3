"""Money aggregates that give the same answer under any partitioning.

A plain ``sum`` of doubles depends on the order in which partial sums are
combined, so the same data can give different last digits on different
clusters.  Here every amount that is a whole number of cents is summed as a
64-bit count of cents, which is exact and as fast as a plain sum; any other
amount is summed as a decimal with ten fractional digits, also exact.  The
two totals are turned into a double once, at the end.

Aggregations done in two levels (per key, then per group) carry both partial
totals (``money_partials``) and combine them in the last level
(``money_total``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.functions._cols import as_col

MONEY_DECIMAL = "decimal(28,10)"

# Cent counts up to 2**53 convert to and from double without loss.
_MAX_EXACT_CENTS = float(2**53)


def _cents(x: Column) -> Column:
    return F.rint(x * F.lit(100.0))


def finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def whole_cents(x: Column) -> Column:
    """True when the double ``x`` is exactly the amount of a whole number of cents."""
    cents = _cents(x)
    return finite(x) & (F.abs(cents) < F.lit(_MAX_EXACT_CENTS)) & (cents / F.lit(100.0) == x)


def money_partials(c, name: str) -> dict[str, Column]:
    """Mergeable partial totals of a money column: whole cents, other amounts
    that a decimal holds exactly, and all the rest as doubles: amounts too
    small or too large for it, and NaN or infinite values, which propagate."""
    x = as_col(c)
    whole = whole_cents(x)
    fits = finite(x) & F.coalesce(x.try_cast(MONEY_DECIMAL).cast("double") == x, F.lit(False))
    return {
        f"{name}_cents": F.sum(F.when(whole, _cents(x).cast("long"))),
        f"{name}_other": F.sum(F.when(fits & ~whole, x.try_cast(MONEY_DECIMAL))),
        f"{name}_special": F.sum(F.when(~fits & ~whole, x)),
    }


def combine(cents: Column, other: Column, special: Column) -> Column:
    """A double total from the partial totals; NULL if all are NULL."""
    return F.when(
        cents.isNotNull() | other.isNotNull() | special.isNotNull(),
        F.coalesce(cents, F.lit(0)) / F.lit(100.0)
        + F.coalesce(other.cast("double"), F.lit(0.0))
        + F.coalesce(special, F.lit(0.0)),
    )


def money_total(name: str) -> Column:
    """Aggregate: merge partial totals made by ``money_partials(_, name)`` into a double."""
    return combine(F.sum(f"{name}_cents"), F.sum(f"{name}_other"), F.sum(f"{name}_special"))


def exact_sum(c) -> Column:
    """Aggregate: the sum of the non-NULL values of ``c`` as a double; NULL if there are none."""
    parts = list(money_partials(c, "_").values())
    return combine(*parts)


def exact_mean(total: Column, count: Column) -> Column:
    """Mean from an exact total and a count; NULL when the count is 0."""
    return F.when(count > 0, total / count)
