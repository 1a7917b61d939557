"""Money and ratio expressions.

Amounts are summed as exact decimals; ratios are doubles computed from the
decimal results, so a zero or NULL divisor gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored money: one row's amount. Results of sums use the wide type.
MONEY = "decimal(18,2)"
AMOUNT = "decimal(38,2)"


def money(col: Column | str) -> Column:
    """Cast a sum or product of amounts to the published decimal(38,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(AMOUNT)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL for a NULL or zero divisor."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))
