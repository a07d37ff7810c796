"""Money arithmetic: sums of floating-point amounts computed exactly.

Amounts arrive as doubles. Summing doubles depends on the order of additions,
which changes with partitioning, and can tip a comparison against a
threshold (a 500.00 lifetime value read as 499.99999999). Casting each amount
to a decimal first makes every sum exact and order-independent; the result is
returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(24,6)"


def as_money(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum as a double; NULLs skipped, NULL when all are NULL."""
    return F.sum(as_money(c)).cast("double")
