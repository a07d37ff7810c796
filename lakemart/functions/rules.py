"""Business rules as column expressions (evaluated JVM-side, inside codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stock status labels, from the lowest stock to the highest.
OUT_OF_STOCK, LOW_STOCK, IN_STOCK = "Out of Stock", "Low Stock", "In Stock"
# Customer value tiers, from the lowest lifetime value to the highest.
TIERS = ("low", "medium", "high")


def stock_status(stock: Column, low: int = 10) -> Column:
    """0 is Out of Stock; under ``low`` (negatives included) is Low Stock; else In Stock.

    A NULL stock falls through to In Stock.
    """
    return (F.when(stock == 0, OUT_OF_STOCK)
            .when(stock < low, LOW_STOCK)
            .otherwise(IN_STOCK))


def value_tier(lifetime_value: Column, bounds: tuple[float, float] = (500.0, 1500.0)) -> Column:
    """low under bounds[0]; medium up to under bounds[1]; otherwise (NULL too) high."""
    lo, hi = bounds
    return (F.when(lifetime_value < lo, "low")
            .when(lifetime_value < hi, "medium")
            .otherwise("high"))


def churn_label(days_since_last_order: Column, days: int = 60) -> Column:
    """1 when the last order is more than ``days`` days old, else 0 (NULL gives 0)."""
    return F.when(days_since_last_order > days, 1).otherwise(0).cast("int")


def order_count_tier(total_orders: Column) -> Column:
    """A fixed rule tier from order count: low up to 1, medium 2 to 4, else high."""
    return (F.when(total_orders <= 1, "low")
            .when(total_orders <= 4, "medium")
            .otherwise("high"))
