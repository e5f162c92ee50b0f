"""Orders whose payments do not match their items, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.master import MONEY_SUM


def reconcile_payments(master: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per master order that fails a check, with the first reason that applies.

    - ``not_paid``: it has items, but no payment is known.
    - ``paid_without_items``: money was paid, but it has no items.
    - ``price_missing``: an item lacks its price or freight, so its revenue is not known.
    - ``amount_differs``: what was paid is not exactly the revenue.

    ``difference`` is paid minus revenue, either counted as 0 if missing. Orders of every status are
    looked at; one with neither items nor money paid is in order.
    """
    incomplete = (
        order_items.where(F.col("price").isNull() | F.col("freight_value").isNull())
        .select(F.col("order_id").alias("incomplete_id")).distinct()
    )
    paid, revenue, items = F.col("total_paid"), F.col("order_revenue"), F.col("total_items")
    reason = (
        F.when(items.isNotNull() & paid.isNull(), "not_paid")
        .when(items.isNull() & (paid != 0), "paid_without_items")
        .when(F.col("incomplete_id").isNotNull(), "price_missing")
        .when(items.isNotNull() & ~paid.eqNullSafe(revenue), "amount_differs")
    )
    nothing = F.lit(0).cast(MONEY_SUM)
    return (
        master.join(incomplete, F.col("order_id") == F.col("incomplete_id"), "left")
        .select(
            "order_id", "order_status", reason.alias("reason"), "order_revenue", "total_paid",
            (F.coalesce(paid, nothing) - F.coalesce(revenue, nothing)).cast(MONEY_SUM).alias("difference"),
        )
        .where(F.col("reason").isNotNull())
    )
