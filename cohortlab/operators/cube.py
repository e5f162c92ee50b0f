"""Orders, buyers and revenue by month, state and product category, with every subtotal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.timestamps import month_label
from cohortlab.operators.customers import PERSON, TS
from cohortlab.operators.master import MONEY_SUM

DIMENSIONS = {"month": "order_month", "state": "customer_state", "category": "product_category_name"}


def _splits(rows: DataFrame, splits: Sequence[Sequence[str]]) -> DataFrame:
    """One row per split and combination of its dimensions, from rows that count an order once.

    The first aggregate has one row per buyer, so the second counts buyers without a distinct.
    """
    keys = list(DIMENSIONS.values())
    sets = [[DIMENSIONS[name] for name in split] + [PERSON] for split in splits]
    buyers = rows.groupingSets(sets, *keys, PERSON).agg(
        F.grouping_id().alias("grouping"), F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    # Each bit of the grouping says that a column is summed up; the last one is the buyer's.
    names = {
        sum(2 ** (3 - k) for k, name in enumerate(DIMENSIONS) if name not in split): ",".join(split) or "all"
        for split in splits
    }
    label = F.coalesce(*(F.when(F.col("grouping") == bits, name) for bits, name in names.items()))
    return buyers.groupBy(label.alias("split_by"), *keys).agg(
        F.sum("orders").alias("total_orders"),
        F.count(F.lit(1)).alias("unique_customers"),
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
    )


def revenue_cube(valid: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct orders, distinct buyers and exact revenue for every choice of the three dimensions.

    ``split_by`` names the dimensions of a row, such as ``month,state`` or ``all``; the columns of the others are
    NULL. A NULL within a named dimension is a value of its own. An order without items counts once,
    without category and revenue. An order of several categories counts in each of them, but once in
    totals without category, which therefore come from the orders and not from their items.
    """
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    revenue = F.sum(F.when(both, F.col("price") + F.col("freight_value")))
    by_category = (
        order_items.select("order_id", "order_item_id", "product_id", "price", "freight_value").distinct()
        .join(products.select("product_id", "product_category_name"), "product_id", "left")
        .groupBy("order_id", "product_category_name").agg(revenue.cast(MONEY_SUM).alias("revenue"))
    )
    orders = valid.select(
        "order_id", PERSON, month_label(F.col(TS)).alias("order_month"), "customer_state",
        F.col("order_revenue").alias("revenue"),
    )
    whole = orders.withColumn("product_category_name", F.lit(None).cast("string"))
    parts = orders.drop("revenue").join(by_category, "order_id", "left")
    return _splits(whole, [("month", "state"), ("month",), ("state",), ()]).union(
        _splits(parts, [("month", "state", "category"), ("month", "category"), ("state", "category"), ("category",)])
    )
