"""What buyers put into one order, and which way they go from order to order.

Both reports mine frequent patterns with Spark's distributed algorithms: FP-growth for sets
bought together and PrefixSpan for sequences. They grow patterns from frequent parts only, so a
large basket is never spread out into all its pairs.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.ordering import purchase_order_key
from cohortlab.operators.customers import PERSON, TS
from cohortlab.plans.storage import materialize


def order_products(valid: DataFrame, order_items: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of the valid orders."""
    return order_items.select("order_id", "product_id").distinct().join(valid.select("order_id"), "order_id")


def order_categories(valid: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (order_id, product_category_name) of the valid orders, where it is known.

    Products follow a skewed popularity; adaptive execution splits the join's large keys.
    """
    named = products.where(F.col("product_category_name").isNotNull()).select("product_id", "product_category_name")
    return (
        order_products(valid, order_items).join(named, "product_id").select("order_id", "product_category_name").distinct()
    )


def frequent_sets(baskets: DataFrame, min_orders: int) -> DataFrame:
    """(items, num_orders, lift) of all sets of two or more values that ``min_orders`` orders share.

    ``baskets`` has distinct rows of an order id and a value. ``lift`` is the share of orders with the
    whole set over the product of the shares with each value.
    """
    order, value = baskets.columns
    baskets = materialize(baskets)
    orders = baskets.select(F.count_distinct(order)).first()[0]
    common = materialize(
        baskets.groupBy(value).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    )
    several = materialize(
        baskets.join(common, value).groupBy(order).agg(F.collect_list(value).alias("items")).where(F.size("items") > 1)
    )
    count = several.count()
    if count < min_orders:
        return baskets.sparkSession.createDataFrame([], "items array<string>, num_orders bigint, lift double")
    # Half an order less keeps the share from being rounded up to one order more.
    miner = FPGrowth(itemsCol="items", minSupport=(min_orders - 0.5) / count)
    found = materialize(
        miner.fit(several).freqItemsets.where(F.size("items") > 1)
        .select(F.array_sort("items").alias("items"), F.col("freq").alias("num_orders"))
    )
    expected = (
        found.select("items", F.explode("items").alias(value)).join(common, value)
        .groupBy("items").agg(F.product(F.col("n") / orders).alias("chance"))
    )
    return found.join(expected, "items").select(
        "items", "num_orders", (F.col("num_orders") / orders / F.col("chance")).alias("lift")
    )


def bought_together(
    valid: DataFrame, order_items: DataFrame, products: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Products, and product categories, that at least ``min_orders`` valid orders have in common.

    One row per ``kind`` (``product`` or ``category``) and set. A lift above 1 means that buyers combine
    the values more often than chance would.
    """
    kinds = {
        "product": order_products(valid, order_items),
        "category": order_categories(valid, order_items, products),
    }
    sets = [
        frequent_sets(baskets, min_orders).select(F.lit(kind).alias("kind"), "items", "num_orders", "lift")
        for kind, baskets in kinds.items()
    ]
    return sets[0].union(sets[1])


def category_paths(
    valid: DataFrame, order_items: DataFrame, products: DataFrame, one_in: int = 200
) -> DataFrame:
    """Sequences of product categories that returning buyers follow from order to order.

    A person follows a path if each of its categories is in a later order than the one before;
    other orders may lie between. Returned are the paths of two or more steps that at least one in
    ``one_in`` returning buyers, and at least two of them, follow. Orders without a known category
    are passed over, and who has fewer than two others does not count.
    """
    key = purchase_order_key(F.col(TS), F.col("order_id"))
    orders = (
        order_categories(valid, order_items, products)
        .groupBy("order_id").agg(F.collect_list("product_category_name").alias("categories"))
        .join(valid.select("order_id", PERSON, key.alias("key")), "order_id")
    )
    histories = materialize(
        orders.groupBy(PERSON).agg(F.array_sort(F.collect_list(F.struct("key", "categories"))).alias("orders"))
        .where(F.size("orders") > 1)
        .select(F.col("orders.categories").alias("sequence"))
    )
    known = histories.agg(F.count(F.lit(1)), F.max(F.size("sequence"))).first()
    persons, longest = known[0], known[1] or 0
    least = max(2, -(-persons // one_in))
    if persons < least:
        return valid.sparkSession.createDataFrame([], "path array<string>, num_customers bigint, pct_of_customers double")
    miner = PrefixSpan(minSupport=(least - 0.5) / persons, maxPatternLength=longest)
    single_steps = (F.size("sequence") > 1) & F.forall("sequence", lambda step: F.size(step) == 1)
    return (
        miner.findFrequentSequentialPatterns(histories).where(single_steps)
        .select(
            F.flatten("sequence").alias("path"), F.col("freq").alias("num_customers"),
            (100 * F.col("freq") / persons).alias("pct_of_customers"),
        )
    )
