"""Buyers that months, or categories, have in common, from small stored summaries.

Each month and each category keeps a theta sketch of its buyers. Sketches are stored once and then
united and intersected, so any two groups can be compared without reading the orders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.timestamps import month_label
from cohortlab.operators.baskets import order_categories
from cohortlab.operators.customers import PERSON, TS

#: Hashes kept per group, as a power of two: a standard error of 0.4%, and exact counts up to half as many.
SKETCH_BITS = 16


def buyer_sketches(valid: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """(dimension, name, buyers): a sketch of the distinct buyers of each month and category."""
    months = valid.select(F.lit("month").alias("dimension"), month_label(F.col(TS)).alias("name"), PERSON)
    categories = (
        order_categories(valid, order_items, products).join(valid.select("order_id", PERSON), "order_id")
        .select(F.lit("category"), "product_category_name", PERSON)
    )
    return (
        months.union(categories).where(F.col("name").isNotNull())
        .groupBy("dimension", "name").agg(F.theta_sketch_agg(PERSON, SKETCH_BITS).alias("buyers"))
    )


def shared_buyers(sketches: DataFrame) -> DataFrame:
    """For any two groups of a dimension: their estimated buyers, and how many bought in both.

    The error of the shared buyers is a share of the buyers of either group, so little overlap
    between large groups is known less well. One row per pair, as the report asks for; the number of
    groups does not grow with the orders.
    """
    one, other = (
        sketches.select("dimension", F.col("name").alias(f"group_{k}"), F.col("buyers").alias(f"sketch_{k}"))
        for k in "ab"
    )
    return one.join(other, "dimension").where(F.col("group_a") < F.col("group_b")).select(
        "dimension", "group_a", "group_b",
        F.theta_sketch_estimate("sketch_a").cast("double").alias("buyers_a"),
        F.theta_sketch_estimate("sketch_b").cast("double").alias("buyers_b"),
        F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).cast("double").alias("shared_buyers"),
    )
