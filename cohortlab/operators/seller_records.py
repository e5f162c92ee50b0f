"""Each seller's record as it was known when an order was placed.

An as-of join without looking ahead: questions (orders) and facts (earlier orders, reviews,
deliveries) of a seller are put into one time line, and running totals of the facts answer the
questions. The time line is range-partitioned, so a seller with a tenth of all rows is no problem.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.timestamps import parse_day_month_year
from cohortlab.operators.customers import TS
from cohortlab.operators.returning import late_deliveries
from cohortlab.operators.sequence import running_sums
from cohortlab.plans.storage import materialize

FACTS = ("prior_orders", "prior_reviews", "prior_stars", "prior_deliveries", "prior_late")


def seller_record_at_order(
    valid: DataFrame, order_items: DataFrame, order_reviews: DataFrame, shop_orders: DataFrame
) -> DataFrame:
    """One row per valid order with a readable time and seller among its items.

    Counted is what was known strictly before the order's purchase time: the seller's earlier
    orders, their reviews from the time they were written, with the mean score, and their deliveries
    from the time they arrived, with the late ones among them. Nothing is known of an order
    before its own purchase. An order of several sellers counts for each.
    """
    sold = materialize(
        order_items.select("order_id", "seller_id").distinct()
        .join(valid.where(F.col(TS).isNotNull()).select("order_id", TS), "order_id")
    )

    def facts(rows: DataFrame, known: Column, **counts: Column) -> DataFrame:
        """Rows of the time line; at the same time, questions come before facts."""
        values = [counts.get(name, F.lit(0)).cast("long").alias(name) for name in FACTS]
        at = F.struct(F.greatest(known, F.col(TS)).alias("time"), F.lit(1).alias("turn"))
        return rows.where(known.isNotNull()).select("seller_id", F.lit(None).cast("string").alias("order_id"), at.alias("at"), *values)

    one = F.lit(1)
    reviews = order_reviews.select("order_id", "review_id", "review_score", "review_answer_timestamp").distinct()
    questions = sold.select(
        "seller_id", "order_id", F.struct(F.col(TS).alias("time"), F.lit(0).alias("turn")).alias("at"),
        *(F.lit(0).cast("long").alias(name) for name in FACTS),
    )
    line = (
        questions.union(facts(sold, F.col(TS), prior_orders=one))
        .union(facts(
            sold.join(reviews, "order_id"), parse_day_month_year(F.col("review_answer_timestamp")),
            prior_reviews=one, prior_stars=F.coalesce("review_score", F.lit(0)),
        ))
        .union(facts(
            sold.join(late_deliveries(shop_orders).where(F.col("late_delivery").isNotNull()), "order_id"),
            F.col("delivered_ts"), prior_deliveries=one, prior_late=F.col("late_delivery").cast("int"),
        ))
    )
    return running_sums(line, F.col("at"), "seller_id", FACTS).where(F.col("order_id").isNotNull()).select(
        "order_id", "seller_id", "prior_orders", "prior_reviews",
        F.try_divide("prior_stars", "prior_reviews").alias("prior_avg_score"),
        "prior_deliveries", "prior_late",
    )
