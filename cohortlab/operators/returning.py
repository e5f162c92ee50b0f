"""When buyers come back, and which circumstances of the first order go with it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.ordering import purchase_order_key
from cohortlab.functions.timestamps import SECONDS_PER_DAY, days_between, month_label, parse_day_month_year, seconds_between
from cohortlab.operators.customers import PERSON, TS, anchor_value, customer_order_sequence
from cohortlab.operators.master import MONEY_SUM, distinct_orders

# Columns of the order fact whose value in the first order is tested.
ORDER_FACTORS = ("customer_state", "payment_types", "max_installments", "total_items", "review_score")
FACTORS = (*ORDER_FACTORS, "late_delivery")


def return_curve(valid: DataFrame) -> DataFrame:
    """Share of buyers who have returned by each day after their first order (Kaplan-Meier).

    A person who has not returned counts as waiting up to the anchor and no longer, so
    recent buyers do not pull the curve down. Orders without a readable time are left out.
    One row per day on which somebody returned.
    """
    orders = customer_order_sequence(valid.where(F.col(TS).isNotNull()))
    persons = orders.where("order_sequence <= 2").groupBy(PERSON).agg(
        F.min(TS).alias("first"), F.max("days_since_previous").alias("waited")
    )
    open_days = days_between(F.col("first"), anchor_value(valid))
    days = persons.select(
        F.floor(F.coalesce("waited", open_days)).cast("int").alias("days_since_first"), "waited"
    )
    per_day = days.groupBy("days_since_first").agg(
        F.count(F.lit(1)).alias("persons"), F.count("waited").alias("returned")
    )
    # One row per day of history from here on, so the windows need no partitions.
    later = Window.orderBy(F.desc("days_since_first"))
    earlier = Window.orderBy("days_since_first")
    at_risk = per_day.withColumn("at_risk", F.sum("persons").over(later)).where("returned > 0")
    still_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(earlier)
    return at_risk.select(
        "days_since_first", "at_risk", "returned", (100 * (1 - still_away)).alias("return_pct")
    )


def mature_first_orders(
    valid: DataFrame, shop_orders: DataFrame, columns: Sequence[str], min_days: int = 180
) -> DataFrame:
    """First orders of the persons who had ``min_days`` to come back, one row per person.

    Columns: ``is_repeat``, those of the order fact named in ``columns``, and ``late_delivery``: whether
    the order came on a later day than promised, NULL if either day is unknown.
    """
    first = F.min_by(F.struct("order_id", *columns), purchase_order_key(F.col(TS), F.col("order_id")))
    persons = valid.groupBy(PERSON).agg(
        F.min(TS).alias("since"), F.count("order_id").alias("num_orders"), first.alias("first")
    )
    waited = seconds_between(F.col("since"), anchor_value(valid))
    mature = persons.where(waited >= min_days * SECONDS_PER_DAY).select(
        (F.col("num_orders") > 1).alias("is_repeat"), "first.*"
    )
    return mature.join(late_deliveries(shop_orders), "order_id", "left").drop("delivered_ts")


def late_deliveries(shop_orders: DataFrame) -> DataFrame:
    """Each order's delivery time and whether its day is after the promised one."""
    times = ("order_delivered_customer_date", "order_estimated_delivery_date")
    delivered, promised = (parse_day_month_year(F.col(name)) for name in times)
    return distinct_orders(shop_orders, *times).select(
        "order_id", delivered.alias("delivered_ts"), (delivered.cast("date") > promised.cast("date")).alias("late_delivery")
    )


def churn_driver_tests(valid: DataFrame, shop_orders: DataFrame, min_days: int = 180) -> DataFrame:
    """Chi-square test of each circumstance of the first order against coming back.

    Only persons whose first order is at least ``min_days`` before the anchor are counted,
    and a person without a value is left out of that factor. ``effect_size`` is the root of
    chi-square per person. One row per factor; a factor that cannot be tested has NULLs.
    """
    known = mature_first_orders(valid, shop_orders, ORDER_FACTORS, min_days).withColumn(
        "review_score", F.rint("review_score")
    )
    values = [
        F.struct(F.lit(name).alias("factor"), F.col(name).cast("string").alias("value"))
        for name in FACTORS
    ]
    cells = (
        known.select("is_repeat", F.inline(F.array(*values)))
        .where(F.col("value").isNotNull())
        .groupBy("factor", "value")
        .agg(
            F.count(F.lit(1)).cast("double").alias("n"),
            F.count_if("is_repeat").cast("double").alias("repeat"),
        )
    )
    whole = Window.partitionBy("factor")  # one row per distinct value
    cells = cells.withColumns(
        {"all_n": F.sum("n").over(whole), "all_repeat": F.sum("repeat").over(whole)}
    )
    gap = F.col("repeat") - F.col("n") * F.col("all_repeat") / F.col("all_n")
    spread = F.col("n") * F.col("all_repeat") * (F.col("all_n") - F.col("all_repeat"))
    term = F.try_divide(gap * gap * F.col("all_n") * F.col("all_n"), spread)
    tests = cells.groupBy("factor").agg(
        F.sum("n").cast("long").alias("num_customers"),
        F.count(F.lit(1)).alias("num_values"),
        F.when(F.count(F.lit(1)) > 1, F.sum(term)).alias("chi_square"),
    )
    factors = valid.sparkSession.createDataFrame([(name,) for name in FACTORS], "factor string")
    return factors.join(tests, "factor", "left").select(
        "factor",
        F.coalesce("num_customers", F.lit(0)).alias("num_customers"),
        F.coalesce("num_values", F.lit(0)).alias("num_values"),
        "chi_square",
        F.sqrt(F.col("chi_square") / F.col("num_customers")).alias("effect_size"),
    )


#: What is compared between late-served and comparable buyers; all but the first tell how alike they are.
MEASURES = ("repeat", "order_revenue", "total_items", "max_installments")


def late_delivery_effect(valid: DataFrame, shop_orders: DataFrame, min_days: int = 180) -> DataFrame:
    """What a late first delivery does to coming back, among comparable buyers.

    Persons whose first order came late are compared with those served on time in the same
    state and month of purchase. One row per measure. ``late_all`` and ``on_time_all`` are means
    over everybody; ``late_matched`` is the mean of the ``num_matched`` late persons who have
    peers, ``on_time_matched`` that of their peers, each late person weighing the same. In the row
    ``repeat`` the last two differ by the effect, in the others by what imbalance is left.

    Persons never meet in a join: matched means follow from the sums of each state and month.
    """
    firsts = mature_first_orders(valid, shop_orders, ["customer_state", TS, *MEASURES[1:]], min_days)
    firsts = firsts.withColumn("repeat", F.col("is_repeat").cast("int"))
    values = [F.struct(F.lit(name).alias("measure"), F.col(name).cast(MONEY_SUM).alias("value")) for name in MEASURES]
    late = F.col("late_delivery")
    peers = (
        firsts.where(late.isNotNull())
        .select(late, "customer_state", month_label(F.col(TS)).alias("month"), F.inline(F.array(*values)))
        .where(F.col("value").isNotNull())
        .groupBy("measure", "customer_state", "month")
        .agg(
            F.count_if(late).alias("late"), F.count_if(~late).alias("on_time"),
            F.sum(F.when(late, F.col("value"))).cast("double").alias("late_sum"),
            F.sum(F.when(~late, F.col("value"))).cast("double").alias("on_time_sum"),
        )
    )
    matched = (F.col("late") > 0) & (F.col("on_time") > 0)
    late_matched = F.sum(F.when(matched, F.col("late")))
    means = peers.groupBy("measure").agg(
        F.try_divide(F.sum("late_sum"), F.sum("late")).alias("late_all"),
        F.try_divide(F.sum("on_time_sum"), F.sum("on_time")).alias("on_time_all"),
        F.coalesce(late_matched, F.lit(0)).alias("num_matched"),
        F.try_divide(F.sum(F.when(matched, F.col("late_sum"))), late_matched).alias("late_matched"),
        F.try_divide(
            F.sum(F.when(matched, F.col("late") * F.col("on_time_sum") / F.col("on_time"))), late_matched
        ).alias("on_time_matched"),
    )
    rows = valid.sparkSession.createDataFrame([(name,) for name in MEASURES], "measure string")
    return rows.join(means, "measure", "left").withColumn("num_matched", F.coalesce("num_matched", F.lit(0)))
