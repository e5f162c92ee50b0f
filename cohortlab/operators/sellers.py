"""Seller reports: how reliably each seller delivers, and hands over, the orders it ships.

An order counts once for every seller with an item in it. The item rows are reduced
to distinct (order, seller) pairs, which combines map-side, before they meet the
per-order delivery classes on ``order_id``. One seller can hold a large share of the
items, so its pairs are counted by a partial aggregate and never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.arithmetic import HALF_EVEN, percent, rounded_ratio
from cohortlab.functions.timestamps import SECONDS_PER_DAY, parse_day_month_year, seconds_between
from cohortlab.operators import first_orders
from cohortlab.operators.customers import TS
from cohortlab.operators.first_orders import LATE, ON_TIME, order_deliveries
from cohortlab.operators.master import distinct_orders


def seller_late_delivery_share(
    valid: DataFrame, order_items: DataFrame, shop_orders: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Per seller: valid orders shipped, orders delivered, late deliveries and their share.

    The share is of the delivered orders whose dates can be read. It is NULL for a
    seller with none. Sellers are listed by late share, highest first.
    """
    deliveries = order_deliveries(shop_orders).join(valid.select("order_id"), "order_id", "left_semi")
    pairs = order_items.select("order_id", "seller_id").distinct().join(deliveries, "order_id")
    status = F.col("delivery_status")
    counts = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count(F.when(status.isin(LATE, ON_TIME), 1)).alias("delivered_orders"),
        F.count(F.when(status == LATE, 1)).alias("late_orders"),
    )
    share = percent(F.col("late_orders"), F.col("delivered_orders"), 2, HALF_EVEN)
    return (
        counts.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .select(
            "seller_id",
            "seller_state",
            "total_orders",
            "delivered_orders",
            "late_orders",
            share.alias("late_share_pct"),
        )
        .orderBy(F.desc_nulls_last("late_share_pct"), F.desc("delivered_orders"), "seller_id")
    )


def seller_late_handover_share(
    valid: DataFrame, order_items: DataFrame, shop_orders: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Per seller: valid orders handed to the carrier, late hand-overs and their share.

    A seller's deadline in an order is the earliest shipping limit of its items
    there. The hand-over is late when the carrier received the order after that
    deadline, to the minute. Orders with no carrier date, or with a date or deadline
    that cannot be read, are not counted. Sellers are listed by late share, highest
    first.
    """
    carrier = distinct_orders(shop_orders, "order_delivered_carrier_date").join(
        valid.select("order_id"), "order_id", "left_semi"
    )
    handed = carrier.select(
        "order_id", parse_day_month_year(F.col("order_delivered_carrier_date")).alias("carrier_ts")
    ).where(F.col("carrier_ts").isNotNull())
    items = order_items.select("order_id", "order_item_id", "seller_id", "shipping_limit_date").distinct()
    deadlines = items.groupBy("order_id", "seller_id").agg(
        F.min(parse_day_month_year(F.col("shipping_limit_date"))).alias("deadline")
    )
    pairs = deadlines.where(F.col("deadline").isNotNull()).join(handed, "order_id")
    counts = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("handed_over_orders"),
        F.count(F.when(F.col("carrier_ts") > F.col("deadline"), 1)).alias("late_handovers"),
    )
    share = percent(F.col("late_handovers"), F.col("handed_over_orders"), 2, HALF_EVEN)
    return (
        counts.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .select(
            "seller_id",
            "seller_state",
            "handed_over_orders",
            "late_handovers",
            share.alias("late_handover_pct"),
        )
        .orderBy(F.desc("late_handover_pct"), F.desc("handed_over_orders"), "seller_id")
    )


def seller_response_time(valid: DataFrame, order_items: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Per seller: mean and median days from purchase to the carrier hand-over.

    Orders without a readable purchase or hand-over time are not counted. A hand-over
    before the purchase counts with negative days. Both figures are exact, rounded half to
    even to one decimal. The median counts orders per distinct waiting time, which are whole
    minutes, so a seller with very many orders needs no more memory than the minutes waited.
    """
    handed = distinct_orders(shop_orders, "order_delivered_carrier_date").select(
        "order_id", parse_day_month_year(F.col("order_delivered_carrier_date")).alias("handed")
    )
    waits = valid.join(handed, "order_id").select(
        "order_id", seconds_between(F.col(TS), F.col("handed")).alias("seconds")
    )
    pairs = order_items.select("order_id", "seller_id").distinct().join(
        waits.where(F.col("seconds").isNotNull()), "order_id"
    )
    sums = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("num_orders"),
        F.sum("seconds").alias("seconds"),
        (2 * F.percentile("seconds", F.lit(0.5))).cast("long").alias("twice_median"),
    )
    return sums.select(
        "seller_id",
        "num_orders",
        rounded_ratio(F.col("seconds"), F.col("num_orders") * SECONDS_PER_DAY, 1, HALF_EVEN).alias("mean_days"),
        rounded_ratio(F.col("twice_median"), F.lit(2 * SECONDS_PER_DAY), 1, HALF_EVEN).alias("median_days"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``valid``, the valid orders, and the raw tables.
# ---------------------------------------------------------------------------

_HALF_EVEN_SQL = (
    "(CASE WHEN 2 * ({n} % {d}) > {d} OR (2 * ({n} % {d}) = {d} AND ({n} // {d}) % 2 = 1) "
    "THEN {n} // {d} + 1 ELSE {n} // {d} END)"
)

_DATE_SQL = first_orders.DATE_SQL

SELLER_LATE_DELIVERY_SHARE_SQL = f"""WITH times AS (
    SELECT DISTINCT order_id, order_delivered_customer_date AS d,
        order_estimated_delivery_date AS e
    FROM shop_orders
),
classed AS (
    SELECT order_id,
        CASE WHEN d IS NULL THEN 'not delivered'
             WHEN {_DATE_SQL.replace("@T@", "d")} IS NULL
                  OR {_DATE_SQL.replace("@T@", "e")} IS NULL THEN 'unknown'
             WHEN {_DATE_SQL.replace("@T@", "d")} > {_DATE_SQL.replace("@T@", "e")} THEN 'late'
             ELSE 'on time' END AS status
    FROM times WHERE order_id IN (SELECT order_id FROM valid)
),
pairs AS (
    SELECT DISTINCT i.order_id, i.seller_id, c.status
    FROM order_items i JOIN classed c ON c.order_id = i.order_id
),
counts AS (
    SELECT seller_id, count(*) AS total_orders,
        count(*) FILTER (WHERE status IN ('late', 'on time')) AS delivered_orders,
        count(*) FILTER (WHERE status = 'late') AS late_orders
    FROM pairs GROUP BY seller_id
)
SELECT c.seller_id, s.seller_state, c.total_orders, c.delivered_orders, c.late_orders,
    CASE WHEN delivered_orders > 0
         THEN {_HALF_EVEN_SQL.format(n="(10000 * late_orders)", d="delivered_orders")} / 100.0
    END AS late_share_pct
FROM counts c LEFT JOIN sellers s ON s.seller_id = c.seller_id"""

_TS_SQL = first_orders.TIMESTAMP_SQL

SELLER_LATE_HANDOVER_SHARE_SQL = f"""WITH handed AS (
    SELECT order_id, {_TS_SQL.replace("@T@", "c")} AS carrier_ts
    FROM (SELECT DISTINCT order_id, order_delivered_carrier_date AS c FROM shop_orders)
    WHERE order_id IN (SELECT order_id FROM valid)
),
deadlines AS (
    SELECT order_id, seller_id, min({_TS_SQL.replace("@T@", "shipping_limit_date")}) AS deadline
    FROM (SELECT DISTINCT order_id, order_item_id, seller_id, shipping_limit_date FROM order_items)
    GROUP BY order_id, seller_id
),
counts AS (
    SELECT d.seller_id, count(*) AS handed_over_orders,
        count(*) FILTER (WHERE h.carrier_ts > d.deadline) AS late_handovers
    FROM deadlines d JOIN handed h ON h.order_id = d.order_id
    WHERE d.deadline IS NOT NULL AND h.carrier_ts IS NOT NULL
    GROUP BY d.seller_id
)
SELECT c.seller_id, s.seller_state, c.handed_over_orders, c.late_handovers,
    {_HALF_EVEN_SQL.format(n="(10000 * late_handovers)", d="handed_over_orders")} / 100.0
        AS late_handover_pct
FROM counts c LEFT JOIN sellers s ON s.seller_id = c.seller_id"""
