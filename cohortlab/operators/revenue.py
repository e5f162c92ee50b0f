"""Monthly revenue reports over the valid orders.

Revenue is summed exactly as whole cents; the mean order value divides that exact sum
by the number of orders that have revenue (orders without items count as orders but
not in the mean) and rounds half away from zero.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.arithmetic import HALF_EVEN, HALF_UP, cents, money_mean, percent
from cohortlab.functions.ordering import purchase_order_key
from cohortlab.functions.timestamps import month_label
from cohortlab.operators.customers import PERSON, TS
from cohortlab.operators.master import MONEY_SUM

MONTHLY_COLUMNS = (
    "order_month",
    "total_orders",
    "unique_customers",
    "total_revenue",
    "avg_order_value",
)


def _monthly(valid: DataFrame, *keys: str) -> DataFrame:
    grouped = valid.select(
        month_label(F.col(TS)).alias("order_month"),
        *keys,
        "order_id",
        PERSON,
        cents(F.col("order_revenue")).alias("revenue_cents"),
    ).groupBy("order_month", *keys)
    sums = grouped.agg(
        F.count("order_id").alias("total_orders"),
        F.count_distinct(PERSON).alias("unique_customers"),
        F.sum("revenue_cents").alias("cents"),
        F.count("revenue_cents").alias("with_revenue"),
    )
    return monthly_figures(sums, *keys)


def monthly_figures(sums: DataFrame, *keys: str) -> DataFrame:
    """The report's columns from each month's orders, buyers, ``cents`` and orders ``with_revenue``."""
    return sums.select(
        "order_month",
        *keys,
        "total_orders",
        "unique_customers",
        (F.col("cents") / F.lit(100)).cast("double").alias("total_revenue"),
        money_mean(F.col("cents"), F.col("with_revenue"), 2, HALF_UP).alias("avg_order_value"),
    )


def monthly_revenue(valid: DataFrame) -> DataFrame:
    """Per ``YYYY-MM`` month: orders, distinct buyers, revenue and mean order value.

    Orders whose time did not parse form one row with a NULL month.
    """
    return _monthly(valid).orderBy("order_month")


def category_monthly_revenue(
    valid: DataFrame, order_items: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Per month and product category: orders, items and item revenue of the valid orders.

    The category is its English name where a translation exists, else its local
    name, and NULL for a product without a category or missing from ``products``.
    Revenue counts the items whose price and freight are both present. An order
    with items in several categories counts once in each. Products follow a skewed
    popularity, so the join on ``product_id`` relies on AQE's skew-join split.
    """
    items = order_items.select(
        "order_id", "order_item_id", "product_id", "price", "freight_value"
    ).distinct()
    months = valid.select("order_id", month_label(F.col(TS)).alias("order_month"))
    named = (
        items.join(months, "order_id")
        .join(products.select("product_id", "product_category_name"), "product_id", "left")
        .join(
            translation.select("product_category_name", "product_category_name_english"),
            "product_category_name",
            "left",
        )
    )
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    category = F.coalesce("product_category_name_english", "product_category_name")
    sums = named.groupBy("order_month", category.alias("product_category")).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items"),
        F.sum(F.when(both, cents(F.col("price") + F.col("freight_value")))).alias("cents"),
    )
    return sums.select(
        "order_month",
        "product_category",
        "total_orders",
        "total_items",
        (F.col("cents") / F.lit(100)).cast("double").alias("total_revenue"),
    ).orderBy("order_month", F.desc("total_revenue"), "product_category")


def seller_state_revenue(valid: DataFrame, order_items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per month and seller state: orders, items and item revenue of the valid orders.

    Revenue counts the items whose price and freight are both present, as the order
    fact does, so the states of a month add up to that month's revenue. An order
    whose items ship from several states counts once in each of them. The item rows
    meet the sellers on ``seller_id``, where one seller can hold a large share of the
    items; AQE splits that key's partition of the join. Repeated item rows are exact
    copies and are dropped with a plain ``distinct``, which combines map-side.
    """
    items = order_items.select(
        "order_id", "order_item_id", "seller_id", "price", "freight_value"
    ).distinct()
    months = valid.select("order_id", month_label(F.col(TS)).alias("order_month"))
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    joined = items.join(months, "order_id").join(
        sellers.select("seller_id", "seller_state"), "seller_id", "left"
    )
    sums = joined.groupBy("order_month", "seller_state").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items"),
        F.sum(F.when(both, cents(F.col("price") + F.col("freight_value")))).alias("cents"),
    )
    return sums.select(
        "order_month",
        "seller_state",
        "total_orders",
        "total_items",
        (F.col("cents") / F.lit(100)).cast("double").alias("total_revenue"),
    ).orderBy("order_month", "seller_state")


def monthly_revenue_by_state(valid: DataFrame) -> DataFrame:
    """The monthly trend split by the state on each order's customer row."""
    return _monthly(valid, "customer_state")


def revenue_trend(monthly: DataFrame, exclude_months: Iterable[str] = ()) -> DataFrame:
    """Monthly revenue for the trend chart, minus the listed months.

    The NULL month is kept: only listed months are removed.
    """
    months = list(exclude_months)
    out = monthly.select("order_month", "total_revenue")
    if months:
        out = out.where(F.col("order_month").isNull() | ~F.col("order_month").isin(*months))
    return out


def monthly_new_vs_repeat_revenue(valid: DataFrame) -> DataFrame:
    """Each month's orders and revenue split into persons' first and repeat orders.

    Orders are summed per person and month, and a person's months are gathered into one row
    that also tells the first order, so the orders are read once and meet nothing in a join.
    """
    key = purchase_order_key(F.col(TS), F.col("order_id"))
    monthly = valid.groupBy(PERSON, month_label(F.col(TS)).alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_revenue").alias("priced"),
        F.sum("order_revenue").alias("spent"),
        F.min(F.struct(key.alias("key"), "order_revenue")).alias("earliest"),
    )
    persons = monthly.groupBy(PERSON).agg(
        F.min("earliest.key").alias("first"), F.collect_list(F.struct(*monthly.columns[1:])).alias("months")
    )
    began = F.col("earliest.key") == F.col("first")
    revenue = F.col("earliest.order_revenue")
    months = (
        persons.select("first", F.inline("months"))
        .groupBy("order_month")
        .agg(
            F.count_if(began).alias("first_orders"),
            (F.sum("orders") - F.count_if(began)).alias("repeat_orders"),
            F.sum(F.when(began, revenue)).alias("first_sum"),
            F.sum("spent").alias("all_sum"),
            (F.sum("priced") - F.count(F.when(began, revenue))).alias("repeat_priced"),
        )
    )
    rest = F.col("all_sum") - F.coalesce("first_sum", F.lit(0))
    months = months.select(
        "order_month",
        "first_orders",
        "repeat_orders",
        F.col("first_sum").cast(MONEY_SUM).alias("first_revenue"),
        F.when(F.col("repeat_priced") > 0, rest).cast(MONEY_SUM).alias("repeat_revenue"),
    )
    both = F.coalesce(cents(F.col("first_revenue")), F.lit(0)) + F.coalesce(
        cents(F.col("repeat_revenue")), F.lit(0)
    )
    return months.withColumn(
        "repeat_revenue_pct", percent(cents(F.col("repeat_revenue")), both, 2, HALF_EVEN)
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``valid``, the valid orders, and the raw tables.
# ---------------------------------------------------------------------------

_MONTHLY_BODY_SQL = """
SELECT order_month, {keys} total_orders, unique_customers,
    cents / 100.0 AS total_revenue,
    ((2 * cents + with_revenue) // (2 * with_revenue)) / 100.0 AS avg_order_value
FROM (
    SELECT strftime(order_purchase_ts, '%Y-%m') AS order_month, {keys}
        count(DISTINCT order_id) AS total_orders,
        count(DISTINCT customer_unique_id) AS unique_customers,
        sum((order_revenue * 100)::BIGINT) AS cents,
        count(order_revenue) AS with_revenue
    FROM valid GROUP BY ALL
)"""

MONTHLY_REVENUE_SQL = f"{_MONTHLY_BODY_SQL.format(keys='')}"
MONTHLY_REVENUE_BY_STATE_SQL = (
    f"{_MONTHLY_BODY_SQL.format(keys='customer_state,')}"
)
REVENUE_TREND_SQL = (
    f"WITH monthly AS ({_MONTHLY_BODY_SQL.format(keys='')}) "
    "SELECT order_month, total_revenue FROM monthly"
)

SELLER_STATE_REVENUE_SQL = """WITH items AS (SELECT DISTINCT order_id, order_item_id, seller_id, price, freight_value FROM order_items),
joined AS (
    SELECT strftime(v.order_purchase_ts, '%Y-%m') AS order_month, s.seller_state, i.order_id,
        CASE WHEN i.price IS NOT NULL AND i.freight_value IS NOT NULL
             THEN ((i.price + i.freight_value) * 100)::BIGINT END AS c
    FROM valid v
    JOIN items i ON i.order_id = v.order_id
    LEFT JOIN sellers s ON s.seller_id = i.seller_id
)
SELECT order_month, seller_state, count(DISTINCT order_id) AS total_orders,
    count(*) AS total_items, sum(c) / 100.0 AS total_revenue
FROM joined GROUP BY ALL ORDER BY order_month, seller_state"""

CATEGORY_MONTHLY_REVENUE_SQL = """WITH items AS (
    SELECT DISTINCT order_id, order_item_id, product_id, price, freight_value FROM order_items
),
joined AS (
    SELECT strftime(v.order_purchase_ts, '%Y-%m') AS order_month,
        coalesce(t.product_category_name_english, p.product_category_name) AS product_category,
        i.order_id,
        CASE WHEN i.price IS NOT NULL AND i.freight_value IS NOT NULL
             THEN ((i.price + i.freight_value) * 100)::BIGINT END AS c
    FROM valid v
    JOIN items i ON i.order_id = v.order_id
    LEFT JOIN products p ON p.product_id = i.product_id
    LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
)
SELECT order_month, product_category, count(DISTINCT order_id) AS total_orders,
    count(*) AS total_items, sum(c) / 100.0 AS total_revenue
FROM joined GROUP BY ALL"""

MONTHLY_NEW_VS_REPEAT_REVENUE_SQL = """WITH numbered AS (
    SELECT order_purchase_ts, order_revenue,
        row_number() OVER (PARTITION BY customer_unique_id
                           ORDER BY order_purchase_ts ASC NULLS FIRST, order_id) AS seq
    FROM valid
),
months AS (
    SELECT strftime(order_purchase_ts, '%Y-%m') AS order_month,
        count(*) FILTER (WHERE seq = 1) AS first_orders,
        count(*) FILTER (WHERE seq > 1) AS repeat_orders,
        sum(order_revenue) FILTER (WHERE seq = 1) AS first_revenue,
        sum(order_revenue) FILTER (WHERE seq > 1) AS repeat_revenue
    FROM numbered GROUP BY 1
),
shares AS (
    SELECT *, (10000 * repeat_revenue * 100)::BIGINT AS n,
        ((coalesce(first_revenue, 0) + coalesce(repeat_revenue, 0)) * 100)::BIGINT AS d
    FROM months
)
SELECT order_month, first_orders, repeat_orders, first_revenue, repeat_revenue,
    CASE WHEN d > 0 THEN
        (CASE WHEN 2 * (n % d) > d OR (2 * (n % d) = d AND (n // d) % 2 = 1)
              THEN n // d + 1 ELSE n // d END) / 100.0 END AS repeat_revenue_pct
FROM shares"""
