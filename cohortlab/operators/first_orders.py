"""What a person's first order says about a second purchase: products, sellers, payment
types and instalments, freight, review text and delivery.

Each person's first valid order is picked by an aggregate (``min_by`` over the
purchase-order key), which combines partially, so no person's history is gathered in
one task. Only the first orders, one per person, are then joined to their items or
delivery times. The product join is keyed by ``product_id``, and products follow a
skewed popularity, so that join relies on AQE's skew-join split. The category
translation is joined by name. It is one row per category, so the join never fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.arithmetic import HALF_EVEN, cents, percent
from cohortlab.functions.ordering import purchase_order_key
from cohortlab.functions.timestamps import parse_day_month_year
from cohortlab.operators.customers import PERSON, TS
from cohortlab.operators.master import distinct_orders

# Delivery classes of a first order, by its customer delivery date against the estimate.
ON_TIME = "on time"
LATE = "late"
NOT_DELIVERED = "not delivered"
UNKNOWN = "unknown"

# Review classes of a first order, by whether any of its reviews has a written message.
COMMENTED = "commented"
RATED_ONLY = "rated only"
NO_REVIEW = "no review"

# Edges, in percent, of the freight-share bands of a first order.
FREIGHT_SHARE_EDGES: tuple[int, ...] = (10, 20, 30)


def first_orders(valid: DataFrame) -> DataFrame:
    """Each person's first valid order id with a 0/1 repeat flag."""
    key = purchase_order_key(F.col(TS), F.col("order_id"))
    persons = valid.groupBy(PERSON).agg(
        F.min_by("order_id", key).alias("order_id"),
        F.count("order_id").alias("total_orders"),
    )
    return persons.select(
        PERSON, "order_id", (F.col("total_orders") > 1).cast("int").alias("is_repeat")
    )


def _repeat_rates(persons: DataFrame, group: str) -> DataFrame:
    groups = persons.groupBy(group).agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.sum("is_repeat").cast("long").alias("repeat_customers"),
    )
    return groups.withColumn(
        "repeat_rate_pct",
        percent(F.col("repeat_customers"), F.col("num_customers"), 2, HALF_EVEN),
    )


def _first_order_value(valid: DataFrame, column: str) -> DataFrame:
    """Each person's repeat flag with ``column`` of their first valid order."""
    key = purchase_order_key(F.col(TS), F.col("order_id"))
    persons = valid.groupBy(PERSON).agg(
        F.min_by(column, key).alias(column),
        F.count("order_id").alias("total_orders"),
    )
    return persons.select(
        PERSON, column, (F.col("total_orders") > 1).cast("int").alias("is_repeat")
    )


def first_order_payment_types(valid: DataFrame) -> DataFrame:
    """Each person's repeat flag with the payment type set of their first valid order.

    ``payment_types`` is the order fact's sorted, comma-joined set; NULL when the
    first order has no payment rows.
    """
    return _first_order_value(valid, "payment_types")


def payment_type_repeat_rate(payments: DataFrame) -> DataFrame:
    """Repeat-purchase rate of persons per payment type set of their first order."""
    return _repeat_rates(payments, "payment_types").orderBy(
        F.desc("num_customers"), F.asc_nulls_last("payment_types")
    )


def first_order_installments(valid: DataFrame) -> DataFrame:
    """Each person's repeat flag with the most instalments of their first valid order.

    NULL when the first order has no payment rows.
    """
    return _first_order_value(valid, "max_installments")


def installments_repeat_rate(installments: DataFrame) -> DataFrame:
    """Repeat-purchase rate of persons per instalment count of their first order."""
    return _repeat_rates(installments, "max_installments").orderBy(
        F.asc_nulls_last("max_installments")
    )


def first_order_categories(
    valid: DataFrame, order_items: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """One row per person and product category found in their first valid order.

    The category is its English name where a translation exists, else its local
    name; a product without a category (or missing from ``products``) gives NULL.
    A person whose first order has no items has no row.
    """
    firsts = first_orders(valid)
    items = order_items.select("order_id", "product_id").join(firsts, "order_id")
    named = items.join(
        products.select("product_id", "product_category_name"), "product_id", "left"
    ).join(
        translation.select("product_category_name", "product_category_name_english"),
        "product_category_name",
        "left",
    )
    category = F.coalesce("product_category_name_english", "product_category_name")
    return named.select(PERSON, "is_repeat", category.alias("product_category")).distinct()


def category_repeat_rate(categories: DataFrame) -> DataFrame:
    """Repeat-purchase rate of persons per category of their first order, largest first.

    A person whose first order spans several categories counts once in each.
    """
    return _repeat_rates(categories, "product_category").orderBy(
        F.desc("num_customers"), F.asc_nulls_last("product_category")
    )


def first_order_sellers(valid: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per person and seller of an item in their first valid order."""
    firsts = first_orders(valid)
    items = order_items.select("order_id", "seller_id").join(firsts, "order_id")
    return items.select(PERSON, "is_repeat", "seller_id").distinct()


def seller_repeat_rate(first_sellers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Repeat-purchase rate of the persons each seller served first, largest first.

    One seller can hold a large share of the items; its persons are counted by a
    partial aggregate, so the seller's rows never gather in one task. A seller
    missing from ``sellers`` keeps a NULL state.
    """
    rates = _repeat_rates(first_sellers, "seller_id")
    return (
        rates.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .select("seller_id", "seller_state", "num_customers", "repeat_customers", "repeat_rate_pct")
        .orderBy(F.desc("num_customers"), "seller_id")
    )


def first_order_review_text(valid: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Each person's first valid order classed by the text of its reviews.

    ``commented`` when a review of the order has a message with a visible character,
    ``rated only`` when it has reviews but no such message, and ``no review``
    otherwise. Reviews are reduced to one flag per order (combining map-side) before
    the join, so the free text never crosses the network.
    """
    firsts = first_orders(valid)
    visible = F.when(F.col("review_comment_message").rlike(r"\S"), 1).otherwise(0)
    texts = order_reviews.select("order_id", visible.alias("visible")).groupBy("order_id").agg(
        F.max("visible").alias("has_text")
    )
    classed = (
        F.when(F.col("has_text").isNull(), NO_REVIEW)
        .when(F.col("has_text") == 1, COMMENTED)
        .otherwise(RATED_ONLY)
    )
    return firsts.join(texts, "order_id", "left").select(
        PERSON, "order_id", "is_repeat", classed.alias("review_comment")
    )


def review_text_repeat_rate(review_texts: DataFrame) -> DataFrame:
    """Repeat-purchase rate of persons by whether their first order's review has text."""
    return _repeat_rates(review_texts, "review_comment").orderBy("review_comment")


def _freight_bands(edges: tuple[int, ...]) -> list[str]:
    labels = [f"under {edges[0]}%"]
    labels += [f"{lo}% to {hi}%" for lo, hi in zip(edges, edges[1:])]
    return labels + [f"{edges[-1]}% and over"]


def first_order_freight_share(
    valid: DataFrame, order_items: DataFrame, edges: tuple[int, ...] = FREIGHT_SHARE_EDGES
) -> DataFrame:
    """Each person's first valid order with the band of freight in its item revenue.

    The share is freight over price plus freight, both over the items where both are
    present, and is compared against the band edges in whole cents, so a share on
    an edge falls exactly into the higher band. An order without such items, or
    with zero revenue, is ``unknown``. ``band_rank`` numbers the bands in order.
    """
    firsts = first_orders(valid)
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    items = order_items.select("order_id", "order_item_id", "price", "freight_value").dropDuplicates(
        ["order_id", "order_item_id"]
    )
    per_order = items.groupBy("order_id").agg(
        F.sum(F.when(both, cents(F.col("freight_value")))).alias("freight_cents"),
        F.sum(F.when(both, cents(F.col("price") + F.col("freight_value")))).alias("revenue_cents"),
    )
    labels = _freight_bands(edges)
    freight, total = F.col("freight_cents") * 100, F.col("revenue_cents")
    band = F.when(total.isNull() | (total == 0), F.lit(UNKNOWN))
    rank = F.when(total.isNull() | (total == 0), F.lit(len(labels) + 1))
    for i, edge in enumerate(edges):
        band = band.when(freight < total * edge, labels[i])
        rank = rank.when(freight < total * edge, i + 1)
    band, rank = band.otherwise(labels[-1]), rank.otherwise(len(labels))
    return firsts.join(per_order, "order_id", "left").select(
        PERSON, "order_id", "is_repeat", band.alias("freight_share_band"), rank.alias("band_rank")
    )


def freight_share_repeat_rate(shares: DataFrame) -> DataFrame:
    """Repeat-purchase rate of persons per freight-share band of their first order."""
    rates = shares.groupBy("freight_share_band", "band_rank").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.sum("is_repeat").cast("long").alias("repeat_customers"),
    )
    return (
        rates.orderBy("band_rank")
        .select(
            "freight_share_band",
            "num_customers",
            "repeat_customers",
            percent(F.col("repeat_customers"), F.col("num_customers"), 2, HALF_EVEN).alias(
                "repeat_rate_pct"
            ),
        )
    )


def order_deliveries(shop_orders: DataFrame) -> DataFrame:
    """Each distinct order's delivery class against its estimate, and days late.

    ``late`` when the customer received it on a later calendar day than estimated,
    ``on time`` otherwise, ``not delivered`` when no delivery date is recorded, and
    ``unknown`` when either date cannot be read.
    """
    times = distinct_orders(
        shop_orders, "order_delivered_customer_date", "order_estimated_delivery_date"
    )
    delivered_text = F.col("order_delivered_customer_date")
    delivered = F.to_date(parse_day_month_year(delivered_text))
    estimated = F.to_date(parse_day_month_year(F.col("order_estimated_delivery_date")))
    status = (
        F.when(delivered_text.isNull(), NOT_DELIVERED)
        .when(delivered.isNull() | estimated.isNull(), UNKNOWN)
        .when(delivered > estimated, LATE)
        .otherwise(ON_TIME)
    )
    days_late = F.when(delivered > estimated, F.datediff(delivered, estimated))
    return times.select(
        "order_id", status.alias("delivery_status"), days_late.alias("days_late")
    )


def first_order_delivery(valid: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Each person's first valid order classed by its delivery (``order_deliveries``)."""
    firsts = first_orders(valid)
    joined = firsts.join(order_deliveries(shop_orders), "order_id", "left")
    return joined.select(PERSON, "order_id", "is_repeat", "delivery_status", "days_late")


def delivery_repeat_rate(deliveries: DataFrame) -> DataFrame:
    """Repeat-purchase rate of persons per delivery class of their first order."""
    return _repeat_rates(deliveries, "delivery_status").orderBy("delivery_status")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``valid``, the valid orders, and the raw tables.
# ---------------------------------------------------------------------------

_HALF_EVEN_SQL = (
    "(CASE WHEN 2 * ({n} % {d}) > {d} OR (2 * ({n} % {d}) = {d} AND ({n} // {d}) % 2 = 1) "
    "THEN {n} // {d} + 1 ELSE {n} // {d} END)"
)

# Positional DD-MM-YYYY[ HH:MM] text to a timestamp in DuckDB SQL; @T@ stands for the column.
TIMESTAMP_SQL = """CASE
    WHEN length(@T@) = 10
        AND regexp_full_match(substr(@T@, 1, 2), '[0-9]{2}')
        AND regexp_full_match(substr(@T@, 4, 2), '[0-9]{2}')
        AND regexp_full_match(substr(@T@, 7, 4), '[0-9]{4}')
    THEN try_strptime(substr(@T@, 7, 4) || '-' || substr(@T@, 4, 2) || '-' || substr(@T@, 1, 2),
                      '%Y-%m-%d')
    WHEN length(@T@) >= 16
        AND regexp_full_match(substr(@T@, 1, 2), '[0-9]{2}')
        AND regexp_full_match(substr(@T@, 4, 2), '[0-9]{2}')
        AND regexp_full_match(substr(@T@, 7, 4), '[0-9]{4}')
        AND regexp_full_match(substr(@T@, 12, 2), '[0-9]{2}')
        AND regexp_full_match(substr(@T@, 15, 2), '[0-9]{2}')
    THEN try_strptime(substr(@T@, 7, 4) || '-' || substr(@T@, 4, 2) || '-' || substr(@T@, 1, 2)
                      || ' ' || substr(@T@, 12, 2) || ':' || substr(@T@, 15, 2),
                      '%Y-%m-%d %H:%M')
END"""

# The same text to a date.
DATE_SQL = "CAST(" + TIMESTAMP_SQL + " AS DATE)"

FIRST_ORDERS_CTES_SQL = """ranked AS (
    SELECT customer_unique_id, order_id,
        row_number() OVER (PARTITION BY customer_unique_id
                           ORDER BY order_purchase_ts ASC NULLS FIRST, order_id) AS rn,
        count(*) OVER (PARTITION BY customer_unique_id) AS total_orders
    FROM valid
),
firsts AS (
    SELECT customer_unique_id, order_id, (total_orders > 1)::INTEGER AS is_repeat
    FROM ranked WHERE rn = 1
)"""

_RATE_SQL = _HALF_EVEN_SQL.format(n="(10000 * repeat_customers)", d="num_customers")

CATEGORY_REPEAT_RATE_SQL = f"""WITH {FIRST_ORDERS_CTES_SQL},
cats AS (
    SELECT DISTINCT f.customer_unique_id, f.is_repeat,
        coalesce(t.product_category_name_english, p.product_category_name) AS product_category
    FROM firsts f
    JOIN order_items i ON i.order_id = f.order_id
    LEFT JOIN products p ON p.product_id = i.product_id
    LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
),
groups AS (
    SELECT product_category, count(*) AS num_customers,
        sum(is_repeat)::BIGINT AS repeat_customers
    FROM cats GROUP BY product_category
)
SELECT *, {_RATE_SQL} / 100.0 AS repeat_rate_pct
FROM groups ORDER BY num_customers DESC, product_category NULLS LAST"""

SELLER_REPEAT_RATE_SQL = f"""WITH {FIRST_ORDERS_CTES_SQL},
pairs AS (
    SELECT DISTINCT f.customer_unique_id, f.is_repeat, i.seller_id
    FROM firsts f JOIN order_items i ON i.order_id = f.order_id
),
groups AS (
    SELECT seller_id, count(*) AS num_customers, sum(is_repeat)::BIGINT AS repeat_customers
    FROM pairs GROUP BY seller_id
)
SELECT g.seller_id, s.seller_state, g.num_customers, g.repeat_customers,
    {_RATE_SQL} / 100.0 AS repeat_rate_pct
FROM groups g LEFT JOIN sellers s ON s.seller_id = g.seller_id
ORDER BY num_customers DESC, seller_id"""

INSTALLMENTS_REPEAT_RATE_SQL = f"""WITH {FIRST_ORDERS_CTES_SQL},
groups AS (
    SELECT v.max_installments, count(*) AS num_customers,
        sum(f.is_repeat)::BIGINT AS repeat_customers
    FROM firsts f JOIN valid v ON v.order_id = f.order_id
    GROUP BY v.max_installments
)
SELECT *, {_RATE_SQL} / 100.0 AS repeat_rate_pct
FROM groups ORDER BY max_installments NULLS LAST"""

PAYMENT_TYPE_REPEAT_RATE_SQL = f"""WITH {FIRST_ORDERS_CTES_SQL},
groups AS (
    SELECT v.payment_types, count(*) AS num_customers,
        sum(f.is_repeat)::BIGINT AS repeat_customers
    FROM firsts f JOIN valid v ON v.order_id = f.order_id
    GROUP BY v.payment_types
)
SELECT *, {_RATE_SQL} / 100.0 AS repeat_rate_pct
FROM groups ORDER BY num_customers DESC, payment_types NULLS LAST"""

REVIEW_TEXT_REPEAT_RATE_SQL = f"""WITH {FIRST_ORDERS_CTES_SQL},
texts AS (
    SELECT order_id,
        max(CASE WHEN regexp_matches(review_comment_message, '\\S') THEN 1 ELSE 0 END) AS has_text
    FROM order_reviews GROUP BY order_id
),
classed AS (
    SELECT f.is_repeat,
        CASE WHEN t.order_id IS NULL THEN 'no review'
             WHEN t.has_text = 1 THEN 'commented'
             ELSE 'rated only' END AS review_comment
    FROM firsts f LEFT JOIN texts t ON t.order_id = f.order_id
),
groups AS (
    SELECT review_comment, count(*) AS num_customers,
        sum(is_repeat)::BIGINT AS repeat_customers
    FROM classed GROUP BY review_comment
)
SELECT *, {_RATE_SQL} / 100.0 AS repeat_rate_pct FROM groups ORDER BY review_comment"""

FREIGHT_SHARE_REPEAT_RATE_SQL = f"""WITH {FIRST_ORDERS_CTES_SQL},
per_order AS (
    SELECT order_id,
        sum(CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL
                 THEN (freight_value * 100)::BIGINT END) AS f,
        sum(CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL
                 THEN ((price + freight_value) * 100)::BIGINT END) AS t
    FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_items)
    GROUP BY order_id
),
banded AS (
    SELECT f.is_repeat,
        CASE WHEN p.t IS NULL OR p.t = 0 THEN 5
             WHEN 100 * p.f < 10 * p.t THEN 1
             WHEN 100 * p.f < 20 * p.t THEN 2
             WHEN 100 * p.f < 30 * p.t THEN 3
             ELSE 4 END AS band_rank
    FROM firsts f LEFT JOIN per_order p ON p.order_id = f.order_id
),
groups AS (
    SELECT band_rank, count(*) AS num_customers, sum(is_repeat)::BIGINT AS repeat_customers
    FROM banded GROUP BY band_rank
)
SELECT CASE band_rank WHEN 1 THEN 'under 10%' WHEN 2 THEN '10% to 20%' WHEN 3 THEN '20% to 30%'
                      WHEN 4 THEN '30% and over' ELSE 'unknown' END AS freight_share_band,
    num_customers, repeat_customers, {_RATE_SQL} / 100.0 AS repeat_rate_pct
FROM groups ORDER BY band_rank"""

DELIVERY_REPEAT_RATE_SQL = f"""WITH {FIRST_ORDERS_CTES_SQL},
times AS (
    SELECT DISTINCT order_id, order_delivered_customer_date AS d,
        order_estimated_delivery_date AS e
    FROM shop_orders
),
dated AS (
    SELECT f.is_repeat, t.d, {DATE_SQL.replace("@T@", "t.d")} AS dd,
        {DATE_SQL.replace("@T@", "t.e")} AS ed
    FROM firsts f LEFT JOIN times t ON t.order_id = f.order_id
),
classed AS (
    SELECT is_repeat,
        CASE WHEN d IS NULL THEN 'not delivered'
             WHEN dd IS NULL OR ed IS NULL THEN 'unknown'
             WHEN dd > ed THEN 'late'
             ELSE 'on time' END AS delivery_status
    FROM dated
),
groups AS (
    SELECT delivery_status, count(*) AS num_customers,
        sum(is_repeat)::BIGINT AS repeat_customers
    FROM classed GROUP BY delivery_status
)
SELECT *, {_RATE_SQL} / 100.0 AS repeat_rate_pct FROM groups ORDER BY delivery_status"""
