"""Does the review a person gave their first order predict a second purchase?

The first order is picked by an aggregate (``min_by`` over the purchase-order key),
not by numbering every order: the aggregate combines partially, so no person's
history is gathered in one task. The first order is picked before missing reviews
are dropped, so a person whose first order has no review is left out even if a later
order has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.arithmetic import HALF_EVEN, percent, rounded_ratio
from cohortlab.functions.ordering import purchase_order_key
from cohortlab.operators.customers import PERSON, TS


def first_order_reviews(valid: DataFrame) -> DataFrame:
    """Whole-star review of each person's first valid order, order count, repeat flag.

    Mean scores round half to even: 2.5 gives 2, 3.5 and 4.5 give 4.
    """
    key = purchase_order_key(F.col(TS), F.col("order_id"))
    persons = valid.groupBy(PERSON).agg(
        F.min_by("review_score", key).alias("first_score"),
        F.count("order_id").alias("total_orders"),
    )
    return persons.where(F.col("first_score").isNotNull()).select(
        PERSON,
        F.rint("first_score").cast("int").alias("first_review_score"),
        "total_orders",
        (F.col("total_orders") > 1).cast("int").alias("is_repeat"),
    )


def repeat_rate_by_review(firsts: DataFrame) -> DataFrame:
    """Repeat-purchase rate per first-order star rating."""
    groups = firsts.groupBy("first_review_score").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.sum("is_repeat").cast("long").alias("repeat_customers"),
    )
    return groups.withColumn(
        "repeat_rate_pct",
        percent(F.col("repeat_customers"), F.col("num_customers"), 2, HALF_EVEN),
    ).orderBy("first_review_score")


def review_by_customer_type(firsts: DataFrame) -> DataFrame:
    """Mean (already whole-star) first review of one-time (0) and repeat (1) buyers."""
    groups = firsts.groupBy("is_repeat").agg(
        F.sum("first_review_score").alias("stars"), F.count(F.lit(1)).alias("n")
    )
    return groups.select(
        "is_repeat",
        rounded_ratio(F.col("stars"), F.col("n"), 2, HALF_EVEN).alias("avg_first_review_score"),
    ).orderBy("is_repeat")


def review_repeat_rates(rates: DataFrame) -> DataFrame:
    """Repeat rate per star rating, for the dashboard chart."""
    return rates.select("first_review_score", "repeat_rate_pct")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``valid``, the valid orders, and the raw tables.
# ---------------------------------------------------------------------------

_HALF_EVEN_SQL = (
    "(CASE WHEN 2 * ({n} % {d}) > {d} OR (2 * ({n} % {d}) = {d} AND ({n} // {d}) % 2 = 1) "
    "THEN {n} // {d} + 1 ELSE {n} // {d} END)"
)

FIRSTS_CTES_SQL = """ranked AS (
    SELECT customer_unique_id, review_score,
        row_number() OVER (PARTITION BY customer_unique_id
                           ORDER BY order_purchase_ts ASC NULLS FIRST, order_id) AS rn,
        count(*) OVER (PARTITION BY customer_unique_id) AS total_orders
    FROM valid
),
firsts AS (
    SELECT customer_unique_id, round_even(review_score, 0)::INTEGER AS first_review_score,
        total_orders, (total_orders > 1)::INTEGER AS is_repeat
    FROM ranked WHERE rn = 1 AND review_score IS NOT NULL
)"""

FIRST_ORDER_REVIEWS_SQL = f"WITH {FIRSTS_CTES_SQL} SELECT * FROM firsts"

REPEAT_RATE_BY_REVIEW_SQL = f"""WITH {FIRSTS_CTES_SQL},
groups AS (
    SELECT first_review_score, count(*) AS num_customers,
        sum(is_repeat)::BIGINT AS repeat_customers
    FROM firsts GROUP BY first_review_score
)
SELECT *, {_HALF_EVEN_SQL.format(n="(10000 * repeat_customers)", d="num_customers")} / 100.0
    AS repeat_rate_pct
FROM groups ORDER BY first_review_score"""

REVIEW_BY_CUSTOMER_TYPE_SQL = f"""WITH {FIRSTS_CTES_SQL},
groups AS (SELECT is_repeat, sum(first_review_score)::BIGINT AS s, count(*) AS n
           FROM firsts GROUP BY is_repeat)
SELECT is_repeat, {_HALF_EVEN_SQL.format(n="(100 * s)", d="n")} / 100.0 AS avg_first_review_score
FROM groups ORDER BY is_repeat"""

REVIEW_REPEAT_RATES_SQL = f"""WITH {FIRSTS_CTES_SQL},
groups AS (
    SELECT first_review_score, count(*) AS num_customers,
        sum(is_repeat)::BIGINT AS repeat_customers
    FROM firsts GROUP BY first_review_score
)
SELECT first_review_score,
    {_HALF_EVEN_SQL.format(n="(10000 * repeat_customers)", d="num_customers")} / 100.0
        AS repeat_rate_pct
FROM groups"""
