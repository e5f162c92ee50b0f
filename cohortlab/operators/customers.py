"""Per-person purchase history: first order, order counts and repeat buying.

A person is a ``customer_unique_id``; ``customer_id`` is only a per-order key. Every
analysis here reads the valid orders (``valid_orders``). Per-person figures are
aggregates, which Spark combines partially on the map side, so a person with an
enormous number of orders costs no more shuffle than one with a few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.arithmetic import HALF_EVEN, HALF_UP, percent
from cohortlab.functions.ordering import purchase_order_key
from cohortlab.functions.timestamps import SECONDS_PER_DAY, seconds_between
from cohortlab.operators.sequence import sequence_numbers

PERSON = "customer_unique_id"
TS = "order_purchase_ts"

ONE_TIME = "One-time"
REPEAT = "Repeat"


def _order_key() -> F.Column:
    return purchase_order_key(F.col(TS), F.col("order_id"))


def customer_orders(valid: DataFrame) -> DataFrame:
    """First purchase time and number of valid orders of each person.

    The order fact holds one row per order, so counting rows counts distinct orders.
    """
    return valid.groupBy(PERSON).agg(
        F.min(TS).alias("first_order_date"),
        F.count("order_id").alias("num_orders"),
    )


def _split(persons: DataFrame) -> DataFrame:
    kind = F.when(F.col("num_orders") == 1, ONE_TIME).otherwise(REPEAT)
    classes = persons.groupBy(kind.alias("customer_type")).agg(
        F.count(F.lit(1)).alias("num_customers")
    )
    everyone = F.sum("num_customers").over(Window.partitionBy())  # at most two rows
    return classes.select(
        "customer_type",
        "num_customers",
        percent(F.col("num_customers"), everyone, 2, HALF_UP).alias("pct_of_customers"),
    )


def repeat_split(valid: DataFrame) -> DataFrame:
    """One-time versus repeat buyers, with each class's share of all persons."""
    return _split(customer_orders(valid))


def analysis_anchor(valid: DataFrame) -> DataFrame:
    """One row: the latest valid purchase time, the data set's "today"."""
    return valid.agg(F.max(TS).alias("max_date"))


def anchor_value(valid: DataFrame) -> F.Column:
    """The anchor as a scalar subquery, evaluated once per query."""
    return analysis_anchor(valid).scalar()


def mature_customers(valid: DataFrame, min_days: int = 180) -> DataFrame:
    """Persons whose first order is at least ``min_days`` whole days before the anchor.

    Elapsed time is compared in whole seconds, so 179 days 23:59 is not enough.
    """
    anchor = anchor_value(valid)
    persons = customer_orders(valid)
    old_enough = seconds_between(F.col("first_order_date"), anchor) >= min_days * SECONDS_PER_DAY
    return persons.where(F.col("first_order_date").isNotNull() & old_enough)


def mature_repeat_split(valid: DataFrame, min_days: int = 180) -> DataFrame:
    """The repeat split among mature persons only."""
    return _split(mature_customers(valid, min_days))


def customer_order_sequence(valid: DataFrame) -> DataFrame:
    """Each valid order numbered within its person, with days since the previous one.

    Orders run by purchase time with unparsed times first, ties by ``order_id``.
    The numbering is range-partitioned (see ``sequence_numbers``), so a person with
    a huge history is spread over many tasks.
    """
    orders = valid.select("order_id", PERSON, TS)
    numbered = sequence_numbers(
        orders, _order_key(), group=PERSON, carry=[TS], seq_col="order_sequence"
    )
    gap = seconds_between(F.col(f"prev_{TS}"), F.col(TS)) / F.lit(SECONDS_PER_DAY)
    return numbered.select(
        "order_id",
        PERSON,
        TS,
        F.col("order_sequence").cast("int").alias("order_sequence"),
        F.when(F.col("order_sequence") > 1, gap).cast("double").alias("days_since_previous"),
    )


def time_to_second_order(sequence: DataFrame) -> DataFrame:
    """How many whole days repeat buyers waited for their second order."""
    seconds = sequence.where(
        (F.col("order_sequence") == 2) & F.col("days_since_previous").isNotNull()
    )
    buckets = seconds.groupBy(
        F.floor("days_since_previous").cast("int").alias("days_bucket")
    ).agg(F.count(F.lit(1)).alias("num_customers"))
    counted = F.sum("num_customers").over(Window.partitionBy())  # one row per day bucket
    return buckets.select(
        "days_bucket",
        "num_customers",
        percent(F.col("num_customers"), counted, 2, HALF_EVEN).alias("pct_of_repeat"),
    )


def first_order_state(valid: DataFrame) -> DataFrame:
    """Each person's state at their first valid order, and their order count."""
    return valid.groupBy(PERSON).agg(
        F.min_by("customer_state", _order_key()).alias("customer_state"),
        F.count("order_id").alias("num_orders"),
    )


def latest_order_state(valid: DataFrame) -> DataFrame:
    """Each person's state at their latest valid order (NULL times count earliest)."""
    return valid.groupBy(PERSON).agg(
        F.max_by("customer_state", _order_key()).alias("customer_state")
    )


def repeat_rate_by_state(valid: DataFrame) -> DataFrame:
    """Share of repeat buyers per state, each person in the state of the first order."""
    persons = first_order_state(valid)
    per_state = persons.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.count(F.when(F.col("num_orders") > 1, True)).alias("repeat_customers"),
    )
    return per_state.withColumn(
        "repeat_rate_pct",
        percent(F.col("repeat_customers"), F.col("num_customers"), 2, HALF_UP),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``valid``, the valid orders, and the raw tables.
# ---------------------------------------------------------------------------

CUSTOMER_ORDERS_SQL = """SELECT customer_unique_id, min(order_purchase_ts) AS first_order_date,
       count(DISTINCT order_id) AS num_orders
FROM valid GROUP BY customer_unique_id"""

_SPLIT_SELECT_SQL = """
SELECT customer_type, num_customers,
    ((2 * 10000 * num_customers + total) // (2 * total)) / 100.0 AS pct_of_customers
FROM (
    SELECT customer_type, count(*) AS num_customers, sum(count(*)) OVER () AS total
    FROM (SELECT CASE WHEN num_orders = 1 THEN 'One-time' ELSE 'Repeat' END AS customer_type
          FROM persons)
    GROUP BY customer_type
)"""

REPEAT_SPLIT_SQL = f"""WITH persons AS (SELECT customer_unique_id, count(DISTINCT order_id) AS num_orders
            FROM valid GROUP BY customer_unique_id)
{_SPLIT_SELECT_SQL}"""

REPEAT_SHARE_SQL = (
    f"SELECT customer_type, pct_of_customers FROM ({REPEAT_SPLIT_SQL})"
)

ANALYSIS_ANCHOR_SQL = "SELECT max(order_purchase_ts) AS max_date FROM valid"

MATURE_CUSTOMERS_SQL = """WITH persons AS (SELECT customer_unique_id, min(order_purchase_ts) AS first_order_date,
                   count(DISTINCT order_id) AS num_orders
            FROM valid GROUP BY customer_unique_id)
SELECT * FROM persons
WHERE first_order_date IS NOT NULL
  AND date_diff('second', first_order_date, (SELECT max(order_purchase_ts) FROM valid))
      >= 180 * 86400"""

MATURE_REPEAT_SPLIT_SQL = f"""WITH persons AS (
    SELECT * FROM (SELECT customer_unique_id, min(order_purchase_ts) AS first_order_date,
                          count(DISTINCT order_id) AS num_orders
                   FROM valid GROUP BY customer_unique_id)
    WHERE first_order_date IS NOT NULL
      AND date_diff('second', first_order_date, (SELECT max(order_purchase_ts) FROM valid))
          >= 180 * 86400)
{_SPLIT_SELECT_SQL}"""

CUSTOMER_ORDER_SEQUENCE_SQL = """WITH numbered AS (
    SELECT order_id, customer_unique_id, order_purchase_ts,
        row_number() OVER w AS order_sequence,
        lag(order_purchase_ts) OVER w AS prev_ts
    FROM valid
    WINDOW w AS (PARTITION BY customer_unique_id
                 ORDER BY order_purchase_ts ASC NULLS FIRST, order_id)
)
SELECT order_id, customer_unique_id, order_purchase_ts, order_sequence::INTEGER AS order_sequence,
    CASE WHEN order_sequence > 1
         THEN date_diff('second', prev_ts, order_purchase_ts) / 86400.0 END AS days_since_previous
FROM numbered"""

TIME_TO_SECOND_ORDER_SQL = """WITH numbered AS (
    SELECT order_purchase_ts,
        row_number() OVER w AS order_sequence,
        lag(order_purchase_ts) OVER w AS prev_ts
    FROM valid
    WINDOW w AS (PARTITION BY customer_unique_id
                 ORDER BY order_purchase_ts ASC NULLS FIRST, order_id)
),
buckets AS (
    SELECT (date_diff('second', prev_ts, order_purchase_ts) // 86400)::INTEGER AS days_bucket,
           count(*) AS num_customers
    FROM numbered
    WHERE order_sequence = 2 AND prev_ts IS NOT NULL AND order_purchase_ts IS NOT NULL
    GROUP BY 1
),
shares AS (
    SELECT days_bucket, num_customers, 10000 * num_customers AS n,
           sum(num_customers) OVER () AS d
    FROM buckets
)
SELECT days_bucket, num_customers,
    (CASE WHEN 2 * (n % d) > d OR (2 * (n % d) = d AND (n // d) % 2 = 1)
          THEN n // d + 1 ELSE n // d END) / 100.0 AS pct_of_repeat
FROM shares"""

REPEAT_RATE_BY_STATE_SQL = """WITH ranked AS (
    SELECT customer_unique_id, customer_state,
        row_number() OVER (PARTITION BY customer_unique_id
                           ORDER BY order_purchase_ts ASC NULLS FIRST, order_id) AS rn,
        count(*) OVER (PARTITION BY customer_unique_id) AS num_orders
    FROM valid
),
per_state AS (
    SELECT customer_state, count(*) AS num_customers,
           count(*) FILTER (WHERE num_orders > 1) AS repeat_customers
    FROM ranked WHERE rn = 1 GROUP BY customer_state
)
SELECT customer_state, num_customers, repeat_customers,
    ((2 * 10000 * repeat_customers + num_customers) // (2 * num_customers)) / 100.0
        AS repeat_rate_pct
FROM per_state"""
