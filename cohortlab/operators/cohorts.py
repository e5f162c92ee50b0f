"""Acquisition cohorts and month-by-month retention.

A person's cohort is the calendar month of their first parsed valid purchase; they
are "active" at offset ``k`` if they bought in exactly the k-th calendar month after
it (31 December to 1 January is offset 1). Per-person month sets are gathered with
``collect_set``: its size is bounded by the number of months in the history, not by
how many orders a person placed, and it combines partially before the shuffle.
Everything after that is keyed by (cohort, offset), a table of a few thousand rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.arithmetic import HALF_EVEN, money_mean, percent, rounded_ratio
from cohortlab.functions.ordering import purchase_order_key
from cohortlab.functions.timestamps import month_index, month_start
from cohortlab.operators.customers import PERSON, TS
from cohortlab.operators.master import MONEY_SUM

# Offsets shown by the wide reports unless the caller asks for others.
DEFAULT_OFFSETS: tuple[int, ...] = tuple(range(13))


def _offset(order_month: F.Column, cohort_month: F.Column) -> F.Column:
    return (month_index(order_month) - month_index(cohort_month)).cast("int")


def person_months(valid: DataFrame) -> DataFrame:
    """Per person: the set of months with a parsed valid purchase, and the first
    order's state (earliest time, ties by smaller ``order_id``)."""
    parsed = valid.where(F.col(TS).isNotNull())
    return parsed.groupBy(PERSON).agg(
        F.collect_set(month_start(F.col(TS))).alias("months"),
        F.min_by("customer_state", purchase_order_key(F.col(TS), F.col("order_id"))).alias(
            "first_state"
        ),
    )


def cohort_activity(valid: DataFrame) -> DataFrame:
    """One row per person and active month, with the offset from their first month."""
    months = person_months(valid)
    exploded = months.select(
        PERSON,
        F.array_min("months").alias("cohort_month"),
        F.explode("months").alias("order_month"),
    )
    return exploded.withColumn(
        "month_number", _offset(F.col("order_month"), F.col("cohort_month"))
    )


def cohort_counts(activity: DataFrame) -> DataFrame:
    """Active persons per (cohort month, offset); activity rows are already distinct."""
    return activity.groupBy("cohort_month", "month_number").agg(
        F.count(F.lit(1)).alias("num_customers")
    )


def observed_offsets(counts: DataFrame) -> list[int]:
    """The distinct offsets present (a handful of small integers)."""
    return sorted(r[0] for r in counts.select("month_number").distinct().collect())


def _wide(long: DataFrame, value: str, offsets: Sequence[int]) -> DataFrame:
    cells = [F.max(F.when(F.col("month_number") == k, F.col(value))).alias(str(k)) for k in offsets]
    return long.groupBy("cohort_month").agg(*cells)


def cohort_count_matrix(counts: DataFrame, offsets: Sequence[int] | None = None) -> DataFrame:
    """Counts in wide form: one row per cohort, column ``"k"`` per offset ``k``.

    A cell is NULL when nobody of the cohort was active then. Without ``offsets``
    every observed offset becomes a column.
    """
    offsets = observed_offsets(counts) if offsets is None else list(offsets)
    return _wide(counts, "num_customers", offsets)


def cohort_sizes(counts: DataFrame) -> DataFrame:
    """New persons per acquisition month (the offset-0 count)."""
    return counts.where(F.col("month_number") == 0).select(
        "cohort_month", F.col("num_customers").alias("cohort_size")
    )


def retention_long(counts: DataFrame) -> DataFrame:
    """Long-form retention: each cell's count as a share of its cohort, 1 decimal."""
    size = F.max(F.when(F.col("month_number") == 0, F.col("num_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.select(
        "cohort_month",
        "month_number",
        rounded_ratio(F.col("num_customers"), size, 1, HALF_EVEN, scale=100).alias(
            "retention_pct"
        ),
    )


def retention_matrix(counts: DataFrame, offsets: Sequence[int] | None = None) -> DataFrame:
    """Share of each cohort active at each offset, wide; NULL where nobody was."""
    offsets = observed_offsets(counts) if offsets is None else list(offsets)
    return _wide(retention_long(counts), "retention_pct", offsets)


def overall_retention(counts: DataFrame) -> DataFrame:
    """Active persons per offset over all cohorts, as a share of all persons.

    The divisor includes cohorts too young to reach the offset, which understates
    late retention; that is the intended definition.
    """
    per_offset = counts.groupBy("month_number").agg(
        F.sum("num_customers").alias("num_customers")
    )
    everyone = F.max(F.when(F.col("month_number") == 0, F.col("num_customers"))).over(
        Window.partitionBy()  # one row per offset
    )
    return per_offset.withColumn(
        "retention_pct", percent(F.col("num_customers"), everyone, 2, HALF_EVEN)
    )


def unpivot_matrix(matrix: DataFrame, offsets: Sequence[int] = DEFAULT_OFFSETS) -> DataFrame:
    """A wide retention matrix back to ``(cohort_month, month_number, retention_pct)``.

    NULL cells are kept, so there are ``cohorts * len(offsets)`` rows.
    """
    long = matrix.unpivot(
        "cohort_month", [str(k) for k in offsets], "month_number", "retention_pct"
    )
    return long.select(
        "cohort_month",
        F.col("month_number").cast("int").alias("month_number"),
        F.col("retention_pct").cast("double").alias("retention_pct"),
    )


def retention_heatmap(long: DataFrame) -> DataFrame:
    """Mean retention per (cohort, offset) cell, the heat map's values."""
    return long.groupBy("cohort_month", "month_number").agg(
        F.avg("retention_pct").alias("avg_retention_pct")
    )


def cohort_revenue(valid: DataFrame) -> DataFrame:
    """Orders and exact revenue of each cohort at each offset, and revenue per member.

    Orders are summed per person and month, and a person's months are gathered into one
    row that gives their cohort, so no join is needed. Every member is active at offset 0,
    so the persons counted there are the cohort's size.
    """
    month = month_start(F.col(TS)).alias("order_month")
    monthly = (
        valid.where(F.col(TS).isNotNull())
        .groupBy(PERSON, month)
        .agg(F.count("order_id").alias("orders"), F.sum("order_revenue").alias("spent"))
    )
    persons = monthly.groupBy(PERSON).agg(
        F.min("order_month").alias("cohort_month"),
        F.collect_list(F.struct("order_month", "orders", "spent")).alias("months"),
    )
    cells = (
        persons.select("cohort_month", F.inline("months"))
        .groupBy("cohort_month", _offset(F.col("order_month"), F.col("cohort_month")).alias("month_number"))
        .agg(
            F.sum("orders").alias("num_orders"),
            F.sum("spent").cast(MONEY_SUM).alias("revenue"),
            F.count(F.lit(1)).alias("persons"),
        )
    )
    members = F.max(F.when(F.col("month_number") == 0, F.col("persons")))
    size = members.over(Window.partitionBy("cohort_month"))  # as many rows as months
    revenue_cents = (F.col("revenue") * 100).cast("long")
    return cells.withColumn("cohort_size", size).select(
        "cohort_month",
        "month_number",
        "num_orders",
        "revenue",
        money_mean(revenue_cents, F.col("cohort_size"), 2, HALF_EVEN).alias(
            "revenue_per_cohort_customer"
        ),
    )


def cohort_retention_by_state(valid: DataFrame) -> DataFrame:
    """Retention curve per state, each person in the state of their first order."""
    months = person_months(valid)
    active = months.select(
        F.col("first_state").alias("customer_state"),
        F.explode("months").alias("order_month"),
        F.array_min("months").alias("cohort_month"),
    )
    cells = active.groupBy(
        "customer_state", _offset(F.col("order_month"), F.col("cohort_month")).alias("month_number")
    ).agg(F.count(F.lit(1)).alias("num_customers"))
    base = F.max(F.when(F.col("month_number") == 0, F.col("num_customers"))).over(
        Window.partitionBy("customer_state")
    )
    return cells.withColumn("retention_pct", percent(F.col("num_customers"), base, 2, HALF_EVEN))


def new_vs_returning_monthly(activity: DataFrame) -> DataFrame:
    """Per month: active persons, first-time buyers and those who came back."""
    months = activity.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count(F.when(F.col("month_number") == 0, True)).alias("new_customers"),
    )
    returning = F.col("active_customers") - F.col("new_customers")
    return months.select(
        "order_month",
        "active_customers",
        "new_customers",
        returning.alias("returning_customers"),
        percent(returning, F.col("active_customers"), 2, HALF_EVEN).alias("returning_pct"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``valid``, the valid orders, and the raw tables.
# ---------------------------------------------------------------------------

_HALF_EVEN_SQL = (
    "(CASE WHEN 2 * ({n} % {d}) > {d} OR (2 * ({n} % {d}) = {d} AND ({n} // {d}) % 2 = 1) "
    "THEN {n} // {d} + 1 ELSE {n} // {d} END)"
)

ACTIVITY_CTES_SQL = """activity AS (
    SELECT customer_unique_id, cohort_month, order_month,
        ((year(order_month) * 12 + month(order_month))
         - (year(cohort_month) * 12 + month(cohort_month)))::INTEGER AS month_number
    FROM (
        SELECT customer_unique_id, order_month,
            min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
        FROM (SELECT DISTINCT customer_unique_id,
                     date_trunc('month', order_purchase_ts)::DATE AS order_month
              FROM valid WHERE order_purchase_ts IS NOT NULL)
    )
),
counts AS (
    SELECT cohort_month, month_number, count(*) AS num_customers
    FROM activity GROUP BY ALL
)"""

COHORT_ACTIVITY_SQL = f"WITH {ACTIVITY_CTES_SQL} SELECT * FROM activity"
COHORT_COUNTS_SQL = f"WITH {ACTIVITY_CTES_SQL} SELECT * FROM counts"
COHORT_SIZES_SQL = (
    f"WITH {ACTIVITY_CTES_SQL} SELECT cohort_month, num_customers AS cohort_size "
    "FROM counts WHERE month_number = 0"
)
COHORT_COUNT_MATRIX_SQL = f"""WITH {ACTIVITY_CTES_SQL}
SELECT cohort_month, {", ".join(
    f'max(num_customers) FILTER (WHERE month_number = {k}) AS "{k}"' for k in DEFAULT_OFFSETS)}
FROM counts GROUP BY cohort_month"""

RETENTION_LONG_CTES_SQL = f"""{ACTIVITY_CTES_SQL},
long AS (
    SELECT cohort_month, month_number,
        {_HALF_EVEN_SQL.format(n="(1000 * num_customers)", d="size")} / 10.0 AS retention_pct
    FROM (SELECT *, max(num_customers) FILTER (WHERE month_number = 0)
                        OVER (PARTITION BY cohort_month) AS size FROM counts)
),
matrix AS (
    SELECT cohort_month, {", ".join(
        f'max(retention_pct) FILTER (WHERE month_number = {k}) AS "{k}"' for k in DEFAULT_OFFSETS)}
    FROM long GROUP BY cohort_month
)"""

RETENTION_MATRIX_SQL = f"WITH {RETENTION_LONG_CTES_SQL} SELECT * FROM matrix"

RETENTION_LONG_SQL = f"""WITH {RETENTION_LONG_CTES_SQL}
SELECT c.cohort_month, o.k::INTEGER AS month_number, l.retention_pct
FROM (SELECT DISTINCT cohort_month FROM counts) c
JOIN (SELECT unnest(range(13)) AS k) o ON true
LEFT JOIN long l ON l.cohort_month = c.cohort_month AND l.month_number = o.k"""

RETENTION_HEATMAP_SQL = f"""WITH {RETENTION_LONG_CTES_SQL}
SELECT c.cohort_month, o.k::INTEGER AS month_number, l.retention_pct AS avg_retention_pct
FROM (SELECT DISTINCT cohort_month FROM counts) c
JOIN (SELECT unnest(range(13)) AS k) o ON true
LEFT JOIN long l ON l.cohort_month = c.cohort_month AND l.month_number = o.k"""

OVERALL_RETENTION_SQL = f"""WITH {ACTIVITY_CTES_SQL},
per_offset AS (SELECT month_number, sum(num_customers)::BIGINT AS num_customers
               FROM counts GROUP BY month_number),
shares AS (SELECT *, 10000 * num_customers AS n,
                  max(num_customers) FILTER (WHERE month_number = 0) OVER () AS d
           FROM per_offset)
SELECT month_number, num_customers, {_HALF_EVEN_SQL.format(n="n", d="d")} / 100.0 AS retention_pct
FROM shares"""

COHORT_REVENUE_SQL = f"""WITH orders AS (
    SELECT order_id, order_revenue, order_month,
        min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month,
        customer_unique_id
    FROM (SELECT *, date_trunc('month', order_purchase_ts)::DATE AS order_month
          FROM valid WHERE order_purchase_ts IS NOT NULL)
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_unique_id) AS size
          FROM orders GROUP BY cohort_month),
cells AS (
    SELECT cohort_month,
        ((year(order_month) * 12 + month(order_month))
         - (year(cohort_month) * 12 + month(cohort_month)))::INTEGER AS month_number,
        count(DISTINCT order_id) AS num_orders, sum(order_revenue) AS revenue
    FROM orders GROUP BY ALL
)
SELECT c.cohort_month, c.month_number, c.num_orders, c.revenue,
    {_HALF_EVEN_SQL.format(n="(c.revenue * 100)::BIGINT", d="s.size")} / 100.0
        AS revenue_per_cohort_customer
FROM cells c JOIN sizes s USING (cohort_month)"""

COHORT_RETENTION_BY_STATE_SQL = f"""WITH {ACTIVITY_CTES_SQL},
first_state AS (
    SELECT customer_unique_id, customer_state FROM (
        SELECT customer_unique_id, customer_state,
            row_number() OVER (PARTITION BY customer_unique_id
                               ORDER BY order_purchase_ts, order_id) AS rn
        FROM valid WHERE order_purchase_ts IS NOT NULL) WHERE rn = 1
),
cells AS (
    SELECT f.customer_state, a.month_number, count(*) AS num_customers
    FROM activity a JOIN first_state f USING (customer_unique_id) GROUP BY ALL
),
shares AS (SELECT *, 10000 * num_customers AS n,
                  max(num_customers) FILTER (WHERE month_number = 0)
                      OVER (PARTITION BY customer_state) AS d FROM cells)
SELECT customer_state, month_number, num_customers,
    {_HALF_EVEN_SQL.format(n="n", d="d")} / 100.0 AS retention_pct
FROM shares"""

NEW_VS_RETURNING_MONTHLY_SQL = f"""WITH {ACTIVITY_CTES_SQL},
months AS (
    SELECT order_month, count(*) AS active_customers,
        count(*) FILTER (WHERE month_number = 0) AS new_customers
    FROM activity GROUP BY order_month
),
shares AS (SELECT *, active_customers - new_customers AS returning_customers,
                  10000 * (active_customers - new_customers) AS n, active_customers AS d
           FROM months)
SELECT order_month, active_customers, new_customers, returning_customers,
    {_HALF_EVEN_SQL.format(n="n", d="d")} / 100.0 AS returning_pct
FROM shares"""
