"""Approximate reports: one pass, bounded memory, stated error.

- Distinct buyers use Theta sketches (``theta_sketch_agg``) with 2**14 nominal
  entries: a sketch is exact while it holds fewer distinct ids than that, and beyond
  it the relative standard error is about 0.8%, so a 5% bound is over six standard
  errors. Sketches merge partially on the map side, so a month costs one small
  sketch per task in the shuffle however many orders it has.
- Quantiles use ``percentile_approx`` with accuracy 10,000: the returned value is a
  value of the column whose rank is within ``n / 10000`` of the exact position, well
  inside a 1% rank bound, and exact for groups under 10,000 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.arithmetic import cents
from cohortlab.functions.timestamps import SECONDS_PER_DAY, month_label, month_start
from cohortlab.operators.customers import PERSON, TS
from cohortlab.operators.rfm import person_metrics, quantile_bin, segment_label
from cohortlab.plans.storage import materialize

THETA_LG_ENTRIES = 14
QUANTILE_ACCURACY = 10_000


def _distinct_estimate(col: str) -> F.Column:
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, THETA_LG_ENTRIES)).cast("double")


def approx_monthly_unique_customers(valid: DataFrame) -> DataFrame:
    """Per month: exact order count and estimated distinct buyers."""
    return valid.groupBy(month_label(F.col(TS)).alias("order_month")).agg(
        F.count("order_id").alias("total_orders"),
        _distinct_estimate(PERSON).alias("approx_unique_customers"),
    )


def approx_cohort_sizes(valid: DataFrame) -> DataFrame:
    """New persons per acquisition month.

    A person's cohort needs their first month, one partial aggregate per person. That
    leaves one row per person, and counting rows is exact and cheaper than a sketch.
    """
    firsts = (
        valid.where(F.col(TS).isNotNull())
        .groupBy(PERSON)
        .agg(F.min(month_start(F.col(TS))).alias("cohort_month"))
    )
    return firsts.groupBy("cohort_month").agg(
        F.count(F.lit(1)).cast("double").alias("approx_cohort_size")
    )


def _approx_edges(rows: DataFrame) -> dict[str, list[float | None]]:
    probs = [0.25, 0.5, 0.75]
    row = rows.agg(
        F.percentile_approx("recency_seconds", probs, QUANTILE_ACCURACY).alias("r"),
        F.percentile_approx("monetary_cents", probs, QUANTILE_ACCURACY).alias("m"),
    ).first()
    return {
        "recency": list(row["r"]) if row["r"] is not None else [None] * 3,
        "monetary": list(row["m"]) if row["m"] is not None else [None] * 3,
    }


def approx_rfm_edges(valid: DataFrame) -> DataFrame:
    """Approximate quartile edges of recency (days) and spend, in one pass."""
    rows = person_metrics(valid).where(F.col("recency_days").isNotNull())
    return rows.agg(
        F.percentile_approx("recency_seconds", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("r"),
        F.percentile_approx("monetary_cents", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("m"),
    ).select(
        *[(F.col("r")[k - 1] / F.lit(SECONDS_PER_DAY)).alias(f"r_edge_{k}") for k in (1, 2, 3)],
        *[(F.col("m")[k - 1] / F.lit(100)).alias(f"m_edge_{k}") for k in (1, 2, 3)],
    )


def approx_rfm_summary(valid: DataFrame) -> DataFrame:
    """Segment sizes with approximate quartile edges (frequency stays exact)."""
    rows = materialize(person_metrics(valid).where(F.col("recency_days").isNotNull()))
    edges = _approx_edges(rows)
    r_score = F.lit(5) - quantile_bin(F.col("recency_seconds").cast("double"), edges["recency"])
    m_score = quantile_bin(F.col("monetary_cents").cast("double"), edges["monetary"])
    segment = segment_label(F.col("frequency") > 1, r_score, m_score)
    return rows.groupBy(segment.alias("segment")).agg(F.count(F.lit(1)).alias("num_customers"))


def approx_monthly_median_order_value(valid: DataFrame) -> DataFrame:
    """Per month: order count, approximate median and upper quartile of revenue."""
    orders = valid.where(F.col("order_revenue").isNotNull() & F.col(TS).isNotNull())
    quantiles = F.percentile_approx(cents(F.col("order_revenue")), [0.5, 0.75], QUANTILE_ACCURACY)
    grouped = orders.groupBy(month_label(F.col(TS)).alias("order_month")).agg(
        F.count("order_id").alias("num_orders"), quantiles.alias("q")
    )
    return grouped.select(
        "order_month",
        "num_orders",
        (F.col("q")[0] / F.lit(100)).cast("double").alias("median_order_value"),
        (F.col("q")[1] / F.lit(100)).cast("double").alias("p75_order_value"),
    )
