"""Months in which the revenue's level shifted or broke off, found from the revenue itself."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_cuts(values: Sequence[int], parts: int) -> list[int]:
    """Where each of ``parts`` unbroken runs of ``values`` starts, if the squared differences from the
    runs' means are to have the smallest sum.

    Of equally good cuts, the one whose second run starts earliest is taken, then the third, and so on.
    Fewer values than ``parts`` are a run each. Sums are exact, so ties are true ties.
    """
    count = len(values)
    parts = min(parts, count)
    sums, squares = [0, *accumulate(values)], [0, *accumulate(v * v for v in values)]

    def spread(start: int, end: int) -> Fraction:
        return squares[end] - squares[start] - Fraction((sums[end] - sums[start]) ** 2, end - start)

    # best[k][start]: least cost of cutting values[start:] into k runs, and where the second one starts
    best = {1: {start: (spread(start, count), count) for start in range(count)}}
    for k in range(2, parts + 1):
        best[k] = {
            start: min((spread(start, cut) + best[k - 1][cut][0], cut) for cut in range(start + 1, count - k + 2))
            for start in range(count - k + 1)
        }
    starts, start = [], 0
    for k in range(parts, 0, -1):
        starts.append(start)
        start = best[k][start][1]
    return starts


def revenue_levels(monthly: DataFrame, num_levels: int = 4) -> DataFrame:
    """The monthly revenue cut into ``num_levels`` runs of months with a level each.

    One row per calendar month from the first to the last one with orders. A month without orders or
    revenue counts as 0, so that a gap shows as a level of its own. ``level_revenue`` is the run's mean.
    Orders without a readable month are left out.

    The report has one row per month, so a single task cuts it.
    """
    known = monthly.where(F.col("order_month").isNotNull()).select("order_month", "total_revenue")
    month = F.to_date(F.concat("order_month", F.lit("-01")))
    span = known.agg(F.min(month).alias("first"), F.max(month).alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    series = months.select(F.date_format("month", "yyyy-MM").alias("order_month")).join(known, "order_month", "left")

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("order_month", ignore_index=True)
        cents = [round(value * 100) for value in rows["total_revenue"]]
        starts = best_cuts(cents, num_levels)
        for number, (start, end) in enumerate(zip(starts, [*starts[1:], len(cents)]), start=1):
            rows.loc[start : end - 1, "level_no"] = number
            rows.loc[start : end - 1, "level_revenue"] = sum(cents[start:end]) / (end - start) / 100
        return rows

    whole = series.select("order_month", F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"))
    return whole.groupBy().applyInPandas(
        cut, "order_month string, total_revenue double, level_no int, level_revenue double"
    )
