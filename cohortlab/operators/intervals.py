"""Confidence intervals of the repeat rates, by drawing the persons anew many times."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.ordering import purchase_order_key
from cohortlab.functions.timestamps import SECONDS_PER_DAY, seconds_between
from cohortlab.operators.customers import PERSON, TS, anchor_value

#: Values of a group drawn at once; bounds the memory of a task.
DRAWN_AT_ONCE = 1_000_000


def resampled_means(
    values: DataFrame, group: str, value: str, draws: int = 20_000, seed: int = 1, level: float = 0.95
) -> DataFrame:
    """Size, mean and bootstrap interval of the mean of ``value`` in each ``group`` (text).

    Columns: the group, ``n``, ``mean``, ``low`` and ``high``. NULL values are left out. All rows of a
    group are drawn anew, with replacement, ``draws`` times. How often each distinct value comes up in
    such a draw follows from its count alone, so the rows are counted first and the draws cost the
    same for any number of rows. The same seed gives the same intervals, whatever the order of the rows.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(
        F.col(group).alias("name"), F.col(value).cast("double").alias("value")
    ).agg(F.count(F.lit(1)).alias("n"))

    def interval(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("value")
        name, held, n = rows["name"].iloc[0], rows["value"].to_numpy(), rows["n"].to_numpy()
        rng = np.random.default_rng([seed, crc32(name.encode())])
        chunk = max(1, DRAWN_AT_ONCE // len(held))
        means = np.concatenate([
            rng.multinomial(n.sum(), n / n.sum(), min(chunk, draws - done)) @ held / n.sum()
            for done in range(0, draws, chunk)
        ])
        low, high = np.quantile(means, [(1 - level) / 2, (1 + level) / 2])
        return pd.DataFrame([(name, n.sum(), n @ held / n.sum(), low, high)], columns=["name", "n", "mean", "low", "high"])

    found = counts.groupBy("name").applyInPandas(interval, "name string, n long, mean double, low double, high double")
    return found.withColumnRenamed("name", group)


def repeat_rate_intervals(valid: DataFrame, min_days: int = 180, seed: int = 1) -> DataFrame:
    """Repeat rate with a 95% interval for all persons, the mature ones, and by first review.

    Groups are ``all``, ``mature`` (first order at least ``min_days`` before the anchor) and the whole
    stars of the first order's review, such as ``5``. Rates are in percent.
    """
    persons = valid.groupBy(PERSON).agg(
        F.min(TS).alias("since"),
        (100 * (F.count("order_id") > 1).cast("int")).alias("returned"),
        F.min_by("review_score", purchase_order_key(F.col(TS), F.col("order_id"))).alias("score"),
    )
    mature = seconds_between(F.col("since"), anchor_value(valid)) >= min_days * SECONDS_PER_DAY
    names = F.array(F.lit("all"), F.when(mature, "mature"), F.rint("score").cast("int").cast("string"))
    grouped = persons.select(F.explode(F.array_compact(names)).alias("group_name"), "returned")
    return resampled_means(grouped, "group_name", "returned", seed=seed).select(
        "group_name", F.col("n").alias("num_customers"), F.col("mean").alias("repeat_rate_pct"),
        F.col("low").alias("low_pct"), F.col("high").alias("high_pct"),
    )
