"""Column functions: positional time parsing and exact rounding."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cohortlab.functions.arithmetic import HALF_EVEN, HALF_UP, money_mean, percent, rounded_quotient
from cohortlab.functions.timestamps import parse_day_month_year, seconds_between

PARSED = dt.datetime(2021, 3, 5, 8, 15)
MIDNIGHT = dt.datetime(2021, 3, 5, 0, 0)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("05-03-2021 08:15", PARSED),
        ("05/03/2021 08:15", PARSED),
        ("05-03-2021 08:15:44", PARSED),
        ("05-03-2021", MIDNIGHT),
        ("2021-03-05 08:15:44", None),
        ("5-3-2021 8:15", None),
        ("31-02-2021 08:15", None),
        (" 05-03-2021 08:15", None),
        ("05-03-2021 24:00", None),
        ("05-03-2021 08:1", None),
        ("", None),
        (None, None),
    ],
)
def test_positional_parse(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_day_month_year(F.col("t"))).first()[0] == expected


def test_rounding_is_exact(spark):
    rows = [(27969, 2), (1, 8), (3, 8), (5, 8), (2, 3), (0, 5)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select(
        rounded_quotient(F.col("n"), F.col("d"), HALF_UP).alias("up"),
        rounded_quotient(F.col("n"), F.col("d"), HALF_EVEN).alias("even"),
    ).collect()
    assert [(r.up, r.even) for r in got] == [
        (13985, 13984),
        (0, 0),
        (0, 0),
        (1, 1),
        (1, 1),
        (0, 0),
    ]


def test_money_mean_and_percent(spark):
    df = spark.createDataFrame([(27969, 2, 1, 3)], "cents long, n long, part long, whole long")
    row = df.select(
        money_mean(F.col("cents"), F.col("n"), 2, HALF_UP).alias("mean"),
        percent(F.col("part"), F.col("whole"), 2, HALF_UP).alias("share"),
        percent(F.col("part"), F.lit(0), 2, HALF_UP).alias("none"),
    ).first()
    assert row.mean == 139.85
    assert row.share == 33.33
    assert row.none is None


def test_rounded_ratio_is_exact_for_large_sums(spark):
    pairs = [(3 * 10**16 + k, 2 * 10**9 + 7 * k) for k in range(1, 400)]
    df = spark.createDataFrame(pairs, "num long, den long")
    got = df.select(rounded_quotient(F.col("num"), F.col("den"), HALF_EVEN)).collect()
    assert [row[0] for row in got] == [round(Fraction(num, den)) for num, den in pairs]


def test_elapsed_seconds_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        times = [F.lit(f"2017-10-15 0{h}:30:00").cast("timestamp_ntz") for h in (0, 1)]
        assert spark.range(1).select(seconds_between(*times)).first()[0] == 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
