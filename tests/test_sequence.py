"""Range-partitioned numbering and exact quantiles against brute force.

The inputs are made up: one group holds most rows (a hot key), so it is spread over
several range slices and the cross-slice carry is exercised.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators.sequence import exact_quantile_edges, sequence_numbers


def _rows(n: int = 3000, seed: int = 3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if rnd.random() < 0.6 else f"g{rnd.randrange(40)}"
        rows.append((f"id{i:05d}", group, rnd.randrange(500) if rnd.random() > 0.05 else None))
    return rows


def test_numbering_matches_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id string, grp string, t int").repartition(7)
    key = F.struct(F.col("t").isNotNull(), F.coalesce("t", F.lit(-1)), F.col("id"))
    got = {
        r.id: (r.seq, r.prev_t)
        for r in sequence_numbers(df, key, group="grp", carry=["t"]).collect()
    }
    expected = {}
    by_group: dict[str, list] = {}
    for row in rows:
        by_group.setdefault(row[1], []).append(row)
    for members in by_group.values():
        members.sort(key=lambda r: (r[2] is not None, r[2] if r[2] is not None else -1, r[0]))
        prev = None
        for pos, (ident, _, t) in enumerate(members, start=1):
            expected[ident] = (pos, prev)
            prev = t
    assert got == expected


def test_global_rank_is_a_permutation(spark):
    rows = _rows(1000)
    df = spark.createDataFrame(rows, "id string, grp string, t int").repartition(5)
    ranked = sequence_numbers(df, F.struct(F.col("id")))
    got = sorted((r.seq, r.id) for r in ranked.collect())
    assert got == list(enumerate(sorted(r[0] for r in rows), start=1))


def test_ranks_of_many_slices_have_no_gap(spark):
    """A third of three million rows share a group; each partition count cuts anew."""
    n = 3_000_000
    numbers = spark.range(n).select(
        ((F.col("id") * 7_368_787) % n).alias("v"), F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("g")
    )
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (16, 200):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            ranked = sequence_numbers(numbers, F.col("v"), seq_col="rank")
            assert ranked.where("rank != v + 1").count() == 0
            grouped = sequence_numbers(numbers, F.col("v"), group="g", seq_col="rank")
            ends = grouped.groupBy("g").agg(
                F.count("*").alias("n"), F.max("rank").alias("top"), F.count_distinct("rank").alias("ranks")
            )
            assert ends.where("n != top OR n != ranks").count() == 0
            edges = exact_quantile_edges(numbers, {"v": F.col("v")}, 4)["v"]
            assert edges == [749999.75, 1499999.5, 2249999.25]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_exact_edges_with_ties_and_nulls(spark):
    values = [random.Random(9).randrange(10_000) for _ in range(2001)] + [7] * 500
    df = spark.createDataFrame([(v, None) for v in [*values, None]], "v long, w long")
    expected = list(np.quantile(np.array(values, dtype=float), [0.25, 0.5, 0.75]))
    edges = exact_quantile_edges(df, {"v": F.col("v"), "w": F.col("w")}, 4)
    assert edges == {"v": expected, "w": [None] * 3}


def test_exact_edges_of_few_values(spark):
    for values in ([5], [1, 2], [3, 3, 9]):
        df = spark.createDataFrame([(v,) for v in values], "v long")
        expected = list(np.quantile(np.array(values, dtype=float), [0.25, 0.5, 0.75]))
        assert exact_quantile_edges(df, {"v": F.col("v")}, 4)["v"] == pytest.approx(expected)
