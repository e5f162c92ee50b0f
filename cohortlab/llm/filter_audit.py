"""What each filter of a cleaning pipeline removes, for every order of the filters.

Whether a text fails a filter does not depend on the other filters. So one scan gives each
document a mask of the filters that it fails, and a part of the corpus is described by the
counts of its masks. A walk through all sets of filters in Gray-code order turns one filter
on or off at a time. It keeps, for each mask, how many of its filters are on, and so updates
the survivors without starting over. With the survivors of every set stored, each step of each
order is the difference of two of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.decontamination import text_key
from cohortlab.llm.words import spaced_words
from cohortlab.plans.storage import materialize

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)
_COLUMNS = [column.split()[0] for column in _STEPS.split(", ")]


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """Filters on a single text and its words: too short, repetitive, shouting, marked up."""
    capitals = F.length(text) - F.length(F.translate(text, _CAPITALS, ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """For each set of filters (by bits), what is left of ``counts`` when they have run.

    ``masks`` has the filters that each row of ``counts`` fails. The sets are visited so that
    neighbours differ in one filter.
    """
    left = np.zeros((1 << filters, counts.shape[1]), dtype=np.int64)
    failing = np.zeros(len(masks), dtype=np.int64)  # filters now on that each mask fails
    current, chosen = counts.sum(axis=0), 0
    left[0] = current
    for k in range(1, 1 << filters):
        toggled = k & -k  # the filter in which two neighbouring Gray codes differ
        chosen ^= toggled
        own = (masks & toggled) > 0
        if chosen & toggled:
            current = current - counts[own & (failing == 0)].sum(axis=0)
            failing[own] += 1
        else:
            failing[own] -= 1
            current = current + counts[own & (failing == 0)].sum(axis=0)
        left[chosen] = current
    return left


def order_steps(left: np.ndarray, names: str) -> Iterator[tuple]:
    """(order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) for
    each filter in each order, from ``survivors`` of documents, good and toxic ones."""
    whole = (1 << len(names)) - 1
    total = np.zeros(len(names), dtype=np.int64)
    for k in range(len(names)):
        for chosen in range(whole + 1):
            if not chosen >> k & 1:  # as many orders have exactly ``chosen`` before this filter
                before = chosen.bit_count()
                orders = factorial(before) * factorial(len(names) - before - 1)
                total[k] += orders * (left[chosen, 0] - left[chosen | 1 << k, 0])
    for order in permutations(range(len(names))):
        named, done = "".join(names[k] for k in order), 0
        for step, k in enumerate(order, start=1):
            lost = left[done] - left[done | 1 << k]
            done |= 1 << k
            failing = left[0, 0] - left[1 << k, 0]
            alone = left[whole ^ 1 << k, 0] - left[whole, 0]
            yield (named, step, left[done, 0], lost[0], failing - lost[0], alone, lost[1], lost[2], total[k])


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    failures: Mapping[str, Column] | None = None,
    copies: str = "E",
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "lang",
) -> DataFrame:
    """One row per part of ``docs``, order of the filters and step of the order.

    ``failures`` says by one-letter names when a document fails (default: ``text_failures``);
    the filter ``copies`` is failed by each text that also stands under a smaller id, anywhere in
    ``docs`` and whether or not another filter removes that one. Columns, all counts within the
    part: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, but removed
    before), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed by the
    step and labelled so) and ``shapley`` (removed by its filter, summed over all orders).

    Null texts are empty and a null part is the part ''. A row without id is never a copy and
    has no labels; rows repeated under one id are no copies of each other. If ``labels`` repeats an
    id, one label ``quality`` or ``toxic`` of 1 is enough. Other columns are ignored.

    Copies are found by aggregates only: every document first counts as a copy, and then the
    first one of each text is counted back. So it does not matter how often a text occurs.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    if failures is None:
        failures = text_failures(F.col("text"), F.col("words"))
    names = "".join([*failures, copies])
    mask = sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(failures.values())), F.lit(0))
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    masked = (
        docs.select(
            F.col(id_col).alias("_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("_part"),
            text_key(text).alias("_key"), text.alias("text"), spaced_words(text).alias("words"),
        )
        .select("_id", "_part", "_key", mask.cast("int").alias("mask"))
        .join(known, "_id", "left")
    )
    label = [F.coalesce(name, F.lit(0)).alias(name) for name in ("good", "toxic")]
    same = materialize(
        masked.groupBy("_key", "_id", "_part", "mask", *label).agg(F.count(F.lit(1)).alias("n"))
    )
    copy = 1 << len(failures)
    has_id = F.col("_id").isNotNull()
    alike = F.struct(F.col("_part").alias("part"), "mask", "good", "toxic", "n")
    first = (
        same.where(has_id)
        .groupBy("_key", "_id").agg(F.collect_list(alike).alias("rows"))
        .groupBy("_key").agg(F.min_by("rows", "_id").alias("rows"))
        .select(F.explode("rows").alias("row")).select("row.*")
    )
    every = same.select(
        F.col("_part").alias("part"), (F.col("mask") + F.when(has_id, copy).otherwise(0)).alias("mask"), "good", "toxic", "n"
    )
    counted_back = first.withColumn("mask", F.col("mask") + copy).withColumn("n", -F.col("n"))
    cells = (
        every.unionByName(first).unionByName(counted_back)
        .groupBy("part", "mask")
        .agg(
            F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"),
            F.sum(F.col("n") * F.col("toxic")).alias("toxic"),
        )
    )

    def steps(cells: pd.DataFrame) -> pd.DataFrame:  # a part has one row per mask
        counts = cells[["documents", "good", "toxic"]].to_numpy(dtype=np.int64)
        rows = order_steps(survivors(cells["mask"].to_numpy(), counts, len(names)), names)
        part = cells["part"].iloc[0]
        return pd.DataFrame([(part, *row) for row in rows], columns=_COLUMNS)

    return cells.groupBy("part").applyInPandas(steps, _STEPS)

