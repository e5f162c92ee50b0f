"""Numbering rows in order within a group, without gathering a group in one task.

A window ``row_number() OVER (PARTITION BY person ORDER BY time)`` sends all of a
person's rows to one task. When one person (or, for a global rank, the whole table)
holds a large share of the rows, that task holds them all. Instead:

1. range-partition on ``(group, order key)``: the sampler cuts the sorted key space
   into slices of similar size, so a huge group spreads over many slices;
2. number rows inside each ``(slice, group)`` with a window, bounded by slice size;
3. only a group's first and last rows of a slice can continue into a neighbour
   slice, so a summary of at most two groups per slice (bounded by the partition
   count, not the data) carries each continuing group's row offset and last
   values forward; it is small enough to broadcast by construction.

The same operator gives a global rank (no group). Exact quantiles need no order at all; they
are found by counting (``exact_quantile_edges``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.plans.storage import materialize

_SLICE = "_slice"
_KEY = "_order_key"
_LOCAL = "_local_seq"


def sequence_numbers(
    df: DataFrame,
    order_key: Column,
    group: str | None = None,
    carry: Sequence[str] = (),
    seq_col: str = "seq",
) -> DataFrame:
    """Add ``seq_col``, the 1-based position of each row in ``order_key`` order.

    ``order_key`` must be non-NULL and unique within the group (include an id in
    it). With ``group`` the numbering restarts per group value; without it the rank
    is global. For each name in ``carry`` a column ``prev_<name>`` holds that
    column's value on the previous row of the same group (NULL on the first row).
    """
    keyed = df.withColumn(_KEY, order_key)
    sort_cols = ([F.col(group)] if group else []) + [F.col(_KEY)]
    local_part = [_SLICE] + ([group] if group else [])
    local = Window.partitionBy(*local_part).orderBy(_KEY)

    ranged = materialize(
        keyed.repartitionByRange(*sort_cols).withColumn(_SLICE, F.spark_partition_id())
    )
    ranged = ranged.withColumn(_LOCAL, F.row_number().over(local))
    for name in carry:
        ranged = ranged.withColumn(f"_prev_{name}", F.lag(name).over(local))

    candidates = _continuing(ranged, group) if group else ranged

    aggs = [F.count(F.lit(1)).alias("_rows")]
    if carry:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in carry]), F.col(_KEY)).alias("_tail"))
    summary = candidates.groupBy(*local_part).agg(*aggs)

    across = Window.partitionBy(*([group] if group else [])).orderBy(_SLICE)
    offsets = [
        F.coalesce(
            F.sum("_rows").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset")
    ]
    if carry:
        offsets.append(F.lag("_tail").over(across).alias("_before"))
    summary = summary.select(*local_part, *offsets)

    out = ranged.join(F.broadcast(summary), local_part, "left")
    out = out.withColumn(seq_col, F.col(_LOCAL) + F.coalesce("_offset", F.lit(0)))
    for name in carry:
        out = out.withColumn(
            f"prev_{name}",
            F.when(F.col(_LOCAL) == 1, F.col("_before").getField(name)).otherwise(
                F.col(f"_prev_{name}")
            ),
        )
    helpers = [_KEY, _SLICE, _LOCAL, "_offset"] + [f"_prev_{c}" for c in carry]
    if carry:
        helpers.append("_before")
    return out.drop(*helpers)


def _continuing(ranged: DataFrame, group: str) -> DataFrame:
    """Rows of groups that may continue across a slice border: the first and last of each slice."""
    borders = ranged.groupBy(_SLICE).agg(F.min(group).alias("_first"), F.max(group).alias("_last"))
    border_groups = borders.select(
        _SLICE, F.explode(F.array_distinct(F.array("_first", "_last"))).alias(group)
    )
    return ranged.join(F.broadcast(border_groups), [_SLICE, group], "left_semi")


def running_sums(df: DataFrame, order_key: Column, group: str, names: Sequence[str]) -> DataFrame:
    """Replace each column in ``names`` by its sum over the group's rows up to this one.

    Rows run in ``order_key`` order within ``group``, neither of them NULL. Rows with equal keys
    may come in any order. As with ``sequence_numbers``, a huge group spreads over many tasks.
    """
    ranged = materialize(
        df.withColumn(_KEY, order_key).repartitionByRange(group, _KEY).withColumn(_SLICE, F.spark_partition_id())
    )
    totals = _continuing(ranged, group).groupBy(_SLICE, group).agg(*(F.sum(n).alias(n) for n in names))
    earlier = Window.partitionBy(group).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(_SLICE, group, *(F.sum(n).over(earlier).alias(f"_before_{n}") for n in names))
    upto = Window.partitionBy(_SLICE, group).orderBy(_KEY).rowsBetween(Window.unboundedPreceding, 0)
    sums = {n: F.coalesce(F.sum(n).over(upto), F.lit(0)) for n in names}
    placed = ranged.withColumns(sums).join(F.broadcast(before), [_SLICE, group], "left")
    whole = {n: F.col(n) + F.coalesce(f"_before_{n}", F.lit(0)) for n in names}
    return placed.withColumns(whole).select(*df.columns)


def exact_quantile_edges(
    df: DataFrame, values: dict[str, Column], q: int, bins: int = 20_000
) -> dict[str, list[float | None]]:
    """The ``q - 1`` exact quantile edges at ``k / q`` of each named value column.

    Edges interpolate linearly between order statistics, as pandas does: for sorted
    ``v[0..n-1]`` the edge at ``p`` is ``v[i] + f * (v[i+1] - v[i])`` with
    ``i = floor((n - 1) * p)``. Values are whole numbers (seconds, cents), so that
    comparisons against the edges are exact. NULLs are ignored; a column with no value
    gets None edges.

    Nothing is sorted. Rows are counted in at most ``bins`` equal parts of each column's range,
    and only the parts that hold wanted positions are divided again, until a part is a
    single value. That takes a pass for every factor of ``bins`` in the range, whatever the
    number of rows. ``df`` is read in each pass and should be stored.
    """
    columns = [F.col(f"_{k}") for k in range(len(values))]
    rows = df.select(*(c.cast("long").alias(f"_{k}") for k, c in enumerate(values.values())))
    ends = rows.agg(*(f(c) for c in columns for f in (F.count, F.min, F.max))).first()
    totals = {name: ends[3 * k] for k, name in enumerate(values)}
    wanted = {  # positions of each column, and the part of its range in which each one lies
        (k, i): (ends[3 * k + 1], ends[3 * k + 2] - ends[3 * k + 1] + 1, 0)
        for k, total in enumerate(totals.values()) if total
        for cut in range(1, q)
        for i in {(total - 1) * cut // q, min((total - 1) * cut // q + 1, total - 1)}
    }  # (lowest value, number of values, rows before)
    while parts := sorted({(k, *part) for (k, _), part in wanted.items() if part[1] > 1}):
        widths = [-(-size // bins) for _, _, size, _ in parts]
        found = [
            F.when(
                columns[k].between(low, low + size - 1),
                F.struct(F.lit(n).alias("part"), F.call_function("div", columns[k] - low, F.lit(width)).alias("bin")),
            )
            for n, ((k, low, size, _), width) in enumerate(zip(parts, widths))
        ]
        counted = rows.select(F.inline(F.array_compact(F.array(*found)))).groupBy("part", "bin").count()
        held: dict[int, list[tuple[int, int]]] = {n: [] for n in range(len(parts))}
        for part, number, count in counted.collect():
            held[part].append((number, count))
        for n, ((k, low, size, before), width) in enumerate(zip(parts, widths)):
            inside = [key for key, part in wanted.items() if key[0] == k and part == (low, size, before)]
            for number, count in sorted(held[n]):
                for key in inside:
                    if before <= key[1] < before + count:
                        wanted[key] = (low + number * width, min(width, size - number * width), before)
                before += count
    edges: dict[str, list[float | None]] = {}
    for k, (name, total) in enumerate(totals.items()):
        edges[name] = [None] * (q - 1)
        for cut in range(1, q if total else 1):
            i, rest = divmod((total - 1) * cut, q)
            low, high = wanted[k, i][0], wanted[k, min(i + 1, total - 1)][0]
            edges[name][cut - 1] = low + (high - low) * rest / q
    return edges
