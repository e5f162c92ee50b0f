"""Dealing documents into training shards of nearly equal size.

Records are range-partitioned on a hash of their text, so copies of a text lie together.
The splitters are quantiles of a key sample in which a record's chance grows with its
size; there are many more ranges than shards. Exact range sizes are then summed over all
records, a range that would overfill a shard (one text with very many copies) is
subdivided, and the ranges go, largest first, to the shard that is lightest so far.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.plans.storage import materialize

#: Ranges per shard, sampled keys per range, and leading key bits used to find a range.
RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16
PREFIX_BITS = 12


def _ranges(keyed: DataFrame, total: int, ranges: int) -> DataFrame:
    """Key ranges ``low < key <= high`` of nearly equal size, numbered from 0.

    The sample has about ``ranges * SAMPLES_PER_RANGE`` keys whatever the table's size. A
    key that fills a range by itself gets one of its own.
    """
    chance = F.col("size") * (ranges * SAMPLES_PER_RANGE / max(total, 1))
    sample = keyed.where(F.rand(11) < chance).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.orderBy("key"))
    share = F.sum("n").over(Window.partitionBy()) / ranges
    ends = (
        sample.select("key", "n", upto.alias("upto"), share.alias("share"))
        .where(F.floor(F.col("upto") / F.col("share")) > F.floor((F.col("upto") - F.col("n")) / F.col("share")))
        .select(
            F.explode(
                F.when(F.col("n") >= F.col("share"), F.array(F.col("key") - 1, F.col("key")))
                .otherwise(F.array("key"))
            ).alias("high")
        )
        .union(keyed.sparkSession.range(1).select(F.lit(2**63 - 1).alias("high")))
        .distinct()
    )
    order = Window.orderBy("high")
    return ends.select(
        (F.row_number().over(order) - 1).alias("range"),
        F.coalesce(F.lag("high").over(order), F.lit(-(2**63))).alias("low"),
        "high",
    )


def _deal(cells: list, shards: int) -> list[tuple[int, int, int, int]]:
    """(range, part, shard, first slot) of each cell, the largest cells first."""
    loads = [(0, shard, 0) for shard in range(shards)]
    dealt = []
    for cell in sorted(cells, key=lambda c: (-c["size"], c["range"], c["part"])):
        load, shard, slots = loads[0]
        dealt.append((cell["range"], cell["part"], shard, slots))
        heapq.heapreplace(loads, (load + cell["size"], shard, slots + cell["n"]))
    return dealt


def shard_documents(
    docs: DataFrame,
    shards: int = 24,
    id_col: str = "doc_id",
    text_col: str = "text",
    overhead: int = 8,
) -> DataFrame:
    """One row per row of ``docs`` with its ``shard`` and its gapless ``slot`` there.

    ``size`` is the text's UTF-8 length plus ``overhead`` bytes of framing, and shards have
    nearly equal sizes (``law`` is ``bytes``). Copies of a text share a shard unless they
    would fill more than half of it. Null texts count as empty, ids may repeat or be null,
    and other columns of ``docs`` are ignored.

    Texts are read once; everything else works on a stored table of keys and sizes.
    Windows run within a range, so no task gets a whole shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = materialize(
        docs.select(
            F.col(id_col),
            (F.octet_length(text) + overhead).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
            F.rand(7).alias("spread"),
        )
    )
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("total")).first()["total"]
    shift = 64 - PREFIX_BITS
    ranges = materialize(_ranges(keyed, total, shards * RANGES_PER_SHARD)).withColumn(
        "prefix",
        F.explode(F.sequence(F.shiftright(F.col("low"), shift), F.shiftright("high", shift))),
    )
    placed = keyed.withColumn("prefix", F.shiftright("key", shift)).join(
        F.broadcast(ranges), "prefix"  # as many rows as ranges and prefixes, at most
    ).where(
        ((F.col("key") > F.col("low")) | (F.col("low") == -(2**63))) & (F.col("key") <= F.col("high"))
    )
    fill = total / shards
    overfull = placed.groupBy("range").agg(F.sum("size").alias("held")).select(
        "range",
        F.when(F.col("held") > fill / 2, F.ceil(F.col("held") * RANGES_PER_SHARD / F.lit(fill)))
        .otherwise(1)
        .alias("parts"),
    )
    celled = placed.join(F.broadcast(overfull), "range").withColumn(
        "part", F.floor(F.col("spread") * F.col("parts"))
    )
    cells = celled.groupBy("range", "part").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")
    )
    dealt = docs.sparkSession.createDataFrame(
        _deal(cells.collect(), shards), "range int, part long, shard int, first long"
    )
    within = Window.partitionBy("range", "part").orderBy("key", "spread")
    return celled.join(F.broadcast(dealt), ["range", "part"]).select(
        id_col,
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("first") + F.row_number().over(within) - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
