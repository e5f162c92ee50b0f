"""Mixing the sources of a corpus to target weights.

Each source gets a budget of words from its weight. A budget of more than the whole source is
first met by complete epochs over it. The rest is a weighted sample without replacement by
the method of Efraimidis and Spirakis: each document draws an exponential key, divided by its
quality weight, and documents are taken in order of their keys until the budget is spent.

No source is ever sorted as a whole. Keys are cut into cells, the sizes of cells are
summed, and only the cell in which a source's budget ends is looked at more closely, twice,
until few enough documents are left to sort. So a source may hold any share of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.words import spaced_words
from cohortlab.plans.storage import materialize

#: Keys are whole numbers of so many bits; each closer look tells so many more of them apart.
KEY_BITS, LOOK_BITS = 48, 12
LOOKS = 2


def _same_source(other: str = "_source") -> Column:
    return F.col("source").eqNullSafe(F.col(other))


def source_budgets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """(source, source_size, target) from the ``source`` and ``source_size`` of each source.

    Sources, sorted by code point with null last, take ``weights`` in turn. All targets
    together equal the whole corpus, and none is above ``most`` times its source's size: the
    sources that would be, those with the least size for their weight, get that much, and the
    others share what is left by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighed = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double").alias("weight"),
        (F.col("source_size") * most).cast("double").alias("cap"),
    )
    scarcest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, on = scarcest.rowsBetween(Window.unboundedPreceding, -1), scarcest.rowsBetween(0, Window.unboundedFollowing)
    whole = F.sum("source_size").over(Window.partitionBy())
    level = (whole - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(on)
    # Once a source is not capped, none after it is, so the first such level holds for them all.
    capped = F.col("weight") * F.col("level") > F.col("cap")
    shared = F.min(F.when(~F.col("capped"), F.struct("rank", "level"))).over(Window.partitionBy())["level"]
    return (
        weighed.select("*", level.alias("level"), F.row_number().over(scarcest).alias("rank"))
        .withColumn("capped", capped)
        .select(
            "source", "source_size",
            F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * shared).alias("target"),
        )
    )


def sampling_key(identity: Column, weight: Column, seed: int) -> Column:
    """A whole number that orders rows as exponential draws divided by ``weight`` do.

    The draw comes from a hash of ``identity``, so it is the same in every run.
    """
    drawn = (F.pmod(F.xxhash64(F.lit(seed), identity), F.lit(2**52)) + 0.5) / 2**52
    # -ln(drawn) / weight, put between 0 and 1 without changing the order
    placed = 1 - F.pow(drawn, 1 / weight)
    return F.least(F.floor(placed * 2**KEY_BITS), F.lit(2**KEY_BITS - 1)).cast("long")


def _selection_ends(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(_source, end, share): of each source the (key, tie, row) with which its sample is full, and
    how many words of that document it takes.

    ``wanted`` has the words to be sampled, ``rest``, of each ``_source``: more than none, and
    fewer than the source has.
    """
    nothing = F.lit(0).cast("long")
    open_ends = wanted.select("_source", "rest", nothing.alias("spent"), nothing.alias("cell"))
    bits = 0
    for _ in range(LOOKS):
        inside = F.shiftright("key", KEY_BITS - bits) == F.col("cell")
        bits += LOOK_BITS
        cells = (
            docs.join(open_ends, _same_source() & inside)
            .groupBy("_source", "rest", "spent", F.shiftright("key", KEY_BITS - bits).alias("cell"))
            .agg(F.sum("size").alias("held"))
        )
        upto = F.sum("held").over(Window.partitionBy("_source").orderBy("cell")) + F.col("spent")
        before = F.col("upto") - F.col("held")
        open_ends = materialize(
            cells.select("_source", "rest", "cell", "held", upto.alias("upto"))
            .where((F.col("upto") >= F.col("rest")) & (before < F.col("rest")))
            .select("_source", "rest", before.alias("spent"), "cell")
        )
    inside = F.shiftright("key", KEY_BITS - bits) == F.col("cell")
    end = F.struct("key", "tie", "row")
    upto = F.sum("size").over(Window.partitionBy("_source").orderBy(end)) + F.col("spent")
    share = F.col("rest") - F.col("upto") + F.col("size")
    return (
        docs.join(open_ends, _same_source() & inside)
        .select("_source", "size", "rest", end.alias("end"), upto.alias("upto"))
        .where("upto >= rest")
        .groupBy("_source").agg(F.min(F.struct("end", share.alias("share"))).alias("first"))
        .select("_source", "first.end", "first.share")
    )


def mix_sources(
    docs: DataFrame,
    quality: DataFrame | None = None,
    weights: Sequence[int] = (5, 2, 1),
    most: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per row of ``docs`` with the words that the mix takes of it.

    Columns: the id, ``size`` (words of the text), ``source_size`` and ``target`` (words that the
    document's source has, and that the mix wants of it) and ``taken``. A document is taken at
    most ``most`` times. Of the one with which a source reaches its target, only as many words
    are taken as are missing. See ``source_budgets`` for the targets.

    ``quality`` gives some ids a ``weight`` above 0; a document of twice the weight is drawn
    first twice as often. Others weigh 1, and of several weights of an id the largest counts.
    Null texts have no words; documents without a source are a source of their own; repeated
    rows are drawn one by one; null ids are kept. Other columns are ignored. The same rows give
    the same mix in every run, whatever their order.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.size(spaced_words(text)).cast("long").alias("size"),
        F.xxhash64(F.col(id_col), text).alias("identity"),
    )
    weight = F.lit(1.0)
    if quality is not None:
        known = quality.groupBy(F.col(id_col).alias("_id")).agg(F.max("weight").cast("double").alias("weight"))
        sized = sized.join(known, F.col("id") == F.col("_id"), "left")
        weight = F.coalesce("weight", F.lit(1.0))
    stored = materialize(
        sized.select(
            "id", "source", "size", sampling_key(F.col("identity"), weight, seed).alias("key"),
            F.col("identity").alias("tie"), F.monotonically_increasing_id().alias("row"),
        )
    )
    sizes = stored.groupBy("source").agg(F.sum("size").alias("source_size"))
    budgets = source_budgets(sizes, weights, most).select(
        F.col("source").alias("_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("epochs"),
    )
    budgets = materialize(
        budgets.withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    )
    ends = _selection_ends(stored, budgets.where("rest > 0 AND rest < source_size").select("_source", "rest"))
    plan = materialize(
        budgets.join(ends.withColumnRenamed("_source", "_ended"), F.col("_source").eqNullSafe(F.col("_ended")), "left")
        .withColumn("epochs", F.col("epochs") + F.when(F.col("rest") >= F.col("source_size"), 1).otherwise(0))
        .drop("_ended", "rest")
    )
    place = F.struct("key", "tie", "row")
    once_more = F.when(place < F.col("end"), F.col("size")).when(place == F.col("end"), F.col("share")).otherwise(0)
    return stored.join(plan, _same_source()).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * F.col("epochs") + once_more).alias("taken"),
    )
