"""Personal product offers for a win-back campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.customers import PERSON
from cohortlab.operators.sequence import sequence_numbers
from cohortlab.plans.storage import materialize

CATEGORY = "product_category_name"


def win_back_offers(
    candidates: DataFrame, valid: DataFrame, order_items: DataFrame, products: DataFrame, k: int = 3
) -> DataFrame:
    """The ``k`` best-selling products for each candidate that they have not bought yet.

    Offers come from the categories a person has bought from, by number of distinct buyers,
    ties by ``product_id``. Products without a category are ignored.

    Of a category in which a person owns ``n`` products, only the first ``n + k`` places can
    hold an offer. Those places are looked up by number, so persons never meet whole categories.
    """
    named = products.select("product_id", CATEGORY).where(F.col(CATEGORY).isNotNull())
    bought = materialize(
        order_items.select("order_id", "product_id")
        .distinct()
        .join(valid.select("order_id", PERSON), "order_id")
        .select(PERSON, "product_id")
        .distinct()
        .join(named, "product_id")
    )
    popular = bought.groupBy(CATEGORY, "product_id").agg(F.count(F.lit(1)).alias("num_buyers"))
    best_first = F.struct((-F.col("num_buyers")).alias("buyers"), F.col("product_id").alias("id"))
    places = sequence_numbers(popular, best_first, group=CATEGORY, seq_col="place")

    own = bought.join(candidates.select(PERSON), PERSON, "left_semi")
    wanted = own.groupBy(PERSON, CATEGORY).agg(F.count(F.lit(1)).alias("owned")).select(
        PERSON, CATEGORY, F.explode(F.sequence(F.lit(1).cast("long"), F.col("owned") + k)).alias("place")
    )
    offers = wanted.join(places, [CATEGORY, "place"]).join(
        own.select(PERSON, "product_id"), [PERSON, "product_id"], "left_anti"
    )
    rank = F.row_number().over(
        Window.partitionBy(PERSON).orderBy(F.desc("num_buyers"), "product_id")
    )
    return (
        offers.withColumn("offer_rank", rank)
        .where(F.col("offer_rank") <= k)
        .select(PERSON, "offer_rank", "product_id", CATEGORY, "num_buyers")
    )
