"""Random groups for a campaign whose effect is to be measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.customers import PERSON

OFFER = "offer"
CONTROL = "control"


def win_back_trial(candidates: DataFrame, seed: int = 1) -> DataFrame:
    """Divide ranked ``candidates`` into an offer group and an equally valuable control group.

    Persons who follow each other in ``value_rank`` form pairs, and a coin decides which of the two
    gets the offer. So the groups differ by at most one person and have nearly the same value.
    The coin comes from ``seed`` and the pair's number: the same seed gives the same groups.
    """
    pair = F.floor((F.col("value_rank") + 1) / 2).cast("long")
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), pair.cast("string")), 256)
    heads = F.conv(F.substring(digest, 1, 1), 16, 10).cast("int") % 2
    offer = (F.col("value_rank") + heads) % 2 == 0
    return candidates.select(PERSON, "value_rank", F.when(offer, OFFER).otherwise(CONTROL).alias("trial_group"))
