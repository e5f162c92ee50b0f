"""Which words in written reviews go with low scores."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.arithmetic import HALF_EVEN, rounded_ratio

# A letter, then letters and combining marks of any script.
WORD = r"\p{L}[\p{L}\p{M}]*"


def _composed_lower(text: F.Column) -> F.Column:
    """Lower-case text in composed Unicode form, for which Spark has no function of its own."""

    def normalized(texts: pd.Series) -> pd.Series:
        return texts.str.lower().str.normalize("NFC")

    return F.pandas_udf(normalized, "string")(text)


def review_word_scores(order_reviews: DataFrame) -> DataFrame:
    """Each word with the number of reviews that use it and their mean score.

    A review counts once for a word, however often and in whichever of its two texts it
    stands there. Reviews without a score count as reviews but not in the mean.
    """
    texts = ("review_comment_title", "review_comment_message")
    reviews = order_reviews.select("review_id", "order_id", "review_score", *texts).distinct()
    # A line break separates the texts, so no word runs from one into the other.
    written = reviews.select("review_score", F.concat_ws("\n", *texts).alias("text")).where("text <> ''")
    words = written.select(
        "review_score",
        F.explode(
            F.array_distinct(F.regexp_extract_all(_composed_lower(F.col("text")), F.lit(WORD), F.lit(0)))
        ).alias("word"),
    )
    sums = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("num_reviews"),
        F.sum("review_score").alias("total"),
        F.count("review_score").alias("scored"),
    )
    return sums.select(
        "word",
        "num_reviews",
        rounded_ratio(F.col("total"), F.col("scored"), 2, HALF_EVEN).alias("avg_score"),
    )
