"""Model-based views of customers, with Spark MLlib (distributed fitting and scoring).

- ``rfm_kmeans_clusters``: k-means on standardised log recency, log frequency and
  log spend, an alternative to the six fixed RFM segments.
- ``repeat_purchase_propensity``: logistic regression on first-order features,
  trained on persons who had at least ``min_days`` to come back, scoring every
  one-time buyer with the chance of a second purchase.

Inputs are materialised before fitting, since both estimators pass over the data
several times.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.ordering import purchase_order_key
from cohortlab.functions.timestamps import SECONDS_PER_DAY, seconds_between
from cohortlab.operators.customers import PERSON, TS, anchor_value
from cohortlab.operators.rfm import person_metrics
from cohortlab.plans.storage import materialize

PAYMENT_KINDS = ("credit_card", "bank_slip", "voucher", "debit_card")


def rfm_kmeans_clusters(valid: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Each person with a parsed time and spend, assigned to one of ``k`` clusters.

    Persons who are all alike are one cluster; without persons there are no rows.
    """
    metrics = person_metrics(valid).where(F.col("recency_days").isNotNull())
    features = materialize(
        metrics.select(
            PERSON,
            "recency_days",
            "frequency",
            "monetary",
            F.log1p(F.col("recency_days")).alias("log_recency"),
            F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
            F.log1p(F.col("monetary").cast("double")).alias("log_monetary"),
        )
    )
    if features.select("log_recency", "log_frequency", "log_monetary").distinct().limit(2).count() < 2:
        return features.select(PERSON, "recency_days", "frequency", "monetary", F.lit(0).alias("cluster"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(
                inputCols=["log_recency", "log_frequency", "log_monetary"], outputCol="raw"
            ),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        PERSON, "recency_days", "frequency", "monetary", F.col("cluster").cast("int")
    )


FEATURES = [
    "first_revenue",
    "first_items",
    "first_installments",
    "first_review",
    "has_review",
    "purchase_month",
    *[f"paid_{kind}" for kind in PAYMENT_KINDS],
]


def first_order_features(valid: DataFrame, min_days: int = 180) -> DataFrame:
    """Per person: features of the first valid order, the repeat label and maturity.

    ``mature`` marks persons whose first order is at least ``min_days`` before the
    anchor; only they can be labelled fairly, as the others had little time to return.
    """
    key = purchase_order_key(F.col(TS), F.col("order_id"))
    first = F.min_by(
        F.struct(
            F.col(TS).alias("ts"),
            F.col("order_revenue").cast("double").alias("revenue"),
            F.col("total_items").cast("double").alias("items"),
            F.col("max_installments").cast("double").alias("installments"),
            F.col("review_score").alias("review"),
            F.col("payment_types").alias("payments"),
        ),
        key,
    )
    persons = valid.groupBy(PERSON).agg(
        first.alias("first"), F.count("order_id").alias("num_orders")
    )
    elapsed = seconds_between(F.col("first.ts"), anchor_value(valid))
    payments = F.coalesce(F.split(F.col("first.payments"), ","), F.array().cast("array<string>"))
    return persons.select(
        PERSON,
        F.col("first.ts").alias("first_order_date"),
        F.coalesce(F.col("first.revenue"), F.lit(0.0)).alias("first_revenue"),
        F.coalesce(F.col("first.items"), F.lit(0.0)).alias("first_items"),
        F.coalesce(F.col("first.installments"), F.lit(0.0)).alias("first_installments"),
        F.coalesce(F.col("first.review"), F.lit(0.0)).alias("first_review"),
        F.col("first.review").isNotNull().cast("double").alias("has_review"),
        F.coalesce(F.month(F.col("first.ts")), F.lit(0)).cast("double").alias("purchase_month"),
        *[
            F.array_contains(payments, kind).cast("double").alias(f"paid_{kind}")
            for kind in PAYMENT_KINDS
        ],
        (F.col("num_orders") > 1).cast("double").alias("label"),
        (F.coalesce(elapsed, F.lit(-1)) >= min_days * SECONDS_PER_DAY).alias("mature"),
    )


def propensity_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )


def fit_propensity(training: DataFrame) -> PipelineModel:
    """Fit the propensity model on labelled first-order features."""
    return propensity_pipeline().fit(training)


def repeat_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Score rows of ``first_order_features`` with the chance of a repeat purchase."""
    scored = model.transform(features)
    return scored.withColumn(
        "repeat_probability", vector_to_array(F.col("probability"))[1].cast("double")
    )


def repeat_purchase_propensity(valid: DataFrame, min_days: int = 180) -> DataFrame:
    """Chance of a second purchase for every one-time buyer, learnt from mature persons.

    If no person is mature, or all of them or none returned, there is nothing to learn from.
    Everybody then gets the share of mature persons who returned, or NULL if nobody is mature.
    """
    features = materialize(first_order_features(valid, min_days))
    mature = features.where(F.col("mature"))
    known = mature.agg(F.min("label").alias("least"), F.max("label").alias("most")).first()
    one_time = features.where(F.col("label") == 0)
    if known["least"] == known["most"]:
        scored = one_time.withColumn("repeat_probability", F.lit(known["least"]).cast("double"))
    else:
        scored = repeat_probability(fit_propensity(mature), one_time)
    return scored.select(PERSON, "first_order_date", "repeat_probability")
