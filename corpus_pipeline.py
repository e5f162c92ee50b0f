"""From raw documents to packed training sequences, in five stages.

1. ``language``: documents whose language cannot be told go.
2. ``near_duplicates``: one document of each group of near duplicates stays.
3. ``decontamination``: documents that hold benchmark passages go.
4. ``secrets``: secrets in the texts are masked.
5. ``packing``: the documents are packed into sequences of 1024 tokens.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is stored and read
again for the next one, so a lost executor never repeats an earlier stage. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.decontamination import contamination, text_key
from cohortlab.llm.language import identify, train
from cohortlab.llm.near_duplicates import near_duplicates
from cohortlab.llm.packing import pack_documents
from cohortlab.llm.queries import tokenizer_file
from cohortlab.llm.secrets import mask_secrets
from cohortlab.plans.storage import materialize
from cohortlab.sources.tables import table_path


def _whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with each whole row in ``row`` beside its id and text, so that names of its other
    columns never meet those that an operator adds."""
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns))
    return docs.select(row.alias("row"), "doc_id", "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the language model rejects; it learns from the labelled ones.

    Texts that are null or have no letter go. Repeated rows are judged alike; ids may be null.
    Without any labelled text no language is known, and every document goes.
    """
    found = identify(_whole_rows(docs), train(docs), keep=["row"])
    return found.where(~F.col("rejected")).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Of rows with the same id and text one stays, whichever. Texts without words are alike only if
    equal; null counts as empty. A null id counts as the smallest.
    """
    rows = near_duplicates(docs).groupBy("group", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("n"))
    own = F.min(F.struct("doc_id", "text_key", "n")).alias("own")
    chosen = materialize(
        rows.groupBy("group").agg(own)
        .select(F.col("own.doc_id").alias("_id"), F.col("own.text_key").alias("_key"), "own.n")
    )
    keyed = _whole_rows(docs).select("row", "doc_id", text_key(F.col("text")).alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    once = keyed.join(chosen.where("n = 1"), same, "left_semi")
    # Rows repeated under the same id and text are told apart by nothing, so any one stays.
    repeated = keyed.join(chosen.where("n > 1"), same, "left_semi")
    return once.union(repeated.dropDuplicates(["doc_id", "text_key"])).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up at least a twentieth.

    Documents without words, null texts among them, stay. Repeated rows are judged alike.
    """
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    found = contamination(_whole_rows(docs), benchmark, keep=["row"])
    return found.where(~F.col("contaminated")).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts and bring their lengths up to date; all rows stay.

    Null texts stay null and keep their length.
    """
    n_chars = F.coalesce(F.length("text").cast("long"), F.col("n_chars"))
    return mask_secrets(docs).withColumn("n_chars", n_chars).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences.

    Null and empty texts are packed as their end token alone, repeated rows once each.
    """
    return pack_documents(docs, tokenizer_file(), size=1024)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
