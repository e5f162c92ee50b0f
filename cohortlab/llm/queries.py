"""The operators applied to whole stored tables: functions of a session and a folder.

The folder holds ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings`` as Parquet. Tokenizer files are
found in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.clustering import cluster_vectors
from cohortlab.llm.decontamination import contamination
from cohortlab.llm.filter_audit import audit_filters
from cohortlab.llm.language import identify, train
from cohortlab.llm.mixing import mix_sources
from cohortlab.llm.near_duplicates import near_duplicates
from cohortlab.llm.packing import pack_documents
from cohortlab.llm.pages import main_texts
from cohortlab.llm.secrets import secret_spans
from cohortlab.llm.sharding import shard_documents
from cohortlab.llm.token_counts import token_counts
from cohortlab.sources.tables import table_path


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What every document has in common with the benchmark items."""
    return contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 24 shards of nearly equal size."""
    return shard_documents(_read(spark, folder, "documents"), shards=24)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, and whether it is over 512."""
    return token_counts(_read(spark, folder, "documents"), tokenizer_file(), limit=512)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four in five of the labelled ones.

    ``held_out`` documents are those that training never sees.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = _read(spark, folder, "documents").withColumn("held_out", held_out)
    model = train(docs.where(~F.col("held_out")))
    return identify(docs, model, keep=("doc_id", "held_out"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(_read(spark, folder, "pages"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in every document."""
    return secret_spans(_read(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by word 5-grams at similarity 0.8."""
    return near_duplicates(_read(spark, folder, "documents")).drop("text_key", "group")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return pack_documents(_read(spark, folder, "documents"), tokenizer_file(), size=1024)


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 8 clusters, after 10 rounds of k-means."""
    return cluster_vectors(_read(spark, folder, "embeddings"), clusters=8, rounds=10)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources, weighing 5, 2, 1 in turn, takes of every document.

    Documents labelled as good are drawn before others, and those labelled as bad after them.
    """
    weight = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0)
    quality = _read(spark, folder, "labels").select("doc_id", weight.alias("weight"))
    return mix_sources(_read(spark, folder, "documents"), quality)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove of each language, in every order of the filters."""
    return audit_filters(_read(spark, folder, "documents"), _read(spark, folder, "labels"))
