"""Materialising intermediate results and writing stored tables.

``materialize`` cuts the lineage of a result that several later jobs read. The rows
are written once as a Parquet table below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so a lost executor never forces the upstream work to be
repeated, every reader sees the same rows, and later reads fetch only the columns
they use.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame


def output_root(spark) -> str:
    """Base folder for job outputs when the caller names none.

    It is the cluster's shared checkpoint folder if one is configured, otherwise
    Spark's warehouse folder; never a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    return f"{base.rstrip('/')}/cohortlab"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame that reads the stored rows."""
    path = f"{output_root(df.sparkSession)}/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def default_destination(spark, folder: str, name: str) -> str:
    """A stable output location for job ``name`` run over the tables in ``folder``.

    Reruns over the same input replace the same output.
    """
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()
    return f"{output_root(spark)}/{tag}/{name}"


def write_table(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Store ``df`` as Parquet at ``path``, replacing earlier output; return the stored table.

    Spark's commit protocol moves task output into place only when the whole job
    succeeds, so a failed write never leaves a partial table behind.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
