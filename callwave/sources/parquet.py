"""Parquet sinks and read-back with declared schemas.

Partitioned datasets keep every key in the folder names (``key=value``), so their files hold only
the remaining columns; reading them back with the declared schema restores the key types, and a
null key comes back as null. Overwrite replaces the whole folder, so no stale partition survives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from callwave.workspace import new_folder


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` unpartitioned under a save mode; return the path."""
    df.write.mode(mode).parquet(path)
    return path


def write_partitioned(
    df: DataFrame, path: str, partition_cols: Sequence[str], mode: str = "overwrite", cluster: bool = False
) -> str:
    """Write ``df`` in ``key=value`` folders of ``partition_cols`` under a save mode; return the path.

    ``cluster`` gathers each key's rows into one task, which gives one file per key: right for count
    tables. Their rows are few but their folders many, so the number of tasks is fixed; Spark would
    otherwise merge them into one that makes all folders. Without ``cluster`` keys are gathered too,
    but a busy key is split into files of the advisory partition size: right for large tables.
    """
    cols = list(partition_cols)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    data = df.repartition(tasks, *cols) if cluster else df.hint("rebalance", *cols)
    data.write.mode(mode).partitionBy(*cols).parquet(path)
    return path


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder with a declared schema, columns in the schema's order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def as_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new Parquet folder and read it from there from now on.

    Right for large tables that several steps read: Parquet takes a fraction of a checkpoint's space, and a
    step reads only its columns.
    """
    return read_back(df.sparkSession, write_parquet(df, new_folder(df.sparkSession, purpose)), df.schema)


def stored_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like :func:`read_back`, but a folder that doesn't exist yet is an empty table."""
    try:
        return read_back(spark, path, schema)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> str:
    """Write ``df`` like :func:`write_partitioned`, replacing only the partitions that it holds."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)
    return path
