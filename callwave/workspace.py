"""Where jobs keep intermediate tables, progress and published output.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``. When the setting is
absent on a local master (tests, a laptop), a fresh folder is made and registered as the checkpoint
folder; on a cluster an unset folder is an error, since a machine-local folder would be lost with
the executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for a local session when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="callwave-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there from now on."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` with its settings, in which names that differ only by case are two names.

    A table with two such columns can be saved if it was made in this session; ``spark`` stays as it is.
    """
    beside = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            beside.conf.set(key, value)
    beside.conf.set("spark.sql.caseSensitive", "true")
    return beside
