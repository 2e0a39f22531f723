"""From raw documents to a training mix, in five stages.

Every stage takes all documents that the one before has kept, as a table with the columns of
``documents``, and its decisions take effect in what it returns. The stages are written as Parquet
in the shared checkpoint folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwave.llm.common_lines import drop_common_lines
from callwave.llm.decontamination import find_benchmark_text
from callwave.llm.mixing import mix_sources
from callwave.llm.near_duplicates import near_duplicates
from callwave.llm.quality_rules import judge_quality
from callwave.sources.parquet import write_parquet
from callwave.sources.tables import read_table
from callwave.workspace import new_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents that pass the quality rules. A null or empty text doesn't."""
    return judge_quality(docs, keep=docs.columns).where("kept").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share. A null text becomes empty."""
    rest = [c for c in docs.columns if c not in ("text", "n_chars")]
    kept = drop_common_lines(docs, keep=rest).withColumn("text", F.col("kept_text"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Rows with one id are one document; of rows equal in id and text one stays. Documents without an
    id or without words stay.
    """
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents that hold no passage of the benchmark. Rows with one id are one document."""
    found = find_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))
    leaked = found.where("contaminated").select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: a row for each time that a document is taken, with its ``slot`` and ``turn``.

    Documents are taken whole. The one that reaches its source's target is taken if that comes nearer to
    the target than leaving it out. Documents without words are left out. Repeated rows are one document
    with more turns.
    """
    keyed = docs.withColumn("_key", F.xxhash64(*docs.columns))
    planned, pieces = mix_sources(keyed, keep=["_key"])
    taken = pieces.groupBy("key", "turn").agg(F.min("slot").alias("slot"), F.sum("n_words").alias("n_words"))
    turns = planned.select("_key", "key", "size").join(taken, "key").where("2 * n_words >= size")
    mixed = keyed.dropDuplicates(["_key"]).join(turns.select("_key", "slot", "turn"), "_key")
    return mixed.select(*docs.columns, "slot", "turn")


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spark.read.parquet(write_parquet(stage(spark, docs, sf_dir), new_folder(spark, "corpus")))
    return docs
