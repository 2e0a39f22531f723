"""Compact exchange between the parts of a corpus and the shards of a hash space.

Asking for every word position whether it occurs elsewhere would shuffle one row for each. Here
the documents lie in parts of about a shuffle partition each; a part sends every shard one row with
its hashes packed, the shard answers with one row for each part. So a hash that very many documents
hold reaches its shard once from each part, not once from each document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shard_count(spark: SparkSession) -> int:
    """As many shards as the session has shuffle partitions, whose number grows with the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def part_count(spark: SparkSession) -> int:
    """Twice as many parts, as they hold whole texts and a shuffle deals them out unevenly."""
    return 2 * shard_count(spark)


def in_parts(docs: DataFrame, keep: Sequence[str], text_col: str) -> DataFrame:
    """Columns ``row`` (a struct of the kept columns), ``text`` and ``part``: documents in even
    parts, whatever their ids are."""
    text = F.col(text_col).cast("string")
    part = F.pmod(F.xxhash64(text, *keep), F.lit(part_count(docs.sparkSession))).cast("int")
    return docs.select(F.struct(*keep).alias("row"), text.alias("text"), part.alias("part"))


def row_schema(parts: DataFrame, **more: T.DataType) -> T.StructType:
    """The schema of rows that carry ``row`` on beside new columns."""
    return T.StructType([parts.schema["row"], *(T.StructField(k, v) for k, v in more.items())])


def by_shard(hashes: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that has hashes, with those. The high half chooses the shard."""
    shard = (hashes >> np.uint64(32)).astype(np.int64) % shards
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    for i in np.flatnonzero(np.diff(cuts)):
        yield int(i), hashes[order[cuts[i] : cuts[i + 1]]]


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values of a column of packed arrays."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)
