"""Removal of passages that occur more than once in a corpus, found by fixed-block anchors.

A passage of ``window`` words always holds a whole block of half that length that starts at a
multiple of the block length. So the index takes only those non-overlapping reference blocks, and
every rolling window of block length probes it. Blocks that are found at another place too are
extended: each full-length window around them is looked up in the same way, and overlapping windows
that repeat join into maximal exact repeats.
"""

from __future__ import annotations


from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwave.llm.exchange import by_shard, in_parts, row_schema, shard_count, unpacked
from callwave.llm.words import Words, covered, sequences, words
from callwave.sources.tables import read_table

_ASKED = "part int, shard int, seen binary, again binary, asked binary"
_FOUND = "part int, shard int, found binary"


def _repeated(rows: DataFrame, kind: type) -> DataFrame:
    """Answer each part which of the hashes it asked for occur twice or more in all parts."""

    def answer(table: pa.Table) -> pa.Table:
        # again: what a part has seen twice itself, so that it counts twice
        values, times = np.unique(np.concatenate([unpacked(table[c], kind) for c in ("seen", "again")]), return_counts=True)
        values = np.append(values[times > 1], np.iinfo(kind).max)
        asked = [np.frombuffer(x, kind) for x in table["asked"].to_pylist()]
        found = [x[values[np.searchsorted(values[:-1], x)] == x].tobytes() for x in asked]
        return pa.table({"part": table["part"], "shard": table["shard"], "found": pa.array(found, pa.binary())})

    return rows.groupBy("shard").applyInArrow(answer, _FOUND).where("length(found) > 0")


def _packed(part: int, seen: np.ndarray, asked: np.ndarray, shards: int, kind: type) -> pa.Table:
    """A row for each shard: the part's distinct hashes, those it has twice, those it asks for."""
    seen, times = np.unique(seen, return_counts=True)
    split = [dict(by_shard(x, shards)) for x in (seen, seen[times > 1], np.unique(asked))]
    none = np.zeros(0, np.uint64)
    columns = [[s.get(i, none).astype(kind).tobytes() for i in split[0]] for s in split]
    size = len(split[0])
    return pa.table(
        {"part": pa.array([part] * size, pa.int32()), "shard": pa.array(split[0], pa.int32())}
        | {name: pa.array(c, pa.binary()) for name, c in zip(("seen", "again", "asked"), columns, strict=True)}
    )


def _blocks(w: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all rolling windows, which of them fit, and which are reference blocks."""
    rolling, fits = sequences(w, size)
    place = np.arange(len(rolling)) - np.repeat(w.first[:-1], w.counts)
    return rolling, fits, fits & (place % size == 0)


def remove_repeated_passages(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text", window: int = 35
) -> DataFrame:
    """Drop every word that lies in a passage of ``window`` words found anywhere else too.

    Returns one row for each input row: the columns named in ``keep``, ``n_words``, ``n_removed``
    and ``kept_text`` (the words that stay, joined by one space). All windows are judged on the
    input, so every copy of a passage goes, the first included. A null or empty text has no words
    and gives an empty text. Repeated rows are copies like any others. Kept columns may be null;
    the other columns are ignored.
    """
    size, shards = (window + 1) // 2, shard_count(docs.sparkSession)
    parts = in_parts(docs, keep, text_col)

    def probe(table: pa.Table) -> pa.Table:
        rolling, fits, anchors = _blocks(words(table["text"]), size)
        # the shard is known from the row, so that the low half of a hash is enough here
        return _packed(table["part"][0].as_py(), rolling[fits], rolling[anchors], shards, np.uint32)

    def extend(table: pa.Table, found: pa.Table) -> pa.Table:
        w = words(table["text"])
        rolling, _, anchors = _blocks(w, size)
        hits = np.concatenate([np.zeros(0, np.uint64)] + [
            np.frombuffer(x, np.uint32).astype(np.uint64) | np.uint64(s << 32)
            for s, x in zip(found["shard"].to_pylist(), found["found"].to_pylist(), strict=True)
        ])
        at = np.flatnonzero(anchors)
        keys = (rolling[at] >> np.uint64(32)) % np.uint64(shards) << np.uint64(32) | rolling[at] & np.uint64(0xFFFFFFFF)
        hit = np.zeros(len(rolling), bool)
        hit[at[np.isin(keys, hits)]] = True
        full, fits = sequences(w, window)
        around = covered(hit[::-1], window - size + 1)[::-1] & fits  # windows that hold a hit block
        return _packed(table["part"][0].as_py() if len(table) else 0, full[around], full[around], shards, np.uint64)

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        w = words(table["text"])
        full, fits = sequences(w, window)
        gone = covered(fits & np.isin(full, unpacked(found["found"], np.uint64)), window)
        kept = []
        for i, text in enumerate(table["text"]):
            own = (text.as_py() or "").encode().split()
            drop = gone[w.first[i] : w.first[i + 1]]
            kept.append(b" ".join([x for x, d in zip(own, drop, strict=True) if not d] if drop.any() else own))
        removed = np.add.reduceat(np.append(gone, False).astype(np.int64), w.first[:-1]) * (w.counts > 0) if len(table) else w.counts
        return pa.table({"row": table["row"], "n_words": w.counts, "n_removed": removed, "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    grouped = parts.groupBy("part")
    blocks = _repeated(grouped.applyInArrow(probe, _ASKED), np.uint32)
    windows = _repeated(grouped.cogroup(blocks.groupBy("part")).applyInArrow(extend, _ASKED), np.uint64)
    kept = grouped.cogroup(windows.groupBy("part")).applyInArrow(
        remove, row_schema(parts, n_words=T.LongType(), n_removed=T.LongType(), kept_text=T.StringType())
    )
    return kept.select("row.*", "n_words", "n_removed", "kept_text")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages of 35 words that occur more than once, as digests."""
    kept = remove_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
