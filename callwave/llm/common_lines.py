"""Removal of lines that many documents share, through a sharded minimal perfect hash.

Each shard of the line index holds the distinct line hashes of its share of the hash space as a
minimal perfect hash (levels of bits, in which every line owns one set bit), which leads to compact
arrays of fingerprints and document counts. Documents probe these arrays in packed batches; their
lines are never joined with each other.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwave.llm.exchange import by_shard, in_parts, row_schema, shard_count, unpacked
from callwave.llm.words import LOWER, mixed
from callwave.sources.tables import read_table

_BLANK = b" \t\n\v\f\r"
_INDEX = "shard int, sizes binary, bits binary, prints binary, documents binary"
_SIZES, _PRINTS, _COUNTS = np.int64, np.uint32, np.uint32


def _slots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(hashes + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


def perfect_hash(hashes: np.ndarray) -> list[np.ndarray]:
    """Levels of bits in which each of the distinct hashes owns one: where two meet, both go on to
    the next level."""
    levels: list[np.ndarray] = []
    while len(hashes):
        slots = _slots(hashes, len(levels), 2 * len(hashes))
        alone = np.bincount(slots, minlength=2 * len(hashes)) == 1
        levels.append(alone)
        hashes = hashes[~alone[slots]]
    return levels


def places(levels: Sequence[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """The number of each hash's bit among all set bits; -1 if it has none. A hash that was never
    put in may get the number of another."""
    out, open_, before = np.full(len(hashes), -1), np.arange(len(hashes)), 0
    for i, level in enumerate(levels):
        slots = _slots(hashes[open_], i, len(level))
        found = level[slots]
        out[open_[found]] = before + np.cumsum(level)[slots[found]] - 1
        before, open_ = before + int(level.sum()), open_[~found]
    return out


def _line_hashes(text: str | None, min_chars: int) -> list[int | None]:
    """A hash for each line's key; None for keys that are too short to judge."""
    keys = [x.strip(_BLANK) for x in (text or "").encode().translate(LOWER.tobytes()).split(b"\n")]
    return [xxhash.xxh3_64_intdigest(k) if len(k) >= min_chars and len(k.decode()) >= min_chars else None for k in keys]


def _packed_lines(parts: DataFrame, min_chars: int) -> DataFrame:
    """For each part and shard: distinct line hashes, with the number of the part's documents."""
    shards = shard_count(parts.sparkSession)

    def pack(table: pa.Table) -> pa.Table:
        lines = [x for t in table["text"] for x in {*_line_hashes(t.as_py(), min_chars)} if x is not None]
        hashes, documents = np.unique(np.array(lines, np.uint64), return_counts=True)
        rows = [(s, own.tobytes(), documents[np.searchsorted(hashes, own)].astype(_COUNTS).tobytes()) for s, own in by_shard(hashes, shards)]
        shard, own, counts = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.table({
            "part": pa.array([table["part"][0].as_py()] * len(rows), pa.int32()), "shard": pa.array(shard, pa.int32()),
            "lines": pa.array(own, pa.binary()), "documents": pa.array(counts, pa.binary()),
        })

    return parts.groupBy("part").applyInArrow(pack, "part int, shard int, lines binary, documents binary")


def _line_index(lines: DataFrame) -> DataFrame:
    """One row for each shard: its perfect hash, fingerprints and document counts."""

    def build(table: pa.Table) -> pa.Table:
        hashes, at = np.unique(unpacked(table["lines"], np.uint64), return_inverse=True)
        documents = np.bincount(at, unpacked(table["documents"], _COUNTS), len(hashes))
        levels = perfect_hash(hashes)
        order = places(levels, hashes)
        prints, counts = np.zeros(len(hashes), _PRINTS), np.zeros(len(hashes), _COUNTS)
        prints[order], counts[order] = hashes.astype(_PRINTS), np.minimum(documents, np.iinfo(_COUNTS).max)
        sizes = np.array([len(x) for x in levels], _SIZES)
        arrays = sizes, np.packbits(np.concatenate([np.zeros(0, bool), *levels])), prints, counts
        return pa.table([table["shard"][:1].combine_chunks(), *(pa.array([x.tobytes()], pa.binary()) for x in arrays)], ["shard", "sizes", "bits", "prints", "documents"])

    return lines.groupBy("shard").applyInArrow(build, _INDEX)


def drop_common_lines(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text", min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    r"""Drop every line whose key is found in at least ``min_documents`` documents.

    A line's key is the line without white space at its ends, A-Z in small letters. Keys of fewer
    than ``min_chars`` code points are never dropped. Returns one row for each input row: the columns
    named in ``keep``, ``n_lines``, ``n_dropped`` and ``kept_text`` (the other lines as they were,
    joined by \n). A null or empty text is one empty line. A line counts once in a document, however
    often it stands there; repeated rows count as documents of their own. Kept columns may be null;
    the other columns are ignored.
    """
    parts = in_parts(docs, keep, text_col)
    lines = _packed_lines(parts, min_chars)

    def probe(asked: pa.Table, index: pa.Table) -> pa.Table:
        sizes, bits, prints, counts = (unpacked(index[c], t) for c, t in (("sizes", _SIZES), ("bits", np.uint8), ("prints", _PRINTS), ("documents", _COUNTS)))
        levels = np.split(np.unpackbits(bits)[: sizes.sum()].astype(bool), np.cumsum(sizes)[:-1])
        # all rows at once, as the ranks of the set bits are counted anew for each call
        own = unpacked(asked["lines"], np.uint64)
        at = places(levels, own)
        common = (at >= 0) & (prints[at] == own.astype(_PRINTS)) & (counts[at] >= min_documents)
        ends = np.cumsum([len(x) // 8 for x in asked["lines"].to_pylist()])[:-1]
        found = [x[c].tobytes() for x, c in zip(np.split(own, ends), np.split(common, ends), strict=True)]
        return pa.table({"part": asked["part"], "common": pa.array(found, pa.binary())})

    def drop(table: pa.Table, found: pa.Table) -> pa.Table:
        common = {*unpacked(found["common"], np.uint64).tolist()}
        kept, n_lines, n_dropped = [], [], []
        for cell in table["text"]:
            text = cell.as_py() or ""
            stay = [x not in common for x in _line_hashes(text, min_chars)]
            kept.append(text if all(stay) else "\n".join(x for x, s in zip(text.split("\n"), stay, strict=True) if s))
            n_lines.append(len(stay))
            n_dropped.append(len(stay) - sum(stay))
        return pa.table({"row": table["row"], "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64()), "kept_text": pa.array(kept, pa.string())})

    common = lines.groupBy("shard").cogroup(_line_index(lines).groupBy("shard")).applyInArrow(probe, "part int, common binary")
    kept = parts.groupBy("part").cogroup(common.where("length(common) > 0").groupBy("part")).applyInArrow(
        drop, row_schema(parts, n_lines=T.LongType(), n_dropped=T.LongType(), kept_text=T.StringType())
    )
    return kept.select("row.*", "n_lines", "n_dropped", "kept_text")


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that ten or more of them share, as digests."""
    kept = drop_common_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
