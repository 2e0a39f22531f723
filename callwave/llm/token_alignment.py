"""Alignment of two tokenizers: which of their tokens stand for the same text.

Both tokenizers cut a text into byte ranges. All ranges of a text are sorted by start, and the running
maximum of their ends shows where both end at once: a range that starts there opens a new group. Every
token of one tokenizer is linked with every token of the other in its group. How many documents hold a
link tells the usual counterpart of a token from a chance one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwave.llm.exchange import row_schema, shard_count
from callwave.llm.words import ends_of, mixed
from callwave.sources.tables import read_table
from callwave.workspace import saved

#: How a byte-level tokenizer splits text before it joins bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TEXT = 1 << 19  # bytes of text that are aligned at once
_PART = 1 << 25  # bytes of text whose links are counted together
_B_IDS = 1 << 31


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer in memory: how it encodes texts, and the bytes that each id stands for."""

    encode: Callable[[list[str]], list[list[int]]]
    pieces: list[bytes]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(p) for p in self.pieces])


def _byte_signs() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for
    themselves, the others for the characters from 256 on, in order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def byte_tokenizer(definition: bytes) -> Tokenizer:
    """A byte-level tokenizer from its JSON file, whose ids follow the order of its merges. A space is
    put before each text; strings of special tokens are plain text."""
    signs, added = _byte_signs(), json.loads(definition)
    special = {t["content"] for t in added["added_tokens"]}
    ids = {bytes(signs[c] for c in token): i for token, i in added["model"]["vocab"].items() if token not in special}
    pieces = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        pieces[i] = token
    core = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ids, special_tokens={})
    return Tokenizer(lambda texts: [core.encode_ordinary(" " + t) for t in texts], pieces)


@cache
def piece_tokenizer(definition: bytes) -> Tokenizer:
    """A tokenizer of word pieces from its model file. It puts a space before each text itself."""
    core = sentencepiece.SentencePieceProcessor(model_proto=definition)
    ids = range(core.get_piece_size())
    pieces = [bytes([int(p[1:-1], 16)]) if core.is_byte(i) else b"" if core.is_control(i) or core.is_unknown(i) else p.replace("▁", " ").encode() for i, p in zip(ids, core.id_to_piece([*ids]), strict=True)]
    return Tokenizer(lambda texts: core.encode(texts, num_threads=1), pieces)


def groups_of(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each byte range; groups are numbered by place. Ranges of a group overlap in a chain."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.append(True, starts[order][1:] >= reach[:-1]) if len(order) else np.zeros(0, bool)
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(opens) - 1
    return out


def _distinct(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each id of a group once: group, id and how often it is there."""
    keys, times = np.unique(groups * _B_IDS + ids, return_counts=True)
    return keys // _B_IDS, keys % _B_IDS, times


def _pairs(ga: np.ndarray, a: np.ndarray, gb: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id pair and number of links for all pairs of different ids within the groups. Long runs of
    one token are counted, not spelled out."""
    (ga, a, ta), (gb, b, tb) = _distinct(ga, a), _distinct(gb, b)
    first, last = np.searchsorted(gb, ga), np.searchsorted(gb, ga, "right")
    left = np.repeat(np.arange(len(ga)), last - first)
    right = np.arange(len(left)) - np.repeat(ends_of(last - first)[:-1] - first, last - first)
    return ga[left], a[left] * _B_IDS + b[right], ta[left] * tb[right]


@cache
def _signed(sign: str, ids: int) -> list[str]:
    return [f"{i}{sign}" for i in range(ids)]


def _spelled(groups: np.ndarray, kinds: np.ndarray, ids: np.ndarray) -> list[str]:
    """Each token's id and the sign after it, by group and side: ``,`` within a side, ``|`` between
    sides, ``;`` between groups."""
    keys = 2 * groups + kinds
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    last = np.append(keys[1:] != keys[:-1], True)
    size = 1 << int(ids.max(initial=0)).bit_length()
    names = [x for sign in ",|;" for x in _signed(sign, size)]
    return [names[i] for i in (ids + size * np.where(last, 1 + keys % 2, 0)).tolist()]


@dataclass(frozen=True)
class Alignment:
    """Tokens of a, tokens of b, groups and links; the groups spelled out; each id pair and its links."""

    counts: tuple[int, int, int, int]
    groups: str
    pairs: np.ndarray
    links: np.ndarray


def align_texts(texts: Sequence[str], a: Tokenizer, b: Tokenizer) -> list[Alignment]:
    """Align each text. All is 0 or empty for one that is empty or that a tokenizer doesn't give back
    byte by byte."""
    found, fits = [t.encode([*texts]) for t in (a, b)], [bool(t) for t in texts]
    for tokenizer, own in zip((a, b), found, strict=True):
        fits = [ok and b"".join([tokenizer.pieces[i] for i in ids]) == b" " + t.encode() for ok, ids, t in zip(fits, own, texts, strict=True)]
    counts, ids, starts = [], [], []
    for tokenizer, own in zip((a, b), found, strict=True):
        kept = [np.array(x if ok else [], np.int64) for x, ok in zip(own, fits, strict=True)]
        counts.append(np.array([len(x) for x in kept], np.int64))
        ids.append(np.concatenate([np.zeros(0, np.int64), *kept]))
        starts.append(ends_of(tokenizer.lengths[ids[-1]]))
    # the texts lie end to end, so that each one's groups follow those of the one before
    groups = groups_of(np.concatenate([x[:-1] for x in starts]), np.concatenate([x[1:] for x in starts]))
    ga, gb = groups[: len(ids[0])], groups[len(ids[0]) :]
    spelled = _spelled(groups, np.repeat([0, 1], [len(ga), len(gb)]), np.concatenate(ids))
    borders, tokens = np.append(ga, len(ga) and ga[-1] + 1)[ends_of(counts[0])], ends_of(counts[0] + counts[1])
    at, pairs, times = _pairs(ga, ids[0], gb, ids[1])
    cuts, out = np.searchsorted(at, borders), []
    for i in range(len(texts)):
        own, first = np.unique(pairs[cuts[i] : cuts[i + 1]], return_inverse=True)
        links = np.bincount(first, times[cuts[i] : cuts[i + 1]], len(own)).astype(np.int64)
        sizes = int(counts[0][i]), int(counts[1][i]), int(borders[i + 1] - borders[i]), int(links.sum())
        out.append(Alignment(sizes, "".join(spelled[tokens[i] : tokens[i + 1]])[:-1], own, links))
    return out


def _packed(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.diff(c, prepend=0).astype(np.int64).tobytes() for c in columns), 1)


def _unpacked(cell: bytes, columns: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(cell), np.int64).reshape(columns, -1), axis=1)


def align_tokens(docs: DataFrame, a: bytes, b: bytes, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """Align the tokens of every whole text; ``a`` is the content of a byte-level tokenizer's JSON file,
    ``b`` that of a word-piece model. One row for each input row.

    Returns ``row`` (a struct of the columns named in ``keep``), ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``groups`` (token ids as in ``1,2|7;3|8,9``), and for :func:`count_links` ``links`` and
    ``part``. A text that is null, empty, or that a tokenizer changes has no tokens: 0 and an empty text.
    Kept columns may be null; other columns are ignored.
    """
    rows = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    counts = ("n_a", "n_b", "n_groups", "n_links")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, seen = (byte_tokenizer(a), piece_tokenizer(b)), 0
        for batch in batches:
            ends = ends_of(pc.binary_length(batch["text"]).to_numpy().astype(np.int64))
            at = 0
            while at < batch.num_rows:
                until = max(at + 1, int(np.searchsorted(ends, ends[at] + _TEXT, "right")) - 1)
                some = batch.slice(at, until - at)
                found = align_texts(some["text"].to_pylist(), *tokenizers)
                part = TaskContext.get().partitionId() << 32 | (seen + int(ends[at])) // _PART
                yield pa.RecordBatch.from_pydict(
                    {"row": some["row"]} | {c: pa.array([x.counts[i] for x in found], pa.int64()) for i, c in enumerate(counts)}
                    | {"groups": pa.array([x.groups for x in found], pa.string()), "links": pa.array([_packed(x.pairs, x.links) for x in found], pa.binary()), "part": np.full(len(found), part)}
                )
                at = until
            seen += int(ends[-1])

    schema = row_schema(rows, **{c: T.LongType() for c in counts}, groups=T.StringType(), links=T.BinaryType(), part=T.LongType())
    return rows.mapInArrow(align, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` and ``part`` by ``n_best`` and ``count_sum``.

    An id pair counts the documents that hold it linked; repeated rows are documents of their own.
    ``count_sum`` adds up the counts of a document's links, ``n_best`` is how many of them have the
    highest count of their first id. The documents of a part ask for their pairs together, so a
    pair that is everywhere reaches its shard once from each part. ``aligned`` is read twice and should be saved.
    """
    shards = shard_count(aligned.sparkSession)
    asked_schema = "part long, shard int, pairs binary, documents binary"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, pairs, documents = None, np.zeros(0, np.int64), np.zeros(0, np.int64)

        def asked() -> pa.RecordBatch:
            shard = (mixed((pairs // _B_IDS).astype(np.uint64)) % np.uint64(shards)).astype(np.int32)
            used = np.unique(shard)
            cells = [(_packed(pairs[shard == s]), _packed(documents[shard == s])) for s in used]
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * len(used), pa.int64()), pa.array(used), *(pa.array([c[i] for c in cells], pa.binary()) for i in (0, 1))], ["part", "shard", "pairs", "documents"]
            )

        for batch in batches:
            parts = batch["part"].to_numpy()
            for own in np.split(np.arange(len(parts)), np.flatnonzero(np.diff(parts)) + 1):
                if not len(own):
                    continue
                if part is not None and parts[own[0]] != part:
                    yield asked()
                    pairs, documents = pairs[:0], documents[:0]
                part = int(parts[own[0]])
                new = np.concatenate([_unpacked(x, 2)[0] for x in batch["links"].slice(own[0], len(own)).to_pylist()])
                pairs, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
                documents = np.bincount(at, np.concatenate([documents, np.ones(len(new), np.int64)]), len(pairs)).astype(np.int64)
        if part is not None:
            yield asked()

    def answer(table: pa.Table) -> pa.Table:
        asked = [_unpacked(x, 1)[0] for x in table["pairs"].to_pylist()]
        pairs, at = np.unique(np.concatenate(asked), return_inverse=True)
        documents = np.bincount(at, np.concatenate([_unpacked(x, 1)[0] for x in table["documents"].to_pylist()]), len(pairs)).astype(np.int64)
        _, first, own = np.unique(pairs // _B_IDS, return_index=True, return_inverse=True)
        best = documents == np.maximum.reduceat(documents, first)[own] if len(pairs) else documents > 0
        answers = np.split((2 * documents + best)[at], np.cumsum([len(x) for x in asked])[:-1])
        return pa.table({"part": table["part"], "pairs": table["pairs"], "answers": pa.array([_packed(x) for x in answers], pa.binary())})

    def look_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        pairs, values = (np.concatenate([np.zeros(0, np.int64), *(_unpacked(x, 1)[0] for x in answers[c].to_pylist())]) for c in ("pairs", "answers"))
        order = np.argsort(pairs)
        pairs, values = pairs[order], values[order]
        best, total = [], []
        for cell in table["links"].to_pylist():
            own, links = _unpacked(cell, 2)
            found = values[np.searchsorted(pairs, own)]
            best.append(int((links * (found & 1)).sum()))
            total.append(int((links * (found >> 1)).sum()))
        return table.drop_columns(["links", "part"]).append_column("n_best", pa.array(best, pa.int64())).append_column("count_sum", pa.array(total, pa.int64()))

    answers = aligned.select("part", "links").mapInArrow(ask, asked_schema).groupBy("shard").applyInArrow(answer, "part long, pairs binary, answers binary")
    rest = [f for f in aligned.schema if f.name not in ("links", "part")]
    schema = T.StructType([*rest, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    ordered = aligned.select(*[f.name for f in rest], "links", "part")
    return ordered.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(look_up, schema)


def document_alignments(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in every document. ``tokenizers`` is the folder of their
    files; without it the environment variable TOKENIZER_DIR names it."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    a, b = (open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokens(read_table(spark, root, "documents"), a, b)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = count_links(saved(aligned.withColumn("groups_sha256", digest).drop("groups")))
    return counted.select("row.*", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
