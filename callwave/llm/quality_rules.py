"""Quality rules for documents: basic counts, then compression bands.

Prose compresses within a band that rises with its length. Text that a compressor shrinks much more
repeats itself; text that it hardly shrinks is random characters or encoded data. The bands hold for
the whole document and for chunks of fixed size, which show a bad stretch inside a document that
looks right on the whole. Symbols and table marks between words compress like prose, so they are
counted instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwave.llm.exchange import row_schema
from callwave.llm.statistics import text_counts
from callwave.llm.words import slices
from callwave.sources.tables import read_table

_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Bands:
    """Limits of the compression ratio (bytes before to bytes after) for zstandard's ``level``.

    A text of 512 bytes leaves the band if its ratio is under ``least`` or over ``most``. Each doubling
    adds ``rise`` to the lower limit, less and less so by ``bend`` and for ``longest`` doublings at
    most, and ``most_rise`` to the upper one, without end: the longer a natural text, the more of it
    was said before. Scripts with two or three bytes a letter, manuals and licences reach four fifths
    of the upper limit and more; looped text lies far above it. A document is rejected if it leaves
    the band as a whole, or if more than ``bad_share`` of its full chunks of ``chunk`` bytes do.
    """

    level: int = 3
    least: float = 1.13
    rise: float = 0.22
    bend: float = 0.016
    longest: float = 6.5
    most: float = 3.0
    most_rise: float = 0.25
    chunk: int = 2048
    bad_share: float = 0.25

    def leaves(self, size: int, ratio: float) -> bool:
        doublings = math.log2(max(size, 1) / 512)
        low = min(doublings, self.longest)
        return not self.least + self.rise * low - self.bend * low**2 <= ratio <= self.most + self.most_rise * doublings


def _repeated_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
    return len(lines) - len({*lines})


def judge_quality(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text",
    min_words: int = 50, max_repeat_percent: int = 50, max_symbol_percent: int = 7, bands: Bands = Bands(),
) -> DataFrame:
    """Judge every whole text; one row for each input row.

    Returns the columns named in ``keep`` and: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in three-word sequences that the text has more than once),
    ``base_failed`` (too few words, or more than ``max_repeat_percent`` of them repeated), ``ratio``,
    ``bad_chunks`` (the share of chunks outside their band) and ``kept``. Texts with more than ``max_symbol_percent`` symbols for
    100 characters in words aren't kept either. A null or empty text has no words and fails. Kept
    columns may be null; repeated rows are judged alike; other columns are ignored.
    """
    text = F.col(text_col).cast("string").alias("text")
    rows = docs.select(F.struct(*[c for c in keep if c != text_col]).alias("row"), text)
    passed = {"text": T.StringType()} if text_col in keep else {}  # the text goes to Python only once
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=bands.level)
        for batch in slices(batches):
            c = text_counts(batch["text"])
            failed = (c.n_words < min_words) | (100 * c.n_repeat_words > max_repeat_percent * c.n_words)
            lines, ratios, bad = [], [], []
            for cell in batch["text"]:
                text = cell.as_py() or ""
                data = text.encode()
                lines.append(_repeated_lines(text))
                ratios.append(len(data) / len(press.compress(data)))
                chunks = [bands.leaves(bands.chunk, bands.chunk / len(press.compress(data[i : i + bands.chunk]))) for i in range(0, len(data) - bands.chunk + 1, bands.chunk)]
                bad.append(sum(chunks) / max(1, len(chunks)))
            outside = [bands.leaves(n, r) for n, r in zip(c.bytes_.sum(1), ratios, strict=True)]
            symbols = c.of(_SYMBOLS)
            kept = ~failed & (100 * symbols <= max_symbol_percent * c.word_chars) & ~np.array(outside, bool) & (np.array(bad) <= bands.bad_share)
            values = c.n_words, c.word_chars, symbols, pa.array(lines, pa.int64()), c.n_repeat_words
            yield pa.RecordBatch.from_pydict(
                {"row": batch["row"]} | {name: batch[name] for name in passed} | dict(zip(counts, values, strict=True))
                | {"base_failed": failed, "ratio": pa.array(ratios, pa.float64()), "bad_chunks": pa.array(bad, pa.float64()), "kept": kept}
            )

    schema = row_schema(
        rows, **passed, **{c: T.LongType() for c in counts}, base_failed=T.BooleanType(), ratio=T.DoubleType(), bad_chunks=T.DoubleType(), kept=T.BooleanType()
    )
    judged = rows.mapInArrow(judge, schema)
    return judged.select("row.*", *[F.col(c).alias(text_col if c in passed else c) for c in schema.fieldNames()[1:]])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality counts of every document and whether it is kept."""
    judged = judge_quality(read_table(spark, root, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "bad_chunks"
    )
