"""Language identification by compression with a dictionary for each language.

A compressor that already knows text of a language needs fewer bytes for more of it. Each piece of a
document is compressed with every language's raw-content dictionary, and the language with the
smallest sum over all pieces wins. A narrow margin to the next one marks the answer as unsure.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwave.llm.exchange import row_schema
from callwave.llm.quality_classifier import held_out
from callwave.sources.tables import read_table

UNKNOWN = "und"


def language_dictionaries(
    examples: DataFrame, lang_col: str = "lang", text_col: str = "text", texts: int = 256, chars: int = 1024
) -> dict[str, bytes]:
    """For each language the text of at most ``texts`` examples, ``chars`` characters of each.

    The examples are those with the smallest hash of their text, and a piece is taken from their
    middle: a bounded sample that is the same on each run. Rows without language or text are left out.
    """
    text = F.col(text_col)
    rows = examples.where(F.col(lang_col).isNotNull() & text.rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text).alias("order"),
        F.substring(text, F.greatest(F.lit(1), ((F.length(text) - chars) / 2).cast("int")), F.lit(chars)).alias("piece"),
    )
    chosen = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order", "piece"))).where(F.col("rank") <= texts)
    found: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "rank").collect():
        found.setdefault(row["lang"], []).append(row["piece"])
    return {lang: "\n".join(pieces).encode() for lang, pieces in found.items()}


def predict_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], keep: Sequence[str] = ("doc_id",), text_col: str = "text",
    piece: int = 2048, level: int = 6, min_margin: float = 0.01,
) -> DataFrame:
    """Predict the language of every whole text; one row for each input row.

    Returns the columns named in ``keep``, ``lang_pred``, ``score`` (0 to 1: how much smaller the
    best language is than the next) and ``sure`` (whether that margin, as a share of the size,
    reaches ``min_margin``). A text that is null or has no letters is ``und`` with score 0. Equal
    sizes go to the first language by name. With no dictionaries every text is ``und``.
    """
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_col).cast("string").alias("text"))
    langs = sorted(dictionaries)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        presses = []
        for lang in langs:
            known = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=level)
            presses.append(zstandard.ZstdCompressor(level=level, dict_data=known, write_content_size=False, write_checksum=False))
        for batch in batches:
            lettered = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False).to_pylist()
            best, margins = [], []
            for cell, letters in zip(batch["text"], lettered, strict=True):
                if not letters or not langs:
                    best.append(UNKNOWN)
                    margins.append(0.0)
                    continue
                data = cell.as_py().lower().encode()
                sizes = [sum(len(p.compress(data[i : i + piece])) for i in range(0, len(data), piece)) for p in presses]
                first, second = (sorted(sizes) * 2)[:2]
                best.append(langs[int(np.argmin(sizes))])
                margins.append((second - first) / second if len(langs) > 1 else 1.0)
            margin = np.array(margins)
            yield pa.RecordBatch.from_pydict({
                "row": batch["row"], "lang_pred": pa.array(best, pa.string()), "score": margin / (margin + min_margin), "sure": margin >= min_margin,
            })

    schema = row_schema(rows, lang_pred=T.StringType(), score=T.DoubleType(), sure=T.BooleanType())
    return rows.mapInArrow(predict, schema).select("row.*", "lang_pred", "score", "sure")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    found = predict_language(docs, language_dictionaries(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "sure")
