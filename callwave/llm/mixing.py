"""Mixing text sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end; the stream is cut into blocks of equal
numbers of words. The schedule is a row of slots: the golden-ratio point of a slot, mapped through
the cumulated targets, names its source, and the slot's rank in that source names the block. A block
that no slot names isn't taken. So at any point of the mix every source has had close to its share,
without drawing lots.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from math import gcd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callwave.llm.exchange import part_count
from callwave.sources.tables import read_table
from callwave.workspace import saved

_GOLDEN = 0.6180339887498949
_SLOTS = 65_536
#: Bins of the unit interval through which points find their source with an equality join.
_BINS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2) -> DataFrame:
    """The words that each source gives: ``source``, ``source_size``, ``target`` and ``number``.

    ``sizes`` has the columns source and size. Sources in code-point order, null last, take the
    weights in turn and share ``share`` times all words by them. A target stops at ``most`` times its
    source's size; the excess goes to the others by weight until none is above. The windows without
    a partition see one row for each source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("number", number).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("number") % len(weights) + 1)
    ).withColumn("limit", most * F.col("source_size"))
    # the level is the amount for a weight of 1: sources whose limit lies lower are full before it
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    every = Window.partitionBy()
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    level = left / F.sum("weight").over(after)
    levels = weighted.withColumn("level", F.when(level * F.col("weight") <= F.col("limit"), level))
    target = F.least("limit", F.coalesce(F.max("level").over(every) * F.col("weight"), "limit"))
    return levels.select("source", "source_size", target.cast("double").alias("target"), "number")


def _before(df: DataFrame, group: str, part: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the group, by ``part`` and then ``order``.
    Only sums go over a whole group; the rows of each part are ordered on their own."""
    sums = df.groupBy(group, part).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(group, part, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.join(starts, [group, part]).withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0))).drop("_start")


def golden_step(slots: int) -> int:
    """The number nearest to the golden section of ``slots`` that has no factor in common with it. Its
    multiples, modulo ``slots``, come to every point once and are spread evenly at any time."""
    middle = max(1, round(slots * _GOLDEN))
    return next(m for d in count() for m in (middle - d, middle + d) if m > 0 and gcd(m, slots) == 1)


def schedule(targets: DataFrame, block: int) -> DataFrame:
    """``slot``, the source's ``number``, and ``block``, the slot's rank among those of its source. Every
    source has as many slots as its target has blocks."""
    blocks = F.ceil(F.round("target") / block)
    until = F.sum(blocks).over(Window.orderBy("number"))
    slots = targets.agg(F.sum(blocks)).first()[0] or 0
    width = slots // _BINS + 1
    bounds = targets.select("number", (until - blocks).alias("low"), until.alias("high")).where("low < high")
    bins = bounds.withColumn("bin", F.explode(F.expr(f"sequence(low div {width}, (high - 1) div {width})")))
    point = F.expr(f"CAST(CAST(id AS DECIMAL(19, 0)) * {golden_step(slots)} % {max(slots, 1)} AS BIGINT)")
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), F.expr(f"id div {_SLOTS}").alias("run"), point.alias("point"))
    named = points.withColumn("bin", F.expr(f"point div {width}")).join(bins, "bin").where("point >= low AND point < high")
    return _before(named.select("run", "slot", "number", F.lit(1).alias("one")), "number", "run", ["slot"], "one", "block").select("slot", "number", "block")


def mix_sources(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2, block: int = 4096, seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all documents; returns the documents and the pieces of them to take, in order.

    The documents have the columns named in ``keep``, ``key``, ``size`` (words; null: 0),
    ``source_size`` and ``target`` (of their source, see ``source_targets``), one row for each input
    row. A piece has the ``key`` of its document, ``slot`` (its place in the mix), ``turn`` (how often the document came before), ``first_word`` and ``n_words``. The last
    block of a source ends at its target, so the sums are exact to a word. Documents without words
    are in no piece. A null source is a source; reruns give the same mix. Repeated rows are
    documents of their own; other columns are ignored.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = saved(docs.select(
        F.struct(*keep).alias("row"), F.monotonically_increasing_id().alias("key"),
        F.xxhash64(F.lit(seed), text_col, source_col, *keep).alias("order"), F.col(source_col).alias("source"), words.alias("size")
    ))
    targets = saved(source_targets(rows, weights, share, most))
    sized = rows.join(targets, rows["source"].eqNullSafe(targets["source"])).drop("source")
    # the order of the hashes is the shuffle; equal ranges of them are the parts
    span = 2**64 // part_count(docs.sparkSession) + 1
    laid = sized.where("size > 0").select("key", "size", "number", "source_size", "target", "order", F.floor(F.col("order") / span).alias("part"))
    laid = _before(laid, "number", "part", ["order", "key"], "size", "start")
    turns = laid.withColumn("turn", F.explode(F.sequence(F.lit(0), F.ceil(F.lit(most)).cast("int") - 1)))
    placed = turns.withColumn("start", F.col("start") + F.col("turn") * F.col("source_size")).withColumn(
        "end", F.least(F.col("start") + F.col("size"), F.round("target").cast("long"))
    ).where("start < end")
    cut = placed.withColumn("block", F.explode(F.expr(f"sequence(start div {block}, (end - 1) div {block})")))
    piece = cut.withColumn("from", F.greatest("start", F.col("block") * block)).withColumn("to", F.least("end", (F.col("block") + 1) * block))
    pieces = piece.join(schedule(targets, block), ["number", "block"]).select(
        "key", "slot", "turn", (F.col("from") - F.col("start")).alias("first_word"), (F.col("to") - F.col("from")).alias("n_words")
    )
    return sized.select("row.*", "key", "size", "source_size", "target"), pieces


def documents_in_mix(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its source's target and the words that the mix takes from it."""
    docs, pieces = mix_sources(read_table(spark, root, "documents"))
    taken = pieces.groupBy("key").agg(F.sum("n_words").alias("taken"))
    return docs.join(taken, "key", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
