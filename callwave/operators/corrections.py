"""Suggestions for the category table: rare values that look like misspelt frequent ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correction_suggestions(value_counts: DataFrame, share: int = 4) -> DataFrame:
    """For each value the more frequent one of its column that is nearest in edits.

    A value may differ in one character out of ``share`` (4 or more). Values with digits are codes
    and left out. A value of n allowed edits is cut into n + 1 pieces, of which one at least stands
    unchanged in the other value, at most n places away. So values meet in a join on pieces, not each with each.
    """
    values = value_counts.where(F.col("VALOR").isNotNull() & ~F.col("VALOR").rlike("[0-9]"))
    edits, size = f"length(VALOR) div {share}", "length(VALOR)"
    cuts = F.expr(f"transform(sequence(0, {edits}), i -> struct(i * {size} div ({edits} + 1) AS at, (i + 1) * {size} div ({edits} + 1) AS end))")
    pieces = values.where(f"{edits} > 0").select("*", F.expr(edits).alias("edits"), F.inline(cuts)).select(
        "COLUMNA", "VALOR", "TOTAL", "edits", "at", F.expr("substr(VALOR, at + 1, end - at)").alias("piece")
    )
    # a piece has half of share characters at least and share at most
    grams = F.expr(f"flatten(transform(sequence({share // 2}, {share}), n -> transform(sequence(1, greatest(1, {size} - n + 1)), i -> struct(i - 1 AS place, substr(VALOR, i, n) AS piece))))")
    others = values.select("COLUMNA", F.col("VALOR").alias("SUGERENCIA"), F.col("TOTAL").alias("TOTAL_SUGERENCIA"), F.inline(grams))
    met = pieces.join(others, ["COLUMNA", "piece"]).where("TOTAL_SUGERENCIA > TOTAL AND abs(place - at) <= edits")
    near = met.select("COLUMNA", "VALOR", "TOTAL", "edits", "SUGERENCIA", "TOTAL_SUGERENCIA").distinct().withColumn(
        "DISTANCIA", F.levenshtein("VALOR", "SUGERENCIA")
    ).where("DISTANCIA <= edits")
    best = F.min(F.struct("DISTANCIA", F.negative("TOTAL_SUGERENCIA").alias("n"), "SUGERENCIA")).alias("best")
    return near.groupBy("COLUMNA", "VALOR", "TOTAL").agg(best).select(
        "COLUMNA", "VALOR", "TOTAL", "best.SUGERENCIA", F.negative("best.n").alias("TOTAL_SUGERENCIA"), "best.DISTANCIA"
    )
