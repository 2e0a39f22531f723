"""Locality points and the incident map layer.

The points layer is a small dimension (one row per locality); the incidents are the big fact
table. The map layer pre-aggregates the facts per code before they meet the points, so the join
sees one row per code instead of one per incident, and the busiest locality is pre-counted in
every task. The layer's semantics are those of joining every point to every matching incident and
grouping by the incident-side code, for each join type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def locality_points(features: DataFrame) -> DataFrame:
    """One point per feature: the code as text and X, Y falling back to the geometry per axis."""
    coords = F.col("geometry.coordinates")
    return features.select(
        F.col("properties.Codigo_Localidad").cast("string").alias("Codigo_Localidad"),
        F.coalesce(F.col("properties.POINT_X"), F.try_element_at(coords, F.lit(1))).alias("X"),
        F.coalesce(F.col("properties.POINT_Y"), F.try_element_at(coords, F.lit(2))).alias("Y"),
    )


def locality_join(
    points: DataFrame, incidents: DataFrame, code: str = "CODIGO_LOCALIDAD", point_code: str = "Codigo_Localidad",
    codes: DataFrame | None = None,
) -> DataFrame:
    """Points left-joined to incidents on the code as text, points preserved, before grouping.

    An inner join, which Spark broadcasts while the points are few, plus the points no incident
    matches, which equals the left outer join without streaming the facts through a sort-merge.
    The point key ``Codigo_Localidad`` and the incident key differ only by case, so columns are
    taken from their own side by reference rather than by name. Tables with two such names can't be
    saved; ``point_code`` gives the point key another name in the result. ``codes``, a table with the
    incidents' codes where that is known more cheaply, spares a second pass over the incidents.
    """
    keyed = incidents.withColumn("_code", F.col(code).cast("string"))
    pts = points.select(F.col("Codigo_Localidad").alias("_pcode"), "X", "Y")
    matched = keyed.join(pts, keyed["_code"] == pts["_pcode"], "inner").select(
        F.col("_pcode"), "X", "Y", *[keyed[c] for c in incidents.columns]
    )
    known = (incidents if codes is None else codes).select(F.col(code).cast("string").alias("_pcode"))
    seen = known.where(F.col("_pcode").isNotNull()).distinct()
    lonely = points.select(F.col("Codigo_Localidad").alias("_pcode"), "X", "Y").join(seen, "_pcode", "left_anti")
    lonely = lonely.select(
        "_pcode", "X", "Y", *[F.lit(None).cast(f.dataType).alias(f.name) for f in incidents.schema.fields]
    )
    both = matched.unionByName(lonely)
    return both.withColumnRenamed("_pcode", point_code)


def _fact_summary(incidents: DataFrame, code: str, ident: str, name: str, extra_keys=()) -> DataFrame:
    return incidents.groupBy(*extra_keys, F.col(code).cast("string").alias("_code")).agg(
        F.count(ident).alias("_ids"), F.min(name).alias("_name")
    )


def _point_summary(points: DataFrame) -> DataFrame:
    return points.groupBy(F.col("Codigo_Localidad").alias("_code")).agg(
        F.count(F.lit(1)).alias("_pts"),
        F.sum("X").alias("_sx"), F.count("X").alias("_nx"),
        F.sum("Y").alias("_sy"), F.count("Y").alias("_ny"),
    )


def map_layer(
    points: DataFrame,
    incidents: DataFrame,
    how: str = "left",
    code: str = "CODIGO_LOCALIDAD",
    ident: str = "NUMERO_INCIDENTE",
    name: str = "LOCALIDAD",
) -> DataFrame:
    """Incident counts per locality code with point coordinates and a name.

    ``how`` is the join of points (left side) to incidents: ``left`` keeps points without
    incidents, which merge into one null-code row with TOTAL 0; ``right`` keeps every incident
    code with null coordinates where no point matches; ``full`` does both; ``inner`` neither.
    TOTAL counts non-null incident numbers over the joined rows, X and Y are the mean point
    coordinates over them and LOCALIDAD is the smallest incident-side name. All four follow from one
    summary for each code, in one pass over the incidents.
    """
    if how not in ("left", "inner", "right", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    facts = _fact_summary(incidents, code, ident, name).withColumns({"_facts": F.lit(1), "_side": F.isnull("_code").cast("int")})
    both = facts.unionByName(_point_summary(points).withColumn("_side", F.lit(0)), allowMissingColumns=True)
    sums = ["_ids", "_pts", "_sx", "_nx", "_sy", "_ny"]
    # without a code the two sides don't match, so they stay apart by _side
    codes = both.groupBy("_code", "_side").agg(*[F.sum(c).alias(c) for c in sums], F.min("_name").alias("_name"), F.max("_facts").alias("_facts"))
    has_facts, has_points = F.col("_facts").isNotNull(), F.col("_pts").isNotNull()
    kept = {"inner": has_facts & has_points, "left": has_points, "right": has_facts, "full": F.lit(True)}[how]
    rows = codes.where(kept).select(
        F.when(has_facts, F.col("_code")).alias("CODIGO_LOCALIDAD"),
        (F.coalesce("_ids", F.lit(0)) * F.coalesce("_pts", F.lit(1))).alias("_total"), *sums[2:], "_name",
    )
    return rows.groupBy("CODIGO_LOCALIDAD").agg(
        F.sum("_total").alias("TOTAL"),
        F.try_divide(F.sum("_sx"), F.sum("_nx")).alias("X"),
        F.try_divide(F.sum("_sy"), F.sum("_ny")).alias("Y"),
        F.min("_name").alias("LOCALIDAD"),
    )


def with_coordinates(incidents: DataFrame, points: DataFrame, code: str = "CODIGO_LOCALIDAD") -> DataFrame:
    """Every incident row with X and Y, the mean coordinates of its locality's points.

    Both are null where the row has no code or no point has it. Points are averaged first, so several
    points of one locality double no row.
    """
    means = _point_summary(points.where(F.col("Codigo_Localidad").isNotNull())).select(
        F.col("_code"), F.try_divide("_sx", "_nx").alias("X"), F.try_divide("_sy", "_ny").alias("Y")
    )
    return incidents.join(means, F.col(code).cast("string") == F.col("_code"), "left").drop("_code")


def map_layer_by_month(points: DataFrame, incidents: DataFrame) -> DataFrame:
    """Monthly map layer: counts per month and matched locality code, for an animated map."""
    dated = incidents.where(F.col("FECHA").isNotNull()).withColumn("MES", F.trunc("FECHA", "month"))
    facts = _fact_summary(dated, "CODIGO_LOCALIDAD", "NUMERO_INCIDENTE", "LOCALIDAD", extra_keys=("MES",))
    pts = _point_summary(points)
    return facts.join(pts, "_code", "inner").select(
        "MES",
        F.col("_code").alias("CODIGO_LOCALIDAD"),
        (F.col("_ids") * F.col("_pts")).alias("TOTAL"),
        F.try_divide("_sx", "_nx").alias("X"),
        F.try_divide("_sy", "_ny").alias("Y"),
        F.col("_name").alias("LOCALIDAD"),
    )
