"""Incidents on the map of localities: sites for standby ambulances, and outbreaks in neighbouring localities.

Localities are few, so their distances are computed at once; incidents are counted by locality first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

#: More localities than this are refused: all choices of sites and all areas around each locality are examined.
MOST_LOCALITIES = 300
#: Results that differ by less than this share of their size are ties.
TIE = 1e-9
_EARTH_KM = 6371.0


def localities(points: DataFrame) -> DataFrame:
    """Each known locality code at the mean coordinates of its points that have both."""
    code = F.expr("try_cast(Codigo_Localidad AS BIGINT)")
    located = points.select(code.alias("CODIGO_LOCALIDAD"), "X", "Y").dropna()
    return located.groupBy("CODIGO_LOCALIDAD").agg(F.avg("X").alias("X"), F.avg("Y").alias("Y"))


def _listed(places: DataFrame) -> list[Row]:
    rows = places.limit(MOST_LOCALITIES + 1).collect()
    if len(rows) > MOST_LOCALITIES:
        raise ValueError(f"there are more than {MOST_LOCALITIES} localities")
    return sorted(rows, key=lambda r: r.CODIGO_LOCALIDAD)


def distances(places: list[Row]) -> np.ndarray:
    """Great-circle kilometres between all localities."""
    x, y = (np.radians([r[c] for r in places]) for c in "XY")
    half = np.sin((y[:, None] - y) / 2) ** 2 + np.cos(y[:, None]) * np.cos(y) * np.sin((x[:, None] - x) / 2) ** 2
    return 2 * _EARTH_KM * np.arcsin(np.sqrt(np.minimum(half, 1)))


def base_sites(points: DataFrame, incidents: DataFrame, bases: int = 5) -> DataFrame:
    """The ``bases`` localities nearest to all incidents together, and which of them serves each locality.

    Every choice is examined, so the sum of distances is the least possible; of equal choices the one with
    the smallest codes wins. Tasks share the choices by their first site. With no more localities than
    bases, each is its own base.
    """
    spark = points.sparkSession
    counts = incidents.groupBy(F.col("CODIGO_LOCALIDAD").cast("long").alias("CODIGO_LOCALIDAD")).agg(F.count("*").alias("n"))
    places = _listed(localities(points).join(counts, "CODIGO_LOCALIDAD", "left").fillna(0, ["n"]))
    km, n = distances(places), np.array([r.n for r in places], float)

    def examine(firsts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for first in chain.from_iterable(f["id"] for f in firsts):
            others, best = combinations(range(first + 1, len(n)), bases - 1), None
            while some := list(islice(others, 5000)):
                sites = np.array([(first, *s) for s in some])
                sums = km[sites].min(1) @ n
                at = np.argmax(sums <= sums.min() * (1 + TIE))
                if best is None or sums[at] < best[1] * (1 - TIE):
                    best = sites[at].tolist(), sums[at]
            if best:
                yield pd.DataFrame({"first": [first], "sites": [best[0]], "km": [best[1]]})

    chosen = list(range(len(places)))
    if len(places) > bases:
        firsts = spark.range(0, len(places), 1, len(places))
        found = sorted(firsts.mapInPandas(examine, "first long, sites array<long>, km double").collect())
        least = min(r.km for r in found)
        chosen = next(r.sites for r in found if r.km <= least * (1 + TIE))
    rows = []
    for i, place in enumerate(places):
        base = i if i in chosen else min(chosen, key=lambda b: (km[i, b], b))
        rows.append((place.CODIGO_LOCALIDAD, places[base].CODIGO_LOCALIDAD, float(km[i, base]), place.n))
    return spark.createDataFrame(rows, "CODIGO_LOCALIDAD bigint, BASE bigint, KM double, INCIDENTES bigint")


def _areas(places: list[Row]) -> list[list[int]]:
    """Each locality alone and with its nearest others, up to half of all; small areas first."""
    km, areas = distances(places), set()
    for i in range(len(places)):
        nearest = [i, *sorted({*range(len(places))} - {i}, key=lambda j: (km[i, j], j))]
        areas |= {tuple(sorted(nearest[:size])) for size in range(1, len(places) // 2 + 1)}
    return [[places[i].CODIGO_LOCALIDAD for i in area] for area in sorted(areas, key=lambda a: (len(a), a))]


def outbreaks(points: DataFrame, incidents: DataFrame, days: int = 7) -> DataFrame:
    """For each incident type, the neighbouring localities and days with the most unusual number of incidents.

    An area is a locality alone or with its nearest others, a period 1 to ``days`` days. ``SCORE`` is the log
    likelihood ratio of ``INCIDENTES`` in both against ``EXPECTED``, had area and day nothing to do with each other.
    Of equal scores the smallest area, shortest period and earliest start wins. Incidents are counted by type,
    locality and day first, so all later work depends on the calendar and not on their number.
    """
    places = _listed(localities(points))
    areas = points.sparkSession.createDataFrame(list(enumerate(_areas(places))), "area int, LOCALIDADES array<bigint>")
    known = F.col("CODIGO_LOCALIDAD").isin([r.CODIGO_LOCALIDAD for r in places])
    dated = incidents.where(known & F.col("FECHA").isNotNull() & F.col("TIPO_INCIDENTE").isNotNull())
    code = F.col("CODIGO_LOCALIDAD").cast("long").alias("code")
    daily = dated.groupBy("TIPO_INCIDENTE", code, F.unix_date("FECHA").alias("day")).agg(F.count("*").cast("double").alias("n"))

    def periods(counts: DataFrame, name: str, *keys: str) -> DataFrame:
        """The number of incidents from each day on, for periods of every length, and in all."""
        own = Window.partitionBy(*keys)
        sums = [F.sum("n").over(own.orderBy("day").rangeBetween(0, d)) for d in range(days)]
        return counts.select(*keys, "day", F.array(*sums).alias(name), F.sum("n").over(own).alias(f"{name}_total"))

    members = areas.select("area", F.size("LOCALIDADES").alias("size"), F.explode("LOCALIDADES").alias("code"))
    in_areas = daily.join(members, "code").groupBy("TIPO_INCIDENTE", "area", "size", "day").agg(F.sum("n").alias("n"))
    anywhere = periods(daily.groupBy("TIPO_INCIDENTE", "day").agg(F.sum("n").alias("n")), "anywhere", "TIPO_INCIDENTE")
    both = periods(in_areas, "inside", "TIPO_INCIDENTE", "area", "size").join(anywhere, ["TIPO_INCIDENTE", "day"])
    cases = both.select(
        "TIPO_INCIDENTE", "area", "size", "day", F.col("inside_total").alias("a"), F.col("anywhere_total").alias("n"),
        F.posexplode(F.arrays_zip("inside", "anywhere")).alias("longer", "period"),
    ).select("*", F.col("period.inside").alias("c"), F.col("period.anywhere").alias("b")).where("c >= 2 AND c * n > a * b")
    scored = cases.withColumn("e", F.expr("a * b / n")).withColumn(
        "score", F.expr("c * ln(c / e) + CASE WHEN n > c THEN (n - c) * ln((n - c) / (n - e)) ELSE 0 END")
    )
    # equal counts give equal scores, so each area and length needs its best and earliest start only
    best = F.max(F.struct("score", F.negative("day").alias("earlier"), "c", "e")).alias("best")
    leading = scored.groupBy("TIPO_INCIDENTE", "area", "size", "longer").agg(best).select("*", "best.*")
    top = F.max("score").over(Window.partitionBy("TIPO_INCIDENTE"))
    ties = leading.withColumn("top", top).where(F.col("score") >= F.col("top") * (1 - TIE))
    first = F.min(F.struct("size", "longer", F.negative("earlier").alias("day"), "area", "c", "e", "score")).alias("_")
    return ties.groupBy("TIPO_INCIDENTE").agg(first).select("TIPO_INCIDENTE", "_.*").join(areas, "area").select(
        "TIPO_INCIDENTE", "LOCALIDADES", F.date_from_unix_date("day").alias("INICIO"), (F.col("longer") + 1).alias("DIAS"),
        F.col("c").cast("long").alias("INCIDENTES"), F.col("e").alias("EXPECTED"), F.col("score").alias("SCORE"),
    )
