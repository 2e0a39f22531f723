"""The map layer, published tables, the GeoJSON reader and the streams, on made-up incidents."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from callwave import jobs
from callwave.operators import geo
from callwave.sources import geojson
from callwave.sources.parquet import read_back, write_parquet
from callwave.workspace import case_sensitive, new_folder
from incident_rows import incidents

TIME = "FECHA_INICIO_DESPLAZAMIENTO_MOVIL"
#: Code 8 is there twice, 9 has no X, and no incident lies in 3 and 20.
POINTS = [("8", -74.1, 4.6), ("8", -74.3, 4.8), ("9", None, 4.7), ("3", -74.0, 4.5), ("20", -74.5, None)]


@pytest.fixture(scope="module")
def facts() -> list[dict]:
    rng = random.Random(6)
    return [{
        "file_id": 1, "NUMERO_INCIDENTE": rng.choice([None, f"N{n}", f"N{n}"]), "CODIGO_LOCALIDAD": rng.choice([8, 8, 9, 99, None]),
        "LOCALIDAD": rng.choice(["KENNEDY", "ÑUÑOA / SUR", None]), "TIPO_INCIDENTE": rng.choice(["A=B", "50 %", None]), "PRIORIDAD_FINAL": rng.choice(["ALTA", None]),
        TIME: rng.choice([None, *(dt.datetime(2022, m, 28, 22) for m in range(1, 4))]),
    } for n in range(200)]


@pytest.fixture(scope="module")
def table(spark, facts):
    return incidents(spark, facts)


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame(POINTS, "Codigo_Localidad string, X double, Y double")


def joined(facts: list[dict], how: str) -> list[tuple]:
    """Every pair of a point and an incident; None on one side where the join keeps lonely rows."""
    pairs = [(p, r) for p in POINTS for r in facts if str(r["CODIGO_LOCALIDAD"]) == p[0]]
    codes = {str(r["CODIGO_LOCALIDAD"]) for r in facts}
    if how in ("left", "full"):
        pairs += [(p, None) for p in POINTS if p[0] not in codes]
    if how in ("right", "full"):
        pairs += [(None, r) for r in facts if str(r["CODIGO_LOCALIDAD"]) not in {p[0] for p in POINTS}]
    return pairs


def layer(pairs: list[tuple], *extra: str) -> dict:
    groups = defaultdict(list)
    for p, r in pairs:
        code = r and r["CODIGO_LOCALIDAD"]
        groups[*((r["FECHA"].replace(day=1),) if extra else ()), code and str(code)].append((p, r))
    out = {}
    for key, own in groups.items():
        x, y = ([p[i] for p, _ in own if p and p[i] is not None] for i in (1, 2))
        names = [r["LOCALIDAD"] for _, r in own if r and r["LOCALIDAD"]]
        out[key] = sum(r is not None and r["NUMERO_INCIDENTE"] is not None for _, r in own), *(pytest.approx(fmean(v)) if v else None for v in (x, y)), min(names, default=None)
    return out


@pytest.mark.parametrize("how", ["left", "inner", "right", "full"])
def test_map_layer(table, points, facts, how):
    rows = geo.map_layer(points, table, how=how).collect()
    assert {(r[0],): tuple(r)[1:] for r in rows} == layer(joined(facts, how))
    assert len(rows) == len({r[0] for r in rows})


def test_map_layer_by_month(table, points, facts):
    dated = [r for r in facts if r[TIME]]
    assert {tuple(r)[:2]: tuple(r)[2:] for r in geo.map_layer_by_month(points, table).collect()} == layer(joined(dated, "inner"), "month")


def test_locality_join(table, points, facts):
    rows = geo.locality_join(points, table.select("row_no", "CODIGO_LOCALIDAD")).collect()
    assert Counter(map(tuple, rows)) == Counter((*p, r and r["row_no"], r and r["CODIGO_LOCALIDAD"]) for p, r in joined(facts, "left"))


def test_locality_join_can_be_saved(spark, table, points):
    found = geo.locality_join(points, table, point_code="CODIGO_PUNTO", codes=table.select("CODIGO_LOCALIDAD").distinct())
    path = write_parquet(found, new_folder(spark, "test"))
    assert spark.read.parquet(path).count() == geo.locality_join(points, table).count()


def test_the_locality_join_job_can_be_saved(spark, tmp_path):
    """Made-up rows: locality 8 has two incidents, locality 9 has none."""
    spark.createDataFrame([(1, n, c) for n, c in enumerate(["8", "8.0", None])], "file_id long, row_no long, codigo_localidad string").write.parquet(str(tmp_path / "call_rows.parquet"))
    point = "type string, geometry struct<coordinates: array<double>>, properties struct<Codigo_Localidad: long, POINT_X: double, POINT_Y: double>"
    spark.createDataFrame([("Feature", ([1.0, 2.0],), (c, None, None)) for c in (8, 9)], point).write.parquet(str(tmp_path / "locality_features.parquet"))
    path = write_parquet(jobs.locality_join(spark, str(tmp_path)), new_folder(spark, "test"))
    found = case_sensitive(spark).read.parquet(path).select("Codigo_Localidad", "X", "Y", "row_no", "CODIGO_LOCALIDAD")
    assert Counter(map(tuple, found.collect())) == Counter([("8", 1.0, 2.0, 0, 8), ("8", 1.0, 2.0, 1, 8), ("9", 1.0, 2.0, None, None)])
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_coordinates_for_every_incident(table, points, facts):
    at = defaultdict(list)
    for p in points.collect():
        at[p[0]].append(p)

    def mean(values):
        known = [v for v in values if v is not None]
        return sum(known) / len(known) if known else None

    found = {r.row_no: r for r in geo.with_coordinates(table, points).collect()}
    assert len(found) == len(facts) == table.count()
    for r in facts:
        own = at[str(r["CODIGO_LOCALIDAD"])] if r["CODIGO_LOCALIDAD"] is not None else []
        assert (found[r["row_no"]].X, found[r["row_no"]].Y) == (pytest.approx(mean(p[1] for p in own)), pytest.approx(mean(p[2] for p in own)))


def test_geojson(spark, tmp_path):
    feature = {"type": "Feature", "id": 7, "geometry": {"type": "Point", "coordinates": [-74.1, 4.6, 2550.0]}, "properties": {"Codigo_Localidad": 8, "LocCodigo": "08", "LocNombre": "Ñuñoa", "POINT_X": None}}
    bare = {"type": "Feature", "id": 8, "geometry": {"type": "Point", "coordinates": [-74.2, 4.5]}, "properties": {"Codigo_Localidad": 9, "POINT_X": -74.0, "POINT_Y": 4.4}}
    (tmp_path / "layer.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": [feature, bare]}, indent=1, ensure_ascii=False), "utf-8")
    features = geojson.read_features(spark, str(tmp_path / "layer.geojson"))
    assert [tuple(r) for r in geojson.scan(features).orderBy("id").collect()] == [
        (7, 8, "08", "Ñuñoa", None, None, [-74.1, 4.6, 2550.0]), (8, 9, None, None, -74.0, 4.4, [-74.2, 4.5])
    ]
    assert sorted(map(tuple, geo.locality_points(features).collect())) == [("8", -74.1, 4.6), ("9", -74.0, 4.4)]


def test_save_modes(spark, table):
    path = new_folder(spark, "test")
    for mode, copies in (("error", 1), ("append", 2), ("ignore", 2), ("overwrite", 1)):
        write_parquet(table, path, mode)
        assert read_back(spark, path, table.schema).count() == copies * 200
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_parquet(table, path, "error")
