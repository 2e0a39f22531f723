"""Deliveries, events, conditional publishing and models over small made-up incident tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from callwave.operators import corrections, events
from callwave.plans import release
from callwave.workspace import new_folder
from incident_rows import incidents

DAY = dt.datetime(2023, 12, 30)


def at(minutes: float) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def calls() -> list[dict]:
    rng = random.Random(4)
    out = []
    for n in range(400):
        since, wait = rng.randrange(0, 4000), rng.choice([-3, 0, 1, 7, 30, 1500])
        out.append({
            "NUMERO_INCIDENTE": f"N{n}", "CODIGO_LOCALIDAD": rng.choice([8, 8, 9, None]), "TIPO_INCIDENTE": rng.choice("AAB"), "file_id": 1,
            "RECEPCION": rng.choice([str(at(since)), str(at(since)), "a note", None]), "FECHA_INICIO_DESPLAZAMIENTO_MOVIL": rng.choice([at(since + wait)] * 9 + [None]),
        })
    # over midnight, exactly 15 minutes apart, and a little more
    for n, minute in enumerate([1435, 1445, 1460, 1475 + 1 / 60]):
        out.append({"NUMERO_INCIDENTE": f"M{n}", "CODIGO_LOCALIDAD": 7, "TIPO_INCIDENTE": "A", "file_id": 1, "RECEPCION": None, "FECHA_INICIO_DESPLAZAMIENTO_MOVIL": at(minute)})
    return out


def test_waiting_peaks(spark, calls):
    waits = defaultdict(list)
    for c in calls:
        until = c["FECHA_INICIO_DESPLAZAMIENTO_MOVIL"]
        if until and (c["RECEPCION"] or "").startswith("20") and dt.datetime.fromisoformat(c["RECEPCION"]) < until:
            waits[c["CODIGO_LOCALIDAD"]].append((dt.datetime.fromisoformat(c["RECEPCION"]), until))
    expected = {}
    for code, own in waits.items():
        for minute in range(0, 8 * 1440):
            n = sum(a <= at(minute) < b for a, b in own)
            key = code, at(minute).date()
            if n > expected.get(key, (0,))[0]:
                expected[key] = n, at(minute)
    found = {(r.CODIGO_LOCALIDAD, r.DIA): (r.PEAK, r.PEAK_AT) for r in events.waiting_peaks(incidents(spark, calls)).collect()}
    assert found == expected


def test_multi_call_events(spark, calls):
    groups, expected = defaultdict(list), []
    for c in calls:
        if c["CODIGO_LOCALIDAD"] and c["FECHA_INICIO_DESPLAZAMIENTO_MOVIL"]:
            groups[c["CODIGO_LOCALIDAD"], c["TIPO_INCIDENTE"]].append((c["FECHA_INICIO_DESPLAZAMIENTO_MOVIL"], c["NUMERO_INCIDENTE"]))
    for key, own in groups.items():
        runs = []
        for t, number in sorted(own):
            if not runs or t - runs[-1][-1][0] > dt.timedelta(minutes=15):
                runs.append([])
            runs[-1].append((t, number))
        expected += [(*key, r[0][0], r[-1][0], len(r), sorted(n for _, n in r)) for r in runs if len(r) > 1]
    assert sorted(map(tuple, events.multi_call_events(incidents(spark, calls)).collect())) == sorted(expected)
    assert (7, "A", at(1435), at(1460), 3, ["M0", "M1", "M2"]) in expected


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_correction_suggestions(spark):
    rng = random.Random(2)
    values = {"".join(rng.choices("ABÑ", k=rng.randint(1, 14))) for _ in range(150)} | {"", "SUBA1", "SUBA"}
    counts = [("X", v, rng.randint(1, 9)) for v in sorted(values)] + [("X", None, 3), ("Y", "SUB", 99), ("Y", "SUBAX", 1)]
    expected = set()
    for column, value, total in counts:
        near = [
            (edits(value, v), -t, v) for c, v, t in counts
            if c == column and value is not None and v is not None and t > total and not {*value + v} & {*"0123456789"} and edits(value, v) <= len(value) // 4
        ]
        if near:
            distance, n, other = min(near, key=lambda x: (x[0], x[1], x[2].encode()))
            expected.add((column, value, total, other, -n, distance))
    table = spark.createDataFrame(counts, "COLUMNA string, VALOR string, TOTAL long")
    assert {tuple(r) for r in corrections.correction_suggestions(table).collect()} == expected
    assert len(expected) > 10


DELIVERED = [
    ("A", 1, 1, "ALTA"), ("A", 1, 2, "BAJA"), ("A", 1, 2, "BAJA"), ("A", 2, 1, "BAJA"), ("A", 3, 1, None), ("A", 4, 1, None), ("A", 5, 1, "BAJA"),
    ("B", 3, 2, "ALTA"), ("SIN_DATO", 1, 9, None), (None, 1, 8, None),
]


def delivered(spark):
    return incidents(spark, [
        {"NUMERO_INCIDENTE": n, "file_id": f, "row_no": r, "PRIORIDAD_FINAL": p, "received_at": at(f), "FECHA_INICIO_DESPLAZAMIENTO_MOVIL": DAY - dt.timedelta(days=40)}
        for n, f, r, p in DELIVERED
    ])


def test_open_data_has_no_small_groups(spark):
    rows = [(8, "F")] * 5 + [(9, "F")] * 2 + [(10, "F")] * 3 + [(11, "M")] * 4 + [(None, None)] * 5
    table = incidents(spark, [{"NUMERO_INCIDENTE": str(n), "CODIGO_LOCALIDAD": c, "GENERO": g, "EDAD": 30, "UNIDAD": "AÑOS"} for n, (c, g) in enumerate(rows)])
    found = release.release_open_data(table, new_folder(spark, "test"))
    assert found.columns == release.RELEASED
    assert Counter((r.CODIGO_LOCALIDAD, r.GENERO) for r in found.collect()) == {(8, "F"): 5, (None, "F"): 5, (None, None): 5}


def test_only_changed_months_are_written(spark):
    def batch(received, rows):
        return incidents(spark, [
            {"NUMERO_INCIDENTE": n, "file_id": received, "received_at": at(received), "FECHA_INICIO_DESPLAZAMIENTO_MOVIL": m and dt.datetime(2023, m, 5)} for n, m in rows
        ])

    def state():
        rows = release.stored_months(spark, path, schema).select("NUMERO_INCIDENTE", "MES", F.col("_metadata.file_path"))
        return {r[0]: (r[1] and r[1].month, r[2]) for r in rows.collect()}

    path, first = new_folder(spark, "test"), batch(1, [("A", 1), ("B", 2), ("C", 3), ("D", 3), ("E", None)])
    schema = first.withColumn("MES", F.col("FECHA")).schema
    release.refresh_months(first, path)
    before, second = state(), batch(2, [("B", 3), ("C", 3), ("F", None)])
    report = {r[0] and r[0].month: tuple(r)[1:] for r in release.refresh_months(second, path).collect()}
    assert report == {2: (1, 0, 0, 1, 0), 3: (2, 3, 1, 0, 1), None: (1, 2, 1, 0, 0)}
    after = state()
    assert {n: m for n, (m, _) in after.items()} == {"A": 1, "B": 3, "C": 3, "D": 3, "E": None, "F": None}
    assert after["A"] == before["A"]
    assert release.refresh_months(second, path).collect() == release.refresh_months(first, path).collect() == []
    assert state() == after
