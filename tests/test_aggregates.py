"""Counts, series, quality reports and notes against plain Python versions, on made-up incidents."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean, median, pstdev

import pytest

from callwave import rules
from callwave.operators import aggregates as agg
from callwave.operators import quality, series
from incident_rows import incidents

DAY = dt.timedelta(days=1)
TIME = "FECHA_INICIO_DESPLAZAMIENTO_MOVIL"


@pytest.fixture(scope="module")
def facts() -> list[dict]:
    rng, start = random.Random(9), dt.datetime(2022, 1, 1)
    days = [*(rng.randrange(430) for _ in range(2000)), *[200] * 40]
    out = []
    for n, day in enumerate(days):
        code = 8 if day == 200 else rng.choice([8, 8, 9, 99, None])
        when = None if n % 50 == 0 else start + day * DAY + dt.timedelta(minutes=rng.randrange(1440))
        received = when and rng.choice([None, "a note", str(when - dt.timedelta(minutes=rng.randrange(-5, 90)))])
        out.append({
            "file_id": rng.randint(1, 4), "NUMERO_INCIDENTE": rng.choice([None, *(f"N{rng.randrange(1500)}" for _ in range(20))]),
            TIME: when, "CODIGO_LOCALIDAD": code, "LOCALIDAD": rng.choice(["KENNEDY", "FONTIBON", None]), "EDAD": rng.choice([None, 0, 4, 5, 33, 80, 121]),
            "UNIDAD": rng.choice(["AÑOS", "AÑOS", "MESES", None]), "GENERO": rng.choice(["FEMENINO", None]), "TIPO_INCIDENTE": rng.choice(["A", "B", "C", "D", None]),
            "PRIORIDAD_FINAL": rng.choice(["CRITICA", "BAJA", None]), "RECEPCION": received,
        })
    return out


@pytest.fixture(scope="module")
def table(spark, facts):
    return incidents(spark, facts).cache()


def of(r: dict, *keys: str) -> tuple:
    return tuple(r.get(k) for k in keys)


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def near(df, expected) -> None:
    """Equal rows in any order, up to rounding."""
    rows = found(df)
    assert len(rows) == len(expected) > 0
    for row, other in zip(rows, sorted(map(tuple, expected), key=str), strict=True):
        assert row == tuple(pytest.approx(x) if isinstance(x, float) else x for x in other)


def month(r: dict) -> dt.date | None:
    return r["FECHA"].replace(day=1) if r.get("FECHA") else None


@pytest.mark.parametrize(("job", "keys"), [
    (agg.daily_counts, ["FECHA"]), (agg.weekday_hour_counts, ["DIA_SEMANA", "HORA"]), (agg.locality_counts, ["LOCALIDAD"]), (agg.type_counts, ["TIPO_INCIDENTE"]),
    (agg.priority_type_counts, ["PRIORIDAD_FINAL", "TIPO_INCIDENTE"]), (agg.hourly_counts, ["FECHA", "HORA"]),
])
def test_counts(table, facts, job, keys):
    assert found(job(table)) == sorted(((*k, n) for k, n in Counter(of(r, *keys) for r in facts).items()), key=str)


def test_grouped_counts(table, facts):
    near(agg.monthly_locality_counts(table), [(*k, n) for k, n in Counter((month(r), r["CODIGO_LOCALIDAD"]) for r in facts if month(r)).items()])
    leaves = Counter(of(r, "PRIORIDAD_FINAL", "TIPO_INCIDENTE") for r in facts)
    inner = Counter(r["PRIORIDAD_FINAL"] for r in facts)
    near(agg.priority_type_rollup(table), [*((0, *k, n) for k, n in leaves.items()), *((1, k, None, n) for k, n in inner.items()), (2, None, None, len(facts))])
    near(agg.category_value_counts(table), [(c, v, n) for c in rules.RECODED_COLUMNS for v, n in Counter(r[c] for r in facts).items()])
    bands = {0: "0-4", 4: "0-4", 5: "5-14", 33: "30-44", 80: "75+"}
    near(agg.age_band_gender_counts(table), [(*k, n) for k, n in Counter((bands.get(r["EDAD"]) if r["UNIDAD"] == "AÑOS" else None, r["GENERO"]) for r in facts).items()])
    wrong = Counter(of(r, "CODIGO_LOCALIDAD", "LOCALIDAD") for r in facts if r["CODIGO_LOCALIDAD"] and r["LOCALIDAD"])
    names = {8: "KENNEDY", 9: "FONTIBON"}
    near(agg.locality_code_name_mismatch(table), [(c, name, names.get(c), n) for (c, name), n in wrong.items() if names.get(c) != name])


def test_summaries_by_group(table, facts):
    codes, ages, days = defaultdict(list), defaultdict(list), defaultdict(set)
    for r in facts:
        codes[r["CODIGO_LOCALIDAD"]].append(r)
        if r["UNIDAD"] == "AÑOS" and r["EDAD"] is not None:
            ages[r["TIPO_INCIDENTE"]].append(r["EDAD"])
        if month(r):
            days[r["FECHA"]].add(r["NUMERO_INCIDENTE"])
    near(agg.distinct_incidents_per_locality(table), [(c, len(own), len({r["NUMERO_INCIDENTE"] for r in own} - {None})) for c, own in codes.items()])
    near(agg.age_quantiles_by_type(table), [(t, len(a), *(sorted(a)[math.ceil(len(a) * q) - 1] for q in (0.5, 0.9))) for t, a in ages.items()])
    near(agg.approx_distinct_incidents_daily(table), [(d, len(n - {None})) for d, n in days.items()])
    del codes[None]
    critical = {c: sum(r["PRIORIDAD_FINAL"] == "CRITICA" for r in own) for c, own in codes.items()}
    near(agg.locality_priority_share(table), [(c, len(own), critical[c], critical[c] / len(own)) for c, own in codes.items()])
    top = {c: sorted(Counter(r["TIPO_INCIDENTE"] for r in own if r["TIPO_INCIDENTE"]).items(), key=lambda x: (-x[1], x[0]))[:3] for c, own in codes.items()}
    near(agg.top_types_per_locality(table), [(c, i, *x) for c, best in top.items() for i, x in enumerate(best, 1)])
    cells = Counter(of(r, "CODIGO_LOCALIDAD", "DIA_SEMANA", "HORA") for own in codes.values() for r in own if month(r))
    timed = {c: sum(month(r) is not None for r in own) for c, own in codes.items()}
    near(agg.weekday_hour_share_by_locality(table), [(*k, n, n / timed[k[0]]) for k, n in cells.items()])
    months, trend = Counter(map(month, facts)), Counter((month(r), r["TIPO_INCIDENTE"]) for r in facts if month(r))
    near(agg.incident_type_monthly_trend(table), [(*k, n, n / months[k[0]]) for k, n in trend.items()])


def daily(facts: list[dict], code: int | None = None) -> dict[dt.date, int]:
    """Rows for every day from the first to the last."""
    counts = Counter(r["FECHA"] for r in facts if month(r) and code in (None, r["CODIGO_LOCALIDAD"]))
    return {min(counts) + i * DAY: counts[min(counts) + i * DAY] for i in range((max(counts) - min(counts)).days + 1)}


def test_daily_series(table, facts):
    days = list(daily(facts).items())
    near(series.daily_counts_rolling_7d(table), [(d, n, fmean(x for _, x in days[max(0, i - 6) : i + 1]), min(i + 1, 7)) for i, (d, n) in enumerate(days)])
    unusual = []
    for code in (8, 9, 99):
        days = list(daily(facts, code).items())
        for i, (d, n) in list(enumerate(days))[28:]:
            past = [x for _, x in days[i - 28 : i]]
            if pstdev(past) and (n - fmean(past)) / pstdev(past) > 3:
                unusual.append((code, d, n, fmean(past), pstdev(past), (n - fmean(past)) / pstdev(past)))
    near(series.daily_count_anomalies(table), unusual)


def test_change_and_forecast(table, facts):
    counts = Counter((month(r), r["CODIGO_LOCALIDAD"]) for r in facts if month(r) and r["CODIGO_LOCALIDAD"])
    first, changes = min(m for m, _ in counts), []
    for (m, code), n in counts.items():
        earlier = m.replace(year=m.year - 1)
        before = counts[earlier, code] if earlier >= first else None
        changes.append((m, code, n, before, (n - before) / before if before else None))
    near(series.monthly_yoy_change(agg.monthly_locality_counts(table)), changes)
    assert any(c[3] for c in changes)
    last, expected = max(max(daily(facts, c)) for c in (8, 9)), []
    for code in (8, 9):
        own = daily(facts, code)
        for ahead in range(1, 29):
            day = last + ahead * DAY
            same = [day - 7 * k * DAY for k in range(1, 13) if last - 56 * DAY < day - 7 * k * DAY <= last]
            expected.append((code, day, fmean(own.get(d, 0) for d in same)))
    near(series.seasonal_mean_forecast(series.daily_series_by_code(table)), expected)


def test_quality_reports(spark, table, facts):
    numbers, delays, reports = defaultdict(list), defaultdict(list), []
    for r in facts:
        numbers[r["NUMERO_INCIDENTE"]].append(r)
        if r[TIME] and (r["RECEPCION"] or "").startswith("20"):
            delays[r["CODIGO_LOCALIDAD"]].append((r[TIME] - dt.datetime.fromisoformat(r["RECEPCION"])).total_seconds() / 60)
    for number, own in numbers.items():
        files, types, priorities = (len({r[c] for r in own} - {None}) for c in ("file_id", "TIPO_INCIDENTE", "PRIORIDAD_FINAL"))
        if number and files > 1:
            reports.append((number, files, len(own), types, priorities, types > 1 or priorities > 1))
    near(quality.redelivered_incidents(table), reports)
    near(quality.dispatch_delay_by_locality(table), [(c, len(d), fmean(d), float(median(d)), max(d)) for c, d in delays.items()])

    paths = {1: "archivo/2022/llamadas_123_2022_06_1.CSV", 2: "archivo/2022/llamadas_123_2022_13_1.csv", 3: "cruda/llamadas_123_2022_06_1.csv", 4: "archivo/2022/a_2022_1_1.csv"}
    files, covered = spark.createDataFrame([*paths.items()], "file_id long, path string"), {1: dt.date(2022, 6, 1), 4: dt.date(2022, 1, 1)}
    late = [(r, covered[r["file_id"]]) for r in facts if month(r) and r["file_id"] in covered and r["FECHA"] < covered[r["file_id"]]]
    near(quality.late_rows(table, files), [(*of(r, "file_id", "row_no", "FECHA"), m, (m - r["FECHA"]).days) for r, m in late])

    fields = ("NUMERO_INCIDENTE", TIME, "CODIGO_LOCALIDAD", "EDAD", "TIPO_INCIDENTE", "PRIORIDAD_FINAL")
    own = {f: [r for r in facts if r["file_id"] == f] for f in paths}
    raw = table.select("file_id", "row_no")
    twice = table.where("file_id = 1 AND row_no < 100")
    extra = [r for r in own[1] if r["row_no"] < 100]
    own[1] += extra
    near(
        quality.file_quality_report(table.union(twice), raw.union(twice.select("file_id", "row_no")), files),
        [(f, paths[f], len(rows), *(sum(r[c] is None for r in rows) for c in fields), len(extra) if f == 1 else 0) for f, rows in own.items()],
    )
