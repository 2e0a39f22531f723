"""The jobs over small hand-written tables. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from callwave import jobs, rules

COLUMNS = ["file_id", "row_no", *rules.RAW_TEXT_COLUMNS]
SCHEMA = "file_id long, row_no long, " + ", ".join(f"{c} string" for c in rules.RAW_TEXT_COLUMNS)


def row(row_no: int, file_id: int = 1, **cells: str) -> tuple:
    return tuple({"file_id": file_id, "row_no": row_no, **cells}.get(c) for c in COLUMNS)


ROWS = [
    row(1, numero_incidente="A1", fecha_inicio_desplazamiento_movil="2021-03-01 08:15:00", codigo_localidad="08", edad="34.0",
        tipo_incidente="Rina ", prioridad_final="1"),
    row(2, numero_incidente="A2", fecha_inicio_desplazamiento_movil=" ", fecha_despacho_518="03/02/2021 23:59", codigo_localidad="SIN_DATO",
        cod_localidad="9", edad="5F", tipo_incidente="RINA", prioridad="2"),
    row(3, numero_incidente="A3", fecha_inicio_desplazamiento_movil="2021-04-31 10:00", codigo_localidad="8.0", edad="0.5", tipo_incidente="NULL"),
    row(4, 2, numero_incidente="A1", fecha_inicio_desplazamiento_movil="sin fecha", codigo_localidad="8.5", prioridad_final="ALTA"),
    row(4, 2, numero_incidente="A1", fecha_inicio_desplazamiento_movil="sin fecha", codigo_localidad="8.5", prioridad_final="ALTA"),
]


@pytest.fixture(scope="module")
def tables(spark):
    from callwave.workspace import new_folder

    root = new_folder(spark, "tables")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{root}/call_rows.parquet")
    files = [(1, "archivo/2021/llamadas_123_2021_03_1.csv", dt.datetime(2021, 4, 2)), (2, "archivo/2021/llamadas_123_2021_03_2.csv", dt.datetime(2021, 5, 2))]
    spark.createDataFrame(files, "file_id long, path string, received_at timestamp_ntz").write.parquet(f"{root}/extract_files.parquet")
    point = ("Feature", 1, ("Point", [-74.1, 4.6]), (8, None, None))
    spark.createDataFrame(
        [point], "type string, id long, geometry struct<type: string, coordinates: array<double>>, "
        "properties struct<Codigo_Localidad: long, POINT_X: double, POINT_Y: double>"
    ).write.parquet(f"{root}/locality_features.parquet")
    return root


def rows(df, *keys):
    return [tuple(r) for r in df.orderBy(*(keys or df.columns)).collect()]


def test_rows_of_unlisted_files_stay(spark, tables):
    root = tables + "-unlisted"
    spark.read.parquet(f"{tables}/call_rows.parquet").write.parquet(f"{root}/call_rows.parquet")
    spark.read.parquet(f"{tables}/extract_files.parquet").where("file_id = 2").write.parquet(f"{root}/extract_files.parquet")
    current = jobs.upsert_incident_detail(spark, root).select("NUMERO_INCIDENTE", "file_id")
    assert rows(current) == [("A1", 2), ("A2", 1), ("A3", 1)]
    assert sorted(map(tuple, jobs.incremental_dashboard_append(spark, root).collect()), key=str) == sorted(map(tuple, jobs.daily_counts(spark, root).collect()), key=str)


def test_standard_table(spark, tables):
    found = jobs.standardize_call_rows(spark, tables)
    assert found.columns == ["file_id", "row_no", *rules.STANDARD_COLUMNS]
    first, second, third, *_ = found.orderBy("file_id", "row_no").collect()
    assert (first.FECHA_INICIO_DESPLAZAMIENTO_MOVIL, first.CODIGO_LOCALIDAD, first.EDAD) == (dt.datetime(2021, 3, 1, 8, 15), 8, 34)
    assert (first.PRIORIDAD_FINAL, second.PRIORIDAD_FINAL) == ("CRITICA", "ALTA")
    assert (first.FECHA, first.HORA, first.DIA_SEMANA_EN, first.DIA_SEMANA) == (dt.date(2021, 3, 1), 8, "Monday", rules.WEEKDAYS_ES[0])
    assert (second.FECHA_INICIO_DESPLAZAMIENTO_MOVIL, second.CODIGO_LOCALIDAD, second.EDAD) == (dt.datetime(2021, 3, 2, 23, 59), None, None)
    assert (third.FECHA, third.HORA, third.DIA_SEMANA_EN, third.DIA_SEMANA, third.EDAD) == (None,) * 5


def test_null_time_has_its_own_weekday_hour_group(spark, tables):
    counts = {(r.DIA_SEMANA, r.HORA): r.TOTAL for r in jobs.weekday_hour_counts(spark, tables).collect()}
    assert counts == {(None, None): 3, (rules.WEEKDAYS_ES[0], 8): 1, (rules.WEEKDAYS_ES[1], 23): 1}


def test_calendar_parts_of_a_null_time_are_null(spark, tables):
    parts = jobs.calendar_parts(spark, tables).where("file_id = 2").select("FECHA", "HORA", "DIA_SEMANA_EN", "DIA_SEMANA")
    assert rows(parts) == [(None,) * 4] * 2


def test_counts(spark, tables):
    assert rows(jobs.daily_counts(spark, tables).where("FECHA IS NOT NULL")) == [(dt.date(2021, 3, 1), 1), (dt.date(2021, 3, 2), 1)]
    assert sum(r.TOTAL for r in jobs.type_counts(spark, tables).collect()) == len(ROWS)
    assert sum(r.TOTAL for r in jobs.priority_type_counts(spark, tables).collect()) == len(ROWS)
    assert sum(r.TOTAL for r in jobs.locality_counts(spark, tables).collect()) == len(ROWS)


def test_aliases_merge_only_past_blank_cells(spark, tables):
    merged = rows(jobs.coalesce_header_aliases(spark, tables), "file_id", "row_no")
    assert merged[0] == (1, 1, "2021-03-01 08:15:00", "08", "1")
    assert merged[1] == (1, 2, "03/02/2021 23:59", "SIN_DATO", "2")


def test_cells(spark, tables):
    assert [r[2] for r in rows(jobs.resolve_locality_code(spark, tables), "file_id", "row_no")] == [8, None, 8, None, None]
    assert [r[2] for r in rows(jobs.coerce_age(spark, tables), "file_id", "row_no")] == [34, None, None, None, None]
    assert [r[2] for r in rows(jobs.decode_priority(spark, tables), "file_id", "row_no")] == ["CRITICA", "ALTA", None, "ALTA", "ALTA"]


def test_unreadable_times_are_set_aside(spark, tables):
    assert rows(jobs.time_parse_quarantine(spark, tables)) == [(1, 3, "2021-04-31 10:00"), (2, 4, "SIN FECHA"), (2, 4, "SIN FECHA")]


def test_latest_delivery_replaces_earlier_ones(spark, tables):
    detail = jobs.upsert_incident_detail(spark, tables).select("NUMERO_INCIDENTE", "file_id", "PRIORIDAD_FINAL")
    assert rows(detail) == [("A1", 2, "ALTA"), ("A2", 1, "ALTA"), ("A3", 1, None)]
    assert rows(jobs.current_incident_daily_counts(spark, tables)) == [(None, 2), (dt.date(2021, 3, 2), 1)]


def test_repeated_rows(spark, tables):
    assert rows(jobs.repeated_row_report(spark, tables)) == [(2, 4, 2)]
    assert jobs.drop_repeated_rows(spark, tables).count() == 4


def test_map_layers(spark, tables):
    def codes(job):
        return sorted(str(r[0]) for r in job(spark, tables).collect())

    left = jobs.map_layer(spark, tables)
    assert left.count() == 1
    assert codes(jobs.map_layer_inner) == codes(jobs.map_layer)
    assert jobs.map_layer_right(spark, tables).count() == 2
    assert jobs.map_layer_full(spark, tables).count() == 2


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def is_cleaned_after_the_join(df) -> bool:
    above, _, below = plan(df).partition("Join ")
    return "CASE WHEN" in above and bool(below) and "CASE WHEN" not in below


def test_only_rows_of_the_files_taken_are_cleaned(spark, tables):
    received = jobs._received(spark, tables)
    late = received.where("received_at >= '2021-05-01'")
    assert is_cleaned_after_the_join(late)
    assert received.columns == ["file_id", "row_no", *rules.STANDARD_COLUMNS, "received_at"]
    assert (received.count(), late.count()) == (5, 2)
