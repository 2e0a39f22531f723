"""Ready-to-run jobs over a folder of stored incident tables.

Each job takes a Spark session and the folder holding the tables (``call_rows.parquet``,
``extract_files.parquet``, ``locality_features.parquet``) and returns a lazy DataFrame; nothing is
collected. The jobs compose the operators of :mod:`callwave.operators` over the standardised
incident table, so every result grows with the stored tables.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwave import rules
from callwave.functions import sqltext as S
from callwave.operators import aggregates as agg
from callwave.operators import corrections, decoding, deliveries, events, geo, models, notes, overtaking, places, quality, series
from callwave.plans import publish, release
from callwave.plans import standardize as std
from callwave.sources.parquet import as_parquet, read_back, write_parquet, write_partitioned
from callwave.sources.tables import read_table
from callwave.workspace import case_sensitive, new_folder, saved

KEYS = ("file_id", "row_no")


def incidents(spark: SparkSession, root: str) -> DataFrame:
    """The standardised incident table of the stored raw rows, every row kept."""
    return std.standardize_call_rows(read_table(spark, root, "call_rows"))


def _counted(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """These columns of all incidents for counting: equal raw rows are cleaned once and carry their number."""
    return std.standardize_distinct(read_table(spark, root, "call_rows"), columns)


def _stored_counts(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The numbers of incidents by these columns, stored once for jobs that read them several times."""
    return saved(agg.count_by(_counted(spark, root, *columns), columns, std.COPIES))


def _received(spark: SparkSession, root: str) -> DataFrame:
    """The standardised rows of all files whose arrival is known, with ``received_at``.

    Raw rows meet their file before they are cleaned, so a job that takes some files cleans only their rows.
    """
    files = read_table(spark, root, "extract_files").select("file_id", "received_at")
    raw = read_table(spark, root, "call_rows").join(F.broadcast(files), "file_id")
    return std.standardize_split_rows(raw, (*KEYS, "received_at")).select(*KEYS, *rules.STANDARD_COLUMNS, "received_at")


def _last_month(files: DataFrame) -> Column:
    """The first day of the last month in which a file was received."""
    return F.lit(files.agg(F.max(F.trunc("received_at", "month"))).first()[0])


def _loaded(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows after the load-time cleaning and alias merge (stage one)."""
    return std.clean_split_rows(read_table(spark, root, "call_rows"))


def _raw_text(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    raw = read_table(spark, root, "call_rows")
    text = [c for c in rules.RAW_TEXT_COLUMNS if c in raw.columns]
    return raw.select(*KEYS, *text), text


# Cell-level cleaning jobs -------------------------------------------------------------------


def repair_text(spark: SparkSession, root: str) -> DataFrame:
    raw, text = _raw_text(spark, root)
    return std.repair_cells(raw, text)


def restore_original_text(spark: SparkSession, root: str) -> DataFrame:
    """The raw text cells as they were written, by the wrong decoding that each file went through."""
    raw, text = _raw_text(spark, root)
    return decoding.restore_text(raw, text)


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    raw, text = _raw_text(spark, root)
    return std.normalize_cells(raw, text)


def blank_cells_to_null(spark: SparkSession, root: str) -> DataFrame:
    raw, text = _raw_text(spark, root)
    return std.blank_cells_to_null(raw, text)


def coalesce_header_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Blank cells null, then current and legacy headers merged; values are otherwise unchanged."""
    merged = std.coalesce_aliases(blank_cells_to_null(spark, root), rules.SPLIT_ROW_SOURCES, KEYS)
    return merged.select(*KEYS, "FECHA_INICIO_DESPLAZAMIENTO_MOVIL", "CODIGO_LOCALIDAD", "PRIORIDAD_FINAL")


def _cells(spark: SparkSession, root: str, **cells: str) -> DataFrame:
    """The keys of each raw row and the given SQL expressions over its cells."""
    keys = {k: k for k in KEYS}
    return S.project(read_table(spark, root, "call_rows"), keys | cells)


def resolve_locality_code(spark: SparkSession, root: str) -> DataFrame:
    """The locality code of each raw row as an integer (code, float-formatted code or name)."""
    return _cells(spark, root, CODIGO_LOCALIDAD=S.locality_code("coalesce(codigo_localidad, cod_localidad)"))


_CATEGORIES = {
    "LOCALIDAD": "localidad",
    "GENERO": "genero",
    "UNIDAD": "unidad",
    "TIPO_INCIDENTE": "tipo_incidente",
    "PRIORIDAD_FINAL": "coalesce(prioridad_final, prioridad)",
}


def recode_categories(spark: SparkSession, root: str) -> DataFrame:
    """Normalised category cells of each raw row through the shared recode table."""
    return _cells(spark, root, **{name: S.recode(S.normalize(cell)) for name, cell in _CATEGORIES.items()})


def decode_priority(spark: SparkSession, root: str) -> DataFrame:
    """Recoded priority of each raw row with the digits 1-4 turned into labels."""
    recoded = S.recode(S.normalize(_CATEGORIES["PRIORIDAD_FINAL"]))
    return _cells(spark, root, PRIORIDAD_FINAL=S.decode_priority(recoded))


def coerce_age(spark: SparkSession, root: str) -> DataFrame:
    """The raw age of each row as a whole number, else null."""
    return _cells(spark, root, EDAD=S.whole_number("edad"))


def parse_dispatch_time(spark: SparkSession, root: str) -> DataFrame:
    """The dispatch time of each raw row (current header, else legacy) as a timestamp."""
    text = f"coalesce({S.blank_to_null('fecha_inicio_desplazamiento_movil')}, fecha_despacho_518)"
    return _cells(spark, root, FECHA_INICIO_DESPLAZAMIENTO_MOVIL=S.dispatch_time(text))


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Date, hour and weekday names of each raw row's dispatch time."""
    parsed = parse_dispatch_time(spark, root)
    return S.project(parsed, {k: k for k in KEYS} | S.calendar("FECHA_INICIO_DESPLAZAMIENTO_MOVIL"))


def standardize_call_rows(spark: SparkSession, root: str) -> DataFrame:
    return incidents(spark, root)


# Dashboard counts and other aggregates -------------------------------------------------------


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return agg.daily_counts(_counted(spark, root, "FECHA"))


def weekday_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    return agg.weekday_hour_counts(_counted(spark, root, "DIA_SEMANA", "HORA"))


def locality_counts(spark: SparkSession, root: str) -> DataFrame:
    return agg.locality_counts(_counted(spark, root, "LOCALIDAD"))


def type_counts(spark: SparkSession, root: str) -> DataFrame:
    return agg.type_counts(_counted(spark, root, "TIPO_INCIDENTE"))


def priority_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return agg.priority_type_counts(_counted(spark, root, "PRIORIDAD_FINAL", "TIPO_INCIDENTE"))


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    return agg.hourly_counts(_counted(spark, root, "FECHA", "HORA"))


def monthly_locality_counts(spark: SparkSession, root: str) -> DataFrame:
    return agg.monthly_locality_counts(_counted(spark, root, "FECHA", "CODIGO_LOCALIDAD"))


def priority_type_rollup(spark: SparkSession, root: str) -> DataFrame:
    return agg.priority_type_rollup(_counted(spark, root, "PRIORIDAD_FINAL", "TIPO_INCIDENTE"))


def category_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return agg.category_value_counts(_counted(spark, root, *rules.RECODED_COLUMNS))


def age_band_gender_counts(spark: SparkSession, root: str) -> DataFrame:
    return agg.age_band_gender_counts(_counted(spark, root, "EDAD", "UNIDAD", "GENERO"))


def locality_priority_share(spark: SparkSession, root: str) -> DataFrame:
    return agg.locality_priority_share(_counted(spark, root, "CODIGO_LOCALIDAD", "PRIORIDAD_FINAL"))


def distinct_incidents_per_locality(spark: SparkSession, root: str) -> DataFrame:
    return agg.distinct_incidents_per_locality(_counted(spark, root, "CODIGO_LOCALIDAD", "NUMERO_INCIDENTE"))


def approx_distinct_incidents_daily(spark: SparkSession, root: str) -> DataFrame:
    return agg.approx_distinct_incidents_daily(_counted(spark, root, "FECHA", "NUMERO_INCIDENTE"))


def age_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    return agg.age_quantiles_by_type(incidents(spark, root))


def weekday_hour_share_by_locality(spark: SparkSession, root: str) -> DataFrame:
    return agg.weekday_hour_share_by_locality(_counted(spark, root, "CODIGO_LOCALIDAD", "FECHA_INICIO_DESPLAZAMIENTO_MOVIL", "DIA_SEMANA", "HORA"))


def incident_type_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return agg.incident_type_monthly_trend(_counted(spark, root, "FECHA", "TIPO_INCIDENTE"))


def top_types_per_locality(spark: SparkSession, root: str) -> DataFrame:
    return agg.top_types_per_locality(_counted(spark, root, "CODIGO_LOCALIDAD", "TIPO_INCIDENTE"))


def locality_code_name_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return agg.locality_code_name_mismatch(_counted(spark, root, "CODIGO_LOCALIDAD", "LOCALIDAD")).select(
        "CODIGO_LOCALIDAD", "LOCALIDAD", "EXPECTED", "TOTAL"
    )


# Time series ---------------------------------------------------------------------------------


def daily_counts_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    return series.daily_counts_rolling_7d(_stored_counts(spark, root, "FECHA"))


def daily_count_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return series.daily_count_anomalies(_stored_counts(spark, root, "FECHA", "CODIGO_LOCALIDAD"))


def monthly_yoy_change(spark: SparkSession, root: str) -> DataFrame:
    return series.monthly_yoy_change(agg.monthly_locality_counts(_stored_counts(spark, root, "FECHA", "CODIGO_LOCALIDAD")))


def daily_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    return series.seasonal_mean_forecast(series.daily_series_by_code(_stored_counts(spark, root, "FECHA", "CODIGO_LOCALIDAD")))


# Data quality --------------------------------------------------------------------------------


def repeated_row_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_row_report(read_table(spark, root, "call_rows"))


def drop_repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.drop_repeated_rows(read_table(spark, root, "call_rows"))


def redelivered_incidents(spark: SparkSession, root: str) -> DataFrame:
    return quality.redelivered_incidents(incidents(spark, root))


def time_parse_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a dispatch time that cannot be read, written to a table of their own."""
    rows = quality.time_parse_quarantine(_loaded(spark, root))
    return read_back(spark, write_parquet(rows, new_folder(spark, "cuarentena")), rows.schema)


def date_order_by_file(spark: SparkSession, root: str) -> DataFrame:
    return quality.date_order_by_file(read_table(spark, root, "call_rows"))


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_rows(incidents(spark, root), read_table(spark, root, "extract_files"))


def file_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.file_quality_report(
        incidents(spark, root), read_table(spark, root, "call_rows"), read_table(spark, root, "extract_files")
    )


def dispatch_delay_by_locality(spark: SparkSession, root: str) -> DataFrame:
    return quality.dispatch_delay_by_locality(incidents(spark, root))


def upsert_incident_detail(spark: SparkSession, root: str) -> DataFrame:
    """One current row per incident number: the latest delivery wins.

    The files of the last month of deliveries are merged into the detail table of all earlier ones.
    Rows without an incident number go to a side table. A file that ``extract_files`` doesn't list
    counts as the earliest.
    """
    files = read_table(spark, root, "extract_files")
    late = F.trunc("received_at", "month") == _last_month(files)
    raw, detail, side = read_table(spark, root, "call_rows"), None, new_folder(spark, "sin_numero")
    for recent in (False, True):
        batch_files = files.where(F.coalesce(late, F.lit(False)) == F.lit(recent))
        rows = std.standardize_call_rows(raw.join(files.where(late), "file_id", "left_semi" if recent else "left_anti"))
        detail = quality.merge_deliveries(detail, quality.with_received(rows, batch_files), new_folder(spark, "detalle"), side)
    return quality.standard_columns(detail)


def current_incident_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return agg.daily_counts(upsert_incident_detail(spark, root))


# Notes ---------------------------------------------------------------------------------------


def reception_note_terms(spark: SparkSession, root: str) -> DataFrame:
    return notes.reception_note_terms(incidents(spark, root))


def near_duplicate_notes(spark: SparkSession, root: str) -> DataFrame:
    return notes.near_duplicate_notes(incidents(spark, root))


# Locality layer and map ----------------------------------------------------------------------


def locality_points(spark: SparkSession, root: str) -> DataFrame:
    return geo.locality_points(read_table(spark, root, "locality_features"))


def locality_join(spark: SparkSession, root: str) -> DataFrame:
    """Points with their incidents. The codes of both sides have names that differ only by case, so the
    result comes from a case-sensitive session, where it can be saved."""
    spark = case_sensitive(spark)
    facts = incidents(spark, root).select(*KEYS, "CODIGO_LOCALIDAD", "NUMERO_INCIDENTE", "LOCALIDAD")
    return geo.locality_join(locality_points(spark, root), facts, codes=_counted(spark, root, "CODIGO_LOCALIDAD"))


def located_incidents_write(spark: SparkSession, root: str) -> DataFrame:
    """Every incident with its locality's coordinates, saved for mapping tools and read back."""
    located = geo.with_coordinates(incidents(spark, root), locality_points(spark, root))
    return read_back(spark, write_parquet(located, new_folder(spark, "ubicados")), located.schema)


def _map(how: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return geo.map_layer(locality_points(spark, root), incidents(spark, root), how=how)

    job.__name__ = f"map_layer_{how}"
    job.__doc__ = f"Map layer with the points {how}-joined to the incidents."
    return job


map_layer = _map("left")
map_layer_inner = _map("inner")
map_layer_right = _map("right")
map_layer_full = _map("full")


def map_layer_by_month(spark: SparkSession, root: str) -> DataFrame:
    return geo.map_layer_by_month(locality_points(spark, root), incidents(spark, root))


# Published datasets --------------------------------------------------------------------------


def detail_parquet_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the detail twice in overwrite mode to one folder and read it back."""
    detail = incidents(spark, root)
    path = new_folder(spark, "detalle")
    write_parquet(detail, path)
    write_parquet(detail, path)
    return read_back(spark, path, detail.schema)


def detail_by_month_write(spark: SparkSession, root: str) -> DataFrame:
    """The detail published by year and month of the dispatch date, read back."""
    return publish.write_detail_by_month(incidents(spark, root), new_folder(spark, "detalle_mes"))


def partitioned_counts_write(spark: SparkSession, root: str) -> DataFrame:
    """Priority-type counts written by key over an earlier, different write, then read back."""
    counts = agg.priority_type_counts(_counted(spark, root, "PRIORIDAD_FINAL", "TIPO_INCIDENTE"))
    path = new_folder(spark, "conteos")
    earlier = counts.select(
        F.concat(F.coalesce("PRIORIDAD_FINAL", F.lit("")), F.lit(" (anterior)")).alias("PRIORIDAD_FINAL"),
        "TIPO_INCIDENTE", (F.col("TOTAL") * 2).alias("TOTAL"),
    )
    keys = ["PRIORIDAD_FINAL", "TIPO_INCIDENTE"]
    write_partitioned(earlier, path, keys, cluster=True)
    write_partitioned(counts, path, keys, cluster=True)
    return read_back(spark, path, publish.count_schema(counts.schema, keys))


def publish_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Publish detail and dashboard counts (twice, so the second run replaces the first)."""
    detail = as_parquet(incidents(spark, root), "incidentes")
    processed, dashboard = new_folder(spark, "procesada"), new_folder(spark, "dashboard")
    publish.publish_dashboard(detail, processed, dashboard)
    return publish.publish_report(spark, publish.publish_dashboard(detail, processed, dashboard))


def publish_dashboard_at_once(spark: SparkSession, root: str, since: str = "2024-01-01") -> DataFrame:
    """What readers find after each of three publications of all six datasets at one moment.

    The first publishes the files received before ``since``. The second, of all rows, stops after three
    datasets, so that readers still find the first; the third repeats it to the end.
    """
    rows, files = as_parquet(incidents(spark, root), "incidentes"), read_table(spark, root, "extract_files")
    earlier = rows.join(files.where(F.col("received_at") < since), "file_id", "left_semi")
    path, found = new_folder(spark, "publicado"), []
    for stage, (version, datasets) in enumerate([(earlier, None), (rows, 3), (rows, None)], 1):
        for _ in islice(publish.publish_at_once(version, path), datasets):
            pass
        for name, df in publish.published_datasets(spark, path, rows.schema).items():
            total = F.count("*") if name == "general" else F.coalesce(F.sum("TOTAL"), F.lit(0))
            found.append(df.agg(F.count("*").alias("rows"), total.alias("TOTAL")).select(F.lit(stage).alias("STAGE"), F.lit(name).alias("dataset"), "rows", "TOTAL"))
    return reduce(DataFrame.union, found)


def incremental_dashboard_append(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the dashboard batch by batch in append mode; return the daily counts summed.

    A batch is the files received in one calendar month. The last month's comes in a run of its own,
    which skips all batches that are finished. Files that ``extract_files`` doesn't list are a batch of
    their own in the first run.
    """
    processed, dashboard = new_folder(spark, "procesada"), new_folder(spark, "dashboard")
    raw = read_table(spark, root, "call_rows")
    files = saved(quality.all_files(raw, read_table(spark, root, "extract_files")))
    late = F.coalesce(F.trunc("received_at", "month") == _last_month(files), F.lit(False))
    publish.append_by_month(raw, files.where(~late), processed, dashboard)
    return publish.append_by_month(raw, files, processed, dashboard)


def quality_gated_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the dashboard from complete files only; return the published daily counts."""
    folders = [new_folder(spark, n) for n in ("procesada", "dashboard", "incompletos")]
    return release.publish_complete_files(incidents(spark, root), *folders)


def open_data_release(spark: SparkSession, root: str) -> DataFrame:
    """The incidents for public release, without small groups or identifying fields."""
    return release.release_open_data(upsert_incident_detail(spark, root), new_folder(spark, "datos_abiertos"))


def refresh_changed_months(spark: SparkSession, root: str, since: str = "2024-01-01") -> DataFrame:
    """Store the detail of the files received before ``since`` by month, merge the later ones, and
    report the months that these have changed."""
    received, path = _received(spark, root), new_folder(spark, "detalle_mes")
    release.refresh_months(received.where(F.col("received_at") < since), path)
    return release.refresh_months(received.where(F.col("received_at") >= since), path)


# Deliveries and events -----------------------------------------------------------------------


def incident_version_history(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.version_history(_received(spark, root))


def complete_incident_records(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.complete_records(_received(spark, root))


def reporting_delay_triangle(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.reporting_delay_triangle(_received(spark, root))


def calls_waiting_peak(spark: SparkSession, root: str) -> DataFrame:
    return events.waiting_peaks(upsert_incident_detail(spark, root))


def multi_call_events(spark: SparkSession, root: str) -> DataFrame:
    return events.multi_call_events(upsert_incident_detail(spark, root))


def dispatch_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """The calls that waited while later and less urgent calls got a vehicle."""
    return overtaking.overtaken_calls(upsert_incident_detail(spark, root))


def ambulance_base_sites(spark: SparkSession, root: str) -> DataFrame:
    """The five localities where standby ambulances are nearest to the incidents, and whom each serves."""
    return places.base_sites(locality_points(spark, root), upsert_incident_detail(spark, root))


def outbreak_scan(spark: SparkSession, root: str) -> DataFrame:
    """The most unusual concentration of each incident type in neighbouring localities and days."""
    return places.outbreaks(locality_points(spark, root), upsert_incident_detail(spark, root))


def category_correction_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return corrections.correction_suggestions(saved(agg.category_value_counts(_counted(spark, root, *rules.RECODED_COLUMNS))))


# Models --------------------------------------------------------------------------------------


def priority_classifier(spark: SparkSession, root: str, since: str = "2024-01-01") -> DataFrame:
    """Priorities predicted for the rows received from ``since`` on, learned from the earlier ones."""
    received = saved(_received(spark, root))
    return models.predict_priority(received.where(F.col("received_at") < since), received.where(F.col("received_at") >= since))


def locality_hour_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.hour_profile_clusters(incidents(spark, root))
