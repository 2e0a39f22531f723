"""Data-quality jobs: repeated rows, re-delivered incidents, late rows, unreadable times, per-file
completeness, delay between reception and dispatch, and the current row per incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callwave import rules
from callwave.functions import sqltext as S
from callwave.operators.aggregates import count_by
from callwave.plans.standardize import clean_split_rows
from callwave.sources.parquet import read_back, write_parquet


def repeated_row_report(raw: DataFrame) -> DataFrame:
    """Rows that occur more than once, identical in every column, with their number of copies."""
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("COPIES"))
    return copies.where(F.col("COPIES") > 1).select("file_id", "row_no", "COPIES")


def drop_repeated_rows(raw: DataFrame) -> DataFrame:
    """Each distinct row once; rows that differ anywhere (even in case or spaces) all stay."""
    return raw.dropDuplicates()


def redelivered_incidents(incidents: DataFrame) -> DataFrame:
    """Incident numbers found in two or more files, with how many types and priorities they got."""
    numbered = incidents.where(F.col("NUMERO_INCIDENTE").isNotNull())
    per = numbered.groupBy("NUMERO_INCIDENTE").agg(
        F.count_distinct("file_id").alias("N_FILES"),
        F.count(F.lit(1)).alias("N_ROWS"),
        F.count_distinct("TIPO_INCIDENTE").alias("N_TYPES"),
        F.count_distinct("PRIORIDAD_FINAL").alias("N_PRIORITIES"),
    )
    return per.where(F.col("N_FILES") >= 2).withColumn(
        "CONFLICT", (F.col("N_TYPES") > 1) | (F.col("N_PRIORITIES") > 1)
    )


def raw_time_text(cleaned: DataFrame) -> DataFrame:
    """The loaded time cell, stripped and upper-cased, beside its parsed value."""
    raw = F.expr(S.normalize("FECHA_INICIO_DESPLAZAMIENTO_MOVIL"))
    return cleaned.select("file_id", "row_no", raw.alias("RAW_TIME")).withColumn(
        "_parsed", F.expr(S.dispatch_time("RAW_TIME"))
    )


def time_parse_quarantine(cleaned: DataFrame) -> DataFrame:
    """Rows whose dispatch time is present but unreadable, with the text that failed."""
    timed = raw_time_text(cleaned)
    return timed.where(F.col("RAW_TIME").isNotNull() & F.col("_parsed").isNull()).select(
        "file_id", "row_no", "RAW_TIME"
    )


def date_order_by_file(call_rows: DataFrame) -> DataFrame:
    """Whether each file writes its slashed dates month first or day first, from dates that only one
    order allows.

    A date such as 13/05/2021 exists in one order only, so one row can decide a file; a file with both
    kinds is MIXED, one whose dates all allow both is OPEN. Equal times of a file are read once.
    """
    cells = [c for c in rules.SPLIT_ROW_SOURCES["FECHA_INICIO_DESPLAZAMIENTO_MOVIL"] if c in call_rows.columns]
    counted = call_rows.groupBy("file_id", *cells).agg(F.count("*").alias("_n"))
    raw = F.expr(S.normalize("FECHA_INICIO_DESPLAZAMIENTO_MOVIL"))
    times = clean_split_rows(counted, ["file_id", "_n"]).select("file_id", "_n", raw.alias("RAW_TIME"))
    read = times.select("*", *[F.expr(S.dispatch_time("RAW_TIME", day_first=d)).isNotNull().alias(n) for n, d in (("_month", False), ("_day", True))])
    slashed = F.col("RAW_TIME").contains("/")
    kinds = {
        "YEAR_FIRST": ~slashed & F.col("_month"), "MONTH_ONLY": slashed & F.col("_month") & ~F.col("_day"),
        "DAY_ONLY": slashed & ~F.col("_month") & F.col("_day"), "EITHER": slashed & F.col("_month") & F.col("_day"),
    }
    counts = read.groupBy("file_id").agg(*[F.sum(F.when(c, F.col("_n")).otherwise(0)).alias(name) for name, c in kinds.items()])
    month, day = F.col("MONTH_ONLY") > 0, F.col("DAY_ONLY") > 0
    order = F.when(month & day, "MIXED").when(month, "MONTH").when(day, "DAY").when(F.col("EITHER") > 0, "OPEN")
    return counts.withColumn("DATE_ORDER", order)


_COVERED_MONTH = "^archivo/[0-9]{4}/[^/]*_([0-9]{4})_([0-9]{1,2})_[^/_]*\\.[cC][sS][vV]\\z"


def covered_month(path: str = "path"):
    """First day of the month an extract file covers, read from its path, else null."""
    p = F.col(path)
    ok = p.rlike(_COVERED_MONTH)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            F.regexp_extract(p, _COVERED_MONTH, 1).cast("int"),
            F.regexp_extract(p, _COVERED_MONTH, 2).cast("int"),
            F.lit(1), F.lit(0), F.lit(0), F.lit(0),
        ).cast("date"),
    )


def late_rows(incidents: DataFrame, files: DataFrame) -> DataFrame:
    """Rows dated before the month their extract file covers, with the gap in days."""
    months = files.select("file_id", covered_month().alias("MES_ARCHIVO")).where(F.col("MES_ARCHIVO").isNotNull())
    joined = incidents.select("file_id", "row_no", "FECHA").join(months, "file_id")
    return joined.where(F.col("FECHA") < F.col("MES_ARCHIVO")).select(
        "file_id", "row_no", "FECHA", "MES_ARCHIVO", F.datediff("MES_ARCHIVO", "FECHA").cast("int").alias("DIAS")
    )


def file_quality_report(incidents: DataFrame, raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: rows, rows missing each key field, and rows that are repeated copies."""
    def nulls(c: str, name: str):
        return F.count(F.when(F.col(c).isNull(), 1)).alias(name)

    per = incidents.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("ROWS"),
        nulls("NUMERO_INCIDENTE", "NULL_NUMERO"),
        nulls("FECHA_INICIO_DESPLAZAMIENTO_MOVIL", "NULL_TIEMPO"),
        nulls("CODIGO_LOCALIDAD", "NULL_CODIGO"),
        nulls("EDAD", "NULL_EDAD"),
        nulls("TIPO_INCIDENTE", "NULL_TIPO"),
        nulls("PRIORIDAD_FINAL", "NULL_PRIORIDAD"),
    )
    distinct_rows = count_by(raw.dropDuplicates(), ["file_id"], "_distinct")
    return (
        per.join(distinct_rows, "file_id", "left")
        .join(files.select("file_id", "path"), "file_id", "left")
        .select(
            "file_id", "path", "ROWS", "NULL_NUMERO", "NULL_TIEMPO", "NULL_CODIGO", "NULL_EDAD",
            "NULL_TIPO", "NULL_PRIORIDAD", (F.col("ROWS") - F.col("_distinct")).alias("REPEATED"),
        )
    )


def _exact_median(values: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median per key without holding a group in one task.

    Values are first counted per (key, value); a running count over the distinct values of each key
    then locates the one or two middle ranks. Memory grows with distinct values, not rows.
    """
    hist = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(Window.partitionBy(key)))
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    start = F.col("_cum") - F.col("_c") + 1
    covers_lo = (start <= lo_rank) & (F.col("_cum") >= lo_rank)
    covers_hi = (start <= hi_rank) & (F.col("_cum") >= hi_rank)
    return cum.groupBy(key).agg(
        ((F.max(F.when(covers_lo, F.col(value))) + F.max(F.when(covers_hi, F.col(value)))) / 2).alias("MEDIAN_MIN")
    )


def dispatch_delay_by_locality(incidents: DataFrame) -> DataFrame:
    """Minutes from call reception to vehicle dispatch per locality code: count, mean, median, max."""
    received = F.expr(S.dispatch_time("RECEPCION"))
    delay = F.timestamp_diff("MICROSECOND", received, F.col("FECHA_INICIO_DESPLAZAMIENTO_MOVIL")) / 60_000_000.0
    timed = incidents.select("CODIGO_LOCALIDAD", delay.alias("_d")).where(F.col("_d").isNotNull())
    summary = timed.groupBy("CODIGO_LOCALIDAD").agg(
        F.count(F.lit(1)).alias("N"), F.avg("_d").alias("MEAN_MIN"), F.max("_d").alias("MAX_MIN")
    )
    median = _exact_median(timed, "CODIGO_LOCALIDAD", "_d")
    return summary.join(median, summary.CODIGO_LOCALIDAD.eqNullSafe(median.CODIGO_LOCALIDAD)).select(
        summary.CODIGO_LOCALIDAD, "N", "MEAN_MIN", "MEDIAN_MIN", "MAX_MIN"
    )


def current_rows(detail: DataFrame, order: list[str]) -> DataFrame:
    """One row per incident number: the row with the largest ``order`` tuple.

    ``max_by`` is a partial aggregate, so a number delivered many times is reduced inside each
    task before the shuffle; no group is sorted or held whole.
    """
    numbered = detail.where(F.col("NUMERO_INCIDENTE").isNotNull())
    payload = F.struct(*[F.col(c) for c in detail.columns])
    rank = F.struct(*[F.col(c) for c in order])
    picked = numbered.groupBy("NUMERO_INCIDENTE").agg(F.max_by(payload, rank).alias("_row"))
    return picked.select("_row.*")


def with_received(incidents: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each file's arrival time to its rows."""
    return incidents.join(files.select("file_id", "received_at"), "file_id", "left")


def all_files(raw: DataFrame, files: DataFrame) -> DataFrame:
    """The arrival of every file that is listed or has rows, once; null where the list lacks it."""
    listed = files.select("file_id", "received_at")
    return listed.unionByName(raw.select("file_id").distinct(), allowMissingColumns=True).groupBy("file_id").agg(F.min("received_at").alias("received_at"))


def upsert_current(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch (rows carrying ``received_at``) into a one-row-per-incident table.

    A later delivery (arrival time, then file id, then row number) replaces an earlier one; a
    number not yet present is inserted. Merging the same batch twice changes nothing.
    """
    order = ["received_at", "file_id", "row_no"]
    both = batch if existing is None else existing.unionByName(batch)
    return current_rows(both, order)


def rows_without_number(batch: DataFrame) -> DataFrame:
    """Rows that cannot be keyed by incident number; kept aside rather than dropped."""
    return batch.where(F.col("NUMERO_INCIDENTE").isNull())


def merge_deliveries(existing: DataFrame | None, batch: DataFrame, target: str, side: str) -> DataFrame:
    """Merge a batch into the existing table and write the result to ``target``, a new folder, so that
    a failed run leaves the old table whole. Rows without a number are appended to ``side``."""
    write_parquet(rows_without_number(batch), side, "append")
    return read_back(batch.sparkSession, write_parquet(upsert_current(existing, batch), target), batch.schema)


def standard_columns(df: DataFrame, lead=("file_id", "row_no")) -> DataFrame:
    return df.select(*lead, *rules.STANDARD_COLUMNS)
