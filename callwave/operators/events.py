"""Incidents in time: calls that wait at the same moment, and calls that may report one event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callwave.functions import sqltext as S

_TIME = "FECHA_INICIO_DESPLAZAMIENTO_MOVIL"


def waiting_peaks(incidents: DataFrame) -> DataFrame:
    """Per locality code and day, the most calls waiting for a vehicle at one moment, and since when.

    A call waits from its reception up to its dispatch. Each wait is cut at midnight; the calls that
    begin and end at one moment are summed first, so a window sees the moments of one day at most.
    """
    waits = incidents.select("CODIGO_LOCALIDAD", F.expr(S.dispatch_time("RECEPCION")).alias("since"), F.col(_TIME).alias("until")).where("until > since")
    last_day = F.to_date(F.col("until") - F.expr("INTERVAL 1 MICROSECOND"))
    daily = waits.withColumn("DIA", F.explode(F.sequence(F.to_date("since"), last_day)))
    midnight = F.col("DIA").cast("timestamp_ntz")
    begins = F.struct(F.greatest("since", midnight).alias("PEAK_AT"), F.lit(1).alias("change"))
    ends = F.struct(F.col("until").alias("PEAK_AT"), F.lit(-1).alias("change"))
    changes = daily.select("CODIGO_LOCALIDAD", "DIA", F.inline(F.array(begins, ends))).where(F.to_date("PEAK_AT") == F.col("DIA"))
    moments = changes.groupBy("CODIGO_LOCALIDAD", "DIA", "PEAK_AT").agg(F.sum("change").alias("change"))
    waiting = F.sum("change").over(Window.partitionBy("CODIGO_LOCALIDAD", "DIA").orderBy("PEAK_AT"))
    highest = F.min(F.struct(F.negative("waiting").alias("n"), "PEAK_AT"))
    peaks = moments.withColumn("waiting", waiting).groupBy("CODIGO_LOCALIDAD", "DIA").agg(highest.alias("top"))
    return peaks.select("CODIGO_LOCALIDAD", "DIA", F.negative("top.n").alias("PEAK"), "top.PEAK_AT")


def multi_call_events(incidents: DataFrame, minutes: int = 15) -> DataFrame:
    """Runs of incidents of one type and locality, each at most ``minutes`` after the one before.

    Runs are first found within each day. As they lie further apart than ``minutes``, a day has few
    of them however many incidents there are, and joining them over midnight is little work.
    """
    keys = ["CODIGO_LOCALIDAD", "TIPO_INCIDENTE"]
    timed = incidents.where(" AND ".join(f"{c} IS NOT NULL" for c in [*keys, _TIME])).select(*keys, "FECHA", "NUMERO_INCIDENTE", F.col(_TIME).alias("t"))
    # a session ends before its gap is over; times are whole seconds
    session = F.session_window("t", f"{minutes} minutes 1 microsecond")
    runs = timed.groupBy(*keys, "FECHA", session).agg(
        F.min("t").alias("since"), F.max("t").alias("until"), F.collect_list("NUMERO_INCIDENTE").alias("numbers")
    ).drop("session_window", "FECHA")
    in_order = Window.partitionBy(*keys).orderBy("since")
    apart = F.coalesce(F.col("since") - F.lag("until").over(in_order) > F.expr(f"INTERVAL {minutes} MINUTES"), F.lit(True))
    starts = runs.select(*keys, "since", F.when(apart, F.col("since")).alias("start"))
    starts = starts.select(*keys, "since", F.max("start").over(in_order).alias("INICIO"))
    events = runs.join(starts, [*keys, "since"]).groupBy(*keys, "INICIO").agg(
        F.max("until").alias("FIN"), F.sum(F.size("numbers")).alias("INCIDENTES"), F.array_sort(F.flatten(F.collect_list("numbers"))).alias("NUMEROS")
    )
    return events.where("INCIDENTES > 1")
