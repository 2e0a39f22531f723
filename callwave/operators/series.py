"""Time-series jobs over the standardised incidents: gap filling, rolling means, anomalies, year over
year change, forecasts.

Trailing windows are built by fanning each day out to the later days whose window it belongs to
and grouping again, so the work is an ordinary partitioned aggregation with no window frame and no
single-task sort, whatever the number of days or codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwave.operators.aggregates import count_by, month_start, with_copies


def _scalar(df: DataFrame, expr):
    """One aggregate value of a table (a bounded scalar, not data) for use as a literal."""
    return df.agg(expr.alias("_v")).first()["_v"]


def _dense_days(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, every day from its first to its last FECHA with TOTAL, 0 on days without rows."""
    spans = counts.groupBy(*keys).agg(F.min("FECHA").alias("_lo"), F.max("FECHA").alias("_hi"))
    days = spans.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("FECHA"))
    return days.join(counts, on=[*keys, "FECHA"], how="left").fillna(0, subset=["TOTAL"])


def daily_counts_rolling_7d(incidents: DataFrame, width: int = 7) -> DataFrame:
    """Every day of the covered span with its rows and the trailing mean over the days in the span."""
    dated = incidents.where(F.col("FECHA").isNotNull())
    counts = count_by(dated, ["FECHA"]).withColumn("_k", F.lit(0))
    dense = _dense_days(counts, ["_k"])
    hi = _scalar(counts, F.max("FECHA"))
    fanned = dense.select(
        "_k", "TOTAL", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("_off"), F.col("FECHA").alias("_src")
    ).select("_k", "TOTAL", F.date_add("_src", F.col("_off")).alias("FECHA"), (F.col("_off") == 0).alias("_self"))
    rolled = fanned.groupBy("_k", "FECHA").agg(
        F.sum("TOTAL").alias("_sum"),
        F.count(F.lit(1)).cast("int").alias("N_DAYS"),
        F.max(F.when(F.col("_self"), F.col("TOTAL"))).alias("TOTAL"),
    )
    return (
        rolled.where(F.col("FECHA") <= F.lit(hi))
        .select("FECHA", F.col("TOTAL").cast("long").alias("TOTAL"),
                (F.col("_sum") / F.col("N_DAYS")).alias("AVG_7D"), "N_DAYS")
    )


def daily_count_anomalies(incidents: DataFrame, history: int = 28, threshold: float = 3.0) -> DataFrame:
    """Locality days whose rows are more than ``threshold`` standard deviations above the mean of
    the preceding ``history`` days of that locality's gap-filled series."""
    coded = incidents.where(F.col("FECHA").isNotNull() & F.col("CODIGO_LOCALIDAD").isNotNull())
    dense = _dense_days(count_by(coded, ["CODIGO_LOCALIDAD", "FECHA"]), ["CODIGO_LOCALIDAD"])
    fanned = dense.select(
        "CODIGO_LOCALIDAD",
        F.col("TOTAL").cast("double").alias("_v"),
        F.explode(F.sequence(F.lit(1), F.lit(history))).alias("_off"),
        F.col("FECHA").alias("_src"),
    ).select("CODIGO_LOCALIDAD", "_v", F.date_add("_src", F.col("_off")).alias("FECHA"))
    past = fanned.groupBy("CODIGO_LOCALIDAD", "FECHA").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("_v").alias("MEAN"), F.stddev_pop("_v").alias("STD")
    )
    scored = (
        dense.join(past, ["CODIGO_LOCALIDAD", "FECHA"])
        .where(F.col("_n") == history)
        .withColumn("Z", F.when(F.col("STD") > 0, (F.col("TOTAL") - F.col("MEAN")) / F.col("STD")))
    )
    return scored.where(F.col("Z") > threshold).select(
        "CODIGO_LOCALIDAD", "FECHA", F.col("TOTAL").cast("long").alias("TOTAL"), "MEAN", "STD", "Z"
    )


def monthly_yoy_change(monthly: DataFrame) -> DataFrame:
    """Monthly counts per code next to the same month a year earlier.

    PREV is 0 when that earlier month lies inside the span of all months but has no row for the
    code, and null when it lies before the span.
    """
    coded = monthly.where(F.col("CODIGO_LOCALIDAD").isNotNull())
    first = _scalar(coded, F.min("MES"))
    prev = coded.select(
        F.add_months("MES", 12).alias("MES"), "CODIGO_LOCALIDAD", F.col("TOTAL").alias("_prev")
    )
    joined = coded.join(prev, ["MES", "CODIGO_LOCALIDAD"], "left")
    prev_col = F.when(F.add_months("MES", -12) >= F.lit(first), F.coalesce("_prev", F.lit(0)).cast("long"))
    return joined.select(
        "MES", "CODIGO_LOCALIDAD", "TOTAL", prev_col.alias("PREV")
    ).withColumn("CHANGE", F.when(F.col("PREV") != 0, (F.col("TOTAL") - F.col("PREV")) / F.col("PREV")))


def daily_series_by_code(incidents: DataFrame, codes: range = range(1, 21)) -> DataFrame:
    """Per catalogue code, rows per day from its first day to the last day of all data, 0-filled."""
    coded = incidents.where(F.col("FECHA").isNotNull() & F.col("CODIGO_LOCALIDAD").isin(*list(codes)))
    counts = count_by(coded, ["CODIGO_LOCALIDAD", "FECHA"])
    hi = _scalar(counts, F.max("FECHA"))
    spans = counts.groupBy("CODIGO_LOCALIDAD").agg(F.min("FECHA").alias("_lo"))
    days = spans.select("CODIGO_LOCALIDAD", F.explode(F.sequence("_lo", F.lit(hi))).alias("FECHA"))
    return days.join(counts, ["CODIGO_LOCALIDAD", "FECHA"], "left").fillna(0, subset=["TOTAL"])


def seasonal_mean_forecast(series: DataFrame, horizon: int = 28, weeks: int = 8) -> DataFrame:
    """Forecast each code's daily rows for the ``horizon`` days after the series ends.

    The forecast for a day is the mean of the same weekday over the last ``weeks`` weeks of the
    series: it keeps the weekly cycle and averages out day-to-day noise, which a repeat of last
    week's count does not.
    """
    hi = _scalar(series, F.max("FECHA"))
    recent = series.where(F.col("FECHA") > F.date_sub(F.lit(hi), 7 * weeks))
    profile = recent.groupBy("CODIGO_LOCALIDAD", F.dayofweek("FECHA").alias("_dow")).agg(
        F.avg("TOTAL").alias("FORECAST")
    )
    codes = series.select("CODIGO_LOCALIDAD").distinct()
    future = codes.select(
        "CODIGO_LOCALIDAD",
        F.explode(F.sequence(F.date_add(F.lit(hi), 1), F.date_add(F.lit(hi), horizon))).alias("FECHA"),
    )
    return future.join(profile, (future.CODIGO_LOCALIDAD == profile.CODIGO_LOCALIDAD)
                       & (F.dayofweek(future.FECHA) == profile._dow), "left").select(
        future.CODIGO_LOCALIDAD, future.FECHA, F.coalesce(profile.FORECAST, F.lit(0.0)).alias("FORECAST")
    )


def monthly_counts(incidents: DataFrame) -> DataFrame:
    """Dated rows per calendar month."""
    dated = incidents.where(F.col("FECHA").isNotNull()).select(month_start().alias("MES"), *with_copies(incidents))
    return count_by(dated, ["MES"])
