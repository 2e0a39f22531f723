"""Count tables over the standardised incident table.

Each is one ``groupBy`` with partial (map-side) aggregation, so a hot key such as the busiest
locality is pre-counted inside every task before the shuffle and never lands whole on one task.
Null keys form their own group and no zero rows are emitted.

The input may hold each distinct row once with its number in the column ``_copies``, as
``standardize_distinct`` makes it; such a row then counts as that many.

The five dashboard counts can also be made ``within`` further keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwave import rules
from callwave.functions.sqltext import map_literal
from callwave.plans.standardize import COPIES


def row_count(df: DataFrame, condition: Column | None = None) -> Column:
    """The number of rows, or of those that meet a condition, as an aggregate."""
    if COPIES not in df.columns:
        return F.count(F.lit(1)) if condition is None else F.count_if(condition)
    return F.sum(COPIES) if condition is None else F.sum(F.when(condition, F.col(COPIES)).otherwise(0))


def with_copies(df: DataFrame) -> list[str]:
    """The column of copies, if there is one, to be kept in a projection."""
    return [c for c in df.columns if c == COPIES]


def count_by(df: DataFrame, keys: Sequence[str], name: str = "TOTAL") -> DataFrame:
    """Rows per key combination, nulls being values."""
    return df.groupBy(*keys).agg(row_count(df).alias(name))


def daily_counts(incidents: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rows per calendar date (the dashboard's daily series)."""
    return count_by(incidents, [*within, "FECHA"])


def weekday_hour_counts(incidents: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rows per Spanish weekday and hour (the dashboard heat map)."""
    return count_by(incidents, [*within, "DIA_SEMANA", "HORA"])


def locality_counts(incidents: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rows per recoded locality name."""
    return count_by(incidents, [*within, "LOCALIDAD"])


def type_counts(incidents: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rows per incident type."""
    return count_by(incidents, [*within, "TIPO_INCIDENTE"])


def priority_type_counts(incidents: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rows per priority and type: the leaves of the dashboard sunburst."""
    return count_by(incidents, [*within, "PRIORIDAD_FINAL", "TIPO_INCIDENTE"])


def hourly_counts(incidents: DataFrame) -> DataFrame:
    """Rows per date and hour."""
    return count_by(incidents, ["FECHA", "HORA"])


def month_start(col: str = "FECHA"):
    """First day of the month of a date column."""
    return F.trunc(F.col(col), "month")


def monthly_locality_counts(incidents: DataFrame) -> DataFrame:
    """Rows per calendar month and locality code, dated rows only."""
    dated = incidents.where(F.col("FECHA").isNotNull()).select(
        month_start().alias("MES"), "CODIGO_LOCALIDAD", *with_copies(incidents)
    )
    return count_by(dated, ["MES", "CODIGO_LOCALIDAD"])


def priority_type_rollup(incidents: DataFrame) -> DataFrame:
    """Sunburst counts with subtotals; LEVEL 0 leaves, 1 per priority, 2 the grand total."""
    return (
        incidents.rollup("PRIORIDAD_FINAL", "TIPO_INCIDENTE")
        .agg(row_count(incidents).alias("TOTAL"), F.grouping_id().alias("_g"))
        .select(
            F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).cast("int").alias("LEVEL"),
            "PRIORIDAD_FINAL",
            "TIPO_INCIDENTE",
            "TOTAL",
        )
    )


def category_value_counts(incidents: DataFrame, columns: Sequence[str] = tuple(rules.RECODED_COLUMNS)) -> DataFrame:
    """Every distinct value of each category column with its row count (one shuffle for all)."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("COLUMNA"), F.col(c).cast("string").alias("VALOR")) for c in columns]
    )
    stacked = incidents.select(F.inline(pairs), *with_copies(incidents))
    return count_by(stacked, ["COLUMNA", "VALOR"])


def age_band(edad: str = "EDAD", unidad: str = "UNIDAD", bands=tuple(rules.AGE_BANDS), unit: str = "AÑOS"):
    """Age band label for ages in years inside the bands, else null."""
    e = F.col(edad)
    expr = None
    for lo, hi, label in bands:
        cond = (e >= lo) & (e <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(F.col(unidad) == unit, expr)


def age_band_gender_counts(incidents: DataFrame) -> DataFrame:
    """Rows per age band in years and gender."""
    banded = incidents.select(age_band().alias("BANDA"), "GENERO", *with_copies(incidents))
    return count_by(banded, ["BANDA", "GENERO"])


def locality_priority_share(incidents: DataFrame, label: str = "CRITICA") -> DataFrame:
    """Per locality code: rows, rows of critical priority and their share."""
    return (
        incidents.where(F.col("CODIGO_LOCALIDAD").isNotNull())
        .groupBy("CODIGO_LOCALIDAD")
        .agg(
            row_count(incidents).alias("TOTAL"),
            row_count(incidents, F.col("PRIORIDAD_FINAL") == label).alias("CRITICA"),
        )
        .withColumn("SHARE", F.col("CRITICA") / F.col("TOTAL"))
    )


def distinct_incidents_per_locality(incidents: DataFrame) -> DataFrame:
    """Per locality code: rows and distinct incident numbers, showing re-delivery inflation."""
    return incidents.groupBy("CODIGO_LOCALIDAD").agg(
        row_count(incidents).alias("ROWS"), F.count_distinct("NUMERO_INCIDENTE").alias("INCIDENTS")
    )


def approx_distinct_incidents_daily(incidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct incident numbers per dated day (sketches merge map-side)."""
    return (
        incidents.where(F.col("FECHA").isNotNull())
        .groupBy("FECHA")
        .agg(F.approx_count_distinct("NUMERO_INCIDENTE", rsd).alias("INCIDENTS"))
    )


def age_quantiles_by_type(incidents: DataFrame, accuracy: int = 10000, unit: str = "AÑOS") -> DataFrame:
    """Approximate median and 90th percentile of age in years per type (mergeable quantile sketch)."""
    aged = incidents.where((F.col("UNIDAD") == unit) & F.col("EDAD").isNotNull())
    q = F.percentile_approx("EDAD", [0.5, 0.9], accuracy)
    return (
        aged.groupBy("TIPO_INCIDENTE")
        .agg(F.count(F.lit(1)).alias("N"), q.alias("_q"))
        .select("TIPO_INCIDENTE", "N", F.col("_q")[0].cast("long").alias("P50"), F.col("_q")[1].cast("long").alias("P90"))
    )


def weekday_hour_share_by_locality(incidents: DataFrame) -> DataFrame:
    """Per locality code, each weekday-hour cell's share of that code's timed rows."""
    from pyspark.sql import Window

    cells = count_by(
        incidents.where(
            F.col("CODIGO_LOCALIDAD").isNotNull() & F.col("FECHA_INICIO_DESPLAZAMIENTO_MOVIL").isNotNull()
        ),
        ["CODIGO_LOCALIDAD", "DIA_SEMANA", "HORA"],
    )
    per_code = F.sum("TOTAL").over(Window.partitionBy("CODIGO_LOCALIDAD"))
    return cells.withColumn("SHARE", F.col("TOTAL") / per_code)


def incident_type_monthly_trend(incidents: DataFrame) -> DataFrame:
    """Monthly rows per incident type with the type's share of the month."""
    from pyspark.sql import Window

    dated = incidents.where(F.col("FECHA").isNotNull()).select(month_start().alias("MES"), "TIPO_INCIDENTE", *with_copies(incidents))
    cells = count_by(dated, ["MES", "TIPO_INCIDENTE"])
    return cells.withColumn("SHARE", F.col("TOTAL") / F.sum("TOTAL").over(Window.partitionBy("MES")))


def top_types_per_locality(incidents: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent incident types per locality code, ties by type text."""
    from pyspark.sql import Window

    cells = count_by(
        incidents.where(F.col("CODIGO_LOCALIDAD").isNotNull() & F.col("TIPO_INCIDENTE").isNotNull()),
        ["CODIGO_LOCALIDAD", "TIPO_INCIDENTE"],
    )
    w = Window.partitionBy("CODIGO_LOCALIDAD").orderBy(F.col("TOTAL").desc(), F.col("TIPO_INCIDENTE").asc())
    return (
        cells.withColumn("RANK", F.row_number().over(w).cast("int"))
        .where(F.col("RANK") <= k)
        .select("CODIGO_LOCALIDAD", "RANK", "TIPO_INCIDENTE", "TOTAL")
    )


def locality_code_name_mismatch(incidents: DataFrame, catalogue=rules.LOCALITY_CATALOGUE) -> DataFrame:
    """Rows whose code and name disagree with the catalogue, per (code, name) pair."""
    expected = F.expr(f"try_element_at({map_literal(dict(catalogue))}, CAST(CODIGO_LOCALIDAD AS INT))")
    both = incidents.where(F.col("CODIGO_LOCALIDAD").isNotNull() & F.col("LOCALIDAD").isNotNull()).select(
        "CODIGO_LOCALIDAD", "LOCALIDAD", expected.alias("EXPECTED"), *with_copies(incidents)
    )
    bad = both.where(F.col("EXPECTED").isNull() | (F.col("LOCALIDAD") != F.col("EXPECTED")))
    return count_by(bad, ["CODIGO_LOCALIDAD", "LOCALIDAD", "EXPECTED"])
