"""Publishing under conditions: only complete files, only large groups, only changed months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwave.operators import quality
from callwave.operators.aggregates import age_band, count_by, month_start
from callwave.plans import publish
from callwave.sources.parquet import as_parquet, read_back, replace_partitions, stored_or_empty, write_parquet
from callwave.workspace import saved

RELEASED = ["ANIO", "CODIGO_LOCALIDAD", "BANDA", "GENERO", "TIPO_INCIDENTE", "PRIORIDAD_FINAL"]


def _group_size(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_n``, the number of rows with the same keys, nulls being values."""
    keyed = rows.withColumn("_group", F.struct(*keys))
    return keyed.join(count_by(keyed, ["_group"], "_n"), "_group").drop("_group")


def release_open_data(incidents: DataFrame, path: str, least: int = 5) -> DataFrame:
    """Write the incidents without identifying fields to ``path`` and return them read back.

    Incidents in groups (year, locality, age band, gender) of fewer than ``least`` lose their
    locality; those whose group is then still too small are withheld.
    """
    keys = RELEASED[:4]
    rows = incidents.select(F.year("FECHA").alias("ANIO"), "CODIGO_LOCALIDAD", age_band().alias("BANDA"), *RELEASED[3:])
    coarser = _group_size(rows, keys).withColumn("CODIGO_LOCALIDAD", F.when(F.col("_n") >= least, F.col("CODIGO_LOCALIDAD"))).drop("_n")
    released = _group_size(coarser, keys).where(F.col("_n") >= least).select(*RELEASED)
    return read_back(incidents.sparkSession, write_parquet(released, path), released.schema)


def publish_complete_files(
    incidents: DataFrame, processed_root: str, dashboard_root: str, failed: str, one_in: int = 20
) -> DataFrame:
    """Publish the dashboard from the files that pass a check; return the published daily counts.

    A file passes if at most one row in ``one_in`` lacks its time, and at most one in ``one_in`` its
    locality code. All files are checked before anything is replaced. The others are written to
    ``failed`` with their counts. If none passes, the earlier publication stays and the result is empty.
    """
    rows = as_parquet(incidents, "comprobados")
    checked = rows.groupBy("file_id").agg(
        F.count("*").alias("ROWS"),
        F.count_if(F.col("FECHA_INICIO_DESPLAZAMIENTO_MOVIL").isNull()).alias("NULL_TIEMPO"),
        F.count_if(F.col("CODIGO_LOCALIDAD").isNull()).alias("NULL_CODIGO"),
    ).withColumn("_passes", F.greatest("NULL_TIEMPO", "NULL_CODIGO") * one_in <= F.col("ROWS"))
    write_parquet(checked.where("NOT _passes").drop("_passes"), failed)
    passing = rows.join(checked.where("_passes").select("file_id"), "file_id", "left_semi")
    if passing.isEmpty():
        return publish.agg.daily_counts(passing)
    return publish.publish_dashboard(passing, processed_root, dashboard_root)["diario"][1]


def stored_months(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The detail stored by month in ``path``, one row for each incident."""
    return stored_or_empty(spark, path, schema).where(F.col("NUMERO_INCIDENTE").isNotNull())


def refresh_months(received: DataFrame, path: str) -> DataFrame:
    """Merge new deliveries into the detail stored by month in ``path``; report the months changed.

    ``received`` has the standardised rows and ``received_at``. Only incidents that it names are
    compared with the stored ones, and only months that gain, lose or replace one are written anew. The
    first call, for a ``path`` without files, stores all rows. Merging the same rows again changes nothing.
    """
    spark = received.sparkSession
    schema = received.withColumn("MES", month_start()).schema
    months = ["MES", "ROWS_BEFORE", "ROWS_AFTER", "ADDED", "REMOVED", "REPLACED"]
    arrived = quality.upsert_current(None, received).withColumn("MES", month_start())
    stored = stored_months(spark, path, schema)
    order = F.struct("received_at", "file_id", "row_no")
    old = stored.select("NUMERO_INCIDENTE", F.struct("MES").alias("_from"), order.alias("_old"))
    moved = as_parquet(
        arrived.withColumn("_new", order).join(old, "NUMERO_INCIDENTE", "left").where("_old IS NULL OR _new > _old").drop("_old", "_new"), "cambios"
    )
    stays = F.col("_from").eqNullSafe(F.struct("MES"))
    into = moved.select("MES", (~stays).cast("long").alias("ADDED"), F.lit(0).alias("REMOVED"), stays.cast("long").alias("REPLACED"))
    out = moved.where(F.col("_from").isNotNull() & ~stays).select("_from.MES", F.lit(0).alias("ADDED"), F.lit(1).alias("REMOVED"), F.lit(0).alias("REPLACED"))
    changes = into.union(out).groupBy("MES").agg(*[F.sum(c).alias(c) for c in months[3:]])
    before = count_by(stored, ["MES"], "ROWS_BEFORE").withColumnRenamed("MES", "_month")
    counted = changes.join(before, changes["MES"].eqNullSafe(before["_month"]), "left").withColumn("ROWS_BEFORE", F.coalesce("ROWS_BEFORE", F.lit(0)))
    report = saved(counted.withColumn("ROWS_AFTER", F.expr("ROWS_BEFORE + ADDED - REMOVED")).select(*months))
    touched = report.select(F.struct("MES").alias("_month"))
    kept = stored.withColumn("_month", F.struct("MES")).join(touched, "_month", "left_semi").join(moved, "NUMERO_INCIDENTE", "left_anti")
    # a month that has lost its last incident keeps one row without a number, so that it is replaced too
    emptied = report.where("ROWS_AFTER = 0").select("MES")
    rows = kept.select(*schema.fieldNames()).union(moved.select(*schema.fieldNames())).unionByName(emptied, allowMissingColumns=True)
    replace_partitions(as_parquet(rows, "meses"), path, ["MES"])
    return report
