"""Reading the locality point layer from a GeoJSON FeatureCollection file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROPERTIES = T.StructType([
    T.StructField("OBJECTID", T.LongType()),
    T.StructField("LocNombre", T.StringType()),
    T.StructField("LocAAdmini", T.StringType()),
    T.StructField("LocArea", T.DoubleType()),
    T.StructField("LocCodigo", T.StringType()),
    T.StructField("SHAPE_Leng", T.DoubleType()),
    T.StructField("Codigo_Localidad", T.LongType()),
    T.StructField("ORIG_FID", T.LongType()),
    T.StructField("POINT_X", T.DoubleType()),
    T.StructField("POINT_Y", T.DoubleType()),
])
GEOMETRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])
FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("geometry", GEOMETRY),
    T.StructField("properties", PROPERTIES),
])
COLLECTION = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(FEATURE)),
])


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature (type, id, geometry, properties) of a FeatureCollection file.

    The schema is declared, so nothing is inferred and the file may span any number of lines.
    """
    doc = spark.read.schema(COLLECTION).option("multiLine", "true").json(path)
    return doc.select(F.explode("features").alias("f")).select("f.*")


def scan(features: DataFrame) -> DataFrame:
    """The feature id, the locality properties and the point coordinates as written."""
    return features.select(
        "id",
        "properties.Codigo_Localidad",
        "properties.LocCodigo",
        "properties.LocNombre",
        "properties.POINT_X",
        "properties.POINT_Y",
        F.col("geometry.coordinates").alias("coordinates"),
    )
