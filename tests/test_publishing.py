"""Publication at one moment, counts of distinct cells, date orders and category recoding. All rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

from callwave import rules
from callwave.functions import sqltext as S
from callwave.operators import aggregates as agg
from callwave.operators import geo, quality
from callwave.plans.standardize import standardize_call_rows, standardize_distinct


@pytest.fixture(scope="module")
def raw(spark):
    times = ["2021-03-05 10:00", "03/05/2021 10:00:00", " 2021-03-05 10:00 ", "sin fecha", "", None]
    kinds = ["608", "608.0", " accidente ", "SIN_DATO", "CAODA DE ALTURA", None]
    rows = [(i % 3, i, str(i % 40), times[i % 6], str(i % 9), kinds[i % 5], "1" if i % 2 else "CRITICA", "KENNEDY") for i in range(300)]
    columns = "file_id long, row_no long, numero_incidente string, fecha_inicio_desplazamiento_movil string, cod_localidad string, tipo_incidente string, prioridad string, localidad string"
    return spark.createDataFrame([*rows, rows[0]], columns)


def found(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("columns, count", [
    (["FECHA"], agg.daily_counts), (["DIA_SEMANA", "HORA"], agg.weekday_hour_counts), (["TIPO_INCIDENTE"], agg.type_counts),
    (["PRIORIDAD_FINAL", "TIPO_INCIDENTE"], agg.priority_type_rollup), (["CODIGO_LOCALIDAD", "PRIORIDAD_FINAL"], agg.locality_priority_share),
    (["CODIGO_LOCALIDAD", "NUMERO_INCIDENTE"], agg.distinct_incidents_per_locality), (rules.RECODED_COLUMNS, agg.category_value_counts),
])
def test_counts_of_distinct_cells_equal_those_of_all_rows(raw, columns, count):
    assert found(count(standardize_distinct(raw, columns))) == found(count(standardize_call_rows(raw)))


def test_date_order_by_file(spark):
    times = {
        1: ["13/05/2021 10:00", "05/05/2021"], 2: ["05/13/2021", "2021-01-02", "2021-02-30"], 3: ["13/05/2021", "05/13/2021"],
        4: ["01/02/2021", "01/02/2021"], 5: ["2021-01-02 10:00", None, "sin fecha"], 6: ["31/31/2021"],
    }
    rows = spark.createDataFrame([(f, i, t) for f, own in times.items() for i, t in enumerate(own)], "file_id long, row_no long, fecha_inicio_desplazamiento_movil string")
    assert sorted(map(tuple, quality.date_order_by_file(rows).collect())) == [
        (1, 0, 0, 1, 1, "DAY"), (2, 1, 1, 0, 0, "MONTH"), (3, 0, 1, 1, 0, "MIXED"), (4, 0, 0, 0, 2, "OPEN"), (5, 1, 0, 0, 0, None), (6, 0, 0, 0, 0, None),
    ]


def test_every_entry_of_the_category_table(spark):
    cells = [*rules.CATEGORY_RECODE, "OTRO VALOR", "m", None]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, cell string")
    recoded = [r[0] for r in S.project(rows, {"cell": S.recode("cell"), "i": "i"}).orderBy("i").collect()]
    assert recoded == [*rules.CATEGORY_RECODE.values(), "OTRO VALOR", "m", None]


def test_a_locality_join_can_be_saved(spark, raw, scratch):
    points = spark.createDataFrame([("1", 0.5, 1.5), ("20", None, None)], "Codigo_Localidad string, X double, Y double")
    joined = geo.locality_join(points, standardize_call_rows(raw), point_code="PUNTO")
    joined.write.parquet(scratch)
    assert found(spark.read.parquet(scratch).groupBy("PUNTO").count()) == Counter({("1", raw.where("cod_localidad = '1'").count()): 1, ("20", 1): 1})
