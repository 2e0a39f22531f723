"""Small standardised incident tables for the tests."""

from __future__ import annotations

from callwave import rules

TYPES = {f.name: f.dataType.simpleString() for f in rules.standard_schema()}


def incidents(spark, rows: list[dict]):
    """Standardised rows with ``received_at``; columns not named are null, calendar parts follow the time."""
    types = {"file_id": "bigint", "row_no": "bigint", "received_at": "timestamp_ntz", **TYPES}
    for n, r in enumerate(rows):
        r.setdefault("row_no", n)
        if when := r.get("FECHA_INICIO_DESPLAZAMIENTO_MOVIL"):
            r |= {"FECHA": when.date(), "HORA": when.hour, "DIA_SEMANA": rules.WEEKDAYS_ES[when.weekday()]}
    return spark.createDataFrame([tuple(r.get(c) for c in types) for r in rows], ", ".join(f"{c} {t}" for c, t in types.items()))
