"""Standardisation of raw incident rows into the typed 14-column incident table.

Two stages, both row-local (no shuffle):

* read stage, as when a file is loaded: missing-value tokens to null, one repair pass, blank cells
  to null, then header aliases merged (first non-null wins);
* standardisation: normalise all text, repair, resolve the locality code, recode categories,
  decode priority, coerce age, repair again, parse the dispatch time and derive calendar parts.

Every step is a native column expression, one projection per step, so the plan is a chain of
whole-stage-codegen projections over the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwave import rules
from callwave.functions import sqltext as S
from callwave.functions.text import sql_name


#: How many equal raw rows a row stands for, where they are kept once.
COPIES = "_copies"


def _string_columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    if columns is not None:
        return list(columns)
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]


def map_columns(df: DataFrame, builder, columns: Sequence[str] | None = None) -> DataFrame:
    """Apply a SQL cell builder to the given (default: all string) columns in one projection."""
    cols = set(_string_columns(df, columns))
    return S.project(df, {n: builder(sql_name(n)) if n in cols else sql_name(n) for n in df.columns})


def repair_cells(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One repair pass over every text cell; each column keeps its own expression so a job
    that needs few columns repairs only those."""
    return map_columns(df, S.repair, columns)


def normalize_cells(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """No-break space to space, strip, upper-case over every text cell."""
    return map_columns(df, S.normalize, columns)


def blank_cells_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null every empty or whitespace-only text cell."""
    return map_columns(df, S.blank_to_null, columns)


def na_tokens_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null every text cell that is exactly a missing-value token."""
    return map_columns(df, S.na_to_null, columns)


def coalesce_aliases(df: DataFrame, sources: Mapping[str, Sequence[str]], keep: Sequence[str] = ()) -> DataFrame:
    """Merge alias columns into canonical columns: first non-null in list order.

    Aliases absent from ``df`` are skipped; a canonical column with no present alias is null.
    """
    present = set(df.columns)
    out = {k: sql_name(k) for k in keep}
    for canon, names in sources.items():
        have = [sql_name(n) for n in names if n in present]
        if not have:
            out[canon] = "CAST(NULL AS STRING)"
        elif len(have) == 1:
            out[canon] = have[0]
        else:
            out[canon] = f"coalesce({', '.join(have)})"
    return S.project(df, out)


def read_stage_clean(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The cleaning a CSV load applies: NA tokens null, one repair pass, blank cells null."""
    df = na_tokens_to_null(df, columns)
    df = repair_cells(df, columns)
    return blank_cells_to_null(df, columns)


def clean_split_rows(call_rows: DataFrame, keep: Sequence[str] = ("file_id", "row_no")) -> DataFrame:
    """Raw split rows to the ten canonical text columns, as loaded: read-stage clean then aliases."""
    raw = [c for c in rules.RAW_TEXT_COLUMNS if c in call_rows.columns]
    cleaned = read_stage_clean(call_rows.select(*keep, *raw), raw)
    return coalesce_aliases(cleaned, rules.SPLIT_ROW_SOURCES, keep)


def standardize(raw: DataFrame, keep: Sequence[str], day_first: bool = False) -> DataFrame:
    """Stage two: ten canonical text columns to the typed 14-column incident table."""
    return _with_calendar(_typed(raw, keep, day_first), keep)


def _typed(raw: DataFrame, keep: Sequence[str], day_first: bool) -> DataFrame:
    text = list(rules.CANONICAL_COLUMNS)
    df = raw.select(*keep, *text)
    df = normalize_cells(df, text)
    df = repair_cells(df, text)
    typed = {n: sql_name(n) for n in df.columns}
    typed["CODIGO_LOCALIDAD"] = S.locality_code(sql_name("CODIGO_LOCALIDAD"))
    for n in rules.RECODED_COLUMNS:
        typed[n] = S.recode(sql_name(n))
    df = S.project(df, typed)
    df = S.project(df, {
        **{n: sql_name(n) for n in df.columns},
        "PRIORIDAD_FINAL": S.decode_priority(sql_name("PRIORIDAD_FINAL")),
        "EDAD": S.whole_number(sql_name("EDAD")),
    })
    still_text = [n for n in text if n not in ("CODIGO_LOCALIDAD", "EDAD")]
    df = repair_cells(df, still_text)
    ts = sql_name("FECHA_INICIO_DESPLAZAMIENTO_MOVIL")
    return S.project(df, {
        **{n: sql_name(n) for n in df.columns},
        "FECHA_INICIO_DESPLAZAMIENTO_MOVIL": S.dispatch_time(ts, day_first=day_first),
    })


def _with_calendar(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    parts = S.calendar(sql_name("FECHA_INICIO_DESPLAZAMIENTO_MOVIL"))
    return S.project(df, {**{n: sql_name(n) for n in df.columns}, **parts}).select(*keep, *rules.STANDARD_COLUMNS)


def standardize_split_rows(call_rows: DataFrame, keep: Sequence[str], day_first: bool = False) -> DataFrame:
    """Both stages over raw split rows, with the columns ``keep`` left as they are.

    Most cells are plain text, which no cleaning step changes. They are found by a cheap test of the first
    non-null raw cell and get their value at once; all other cells go through every step.
    """
    raw = {f"_raw_{n}": sql_name(n) for n in rules.RAW_TEXT_COLUMNS if n in call_rows.columns}
    rows = S.project(call_rows, {n: sql_name(n) for n in call_rows.columns} | raw)
    df = _typed(clean_split_rows(rows, [*keep, *raw]), [*keep, *raw], day_first)
    out = {n: sql_name(n) for n in [*keep, *rules.CANONICAL_COLUMNS]}
    for canon, names in rules.SPLIT_ROW_SOURCES.items():
        cells = [sql_name(f"_raw_{n}") for n in names if f"_raw_{n}" in raw]
        if cells:
            cell = cells[0] if len(cells) == 1 else f"coalesce({', '.join(cells)})"
            value, sure = S.plain_cell(canon, cell, day_first)
            out[canon] = f"CASE WHEN {cell} IS NULL THEN NULL WHEN {sure} THEN {value} ELSE {sql_name(canon)} END"
    return _with_calendar(S.project(df, out), keep)


def standardize_call_rows(call_rows: DataFrame, day_first: bool = False) -> DataFrame:
    """Raw split incident rows to the standardised table; every row kept, duplicates included."""
    return standardize_split_rows(call_rows, ("file_id", "row_no"), day_first)


def standardize_distinct(call_rows: DataFrame, columns: Sequence[str], day_first: bool = False) -> DataFrame:
    """The given standard columns of all rows, each distinct combination of raw cells once.

    The raw cells are counted before they are cleaned, so that a cell that comes a million times is
    cleaned once; ``_copies`` says for how many rows a row stands. Two rows may still be equal, where
    different raw cells mean the same.
    """
    calendar = {n for n in rules.STANDARD_COLUMNS if n not in rules.CANONICAL_COLUMNS}
    needed = {"FECHA_INICIO_DESPLAZAMIENTO_MOVIL" if n in calendar else n for n in columns}
    cells = [c for canon, names in rules.SPLIT_ROW_SOURCES.items() if canon in needed for c in names if c in call_rows.columns]
    counted = call_rows.groupBy(*cells).agg(F.count("*").alias(COPIES))
    return standardize_split_rows(counted, [COPIES], day_first).select(*columns, COPIES)
