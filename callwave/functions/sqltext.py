"""The cell-cleaning expressions as Spark SQL text.

Each builder takes the SQL text of its input (a quoted column name or another builder's output)
and returns SQL text, in which the input stands once. A whole projection is then sent to Spark as one
parsed expression, which keeps plan construction cheap however many rules and columns a step has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame

from callwave import rules
from callwave.functions.text import nothing_to_repair, repair_sql, sql_name, sql_string

_SLASHED = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?= |\\z)"
_CANONICAL = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?: [0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?)?\\z"
_NUMERIC_CODE = "^([0-9]+)(?:\\.0+)?\\z"
_PLAIN_NUMBER = "^[0-9]{1,18}(?:\\.0+)?\\z"
_PLAIN_TIME = "^(?:[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?: [0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?)?\\z"
_DECIMAL = "^[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?\\z"


def project(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Select the named SQL expressions (in order) with one ``selectExpr`` call.

    Each output is its own top-level expression, so Catalyst collapses stacked projections
    column by column instead of copying a shared row struct into every field.
    """
    return df.selectExpr(*[f"{sql} AS {sql_name(name)}" for name, sql in exprs.items()])


def bind(ref: str, body: Callable[[str], str]) -> str:
    """``body`` of the value of ``ref``, which is named once however often the body uses it.

    Steps are stacked by substituting one into the next, also when a filter on a result moves below
    them. With one mention each the expression grows with the number of steps; with several it would
    double at every step.
    """
    return f"get(transform(array({ref}), v -> {body('v')}), 0)"


def na_to_null(ref: str, tokens: Iterable[str] = rules.NA_TOKENS) -> str:
    listed = ", ".join(sql_string(t) for t in tokens)
    return bind(ref, lambda v: f"CASE WHEN NOT ({v} IN ({listed})) THEN {v} END")


def strip(ref: str) -> str:
    return f"btrim({ref}, {sql_string(rules.WHITESPACE_CHARS)})"


def blank_to_null(ref: str) -> str:
    return bind(ref, lambda v: f"CASE WHEN {strip(v)} != '' THEN {v} END")


def normalize(ref: str) -> str:
    return f"upper({strip(f'replace({ref}, {sql_string(chr(0xA0))}, {sql_string(' ')})')})"


def repair(ref: str) -> str:
    return bind(ref, repair_sql)


def map_literal(mapping: Mapping) -> str:
    def lit(v):
        if v is None:
            return "CAST(NULL AS STRING)"
        return sql_string(v) if isinstance(v, str) else repr(v)

    return "map(" + ", ".join(f"{lit(k)}, {lit(v)}" for k, v in mapping.items()) + ")"


def recode(ref: str, mapping: Mapping[str, str | None] = rules.CATEGORY_RECODE) -> str:
    table, keys = map_literal(mapping), ", ".join(map(sql_string, mapping))  # a list is searched by hash, a map entry by entry
    return bind(ref, lambda v: f"CASE WHEN {v} IN ({keys}) THEN try_element_at({table}, {v}) ELSE {v} END")


def decode_priority(ref: str, labels: Mapping[str, str] = rules.PRIORITY_LABELS) -> str:
    return recode(ref, labels)


def locality_code(
    ref: str,
    catalogue: Mapping[int, str] = rules.LOCALITY_CATALOGUE,
    corrections: Mapping[str, str] = rules.LOCALITY_NAME_CORRECTIONS,
    sentinels: Iterable[str] = rules.LOCALITY_CODE_SENTINELS,
) -> str:
    by_name = map_literal({name: code for code, name in catalogue.items()})
    fixed = map_literal(corrections)
    listed = ", ".join(sql_string(s) for s in sentinels)
    pattern = sql_string(_NUMERIC_CODE)
    return bind(f"upper({strip(ref)})", lambda v: (
        f"CASE WHEN {v} IS NULL OR {v} IN ({listed}) THEN CAST(NULL AS BIGINT) "
        f"WHEN {v} RLIKE {pattern} THEN try_cast(regexp_extract({v}, {pattern}, 1) AS BIGINT) "
        f"ELSE CAST(try_element_at({by_name}, coalesce(try_element_at({fixed}, {v}), {v})) AS BIGINT) END"
    ))


def whole_number(ref: str) -> str:
    """Text holding a whole decimal number to a long, anything else to null. The value goes through a
    wide decimal, because casting ``12.0`` straight to a long fails."""
    number = bind(strip(ref), lambda v: f"CASE WHEN {v} RLIKE {sql_string(_DECIMAL)} THEN try_cast({v} AS DECIMAL(38,18)) END")
    return bind(number, lambda v: f"CASE WHEN {v} = floor({v}) THEN try_cast({v} AS BIGINT) END")


def dispatch_time(ref: str, day_first: bool = False) -> str:
    """``yyyy-M-d`` or ``M/d/yyyy`` (``d/M/yyyy`` with ``day_first``), then optional ``H:m[:s]``, as a
    timestamp without zone. A slashed date is first put into year-first order; a date alone means
    midnight; a date or time that does not exist gives null."""
    order = "$3-$2-$1" if day_first else "$3-$1-$2"
    iso = f"regexp_replace({strip(ref)}, {sql_string(_SLASHED)}, {sql_string(order)})"
    fields = bind(iso, lambda v: f"CASE WHEN {v} RLIKE {sql_string(_CANONICAL)} THEN transform(split({v}, '[- :]'), x -> try_cast(x AS INT)) END")
    h, m, s = (f"coalesce(get(v, {i}), 0)" for i in (3, 4, 5))
    return bind(fields, lambda v: (
        f"CASE WHEN {h} <= 23 AND {m} <= 59 AND {s} <= 59 "
        f"THEN try_make_timestamp_ntz(get({v}, 0), get({v}, 1), get({v}, 2), {h}, {m}, CAST({s} AS DECIMAL(16,6))) END"
    ))


def calendar(ref: str) -> dict[str, str]:
    """Date, hour, English and Spanish weekday of a timestamp; all null when it is null."""
    names = map_literal(dict(enumerate(rules.WEEKDAYS_ES)))
    return {
        "FECHA": f"to_date({ref})",
        "HORA": f"CAST(hour({ref}) AS INT)",
        "DIA_SEMANA_EN": f"date_format({ref}, 'EEEE')",
        "DIA_SEMANA": f"try_element_at({names}, weekday({ref}))",
    }


# Plain cells ---------------------------------------------------------------------------------


_KEYS = {k[0] for k in rules.REPAIRS}
#: Letters that every cleaning step but the change to upper case leaves as they are.
_LETTERS = "".join(c for c in "ÁÉÍÓÚÜÑáéíóúüñ" if not {c, c.upper()} & _KEYS)
#: Single characters that stand for a letter.
_LOST = {k: v for k, v in rules.REPAIRS.items() if len(k) == 1 and (v in _LETTERS or v.isascii() and v.isalpha() and v.upper() not in _KEYS)}
#: Letters that were mis-decoded as "Ã" and a second character, by that character.
_MARKED = {k[1]: v for k, v in rules.REPAIRS.items() if len(k) == 2 and k[0] == "Ã" and v in _LETTERS and (k[1] not in _LETTERS or k[1] == v)}


def is_plain(ref: str) -> str:
    """A cheap test for text that the cleaning steps only repair and put into upper case, so that :func:`plain_text` is
    right: ASCII and Spanish letters, the latter also mis-decoded in one of two ways, but no missing-value token, and
    no blank or control character at either end."""
    tokens = ", ".join(map(sql_string, rules.NA_TOKENS))
    safe = "".join(f"\\x{ord(c):02x}" for c in map(chr, range(32, 127)) if c not in _KEYS) + _LETTERS
    known = sql_string(f"^(?:[{safe}{''.join(_LOST)}]++|(?:[{safe}]|Ã[{''.join(_MARKED)}])++)\\z")
    return f"({nothing_to_repair(ref)} OR {ref} RLIKE {known}) AND {ref} >= '!' AND substr({ref}, -1) >= '!' AND NOT ({ref} IN ({tokens}))"


def plain_text(ref: str) -> str:
    """The upper-case text of a plain cell. Where it has an "Ã", every second character follows one, which is dropped."""
    def replaced(letters: Mapping[str, str], dropped: str = "") -> str:
        return f"translate({ref}, {sql_string(''.join(letters) + dropped)}, {sql_string(''.join(letters.values()))})"

    return f"upper(CASE WHEN {nothing_to_repair(ref)} THEN {ref} WHEN contains({ref}, 'Ã') THEN {replaced(_MARKED, 'Ã')} ELSE {replaced(_LOST)} END)"


def plain_cell(name: str, ref: str, day_first: bool = False) -> tuple[str, str]:
    """What a plain cell of the canonical column ``name`` means, and when that is sure.

    ``ref`` is named several times, so it has to be a stored column or nearly so. Spark compiles these expressions,
    while it interprets those of :func:`bind`, which takes much longer.
    """
    if name in ("CODIGO_LOCALIDAD", "EDAD"):
        return f"try_cast(substring_index({ref}, '.', 1) AS BIGINT)", f"{ref} RLIKE {sql_string(_PLAIN_NUMBER)}"
    if name == "FECHA_INICIO_DESPLAZAMIENTO_MOVIL":
        order = "$3-$2-$1" if day_first else "$3-$1-$2"
        iso = f"CASE WHEN contains({ref}, '/') THEN regexp_replace({ref}, {sql_string(_SLASHED)}, {sql_string(order)}) ELSE {ref} END"
        return f"try_cast({iso} AS TIMESTAMP_NTZ)", f"{ref} RLIKE {sql_string(_PLAIN_TIME)}"
    text = plain_text(ref)
    if name in rules.RECODED_COLUMNS:
        labels = rules.PRIORITY_LABELS if name == "PRIORIDAD_FINAL" else {}
        table = labels | {k: labels.get(v, v) for k, v in rules.CATEGORY_RECODE.items()}
        listed = ", ".join(map(sql_string, table))
        text = f"CASE WHEN {text} IN ({listed}) THEN try_element_at({map_literal(table)}, {text}) ELSE {text} END"
    return text, is_plain(ref)
