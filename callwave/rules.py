"""Domain rules for the city emergency-line incident extracts.

Everything here is data: the standardised schema, the mis-decoding repair table, header aliases,
the category recode table and the small lookups. Operators take these as parameters, so another
feed with other rules can reuse the same transforms.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Cells that a CSV load treats as missing when they are exactly one of these tokens.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# The 29 characters Python's str.isspace() accepts, as a Java regex character class:
# tab, line feed, vertical tab, form feed, carriage return, U+001C-U+001F, space, U+0085,
# no-break space, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# The same 29 characters as a plain string, for trimming.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Mis-decoding repairs, applied in a single left-to-right pass whose output is never rescanned.
# Keys are mostly UTF-8 text read as Windows-1252, plus code page 850 read as Latin-1 and the
# lossy fallbacks of the feed ("?" for lost letters, no-break space). Invisible characters are
# written as escapes.
REPAIRS = {
    "Ã¡": "á", "Ã©": "é", "Ã\u00ad": "í",
    "Ã³": "ó", "ÃÁ": "Á", "Ã‰": "É",
    "ÃÍ": "Í", "Ã“": "Ó", "Ãš": "Ú",
    "Ã±": "ñ", "Ã‘": "Ñ", "Ã¼": "ü",
    "Ãœ": "Ü", "Â¿": "¿", "Â¡": "¡",
    "Â°": "°", "Âª": "ª", "Âº": "º",
    "â€“": "–", "â€”": "—",
    "â€˜": "‘", "â€™": "’",
    "â€œ": "“", "â€\u009d": "”",
    "â€¢": "•", "â€¦": "…",
    "Ã·": "I", "Â§": "§", "÷": "I", "µ": "A",
    "•": "N", "‡": "O", "§": "ñ", "ê": "E", "?": "I",
    "¢": "N", "ù": "ñ", "¤": "n", "¥": "N", "à": "O",
    "Ö": "O", "\u0082": "e", "¡": "I", "\u00a0": "A",
}

# Header aliases: canonical name first, then the variants it absorbs, in precedence order.
ALIASES = {
    "NUMERO_INCIDENTE": ["NUMERO_INCIDENTE"],
    "FECHA_INICIO_DESPLAZAMIENTO_MOVIL": [
        "FECHA_INICIO_DESPLAZAMIENTO_MOVIL",
        "FECHA_INICIO_DESPLAZAMIENTO_MOVIL.1",
        "FECHA_INICIO_DESPLAZAMIENTO_MOVIl",
        "FECHA_INICIO_DESPLAZAMIENTO_MOVIl.1",
        "FECHA_INICIO_DESPLAZAMIENTO-MOVIL",
        "FECHA_DESPACHO_518",
    ],
    "PRIORIDAD_FINAL": ["PRIORIDAD_FINAL", "PRIORIDAD FINAL", "PRIORIDAD"],
    "CODIGO_LOCALIDAD": ["CODIGO_LOCALIDAD", "CODIGO DE LOCALIDAD", "COD_LOCALIDAD"],
}

# The ten raw columns an extract load keeps, in this order.
CANONICAL_COLUMNS = [
    "NUMERO_INCIDENTE",
    "FECHA_INICIO_DESPLAZAMIENTO_MOVIL",
    "CODIGO_LOCALIDAD",
    "LOCALIDAD",
    "EDAD",
    "UNIDAD",
    "GENERO",
    "TIPO_INCIDENTE",
    "PRIORIDAD_FINAL",
    "RECEPCION",
]

# The already-split call_rows layout: each canonical column with the raw columns that feed it,
# current header first, legacy header second.
SPLIT_ROW_SOURCES = {
    "NUMERO_INCIDENTE": ["numero_incidente"],
    "FECHA_INICIO_DESPLAZAMIENTO_MOVIL": ["fecha_inicio_desplazamiento_movil", "fecha_despacho_518"],
    "CODIGO_LOCALIDAD": ["codigo_localidad", "cod_localidad"],
    "LOCALIDAD": ["localidad"],
    "EDAD": ["edad"],
    "UNIDAD": ["unidad"],
    "GENERO": ["genero"],
    "TIPO_INCIDENTE": ["tipo_incidente"],
    "PRIORIDAD_FINAL": ["prioridad_final", "prioridad"],
    "RECEPCION": ["recepcion"],
}

# Whole-value category recode shared by locality name, gender, age unit, incident type and
# priority. None means the value is a sentinel and becomes null.
CATEGORY_RECODE = {
    "ANOS": "AÑOS",
    "AÑOS": "AÑOS",
    "AÇÑOS": "AÑOS",
    "SIN_DATO": None,
    "NAN": None,
    "CONVULSINN": "CONVULSION",
    "CONVULSIÓN": "CONVULSION",
    "INTOXICACINN": "INTOXICACION",
    "INTOXICACIÓN": "INTOXICACION",
    "ELECTROCUCINN / RESCATE": "ELECTROCUCION / RESCATE",
    "ELECTROCUCIÓN / RESCATE": "ELECTROCUCION / RESCATE",
    "ACCIDENTE DE AVIACINN": "ACCIDENTE DE AVIACION",
    "DOLOR TORAXCICO": "DOLOR TORACICO",
    "DOLOR TORÁCICO": "DOLOR TORACICO",
    "DOLOR TOR CICO": "DOLOR TORACICO",
    "PATOLOGÍA GINECOBSTÉTRICA": "PATOLOGIA GINECOBSTETRICA",
    "PATOLOGOA GINECOBST\u0090TRICA": "PATOLOGIA GINECOBSTETRICA",
    "SÍNTOMAS GASTROINTESTINALES": "SINTOMAS GASTROINTESTINALES",
    "CAÍDA DE ALTURA": "CAIDA DE ALTURA",
    "CAODA DE ALTURA": "CAIDA DE ALTURA",
    "ACOMPAÑAMIENTO EVENTO": "ACOMPANAMIENTO EVENTO",
    "ACOEVE": "ACV",
    "CRITCA": "CRITICA",
    "ENGATIVAX": "ENGATIVA",
    "ENGATIVÁ": "ENGATIVA",
    "ENGATIV": "ENGATIVA",
    "SAN CRISTNBAL": "SAN CRISTOBAL",
    "FONTIBNN": "FONTIBON",
    "LOS MAXRTIRES": "LOS MARTIRES",
    "FONTIBÓN": "FONTIBON",
    "USAQUÉN": "USAQUEN",
    "CIUDAD BOLÍVAR": "CIUDAD BOLIVAR",
    "LOS MÁRTIRES": "LOS MARTIRES",
    "SAN CRISTÓBAL": "SAN CRISTOBAL",
    "ANTONIO NARIÑO": "ANTONIO NARINO",
    "LOS M RTIRES": "LOS MARTIRES",
    "M": "MASCULINO",
    "F": "FEMENINO",
    "608": "HERIDO",
    "603": "CONVULSION",
    "601": "ACV",
    "924": "ENFERMO",
    "609": "AMESUI",
    "613": "INCONSCIENTE",
    "604": "EVERES",
    "941": "TRASTMENT",
    "610": "INTOXICACION",
    "602": "CAIDA DE ALTURA",
    "918": "INTENTO SUICIDIO",
    "617": "SINTOMAS GASTROINTESTINALES",
    "SONTOMAS GASTROINTESTINALES": "SINTOMAS GASTROINTESTINALES",
    "607": "PATOLOGIA GINECOBSTETRICA",
    "906": "VIOLENCIA SEXUAL",
    "616": "SANGRADO VAGINAL",
    "605": "DOLOR TORAXICO",
    "611": "MALTRATO",
    "606": "ELECTROCUCION",
    "615": "QUEMADURAS",
    "715": "EVENTO NATURAL",
    "SIN_D": None,
}

# Columns the category recode applies to.
RECODED_COLUMNS = ["LOCALIDAD", "GENERO", "UNIDAD", "TIPO_INCIDENTE", "PRIORIDAD_FINAL"]

# Priority digits and their labels.
PRIORITY_LABELS = {"1": "CRITICA", "2": "ALTA", "3": "MEDIA", "4": "BAJA"}

# Locality catalogue: code to unaccented upper-case name.
LOCALITY_CATALOGUE = {
    1: "USAQUEN", 2: "CHAPINERO", 3: "SANTA FE", 4: "SAN CRISTOBAL", 5: "USME",
    6: "TUNJUELITO", 7: "BOSA", 8: "KENNEDY", 9: "FONTIBON", 10: "ENGATIVA",
    11: "SUBA", 12: "BARRIOS UNIDOS", 13: "TEUSAQUILLO", 14: "LOS MARTIRES",
    15: "ANTONIO NARINO", 16: "PUENTE ARANDA", 17: "CANDELARIA", 18: "RAFAEL URIBE URIBE",
    19: "CIUDAD BOLIVAR", 20: "SUMAPAZ",
}

# Name corrections applied before a locality name is looked up in the catalogue.
LOCALITY_NAME_CORRECTIONS = {
    "SAN CRISTNBAL": "SAN CRISTOBAL",
    "ENGATIVAX": "ENGATIVA",
    "FONTIBNN": "FONTIBON",
    "LOS MAXRTIRES": "LOS MARTIRES",
    "LA CANDELARIA": "CANDELARIA",
}

# Values of a locality code cell that mean "no code".
LOCALITY_CODE_SENTINELS = ("", "NAN", "NULL", "SIN_D", "SIN_DATO")

# Spanish weekday names, Monday first.
WEEKDAYS_ES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]

# Age bands in years, both ends included; the last band is open.
AGE_BANDS = [(0, 4, "0-4"), (5, 14, "5-14"), (15, 29, "15-29"), (30, 44, "30-44"),
             (45, 59, "45-59"), (60, 74, "60-74"), (75, 120, "75+")]

# The standardised incident table, in order.
STANDARD_FIELDS = [
    T.StructField("NUMERO_INCIDENTE", T.StringType()),
    T.StructField("FECHA_INICIO_DESPLAZAMIENTO_MOVIL", T.TimestampNTZType()),
    T.StructField("CODIGO_LOCALIDAD", T.LongType()),
    T.StructField("LOCALIDAD", T.StringType()),
    T.StructField("EDAD", T.LongType()),
    T.StructField("UNIDAD", T.StringType()),
    T.StructField("GENERO", T.StringType()),
    T.StructField("TIPO_INCIDENTE", T.StringType()),
    T.StructField("PRIORIDAD_FINAL", T.StringType()),
    T.StructField("RECEPCION", T.StringType()),
    T.StructField("FECHA", T.DateType()),
    T.StructField("HORA", T.IntegerType()),
    T.StructField("DIA_SEMANA_EN", T.StringType()),
    T.StructField("DIA_SEMANA", T.StringType()),
]
STANDARD_COLUMNS = [f.name for f in STANDARD_FIELDS]

# Raw split-row layout of call_rows.
RAW_TEXT_COLUMNS = [
    "numero_incidente", "fecha_inicio_desplazamiento_movil", "fecha_despacho_518",
    "codigo_localidad", "cod_localidad", "localidad", "edad", "unidad", "genero",
    "tipo_incidente", "prioridad_final", "prioridad", "recepcion",
]


def standard_schema(*leading: T.StructField) -> T.StructType:
    """Schema of the standardised table, after the identifying columns given."""
    return T.StructType(list(leading) + STANDARD_FIELDS)
