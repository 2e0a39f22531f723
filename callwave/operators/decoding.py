"""Undo wrong decoding of extract files, file by file.

A file written in one encoding and read in another has other letters in place of its accented ones.
Reading the wrong letters as bytes again and decoding these rightly restores all of them, which a table
of substitutions can't where it lacks a letter. Which way is right shows in the locality names.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwave import rules

ACCENTED, PLAIN = "áéíóúüñÁÉÍÓÚÜÑ", "aeiouunAEIOUUN"
_HIGH = bytes(range(0x80, 0x100))
#: The bytes from 0x80 on in Windows-1252; those without a letter are control characters.
_WINDOWS = "".join(bytes([b]).decode("cp1252", "ignore") or chr(b) for b in _HIGH)


def _as_utf8(cell: Column) -> Column:
    """The characters as Windows-1252 bytes read as UTF-8; null if that fails."""
    as_bytes = F.encode(F.translate(cell, _WINDOWS, _HIGH.decode("latin-1")), "ISO-8859-1")
    return F.when(~cell.rlike(f"[^\\x00-\\x7F{_WINDOWS}]"), F.try_validate_utf8(as_bytes.cast("string")))


def _as_code_page_850(cell: Column) -> Column:
    """The characters as Latin-1 bytes read as code page 850; null if that fails."""
    return F.when(~cell.rlike("[^\\x00-\\xFF]"), F.translate(cell, _HIGH.decode("latin-1"), _HIGH.decode("cp850")))


#: In order of preference.
READINGS = {"ASIS": lambda cell: cell, "UTF8": _as_utf8, "CP850": _as_code_page_850}


def read_as(cell: Column, reading: str) -> Column:
    """A cell in one of the readings. It stays as it is if it can't be converted or looks right already,
    having no other letters beyond ASCII than the accented ones of Spanish."""
    return F.when(cell.rlike(f"[^\\x00-\\x7F{ACCENTED}]"), F.coalesce(READINGS[reading](cell), cell)).otherwise(cell)


def file_readings(rows: DataFrame, names: Iterable[str] = tuple(rules.LOCALITY_CATALOGUE.values()), column: str = "localidad") -> DataFrame:
    """For each file the reading that turns most of its cells in ``column`` into known names.

    Case, accents and outer white space don't matter. Equal cells of a file are counted first and read once.
    """
    known = [*names]

    def hits(reading: str) -> Column:
        name = F.upper(F.translate(F.btrim(read_as(F.col(column), reading), F.lit(rules.WHITESPACE_CHARS)), ACCENTED, PLAIN))
        return F.sum(F.when(name.isin(known), F.col("_n")).otherwise(0))

    counted = rows.groupBy("file_id", column).agg(F.count("*").alias("_n"))
    found = counted.groupBy("file_id").agg(*[hits(r).alias(r) for r in READINGS])
    most = F.greatest(*READINGS)
    return found.select("file_id", F.coalesce(*[F.when(F.col(r) == most, r) for r in READINGS]).alias("READING"))


def restore_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every row with its text ``columns`` in the reading of its file; other text is not changed."""
    readings = file_readings(rows).withColumnRenamed("file_id", "_file")
    joined = rows.join(readings, F.col("file_id").eqNullSafe(F.col("_file")))

    def restored(c: str) -> Column:
        cell = F.col(c)
        return F.when(F.col("READING") == "UTF8", read_as(cell, "UTF8")).when(F.col("READING") == "CP850", read_as(cell, "CP850")).otherwise(cell)

    return joined.select("file_id", "row_no", "READING", *[restored(c).alias(c) for c in columns])
