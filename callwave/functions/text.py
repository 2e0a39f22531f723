"""SQL literals, and the repair of mis-decoded text as SQL text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from callwave import rules

# Escape character for parking repair outputs that are themselves single-character keys: a parked
# output is written as the escape plus a letter, an escape already in the text as the escape plus
# "p", so the final single-character pass cannot rewrite either and decoding is unambiguous.
_ESCAPE = "\ue000"
_ESCAPE_LETTERS = "abcdefghijklmnoqrstuvwxyz"


def sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text``; every character outside printable ASCII (and the
    quote and backslash) is written as a ``\\uXXXX`` escape."""
    out = []
    for ch in text:
        o = ord(ch)
        if 32 <= o < 127 and ch not in "'\\":
            out.append(ch)
        elif o <= 0xFFFF:
            out.append(f"\\u{o:04x}")
        else:
            hi, lo = divmod(o - 0x10000, 0x400)
            out.append(f"\\u{0xD800 + hi:04x}\\u{0xDC00 + lo:04x}")
    return "'" + "".join(out) + "'"


def sql_name(name: str) -> str:
    """A quoted column reference."""
    return "`" + name.replace("`", "``") + "`"


def _independent(keys: Iterable[str]) -> bool:
    """True when no key overlaps or contains another, so they can be replaced one by one."""
    keys = list(keys)
    for a in keys:
        for b in keys:
            if a != b and b in a:
                return False
            if any(a.endswith(b[:i]) for i in range(1, min(len(a), len(b)))):
                return False
    return True


def nothing_to_repair(ref: str, repairs: Mapping[str, str] = rules.REPAIRS) -> str:
    """A cheap test that is true only for ASCII text without the first character of any repair key."""
    leads = sorted({k[0] for k in repairs if k[0].isascii()})
    return " AND ".join([f"octet_length({ref}) = char_length({ref})", *[f"NOT contains({ref}, {sql_string(c)})" for c in leads]])


def repair_sql(ref: str, repairs: Mapping[str, str] = rules.REPAIRS) -> str:
    """One left-to-right pass of literal substitutions whose output is never rescanned.

    Multi-character keys are replaced first; as no two of them overlap, replacing them one by one
    equals a single scan, provided no output can complete another key. So every output that is a
    single-character key, or the last character of a longer one, is parked as an escape sequence.
    One ``translate`` then maps the single-character keys, and the parked outputs are decoded. Cells
    without the first character of a longer key take the ``translate`` alone, and cells without the
    first character of any key, by far the most, stay as they are.
    """
    multi = {k: v for k, v in repairs.items() if len(k) > 1}
    single = {k: v for k, v in repairs.items() if len(k) == 1}
    enders = {k[-1] for k in multi}
    clashes = {v for v in multi.values() if v in single or v in enders or _ESCAPE in v}
    if (
        any(len(v) != 1 for v in single.values())
        or len(clashes) > len(_ESCAPE_LETTERS)
        or not _independent(multi)
        or any(len(v) != 1 for v in clashes)
    ):
        raise ValueError("the repair table cannot be written as literal replaces")
    fast = f"translate({ref}, {sql_string(''.join(single))}, {sql_string(''.join(single.values()))})"
    if not multi:
        return fast
    parked: dict[str, str] = {}
    slow = f"replace({ref}, {sql_string(_ESCAPE)}, {sql_string(_ESCAPE + 'p')})"
    for key, value in multi.items():
        if value in clashes:
            value = parked.setdefault(value, _ESCAPE + _ESCAPE_LETTERS[len(parked)])
        slow = f"replace({slow}, {sql_string(key)}, {sql_string(value)})"
    slow = f"translate({slow}, {sql_string(''.join(single))}, {sql_string(''.join(single.values()))})"
    for value, code in parked.items():
        slow = f"replace({slow}, {sql_string(code)}, {sql_string(value)})"
    slow = f"replace({slow}, {sql_string(_ESCAPE + 'p')}, {sql_string(_ESCAPE)})"
    lead = sql_string("[" + "".join(sorted({k[0] for k in multi})) + "]")
    some = sql_string("[" + re.escape("".join(sorted({k[0] for k in repairs}))) + "]")
    return (
        f"CASE WHEN {nothing_to_repair(ref, repairs)} THEN {ref} "
        f"WHEN NOT {ref} RLIKE {some} THEN {ref} WHEN {ref} RLIKE {lead} THEN {slow} ELSE {fast} END"
    )
