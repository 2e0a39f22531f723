"""Text cleaning: the one-pass repair, whitespace rules and normalisation."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from callwave import rules
from callwave.functions.sqltext import blank_to_null, is_plain, normalize, plain_text, repair, strip
from callwave.plans import standardize as std


def repair_model(text: str) -> str:
    """Plain left-to-right scan: at each position replace the key found there, else keep the char."""
    keys = sorted(rules.REPAIRS, key=len, reverse=True)
    out, i = [], 0
    while i < len(text):
        for k in keys:
            if text.startswith(k, i):
                out.append(rules.REPAIRS[k])
                i += len(k)
                break
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").selectExpr(fn("s")).collect()]


def test_repair_examples(spark):
    values = ["Â§", "Ã±", "A?os", "Ã¡¡", " X", "Ã‘OS", "ENGATIVµ", None, "", "â€¢•", "a Ã±"]
    assert apply(spark, values, repair) == [repair_model(v) if v is not None else None for v in values]
    assert apply(spark, ["Â§"], repair) == ["§"]


ALPHABET = list({ch for k in rules.REPAIRS for ch in k} | set("abAB ñp"))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=20))
def test_repair_matches_left_to_right_model(spark, values):
    assert apply(spark, values, repair) == [repair_model(v) for v in values]


def test_whitespace_is_pythons(spark):
    spaces = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())
    assert len(spaces) == 29
    values = [spaces + "a b" + spaces, spaces, "", "x"]
    assert apply(spark, values, strip) == [v.strip() for v in values]
    assert apply(spark, values, blank_to_null) == [values[0], None, None, "x"]


def test_normalize(spark):
    values = ["  straße ", "añó  b", "\t", None]
    out = apply(spark, values, normalize)
    assert out == ["STRASSE", "AÑÓ  B", "", None]
    assert apply(spark, out, normalize) == out


def test_plain_cells_mean_the_same_without_the_cleaning_steps(spark):
    """Cells that skip the cleaning get the value that every step together gives them."""
    texts = [  # made up for the test, wrongly decoded and impossible values included
        *rules.CATEGORY_RECODE, *rules.PRIORITY_LABELS, *rules.REPAIRS, *rules.NA_TOKENS, *rules.LOCALITY_CATALOGUE.values(),
        "12", "012", "12.0", "12.", "12.5", "1e2", "-3", "9999999999999999999", "A?", "ß", "ö", "ã", "A\n", "\x01A", "A\x7f", " A",
        "0000-01-01", "2020-02-30", "2020-2-9 24:00", "2020-2-9 3:4", "2020-2-9 3:4:60", "13/01/2020", "1/2/2020 3:4:5", "2020-01-01T01:02",
    ]
    texts += ["ConvulsiÃ³n", "A¤os", "A?OS", "ENGATIVÃ\x81", "AÃ‘OS\xa0", "\xa0A", "Ã¡¡", "¡Ã¡", "Ã±?", "ÃÁÁ", "ÁÃ", "Ã", "ÃÃ±", "Â¡Ã±", "Ã± ", "n?a", "•a", "â€¢"]
    texts += [t.lower() for t in texts]
    width = len(rules.RAW_TEXT_COLUMNS)
    cells = [[t if every or (i + j) % 2 else None for j in range(width)] for every in (True, False) for i, t in enumerate(texts)]
    schema = "file_id long, row_no long, " + ", ".join(f"{c} string" for c in rules.RAW_TEXT_COLUMNS)
    rows, keys = spark.createDataFrame([(1, i, *c) for i, c in enumerate(cells)], schema), ("file_id", "row_no")
    every_step, quick = std.standardize(std.clean_split_rows(rows, keys), keys), std.standardize_split_rows(rows, keys)
    assert quick.count() == len(cells)
    assert quick.exceptAll(every_step).isEmpty()


def test_mis_decoded_letters_need_no_slow_steps(spark):
    """Made-up cells, wrongly decoded on purpose: the quick way reads the usual ones and leaves the others."""
    cells = {"ConvulsiÃ³n": "CONVULSIÓN", "AÃ‘OS": "AÑOS", "A¤os": "ANOS", "A?os": "AIOS", "Â¡A": None, "ENGATIVÃ\x81": None}
    rows = spark.createDataFrame([(c,) for c in cells], "c string")
    read = rows.selectExpr("c", f"CASE WHEN {is_plain('c')} THEN {plain_text('c')} END AS text")
    assert dict(map(tuple, read.collect())) == cells
