"""Repeated passages, common lines, near copies and benchmark text against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from callwave.llm import near_duplicates as near
from callwave.llm.common_lines import drop_common_lines, perfect_hash, places
from callwave.llm.decontamination import find_benchmark_text
from callwave.llm.near_duplicates import near_duplicates
from callwave.llm.repeated_passages import remove_repeated_passages

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, text or "")


def test_repeated_passages(docs, texts):
    own = [words(t) for t in [*texts, texts[-1]]]
    seen = Counter(tuple(w[i : i + 35]) for w in own for i in range(len(w) - 34))
    expected = []
    for n, w in enumerate(own):
        gone = [False] * len(w)
        for i in range(len(w) - 34):
            if seen[tuple(w[i : i + 35])] > 1:
                gone[i : i + 35] = [True] * 35
        expected.append((min(n, len(texts) - 1), len(w), sum(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g)))
    assert sorted(map(tuple, remove_repeated_passages(docs).collect())) == sorted(expected)
    assert sum(e[2] for e in expected) > 500


def test_common_lines(docs, texts):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    own = [(t or "").split("\n") for t in [*texts, texts[-1]]]
    seen = Counter(k for lines in own for k in {key(x) for x in lines} if k)
    expected = []
    for n, lines in enumerate(own):
        kept = [x for x in lines if seen[key(x)] < 10]
        expected.append((min(n, len(texts) - 1), len(lines), len(lines) - len(kept), "\n".join(kept)))
    assert sorted(map(tuple, drop_common_lines(docs).collect())) == sorted(expected)
    assert sum(e[2] for e in expected) > 10


def test_perfect_hash_is_minimal_and_keeps_its_keys_apart():
    hashes = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64))
    assert sorted(places(perfect_hash(hashes), hashes)) == list(range(len(hashes)))
    assert len(places(perfect_hash(hashes[:0]), hashes)) == len(hashes)


@pytest.mark.parametrize(("percent", "part", "block"), [(80, 50_000, 2_000_000), (95, 50_000, 2_000_000), (80, 60, 150), (80, 10, 10**6)])
def test_near_duplicates(docs, texts, monkeypatch, percent, part, block):
    monkeypatch.setattr(near, "SLICE", part)
    monkeypatch.setattr(near, "BLOCK", block)
    own = [words((t or "").translate(LOWER)) for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in own]
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    expected = [(i, len(sets[i]), group[i], group[i] == i) for i in [*range(len(texts)), len(texts) - 1]]
    assert sorted(map(tuple, near_duplicates(docs, percent=percent).collect())) == sorted(expected)


def test_benchmark_text(spark, docs, texts):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = [(1, " ".join(words(texts[0])[3:20]).upper()), (2, "one"), (3, "B c"), (4, None), (5, "..."), (6, " ".join(words(texts[45])[100:109])), (7, "a b c d e f g h i j k"), (1, "one")]
    windows = defaultdict(set)
    for item, text in items:
        w = words((text or "").translate(LOWER), pattern)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(str(item))
    expected = []
    for n, text in enumerate([*texts, texts[-1]]):
        w, found = words((text or "").translate(LOWER), pattern), set()
        hit = [False] * len(w)
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if own := windows.get(tuple(w[i : i + size])):
                    found |= own
                    hit[i : i + size] = [True] * size
        expected.append((min(n, len(texts) - 1), len(w), sum(hit), sorted(found), any(hit)))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    assert sorted(map(tuple, find_benchmark_text(docs, benchmark).collect())) == sorted(expected)
    assert {i for e in expected for i in e[3]} >= {"1", "3", "6"}


def test_empty_tables(spark, docs, nothing):
    benchmark = spark.createDataFrame([], "item_id int, text string")
    for found in (remove_repeated_passages(nothing), drop_common_lines(nothing), near_duplicates(nothing), find_benchmark_text(nothing, benchmark)):
        assert found.collect() == []
    assert not find_benchmark_text(docs, benchmark).where("contaminated").count()


def test_null_ids_are_linked_with_nothing(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (4, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(str, near_duplicates(rows).collect())) == sorted(map(str, near_duplicates(rows).where("kept").collect()))
