"""Whitening, token alignment and toxicity against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from callwave.llm import token_alignment, toxicity, whitening

VECTORS = "vec_id long, vector array<float>, row string, x string, n long"


def whitened(spark, vectors, components=4, extra=3):
    table = spark.createDataFrame([(i, v, "r", "x", 1) for i, v in enumerate(vectors)], VECTORS)
    whole = whitening.whole_vectors(table, "vector")
    model = whitening.fit_whitening(whole, components, extra)
    return model, whitening.whiten(whole, model).orderBy("vec_id", "component").collect()


def test_whitening_gives_the_eigenvectors_of_the_distinct_vectors(spark):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12))).astype(np.float32).tolist()
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    model, rows = whitened(spark, [*good, *good[:50], *odd])
    x = np.floor(256 * np.array(good, np.float32).astype(float)).astype(np.int64)
    n, sums = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([r["whitened"] for r in rows]).reshape(-1, 4)
    assert len(rows) == 4 * 350 and {r["n"] for r in rows} == {300}
    assert np.allclose(got[:300] * np.sign((got[:300] * expected).sum(0)), expected, atol=1e-9)
    assert np.array_equal(got[300:], got[:50])
    assert [r["deviation"] for r in rows[:1200:4]] == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose([r["explained"] for r in rows[:4]], values[::-1][:4] / values.sum())
    assert model.residual < 1e-11 and 0 <= rows[0]["identity_error"] < 1e-9


def test_few_vectors_take_one_task_in_each_pass(spark):
    vectors = spark.range(100).select(F.array("id", "id").alias("x")).repartition(20)
    blocks = whitening._blocks(vectors, size=2, count=100)
    assert blocks.rdd.getNumPartitions() == 1


def test_whitening_of_few_or_flat_vectors(spark):
    assert whitened(spark, [None])[1] == []
    _, single = whitened(spark, [[1.0, 2.0]])
    assert [(r["component"], r["whitened"], r["deviation"]) for r in single] == [(1, 0.0, 0), (2, 0.0, 0)]
    _, line = whitened(spark, [[0.0, 0.0], [1.0], [2.0, 0.0]])  # the short one ends in a zero
    assert np.allclose(np.abs([r["whitened"] for r in line]), [1.5**0.5, 0, 0, 0, 1.5**0.5, 0])


def test_groups_break_where_a_start_reaches_the_furthest_end():
    starts, ends = np.array([0, 3, 5, 0, 2, 5]), np.array([3, 5, 6, 2, 5, 6])
    assert token_alignment.groups_of(starts, ends).tolist() == [0, 0, 1, 0, 0, 1]


@pytest.fixture(scope="module")
def definitions():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_alignment_agrees_with_a_plain_version(spark, docs, texts, definitions):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_str(definitions[0].decode())
    reference.encode_special_tokens = True
    tokenizers = token_alignment.byte_tokenizer(definitions[0]), token_alignment.piece_tokenizer(definitions[1])
    extra = ["<|endoftext|> <s> x", "▁", "a  b\n\tc \x00", "naïve 日本語 🙂", "aaaa" * 500]
    rows = [*((i, t) for i, t in enumerate(texts)), (len(texts) - 1, texts[-1]), *((1000 + i, t) for i, t in enumerate(extra))]
    plain, holders = [], Counter()
    rows = [r for r in rows if len(r[1] or "") < 3000]  # the plain version is slow
    for i, text in rows:
        groups = []
        if text:
            sides = reference.encode(" " + text, add_special_tokens=False).ids, tokenizers[1].encode([text])[0]
            ends = [np.cumsum([len(t.pieces[x]) for x in ids]).tolist() for t, ids in zip(tokenizers, sides, strict=True)]
            if all(b"".join(t.pieces[x] for x in ids) == b" " + text.encode() for t, ids in zip(tokenizers, sides, strict=True)):
                before = 0
                for end in sorted({*ends[0]} & {*ends[1]}):
                    groups.append([[x for x, e in zip(ids, own, strict=True) if before < e <= end] for ids, own in zip(sides, ends, strict=True)])
                    before = end
        plain.append((i, groups, Counter((a, b) for g in groups for a in g[0] for b in g[1])))
    small = spark.createDataFrame(rows, "doc_id long, text string")
    for _, _, links in plain:
        holders.update(links.keys())
    best = Counter()
    for (a, _), n in holders.items():
        best[a] = max(best[a], n)
    aligned = token_alignment.align_tokens(small, *definitions).select("row", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "part")
    got = token_alignment.count_links(aligned.checkpoint()).select("row.*", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()
    expected = [
        (
            i, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(links.values()),
            sum(n for k, n in links.items() if holders[k] == best[k[0]]), sum(n * holders[k] for k, n in links.items()),
            ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups),
        )
        for i, groups, links in plain
    ]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert next(r for r in got if r["doc_id"] == 1001)["n_a"] == 0  # that sign stands for a space


def test_alignment_of_no_documents(spark, nothing, definitions):
    assert token_alignment.count_links(token_alignment.align_tokens(nothing, *definitions)).count() == 0


def test_similar_strings_share_letter_sequences():
    marks = toxicity.Landmarks.of(["blorgh"])
    plain, gapped, other = marks.alike(["a blorgh!", "a blo-rgh!", "nothing here"])[:, 0]
    assert plain > gapped > 0.2 * plain and other == 0


def test_toxic_documents_are_found_by_changed_insults(spark):
    rng = random.Random(4)

    def text(insults):
        words = ["".join(rng.choices("aeiou", k=1) + rng.choices("bcdfglmnprst", k=2) + rng.choices("aeiou", k=2)) for _ in range(60)]
        for x in insults:
            words.insert(rng.randrange(60), x + rng.choice(["", "s", "ing", "!"]))
        return " ".join(w + rng.choice(["", "", "", "."]) for w in words)

    made_up = ["blorgh", "vexnuk"]
    rows = [(i, text(rng.choices(made_up, k=3) if i % 4 == 0 else []), "l", "s", "r", 0, "k") for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row string, part int, key string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)] + [(161, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels, landmarks=16)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(160, 240))
    odd = [(None, None), (1, ""), (2, "blo-rgh you vex.nuk, blorrgh"), (2, "blo-rgh you vex.nuk, blorrgh"), (3, "fine " * 300_000)]
    found = toxicity.score_toxicity(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    by_id = {r["doc_id"]: r["score"] for r in found}
    assert len(found) == 5 and by_id[2] >= 0.7 and max(by_id[None], by_id[1], by_id[3]) < 0.7
    assert toxicity.learn_toxicity(docs, labels.where("toxic = 0")) is None
    assert {r["score"] for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}


def test_toxicity_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    found = toxicity.document_toxicity(spark, root).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    assert sum(r["toxic"] == r["predicted"] for r in found) >= 0.95 * len(found)
    clean = [r["predicted"] for r in found if r["toxic"] == 0]
    assert sum(clean) <= 0.01 * len(clean)
