"""The stages of the corpus pipeline on small, made-up documents."""

from __future__ import annotations

import corpus_pipeline
from callwave.llm.mixing import source_targets
from callwave.workspace import new_folder


def test_stages(spark, docs, nothing):
    root = new_folder(spark, "benchmark")
    spark.createDataFrame([(1, "one two three")], "item_id int, text string").write.parquet(f"{root}/benchmark.parquet")
    documents = docs.select("doc_id", "text", "lang", "source").selectExpr("*", "length(text) AS n_chars")
    for rows in (documents, documents.limit(0)):
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            found = stage(spark, rows, root)
            assert found.columns[:5] == documents.columns
            assert i == 4 or len(found.columns) == 5
            assert i == 0 or (found.count() > 0) == (rows is documents)  # the quality rules take none of these texts


def test_copies_and_leaks_go(spark, docs):
    rows = spark.createDataFrame([(1, "a b c d e f g"), (2, "A b c d e f g"), (2, "A b c d e f g"), (3, "x one two three"), (4, None)], "doc_id long, text string")
    root = new_folder(spark, "benchmark")
    spark.createDataFrame([(1, "One two three")], "item_id int, text string").write.parquet(f"{root}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, rows, root).collect()) == [1, 3, 4]
    assert sorted(r.doc_id for r in corpus_pipeline.drop_benchmark_text(spark, rows, root).collect()) == [1, 2, 2, 4]


def test_mix_takes_whole_documents(spark):
    texts = {i: "\n".join(f"line {i} {n}" for n in range(40 + 7 * i)) for i in range(30)}
    rows = [(i, text, None, f"s{i % 3}", len(text)) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mix_by_source(spark, docs, "").collect()
    assert all((r.text, r.n_chars) == (texts[r.doc_id], len(texts[r.doc_id])) for r in mixed)
    targets = {r.source: r.target for r in source_targets(docs.selectExpr("source", "size(split(text, '\\\\s+')) AS size")).collect()}
    longest = max(len(t.split()) for t in texts.values())
    for source, target in targets.items():
        assert abs(sum(len(r.text.split()) for r in mixed if r.source == source) - target) <= longest / 2 + 1
