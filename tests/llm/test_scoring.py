"""Quality, language, page text, URLs and source mixing."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from pydoc_data.topics import topics

import pytest
from pyspark.sql import functions as F

from callwave.llm.language_id import document_languages, language_dictionaries, predict_language
from callwave.llm import mixing
from callwave.llm.mixing import mix_sources
from callwave.llm.page_text import extract_main_text, main_text
from callwave.llm.quality_classifier import document_scores, fit_discriminant, score_quality, with_features
from callwave.llm.quality_rules import judge_quality
from callwave.llm.url_filter import judge_urls


def test_quality_counts(docs, texts):
    found = {r.doc_id: r for r in judge_quality(docs, keep=["doc_id", "text"]).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        triples, repeated = Counter(zip(w, w[1:], w[2:])), set()
        for at in range(len(w) - 2):
            if triples[tuple(w[at : at + 3])] > 1:
                repeated |= {at, at + 1, at + 2}
        r = found[i]
        assert r.text == text
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len({*lines}), len(repeated))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
        assert not (r.base_failed and r.kept)


def test_compression_bands(spark):
    rng = random.Random(3)
    noise = " ".join("".join(rng.choices([chr(c) for c in range(0x4E00, 0x9000)], k=8)) for _ in range(300))
    looped = " ".join(f"{i} the item" for i in range(200))
    rows = spark.createDataFrame([(1, noise), (2, looped)], "doc_id int, text string")
    assert {tuple(r) for r in judge_quality(rows).select("doc_id", "base_failed", "kept").collect()} == {(1, False, False), (2, False, False)}


#: From the Universal Declaration of Human Rights.
RIGHTS = {
    "es": """Todos los seres humanos nacen libres e iguales en dignidad y derechos y, dotados como están de razón y conciencia, deben
comportarse fraternalmente los unos con los otros. Todo individuo tiene derecho a la vida, a la libertad y a la seguridad de su persona.
Nadie estará sometido a esclavitud ni a servidumbre; la esclavitud y la trata de esclavos están prohibidas en todas sus formas.""",
    "ru": """Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны поступать
в отношении друг друга в духе братства. Каждый человек имеет право на жизнь, на свободу и на личную неприкосновенность. Никто не должен
содержаться в рабстве или в подневольном состоянии; рабство и работорговля запрещаются во всех их видах.""",
    "hi": """सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है। उन्हें बुद्धि और अन्तरात्मा की देन प्राप्त है और
परस्पर उन्हें भाईचारे के भाव से बर्ताव करना चाहिए। प्रत्येक व्यक्ति को जीवन, स्वाधीनता और वैयक्तिक सुरक्षा का अधिकार है। कोई भी गुलामी या दासता की
हालत में न रखा जाएगा, गुलामी-प्रथा और गुलामों का व्यापार अपने सभी रूपों में निषिद्ध होगा।""",
}


def test_natural_text_stays_and_looped_text_goes(spark):
    manual = "\n".join(text for _, text in sorted(topics.items()))  # the language reference that comes with Python
    assert len(manual) > 400_000
    natural = [*RIGHTS.values(), *(manual[:n] for n in (5_000, 20_000, 50_000, 200_000))]
    looped = [" ".join(f"{i} the item" for i in range(n)) for n in (200, 5_000, 100_000)]
    rows = spark.createDataFrame([*((f"natural {i}", t) for i, t in enumerate(natural)), *((f"looped {i}", t) for i, t in enumerate(looped))], "doc_id string, text string")
    found = judge_quality(rows).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if r.kept} == {f"natural {i}" for i in range(len(natural))}


def test_repeated_words_count_alike_at_every_length(spark):
    """More than half of the words repeated fails, also in a very long text, natural or not."""
    def text(words, percent):
        repeated = words * percent // 100
        return " ".join([*(["the", "same", "words"] * words)[:repeated], *(f"w{i}" for i in range(words - repeated))])

    manual = "\n".join(text for _, text in sorted(topics.items()))
    rows = [(f"{words} {percent}", text(words, percent)) for words in (200, 40_000) for percent in (45, 55)]
    found = judge_quality(spark.createDataFrame([*rows, ("manual", manual)], "doc_id string, text string")).collect()
    assert {r.doc_id for r in found if r.base_failed} == {"200 55", "40000 55", "manual"}


def test_symbols_between_words(spark):
    words = RIGHTS["es"].split()
    rows = spark.createDataFrame([(1, " ".join(words)), (2, " | ".join(words)), (3, "### ".join(words))], "doc_id int, text string")
    assert {r.doc_id for r in judge_quality(rows).collect() if r.kept} == {1}


def test_labelled_documents_keep_their_good_texts(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    judged = judge_quality(docs).where("NOT base_failed").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    share = dict(judged.collect())
    assert share[1] > 0.98
    assert share[0] < 0.6


def test_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = document_scores(spark, root).join(labels, "doc_id").where("held_out")
    assert scored.agg(F.avg(F.expr("CAST(predicted = quality AS INT)"))).first()[0] > 0.95
    langs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    named = document_languages(spark, root).join(langs, "doc_id").where("held_out AND lang IS NOT NULL")
    assert named.agg(F.avg(F.expr("CAST(lang_pred = lang AS INT)"))).first()[0] > 0.95


def test_models_without_examples(docs, nothing, texts):
    featured = with_features(docs)
    undecided = fit_discriminant(featured.withColumn("label", F.lit(None).cast("int")))
    assert {r.score for r in score_quality(featured, undecided).collect()} == {0.5}
    assert language_dictionaries(nothing) == {}
    assert {r.lang_pred for r in predict_language(docs, {}).collect()} == {"und"}
    found = {r.doc_id: r.lang_pred for r in predict_language(docs, {"aa": b"some text", "bb": b"other"}).collect()}
    assert {i for i, lang in found.items() if lang == "und"} == {i for i, t in enumerate(texts) if not re.search(r"[^\W\d_]", t or "")}
    for empty in (with_features(nothing), judge_quality(nothing), predict_language(nothing, {"aa": b"x"})):
        assert empty.collect() == []


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
<div class="ad top">Buy!</div>{open}<h1>A &amp; B</h1><p>First
  line with <b>bo</b>ld text.<p>Second &lt;one&gt;.{close}<div id='comments'><p>Nice!</p></div><footer>&copy;</footer></body>"""


@pytest.mark.parametrize(("page", "text"), [
    (PAGE.format(open="<article>", close="</article>"), "A & B First line with bold text. Second <one>."),
    (PAGE.format(open="<div>", close="</div>"), "A & B First line with bold text. Second <one>."),
    ("<div><a>One</a> <a>Two</a></div><p>1 < 2</p>", "1 < 2"), ("plain", "plain"), ("<nav>x", ""), ("", ""), (None, ""), ("<!-- never closed", ""),
])
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page", [
    "<p class=notice>Buy!<p>The text.", "<div><p class=notice>Buy!</div>The text.", "<p class=ad>Buy!<h1>The text.</h1>",
    "<ul><li class='ad'>Buy!<ul><li>Now!</ul><li>The text.</ul>", "<ul><li class='ad'>Buy!</ul><p>The text.", "<dl><dt class=ad>Buy!<dd>The text.</dl>",
    "<table><tr class=ad><td>Buy!<table><tr><td>Now!</table><tr><td>The text.</table>", "<table><tr><td class=ad>Buy!<td>The text.</table>",
    "<div class='site no-sidebar'><div class=sidebar>Buy!</div>The text.</div>", "<div class='layout--has-sidebar'>The text.</div>",
    "<div class='sidebar-right'><nav>Buy!</nav><main>The text.</main></div>", "<head><title>T</title><meta name=a><p>The text.",
    "<div class=ad><div>Buy!</div>Now!</div><span class=ad><span>Buy!</span> Now!</span>The text.",
])
def test_what_stands_aside_ends(page):
    assert main_text(page) == "The text."


def test_body_outside_of_teaser_articles():
    body = [f"Paragraph {i} of the text is long enough to be told from a teaser or a menu." for i in range(9)]
    teasers = "".join(f"<article><h3><a href=/{i}>Teaser {i}</a></h3></article>" for i in range(3))
    found = main_text(f"<div>{''.join(f'<p>{x}</p>' for x in body)}</div><div>{teasers}</div>")
    assert found.startswith(" ".join(body))


def test_short_text_outside_of_the_article():
    article = "The article has a text that is long enough to be told from what stands around it."
    assert main_text(f"<div>Welcome!</div><article><p>{article}</p><p>The end.</p></article><div>All rights reserved.</div>") == f"{article} The end."


@pytest.mark.parametrize(("between", "kept"), [
    ("<div class=ad>Buy!</div>" * 4, ""), ("<ul>" + "<li><a href=/>More on this</a>" * 4 + "</ul>", " More on this" * 4), ("<p><a href=/>A source</a>", " A source"),
])
def test_interrupted_text(between, kept):
    first, last = "The first part of the text is longer than the other. " * 9, "The last part is short."
    menu = "<ul>" + "<li><a href=/>Menu</a>" * 5 + "</ul>"
    page = f"<body><div>{menu}</div><div><p>{first}</p>{between}<p>{last}</p></div><div>{menu}</div></body>"
    assert main_text(page) == f"{first.strip()}{kept} {last}"


LONG = "This paragraph is long enough to be told from the short lines of a menu or a footer."


@pytest.mark.parametrize("name", ["search-results", "social-history", "related-work", "menuDishes"])
def test_a_class_about_something_else_is_text(name):
    assert main_text(f"<article><p>{LONG}</p><div class='{name}'>More of it.</div></article>") == f"{LONG} More of it."


@pytest.mark.parametrize("name", ["site-footer", "footer-links", "relatedPosts", "ad-slot-3", "user-comments", "comment-body", "AD"])
def test_a_class_about_an_aside_is_none(name):
    assert main_text(f"<article><p>{LONG}</p><div class='{name}'>More of it.</div></article>") == LONG


@pytest.mark.parametrize("text", [f"<p>{LONG}</p>", f"<div>{LONG}</div>", f"<div><p>{LONG}</p></div>", f"<div>{LONG[:40]}<br>{LONG[41:]}</div>"])
@pytest.mark.parametrize("copyright_line", ["<div>&copy; 2024 Example Ltd. All rights reserved.</div>", "<p>Copyright Example</p>", "<div>Imprint</div>"])
def test_menu_and_footer_without_names(text, copyright_line):
    assert main_text(f"<body><div>Home</div><div>About us</div><div>Log in</div>{text}{copyright_line}</body>") == LONG


def test_short_lines_that_belong_to_the_text():
    assert main_text(f"<div>The title</div><div>{LONG}</div><div>Short.</div><div>{LONG}</div><div>The end.</div>") == f"The title {LONG} Short. {LONG} The end."


def test_pages(spark):
    pages = spark.createDataFrame([(1, None, "<p>añ"), (1, None, "<p>añ"), (2, "u", None)], "page_id int, url string, html string")
    assert sorted(map(tuple, extract_main_text(pages).collect()), key=str) == [(1, None, "añ", 2), (1, None, "añ", 2), (2, "u", "", 0)]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_urls(spark):
    urls = {
        "HTTP://WWW.Example.NET/en/a?b#c": ("www.example.net", "/en/a", "example.net/en/", "allow"), "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "x://b.org/fr/?q=/": ("b.org", "/fr/", "org/fr/", "allow"), "https://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://enet/": ("enet", "/", None, None), "http://a.net": ("a.net", "", None, None), "none": ("", "", None, None), "": ("", "", None, None),
    }
    pages = spark.createDataFrame([*((i, u) for i, u in enumerate(urls)), (99, None), (99, None)], "page_id int, url string")
    found = {r.page_id: r for r in judge_urls(pages).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict or verdict is None and found[i].verdict in ("allow", "block")
    assert (found[99].host, found[99].verdict) == ("", "allow")
    assert judge_urls(pages.limit(0)).collect() == []


def test_source_mix(docs, nothing, texts):
    mixed, pieces = mix_sources(docs, keep=["doc_id", "source"], block=64)
    taken = {r.key: r.taken for r in pieces.groupBy("key").agg(F.sum("n_words").alias("taken")).collect()}
    rows = mixed.collect()
    sizes, got, targets = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))
        assert taken.get(r.key, 0) <= 2 * r["size"]
        sizes[r.source] += r["size"]
        got[r.source] += taken.get(r.key, 0)
        targets[r.source] = r.target
    assert len(rows) == len(texts) + 1
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    below = {s: targets[s] / {"s1": 3, "s2": 1, "s3": 2, None: 3}[s] for s in sizes if targets[s] < 2 * sizes[s] - 1e-6}
    assert max(below.values()) == pytest.approx(min(below.values()))
    assert all(abs(got[s] - targets[s]) <= 1 and targets[s] <= 2 * sizes[s] + 1e-6 for s in sizes)
    assert [part.collect() for part in mix_sources(nothing)] == [[], []]


def test_the_schedule_chooses_the_blocks(spark, docs, monkeypatch):
    targets = spark.createDataFrame([(0, 30_000.0), (1, 10_000.0), (2, 20_000.4), (3, 0.0)], "number int, target double")
    slots = mixing.schedule(targets, 10).orderBy("slot").collect()
    assert [r.slot for r in slots] == [*range(6000)]
    for number, blocks in ((0, 3000), (1, 1000), (2, 2000)):
        own = [r.slot for r in slots if r.number == number]
        assert [r.block for r in slots if r.number == number] == [*range(len(own))] and abs(len(own) - blocks) <= 1
        # at any point each source has had its share, but for less than half a percent of the mix
        assert max(abs(i - at * blocks / 6000) for i, at in enumerate(own)) < 30
    whole = mixing.schedule
    monkeypatch.setattr(mixing, "schedule", lambda *a: whole(*a).where("slot < 3"))
    assert mix_sources(docs, block=64)[1].agg(F.sum("n_words")).first()[0] <= 3 * 64
    monkeypatch.setattr(mixing, "schedule", lambda *a: whole(*a).where("false"))
    assert mix_sources(docs, block=64)[1].isEmpty()


def test_malformed_tags_end_and_take_little_time():
    body = "This is the text of the article, which is long enough to be found. " * 3
    assert main_text(f'<article><p title="5" tall">{body}</p><p class=x">{body}</p></article>') == f"{body}{body}".strip()
    assert main_text(f'<article><p title="a > b">{body}</p></article>') == body.strip()
    start = time.perf_counter()
    for unclosed in ("<a b ", '<a b "', "<a b='"):
        main_text(f"<p>{body}</p>" + unclosed * 200_000 + '"')
    assert time.perf_counter() - start < 10
