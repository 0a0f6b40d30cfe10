"""Page texts by host wrappers and nearest neighbours. Pages and vectors are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tabulark.llm import html_wrappers, vector_search
from tabulark.llm.common import text_session


def test_wrapper_tells_the_article_from_a_template_without_names(spark):
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choices("abcdef", k=5)) for _ in range(n))
    rows, want = [], {}
    for k in range(12):
        parts = [words(rng.randint(20, 60)) for _ in range(rng.randint(1, 5))]
        body = "".join(f"<p>{p.replace(' ', '  <b>', 1)}</b>\n" for p in parts)
        extra = "<div><span>Only today: two for one!</span></div>" if k % 2 else ""
        rows.append((k, f"https://one.example.org/{k}", f"<body><div>Home | News | Shop</div><section><h1>Title {k} &amp; more</h1>{body}{extra}</section><div>All rights kept</div>"))
        want[k] = f"Title {k} & more " + " ".join(parts)
    got = {r.page_id: r.text for r in html_wrappers.extract(text_session(spark).createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == want


def test_named_parts_and_odd_pages(spark):
    page = """<html><head><title>no</title></head><body><header>no</header><nav>no</nav><main><h1>Yes&nbsp;&#33;</h1><div class="ad-box">no</div>
      <p>one<br>two<ul><li>three<li>four</ul><form>no</form><div id="comments">no</div><script>var a = "</p>";</script></main><aside>no</aside>"""
    rows = [(1, None, page), (2, "not a url", None), (3, "http://x.example/", ""), (4, "http://x.example/", "plain  words"), (4, "http://x.example/", "plain  words"), (None, None, "<p>a</div></p></p>b<")]
    docs = text_session(spark).createDataFrame(rows, "page_id long, url string, html string").withColumn("rule", F.lit("clash"))
    got = sorted((r.page_id or 0, r.text) for r in html_wrappers.extract(docs).collect())
    assert got == [(0, "a b<"), (1, "Yes ! one two three four"), (2, ""), (3, ""), (4, "plain words"), (4, "plain words")]
    assert html_wrappers.extract(docs.limit(0)).count() == 0


def test_names_of_side_parts_do_not_hide_the_article():
    text = lambda html: html_wrappers.main_text(html, None)
    body = "<p>first words of the text</p><p>and some more of them</p>"
    assert text(f"<body><div class='nav'>no</div><div class='content has-sidebar'>{body}<div class='sidebar'>no</div></div></body>") == "first words of the text and some more of them"
    section = "<section id='discussion'><h2 id='related-work'>Related work</h2><p>what others found</p></section>"
    side = "<div class='related'><h3>More</h3><ul><li><a href='/a'>a page elsewhere</a></ul></div><div id='comments'><h3>Comments</h3><p>no</p></div>"
    assert text(f"<article><h1>Title</h1>{body}{section}{side}</article>") == "Title first words of the text and some more of them Related work what others found"
    assert text(f"<div class='banner-top'><article><h1>Title</h1>{body}</article></div><div class='comments'><p>{'long ' * 99}</p></div>") == "Title first words of the text and some more of them"


def test_only_block_elements_end_a_block():
    text = lambda html: html_wrappers.main_text(html, None)
    assert text("<article><p>un<img src=x>broken <my-word>to</my-word>gether<br>next</p><app-box><p>one</p><p>two</p></app-box></article>") == "unbroken together next one two"


def test_a_form_around_the_whole_page_is_no_form(spark):
    page = "<form id='aspnetForm'><div class='menu'>Home</div><div><h1>Title {0}</h1><p>words of page {0} and more</p></div><form><input name=q>Find</form></form>"
    assert html_wrappers.main_text(page.format(7), None) == "Title 7 words of page 7 and more"
    rows = [(k, f"https://forms.example.org/{k}", page.format(k)) for k in range(5)]
    got = html_wrappers.extract(text_session(spark).createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {f"Title {k} words of page {k} and more" for k in range(5)}


def test_very_deep_and_very_long_pages(spark):
    deep = "<div>" * 5_000 + "<p>inside</p>" + "</div>" * 5_000 + "<p>after</p>"
    open_tags = "<b><section>word " * 3_000
    long = "<article>" + "<p>some words</p>" * 50_000 + "</article>"
    rows = [(k, "https://deep.example.org/", html) for k, html in enumerate((deep, open_tags, long))]
    got = {r.page_id: r.text for r in html_wrappers.extract(text_session(spark).createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "inside after", 1: " ".join(["word"] * 3_000), 2: " ".join(["some words"] * 50_000)}


def test_template_blocks_are_told_from_articles_on_the_same_path(spark):
    page = "<article><h1>Title {0}</h1><div>By the news desk</div><p>intro {0}</p><div>body of {0}</div></article>"
    rows = [(k, f"https://news.example.org/{k}", page.format(k)) for k in range(6)]
    rows += [(10 + k, f"https://copies.example.org/{k}", page.format(0)) for k in range(4)]  # one article at four addresses
    got = {r.page_id: r.text for r in html_wrappers.extract(text_session(spark).createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[k] for k in range(6)] == [f"Title {k} intro {k} body of {k}" for k in range(6)]
    assert {got[10 + k] for k in range(4)} == {"Title 0 By the news desk intro 0 body of 0"}


def test_wrappers_do_not_grow_with_the_ids_of_pages(spark):
    page = "<body><div id='top-{0}'>Home | News</div><section id='{0}'><h2 id='how-to-{0}'>How to {0}</h2><p>take some {0} and wait</p><div id='end-{0}'>Read more</div></section></body>"
    word = lambda k: "".join("abcdefghij"[int(c)] for c in f"{k:04}")
    rows = lambda n: spark.createDataFrame([(k, f"https://cook.example.org/{k}", page.format(word(k))) for k in range(n)], "page_id long, url string, html string")
    sizes = [len(html_wrappers.infer_wrappers(rows(n).select(F.lit("cook").alias("host"), "html")).first().rule) for n in (20, 400)]
    assert sizes[0] == sizes[1]
    assert {r.text for r in html_wrappers.extract(rows(20)).collect()} == {f"How to {word(k)} take some {word(k)} and wait" for k in range(20)}


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(8)
    x = np.vstack([rng.normal(size=(1_500, 24)), np.repeat(rng.normal(size=(1, 24)), 300, axis=0), rng.normal(size=(40, 1, 24)).repeat(20, axis=1).reshape(-1, 24) + rng.normal(size=(800, 24)) / 20])
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(9_001, None), (9_002, [0.0] * 24), (9_003, [float("nan")] * 24), (9_004, [1.0, None] * 12), (9_020, []), (None, [1.0] * 24), rows[0]]
    vectors = text_session(spark).createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in vector_search.nearest(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - x[r.query_id] @ x[r.vec_id]) < 1e-9
    assert set(found) == set(range(0, len(x), 20))
    recall = []
    for q, ids in found.items():
        score = (x * x[q]).sum(axis=1)
        score[q] = -np.inf
        recall.append(len(set(ids) & set(np.lexsort((np.arange(len(x)), -score))[:20])) / 20)
    assert np.mean(recall) > 0.95
    few = vector_search.nearest(vectors.where("vec_id < 5"), F.col("vec_id") == 0).collect()
    assert len(few) == 4 and vector_search.nearest(vectors.limit(0), F.lit(True)).count() == 0
