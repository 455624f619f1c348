"""Main text of made-up pages: class names, reader comments, and pages of one host over several partitions."""

from __future__ import annotations

import pytest

from creditspark.llm.main_text import extract_main_text, main_text, text_lines


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<div class="layout has-sidebar"><article><p>Body</p></article></div>', "Body"),
        ('<div class="page page--nav"><p>Body</p><div class="site-nav">Menu</div></div>', "Body"),
        ('<article><p>Body</p><div class="comment-list">Nice!</div><p>End</p></article>', "Body\nEnd"),
        ('<article><p>Body</p></article><article class="comment" id="comment-12"><p>Nice!</p></article>', "Body"),
        ('<main><p>Body</p><article class="user-comment"><p>One</p><article class="comment">Two</article></article><p>End</p></main>', "Body\nEnd"),
        ('<article><p>Body</p><div class="ad">Buy<p>now</article><p>Rest</p>', "Body"),
    ],
)
def test_furniture_goes_by_whole_class_names(page, text):
    assert main_text(text_lines(page), None) == text


@pytest.mark.parametrize("partitions", [1, 6])
def test_neighbours_are_found_across_partitions(spark, partitions):
    rows = [(i, f"http://a.example/{i}", f"<p>Home</p><p>News</p><p>Text {i}</p><p>Imprint</p>") for i in range(6)]
    rows += [(6, "http://b.example/", "<p>Home</p><p>Alone</p>")]
    old = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(partitions)
        got = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old[0])
        spark.conf.set("spark.sql.adaptive.enabled", old[1])
    assert got == {i: f"Text {i}" for i in range(6)} | {6: "Home\nAlone"}


def test_marked_articles_are_compared_with_their_neighbours(spark):
    menu = '<p><a href="/">Home</a> | <a href="/news">News</a></p>'
    rows = [(i, f"http://a.example/{i}", f'<div>Welcome</div><article>{menu}<p>Text {i}</p><p>A quoted passage</p><p><a href="/{i}">Source {i}</a></p></article>') for i in range(4)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: (r["text"], r["n_shared"]) for r in extract_main_text(pages).collect()}
    assert got == {i: (f"Text {i}\nA quoted passage\nSource {i}", 3) for i in range(4)}
