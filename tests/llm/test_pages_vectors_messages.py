"""Page texts, embedding links and quoted conversations, on small rows made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from harmonia.llm import near_vectors, page_text, quotations

SITE = "http://Site.example/{}"


def page(body: str) -> str:
    return f"<html><head><title>t</title><script>var a='<p>';</script></head><body>{body}</body></html>"


def texts(spark, rows: list[tuple]) -> dict:
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")
    return {r.page_id: r.text for r in page_text.main_texts(pages).collect()}


def test_article_without_its_surroundings(spark):
    html = page(
        "<nav><ul><li>Menu</ul></nav><div class='cookie-notice'>We use cookies</div><aside>More</aside>"
        "<article><h1>Title &amp;  more</h1><p>One\n <b>two</b>&nbsp;three<p>Four<br>five<div class='ad'>Buy</div>"
        "<form><p>Name</form><ul><li>x<li>y</ul><section id='comments'><p>Nice!</section></article><footer>&copy; me"
    )
    found = texts(spark, [(1, SITE.format(1), html, 0), (2, None, None, 0), (3, "no url", "", 0), (4, "x", "plain &lt;text", 0)])
    assert found == {1: "Title & more\n\nOne two three\n\nFour five\n\nx\n\ny", 2: "", 3: "", 4: "plain <text"}


def test_templates_are_found_by_host(spark):
    unmarked = "<div><p>Follow our channel</p></div><div><h1>Story {0}</h1><p>Text of story {0}, which is long.</p></div>"
    rows = [(i, SITE.format(i), page(unmarked.format(i)), 0) for i in range(6)]
    rows += [(10, "http://other.example/1", page(unmarked.format(10)), 0)]
    found = texts(spark, rows)
    assert found[3] == "Story 3\n\nText of story 3, which is long."
    assert found[10].startswith("Follow our channel")


def test_templates_inside_articles_go(spark):
    body = "<p>Around it</p><article><h1>Story {0}</h1><p>Text of story {0}.</p><div><p>Follow our channel</p></div></article>"
    rows = [(i, SITE.format(i), page(body.format(i)), 0) for i in range(6)]
    rows += [(6, SITE.format(6), page("<p>Around it</p><article><div><p>Follow our channel</p></div></article>"), 0)]
    found = texts(spark, rows)
    assert found[3] == "Story 3\n\nText of story 3." and found[6] == ""


def test_copied_articles_are_no_template(spark):
    rows = [(i, SITE.format(i), page("<article><p>The same text on many pages</p></article>"), 0) for i in range(8)]
    rows += [(i, SITE.format(i), page("<div><p>Another text on many pages</p></div>"), 0) for i in range(8, 16)]
    found = texts(spark, rows)
    assert found[0] == "The same text on many pages" and found[9] == "Another text on many pages"


def test_copies_of_several_paragraphs_stay(spark):
    paragraphs = ["The first of three paragraphs", "The second one, about as long", "And the third of this article"]
    copy = page(f"<div>{''.join(f'<p>{p}</p>' for p in paragraphs)}</div>")
    found = texts(spark, [(i, SITE.format(i), copy, 0) for i in range(6)])
    assert found[5] == "\n\n".join(paragraphs)


def test_a_heading_on_few_pages_of_a_large_site_stays(spark):
    body = "<div><p>On every page</p></div><h2>{1}</h2><p>Text of story {0}, which is long.</p>"
    rows = [(i, SITE.format(i), page(body.format(i, "Results" if i < 6 else f"Part {i}")), 0) for i in range(40)]
    assert texts(spark, rows)[2] == "Results\n\nText of story 2, which is long."


@pytest.mark.parametrize("tile_rows", [2048, 16])
def test_vector_links(spark, tile_rows, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 24))
    rows = [(i, (centres[i % 12] + rng.normal(size=24) * 0.25).tolist(), i % 3) for i in range(180)]
    rows += [(200 + i, rows[5][1], 5 % 3) for i in range(4)]
    rows += [(300, None, 1), (301, [0.0] * 24, 1), (302, [float("nan")] * 24, 1), (303, rows[4][1], None), (304, [None, 1.0], 1)]
    rows += [(305, [1.0, 0.0], 1), (306, [2.0, 0.0], 1), (307, [], 1)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<double>, label int, node string")
    usable = {i: (np.array(v, float), label) for i, v, label in rows if i < 300 or i in (305, 306)}
    links = {i: set() for i, *_ in rows}
    for i, (a, one) in usable.items():
        for j, (b, other) in usable.items():
            if i != j and one == other and len(a) == len(b) and a @ b >= 0.93 * np.sqrt((a @ a) * (b @ b)):
                links[i].add(j)
    root = {i: i for i in links}
    for _ in links:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in links}
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicate_vectors(vectors).collect()}
    assert found == {i: (len(links[i]), root[i], root[i] == i) for i in links}


def test_conversations_from_quotations(spark, monkeypatch):
    monkeypatch.setattr(quotations, "SPAN", 4)
    # Made-up mail: two threads start with the same words, and a reply quotes one paragraph only.
    rows = [
        (1, "Hello there"),
        (2, "Fine.\nThanks for asking\n\nAnn wrote:\n> Hello  THERE"),
        (3, "Hello there"),
        (5, "Not so well\n> Hello there"),
        (9, "> Thanks for asking\nWelcome"),
        (11, "Sorry\n\n> Not so well\n>> Hello there"),
        (12, "> never written\nOdd"),
        (13, None),
        (14, ""),
        (15, "> Hello there"),
    ]
    messages = spark.createDataFrame([(*r, "x") for r in rows], "message_id bigint, text string, root string")
    found = {r.message_id: (r.conversation_id, r.depth, r.reply_to, r.text) for r in quotations.quoted_conversations(messages).collect()}
    assert found == {
        1: (1, 0, None, "Hello there"),
        2: (1, 1, 1, "Fine.\nThanks for asking"),
        3: (3, 0, None, "Hello there"),
        5: (3, 1, 3, "Not so well"),
        9: (1, 2, 2, "Welcome"),
        11: (3, 2, 5, "Sorry"),
        12: (12, 0, None, "Odd"),
        13: (13, 0, None, ""),
        14: (14, 0, None, ""),
        15: (3, 1, 3, ""),
    }


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    messages = spark.createDataFrame([], "message_id bigint, text string")
    assert page_text.main_texts(pages).count() == 0
    assert near_vectors.near_duplicate_vectors(vectors).count() == 0
    assert quotations.quoted_conversations(messages).count() == 0
