"""Main texts of made-up pages whose articles are known."""

from __future__ import annotations

import random

import numpy as np

from pitwall.llm.main_text import (ARTICLE, ASIDE, BESIDE_ARTICLE, block_tree, grow_tree, is_main,
                                   main_text, page_texts)

SENTENCES = ["Short.", "A few plain words here.", "Tea & cake < lunch;\n 5 > 4.",
             "The river rose by two metres overnight, and the lower road stayed closed until noon, "
             "when the council sent its only pump to the bridge."]


def escaped(text):
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(" ", "&#32;", 1)


def made_page(pick, article=True):
    """A page with clutter of all kinds around and inside its article, and the article's blocks."""
    blocks = [pick.choice(SENTENCES) for _ in range(pick.randint(1, 9))]
    clutter = ["<aside><p>Weather: rain later today, with some sun in the far north of the country.</p></aside>",
               "<div class='ad big'>Buy two, get one free! Only this week, and only in our shop.</div>",
               "<form><p>Your address, please</p><input><button>Send</button></form>",
               "<script>if (1 < 2) write('</p>')</script><style>p{}</style><!-- <p>old</p> -->"]
    body = "<h1>The <i>head</i>line</h1>"
    for block in blocks:
        body += f"<p>{escaped(block)}" + pick.choice(["</p>", "", "<br></p>"]) + pick.choice(clutter + [""] * 4)
    page = ("<!DOCTYPE html><html><head><title>Title</title></head><body class='has-sidebar'>"
            "<header><a href='/'>Daily News</a></header><nav><ul><li><a href=x>Home</a><li><a>Sport</a></ul></nav>"
            "<div id='cookie-notice'><p>We use cookies to make this site work as well as it can.</p></div>"
            f"<article>{body}</article>"
            "<section class='comments'><article><p>I read this twice and still don't agree with a word of it."
            "</p></article></section><footer>&copy; Daily News")
    return page, "\n\n".join(["The headline", *(" ".join(b.split()) for b in blocks)])


def test_articles_of_marked_pages():
    pick = random.Random(4)
    for _ in range(300):
        page, expected = made_page(pick)
        assert main_text(page) == expected


def test_pages_without_an_article_element():
    long, menu = SENTENCES[3], "<div><a>News</a></div><div><a>Sport</a></div>"
    page = f"{menu}<div>{long}</div><div>Short one.</div><div>{long} <a>More</a></div>{menu}"
    assert main_text(page) == "\n\n".join([long, "Short one.", f"{long} More"])
    assert main_text(menu) == ""


def test_tree_separates_its_labelled_table():
    tree = grow_tree(np.array([[0, 1], [0, 5], [1, 1], [1, 5]]), np.array([0, 1, 1, 0]), 2)
    assert [is_main(tree, b) for b in ([0, 1], [0, 5], [1, 1], [1, 5])] == [False, True, True, False]
    assert grow_tree(np.zeros((4, 1)), np.array([0, 1, 1, 1]), 3) == 0.75
    pick = random.Random(6)
    for _ in range(3_000):  # whatever stands around them, marked blocks go where their place says
        around = [f() for _ in range(3) for f in (lambda: pick.choice([0, 1, 3, 12, 80]), pick.random)]
        assert is_main(block_tree(), [ARTICLE, *around])
        assert not is_main(block_tree(), [pick.choice([ASIDE, BESIDE_ARTICLE]), *around])


def test_odd_pages(spark):
    long = "word " * 300_000
    rows = [(1, "u", None), (1, "u", None), (2, None, ""), (None, "u", "<article>a"), (3, "u", "<p"),
            (4, "u", "</div></p>&#xD800;&nbsp;<b"), (5, "u", f"<article><p>{long}</article>"),
            (6, "u", "<div>" * 20_000 + "<main>deep"), (7, "u", "<!-- open <article>a")]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                  "page_id long, url string, html string, text string, n_chars int")
    got = [(r.page_id, r.url, r.text) for r in page_texts(pages).collect() if r.n_chars == len(r.text)]
    assert [t for *_, t in got[:4]] == ["", "", "", "a"] and len(got) == len(rows)
    assert got[6][2] == long.strip() and got[7][2] == "deep"
    assert page_texts(pages.limit(0)).count() == 0
