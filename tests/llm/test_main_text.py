"""Articles among made-up navigation, adverts, comments and broken markup."""

from __future__ import annotations

import pytest

from starmart.llm import main_text

LONG = "A sentence of the article that goes on for a while, as articles do. " * 4

PAGES = [
    (None, ""),
    ("", ""),
    ("plain &amp; simple", "plain & simple"),
    ("<nav><a href=x>Home</a></nav>", ""),
    (
        "<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body>"
        "<nav><ul><li><a>One</a></li></ul></nav><div class=\"ad\">Buy\nnow</div>"
        f"<article><h1>Title</h1><p><b>First.<br><p>{LONG}</p><p>a\n  b&nbsp;&copy;</p></article>"
        "<footer>&copy; somebody</footer></body></html>",
        f"Title\nFirst.\n{LONG.strip()}\na b\xa0©",
    ),
    (
        f"<div id=page><header>Site</header><aside>More</aside><main><header><h1>Head</h1></header><p>{LONG}"
        "<ul><li>x<li>y</ul></main><section class='user-comments'><p>I agree!</p></section><form><p>Name</p></form></div>",
        f"Head\n{LONG.strip()}\nx\ny",
    ),
    (f"<body><p>{LONG}</p></i></div><p>cut &am", f"{LONG.strip()}\ncut &am"),
    ("<p>" * 3000 + "deep" + "<div>" * 3000 + "er", "deep\ner"),
]


@pytest.mark.parametrize(("html", "want"), PAGES)
def test_main_text(html, want):
    assert main_text.main_text(html) == want


def test_short_parts_stay_beside_a_long_paragraph():
    long = LONG * 5
    parts = f"<h1>Title</h1><p><b>{long}<br><p>Short.</p><p>{LONG}</p><p>End.</p>"
    want = f"Title\n{long.strip()}\nShort.\n{LONG.strip()}\nEnd."
    assert main_text.main_text(f"<body><nav>Home</nav><article>{parts}</article></body>") == want
    assert main_text.main_text(f"<body><nav>Home</nav><div>{parts}</div></body>") == want


@pytest.mark.parametrize("tag", ["article", "div"])
def test_short_parts_stay_beside_a_dense_section(tag):
    links = "".join(f"<li><a href={i}>Another story {i}</a></li>" for i in range(9))
    html = f"<{tag}><h1>Title</h1><p>Short.</p><div><p>{LONG}</p><p>{LONG}</p></div><div>End.</div><ul>{links}</ul></{tag}>"
    assert main_text.main_text(html) == f"Title\nShort.\n{LONG.strip()}\n{LONG.strip()}\nEnd."


@pytest.mark.parametrize(
    "name", ["class='content has-sidebar'", "class=no-sidebar", "id=post-share-12", "class='widget wide'", "class=comments-open"]
)
def test_names_do_not_drop_the_article(name):
    text = f"<h1>Title</h1><p>{LONG}</p><div class=ad-slot>Buy</div>"
    want = f"Title\n{LONG.strip()}"
    assert main_text.main_text(f"<div {name}>{text}</div><div class=sidebar>More</div>") == want
    assert main_text.main_text(f"<div {name}><article>{text}</article></div><div class=sidebar>More</div>") == want


def test_layout_names_do_not_drop_part_of_the_article():
    html = f"<article><div class=has-sidebar><p>Short.</p></div><p>{LONG}</p></article>"
    assert main_text.main_text(html) == f"Short.\n{LONG.strip()}"


@pytest.mark.parametrize("name", ["comments", "comments-area", "post-comments"])
def test_long_comments_are_dropped(name):
    comments = f"<div class={name}><article><p>{LONG}</p></article><p>{LONG}</p></div>"
    assert main_text.main_text(f"<h1>Title</h1><div><p>Short.</p></div>{comments}") == "Title\nShort."
    assert main_text.main_text(f"<article><h1>Title</h1><p>Short.</p></article>{comments}") == "Title\nShort."


def test_long_adverts_lose_to_a_short_article():
    assert main_text.main_text(f"<div class=ad>{LONG}</div><article><p>Short.</p></article>") == "Short."


def test_link_lists_lose_to_the_article():
    links = "".join(f"<li><a href={i}>Another story about things {i}</a></li>" for i in range(40))
    html = f"<body><div><ul>{links}</ul></div><div><p>{LONG}</p><p>{LONG}</p></div></body>"
    assert main_text.main_text(html) == f"{LONG.strip()}\n{LONG.strip()}"


def test_extract_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>x</p>", "a"), (2, None, None)], "page_id long, html string, text string")
    got = main_text.extract(pages)
    assert sorted((r["row"]["page_id"], r["text"]) for r in got.collect()) == [(1, "x"), (2, "")]
    assert got.select("row.*").columns == ["page_id", "text"]
    assert main_text.extract(pages.where("false")).count() == 0
