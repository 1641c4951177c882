"""Main text of web pages, on pages made up for the tests."""

from turnstile.llm import page_text

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">Long menu entry with very many words in it indeed</a></li></ul></nav>
<!-- hidden --><div class="ad">Buy this thing now, it is really cheap and good for you and yours today.</div>
<article><h1>A &amp; B</h1><p>First <b>bold</b>
  text&nbsp;here.<br>next<p>Short.</p><p></p><div class="comments"><p>I liked reading this a lot, thank you for writing it.</p></div>
<p>Last</article><aside>See also many other things that are not part of the text at all.</aside><footer>&copy; Someone</footer></body></html>"""


def test_article_without_its_surroundings():
    assert page_text.main_text(PAGE) == "A & B\nFirst bold text here. next\nShort.\nLast"


def test_pages_without_an_article_element():
    body = "This paragraph is long enough to be the text of a page, as it has well over sixteen words in it."
    page = f"<body><div><a href=x>One</a> <a href=y>Two</a></div><p>{body}</p><p>Small.</p><p>{body}</p><div id='sidebar'>{body}</div></body>"
    assert page_text.main_text(page) == f"{body}\nSmall.\n{body}"


def test_articles_of_pages_with_loose_markup():
    body = "This paragraph is long enough to be the text of a page, as it has well over sixteen words in it."
    menu = "<nav><ul><li><a href=/a>Home<li><a href=/b>News</ul></nav>"
    article = f"<h1>A title</h1><p>{body}</p><p>{body}</p>"
    wanted = f"A title\n{body}\n{body}"
    pages = {
        "head without an end": f"<html><head><title>No</title><meta charset=utf-8><body>{menu}<article>{article}</article>",
        "anchor without an end": f"<body>{menu}<a name=top><div>{article}</div>",
        "link without an end": f"<body><div><a href=/x>Front page</div><div>{article}</div>",
        "links that follow each other": f"<body><div><a href=/x>One <a href=/y>Two</a></div><div>{article}</div>",
        "button without an end": f"<body><button>Menu<article>{article}</article>",
        "button in a closed container": f"<body><div><button>Menu</div><div>{article}</div>",
        "list of choices without an end": f"<body><select><option>One<option>Two<article>{article}</article>",
        "drawing without an end": f"<body><div><svg><path d=x></div><article>{article}</article>",
        "container beside a sidebar": f"<body class='no-comments'>{menu}<div class='page has-sidebar'>{article}</div><div class=sidebar>{body}</div>",
        "page named after its menu": f"<body class='menu-open'>{menu}<div class='main-content with-ads'>{article}</div>",
        "sound markup": f"<html><head><title>No</title></head><body>{menu}<article>{article}<button><div>Share</div></button></article></body></html>",
    }
    assert {name: page_text.main_text(page) for name, page in pages.items()} == dict.fromkeys(pages, wanted)


def test_tree_learns_its_table():
    import numpy as np

    table = np.array([line.split() for line in page_text.LABELLED.strip().splitlines()], float)
    assert ((page_text.classify(page_text.content_tree(), table[:, :-1]) > 0.5) == table[:, -1]).all()


def test_odd_rows(spark):
    deep = "<article>" + "<div>" * 3000 + "deep" + "</div>" * 3000 + "</article>"
    rows = [(1, None), (2, ""), (3, "<<<>&#xZZ;"), (None, PAGE), (4, deep), (5, "<article>open <p>a < b &lt; c"), (5, "<article><p>x</p>" * 2)]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'x' as text")
    found = {r["id"]: r["text"] for r in page_text.extract(pages.where("page_id < 5 or page_id is null")).collect()}
    assert (found[1], found[2], found[4]) == ("", "", "deep") and found[None].startswith("A & B")
    assert {r["text"] for r in page_text.extract(pages.where("page_id = 5")).collect()} == {"open\na < b < c", "x\nx"}
    assert page_text.extract(pages.where("false")).count() == 0
