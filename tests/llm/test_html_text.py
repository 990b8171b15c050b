import time

import pytest

from kassaflow.llm.html_text import extract_text, main_text

LONG = "The story of the town is told by the people who have lived in it for all of their years and more."


def test_article_text_without_the_rest():
    page = f"""<html><head><title>No</title><style>p{{}}</style></head><body><header>Site</header>
    <nav><ul><li><a href="/x">Menu</a></li></ul></nav><div class="cookie-notice">Accept</div><!-- <p>no</p> -->
    <script>var a = "</p><p>no";</script><div class=ad>{LONG}</div>
    <article><header><h1>Title &amp; more</h1></header><p>{LONG}<br>Same   block<p>Short.</p><ul><li>Item</ul>
    <form><input value=x> Name</form></article><section id="comments"><p>{LONG}</p></section><footer>&copy; Us</footer>"""
    assert main_text(page) == f"Title & more\n{LONG} Same block\nShort.\nItem"


def test_pages_without_article_tags_use_text_and_neighbours():
    page = (f"<div><a href=a>One</a> <a href=b>Two</a></div><div><h2>Heading</h2><p>{LONG}</p><p>Yes.</p></div>"
            f"<div><a href=c>{LONG}</a></div>")
    assert main_text(page) == f"Heading\n{LONG}\nYes."


def test_odd_pages(spark):
    pages = spark.createDataFrame(
        [(1, None, None), (2, "u", ""), (3, "u", "plain &lt;text"), (4, "u", "<article>" + "<div>" * 3000 + "deep"),
         (5, "u", "<!-- open"), (5, "u", "<p>a < b</p>")], "page_id long, url string, html string")
    assert [r.text for r in extract_text(pages).collect()] == ["", "", "plain <text", "deep", "", "a < b"]
    assert extract_text(pages.limit(0)).count() == 0


def test_self_closed_and_unclosed_elements_do_not_hide_the_article():
    for tag in ("<svg class=icon />", "<math/>", '<video src="a.mp4" />', "<canvas/>", '<object data="a"/>', "<SVG/>",
                '<script src="a.js"/>', "<iframe/>", "<svg>", "<video src=a.mp4>"):
        assert main_text(f"<article><p>{LONG}</p>{tag}<p>{LONG}</p></article>") == f"{LONG}\n{LONG}", tag
    for hidden in ("<svg><text>no</text></svg>", "<svg/><svg><text>no</text></svg>", "<video src=a>no</video >",
                   "<script src=/a/>no</script>"):
        assert main_text(f"<article><p>{LONG}</p>{hidden}<p>{LONG}</p></article>") == f"{LONG}\n{LONG}", hidden
    assert main_text(f"<article><p>{LONG}</p><script>var a = 1;<p>{LONG}</p></article>") == LONG


@pytest.mark.parametrize("part,text", [
    ('<p class="advert">Buy now</p>', None), ('<p class="cookie-notice">Accept', None),
    ("<p>See <a class='sponsored' href=x>our offer</a> the rest</p>", "See the rest"),
    ("<p>Open <a class=share>link</p><p>Next</p>", "Open\nNext"),
    ('<h2 id="search">Search</h2>', "Search"), ('<h2 id="related">Related</h2>', "Related"),
    ('<section id="notice"><p>A notice period</p></section>', "A notice period"),
    ('<section class="notice"><p>Shop closed</p></section>', None), ('<div id="comments"><p>First!</p></div>', None),
    ("<ul><li class=share>Tweet<li>One<li>Two</ul>", "One\nTwo"),
    ("<table><tr><td class=ad>Ad<td>Cell<tr><td>More</table>", "Cell\nMore"),
    ("<ul><li>Outer<ul><li class=ad>Ad</ul><li>Last</ul>", "Outer\nLast"),
])
def test_parts_of_an_article(part, text):
    assert main_text(f"<article><p>{LONG}</p>{part}<p>{LONG}</p></article>") == "\n".join(filter(None, [LONG, text, LONG]))


@pytest.mark.parametrize("piece", ["<li>item</b>", "<div>x</i>", "<b class=ad>x</i>", "<p><i>x</b>", "<tr><td>x</a>"])
def test_time_grows_with_the_page(piece):
    def seconds(count):
        start = time.process_time()
        main_text(piece * count)
        return time.process_time() - start

    small = min(seconds(4000) for _ in range(3))
    assert min(seconds(32000) for _ in range(2)) < 20 * small + 0.05
