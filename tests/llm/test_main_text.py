"""Articles come out of pages of several layouts whole, without what surrounds them."""

import os
import re
from html import unescape
from itertools import combinations

import pytest

from tillslip.llm import main_text, queries

# Made-up pages.  What belongs to the article is written in lower case, all else in upper case.
LONG = "some plain words about a quiet town by the river and its old mill "
MENU = "<ul>" + "".join(f"<li><a href='/{i}'>LINK {i}</a></li>" for i in "ABCDEFGH") + "</ul>"
LAYOUTS = {
    "post in a div, with comments": f"""<body class="has-sidebar"><div id="header"><h1>SITE</h1>{MENU}</div>
        <div class="post"><h2>title</h2><p>{LONG * 3}</p><p>short</p><div class="ad-box">BUY THIS NOW {LONG.upper()}</div>
        <p>{LONG}</p><p>end</p></div><div id="comments"><h3>COMMENTS</h3><p>{LONG.upper() * 9}</p></div>
        <div class="sidebar">{MENU}</div></body>""",
    "flat page": f"<body><nav>{MENU}</nav><h1>title</h1><p>{LONG}<p>{LONG}<p>end<footer>IMPRINT</footer>",
    "form and aside inside": f"""<main><header><h1>title</h1><p>by someone</p></header><p>{LONG}</p>
        <aside>{LONG.upper()}</aside><p>{LONG}</p><form><label>YOUR MAIL</label><input name=a><button>GO</button></form>
        <blockquote>a word</blockquote></main><section class="related-posts">{MENU}</section>""",
    "menu without an end": f"<nav><ul><li>HOME<li>NEWS<article><h1>title</h1><p>{LONG}</p></article><footer>F</footer>",
    "paragraphs in divs": f"""<div class="cookie-notice">WE USE COOKIES {LONG.upper()}</div><div id="content"><div>{LONG}</div>
        <div>tiny</div><div>{LONG * 2}</div><div>end</div></div><div class="footer">FOOT</div>""",
    "list and table": f"""<header>{MENU}</header><article><p>{LONG}</p><ul><li>one<li>two</ul><table><tr><td>a<td>b</table>
        <pre>x  =  1</pre></article><div role="complementary">{LONG.upper()}</div>""",
    "text alone": LONG,
    "scripts and hidden parts": f"""<html><head><title>TITLE</title><script>if (a < b) "<p>NO</p>"</script></head><body>
        <!-- <p>NO</p> --><p>{LONG}</p><noscript>NO</noscript><p hidden>NO</p><style>p {{ }}</style><p>{LONG}</p>
        <template><p>NO</p></template></body>""",
}


@pytest.mark.parametrize("weights", [{}, {("word", True): 10**6, ("word", False): 60_000, ("p", True): 40_000,
                                          ("li", False): 28_000, ("div", False): 5000}])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(layout, weights):
    page = LAYOUTS[layout]
    got = main_text.main_text(page, main_text.weights_of(weights))
    lines = re.split(r"</?(?:p|h\d|div|li|td|tr|ul|table|pre|blockquote|article|header|main|footer|nav|form|aside|section)\b[^>]*>", re.sub(
        r"(?s)<!--.*?-->|<(script|noscript|style|template)\b.*?</\1>|<label.*?</label>", "", page))
    want = [" ".join(re.sub("<[^>]*>", " ", line).split()) for line in lines]
    assert got == "\n".join(w for w in want if w and w == w.lower() and re.search("[a-z]", w))


def test_references_and_space():
    page = "<p>a &amp; b&nbsp;&lt;p&gt; <b>c</b>d<br>e\n\t f &eacute;&#233;&#x1F642; g &amp;amp; h<img src='>'>i</p>"
    assert main_text.main_text(page, main_text.weights_of({})) == "a & b <p> cd e f éé🙂 g &amp; hi"


def test_odd_pages():
    weights = main_text.weights_of({})
    assert main_text.main_text("<p title=it's>a b <i>c</i> d", weights) == "a b c d"
    for page in ("", " \n", "<", "<p", "<p></p>", "<!--", "<script>x", "</p></div>", "<nav>A</nav>"):
        assert main_text.main_text(page, weights) in ("", "<", "<p")
    assert len(main_text.main_text("<div>" * 3000 + "a " * 200_000, weights)) == 399_999


def test_region_against_every_region():
    scores = [[3, -4, 5, -1, 2, -9, 6], [-1, -2], [1, -1, 1], [], [0.5, -0.1] * 5]
    for row in scores:
        runs = [(sum(row[a:b]), -a, -b) for a, b in combinations(range(len(row) + 1), 2)]
        total, a, b = max(runs, default=(0, 0, 0))
        start, end = main_text.best_region(row)
        assert abs(sum(row[start:end]) - max(total, 0)) < 1e-9


def test_pages(spark, data_dir, tmp_path):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.01", "pages.parquet"))
    extra = spark.createDataFrame([(-1, None, None), (-2, "u", ""), (-2, "u", "")], rows.schema)
    rows.unionByName(extra).selectExpr("*", "1 as text").write.parquet(f"{tmp_path}/pages.parquet")
    found = sorted(map(tuple, queries.extract_main_text(spark, str(tmp_path)).collect()), key=str)

    def article(page):
        lines = re.split(r"</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]) if page else []
        lines = [" ".join(unescape(re.sub("<[^>]*>", " " if "<br>" in line else "", line)).split()) for line in lines]
        return "\n".join(filter(None, lines))

    want = [(r.page_id, r.url, article(r.html), len(article(r.html))) for r in rows.unionByName(extra).collect()]
    assert found == sorted(want, key=str)
