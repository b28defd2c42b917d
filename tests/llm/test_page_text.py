from pathcast.llm.page_text import DEEPEST, blocks, main_text

SCHEMA = "page_id long, url string, html string, text string"

# Made-up pages of one template, a page of another make, and damaged ones.
WRAP = """<html><head><title>no</title><style>p{}</style></head><body><header><p>Site</p></header><nav><a>Menu one</a></nav>
<script>var t="</p>";</script><div class="ad">Buy now, buy a lot of these things today</div>%s
<div class="comments"><p>Reader: a long remark about everything and more, and even more</p></div><footer>&copy; me</footer></body></html>"""
PAGES = {
    1: (WRAP % "<div class='post-17'><h1>A &amp; B</h1><p>One\n  two<br>three <b>four</b><p>Five&nbsp;six &lt;p&gt;</div>",
        "A & B\n\nOne two three four\n\nFive six <p>"),
    2: (WRAP % "<div class='post-3'><p>Short.</p></div><div class='more'><p>A longer side story about nothing much</p></div>",
        "Short."),
    3: (WRAP % "<div class='post-4'><ul><li>x</li><li>y</li></ul><p>The end of this story, told at length</p></div>",
        "x\n\ny\n\nThe end of this story, told at length"),
    4: ("<article><h1>Other</h1><section><p>Part</p></section><aside>Side</aside><form>Name</form></article>", "Other\n\nPart"),
    5: (None, ""), 6: ("", ""), 7: ("plain &amp words", "plain & words"), 8: ("<p>cut <b", "cut"),
    9: ("<script>only()</script>", ""),
}


def test_host_template_decides(spark):
    rows = [(i, None if i == 9 else f"https://a.example/{i}", html, "clash") for i, (html, _) in PAGES.items()]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: text for i, (_, text) in PAGES.items()}


def test_classes_of_wrappers_do_not_hide_the_article():
    """Made-up pages whose wrappers have classes that name other parts of the page."""
    article = "<h1>Title</h1><p>Text</p>"
    for page in (f"<html class='widget'><body class='has-sidebar social'>{article}</body></html>",
                 f"<article class='post comments-open notice'>{article}</article>",
                 f"<main id='related'>{article}</main>", f"<div class='with-sidebar'>{article}</div>"):
        assert [text for _, text, _ in blocks(page)] == ["Title", "Text"]
    for name in ("sidebar", "wide Sidebar", "ad-1", "comments"):
        assert blocks(f"<div class='{name}'>{article}</div>") == []


def test_nested_sections_belong_to_the_article(spark):
    """Made-up pages without an article element; the side story is not part of it."""
    long, side = "A long text. " * 20, "<div class='more'><p>Side story of some length</p></div>"
    pages = {
        "a": (f"<body><div class='post'><h1>T</h1><p>Intro</p><section><p>{long}</p></section></div>{side}</body>", ["T", "Intro", long]),
        "b": (f"<body><div class='post'><h1>T</h1><section class='x'><p>{long}</p></section><section class='y'><div><p>{long}</p></div>"
              f"</section></div>{side}</body>", ["T", long, long]),
        "c": (f"<body><div class='post'><div class='x'><p>{long}</p></div><div class='y'><p>{long}</p></div></div>{side}</body>", [long, long]),
        "d": (f"<body><h1>T</h1><section><p>{long}</p></section></body>", ["T", long]),
        "e": (f"<body><div><a href='/'>Skip</a><div class='post'><p>{long}</p></div>{side}</div></body>", [long]),
    }
    rows = [(i, f"https://{host}.example/{i}", html, "clash") for i, (host, (html, _)) in enumerate(pages.items())]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: "\n\n".join(part.strip() for part in parts) for i, (_, parts) in enumerate(pages.values())}


def test_deeply_nested_pages():
    """Made-up pages with very many open elements."""
    count = 100_000
    found = blocks("<div>word" * count)
    assert len(found) == count and {text for _, text, _ in found} == {"word"}
    assert len({path for path, _, _ in found}) == DEEPEST
    assert [text for _, text, _ in blocks("<b>" * count + "a" + "</i>" * count + "<p>b</p>" + "</b>" * count + "c")] == ["a", "b", "c"]
    assert [text for _, text, _ in blocks("<article>" + "<a>x<p>y" * count)] == ["x", *["yx"] * (count - 1), "y"]


def test_empty_table(spark):
    assert main_text(spark.createDataFrame([], SCHEMA)).collect() == []
