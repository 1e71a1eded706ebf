import pytest

from postlens.llm.html_text import main_text

# Pages made up for these tests.
ARTICLE = "<article><h1>Title&nbsp;{i}</h1><p>First <b>bold</b> text &amp; more {i}<br>line<p>Second\n part {i}.</article>"
TEXT = "Title {i} First bold text & more {i} line Second part {i}."


def extract(spark, rows):
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    return {r["page_id"]: r["text"] for r in main_text(pages).collect()}


def test_declared_branches_go(spark):
    page = ("<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a>Home</a></nav>"
            "<div class='ad-box'>Buy</div>" + ARTICLE + "<form>Name <input></form><div id='comments'><p>Nice {i}</div>"
            "<aside>More</aside><script>var a = '</p>';</script><footer>End</footer></body></html>")
    rows = [(i, f"http://site{i % 2}.example/{i}", page.format(i=i)) for i in range(4)]
    assert extract(spark, rows) == {i: TEXT.format(i=i) for i in range(4)}


def test_template_is_learned_from_the_site(spark):
    page = "<div class='x'><p>Follow us for news</p></div>" + ARTICLE + "<div class='y'>Made with care</div>"
    rows = [(i, f"https://one.example/{i}", page.format(i=i)) for i in range(40)]
    assert extract(spark, rows) == {i: TEXT.format(i=i) for i in range(40)}


def test_copies_of_an_article_are_no_template(spark):
    rows = [(i, f"https://one.example/{i}", ARTICLE.format(i=0)) for i in range(30)]
    rows += [(100 + i, f"https://two.example/{i}", ARTICLE.format(i=i)) for i in range(300)]
    found = extract(spark, rows)
    assert all(found[i] == TEXT.format(i=0) for i in range(30))


def test_copied_pages_count_once(spark):
    # Whole branches of their own, only on copies; the adverts differ.
    own = "<article class='a{i}'><h1>Title {i}</h1><h2 id='intro'>Why {i}</h2><p>Text {i}.</article>"
    plain = "<div><h1>Title {i}</h1><p>Text {i}.</div><div class='x'>Follow us</div>"
    rows = [(i, f"https://one.example/{i}", f"<div class='ad'>Buy {i}</div>" + own.format(i="x")) for i in range(2)]
    rows += [(i, f"https://two.example/{i}", f"<div class='ad'>Buy {i}</div>" + plain.format(i=i % 5))
             for i in range(100, 200)]
    found = extract(spark, rows)
    assert [found[i] for i in range(2)] == ["Title x Why x Text x."] * 2
    assert all(found[i] == f"Title {i % 5} Text {i % 5}." for i in range(100, 200))


def test_names_do_not_hide_articles(spark):
    pages = ["<body class='has-sidebar'><p>Text {i}", "<body class='sidebar'><p>Text {i}",
             "<article class='post comments comments-open'><p>Text {i}</article>",
             "<section id='related-work'><p>Text {i}</section>", "<h2 id='social'>Text {i}</h2>",
             "<form id='page'><div><p>Text {i}</div><select><option>One</select></form>",
             "<div class='sidebar'><p>Menu {i}</p><main>Text {i}</main></div>",
             "<div class='post'>Text {i}</div><div class='Comments open'>Nice {i}</div>"]
    rows = [(100 * n + i, f"https://site{n}.example/{i}", page.format(i=i)) for n, page in enumerate(pages)
            for i in range(12)]
    assert extract(spark, rows) == {k: f"Text {k % 100}" for k, _, _ in rows}


SITES = {  # a page and what is its text
    "headings": ("<article><h1>T{i}</h1><h2>Introduction</h2><p>A{i}</p><h2>Conclusion</h2><p>B{i}</p></article>",
                 "T{i} Introduction A{i} Conclusion B{i}"),
    "undeclared": ("<div class='x'><h2>News</h2><ul><li>One<li>Two</ul></div><div class='post'><h1>T{i}</h1>"
                   "<h2>Introduction</h2><p>A{i}</p><h2>Conclusion</h2><p>B{i}</p></div><p>All rights reserved",
                   "T{i} Introduction A{i} Conclusion B{i}"),
    "title": ("<article><div class='header'><h1>Real title</h1></div><header>By Ann</header><p>A{i}</article>",
              "Real title By Ann A{i}"),
    "form": ("<article><p>A{i}<form>Rate {i}</form></article><form>Sign up {i}</form>", "A{i}"),
    "parts": ("<div class='with-sidebar'><article class='my-comments'><p>A{i}</article></div><div class='comment-list'>"
              "<article>Nice {i}</article></div><div class='ad-slot'>Buy {i}</div>", "A{i}"),
    "outside": ("<article><p>A{i}</article><div class='comment-list'><article>Nice {i}</article></div>"
                "<div id='ad-slot'>Buy {i}</div><section class='badge'>B{i}</section>", "A{i} B{i}"),
}


@pytest.mark.parametrize("pages", [3, 10, 20])
def test_whole_articles_stay(spark, pages):
    rows = [(100 * n + i, f"https://{name}.example/{i}", page.format(i=i))
            for n, (name, (page, _)) in enumerate(SITES.items()) for i in range(pages)]
    found = extract(spark, rows)
    for n, (name, (_, text)) in enumerate(SITES.items()):
        assert [found[100 * n + i] for i in range(pages)] == [text.format(i=i) for i in range(pages)], name


def test_style_tree_decides_where_markup_does_not(spark):
    # The same page: as a template on one site, as an article of its own on others.
    page = "<div><p>Follow us for news</p></div><section><p>Text {i}</section>"
    rows = [(i, "https://one.example", page.format(i=i)) for i in range(30)]
    rows += [(100 + i, f"https://site{i}.example", f"<div><p>Story {i}</p></div><section><p>Text {i}</section>") for i in range(90)]
    found = extract(spark, rows)
    assert found == ({i: f"Text {i}" for i in range(30)} | {100 + i: f"Story {i} Text {i}" for i in range(90)})


def test_no_and_repeated_rows(spark):
    assert extract(spark, []) == {}
    pages = spark.createDataFrame([(1, "http://a.example", "<p>x"), (1, "http://a.example", "<p>x")],
                                  "page_id long, url string, html string")
    assert [tuple(r) for r in main_text(pages).collect()] == [(1, "http://a.example", "x")] * 2


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "not a url", ""), (3, "http://a.example", "plain &lt;text&gt; < 5"), (None, None, "<p>x"),
            (5, "http://a.example", "</div></p><li>a<li>b<td>c"), (6, "http://a.example", "<p>" + "long text " * 50_000)]
    found = extract(spark, rows)
    assert (found[1], found[2], found[3], found[None], found[5]) == ("", "", "plain <text> < 5", "x", "a b c")
    assert len(found[6]) == 499_999
    assert extract(spark, rows[:1]) == {1: ""}
