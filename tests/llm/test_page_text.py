import time

from salestream.llm.page_text import extract_pages, main_text

LONG = "This is a sentence of the article, with commas, and an end. " * 6


def test_only_the_article_is_left():
    """A page made up for the test, with most of what stands around an article."""
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t = "</p><p>no";</script></head>
    <body class="home"><header><h2>Site name</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
    <div class="cookie-notice">We use cookies, and more, on all our pages. OK?</div>
    <div id="content"><article><h1>The &amp; title</h1><!-- <p>no</p> --><p><b>{LONG}</b><br>second
    line<p>Short&nbsp;one.<ul><li>item a<li>item b</ul><div class="ad">Buy, now!</div><form>Name: <input></form>
    <blockquote>A &lt;quote&gt;</blockquote></article><section id="comments"><p>{LONG}</p></section></div>
    <aside>See also</aside><footer>&copy; me</footer></body></html>"""
    assert main_text(page).split("\n") == ["The & title", f"{LONG.strip()} second line", "Short one.", "item a", "item b",
                                           "A <quote>"]


def test_names_of_wrappers_and_sections_do_not_hide_the_article():
    """Pages made up for the test."""
    own = f"<h1>Title</h1><p>{LONG}</p>"
    want = f"Title\n{LONG.strip()}"
    after = f'<div class="comments"><p>{LONG}</p></div>'
    for page in (f'<div class="content has-sidebar"><article>{own}</article>{after}</div>',
                 f'<main><article class="post comments-open">{own}</article>{after}</main>',
                 f'<div class="sidebar"><article>{own}</article>{after}</div>'):
        assert main_text(page) == want, page
    assert main_text(f'<article>{own}<section id="related-work"><p>Others did it.</p></section></article>') == f"{want}\nOthers did it."


def test_a_form_around_the_page_does_not_hide_the_article():
    """Pages made up for the test."""
    own = f"<div><h1>Title</h1><p>{LONG}</p></div>"
    assert main_text(f'<body><form action="/"><input name="state">{own}</form></body>') == f"Title\n{LONG.strip()}"
    assert main_text(f"<body>{own}<form><p>Your name:</p><input></form></body>") == f"Title\n{LONG.strip()}"
    assert main_text("<body><form>Name <input> Password <input></form></body>") == ""


def test_broken_pages_take_time_in_proportion_to_their_length():
    """A megabyte of each fault; reading the rest of the page again for every tag would take hours."""
    for part in ("<a ", "<div>x", "<div>x</p>", "<a \"'", "<! ", "<form><p>x. "):
        before = time.process_time()
        main_text(part * (1_000_000 // len(part)))
        assert time.process_time() - before < 30, part


def test_plain_markup_and_odd_pages(spark):
    assert main_text(f"<body><div><p>{LONG}</p><p>b</p></div><div class=sidebar>c</div>") == f"{LONG.strip()}\nb"
    for page in ("", "<", "<p", "<script>", "<!-- open", "</p></div>", "<a href='x"):
        assert isinstance(main_text(page), str)
    pages = spark.createDataFrame([(1, None, "u"), (2, "", "u"), (3, "<p>x &#128578;</p>", "u")], "page_id int, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_pages(pages, ["page_id", "text"]).collect()}
    assert got == {1: ("", 0), 2: ("", 0), 3: ("x 🙂", 3)}


def test_all_articles_of_the_table(spark, data_root):
    """Pages of the table hold their text in one article element."""
    pages = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet")
    for r in extract_pages(pages, ["html"]).collect():
        inside = r.html[r.html.index("<article>"):r.html.index("</article>")]
        assert r.text and all(line.split("&")[0][:30] in inside for line in r.text.split("\n"))
