from emporium.llm.main_text import Page, host_paths, main_texts

WORDS = "A sentence of running text that goes on for a while. "


def _own(source):
    page = Page(source)
    return page.text(page.best()[0])


def test_only_the_article_is_left():
    source = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body class=with-ads>
      <header>No</header><nav><ul><li><a href="/">No</a></ul></nav><!-- <p>No</p> --><div class="ad-slot">No</div>
      <div id="wrap"><article class="has-sidebar"><header><h1>Title</h1></header><p>{WORDS}<p>1 &lt; 2 &amp;amp; 3&nbsp;<b>bo</b>ld<br>next
      <ul><li>One<li>Two</ul><script>var t = "<p>No</p>";</script><form>No</form></article>
      <aside>No</aside><section id="comments"><p>{"No " * 200}</p></section></div><div role="contentinfo">No</div></body>"""
    assert _own(source) == f"Title {WORDS}1 < 2 &amp; 3 bold next One Two"


def test_broken_and_empty_pages():
    assert _own("") == "" == _own("<html><nav>menu") == _own("<!-- never closed <p>x")
    assert _own("plain &am text") == "plain &am text"
    assert _own('<p title="a>b">x</div></p></section>y < z') == "x y < z"
    deep = "<div>" * 5000 + "end"
    assert _own(deep) == "end"


def _page(main, other=""):
    return f'<body><div class="box-{len(main)}"><p>{other}</p></div><div class="story id{len(main)}"><h2>Head</h2><p>{main}</p></div></body>'


def test_pages_follow_the_majority_of_their_host(spark):
    # On the last page of the host, a long text stands where the others have none.
    rows = [(i, f"http://H.example/{i}", _page(WORDS * i), "x") for i in range(1, 5)]
    rows += [(5, "https://u@h.example:80/5", _page("Short story.", WORDS * 9), "x"), (6, None, _page("Alone.", WORDS), "x"),
             (7, "http://h.example/7", "<body><main><p>Another template</p></main></body>", "x"),
             (8, "http://h.example/8", None, "x"), (8, "http://h.example/8", "", "x")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    texts = {r.page_id: r.text for r in main_texts(pages).collect()}
    assert texts[5] == "Head Short story." and texts[6] == WORDS.strip()
    assert texts[7] == "Another template" and texts[8] == "" and texts[2] == f"Head {WORDS * 2}".strip()
    assert {r.host: r.path for r in host_paths(pages).collect()}["h.example"] == "/body/div.id.story"
    assert main_texts(pages.limit(0)).count() == 0
