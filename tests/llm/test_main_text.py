"""Main texts of web pages made up for the tests."""

import pytest

from tabsmith.llm.main_text import extract_main_text, main_text, surges

LONG = "A paragraph with a good number of words in it, long enough to be the running text of an article."

#: Pages with the blocks that belong to their articles.
PAGES = [
    ("<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>Is.</p><p>A &amp; <b>b</b>c &lt;i&gt;<br>next</p></article><footer>&copy; us</footer>", ["Title", "Is.", "A & bc <i>", "next"]),
    # No names for parts: a table of links, running text with a short end, and links again.
    (f"<table><tr><td><a href=1>Home</a><td><a href=2>News</a></table><table><tr><td><h1>Old page</h1>{LONG}<br>End.</table><table><tr><td><a href=3>Back</a></table>", ["Old page", LONG, "End."]),
    # Parts named by class, inside a frame whose own name would strip everything.
    (
        f'<body class="no-comments"><div class="header"><h1>Site</h1></div><div class="cookie-notice">{LONG}</div><div class="wrap with-sidebar"><div class="entry-content"><h2><a href=/x>Story</a></h2>'
        f'<p>{LONG}</p><p class="ad">Buy!</p><form><label>Mail</label><button>Go</button></form><p>Last one.</p></div><div id="sidebar">{LONG}</div></div>'
        f'<section class="comments"><article class="comment"><p>{LONG} {LONG} {LONG}</p></article></section><div>© 2020 Site</div>',
        ["Story", LONG, "Last one."],
    ),
    ("<main><header><h1>Title</h1></header><article><p>x\n  y</p><aside>no</aside><div hidden>no</div><footer>no</footer></article></main>", ["Title", "x y"]),
    ("<nav><article><h1>Menu never closed</h1><p>Text</p></article>", ["Menu never closed", "Text"]),
    ('<article><p>1 < 2 <script>if (a<b) "</p>"</script>and <!-- <p>no</p> --><a title="a > b">go</a></p><style>p{}</style></article>', ["1 < 2 and go"]),
    ("<article></article><footer>Only a footer</footer>", []),
    ("no markup at all", ["no markup at all"]),
    ("<p>cut off in a tag <a href='x", ["cut off in a tag"]),
    ("", []),
]


@pytest.mark.parametrize("html, blocks", PAGES)
def test_only_the_article_is_kept(html, blocks):
    assert main_text(html) == blocks


def test_runs_end_where_a_whole_window_is_empty():
    assert surges([0, 5, 100, 0, 0, 7, 0, 0, 0, 9, 9], 90) == [(1, 6)]
    assert surges([0, 0], 1) == []


def test_every_page_has_a_row(spark):
    rows = [(i, html, "kept out") for i, (html, _) in enumerate(PAGES)]
    rows += [(None, None, None), rows[0], (99, "<div>" * 50_000 + "<p>deep " * 50_000, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = [(r["page_id"], r["blocks"]) for r in extract_main_text(pages).collect()]
    want = [(i, blocks) for i, (_, blocks) in enumerate(PAGES)] + [(None, []), (0, PAGES[0][1]), (99, ["deep"] * 50_000)]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert extract_main_text(pages.limit(0)).collect() == []
