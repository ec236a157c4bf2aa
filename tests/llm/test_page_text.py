"""Main text of pages.  The pages are made up for these tests."""

from __future__ import annotations

import html
import os
import re

import pytest

from salescope.llm import jobs
from salescope.llm.page_text import extract_text, main_text

STORY = "<p>The first sentence, with a comma. Another one follows it.</p><p>A second paragraph; it ends here.</p>"
TEXT = "The first sentence, with a comma. Another one follows it. A second paragraph; it ends here."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<body><article><h1>Head</h1>{STORY}</article></body>", "Head " + TEXT),
        (f"<body><nav><ul><li><a href='/a'>Menu, one. Two.</a></ul></nav><h1>Head</h1>{STORY}</body>", "Head " + TEXT),
        (f"<div id='content'>{STORY}</div><div class='reader-comments'><p>I like it, really. So much to say, here and there!</p></div>", TEXT),
        (f"<header><h1>Site</h1></header><main><header><h1>Head</h1></header>{STORY}</main><aside>{STORY}</aside>", "Head " + TEXT),
        (f"<article>{STORY}<ul><li>one<li>two</ul><form><p>Sign up, now!</p></form></article><footer>&copy; us</footer>", TEXT + " one two"),
        (f"<article>{STORY}<div class=cookieNotice>We use cookies, as all do.</div></article>", TEXT),
        (f"<article>{STORY}</article><div>A promise, in a box without a name.</div>", TEXT),
        ("<script>var t='<p>no</p>'</script><style>p{}</style><title>no</title><p>a <b>b</b>c&amp;&lt;d&eacute; \n e<br>f</p>", "a bc&<dé e f"),
        ("<article><p><b>never closed<br><p>next</article>", "never closed next"),
        ("plain text, no tags", "plain text, no tags"),
        ("1 < 2 <!-- hidden --> ok", "1 < 2 ok"),
        ("<p>kept</p><!-- never ends <p>lost</p>", "kept"),
        ('<p title="a > b">x = y</p>', "x = y"),
        ("<nav><a>only a menu</a></nav>", ""),
        ("", ""),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


def test_long_and_broken_pages():
    assert len(main_text("<p>" + "word, " * 500_000)) == 6 * 500_000 - 1
    for piece in ("<", "<a ", "<div>", "</p>", "<!--", "&", "<p>a", '<div class="'):
        main_text(piece * 50_000)


def test_rows(spark):
    schema = "page_id long, url string, html string, text string, n_chars long"
    rows = [(1, "u", f"<article>{STORY}</article>", "x", 7), (1, "u", f"<article>{STORY}</article>", "x", 7), (None, None, None, None, None)]
    got = extract_text(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, "u", TEXT, len(TEXT))] * 2 + [(None, None, "", 0)], key=str)
    assert extract_text(spark.createDataFrame([], schema)).count() == 0


def test_whole_table(spark, data_dir):
    """Every page of the table against the text inside its article tags."""
    folder = os.path.join(data_dir, "sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for row in jobs.article_texts(spark, folder).collect():
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.S)[1]
        assert row.text == " ".join(html.unescape(re.sub("<(/?p|/?h1|br)>", " ", article).replace("<b>", "")).split())
