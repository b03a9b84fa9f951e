from __future__ import annotations

import html
import re

import pyarrow as pa
import pytest

from headrace.llm import jobs, main_text
from tests.llm.corpus import documents
from tests.support import assert_same_rows, fetch_sql_rows

# All pages here, including the malformed ones, are synthetic test data.
STORY = "The mill stood idle, the wheel was dry, and nobody in the valley could say when the water would come back."
STORY_HTML = f"<p>{STORY}"
COMMENT_TEXT = (
    "What a story, so long, so sad, so true, and so very, very much longer than the story itself. "
    * 3
)
PAGE_WITH_BOILERPLATE = f"""<!doctype html><html><head><title>Tab</title><style>p {{}}</style><script>"</p><p>x"</script></head>
<body class="has-sidebar"><header>Site</header><div class="top-menu"><a href="/">Home</a></div>
<div id="cookieNotice">We, too, use cookies.</div><main><article><h1>Dry &amp; idle</h1><!-- <p>note</p> -->
<p>{STORY}<div class="ad">Buy, buy, buy.</div><p>Sh<b>or</b>t.<br>Next&nbsp; line<p hidden>Hidden</p>
<ul><li>one<li><a href="x>y">two</a></ul><form>Sign up</form><table><tr><td>a<td>b</table>
<section class="comments"><p>{COMMENT_TEXT}</p></section></article><aside>{COMMENT_TEXT}</aside></main><footer>Legal</footer>"""
LINKS_HTML = "".join(f'<p><a href="/{n}">{STORY}</a></p>' for n in range(9))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            PAGE_WITH_BOILERPLATE,
            ["Dry & idle", STORY, "Short. Next line", "one", "two", "a", "b"],
        ),
        (
            f"<div>{LINKS_HTML}</div><div><p>{STORY}</p><p>{STORY}</p></div><div>Contact</div>",
            [STORY] * 2,
        ),
        (
            f"<h1>Top</h1><div>{STORY_HTML * 9}</div><div>Print</div><div>{STORY_HTML * 3}</div>",
            ["Top"] + [STORY] * 12,
        ),
        (
            f"<article><section>{STORY_HTML * 30}</section><section><p>End.</section></article>",
            [STORY] * 30 + ["End."],
        ),
        (f"<nav>{STORY}</nav><article><p>Hi.</article><div>Small print</div>", ["Hi."]),
        ("<form>Search<article><p>Kept</article></form>", ["Kept"]),
        ('<div class="sidebar-layout">Links<main><p>Kept</main></div>', ["Kept"]),
        ("Just 1 < 2 text", ["Just 1 < 2 text"]),
        (
            "<P>Stray</div> ends<svg/> and a cut-off <a href='",
            ["Stray", "ends and a cut-off"],
        ),
        ("<div>" * 20_000 + "Deep", ["Deep"]),
        ("<p>Open<script>never closed", ["Open"]),
        ("<nav>Only a menu</nav>", []),
    ],
    ids="furnished links siblings sections short form layout bare broken deep script none".split(),
)
def test_extracts_article_without_boilerplate(page, expected):
    assert main_text._extract_blocks(pa.array([page]))["blocks"] == [expected]


def test_job_extracts_article_from_each_sample_page(spark, data_dir):
    expected = []
    for page_id, url, page in fetch_sql_rows("FROM pages", data_dir):
        article = re.search("(?s)<article>(.*)</article>", page)[1] if page else ""
        text = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", article))).split()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.page_texts(spark, data_dir), expected)


def test_handles_null_empty_duplicate_and_large_inputs(spark):
    rows = [(None, None), (1, ""), (2, "<p>a"), (2, "<p>a"), (3, "<p>b, c" * 20_000)]
    result_df = main_text.extract_main_text(
        documents(spark, rows, "page_id long, html string")
    )
    expected = [
        (None, ""),
        (1, ""),
        (2, "a"),
        (2, "a"),
        (3, " ".join(["b, c"] * 20_000)),
    ]
    assert_same_rows(
        result_df.select("page_id", "text", "result"),
        [(*row, "extra") for row in expected],
    )
    assert (
        main_text.extract_main_text(documents(spark, [], "html string")).collect() == []
    )
