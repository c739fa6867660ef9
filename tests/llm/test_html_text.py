"""Tests for main text extraction on synthetic HTML pages."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import regexp_replace

from tallyfold.llm import jobs
from tallyfold.llm.html_text import extract_main_text
from tallyfold.llm.tables import PAGES
from tallyfold.small_tables import create_literal_table
from tests.llm.corpora import add_conflicting_columns

ENGLISH_TEXT = "This is a sentence that has the usual share of small words, and is long enough to judge."
GERMAN_TEXT = "Das ist ein Satz, der die übliche Menge an kleinen Wörtern hat und auch lang genug ist."
KEYWORDS = "shoes boots sandals slippers trainers loafers clogs heels pumps brogues wellingtons"
NAV_LINKS_HTML = '<p><a href="/1">Home</a> <a href="/2">News</a></p>'

CASES = {
    "nothing": (None, []),
    "empty": ("", []),
    "only markup": (
        "<html><script>var p = '<p>no</p>';</script><!-- no --></html>",
        [],
    ),
    "furniture": (
        f"<title>No</title><header>{ENGLISH_TEXT}</header><nav>{NAV_LINKS_HTML}</nav><div class=ad>{ENGLISH_TEXT}</div>"
        f"<article><header><h1>Title</h1>By me</header><p>{ENGLISH_TEXT}<aside>{ENGLISH_TEXT}</aside><p>End."
        f'<form>{ENGLISH_TEXT}</form><div id="readerComments"><article>{ENGLISH_TEXT}</article></div></article>'
        f"<div>{GERMAN_TEXT}</div><footer>{ENGLISH_TEXT}",
        ["Title", ENGLISH_TEXT, "End."],
    ),
    "references and white space": (
        "<main><p> a &amp;lt; b&#233;&#x1F33F;\n\t<b>bo</b>ld<br>line <br> <br>next &copy</main>",
        ["a &lt; bé🌿 bold line", "next ©"],
    ),
    "doubtful blocks of an article": (
        f"<article><p>Of.</p><p>{KEYWORDS}</p>{NAV_LINKS_HTML}<p>More links</p>{NAV_LINKS_HTML}<p>Last.</article>",
        ["Of.", KEYWORDS, "Last."],
    ),
    "no article markup": (
        f"{NAV_LINKS_HTML}<p>Log in<h1>Title</h1><p>{ENGLISH_TEXT}<p>Short.<p>{GERMAN_TEXT}<p>{KEYWORDS}<p>Up{NAV_LINKS_HTML}",
        ["Title", ENGLISH_TEXT, "Short.", GERMAN_TEXT],
    ),
    "a tie between neighbours": (
        f"<p>{ENGLISH_TEXT}<p>Tie.{NAV_LINKS_HTML}",
        [ENGLISH_TEXT, "Tie."],
    ),
    "short blocks that share an element with prose": (
        f"{NAV_LINKS_HTML}<div><p>Buy</div><div><h1>Title</h1><div>A</div><p>B<p>C<p>{ENGLISH_TEXT}"
        f"<ul><li>D<li>E<li>F</ul></div><div><p>Imprint</div>",
        ["Title", "A", "B", "C", ENGLISH_TEXT, "D", "E", "F"],
    ),
    "bare text beside prose": (
        f"{NAV_LINKS_HTML}<div>Buy</div><div>Now</div><div><p>{ENGLISH_TEXT}</div><div>Caption</div>"
        f"<div><p>{GERMAN_TEXT}</div><div>Imprint</div>",
        [ENGLISH_TEXT, "Caption", GERMAN_TEXT],
    ),
    "sentences without stop words": (
        f"<p>{ENGLISH_TEXT}<p>{KEYWORDS}.<p>{GERMAN_TEXT}<p>{KEYWORDS} {KEYWORDS} {KEYWORDS}.<p>{ENGLISH_TEXT}",
        [ENGLISH_TEXT, f"{KEYWORDS}.", GERMAN_TEXT, ENGLISH_TEXT],
    ),
    "a copyright line": (f"<p>{ENGLISH_TEXT}<p>&copy; {ENGLISH_TEXT}", [ENGLISH_TEXT]),
    "a link inside prose": (
        f'<p>{ENGLISH_TEXT} <a href="/">Link</a>',
        [f"{ENGLISH_TEXT} Link"],
    ),
    "hidden and inline furniture": (
        '<article><p>Seen<span class="ad">Buy</span>.<p hidden>No<p style="display: none">No<p>Too',
        ["Seen.", "Too"],
    ),
    "wrappers": (
        '<body class="sidebar"><form><div class="has-sidebar"><article><p class=ad>No<p>Yes',
        ["Yes"],
    ),
    "broken markup": (
        "</div><![odd[x]]><article></b>a < b<p><i>c</p></span><p",
        ["a < b", "c"],
    ),
    "plain text": (ENGLISH_TEXT, [ENGLISH_TEXT]),
    "very long": (
        f"<p>{ENGLISH_TEXT}<p>Short." * 5000 + "<div>" * 5000,
        [ENGLISH_TEXT, "Short."] * 5000,
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(None, name, page) for name, (page, _) in CASES.items()] * 2
    conflicting_columns = (
        "text n_chars blocks marked candidates labels seams starts verdicts"
    )
    pages_df = add_conflicting_columns(
        create_literal_table(spark, rows, PAGES.ddl), conflicting_columns
    )
    return extract_main_text(pages_df).collect()


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    expected_text = "\n\n".join(CASES[name][1])
    actual = [
        (row.text, row.n_chars, row.blocks) for row in extracted if row.url == name
    ]
    assert actual == [(expected_text, len(expected_text), "mine")] * 2


def article(page):
    blocks = re.split("<p>", re.search("(?s)<article>(.*)</article>", page)[1])
    block_words = [
        html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
    ]
    return "\n\n".join(" ".join(words) for words in block_words if words)


def test_job_extracts_full_article_from_each_sample_page(spark, medium_data):
    pages = (
        pq.read_table(f"{medium_data}/pages.parquet")
        .sort_by("page_id")["html"]
        .to_pylist()
    )
    rows = sorted(jobs.page_texts(spark, medium_data).collect())
    assert [row.text for row in rows] == list(map(article, pages))


def test_block_heuristics_extract_articles_without_semantic_markup(spark, medium_data):
    pages_df = spark.read.parquet(f"{medium_data}/pages.parquet")
    plain_html = regexp_replace(
        "html", r"<(/?)(article|aside|div|footer|header|nav)\b[^>]*", "<$1div"
    )
    rows = extract_main_text(
        pages_df.withColumn("plain", plain_html), html_col="plain"
    ).collect()
    actual = Counter((row.page_id, word) for row in rows for word in row.text.split())
    expected = Counter(
        (row.page_id, word) for row in rows for word in article(row.html).split()
    )
    assert (actual & expected).total() >= 0.98 * max(actual.total(), expected.total())


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_literal_table(spark, [], PAGES.ddl)).count() == 0
