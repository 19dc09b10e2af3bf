"""Test that articles are extracted in full and without boilerplate. All pages are synthetic."""

import html
import re

import pytest

from degreewatch.llm.html_extraction import ConsensusExtractor, main_texts
from degreewatch.llm.html_outline import Outline
from tests.llm.corpora import make_df, with_clashing_columns

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
FIRST_PARAGRAPH = (
    "The first paragraph tells what happened, and it does so at some length."
)
SECOND_PARAGRAPH = "The second paragraph says what is to come of it."
BODY = f"<h1>Title</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Title {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
LINKS = (
    "<ul><li><a href=/>Home</a><li><a href=/a>About</a><li><a href=/c>Contact</a></ul>"
)


def extract_main_text(page):
    outline = Outline(page)
    return outline.text_at(outline.best_path())


@pytest.mark.parametrize(
    "page",
    [
        BODY,
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main>{BODY}</main><footer>Us</footer>",
        f"<head><title>T</title><script>'</p><p>no'</script><style>p{{}}</style></head>{BODY}",
        f'<div class="x1">{LINKS}</div><div class="k">{BODY}</div><div class="z">All rights</div>',
        f'<article>{BODY}<div id="comments"><article><p>{FIRST_PARAGRAPH * 9}</article></div></article>',
        f"<article><header><h1>Title</h1></header><div><p>{FIRST_PARAGRAPH}</div><div><p>{SECOND_PARAGRAPH}</div></article>",
        f'<div><h1>Title</h1><p>{FIRST_PARAGRAPH}<div class="adSlot">Buy</div><p>{SECOND_PARAGRAPH}<aside>See</aside></div>',
        f"<article>{BODY}<form><p>Sign up</p><button>Go</button></form>{LINKS}</article>",
        f'<form><div class="layout sidebar-left"><div>{BODY}</div><div>Tags</div></div></form>',
        f'<div>{BODY}<p hidden>no</p><span style="display: none">no</span><!-- <p>no --></div>',
        f"<DIV title='a>b'><H1>Ti<i>tle</i></H1><P><b>{FIRST_PARAGRAPH}<BR><P>\n {SECOND_PARAGRAPH} <svg/></span></DIV><a",
        f'<div><h1>Title</h1><div class="text"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></div><div>Imprint</div>',
        f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Imprint</table>",
        f'<div class="c17">{BODY}</div><div class="c18"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>',
        f"<div>{BODY}</div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>",
        f"<title>Title | Us</title><div>{BODY.replace('h1', 'h2')}</div><div>{FIRST_PARAGRAPH * 2}</div>",
        f'<article class="comments-open">{BODY}</article><footer>{FIRST_PARAGRAPH * 9}</footer>',
    ],
)
def test_extracts_article_from_single_page(page):
    assert extract_main_text(page) == ARTICLE


def test_decodes_entities_once_and_separates_block_elements():
    page = "<p>a &amp;lt; b&nbsp;&#x263A; &lt;i&gt; 1 < 2<ul><li>x<li>y</ul><pre> p\n q</pre>"
    assert extract_main_text(page) == "a &lt; b ☺ <i> 1 < 2 x y p q"
    assert extract_main_text(f"&#{'0' * 5000}65;&#{'9' * 5000};") == "A\ufffd"


def test_boilerplate_only_page_has_no_text():
    assert (
        extract_main_text(
            f"<nav>{LINKS}</nav><article></article><footer>{FIRST_PARAGRAPH}</footer>"
        )
        == ""
    )
    assert extract_main_text("<header><h1>Site</h1></header><main></main>") == ""


def test_large_and_deeply_nested_pages_are_not_truncated():
    assert extract_main_text("<div><b>" * 20_000 + BODY) == ARTICLE
    assert extract_main_text(f"<p>{FIRST_PARAGRAPH}" * 20_000) == " ".join(
        [FIRST_PARAGRAPH] * 20_000
    )


def test_resolve_prefers_exact_path_before_ignoring_digits():
    outline = Outline(
        f'<div class="c17"><p>{SECOND_PARAGRAPH}</div><div class="c18"><p>{FIRST_PARAGRAPH}</div><main>'
    )
    assert outline.resolve(["body/main", "body/div.c17"]) == "body/div.c17"
    assert outline.resolve(["body/div.c99"]) == "body/div.c18"
    assert outline.resolve(["body/article"]) is None


def test_host_consensus_overrides_misleading_page(spark):
    def make_page(page_id, article, comment):
        return f'<div class="a n{page_id}"><p>{article}</div><div class="b"><p>{comment}</div>'

    misleading_page = make_page(3, SECOND_PARAGRAPH, FIRST_PARAGRAPH * 3)
    assert SECOND_PARAGRAPH not in extract_main_text(misleading_page)
    rows = [
        (n, f"http://A.example/{n}", make_page(n, FIRST_PARAGRAPH, "Nice"))
        for n in range(3)
    ]
    rows += [
        (3, "https://a.example?x", misleading_page),
        (4, "http://a.example/other-template", f"<main>{BODY}</main>"),
        (5, "http://b.example/", misleading_page),
        (6, None, BODY),
        (6, None, BODY),
        (None, "http://a.example/", None),
    ]
    pages_df = with_clashing_columns(make_df(spark, rows, PAGE_SCHEMA))
    result_df = ConsensusExtractor().extract(pages_df)
    assert result_df.columns == [*pages_df.columns, "text", "path", "by_consensus"]
    assert [(row.text, row.by_consensus) for row in result_df.collect()] == [
        *[(FIRST_PARAGRAPH, True)] * 3,
        *[(SECOND_PARAGRAPH, True), (ARTICLE, False), (FIRST_PARAGRAPH * 3, False)],
        *[(ARTICLE, False), (ARTICLE, False), ("", False)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert ConsensusExtractor().extract(make_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_query_extracts_articles_from_sample_data(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet").select(
        "page_id", "html"
    )
    rows = pages_df.join(main_texts(spark, sample_dir), "page_id", "left").collect()
    for row in rows:
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert row.n_chars == len(row.text)
