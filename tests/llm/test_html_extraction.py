"""All pages in this module are synthetic; some have deliberately malformed markup."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from fundgauge.llm import queries
from fundgauge.llm.dom import parse_pages
from fundgauge.llm.dom_features import decode
from fundgauge.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    generate_pages,
)
from fundgauge.llm.layouts import labelled_page
from tests.builders import collect_column, make_df, collect_sorted_tuples
from tests.llm.corpus import prose, with_clashing_columns
from tests.llm.pages import FULL_PAGE_TEMPLATES, fill_page_template
from tests.test_plans import nodes

NAV_LINKS = '<ul><li><a href="/">Home</a><li><a href="/n">World news</a><li><a href="/a">About</a></ul>'
BOILERPLATE_TEXT = (
    "Some words that are no part of the story, although they make a whole sentence."
)
COMMENT_HTML = f"<p>{BOILERPLATE_TEXT * 4}</p>"

# Hand-written site layouts, none of which appear in the generated training pages.
SITE_LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{BOILERPLATE_TEXT}</p></header><nav>{NAV_LINKS}</nav><main><article>
        TITLE STORY</article><section id="comments"><h2>Replies</h2><article>{COMMENT_HTML}</article>
        </section></main><aside>{COMMENT_HTML}</aside><footer>&copy; {BOILERPLATE_TEXT}</footer>""",
    "named": f"""<div id="cookieBanner">{BOILERPLATE_TEXT}<button>OK</button></div>
        <div class="top-menu">{NAV_LINKS}
        </div><div class="wrap"><div class="left sidebar">{COMMENT_HTML}{NAV_LINKS}</div><div class="post">
        TITLE<div class="post-body">STORY</div></div><div class="comment">{COMMENT_HTML}</div>
        <div class="comment">{COMMENT_HTML}</div></div><div id="foot">{BOILERPLATE_TEXT}</div>""",
    "intruders": f"""<nav>{NAV_LINKS}</nav><article>TITLE<div class="share">{NAV_LINKS}</div>STORY
        <div class="ad-slot">{BOILERPLATE_TEXT}</div><aside>{COMMENT_HTML}</aside><form><p>{BOILERPLATE_TEXT}</p><label>Mail
        </label><input name="m"></form><div class="comments">{COMMENT_HTML * 3}</div></article>""",
    "table": f"""<table><tr><td>{NAV_LINKS}</td><td>TITLE STORY</td><td>{NAV_LINKS}</td></tr></table>
        <center>&copy; 1999 <a href="/">The Site</a></center>""",
    "bare": f"""<div class="a1">{NAV_LINKS}</div><div class="b2">{BOILERPLATE_TEXT}</div><div class="c3"><div>TITLE
        STORY</div><div class="d4"><h3>More</h3>{NAV_LINKS}</div></div><div class="e5">{BOILERPLATE_TEXT}</div>""",
    "misleading wrapper": f"""<div class="page has-sidebar"><nav>{NAV_LINKS}</nav><article>TITLE STORY
        </article><aside>{BOILERPLATE_TEXT}</aside></div>""",
    "form wrapper": f"""<form><div id="nav">{NAV_LINKS}</div><div id="content">TITLE STORY</div>
        <div id="footer">{BOILERPLATE_TEXT}</div></form>""",
    "nothing else": "<html><head><title>Tab</title></head><body>TITLE STORY",
}

SECTION = f"<h2>A heading</h2><p>{prose(1, 81)}</p><p>{prose(2, 81)}</p>"
TOPICS = (
    "side-effects",
    "related-work",
    "legal-background",
    "social-impact",
    "search-strategy",
)
ARTICLE_PARTS = {
    "one section": f"<section>{SECTION}</section>",
    "three sections": f"<section>{SECTION}</section>" * 3,
    **{topic: f'<section id="{topic}">{SECTION}</section>' for topic in TOPICS},
    "warning": '<p>Do <span class="alert">NOT</span> take more than two tablets.</p>',
    "formula": "<p>The sum <math><mi>x</mi></math> is never negative.</p>",
    "linked heading": f'<section><h2><a href="#more">A heading</a></h2><p>{prose(1, 50)}</section>',
    "linked line": '<p><a href="/report">Read the whole report here</a></p>',
    "outline": f"<ul>{f'<li>A main point<ul><li>{prose(1, 8)}<li>{prose(2, 8)}</ul>' * 4}</ul>",
    "questions": f"<div><p><b>Why is that so important?</b></p><p>{prose(1, 50)}</p></div>"
    * 4,
}


def article_text(html):
    article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    return " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())


@pytest.fixture(scope="module")
def sample_pages(spark, small):
    return collect_column(queries.read_table(spark, small, "pages"), "html", "page_id")


@pytest.fixture(scope="module")
def extract(spark):
    model = fit_extractor(generate_pages(spark))

    def run_extraction(rows):
        pages_df = make_df(spark, "page_id long, url string, html string", rows)
        return extract_main_text(with_clashing_columns(pages_df), model)

    return run_extraction


def extract_page_blocks(extract, pages):
    return collect_column(
        extract([(page_id, "", html) for page_id, html in enumerate(pages)]),
        "blocks",
        "page_id",
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>un<b>bro</b>ken<br>line\n two<p>next", ["unbroken line two", "next"]),
        ("a &lt;b&gt; &amp;amp; &#x41;&nbsp;1 < 2 &am", ["a <b> &amp; A 1 < 2 &am"]),
        (
            "<a title='x > y' href=\"/\">a</a><!-- <p>no</p> --><SCRIPT>'</p>'</Script >b",
            ["ab"],
        ),
        (
            '<p hidden>no</p><div style="display: none"><p>no</div></span>yes<p cla',
            ["yes"],
        ),
        ("<svg/>a<style>p {}", ["a"]),
        (
            '<p>Do <span class="alert">NOT</span> go<i hidden>no<i>no</i>no</i>!',
            ["Do NOT go!"],
        ),
        (
            "<p>If <math><mi>x</mi><mspace/><annotation>no</annotation></math>, so",
            ["If x, so"],
        ),
        (
            "<p>At <local-time>9</local-time>.</p><a-box>b</a-box><a-box>c",
            ["At 9.", "b", "c"],
        ),
        ("<b class=top><p>a</b>b</p><video>no<p>no</video>c<img>d", ["ab", "cd"]),
    ],
)
def test_parser_matches_browser_behavior(html, texts):
    assert list(filter(None, parse_pages([html]).texts)) == texts


def test_decode_finds_highest_scoring_rooted_subtree():
    forest = parse_pages(["<div><p>a</p><ul><li>b<li>c</ul></div>d"])
    masks = np.array(list(product([True], *[(False, True)] * (len(forest.parent) - 1))))
    masks = masks[(masks <= masks[:, forest.parent]).all(axis=1)]
    for logits in np.random.default_rng(0).normal(size=(50, len(forest.parent))):
        assert list(decode(forest, logits)) == list(masks[(masks @ logits).argmax()])


@pytest.mark.parametrize("site", SITE_LAYOUTS)
def test_extracts_articles_of_varying_length_from_handwritten_layouts(extract, site):
    article_sizes = [(1, 12), (1, 300), (2, 30), (5, 6), (6, 60), (80, 40)]
    articles = [
        ["A headline", *(prose(n, num_words) for n in range(num_paragraphs))]
        for num_paragraphs, num_words in article_sizes
    ]
    pages = [
        SITE_LAYOUTS[site]
        .replace("TITLE", f"<h1>{title}</h1>")
        .replace("STORY", "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs))
        for title, *paragraphs in articles
    ]
    assert extract_page_blocks(extract, pages) == articles


def test_generalizes_to_unseen_generated_layouts(extract):
    pages = [labelled_page(seed) for seed in range(10**6, 10**6 + 400)]
    actual = extract_page_blocks(
        extract, [page.replace("data-main-text", "") for page in pages]
    )
    trees = [parse_pages([page]) for page in pages]
    expected = [
        [text for text, is_main in zip(tree.texts, tree.labelled) if is_main]
        for tree in trees
    ]
    assert (
        np.mean(
            [
                blocks == expected_blocks
                for blocks, expected_blocks in zip(actual, expected)
            ]
        )
        >= 0.85
    )


def test_query_returns_article_text_for_each_sample_page(spark, small):
    pages = collect_sorted_tuples(
        queries.read_table(spark, small, "pages"), "page_id", "url", "html"
    )
    texts = [article_text(html) for *_, html in pages]
    expected = [(*page[:2], text, len(text)) for page, text in zip(pages, texts)]
    assert collect_sorted_tuples(queries.html_extraction(spark, small)) == expected


@pytest.mark.parametrize("addition", ARTICLE_PARTS)
def test_keeps_content_appended_to_sample_articles(extract, sample_pages, addition):
    replacement = f"{ARTICLE_PARTS[addition]}</article>"
    pages = [html.replace("</article>", replacement) for html in sample_pages]
    assert list(map(" ".join, extract_page_blocks(extract, pages))) == list(
        map(article_text, pages)
    )


@pytest.mark.parametrize("place", ["{}</article>", "</article>{}"])
def test_removes_boilerplate_that_resembles_article_sections(
    extract, sample_pages, place
):
    attributes = (
        'id="comments"',
        'class="sidebar"',
        'class="related-posts"',
        'id="cookieNotice"',
    )
    replacement = place.format(
        "".join(f"<section {attribute}>{SECTION}</section>" for attribute in attributes)
    )
    pages = [html.replace("</article>", replacement) for html in sample_pages]
    assert list(map(" ".join, extract_page_blocks(extract, pages))) == list(
        map(article_text, sample_pages)
    )


@pytest.mark.parametrize("name", FULL_PAGE_TEMPLATES)
def test_extracts_main_text_from_full_page_templates(extract, name):
    html, expected_blocks = fill_page_template(FULL_PAGE_TEMPLATES[name])
    assert extract_page_blocks(extract, [html]) == [expected_blocks]


@pytest.mark.parametrize("depth", [1, 300, 10_000])
def test_extraction_is_independent_of_nesting_depth(extract, depth):
    def wrap_in_divs(html):
        return "<div>" * depth + html + "</div>" * depth

    blocks = ["A headline", prose(1, 60), prose(2, 60)]
    article = (
        f"<h1>{blocks[0]}</h1><p>{blocks[1]}</p>{wrap_in_divs(f'<p>{blocks[2]}</p>')}"
    )
    article += wrap_in_divs(
        f"<div hidden>{wrap_in_divs(COMMENT_HTML)}</div><aside>{wrap_in_divs(COMMENT_HTML)}</aside>"
    )
    page = f"<nav>{NAV_LINKS}</nav><article>{article}</article><div class=comments>{COMMENT_HTML}</div>"
    assert extract_page_blocks(extract, [wrap_in_divs(page)]) == [blocks]


def test_handles_edge_case_rows(extract):
    paragraphs = [prose(n, 30) for n in range(5000)]
    long_page = f"<article><p>{'<p>'.join(paragraphs)}"
    adversarial_pages = [
        "<div>" * 50_000,
        "<a href='" * 50_000,
        "<!--" * 50_000,
        "</b>" * 50_000,
    ]
    adversarial_pages.append("<div><b class=ad>" * 50_000 + "</section></i>" * 50_000)
    rows = [(None, None, None), (1, "u", ""), (1, "u", ""), (2, "u", long_page)]
    result_df = extract(
        [
            *rows,
            *((3, "u", html) for html in adversarial_pages),
            (4, "u", "&#" + "9" * 5000),
        ]
    )
    assert "Exchange" not in nodes(result_df)
    assert collect_sorted_tuples(result_df)[:-1] == [
        (None, None, []),
        *[(1, "u", [])] * 2,
        (2, "u", paragraphs),
        *[(3, "u", [])] * 5,
    ]
    assert extract([]).collect() == []
