import html
import re
from itertools import product

import numpy as np
import pytest

from tabletwin.llm import extraction, jobs, layouts
from tabletwin.llm.boosting import fit_trees
from tabletwin.llm.dom import Forest
from tests.llm.support import table
from tests.llm.unseen_pages import UNSEEN_PAGES
from tests.support import assert_same_rows, physical_plan, read_pandas_table, tuples

SCHEMA = "page_id bigint, url string, html string"
FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower town had been cut off from the bridge."
SECOND_PARAGRAPH = "Crews worked until noon to clear the road. Nobody was hurt, the council said in a statement."
UNRELATED_PARAGRAPH = "This sentence is as long as those of the story, but it belongs to something else on the page."
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>World news</a><li><a href=/b>Sport</a></ul>"
PAGES = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{UNRELATED_PARAGRAPH}</p></aside></main><footer><p>{UNRELATED_PARAGRAPH}</p></footer>",
    "classes": f'<div id="top-menu">{MENU_HTML}</div><div class="cookieConsent">{UNRELATED_PARAGRAPH}</div><div class="wrap">'
    f'<div class="post-content">{ARTICLE_HTML}</div><div class="sidebar"><p>{UNRELATED_PARAGRAPH}</p></div></div>'
    f"<div id=footer>{UNRELATED_PARAGRAPH}</div>",
    "bare": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><a href=/>Imprint</a> | <a href=/>Contact</a></div>",
    "clutter inside": f'<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<div class="ad">{UNRELATED_PARAGRAPH}</div><p>Yes.<form><p>{UNRELATED_PARAGRAPH}</form>'
    f"<p>{SECOND_PARAGRAPH}<div hidden>{UNRELATED_PARAGRAPH}</div><footer>{UNRELATED_PARAGRAPH}</footer></article>",
    "long comments": f'<article>{ARTICLE_HTML}</article><section id="comments">'
    + f"<article><p>{UNRELATED_PARAGRAPH}</article>" * 40,
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table>",
    "fragment": ARTICLE_HTML,
    "inline clutter": f'<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<span style="display:none">{UNRELATED_PARAGRAPH}</span></p>'
    f'<ins class="adsbygoogle">{UNRELATED_PARAGRAPH}</ins><p>Y<span class=ad><span>Buy</span> now</span>es.</p>'
    f'<a class="share" href=/>Share this</a><p>{SECOND_PARAGRAPH}</p></article>',
    "topic classes": f'<nav>{MENU_HTML}</nav><article class="post tag-social category-legal comments-open">{ARTICLE_HTML}',
    "title wrapper": f'<article><div class="entry-header">{ARTICLE_HTML.replace("</h1>", "</h1></div>")}</article>',
    "teasers": f'<article>{ARTICLE_HTML}</article><section class="related">'
    + f"<article><h2><a href=/>Next story</a></h2><p>{UNRELATED_PARAGRAPH}</p></article>"
    * 3,
    "content of a sidebar": f'<div class="node-article">{ARTICLE_HTML}</div><div id="sidebar-first"><h2>About</h2>'
    f'<div class="content"><p>{UNRELATED_PARAGRAPH * 10}</p></div></div>',
    "unquoted slashes": f"<article>{ARTICLE_HTML}<script src=/js/>{UNRELATED_PARAGRAPH}</script><div class=ad data-to=/x/>{UNRELATED_PARAGRAPH}</div>",
}
SOURCES_HTML = "<li><a href=/1>Report of the river authority, 2021</a><li><a href=/2>Minutes of the town council</a>"
BOILERPLATE_LOOKALIKES = [
    f'<section id="discussion"><h2>Discussion</h2><p>{UNRELATED_PARAGRAPH}</p></section>',
    f'<section id="related-work"><h2>2. Related work</h2><p>{UNRELATED_PARAGRAPH}</p></section>',
    f'<div id="side-effects"><h2>Side effects</h2><p>{UNRELATED_PARAGRAPH}</p></div>',
    f'<h2 id="social-impact">Social impact</h2><p>{UNRELATED_PARAGRAPH}</p>',
    f'<div class="overflow-hidden"><p>{UNRELATED_PARAGRAPH}</p></div>',
    f'<p class="margin-top">{UNRELATED_PARAGRAPH}</p>',
    f'<h2 class="border-bottom">Aftermath</h2><p>{UNRELATED_PARAGRAPH}</p>',
    f"<h2>Sources</h2><ul>{SOURCES_HTML}</ul>",
]
COMMENTS_HTML = f"<div><b>Ann</b><p>{UNRELATED_PARAGRAPH}</p></div><div><b>Bo</b><p>I agree with all of it.</p></div>"
COOKIE_BANNER_HTML = '<div class="css-1x9k2f">We use cookies to improve this site. By browsing on, you accept them.</div>'
UNLABELED_BOILERPLATE = [
    f'<div class="post">{ARTICLE_HTML}</div><div id="disqus"><p>{UNRELATED_PARAGRAPH}</p><p>Well said.</p></div>',
    f'<article>{ARTICLE_HTML}</article><div id="disqus">{COMMENTS_HTML}</div>',
    f'<article>{ARTICLE_HTML}<div id="kommentare"><h3>Kommentare</h3><p>{UNRELATED_PARAGRAPH}</p></div></article>',
    f'<main>{ARTICLE_HTML}<section id="kommentare">{COMMENTS_HTML}</section></main>',
    f"{COOKIE_BANNER_HTML}<div>{ARTICLE_HTML}</div>",
    f"<main>{ARTICLE_HTML}{COOKIE_BANNER_HTML}</main>",
]


@pytest.fixture(scope="module")
def extractor(spark):
    return extraction.fit_extractor(layouts.generate_pages(spark))


def blocks(page):
    return [text for text in Forest([page]).texts if text]


def test_strips_markup_and_decodes_html_entities():
    page = '<title>t</title><SCRIPT>"</p>"</SCRIPT><p title="a>b">x &lt;b&gt;\n <b>y</b>z<!-- <p> --> &amp;amp; 1 < 2'
    page += "<br>3<br> <br>&#233;<svg><text>no</text></svg><li>a<li>b<a"
    assert blocks(page) == ["x <b> yz &amp; 1 < 2 3", "é", "a", "b"]
    assert blocks("&#" + "0" * 5000 + "65;&#" + "9" * 5000) == ["A\ufffd"]


def test_sentence_continues_after_inline_element():
    assert blocks(
        '<p>a <svg><g><path d="M0"/></g></svg>b <a class="social">c</a> d'
    ) == ["a b c d"]
    assert blocks("<p>a <span hidden><span>x</span> y</span>b") == ["x y", "a b"]
    assert blocks("<p>a <span class=ad>never closed<p>b") == ["never closed", "a", "b"]


def test_decode_finds_optimal_consistent_labeling():
    rng = np.random.default_rng(11)
    for _ in range(50):
        parents, log_odds = np.array(
            [rng.integers(-1, node) for node in range(8)]
        ), rng.standard_normal(8)
        masks = [np.array(mask) for mask in product([False, True], repeat=8)]
        consistent_masks = [
            mask for mask in masks if (~mask | mask[parents] | (parents < 0)).all()
        ]
        assert (
            extraction.decode(parents, log_odds)
            == max(consistent_masks, key=log_odds.dot)
        ).all()


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(12).standard_normal((4, 6000))
    labels = features[0] * features[1] > 0
    trees = fit_trees(features[:, :4000], labels[:4000])
    assert ((trees.log_odds(features[:, 4000:]) > 0) == labels[4000:]).mean() > 0.95


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_handwritten_layouts(extractor, layout):
    assert extraction.extract_page_texts([PAGES[layout]], extractor) == [
        f"Flood\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
    ]


@pytest.mark.parametrize(
    "markup", BOILERPLATE_LOOKALIKES, ids=range(len(BOILERPLATE_LOOKALIKES))
)
@pytest.mark.parametrize(
    "ending", ["", f"<p>{SECOND_PARAGRAPH}</p>"], ids=["last", "midway"]
)
def test_keeps_article_content_that_resembles_boilerplate(extractor, markup, ending):
    article = (
        f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>{markup}{ending}</article>"
    )
    page = f"<nav>{MENU_HTML}</nav>{article}<footer>{UNRELATED_PARAGRAPH}</footer>"
    assert extraction.extract_page_texts([page], extractor) == [
        "\n".join(blocks(article))
    ]


@pytest.mark.parametrize(
    "markup", UNLABELED_BOILERPLATE, ids=range(len(UNLABELED_BOILERPLATE))
)
def test_removes_unlabeled_boilerplate(extractor, markup):
    assert extraction.extract_page_texts([markup], extractor) == [
        f"Flood\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
    ]


def test_unknown_elements_do_not_split_sentences():
    page = "<p>Sent <relative-time>today</relative-time>, if <math><mi>x</mi><mo>=</mo><mn>1</mn></math>.</p>"
    assert blocks(page + "<x-card>a</x-card><x-card><p>b</p></x-card>") == [
        "Sent today, if x=1.",
        "a",
        "b",
    ]


def test_exact_match_rate_on_held_out_layouts(spark, extractor):
    _, pages, expected = zip(
        *tuples(layouts.generate_pages(spark, 500, first_seed=10**6))
    )
    assert (
        np.mean(
            np.array(extraction.extract_page_texts(list(pages), extractor), object)
            == expected
        )
        > 0.93
    )


def test_handles_edge_case_pages(spark, extractor):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000
    nested_page = "<div>" * 20_000 + f"<article><p>{FIRST_PARAGRAPH}"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU_HTML}"),
        (4, "u", long_page),
        (5, "u", nested_page),
    ]
    rows.append((6, "u", "<a " * 50_000))
    result_df = extraction.extract_main_text(
        table(spark, rows + [(None, "u", FIRST_PARAGRAPH)] * 2, SCHEMA), extractor
    )
    expected = [
        (1, None, ""),
        (2, "u", ""),
        (3, "u", ""),
        (4, "u", "\n".join([FIRST_PARAGRAPH] * 20_000)),
        (5, "u", FIRST_PARAGRAPH),
    ]
    assert_same_rows(
        result_df,
        [
            *expected,
            (6, "u", ""),
            (None, "u", FIRST_PARAGRAPH),
            (None, "u", FIRST_PARAGRAPH),
        ],
    )
    assert "Exchange" not in physical_plan(result_df)
    assert extraction.extract_main_text(table(spark, [], SCHEMA), extractor).isEmpty()


def test_job_extracts_every_article(spark, larger_data_dir):
    def parse_article(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    pages = read_pandas_table(larger_data_dir, "pages").itertuples(index=False)
    expected = [
        (page_id, url, parse_article(page), len(parse_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(jobs.extract_main_text(spark, larger_data_dir), expected)


def test_generalizes_to_unseen_page_types(extractor):
    pages, articles = zip(*UNSEEN_PAGES.values())
    extracted = [
        text.split("\n")
        for text in extraction.extract_page_texts(list(pages), extractor)
    ]
    assert sum(
        blocks == article for blocks, article in zip(extracted, articles)
    ) >= 0.8 * len(pages)
    correct_chars = sum(
        len(block)
        for blocks, article in zip(extracted, articles)
        for block in blocks
        if block in article
    )
    assert all(
        correct_chars >= 0.95 * sum(len(block) for blocks in corpus for block in blocks)
        for corpus in (extracted, articles)
    )
