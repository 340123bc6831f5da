"""Test conditional random field (CRF) decoding and training, and main text extraction across page layouts."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import collect_by_id, table, generate_text
from wardcast.llm.corpus import read_corpus_table
from wardcast.llm.crf import LinearChainCRF, compute_marginals
from wardcast.llm.html_blocks import extract_text_blocks, extract_block_features
from wardcast.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    extract_page_text,
)
from wardcast.llm.queries import page_main_texts

MENU = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
ARTICLE_TEXT = f"{generate_text(1, 60)}."

FULL_PAGE = f"""<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style></head><body class="has-sidebar">
<header><h1>Site name</h1></header><div id="cookie-notice"><p>{generate_text(2, 40)}.</p></div><nav><ul>{MENU}</ul></nav>
<div class="layout with-sidebar"><main><article><header><h1>The  head&shy;line</h1></header>
<p>Fish &amp; <b>chi</b>ps&#33;<br>Next\n line<script>var s = "<p>code</p>";</script>
<div class="ad-slot"><p>{generate_text(3, 30)}.</p></div><h2>Part</h2><ul><li>one<li><a href="/x">two</a></ul>
<p hidden>Unseen</p><p>{ARTICLE_TEXT}</p><form><label>Mail</label><button>Send</button></form>
<section id="comments"><article><p>{generate_text(4, 80)}.</p></article></section></article></main>
<aside><p>{generate_text(5, 50)}.</p></aside></div><footer>&copy; Site</footer></body></html>"""


def make_pages_df(spark, rows):
    return table(
        spark,
        rows,
        page_id=pa.int64(),
        url=pa.string(),
        html=pa.string(),
        main_text=pa.string(),
    )


@pytest.fixture(scope="module")
def model(spark, small_data):
    return fit_extractor(read_corpus_table(spark, small_data, "pages"))


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=6)
    transitions = rng.normal(size=(2, 2))
    labellings = np.array(list(product((0, 1), repeat=6)))
    weights = np.exp(
        [
            scores @ labels + sum(transitions[edge] for edge in pairwise(labels))
            for labels in labellings
        ]
    )
    crf = LinearChainCRF(dict(zip("abcdef", scores.tolist())), transitions.tolist())
    assert crf.decode("abcdef") == labellings[weights.argmax()].tolist()
    marginals, transition_counts = compute_marginals(
        np.append(scores, [9, 9])[None], np.array([6]), transitions
    )
    assert marginals[0, :6] == pytest.approx(weights @ labellings / weights.sum())
    assert transition_counts[0, 1] == pytest.approx(
        weights @ (np.diff(labellings) == 1).sum(axis=1) / weights.sum()
    )


def test_extracts_all_corpus_articles_including_unseen_pages(spark, medium_data):
    actual = collect_by_id(page_main_texts(spark, medium_data))
    for page in pq.read_table(f"{medium_data}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual[page["page_id"]][1:] == (page["url"], expected, len(expected))


def test_removes_boilerplate_inside_and_outside_article(model):
    assert (
        extract_page_text(FULL_PAGE, model)
        == f"The head\xadline Fish & chips! Next line Part one two {ARTICLE_TEXT}"
    )


def test_extracts_article_without_semantic_tags(model):
    page = f"<div><ul>{MENU}</ul></div><div><h1>Title</h1><p>{ARTICLE_TEXT}</p><p>{ARTICLE_TEXT}</p></div><div>&copy; Site</div>"
    assert extract_page_text(page, model) == f"Title {ARTICLE_TEXT} {ARTICLE_TEXT}"


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="content-sidebar-wrap"><article>{title}{body}</article><div class="sidebar">{junk}</div></div>',
        '<div class="layout sidebar-left"><div class="post">{title}{body}</div><aside>{junk}</aside>',
        '<article class="post comments-open">{title}{body}</article><div id="comments">{junk}{junk}{junk}</div>',
        '<form id="page"><div id="nav"><a>Home</a></div><div id="content">{title}{body}</div></form>',
        '<div class="post"><div class="entry-header">{title}</div>{body}</div>',
        "<main><article>{title}{body}</article><section><h3>Readers say</h3>{junk}</section></main>",
        "<main>{title}<article>{body}</article></main>",
        '<article>{title}{body}<div id="disqus_thread">{junk}</div><div role="dialog">{junk}</div></article>',
        '<div id="content">{title}{body}</div><div>{junk}</div>',
        '<div class="sidebar"><h1>About</h1>{junk}{junk}{junk}</div><article>{title}{body}</article>',
        '<table><tr><td><a href="/">Home</a><br><a href="/x">More</a></td><td>{title}{body}</td></tr></table>',
    ],
)
def test_extracts_article_from_unseen_layouts(model, layout):
    page = layout.format(
        title="<h1>Title</h1>",
        body=f"<p>{ARTICLE_TEXT}</p>",
        junk=f"<p>{generate_text(6, 40)}.</p>",
    )
    assert extract_page_text(page, model) == f"Title {ARTICLE_TEXT}"


def test_extracts_text_from_plain_divs_and_returns_empty_for_boilerplate_only(model):
    assert (
        extract_page_text(
            f"<div><a>Home</a> <a>More</a></div><div>{ARTICLE_TEXT}</div><div>&copy; Site</div>",
            model,
        )
        == ARTICLE_TEXT
    )
    assert (
        extract_page_text(
            f'<div id="header"><h1>Site</h1>Motto.</div><div class="sidebar">{ARTICLE_TEXT}</div>',
            model,
        )
        == ""
    )


def test_learns_non_semantic_layout_from_labelled_pages(spark):
    def make_page(page_id):
        article = f"{generate_text(page_id, 30)}."
        markup = f"<p>{generate_text(500 + page_id, 30)}.</p><table><tr><td>{article}<td>{article}</table><p>Bye now.</p>"
        return page_id, "", markup, f"{article} {article}"

    trained_model = fit_extractor(
        make_pages_df(spark, [make_page(page_id) for page_id in range(1, 60)])
    )
    assert extract_page_text(make_page(99)[2], trained_model) == make_page(99)[3]


TAGS = [
    "h1",
    "p",
    "li",
    "a",
    "form",
    "article",
    "main",
    "div class=sidebar",
    "span class=ad",
    "div id=post",
]


# Intentionally malformed HTML: tags open and close in arbitrary order.
@given(
    st.lists(
        st.sampled_from(
            [
                "x",
                "y ",
                *(f"<{tag}>" for tag in TAGS),
                *(f"</{tag.split()[0]}>" for tag in TAGS),
            ]
        )
    )
)
def test_blocks_preserve_all_text_in_order_for_malformed_html(fragments):
    blocks = extract_text_blocks("".join(fragments))
    assert len(extract_block_features(blocks)) == len(blocks)
    visible_text = "".join(fragment for fragment in fragments if fragment[0] != "<")
    assert "".join(block.text for block in blocks).replace(
        " ", ""
    ) == visible_text.replace(" ", "")


def test_handles_edge_case_pages(spark, model):
    # Intentionally malformed HTML.
    expected = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "Just some words.": "Just some words.",
        "<article><![bogus]><p>a < b</i></div> <!-- open": "a < b",
        f"<article>{'<div><b>' * 20_000}deep": "deep",
        f"<article>{f'<p>{ARTICLE_TEXT}' * 3000}": " ".join([ARTICLE_TEXT] * 3000),
    }
    rows = [(n, None, markup, None) for n, markup in enumerate(expected)]
    extracted_df = extract_main_text(
        make_pages_df(spark, [*rows, rows[0], (None, None, "", None)]), model
    )
    assert [row.text for row in extracted_df.orderBy("page_id").collect()] == [
        "",
        "",
        *expected.values(),
    ]


def test_empty_training_data_falls_back_to_prior(spark):
    prior_model = fit_extractor(make_pages_df(spark, []))
    assert extract_main_text(make_pages_df(spark, []), prior_model).count() == 0
    assert extract_page_text(FULL_PAGE, prior_model).endswith(f"two {ARTICLE_TEXT}")
