"""Tests that the block labeller extracts the article from unseen pages. All pages are synthetic."""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import get_physical_plan, with_conflicting_columns
from tillscope.llm.lstm import SequenceLabeller
from tillscope.llm.main_text import fit_labeller, extract_main_texts, with_main_text
from tillscope.llm.page_blocks import parse_blocks
from tillscope.llm.tables import read_table

TITLE = "Otters return to the lower valley"
PARAGRAPHS = [
    "After forty years away, otters have been seen again on the river below the old mill, where "
    "volunteers spent three winters clearing the banks and counting tracks.",
    "Nobody expected it.",
    "The water is cleaner than at any time since records began, and the fish have followed. A "
    "survey in the spring will show whether the animals have come to stay.",
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/a">About us</a></ul>'
READER_COMMENT = "I walked there last Sunday and saw nothing but ducks, though I did enjoy the story a lot."

LAYOUTS = {
    "semantic tags": f"""<header><h1>Valley Post</h1><nav>{LINKS}</nav></header><main><article>
        <header><h1>{TITLE}</h1></header>{BODY}<footer>Filed under nature</footer></article>
        <section id="comments"><h2>Replies</h2><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><h3>About</h3><p>{READER_COMMENT}</p></aside><footer>&copy; Valley Post</footer>""",
    "class names": f"""<body class="has-sidebar"><div class="cookieBanner">We use cookies.</div>
        <div id="top-menu">{LINKS}</div><div class="wrap with-sidebar"><div class="entry-content">
        <h1>{TITLE}</h1>{BODY}</div><div class="sidebar"><p>{READER_COMMENT}</p>{LINKS}</div></div>
        <div class="comment-list"><div class="comment-body"><p>{READER_COMMENT}</p></div></div>""",
    "furniture inside the article": f"""<article><h1>{TITLE}</h1><div class="share">{LINKS}</div>
        <div class="ad">Boots for wet weather, now at half price.</div>{BODY}
        <form><p>Get our weekly letter.</p><input><button>Send</button></form></article>""",
    "no hints": f"""<div>{LINKS}</div><div><div><h1>{TITLE}</h1>{BODY}</div>
        <div><h3>More</h3>{LINKS}</div></div><div>&copy; Valley Post. All rights reserved.</div>""",
    "a table": f"""<table><tr><td colspan=3><b>Valley Post</b><tr><td>{LINKS}<td><h1>{TITLE}</h1>
        {BODY}<td><p>Boots for wet weather, now at half price. <a href="/b">Shop</a></p>{LINKS}
        <tr><td colspan=3>Valley Post, Mill Lane. All rights reserved.</table>""",
    "unmarked comments": f"""<div id="a">{LINKS}</div><div class="x2"><h1>{TITLE}</h1>{BODY}</div>
        <div class="x3"><h3>Replies</h3>{f"<div><b>Sam</b><p>{READER_COMMENT}</p></div>" * 6}</div>""",
    "names run together": f"""<div id="topnav">Home News</div><div id="maincontent"><h2>{TITLE}</h2>
        {"<br><br>".join(PARAGRAPHS)}<ol class="commentlist"><li>{READER_COMMENT}</ol></div>""",
    "nothing but the article": f"<html><body><h1>{TITLE}</h1>{BODY}</body></html>",
}


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return fit_labeller(read_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(labeller, layout):
    assert extract_main_texts([LAYOUTS[layout]], labeller) == [
        "\n".join([TITLE, *PARAGRAPHS])
    ]


def test_extracts_exact_article_from_held_out_pages(spark, labeller, large_dir):
    def get_article_text(page: str) -> str:
        article_html = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    pages = collect_rows(
        pq.read_table(f"{large_dir}/pages.parquet", columns=["page_id", "html"])
    )
    extracted_df = with_main_text(read_table(spark, large_dir, "pages"), labeller)
    assert_rows_equal(
        extracted_df.select("page_id", "text"),
        [(n, get_article_text(page)) for n, page in pages],
    )


def test_handles_edge_case_pages(table, labeller):
    # Synthetic, deliberately malformed markup.
    cases = [
        (None, ""),
        ("", ""),
        (
            f"<nav>{LINKS}</nav><script>var p = '<p>no</p>'</script><![nonsense[ ]]></div>",
            "",
        ),
        ("<article><p>Short.", "Short."),
        ("<article>" + "<div><b>" * 5000 + BODY, "\n".join(PARAGRAPHS)),
        (
            f"<article>{BODY * 2000}</article><footer>End</footer>",
            "\n".join(PARAGRAPHS * 2000),
        ),
    ]
    pages_df = with_conflicting_columns(
        table("pages", [(None, None, page) for page, _ in cases] * 2)
    )
    extracted_df = with_main_text(pages_df, labeller)
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert [row.text for row in extracted_df.collect()] == [
        text for _, text in cases
    ] * 2


def test_parse_blocks_decodes_entities_and_normalizes_text():
    page = """<title>No</title><p> a&amp;b\n\t&#233;&lt;i&gt; <b>bo</b>ld<!-- no --><p>two<br>three
        <span hidden>no</span><style>p {}</style><table><tr><td>x<td>y</table>tail"""
    expected = ["a&b é<i> bold", "two", "three", "x", "y", "tail"]
    assert [block.text for block in parse_blocks(page)] == expected


@pytest.fixture
def network():
    base_model = SequenceLabeller.untrained(3, embedding=4, hidden=2)
    random = np.random.default_rng(0)
    return SequenceLabeller(
        {k: random.normal(size=w.shape) for k, w in base_model.weights.items()}
    )


def test_gradients_match_finite_differences(network):
    random = np.random.default_rng(1)
    lengths = np.array([2, 0, 5, 1])
    features = random.normal(size=(8, 3))
    labels = random.random(8) < 0.5

    def compute_loss() -> float:
        probabilities = network.chances(features, lengths)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in network.slopes(features, lengths, labels).items():
        loss_before = compute_loss()
        perturbation = random.normal(size=gradient.shape) * 1e-7
        network.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=0
        )


def test_context_is_bidirectional_and_does_not_leak_between_sequences(network):
    features = np.random.default_rng(1).normal(size=(8, 3))
    lengths = np.array([2, 3, 3])
    baseline = network.chances(features, lengths)
    features[3] += 1
    assert np.flatnonzero(network.chances(features, lengths) != baseline).tolist() == [
        2,
        3,
        4,
    ]
