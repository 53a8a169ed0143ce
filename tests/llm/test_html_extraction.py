"""Test HTML block parsing, LSTM gradients and main-text extraction from unseen layouts."""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pytest

from sparkathlon.llm import lstm
from sparkathlon.llm.html_blocks import parse_blocks
from sparkathlon.llm.html_extraction import (
    extract_main_text,
    fit_labeller,
    predict_main_texts,
)
from sparkathlon.llm.queries import read_corpus
from tests.llm.corpora import prose, read_test_table, get_test_tables_dir, table
from tests.support import assert_same_rows

# Synthetic page templates. {0} to {3} are the article's blocks, and {4} is long text outside the article.
MENU = "<ul><li><a href=/>Home<li><a href=/a>World<li><a href=/b>Sport</ul>"
LAYOUTS = {
    "semantic": f"<header><h1>Gazette</h1><nav>{MENU}</nav></header><main><article><h1>{{0}}</h1><p>{{1}}"
    "<aside>{4}</aside><h2>{2}</h2><p>{3}<footer>Filed under news</footer></article>"
    "<section id=comments><article><p>{4}</p><p>{4}</p></article></section></main><footer>{4}</footer>",
    "named": f'<div id=cookieNotice>{{4}}<button>OK</button></div><div class="topMenu">{MENU}</div>'
    '<div class="xq storyText"><h2>{0}</h2><p>{1}</p><div class="advertising">Buy a boat today</div>'
    '<ul><li>{2}</ul><p>{3}</p></div><div class="commentlist"><div><b>Ann</b><p>{4}</p></div></div>'
    "<div id=sidebar><p>{4}</p></div><div class=pageFooter>Imprint</div>",
    "nameless": f"<div class=a1>{MENU}</div><div class=b2><h1>{{0}}</h1><p>{{1}}</p><p>{{2}}</p><p>{{3}}</p></div>"
    f"<div class=c3><h3>More</h3>{MENU}</div><div class=d4>(c) Gazette</div>",
    "table": f"<table><tr><td>{MENU}<td><h1>{{0}}</h1><p>{{1}}<p>{{2}}<p>{{3}}</table>"
    "<form><p>Get our letter<input><button>Send</button></form>",
    "state classes": '<article class="post has-comments tag-social"><h1>{0}</h1><p>{1}<h2>{2}</h2><p>{3}</article>',
    "outweighed": f"<nav>{MENU}</nav><article><h1>{{0}}</h1><p>{{1}}<p>{{2}}<p>{{3}}</article>"
    "<div class=x7><h3>3 Comments</h3><p>{4} {4}<p>{4} {4}<p>{4} {4}</div>",
    "nameless comments": "<div><h1>{0}</h1><p>{1}<p>{2}<p>{3}</div><div class=k2><h2>Kommentare (2)</h2>"
    "<div><span>Ann</span><p>{4} {4}</div><div><span>Bo</span><p>{4} {4} {4}</div></div>",
    "misleading wrapper": f'<div class="layout sidebar-left"><header>{MENU}</header><main><h1>{{0}}</h1><p>{{1}}'
    "<h3>{2}</h3><p>{3}</main><aside><p>{4}</aside></div>",
    "manual": f"<div role=navigation>{MENU}</div><div role=main><section><h1>{{0}}</h1><p>{{1}}</p>"
    "<pre><code>{2}</code></pre><p>{3}</p></section></div><div role=contentinfo><p>{4}</div>",
    "blog": f'<header id=masthead>{MENU}</header><article class="hentry category-ads"><header class=entry-header>'
    "<h1>{0}</h1></header><div class=entry-content><p>{1}<blockquote>{2}</blockquote><p>{3}</div></article>"
    "<div id=comments><h2>One comment</h2><ol><li class=comment><p>{4}</ol></div>",
    "line breaks": f"<center>{MENU}</center><div><h2>{{0}}</h2>{{1}}<br><br>{{2}}<br><br>{{3}}</div>"
    "<div class=copyright>{4}</div>",
}


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_labeller(
        read_corpus(spark, get_test_tables_dir(), "pages"), sample_pages=60
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a<b>b</b> \n c<p>d<br>e", ["ab c", "d", "e"]),
        (
            '<title>t</title><script>var t="</p>";</script><style>p{}</style><!-- <p>x -->y',
            ["y"],
        ),
        (
            "<P title='a>b'>1 < 2 &amp;lt; &#x41;&eacute;</P></div></b>z",
            ["1 < 2 &lt; Aé", "z"],
        ),
        (
            '<p hidden>a<p style="display: none">b<p>c<svg><text>d</text></svg><svg/>e',
            ["ce"],
        ),
        ("<p>a &#" + "9" * 5_000 + ";<script>never closed", ["a �"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
        ("", []),
    ],
    ids=range(7),
)
def test_parses_text_blocks(html, texts):
    assert [block.text for block in parse_blocks(html)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in lstm.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(9, 3))
    lengths = np.array([2, 0, 4, 3])
    output_grads = rng.normal(size=9)
    weight_grads, input_grads = lstm.ForwardPass(weights, inputs, lengths).gradients(
        output_grads
    )
    for values, gradient in [
        *((weights[name], weight_grads[name]) for name in weights),
        (inputs, input_grads),
    ]:
        perturbation = rng.normal(size=values.shape) * 1e-7
        before = lstm.ForwardPass(weights, inputs, lengths).logits @ output_grads
        values += perturbation
        after = lstm.ForwardPass(weights, inputs, lengths).logits @ output_grads
        assert after - before == pytest.approx((gradient * perturbation).sum(), 1e-3)


def test_input_change_affects_all_logits_in_its_sequence_only():
    rng = np.random.default_rng(0)
    weights = lstm.init_weights(3, 2, rng)
    inputs = rng.normal(size=(9, 3))
    lengths = np.array([2, 5, 2])
    before = lstm.ForwardPass(weights, inputs, lengths).logits
    inputs[4] += 1
    assert np.flatnonzero(
        lstm.ForwardPass(weights, inputs, lengths).logits != before
    ).tolist() == [2, 3, 4, 5, 6]


def test_batched_forward_pass_matches_reference_bidirectional_lstm():
    rng = np.random.default_rng(0)
    weights = lstm.init_weights(3, 2, rng)
    inputs = rng.normal(size=(9, 3))

    def compute_hidden_states(direction: int, sequence: np.ndarray) -> list[np.ndarray]:
        hidden_states = [np.zeros(2)]
        cell_state = np.zeros(2)
        for x in sequence:
            gates = (
                x @ weights["input"][direction]
                + hidden_states[-1] @ weights["recurrent"][direction]
            )
            *gate_logits, candidate = np.split(gates + weights["bias"][direction, 0], 4)
            input_gate, forget_gate, output_gate = 1 / (
                1 + np.exp(-np.array(gate_logits))
            )
            cell_state = forget_gate * cell_state + input_gate * np.tanh(candidate)
            hidden_states.append(output_gate * np.tanh(cell_state))
        return hidden_states[1:]

    features = [
        np.hstack(
            [
                compute_hidden_states(0, sequence),
                compute_hidden_states(1, sequence[::-1])[::-1],
                sequence,
            ]
        )
        for sequence in np.split(inputs, [2, 7])
    ]
    expected_logits = (
        np.vstack(features) @ weights["output"][:-1] + weights["output"][-1]
    )
    assert lstm.ForwardPass(
        weights, inputs, np.array([2, 5, 2])
    ).logits == pytest.approx(expected_logits)


def test_stored_pages_match_reference(spark, labeller):
    def extract_article(html: str) -> str:
        parts = re.split(
            r"</?(?:h1|p|br)>",
            re.search(r"<article>(.*)</article>", html, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (" ".join(unescape(part.replace("<b>", "")).split()) for part in parts),
            )
        )

    extracted_df = extract_main_text(
        read_corpus(spark, get_test_tables_dir(), "pages"), labeller
    )
    expected_rows = [
        (page.page_id, extract_article(page.html))
        for page in read_test_table("pages").itertuples()
    ]
    assert_same_rows(extracted_df.select("page_id", "text"), expected_rows)


@pytest.mark.parametrize("name", LAYOUTS)
def test_unseen_layouts(labeller, name):
    word_counts = (6, 70, 5, 40, 60)
    articles = [
        [prose(seed + i, num_words) for i, num_words in enumerate(word_counts)]
        for seed in range(0, 50, 5)
    ]
    predictions = predict_main_texts(
        labeller, [LAYOUTS[name].format(*texts) for texts in articles]
    )
    assert predictions == ["\n".join(texts[:4]) for texts in articles]


def test_edge_case_pages(spark, labeller):
    paragraphs = [prose(seed, 30) for seed in range(3_000)]
    long_html = f"<nav>{MENU}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>Imprint</footer>"
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (3, f"<nav>{MENU}</nav>", None),
        (None, long_html, "old"),
        (None, long_html, "old"),
    ]
    extracted_df = extract_main_text(
        table(spark, rows, "page_id long, html string, text string"), labeller
    )
    expected_rows = [(1, ""), (2, ""), (3, ""), *[(None, "\n".join(paragraphs))] * 2]
    assert_same_rows(extracted_df.select("page_id", "text"), expected_rows)


def test_empty_input(spark):
    assert (
        extract_main_text(table(spark, [], "page_id long, html string")).collect() == []
    )
