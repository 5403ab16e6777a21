"""Tests that CRF message passing matches brute-force enumeration and extraction generalizes to unseen layouts."""

import html
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendcast.llm import extraction, queries
from spendcast.llm.dom import parse_page
from spendcast.llm.tree_crf import TreeCRF, TreeBatch
from spendcast.sources.datasets import read_table
from tests.llm.corpora import to_multiset, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic page layouts. Only the headline and the body are main text.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1>{menu}</header><main><article>{head}{body}<aside><p>{other}</p></aside>"
    "<div class='share-bar'>{short}</div><footer>{short}</footer></article><section id=comments>{comments}</section>"
    "</main><form><label>{short}</label><button>Go</button></form><footer>© {short}</footer>",
    "named": "<div id=page class=has-sidebar><div class=topNav>{menu}</div><div class=cookie-notice><p>{other}</div>"
    "<div class=post>{head}<div class=entry-content>{body}<div class=ad-slot>{short}</div></div></div>"
    "<div class=sidebar><p>{other}</p>{menu}</div><div class=comment-list>{comments}</div></div>",
    "in one form": "<form id=page><div role=navigation>{menu}</div><article><header>{head}</header>{body}</article>"
    "<div><p>{short}</p></div></form>",
    "links in the article": "<article>{head}{menu}{body}<div><span class=ad>{short}</span></div></article>",
    "bare": "<div>{menu}</div><div><div>{head}{body}</div><div><h3>More</h3>{menu}</div></div><div>© {short}</div>",
    "meaningless names": "<div class=a>{menu}</div><div class=b><p>{other}</div><div class=c><div class=d>{head}{body}"
    "</div><div class=e><h3>Said</h3>{remarks}</div></div><div class=f><p>{other}</div><div class=g>{short}</div>",
    "sections": "<div>{menu}</div><div><section>{head}<p>{opening}</section><section>{rest}</section></div>",
    "table": "<table><tr><td colspan=2>{menu}<tr><td>{menu}<td>{head}{body}<tr><td>Copyright {short}</table>",
}
HTML_FRAGMENTS = [
    *"<>&#/![-;'= x9",
    *"<p> </p> <li> <td> <tr> <a> <article> <h1> <nav> <svg> </div>".split(),
    "<p hidden>",
]


def generate_page(layout, seed):
    """Return the HTML of a synthetic page and its expected main text."""
    rng = random.Random(seed)
    blocks = [
        generate_text((seed, i), rng.choice((2, 15, 40, 90)))
        for i in range(rng.randint(4, 9))
    ]
    blocks += [generate_text((seed, "last"), 60)]
    wrappers = [
        "<p>{}</p>",
        "<p><i>{}",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote>{}</blockquote>",
    ]
    body = [
        rng.choices(wrappers, (6, 2, 1, 1, 1))[0].format(block) for block in blocks[1:]
    ]
    comments = [generate_text((seed, i, "said"), 50) for i in range(rng.randint(0, 30))]
    parts = {
        "head": f"<h1>{blocks[0]}</h1>",
        "body": "".join(body),
        "opening": blocks[1],
        "rest": "".join(body[1:]),
        "menu": f"<ul>{''.join(f'<li><a href=/{n}>{generate_text((seed, -n), 2)}</a>' for n in range(6))}</ul>",
        "comments": "".join(f"<article><p>{text}</article>" for text in comments),
        "remarks": "".join(
            f"<div class=h><b>someone</b><p>{text}</div>" for text in comments
        ),
        "other": generate_text((seed, "other"), 40),
        "short": generate_text((seed, "short"), 6),
    }
    return (
        f"<html><head><title>x</title></head><body>{layout.format(**parts)}</body></html>",
        " ".join(blocks),
    )


def extraction_accuracy(layout, model):
    pages, texts = zip(*(generate_page(layout, seed) for seed in range(1000, 1040)))
    return np.mean(
        [
            predicted == text
            for (predicted, _), text in zip(
                extraction.predict_main_texts(pages, model), texts
            )
        ]
    )


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return extraction.train_extractor(read_table(spark, corpus_dir, "pages"))


def test_marginals_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    parents = [-1, 0, 1, 1, 0, -1, -1, 6]
    trees = TreeBatch.joining(
        np.array([-1, 0, 1, 1, 0, -1, -1, 0]), np.array([5, 1, 2])
    )
    features = rng.normal(size=(8, 4))
    model = TreeCRF(rng.normal(size=(7, 3)))

    def count_features(states):
        transitions = np.zeros((3, 3))
        for child, parent in enumerate(parents):
            transitions[states[parent], states[child]] += parent >= 0
        return np.vstack([features.T @ np.eye(3)[states], transitions])

    labellings = np.array(list(itertools.product(range(3), repeat=8)))
    feature_counts = np.array([count_features(states) for states in labellings])
    probs = np.exp((feature_counts * model.weights).sum(axis=(1, 2)))
    probs /= probs.sum()
    assert model.marginals(trees, features)[0] == pytest.approx(
        np.tensordot(probs, np.eye(3)[labellings], 1)
    )
    expected_counts = np.tensordot(probs, feature_counts, 1)
    assert model.gradient(trees, features, labellings[777]) == pytest.approx(
        feature_counts[777] - expected_counts
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a<b>b</b>c<br>d\n\t e<p>&lt;f&gt; &amp;amp; &#233;&#xE9;&nbsp;g",
            ["abc d e", "<f> &amp; éé g"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p hidden>no<p>yes</div></i>',
            ["yes"],
        ),
        (
            "<div>before<p>inside</p>after<hr>below</div>",
            ["before", "inside", "after", "below"],
        ),
        (
            "<p>a<noscript><p>no</p></noscript>b<svg><title>no</title><path/></svg>",
            ["ab"],
        ),
        (
            "<ul><li>a<ul><li>b<li>c</ul>d<li>e</ul><![if ie]><![odd]>1 < 2",
            ["a", "b", "c", "d", "e", "1 < 2"],
        ),
    ],
)
def test_parses_malformed_html_like_a_browser(markup, blocks):
    assert [node.text for node in parse_page(markup) if node.text] == blocks


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_arbitrary_malformed_html(fragments):
    ((text, confidence),) = extraction.predict_main_texts(
        ["".join(fragments)], extraction.PRIOR_MODEL
    )
    assert text == " ".join(text.split()) and 0.5 <= confidence <= 1


def test_page_texts_query_returns_article_text(spark, corpus_dir):
    expected = []
    for row in read_table(spark, corpus_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row.page_id, row.url, text, len(text)))
    assert to_multiset(
        queries.page_texts(spark, corpus_dir).drop("confidence")
    ) == to_multiset(expected)


@pytest.mark.parametrize("name", LAYOUTS)
def test_generalizes_to_unseen_layouts(model, name):
    assert extraction_accuracy(LAYOUTS[name], model) >= 0.95


@pytest.mark.parametrize(
    "layout",
    [
        "<div class='layout has-sidebar'><div class=entry><p>{0}</div><div class=sidebar><p>{1}</div></div>",
        "<article class='post category-legal tag-social comments-open'><p>{0}</article><aside><p>{1}</aside>",
        "<div class=withHeader><div role=main><p>{0}</div><div role=complementary><p>{1}</div></div>",
        "<form id=page><div id=menu><a href=/>Home</a></div><div id=content><p>{0}</div><footer>{1}</footer></form>",
        "<article><p>{0}</article><form><div class=content><p>{1} {1} {1}</div></form>",
    ],
)
def test_extracts_article_without_headline_from_misleading_wrappers(model, layout):
    ((text, _),) = extraction.predict_main_texts(
        [layout.format(generate_text("article", 70), generate_text("other", 40))], model
    )
    assert text == generate_text("article", 70)


def test_trains_on_labelled_pages_without_prior(frame):
    zero_model = TreeCRF(np.zeros_like(extraction.PRIOR_MODEL.weights))
    labelled_pages = [
        generate_page(layout, seed) for layout in LAYOUTS.values() for seed in range(20)
    ]
    trained_model = extraction.train_extractor(
        frame(labelled_pages, "html string, main string"), "main", prior=zero_model
    )
    assert (
        max(extraction_accuracy(layout, zero_model) for layout in LAYOUTS.values()) == 0
    )
    assert (
        min(extraction_accuracy(layout, trained_model) for layout in LAYOUTS.values())
        >= 0.95
    )


def test_handles_edge_case_pages_and_empty_table(frame):
    long_text = generate_text("long", 60_000)
    cases = [
        ((1, None, None), ""),
        ((2, "u", ""), ""),
        ((None, "u", "just words"), "just words"),
        *[((3, "u", "<nav><a href=/>Home</a></nav><footer>© nobody</footer>"), "")] * 2,
        ((4, "u", "<div>" * 1500 + "<p>deep down"), "deep down"),
        ((5, "u", "<article><p>" + long_text.replace(". ", ".<p>")), long_text),
        ((6, "u", "<article>&#" + "9" * 5000 + ";"), "\ufffd"),
    ]
    pages = with_conflicting_columns(frame([row for row, _ in cases], PAGES_SCHEMA))
    extracted_df = extraction.extract_main_text(
        pages, extraction.train_extractor(pages)
    )
    assert to_multiset(extracted_df.drop("confidence")) == to_multiset(
        (*row[:2], text) for row, text in cases
    )
    untrained_model = extraction.train_extractor(frame([], PAGES_SCHEMA))
    assert np.array_equal(untrained_model.weights, extraction.PRIOR_MODEL.weights)
    assert (
        extraction.extract_main_text(frame([], PAGES_SCHEMA), untrained_model).collect()
        == []
    )
