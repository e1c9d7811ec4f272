"""Tests for leaf block parsing, the CRF and main-text extraction on held-out pages. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketmill.errors import InsufficientDataError
from marketmill.llm.extraction.crf import ChainModel, NegativeLogLikelihood
from marketmill.llm.extraction.dom import parse_page
from marketmill.llm.extraction.features import NUM_EDGE_TYPES, Observations, observe
from marketmill.llm.extraction.main_text import (
    extract_main_text,
    label_by_markup,
    sample_pages,
    train_extractor,
)
from tests.llm.corpora import hypothesis_settings, random_text, with_clashing_columns
from tests.support.compare import assert_same_rows, collect_by_key, rows_of

LABELLED = "html string, main_text string"
PAGES = "page_id long, url string, html string"
PAGE_TEMPLATES = [
    "<header>{0}<nav>{menu}</nav></header><article>{main}</article><aside><p>{1}</aside><footer>{2}</footer>",
    "<div id=menu>{menu}</div><div class=post>{main}</div><div class=commentList><p>{0}<p>{1}</div><p class=legal>{2}",
    "<table><tr><td>{menu}<td><div>{main}</div></table><div><div><p>© {0}</div></div>",
]


def _make_labelled_page(seed: int, n_paragraphs: int | None = None) -> tuple[str, str]:
    rng = random.Random(seed)
    heading = random_text((seed, "heading"), 5)
    paragraphs = [
        random_text((seed, n), rng.randint(3, 90)) + "."
        for n in range(n_paragraphs or rng.randint(2, 7))
    ]
    blocks = [
        f"<h1>{heading}</h1>",
        *(f"<p>{paragraph}</p>" for paragraph in paragraphs),
    ]
    blocks.insert(
        rng.randint(1, len(blocks)),
        f"<div class=ad-box>{random_text((seed, 'advert'), 20)}</div>",
    )
    menu = "".join(
        f"<li><a href=/>{word}</a>" for word in random_text((seed, "menu"), 5).split()
    )
    body = rng.choice(PAGE_TEMPLATES).format(
        *(random_text((seed, -n), 12) for n in (1, 2, 3)),
        menu=menu,
        main="".join(blocks),
    )
    return f"<title>{heading}</title>{body}", "\n".join([heading, *paragraphs])


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(
        spark.createDataFrame(
            [*map(_make_labelled_page, range(150)), (None, None)], LABELLED
        ),
        120,
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f</p>g", ["a bc d", "e", "f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x41;&nbsp;&nbsp;x &unknown;",
            ["<p> &amp; éA x &unknown;"],
        ),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- c --><p>a<script>b</script>c',
            ["ac"],
        ),
        (
            "<div hidden><p>a</div><p style='display: none'>b<p>c<button>d</button><noscript><p>e</noscript>f",
            ["cf"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul></span></div><table><td>e<td>f<tr><th>g",
            list("abcdefg"),
        ),
        ("<![if old]>a<![strange]> 1 < 2", ["a 1 < 2"]),
    ],
)
def test_parse_page_extracts_leaf_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@hypothesis_settings
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a href> <li> <td> <svg> <h1> <b> </b> <div/> <![ <!-- &# < > x".split()
        )
    )
)
def test_arbitrary_markup_yields_features_for_every_block(parts):
    page = parse_page("".join(parts))
    features, edges = observe(page)
    assert len(features) == len(edges) == len(page.blocks)


def test_crf_likelihood_gradient_and_viterbi_match_brute_force():
    rng = np.random.default_rng(0)
    observations = Observations(
        [["a"], ["a", "b"], ["c"], ["b", "c"], ["a"]], [0, 1, 0, 3, 2]
    )
    for _ in range(10):
        parameters = rng.normal(size=3 + 4 * NUM_EDGE_TYPES)
        losses = {
            labels: NegativeLogLikelihood([observations], [labels])(parameters)[0]
            for labels in product([False, True], repeat=5)
        }
        assert np.exp(-np.array(list(losses.values()))).sum() == pytest.approx(1)
        model = ChainModel(
            dict(zip("abc", parameters.tolist())),
            parameters[3:].reshape(-1, 2, 2).tolist(),
        )
        assert tuple(model.viterbi(observations)) == min(losses, key=losses.get)

    loss_fn = NegativeLogLikelihood(
        [observations, Observations([["b"]], [0])],
        [[True, False, False, True, True], [True]],
    )
    steps = 1e-6 * np.eye(len(parameters))
    numerical_gradient = [
        (loss_fn(parameters + step)[0] - loss_fn(parameters - step)[0]) / 2e-6
        for step in steps
    ]
    assert loss_fn(parameters)[1] == pytest.approx(numerical_gradient, abs=1e-6)


def test_exact_match_rate_on_held_out_pages(spark, model):
    pages = {seed: _make_labelled_page(seed) for seed in range(1000, 1200)}
    pages_df = spark.createDataFrame(
        [(seed, "u", html) for seed, (html, _) in pages.items()], PAGES
    )
    actual = collect_by_key(extract_main_text(pages_df, model), "page_id", "text")
    assert sum(
        actual[seed] == main_text for seed, (_, main_text) in pages.items()
    ) >= 0.97 * len(pages)


def test_article_wrapper_is_not_treated_as_form_or_sidebar():
    html, _ = _make_labelled_page(1, n_paragraphs=5)
    plain, wrapped = (
        observe(parse_page(opening_tag + html))
        for opening_tag in ("<div>", "<form class=content-sidebar-wrap>")
    )
    for expected, actual in zip(plain.features, wrapped.features):
        assert {name for name in expected if name.startswith("role")} == {
            name for name in actual if name.startswith("role")
        }


def test_handles_empty_long_and_deeply_nested_pages(spark, model):
    long_html, long_text = _make_labelled_page(1, n_paragraphs=5000)
    nested_text = f"\N{ROCKET} {random_text(0, 50)}."
    pages = [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home</a></nav>", ""),
        (long_html, long_text),
    ] * 2
    pages.append(("<article>" + "<div><b>" * 20_000 + f"<p>{nested_text}", nested_text))
    pages_df = with_clashing_columns(
        spark.createDataFrame([(None, None, html) for html, _ in pages], PAGES)
    )
    result_df = extract_main_text(pages_df.withColumn("text", pages_df.html), model)
    assert_same_rows(
        rows_of(result_df), [(None, None, text, len(text)) for _, text in pages]
    )
    assert extract_main_text(pages_df.limit(0), model).count() == 0


def test_label_by_markup_only_labels_pages_with_article_markup(spark):
    article_html = "<p>a<article><header><h1>b</h1><p>c</header><p>d<aside>e</aside><div id=comments>f</div></article>"
    pages_df = spark.createDataFrame(
        [(article_html,), ("<p>a",), (None,)], "html string"
    )
    assert rows_of(label_by_markup(pages_df)) == [(article_html, "b\nd")]


def test_sample_pages_returns_distinct_pages_despite_duplicates(spark):
    pages_df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'copy' WHEN 1 THEN string(id) END AS html"
    )
    assert len(set(rows_of(sample_pages(pages_df, 40)))) == 40
    assert sample_pages(pages_df, 5000).count() == 3001


def test_training_without_text_raises(spark):
    with pytest.raises(InsufficientDataError):
        train_extractor(spark.createDataFrame([("<p>", "")], LABELLED))
