"""Test HTML parsing, the CRF against brute-force enumeration, and text extraction from held-out pages."""

import math
import random
from itertools import pairwise, product

import numpy as np
import pytest

from runledger.llm.html.blocks import parse_page
from runledger.llm.html.crf import CrfLoss, LinearChainCrf
from runledger.llm.html.extract import extract_main_text, fit_extractor, main_text
from runledger.llm.reports import extract_page_texts
from tests.compare import get_physical_plan, sorted_rows
from tests.llm.samples import prose, with_clashing_columns
from tests.samples import frame

LABELLED_SCHEMA = "html string, main_text string"
PAGES_SCHEMA = "page_id long, url string, html string"


def line(seed, num_words):
    return " ".join(prose(seed, num_words).split())


def labelled_page(seed):
    """Return a synthetic HTML page and its expected main text."""
    rng = random.Random(seed)
    title, *paragraphs = (
        line((seed, i), rng.choice([3, 20, 60])) for i in range(rng.randint(2, 6))
    )
    boilerplate = [
        f'<nav><ul><li><a href="/">{line(seed, 1)}</a><li><a href="/b">{line(seed, 2)}</a></ul></nav>',
        f'<div class="ad-slot">{line(seed, 12)}</div>',
        f"<aside><h3>{line(seed, 4)}</h3><p>{line(seed, 30)}</p></aside>",
        f'<section id="userComments"><p>{line(seed, 70)}<p>{line(seed, 25)}</section>',
        f"<footer>&copy; {line(seed, 6)}</footer>",
    ]
    inline_boilerplate = rng.choice(["", *boilerplate[1:3]])
    body = f"<h1>{title}</h1><p>{paragraphs[0]}</p>{inline_boilerplate}" + "".join(
        f"<p>{text}</p>" for text in paragraphs[1:]
    )
    parts = [
        *boilerplate,
        rng.choice(["<article>{}</article>", '<div class="story">{}</div>']).format(
            body
        ),
    ]
    return "".join(rng.sample(parts, len(parts))), "\n\n".join([title, *paragraphs])


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(
        frame(
            LABELLED_SCHEMA,
            [*map(labelled_page, range(60)), (None, "x"), ("<p>x", None), ("", "")],
        )
    )


# The markup is synthetic and intentionally malformed.
@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>one\n <b>tw</b>o<br>three<P>four</p>five",
            ["one two three", "four", "five"],
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x41;&nbsp;&bogus; 1 < 2 <3",
            ["<b> &amp; éA &bogus; 1 < 2 <3"],
        ),
        (
            '<title>t</title><script>var a="</p><p>x";</SCRIPT ><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<!DOCTYPE html><?xml?><div title='a>b' x=\"<p>\">a</span></li>b</div>",
            ["ab"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul><table><tr><td>e<td>f<tr><td>g",
            list("abcdefg"),
        ),
        (
            "<p>a<svg/>b<button>press</button><select><option>x</select></p><p>&nbsp;</p>",
            ["ab"],
        ),
        ("<p>cut <a href=", ["cut"]),
        ("<p>cut<script>alert(", ["cut"]),
        ("<p>cut<!-- never closed", ["cut"]),
        (f"a&#{'9' * 5000};b", ["a�b"]),
        ("", []),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_pages_into_leaf_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_blocks_track_container_and_link_density():
    first, second = parse_page("<article><p><b>abc<a>d</a><br><p>e</article>").blocks
    assert (first.link_share, second.link_share) == (0.25, 0)
    assert (
        first.element.box.parent is second.element.box.parent
        and second.element.parent.tag == "article"
    )


def score_labels(model, chain, labels):
    emission_score = sum(
        model.weights[name]
        for features, label in zip(chain, labels)
        if label
        for name in features
    )
    return emission_score + sum(
        model.transitions[previous][current] for previous, current in pairwise(labels)
    )


@pytest.mark.parametrize("seed", range(5))
def test_crf_decoding_and_likelihood_match_brute_force(seed):
    rng = random.Random(seed)
    np_rng = np.random.default_rng(seed)
    chains = [
        [rng.sample("abcd", rng.randrange(4)) for _ in range(length)]
        for length in (7, 0, 1, 4)
    ]
    labels = [[rng.random() < 0.5 for _ in chain] for chain in chains]
    crf_loss = CrfLoss(chains, labels)
    parameters = [np_rng.normal(size=len(crf_loss.names)), np_rng.normal(size=(2, 2))]
    model = LinearChainCrf(
        dict(zip(crf_loss.names, parameters[0].tolist())), parameters[1].tolist()
    )

    expected_loss = 0
    for chain, true_labels in zip(chains, labels):
        scores = {
            path: score_labels(model, chain, path)
            for path in product([False, True], repeat=len(chain))
        }
        assert score_labels(model, chain, model.decode(chain)) == pytest.approx(
            max(scores.values())
        )
        expected_loss += (
            math.log(sum(map(math.exp, scores.values()))) - scores[tuple(true_labels)]
        )
    loss, gradients = crf_loss.loss_and_gradient(*parameters)
    assert loss == pytest.approx(expected_loss)

    perturbations = [np_rng.normal(0, 1e-7, values.shape) for values in parameters]
    perturbed_loss, _ = crf_loss.loss_and_gradient(
        *map(np.add, parameters, perturbations)
    )
    assert perturbed_loss - loss == pytest.approx(
        sum(map(np.vdot, gradients, perturbations)), rel=1e-3
    )


def test_extracts_main_text_from_held_out_pages(model):
    pages = [labelled_page(seed) for seed in range(1000, 1100)]
    assert sum(main_text(html, model) == article for html, article in pages) >= 98


def test_handles_edge_case_rows_and_large_pages(model):
    html, article = labelled_page(7)
    paragraphs = [line(i % 50, 20) for i in range(20_000)]
    large_html = "<div>" * 20_000 + "<article><p>" + "<p>".join(paragraphs)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", html),
        (None, "u", html),
        (3, "u", large_html),
    ]
    extracted_df = extract_main_text(
        with_clashing_columns(frame(PAGES_SCHEMA, rows)).withColumnRenamed(
            "score", "text"
        ),
        model,
    )
    expected = [
        (None, article),
        (None, article),
        (1, ""),
        (2, ""),
        (3, "\n\n".join(paragraphs)),
    ]
    assert sorted_rows(extracted_df.select("page_id", "text")) == expected
    assert "Exchange" not in get_physical_plan(
        extract_main_text(frame(PAGES_SCHEMA, rows[:4]), model)
    )
    assert extract_main_text(frame(PAGES_SCHEMA, []), model).isEmpty()


def test_returns_empty_text_without_labelled_pages(spark):
    assert sorted_rows(
        extract_page_texts(
            frame(PAGES_SCHEMA, [(1, "u", "<p>text")]), frame(LABELLED_SCHEMA, [])
        )
    ) == [(1, "u", "", 0)]
