"""Tests for HTML main text extraction. All pages defined here are synthetic."""

from __future__ import annotations

import html
import itertools
import random
import re

import pytest
from pyspark.sql.functions import avg, col, regexp_replace

from stockflow.llm.block_classifier import PRIOR_WEIGHTS, train_block_weights
from stockflow.llm.extraction import extract_main_text, minimum_cut
from stockflow.llm.queries import html_extraction
from stockflow.sources.tables import read_with_inferred_schema
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import collect_column, make_df, rows

ONE, TWO, NOISE = (generate_text(seed, 40) + "." for seed in range(3))
LINKS = "<ul><li><a href=/>Home</a><li><a href='/a>b'>About us</a></ul>"
BOTH_PARAGRAPHS = f"{ONE}\n\n{TWO}"

PAGES = {
    "null": (None, ""),
    "empty": ("", ""),
    "only boilerplate": (f"<nav>{LINKS}</nav><footer>{NOISE}</footer>", ""),
    "no markup": (ONE, ONE),
    "one short paragraph": ("<p>Hello</p>", "Hello"),
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1></header><p>{ONE}"
        f"<aside>{NOISE}</aside><div class='inline-ad'>{NOISE}</div><p>{TWO}<footer>{NOISE}</footer></article>"
        f"<section id=comments><article><p>{NOISE}</article></section><form>{NOISE}</form></main>",
        f"Title\n\n{BOTH_PARAGRAPHS}",
    ),
    "named boxes": (
        f"<div class=siteHeader>{NOISE}</div><div id='cookie-notice'>{NOISE}</div><div class='post has-comments'>"
        f"<p>{ONE}</p><p>Yes</p><p>{TWO}</p></div><div class=sidebar><div class=content>{NOISE}</div></div>",
        f"{ONE}\n\nYes\n\n{TWO}",
    ),
    "no hints": (
        f"<div>{LINKS}</div><div><h2>Heading</h2><p>{ONE}</p><p>A short line</p><p>{TWO}</p></div>"
        f"<div>{LINKS}<p>Follow us.</p>{LINKS}</div><div>&copy; 2020 {generate_text(4, 12)}.</div>",
        f"Heading\n\n{ONE}\n\nA short line\n\n{TWO}",
    ),
    "a sentence beside the bulk": (
        f"<div>{NOISE[-60:]}</div><div><p>{ONE}<p>{TWO}</div><div>&copy; 2020</div>",
        BOTH_PARAGRAPHS,
    ),
    "unmarked sections": (
        f"<div><p>{ONE}<p>{TWO}<p>{ONE}</div><div><p>{TWO}</div>",
        f"{BOTH_PARAGRAPHS}\n\n{BOTH_PARAGRAPHS}",
    ),
    "article among other text": (
        f"<main><article><p>{ONE}</article><div><p>{NOISE}</div></main>",
        ONE,
    ),
    "teasers as articles": (
        f"<div><p>{ONE}<p>{TWO}</div><article><a href=x>Read next</a> today</article>",
        BOTH_PARAGRAPHS,
    ),
    "table layout": (
        f"<table><tr><td>{LINKS}<td><P>{ONE}<P>{TWO}<tr><td><a href=x>Imprint</a></table>",
        BOTH_PARAGRAPHS,
    ),
    "wrapped in a form": (
        f"<form>{LINKS}<h1>Title</h1><p>{ONE}</p><div class=sidebar>{NOISE}</div></form>",
        f"Title\n\n{ONE}",
    ),
    "unseen text": (
        f"<title>{NOISE}</title><article><script>x='</p>{NOISE}'</script><style>p{{}}</style><!-- <p>{NOISE} -->"
        f"<p>{ONE}<button>Share</button><p hidden>{NOISE}<p style='display: none'>{NOISE}</article>",
        ONE,
    ),
    "references and space": (
        "<article><p> a &lt;b&gt; &amp;amp;\n\t&#233;&nbsp;<b>x</b>y<br>1 < 2 </p></article>",
        "a <b> &amp; é xy 1 < 2",
    ),
    "broken markup": (
        f"</div><article><p><b>{ONE}<br><p>{TWO}</i></article><div class='cut",
        BOTH_PARAGRAPHS,
    ),
    "deep": ("<div>" * 20_000 + ONE, ONE),
    "long": (
        f"<article>{f'<p>{ONE}<div class=ad>x</div>' * 20_000}</article>",
        "\n\n".join([ONE] * 20_000),
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = make_df(
        spark,
        "name STRING, html STRING, text INT",
        *((name, page, 1) for name, (page, _) in PAGES.items()),
    )
    return dict(
        rows(extract_main_text(with_conflicting_columns(pages)).select("name", "text"))
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert extracted[name] == PAGES[name][1]


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    assert collect_column(
        extract_main_text(make_df(spark, "html STRING", [ONE], [ONE])), "text"
    ) == [ONE, ONE]
    assert extract_main_text(make_df(spark, "html STRING")).isEmpty()


def test_minimum_cut_minimizes_cost_and_labels_ties_as_boilerplate():
    rng = random.Random(1)
    for _ in range(300):
        node_scores = [rng.randint(-5, 5) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 4)) for _ in range(9)]

        def compute_cost(content_nodes):
            unary_cost = sum(
                abs(score)
                for node, score in enumerate(node_scores)
                if (score > 0) != (node in content_nodes)
            )
            return unary_cost + sum(
                weight
                for src, dst, weight in edges
                if (src in content_nodes) != (dst in content_nodes)
            )

        candidates = (
            set(nodes)
            for size in range(8)
            for nodes in itertools.combinations(range(7), size)
        )
        assert minimum_cut(node_scores, edges) == min(candidates, key=compute_cost)


def test_extracts_article_element_blocks_from_sample_pages(spark, small_dir):
    actual = html_extraction(spark, small_dir).join(
        read_with_inferred_schema(spark, small_dir, "pages"), "page_id"
    )
    for page, text, n_chars in rows(actual.select("html", "text", "n_chars")):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        assert text == "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert n_chars == len(text)


def test_training_improves_held_out_accuracy_without_hints_and_does_not_regress_other_layouts(
    spark, small_dir
):
    pages = read_with_inferred_schema(spark, small_dir, "pages")
    train_df = pages.filter("page_id % 2 = 0")
    zero_weights = PRIOR_WEIGHTS._make([0.0] * len(PRIOR_WEIGHTS))
    trained_weights = train_block_weights(train_df)
    held_out = extract_main_text(pages.filter("page_id % 2 = 1")).withColumnRenamed(
        "text", "article"
    )
    without_hints = held_out.withColumn(
        "html", regexp_replace("html", "<(/?)(article|nav|footer|div)[^>]*>", "<$1div>")
    )
    baseline_accuracy, accuracy_from_zero, accuracy_from_prior = (
        extract_main_text(without_hints, weights)
        .agg(avg((col("text") == col("article")).cast("int")))
        .first()[0]
        for weights in (
            zero_weights,
            train_block_weights(train_df, prior=zero_weights, stiffness=0.001),
            trained_weights,
        )
    )
    assert (
        accuracy_from_zero > baseline_accuracy
        and min(accuracy_from_zero, accuracy_from_prior) >= 0.95
    )
    layouts = make_df(spark, "html STRING, article STRING", *PAGES.values())
    assert (
        collect_column(
            extract_main_text(layouts, trained_weights).filter("text != article"),
            "html",
        )
        == []
    )


def test_training_ignores_unusable_pages_duplicates_and_partitioning(spark):
    unusable_rows = [[None], [""], [PAGES["no hints"][0]]]
    assert train_block_weights(make_df(spark, "html STRING")) == PRIOR_WEIGHTS
    assert (
        train_block_weights(make_df(spark, "html STRING", *unusable_rows))
        == PRIOR_WEIGHTS
    )
    usable_rows = [
        [PAGES[name][0]] for name in ("semantic tags", "named boxes", "long")
    ]
    crawl_df = with_conflicting_columns(
        make_df(
            spark, "html STRING", *usable_rows, *unusable_rows, *usable_rows[:1] * 50
        )
    ).repartition(3)
    assert (
        train_block_weights(crawl_df)
        == train_block_weights(make_df(spark, "html STRING", *usable_rows))
        != PRIOR_WEIGHTS
    )
