"""A logistic regression classifier that separates content from boilerplate, trained on pages with article markup.

Markup such as ``<article>`` provides weak labels for a page's blocks. Each labeled block yields two examples, one with
its markup features and one with them masked, so the model also learns to classify unmarked pages from text features.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from stockflow.llm.html_blocks import Block, Element, text_blocks

# Block length is clipped to [_SHORT_CHARS, _LONG_CHARS]; the length feature is zero at _NEUTRAL_CHARS.
_SHORT_CHARS = 25
_NEUTRAL_CHARS = 80
_LONG_CHARS = 600
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_FIT_STEPS = 200


class Features(NamedTuple):
    """A block's feature vector, or the model weights: each feature's contribution to the log-odds of content."""

    bias: float
    log_length: float
    prose_tag: float
    ends_sentence: float
    link_share: float
    is_title: float
    is_notice: float
    beside_bulk: float
    in_article: float
    beside_article: float
    in_boilerplate: float
    in_side_box: float


# Defaults that suit most sites. Training starts here and leaves a weight unchanged if the data has no signal for it.
PRIOR_WEIGHTS = Features(
    bias=0.0,
    log_length=1.0,
    prose_tag=1.3,
    ends_sentence=0.5,
    link_share=-5.0,
    is_title=1.5,
    is_notice=-3.5,
    beside_bulk=-1.5,
    in_article=4.5,
    beside_article=-5.0,
    in_boilerplate=-14.0,
    in_side_box=-14.0,
)


def train_block_weights(
    pages: DataFrame,
    sample_pages: int = 2000,
    prior: Features = PRIOR_WEIGHTS,
    stiffness: float = 0.25,
) -> Features:
    """Fit the weights on the full ``html`` of up to roughly ``sample_pages`` pages, sampled by content hash.

    Minimizes the mean log loss plus an L2 penalty of ``stiffness`` times half the squared distance from ``prior``,
    which prevents overfitting to a crawl with few templates. Only counts of rounded feature vectors are collected to
    the driver (fewer than 100,000 rows). Duplicate pages count once. Pages that are null, empty or have no article
    markup are skipped; if none remain, ``prior`` is returned. Other columns are ignored.
    """
    if sample_pages < 1 or stiffness <= 0:
        raise ValueError("sample_pages and stiffness must be positive")

    def count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(
            example
            for batch in batches
            for page in batch["html"]
            for example in _generate_training_examples(page.as_py() or "")
        )
        if counts:
            features, labels = zip(*counts)
            yield pa.record_batch(
                {
                    "features": list(features),
                    "is_content": list(labels),
                    "n": list(counts.values()),
                }
            )

    sample_modulus = max(1, math.ceil(pages.count() / sample_pages))
    sample = (
        pages.select("html")
        .filter(pmod(xxhash64("html"), lit(sample_modulus)) == 0)
        .distinct()
    )
    partial_counts = sample.mapInArrow(
        count_examples, "features ARRAY<DOUBLE>, is_content BOOLEAN, n BIGINT"
    )
    example_counts = sorted(
        partial_counts.groupBy("features", "is_content").agg(F.sum("n")).collect()
    )
    return (
        _fit_weights(*map(np.array, zip(*example_counts)), prior, stiffness)
        if example_counts
        else prior
    )


def log_odds(blocks: list[Block], weights: Features) -> list[float]:
    """Return the log-odds that each of a page's blocks is content."""
    return [
        sum(map(operator.mul, weights, features))
        for features in _extract_features(blocks)
    ]


def _fit_weights(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: Features,
    reg_param: float,
) -> Features:
    frequencies = counts / counts.sum()
    prior_weights = np.array(prior)
    # Using an upper bound on the Hessian guarantees that every step lowers the loss.
    hessian_bound = (features.T * frequencies) @ features / 4 + reg_param * np.eye(
        len(prior_weights)
    )
    weights = prior_weights
    for _ in range(_FIT_STEPS):
        errors = (1 + np.tanh(features @ weights / 2)) / 2 - labels
        weights = weights - np.linalg.solve(
            hessian_bound,
            features.T @ (frequencies * errors) + reg_param * (weights - prior_weights),
        )
    return Features(*weights.tolist())


def _generate_training_examples(page: str) -> Iterator[tuple[tuple[float, ...], bool]]:
    blocks = text_blocks(page)
    masked_blocks = [
        block._replace(element=Element(block_tag=block.element.block_tag))
        for block in blocks
    ]
    for original, masked in zip(
        _extract_features(blocks), _extract_features(masked_blocks)
    ):
        if original.in_article or original.beside_article:
            is_content = original.in_article and not (
                original.in_boilerplate or original.in_side_box
            )
            for features in (original, masked):
                yield tuple(round(10 * value) / 10 for value in features), is_content


def _extract_features(blocks: list[Block]) -> Iterator[Features]:
    wrappers = _find_page_wrappers(blocks)
    candidates = [
        block
        for block in blocks
        if block.element.side_box in wrappers and not block.element.in_boilerplate
    ]
    marker = _find_article_marker(candidates)
    dominant_container = None if marker else _find_dominant_container(candidates)
    for text, link_density, element, containers in blocks:
        yield Features(
            bias=1,
            log_length=math.log(
                min(max(len(text), _SHORT_CHARS), _LONG_CHARS) / _NEUTRAL_CHARS
            ),
            prose_tag=element.block_tag in _PROSE_TAGS,
            ends_sentence=text.endswith((".", "!", "?", "。")),
            link_share=link_density,
            is_title=element.block_tag == "h1",
            is_notice=text.startswith(("©", "Copyright ")),
            beside_bulk=dominant_container is not None
            and dominant_container not in containers,
            in_article=marker is not None and getattr(element, marker),
            beside_article=marker is not None and not getattr(element, marker),
            in_boilerplate=element.in_boilerplate,
            in_side_box=element.side_box not in wrappers,
        )


def _find_article_marker(blocks: list[Block]) -> str | None:
    """Return the most specific marker enclosing the title or over a third of the text, which rules out teasers."""
    total_chars = sum(map(_count_non_link_chars, blocks))
    for marker in ("in_article", "in_main", "named_article"):
        marked = [block for block in blocks if getattr(block.element, marker)]
        if 3 * sum(map(_count_non_link_chars, marked)) > total_chars or any(
            block.element.block_tag == "h1" for block in marked
        ):
            return marker
    return None


def _find_dominant_container(blocks: list[Block]) -> int | None:
    """Return the container, if any, whose children hold over 2/3 of the text: an unmarked page's likely article."""
    char_counts: Counter[int] = Counter()
    for block in blocks:
        char_counts[block.boxes[:2][-1]] += _count_non_link_chars(block)
    return next(
        (
            container
            for container, n_chars in char_counts.most_common(1)
            if 3 * n_chars > 2 * char_counts.total()
        ),
        None,
    )


def _count_non_link_chars(block: Block) -> int:
    return round(len(block.text) * (1 - block.link_share))


def _find_page_wrappers(blocks: list[Block]) -> set[str]:
    """Find forms or misnamed side boxes that wrap the page: they hold the title and more text than is outside any."""
    candidates = [block for block in blocks if not block.element.in_boilerplate]
    char_counts: Counter[str] = Counter()
    for block in candidates:
        char_counts[block.element.side_box] += _count_non_link_chars(block)
    return {
        "",
        *(
            element.side_box
            for _, _, element, _ in candidates
            if element.block_tag == "h1"
            and char_counts[element.side_box] > char_counts[""]
        ),
    }
