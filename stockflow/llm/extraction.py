"""Extract the main text of web pages using a minimum cut. Pages are independent, so no shuffle is needed.

A linear classifier assigns each text block its log-odds of being content. These become the capacities of its edges
to the source (content) and the sink (boilerplate). Smoothness edges connect blocks that are consecutive or close in
the DOM tree, so a short line or link between paragraphs is labelled content, while an isolated sentence among links
is labelled boilerplate. The maximum flow gives the minimum-cost labelling.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from stockflow.llm.block_classifier import PRIOR_WEIGHTS, Features, log_odds
from stockflow.llm.html_blocks import Block, text_blocks

# Capacities are scaled to integer hundredths to keep the flow computation exact.
_CAPACITY_UNIT = 100


def extract_main_text(
    pages: DataFrame,
    weights: Features = PRIOR_WEIGHTS,
    adjacency: float = 0.25,
    proximity: float = 1.75,
) -> DataFrame:
    """Add or replace ``text`` with the content blocks of each row's full ``html``, in order, joined by blank lines.

    ``weights`` come from ``train_block_weights``. ``adjacency`` and ``proximity`` are the penalties, in log-odds, for
    assigning different labels to consecutive blocks and to DOM siblings, respectively.

    Character references are decoded, and whitespace within a block, including ``<br>``, is collapsed to one space.
    Null, empty and boilerplate-only pages produce an empty string. Ties are labelled boilerplate.
    """

    @arrow_udf("STRING")
    def extract_text_udf(batch: pa.Array) -> pa.Array:
        articles = (
            _extract_article(page.as_py() or "", weights, adjacency, proximity)
            for page in batch
        )
        return pa.array(articles, pa.string(), size=len(batch))

    return pages.withColumn("text", extract_text_udf("html"))


def minimum_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest source side of a minimum cut, using shortest augmenting paths.

    A positive terminal capacity is a node's capacity from the source, and a negative one is its capacity to the sink.
    Edges are undirected ``(u, v, capacity)`` tuples.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    source_side: set[int] = set()
    for start in range(len(excess)):
        while excess[start] > 0 and start not in source_side:
            predecessors, queue = {start: start}, [start]
            for end in queue:
                if excess[end] < 0:
                    break
                for node, capacity in residual[end].items():
                    if (
                        capacity
                        and node not in predecessors
                        and node not in source_side
                    ):
                        predecessors[node] = end
                        queue.append(node)
            else:
                # No later augmenting path can pass through these nodes, so subsequent searches skip them.
                source_side.update(queue)
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return source_side


def _extract_article(
    page: str, weights: Features, adjacency: float, proximity: float
) -> str:
    blocks = text_blocks(page)
    terminal_capacities = [
        round(_CAPACITY_UNIT * logit) for logit in log_odds(blocks, weights)
    ]
    content_indices = minimum_cut(
        terminal_capacities, _build_smoothness_edges(blocks, adjacency, proximity)
    )
    return "\n\n".join(blocks[i].text for i in sorted(content_indices))


def _build_smoothness_edges(
    blocks: list[Block], adjacency: float, proximity: float
) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block to the previous block and to the nearest earlier block in the DOM tree.

    Tree edges are strongest between siblings. Edges never cross a markup region boundary, so an advert cannot cause
    the surrounding paragraphs to be labelled boilerplate.
    """
    regions = [
        (elem.in_article, elem.in_main, elem.in_boilerplate, elem.side_box)
        for _, _, elem, _ in blocks
    ]
    last_seen = {}
    for i, (block, region) in enumerate(zip(blocks, regions)):
        if i and regions[i - 1] == region:
            yield i - 1, i, round(_CAPACITY_UNIT * adjacency)
        for steps_up, container_id in enumerate(block.boxes):
            if (region, container_id) in last_seen:
                neighbour, steps_down = last_seen[region, container_id]
                yield neighbour, i, round(
                    _CAPACITY_UNIT
                    * proximity
                    * (2 / max(steps_up + steps_down, 2)) ** 2
                )
                break
        last_seen.update(
            {
                (region, container_id): (i, steps)
                for steps, container_id in enumerate(block.boxes)
            }
        )
