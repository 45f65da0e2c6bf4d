"""Main text extraction from web pages using a minimum graph cut.

A linear classifier scores each block of a page with its log odds of being content. The score is the
cost of mislabelling the block, and becomes the capacity of its edge from the source or to the sink.
Smoothness edges connect blocks that are consecutive or close in the DOM tree, penalizing different
labels. A max-flow computation then finds the page's minimum-cost labelling (Greig et al., 1989).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from playmart.llm.block_classifier import BlockClassifier, with_html_blocks
from playmart.llm.corpus import to_utf8_bytes

_EXTRACTION_SCHEMA = "text string, n_blocks bigint, n_content_blocks bigint"


def extract_main_text(
    pages: DataFrame,
    classifier: BlockClassifier = BlockClassifier(),
    smoothness: float = 1.5,
    html_col: str = "html",
) -> DataFrame:
    """Replace the HTML column with the page's main `text`, `n_blocks` and `n_content_blocks`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. `smoothness` is the penalty for labelling two adjacent paragraphs differently.

    Pages that are null, empty or have no content produce empty text. Long pages are not truncated.
    A block is excluded if both labels cost the same. Rows are processed independently, so
    duplicates are preserved and empty input produces an empty result. Other columns pass through,
    including nulls, unless their name collides with an output column. No shuffle is required.
    """
    passthrough_names = pages.drop(
        html_col, "text", "n_blocks", "n_content_blocks"
    ).columns
    passthrough_cols = [
        col(f"`{name}`").alias(f"carried_{i}")
        for i, name in enumerate(passthrough_names)
    ]
    projected = pages.select(*passthrough_cols, to_utf8_bytes(html_col).alias("html"))
    passthrough_fields = projected.drop("html").schema.fields
    scored = with_html_blocks(projected).withColumn("odds", classifier.log_odds())
    extracted = scored.mapInArrow(
        partial(_extract_content, smoothness=smoothness),
        StructType(passthrough_fields + StructType.fromDDL(_EXTRACTION_SCHEMA).fields),
    )
    return extracted.toDF(*passthrough_names, "text", "n_blocks", "n_content_blocks")


def _extract_content(
    batches: Iterable[pa.RecordBatch], smoothness: float
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        blocks = batch["blocks"].flatten()
        texts, containers, distances = (
            blocks.field(name).to_pylist() for name in ("text", "container", "distance")
        )
        extracted, start = [], 0
        for log_odds in batch["odds"].to_pylist():
            page = slice(start, start + len(log_odds))
            content_blocks = find_min_cut_source_side(
                log_odds,
                _iter_smoothness_edges(containers[page], distances[page], smoothness),
            )
            text = "\n".join(texts[start + block] for block in content_blocks)
            extracted.append((text, len(log_odds), len(content_blocks)))
            start = page.stop
        passthrough_cols = dict(zip(batch.column_names[:-2], batch.columns))
        output_cols = zip(
            ("text", "n_blocks", "n_content_blocks"), map(list, zip(*extracted))
        )
        yield pa.record_batch({**passthrough_cols, **dict(output_cols)})


def _iter_smoothness_edges(
    containers: Sequence[int], distances: Sequence[int], smoothness: float
) -> Iterator[tuple[int, int, float]]:
    """Yield edges to the previous block (weight decays with tree distance) and previous sibling."""
    last_block_by_container = {}
    for block, (container, distance) in enumerate(zip(containers, distances)):
        if block:
            yield block - 1, block, smoothness / max(1, distance - 1)
        if last_block_by_container.get(container, block) < block - 1:
            yield last_block_by_container[container], block, smoothness / 2
        last_block_by_container[container] = block


def find_min_cut_source_side(
    capacities: Sequence[float], edges: Iterable[tuple[int, int, float]]
) -> list[int]:
    """Return the sorted nodes of the smallest source side of any minimum cut.

    A positive capacity is an edge from the source, and a negative one is an edge to the sink.
    `edges` are undirected. Flow is pushed along shortest augmenting paths. Once a node with excess
    flow cannot reach the sink, all nodes reachable from it are assigned to the source side and
    skipped in later searches.
    """
    excess = list(capacities)
    residual = [{} for _ in capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    source_side: set[int] = set()
    for start in range(len(excess)):
        while excess[start] > 0 and start not in source_side:
            parents, queue = {start: start}, [start]
            for end in queue:
                if excess[end] < 0:
                    break
                for neighbour, capacity in residual[end].items():
                    if (
                        capacity > 0
                        and neighbour not in parents
                        and neighbour not in source_side
                    ):
                        parents[neighbour] = end
                        queue.append(neighbour)
            else:
                source_side.update(queue)
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return sorted(source_side)
