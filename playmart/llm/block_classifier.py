"""A logistic regression classifier that separates a page's content blocks from boilerplate.

It is trained either on pages whose main text is known, or by weak supervision on the crawl itself:
pages with article markup provide the labels used to learn to classify pages without it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    get,
    inline,
    least,
    lit,
    log2,
    size,
    split,
    transform,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from playmart.llm.batches import iter_chunks
from playmart.llm.corpus import to_utf8_bytes
from playmart.llm.html_blocks import BLOCK_TYPE, extract_blocks

# Phrases that are typical of legal and cookie notices and of advert labels.
_NOTICE_PATTERN = r"(?iu)©|all rights reserved|uses? cookies|privacy policy|^(advertisement|sponsored)\b"
_PROSE_WORDS = 60
_TOLERANCE = 1e-6
# Round the weights so that they do not depend on floating-point summation order.
_WEIGHT_DECIMALS = 3


@dataclass(frozen=True)
class BlockClassifier:
    """Feature weights for the log odds that a block is content.

    The defaults are a hand-tuned prior and the initial values for training.
    """

    bias: float = -2.8
    doublings_of_words: float = 0.6
    link_share: float = -7.0
    is_heading: float = 2.0
    # A heading outside the core that is followed by a list of links.
    heads_links: float = -3.0
    is_notice: float = -3.0
    in_clutter: float = -20.0
    in_article: float = 3.0
    # The page has article markup, and the block is outside it.
    outside_article: float = -4.0
    # The core is the element that directly contains the most prose. It has a separate weight on
    # pages without article markup, where it is the strongest available signal.
    in_core: float = 2.8
    in_unmarked_core: float = 2.8

    def log_odds(self) -> Column:
        """Return the log odds for each of a page's `blocks`."""
        return _map_block_features(
            "blocks",
            lambda features: sum(
                (getattr(self, name) * features[name] for name in _FEATURES), self.bias
            ),
        )


_FEATURES = [field.name for field in fields(BlockClassifier)][1:]


def with_html_blocks(pages: DataFrame, also_unmarked: bool = False) -> DataFrame:
    """Replace `html`, which must be the last column, with its parsed `blocks`.

    If `also_unmarked` is set, add `unmarked`: the same blocks, ignoring semantic tags and names.
    """
    views = {"blocks": True, "unmarked": False} if also_unmarked else {"blocks": True}
    block_fields = [
        StructField(name, from_arrow_type(pa.list_(BLOCK_TYPE))) for name in views
    ]
    schema = StructType([*pages.drop("html").schema, *block_fields])
    return pages.mapInArrow(partial(_parse_html_batches, views=views), schema)


def fit_classifier(
    pages: DataFrame,
    html_col: str = "html",
    text_col: str = "text",
    prior_pages: float = 0.01,
) -> BlockClassifier:
    """Fit the weights on all blocks of pages whose main text is known.

    A block is labelled as content if it is a line of that text. Pages with null text are skipped.
    The default weights act as a prior worth about `prior_pages` pages, and are returned if there
    is no training data.
    """
    labelled = pages.select(
        col(text_col).alias("text"), to_utf8_bytes(html_col).alias("html")
    ).dropna()
    with_lines = with_html_blocks(labelled).withColumn("lines", split("text", "\n"))
    labels = expr("transform(blocks.text, line -> array_contains(lines, line))")
    return _fit_logistic_regression(
        _build_training_examples(with_lines, _build_feature_vectors("blocks"), labels),
        prior_pages,
    )


def learn_from_markup(
    pages: DataFrame,
    sample_pages: int = 1000,
    prior_pages: float = 3.0,
    html_col: str = "html",
) -> BlockClassifier:
    """Fit the weights on a pseudorandom sample of at most `sample_pages` distinct pages.

    Blocks inside article markup are labelled as content unless marked as boilerplate. Links and
    notices among that content are ambiguous and are excluded. Each page is used both with and
    without markup hints, so that the model learns to fall back on words, links and nesting.

    Null pages, empty pages and pages without article markup yield no examples, and duplicates count
    once. The default weights act as a prior worth about `prior_pages` pages, and are returned for
    an empty table.
    """
    fraction = min(1.0, sample_pages / max(1, pages.count()))
    sample_key = xxhash64("html") / 2.0**64 + 0.5
    candidates = (
        pages.select(to_utf8_bytes(html_col).alias("html"))
        .where(sample_key <= fraction)
        .distinct()
    )
    num_partitions = pages.sparkSession.sparkContext.defaultParallelism
    sample = (
        candidates.orderBy(sample_key).limit(sample_pages).repartition(num_partitions)
    )
    article_pages = with_html_blocks(sample, also_unmarked=True).where(
        "array_contains(blocks.in_article, true)"
    )
    labels = expr(
        "transform(blocks, block -> block.in_article AND NOT block.in_clutter)"
    )
    vectors = concat(
        _build_feature_vectors("blocks"), _build_feature_vectors("unmarked")
    )
    examples = _build_training_examples(article_pages, vectors, concat(labels, labels))
    return _fit_logistic_regression(
        examples.where("NOT label OR (link_share < 0.5 AND is_notice = 0)"), prior_pages
    )


def _parse_html_batches(
    batches: Iterable[pa.RecordBatch], views: dict[str, bool]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        pages = [html.decode(errors="replace") for html in chunk["html"].to_pylist()]
        columns = dict(zip(chunk.column_names[:-1], chunk.columns))
        for name, use_markup in views.items():
            blocks = [extract_blocks(html, use_markup) for html in pages]
            columns[name] = pa.array(blocks, pa.list_(BLOCK_TYPE))
        yield pa.record_batch(columns)


def _map_block_features(
    blocks_col: str, func: Callable[[dict[str, Column]], Column]
) -> Column:
    """Apply `func` to the features of each block in `blocks_col`."""

    def extract_features(
        block: Column, index: Column, has_article: Column
    ) -> dict[str, Column]:
        is_short = block.words < _PROSE_WORDS
        next_link_shares = (
            coalesce(get(blocks_col, index + n).link_share, lit(0)) for n in (1, 2)
        )
        values = {
            "doublings_of_words": log2(1 + least(block.words, lit(_PROSE_WORDS))),
            "heads_links": block.is_heading
            & ~block.in_core
            & (least(*next_link_shares) > 0.5),
            "is_notice": is_short & block.text.rlike(_NOTICE_PATTERN),
            "outside_article": has_article & ~block.in_article,
            "in_core": has_article & block.in_core,
            "in_unmarked_core": ~has_article & block.in_core,
        }
        return {
            name: values.get(name, block[name]).cast("double") for name in _FEATURES
        }

    def map_blocks(has_article: Column) -> Column:
        return transform(
            blocks_col, lambda block, i: func(extract_features(block, i, has_article))
        )

    # Pass the page-level feature as a lambda argument to evaluate it once rather than per block.
    return transform(
        array(array_contains(f"{blocks_col}.in_article", True)), map_blocks
    )[0]


def _build_feature_vectors(blocks_col: str) -> Column:
    return _map_block_features(blocks_col, lambda features: array(*features.values()))


def _build_training_examples(
    pages: DataFrame, vectors: Column, labels: Column
) -> DataFrame:
    """Return each block's features, `label` and `weight`. Weights sum to 1 per page."""
    zipped = pages.select(
        arrays_zip(vectors.alias("vector"), labels.alias("label")).alias("all")
    )
    blocks = zipped.select(
        try_divide(lit(1), size("all")).alias("weight"), inline("all")
    )
    features = (
        F.round(col("vector")[i], 2).alias(name) for i, name in enumerate(_FEATURES)
    )
    return blocks.select(*features, "label", "weight")


def _fit_logistic_regression(
    examples: DataFrame, prior_pages: float
) -> BlockClassifier:
    """Fit logistic regression by Newton's method, with a Gaussian prior around the default weights.

    Identical examples are aggregated first. There are 60 lengths, 101 link shares and 144 possible
    flag combinations, so fewer than a million rows are collected regardless of the page count.
    """
    if prior_pages <= 0:
        raise ValueError("the prior must have a positive weight")
    table = (
        examples.groupBy(*_FEATURES, "label")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    features = np.column_stack(
        [np.ones(len(table)), *(table[n].to_numpy() for n in _FEATURES)]
    )
    signed_features = features * np.where(table["label"].to_numpy(), 1, -1)[:, None]
    sample_weights = table["weight"].to_numpy()
    prior = np.array(astuple(BlockClassifier()))

    def loss(weights: np.ndarray) -> float:
        log_loss = sample_weights @ np.logaddexp(0, -signed_features @ weights)
        return log_loss + prior_pages / 2 * np.sum((weights - prior) ** 2)

    weights, step = prior, np.inf
    while np.abs(step).max() > _TOLERANCE:
        error = np.exp(-np.logaddexp(0, signed_features @ weights))
        gradient = (
            prior_pages * (weights - prior) - (sample_weights * error) @ signed_features
        )
        hessian = (
            signed_features.T * (sample_weights * error * (1 - error))
        ) @ signed_features
        step = np.linalg.solve(hessian + prior_pages * np.eye(len(prior)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return BlockClassifier(*weights.round(_WEIGHT_DECIMALS).tolist())
