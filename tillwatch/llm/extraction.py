"""Main text extraction from web pages using minimum-cut labelling.

A log-linear classifier scores each text block with its log-odds of being content. The score becomes the
block's capacity to the source (content) or the sink (boilerplate). Consecutive and sibling blocks are
connected by edges, weighted more heavily the closer the blocks are in the DOM tree. The minimum cut is
the labelling that best balances the classifier scores against agreement between neighbours.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass, fields
from difflib import SequenceMatcher
from functools import cached_property, partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwatch.functions.columns import aliased_columns
from tillwatch.llm.html_blocks import Block, Element, Page
from tillwatch.llm.min_cut import find_min_cut
from tillwatch.llm.page_layout import (
    CONTAINER_TAGS,
    SENTENCE_ENDS,
    TYPICAL_LENGTH,
    Layout,
)
from tillwatch.llm.tasks import (
    Batches,
    chunk_batches,
    map_batches,
    sanitize_text,
    with_text_fields,
)

_MAX_NEIGHBOUR_DISTANCE = 8
_CAPACITY_SCALE = 100
_FITTING_STEPS = 2000


@dataclass(frozen=True)
class Weights:
    """Feature weights for a block's log-odds of being content, plus the penalty for labelling siblings differently.

    The body is the part of the page containing its running text. It counts as declared if it is an `article`.
    The defaults are hand-tuned for common layouts; `fit_weights` adapts them to labelled pages.
    """

    bias: float = -3.5
    log_length: float = 0.8
    link_share: float = -6.0
    ends_sentence: float = 0.5
    headline: float = 6.0
    in_body: float = 8.0
    outside_declared_body: float = -3.0
    in_furniture: float = -20.0
    smoothness: float = 1.5

    @cached_property
    def of_traits(self) -> np.ndarray:
        return np.array(astuple(self)[:-1])


_FEATURE_COUNT = len(fields(Weights)) - 1


def extract_main_text(
    pages: DataFrame, html_column: str = "html", weights: Weights = Weights()
) -> DataFrame:
    """Add each page's main `text` and its length in code points, `n_chars`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null, empty and boilerplate-only pages produce an empty string, and a block is
    dropped if both labels have the same cost. Long pages are never truncated. All rows are preserved,
    including duplicates. Existing `text` and `n_chars` columns are replaced and all other columns are
    preserved. Empty input returns no rows.
    """
    return with_text_fields(
        pages, html_column, partial(_extract, weights), "text string, n_chars bigint"
    )


def fit_weights(
    training_df: DataFrame, prior: Weights = Weights(), prior_strength: float = 1.0
) -> Weights:
    """Train the classifier by logistic regression on all rows of `html` and their expected main `text`.

    Blocks are aggregated by feature vector (a few thousand combinations), and only the counts are
    collected. Weights are regularized towards `prior`, so empty input leaves them unchanged.
    Rows with a null in either column are ignored, and duplicate rows count once per occurrence.
    """
    labelled_df = (
        training_df.select("html", "text")
        .dropna()
        .withColumns({name: sanitize_text(name) for name in ("html", "text")})
    )
    blocks_df = map_batches(
        labelled_df, _label_blocks, "traits array<double>, is_content boolean"
    )
    counts = (
        blocks_df.groupBy("traits")
        .agg(*aliased_columns(seen="count(*)", content="count_if(is_content)"))
        .collect()
    )
    matrix = np.array(
        sorted([*row.traits, row.seen, row.content] for row in counts)
    ).reshape(-1, _FEATURE_COUNT + 2)
    features, (block_counts, content_counts) = matrix[:, :-2], matrix[:, -2:].T

    # The curvature of the log loss is at most 1/4, so these updates never overshoot (Böhning and Lindsay 1988).
    inverse_hessian_bound = np.linalg.inv(
        features.T * block_counts @ features / 4
        + prior_strength * np.eye(_FEATURE_COUNT)
    )
    weights = prior.of_traits.copy()
    for _ in range(_FITTING_STEPS):
        expected_counts = block_counts * (1 + np.tanh(features @ weights / 2)) / 2
        weights += inverse_hessian_bound @ (
            features.T @ (content_counts - expected_counts)
            - prior_strength * (weights - prior.of_traits)
        )
    return Weights(*weights.tolist(), prior.smoothness)


def main_text(html: str, weights: Weights = Weights()) -> str:
    page = Page(html)
    terminal_capacities = (
        np.rint(_CAPACITY_SCALE * _extract_block_features(page) @ weights.of_traits)
        .astype(int)
        .tolist()
    )
    is_content = find_min_cut(
        terminal_capacities,
        _smoothness_edges(page.blocks, _CAPACITY_SCALE * weights.smoothness),
    )
    return "\n".join(block.text for block, keep in zip(page.blocks, is_content) if keep)


def _extract(weights: Weights, pages: pa.Array) -> dict[str, pa.Array]:
    texts = pa.array(
        [main_text(html, weights) for html in pages.to_pylist()], pa.string()
    )
    return {"text": texts, "n_chars": pc.utf8_length(texts).cast(pa.int64())}


def _label_blocks(batches: Batches) -> Batches:
    for chunk in chunk_batches(batches, "html"):
        features, labels = [], []
        for html, text in zip(chunk["html"].to_pylist(), chunk["text"].to_pylist()):
            page = Page(html)
            matcher = SequenceMatcher(
                None,
                [block.text for block in page.blocks],
                text.split("\n"),
                autojunk=False,
            )
            content_indices = {
                start + offset
                for start, _, size in matcher.get_matching_blocks()
                for offset in range(size)
            }
            features += _extract_block_features(page).round(1).tolist()
            labels += [index in content_indices for index in range(len(page.blocks))]
        if labels:
            yield pa.record_batch({"traits": features, "is_content": labels})


def _extract_block_features(page: Page) -> np.ndarray:
    """Return a feature matrix with one row per block and columns in the field order of `Weights`."""
    layout = Layout(page)
    features = [
        (
            1,
            min(max(log((block.prose + 1) / TYPICAL_LENGTH), -1), 3),
            block.link_share,
            block.text.endswith(SENTENCE_ENDS),
            block.element is layout.headline,
            block.element in layout.body,
            block.element not in layout.body and layout.is_declared,
            layout.is_furniture(block.element),
        )
        for block in page.blocks
    ]
    return np.array(features, float).reshape(-1, _FEATURE_COUNT)


def _smoothness_edges(
    blocks: list[Block], strength: float
) -> Iterator[tuple[int, int, int]]:
    last_index_by_parent: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            previous = blocks[index - 1].element
            container_mismatch = (previous.tag in CONTAINER_TAGS) != (
                block.element.tag in CONTAINER_TAGS
            )
            proximity = 2 / (
                _tree_distance(previous, block.element) + container_mismatch
            )
            yield index - 1, index, round(strength * proximity**2)
        sibling_index = last_index_by_parent.get(block.element.parent, index)
        if sibling_index < index - 1:
            yield sibling_index, index, round(strength / 2)
        last_index_by_parent[block.element.parent] = index


def _tree_distance(left: Element, right: Element) -> int:
    """Return the path length between two elements, clamped between 2 (siblings) and `_MAX_NEIGHBOUR_DISTANCE`."""
    distance = 0
    while left is not right and distance < _MAX_NEIGHBOUR_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return max(distance, 2)
