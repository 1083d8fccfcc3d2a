"""Extract the main text of web pages using a minimum cut between content and boilerplate.

Each block of a page is a node. The classifier's log odds for the block become its capacity from the
content terminal or to the boilerplate terminal. Adjacent blocks and siblings in the same container
are connected by edges whose capacity is the penalty for labelling them differently. As a result, a
short line inside an article is kept, while a long line inside a menu is dropped.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, length, lit, octet_length

from threadlake.llm.frames import draw
from threadlake.llm.html_blocks import Block, Element, parse_blocks
from threadlake.llm.html_features import SHAPE_FEATURE_NAMES, PageRegion, describe
from threadlake.llm.min_cut import min_cut_source_side
from threadlake.llm.training import minimise, sigmoid

# Log odds that a block is content: a fixed offset per page region, and the prior weights of the
# shape features before any training.
REGION_LOG_ODDS = {
    PageRegion.UNMARKED: 0.0,
    PageRegion.OUTSIDE: -3.5,
    PageRegion.CONTENT: 1.5,
    PageRegion.ARTICLE: 4.0,
    PageRegion.FURNITURE: -15.0,
}
PRIOR_WEIGHTS = {
    "bias": -2.0,
    "links": -5.0,
    "length": 1.0,
    "sentence": 0.5,
    "paragraph": 1.0,
    "heading": 2.0,
    "central": 2.5,
    "notice": -2.5,
}
PRIOR_STRENGTH = 0.2

ADJACENT_CAPACITY = 1.5
SIBLING_CAPACITY = 1.0
MAX_TREE_DISTANCE = 6
CAPACITY_SCALE = 100

SAMPLE_PAGES = 500
SAMPLE_PAGE_BYTES = 2**17


@dataclass(frozen=True)
class BlockClassifier:
    """A logistic classifier for content blocks, with one weight per `SHAPE_FEATURE_NAMES` entry."""

    weights: tuple[float, ...] = tuple(
        PRIOR_WEIGHTS[name] for name in SHAPE_FEATURE_NAMES
    )

    @classmethod
    def train(
        cls,
        pages: DataFrame,
        sample_size: int = SAMPLE_PAGES,
        max_page_bytes: int = SAMPLE_PAGE_BYTES,
    ) -> "BlockClassifier":
        """Fit the weights on up to `sample_size` pages of at most `max_page_bytes` bytes each.

        No manual labels are needed: blocks marked up as article or boilerplate serve as training
        examples. Regularising towards the prior weights limits overfitting on a small sample.
        """
        html_df = pages.select(_html_or_empty().alias("html"))
        small_pages = html_df.filter(octet_length("html") <= max_page_bytes)
        feature_rows, labels = [], []
        for page in draw(small_pages, "html", sample_size, pages.count()).collect():
            for region, feature_row in zip(*describe(*parse_blocks(page.html))):
                if region >= PageRegion.ARTICLE:
                    feature_rows.append(feature_row)
                    labels.append(region == PageRegion.ARTICLE)
        if not labels:
            return cls()
        features = np.array(feature_rows)
        is_content = np.array(labels)
        prior = np.array(cls().weights)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = features @ weights
            delta = weights - prior
            loss = np.mean(np.logaddexp(0, log_odds) - is_content * log_odds)
            gradient = (sigmoid(log_odds) - is_content) @ features / len(log_odds)
            return (
                loss + PRIOR_STRENGTH / 2 * delta @ delta,
                gradient + PRIOR_STRENGTH * delta,
            )

        return cls(tuple(minimise(objective, prior).tolist()))

    def main_text(self, html: str) -> str:
        blocks, elements = parse_blocks(html)
        regions, features = describe(blocks, elements)
        log_odds = features @ self.weights + [
            REGION_LOG_ODDS[region] for region in regions
        ]
        terminal_capacities = (log_odds * CAPACITY_SCALE).astype(int).tolist()
        is_content = min_cut_source_side(
            terminal_capacities, _build_edges(blocks, regions)
        )
        return "\n\n".join(
            block.text for block, keep in zip(blocks, is_content) if keep
        )


def extract_main_text(pages: DataFrame, classifier: BlockClassifier) -> DataFrame:
    """Add `text` (the content blocks of the full `html`, in document order) and `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with two newlines. All rows are preserved. A null or empty page, or one without content, yields
    an empty string. Malformed markup is parsed on a best-effort basis.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (classifier.main_text(html.as_py()) for html in html_batch), pa.string()
        )

    extracted = pages.withColumn("text", extract_text_udf(_html_or_empty()))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def _html_or_empty() -> Column:
    return coalesce(col("html").cast("string"), lit(""))


def _build_edges(
    blocks: list[Block], regions: list[PageRegion]
) -> Iterator[tuple[int, int, int]]:
    """Yield edges linking each block to the previous block and to its previous same-tag sibling.

    Edges never cross regions, so an advert does not affect the paragraphs around it.
    """
    last_in_region: dict[PageRegion, int] = {}
    last_sibling: dict[tuple, int] = {}
    for index, (block, region) in enumerate(zip(blocks, regions)):
        element = block.holder.block
        sibling_key = region, element.parent, element.tag
        if (previous := last_in_region.get(region)) is not None:
            distance = _tree_distance(element, blocks[previous].holder.block)
            yield previous, index, round(
                CAPACITY_SCALE * ADJACENT_CAPACITY / max(1, distance - 1)
            )
        if (sibling := last_sibling.get(sibling_key)) is not None:
            yield sibling, index, round(CAPACITY_SCALE * SIBLING_CAPACITY)
        last_in_region[region] = last_sibling[sibling_key] = index


def _tree_distance(left: Element, right: Element) -> int:
    """Return the path length between two elements, capped at `MAX_TREE_DISTANCE`."""
    distance = 0
    while left is not right and distance < MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
