"""Score DOM nodes and decode the scores into a consistent selection of main text nodes."""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from weekone.llm.common.arrays import lengths_to_offsets
from weekone.llm.common.tasks import annotate
from weekone.llm.extraction.boosting import BoostedTrees, BoostingConfig
from weekone.llm.extraction.dom import SEPARATORS, NEW_LINE, NO_GAP, Forest
from weekone.llm.extraction.features import node_features
from weekone.llm.extraction.layouts import labelled_page
from weekone.llm.extraction.markup import NodeKind

MAX_TRAINING_PAGES = 1500


def extract_text(
    pages: DataFrame,
    model: BoostedTrees | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``text`` column with the main text of ``html``, one block per line in document order.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    A line break ends a block. Null pages, empty pages and pages without main text produce an empty
    string. Each page is parsed independently and in full, however long, deeply nested or malformed,
    so duplicate rows produce the same text. The result includes the columns in ``keep``, which
    defaults to all columns except an existing ``text``. An empty input produces no rows.
    """
    trees = model or default_model()

    def extract_batch(html: pa.Array) -> list[list[str]]:
        return [extract_main_texts(html.to_pylist(), trees)]

    return annotate(pages, extract_batch, "text string", keep, column="html")


def fit_extractor(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    boosting: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit a model on pages whose ``html`` is labelled with its main ``text``, one block per line.

    At most ``max_pages`` pages are sampled by a hash of their HTML. Rows with a null in either
    column are dropped. Raises ``ValueError`` if no remaining page contains text.
    """
    sampled_pages = (
        labelled_pages.select("html", "text")
        .dropna()
        .orderBy(xxhash64("html"))
        .limit(max_pages)
    )
    return _fit(sampled_pages.collect(), boosting)


@cache
def default_model() -> BoostedTrees:
    """Return a deterministic model trained on common layouts, for corpora without labelled pages."""
    return _fit(
        [labelled_page(seed) for seed in range(MAX_TRAINING_PAGES)], BoostingConfig()
    )


def extract_main_texts(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    forest = Forest.parse(pages)
    scorable = _is_scorable(forest)
    log_odds = np.zeros(len(scorable))
    log_odds[scorable] = model.log_odds(
        node_features(forest).compress(scorable, axis=1)
    )
    selected = decode(forest.parent, log_odds)
    parts_by_page = [[] for _ in pages]
    max_gap = NO_GAP
    for node, page, gap, text in _iter_leaves(forest):
        max_gap = max(max_gap, gap)
        if selected[node]:
            parts_by_page[page] += SEPARATORS[max_gap], text
            max_gap = NO_GAP
    return ["".join(parts[1:]) for parts in parts_by_page]


def decode(parent: np.ndarray, log_odds: np.ndarray) -> list[bool]:
    """Return the most likely node selection in which no selected node has a dropped ancestor.

    A bottom-up pass computes each node's gain as its log odds plus its children's positive gains.
    A top-down pass selects a node if its parent is selected and its gain is strictly positive.
    """
    parents = parent.tolist()
    gains = log_odds.tolist()
    for node in reversed(range(len(parents))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    selected = [True] * len(parents)
    for node, parent_node in enumerate(parents):
        selected[node] = selected[parent_node] and gains[node] > 0
    return selected


def _fit(pages: Sequence[tuple[str, str]], boosting: BoostingConfig) -> BoostedTrees:
    """Fit on (html, text) pairs, labelling a node positive if its subtree contains main text."""
    forest = Forest.parse([html for html, _ in pages] or [""])
    if not forest.texts:
        raise ValueError("there is no page with text to learn from")
    lines = [set(text.split("\n")) for _, text in pages]
    gaps_after = np.roll(forest.gap[forest.kind == NodeKind.TEXT], -1).tolist()
    is_main = np.zeros(len(forest.parent), bool)
    for (node, page, gap, text), gap_after in zip(_iter_leaves(forest), gaps_after):
        is_whole_line = gap == gap_after == NEW_LINE
        is_main[node] = text in (lines[page] if is_whole_line else pages[page][1])
    scorable = _is_scorable(forest)
    samples = node_features(forest).compress(scorable, axis=1)
    return boosting.fit(samples, _subtree_contains(forest, is_main)[scorable])


def _iter_leaves(forest: Forest) -> zip:
    """Iterate over the leaves as (node index, page index, preceding gap, text) tuples."""
    nodes = np.flatnonzero(forest.kind == NodeKind.TEXT)
    pages = np.cumsum(forest.depth == 0)[nodes] - 1
    return zip(nodes.tolist(), pages.tolist(), forest.gap[nodes].tolist(), forest.texts)


def _is_scorable(forest: Forest) -> np.ndarray:
    """Return a mask of the nodes that contain text, excluding anonymous single-child wrappers.

    Scoring such a wrapper would double-count its child's score.
    """
    is_wrapper = (
        (forest.kind == NodeKind.BOX) & (forest.hints == 0) & (forest.class_hash == 0)
    )
    is_wrapper &= forest.end == np.roll(forest.end, -1)
    return _subtree_contains(forest, forest.kind == NodeKind.TEXT) & ~is_wrapper


def _subtree_contains(forest: Forest, mask: np.ndarray) -> np.ndarray:
    prefix_sums = lengths_to_offsets(mask)
    return prefix_sums[forest.end] > prefix_sums[:-1]
