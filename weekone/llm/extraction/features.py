"""Language-independent DOM node features for the extraction model."""

import numpy as np

from weekone.llm.common.arrays import lengths_to_offsets
from weekone.llm.extraction.dom import NEW_LINE, Forest
from weekone.llm.extraction.markup import Hint, NodeKind

# Sentinel distance used when there is no matching ancestor.
MAX_DISTANCE = 99


def node_features(forest: Forest) -> np.ndarray:
    """Return the feature matrix, of shape (n_features, n_nodes)."""
    stats = _ForestStats(forest)
    features = [
        *stats.markup(),
        *stats.density(stats.nodes),
        *stats.density(forest.parent),
        *stats.density(stats.container),
        *stats.siblings(),
        *stats.neighbours(),
        *stats.ancestry(),
        *stats.landmarks(),
    ]
    return np.array(features, np.float32)


class _ForestStats:
    """Per-node statistics used to compute features.

    ``prose`` is the length of non-link text. A container's ``mass`` is the length of non-link text
    in its own paragraphs, excluding nested containers.
    """

    def __init__(self, forest: Forest):
        self.forest = forest
        self.nodes = np.arange(len(forest.parent))
        self.roots = np.flatnonzero(forest.parent == self.nodes)
        self.page = np.cumsum(forest.parent == self.nodes) - 1
        self.root = self.roots[self.page]
        self.container = self.nearest(forest.kind >= NodeKind.BOX)

        own_prose = forest.characters - forest.linked
        self.prose_before = lengths_to_offsets(own_prose)
        self.prose, self.characters = self.within(own_prose), self.within(
            forest.characters
        )
        self.blocks, self.stops = self.within(
            forest.kind == NodeKind.TEXT
        ), self.within(forest.stops)
        self.tags = self.within(forest.inline_tags + (forest.kind != NodeKind.TEXT))
        self.mass = np.bincount(self.container, own_prose, len(self.nodes))
        self.page_prose = self.prose[self.root]

    def within(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.forest.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to the root."""
        ancestor = np.where(mask, self.nodes, self.forest.parent)
        while not np.array_equal(next_ancestor := ancestor[ancestor], ancestor):
            ancestor = next_ancestor
        return ancestor

    def markup(self) -> list[np.ndarray]:
        forest = self.forest
        leaves = np.flatnonzero(self.forest.kind == NodeKind.TEXT)
        continues_line = forest.gap[leaves] < NEW_LINE
        shares_line = np.zeros(len(self.nodes), bool)
        shares_line[leaves] = continues_line | np.roll(continues_line, -1)
        return [
            self.within(shares_line) == self.blocks,
            forest.kind,
            forest.kind[forest.parent],
            forest.kind[self.container],
            forest.depth,
            forest.hints,
            forest.hints[forest.parent],
            forest.hints[self.nearest(forest.hints > 0)],
            *(forest.hints & hint > 0 for hint in Hint),
        ]

    def density(self, nodes: np.ndarray) -> list[np.ndarray]:
        """Return text size and link, punctuation and tag density features for the given subtrees."""
        characters = self.characters[nodes]
        return [
            characters,
            self.blocks[nodes],
            _safe_ratio(self.prose[nodes], characters),
            _safe_ratio(self.stops[nodes], characters),
            _safe_ratio(characters, self.tags[nodes]),
            _safe_ratio(self.prose[nodes], self.page_prose),
        ]

    def siblings(self) -> list[np.ndarray]:
        """Return sibling similarity features.

        Repeated similar containers indicate comments or teasers; repeated paragraphs indicate
        articles.
        """
        forest, parent = self.forest, self.forest.parent
        has_text = (self.characters > 0) & (parent != self.nodes)
        sibling_count = np.bincount(parent, has_text, len(parent))[parent]
        group_keys = parent << 36 | forest.class_hash << 4 | forest.kind
        _, group_ids = np.unique(group_keys, return_inverse=True)
        group_size = np.bincount(group_ids, has_text)[group_ids]
        group_prose = np.bincount(group_ids, self.prose)[group_ids]
        repeated_box = self.nearest(
            (group_size > 1) & (forest.kind >= NodeKind.BOX) & (self.blocks > 1)
        )
        return [
            sibling_count,
            group_size,
            group_size[parent],
            group_size[self.container],
            group_size[repeated_box],
            _safe_ratio(self.prose[repeated_box], group_prose[repeated_box]),
            _safe_ratio(self.characters * sibling_count, self.characters[parent]),
            _safe_ratio(group_prose, self.prose[parent]),
            _safe_ratio(group_prose, self.page_prose)[self.container],
        ]

    def neighbours(self) -> list[np.ndarray]:
        """Return features of the sibling paragraph prose before and after each node.

        Nodes without any fall back to their nearest ancestor that has some.
        """
        forest, parent = self.forest, self.forest.parent
        paragraph_prose = self.prose * (
            (forest.kind == NodeKind.PARAGRAPH) & (forest.hints < Hint.CHROME)
        )
        order = np.argsort(parent, kind="stable")
        prefix_sums = lengths_to_offsets(paragraph_prose[order])
        before = np.empty(len(paragraph_prose), np.int64)
        before[order] = (
            prefix_sums[:-1]
            - prefix_sums[np.searchsorted(parent[order], parent[order])]
        )
        after = (
            np.bincount(parent, paragraph_prose, len(paragraph_prose))[parent]
            - before
            - paragraph_prose
        )
        ancestor = self.nearest(before + after > 0)
        return [
            before[ancestor],
            after[ancestor],
            forest.kind[ancestor],
            forest.class_hash[ancestor] > 0,
            self.blocks[ancestor],
        ]

    def ancestry(self) -> list[np.ndarray]:
        """Return the distance to the nearest ancestor in each category and its share of page prose."""
        forest = self.forest
        category_masks = [
            (forest.kind == NodeKind.ARTICLE) | (forest.hints == Hint.CONTENT),
            (forest.kind == NodeKind.BANNER) | (forest.hints & Hint.BANNER > 0),
            (forest.kind >= NodeKind.FORM) | (forest.hints & Hint.CHROME > 0),
            forest.hints & Hint.COMMENTS > 0,
            forest.kind == NodeKind.MARGIN,
            forest.kind == NodeKind.FORM,
            forest.hints & Hint.INSERT > 0,
        ]
        features = []
        for mask in category_masks:
            ancestor = self.nearest(mask)
            features += [
                np.where(
                    mask[ancestor], forest.depth - forest.depth[ancestor], MAX_DISTANCE
                ),
                np.where(
                    mask[ancestor],
                    _safe_ratio(self.prose[ancestor], self.page_prose),
                    MAX_DISTANCE,
                ),
                mask[ancestor]
                & (self.within(forest.kind == NodeKind.HEADLINE)[ancestor] == 0),
            ]
        return [*features, self.within(category_masks[0])[self.root] > 0]

    def landmarks(self) -> list[np.ndarray]:
        """Return each node's position relative to the page's headline and main container.

        The main container has the highest ``mass`` after down-weighting likely boilerplate.
        """
        forest, parent = self.forest, self.forest.parent
        is_boilerplate = (forest.kind == NodeKind.MARGIN) | (
            forest.hints >= Hint.CHROME
        )
        is_boilerplate &= self.within(forest.kind == NodeKind.HEADLINE) == 0
        weight = np.where(is_boilerplate[self.nearest(is_boilerplate)], 0.01, 1)
        is_headline = (forest.kind[parent] == NodeKind.HEADLINE) & (
            forest.kind == NodeKind.TEXT
        )
        headline = self._largest(is_headline * (self.prose + 1))
        main_container = self._largest(self.mass * weight)
        features = [
            _safe_ratio(self.mass[self.container], self.mass[main_container]),
            _safe_ratio(
                self.prose_before[:-1] - self.prose_before[self.root], self.page_prose
            ),
            headline != self.root,
        ]
        for landmark in (headline, main_container):
            common_ancestor = self.nearest(
                (self.nodes <= landmark) & (landmark < forest.end)
            )
            prose_offset = (
                self.prose_before[self.container] - self.prose_before[landmark]
            )
            features += [
                forest.depth[self.container] - forest.depth[common_ancestor],
                forest.depth[self.container[landmark]] - forest.depth[common_ancestor],
                common_ancestor == self.nodes,
                self.nodes > landmark,
                _safe_ratio(
                    self.characters[common_ancestor], self.characters[self.root]
                ),
                _safe_ratio(
                    self.prose[common_ancestor], self.characters[common_ancestor]
                ),
                prose_offset,
            ]
        return features

    def _largest(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the argmax of ``values`` within its page (the first on ties)."""
        is_largest = values == np.maximum.reduceat(values, self.roots)[self.page]
        candidates = np.where(is_largest, self.nodes, len(self.nodes))
        return np.minimum.reduceat(candidates, self.roots)[self.page]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
