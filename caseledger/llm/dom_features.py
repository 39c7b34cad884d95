"""Vectorized DOM node features for batches of pages, and tree-constrained node selection."""

import numpy as np

from caseledger.llm.batches import run_start_mask
from caseledger.llm.dom import ATTRIBUTE_WORDS, CUE_BITS, Forest

_BOILERPLATE_CUES = (
    "hidden",
    "furniture_tag",
    *ATTRIBUTE_WORDS.keys() - {"content_word", "header_word"},
)


class ForestArrays:
    """Array representation of a :class:`~caseledger.llm.dom.Forest` for level-order traversal."""

    def __init__(self, forest: Forest):
        self.forest = forest
        self.parent, self.depth = np.array([forest.parents, forest.depths], np.int64)
        self.chars = np.array([len(text) for text in forest.texts], float)
        self.page = np.cumsum(self.depth == 0) - 1
        depth_order = np.argsort(self.depth, kind="stable")
        level_starts = np.flatnonzero(run_start_mask(self.depth[depth_order]))[1:]
        self.roots, *self._levels = np.split(depth_order, level_starts)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node and its descendants."""
        sums = np.array(values, float)
        for level in reversed(self._levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node and its ancestors."""
        sums = np.array(values, float)
        for level in self._levels:
            sums[level] += sums[self.parent[level]]
        return sums

    def of_children(
        self, values: np.ndarray, agg_func: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate non-negative values over each node's children (sum by default)."""
        aggregated = np.zeros(len(self.parent))
        agg_func.at(aggregated, self.parent, np.where(self.depth > 0, values, 0.0))
        return aggregated

    def labels(self) -> np.ndarray:
        """Return a mask of nodes whose subtree contains main text.

        Unlabelled nodes inherit the label of their nearest labelled ancestor.
        """
        has_label, is_main = np.zeros((2, len(self.parent)), bool)
        has_label[list(self.forest.labels)] = True
        is_main[list(self.forest.labels)] = list(self.forest.labels.values())
        for level in self._levels:
            is_main[level] = np.where(
                has_label[level], is_main[level], is_main[self.parent[level]]
            )
        return self.below(is_main * self.chars) > 0

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return a mask of the ancestor-closed set of nodes that maximizes total log-odds.

        A high-scoring paragraph cannot be selected inside a rejected comment section, but enough
        high-scoring paragraphs can outweigh a low-scoring wrapper.
        """
        best_scores = np.array(log_odds, float)
        for level in reversed(self._levels):
            np.add.at(
                best_scores, self.parent[level], np.maximum(best_scores[level], 0)
            )
        return self.above(best_scores <= 0) == 0

    def features(self) -> np.ndarray:
        """Build the feature matrix, with one row per feature and one column per node."""
        cues = np.array(self.forest.cues, np.int64)
        has_cue = {cue: (cues & bit) > 0 for cue, bit in CUE_BITS.items()}
        parent, root = self.parent, self.roots[self.page]
        ones = np.ones(len(cues))
        link_chars = np.array(self.forest.link_chars, float)
        n_chars = self.below(self.chars)
        n_nodes = self.below(ones)
        n_text_runs = self.below(has_cue["text"])
        link_density = _safe_ratio(self.below(link_chars), n_chars)

        is_boilerplate = (
            np.logical_or.reduce([has_cue[cue] for cue in _BOILERPLATE_CUES])
            & ~has_cue["page"]
        )
        is_content = has_cue["article"] | has_cue["main"] | has_cue["content_word"]
        is_header = has_cue["header"] | has_cue["header_word"]
        n_titles = self.below(has_cue["title"])
        # A wrapper such as "sidebar-layout" is not boilerplate if it contains the page title.
        in_boilerplate = self.above(is_boilerplate & (n_titles == 0))
        in_header = self.above(is_header)
        in_content = self.above(is_content)
        in_article = self.above(has_cue["article"])
        is_titled_content = is_content & (n_titles > 0)
        n_content_nodes = self.below(is_content & (in_boilerplate == 0))
        n_articles = self.below(has_cue["article"] & (in_boilerplate == 0))

        # Prose is non-link text outside boilerplate. Aggregate it at each paragraph's parent.
        node_prose = (self.chars - link_chars) * (in_boilerplate == 0)
        subtree_prose = self.below(node_prose)
        container_prose = self.of_children(self.of_children(node_prose))
        max_container_prose = np.maximum.reduceat(container_prose, self.roots)[
            self.page
        ]
        is_densest = (container_prose == max_container_prose) & (container_prose > 0)
        # A title belongs to its parent, or to the header's parent if it is in a content header.
        is_heading = (has_cue["title"] & (in_header == 0)) | (
            is_header & (n_titles > 0) & (in_content > 0)
        )
        has_heading = self.of_children(is_heading) > 0
        n_children = self.of_children(ones)
        cumulative_titles = np.cumsum(has_cue["title"])

        node_features = [
            is_boilerplate,
            is_content,
            n_chars,
            link_density,
            n_chars / n_nodes,
            _safe_ratio(n_chars, n_text_runs),
            _safe_ratio(n_chars, n_chars[root]),
            _safe_ratio(subtree_prose, subtree_prose[root]),
            n_titles,
            n_content_nodes,
            n_articles,
            self.below(is_densest),
            n_children,
            _safe_ratio(self.of_children(has_cue["paragraph"]), n_children),
        ]
        sibling_features = [
            _safe_ratio(n_chars, n_chars[parent]),
            _safe_ratio(n_chars, self.of_children(n_chars, np.maximum)[parent]),
            _safe_ratio(
                subtree_prose, self.of_children(subtree_prose, np.maximum)[parent]
            ),
            (np.arange(len(cues)) - parent) / n_nodes[parent],
        ]
        page_features = [
            self.depth,
            in_boilerplate,
            self.above(is_boilerplate),
            in_header,
            in_content,
            in_article,
            self.above(is_densest),
            self.above(has_heading),
            self.above(link_density > 0.5),
            cumulative_titles - cumulative_titles[root],
            (n_articles[root] > 0) & (n_articles == 0) & (in_article == 0),
            (n_content_nodes[root] > 0) & (n_content_nodes == 0) & (in_content == 0),
            self.above(has_cue["main"]),
            self.above(is_titled_content & (self.below(is_titled_content) == 1)),
            (np.arange(len(cues)) - root) / n_nodes[root],
            *(
                count[root]
                for count in (n_titles, n_content_nodes, n_articles, subtree_prose)
            ),
        ]
        parent_features = [
            *node_features,
            *(
                has_cue[cue]
                for cue in ("paragraph", "title", "heading", "list", "page")
            ),
        ]
        base_features = [
            *has_cue.values(),
            *node_features,
            *sibling_features,
            *page_features,
        ]
        return np.array(
            [*base_features, *(feature[parent] for feature in parent_features)],
            np.float32,
        )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
