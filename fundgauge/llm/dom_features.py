"""Per-node DOM features for the content extraction model, and decoding of its logits.

Nested nodes with identical text are collapsed into one box. Sizes, depths and siblings are computed
on boxes, so the features are invariant to the number of plain wrapper elements a site uses.
"""

import numpy as np

from fundgauge.llm.dom import Forest, NodeFlag

FEATURE_BINS = 32

_CONTENT_TAG_FLAGS = NodeFlag.ARTICLE | NodeFlag.MAIN
_BOILERPLATE_TAG_FLAGS = NodeFlag.FOOTER | NodeFlag.NAV | NodeFlag.ASIDE | NodeFlag.FORM
_BOILERPLATE_WORD_FLAGS = (
    NodeFlag.FOOTER_WORD
    | NodeFlag.MENU_WORD
    | NodeFlag.SIDEBAR_WORD
    | NodeFlag.ADVERT_WORD
    | NodeFlag.NOTICE_WORD
    | NodeFlag.COMMENT_WORD
)


def node_features(forest: Forest) -> np.ndarray:
    """Return a matrix of shape ``(n_features, n_nodes)`` with values below ``FEATURE_BINS``."""
    stats = _SubtreeStats(forest)
    feature_groups = (
        stats.tokens,
        stats.density,
        stats.siblings,
        stats.names,
        stats.context,
    )
    return np.array(
        [feature for group in feature_groups for feature in group()], np.uint8
    )


def normalise_logits_by_box(forest: Forest, logits: np.ndarray) -> np.ndarray:
    """Divide each logit by the number of nodes in its box, so that every box counts once."""
    box_roots = _find_box_roots(
        forest, forest.subtree_sums(list(map(len, forest.texts)))
    )
    return logits / np.bincount(box_roots)[box_roots]


def decode(forest: Forest, logits: np.ndarray) -> np.ndarray:
    """Return the node mask with the highest total logit that includes each kept node's parent."""
    subtree_scores = logits.tolist()
    parents = forest.parent.tolist()
    for node in reversed(range(len(subtree_scores))):
        if subtree_scores[node] > 0:
            subtree_scores[parents[node]] += subtree_scores[node]
    return forest.path_sums((np.array(subtree_scores) <= 0) & (forest.depth > 0)) == 0


def _find_box_roots(forest: Forest, subtree_chars: np.ndarray) -> np.ndarray:
    """Return the outermost node of each node's box."""
    return forest.closest(
        (subtree_chars != subtree_chars[forest.parent]) | (forest.depth == 1)
    )


class _SubtreeStats:
    """Subtree aggregates and ancestor lookups shared by the feature groups."""

    def __init__(self, forest: Forest):
        self.forest, sums = forest, forest.subtree_sums
        self.nodes = np.arange(len(forest.parent))
        self.is_root = forest.depth == 0
        self.root = forest.closest(self.is_root)
        self.own_chars = np.fromiter(map(len, forest.texts), int, len(self.nodes))
        self.own_prose = self.own_chars - forest.link_chars
        self.chars, self.prose = sums(self.own_chars), sums(self.own_prose)
        self.runs, self.titles = sums(self.own_chars > 0), sums(
            self.has(NodeFlag.TITLE)
        )
        self.page_share = _bin_ratio(self.prose, self.prose[self.root])
        self.link_density = _bin_ratio(self.chars - self.prose, self.chars)

        self.box = _find_box_roots(forest, self.chars)
        self.is_box = (self.box == self.nodes) & (self.chars > 0) & ~self.is_root
        self.container = self.box[forest.parent[self.box]]
        self.direct_prose = np.bincount(
            self.container, self.own_prose, len(self.nodes)
        )[self.box]

        # Trust a boilerplate name given two of three signals; otherwise it may come from a heading.
        signals = [
            forest.name_share == 1,
            self.has(NodeFlag.JARGON),
            self.has(NodeFlag.BEYOND_ID),
        ]
        self.is_firm = np.sum(signals, axis=0) >= 2
        has_boilerplate_word = self.has(_BOILERPLATE_WORD_FLAGS)
        self.apart = forest.closest(
            self.has(_BOILERPLATE_TAG_FLAGS) | (has_boilerplate_word & self.is_firm)
        )
        self.hinted = forest.closest(
            (has_boilerplate_word | self.has(NodeFlag.HEADER_WORD)) & ~self.is_firm
        )

        # Sections start with a heading. Entries (comments and teasers) are small and start with a
        # short line or a link.
        text_nodes = np.flatnonzero(self.own_chars)
        self.opening = np.r_[text_nodes, 0][np.searchsorted(text_nodes, self.nodes)]
        is_candidate = self.is_box & (self.runs >= 2) & (self.titles == 0)
        is_heading_text = self.within(self.has(NodeFlag.HEADING)) & (self.own_prose > 0)
        self.is_headed = is_candidate & is_heading_text[self.opening]
        has_short_lead = (self.own_chars[self.opening] < 60) & (self.runs <= 5)
        self.is_entry = is_candidate & has_short_lead & ~self.is_headed

    def has(self, flags: NodeFlag) -> np.ndarray:
        return (self.forest.marks & flags.value) != 0

    def within(self, mask: np.ndarray) -> np.ndarray:
        return self.forest.path_sums(mask) > 0

    def in_box(self, flags: NodeFlag) -> np.ndarray:
        return np.bincount(self.box, self.has(flags), len(self.nodes))[self.box] > 0

    def children(self, mask: np.ndarray | bool) -> np.ndarray:
        """Count the direct child boxes of each node's box that match ``mask``."""
        return np.bincount(self.container, self.is_box & mask, len(self.nodes))[
            self.box
        ]

    def tokens(self) -> list[np.ndarray]:
        """Return indicators for the box's tags and its ancestors' tags and attribute keywords."""
        word_flags = _BOILERPLATE_WORD_FLAGS | NodeFlag.HEADER_WORD
        return [
            self.has(NodeFlag.TEXT),
            *(self.in_box(flag) for flag in NodeFlag if flag <= NodeFlag.ARTICLE),
            *(
                self.within(self.has(flag))
                for flag in NodeFlag
                if NodeFlag.LIST <= flag <= NodeFlag.CONTENT_WORD
            ),
            *(self.within(self.has(flag) & self.is_firm) for flag in word_flags),
        ]

    def density(self) -> list[np.ndarray]:
        """Return size and density features of the subtree."""
        box_counts = self.forest.subtree_sums(self.is_box)[self.box]
        return [
            _bin_log_scale(self.chars),
            _bin_log_scale(self.runs),
            _bin_log_scale(self.chars / np.maximum(box_counts, 1)),
            self.page_share,
            self.link_density,
            self.titles > 0,
            self.forest.subtree_sums(["©" in text for text in self.forest.texts]) > 0,
        ]

    def siblings(self) -> list[np.ndarray]:
        """Return sibling features of the box and of its nearest enclosing section and entry."""
        container = self.container
        direct_prose = self.direct_prose
        child_counts = self.children(True)
        paragraph_counts = self.children(self.in_box(NodeFlag.PARAGRAPH))
        max_child_prose, max_direct_prose = np.zeros((2, len(self.nodes)))
        np.maximum.at(
            max_child_prose, container, self.prose * self.is_box.astype(float)
        )
        np.maximum.at(max_direct_prose, self.root, direct_prose)
        entry = self.forest.closest(self.is_entry)
        section = self.forest.closest(self.is_headed)
        entry_counts = self.children(self.is_entry)
        in_section = self.is_headed[section]
        return [
            _bin_log_scale(child_counts[container]),
            _bin_ratio(paragraph_counts[container], child_counts[container]),
            _bin_ratio(self.prose, max_child_prose[container]),
            self.page_share[container],
            self.link_density[container],
            self.link_density[container[container]],
            self.is_root[container],
            self.titles[container] > 0,
            _bin_ratio(direct_prose[container], max_direct_prose[self.root]),
            _bin_ratio(direct_prose, max_direct_prose[self.root]),
            _bin_log_scale(entry_counts[container[entry]] * self.is_entry[entry]),
            _bin_ratio(entry_counts, child_counts)[container[entry]]
            * self.is_entry[entry],
            _bin_log_scale(
                self.children(self.is_headed)[container[section]] * in_section
            ),
            _bin_log_scale(entry_counts[section] * in_section),
            self.in_box(NodeFlag.ARTICLE)[entry] & self.is_entry[entry],
            self.in_box(NodeFlag.SECTION)[section],
            (self.prose == self.own_prose[self.opening])[section] & in_section,
            self.link_density[section] * in_section,
            (self.titles[container[section]] > 0) & in_section,
        ]

    def names(self) -> list[np.ndarray]:
        """Return name-confidence and structure features of the nearest boilerplate ancestors."""
        is_headed = self.is_headed[self.box]
        entry_counts = self.forest.subtree_sums(self.is_entry)
        features = [
            ~self.is_root,
            _bin_ratio(self.forest.name_share, 1),
            self.has(NodeFlag.BEYOND_ID),
            self.has(NodeFlag.JARGON),
            self.page_share,
            self.link_density,
            is_headed,
            is_headed & self.in_box(NodeFlag.SECTION),
            self.in_box(NodeFlag.HEADING | NodeFlag.TITLE),
            _bin_log_scale(entry_counts[self.box]),
            _bin_log_scale(self.children(self.is_headed)[self.container]),
        ]
        features = [feature * ~self.is_root for feature in features]
        return [
            feature[ancestor]
            for ancestor in (self.apart, self.hinted)
            for feature in features
        ]

    def context(self) -> list[np.ndarray]:
        """Return features for depth, position relative to the article and title, and the page."""
        forest = self.forest
        sums = self.forest.subtree_sums
        is_root = self.is_root
        boilerplate = self.apart
        root = self.root
        titles = self.titles
        is_header = self.has(NodeFlag.HEADER) | (
            self.has(NodeFlag.HEADER_WORD) & self.is_firm
        )
        article, content = (
            forest.closest(self.has(flags))
            for flags in (_CONTENT_TAG_FLAGS, NodeFlag.CONTENT_WORD)
        )
        header = forest.closest(is_header)
        own_clean_prose = self.own_prose * is_root[boilerplate]
        clean_prose = sums(own_clean_prose)
        article_prose, content_prose = (
            sums(own_clean_prose * ~is_root[ancestor])
            for ancestor in (article, content)
        )
        title_chars = sums(
            self.own_chars * self.within(is_header | self.has(NodeFlag.TITLE))
        )
        is_story = (titles > 0) & (clean_prose > title_chars)
        story = self.box[forest.closest(is_story)]
        depth = forest.path_sums(self.is_box)
        cumulative_titles = np.cumsum(self.has(NodeFlag.TITLE))
        return [
            np.minimum(depth, FEATURE_BINS - 1),
            article_prose > 0,
            (titles[boilerplate] > 0) | is_root[boilerplate],
            (sums(self.has(_CONTENT_TAG_FLAGS)) > self.has(_CONTENT_TAG_FLAGS))[
                boilerplate
            ]
            & ~is_root[boilerplate],
            np.sign(article - boilerplate) + 1,
            self.page_share[article] * ~is_root[article],
            (titles[article] > 0) & ~is_root[article],
            ~is_root[header],
            header > np.maximum(article, content),
            sums(story == self.nodes)[story] == 1,
            is_root[story],
            self.page_share[story],
            _bin_ratio(self.direct_prose[story], self.prose[story]),
            (depth - depth[story]).clip(0, FEATURE_BINS - 1),
            titles[root] > 0,
            cumulative_titles - cumulative_titles[root] < titles[root],
            _bin_ratio(article_prose[root], clean_prose[root]),
            _bin_ratio(content_prose[root], clean_prose[root]),
            (article_prose[root] > 0) & is_root[article] & (article_prose == 0),
        ]


def _bin_ratio(numerator: np.ndarray, denominator: np.ndarray | int) -> np.ndarray:
    return np.ceil(
        (FEATURE_BINS - 1) * np.minimum(numerator / np.maximum(denominator, 1), 1)
    ).astype(np.uint8)


def _bin_log_scale(values: np.ndarray) -> np.ndarray:
    return np.minimum(2 * np.log2(1 + values), FEATURE_BINS - 1).astype(np.uint8)
