"""Parse an HTML page into an array-based element tree with visible text and features for the extraction model."""

from __future__ import annotations

import operator
import re
from collections import defaultdict
from collections.abc import Container
from functools import lru_cache
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import numpy as np

# HTML tags grouped by function.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "script style title noscript template svg iframe object canvas select textarea audio video".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = frozenset("p pre blockquote".split())
LIST_TAGS = frozenset("ul ol li dl dt dd".split())
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog button".split())
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role that usually indicate boilerplate or article content.
BOILERPLATE_KEYWORDS = frozenset(
    "ad adbox ads adslot advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion foot footer "
    "gdpr header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar topnav widget "
    # Adverts and comments in German, French and Spanish.
    "anzeige werbung kommentar kommentare publicite commentaire commentaires publicidad comentario comentarios".split()
)
ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())

FEATURES = (
    *(
        "in_landmark",
        "beside_landmark",
        "above_landmark",
        "named_article",
        "in_furniture",
    ),
    *("in_core", "beside_core", "above_core", "in_menu"),
    *("any", "inline", "heading", "prose", "list", "container"),
    *(
        "page_share",
        "prose_share",
        "holds_headline",
        "link_share",
        "own_share",
        "log_size",
        "loose_share",
    ),
)

_DEPTH_DECAY = 0.4
_HEADLINE_FACTOR = 8
_MIN_MENU_LINKS = 3
_MENU_LINK_DENSITY = 0.9
# Python rejects integers with thousands of digits, and eight are enough to identify an out-of-range code point.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Class names such as "has-sidebar" or "tag-social" describe a state or a topic, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")


class TextRun(NamedTuple):
    """A text segment directly inside ``node``. Runs with the same ``block`` are rendered as one paragraph."""

    node: int
    block: int
    text: str


class Page(NamedTuple):
    """A parsed page with nodes in document order (parents before children). Node 0 is the root, with parent -1."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray
    runs: list[TextRun]

    def feature(self, name: str) -> np.ndarray:
        """Return the named feature's value for every node."""
        return self.features[:, FEATURES.index(name)]

    def blocks(self, node_mask: np.ndarray) -> list[tuple[str, list[TextRun]]]:
        """Group the selected nodes' runs into non-empty text blocks, with whitespace collapsed and trimmed."""
        selected_runs = (run for run in self.runs if node_mask[run.node])
        groups = (
            list(runs) for _, runs in groupby(selected_runs, lambda run: run.block)
        )
        return [
            (text, runs)
            for runs in groups
            if (text := " ".join("".join(run.text for run in runs).split()))
        ]


class _MarkupHints(NamedTuple):
    """Content hints derived from an element's own tag and attributes. ``furniture`` indicates boilerplate."""

    furniture: bool
    header: bool
    landmark: int
    named_article: bool


ARTICLE_HINTS = ("landmark", "named_article")
ALL_HINTS = _MarkupHints._fields
_MAIN, _ARTICLE = 1, 2


@lru_cache(maxsize=4096)
def _parse_markup_hints(tag: str, names: str, role: str, hidden: bool) -> _MarkupHints:
    words = {
        word.lower()
        for word in _NAME_TOKEN_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", f"{names} {role}")
        )
    }
    if tag in ("html", "body", "main"):
        words = set()
    matches = words & BOILERPLATE_KEYWORDS | {tag} & BOILERPLATE_TAGS
    landmark = (
        _ARTICLE if "article" in (tag, role) else _MAIN if "main" in (tag, role) else 0
    )
    return _MarkupHints(
        hidden or bool(matches),
        matches == {"header"} and not hidden,
        landmark,
        bool(words & ARTICLE_KEYWORDS),
    )


class _TreeBuilder(HTMLParser):
    """Builds the element tree in linear time, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.tags = ["body"]
        self.parents = [-1]
        self.marks = [_parse_markup_hints("body", "", "", False)]
        self.runs: list[TextRun] = []
        self._open, self._open_blocks = [0], [0]
        self._open_by_tag: defaultdict[str, list[int]] = defaultdict(list)
        self._block = self._invisible = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            self._block += tag == "hr"
            if tag == "br":
                self.handle_data(" ")
            return
        is_block = (
            tag not in INLINE_TAGS and tag not in INVISIBLE_TAGS and not self._invisible
        )
        if is_block:
            self._block += 1
            while self.tags[self._open_blocks[-1]] in (
                "p",
                "head",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(self._open_blocks[-1])
        attributes = {name: value or "" for name, value in attrs}
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        node = len(self.tags)
        names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
        # A single-word label describes the element's role; a longer one may just repeat its headline.
        if (label := attributes.get("aria-label", "")).isalpha():
            names += f" {label}"
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        self.marks.append(
            _parse_markup_hints(tag, names, attributes.get("role", ""), hidden)
        )
        self._open.append(node)
        self._open_by_tag[tag].append(node)
        self._invisible += tag in INVISIBLE_TAGS
        if is_block:
            self._open_blocks.append(node)

    def handle_endtag(self, tag: str) -> None:
        open_nodes = self._open_by_tag[tag]
        if open_nodes and (
            tag not in INLINE_TAGS or open_nodes[-1] > self._open_blocks[-1]
        ):
            self._close(open_nodes[-1])

    def handle_data(self, data: str) -> None:
        if not self._invisible:
            self.runs.append(TextRun(self._open[-1], self._block, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as the start of a comment, as HTML does. The base class fails on all but a few keywords."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is not needed."""
        return j

    def _close(self, node: int) -> None:
        while self._open[-1] >= node:
            closed_node = self._open.pop()
            self._open_by_tag[self.tags[closed_node]].pop()
            self._invisible -= self.tags[closed_node] in INVISIBLE_TAGS
            if closed_node == self._open_blocks[-1]:
                self._open_blocks.pop()
                self._block += 1


def parse_page(html: str | None, ignored_hints: tuple[str, ...] = ()) -> Page:
    """Parse possibly malformed HTML into a ``Page``. A truncated tag at the end of the input is dropped."""
    html = _OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", (html or "").removeprefix("\ufeff"))
    truncated_tag = re.compile(r"<[A-Za-z/!?]").search(html, html.rfind(">") + 1)
    tree = _TreeBuilder()
    tree.feed(html[: truncated_tag.start()] if truncated_tag else html)
    if not tree.rawdata.startswith("<!--"):
        tree.close()
    if ignored_hints:
        tree.marks = [
            hints._replace(**dict.fromkeys(ignored_hints, False))
            for hints in tree.marks
        ]
    depths = [0] * len(tree.parents)
    for node in range(1, len(depths)):
        depths[node] = depths[tree.parents[node]] + 1
    return Page(
        np.array(tree.parents),
        np.array(depths),
        _extract_node_features(tree),
        tree.runs,
    )


def subtree_sums(parents: list[int], values: list[int]) -> list[int]:
    """Return the sum of ``values`` over each node and its descendants."""
    sums = list(values)
    for node in range(len(sums) - 1, 0, -1):
        sums[parents[node]] += sums[node]
    return sums


def propagate_flags_down(parents: list[int], flags: list[bool]) -> list[bool]:
    """Return whether each node or any of its ancestors is flagged."""
    flags = list(flags)
    for node in range(1, len(flags)):
        flags[node] = flags[node] or flags[parents[node]]
    return flags


def _path_to_root(parents: list[int], node: int) -> list[int]:
    """Return the node followed by its ancestors, ending at the root."""
    path = [node]
    while path[-1]:
        path.append(parents[path[-1]])
    return path


def _flag_boilerplate(
    tree: _TreeBuilder, own_lengths: list[int], h1_counts: list[int]
) -> list[bool]:
    """Flag boilerplate elements. Main content wrappers, such as a site-wide form, are exempt regardless of name."""
    parents, tags = tree.parents, tree.tags
    main_counts = subtree_sums(
        parents, [hints.landmark == _MAIN for hints in tree.marks]
    )
    article_counts = subtree_sums(
        parents, [hints.landmark == _ARTICLE for hints in tree.marks]
    )
    is_boilerplate = [
        hints.furniture and not n_main and not (tag == "form" and n_articles)
        for hints, tag, n_main, n_articles in zip(
            tree.marks, tags, main_counts, article_counts
        )
    ]
    remaining_tags = [
        tag
        for tag, excluded in zip(tags, propagate_flags_down(parents, is_boilerplate))
        if not excluded
    ]
    if "h1" in remaining_tags and remaining_tags.count("p") > 1:
        return is_boilerplate

    # No article-like content remains, so a name such as "comments-open" or "sidebar-left" may be a false positive.
    lengths = subtree_sums(parents, own_lengths)
    for node, hints in enumerate(tree.marks):
        if h1_counts[node] and 2 * lengths[node] > lengths[0] and not hints.header:
            is_boilerplate[node] = False
    titled_articles = [
        node
        for node, hints in enumerate(tree.marks)
        if hints.landmark == _ARTICLE and h1_counts[node]
    ]
    if len(titled_articles) == 1 and "h1" not in remaining_tags:
        for node in _path_to_root(parents, titled_articles[0]):
            is_boilerplate[node] &= tags[node] in BOILERPLATE_TAGS
    return is_boilerplate


def _flag_landmarks(
    tree: _TreeBuilder,
    own_lengths: list[int],
    h1_counts: list[int],
    in_boilerplate: list[bool],
) -> list[bool]:
    """Flag the article's landmarks: substantial ``article`` elements, falling back to ``main``.

    Candidates must contain the headline or, combined, a third of the text; otherwise they are treated as teasers for
    other pages. Multiple untitled candidates on a page that has a headline are treated as comments.
    """
    lengths = subtree_sums(
        tree.parents,
        [
            0 if excluded else length
            for length, excluded in zip(own_lengths, in_boilerplate)
        ],
    )

    def are_comments(nodes: list[int]) -> bool:
        if len(nodes) < 2 or not any(
            tag == "h1" and not excluded
            for tag, excluded in zip(tree.tags, in_boilerplate)
        ):
            return False
        h2_counts = subtree_sums(tree.parents, [tag == "h2" for tag in tree.tags])
        return not any(h2_counts[node] for node in nodes)

    is_landmark = [False] * len(own_lengths)
    for kind in (_ARTICLE, _MAIN):
        candidates = [
            node
            for node, hints in enumerate(tree.marks)
            if hints.landmark == kind and not in_boilerplate[node]
        ]
        max_length = max((lengths[node] for node in candidates), default=0)
        titled_nodes = [node for node in candidates if h1_counts[node]]
        large_nodes = [node for node in candidates if 3 * lengths[node] >= max_length]
        if (
            titled_nodes
            or large_nodes
            and 3 * sum(lengths[node] for node in large_nodes) >= lengths[0]
            and not are_comments(large_nodes)
        ):
            for node in titled_nodes or large_nodes:
                is_landmark[node] = True
            break
    return is_landmark


def _attach_headline(
    tree: _TreeBuilder, is_article: list[bool], is_boilerplate: list[bool]
) -> None:
    """Add the immediately preceding ``h1`` to an article that does not start with a heading.

    Flags the ``h1`` in ``is_article`` and clears its enclosing headers in ``is_boilerplate``, both in place.
    A header at the very start of the page is skipped because it contains the site name.
    """
    parents, tags = tree.parents, tree.tags
    in_article = propagate_flags_down(parents, is_article)
    in_boilerplate = propagate_flags_down(parents, is_boilerplate)
    text_nodes = [run.node for run in tree.runs if run.text.strip()]
    start_idx = next(
        (
            idx
            for idx, node in enumerate(text_nodes)
            if in_article[node] and not in_boilerplate[node]
        ),
        0,
    )
    if not start_idx or any(
        tags[node] in HEADING_TAGS
        for node in _path_to_root(parents, text_nodes[start_idx])
    ):
        return
    preceding_path = _path_to_root(parents, text_nodes[start_idx - 1])
    headline = next((node for node in preceding_path if tags[node] == "h1"), None)
    boilerplate_ancestors = [node for node in preceding_path if is_boilerplate[node]]
    if headline is None or not all(
        tree.marks[node].header for node in boilerplate_ancestors
    ):
        return
    if boilerplate_ancestors and headline in _path_to_root(parents, text_nodes[0]):
        return
    is_article[headline] = True
    for node in boilerplate_ancestors:
        is_boilerplate[node] = False


def _flag_menu_nodes(
    tree: _TreeBuilder,
    lengths: list[int],
    link_lengths: list[int],
    prose_lengths: list[int],
) -> list[bool]:
    """Flag nodes in blocks with several links and high link density. Blocks inside an ``article`` are exempt."""
    n_links = subtree_sums(
        tree.parents,
        [tag == "a" and length > 0 for tag, length in zip(tree.tags, lengths)],
    )
    if n_links[0] < _MIN_MENU_LINKS:
        return [False] * len(lengths)
    in_article = propagate_flags_down(
        tree.parents, [hints.landmark == _ARTICLE for hints in tree.marks]
    )
    n_content_nodes = subtree_sums(
        tree.parents,
        [inside or tag == "h1" for inside, tag in zip(in_article, tree.tags)],
    )
    is_menu = [
        n_links[node] >= _MIN_MENU_LINKS
        and link_lengths[node] >= _MENU_LINK_DENSITY * length
        and not (prose_lengths[node] or n_content_nodes[node])
        for node, length in enumerate(lengths)
    ]
    return propagate_flags_down(tree.parents, is_menu)


def _flag_core_content(tree: _TreeBuilder, non_link_lengths: list[int]) -> list[bool]:
    """Flag the most likely article element, scored by the amount of text in its nearest descendant blocks.

    Text weight decays with each level of nesting. Elements with a direct ``h1`` child get a large boost.
    """
    parents, tags = tree.parents, tree.tags
    block_lengths = list(non_link_lengths)
    scores = [0.0] * len(tags)
    boosts = [1] * len(tags)
    for node in range(len(tags) - 1, 0, -1):
        if tags[node] in INLINE_TAGS:
            block_lengths[parents[node]] += block_lengths[node]
        else:
            scores[parents[node]] += block_lengths[node] + scores[node] * _DEPTH_DECAY
        if tags[node] == "h1":
            boosts[parents[node]] = _HEADLINE_FACTOR
    best_node = max(
        range(len(tags)),
        key=lambda node: (scores[node] + block_lengths[node] / 2) * boosts[node],
    )
    return [node == best_node for node in range(len(tags))]


def _relative_positions(
    parents: list[int], flags: list[bool]
) -> list[tuple[bool, bool, bool]]:
    """Return whether each node is inside, beside or an ancestor of the flagged nodes; all false if none is flagged."""
    if not any(flags):
        return [(False, False, False)] * len(flags)
    in_flagged = propagate_flags_down(parents, flags)
    flag_counts = subtree_sums(parents, flags)
    return [
        (inside, not (inside or count), count > 0 and not inside)
        for inside, count in zip(in_flagged, flag_counts)
    ]


def _extract_node_features(tree: _TreeBuilder) -> np.ndarray:
    """Build the feature matrix, with one row per node and columns in ``FEATURES`` order."""
    parents, tags = tree.parents, tree.tags
    own_lengths = [0] * len(tags)
    for run in tree.runs:
        own_lengths[run.node] += len(run.text.strip())
    h1_counts = subtree_sums(parents, [tag == "h1" for tag in tags])
    is_boilerplate = _flag_boilerplate(tree, own_lengths, h1_counts)
    is_landmark = _flag_landmarks(
        tree, own_lengths, h1_counts, propagate_flags_down(parents, is_boilerplate)
    )
    in_landmark = propagate_flags_down(parents, is_landmark)
    # A header that contains the article's headline is content, not boilerplate.
    is_article_header = (
        hints.header and inside and h1_count
        for hints, inside, h1_count in zip(tree.marks, in_landmark, h1_counts)
    )
    is_boilerplate = [
        flagged and not is_header
        for flagged, is_header in zip(is_boilerplate, is_article_header)
    ]

    def get_lengths_within_tags(names: Container[str]) -> list[int]:
        return list(
            map(
                operator.mul,
                own_lengths,
                propagate_flags_down(parents, [tag in names for tag in tags]),
            )
        )

    is_core = [False] * len(tags)
    if not any(is_landmark):
        is_excluded = propagate_flags_down(
            parents,
            [flagged or tag == "a" for flagged, tag in zip(is_boilerplate, tags)],
        )
        is_core = _flag_core_content(
            tree,
            [
                0 if excluded else length
                for length, excluded in zip(own_lengths, is_excluded)
            ],
        )
    _attach_headline(tree, is_landmark if any(is_landmark) else is_core, is_boilerplate)
    in_boilerplate = propagate_flags_down(parents, is_boilerplate)
    landmark_positions = _relative_positions(parents, is_landmark)
    core_positions = _relative_positions(parents, is_core)

    # Exclude boilerplate from the text ratios so that long comment sections do not outweigh a short article.
    own_lengths = [
        0 if excluded else length
        for length, excluded in zip(own_lengths, in_boilerplate)
    ]
    lengths, link_lengths, prose_lengths = (
        subtree_sums(parents, values)
        for values in (
            own_lengths,
            get_lengths_within_tags({"a"}),
            get_lengths_within_tags(PROSE_TAGS),
        )
    )
    in_menu = _flag_menu_nodes(tree, lengths, link_lengths, prose_lengths)
    prose_lengths = (
        prose_lengths
        if prose_lengths[0]
        else list(map(operator.sub, lengths, link_lengths))
    )

    rows = []
    for node, (tag, length, hints) in enumerate(zip(tags, lengths, tree.marks)):
        tag_features = (
            tag in INLINE_TAGS,
            tag in HEADING_TAGS,
            tag in PROSE_TAGS,
            tag in LIST_TAGS,
        )
        own_share = own_lengths[node] / (length or 1)
        page_features = (
            length / (lengths[0] or 1),
            prose_lengths[node] / (prose_lengths[0] or 1),
            h1_counts[node] > 0,
        )
        local_features = (
            link_lengths[node] / (length or 1),
            own_share,
            length.bit_length() / 10,
            own_share * (tag == "body"),
        )
        # Inline elements such as links are classified with the surrounding sentence, not by their own short text.
        text_features = (
            (0,) * len(page_features + local_features)
            if tag in INLINE_TAGS
            else page_features + local_features
        )
        hint_features = (
            *landmark_positions[node],
            hints.named_article,
            in_boilerplate[node],
            *core_positions[node],
            in_menu[node],
        )
        rows.append(
            (*hint_features, True, *tag_features, not any(tag_features), *text_features)
        )
    return np.array(rows, np.float32)
