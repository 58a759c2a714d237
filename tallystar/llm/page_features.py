"""Extract features for each DOM node from a page's markup and structure."""

import re
from bisect import bisect

from tallystar.llm.dom import HEADING_TAGS, TEXT_TAG, WIDGET_TAGS, Node, is_hidden

# A node's role relative to its parent. Each role has its own parent-child potentials.
ROLES = BLOCK, PROSE, BOX, NAMED_CONTENT, ARTICLE, FURNITURE = range(6)

# Each node has one feature from each category; the values are the initial training weights.
FEATURES = {
    "zone": {
        "unmarked": 0.0,
        "beside article": -3.0,
        "in article": 3.0,
        "in furniture": -6.0,
    },
    "core": {"beside": -1.0, "in": 1.5},
    "links in prose": {"few": 0.3, "many": 0.0, "nearly all": -1.0},
    "links in group": {"few": 0.0, "many": -2.0, "nearly all": -8.0},
    "length": {"word": -0.3, "line": 0.0, "sentence": 0.2, "paragraph": 0.4},
}
_ZONE = 0
_CORE = 4
_PROSE_LINKS = 6
_GROUP_LINKS = 9
_LENGTH = 12
_UNMARKED, _BESIDE_ARTICLE, _IN_ARTICLE, _IN_FURNITURE = range(4)
_LINK_SHARES = (0.5, 0.85)
_LENGTHS = (15, 50, 150)

_BOILERPLATE_TAGS = WIDGET_TAGS | {
    "aside",
    "dialog",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
}
_LIST_TAGS = frozenset("dl ol table tbody tfoot thead tr ul".split())
_PROSE_TAGS = (
    HEADING_TAGS
    | _LIST_TAGS
    | set("blockquote dd dt figcaption figure li p pre".split())
)

# Keywords that sites use to label page sections in class, id and role attributes.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer discussion disqus footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination paywall popup promo recommended related replies "
    "reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")


class PageFeatures:
    """The ``roles`` and ``features`` of a page's nodes.

    The core is the element with the most non-link text in its nearest descendants, and the article
    is the closest enclosing element marked as one. If ``read_names`` is false, role classification
    ignores semantic tags and attribute keywords.
    """

    def __init__(self, nodes: list[Node], read_names: bool = True):
        self.nodes = nodes
        self.roles = [_classify_role(node, read_names) for node in nodes]
        self._chars = self.totals([len(node.text) for node in nodes])
        self._links = self.totals([node.link_chars for node in nodes])
        self._titles = self.totals([node.tag == "h1" for node in nodes])
        self._free_wrappers()
        self.features = self._describe()

    def totals(self, values: list[int]) -> list[int]:
        """Sum ``values`` over each node's subtree in place and return the list."""
        for index in range(len(values) - 1, 0, -1):
            values[self.nodes[index].parent] += values[index]
        return values

    def marked_text(self) -> list[str]:
        """Return the text blocks that the markup places in the article, excluding link lists."""
        return [
            node.text
            for node, (zone, _, _, group_links, _) in zip(self.nodes, self.features)
            if node.text
            and zone == _ZONE + _IN_ARTICLE
            and group_links < _GROUP_LINKS + 2
        ]

    def _free_wrappers(self) -> None:
        """Clear the boilerplate role from article headers and wrappers of the title and most text."""
        roles = self.roles
        non_link_chars = self._chars[0] - self._links[0]
        for index, node in enumerate(self.nodes):
            if roles[index] == FURNITURE and self._titles[index]:
                if 2 * (self._chars[index] - self._links[index]) > non_link_chars:
                    roles[index] = ARTICLE if node.tag in ("article", "main") else BOX
                elif self.nodes[node.parent].tag == "article":
                    roles[index] = PROSE

    def _within(self, role: int) -> list[bool]:
        inside = [False] * len(self.nodes)
        for index, node in enumerate(self.nodes):
            inside[index] = self.roles[index] == role or inside[node.parent]
        return inside

    def _core(self, in_boilerplate: list[bool]) -> int:
        weights = [float(len(node.text) - node.link_chars) for node in self.nodes]
        boosts = [20.0 if inside else 1.0 for inside in self._within(ARTICLE)]
        core, best_score = 0, 0.0
        for index in range(len(self.nodes) - 1, -1, -1):
            node, is_container = self.nodes[index], self.roles[index] >= BOX
            if in_boilerplate[index]:
                continue
            if is_container and weights[index] * boosts[index] >= best_score:
                core = index
                best_score = weights[index] * boosts[index]
            weights[node.parent] += (
                weights[index] / 2 if is_container else weights[index]
            )
            if node.tag == "h1":
                boosts[node.parent] *= 1.5
        return core

    def _article(self, core: int) -> int | None:
        candidates = []
        while core >= 0:
            if self.roles[core] in (NAMED_CONTENT, ARTICLE):
                candidates.append(core)
            core = self.nodes[core].parent
        tagged = [index for index in candidates if self.roles[index] == ARTICLE]
        titled = [index for index in candidates if self._titles[index]]
        return next(iter(tagged + titled + candidates), None)

    def _describe(self) -> list[tuple[int, ...]]:
        in_boilerplate = self._within(FURNITURE)
        core = self._core(in_boilerplate)
        article = self._article(core)
        root_defaults = (
            _ZONE + (_UNMARKED if article is None else _BESIDE_ARTICLE),
            _CORE,
            0,
            0,
            0,
        )
        features = []
        for index, (node, chars, link_chars) in enumerate(
            zip(self.nodes, self._chars, self._links)
        ):
            zone, in_core, _, group_links, _ = (
                features[node.parent] if index else root_defaults
            )
            if in_boilerplate[index] or index == article:
                zone = _ZONE + (_IN_FURNITURE if in_boilerplate[index] else _IN_ARTICLE)
            link_density_bin = link_chars and bisect(_LINK_SHARES, link_chars / chars)
            is_group = self.roles[index] >= BOX or node.tag in _LIST_TAGS
            if is_group and node.tag not in ("td", "th"):
                group_links = _GROUP_LINKS + link_density_bin
            in_core = _CORE + 1 if index == core else in_core
            length = _LENGTH + bisect(_LENGTHS, chars)
            features.append(
                (zone, in_core, _PROSE_LINKS + link_density_bin, group_links, length)
            )
        return features


def _classify_role(node: Node, read_names: bool) -> int:
    if node.tag == TEXT_TAG:
        return BLOCK
    default_role = PROSE if node.tag in _PROSE_TAGS else BOX
    if not read_names:
        return default_role
    attributes, tokens = node.attributes or {}, set()
    if attributes:
        attr_text = " ".join(
            attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
        )
        tokens = {
            token.lower()
            for token in _NAME_TOKEN_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", attr_text)
            )
        }
    if node.tag in HEADING_TAGS:
        tokens = set()
    if (
        node.tag in _BOILERPLATE_TAGS
        or tokens & _BOILERPLATE_NAMES
        or is_hidden(attributes)
    ):
        return FURNITURE
    if node.tag in ("article", "main") or attributes.get("role") in ("article", "main"):
        return ARTICLE
    return (
        NAMED_CONTENT
        if default_role == BOX and tokens & _CONTENT_NAMES
        else default_role
    )
