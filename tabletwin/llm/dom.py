"""Parse web pages into flattened DOM trees of block elements and text blocks, with numeric features per node."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, filterfalse, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tabletwin.llm import arrays
from tabletwin.llm.lexicon import TokenBags
from tabletwin.llm.words import is_in_byte_set

# Elements whose content is not markup, elements that never show text, and elements without content.
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
NON_TEXT_TAGS = frozenset(
    "template svg select datalist canvas object audio video annotation annotation-xml".split()
)
VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Block elements end a text block and inline elements never do. Other elements end one only outside running text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center colgroup dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu nav ol option p pre "
    "search section summary table tbody td tfoot th thead tr ul".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
# Maps a start tag to (tags it implicitly closes, scope boundary tags). An element stays open if a scope boundary
# is open inside it.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# Tags grouped by semantic role.
TAG_GROUPS = (
    "article",
    "main",
    "nav menu",
    "header",
    "footer address",
    "aside dialog",
    "form button label fieldset",
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl li dt dd",
    "table tr td th caption",
    "blockquote pre figure figcaption",
)
# Keywords in class, id and role attributes, grouped by category: content, navigation, header, footer,
# sidebars, ads, notices, forms, sharing, comments and hidden elements.
ATTRIBUTE_GROUPS = (
    "article content entry main post story text body prose",
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip tabs links",
    "header masthead topbar top logo brand head hdr",
    "footer contentinfo copyright legal colophon bottom foot ftr",
    "sidebar side aside complementary widget widgets rail related recommended popular trending teaser",
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner adsbygoogle",
    "cookie cookies consent gdpr notice notification alert popup modal overlay dialog disclaimer paywall",
    "form search login signin signup subscribe subscription newsletter",
    "share sharing social follow tags",
    "comment comments reply replies respond responses discussion thread feedback",
    "hidden",
)
# Words are stemmed by truncation. Short words are skipped because they carry no signal about a block's role.
STEM_BYTES = 7
MIN_WORD_BYTES = 4

_TAG_BITS = {
    tag: 1 << bit for bit, group in enumerate(TAG_GROUPS) for tag in group.split()
}
_WORD_BITS = {
    word: 1 << bit
    for bit, group in enumerate(ATTRIBUTE_GROUPS, len(TAG_GROUPS))
    for word in group.split()
}
_HINT_BITS = len(TAG_GROUPS) + len(ATTRIBUTE_GROUPS)
# An element with one of these hints starts a new page region.
_CONTENT_HINTS = _TAG_BITS["article"] | _TAG_BITS["main"] | _WORD_BITS["content"]
_BOILERPLATE_HINTS = (
    sum({*_WORD_BITS.values(), *map(_TAG_BITS.get, ("nav", "footer", "aside", "form"))})
    & ~_CONTENT_HINTS
)
# An inline element with one of these hints is not part of the surrounding sentence.
_AD_OR_HIDDEN_HINTS = _WORD_BITS["advert"] | _WORD_BITS["hidden"]
_PROSE_HINTS = sum(map(_TAG_BITS.get, ("p", "h1", "h2", "li", "td", "blockquote")))

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_RAW_TEXT_END_TAGS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME = re.compile(r"""[^\s"']+""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "category-legal" or "has-sidebar" describe an element's topic or state, not its role.
_TOPIC_OR_STATE = re.compile(
    r"(?:tag|category|topic|has|with|no)[-_].*|.*[-_](?:open|closed|enabled|disabled)"
)
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NON_LETTER_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class _Attributes(NamedTuple):
    """An element's parsed attributes: a ``hints`` bitmask, hashed ``tokens``, and its normalized id as ``slug``."""

    hints: int = 0
    tokens: tuple[int, ...] = ()
    slug: str = ""

    @classmethod
    def of(cls, attributes: str) -> _Attributes:
        hints, tokens, slug = 0, set(), ""
        for attribute, value in _ATTRIBUTE.findall(attributes):
            attribute = attribute.lower()
            if attribute in ("class", "id", "role", "itemprop"):
                for name in filterfalse(
                    _TOPIC_OR_STATE.fullmatch, _NAME.findall(value)
                ):
                    words = [word.lower() for word in _NAME_WORD.findall(name)]
                    groups = {_WORD_BITS[word] for word in words if word in _WORD_BITS}
                    hints |= sum(groups)
                    tokens.update(f"{attribute} of group {group}" for group in groups)
                    tokens.update(
                        words,
                        map("-".join, pairwise(["^", *words, "$"] if words else [])),
                    )
                    slug = " ".join(words) if attribute == "id" else slug
            elif attribute == "hidden" or (
                attribute == "style" and _NOT_DISPLAYED.search(value)
            ):
                hints |= _WORD_BITS["hidden"]
                tokens.add("not displayed")
        return cls(
            hints,
            tuple(map(xxhash.xxh64_intdigest, map(str.encode, sorted(tokens)))),
            slug,
        )


def _is_self_closing(attributes: str) -> bool:
    """Return whether the tag is self-closing. The trailing slash in ``src=/js/`` is part of the attribute value."""
    return attributes.endswith("/") and attributes[-2:-1] in "\"' \t\r\n"


def _iter_tags(page: str) -> Iterator[tuple[str, str | None, bool, str]]:
    """Yield ``(preceding_text, name, is_end_tag, attributes)`` for each markup token."""
    position = 0
    while match := _MARKUP.search(page, position):
        text = page[position : match.start()]
        position = match.end()
        end_slash, name, attributes = match.groups()
        name = name and name.lower()
        if name in RAW_TEXT_TAGS and not end_slash and not _is_self_closing(attributes):
            end_match = _RAW_TEXT_END_TAGS[name].search(page, position)
            position = end_match.end() if end_match else len(page)
        yield text, name, bool(end_slash), attributes
    yield page[position:], None, False, ""


class _Node(NamedTuple):
    """A DOM node. ``region`` is the nearest ancestor-or-self that starts a region.

    ``clutter`` is the nearest ancestor-or-self marked as boilerplate, or -1. ``inherited`` is the bitwise OR of the
    hints of the node and its ancestors.
    """

    parent: int
    region: int
    clutter: int
    depth: int
    hints: int
    inherited: int
    link_chars: int
    stops: int


@dataclass(slots=True)
class _OpenElement:
    """An entry on the stack of open elements.

    ``interrupted`` is the text buffer to restore when the element closes. ``nested`` counts the open inline
    descendants that have the same tag and no node of their own.
    """

    name: str
    node: int
    interrupted: tuple[list[str], int]
    nested: int = 0


class Forest:
    """The nodes of several pages in document order. Node 0 of each page is its root; text blocks are leaves."""

    def __init__(self, pages: Iterable[str | None]) -> None:
        self.texts: list[str] = []
        self._attributes: dict[int, _Attributes] = {}
        nodes, ends, parse = [], [], cache(_Attributes.of)
        for page in pages:
            _PageParser(nodes, ends, self.texts, self._attributes, parse).read(
                (page or "").removeprefix("\ufeff")
            )
        columns = (
            np.fromiter(chain.from_iterable(nodes), np.int64)
            .reshape(-1, len(_Node._fields))
            .T
        )
        self.parent, self.region, self.clutter, self.depth = columns[:4]
        self.hints, self.inherited, self.link_chars, self.stops = columns[4:]
        self.end = np.array(ends, np.int64)
        self.page = np.cumsum(self.depth == 0) - 1
        self.chars = np.fromiter(map(len, self.texts), np.int64, len(self.texts))

    def in_subtree(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = arrays.offsets_of(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def names(self) -> TokenBags:
        """Return each element's hashed class and id tokens: unigrams, bigrams and keyword groups."""
        tokens = [attributes.tokens for attributes in self._attributes.values()]
        node_ids = np.repeat(
            np.array(list(self._attributes), np.int64), list(map(len, tokens))
        )
        return TokenBags(node_ids, np.fromiter(chain.from_iterable(tokens), np.uint64))

    def words(self) -> TokenBags:
        """Return the hashed word stems of each text block."""
        data, offsets = arrays.utf8_bytes(pa.array(self.texts, pa.large_string()))
        starts, lengths = arrays.find_runs(
            ~is_in_byte_set(data, _NON_LETTER_BYTES), offsets
        )
        starts = starts[lengths >= MIN_WORD_BYTES]
        lengths = lengths[lengths >= MIN_WORD_BYTES].clip(max=STEM_BYTES)
        node_ids = np.repeat(
            np.arange(len(self.texts)), np.diff(np.searchsorted(starts, offsets))
        )
        return TokenBags(
            node_ids,
            arrays.hash_spans(
                np.frombuffer(data.tobytes().lower(), np.uint8), starts, lengths
            ),
        )

    def holds_title(self) -> np.ndarray:
        return self.in_subtree(self.hints & _TAG_BITS["h1"] > 0) > 0

    def highest_above(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of ``values`` over each node and its ancestors."""
        ancestors = np.where(self.depth == 0, np.arange(len(self.parent)), self.parent)
        for _ in range(int(self.depth.max(initial=0)).bit_length()):
            values = np.maximum(values, values[ancestors])
            ancestors = ancestors[ancestors]
        return values

    def _first_blocks(self) -> np.ndarray:
        """Return the index of the first text block at or after each node, or the node count if there is none."""
        blocks = np.append(np.flatnonzero(self.chars), len(self.texts))
        return blocks[blocks.searchsorted(np.arange(len(self.texts)))]

    def _named_after_heading(self) -> np.ndarray:
        """Flag elements whose id matches their leading text, as is typical of section anchors in an article."""
        is_anchor = np.zeros(len(self.texts), bool)
        first_blocks = self._first_blocks()
        for node, attributes in self._attributes.items():
            if attributes.slug and first_blocks[node] < self.end[node]:
                leading_words = _NAME_WORD.findall(
                    self.texts[first_blocks[node]][: 2 * len(attributes.slug) + 20]
                )
                is_anchor[node] = " ".join(leading_words).lower() == attributes.slug
        return is_anchor

    def features(self, name_scores: np.ndarray, word_scores: np.ndarray) -> np.ndarray:
        """Build the feature matrix, with one column per node.

        Features cover subtree sizes and densities, position, sibling and region statistics, and hints. The arguments
        are the boilerplate scores of each node's own :meth:`names` and :meth:`words`.
        """
        node = np.arange(len(self.texts))
        root = np.flatnonzero(self.depth == 0)[self.page]
        parent = np.where(self.depth == 0, node, self.parent)
        is_text = self.chars > 0
        chars = self.in_subtree(self.chars)
        blocks = self.in_subtree(is_text)
        link_density = self.in_subtree(self.link_chars) / (chars + 1)
        page_share = chars / (chars[root] + 1)
        parent_share = chars / (chars[parent] + 1)
        siblings = np.bincount(parent, minlength=len(node))[parent]
        max_child_chars = np.zeros(len(node), np.int64)
        np.maximum.at(max_child_chars, parent, chars * (self.depth > 0))
        tag_masks = [
            self.hints & _TAG_BITS[tag] > 0 for tag in ("h1", "article", "main", "p")
        ]
        prefix_sums = map(arrays.offsets_of, (self.chars, tag_masks[0]))
        chars_before, titles_before = (sums[node] - sums[root] for sums in prefix_sums)
        region = self.region
        is_boilerplate = self.hints & _BOILERPLATE_HINTS > 0
        titles, articles, mains, paragraphs = map(self.in_subtree, tag_masks)
        outside_article = (
            (articles[root] > 0)
            & (articles == 0)
            & (self.inherited & _TAG_BITS["article"] == 0)
        )
        has_title_sibling = np.bincount(parent, tag_masks[0], len(node))[parent] > 0
        feature_rows = [
            *(
                is_text,
                self.depth,
                chars,
                blocks,
                chars / (self.end - node),
                chars / (blocks + 1),
            ),
            *(
                link_density,
                link_density[parent],
                link_density[parent[parent]],
                self.in_subtree(self.stops) / (chars + 1),
            ),
            *(page_share, page_share[parent], page_share[parent[parent]]),
            *(chars_before / (chars[root] + 1), titles_before),
            *(
                parent_share,
                siblings,
                siblings[parent],
                chars[parent] / siblings,
                chars / (max_child_chars[parent] + 1),
            ),
            *(
                is_boilerplate[region],
                page_share[region],
                self.in_subtree(self.chars * is_boilerplate[region]) / chars.clip(1),
            ),
            # A real sidebar has little of the page's text and no title, unlike a wrapper with a sidebar-like name.
            *(
                np.where(self.clutter < 0, 1, values[self.clutter])
                for values in (page_share, titles > 0)
            ),
            *(
                outside_article,
                has_title_sibling,
                (has_title_sibling & tag_masks[3])[np.where(is_text, parent, node)],
            ),
            *(
                counts[index]
                for counts in (titles, articles, mains, paragraphs)
                for index in (node, parent, region, root)
            ),
        ]
        # An element's token and structure features propagate to its descendants, unless it contains the page title.
        propagates = (titles == 0) & (self.depth > 0)
        text_scores = self.in_subtree(word_scores) / np.sqrt(chars + 20)
        is_entry = (blocks > 1) & (self.hints & (_PROSE_HINTS & ~_TAG_BITS["li"]) == 0)
        is_entry &= (
            self.in_subtree(self.hints & (_TAG_BITS["h1"] | _TAG_BITS["h2"]) > 0) == 0
        )
        entry_counts = np.bincount(parent, is_entry, len(node))
        is_anchor = self._named_after_heading()
        form_density = self.in_subtree(self.hints & _TAG_BITS["button"] > 0) / (
            blocks + 1
        )
        heading_scores = np.append(text_scores, 0)[self._first_blocks()] * (blocks > 1)
        # Prose can cover any topic, so text scores apply only to non-prose container elements.
        text_scores = text_scores * (~is_text & (self.hints & _PROSE_HINTS == 0))
        for values in (
            name_scores,
            name_scores * ~is_anchor,
            text_scores,
            heading_scores,
            entry_counts,
            is_anchor,
            form_density,
        ):
            feature_rows += [values, self.highest_above(values * propagates)]
        feature_rows += [
            np.where(self.clutter < 0, 0, values[self.clutter])
            for values in (name_scores, is_anchor)
        ]
        bits = np.arange(_HINT_BITS)[:, None]
        return np.vstack(
            [feature_rows, self.hints >> bits & 1, self.inherited >> bits & 1],
            dtype=np.float32,
        )


class _PageParser:
    """Parses one page and appends its nodes to the shared lists.

    Missing and unmatched end tags are tolerated, and the cost of each step is independent of the nesting depth.
    """

    def __init__(
        self,
        nodes: list[_Node],
        ends: list[int],
        texts: list[str],
        attributes: dict[int, _Attributes],
        parse: Callable[[str], _Attributes],
    ) -> None:
        self._nodes = nodes
        self._ends = ends
        self._texts = texts
        self._attributes = attributes
        self._parse = parse
        self._open: list[_OpenElement] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = self._link_depth = self._silent = 0
        self._after_break = False

    def read(self, page: str) -> None:
        self._start("")
        for text, name, is_end_tag, attributes in _iter_tags(page):
            if text and not self._silent and (self._pieces or not text.isspace()):
                self._pieces.append(text)
                self._link_chars += len(text) * (self._link_depth > 0)
                self._after_break &= text.isspace()
            if name in INLINE_TAGS:
                if name == "a":
                    self._link_depth = (
                        len(self._open)
                        if not is_end_tag and "href" in attributes.lower()
                        else 0
                    )
                self._inline_tag(name, is_end_tag, attributes)
            elif name == "br":
                self._break_line()
            elif name in NON_TEXT_TAGS and not is_end_tag:
                if not _is_self_closing(attributes):
                    self._start(name)
            elif (
                name
                and name not in VOID_TAGS
                and name not in RAW_TEXT_TAGS
                and name not in ("html", "head", "body")
            ):
                if name not in BLOCK_TAGS and (is_end_tag or self._in_running_text()):
                    self._inline_tag(name, is_end_tag, attributes)
                else:
                    self._end_block()
                    self._block_tag(name, is_end_tag, attributes)
        self._close_from(0)

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as the end of a block."""
        self._pieces.append(" ")
        if self._after_break:
            self._end_block()
        self._after_break = True

    def _inline_tag(self, name: str, is_end_tag: bool, attributes: str) -> None:
        """Skip inline markup unless it may be boilerplate, in which case it gets a node that can be filtered out."""
        open_element = (
            self._open[self._depths[name][-1]] if self._depths[name] else None
        )
        if is_end_tag:
            if open_element and open_element.nested:
                open_element.nested -= 1
            elif open_element:
                self._close_from(self._depths[name][-1])
        elif not _is_self_closing(attributes):
            hints = self._parse(attributes).hints
            if hints & _AD_OR_HIDDEN_HINTS or (
                hints & _BOILERPLATE_HINTS and not self._in_running_text()
            ):
                self._start(name, attributes)
            elif open_element:
                open_element.nested += 1

    def _in_running_text(self) -> bool:
        return bool(
            self._pieces or self._nodes[self._open[-1].node].hints & _PROSE_HINTS
        )

    def _block_tag(self, name: str, is_end_tag: bool, attributes: str) -> None:
        if is_end_tag:
            if self._depths[name]:
                self._close_from(self._depths[name][-1])
            return
        if self._depths["p"] and not self._silent:
            self._close_from(self._depths["p"][-1])
        if name in IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(self._innermost(tag) for tag in tags)
                for tags in IMPLIED_END_TAGS[name]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if name != "hr" and not _is_self_closing(attributes):
            self._start(
                name, attributes if name in BLOCK_TAGS else f"{attributes} class={name}"
            )

    def _innermost(self, name: str) -> int:
        return self._depths[name][-1] if self._depths[name] else 0

    def _add(
        self, text: str, hints: int, link_chars: int, punctuation_count: int
    ) -> None:
        parent = -1
        region = len(self._nodes)
        boilerplate_node = -1
        inherited = hints
        if self._open:
            parent = self._open[-1].node
            inherited |= self._nodes[parent].inherited
            region = (
                region
                if hints & (_CONTENT_HINTS | _BOILERPLATE_HINTS)
                else self._nodes[parent].region
            )
            boilerplate_node = (
                len(self._nodes)
                if hints & _BOILERPLATE_HINTS
                else self._nodes[parent].clutter
            )
        self._nodes.append(
            _Node(
                parent,
                region,
                boilerplate_node,
                len(self._open),
                hints,
                inherited,
                link_chars,
                punctuation_count,
            )
        )
        self._ends.append(len(self._nodes))
        self._texts.append(text)

    def _start(self, name: str, attributes: str = "") -> None:
        hints = _TAG_BITS.get(name, 0)
        if attributes:
            parsed = self._attributes[len(self._nodes)] = self._parse(attributes)
            hints |= parsed.hints
        self._add("", hints, 0, 0)
        self._depths[name].append(len(self._open))
        self._open.append(
            _OpenElement(name, len(self._nodes) - 1, (self._pieces, self._link_chars))
        )
        self._pieces, self._link_chars = [], 0
        self._silent += name in NON_TEXT_TAGS

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._end_block()
            element = self._open.pop()
            self._depths[element.name].pop()
            self._ends[element.node] = len(self._nodes)
            self._silent -= element.name in NON_TEXT_TAGS
            self._pieces, self._link_chars = element.interrupted
        if depth < self._link_depth:
            self._link_depth = 0

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = "".join(self._pieces)
        if "&" in text:
            text = "".join(
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", fragment))
                for fragment in self._pieces
            )
        if text := " ".join(text.split()):
            self._add(
                text,
                0,
                min(self._link_chars, len(text)),
                text.count(".") + text.count(","),
            )
        self._pieces, self._link_chars = [], 0
