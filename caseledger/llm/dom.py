"""Parse HTML pages into trees of block elements and text nodes, annotated with markup features."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import reduce
from html.parser import HTMLParser
from operator import or_

# Attribute holding the training label ("main" or "other") for an element's descendant text.
LABEL_ATTRIBUTE = "data-label"

# Block-level tags by category.
TAG_GROUPS = {
    "article": "article",
    "main": "main",
    "furniture_tag": "nav aside footer form menu dialog button select label fieldset address",
    "header": "header",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "prose": "blockquote pre figure figcaption",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "page": "html body",
}

# Keywords commonly used in class, id and role attributes to identify page sections.
ATTRIBUTE_WORDS = {
    "content_word": "article articlebody body content entry main post prose story text",
    "menu_word": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toc",
    "frame_word": "bottom colophon contentinfo copyright foot footer legal masthead top topbar",
    "header_word": "head header",
    "side_word": "aside complementary popular rail recommended related side sidebar widget",
    "notice_word": "alert consent cookie cookies disclaimer gdpr modal notice overlay popup",
    "advert_word": "ad ads adsbygoogle advert advertisement banner promo sponsor sponsored",
    "form_word": "login newsletter search share sharing signup social subscribe tags",
    "comment_word": "comment comments discussion disqus feedback replies reply respond responses",
}

CUES = ("text", "hidden", *TAG_GROUPS, *ATTRIBUTE_WORDS)
CUE_BITS = {cue: 1 << index for index, cue in enumerate(CUES)}

# Inline elements, void elements, and elements whose content is not rendered.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base br col embed hr input link meta param track".split())
_IGNORED_TAGS = frozenset(
    "iframe noscript script style svg template textarea title".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TAG_CUES = {
    tag: CUE_BITS[cue] for cue, tags in TAG_GROUPS.items() for tag in tags.split()
}
_WORD_CUES = {
    word: CUE_BITS[cue]
    for cue, text in ATTRIBUTE_WORDS.items()
    for word in text.split()
}
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as "has-sidebar" or "comments-open" describe an element's state, not its role.
_STATE_NAME_PATTERN = re.compile(
    r"(?<!\S)((has|no|show|with|without)[-_]\S*|\S*[-_](closed|disabled|enabled|free|open)\b)"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Forest:
    """DOM nodes of multiple pages in document order. Each page's root is its own parent.

    ``texts`` holds the whitespace-collapsed content of each text node and is empty for elements.
    """

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    cues: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    labels: dict[int, bool] = field(default_factory=dict)

    @classmethod
    def parse(cls, pages: list[str]) -> "Forest":
        """Parse HTML leniently, closing unclosed elements and ignoring unmatched end tags."""
        forest = cls()
        for html in pages:
            builder = _TreeBuilder(forest)
            builder.feed(html)
            builder.close()
        return forest


class _TreeBuilder(HTMLParser):
    def __init__(self, forest: Forest):
        super().__init__()
        self._forest = forest
        self._tags = []
        self._nodes = [len(forest.parents)]
        self._add(CUE_BITS["page"])
        self._tags.append("")
        self._open = Counter()
        self._unseen: list[str] = []
        self._run: list[str] = []
        self._link_chars = 0
        self._link_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IGNORED_TAGS:
            self._unseen.append(tag)
        elif self._unseen:
            return
        elif tag == "a":
            self._link_depth = len(self._tags)
        elif tag not in _INLINE_TAGS:
            self._end_run()
            if tag not in _VOID_TAGS:
                self._open_element(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            if tag in _IGNORED_TAGS:
                self._unseen.pop()
        elif tag == "a":
            self._link_depth = 0
        elif self._open.get(tag):
            self._end_run()
            while self._close_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._run.append(data)
            if self._link_depth:
                self._link_chars += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as browsers do; the base class raises on unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_run()

    def _open_element(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while self._tags[-1] == "p" or self._tags[-1] in _IMPLIED_END_TAGS.get(tag, ()):
            self._close_element()
        cues = _TAG_CUES.get(tag, 0)
        for name, value in attrs:
            cues |= _attribute_cues(name, value or "")
            if name == LABEL_ATTRIBUTE:
                self._forest.labels[len(self._forest.parents)] = value == "main"
        self._nodes.append(self._add(cues))
        self._tags.append(tag)
        self._open[tag] += 1

    def _close_element(self) -> str:
        self._nodes.pop()
        tag = self._tags.pop()
        self._open[tag] -= 1
        if len(self._tags) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._add(CUE_BITS["text"], text, min(self._link_chars, len(text)))
            self._run, self._link_chars = [], 0

    def _add(self, cues: int, text: str = "", link_chars: int = 0) -> int:
        forest = self._forest
        forest.parents.append(self._nodes[-1])
        forest.depths.append(len(self._tags))
        forest.cues.append(cues)
        forest.texts.append(text)
        forest.link_chars.append(link_chars)
        return len(forest.parents) - 1


def _attribute_cues(name: str, value: str) -> int:
    if name in ("class", "id", "role", "itemprop", "aria-label"):
        words = _ATTRIBUTE_WORD_PATTERN.findall(_STATE_NAME_PATTERN.sub("", value))
        return reduce(or_, (_WORD_CUES.get(word.lower(), 0) for word in words), 0)
    is_hidden = name == "hidden" or (name, value) == ("aria-hidden", "true")
    return (
        CUE_BITS["hidden"]
        if is_hidden or (name == "style" and _HIDDEN_STYLE_PATTERN.search(value))
        else 0
    )
