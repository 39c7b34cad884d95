"""Generate labelled synthetic training pages by placing crawled text in random layouts.

Crawled pages are unlabelled, whereas every node of a synthetic page has a known label. Layouts use
semantic tags, descriptive class names or generic class names. Main content and boilerplate are
sampled from the same text, so a model has to learn structure rather than wording.
"""

import random
from collections.abc import Sequence
from html import escape

from caseledger.llm.dom import ATTRIBUTE_WORDS, LABEL_ATTRIBUTE

_SEMANTIC = "semantic"
_NAMED = "named"
_ANONYMOUS = "anonymous"
# Class names that do not indicate an element's role, or that appear in both boilerplate and articles.
_NEUTRAL_NAMES = (
    "block box col container grid inner item layout page panel row wrapper".split()
)
_SUFFIXES = "area bar box content list section text wrap".split()
_MAIN, _OTHER = (f' {LABEL_ATTRIBUTE}="{label}"' for label in ("main", "other"))


def compose_pages(paragraphs: Sequence[str], count: int, seed: int = 0) -> list[str]:
    """Generate ``count`` labelled pages from the paragraphs, or filler text if there are none."""
    rng = random.Random(seed)
    paragraphs = [escape(text) for text in paragraphs] or ["Some words of text. " * 12]
    return [_PageComposer(paragraphs, rng).page() for _ in range(count)]


class _PageComposer:
    """Generates one HTML page in a randomly chosen markup style."""

    def __init__(self, paragraphs: list[str], rng: random.Random):
        self._paragraphs, self._rng = paragraphs, rng
        self._style = rng.choice([_SEMANTIC, _SEMANTIC, _NAMED, _NAMED, _ANONYMOUS])

    def page(self) -> str:
        maybe, choice = self._maybe, self._rng.choice
        main_column = (
            maybe(0.15, self._menu)
            + maybe(0.3, self._advert)
            + maybe(0.94, self._article)
        )
        main_column += maybe(0.2, self._related) + maybe(0.4, self._comments)
        main_column += maybe(0.1, self._teasers)
        if self._chance(0.4):
            main_column = self._box(main_column, "main", choice(["content_word", None]))
        columns = [main_column, maybe(0.5, self._sidebar)]
        self._rng.shuffle(columns)
        middle = "".join(columns)
        if self._chance(0.1):
            middle = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        elif self._chance(0.4):
            class_name = choice([*_NEUTRAL_NAMES, "sidebar-layout", "ad-frame"])
            middle = f'<div class="{class_name}">{middle}</div>'
        top = (
            maybe(0.25, self._notice)
            + maybe(0.5, self._masthead)
            + maybe(0.7, self._menu)
        )
        bottom = (
            maybe(0.2, self._form)
            + maybe(0.85, self._footer)
            + maybe(0.15, self._notice)
        )
        body = top + middle + bottom
        return f"<html><head></head><body>{self._box(body) if self._chance(0.25) else body}</body>"

    def _article(self) -> str:
        heading_tag = self._rng.choice(["h1", "h1", "h1", "h1", "h2"])
        title = self._maybe(
            0.9, lambda: f"<{heading_tag}>{self._words(1, 14)}</{heading_tag}>"
        )
        if title and self._chance(0.25):
            title = self._box(title, "header", "header_word")
        tag = "div" if self._chance(0.1) else "p"
        blocks = []
        for _ in range(self._rng.choice([0, 1, 1, 2, 3, 4, 6, 9, 14, 24])):
            blocks.append(
                self._rich_block() if self._chance(0.2) else self._paragraph(tag)
            )
            blocks.append(self._maybe(0.06, self._inset))
        body = "".join(blocks)
        if self._chance(0.2):
            body = self._box(body, "div", "content_word")
        elif self._chance(0.2):
            split_index = self._rng.randint(0, len(blocks))
            body = "".join(
                self._box("".join(b), "section")
                for b in (blocks[:split_index], blocks[split_index:])
            )
        if self._style != _ANONYMOUS:
            # Without descriptive class names, these would look like another article section.
            for hint, render in (
                ("frame_word", self._footer),
                ("comment_word", self._comments),
            ):
                if self._chance(0.1):
                    body += f'<div class="{self._name(hint)}">{render()}</div>'
        if title and self._chance(0.08):
            return f"<div{_MAIN}>{title}{self._box(body, 'div', 'content_word')}</div>"
        tag = self._rng.choice(["article", "article", "article", "main"])
        return self._box(title + body, tag, "content_word", _MAIN)

    def _paragraph(self, tag: str = "p") -> str:
        text = (
            self._words(1, 8)
            if self._chance(0.15)
            else self._rng.choice(self._paragraphs)
        )
        link_suffix = self._maybe(
            0.2, lambda: f" {self._link(1, 4)} {self._words(4, 20)}"
        )
        return f"<{tag}>{text}{link_suffix}</{tag}>"

    def _rich_block(self) -> str:
        def render_row() -> str:
            return f"<tr>{self._several(2, 3, lambda: f'<td>{self._words(1, 4)}</td>')}</tr>"

        renderers = (
            lambda: f"<h2>{self._words(1, 8)}</h2>",
            lambda: f"<h3>{self._words(1, 8)}</h3>",
            lambda: f"<ul>{self._several(2, 5, lambda: f'<li>{self._words(2, 25)}</li>')}</ul>",
            lambda: f"<blockquote>{self._paragraph()}</blockquote>",
            lambda: self._paragraph(self._rng.choice(["blockquote", "pre", "div"])),
            lambda: f"<figure><figcaption>{self._words(3, 15)}</figcaption></figure>",
            lambda: f"<table>{self._several(1, 3, render_row)}</table>",
            lambda: self._several(1, 4, lambda: f"{self._words(5, 80)}<br>"),
        )
        return self._rng.choice(renderers)()

    def _inset(self) -> str:
        """Render in-article boilerplate, identifiable only by its markup or links."""
        if self._style == _ANONYMOUS:
            return f"<div{_OTHER}>{self._links(2, 8)}</div>"
        if self._chance(0.1):
            return f"<div hidden{_OTHER}>{self._paragraph()}</div>"
        tag = self._rng.choice(["div", "div", "p", "section"])
        hint = self._rng.choice(
            ["advert_word", "advert_word", "form_word", "notice_word"]
        )
        advert = (
            f'<{tag} class="{self._name(hint)}"{_OTHER}>{self._words(1, 40)}</{tag}>'
        )
        return self._rng.choice([advert, advert, advert, self._related(), self._form()])

    def _masthead(self) -> str:
        tag = self._rng.choice(["div", "div", "p", "h2", "h1"])
        site_name = self._link(1, 3) if self._chance(0.5) else self._words(1, 4)
        inner = f"<{tag}>{site_name}</{tag}>"
        inner += self._maybe(0.4, self._blurb) + self._maybe(0.5, self._menu)
        return self._box(
            inner, "header", self._rng.choice(["header_word", "frame_word"]), _OTHER
        )

    def _menu(self) -> str:
        return self._box(self._links(1, 2), "nav", "menu_word", _OTHER)

    def _advert(self) -> str:
        return self._box(self._blurb(), "div", "advert_word", _OTHER)

    def _notice(self) -> str:
        button = self._maybe(0.5, lambda: f"<button>{self._words(1, 2)}</button>")
        return self._box(self._blurb() + button, "div", "notice_word", _OTHER)

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 5)}</label><input><button>{self._words(1, 2)}</button>"
        return f"<form{_OTHER}>{self._maybe(0.5, self._blurb)}{fields}</form>"

    def _related(self) -> str:
        return self._box(
            self._caption() + self._links(2, 10), "aside", "side_word", _OTHER
        )

    def _teasers(self) -> str:
        def render_teaser() -> str:
            return self._box(f"<h3>{self._link(3, 9)}</h3>{self._blurb()}", "article")

        return self._box(
            self._several(1, 5, render_teaser), "section", "side_word", _OTHER
        )

    def _sidebar(self) -> str:
        renderers = [
            self._caption,
            self._blurb,
            self._paragraph,
            self._related,
            self._advert,
        ]
        inner = self._several(1, 4, lambda: self._rng.choice(renderers)())
        return self._box(inner, "aside", "side_word", _OTHER)

    def _comments(self) -> str:
        tag = self._rng.choice(["div", "div", "li", "article"])
        hint = self._rng.choice(["comment_word", None])
        show_author = self._style == _ANONYMOUS or self._chance(0.6)

        def render_comment() -> str:
            author = self._rng.choice([self._link, self._words])(1, 3)
            return self._box(
                f"<div>{author}</div>" * show_author + self._paragraph(), tag, hint
            )

        inner = self._caption() + self._several(1, 8, render_comment)
        return self._box(inner, "section", "comment_word", _OTHER)

    def _footer(self) -> str:
        inner = self._blurb() + self._maybe(0.4, lambda: self._links(1, 3))
        return self._box(inner, "footer", "frame_word", _OTHER)

    def _box(
        self, inner: str, tag: str = "div", hint: str | None = None, label: str = ""
    ) -> str:
        """Wrap ``inner`` in an element whose tag or class may show its role, depending on style."""
        if self._style != _SEMANTIC and (
            self._style == _ANONYMOUS or self._chance(0.85)
        ):
            tag = "div"
        use_tag_only = tag not in ("div", "section", "li") and self._chance(0.75)
        # Real sites also use class names that are not in any keyword list.
        is_unknown = self._chance(0.2 if label == _OTHER else 0.08)
        if self._style == _ANONYMOUS or use_tag_only or is_unknown:
            hint = None
        return f'<{tag} class="{self._name(hint)}"{label}>{inner}</{tag}>'

    def _name(self, hint: str | None) -> str:
        if hint is None:
            return self._rng.choice(_NEUTRAL_NAMES)
        word = self._rng.choice(ATTRIBUTE_WORDS[hint].split())
        return word + self._maybe(0.3, lambda: f"-{self._rng.choice(_SUFFIXES)}")

    def _caption(self) -> str:
        return self._maybe(0.6, lambda: f"<h3>{self._words(1, 3)}</h3>")

    def _blurb(self) -> str:
        text = self._words(2, self._rng.choice([10, 20, 60]))
        text += self._maybe(0.2, lambda: f" {self._link(1, 3)}")
        return f"<p>{text}</p>" if self._chance(0.4) else text

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            self._link(min_words, max_words) for _ in range(self._rng.randint(2, 7))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a>{self._words(min_words, max_words)}</a>"

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._rng.randint(min_words, max_words)
        return " ".join(
            self._rng.choice(self._paragraphs).split(maxsplit=count)[:count]
        )

    def _several(self, min_count: int, max_count: int, render) -> str:
        return "".join(render() for _ in range(self._rng.randint(min_count, max_count)))

    def _maybe(self, probability: float, render) -> str:
        return render() if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
