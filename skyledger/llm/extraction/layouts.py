"""Synthetic training pages built from common web page components, with a known role for every node.

Crawled pages can only be labelled when they use semantic markup. Synthetic pages cover the other cases: components
identified only by a class name, components with no descriptive name, misleading wrappers, interrupted articles, and
long comments. Features depend on the length of the text but not its content, so placeholder text is used.
"""

import random
import re

import numpy as np

from skyledger.llm.extraction.dom import CONTENT_KEYWORDS, BOILERPLATE_KEYWORDS, Page
from skyledger.llm.extraction.forest import ARTICLE, FURNITURE, WRAPPER

_ROLE_PATTERN = re.compile(r"data-role=(\d)")


def composed_page(seed: int) -> tuple[Page, np.ndarray]:
    """Generate a random page and the role label of each of its nodes."""
    html, root_role = SyntheticPageBuilder(seed).page()
    page, roles = Page(html), [root_role]
    for attributes, parent in zip(page.attributes[1:], page.parents[1:]):
        role_match = _ROLE_PATTERN.search(attributes)
        roles.append(max(int(role_match[1]) if role_match else WRAPPER, roles[parent]))
    return page, np.array(roles)


class SyntheticPageBuilder:
    """Builds one random page, using semantic tags and descriptive class names always, sometimes or never."""

    def __init__(self, seed: int):
        self._dice = random.Random(seed)
        self._semantic = self._dice.choice((0, 0, 0.5, 1))
        self._named = self._dice.choice((0, 0.5, 1, 1))
        self._paragraph_words = self._dice.choice((3, 12, 40, 120))

    def page(self) -> tuple[str, int]:
        """Return the HTML of the page body and the role of the root node."""
        top = self._some(self._notice, self._header, self._menu, self._advert)
        side = self._some(self._sidebar, self._advert)
        below = self._some(self._links, self._comments, self._form, self._advert)
        bottom = self._some(self._sidebar, self._menu, self._footer, self._notice)
        if self._chance(0.05):
            return "".join(build(True) for build in top + below + bottom), WRAPPER
        if self._chance(0.12):
            before, after = (
                "".join(build(True) for build in builders)
                for builders in (top, below + bottom)
            )
            return before + self._headline() + self._body() + after, ARTICLE

        top, side, below, bottom = (
            "".join(build(False) for build in builders)
            for builders in (top, side, below, bottom)
        )
        if self._chance(0.08):
            return self._table(top, side + self._menu(False), below + bottom), WRAPPER
        main_column = self._wrapped(self._article() + below, "main")
        return (
            self._wrapped(
                top
                + self._wrapped(self._pick(side + main_column, main_column + side))
                + bottom
            ),
            WRAPPER,
        )

    def _chance(self, probability: float) -> bool:
        return self._dice.random() < probability

    def _pick(self, *options):
        return self._dice.choice(options)

    def _some(self, *builders) -> list:
        probability = self._pick(0, 0.3, 0.6, 0.9)
        return [build for build in builders if self._chance(probability)]

    def _several(self, max_count: int, build) -> str:
        return "".join(build() for _ in range(self._dice.randint(1, max_count)))

    def _text(self, max_words: int) -> str:
        return "word " * self._dice.randint(1, max_words)

    def _link(self, max_words: int = 3) -> str:
        return f"<a>{self._text(max_words)}</a> "

    def _prose(self) -> str:
        inline = self._pick("", "", "", "", self._link(), f"<b>{self._text(4)}</b>")
        return (
            self._text(self._paragraph_words * (20 if self._chance(0.02) else 1))
            + inline
        )

    def _tag(self, *semantic_tags: str) -> str:
        return self._pick(*semantic_tags) if self._chance(self._semantic) else "div"

    def _name(self, *class_names: str) -> str:
        return self._pick(*class_names) if self._chance(self._named) else ""

    def _wrapped(self, inner: str, semantic_tag: str = "div") -> str:
        for tag in (self._tag(semantic_tag), "div")[: self._pick(0, 0, 1, 1, 2)]:
            class_name = (
                self._name("content", "main", "with-sidebar")
                if self._chance(0.4)
                else ""
            )
            inner = f'<{tag} class="{class_name}">{inner}</{tag}>'
        if self._chance(0.03):
            return self._pick(
                f"<table><tr><td>{inner}</table>", f"<form>{inner}</form>"
            )
        return inner

    def _table(self, top: str, side: str, bottom: str) -> str:
        def build_cell(html: str, alternative: str) -> str:
            return f"<td data-role={FURNITURE}>{self._pick(html, alternative)}</td>"

        header, footer = (
            f"<tr data-role={FURNITURE}>{build_cell(html, self._text(15))}</tr>"
            for html in (top, bottom)
        )
        cells = [
            build_cell(side, self._link_list(2)),
            f"<td data-role={ARTICLE}>{self._headline()}{self._body()}</td>",
        ]
        return f"<table>{self._pick('', header)}<tr>{''.join(self._dice.sample(cells, 2))}</tr>{footer}</table>"

    def _headline(self) -> str:
        return self._pick(
            *[f"<h1>{self._text(12)}</h1>"] * 5, f"<h2>{self._text(12)}</h2>", ""
        )

    def _article(self) -> str:
        tag = (
            "section" if self._chance(0.15) else self._tag("article", "article", "main")
        )
        class_name = self._name(*sorted(CONTENT_KEYWORDS))
        headline = self._headline()
        body = self._body()
        if self._chance(0.25):
            body = f'<div class="{class_name}">{body}</div>'
        if (class_name or tag == "article") and self._chance(0.15):
            headline = self._pick(
                f"<header>{headline}</header>",
                f'<div class="{class_name}-header">{headline}</div>',
            )
        if self._chance(0.4):
            body += "".join(
                build(True)
                for build in self._some(
                    self._links, self._footer, self._comments, self._form
                )
            )
        start_tag = f'<{tag} class="{class_name}" data-role={ARTICLE}>'
        if self._chance(0.08):
            return f"<h1 data-role={ARTICLE}>{self._text(12)}</h1>{start_tag}{body}</{tag}>"
        if (class_name or tag == "article") and self._chance(0.1):
            interruption = self._pick(
                self._advert(True), self._furniture(self._link(10), "div", False)
            )
            body += (
                f"</{tag}>{interruption}{start_tag}<p>{self._prose()}</p>{self._body()}"
            )
        return f"{start_tag}{headline}{body}</{tag}>"

    def _body(self) -> str:
        paragraph_template = self._pick(
            *["<p>{}</p>"] * 6, "<div>{}</div>", "{}<br>", "<div><p>{}</p></div>"
        )
        variant_probability = self._pick(0, 0.2, 0.5)

        def build_paragraphs(max_count: int) -> str:
            return self._several(
                max_count, lambda: paragraph_template.format(self._prose())
            )

        def build_row() -> str:
            return f"<tr><td>{self._text(3)}<td>{self._text(6)}"

        def build_nested_divs() -> str:
            depth = self._pick(1, 2, 8)
            return "<div>" * depth + build_paragraphs(3) + "</div>" * depth

        def build_block() -> str:
            return (
                self._pick(*variant_builders)()
                if self._chance(variant_probability)
                else build_paragraphs(1)
            )

        variant_builders = (
            lambda: f"<h2>{self._text(8)}</h2>",
            lambda: f"<p>{self._link(12)}</p>",
            lambda: f"<div>{self._prose()}</div>",
            lambda: self._pick(
                "<pre>{}</pre>", "<h3>{}</h3>", "<table><tr><td>{}</table>"
            ).format(self._prose()),
            lambda: f"<ul>{self._several(6, lambda: '<li>' + self._pick(self._text(5), self._prose()))}</ul>",
            lambda: f"<blockquote>{self._pick(self._prose(), build_paragraphs(2))}</blockquote>",
            lambda: f"<figure><figcaption>{self._text(12)}</figcaption></figure>",
            lambda: f"<table>{self._several(4, build_row)}</table>",
            lambda: f"<section><h2>{self._text(8)}</h2>{build_paragraphs(4)}</section>",
            build_nested_divs,
            lambda: self._advert(True),
            lambda: f'<p>{self._prose()}<span class="ad" data-role={FURNITURE}>{self._text(8)}</span></p>',
            lambda: self._pick(
                self._sidebar, self._notice, self._form, self._links, self._menu
            )(True),
        )
        return build_paragraphs(1) + (
            self._several(self._pick(3, 8, 20), build_block)
            if self._chance(0.75)
            else ""
        )

    def _furniture(self, inner: str, semantic_tag: str, require_marker: bool) -> str:
        """Wrap ``inner`` in a boilerplate element, forcing an identifying tag or class name if ``require_marker``.

        Without such a marker, prose boilerplate is indistinguishable from the article blocks around it.
        """
        tag = self._tag(semantic_tag)
        has_class = self._chance(self._named) or (
            require_marker and tag in ("div", "section", "p")
        )
        class_name = (
            self._pick(*sorted(BOILERPLATE_KEYWORDS))
            + self._pick(*[""] * 6, " main", " post")
            if has_class
            else ""
        )
        if semantic_tag == "header" and class_name:
            class_name = self._pick(class_name, "header", "site-header")
        if tag != "p" and self._chance(0.2):
            inner = f'<div class="{self._pick("", "content") if has_class else ""}">{inner}</div>'
        return f'<{tag} class="{class_name}" data-role={FURNITURE}>{inner}</{tag}>'

    def _link_list(self, max_words: int) -> str:
        items = (
            "<li>"
            + self._link(max_words)
            + self._several(7, lambda: "<li>" + self._link(max_words))
        )
        return self._pick(
            f"<ul>{items}</ul>", f"<ul>{items}</ul>", items.replace("<li>", "| ")
        )

    def _blurb(self) -> str:
        text = self._text(self._pick(8, 25, 70)) + self._pick("", "", self._link())
        return self._pick(
            text, f"<p>{text}</p>", f"<p>{text}</p><p>{self._text(25)}</p>"
        )

    def _menu(self, require_marker: bool) -> str:
        is_plain = self._chance(0.1)
        return self._furniture(
            self._text(6) if is_plain else self._link_list(2),
            "nav",
            require_marker and is_plain,
        )

    def _links(self, require_marker: bool) -> str:
        return self._furniture(
            self._pick("", f"<h3>{self._text(3)}</h3>") + self._link_list(9),
            "aside",
            False,
        )

    def _header(self, require_marker: bool) -> str:
        title = self._pick("<h1>{}</h1>", "<div>{}</div>", "{}").format(
            self._pick(self._link(), self._text(3))
        )
        subheader = self._pick("", f"<p>{self._text(12)}</p>", self._menu(False))
        return self._furniture(title + subheader, "header", require_marker)

    def _footer(self, require_marker: bool) -> str:
        return self._furniture(
            self._pick("", self._link_list(2)) + self._blurb(), "footer", require_marker
        )

    def _notice(self, require_marker: bool) -> str:
        return self._furniture(
            self._blurb(), self._pick("div", "section", "dialog"), require_marker
        )

    def _advert(self, require_marker: bool) -> str:
        if self._chance(0.2):
            return self._furniture(
                self._pick(self._text(15), self._link(10)), "p", True
            )
        return self._furniture(
            self._blurb(), self._pick("div", "div", "aside"), require_marker
        )

    def _form(self, require_marker: bool) -> str:
        fields = self._several(
            3,
            lambda: self._pick("<p>{}</p>", "<div>{}</div>", "{}").format(
                self._text(4)
            ),
        )
        return f"<form data-role={FURNITURE}>{self._pick('', self._blurb())}{fields}</form>"

    def _sidebar(self, require_marker: bool) -> str:
        def build_widget() -> str:
            tag = self._tag("article", "div", "div")
            title = self._pick(self._text(4), self._link(8))
            inner = f"<h3>{title}</h3>{self._pick(self._blurb(), self._link_list(8))}"
            return self._pick(inner, f"<{tag}>{inner}</{tag}>", self._blurb())

        return self._furniture(self._several(3, build_widget), "aside", require_marker)

    def _comments(self, require_marker: bool) -> str:
        tag = self._pick("div", "div", "li", self._tag("article"))
        class_name, body_class = (
            self._pick(("comment", ""), ("comment", "text"))
            if self._chance(self._named)
            else ("", "")
        )
        author_template = self._pick(
            "<div><a>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>", "<p>{}</p>", ""
        )
        max_words = self._pick(15, 50, 150)

        def build_comment() -> str:
            text = self._several(2, lambda: f"<p>{self._text(max_words)}</p>")
            text = f'<div class="{body_class}">{text}</div>' if body_class else text
            return f'<{tag} class="{class_name}">{author_template.format(self._text(3))}{text}</{tag}>'

        thread = self._several(6, build_comment)
        inner = self._pick("", f"<h3>{self._text(3)}</h3>") + (
            f"<ol>{thread}</ol>" if tag == "li" else thread
        )
        return self._furniture(inner, "section", require_marker)
