"""Build training examples for the block labeller from an unlabelled crawl.

Pages with explicit article markup are weakly labelled from that markup. They cover too few layouts to train on, so
their text is also inserted into random synthetic layouts with known labels. These layouts use semantic tags,
descriptive class names or neither.
"""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from html import escape

from sparkathlon.llm.html_blocks import (
    Block,
    find_main_container,
    extract_name_features,
    parse_blocks,
)

MAIN, FURNITURE, UNKNOWN = 1, 0, -1
Example = tuple[list[Block], list[int]]

# Page component -> (semantic tag, class names commonly used for it on the web).
PAGE_COMPONENTS = {
    "wrapper": (
        "div",
        "container wrapper page site layout row inner grid col wrap app site-content has-sidebar",
    ),
    "main": ("main", "main content main-content primary content-area page-content"),
    "article": (
        "article",
        "article post entry story blog-post news-item hentry content",
    ),
    "body": (
        "div",
        "article-body post-content entry-content story-body text body-text prose content",
    ),
    "heading": ("header", "entry-header post-header article-header headline title"),
    "header": (
        "header",
        "header site-header masthead top-bar banner branding logo hdr head top",
    ),
    "menu": (
        "nav",
        "nav menu navbar navigation main-menu main-nav breadcrumbs pagination pager links topnav toc",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget widget-area rail secondary complementary side-bar",
    ),
    "related": (
        "aside",
        "related related-posts recommended more-stories popular trending teaser read-more",
    ),
    "share": ("footer", "share social sharing tags post-tags toolbar byline meta"),
    "advert": (
        "aside",
        "ad ads advert advertisement ad-slot sponsored promo banner adbox adsbygoogle",
    ),
    "notice": (
        "dialog",
        "cookie cookie-banner consent notice alert popup modal gdpr overlay disclaimer paywall",
    ),
    "form": (
        "form",
        "newsletter subscribe signup search login respond comment-form contact-form",
    ),
    "comments": (
        "section",
        "comments comment-list discussion responses replies disqus-thread reviews feedback",
    ),
    "comment": (
        "article",
        "comment comment-body reply response comment-content user-comment reader-comment",
    ),
    "footer": (
        "footer",
        "footer site-footer colophon bottom copyright legal contentinfo ftr foot",
    ),
}
# Phrases commonly found in page boilerplate.
BOILERPLATE_PHRASES = (
    "We use cookies to improve your experience. By using this site you accept our cookie policy.",
    "Copyright © 2020. All rights reserved.",
    "Subscribe to our newsletter",
    "Sign in or register to leave a comment",
    "Privacy policy | Terms of use | Contact us",
    "Share this article",
    "Related articles",
    "Advertisement",
    "Sponsored",
    "Skip to content",
    "Read more",
    "Comments",
    "Reply",
)
# Class names that suggest boilerplate but that sites apply to their main content.
MISLEADING_CLASS_NAMES = "comments-open sidebar-right sharing-enabled social-affairs"
_CONTENT_COMPONENTS = ("wrapper", "main", "article", "body", "heading")
_CONTENT_FEATURES = extract_name_features(
    " ".join(PAGE_COMPONENTS[component][1] for component in _CONTENT_COMPONENTS[1:])
)
_BOILERPLATE_FEATURES = {"nav", "aside", "footer", "form", "dialog", "button"} | (
    extract_name_features(
        " ".join(
            names
            for component, (_, names) in PAGE_COMPONENTS.items()
            if component not in _CONTENT_COMPONENTS
        )
    )
    - _CONTENT_FEATURES
)
# Per-site probabilities of (semantic tags, descriptive class names), and sampling weights for article body items.
_MARKUP_PROFILES = ((1, 0.3), (0.9, 0.9), (0.5, 0.8), (0, 1), (0, 0.8), (0, 0), (0, 0))
_BODY_ITEM_WEIGHTS = {
    "p": 22,
    "heading": 3,
    "list": 2,
    "quote": 1,
    "pre": 1,
    "table": 1,
    "insert": 3,
}
# Private-use character that marks main content in a synthetic page. It is stripped after parsing.
_LABEL_MARKER = "\ue000"


def self_labelled(blocks: list[Block]) -> Example | None:
    """Derive weak labels from a page's markup. Return None unless its main container is in a non-boilerplate article."""
    if (
        not blocks
        or "article" not in (body := find_main_container(blocks)).path
        or body.path & _BOILERPLATE_FEATURES
    ):
        return None

    def label_block(block: Block) -> int:
        if block.path & _BOILERPLATE_FEATURES:
            return FURNITURE
        is_plain = (
            not any(feature.startswith(".") for feature in block.path - body.path)
            and block.link_share < 0.5
        )
        return MAIN if block.container is body and is_plain else UNKNOWN

    return blocks, [label_block(block) for block in blocks]


def generate_synthetic_examples(
    texts: Sequence[str], count: int, seed: int
) -> list[Example]:
    """Generate labelled pages with random layouts, sampling both main content and boilerplate from ``texts``."""
    rng = random.Random(seed)
    words = " ".join(texts or BOILERPLATE_PHRASES).replace(_LABEL_MARKER, "-").split()
    examples = []
    for _ in range(count):
        blocks = parse_blocks(_LayoutGenerator(words, rng).page())
        labels = [
            MAIN if _LABEL_MARKER in block.text else FURNITURE for block in blocks
        ]
        for block in blocks:
            block.text = block.text.replace(_LABEL_MARKER, "")
        examples.append((blocks, labels))
    return examples


class _LayoutGenerator:
    """Generate HTML for one synthetic site, with its own probabilities of semantic tags and descriptive class names."""

    def __init__(self, words: list[str], rng: random.Random) -> None:
        self._words = words
        self._chance = rng
        self._semantic, self._named = rng.choice(_MARKUP_PROFILES)
        self._paragraph_tag = rng.choices(("p", "div", "br"), (7, 1, 2))[0]

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _some(self, low: int, high: int) -> range:
        return range(self._chance.randint(low, high))

    def _text(self, min_words: int, max_words: int) -> str:
        num_words = round(min_words * (max_words / min_words) ** self._chance.random())
        start = self._chance.randrange(len(self._words))
        return escape(
            " ".join(
                self._words[(start + offset) % len(self._words)]
                for offset in range(num_words)
            )
        )

    def _aside_text(self, min_words: int, max_words: int) -> str:
        return (
            self._chance.choice(BOILERPLATE_PHRASES)
            if self._maybe(0.15)
            else self._text(min_words, max_words)
        )

    def _part(self, component: str, content: str, marked: bool = False) -> str:
        """Wrap content in a page component. If ``marked``, its tag or class name always identifies the component."""
        tag, class_names = PAGE_COMPONENTS[component]
        tag = (
            tag
            if self._maybe(self._semantic)
            and (component not in ("advert", "notice") or self._maybe(0.2))
            else "div"
        )
        if self._maybe(self._named) or marked and tag in ("div", "section", "article"):
            class_name = self._chance.choice(class_names.split())
            if component in _CONTENT_COMPONENTS[:3] and self._maybe(0.05):
                class_name += " " + self._chance.choice(MISLEADING_CLASS_NAMES.split())
            return f'<{tag} class="{class_name}">{content}</{tag}>'
        return f"<{tag}>{content}</{tag}>"

    def _furniture(self, component: str, content: str) -> str:
        return self._part(
            component,
            content,
            marked=self._semantic + self._named > 0 and self._maybe(0.9),
        )

    def _links(self, max_words: int) -> str:
        links = [f"<a>{self._text(1, max_words)}</a>" for _ in self._some(2, 6)]
        style = self._chance.choice(("li", "li", "li", "line", "div", "p"))
        if style == "line":
            return " | ".join(links)
        items = "".join(f"<{style}>{link}</{style}>" for link in links)
        return f"<ul>{items}</ul>" if style == "li" else items

    def _note(self, max_words: int = 30) -> str:
        note = self._aside_text(
            2, max_words
        ) + f" <a>{self._text(1, 3)}</a>" * self._maybe(0.3)
        return f"<p>{note}</p>" if self._maybe(0.5) else note

    def _tagline(self) -> str:
        return self._note(12) * self._maybe(0.3) + self._links(2) * self._maybe(0.5)

    def _caption(self) -> str:
        level = self._chance.randint(2, 4)
        return f"<h{level}>{self._aside_text(1, 4)}</h{level}>" * self._maybe(0.7)

    def _form(self) -> str:
        fields = self._note() * self._maybe(
            0.6
        ) + f"<label>{self._text(1, 4)}</label><input>" * self._maybe(0.6)
        return self._part(
            "form",
            f"<form>{self._caption()}{fields}<button>{self._text(1, 2)}</button></form>",
        )

    def _comments(self, marked: bool = False) -> str:
        def make_comment() -> str:
            author_template = self._chance.choice(
                ("<div>{}</div>", "<b>{}</b>", "<h4>{}</h4>", "<p><a>{}</a></p>", "")
            )
            body = "".join(f"<p>{self._text(5, 120)}</p>" for _ in self._some(1, 2))
            reply = f"<a>{self._aside_text(1, 1)}</a>" * self._maybe(0.3)
            content = (
                author_template.format(self._text(1, 3))
                + (body if self._maybe(0.8) else self._text(5, 120))
                + reply
            )
            return self._part("comment", content)

        comments = [make_comment() for _ in self._some(1, 5)]
        list_html = (
            "<ol>" + "".join(f"<li>{comment}</li>" for comment in comments) + "</ol>"
        )
        flat_html = "".join(f"<p>{self._text(5, 120)}</p>" for _ in comments)
        if self._named and self._maybe(0.15):
            return self._part("comments", self._caption() + flat_html, marked=True)
        content = (
            list_html if self._maybe(0.3) else "".join(comments)
        ) + self._form() * self._maybe(0.3)
        if self._maybe(0.3):
            # Omit class names so that only the heading identifies the comment section.
            classless_html = (
                flat_html if self._maybe(0.4) else re.sub(' class="[^"]*"', "", content)
            )
            return f"<div><h3>{len(comments)} Comments</h3>{classless_html}</div>"
        content = self._caption() + content
        return (
            self._part("comments", content, marked=True)
            if marked
            else self._furniture("comments", content)
        )

    def _sidebar(self) -> str:
        def make_widget() -> str:
            teaser = self._part(
                "article",
                f"<h3><a>{self._text(3, 9)}</a></h3><p>{self._text(8, 50)}</p>",
            )
            return self._caption() + self._chance.choice(
                (self._links(8), self._links(3), self._note(100), teaser)
            )

        return self._furniture(
            "sidebar", "".join(make_widget() for _ in self._some(1, 3))
        )

    def _paragraph(self) -> str:
        text = _LABEL_MARKER + (
            self._text(1, 12) if self._maybe(0.2) else self._text(12, 160)
        )
        if self._maybe(0.25):
            text += f" <a>{self._text(1, 5)}</a> {self._text(2, 30)}"
        if self._maybe(0.12):
            tag = self._chance.choice(
                ("b", "strong", "em", "i", "span", "font", "code")
            )
            text = f"<{tag}>{text}</{tag}>"
        if self._paragraph_tag == "br":
            return f"{text}<br><br>"
        return f"<{self._paragraph_tag}>{text}</{self._paragraph_tag}>"

    def _body_item(self) -> str:
        def make_items(tag: str, max_words: int) -> str:
            return "".join(
                f"<{tag}>{_LABEL_MARKER}{self._text(1, max_words)}</{tag}>"
                for _ in self._some(2, 4)
            )

        item_type = self._chance.choices(
            list(_BODY_ITEM_WEIGHTS), _BODY_ITEM_WEIGHTS.values()
        )[0]
        if item_type == "heading":
            level = self._chance.randint(2, 4)
            return f"<h{level}>{_LABEL_MARKER}{self._text(1, 10)}</h{level}>{self._paragraph()}"
        if item_type == "list":
            tag, item_tag = self._chance.choice(
                (("ul", "li"), ("ul", "li"), ("ol", "li"), ("dl", "dd"))
            )
            return f"<{tag}>{make_items(item_tag, 25)}</{tag}>"
        if item_type == "quote":
            return f"<blockquote>{self._paragraph() if self._maybe(0.5) else _LABEL_MARKER + self._text(5, 60)}</blockquote>"
        if item_type == "pre":
            templates = (
                "<pre>{}</pre>",
                "<pre><code>{}</code></pre>",
                "<figure><figcaption>{}</figure>",
            )
            template = self._chance.choice(templates)
            return template.format(_LABEL_MARKER + self._text(3, 40))
        if item_type == "table":
            return f"<table><tr>{make_items('th', 3)}</tr><tbody><tr>{make_items('td', 8)}</tr></tbody></table>"
        if item_type == "insert":
            return self._insert()
        return self._paragraph()

    def _insert(self) -> str:
        """Generate in-article boilerplate. Without semantic tags or class names, only its links identify it."""
        component = self._chance.choice(
            (
                "advert",
                "advert",
                "related",
                "share",
                "notice",
                "sidebar",
                "menu",
                "form",
            )
        )
        if component == "form":
            return self._form()
        if not self._semantic + self._named:
            return f"<div>{self._links(6) if self._maybe(0.5) else f'<a>{self._text(2, 15)}</a>'}</div>"
        is_list = component in ("related", "menu") or self._maybe(0.2)
        content = self._caption() + self._links(8) if is_list else self._note(50)
        if "<" not in content and self._maybe(0.3):
            return f'<p class="{self._chance.choice(PAGE_COMPONENTS[component][1].split())}">{content}</p>'
        return self._part(component, content, marked=True)

    def _article(self) -> str:
        level = 1 if self._maybe(0.7) else 2
        title = (
            f"<h{level}>{_LABEL_MARKER}{self._text(1, 14)}</h{level}>"
            * self._maybe(0.9)
        )
        title = self._part("heading", title) if self._maybe(0.2) else title
        max_items = self._chance.choice((0, 2, 5, 10, 20))
        items = [
            self._paragraph(),
            *(self._body_item() for _ in self._some(max_items // 2, max_items)),
        ]
        if len(items) > 3 and self._maybe(0.2):
            tag = "section" if self._maybe(self._semantic) else "div"
            size = self._chance.randint(2, 5)
            items = [
                f"<{tag}>{''.join(items[start : start + size])}</{tag}>"
                for start in range(0, len(items), size)
            ]
        body = (
            self._part("body", "".join(items)) if self._maybe(0.4) else "".join(items)
        )
        footer = self._insert() * self._maybe(0.2) + self._comments(
            marked=True
        ) * self._maybe(0.15 * self._named)
        if self._maybe(0.1):
            return title + self._part("article", body + footer)
        return self._part("article", title + body + footer)

    def _margins(self, *candidates: tuple[float, str, str]) -> str:
        return "".join(
            self._furniture(component, content)
            for prob, component, content in candidates
            if self._maybe(prob)
        )

    def page(self) -> str:
        """Generate a full HTML page with its main content marked by ``_LABEL_MARKER``."""
        button = f"<button>{self._text(1, 2)}</button>" * self._maybe(0.5)
        brand_template = self._chance.choice(
            (
                "<h1><a>{}</a></h1>",
                "<div>{}</div>",
                "<a>{}</a>",
                "<p>{}</p>",
                "<h1>{}</h1>",
            )
        )
        top = self._margins(
            (0.3, "notice", self._note(50) + button),
            (0.6, "header", brand_template.format(self._text(1, 5)) + self._tagline()),
            (0.7, "menu", self._links(2)),
            (0.3, "advert", self._note()),
        )
        main_column = self._article() + self._margins(
            (0.25, "related", self._caption() + self._links(10))
        )
        main_column += self._margins(
            (0.15, "advert", self._note())
        ) + self._comments() * self._maybe(0.45)
        columns = [
            self._part("main", main_column) if self._maybe(0.6) else main_column,
            self._sidebar() * self._maybe(0.5),
        ]
        self._chance.shuffle(columns)
        if not self._semantic and self._maybe(0.2):
            centre = (
                "<table><tr>"
                + "".join(f"<td>{column}</td>" for column in columns)
                + "</tr></table>"
            )
        else:
            centre = (
                self._part("wrapper", "".join(columns))
                if self._maybe(0.4)
                else "".join(columns)
            )
        bottom = self._form() * self._maybe(0.15) + self._margins(
            (0.85, "footer", self._links(3) * self._maybe(0.4) + self._note(60)),
            (0.15, "notice", self._note(50) + button),
        )
        page = top + centre + bottom
        if self._maybe(0.3):
            return self._part("wrapper", page)
        return f"<form>{page}</form>" if self._maybe(0.04) else page
