"""Synthetic training pages for main-text extraction, for corpora that have no labelled pages.

Each page surrounds an article with random menus, sidebars, notices, adverts, forms and comments. The markup uses
semantic elements, conventional class names, meaningless names or no names. Articles contain sections, anchors and
utility classes whose names would cause false positives in a keyword filter. All text is filler, with typical
keywords mixed into the boilerplate.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TRAINING_PAGES = 3000

# Maps each page part to its semantic HTML tag and commonly used class names.
PAGE_PARTS = {
    "article": (
        "article",
        "content post entry-content article-body story main-content post-body mainText article",
    ),
    "main": ("main", "main content page-content primary container"),
    "menu": (
        "nav",
        "nav menu navbar main-menu breadcrumbs pagination site-nav top-links",
    ),
    "header": ("header", "header masthead site-header topbar"),
    "footer": ("footer", "footer site-footer copyright legal bottom"),
    "sidebar": (
        "aside",
        "sidebar widget related related-posts right-rail popular side",
    ),
    "advert": (
        "div",
        "ad ads advert ad-slot sponsored promo banner advertisement sponsored-content",
    ),
    "notice": ("div", "cookie-notice consent notice alert modal cookie-banner popup"),
    "form": ("form", "newsletter search-form login subscribe"),
    "sharing": ("div", "share social share-buttons post-tags"),
    "comments": ("section", "comments comment-list discussion replies post-comments"),
}
TITLE_CLASSES = "entry-header post-header article-head story-top content-header".split()
INNER_CLASSES = "content text body entry".split()
NEUTRAL_CLASSES = (
    "wrap wrapper container row col inner box page grid block section c1 x7".split()
)
# Relative frequency of each passage type in an article.
PASSAGE_WEIGHTS = {
    "text": 24,
    "heading": 3,
    "section": 2,
    "list": 1,
    "sources": 0.7,
    "quote": 1,
    "table": 0.5,
    "clutter": 2.5,
}
# Styling-only CSS classes, as a mapping from properties to their possible values.
UTILITY_CLASSES = {
    "margin padding border rounded align": "top bottom left right",
    "overflow overflow-x overflow-y": "hidden auto",
    "text font": "lead muted large center",
}
# Typical boilerplate keywords in English, German, French and Spanish.
BOILERPLATE_WORDS = {
    "notice": "cookies cookies cookies consent accept privacy browsing preferences akzeptieren datenschutz aceptar",
    "advert": "advertisement advertisement sponsored anzeige werbung publicité publicidad",
    "form": "subscribe newsletter inbox abonnieren suscríbete",
    "comments": "comments comments reply replies kommentare antworten commentaires comentarios",
}
# Words that appear both in boilerplate class names and in article section headings.
AMBIGUOUS_CLASSES = "discussion discussion related side social popular legal search form share feedback top bottom alert"


class _PageGenerator:
    """Generates one page and records its article's text blocks in ``main_text``."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._style = self._random.choices(
            ["semantic", "mixed", "classes", "bare"], [4, 3, 3, 1]
        )[0]
        self._typical_words = self._random.choice([4, 15, 30, 30, 60, 120])
        self._stop_share = self._random.choice([0, 0.05, 0.1, 0.15, 0.3])
        self._utility_share = self._random.choice([0, 0, 0.05, 0.4])
        self._has_element = True
        self.main_text: list[str] = []

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _words(self, typical_words: int) -> str:
        count = max(1, round(typical_words * self._random.lognormvariate(0, 0.9)))
        filler = self._random.choices(
            ["words", "words."], [1 - self._stop_share, self._stop_share], k=count - 1
        )
        return " ".join(
            [f"{self._random.getrandbits(self._random.randint(12, 32)):x}", *filler]
        )

    def _invented(self) -> str:
        return "".join(
            self._random.choices("abcdefghiklmnoprstuvz", k=self._random.randint(4, 10))
        )

    def _saying(self, part: str, typical_words: int) -> str:
        """Return filler text followed by a sample of the part's boilerplate keywords, if it has any."""
        count = (
            self._random.randint(1, 1 + typical_words // 6)
            if part in BOILERPLATE_WORDS
            else 0
        )
        return " ".join(
            [
                self._words(typical_words),
                *self._random.choices(
                    BOILERPLATE_WORDS.get(part, "").split() or [""], k=count
                ),
            ]
        )

    def _styled(self, probability: float) -> str:
        """Return random CSS utility classes with the given probability, otherwise an empty string."""
        names = []
        while self._chance(0.4 if names else probability):
            pair = self._random.choice(list(UTILITY_CLASSES.items()))
            names.append("-".join(self._random.choice(words.split()) for words in pair))
        return " ".join(names)

    def _part(self, part: str, content: str, marked: bool = False) -> str:
        """Wrap ``content`` in an element that follows the page's markup style.

        ``marked`` forces a semantic tag or a descriptive class or id, for parts that can't be identified otherwise.
        """
        tag, names = PAGE_PARTS[part]
        if self._style in ("classes", "bare") or (
            self._style == "mixed" and self._chance(0.5)
        ):
            tag = self._random.choice(["div", "div", "div", "section"])
        is_named = (
            (marked or self._style != "bare")
            if tag in ("div", "section")
            else self._chance(0.3)
        )
        name = self._random.choice(
            names.split() if is_named else [*NEUTRAL_CLASSES, "", self._invented()]
        )
        name += f"-{self._invented()}" * self._chance(0.2)
        return f'<{tag} {self._random.choice(["class", "id"])}="{name} {self._styled(0.04)}">{content}</{tag}>'

    def _unnamed(self, content: str) -> str:
        tag = self._random.choice(["div", "div", "section"])
        attribute = self._random.choice(["class", "id"])
        return f'<{tag} {attribute}="{self._invented()}">{content}</{tag}>'

    def _wrapped(self, content: str, probability: float = 0.25) -> str:
        while self._chance(probability):
            name = self._styled(0.25) or self._random.choice(
                [*NEUTRAL_CLASSES, *[self._invented()] * 3]
            )
            content = f'<div class="{name}">{content}</div>'
        return content

    def _links(self, typical_words: int) -> str:
        links = [
            f'<a href="/">{self._words(typical_words)}</a>'
            for _ in range(self._random.randint(2, 7))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _blurb(self, part: str = "") -> str:
        heading = f"<h3>{self._words(3)}</h3>" * self._chance(0.2)
        typical_words = self._random.choice(
            [6, 12, 12 if part else self._typical_words]
        )
        if self._chance(0.5):
            return (
                heading
                + self._saying(part, typical_words)
                + f' <a href="/">{self._words(2)}</a>' * self._chance(0.3)
            )
        return heading + "".join(
            f"<p>{self._saying(part, typical_words)}</p>"
            for _ in range(self._random.randint(1, 3))
        )

    def _comment(self) -> str:
        tag = self._random.choice(["div", "div", "li", "article"])
        name = self._random.choice(["comment", "comment", "comment-body", "item", ""])
        return f'<{tag} class="{name}">{f"<b>{self._words(2)}</b>" * self._chance(0.5)}{self._blurb()}</{tag}>'

    def _unnamed_comments(self, in_article: bool) -> str:
        """Generate a comment section without a descriptive class or id.

        It is identifiable by its heading, its author names or its position after the article element.
        """
        entry_range = range(self._random.randint(2, 6))
        heading = self._random.choice(BOILERPLATE_WORDS["comments"].split())
        heading = f"<h2>{heading}{' (12)' * self._chance(0.4)}</h2>"
        if self._chance(0.5):
            entries = (
                f"<div><b>{self._words(2)}</b><p>{self._words(15)}</p></div>"
                for _ in entry_range
            )
            return self._unnamed(heading * self._chance(0.5) + "".join(entries))
        return self._unnamed(
            heading * (in_article or self._style == "bare" or self._chance(0.4))
            + self._blurb()
        )

    def _teaser(self) -> str:
        tag = self._random.choice(["article", "article", "div"])
        name = self._random.choice(["post", "story", "", ""])
        return f'<{tag} class="{name}"><h2><a href="/">{self._words(4)}</a></h2><p>{self._words(12)}</p></{tag}>'

    def _inline_clutter(self, *parts: str) -> str:
        tag = self._random.choice(["span", "a", "ins"])
        part = self._random.choice(parts)
        attribute = (
            "hidden"
            if part == "hidden"
            else f'class="{self._random.choice(PAGE_PARTS[part][1].split())}"'
        )
        return f"<{tag} {attribute}>{self._words(6)}</{tag}>"

    def _clutter(self, part: str, marked: bool = False) -> str:
        if part == "hidden":
            attribute = self._random.choice(
                ['style="display: none"', "hidden", 'class="hidden"']
            )
            return f"<div {attribute}>{self._blurb()}</div>"
        if part == "comments" and self._chance(0.4):
            return self._unnamed_comments(marked or not self._has_element)
        if part in ("notice", "advert", "form") and self._chance(0.2):
            return self._unnamed(
                self._blurb(part)
                + f"<button>{self._saying(part, 1)}</button>" * self._chance(0.4)
            )
        if part in ("advert", "notice", "footer") and self._chance(0.15):
            return f'<p class="{self._random.choice(PAGE_PARTS[part][1].split())}">{self._words(12)}</p>'
        if part in ("menu", "sharing") or (
            part in ("sidebar", "footer") and self._chance(0.4)
        ):
            links = self._links(5 if part == "sidebar" else 1)
            return self._part(
                part, f"<h3>{self._words(2)}</h3>" * self._chance(0.3) + links, marked
            )
        if part == "header":
            site_name = self._random.choice(
                ["<h1>{}</h1>", '<a href="/">{}</a>', "<p>{}</p>", "{}"]
            ).format(self._words(3))
            tagline = self._blurb() * self._chance(0.3)
            menu = self._clutter("menu") * self._chance(0.5)
            return self._part(part, site_name + tagline + menu)
        content = self._blurb(part if self._chance(0.3) else "")
        if part == "form":
            content += f"<label>{self._words(2)}</label><input><button>{self._words(1)}</button>"
        elif part == "sidebar" and self._chance(0.4):
            content = "".join(self._teaser() for _ in range(self._random.randint(1, 4)))
        elif part == "comments" and self._chance(0.8):
            content = f"<h2>{self._words(2)}</h2>" + "".join(
                self._comment() for _ in range(self._random.randint(1, 7))
            )
        elif part == "sidebar" and self._chance(0.3):
            content = f"<h2>{self._words(1)}</h2><p>{self._words(150)}</p>"
        if self._chance(0.12):
            content = (
                f'<div class="{self._random.choice(INNER_CLASSES)}">{content}</div>'
            )
        return self._part(part, self._wrapped(content), marked or part != "footer")

    def _some(self, probability: float, *parts: str, marked: bool = False) -> str:
        selected = [part for part in parts if self._chance(probability)]
        return "".join(
            self._clutter(part, marked)
            for part in self._random.sample(selected, len(selected))
        )

    def _main(self, tag: str, typical_words: int) -> str:
        text = self._words(typical_words)
        link = self._words(2) if self._chance(0.15) else ""
        if self._chance(0.1 if len(text) > 200 else 0.01 * (len(text) > 60)):
            text += " " + self._random.choice(
                " ".join(BOILERPLATE_WORDS.values()).split()
            )
        self.main_text.append(f"{text} {link}".strip())
        text += f' <a href="/">{link}</a>' * bool(link)
        text += self._inline_clutter("advert", "hidden") if self._chance(0.03) else ""
        class_attribute = (
            f' class="{utility_classes}"'
            if (utility_classes := self._styled(self._utility_share))
            else ""
        )
        return f"<{tag}{class_attribute}>{text}</{tag}>" if tag else f"{text}<br><br>"

    def _section(self, paragraph_tag: str) -> str:
        """Generate a heading and its paragraphs, with an anchor id that is usually the heading's slug."""
        words = [
            self._random.choice([*AMBIGUOUS_CLASSES.split(), self._invented()])
        ] + [self._invented()] * self._chance(0.7)
        self._random.shuffle(words)
        anchor = f' id="{"-".join(words)}"'
        heading = " ".join(words) if self._chance(0.85) else self._words(3)
        self.main_text.append(heading)
        body = "".join(
            self._main(paragraph_tag, self._typical_words)
            for _ in range(self._random.randint(1, 3))
        )
        if self._chance(0.35):
            return f"<h2{anchor}>{heading}</h2>{body}"
        tag = self._random.choice(["section", "section", "div"])
        return f"<{tag}{anchor}><h2>{heading}</h2>{body}</{tag}>"

    def _sources(self) -> str:
        heading = self._main("h2", 1) if self._chance(0.7) else ""
        titles = [
            f"{self._words(3)} {self._words(3)}"
            for _ in range(self._random.randint(2, 6))
        ]
        self.main_text += titles
        return (
            heading
            + "<ul>"
            + "".join(f'<li><a href="/">{title}</a></li>' for title in titles)
            + "</ul>"
        )

    def _passage(self, paragraph_tag: str) -> str:
        kind = self._random.choices(list(PASSAGE_WEIGHTS), PASSAGE_WEIGHTS.values())[0]
        item_range = range(self._random.randint(2, 4))
        if kind == "section":
            return self._section(paragraph_tag)
        if kind == "sources" and self._style != "bare":
            return self._sources()
        if kind == "list":
            return f"<ul>{''.join(self._main('li', 8) for _ in item_range)}</ul>"
        if kind == "table":
            return f"<table>{''.join('<tr>' + self._main('td', 2) + self._main('td', 3) for _ in item_range)}</table>"
        if kind == "quote":
            return self._main(
                self._random.choice(["blockquote", "pre", "figcaption"]),
                self._typical_words,
            )
        if kind == "clutter" and self._chance(0.2):
            return self._inline_clutter("advert", "sharing", "notice")
        if kind == "clutter":
            return self._clutter(
                self._random.choice(
                    ["advert", "advert", "sidebar", "notice", "form", "hidden"]
                ),
                True,
            )
        return (
            self._main("h2", 5)
            if kind == "heading"
            else self._main(paragraph_tag, self._typical_words)
        )

    def _article(self) -> str:
        title = (
            self._main(self._random.choice(["h1", "h1", "h1", "h2"]), 7)
            if self._chance(0.9)
            else ""
        )
        if self._style == "semantic" and self._chance(0.2):
            title = f"<header>{title}</header>"
        elif self._style != "bare" and self._chance(0.15):
            wrapper = self._random.choice(["div", "header"])
            title = f'<{wrapper} class="{self._random.choice(TITLE_CLASSES)}">{title}</{wrapper}>'
        tag = self._random.choices(["p", "div", ""], [12, 1, 1])[0]
        passage_counts = self._random.choice(
            [[0], [1], [1], [2], [4], [8], [12], [30], [3, 4], [2, 5, 3]]
        )
        body = "".join(
            self._wrapped("".join(self._passage(tag) for _ in range(count)))
            for count in passage_counts
        )
        trailing_boilerplate = self._some(
            0.12, "sharing", "comments", "sidebar", "footer", "menu", marked=True
        )
        # Without a wrapper element, the article needs a plain title and a body to be distinguishable from the header.
        if (
            self._style != "bare"
            and title.startswith("<h1>")
            and body
            and self._chance(0.12)
        ):
            self._has_element = False
            return title + body + trailing_boilerplate
        sibling = (
            f"<div>{self._blurb()}</div>"
            if self._style == "semantic" and self._chance(0.2)
            else ""
        )
        return "".join(
            self._random.sample(
                [self._part("article", title + body + trailing_boilerplate), sibling], 2
            )
        )

    def page(self) -> str:
        """Generate a full HTML page or, occasionally, an article-only fragment like those found in feeds."""
        if self._chance(0.05):
            return "".join(
                self._main(tag, self._typical_words)
                for tag in ["h1", *"p" * self._random.randint(1, 8)]
            )
        probability = self._random.choice([0, 0.3, 0.5, 0.5, 0.8])
        top = self._some(probability, "header", "menu", "advert", "notice")
        middle = (
            self._some(probability / 3, "menu", "sidebar", "advert") + self._article()
        )
        middle += self._some(
            probability / 1.5, "comments", "sidebar", "advert", "form", "sharing"
        )
        middle = self._part("main", middle) if self._chance(0.35) else middle
        bottom = self._some(
            probability / 2, "sidebar", "comments", "notice", "hidden"
        ) + self._some(2 * probability, "footer")
        if self._style == "bare" and self._chance(0.3):
            return f"<html><body><table><tr><td>{top}<td>{middle}<tr><td>{bottom}</table></body></html>"
        page = self._wrapped(top + self._wrapped(middle) + bottom)
        if self._chance(0.06):
            page = f'<div class="{self._random.choice(["sidebar-left", "ads-layout", "nav-fixed"])}">{page}</div>'
        return f"<html><body>{page}</body></html>"


def generate_pages(
    spark: SparkSession, count: int = TRAINING_PAGES, first_seed: int = 0
) -> DataFrame:
    """Generate ``count`` pages with the columns ``page_id`` (also the page's seed), ``html`` and ``main_text``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            generators = list(map(_PageGenerator, batch["id"].to_pylist()))
            pages = [generator.page() for generator in generators]
            texts = ["\n".join(generator.main_text) for generator in generators]
            yield pa.record_batch(
                {"page_id": batch["id"], "html": pages, "main_text": texts}
            )

    seeds = spark.range(first_seed, first_seed + count)
    return seeds.mapInArrow(
        generate_batches, "page_id bigint, html string, main_text string"
    )
