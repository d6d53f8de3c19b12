"""Synthetic labelled pages for bootstrapping an extractor before any real pages have been labelled.

Random filler text is rendered in common site layouts: semantic tags, descriptive class names, or generic divs and
tables. The extractor's features are structural, so the filler content doesn't matter.
"""

import random
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platbook.llm.html_blocks import CUE_TAGS, CUE_WORDS
from platbook.sources.frames import create_local_dataframe

# Sampling weight for each type of article element.
_PART_WEIGHTS = {
    "long": 10,
    "short": 5,
    "h2": 2,
    "h3": 1,
    "ul": 1,
    "ol": 1,
    "dl": 0.5,
    "quote": 1,
    "pre": 1,
    "table": 1,
    "figure": 1,
    "div": 1,
    "section": 1,
    "inset": 3,
}


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate rows of `html` and its expected main `text`. The output is deterministic for a given seed."""
    pages = (
        _PageGenerator(random.Random(f"{seed}/{page_index}")).page()
        for page_index in range(n_pages)
    )
    return create_local_dataframe(
        spark, pages, StructType.fromDDL("html string, text string")
    )


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._styles = rng.choice(
            [
                ("tags",),
                ("names",),
                ("tags", "names"),
                ("plain",),
                ("tags", "names", "plain"),
            ]
        )
        self._main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        top = self._some(self._notice, self._header, self._menu, self._advert)
        columns = [self._article(), self._some(self._sidebar)]
        columns[0] += self._some(self._comments, self._form)
        self._chance.shuffle(columns)
        template = self._chance.choice(
            [
                "{}{}",
                "{}{}",
                "<div>{}{}</div>",
                "<main>{}{}</main>",
                "<table><tr><td>{}</td><td>{}</td></tr></table>",
            ]
        )
        if "plain" in self._styles:
            template = template.replace("main>", "div>")
        body = (
            top
            + template.format(*columns)
            + self._some(self._advert, self._footer, self._notice)
        )
        return self._chance.choice(["<html><body>{}</body></html>", "{}"]).format(
            body
        ), "\n".join(self._main_text)

    def _article(self) -> str:
        style = self._chance.choice(self._styles)
        title_tag = self._chance.choice(["h1", "h1", "h1", "h2", None])
        title = self._kept(title_tag, 1, 12) if title_tag else ""
        if title and style == "tags" and self._chance.random() < 0.3:
            title = (
                f"<header>{title}{self._some(lambda: self._paragraph(2, 6))}</header>"
            )
        body = "".join(
            self._article_part()
            for _ in range(self._chance.choice([1, 1, 2, 4, 7, 12]))
        )
        if style == "plain":
            body += self._kept("p", 30, 120)
        return self._box(
            "content",
            title + self._chance.choice(["{}", "{}", "<div>{}</div>"]).format(body),
            style,
        )

    def _article_part(self) -> str:
        kind = self._chance.choices(list(_PART_WEIGHTS), list(_PART_WEIGHTS.values()))[
            0
        ]
        if kind in ("ul", "ol", "dl"):
            tags = ("dt", "dd") if kind == "dl" else ("li",)
            return f"<{kind}>{self._several(lambda: self._kept(self._chance.choice(tags), 1, 15))}</{kind}>"
        if kind == "table":
            cells = self._several(
                lambda: self._kept(self._chance.choice(["td", "td", "th"]), 1, 4)
            )
            return f"<table><tr>{cells}</tr></table>"
        if kind == "inset":
            cue = self._chance.choice(
                ["advert", "sidebar", "notice", "form", "comments", "menu", "footer"]
            )
            boilerplate = self._box(
                cue, self._paragraph(1, 60), self._chance.choice(["tags", "names"])
            )
            return boilerplate + self._kept("p", 1, 60)
        template, tag, max_words = {
            "long": ("{}", "p", 120),
            "short": ("{}", "p", 6),
            "quote": ("<blockquote>{}</blockquote>", "p", 40),
            "figure": ("<figure><img src=x>{}</figure>", "figcaption", 12),
            "section": ("<section>{}</section>", "p", 80),
            "div": ("{}", self._chance.choice(["div", "blockquote"]), 80),
        }.get(kind, ("{}", kind, 10))
        return template.format(self._kept(tag, 1, max_words))

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._filler(min_words, max_words, 0.8 if tag == "p" else 0.3)
        self._main_text.append(text)
        if self._chance.random() < 0.15:
            link_start = self._chance.randrange(len(text))
            text = f"{text[:link_start]}<a href=x>{text[link_start : link_start + 40]}</a>{text[link_start + 40 :]}"
        return f"<{tag}>{text}</{tag}>"

    def _header(self) -> str:
        template = self._chance.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<h1><a href=x>{}</a></h1>"]
        )
        return self._box(
            "header",
            template.format(self._filler(1, 4, 0))
            + self._some(lambda: self._paragraph(3, 12)),
        )

    def _menu(self) -> str:
        return self._box("menu", self._links())

    def _notice(self) -> str:
        return self._box("notice", self._paragraph(8, 40))

    def _advert(self) -> str:
        return self._box(
            "advert",
            self._chance.choice(["{}", "<a href=x>{}</a>"]).format(
                self._filler(2, 25, 0.7)
            ),
        )

    def _sidebar(self) -> str:
        heading = f"<h3>{self._filler(1, 3, 0)}</h3>"
        return self._box(
            "sidebar", heading + self._some(self._links, lambda: self._paragraph(5, 40))
        )

    def _form(self) -> str:
        return self._box(
            "form", f"<label>{self._filler(1, 12, 0.3)}</label><input name=x>"
        )

    def _comments(self) -> str:
        tag = (
            "div"
            if "plain" in self._styles
            else self._chance.choice(["div", "li", "article"])
        )
        thread = self._several(
            lambda: f"<{tag}><b>{self._filler(1, 2, 0)}</b>{self._paragraph(2, 50)}</{tag}>"
        )
        return self._box(
            "comments", self._some(lambda: f"<h2>{self._filler(1, 3, 0)}</h2>") + thread
        )

    def _footer(self) -> str:
        legal = self._chance.choice(
            ["&copy; {}", "<p>&copy; {}</p>", "<p>{}</p>"]
        ).format(self._filler(2, 25, 0.6))
        return self._box("footer", self._some(self._links) + legal)

    def _links(self) -> str:
        list_template, item_template = self._chance.choice(
            [("<ul>{}</ul>", "<li>{}</li>"), ("<div>{}</div>", "{} | ")]
        )
        return list_template.format(
            self._several(
                lambda: item_template.format(f"<a href=x>{self._filler(1, 7, 0.1)}</a>")
            )
        )

    def _box(self, cue: str, inner_html: str, style: str | None = None) -> str:
        style = style or self._chance.choice(self._styles)
        tags = [tag for tag, tag_cue in CUE_TAGS.items() if tag_cue == cue]
        if style == "tags" and tags:
            tag = self._chance.choice(tags)
            return f"<{tag}>{inner_html}</{tag}>"
        class_name = (
            "box" if style == "plain" else self._chance.choice(CUE_WORDS[cue].split())
        )
        return f"<div class={class_name}>{inner_html}</div>"

    def _paragraph(self, min_words: int, max_words: int) -> str:
        return f"<p>{self._filler(min_words, max_words, 0.8)}</p>"

    def _filler(self, min_words: int, max_words: int, period_prob: float) -> str:
        word_lengths = self._chance.choices(
            range(2, 10), k=self._chance.randint(min_words, max_words)
        )
        words = " ".join(
            f"{self._chance.getrandbits(4 * length):0{length}x}"
            for length in word_lengths
        )
        return words + "." * (self._chance.random() < period_prob)

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(
            builder() for builder in builders if self._chance.random() < 0.55
        )

    def _several(self, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self._chance.randint(2, 5)))
