"""Split a web page into leaf text blocks and extract the features used to classify them."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate, product

# HTML elements by category. Any other element is inline.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup hr legend li ol p pre summary ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav section "
    "table tbody td tfoot th thead tr".split()
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS

# Maps each start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    [*HEADING_TAGS, "p"], HEADING_TAGS
)

# A cue is an element's likely role in the page, inferred from its tag or words in `class`, `id`, `role` and `itemprop`.
CUE_TAGS = {
    "article": "content",
    "main": "content",
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "form": "form",
    "dialog": "notice",
}
CUE_WORDS = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses feedback",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle promo promotion sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination toolbar topnav",
    "sidebar": "aside complementary popular rail recommended related share sharing side sidebar social tags widget",
    "form": "form login newsletter search signup subscribe",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "banner head header logo masthead topbar",
    "content": "article content entry main post story",
}
# Names are often concatenated, as in 'leftsidebar' or 'commentbox'.
_PREFIXES = ("", "left", "main", "page", "reader", "right", "site", "top", "user")
_SUFFIXES = (
    "",
    "area",
    "bar",
    "block",
    "box",
    "container",
    "list",
    "section",
    "slot",
    "wrap",
    "wrapper",
)
_WORD_TO_CUE = {
    "".join(parts): cue
    for cue, words in CUE_WORDS.items()
    for parts in product(_PREFIXES, words.split(), _SUFFIXES)
}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LETTERS = re.compile(r"[a-z]+")
# Names like 'has-sidebar', 'margin-bottom' and 'comments-open' describe an element's state or style, not its role.
_STATE_NAMES = re.compile(
    r"(?<!\S)(?:(?:has|no|with|is|tag|category|align|border|margin|padding)[-_]\S+|comments[-_](?:open|closed))"
)
_COMMENTS_TITLE = re.compile(
    r"(?:\d+ |reader |user )?comments?(?: \(\d+\))?|\d+ (?:replies|responses)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """A DOM node that spans the blocks from index `first` to `end` (exclusive).

    `block` is the nearest enclosing block-level element and `container` the nearest enclosing container; either
    may be the element itself. `tags` and `cues` include those inherited from its ancestors.
    """

    tag: str
    cue: str | None
    parent: "Element | None"
    first: int
    attrs: Sequence[tuple[str, str | None]] = ()
    end: int = 0
    block: "Element | None" = None
    container: "Element | None" = None
    tags: frozenset[str] = frozenset()
    cues: frozenset[str] = frozenset()


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    element: Element


class PageParser(HTMLParser):
    """Splits possibly malformed HTML into blocks. A block is the text between two block-level tags."""

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[Block] = []
        self._top = root = Element("", None, None, 0)
        root.block = root.container = root
        self.elements = [root]
        self._open: Counter[str] = Counter()
        self._unseen = 0
        self._pieces: list[str] = []
        self._link_chars = 0
        self._holder: Element | None = None
        # Browsers treat '<![' as a comment, but some versions of HTMLParser raise an error.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        self._end_block()
        while self._top:
            self._pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._unseen:
            self._end_block()
            while (
                self._top.block.tag == "p"
                or self._top.block.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(self._top.block.tag)
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == self._top.tag == "a":
            self._pop()
        if tag not in VOID_TAGS:
            parent = self._top
            self._top = element = Element(
                tag, _detect_cue(tag, attrs), parent, len(self.blocks), attrs
            )
            element.block = element if tag in BLOCK_TAGS else parent.block
            element.container = element if tag in CONTAINER_TAGS else parent.container
            self.elements.append(element)
            self._open[tag] += 1
            self._unseen += tag in HIDDEN_TAGS or element.cue == "hidden"

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass
        elif tag in BLOCK_TAGS and not self._unseen:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self._unseen:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._link_chars += len(data) if self._open["a"] else 0
            self._holder = (
                self._top if self._holder in (None, self._top) else self._top.block
            )

    def _pop(self) -> str:
        element = self._top
        if element.block is element and not self._unseen:
            self._end_block()
        element.end, self._top = len(self.blocks), element.parent
        self._open[element.tag] -= 1
        self._unseen -= element.tag in HIDDEN_TAGS or element.cue == "hidden"
        return element.tag

    def _end_block(self) -> None:
        if self._holder:
            self.blocks.append(
                Block(
                    " ".join("".join(self._pieces).split()),
                    self._link_chars,
                    self._holder,
                )
            )
        self._pieces, self._link_chars, self._holder = [], 0, None


def described_blocks(html: str | None) -> tuple[list[str], list[list[str]]]:
    """Return the texts and feature lists of a page's blocks, in document order."""
    page = PageParser((html or "").removeprefix("\ufeff"))
    blocks = page.blocks
    _mark_comment_threads(page)
    _clear_section_cues(page)
    _clear_wrapper_cues(page)
    _propagate_tags_and_cues(page)
    densest_container = _densest_container(blocks)
    headline_container = _headline_container(blocks)
    has_content_cue = any(block.element.cues == {"content"} for block in blocks)
    feature_cache: dict[tuple, list[str]] = {}
    features = []
    for index, block in enumerate(blocks):
        element, text = block.element, block.text
        positions = _relative_position(index, densest_container), _relative_position(
            index, headline_container
        )
        link_bucket = min(3, -(-3 * block.link_chars // len(text)))
        context = (
            element.block.tag,
            element.tags,
            element.cues,
            has_content_cue,
            positions,
            link_bucket,
        )
        if context not in feature_cache:
            feature_cache[context] = _context_features(*context)
        length_bucket = min(len(text).bit_length(), 9)
        is_sentence = text[-1] in ".!?:。"
        features.append(
            [
                *feature_cache[context],
                f"length={length_bucket}",
                f"sentence={is_sentence}",
                f"legal={'©' in text}",
            ]
        )
    return [block.text for block in blocks], features


def _context_features(
    tag: str,
    tags: frozenset[str],
    cues: frozenset[str],
    has_content_cue: bool,
    positions: tuple[str, str],
    link_bucket: int,
) -> list[str]:
    """Build the features that describe a block's context in the page.

    `has_content_cue` is whether the page marks its main content. `link_bucket` is the block's link density in thirds.
    """
    boilerplate_cues = sorted(cues - {"content"})
    zone = (
        "content" if "content" in cues else "outside" if has_content_cue else "unmarked"
    )
    if boilerplate_cues:
        is_title = boilerplate_cues == ["header"] and tag in HEADING_TAGS
        return [
            "furniture",
            f"title={is_title},{zone}",
            *(f"cue={cue}" for cue in boilerplate_cues),
        ]
    densest_pos, headline_pos = positions
    crosses = (
        f"{zone}:{feature}"
        for feature in (
            "",
            f"core={densest_pos}",
            f"story={headline_pos}",
            f"links={link_bucket}",
            tag == "h1",
        )
    )
    return [
        f"tag={tag}",
        f"{zone}:{densest_pos},{headline_pos}",
        *crosses,
        *(f"in={name}" for name in sorted(tags)),
    ]


def _detect_cue(tag: str, attrs: list[tuple[str, str | None]]) -> str | None:
    tag_cue = CUE_TAGS.get(tag)
    if not attrs or tag in ("html", "body"):
        return tag_cue
    attr_values = {name: value or "" for name, value in attrs}
    if "hidden" in attr_values or _HIDING_STYLE.search(attr_values.get("style", "")):
        return "hidden"
    if tag in CONTAINER_TAGS and (label := attr_values.get("aria-label")):
        if _COMMENTS_TITLE.fullmatch(label):
            return "comments"
        if _WORD_TO_CUE.get(label.lower()) == "advert":
            return "advert"
    # Skip a heading's id, which is usually just a slug of its text.
    cue_attrs = (
        ("class", "role")
        if tag in HEADING_TAGS
        else ("class", "role", "itemprop", "id")
    )
    names = _STATE_NAMES.sub(
        "", " ".join(attr_values.get(name, "") for name in cue_attrs)
    )
    matched_cues = {
        tag_cue,
        *(_WORD_TO_CUE.get(part.lower()) for part in _NAME_PARTS.findall(names)),
    }
    return next((cue for cue in CUE_WORDS if cue in matched_cues), None)


def _mark_comment_threads(page: PageParser) -> None:
    """Mark a container as comments if it has no cue and starts with a heading like '12 comments'."""
    for index, block in enumerate(page.blocks):
        tag = block.element.block.tag
        container = block.element.container
        starts_unmarked = container.first == index and container.cue is None
        if (
            starts_unmarked
            and tag in HEADING_TAGS
            and tag != "h1"
            and _COMMENTS_TITLE.fullmatch(block.text)
        ):
            container.cue = "comments"


def _clear_section_cues(page: PageParser) -> None:
    """Ignore an id like 'social-life' or 'legal-status' that is just the slug of a prose section's heading.

    Comments, adverts and notices keep their cue, as do link lists, form containers and ids made only of cue words.
    """
    prose_sums = [
        0,
        *accumulate(len(block.text) - 3 * block.link_chars for block in page.blocks),
    ]
    form_containers = {
        element.parent.container
        for element in page.elements
        if element.tag in ("form", "input")
    }
    for element in page.elements:
        if (
            element.cue not in ("sidebar", "footer", "header", "form")
            or element.end - element.first < 2
        ):
            continue
        heading, id_words = page.blocks[element.first], _LETTERS.findall(
            (dict(element.attrs).get("id") or "").lower()
        )
        is_slug = (
            heading.element.block.tag in HEADING_TAGS
            and id_words == _LETTERS.findall(heading.text.lower())
        )
        is_prose = (
            prose_sums[element.end] > prose_sums[element.first + 1]
            and element not in form_containers
        )
        if is_slug and is_prose and not all(word in _WORD_TO_CUE for word in id_words):
            element.cue = _detect_cue(
                element.tag, [attr for attr in element.attrs if attr[0] != "id"]
            )


def _clear_wrapper_cues(page: PageParser) -> None:
    """Clear the cue on elements that wrap the article, such as a page-wide form or a 'sidebar-right' layout.

    A wrapper contains the `main` element, or most of the text plus the headline or every element with a content cue.
    """
    char_offsets = [0, *accumulate(len(block.text) for block in page.blocks)]
    headline_counts = [
        0,
        *accumulate(block.element.block.tag == "h1" for block in page.blocks),
    ]
    main_ancestors: set[Element] = set()
    content_counts: Counter[Element] = Counter()
    for element in reversed(page.elements[1:]):
        if element.tag == "main" or element in main_ancestors:
            main_ancestors |= {element, element.parent}
        content_counts[element.parent] += content_counts[element] + (
            element.cue == "content"
        )
    for element in page.elements[1:]:
        if element.cue in (None, "content", "header"):
            continue
        has_most_text = (
            char_offsets[element.end] - char_offsets[element.first]
            > 0.6 * char_offsets[-1]
        )
        has_headline = headline_counts[element.end] > headline_counts[element.first]
        # Exclude comments and asides, which can contain their own article elements.
        is_layout = (
            element.cue in ("sidebar", "form")
            and element.tag != "aside"
            and not headline_counts[-1]
        )
        has_all_content = (
            is_layout
            and 0 < content_counts[element] == content_counts[page.elements[0]]
        )
        if element in main_ancestors or (
            has_most_text and (has_headline or has_all_content)
        ):
            element.cue = None


def _propagate_tags_and_cues(page: PageParser) -> None:
    """Propagate block-level tags and cues from each element to its descendants."""
    for element in page.elements[1:]:
        tags = element.parent.tags
        cues = element.parent.cues
        cue = element.cue
        element.tags = (
            tags | {element.tag}
            if element.tag in BLOCK_TAGS and element.tag not in tags
            else tags
        )
        element.cues = cues | {cue} if cue else cues


def _is_prose(block: Block) -> bool:
    return block.element.cues <= {"content"} and 2 * block.link_chars < len(block.text)


def _densest_container(blocks: list[Block]) -> Element | None:
    """Return the container with the most prose, weighting prose in its direct child containers by one third."""
    scores: Counter[Element] = Counter()
    for block in filter(_is_prose, blocks):
        container = block.element.container
        scores[container] += 3 * len(block.text)
        if container.parent:
            scores[container.parent.container] += len(block.text)
    return max(scores, key=scores.get, default=None)


def _headline_container(blocks: list[Block]) -> Element | None:
    """Return the smallest element that contains both the last `h1` heading and the next prose block."""
    prose_indices = [index for index, block in enumerate(blocks) if _is_prose(block)]
    for index, next_index in reversed(list(zip(prose_indices, prose_indices[1:]))):
        element = blocks[index].element.block
        if element.tag == "h1":
            while element.end <= next_index:
                element = element.parent
            return element
    return None


def _relative_position(block_index: int, element: Element | None) -> str:
    if element is None:
        return "none"
    return (
        "before"
        if block_index < element.first
        else "in" if block_index < element.end else "after"
    )
