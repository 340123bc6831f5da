"""Parse HTML into leaf text blocks with structural and text features."""

import re
from collections import Counter
from collections.abc import Container
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate, compress
from typing import NamedTuple

# Tags grouped by their effect on text flow.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q s samp small span strike strong sub sup "
    "time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "canvas iframe noscript object script select style svg template textarea title".split()
)
CLOSED_BY_SIBLING = frozenset("dd dt li option p td th tr".split())

# Tags and class/id/role keywords that mark a region as content or boilerplate.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
CONTENT_KEYWORDS = ARTICLE_KEYWORDS | {"content", "main"}
BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice notification pagination popup promo related replies reply respond "
    "share sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Boilerplate markers that also appear on article wrappers, e.g. content-sidebar-wrap or comments-open.
WRAPPER_HINTS = frozenset(
    "ad ads comments form menu nav sidebar sponsored widget".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]{1,24}|[A-Z]{1,24}")
# Names such as has-sidebar or tag-social describe an element's state or topic, not its purpose.
_MODIFIER_NAME = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_TRUNCATED_MARKUP = re.compile(r"<[a-zA-Z!/?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

Position = tuple[int, int]


class ElementContext(NamedTuple):
    """Context that text inherits from its enclosing elements.

    ``region`` is ``furniture`` (boilerplate), ``landmark`` (inside an article or main element), ``named`` (marked
    as content by class, id or role) or ``none``. ``may_wrap`` is true if the innermost element looks like
    boilerplate but could be an article wrapper.
    """

    ancestors: frozenset[str] = frozenset()
    parent: str = ""
    region: str = "none"
    unseen: bool = False
    may_wrap: bool = False


class TextBlock(NamedTuple):
    """Contiguous text between block-level tags."""

    text: str
    context: ElementContext
    link_share: float

    @property
    def is_headline(self) -> bool:
        """Whether the block is an h1 heading."""
        return self.context.parent == "h1"

    def text_features(self) -> list[str]:
        """Return features that do not depend on semantic markup."""
        length_bucket = min((self.text.count(" ") + 1).bit_length(), 7)
        ending = "stop" if self.text[-1] in ".!?。" else "open"
        return [
            "block",
            f"words:{length_bucket}",
            f"links:{round(3 * self.link_share)}",
            f"ends:{ending}",
            f"copyright:{'©' in self.text}",
        ]

    def own_features(self) -> list[str]:
        """Return the text features plus the parent tag, omitting div because it is too generic."""
        parent = self.context.parent
        return (
            self.text_features()
            if parent in ("", "div")
            else [*self.text_features(), f"parent:{parent}"]
        )


@lru_cache(maxsize=4096)
def _child_context(
    outer: ElementContext, tag: str, names: str, hidden: bool, is_wrapper: bool
) -> ElementContext:
    names = "" if tag in ("html", "body") else _MODIFIER_NAME.sub("", names)
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    boilerplate_markers = (
        set() if is_wrapper else {tag} & BOILERPLATE_TAGS | words & BOILERPLATE_KEYWORDS
    )
    if outer.region == "landmark" or "in:story" in outer.ancestors:
        # A header inside an article contains the headline, so it is not boilerplate.
        boilerplate_markers -= {"header"}
    # Some sites wrap the whole page in one form.
    if (
        tag == "main"
        or tag == "article"
        and "in:form" in outer.ancestors
        and not boilerplate_markers
    ):
        region = "landmark"
    elif outer.region == "furniture" or boilerplate_markers:
        region = "furniture"
    elif outer.region == "landmark" or tag == "article":
        region = "landmark"
    else:
        region = "named" if words & CONTENT_KEYWORDS else outer.region
    normalized_tag = (
        tag
        if re.fullmatch(r"[a-z]{1,10}|h[1-6]", tag) and len(outer.ancestors) < 32
        else "other"
    )
    element_types = (
        {normalized_tag, "story"} if words & ARTICLE_KEYWORDS else {normalized_tag}
    )
    return ElementContext(
        ancestors=outer.ancestors
        | {f"in:{element_type}" for element_type in element_types - {"div"}},
        parent=outer.parent if tag in INLINE_TAGS else normalized_tag,
        region=region,
        unseen=outer.unseen or hidden or tag in NON_RENDERED_TAGS,
        may_wrap=bool(boilerplate_markers)
        and boilerplate_markers <= WRAPPER_HINTS
        and tag not in ("menu", "nav"),
    )


class _BlockSplitter(HTMLParser):
    def __init__(self, wrappers: Container[Position]):
        super().__init__()
        self.blocks: list[TextBlock] = []
        # Block range of each candidate wrapper, keyed by the position of its start tag.
        self.spans: dict[Position, slice] = {}
        self._wrappers = wrappers
        self._open_spans: list[Position] = []
        self._open: list[tuple[str, ElementContext]] = [("", ElementContext())]
        self._n_open: Counter[str] = Counter()
        self._runs: list[tuple[str, ElementContext]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in CLOSED_BY_SIBLING and self._open[-1][1].parent == tag or tag == "a":
            self.handle_endtag(tag)
        elif (
            tag not in INLINE_TAGS
            and tag not in NON_RENDERED_TAGS
            and self._open[-1][1].parent == "p"
        ):
            self.handle_endtag("p")
        names, hidden = "", False
        for name, value in attrs:
            if name in ("class", "id", "role"):
                names += f" {value or ''}"
            hidden |= (
                name == "hidden"
                or name == "style"
                and bool(_HIDDEN_STYLE.search(value or ""))
            )
        context = _child_context(
            self._open[-1][1], tag, names, hidden, self.getpos() in self._wrappers
        )
        if tag not in INLINE_TAGS and not context.unseen:
            self.end_block()
        if context.may_wrap:
            self.spans[self.getpos()] = slice(len(self.blocks), None)
            self._open_spans.append(self.getpos())
        self._open.append((tag, context))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            # A misnested inline end tag must not close block elements opened inside it.
            if tag in INLINE_TAGS and self._open[-1][0] not in INLINE_TAGS:
                return
            closed_tag, context = self._open.pop()
            self._n_open[closed_tag] -= 1
            if context.may_wrap:
                self._end_span(context)
        if tag not in INLINE_TAGS and not context.unseen:
            self.end_block()

    def _end_span(self, context: ElementContext) -> None:
        if (
            self._runs
            and self._runs[-1][1].region == "furniture"
            and not context.unseen
        ):
            self.end_block()
        start_pos = self._open_spans.pop()
        self.spans[start_pos] = slice(self.spans[start_pos].start, len(self.blocks))

    def handle_data(self, data: str) -> None:
        context = self._open[-1][1]
        if context.unseen:
            return
        if self._runs and (context.region == "furniture") != (
            self._runs[-1][1].region == "furniture"
        ):
            self.end_block()
        self._runs.append((data, context))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do; the base implementation raises on malformed input."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        """Flush the buffered text to a new block, discarding it if blank."""
        if not self._runs:
            return
        raw_text = "".join([data for data, _ in self._runs])
        if text := " ".join(raw_text.split()):
            sizes = [
                (len(data.strip()), "in:a" in context.ancestors)
                for data, context in self._runs
            ]
            link_density = sum(size for size, is_link in sizes if is_link) / sum(
                size for size, _ in sizes
            )
            self.blocks.append(TextBlock(text, self._runs[0][1], link_density))
        self._runs = []


def extract_text_blocks(html: str | None) -> list[TextBlock]:
    """Return visible text blocks in document order, with HTML entities decoded and whitespace collapsed."""
    page = _parse_html(html or "")
    wrappers = _wrappers(page)
    return (_parse_html(html, wrappers) if wrappers else page).blocks


def _parse_html(html: str, wrappers: Container[Position] = ()) -> _BlockSplitter:
    splitter = _BlockSplitter(wrappers)
    splitter.feed(html)
    if not _TRUNCATED_MARKUP.match(splitter.rawdata):
        splitter.close()
    splitter.end_block()
    return splitter


def _wrappers(page: _BlockSplitter) -> set[Position]:
    """Find article wrappers misclassified as boilerplate on pages with no explicitly marked content.

    A wrapper must contain a headline and more prose than all of the page's unmarked blocks combined.
    """
    prose_lengths = _prose_length_by_region(page.blocks)
    if prose_lengths["landmark"] or prose_lengths["named"]:
        return set()
    headline_prefix_sums = [0, *accumulate(block.is_headline for block in page.blocks)]
    prose_prefix_sums = [0, *accumulate(map(_prose_length, page.blocks))]

    def sum_span(prefix_sums: list[float], span: slice) -> float:
        return (
            prefix_sums[-1 if span.stop is None else span.stop]
            - prefix_sums[span.start]
        )

    return {
        start_pos
        for start_pos, span in page.spans.items()
        if sum_span(headline_prefix_sums, span)
        and sum_span(prose_prefix_sums, span) > prose_lengths["none"]
    }


def _prose_length(block: TextBlock) -> float:
    """Return the character count, excluding link and headline text."""
    return 0 if block.is_headline else len(block.text) * (1 - block.link_share)


def _prose_length_by_region(blocks: list[TextBlock]) -> Counter[str]:
    prose_lengths: Counter[str] = Counter()
    for block in blocks:
        prose_lengths[block.context.region] += _prose_length(block)
    return prose_lengths


def classify_block_regions(blocks: list[TextBlock]) -> list[str]:
    """Return each block's region, or ``outside`` if the markup places the main content elsewhere.

    ``outside`` is a stronger signal than ``none``. An article with a headline takes precedence over the rest of a
    main element, and any landmark takes precedence over other text. ``named`` content takes precedence over
    unmarked text only if it contains more prose.
    """
    regions = [block.context.region for block in blocks]
    in_article = [
        block.context.region == "landmark" and "in:article" in block.context.ancestors
        for block in blocks
    ]
    if any(block.is_headline for block in compress(blocks, in_article)):
        return [
            region if inside or region == "furniture" else "outside"
            for region, inside in zip(regions, in_article)
        ]
    lengths = _prose_length_by_region(blocks)
    excluded = (
        ("none", "named")
        if "landmark" in regions
        else ("none",) if lengths["named"] > lengths["none"] else ()
    )
    return ["outside" if region in excluded else region for region in regions]


def extract_block_features(blocks: list[TextBlock]) -> list[list[str]]:
    """Return each block's features, including its region and ancestor tags."""
    return [
        [*block.own_features(), f"region:{region}", *sorted(block.context.ancestors)]
        for block, region in zip(blocks, classify_block_regions(blocks))
    ]
