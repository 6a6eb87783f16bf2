"""The main text of web pages, by wrappers induced per host.

Pages of one host are aligned, tree by tree. What stands in the same place with
the same text on nearly all of them is template; places whose text varies may
hold content. Near copies of a page count once, or their article would look
like template. An element with most of a page's varying text is content,
whatever its name. Of the others, parts that the page itself marks as menus,
sidebars, notices, adverts, forms or comments are left out, by element and by
class.

Pages are grouped by host. A host with more than its share of all pages is
spread over several groups, each with a wrapper of its own.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.batches import checkpointed, slices, small_side
from tripyard.llm.pages import BLOCKS, Element, merge, own_text, parse, slots_of

# Pages that one wrapper is made from (twice as many at the end of a host).
WRAPPER_PAGES = 64
WRAPPER_BYTES = 32 << 20
# A text is template if this share of the pages, near copies counted once, have it in its place.
TEMPLATE_SHARE = 0.9
# With fewer different pages, texts they share may be content: inside marked articles and between other content they stay.
SURE_PAGES = 5
# Pages are near copies if they share more than this part of what may be content.
COPY_SHARE = 0.7
# Hosts are cut into groups of about this many pages, or a thousandth of all if that is more.
GROUP_PAGES = 512

_LEFT_OUT = frozenset(
    "head nav footer aside form button input label menu dialog canvas audio video map fieldset".split()
)
_MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promos?|promotions?|banners?|cookies?|consent|gdpr|notices?|"
    r"notifications?|alerts?|popups?|modal|overlay|newsletters?|subscribe|subscription|signup|login|menus?|navs?|navbar|navigation|"
    r"sidebars?|side|widgets?|breadcrumbs?|footers?|headers?|masthead|topbar|comments?|disqus|repl(?:y|ies)|"
    r"responses|discussion|shar(?:e|ing)|social|related|recommend(?:ed|ations)?|toolbar|pagination|pager|search|"
    r"copyright|disclaimer|skip|complementary|contentinfo|dialog)(?:$|[\s_-])"
)
_ARTICLE = re.compile(r"(?:^|\s)(?:main|article|post-content|article-body|entry-content|articlebody|post-body)(?:$|\s)")
_HEADINGS = frozenset(["h1", "h2"])


def _text_size(element: Element) -> tuple[int, int]:
    """Characters of text in an element, and how many of them are in links."""
    size = linked = 0
    stack = [(element, element.tag == "a")]
    while stack:
        x, link = stack.pop()
        for y in x.content:
            if isinstance(y, str):
                size += len(y)
                linked += len(y) * link
            else:
                stack.append((y, link or y.tag == "a"))
    return size, linked


def _is_article(x: Element) -> bool:
    return x.tag in ("article", "main") or bool(x.names and _ARTICLE.search(x.names))


def _holds_article(element: Element) -> bool:
    stack = [element]
    while stack:
        x = stack.pop()
        if _is_article(x) and not _is_marked(x):
            return True
        stack.extend(x.elements())
    return False


def _is_marked(x: Element) -> bool:
    return bool(x.names and _MARKED.search(x.names))


def _left_out(x: Element, inside: bool) -> bool:
    """Whether an element is furniture; ``inside`` an article, a header holds its title."""
    if x.tag in _LEFT_OUT:
        return not (x.tag == "form" and _holds_article(x))
    title = inside and any(y.tag in _HEADINGS for y in x.elements())
    if x.tag == "header":
        return not title
    if _is_marked(x) and x.tag not in ("html", "body", "main"):
        return not title and not _holds_article(x)
    if not inside and x.tag in ("ul", "ol", "div", "table", "section", "p"):
        size, linked = _text_size(x)
        return size > 0 and linked > 0.7 * size
    return False


def _weigh(x: Element, common: set[tuple[str, str]], links: bool, weights: dict[int, int]) -> int:
    """Note for every element how much varying text it holds, with or without that of links.

    Returns the part that an enclosing block does not count as its own text.
    """
    block = x.tag in BLOCKS or x.tag == "#page"
    beneath = sum([_weigh(y, common, links, weights) for y in x.elements()])
    own = 0
    if links or x.tag != "a":
        text = own_text(x)
        if text and (f"{x.tag} {x.names}", text) not in common:
            own = len(text) if links else max(0, len(text) - _linked(x))
    weights[id(x)] = own + beneath
    return beneath + own * block


def _linked(x: Element) -> int:
    """Characters of links in an element's own text."""
    return sum([len(own_text(y)) if y.tag == "a" else _linked(y) for y in x.elements() if y.tag not in BLOCKS])


class _Weights:
    """How much of a page's varying text its elements hold. Text in links counts only if there is no other."""

    def __init__(self, root: Element, common: set[tuple[str, str]]):
        for links in (False, True):
            self.of: dict[int, int] = {}
            _weigh(root, common, links, self.of)
            self.whole = self.of[id(root)]
            if self.whole:
                break

    def most(self, *elements: Element) -> bool:
        return 2 * sum(self.of[id(x)] for x in elements) > self.whole


def _articles(root: Element, weights: _Weights) -> list[Element]:
    """The outermost elements that the page marks as article, in page order; the page itself if most text is elsewhere."""
    found, stack = [], [root]
    while stack:
        x = stack.pop()
        if x is not root and not _is_article(x) and not weights.most(x) and _left_out(x, False):
            continue
        if _is_article(x):
            if weights.most(x) or not _is_marked(x):
                found.append(x)
            continue
        stack.extend(reversed(x.elements()))
    return found if weights.most(*found) else [root]


def blocks(root: Element, common: set[tuple[str, str]] = frozenset()) -> list[tuple[str, str, bool]]:
    """``(label, text, in an article)`` of blocks that may be content, in page order; ``common`` ones weigh nothing."""
    weights = _Weights(root, common)
    found: list[tuple[str, str, bool]] = []
    parts: list[str] = []

    def flush(label: str) -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            found.append((label, text, inside))

    for top in _articles(root, weights):
        inside = top is not root
        stack = [(iter(top.content), f"{top.tag} {top.names}", True)]
        while stack:
            content, label, block = stack[-1]
            for x in content:
                if isinstance(x, str):
                    parts.append(x)
                elif x.tag == "br":
                    parts.append(" ")
                elif weights.most(x) or not _left_out(x, inside):
                    own = x.tag in BLOCKS
                    if own:
                        flush(label)
                    stack.append((iter(x.content), f"{x.tag} {x.names}" if own else label, own))
                    break
            else:
                if block:
                    flush(label)
                stack.pop()
    return found


def _on_pages(slots, least: float, found: set) -> set[tuple[str, str]]:
    """Texts that stand in their slot on at least so many pages."""
    for slot in slots:
        found.update((slot.label, text) for text, n in slot.texts.items() if n >= least)
        _on_pages(slot.slots, least, found)
    return found


def _different(found: list[list[tuple[str, str, bool]]]) -> list[int]:
    """Numbers of pages that are no near copies of one another, given the blocks of all."""
    chosen: list[tuple[int, set, int]] = []
    for i, own in enumerate(found):
        texts = set(own)
        size = sum(len(text) for _, text, _ in texts)
        if size and not any(
            sum(len(text) for _, text, _ in texts & other) > COPY_SHARE * max(size, other_size) for _, other, other_size in chosen
        ):
            chosen.append((i, texts, size))
    return [i for i, _, _ in chosen]


def extract(pages: list[str]) -> list[str]:
    """The main texts of pages that share a template.

    The template comes from pages with different texts, from two on. If a page
    would lose all its text to it, its text stays.
    """
    trees, constant = [parse(html) for html in pages], set()
    found = [blocks(tree) for tree in trees]
    different = _different(found)
    if len(different) > 1:
        template = slots_of(trees[different[0]].elements())
        for i in different[1:]:
            template = merge(template, slots_of(trees[i].elements()))
        constant = _on_pages(template, TEMPLATE_SHARE * len(different), set())
        # A text on two different pages is no page's own, though it may be content.
        common = _on_pages(template, 2, set())
        found = [blocks(tree, common) for tree in trees]
    texts = []
    for own in found:
        varies = [i for i, (label, text, _) in enumerate(own) if (label, text) not in constant]
        if len(different) < SURE_PAGES:
            varies = [i for i, (_, _, marked) in enumerate(own) if varies and (marked or varies[0] <= i <= varies[-1])]
        texts.append("\n".join(own[i][1] for i in varies or range(len(own))))
    return texts


def with_main_text(
    pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", text: str = "text"
) -> DataFrame:
    """``key``, ``url`` and main ``text`` of every page; an empty text if it has none.

    A null page is empty. Pages with a null url or no host share one group. The
    pages are shuffled once, by host; a host's pages are taken in the order of
    a hash, so its wrappers are the same on every run.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^\s*(?:[A-Za-z][\w+.-]*:)?//([^/?#\s]*)", 1)), F.lit(""))
    own = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))
    counts = own.groupBy("host").count().where(F.col("count") > GROUP_PAGES)
    large = checkpointed(counts.select("host", F.ceil(F.col("count") / GROUP_PAGES).alias("groups")))
    order = F.xxhash64("key", "url")
    placed = (
        own.join(small_side(large), "host", "left")
        .withColumn("group", F.pmod(order, F.coalesce("groups", F.lit(1))))
        .withColumn("order", F.xxhash64("url", "key"))
        .drop("groups")
        .repartition("host", "group")
        .sortWithinPartitions("host", "group", "order", "key")
    )

    def run(batches):
        held, place, size = [], None, 0

        def done(rows):
            keys, urls, texts = [r[0] for r in rows], [r[1] for r in rows], extract([r[2] or "" for r in rows])
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, kind), pa.array(urls, pa.string()), pa.array(texts, pa.string())], names=[key, "url", text]
            )

        kind = None
        for batch in slices(batches, "html"):
            kind = batch.schema.field("key").type
            columns = [batch.column(c).to_pylist() for c in ("key", "url", "html", "host", "group")]
            for page_key, page_url, page, *where in zip(*columns):
                if held and (where != place or size > WRAPPER_BYTES):
                    yield done(held)
                    held, size = [], 0
                elif len(held) == 2 * WRAPPER_PAGES:
                    yield done(held[:WRAPPER_PAGES])
                    held = held[WRAPPER_PAGES:]
                    size = sum(len(r[2] or "") for r in held)
                place = where
                held.append((page_key, page_url, page))
                size += len(page or "")
        if held:
            yield done(held)

    kind_of_key = pages.schema[key].dataType.simpleString()
    return placed.mapInArrow(run, f"`{key}` {kind_of_key}, url string, `{text}` string")
