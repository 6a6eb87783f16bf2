"""HTML pages as trees: a forgiving parser and the matching of two trees."""

from __future__ import annotations

import re
from html import unescape

# Comments, elements whose content is no markup, tags, declarations. In a tag, quotes
# hold a value together only right after the equals sign; elsewhere they are plain characters.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select|object|math)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+)>"
    r"|<[!?/][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
# A start tag that ends an open element of these names, unless one of the second set lies between.
_ENDS = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "tr": (frozenset(["tr", "td", "th"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
    "th": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
}
_PARAGRAPH = (frozenset(["p"]), frozenset(["td", "th", "table", "button"]))
# Elements nested deeper than this become siblings; their text stays.
DEPTH = 120


class Element:
    """An element: its tag, its class, id and role names, and its content in page order."""

    __slots__ = ("tag", "names", "content")

    def __init__(self, tag: str, names: str = ""):
        self.tag, self.names, self.content = tag, names, []

    def elements(self) -> list[Element]:
        return [x for x in self.content if isinstance(x, Element)]


def parse(html: str) -> Element:
    """The page's tree. Missing end tags are supplied, wrong ones ignored; any text is a page."""
    root = Element("#page")
    stack, at = [root], 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            stack[-1].content.append(unescape(html[at : token.start()]))
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if token["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        ended = _ENDS.get(tag) or (_PARAGRAPH if tag in BLOCKS else None)
        if ended:
            _end(stack, *ended)
            if tag in _ENDS:
                _end(stack, *_PARAGRAPH, *_ENDS[tag][1])
        rest = token["rest"]
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(rest)).lower() if rest and "=" in rest else ""
        element = Element(tag, names)
        stack[-1].content.append(element)
        if tag not in VOID and not rest.endswith("/") and len(stack) < DEPTH:
            stack.append(element)
    if at < len(html):
        stack[-1].content.append(unescape(html[at:]))
    return root


def _end(stack: list[Element], names: frozenset[str], within: frozenset[str], *also: str) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in names:
            del stack[depth:]
            return
        if stack[depth].tag in within or stack[depth].tag in also:
            return


class Slot:
    """Neighbouring elements of one kind, seen as one place of a page or of a template.

    ``texts`` counts the pages that have each text there, ``pages`` those that
    have the slot at all.
    """

    __slots__ = ("label", "slots", "texts", "pages")

    def __init__(self, label: str):
        self.label, self.slots, self.texts, self.pages = label, [], {}, 1


def own_text(element: Element) -> str:
    """The text directly in an element and its inline parts, white space as one space."""
    parts, stack = [], [iter(element.content)]
    while stack:
        for x in stack[-1]:
            if isinstance(x, str):
                parts.append(x)
            elif x.tag not in BLOCKS:
                parts.append(" " if x.tag == "br" else "")
                stack.append(iter(x.content))
                break
        else:
            stack.pop()
    return " ".join("".join(parts).split())


def slots_of(elements: list[Element]) -> list[Slot]:
    """The slots of a list of siblings, and below them those of all their children."""
    found: list[Slot] = []
    members: list[list[Element]] = []
    for x in elements:
        label = f"{x.tag} {x.names}"
        if not found or found[-1].label != label:
            found.append(Slot(label))
            members.append([])
        members[-1].append(x)
    for slot, own in zip(found, members):
        slot.texts = {text: 1 for text in map(own_text, own) if text}
        inner = [child for x in own for child in x.elements()]
        slot.slots = slots_of(inner) if inner else []
    return found


def match(left: Slot, right: Slot, known: dict) -> int:
    """Simple tree matching: most pairs of slots with equal labels that keep order and depth."""
    if left.label != right.label:
        return 0
    if not left.slots or not right.slots:
        return 1
    key = (id(left), id(right))
    if key not in known:
        known[key] = _table(left.slots, right.slots, known)
    return 1 + known[key][-1][-1]


def _table(left: list[Slot], right: list[Slot], known: dict) -> list[list[int]]:
    table = [[0] * (len(right) + 1)]
    for a in left:
        above, row = table[-1], [0]
        for j, b in enumerate(right):
            best = above[j + 1] if above[j + 1] > row[j] else row[j]
            if a.label == b.label:
                best = max(best, above[j] + match(a, b, known))
            row.append(best)
        table.append(row)
    return table


def merge(template: list[Slot], page: list[Slot], known: dict | None = None) -> list[Slot]:
    """Align a page's slots with a template's and count them there; new slots are put in place."""
    known = {} if known is None else known
    if [s.label for s in template] == [s.label for s in page]:
        pairs = list(zip(template, page))
    else:
        table, i, j, pairs = _table(template, page, known), len(template), len(page), []
        while i or j:
            if i and table[i][j] == table[i - 1][j]:
                i -= 1
                pairs.append((template[i], None))
            elif j and table[i][j] == table[i][j - 1]:
                j -= 1
                pairs.append((None, page[j]))
            else:
                i, j = i - 1, j - 1
                pairs.append((template[i], page[j]))
        pairs.reverse()
    merged = []
    for old, new in pairs:
        if old is not None and new is not None:
            old.pages += 1
            for text in new.texts:
                old.texts[text] = old.texts.get(text, 0) + 1
            old.slots = merge(old.slots, new.slots, known)
        merged.append(old if old is not None else new)
    return merged
