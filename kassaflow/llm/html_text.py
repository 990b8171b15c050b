"""Main text of web pages by two-pass block rules.

A page is cut into blocks at block-level tags. Pass one decides each block by itself: inside menus, footers,
adverts, comments and the like it is boilerplate; otherwise its length, link density and stop-word density
make it content, boilerplate or ambiguous. In pass two an ambiguous block takes the label of the nearest
decided blocks around it in the same part of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from kassaflow.llm.arrow import slices

# Tags that end one block and start another.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p "
    "pre search section summary table tbody td tfoot th thead title tr ul".split())
# Tags whose content is never part of the article.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form head menu nav search select title".split())
# Elements whose content is not text of the page.
RAW_TAGS = frozenset("template object svg math audio video canvas".split())
# The same, and without an end tag they run to the end of the page.
OPEN_ENDED_TAGS = "script|style|noscript|iframe|textarea"
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT_TAGS = frozenset(["article", "main"])
# Words in class, id and role names that mark boilerplate.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|breadcrumbs?|comments?|disqus|respond|cookies?|consent|"
    r"notice|alert|popup|modal|overlay|footer|masthead|nav\w*|menu|pagination|pager|related|recommend\w*|share|"
    r"sharing|social|sidebar|subscribe|newsletter|signup|login|toolbar|widget|contentinfo|complementary|"
    r"navigation|search)(?=$|[\s_-])", re.I)
# Inside an article an id is mostly a place to link to, so only these mark boilerplate there.
BOILERPLATE_IDS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|respond|sidebar|newsletter|footer)(?=$|[\s_-])", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that a new one ends although they have no end tag, as long as they are in the same list or table.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "td": ("td", "th"),
            "th": ("td", "th"), "tr": ("tr", "td", "th")}
LISTS = frozenset("ul ol menu dl table select".split())
STOP_WORDS = frozenset((
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their "
    "they this to was were which will with you "  # English
    "als am auf aus bei das dem den der des die durch ein eine einer er es für ich im ist mit nach nicht oder sich "
    "sie sind und von vor war wie zu zum zur "  # German
    "au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous ou par pas pour que qui sa "
    "se ses son sont sur un une vous "  # French
    "al como con del el ella esta este las lo los más no para pero por se su sus una y").split())  # Spanish

LONG_CHARS = 70
MOST_LINKS = 0.5
LEAST_STOP_WORDS = 0.2

_TOKEN = re.compile(
    # A slash right after an unquoted value belongs to the value and leaves the tag open.
    rf"<!--.*?(?:-->|\Z)|<({OPEN_ENDED_TAGS})\b(?!/>)[^>]*(?<![\s\"']/)>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)"
    r"((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
_RAW_ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in RAW_TAGS}
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"\s+")


class _Block:
    __slots__ = ("text", "linked", "region", "inside", "boilerplate")

    def __init__(self, text: str, linked: int, region: int, inside: bool, boilerplate: bool) -> None:
        self.text, self.linked, self.region, self.inside, self.boilerplate = text, linked, region, inside, boilerplate


def _is_marked(name: str, attributes: str, inside: bool) -> bool:
    """Whether an element's tag or names mark it as boilerplate; ``inside``: it stands in an article."""
    if name in BOILERPLATE_TAGS or name == "header" and not inside:
        return True
    if name in ("html", "body", "article", "main"):
        return False
    for kind, *values in _NAMES.findall(attributes):
        is_id = kind.lower() == "id"
        if is_id and name in HEADINGS:
            continue
        if (BOILERPLATE_IDS if is_id and inside else BOILERPLATE_NAMES).search("".join(values)):
            return True
    return False


class _Open:
    """An open element: whether it is boilerplate or in an article, its region, and whether its text is left out."""

    __slots__ = ("name", "boilerplate", "inside", "region", "hidden")

    def __init__(self, name: str, boilerplate: bool, inside: bool, region: int, hidden: bool) -> None:
        self.name, self.boilerplate, self.inside, self.region, self.hidden = name, boilerplate, inside, region, hidden


class _Stack:
    """The open elements. Each one is looked at once when it is closed, and end tags without a start cost nothing."""

    def __init__(self) -> None:
        self.open = [_Open("", False, False, 0, False)]
        self.count: Counter[str] = Counter()

    def push(self, element: _Open) -> None:
        self.open.append(element)
        self.count[element.name] += 1

    def close(self, names: tuple[str, ...], within: frozenset[str] = frozenset()) -> None:
        """Close the innermost element of ``names`` and all inside it, unless one of ``within`` is nearer."""
        if any(self.count[name] for name in names):
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].name in names:
                    self.count.subtract(e.name for e in self.open[depth:])
                    del self.open[depth:]
                    return
                if self.open[depth].name in within:
                    return


def _blocks(page: str) -> list[_Block]:
    """The page's non-empty blocks in order."""
    found: list[_Block] = []
    stack = _Stack()
    parts: list[str] = []
    linked, in_link, regions, breaks = 0, 0, 0, 0
    owner = stack.open[-1]  # the element that holds the text so far

    def close() -> None:
        nonlocal parts, linked, breaks
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            found.append(_Block(text, linked, owner.region, owner.inside, owner.boilerplate))
        parts, linked, breaks = [], 0, 0

    def add(text: str) -> None:
        nonlocal linked, breaks, owner
        if stack.open[-1].hidden:
            return
        owner = stack.open[-1]
        parts.append(text)
        if not text.isspace():
            breaks = 0
            linked += len(text) * (in_link > 0)

    at = 0
    unclosed: set[str] = set()  # raw tags without an end tag in the rest of the page
    while token := _TOKEN.search(page, at):
        if token.start() > at:
            add(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name in RAW_TAGS:
            if not token[2] and not token[4].endswith("/") and name not in unclosed:
                end = _RAW_ENDS[name].search(page, at)
                if end:
                    at = end.end()
                else:
                    unclosed.add(name)
            continue
        if name == "a":
            in_link = 0 if token[2] else 1
        elif name == "br":  # one is white space, two in a row end a paragraph
            parts.append(" ")
            breaks += 1
            if breaks == 2:
                close()
        elif name in BLOCK_TAGS:
            close()
            in_link = 0
        if not name or name in VOID_TAGS:
            continue
        if token[2]:
            stack.close((name,))
            continue
        is_block = name in BLOCK_TAGS
        if is_block:
            stack.close(("p",), BLOCK_TAGS)
            if name in ENDED_BY:
                stack.close(ENDED_BY[name], LISTS)
        top = stack.open[-1]
        marked = _is_marked(name, token[4], top.inside)
        # Of the elements inside a line only those that matter, and others of their name, are kept track of.
        if (is_block or marked or stack.count[name]) and not token[4].endswith("/"):
            if name in CONTENT_TAGS or marked:
                regions += 1
            stack.push(_Open(name, top.boilerplate or marked, top.inside or name in CONTENT_TAGS,
                             regions if name in CONTENT_TAGS or marked else top.region, top.hidden or marked and not is_block))
    if at < len(page):
        add(page[at:])
    close()
    return found


def _decide(block: _Block) -> bool | None:
    """True for content, False for boilerplate, None where the block alone doesn't tell."""
    if block.boilerplate:
        return False
    if block.linked > MOST_LINKS * len(block.text) and not block.inside:
        return False
    words = block.text.lower().split()
    if len(block.text) >= LONG_CHARS and sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= LEAST_STOP_WORDS * len(words):
        return True
    return None


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one a line; empty if there are none."""
    blocks = _blocks(page or "")
    labels = [_decide(b) for b in blocks]
    before, after = [(None, 0)] * len(blocks), [(None, 0)] * len(blocks)  # nearest decided label, and its distance
    for order, near in ((range(len(blocks)), before), (reversed(range(len(blocks))), after)):
        seen: dict[int, tuple[bool, int]] = {}
        for i in order:
            if labels[i] is not None:
                seen[blocks[i].region] = labels[i], i
            elif blocks[i].region in seen:
                label, place = seen[blocks[i].region]
                near[i] = label, abs(i - place)
    kept = []
    for i, block in enumerate(blocks):
        label = labels[i]
        if label is None:
            choices = [x for x in (before[i], after[i]) if x[0] is not None]
            # Equally near neighbours that disagree, or none at all: text inside an article is content.
            label = min(choices, key=lambda x: (x[1], not x[0]))[0] if choices else True
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``; ``text`` is empty where a page is null or has no article.

    Repeated rows give repeated results; other columns are ignored.
    """
    def extract(batches):
        for part in slices(batches, "html"):
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"),
                 pa.array(map(main_text, part.column("html").to_pylist()), pa.string())], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
