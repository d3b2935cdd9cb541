"""Extract the main text of web pages by scoring the tree of their elements.

Paragraphs give points for their length and commas to the elements around them,
less the further out; an element's points are discounted by the share of its
text that is link text. The best element is kept with its siblings, whatever their
length, unless they are mostly links; from there the text widens to the elements
around it as long as these add a heading or a paragraph. Menus, forms, adverts,
comments and the like are left out beforehand by their tag, role and class, but a
class never removes the element that holds most of the article.
"""

from __future__ import annotations

import re
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.llm.frames import map_text

OPENING = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)|!--|[!?])")
#: The rest of a tag. A quote counts only where a value begins.
REST = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)>""")
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>][^\s>]*))?""")
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object"}
INLINE = set("a abbr acronym b bdi bdo big cite code data dfn em font i ins del kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr img picture source".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = set("nav footer aside form button select dialog menu head".split())
ROLES = set("navigation banner complementary contentinfo search form dialog alert menu menubar".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Words in a class or id that name reader comments, other parts beside an article, and page headers.
COMMENTS = re.compile(r"(?:^|[_-])(?:comments?|replies|respond|disqus)(?:$|[_-])")
BESIDE = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|"
    r"overlay|nav\w*|menu\w*|breadcrumbs?|pagination|pager|sidebar\w*|side|aside|widget\w*|footer|"
    r"share\w*|sharing|social\w*|related|recommend\w*|newsletter|subscri\w*|signup|login|search)(?:$|[_-])")
PAGE_HEADER = re.compile(r"(?:^|[_-])(?:header|masthead)(?:$|[_-])")
#: Classes that say something about an article or layout instead of naming a part of the page.
ABOUT = re.compile(r"(?:has|with|without|no|is|category|cat|tag|topic|type|format|layout)[_-].*|.*[_-](?:open|closed|enabled|disabled)")
#: Elements nested deeper than this become siblings, as in browsers.
DEEPEST = 512
SELF_CLOSING = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"},
                "option": {"select"}}


class Node:
    __slots__ = ("tag", "parent", "depth", "parts", "dropped", "doubtful", "points", "text", "link", "core")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False, doubtful: bool = False):
        self.tag, self.parent, self.dropped, self.doubtful = tag, parent, dropped, doubtful
        self.depth = parent.depth + 1 if parent else 0
        self.parts: list = []  # child nodes and, between them, blocks of text
        self.points, self.text, self.link, self.core = 0.0, 0, 0, 0


def _in_article(node: Node | None) -> bool:
    while node is not None and node.tag not in ("article", "main"):
        node = node.parent
    return node is not None


def _judged(tag: str, attributes: str, parent: Node) -> tuple[bool, bool]:
    """Whether an element is certainly no part of the article, and whether its classes
    suggest so."""
    if tag in DROPPED or (tag == "header" and not _in_article(parent)):
        return True, False
    if not attributes.strip() or tag in ("html", "body", "main"):
        return False, False
    found = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)}
    if ("hidden" in found or found.get("aria-hidden") == "true" or found.get("role", "").lower() in ROLES
            or "display:none" in found.get("style", "").replace(" ", "").lower()):
        return True, False
    names = [n for n in f"{found.get('class', '')} {found.get('id', '')}".lower().split() if not ABOUT.fullmatch(n)]
    if any(COMMENTS.search(n) for n in names):
        return True, False
    header = any(PAGE_HEADER.search(n) for n in names) and tag not in HEADINGS and not _in_article(parent) \
        and not any(re.match("article|entry|post|story|content", n) for n in names)
    return False, header or any(BESIDE.search(n) for n in names)


def parse(html: str) -> Node:
    """The tree of block elements; unclosed and stray tags are tolerated. A tag that
    never ends takes the rest of the page with it, as in browsers."""
    root = at = Node("", None)
    words: list[str] = []
    linked = in_link = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text and not at.dropped:
            at.parts.append((text, min(linked, len(text))))
        linked = 0

    def after(mark: str, start: int) -> int:
        found = html.find(mark, start)
        return len(html) if found < 0 else found + len(mark)

    end, low = 0, html.lower()
    while m := OPENING.search(html, end):
        if m.start() > end:
            words.append(html[end:m.start()])
            linked += in_link * (m.start() - end)
        if not m[2]:
            end = after("-->" if m[0] == "<!--" else ">", m.end())
            continue
        rest = REST.match(html, m.end())
        if not rest:
            end = len(html)
            break
        end, tag, closing = rest.end(), m[2].lower(), bool(m[1])
        if tag in RAW:
            if not closing and not rest[1].endswith("/"):
                stop = low.find(f"</{tag}", end)
                end = len(html) if stop < 0 else stop
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = int(not closing)
            continue
        if tag == "br":
            words.append(" ")
            continue
        flush()
        if tag in VOID:
            continue
        if closing:
            up = at
            while up is not root and up.tag != tag:
                up = up.parent
            if up is not root:
                at, in_link = up.parent, 0
            continue
        if at.tag == "p":
            at = at.parent
        if tag in SELF_CLOSING:
            up = at
            while up is not root and up.tag != tag and up.tag not in SELF_CLOSING[tag]:
                up = up.parent
            if up.tag == tag:
                at = up.parent
        if at.depth >= DEEPEST:
            at = at.parent
        dropped, doubtful = (True, False) if at.dropped else _judged(tag, rest[1], at)
        node = Node(tag, at, dropped, doubtful)
        at.parts.append(node)
        at = node
    words.append(html[end:])
    flush()
    return root


def _ordered(root: Node) -> list[Node]:
    """All kept elements, parents before children."""
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        out.append(node)
        stack.extend(x for x in reversed(node.parts) if isinstance(x, Node) and not x.dropped)
    return out


def _drop_doubtful(root: Node) -> None:
    """Drops the elements whose classes speak against them, save those that hold over
    half of the article: the paragraphs in <article> and <main>, or else all."""
    nodes = _ordered(root)
    inside = {root: False}
    for node in nodes[1:]:
        inside[node] = inside[node.parent] or node.tag in ("article", "main")
    marked = any(inside.values())
    for node in reversed(nodes):
        if node.tag == "p" and inside[node] >= marked:
            node.core += sum(len(x[0]) - x[1] for x in node.parts if not isinstance(x, Node))
        if node.parent:
            node.parent.core += node.core
    for node in nodes:
        node.dropped = node.dropped or (node.doubtful and 2 * node.core <= root.core)


def _writes(x: Node | tuple[str, int]) -> bool:
    """Whether ``x`` holds a heading or a paragraph and is not mostly links."""
    if not isinstance(x, Node) or x.dropped or 2 * x.link > x.text:
        return False
    return any(n.text and (n.tag == "p" or n.tag in HEADINGS) for n in _ordered(x))


def _container(best: Node) -> Node:
    """The element around ``best`` and its siblings, or a wider one as long as that adds
    something written."""
    top = up = best if best.tag == "main" or not best.parent else best.parent
    while up.tag != "main" and up.parent:
        inner, up = up, up.parent
        if any(x is not inner and _writes(x) for x in up.parts):
            top = up
    return top


def _blocks(top: Node, best: Node) -> list[str]:
    """The text in ``top``, without what is mostly links beside ``best`` or
    beside an element around it."""
    around, up = set(), best
    while up is not top:
        up = up.parent
        around.add(up)

    def mostly_links(x: Node | tuple[str, int]) -> bool:
        size, link = (x.text, x.link) if isinstance(x, Node) else (len(x[0]), x[1])
        return 2 * link > size

    out, stack = [], [top]
    while stack:
        x = stack.pop()
        if not isinstance(x, Node):
            out.append(x[0])
        elif x in around:
            stack.extend(p for p in reversed(x.parts) if p is best or p in around or not mostly_links(p))
        elif not x.dropped:
            stack.extend(reversed(x.parts))
    return out


def main_text(html: str | None) -> str:
    """The blocks of the page's main text, one a line."""
    root = parse(html or "")
    _drop_doubtful(root)
    nodes = _ordered(root)
    for node in nodes:
        for text, _ in (x for x in node.parts if not isinstance(x, Node)):
            points = 1 + text.count(",") + min(len(text) / 100, 3)
            up, level = (node.parent if node.tag == "p" else node) or node, 1
            while up is not None and level <= 4:
                up.points += points / level
                up, level = up.parent, level * 2
    for node in reversed(nodes):
        for x in node.parts:
            size, link = (0, 0) if isinstance(x, Node) else (len(x[0]), x[1])
            node.text += size
            node.link += link
        if node.parent:
            node.parent.text += node.text
            node.parent.link += node.link

    def final(n: Node) -> float:
        return (n.points + 25 * (n.tag in ("article", "main"))) * (1 - n.link / max(n.text, 1)) if n.text else 0.0

    best = max(nodes, key=final)
    return "\n".join(_blocks(_container(best), best))


def extract_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns of every row with ``text``, the page's main text.
    A null or empty page, or one without text, gives an empty text; repeated
    rows give equal results, an empty table none. Pages are read whole, in time
    that grows with their length."""
    src = pages.select(*keep, F.col(html_col).alias("__html"))
    return map_text(src, "__html", "text string",
                    lambda part: {"text": [main_text(h) for h in part.column("__html").to_pylist()]}, keep)
