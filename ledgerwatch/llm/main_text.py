"""Main text of web pages, by a vote of each host's pages on where its articles stand.

Each page's containers (article, div, section and the like) are scored by the plain text in them.  The page
votes for the path of the one that holds the whole article around its densest text: the tags from the root,
with their classes, numbers in class names made alike.  The votes are counted for each host in Spark.  Every
page is then read again and gives the whole article around its host's winning path.  A page without that path
gives its own best container.

The whole article is the enclosing article or main element.  A page without one has it in the smallest
container that also holds the title and all paragraphs standing directly in the containers around.  Where such
a page splits an article over several containers and only one has the title, the others are not told from adverts.

Text in menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments is
left out wherever it stands, told by tag or by class, id or role.  A header belongs to the article if it is
inside or if its name says so.  Names and forms leave out neither a page's articles nor what encloses its main
element or its first article.  On pages without these they do not leave out a container with most of the page's
text.  Inside an article, names that an author may give a passage, such as search or menu, leave it out only if it
is short or mostly links.  An element that is never closed ends with the block around it.

Character references are decoded, white space inside a block becomes one space, and blocks are joined in
page order by one line feed.  A null or empty page has an empty text.  Pages without a url vote together.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import stored

_NAME = r"[a-zA-Z][^\s/>]*"
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)({_NAME})((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.DOTALL)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NUMBER = re.compile("[0-9]+")
_CONTAINERS = frozenset("html body div article section main center table tbody tr td th nav aside header footer form ul ol dl details dialog fieldset menu".split())
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote address figure figcaption caption summary hr legend thead tfoot hgroup".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is no markup, and further ones that hold no article text.
_RAW = frozenset("script style title textarea iframe".split())
_SKIPPED = frozenset("noscript template svg object select button annotation annotation-xml".split())
_LEFT_OUT = frozenset("nav aside footer menu dialog".split())
#: Whole class names, ids and roles, with the words that often stand before and after them.
_LEFT_OUT_NAMES = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|top|bottom|left|right|primary|secondary|global|mobile|post|entry|article|user|reader|cookie|social|privacy)[_-])*"
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|popup|modal|newsletter|subscribe|subscription|comments?|replies|disqus|respond|"
    r"side-?bar|menus?|nav|navbar|navigation|breadcrumbs?|footer|masthead|share|sharing|social|related|recommended|widget|pagination|pager|login|search|complementary|contentinfo|alert)"
    r"(?:[_-](?:[0-9]+|areas?|banner|bar|body|box|buttons?|container|content|form|icons?|inner|items?|links?|list|menu|notice|posts?|articles?|section|thread|title|widgets?|wrap|wrapper))*(?:$|\s)",
    re.IGNORECASE,
)
#: Names that a passage of an article may also have.
_DOUBTFUL_NAMES = re.compile(r"(?:^|[\s_-])(?:search|login|menus?|navigation|modal|widget|promo\w*|banner|notices?|alert|share|sharing|social)(?:$|[\s_-])", re.IGNORECASE)
_ARTICLE_HEADER = re.compile(r"(?:^|[\s_-])(?:entry|post|article|story)(?:$|[\s_-])", re.IGNORECASE)
SHORT_PASSAGE = 200  # characters
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A page's densest container holds this share of the page's text, and none inside it does.
MAIN_SHARE = 0.7
_FORM, _DOUBTFUL = "a form", "a doubtful name"


class _Open:
    """An element that is open while a page is read."""

    __slots__ = ("tag", "path", "out", "in_article", "named")

    def __init__(self, tag: str, path: str, out: bool, in_article: bool, named: frozenset[tuple]):
        self.tag, self.path, self.out, self.in_article = tag, path, out, in_article
        self.named = named  # the elements around, and this one, whose names speak for leaving them out; forms count as such


def _opened(tag: str, attributes: str, place: int, parent: _Open) -> _Open:
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if "=" in attributes else {}
    out = parent.out or tag in _LEFT_OUT or tag == "header" and not parent.in_article and not any(map(_ARTICLE_HEADER.search, found.values()))
    article = tag == "main" or tag == "article" and not parent.in_article
    path, named = parent.path, parent.named
    if tag in _CONTAINERS:
        path += "/" + ".".join([tag, *sorted(_NUMBER.sub("#", found.get("class", "")).lower().split())])
    if tag == "form":
        named |= {(_FORM, place)}
    elif tag not in ("html", "body") and not article and (names := [value for value in found.values() if _LEFT_OUT_NAMES.search(value)]):
        if parent.in_article and all(map(_DOUBTFUL_NAMES.search, names)):
            named |= {(_DOUBTFUL, place)}
        else:
            named |= {(path, tag, *(_NUMBER.sub("#", value) for value in found.values()))}
    return _Open(tag, path, out, parent.in_article or tag in ("article", "main"), named)


def _after(html: str, tag: str, end: int) -> int:
    """Where an element of ``_SKIPPED`` ends that begins before ``end``: at its closing tag, or with the block around it."""
    inside: Counter[str] = Counter({tag: 1})
    for mark in _MARKUP.finditer(html, end):
        name = (mark[2] or "").lower()
        if name != tag and name not in _BLOCKS:
            continue
        if mark[1]:
            inside[name] -= 1
            if not inside[tag]:
                return mark.end()
            if inside[name] < 0:
                return mark.start()
        elif name == tag and tag in ("button", "select") or name != tag and tag == "svg":
            return mark.start()  # these cannot stand inside, so the element was left open
        elif not mark[3].endswith("/") and name not in _VOID:
            inside[name] += 1
    return len(html)


def text_blocks(html: str | None) -> list[tuple[str, str, str]]:
    """(path of the container, text, tag) for each block of a page that is not left out, in page order.

    The tag is that of the paragraph, heading or the like; text standing loose in its container has none.
    """
    html = html or ""
    blocks, pieces, end, block_tag = [], [], 0, ""
    passages: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])  # characters in all and in links
    root = _Open("", "", False, False, frozenset())
    stack, has_article, kept_names = [root], False, set()
    link_start, linked = -1, 0

    def close_block() -> None:
        nonlocal linked, link_start
        if link_start >= 0:
            linked, link_start = linked + sum(map(len, pieces[link_start:])), -1
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text and not stack[-1].out:
                blocks.append((stack[-1].path, text, block_tag, stack[-1].named))
                for name in stack[-1].named:
                    if name[0] == _DOUBTFUL:
                        passages[name][0] += len(text)
                        passages[name][1] += linked
            pieces.clear()
        linked = 0

    while True:
        mark = _MARKUP.search(html, end)
        if mark is None:
            pieces.append(html[end:])
            close_block()
            if not has_article:
                held = Counter()
                for _, text, _, named in blocks:
                    held.update(dict.fromkeys(named, len(text)))
                total = sum(len(text) for _, text, _, _ in blocks)
                kept_names = {name for name, n in held.items() if n >= MAIN_SHARE * total}
            kept_names |= {name for name, (n, links) in passages.items() if n >= SHORT_PASSAGE and 2 * links < n}
            return [(path, text, tag) for path, text, tag, named in blocks if named <= kept_names]
        if mark.start() > end:
            pieces.append(html[end : mark.start()])
        end = mark.end()
        if mark[2] is None:
            continue
        tag = mark[2].lower()
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            if link_start >= 0:
                linked, link_start = linked + sum(map(len, pieces[link_start:])), -1
            if not mark[1]:
                link_start = len(pieces)
        elif tag in _RAW:
            if not mark[1] and not mark[3].endswith("/"):
                closing = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(html, end)
                end = closing.end() if closing else len(html)
        elif tag in _SKIPPED:
            if not mark[1] and not mark[3].endswith("/"):
                end = _after(html, tag, end)
        elif tag in _BLOCKS:
            close_block()
            block_tag = "" if mark[1] or tag in _CONTAINERS else tag
            if mark[1]:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k].tag == tag:
                        del stack[k:]
                        break
            elif tag in _CONTAINERS:
                stack.append(_opened(tag, mark[3], end, stack[-1]))
                if not stack[-1].out and (tag == "main" or tag == "article" and not has_article):
                    has_article = True
                    kept_names |= stack[-1].named
            elif "=" in mark[3] and (element := _opened(tag, mark[3], end, stack[-1])).named != stack[-1].named:
                stack.append(element)


def _around(path: str) -> list[str]:
    """A path and those of the containers around it, from the outermost on."""
    parts = path.split("/")
    return ["/".join(parts[:k]) for k in range(2, len(parts) + 1)]


def _under(at: str, path: str) -> bool:
    return at == path or at.startswith(path + "/")


def whole_article(blocks: list[tuple[str, str, str]], path: str) -> str:
    """The container around a path, or the path itself, that holds the whole article."""
    around = _around(path)
    headings = [(tag, at) for at, _, tag in blocks if tag in _HEADINGS]
    article, main = (next((outer for outer in around if outer.rpartition("/")[2].split(".")[0] == tag), None) for tag in ("article", "main"))
    if article and main and _under(article, main):
        # A title may stand before its article.
        titled = [at for _, at in headings if _under(at, main)]
        return main if titled and not any(_under(at, article) for at in titled) else article
    if article or main:
        return article or main
    titles = [at for tag, at in headings if tag == min(headings)[0]]
    for k, outer in enumerate(around):
        if any(at == outer and tag for at, _, tag in blocks):
            around = around[: k + 1]
            break
    for outer in reversed(around):
        if any(_under(at, outer) for at in titles) if titles else all(_under(at, outer) for at, _, _ in blocks):
            return outer
    return around[0]


def best_path(blocks: list[tuple[str, str, str]]) -> str | None:
    """The container of the whole article around a page's densest text; None for a page without containers."""
    held: dict[str, int] = defaultdict(int)
    for path, text, _ in blocks:
        while path:
            held[path] += len(text)
            path = path.rpartition("/")[0]
    total = sum(len(text) for _, text, _ in blocks)
    large = [path for path, n in held.items() if n >= MAIN_SHARE * total]
    densest = max(large, key=lambda path: (path.count("/"), path), default=None)
    return densest and whole_article(blocks, densest)


def text_under(blocks: list[tuple[str, str, str]], path: str | None) -> str:
    """The whole article around a path, or the page's own best container if it has no such path."""
    if path and any(_under(at, path) for at, _, _ in blocks):
        path = whole_article(blocks, path)
    else:
        path = best_path(blocks) or ""
    return "\n".join(text for at, text, _ in blocks if _under(at, path))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) for each row of ``pages``."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).cast("string").alias("html"))

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [best_path(text_blocks(html.as_py())) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_under(text_blocks(html.as_py()), path.as_py()) for html, path in zip(batch.column("html"), batch.column("path"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    votes = rows.select("host", "html").mapInArrow(vote, "host string, path string").where("path is not null").groupBy("host", "path").count()
    # Stored first, so that Spark knows how small they are and need not shuffle all pages by host.
    winners = stored(votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path")), "host-paths")
    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("id", "url")}
    return rows.join(winners, "host", "left").mapInArrow(extract, f"id {kinds['id']}, url {kinds['url']}, text string")
