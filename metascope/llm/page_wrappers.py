"""Main text of web pages through wrappers inferred from pages of the same host.

A page becomes a tree of its block elements. Pages of a host are aligned one after the other: elements
on which they agree stay, others become optional, neighbours of the same shape become one repeated
group, and texts that differ become slots. The result is a regular expression without alternatives, the
host's wrapper. It tells the page's own text from what may be the template's: a text that several different
pages have at the same place, and no page has another one there.

The main text is the article: inside `article` or `main` where the page has them, and nowhere in menus,
headers, footers, sidebars, notices, adverts, forms or reader comments. Articles may share headings and
sentences, so a text inside one is the template's only if the template also prints it outside of articles.
Where no element marks the article, shared texts count as the template's unless they are part of the page's
own text: headings over it, and what stands between two pieces of it.
Character references are decoded, white space within a block becomes one space, and blocks are joined by
line breaks. A null or empty page has an empty text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metascope.llm.corpus import read_corpus

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|[^<]+|<",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements that part blocks. Other tags only format the text around them.
_BLOCKS = set(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header label legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead title tr ul".split()
)
_EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
#: An opening tag that ends an open element of these kinds.
_ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}, "body": {"head", "title"}}
_OTHER_TAGS = set("nav header footer aside form head title button select option label menu dialog fieldset".split())
#: Whole class names, ids or roles of elements beside the main text, also with words of layout around them:
#: site-footer and comments-area, but not has-sidebar or tag-search, which tell of the page or its subject.
_OTHER_NAMES = re.compile(
    r"(?:^| )(?:(?:site|page|main|top|bottom|left|right|primary|secondary|global|mobile|inline|wp|block|js)[-_]+|(?:post|entry|article|blog)[-_]+(?!header))*"
    r"(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|menu|nav[a-z]*|breadcrumbs?|sidebar|side|footer|header|masthead|comments?|respond|reply|replies|disqus|notices?|alert|"
    r"cookies?|consent|gdpr|popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|widgets?|toolbar|pagination|pager|search|skip)"
    r"(?:[-_]+(?:area|list|box|bar|wrap|wrapper|container|section|inner|outer|content|body|text|links?|buttons?|icons?|media|menu|nav|form|posts?|articles?|stories|items?|title|"
    r"widgets?|banner|notice|consent|policy|popup|modal|overlay|signup|block|slot|unit|thread|template|top|bottom|left|right|primary|secondary|main|to))*[-_]*(?= |$)"
)
_COMMENTS = re.compile(r"[. _-](?:comments?|respond|replies|disqus)(?=$|[ _-])")
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_MAIN_TAGS = ("article", "main", "body")

#: Different pages of a host that print a text before it counts as the template's. Copies of a page count once.
TEMPLATE_PAGES = 3

# A node of a page is [symbol, marks, children] or, for text, ["#", marks, text]. A wrapper has None for a
# slot and else [text, page, ...], with the keys of up to TEMPLATE_PAGES different pages that print it.
# Marks: "?" optional, "+" repeated. A repeated run of several elements is a node with symbol "".


def page_tree(html: str) -> list:
    """The block elements of a page and their texts."""
    root: list = ["", "", []]
    stack = [root]
    for token in _TOKEN.finditer(html):
        closing, tag, attributes = token.group(2, 3, 4)
        if tag is None:
            text = token.group()
            if text[0] != "<" or text == "<":
                _add_text(stack[-1], unescape(text))
            continue
        tag = tag.lower()
        if tag == "wbr":
            continue
        if tag in _EMPTY:
            _add_text(stack[-1], " ")
        elif tag in _BLOCKS and closing:
            at = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0].partition(".")[0] == tag), 0)
            if at:
                del stack[at:]
        elif tag in _BLOCKS:
            ended = _ENDS.get(tag, {"p"})
            while len(stack) > 1 and stack[-1][0].partition(".")[0] in ended:
                stack.pop()
            names = " ".join(filter(None, (value for found in _NAMED.findall(attributes) for value in found)))
            node = [f"{tag}.{re.sub('[0-9]+', '', names).lower()}" if names else tag, "", []]
            stack[-1][2].append(node)
            stack.append(node)
    return _tidy(root[2])


def _add_text(node: list, text: str) -> None:
    if node[2] and node[2][-1][0] == "#":
        node[2][-1][2] += text
    else:
        node[2].append(["#", "", text])


def _tidy(nodes: list) -> list:
    """White space as single spaces, without empty texts."""
    result = []
    for symbol, marks, inner in nodes:
        inner = " ".join(inner.split()) if symbol == "#" else _tidy(inner)
        if inner or symbol != "#":
            result.append([symbol, marks, inner])
    return result


def page_wrapper(page: list) -> list:
    """The wrapper of a single page: each text is printed by this page alone."""
    key = crc32(main_text(page, []).encode("utf-8", "replace"))

    def marked(nodes: list) -> list:
        return [[symbol, marks, [inner, key] if symbol == "#" else marked(inner)] for symbol, marks, inner in nodes]

    return fold(marked(page))


def _symbols(nodes: list) -> list[str]:
    return [node[0] or "(" + " ".join(_symbols(node[2])) + ")" for node in nodes]


def _merge_node(one: list, two: list) -> list:
    marks = "".join(mark for mark in "?+" if mark in one[1] + two[1])
    if one[0] == "#":
        same = one[2] and two[2] and one[2][0] == two[2][0]
        return ["#", marks, [one[2][0], *sorted({*one[2][1:], *two[2][1:]})[:TEMPLATE_PAGES]] if same else None]
    return [one[0], marks, merge(one[2], two[2])]


def merge(one: list, two: list) -> list:
    """Align two lists of nodes: what only one of them has becomes optional, texts that differ become slots."""
    left, right = _symbols(one), _symbols(two)
    if left == right:
        return [_merge_node(a, b) for a, b in zip(one, two, strict=True)]
    result = []
    for kind, a, b, c, d in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if kind == "equal":
            result += [_merge_node(x, y) for x, y in zip(one[a:b], two[c:d], strict=True)]
        else:
            result += [[symbol, marks if "?" in marks else "?" + marks, inner] for symbol, marks, inner in one[a:b] + two[c:d]]
    return fold(result)


def fold(nodes: list, longest: int = 3) -> list:
    """Make neighbours of the same shape, or runs of up to `longest` elements, one repeated group."""
    nodes = [node if node[0] == "#" else [node[0], node[1], fold(node[2])] for node in nodes]
    for width in range(1, longest + 1):
        result: list = []
        at = 0
        while at < len(nodes):
            run = nodes[at : at + width]
            shape, end = _symbols(run), at + width
            while len(run) == width and _symbols(nodes[end : end + width]) == shape:
                run = [_merge_node(a, b) for a, b in zip(run, nodes[end : end + width], strict=True)]
                end += width
            if end == at + width:
                result.append(nodes[at])
                at += 1
                continue
            result.append([run[0][0], "".join(sorted({*run[0][1], "+"}, reverse=True)), run[0][2]] if width == 1 else ["", "+", run])
            at = end
        nodes = result
    return nodes


def expression(nodes: list) -> str:
    """The wrapper as a regular expression over tags; slots are written as #."""
    parts = []
    for symbol, marks, inner in nodes:
        if symbol == "#":
            part = "#" if inner is None else repr(inner[0])
        elif symbol:
            part = f"<{symbol}>{expression(inner)}</>"
        else:
            part = f"({expression(inner)})"
        parts.append(f"({part}){marks}" if marks else part)
    return "".join(parts)


@lru_cache(1 << 14)
def _is_named_other(symbol: str) -> bool:
    tag, _, names = symbol.partition(".")
    return tag not in _MAIN_TAGS and bool(names and _OTHER_NAMES.search(names))


def _is_other(symbol: str) -> bool:
    return symbol.partition(".")[0] in _OTHER_TAGS or _is_named_other(symbol)


def _has(nodes: list, tags: tuple[str, ...], free: bool = False) -> bool:
    """Whether one of these elements is among the nodes or in them; free: outside menus, comments and the like."""
    return any(symbol != "#" and (symbol.partition(".")[0] in tags or (not (free and _is_other(symbol)) and _has(inner, tags, free))) for symbol, _, inner in nodes)


def printed_outside(wrapper: list) -> frozenset[str]:
    """Texts that a host's template prints outside of articles."""
    found = set()
    for symbol, _, inner in wrapper:
        if symbol != "#":
            found |= printed_outside(inner) if symbol.partition(".")[0] not in ("article", "main") else set()
        elif inner and len(inner) > TEMPLATE_PAGES:
            found.add(inner[0])
    return frozenset(found)


def main_text(page: list, wrapper: list, outside: frozenset[str] = frozenset()) -> str:
    """The text of the page's article. outside: what `printed_outside` finds in the wrapper.

    The name of an element doesn't count if it holds the body or main element, or articles while there are
    none outside such elements. Lists of related posts hold articles too, and reader comments can be articles.
    """
    # Text, whether the template may print it, the tag around it and a number for the element around that.
    blocks: list[tuple[str, bool, str, int]] = []
    has_article = _has(page, ("article", "main"))

    def constants(nodes: list) -> set[str]:
        """Texts that the template may print at this place."""
        own = {inner[0] for symbol, _, inner in nodes if symbol == "#" and inner and len(inner) > TEMPLATE_PAGES}
        return own | {text for symbol, _, inner in nodes if not symbol for text in constants(inner)}

    def walk(nodes: list, known: list, inside: bool, has_free: bool, around: str, parent: int) -> None:
        has_free = has_free or (has_article and _has(nodes, ("article",), free=True))
        fixed = constants(known)
        places: dict[str, list] = {}
        for symbol, _, inner in _without_groups(known):
            if symbol != "#":
                places.setdefault(symbol, []).extend(inner)
        for symbol, _, inner in nodes:
            if symbol == "#":
                if inside:
                    blocks.append((inner, inner in fixed, around, parent))
                continue
            tag = symbol.partition(".")[0]
            if _is_named_other(symbol):
                left_out = not (_has(inner, ("main", "body")) or (not has_free and _has(inner, ("article",)) and not _COMMENTS.search(symbol)))
            else:
                left_out = tag in _OTHER_TAGS and not (inside and has_article and tag == "header")
            if not left_out:
                walk(inner, places.get(symbol, []), inside or tag in ("article", "main"), has_free, tag, id(nodes))

    walk(page, wrapper, not has_article, False, "", 0)
    if has_article:
        return "\n".join(text for text, shared, _, _ in blocks if not (shared and text in outside))
    first, last = {}, {}
    for at, (_, shared, _, parent) in enumerate(blocks):
        if not shared:
            first.setdefault(parent, at)
            last[parent] = at

    def belongs(at: int, around: str, parent: int) -> bool:
        return at < last.get(parent, -1) and (at > first[parent] or around in _HEADINGS)

    return "\n".join(text for at, (text, shared, around, parent) in enumerate(blocks) if not shared or belongs(at, around, parent))


def _without_groups(nodes: list) -> Iterator[list]:
    for node in nodes:
        if node[0]:
            yield node
        else:
            yield from _without_groups(node[2])


def host_of(url: Column) -> Column:
    """Host of an address, lower-cased; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """host, wrapper (JSON) for every host, from all its pages.

    Pages are aligned within each batch first, then the wrappers of batches in two steps, so that no
    task sees all pages of a host.
    """

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            found: dict[str, list] = {}
            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
                if html:
                    tree = page_wrapper(page_tree(html))
                    found[host] = merge(found[host], tree) if host in found else tree
            wrappers = [json.dumps(tree) for tree in found.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([number] * len(found), pa.int64()), pa.array(wrappers, pa.string())], ["host", "batch", "wrapper"])

    def between(table: pa.Table) -> pa.Table:
        trees = [json.loads(text) for text in sorted(set(table["wrapper"].to_pylist()))]
        whole = trees[0]
        for tree in trees[1:]:
            whole = merge(whole, tree)
        return pa.table({"host": [table["host"][0].as_py()], "wrapper": [json.dumps(whole)]})

    parts = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(within, "host string, batch long, wrapper string")
    parts = parts.withColumn("share", F.pmod(F.xxhash64("wrapper"), F.lit(32)))
    merged = parts.groupBy("host", "share").applyInArrow(between, "host string, wrapper string")
    return merged.groupBy("host").applyInArrow(between, "host string, wrapper string")


def extract_pages(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of each page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(64)
        def read(text: str) -> tuple[list, frozenset[str]]:
            wrapper = json.loads(text)
            return wrapper, printed_outside(wrapper)

        for batch in batches:
            texts = [main_text(page_tree(html), *read(wrapper or "[]")) if html else "" for html, wrapper in zip(batch["html"].to_pylist(), batch["wrapper"].to_pylist(), strict=True)]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html", host_of(F.col("url")).alias("host"))
    return rows.join(wrappers, "host", "left").drop("host").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_corpus(spark, tables_dir, "pages")
    return extract_pages(pages, infer_wrappers(pages))
