"""Main text of web pages, found by deducing the template that the pages of a host share.

1. Each page is read as a nesting of elements. An element is named by its tag, class and id, and those around it.
2. For each host the pages in which an element or a text block occurs, and how often, form its occurrence vector.
   Elements and blocks with equal vectors are an equivalence class: they come from the same part of the template.
   Vectors are summed up as hashes, so no host's pages are gathered, however many it has.
3. Classes found in at least half of the host's pages are its template. A text block belongs to it if an element around
   the block is in the same class: the text is there whenever the element is.
4. What the pages fill in between is the slots. An ``article`` or ``main`` element with most of their text is the
   article's. Else elements are followed inwards while all that is left outside is template text or single words, such
   as a page number, on every page.
5. The text in that slot is extracted, without template text and what its elements declare as menus, adverts and the like.

Defined cases: a null or empty page has an empty text; a page without a host, or without its host's slot, is taken by
its own ``article`` or ``main`` element, else by its body; repeated rows get equal texts. Text is only taken for the
template's if the host has five pages or more, and never if a page has no other text.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.repeats import kept_table
from cartsignal.llm.text import slices

#: An article or main element is the host's slot if it holds this share of the text that is not the template's.
MOST = 0.7
#: A repeated block is taken for the template's if its length, times the number of other pages, is so many characters:
#: few pages can share a short text by chance.
EVIDENCE = 16
#: Deeper elements have the path of the one at this depth, as each path holds those around it.
DEPTH = 128

_MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")
#: Says what is beside the text, such as "has-sidebar", not what the element is.
_WITH = re.compile(r"\b(?:has|no|with|without)-\S+")
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)

#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
CONTAINERS = {"body", "div", "section", "article", "main", "td"}
#: Elements that never hold an article's text.
CHROME = set("aside button dialog footer head input menu nav noscript object select svg template".split())
#: Names in class, id or role of blocks beside the article, which can be longer than it.
SIDE_NAMES = set(
    "breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal nav navbar navigation "
    "newsletter related reply replies sidebar".split()
)
#: Names of such blocks that are also given to what surrounds an article.
LOOSE_NAMES = set(
    "ad ads advert advertisement advertising adverts banner masthead notice notices popup promo promoted share sharing "
    "social sponsor sponsored subscribe toolbar widget".split()
)
#: An element that ends when one of the others begins.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}


class _Part:
    """An element that seems to be beside the article, with the text in it but not in a part within."""

    __slots__ = ("outer", "loose", "main", "article", "chars")

    def __init__(self, outer: _Part | None, loose: bool) -> None:
        self.outer, self.loose, self.main, self.article, self.chars = outer, loose, False, False, 0


class _Element:
    __slots__ = ("tag", "path", "dropped", "part", "link")

    def __init__(self, tag: str, path: str, dropped: bool, part: _Part | None, link: bool) -> None:
        self.tag, self.path, self.dropped, self.part, self.link = tag, path, dropped, part, link


def _opened(tag: str, attributes: str, parent: _Element) -> _Element:
    names: list[str] = []
    if attributes:
        for found in _NAMES.findall(attributes):
            names += _WORDS.findall(_WITH.sub(" ", "".join(found).lower()))
    inside = "/article" in parent.path or "/main" in parent.path
    dropped = parent.dropped or tag in CHROME or tag in RAW
    part = parent.part
    if not dropped:
        named = tag not in ("html", "body", "article", "main")
        side = (tag == "header" and not inside) or (named and not SIDE_NAMES.isdisjoint(names))
        side = side or bool(attributes and _HIDDEN.search(attributes))
        if side or tag == "form" or (named and not LOOSE_NAMES.isdisjoint(names)):
            part = _Part(part, not side)
        outer = part
        while outer and (tag == "main" or (tag == "article" and outer.loose)):
            outer.main |= tag == "main"
            outer.article, outer = True, outer.outer
    link = parent.link or tag == "a"
    if tag in INLINE or parent.path.count("/") >= DEPTH:
        return _Element(tag, parent.path, dropped, part, link)
    return _Element(tag, f"{parent.path}/{'.'.join([tag, *names])}", dropped, part, link)


def _surrounding(parts: list[_Part], chars: int, article: bool) -> set[_Part | None]:
    """The parts that surround the article and so are not beside it; None stands for what is outside all parts.

    They hold ``main``, or the only ``article`` elements, or more text than the ``chars`` outside. Comments and the like
    are often longer than the article, so their text only counts if there is no other. ``article`` tells whether there is
    such an element outside.
    """
    within = {x: x.chars for x in parts}
    for x in reversed(parts):  # inner parts come later
        if x.outer and (x.loose or x.main):
            within[x.outer] += within[x]
    found: set[_Part | None] = {None}
    inner: dict[_Part | None, list[_Part]] = {}
    for x in parts:
        inner.setdefault(x.outer, []).append(x)
    nearest = inner.get(None, [])
    while True:
        likely = [x for x in nearest if x.main or (x.loose and (within[x] > chars or (x.article and not article)))]
        if not likely and not chars:
            likely = [x for x in nearest if within[x]]
        if not likely:
            return found
        best = max(likely, key=lambda x: (x.main, x.article and not article, x.loose, within[x]))
        found.add(best)
        within_best = inner.get(best, [])
        nearest = [x for x in nearest if x is not best] + within_best
        chars += best.chars
        article = article or (best.article and not any(x.article for x in within_best))


def read_page(page: str) -> tuple[list[tuple[str, str]], dict[str, int]]:
    """The text blocks of a page with the path of their element, and how often each element occurs."""
    root = _Element("", "", False, None, False)
    stack, blocks, seen, text = [root], [], {}, []
    parts: list[_Part] = []
    plain, article = 0, False
    opened: Counter[str] = Counter()

    def leave(i: int) -> None:
        opened.subtract(x.tag for x in stack[i:])
        del stack[i:]

    def flush() -> None:
        if text:
            blocks.append((text.copy(), stack[-1].path))
            text.clear()

    at, n = 0, len(page)
    while at < n:
        found = _MARKUP.search(page, at)
        end = found.start() if found else n
        top = stack[-1]
        if end > at and not top.dropped:
            text.append((page[at:end], top.part))
            if not top.link:
                n_chars = len(page[at:end].strip())
                if top.part:
                    top.part.chars += n_chars
                else:
                    plain += n_chars
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            text.append((" ", stack[-1].part))
            continue
        if tag not in INLINE:
            flush()
        if closing:
            for i in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[i].tag == tag:
                    leave(i)
                    break
                if tag in INLINE and stack[i].tag not in INLINE:
                    break
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            ends = ENDS.get(tag, ())
            for i in range(len(stack) - 1, 0, -1) if opened["p"] or any(opened[x] for x in ends) else ():
                if stack[i].tag == "p" or stack[i].tag in ends:
                    leave(i)
                    break
                if stack[i].tag in CONTAINERS or stack[i].tag in ("ul", "ol", "table", "dl"):
                    break
        element = _opened(tag, attributes, stack[-1])
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}", re.IGNORECASE).search(page, at)
            at = close.start() if close else n
            if close:
                at = page.find(">", at) + 1 or n
            continue
        if element.part is not stack[-1].part:
            parts.append(element.part)
        article |= tag in ("article", "main") and not element.dropped and not element.part
        stack.append(element)
        opened[tag] += 1
        if tag not in INLINE:
            seen[element.path] = seen.get(element.path, 0) + 1
    flush()
    shown = _surrounding(parts, plain, article) if parts else {None}
    spelled = ((" ".join(html.unescape("".join(x for x, part in own if part in shown)).split()), path) for own, path in blocks)
    return [x for x in spelled if x[0]], seen


def _tag(path: str) -> str:
    return path.rpartition("/")[2].partition(".")[0]


def _told(block: str, path: str) -> int:
    """The length of a block; 0 for a single word outside headings, such as a page number."""
    return len(block) if " " in block or not block.isascii() or re.fullmatch("h[1-6]", _tag(path)) else 0


def _around(path: str) -> Iterator[str]:
    """The path and those of all elements around it; the last is the page, an empty path."""
    yield path
    while path:
        path = path.rpartition("/")[0]
        yield path


def template_texts(template: list[dict]) -> list[dict]:
    """The text blocks that are in the class of an element around them."""
    classes = {x["path"]: x["class"] for x in template if x["text"] is None}
    return [x for x in template if x["text"] is not None and any(classes.get(p) == x["class"] for p in _around(x["path"]))]


def main_slot(template: list[dict], texts: list[dict]) -> str | None:
    """The path of the template element that holds the article; None if there is no template."""
    chars = {x["path"]: x["chars"] for x in template if x["text"] is None}
    for x in texts:
        for path in _around(x["path"]):
            if path in chars:
                chars[path] -= x["chars"]
    once = [x["path"] for x in template if x["text"] is None and x["once"] and _tag(x["path"]) in CONTAINERS]
    once.sort(key=lambda x: (x.count("/"), -chars[x], x))
    whole = chars.get("", 0)
    declared = [x for x in once if _tag(x) in ("article", "main") and whole and chars[x] >= MOST * whole]
    if declared:
        return declared[0]
    slot = None
    for path in once:
        if whole and chars[path] == whole and (slot is None or path.startswith(slot + "/")):
            slot = path
    return slot


def _text_key(block: str, path: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{path} {block}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def main_text(page: str | None, slot: str | None, texts: Collection[int] = (), pages: int = 1) -> str:
    """The blocks of the article, two line feeds apart, without the template's ``texts``.

    ``pages`` is the number of different pages that the template was deduced from.
    """
    blocks, _ = read_page(page or "")
    within = lambda path, top: path == top or path.startswith(top + "/")
    own = [x for x in blocks if slot is not None and within(x[1], slot)]
    own = own or [x for x in blocks if "/article" in x[1] or "/main" in x[1]] or blocks
    repeated = lambda x: (pages - 1) * len(x[0]) >= EVIDENCE and _text_key(*x) in texts
    left = [x for x in own if not repeated(x)] if texts else own
    stays, all_text = (sum(len(x) for x, _ in blocks) for blocks in (left, own))
    return "\n\n".join(x for x, _ in (left if all_text - stays <= (pages - 1) * stays else own))


def _elements(pages: DataFrame) -> DataFrame:
    """How often each element and text block occurs in each page, and the characters of text in it.

    ``text`` is null for elements. The page itself is the element with an empty path.
    """
    names = ["host", "page", "path", "text", "n", "chars"]
    types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            rows = []
            for host, page, text in zip(*(batch.column(k).to_pylist() for k in ("host", "page", "html")), strict=True):
                blocks, seen = read_page(text)
                seen[""] = 1
                chars = dict.fromkeys(seen, 0)
                found: dict[tuple[str, int], list[int]] = {}
                for block, path in blocks:
                    told = _told(block, path)
                    own = found.setdefault((path, _text_key(block, path)), [0, 0])
                    own[0] += 1
                    own[1] += told
                    for around in _around(path):
                        if around in chars:
                            chars[around] += told
                rows += [(host, page, path, None, n, chars[path]) for path, n in seen.items()]
                rows += [(host, page, path, key, n, told) for (path, key), (n, told) in found.items()]
            if rows:
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)

    return pages.mapInArrow(count, "host string, page long, path string, text long, n long, chars long")


def templates(pages: DataFrame) -> DataFrame:
    """The template of each host: its frequent elements and text blocks with their equivalence class, and its different pages.

    ``pages`` has ``host``, ``page`` (a hash that tells pages apart) and ``html``.
    """
    pages = pages.where("host IS NOT NULL AND html IS NOT NULL")
    # both halves of the hashes are summed up, which no number of pages makes overflow
    vector = F.xxhash64("page", "n")
    elements = _elements(pages).groupBy("host", "path", "text").agg(
        F.count("*").alias("pages"),
        F.struct(F.sum(F.shiftright(vector, 32)), F.sum(vector.bitwiseAND(0xFFFFFFFF))).alias("class"),
        (F.max("n") == 1).alias("once"),
        F.sum("chars").alias("chars"),
        (F.min("page") != F.max("page")).alias("several"),
    )
    elements = kept_table(elements.where("text IS NULL OR several").drop("several"), "elements")
    hosts = elements.where("path = '' AND text IS NULL").select("host", F.col("pages").alias("all"))
    distinct = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("distinct"))
    hosts = hosts.join(distinct, "host")
    frequent = elements.join(hosts, "host").where("2 * pages >= all")
    listed = F.collect_list(F.struct("path", "text", "class", "once", "chars"))
    return frequent.groupBy("host").agg(listed.alias("template"), F.max("distinct").alias("pages"))


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", content: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page."""
    host = F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select(
        F.col(page_id).alias("page_id"),
        F.col(url).alias("url"),
        F.nullif(host, F.lit("")).alias("host"),
        F.xxhash64(page_id, url).alias("page"),
        F.col(content).alias("html"),
    )

    @F.arrow_udf("struct<slot: string, texts: array<long>>")
    def deduce(column: pa.Array) -> pa.Array:
        rows = []
        for template in column.to_pylist():
            texts = template_texts(template)
            rows.append({"slot": main_slot(template, texts), "texts": [x["text"] for x in texts]})
        return pa.array(rows, type=pa.struct([("slot", pa.string()), ("texts", pa.list_(pa.int64()))]))

    @F.arrow_udf("string")
    def text(page: pa.Array, slot: pa.Array, texts: pa.Array, pages: pa.Array) -> pa.Array:
        rows = zip(page, slot.to_pylist(), texts, pages.to_pylist(), strict=True)
        return pa.array([main_text(p.as_py(), s, set(x.as_py() or ()), n or 1) for p, s, x, n in rows], type=pa.string())

    # in a table its size is known, and Spark sends it to all tasks only if it is small
    slots = kept_table(templates(pages).select("host", "pages", deduce("template").alias("found")).select("host", "pages", "found.*"), "slots")
    return pages.join(slots, "host", "left").select("page_id", "url", text("html", "slot", "texts", "pages").alias("text"))
