"""Main text of web pages, by the template that pages of a host share.

Every page is read as tokens: its elements, named by their place in the page,
and its pieces of text. Pages of a host with the same elements have one layout.
Tokens that occur equally often on the same pages form a class; classes that
cover nearly all pages of a layout, or of the host that it belongs to, and have
several tokens are its template. What differs from page to page fills the
template's slots. The main text is what fills them, with the labels that lead to
it, and without the parts whose element says that they are something else (menus,
notices, comments).
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.saved import saved
from kilowatch.llm.url_filter import host_of

#: A class belongs to the template with so many tokens, on so many pages and on
#: such a share of the pages of a layout or host.
MIN_TOKENS, MIN_PAGES, SUPPORT = 3, 3, 0.8
SLICE_PAGES = 256

#: Comments; elements whose content has no tags and runs to the end of the page
#: if nothing closes them; tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea)"
    r"(?=[\s/>])(?![^>]*/>).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is not text of the page, if they are closed.
SKIPPED = {"noscript", "template", "iframe", "svg", "select", "button", "object", "audio", "video", "canvas",
           "annotation", "annotation-xml"}
#: Elements that can hold the main text or other parts of a page.
CONTAINERS = {"html", "head", "body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form",
              "table", "tr", "td", "th", "ul", "ol", "dl", "figure", "dialog", "details", "menu", "fieldset"}
#: Elements inside a line of text; all others end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "meter", "nobr", "q", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that hold the article, whatever their class says.
WHOLE_PAGE = {"html", "body", "main", "article"}
#: Elements and words in class, id or role that mark parts other than the article.
OTHER_PARTS = {"head", "nav", "header", "footer", "aside", "form", "dialog", "menu"}
OTHER_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
               "comment", "commentlist", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies",
               "disqus", "footer", "gdpr", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
               "notices", "overlay", "pagination", "popup", "promo", "promotion", "related", "replies", "search",
               "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar",
               "widget"}
#: Last words of names that say nothing of what a part is for.
SHAPES = {"area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "form",
          "holder", "icons", "inner", "item", "items", "left", "link", "links", "list", "media", "module", "outer", "panel",
          "posts", "right", "row", "section", "stories", "text", "top", "wrap", "wrapper"}


def _is_other(name: str) -> bool:
    """Whether a class, id or role such as ``reader-comments`` names a part other
    than the article. Its last word tells, apart from words for shapes."""
    words = re.findall(r"[a-z]+", name)
    while words and words[-1] in SHAPES:
        words.pop()
    return bool(words) and words[-1] in OTHER_WORDS


def _element(name: str, attributes: str) -> tuple[str, bool]:
    """The element with its first class (else id), digits left out, and
    whether it marks a part other than the article."""
    other, label = name in OTHER_PARTS, ""
    if attributes:
        found = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in _NAMES.finditer(attributes)]
        if name not in WHOLE_PAGE:
            words = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", " ".join(v for _, v in found)).lower()
            words = re.sub(r"\b(?:with|has|no)[-_]\w+", "", words)  # such as "with-sidebar", on what stands beside it
            other = other or any(map(_is_other, words.split()))
        labels = [v.split()[0] for _, v in sorted(found) if v.split()]
        label = "." + re.sub(r"\d+", "", labels[0]) if labels else ""
    return name + label, other


def _tags(html: str) -> Iterator[tuple[re.Match, int]]:
    """Comments and tags in order, and where the text after each begins: for
    skipped elements after their closing tag, which is the next one that no
    element within them needs."""
    tags = list(_MARKUP.finditer(html))
    opened: dict[str, list[int]] = defaultdict(list)
    ends: dict[int, int] = {}
    for tag in tags:
        name = (tag[3] or "").lower()
        if name in SKIPPED and tag[2] and opened[name]:
            ends[opened[name].pop()] = tag.end()
        elif name in SKIPPED and not tag[2] and not tag[4].endswith("/"):
            opened[name].append(tag.start())
    end = 0
    for tag in tags:
        if tag.start() >= end:
            end = ends.get(tag.start(), tag.end())
            yield tag, end


def read_page(html: str) -> Iterator[tuple[str, bool, str]]:
    """The tokens of a page in order: place, whether it belongs to another part
    than the article, and text. Text is given block by block, with white space
    as it is; elements have none."""
    places, others, names, end = [""], [False], [""], 0
    block: list[str] = []
    for tag, after in [*_tags(html), (None, len(html))]:
        piece = html[end:tag.start() if tag else len(html)]
        if piece:
            block.append(piece)
        name = (tag[3] or "").lower() if tag else ""
        end = after
        if tag and (name in INLINE or not (name or tag[1])):  # inline elements and comments
            continue
        if block:
            text = "".join(block)
            if not text.isspace():
                yield places[-1], others[-1], unescape(text) if "&" in text else text
            block = []
        if name not in CONTAINERS:
            continue
        if not tag[2]:
            element, other = _element(name, tag[4])
            names.append(name)
            places.append(f"{places[-1]}/{element}")
            others.append(other or others[-1])
            yield places[-1], others[-1], ""
        elif name in names:
            last = len(names) - names[::-1].index(name) - 1
            del places[last:], others[last:], names[last:]


_ARTICLE = re.compile(r"/(?:article|main)(?:[./]|$)")
_PAGE = re.compile(r"(?:^|/(?:html|body)[^/]*)$")


def _text_token(text: str) -> int:
    return crc32(" ".join(text.split()).encode()) or 1


def page_tokens(html: str) -> Counter[tuple[str, int]]:
    """How often each token occurs: (place, 0) for elements and (place,
    checksum) for texts."""
    return Counter([("", 0), *((place, _text_token(text) if text else 0) for place, _, text in read_page(html))])


def _changing(texts: list[tuple[str, str]], fixed: set[int]) -> list[tuple[str, str]]:
    """Texts that are not fixed, and fixed ones that lead to such a text within
    their element, like the headings of a recipe."""
    kept, leading, own = [], set(), {place for place, text in texts if _text_token(text) not in fixed}
    for place, text in reversed(texts):
        if _text_token(text) not in fixed:
            kept.append((place, text))
            while place and place not in leading:
                leading.add(place)
                place = place.rpartition("/")[0]
        elif place in leading and (place in own or not _PAGE.search(place)):
            kept.append((place, text))
    return kept[::-1]


def fill(html: str, fixed: set[int] | None) -> str:
    """The text in all slots of the template with the ``fixed`` texts. Without
    a template: in the article or main elements if there are any, else all."""
    parts = list(read_page(html))
    found = [(place, text) for place, other, text in parts if text and not other]
    if fixed is None and any(_ARTICLE.search(place) for place, other, _ in parts if not other):
        found = [(place, text) for place, text in found if _ARTICLE.search(place)]
    changing = _changing(found, fixed) if fixed else found
    # If most of a page is repeated, it is the copy of an article.
    if 2 * sum(len(text) for _, text in changing) < sum(len(text) for _, text in found):
        changing = found
    return " ".join(word for _, text in changing for word in text.split())


def learn_templates(pages: DataFrame) -> DataFrame:
    """The templates of each host that has any: ``host`` and ``fixed``, the
    checksums of texts that belong to them."""
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_PAGES):
                part, rows = batch.slice(first, SLICE_PAGES), []
                for host, page, html in zip(*(c.to_pylist() for c in part.columns)):
                    found = page_tokens(html or "")
                    layout = crc32("".join(sorted({place for place, _ in found})).encode())
                    rows += [(host, layout, page, place, text, count) for (place, text), count in found.items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*rows)], ["host", "layout", "page", "place", "text", "count"])

    found = (pages.select(host_of("url").alias("host"), F.xxhash64("page_id", "url").alias("page"), "html")
             .mapInArrow(tokens, "host string, layout bigint, page bigint, place string, text bigint, count bigint"))
    layouts = saved(found.groupBy("host", "layout", "place", "text").agg(
        F.count("*").alias("pages"), F.sum(F.xxhash64("page", "count").cast("decimal(20,0)")).alias("vector")), "main_text")
    hosts = layouts.groupBy("host", F.lit(-1).cast("bigint").alias("layout"), "place", "text").agg(
        F.sum("pages").alias("pages"), F.sum("vector").cast("decimal(30,0)").alias("vector"))
    counts = layouts.unionAll(hosts).where(F.col("pages") >= MIN_PAGES)
    root = counts.where("place = '' and text = 0").select("host", "layout", F.col("pages").alias("all_pages"))
    common = counts.join(root, ["host", "layout"]).where(F.col("pages") >= SUPPORT * F.col("all_pages"))
    valid = (common.groupBy("host", "layout", "vector").agg(F.count("*").alias("tokens"))
             .where(F.col("tokens") >= MIN_TOKENS))
    return common.join(valid, ["host", "layout", "vector"]).groupBy("host").agg(
        F.collect_set(F.when(F.col("text") != 0, F.col("text"))).alias("fixed"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article of every page.

    Returns one row per row of ``pages``: ``page_id``, ``url``, ``text`` (blocks
    joined by one space, character references decoded, white space collapsed)
    and ``n_chars``. The article is all text that does not stand in a part marked
    as something else, without texts that repeat on the host's pages and lead to
    nothing else. On hosts without a
    template, such as those with fewer than three pages, it is what stands in
    article or main elements, if a page has any. Null or empty ``html``, and
    pages without an article, have an empty text. Repeated rows are extracted
    each, and pages of any length whole; other columns are not read.
    """
    templates = saved(learn_templates(pages), "main_text", narrow=True)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_PAGES):
                part = batch.slice(first, SLICE_PAGES)
                texts = [fill(html or "", None if fixed is None else set(fixed))
                         for html, fixed in zip(*(c.to_pylist() for c in part.columns[2:]))]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select("page_id", "url", "html", host_of("url").alias("host"))
    return (rows.join(templates, "host", "left")
            .select("page_id", "url", "html", "fixed")
            .mapInArrow(extract, f"page_id {id_type}, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("bigint")))
