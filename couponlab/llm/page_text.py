"""Main text of web pages, without what a site repeats on its pages.

Elements that never hold an article's text (menus, footers, forms, scripts and
the like) are recognised by tag, role or class name.  What a site writes in its
own way is found by comparison: the subtree of every block element is hashed and
counted per host, and a subtree that recurs on many pages of a host belongs to the
site's template and is deleted.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlab.llm.storage import stored

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<([!?])[^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp", "noembed", "noframes"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that never hold an article's text.
OUTSIDE = RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "dialog", "object", "canvas", "menu"}
#: Roles, and words of class names and ids, that mark such elements.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
         "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation",
         "newsletter", "notice", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor",
         "sponsored", "subscribe", "widget"}
#: Class names and roles that mark them within the main element, where a section may well be about comments or notices.
KNOWN = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment-list", "comments-area", "complementary",
         "contentinfo", "cookie-banner", "cookie-notice", "disqus", "menu", "navbar", "navigation", "newsletter-signup", "promo",
         "related-articles", "related-posts", "share-buttons", "sharedaddy", "sidebar", "social-share", "sponsored"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCKS = {"address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
          "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table",
          "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
CONTAINERS = {"div", "section", "header", "ul", "ol", "dl", "table", "details", "figure", "address", "center"}
MAIN = {"article", "main"}


@dataclass
class Block:
    """Text of one block, the elements around it and whether it lies in the main element."""

    text: str
    around: tuple[int, ...]
    main: bool


@dataclass
class Element:
    """A block element that is being read or was read, with what identifies its subtree."""

    tag: str
    number: int
    skipped: bool
    parts: list[str] = field(default_factory=list)


@dataclass
class Page:
    """Blocks that may be article text, and tag and hash of every block element's subtree."""

    blocks: list[Block] = field(default_factory=list)
    subtrees: dict[int, tuple[str, int]] = field(default_factory=dict)

    def kept(self) -> list[Block]:
        """Blocks of the main element, or of the whole page if it has none."""
        return [b for b in self.blocks if b.main] or self.blocks

    def deletable(self) -> dict[int, int]:
        """Hashes of the subtrees that may be deleted from the kept blocks.

        A subtree with half of the text is no template.  Within the main element
        only containers count, since articles of a site also share sentences.
        """
        size: dict[int, int] = {}
        kept = self.kept()
        for block in kept:
            for number in block.around:
                size[number] = size.get(number, 0) + len(block.text)
        half = sum(len(b.text) for b in kept) / 2
        main = any(b.main for b in kept)
        return {n: self.subtrees[n][1] for n, held in size.items()
                if held < half and (not main or self.subtrees[n][0] in CONTAINERS)}


def marked(tag: str, attributes: str, inside: bool) -> bool:
    """Whether a start tag opens an element outside the article.

    ``inside`` the main element only whole class names and roles count.  Ids do
    not, since they are often made from headings, and headings are kept.
    """
    if tag in OUTSIDE:
        return True
    for name, value in NAMES.findall(attributes) if attributes and tag not in MAIN and tag not in ("html", "body") else ():
        words = {w.lower() for w in WORDS.findall(value)}
        if name.lower() == "hidden" and not value or name.lower() == "aria-hidden" and "true" in words:
            return True
        if tag in HEADINGS or name.lower() not in ("class", "id", "role"):
            continue
        if not inside and words & MARKS or inside and name.lower() != "id" and KNOWN.intersection(value.strip("\"'").lower().split()):
            return True
    return False


def read_page(source: str | None) -> Page:
    """Blocks and subtrees of a page.  Unclosed and crossing tags are tolerated; a tag cut off at the end is dropped."""
    page, stack, words = Page(), [], []
    source, at, outside, main, number = source or "", 0, 0, 0, 0

    def close() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text and stack:
            stack[-1].parts.append(text)
        if text and not outside:
            page.blocks.append(Block(text, tuple(e.number for e in stack), main > 0))

    def pop() -> None:
        nonlocal outside, main
        element = stack.pop()
        outside, main = outside - element.skipped, main - (element.tag in MAIN)
        digest = xxhash.xxh64_intdigest("\n".join((element.tag, *element.parts)))
        page.subtrees[element.number] = element.tag, digest - (1 << 63)
        if stack:
            stack[-1].parts.append(f"<{digest:x}>")

    while found := MARKUP.search(source, at):
        if found.start() > at:
            words.append(html.unescape(source[at:found.start()]))
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag or found[0][-1] != ">":
            continue
        if tag in BLOCKS or tag in OUTSIDE:
            close()
        elif tag == "br":
            words.append(" ")
        if found[2]:
            if any(e.tag == tag for e in stack):
                while stack[-1].tag != tag:
                    pop()
                pop()
        elif tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif tag not in VOID and not found[4].rstrip().endswith("/") and (
                (skipped := marked(tag, found[4], main > 0)) or tag in BLOCKS):
            if skipped:
                close()
            if stack and stack[-1].tag == "p" and tag in BLOCKS:
                pop()
            number += 1
            stack.append(Element(tag, number, skipped))
            outside, main = outside + skipped, main + (tag in MAIN)
    words.append(html.unescape(source[at:]))
    close()
    while stack:
        pop()
    return page


def template_parts(pages: DataFrame, least: int) -> DataFrame:
    """Subtrees that recur on ``least`` pages of their host, for pages that may lose them: page_id, parts (hashes).

    All subtrees of a page count once, also those beside its main element.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page_id, host, source in zip(batch["page_id"], batch["host"], batch["html"]):
                page = read_page(source)
                own = set(page.deletable().values())
                rows += [(page_id, host, part, part in own) for part in {part for _, part in page.subtrees.values()}]
            yield pd.DataFrame(rows, columns=["page_id", "host", "part", "deletable"])

    kind = pages.schema["page_id"].dataType.simpleString()
    parts = stored(pages.where("host != ''").mapInPandas(run, f"page_id {kind}, host string, part bigint, deletable boolean"), "subtrees")
    recurring = parts.groupBy("host", "part").count().where(F.col("count") >= least).select("host", "part")
    return parts.where("deletable").join(recurring, ["host", "part"]).groupBy("page_id").agg(F.collect_set("part").alias("parts"))


def main_texts(pages: DataFrame, least: int = 5) -> DataFrame:
    """Main text of every page: page_id, url, text.

    Blocks keep their order, with white space reduced to single spaces, and are
    joined by empty lines.  A page with an ``article`` or ``main`` element is
    read from there, and paragraphs and headings are never deleted from it by
    themselves, since sites also repeat sentences within articles.  Other pages
    lose every subtree that recurs on ``least`` pages of their host.  A subtree with
    half of the page's text stays, and so do mirrored articles.

    Null and empty pages, and pages without text, give an empty text.  A null
    url has no host to compare with.  Rows that repeat a page_id count as pages
    of their own.  Extra columns are ignored, and an empty table gives an empty
    result.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    own = pages.select("page_id", "url", "html")
    parts = stored(template_parts(own.select("page_id", host.alias("host"), "html"), least), "templates")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for source, known in zip(batch["html"], batch["parts"]):
                page = read_page(source)
                known = set(known) if known is not None else set()
                gone = {n for n, part in page.deletable().items() if part in known} if known else known
                texts.append("\n\n".join(b.text for b in page.kept() if not gone.intersection(b.around)))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": pd.Series(texts, dtype=object)})

    kind = pages.schema["page_id"].dataType.simpleString()
    return own.join(parts, "page_id", "left").mapInPandas(run, f"page_id {kind}, url string, text string")
