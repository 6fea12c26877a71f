"""Main text of web pages, without what a site repeats on all of its pages.

A page is read into its elements.  Those that are not text by their kind or name
(navigation, adverts, forms, comments and their like) go.  Then the remaining
element subtrees are hashed and counted over the different articles of each host:
a subtree that recurs in many of them belongs to the site's template and goes too.
Headings stay, and within articles only containers go: recipes share the heading
"Ingredients", and letters a greeting.  A text that is published at several addresses counts
once, so it is never taken for a template itself.
"""

from __future__ import annotations

import hashlib
import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.llm.tables import in_small_batches, read_table
from kilowatt.llm.url_filter import host
from kilowatt.plans.storage import ensure_checkpoint_dir, join_small

#: Comments, declarations and tags. Each alternative also matches up to the end of the page, so a missing end costs one pass only.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)""", re.DOTALL)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[a-z]+")
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
#: Elements whose content is code or data, up to their own end tag.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object", "canvas", "audio", "video"}
#: Elements that never hold main text.
ASIDE = RAW | {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}
#: Parts of class, id and role names that say the same.
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies",
    "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "toolbar", "widget",
}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp",
    "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
BLOCKS = "*"
#: Elements that a new one of these ends if their own end tag is missing.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ARTICLE = {"article", "main"}
#: Elements whose names tell what is in them, not what they are.
NAMED_FOR_CONTENT = ARTICLE | {"html", "body"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: The only elements that may belong to a template within an article; all others there are its text.
CONTAINERS = {"div", "section", "article", "center", "details", "fieldset", "figure"}
#: A subtree is part of a template from this many different articles and this share of a host's articles on.
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.2


@dataclass(slots=True)
class Block:
    """An element that is not plain inline text: its text and other elements in order."""

    name: str
    parent: Block | None = None
    #: Its kind or a whole name says that it is no main text.
    sure: bool = False
    #: Words that say so in parts of its names.
    hints: frozenset[str] = frozenset()
    parts: list[str | Block] = field(default_factory=list)
    aside: bool = False
    #: Kept only for the article in it, against its hints.
    doubtful: bool = False
    holds_article: bool = False
    #: Characters of text in it.
    size: int = 0
    #: Open inline elements of the same name in an inline one.
    nested: int = 0
    digest: bytes = b""
    in_article: bool = False

    @property
    def may_be_template(self) -> bool:
        return self.name in CONTAINERS if self.in_article else self.name not in HEADINGS

    @property
    def inline(self) -> bool:
        return self.name in INLINE

    def lines(self, dropped: frozenset[bytes] | set[bytes] = frozenset()) -> list[str]:
        """Texts of the blocks of this subtree in page order, white space as one space."""
        found, run, todo = [], [], [None, *reversed(self.parts)]
        while todo:
            part = todo.pop()
            if isinstance(part, str):
                run.append(part)
                continue
            if part and part.inline:
                run.append(" ")
            else:
                if line := joined(run):
                    found.append(line)
                run = []
            if part and not part.aside and not (part.digest in dropped and part.may_be_template):
                todo += [" " if part.inline else None, *reversed(part.parts)]
        return found

    def inner(self) -> list[Block]:
        return [x for x in self.parts if isinstance(x, Block) and not x.aside]


def joined(run: list[str]) -> str:
    return " ".join(html.unescape("".join(run)).split())


def aside_signs(name: str, attributes: str) -> tuple[bool, frozenset[str]]:
    """Whether an element is surely no main text, and the words in its names that only hint at it."""
    if name in ASIDE or attributes and HIDDEN.search(attributes):
        return True, frozenset()
    names = " ".join(x.strip("\"'") for x in NAMES.findall(attributes)).lower() if attributes else ""
    if not names:
        return False, frozenset()
    whole = name not in NAMED_FOR_CONTENT and not ASIDE_NAMES.isdisjoint(names.split())
    return whole, frozenset(ASIDE_NAMES.intersection(NAME_PARTS.findall(names)))


def mark_asides(blocks: list[Block]) -> None:
    """Decide which blocks of a page, listed in page order, are no main text.

    A part of a name is a weak sign: ``has-sidebar`` may be the layout around an
    article.  It counts for nothing where elements with that word hold most of the
    page's text, nor for an element that holds an article.
    """
    for block in blocks:
        # an inline element without an end tag may hold the rest of the page
        if block.inline and block.hints and any(isinstance(x, Block) and not x.inline for x in block.parts):
            block.sure = False
    root, own = blocks[0], [sum(len(y.strip()) for y in x.parts if isinstance(y, str)) for x in blocks]

    def add_up() -> None:
        for block, size in zip(blocks, own, strict=True):
            block.size = size
        for block in reversed(blocks[1:]):
            if not block.aside:
                block.parent.size += block.size

    add_up()
    texts = [x for x in blocks if x.name == "article" and not x.hints] or [x for x in blocks if x.name in ARTICLE]
    longest = max((x.size for x in texts), default=0)
    for block in texts:
        # much shorter ones are teasers of other articles
        holder = block.parent if block.size and 2 * block.size >= longest else None
        while holder and not holder.holds_article:
            holder.holds_article, holder = True, holder.parent
    for block in blocks:
        block.aside = block.sure and not (block.holds_article and 2 * block.size > root.size)
    add_up()
    above: dict[int, frozenset[str] | None] = {id(root): frozenset()}
    held = dict.fromkeys(ASIDE_NAMES, 0)
    for block in blocks[1:]:
        words = above[id(block.parent)]
        if words is not None and not block.aside and block.name not in NAMED_FOR_CONTENT:
            for word in block.hints - words:
                held[word] += block.size
            words |= block.hints
        above[id(block)] = None if block.aside else words
    for block in blocks[1:]:
        if block.name not in NAMED_FOR_CONTENT and not block.sure and any(2 * held[x] <= root.size for x in block.hints):
            block.aside, block.doubtful = not block.holds_article, block.holds_article


def parse(page: str) -> list[Block]:
    """The elements of a page in page order, the page itself first; end tags may be missing, crossed or cut off."""
    root = Block("page")
    blocks, open_blocks, at = [root], [root], 0
    # where open elements of each name lie, and under BLOCKS all that are not inline
    places: dict[str, list[int]] = {BLOCKS: [0]}

    def close(depth: int) -> None:
        for block in reversed(open_blocks[depth:]):
            places[block.name].pop()
            if not block.inline:
                places[BLOCKS].pop()
        del open_blocks[depth:]

    while tag := TAG.search(page, at):
        if tag.start() > at:
            open_blocks[-1].parts.append(page[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name, attributes = tag[2].lower(), tag[3]
        if tag[1]:
            if same := places.get(name):
                if open_blocks[same[-1]].nested:
                    open_blocks[same[-1]].nested -= 1
                else:
                    close(same[-1])
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}[^>]*+(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in EMPTY:
            open_blocks[-1].parts.append(" " if name in {"br", "hr", "img"} else "")
            continue
        sure, hints = aside_signs(name, attributes)
        if name in INLINE:
            same = places.get(name)
            if same and name == "a":
                # links hold no links: a new one ends the last
                close(same[-1])
            elif same and not sure and not hints:
                open_blocks[same[-1]].nested += 1
            if not sure and not hints:
                continue
        else:
            # a paragraph also ends where any other block begins, and inline elements in it end with it
            last = places[BLOCKS][-1]
            if open_blocks[last].name in ENDS.get(name, set()) | {"p"}:
                close(last)
        holder = open_blocks[-1]
        block = Block(name, holder, sure, hints, in_article=holder.in_article or holder.name in ARTICLE)
        holder.parts.append(block)
        blocks.append(block)
        if not attributes.endswith("/"):
            places.setdefault(name, []).append(len(open_blocks))
            if not block.inline:
                places[BLOCKS].append(len(open_blocks))
            open_blocks.append(block)
    if at < len(page):
        open_blocks[-1].parts.append(page[at:])
    mark_asides(blocks)
    return blocks


def sign(blocks: list[Block]) -> None:
    """Set the digest of each block's kind and text; blocks without text keep an empty one."""
    for block in reversed(blocks):
        found, run = [], []
        for part in [*block.parts, None]:
            if isinstance(part, str):
                run.append(part)
                continue
            if line := joined(run):
                found.append(line.encode("utf-8", "replace"))
            run = []
            if part and not part.aside and part.digest:
                found.append(part.digest)
        if found:
            block.digest = hashlib.blake2b(b"\n".join([block.name.encode("utf-8", "replace"), *found]), digest_size=8).digest()


def articles(root: Block) -> list[Block]:
    """The outermost articles of a page; none if they are only teasers beside its text."""
    found, doubtful, todo = [], [], [(x, False) for x in reversed(root.inner())]
    while todo:
        block, doubt = todo.pop()
        if block.name in ARTICLE:
            found.append((block, doubt))
            continue
        if block.doubtful and not doubt:
            doubtful.append(block)
        todo += [(x, doubt or block.doubtful) for x in reversed(block.inner())]
    if all(doubt for _, doubt in found) and 2 * sum(x.size for x in doubtful) < root.size:
        return []
    return [x for x, _ in found]


def subtrees(page: str) -> list[tuple[bytes, bytes]]:
    """(whole, subtree): digests of all subtrees with text, each with that of the whole article that it is in.

    What is in no article goes by the page's articles, or by all of its text if it has none.
    An empty subtree stands for the whole article itself.
    """
    blocks = parse(page)
    sign(blocks)
    found, wholes, todo = set(), set(), [(x, b"") for x in blocks[0].inner()]
    while todo:
        block, whole = todo.pop()
        if block.name == "article" and not whole:
            whole = block.digest
            wholes.add(whole)
        if block.digest:
            found |= {(whole, b""), (whole, block.digest)} if block.may_be_template else {(whole, b"")}
        todo += [(x, whole) for x in block.inner()]
    wholes.discard(b"")
    rest = b"".join(sorted(wholes)) or b"".join(x.digest for x in articles(blocks[0])) or blocks[0].digest
    return sorted({(whole or rest, subtree) for whole, subtree in found})


def subtree_lists(pages: pa.Array) -> pa.Array:
    found = [[{"whole": x, "subtree": y} for x, y in subtrees(page or "")] for page in pages.to_pylist()]
    return pa.array(found, pa.list_(pa.struct([("whole", pa.binary()), ("subtree", pa.binary())])))


def main_text(page: str, templates: list[bytes] | None = None) -> str:
    blocks, dropped = parse(page), set(templates or ())
    if dropped:
        sign(blocks)
    return "\n".join(line for x in articles(blocks[0]) or blocks[:1] for line in x.lines(dropped))


def site_templates(pages: DataFrame, page: str) -> DataFrame:
    """(_site, _templates): digests of the subtrees that recur in the articles of a host, from pages with their _host."""
    ensure_checkpoint_dir(pages.sparkSession)
    lists = F.arrow_udf(subtree_lists, "array<struct<whole:binary,subtree:binary>>")
    # the same article at another address counts once
    found = pages.select("_host", F.inline(lists(F.col(page)))).distinct().groupBy("_host", "subtree").count()
    found = found.where(F.col("count") >= TEMPLATE_PAGES).checkpoint()
    totals = found.where(F.length("subtree") == 0).select(F.col("_host").alias("_site"), F.col("count").alias("_wholes"))
    recurring = join_small(found.where(F.length("subtree") > 0), totals, F.col("_host") == F.col("_site"), "inner").where(F.col("count") >= TEMPLATE_SHARE * F.col("_wholes"))
    # a host has few of these: each takes TEMPLATE_SHARE of its articles
    return recurring.groupBy("_site").agg(F.collect_list("subtree").alias("_templates"))


def extract(pages: DataFrame, url: str = "url", page: str = "html", output: str = "text") -> DataFrame:
    """Add the main text of every page: its blocks in page order, one a line; empty where there is none.

    A null page is empty.  Pages with a null address share a host of their own.
    Rows, repeats included, and other columns stay; a column named ``output`` is
    replaced.
    """
    marked = in_small_batches(pages.drop(output)).withColumn("_host", host(F.col(url)))
    texts = F.arrow_udf(lambda x, y: pa.array([main_text(page or "", known) for page, known in zip(x.to_pylist(), y.to_pylist(), strict=True)], pa.string()), "string")
    rows = join_small(marked, site_templates(marked, page), F.col("_host") == F.col("_site"))
    return rows.withColumn(output, texts(F.col(page), F.col("_templates"))).drop("_host", "_site", "_templates")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract(read_table(spark, folder, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
