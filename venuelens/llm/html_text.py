"""Main text of web pages by a site style tree.

Pages of one site share their frame: menus, notices and footers stand in the same
places, drawn the same way, with the same words.  All pages of a host are merged into
one tree of styles (element names and classes from the root down).  A node's importance
is the entropy of what pages show there, of its content for text and of its make-up for
elements; each page then loses its branches of low importance.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from venuelens.llm.tables import stored

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?>(?:[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*))>", re.S)
CLASSES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose source is not text.
RAW = frozenset("script style noscript template textarea title iframe svg math object".split())
# Elements that never have content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on within a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label "
                   "mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var "
                   "wbr img".split())
# Elements that an opening tag of the same kind ends.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
# Elements that such a tag ends on its way.
CLOSED_WITH = frozenset("p h1 h2 h3 h4 h5 h6 td th dd dt".split())
# Elements and class words that stand for a page's frame, not its article.
FRAME_TAGS = frozenset("nav footer aside form header head button select dialog menu".split())
FRAME_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice "
    "popup promo promoted related replies respond share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split())
# Words that go with those in names such as related-posts; share-price has none of them.
PLACE_WORDS = frozenset("area bar block bottom box buttons container left links list main navigation page posts "
                        "primary right secondary section site slot top wrapper".split())
# Frames however long they are, and those that also stand within a line of text.
ALWAYS_FRAME = frozenset("comment comments disqus replies respond sidebar".split())
ADVERTS = frozenset("ad ads advert advertisement advertising promo promoted sponsor sponsored".split())
# Elements that hold a page or its article, whatever words their classes have.
WHOLE = frozenset("html body main article".split())
STYLES = ("page long, blocks array<struct<path:string,content:long>>, "
          "elements array<struct<path:string,make:long>>")


def site_of(url: str) -> Column:
    """Host name of a URL column in lower case, without user, port or a leading www."""
    return F.regexp_extract(F.lower(F.trim(F.coalesce(url, F.lit("")))),
                            r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)", 1)


def _style(name: str, attributes: str) -> tuple[str, frozenset[str]]:
    """An element's style and the `FRAME_WORDS` that its classes, id and role consist of."""
    if not attributes:
        return name, frozenset()
    found = [(k.lower(), a or b or c) for k, a, b, c in CLASSES.findall(attributes)]
    words: set[str] = set()
    for given in " ".join(v.lower() for _, v in found).split():
        parts = set(re.findall("[a-z]+", given))
        if parts <= FRAME_WORDS | PLACE_WORDS:
            words |= parts & FRAME_WORDS
    shown = " ".join(v for k, v in found if k == "class")
    return (f"{name}.{shown}" if shown else name), frozenset(words)


def _end_of(name: str, source: str, at: int) -> int:
    """Where the element ends whose content starts at ``at``; there if it is never closed."""
    depth, end = 1, at
    while depth and (found := MARKUP.search(source, end)):
        end = found.end()
        if (found[2] or "").lower() == name:
            depth += -1 if found[1] else 1
    return at if depth else end


def _hash(text: str) -> int:
    return xxh64_intdigest(text.encode("utf-8", "replace")) >> 1


def parse_page(source: str | None) -> tuple[list[tuple[str, int, str, bool]], list[tuple[str, int]]]:
    """A page's blocks of text and its elements, both in page order.

    A block is (style path, content hash, text, in the frame), an element (style path,
    hash of the styles of its children in order).  Character references are decoded and
    white space becomes single spaces.  Tags may be unclosed or stray: an end tag closes
    up to its element or is ignored, and a new paragraph, item, row or cell ends the last.

    `FRAME_TAGS` and elements named by `FRAME_WORDS` are the frame.  The words don't count for
    `WHOLE` elements and, but for comments and sidebars, for those with most of the page's
    text; an article's header is its own.
    """
    source = source or ""
    blocks: list[tuple[str, int, str, tuple[int, ...]]] = []
    held = [0]                       # characters in frame tags, then in each element with frame words
    elements: list[tuple[str, int]] = []
    open_: list[tuple[str, str, tuple[int, ...], list[str]]] = [("", "", (), [])]
    pieces: list[str] = []
    unclosed: set[str] = set()

    def flush() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            _, path, frames, _ = open_[-1]
            blocks.append((path, _hash(text), text, frames))
            for i in frames:
                held[i] += len(text)

    def close(depth: int) -> None:
        elements.extend((path, _hash(" ".join(children))) for _, path, _, children in open_[depth:]
                        if children)
        del open_[depth:]

    at = 0
    while found := MARKUP.search(source, at):
        if found.start() > at:
            pieces.append(source[at:found.start()])
        at = found.end()
        closing, name, attributes = found.groups()
        if name is None:
            continue
        name = name.lower()
        if name == "br":
            pieces.append(" ")
        if name == "br" or name in INLINE:
            if not closing and name not in unclosed | VOID and "=" in attributes \
                    and _style(name, attributes)[1] & ADVERTS:
                end = _end_of(name, source, at)
                if end == at:                # looked for once: pages may have thousands
                    unclosed.add(name)
                at = end
            continue
        flush()
        if closing:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == name), 0)
            if depth:
                close(depth)
        elif name in RAW:
            end = re.compile(rf"</{name}[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif name not in VOID and not attributes.endswith("/"):
            if name in SIBLINGS:
                for i in range(len(open_) - 1, 0, -1):
                    if open_[i][0] == name:
                        close(i)
                        break
                    if open_[i][0] not in CLOSED_WITH:
                        break
            style, words = _style(name, attributes)
            frames, by_name = open_[-1][2], name in FRAME_TAGS
            if (name == "header" or "header" in words) and any(e[0] == "article" for e in open_):
                words, by_name = words - {"header"}, by_name and name != "header"
            if by_name or (words & ALWAYS_FRAME and name not in WHOLE):
                frames = (*frames, 0) if 0 not in frames else frames
            elif words and name not in WHOLE:
                frames = (*frames, len(held))
                held.append(0)
            open_[-1][3].append(style)
            open_.append((name, f"{open_[-1][1]}/{style}", frames, []))
    pieces.append(source[at:])
    flush()
    close(1)
    half = sum(len(text) for _, _, text, _ in blocks) / 2
    return [(path, content, text, any(i == 0 or held[i] <= half for i in frames))
            for path, content, text, frames in blocks], elements


def page_styles(pages: DataFrame) -> DataFrame:
    """Where every row of ``pages`` (url, html) shows what, by hashes; see `parse_page`.

    ``page`` is a hash of all the page's blocks, equal for copies of a page.
    """
    @F.pandas_udf(STYLES)
    def parse(sources: pd.Series) -> pd.DataFrame:
        found = [parse_page(h) for h in sources]
        return pd.DataFrame({
            "page": [_hash(" ".join(str(b[1]) for b in blocks)) for blocks, _ in found],
            "blocks": [[{"path": b[0], "content": b[1]} for b in blocks] for blocks, _ in found],
            "elements": [[{"path": p, "make": m} for p, m in made] for _, made in found]})

    return pages.select(site_of("url").alias("site"), parse("html").alias("p")).select("site", "p.*")


def _spread(nodes: DataFrame, shown: str) -> DataFrame:
    """Per site and path: pages, and how evenly each thing shown recurs on them.

    ``recurrence`` is the mean over all things shown there of their entropy over pages,
    from 0 (each on one page) to 1 (each on all); ``variety`` is the entropy of the things
    shown, from 0 (always the same) to 1 (never twice).
    """
    seen = nodes.select("site", "path", "page", shown).distinct()
    pages = seen.groupBy("site", "path", shown).agg(F.count("*").alias("n"))
    sums = pages.groupBy("site", "path").agg(
        F.sum("n").alias("all"), F.avg(F.ln("n")).alias("log_pages"),
        F.sum(F.col("n") * F.ln("n")).alias("n_log_n"))
    total = seen.select("site", "path", "page").distinct().groupBy("site", "path").agg(
        F.count("*").alias("pages"))
    size = F.ln(F.greatest("pages", F.lit(2)))
    return sums.join(total, ["site", "path"]).select(
        "site", "path", "pages", (F.col("log_pages") / size).alias("recurrence"),
        F.least((F.ln("all") - F.col("n_log_n") / F.col("all")) / size, F.lit(1.0)).alias("variety"))


def branch_importance(styles: DataFrame, content_share: float = 0.9) -> DataFrame:
    """Importance, 0 to 1, of every branch of each site's style tree: site, path, importance.

    A branch counts ``content_share`` by the content below it (what recurs on many pages is
    unimportant) and the rest by how its make-up varies.  Copies of a page count once, and
    recurrence on few pages counts less: it may be chance.
    """
    blocks = styles.select("site", "page", F.explode("blocks").alias("b")).select(
        "site", "page", "b.path", "b.content")
    elements = styles.select("site", "page", F.explode("elements").alias("e")).select(
        "site", "page", "e.path", "e.make")
    sure = F.col("pages") / (F.col("pages") + F.lit(4.0))
    leaves = _spread(blocks, "content").select(
        "site", "path", "pages", (1 - F.col("recurrence") * sure).alias("content"))
    steps = F.split("path", "/")
    above = leaves.select("site", "pages", "content", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), "/")))
        .alias("path"))
    content = above.groupBy("site", "path").agg(
        (F.sum(F.col("pages") * F.col("content")) / F.sum("pages")).alias("content"))
    make = _spread(elements, "make").select("site", "path", "variety")
    return content.join(make, ["site", "path"], "left").select(
        "site", "path", (content_share * F.col("content") + (1 - content_share) * F.coalesce(
            "variety", "content")).alias("importance"))


def main_text(pages: DataFrame, least_importance: float = 0.3) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html): page_id, url, text.

    Branches below ``least_importance`` go, as do elements that stand for a page's frame
    by name or class (`FRAME_TAGS`, `FRAME_WORDS`), which a site with few pages cannot
    show.  Blocks are joined by line feeds.  Pages without a URL form one site; a null or
    empty html gives an empty text; repeated rows are kept.
    """
    styles = stored(page_styles(pages), "page-styles")
    low = stored(branch_importance(styles).where(
        (F.col("importance") < least_importance) & (F.col("path") != "")).groupBy("site").agg(
        F.collect_list("path").alias("_low")), "unimportant-branches")

    @F.pandas_udf("string")
    def extract(sources: pd.Series, lows: pd.Series) -> pd.Series:
        return pd.Series([_kept_text(h, () if p is None else p) for h, p in zip(sources, lows)],
                         dtype=object)

    return pages.select("page_id", "url", "html", site_of("url").alias("site")).join(
        low, "site", "left").select("page_id", "url", extract("html", "_low").alias("text"))


def _kept_text(source: str | None, low: Iterable[str]) -> str:
    """A page's blocks outside its frame and outside the branches ``low``."""
    under = tuple(f"{path}/" for path in low)
    return "\n".join(text for path, _, text, frame in parse_page(source)[0]
                     if not frame and not f"{path}/".startswith(under))
