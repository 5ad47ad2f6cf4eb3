"""Main text of web pages, by consensus of the pages of each host.

Pages of a site share a template.  Every page scores its containers by the
text they hold and votes for the path of the best one, written as tags and
classes without numbers.  Spark counts the votes of each host; then every page
is read again and its text taken from the host's winning path.  A page that
has no such container falls back on its own best one.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.staging import stage

#: Elements inside each other; a deeper one stands beside the one before it, as in browsers.
MAX_DEPTH = 512
#: Winning paths tried for a page of a host, most votes first.
PATHS_PER_HOST = 4

_OPENING = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*))")
_UP_TO_VALUE = re.compile(r"[^>=]*(>|=\s*)?")
_BARE_VALUE = re.compile(r"[^\s>]*")
_ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe svg object".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_OWN_END = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_LISTS = frozenset("ul ol dl table div section article main body".split())

#: Elements that are never part of an article, and words in class, id or role that say the same.
_ASIDE_TAGS = frozenset("nav aside form footer button select dialog menu".split())
_ASIDE_WORDS = re.compile(
    r"(?:^|[^a-z])(ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|menu|nav|navbar|navigation|breadcrumbs?|sidebar|aside|"
    r"footer|masthead|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe|signup|login|"
    r"comments?|commentlist|respond|disqus|replies|share(?![-_]?(?:price|holder|capital|market|value))|sharing|social|related|recommended|pagination|pager|toolbar|search|complementary|contentinfo)(?![a-z])"
)
#: Names that tell a page's layout or state, not what the element is.
_STATE_NAMES = re.compile(r"(?:has|have|no|not|with|without)-.*|.*-(?:open|closed|enabled|disabled)")
#: Words of elements that stay out even if they hold most of a page's text.
_FIRM_WORDS = re.compile(r"(?:^|[^a-z])(comments?|commentlist|respond|disqus|replies|reply|cookies?|consent|gdpr|notices?)(?![a-z])")
_COMMENT_WORDS = re.compile(r"(?:^|[^a-z])(comments?|commentlist|respond|disqus|replies|reply)(?![a-z])")
_HEADER_WORDS = re.compile(r"(?:^|[^a-z])(site-?header|page-?header|header|topbar)(?![a-z])")


def _tags(source: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """(start, end, whether it closes, name, attributes) of each tag; comments and the like have no name.

    As in browsers, a quote opens a value only after an equals sign.  Every
    character is looked at a few times at most, however broken the markup is.
    """
    position, unclosed = 0, set()
    while found := _OPENING.search(source, position):
        if not found[2]:
            mark = "-->" if found[0] == "<!--" else ">"
            end = source.find(mark, found.end())
            position = len(source) if end < 0 else end + len(mark)
            yield found.start(), position, False, "", ""
            continue
        at = found.end()
        while part := _UP_TO_VALUE.match(source, at):
            at = part.end()
            if part[1] is None or part[1] == ">":
                break
            quote = source[at : at + 1]
            end = -1
            if quote and quote in "\"'" and quote not in unclosed:
                end = source.find(quote, at + 1)
                if end < 0:
                    unclosed.add(quote)
            at = end + 1 if end >= 0 else _BARE_VALUE.match(source, at).end()
        position = at
        if part[1] is None:
            # The page ends inside this tag.
            yield found.start(), position, False, "", ""
        else:
            # A generator's caller may skip ahead, over the contents of a script.
            skip = yield found.start(), position, bool(found[1]), found[2].lower(), source[found.end() : position - 1]
            position = skip or position


@dataclass(slots=True)
class _Element:
    tag: str
    path: str
    number: int
    aside: bool
    link: bool
    doubts: tuple[int, ...] = ()
    doubtful: bool = False


@dataclass(slots=True)
class Block:
    """A block of text, the containers around it (outermost first), and its text in links.

    ``doubts`` are the numbers of elements around it that look like asides.
    """

    text: str
    containers: tuple[tuple[int, str], ...]
    linked: int
    doubts: tuple[int, ...] = ()


def read_blocks(source: str) -> list[Block]:
    """The page's blocks of text in page order, without elements that belong to no article."""
    blocks, stack = [], [_Element("", "", 0, False, False)]
    parts, linked, doubtful, position, number = [], 0, 0, 0, 0
    articles = []

    def flush() -> None:
        nonlocal parts, linked, doubtful
        text = " ".join("".join(parts).split())
        # Words marked like an aside stay where they are part of a sentence.
        if text and doubtful < sum(len(part.strip()) for part in parts):
            around = tuple((e.number, e.path) for e in stack if e.tag not in _INLINE)
            blocks.append(Block(text, around, linked, stack[-1].doubts))
        parts, linked, doubtful = [], 0, 0

    def add(text: str) -> None:
        nonlocal linked, doubtful
        if text and not stack[-1].aside:
            text = html.unescape(text)
            parts.append(text)
            if stack[-1].link:
                linked += len(text)
            if stack[-1].doubtful:
                doubtful += len(text.strip())

    def close(at: int) -> None:
        if any(e.tag not in _INLINE for e in stack[at:]):
            flush()
        del stack[at:]

    tags, skip = _tags(source), None
    while found := _following(tags, skip):
        start, end, ending, tag, rest = found
        add(source[position:start])
        position, skip = end, None
        if not tag:
            continue
        if ending:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if at:
                close(at)
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(source, position)
            position = skip = end.end() if end else len(source)
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in _INLINE:
            ends = _OWN_END.get(tag, ())
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == "p" or stack[i].tag in ends:
                    close(i)
                    break
                if stack[i].tag in _LISTS:
                    break
            flush()
        if tag in _VOID or rest.endswith("/"):
            continue
        number += 1
        if len(stack) > MAX_DEPTH:
            close(len(stack) - 1)
        stack.append(_open(tag, rest, stack, number))
        if tag in ("article", "main") and not stack[-1].aside:
            articles.append((tag, stack[-1].doubts))
    add(source[position:])
    flush()
    return _without_asides(blocks, articles)


def _following(tags: Iterator, skip: int | None) -> tuple | None:
    """The next tag, from the place ``skip`` on if it is given."""
    try:
        return tags.send(skip)
    except StopIteration:
        return None


def _without_asides(blocks: list[Block], articles: list[tuple[str, tuple[int, ...]]]) -> list[Block]:
    """Blocks outside asides; what holds the page's only article or most of its text is none."""
    wrappers = set()
    if all(doubts for _, doubts in articles):
        for tag in ("main", "article"):
            own = [doubts for name, doubts in articles if name == tag]
            if len(own) == 1:
                wrappers.update(own[0])
        held = Counter()
        for block in blocks:
            for number in (0, *block.doubts):
                held[number] += len(block.text) - min(block.linked, len(block.text))
        wrappers.update(number for number, size in held.items() if 2 * size > held[0])
    return [block for block in blocks if wrappers.issuperset(block.doubts)]


def _open(tag: str, rest: str, stack: list[_Element], number: int) -> _Element:
    above = stack[-1]
    names = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(rest)} if rest else {}
    said = " ".join(names.get(k, "") for k in ("class", "id", "role"))
    said = " ".join(name for name in said.split() if not _STATE_NAMES.fullmatch(name))
    inside = any(e.tag in ("article", "main") for e in stack)
    aside = (
        above.aside
        or (tag in _ASIDE_TAGS and tag != "form")
        or (tag == "header" and not inside)
        or "hidden" in names
        or names.get("aria-hidden") == "true"
        or "display:none" in names.get("style", "").replace(" ", "")
    )
    doubt = tag == "form"
    if said and not aside and tag not in ("html", "body", "main"):
        words = _COMMENT_WORDS if tag == "article" else _ASIDE_WORDS
        doubt |= bool(words.search(said)) or (not inside and tag != "article" and bool(_HEADER_WORDS.search(said)))
        aside = doubt and tag not in _INLINE and bool(_FIRM_WORDS.search(said))
    if tag in _INLINE:
        return _Element(tag, above.path, above.number, aside, above.link or tag == "a", above.doubts, above.doubtful or doubt)
    classes = ".".join(sorted(re.sub(r"\d+", "#", names.get("class", "")).split()))
    return _Element(tag, f"{above.path}/{tag}" + (f".{classes}" if classes else ""), number, aside, above.link, (*above.doubts, number) if doubt else above.doubts)


def best_container(blocks: list[Block]) -> tuple[int, str] | None:
    """The article's container.

    It starts from the container with the most text outside links, where text
    counts half for each level further up, and takes in all of the article.
    """
    scores: dict[tuple[int, str], float] = defaultdict(float)
    for block in blocks:
        weight = float(max(len(block.text) - 2 * block.linked, 0))
        own_block = len(block.containers) > 1 and re.search(r"/(p|h\d|li|pre|blockquote|td|th|dt|dd|figcaption)(\.[^/]*)?$", block.containers[-1][1])
        for container in reversed(block.containers[: -1 if own_block else None]):
            scores[container] += weight
            weight /= 2
    best = max(scores, key=lambda c: (scores[c], -c[0]), default=None)
    return best and _whole_article(blocks, best)


def _whole_article(blocks: list[Block], best: tuple[int, str]) -> tuple[int, str]:
    """The outermost <article> around a container, else the outermost parent that adds only headings and text.

    The page's body must add a heading, as it may also hold text of the site.
    """
    around = next(block.containers for block in blocks if best in block.containers)
    around = around[: around.index(best) + 1]
    tags = [path[len(above) + 1 :].partition(".")[0] for (_, above), (_, path) in pairwise(around)]
    around = around[1:]
    if "article" in tags:
        return around[tags.index("article")]
    for parent, tag in zip(around[-2::-1], tags[-2::-1], strict=True):
        added = [block for block in blocks if parent in block.containers and best not in block.containers]
        if any(2 * block.linked >= len(block.text) for block in added):
            break
        if tag in ("body", "html") and not any(re.search(r"/h[1-6](\.[^/]*)?$", block.containers[-1][1]) for block in added):
            break
        if added:
            best = parent
    return best


def main_text(blocks: list[Block], paths: list[str]) -> str:
    """Blocks inside containers of the first path that the page has, joined by an empty line."""
    for path in paths:
        if chosen := [b.text for b in blocks if any(p == path for _, p in b.containers)]:
            return "\n\n".join(chosen)
    own = best_container(blocks)
    return "\n\n".join(b.text for b in blocks if own in b.containers)


def _votes(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best = [best_container(read_blocks(page.as_py() or "")) for page in batch.column(1)]
        paths = pa.array([b and b[1] for b in best], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), paths], ["host", "path"])


def _texts(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch.column(0), batch.column(1), strict=True)
        texts = [main_text(read_blocks(page.as_py() or ""), paths.as_py() or []) for page, paths in pages]
        yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(texts, pa.string())], ["row", "text"])


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``pages`` without their HTML, with the article's ``text`` (replacing a column of that name).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out.  Character references are decoded, white
    space inside a block becomes one space, and blocks are joined by an empty
    line.  The text is empty for a null or empty page.  Pages with a null or
    unusable URL vote together as one host.  Broken or cut-off markup is read
    as far as it goes.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_column, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    votes = pages.select(host.alias("host"), F.col(html_column).alias("html")).mapInArrow(_votes, "host string, path string")
    ranked = votes.where("path IS NOT NULL").groupBy("host", "path").count()
    order = Window.partitionBy("host").orderBy(F.desc("count"), "path")
    winners = (
        ranked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PATHS_PER_HOST)
        .groupBy("host").agg(F.array_sort(F.collect_list(F.struct("place", "path"))).alias("paths"))
        .select("host", F.col("paths.path").alias("paths"))
    )
    # Written first, so that Spark knows its size and broadcasts it only when it is small.
    winners = stage(winners, "host-paths")
    others = [c for c in pages.columns if c not in (html_column, "text")]
    row = F.struct(*(F.col(f"`{c}`") for c in others), F.lit(0).alias("_")).alias("row")
    rows = pages.select(host.alias("host"), F.col(html_column).alias("html"), row).join(winners, "host", "left")
    done = rows.select("html", "paths", "row").mapInArrow(
        _texts, f"row {rows.schema['row'].dataType.simpleString()}, text string"
    )
    return done.select(*(F.col(f"row.`{c}`") for c in others), "text")
