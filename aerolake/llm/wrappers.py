"""Main text of web pages, by wrappers inferred for each host.

Pages of one host come from few templates.  Aligning their token streams
gives a wrapper, a regular expression without unions: what all pages share
stays, what only some have becomes an optional group, neighbours of the same
kind become a repeated group, and text that differs becomes a slot.  The
wrapper tells which parts of a host's pages carry the article.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.tables import stored
from aerolake.sources.tables import read_table

# A value's quotes count only after an equals sign; no part looks further than the next tag without need.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][\w:-]*+)((?:[^<>=]|=\s*+(?:"[^"]*"|'[^']*')?)*+)>|[^<]+|<""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HOST = re.compile(r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", re.I)

RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in RAW}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr img".split())
NOISE_TAGS = frozenset("nav footer aside form script style noscript template iframe button select textarea svg canvas head "
                       "title dialog object xmp noembed noframes menu".split())
NOISE_WORDS = frozenset("ad ads advert adverts advertisement banner sponsor sponsored promo promotion menu nav navbar "
                        "navigation breadcrumb breadcrumbs masthead footer sidebar widget cookie cookies consent gdpr notice "
                        "alert popup modal newsletter subscribe signup share sharing social related recommended comment "
                        "comments reply replies discussion disqus login search toolbar pagination pager copyright "
                        "contentinfo complementary dialog".split())
COMMENT_WORDS = frozenset("comment comments reply replies discussion disqus".split())
# Class names such as no-sidebar or comments-open tell a page's state, not what an element is.
STATE_FIRST = frozenset("no not has have with without is hide show".split())
STATE_LAST = frozenset("open closed enabled disabled active inactive on off".split())
ARTICLE = ("article", "main")
TEXT, LINK = "#", "#a"
MIN_PAGES = 3
SHORT_TEXT = 80
MAX_DEPTH = 60
# How sure a slot is to hold the article: in an article element, in one within a noisy element, outside, or in a form only.
IN_ARTICLE, IN_ENCLOSED_ARTICLE, OUTSIDE, IN_FORM = range(4)


def symbol(tag: str, attributes: str) -> str:
    """An element's tag with its class, id and role; digits count as equal."""
    found = " ".join(next(filter(None, m.groups()[1:]), "") for m in ATTRIBUTE.finditer(attributes)) if attributes else ""
    return f"{tag} {re.sub(r'[0-9]+', '0', found.lower())}".strip()


def blocks(html: str) -> list[tuple[tuple[str, ...], str, bool]]:
    """A page's text blocks in order: the elements around each, its text, and whether all of it is links.

    References are decoded and white space becomes one space.  Inline tags
    don't end a block; end tags may be missing, as for paragraphs.  Below
    ``MAX_DEPTH`` elements only those that tell what their text is are listed,
    so the time stays in line with the page's length however deep it nests.
    """
    found, parts, links, plain, at = [], [], 0, False, 0
    path: list[str] = []
    stack: list[tuple[str, int]] = []
    opened: Counter[str] = Counter()

    def close_block() -> None:
        nonlocal plain
        if text := " ".join(unescape("".join(parts)).split()):
            found.append((tuple(path), text, not plain))
        parts.clear()
        plain = False

    def leave(tag: str) -> None:
        left = None
        while left != tag:
            left, depth = stack.pop()
            opened[left] -= 1
            del path[depth:]

    while at < len(html):
        token = TOKEN.match(html, at)
        at = token.end()
        end, tag, attributes = token.groups()
        if tag is None:
            text = token[0]
            if text[:2] not in ("<!", "<?"):
                parts.append(text)
                plain = plain or (not links and not text.isspace())
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if end else 1
        elif tag in INLINE:
            pass
        elif tag in VOID:
            parts.append(" ")
        elif tag in RAW:
            if not end:
                closing = RAW_END[tag].search(html, at)
                at = closing.start() if closing else len(html)
        else:
            close_block()
            links = 0
            if end:
                if opened[tag]:
                    leave(tag)
                continue
            if stack and stack[-1][0] in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
                leave(stack[-1][0])
            if tag in ("li", "td", "th", "tr", "dt", "dd", "option") and stack and stack[-1][0] == tag:
                leave(tag)
            name = symbol(tag, attributes)
            stack.append((tag, len(path)))
            opened[tag] += 1
            if len(path) < MAX_DEPTH or (len(path) < 2 * MAX_DEPTH and (is_article(name) or is_noise(name, False))):
                path.append(name)
    close_block()
    return found


def text_mark(text: str) -> str:
    """What stands for a text in a wrapper: a short text itself, a hash of all of a longer one."""
    return text if len(text) <= SHORT_TEXT else xxhash.xxh3_128_hexdigest(text.encode())


def page_tree(found: list[tuple[tuple[str, ...], str, bool]]) -> list:
    """A page as a wrapper of its own: nodes ``[symbol, text, optional, repeated, children]``.

    Each text block counts as an element of its own kind: paragraphs are neighbours, not one.
    """
    root = ["", None, False, False, []]
    open_nodes: list[tuple[str, list]] = []
    for path, text, linked in found:
        depth = 0
        while depth < min(len(path) - 1, len(open_nodes)) and open_nodes[depth][0] == path[depth]:
            depth += 1
        del open_nodes[depth:]
        for name in path[depth:]:
            node = [name, None, False, False, []]
            (open_nodes[-1][1] if open_nodes else root)[4].append(node)
            open_nodes.append((name, node))
        (open_nodes[-1][1] if open_nodes else root)[4].append([LINK if linked else TEXT, text_mark(text), False, False, []])
    return fold(root)


def fold(node: list) -> list:
    """Turn runs of neighbours of the same kind into one repeated group."""
    children: list[list] = []
    for child in map(fold, node[4]):
        if children and children[-1][0] == child[0]:
            children[-1] = align(children[-1], child)
            children[-1][3] = True
        else:
            children.append(child)
    node[4] = children
    return node


def align(a: list, b: list) -> list:
    """Merge two wrapper nodes of the same kind.

    Children that match in order are merged; the others become optional.
    Texts that differ become a slot (no text).
    """
    left, right = a[4], b[4]
    if [c[0] for c in left] == [c[0] for c in right]:
        merged = [align(x, y) for x, y in zip(left, right)]
    else:
        common = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i in range(len(left) - 1, -1, -1):
            for j in range(len(right) - 1, -1, -1):
                common[i][j] = (common[i + 1][j + 1] + 1 if left[i][0] == right[j][0]
                                else max(common[i + 1][j], common[i][j + 1]))
        merged, i, j = [], 0, 0
        while i < len(left) or j < len(right):
            if i < len(left) and j < len(right) and left[i][0] == right[j][0]:
                merged.append(align(left[i], right[j]))
                i, j = i + 1, j + 1
            else:
                from_left = j == len(right) or (i < len(left) and common[i + 1][j] >= common[i][j + 1])
                child = left[i] if from_left else right[j]
                merged.append([*child[:2], True, *child[3:]])
                i, j = i + from_left, j + (not from_left)
    node = [a[0], a[1] if a[1] == b[1] else None, a[2] or b[2], a[3] or b[3], merged]
    return fold(node) if any(x[0] == y[0] for x, y in zip(merged, merged[1:])) else node


def is_article(name: str) -> bool:
    return name.partition(" ")[0] in ARTICLE or name.endswith(" main")


def class_words(name: str) -> set[str]:
    """The words of an element's class names, id and role, without names that tell a state."""
    split = (re.split(r"[^a-z]+", each) for each in name.split(" ")[1:])
    return {word for words in split if words[0] not in STATE_FIRST and words[-1] not in STATE_LAST for word in words}


def is_noise(name: str, within_article: bool) -> bool:
    """Whether an element's tag, class, id or role says that it isn't part of an article's text."""
    tag = name.partition(" ")[0]
    if tag in NOISE_TAGS or (tag == "header" and not within_article):
        return True
    return tag not in ("html", "body") and not NOISE_WORDS.isdisjoint(class_words(name))


@lru_cache(1024)
def content_fields(wrapper: str, pages: int, min_pages: int = MIN_PAGES) -> dict[str, int]:
    """The wrapper's text slots that may carry content, by path, with how sure they are to hold the article.

    Slots in menus, adverts and the like are left out.  So is text outside an
    article that all of a host's pages share, if it has at least ``min_pages``.
    A form or an element with a noisy class may still enclose the article, so
    slots of an article within it stay as a second choice.
    """
    fields: dict[str, int] = {}

    def visit(node: list, path: tuple[str, ...], inside: bool, enclosed: str) -> None:
        for child in node[4]:
            name = child[0]
            if name in (TEXT, LINK):
                shared = child[1] is not None and pages >= min_pages and not child[2]
                if inside:
                    fields["\n".join((*path, name))] = IN_ENCLOSED_ARTICLE if enclosed else IN_ARTICLE
                elif not (shared or name == LINK) and enclosed in ("", "form"):
                    fields["\n".join((*path, name))] = IN_FORM if enclosed else OUTSIDE
                continue
            around = enclosed
            if is_noise(name, inside):
                tag = name.partition(" ")[0]
                if inside or (tag in NOISE_TAGS and tag != "form") or not COMMENT_WORDS.isdisjoint(class_words(name)):
                    continue
                around = "form" if tag == "form" and enclosed in ("", "form") and NOISE_WORDS.isdisjoint(class_words(name)) else "class"
            visit(child, (*path, name), inside or is_article(name), around)

    visit(json.loads(wrapper), (), False, "")
    return fields


def main_text(html: str, fields: dict[str, int]) -> str:
    """The page's text in the host's content slots.

    An article element decides if the page has one in the open.  Otherwise
    that kind of slot is taken that holds most of the page's text.
    """
    kept: dict[int, list[str]] = {}
    for path, text, linked in blocks(html):
        if (key := "\n".join((*path, LINK if linked else TEXT))) in fields:
            kept.setdefault(fields[key], []).append(text)
    best = kept.get(IN_ARTICLE) or max((kept[kind] for kind in sorted(kept)), key=lambda texts: sum(map(len, texts)), default=[])
    return "\n\n".join(best)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each ``host`` of ``pages`` (``host``, ``html``), as JSON in ``wrapper``, with its page count.

    Each task first aligns its own pages of a host, so what is shuffled is one
    small wrapper for each host and task.  Those meet in two steps, so even a
    host with most of the pages puts only a few wrappers into one task.
    """
    schema = "host string, wrapper string, pages long"

    def merged(rows: Iterator[tuple[str, list, int]]) -> pd.DataFrame:
        trees: dict[str, tuple[list, int]] = {}
        for host, tree, n in rows:
            known = trees.get(host)
            trees[host] = (align(known[0], tree), known[1] + n) if known else (tree, n)
        return pd.DataFrame([(h, json.dumps(t), n) for h, (t, n) in trees.items()], columns=["host", "wrapper", "pages"])

    def of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield merged((h, page_tree(blocks(html)), 1) for h, html in zip(batch["host"], batch["html"]))

    def of_wrappers(group: pd.DataFrame) -> pd.DataFrame:
        return merged(zip(group["host"], map(json.loads, group["wrapper"]), group["pages"]))

    first = pages.mapInPandas(of_pages, schema)
    salts = max(1, round(pages.rdd.getNumPartitions() ** 0.5))
    second = (first.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(salts)).alias("salt"))
              .applyInPandas(lambda _, group: of_wrappers(group), schema))
    return second.groupBy("host").applyInPandas(of_wrappers, schema)


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """The main text of every page, by its host's wrapper.

    Text outside an article that all pages of a host share is left out from
    ``min_pages`` pages on; fewer pages may have it in common by chance.

    Returns ``key``, ``url``, ``text`` (blocks in page order, an empty line
    between them) and ``n_chars``.  Null and empty pages give an empty text;
    pages without an address share one wrapper, and rows that repeat an id are
    pages of their own.
    """
    @F.pandas_udf("string")
    def host_of(urls: pd.Series) -> pd.Series:
        return urls.map(lambda u: m[1].lower() if u and (m := HOST.match(u)) else "", na_action=None)

    read = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host_of(F.col(url)).alias("host"),
                        F.coalesce(F.col(html), F.lit("")).alias("html"))
    wrappers = stored(infer_wrappers(read.where("html <> ''").select("host", "html")), "wrappers")

    @F.pandas_udf("string")
    def text_of(htmls: pd.Series, wrapper: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, content_fields(w, c, min_pages)) if h else "" for h, w, c in zip(htmls, wrapper, n)], dtype=object)

    return (read.join(wrappers, "host", "left").select("key", "url", text_of("html", "wrapper", "pages").alias("text"))
            .select(F.col("key").alias(key), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_main_text(read_table(spark, folder, "pages"))
